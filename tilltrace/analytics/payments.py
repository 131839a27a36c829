"""Payment analytics: provider performance and accounts that share payment addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.analytics.orders import ORDER_KEY, amount_charged
from tilltrace.functions.records import failed, in_flow, is_action, succeeded
from tilltrace.functions.times import utc_date
from tilltrace.operators.graphs import connected_components
from tilltrace.operators.joins import attach
from tilltrace.operators.timeline import EVENT_ORDER, Following, Timeline
from tilltrace.runtime.scratch import materialize


def payment_requests(requests: DataFrame) -> DataFrame:
    """Return payment requests with their parameters and status."""
    payments = requests.filter(in_flow("payment"))
    return payments.select(
        *ORDER_KEY, "request_id", "flow", "ts", "seq", "status", "provider", "amount"
    )


def provider_payment_report(requests: DataFrame) -> DataFrame:
    """Report attempts, failures, amount collected and failures recovered by a later payment, per day and provider."""
    timeline = Timeline.of(materialize(payment_requests(requests)), ORDER_KEY)
    payments = timeline.add(
        paid_later=Following(F.when(succeeded(), True))
    ).rows.fillna({"provider": "unknown"})
    return payments.groupBy(utc_date("ts").alias("log_date"), "provider").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(failed()).alias("n_failed"),
        (F.count_if(failed()) / F.count("*")).alias("failure_rate"),
        amount_charged().alias("collected"),
        F.count_if(
            failed() & F.col("paid_later") & F.col("order_id").isNotNull()
        ).alias("n_recovered"),
    )


def provider_outages(requests: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive failed payments per provider. Each run is keyed by the next successful payment."""
    completed_payments = payment_requests(requests).dropna(
        subset=["provider", "status"]
    )
    timeline = Timeline.of(materialize(completed_payments), ["provider"]).add(
        recovery=Following(F.when(succeeded(), F.struct(*EVENT_ORDER)))
    )
    failure_runs = (
        timeline.rows.filter(failed())
        .groupBy("provider", "recovery")
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("start"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_failed"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    return failure_runs.filter(F.col("n_failed") >= min_failures).select(
        "provider",
        F.col("start.seq").alias("start_seq"),
        F.col("start.ts").alias("start_ts"),
        "end_ts",
        "n_failed",
        "n_users",
        F.col("recovery.ts").alias("recovered_ts"),
    )


def shared_address_rings(records: DataFrame) -> DataFrame:
    """Return users linked by shared payment addresses, with the size of their ring (connected component).

    Each user gets an edge only to the lowest user ID at an address, which yields the same components as linking
    all pairs. That user also represents the address when counting a ring's addresses.
    """
    usages = records.filter(
        is_action("PaymentCredentialsReq") & (F.col("address") != "")
    ).select("address", "user_id")
    representatives = materialize(
        usages.groupBy("address").agg(F.min("user_id").alias("node"))
    )
    edges = (
        usages.distinct()
        .join(representatives, "address")
        .selectExpr("user_id AS src", "node AS dst")
    )
    address_counts = representatives.groupBy("node").agg(F.count("*").alias("n_owned"))
    components = connected_components(edges)
    ring_sizes = (
        components.join(address_counts, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("n_users"), F.sum("n_owned").alias("n_addresses"))
    )
    return attach(components, ring_sizes, ["component"]).selectExpr(
        "node AS user_id", "component AS ring_id", "n_users", "n_addresses"
    )
