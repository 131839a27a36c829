"""Order analytics: history, checkout progress and alarms. Orders are keyed by user ID and order ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.records import in_flow, is_charge, is_order_action, succeeded
from tilltrace.functions.times import MINUTE, shift_time, utc_date
from tilltrace.operators.joins import as_of_join
from tilltrace.operators.timeline import (
    EVENT_ORDER,
    Previous,
    RunningSum,
    Timeline,
    concat_in_order,
    flag_funnel_stages,
)
from tilltrace.runtime.scratch import materialize

ORDER_KEY = ["user_id", "order_id"]

# How long the shop holds reserved goods.
RESERVATION_TIMEOUT = 15 * MINUTE


def _order_requests(requests: DataFrame, *flows: str) -> DataFrame:
    """Return the requests in `flows` that have an order ID."""
    filtered = requests.filter(in_flow(*flows) & F.col("order_id").isNotNull())
    return filtered.select(
        *ORDER_KEY,
        "request_id",
        "flow",
        "ts",
        "seq",
        "status",
        "order_action",
        "amount",
    )


def _order_timeline(requests: DataFrame, *flows: str) -> Timeline:
    return Timeline.of(materialize(_order_requests(requests, *flows)), ORDER_KEY)


def amount_charged() -> Column:
    """Return an aggregate expression that sums successful payment amounts, defaulting to 0."""
    return F.zeroifnull(F.sum(F.when(is_charge(), F.col("amount"))))


def user_orders(requests: DataFrame) -> DataFrame:
    """Summarize each order's time range, successful actions, payment attempts and amount paid."""
    successful_action = F.when(in_flow("order") & succeeded(), F.col("order_action"))
    slices = _order_timeline(requests, "order", "payment").by_slice()
    partial_aggregates = slices.agg(
        F.min(F.struct(*EVENT_ORDER)).alias("start"),
        F.max("ts").alias("last_ts"),
        concat_in_order(successful_action, EVENT_ORDER, ">").alias("actions"),
        F.count_if(in_flow("payment")).alias("n_payments"),
        amount_charged().alias("paid_amount"),
    )
    return partial_aggregates.groupBy(*ORDER_KEY).agg(
        F.min("start.ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(concat_in_order("actions", ["start"], ">"), F.lit("")).alias(
            "actions"
        ),
        F.sum("n_payments").alias("n_payments"),
        F.sum("paid_amount").alias("paid_amount"),
    )


def order_statuses(actions: DataFrame) -> DataFrame:
    """Return each order's current status, taken from the latest of its successful `actions`."""
    latest = actions.groupBy(*ORDER_KEY).agg(
        F.max(F.struct(*EVENT_ORDER, "order_action")).alias("last")
    )
    return latest.selectExpr(
        *ORDER_KEY,
        "last.order_action AS status",
        "last.ts AS status_ts",
        "last.seq AS status_seq",
    )


def paid_without_reservation(requests: DataFrame) -> DataFrame:
    """Return purchases with no earlier reservation for the same order."""
    timeline = _order_timeline(requests, "order").add(
        reserved=Previous(F.when(is_order_action("Reserve"), True))
    )
    alarms = timeline.rows.filter(is_order_action("Paid") & F.isnull("reserved"))
    return alarms.select("seq", *ORDER_KEY, "request_id", "ts")


def refund_before_paid_alarms(requests: DataFrame) -> DataFrame:
    """Return purchases of previously cancelled orders, with the time of the latest cancellation."""
    refund_ts = Previous(F.when(is_order_action("Refund"), F.col("ts")))
    timeline = _order_timeline(requests, "order").add(refund_ts=refund_ts)
    alarms = timeline.rows.filter(
        is_order_action("Paid") & F.col("refund_ts").isNotNull()
    )
    return alarms.select("seq", *ORDER_KEY, "refund_ts", F.col("ts").alias("paid_ts"))


def with_next_payment(
    reservations: DataFrame, payments: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add each reservation's `deadline` and `payment_ts`, the order's first payment at or after the reservation."""
    payments = payments.withColumn("payment_ts", F.col("ts"))
    matched = as_of_join(reservations, payments, ORDER_KEY, "payment_ts", forward=True)
    return matched.withColumn("deadline", shift_time("ts", timeout))


def expired_reservations(
    requests: DataFrame, now: Column, timeout: timedelta = RESERVATION_TIMEOUT
) -> DataFrame:
    """Return reservations that expired unpaid before `now`, with the time of any late payment."""
    history = materialize(_order_requests(requests, "order", "payment"))
    matched = with_next_payment(
        history.filter(is_order_action("Reserve")), history.filter(is_charge()), timeout
    )
    unpaid_at_deadline = F.isnull("payment_ts") | (
        F.col("payment_ts") > F.col("deadline")
    )
    return matched.filter(unpaid_at_deadline & (F.col("deadline") < now)).selectExpr(
        "seq",
        *ORDER_KEY,
        "ts AS reserved_ts",
        "deadline",
        "payment_ts AS late_payment_ts",
    )


def checkout_progress(requests: DataFrame) -> DataFrame:
    """Return the furthest stage each order reached in the ordered funnel of reservation, payment and marked paid."""
    stages = {
        "reserved": is_order_action("Reserve"),
        "payment": is_charge(),
        "paid": is_order_action("Paid"),
    }
    stage_times = (
        flag_funnel_stages(_order_timeline(requests, "order", "payment"), stages)
        .groupBy(*ORDER_KEY)
        .agg(
            *(
                F.min(F.when(F.col(name), F.col("ts"))).alias(f"{name}_ts")
                for name in stages
            )
        )
    )
    reached_stages_desc = (
        F.when(F.col(f"{name}_ts").isNotNull(), name) for name in reversed(stages)
    )
    furthest_stage = F.coalesce(*reached_stages_desc, F.lit("none")).alias("stage")
    return stage_times.select(
        *ORDER_KEY, furthest_stage, "reserved_ts", "payment_ts", "paid_ts"
    )


def payment_reconciliation(requests: DataFrame) -> DataFrame:
    """Return orders that were charged more than once, charged but not marked paid, or marked paid but not charged."""
    totals = (
        _order_requests(requests, "order", "payment")
        .groupBy(*ORDER_KEY)
        .agg(
            F.count_if(is_charge()).alias("n_charges"),
            amount_charged().alias("charged"),
            F.count_if(is_order_action("Paid")).alias("n_marks"),
            F.bool_or(is_order_action("Refund")).alias("refunded"),
        )
    )
    n_charges = F.col("n_charges")
    is_marked_paid = F.col("n_marks") > 0
    discrepancy = (
        F.when(n_charges > 1, "charged_twice")
        .when((n_charges == 1) & ~is_marked_paid, "charged_not_marked")
        .when((n_charges == 0) & is_marked_paid, "marked_not_charged")
    )
    report = totals.select(
        *ORDER_KEY,
        discrepancy.alias("problem"),
        "n_charges",
        "charged",
        "n_marks",
        "refunded",
    )
    return report.filter(F.col("problem").isNotNull())


def daily_sales_ledger(requests: DataFrame) -> DataFrame:
    """Summarize daily reservations, purchases, cancellations, returns and cash flow, with a running `balance`.

    A refund counts as a return if the order was charged since its previous refund, and reverses those charges.
    Otherwise it counts as a cancellation.
    """
    is_refund = is_order_action("Refund")
    charge_amount = F.zeroifnull(F.when(is_charge(), F.col("amount")))
    history = (
        _order_timeline(requests.filter(succeeded()), "order", "payment")
        .add(n_paid=RunningSum(is_charge()), paid=RunningSum(charge_amount))
        .add(
            n_settled=Previous(F.when(is_refund, F.col("n_paid"))),
            settled=Previous(F.when(is_refund, F.col("paid"))),
        )
    )
    is_return = is_refund & (F.col("n_paid") > F.zeroifnull("n_settled"))
    daily_totals = history.rows.groupBy(utc_date("ts").alias("log_date")).agg(
        F.count_if(is_order_action("Reserve")).alias("n_reservations"),
        F.count_if(is_order_action("Paid")).alias("n_purchases"),
        F.count_if(is_refund & ~is_return).alias("n_cancellations"),
        F.count_if(is_return).alias("n_returns"),
        F.sum(charge_amount).alias("taken"),
        F.zeroifnull(
            F.sum(F.when(is_return, F.col("paid") - F.zeroifnull("settled")))
        ).alias("given_back"),
    )
    running_balance = RunningSum(F.col("taken") - F.col("given_back"))
    return (
        Timeline.of(materialize(daily_totals), [], ["log_date"])
        .add(balance=running_balance)
        .rows
    )
