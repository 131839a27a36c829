"""Health metrics for services, their database calls and log delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.records import failed
from tilltrace.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from tilltrace.operators.medians import with_lower_median
from tilltrace.operators.messages import is_valid_record, is_wrapped, parse_messages
from tilltrace.operators.requests import REQUEST_KEY, with_flow
from tilltrace.runtime.scratch import materialize


def service_health(requests: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute total, failed and unanswered request counts, error rate and maximum latency per interval and flow."""
    return requests.groupBy(floor_time("ts", interval).alias("hour_start"), "flow").agg(
        F.count("*").alias("n_requests"),
        F.count_if(failed()).alias("n_failed"),
        F.count_if(F.isnull("status")).alias("n_unanswered"),
        (F.count_if(failed()) / F.count("*")).alias("error_rate"),
        F.max(micros_between("ts", "end_ts")).alias("max_latency_micros"),
    )


def error_spikes(
    requests: DataFrame, lookback: timedelta = DAY, min_failed: int = 5, factor: int = 2
) -> DataFrame:
    """Find the hours in which a flow's error rate exceeded `factor` times its rate over the preceding `lookback`."""
    baseline_window = (
        Window.partitionBy("flow")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-to_micros(lookback), -1)
    )
    hourly_stats = service_health(requests).select(
        "flow",
        "hour_start",
        "n_requests",
        "n_failed",
        F.sum("n_requests").over(baseline_window).alias("base_requests"),
        F.sum("n_failed").over(baseline_window).alias("base_failed"),
        "error_rate",
    )
    # Cross-multiply as decimals to compare the rates exactly and avoid overflow.
    n_failed, base_failed = (
        F.col(name).cast("decimal(19)") for name in ("n_failed", "base_failed")
    )
    is_spike = (
        n_failed * F.col("base_requests") > base_failed * F.col("n_requests") * factor
    )
    return hourly_stats.filter((F.col("n_failed") >= min_failed) & is_spike)


def request_endings(records: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Count total and failed requests per day, flow and furthest step reached.

    Requests that end early without a failure indicate the hop where work or logs are being dropped.
    """
    requests = (
        with_flow(records, flow_steps)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min("ts").alias("ts"),
            F.max("step").alias("last_step"),
            F.bool_or(failed()).alias("failed"),
        )
    )
    last_step_counts = requests.groupBy(
        utc_date("ts").alias("log_date"), "flow", "last_step"
    ).agg(F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"))
    flow_total = F.sum("n_requests").over(Window.partitionBy("log_date", "flow"))
    return last_step_counts.withColumn("share", F.col("n_requests") / flow_total)


def log_level_rollup(records: DataFrame) -> DataFrame:
    """Roll up log volume and failures by day, service and log level, with subtotals.

    `n_hidden` counts the failures logged below the Error level, which alerts based on log level would miss.
    """
    dimensions = ["log_date", "server_name", "log_level"]
    count_exprs = {
        "n_records": F.count("*"),
        "n_invalid": F.count_if(failed()),
        "n_hidden": F.count_if(failed() & (F.col("log_level") != "Error")),
    }
    # Pre-aggregate per user, because the rollup duplicates each input row for every grouping set.
    per_user = (
        records.fillna("unknown", ["server_name", "log_level"])
        .withColumn("log_date", utc_date("ts"))
        .groupBy(*dimensions, "user_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    totals = per_user.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("user_id").alias("n_users"),
        *(F.sum(name).alias(name) for name in count_exprs),
    )
    dimension_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in dimensions
    )
    return totals.select(
        "depth", *dimension_columns, "n_records", "n_users", "n_invalid", "n_hidden"
    )


def normalize_statement(statement: Column | str) -> Column:
    """Replace a statement's quoted strings and digit sequences with `?` and collapse its whitespace."""
    return F.regexp_replace(
        F.regexp_replace(statement, r"'[^']*'|[0-9]+", "?"), r"[ \t\r\n]+", " "
    )


def query_shape_stats(records: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Compute database call counts, failures and latency per action and normalized statement."""
    steps = with_flow(records, flow_steps)
    calls = steps.filter(F.col("query_text").isNotNull()).select(
        *REQUEST_KEY,
        "step",
        "ts",
        "action",
        normalize_statement("query_text").alias("shape"),
    )
    replies = (
        steps.filter(F.col("step") > 0)
        .groupBy(*REQUEST_KEY, "step")
        .agg(
            F.min_by("ts", "seq").alias("reply_ts"),
            F.min_by(failed(), "seq").alias("reply_failed"),
        )
        .withColumn("step", F.col("step") - 1)
    )
    latency_micros = F.when(F.col("reply_ts") < F.col("ts"), 0).otherwise(
        micros_between("ts", "reply_ts")
    )
    return (
        calls.join(replies, [*REQUEST_KEY, "step"], "left")
        .groupBy("action", "shape")
        .agg(
            F.count("*").alias("n_calls"),
            F.count("reply_ts").alias("n_answered"),
            F.count_if("reply_failed").alias("n_failed"),
            F.sum(latency_micros).alias("total_micros"),
            F.max(latency_micros).alias("max_micros"),
        )
    )


def delivery_quality_report(
    messages: DataFrame, lateness_threshold: timedelta = MINUTE
) -> DataFrame:
    """Report malformed, legacy-format and duplicate messages and delivery delays per arrival hour.

    Duplicates are detected by the SHA-256 hash of the raw text, so the text itself is never shuffled.
    """
    deliveries = materialize(
        parse_messages(messages).select(
            "seq",
            floor_time("received_at", HOUR).alias("hour_start"),
            (is_valid_record() & is_wrapped()).alias("wrapped"),
            F.when(is_valid_record(), micros_between("ts", "received_at")).alias(
                "delay"
            ),
            F.when(is_valid_record(), F.unhex(F.sha2("raw", 256))).alias("digest"),
        )
    )
    hourly_stats = deliveries.groupBy("hour_start").agg(
        F.count("*").alias("n_messages"),
        F.count("delay").alias("n_records"),
        F.count_if("wrapped").alias("n_wrapped"),
        F.count_if(F.col("delay") > to_micros(lateness_threshold)).alias("n_late"),
        F.max("delay").alias("max_delay_micros"),
    )
    deduplicated_counts = (
        deliveries.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min_by("hour_start", "seq").alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count("*").alias("n_originals"))
    )
    delays = deliveries.select("hour_start", "delay", "seq").dropna()
    median_delays = (
        with_lower_median(delays, ["hour_start"], "delay", "seq", "median_delay_micros")
        .select("hour_start", "median_delay_micros")
        .distinct()
    )
    return (
        hourly_stats.join(deduplicated_counts, "hour_start", "left")
        .join(median_delays, "hour_start", "left")
        .select(
            "hour_start",
            "n_messages",
            (F.col("n_messages") - F.col("n_records")).alias("n_malformed"),
            "n_wrapped",
            (F.col("n_records") - F.zeroifnull("n_originals")).alias("n_resent"),
            "n_late",
            "median_delay_micros",
            "max_delay_micros",
        )
    )
