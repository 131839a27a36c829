"""Traces: the ordered event history of a request or user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.times import (
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    whole_seconds_between,
)
from tilltrace.operators.joins import top_n_per_group
from tilltrace.operators.requests import with_flow
from tilltrace.operators.timeline import (
    EVENT_ORDER,
    Previous,
    RunningSum,
    Timeline,
    concat_in_order,
)

TRACE_TABLES = ("request_trace", "user_trace")

TRACE_SCHEMA = """
    seq bigint, epoch_seconds double, action string, log_level string, server_name string,
    user_id bigint, request_id bigint, data string
"""


def request_histories(records: DataFrame, request_id: int | None = None) -> DataFrame:
    """Build the action path per request ID, across all users sharing it, optionally filtered to `request_id`.

    For a skewed request ID, the path is concatenated from slices that were sorted in separate tasks.
    """
    if request_id is not None:
        records = records.filter(F.col("request_id") == request_id)
    timeline = Timeline.of(
        records.select("request_id", "ts", "seq", "user_id", "action"), ["request_id"]
    )
    partial_aggs = timeline.by_slice().agg(
        concat_in_order("action", EVENT_ORDER, ">").alias("path"),
        F.count("*").alias("n_records"),
        F.size(F.collect_set("user_id")).cast("bigint").alias("n_users"),
        F.min(F.struct(*EVENT_ORDER)).alias("start"),
        F.max("ts").alias("last_ts"),
    )
    if timeline.is_sliced:
        # A user can appear in several slices, so count distinct users separately for skewed request IDs.
        skewed_counts = timeline.sliced.groupBy("request_id").agg(
            F.count_distinct("user_id").alias("n_users")
        )
        partial_aggs = partial_aggs.unionByName(skewed_counts, allowMissingColumns=True)
    return partial_aggs.groupBy("request_id").agg(
        concat_in_order("path", ["start"], ">").alias("path"),
        F.sum("n_records").alias("n_records"),
        F.max("n_users").alias("n_users"),
        F.min("start.ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def user_histories(records: DataFrame, user_id: int | None = None) -> DataFrame:
    """Number each user's records in time order and add the previous action and the time elapsed since it.

    If `user_id` is given, return only that user's records.
    """
    if user_id is not None:
        records = records.filter(F.col("user_id") == user_id)
    timeline = Timeline.of(
        records.select("user_id", "ts", "seq", "request_id", "action"), ["user_id"]
    ).add(
        record_no=RunningSum(F.lit(1)),
        previous_action=Previous("action"),
        previous_ts=Previous("ts"),
    )
    gap = micros_between("previous_ts", "ts").alias("gap_micros")
    return timeline.rows.select(
        "seq",
        "user_id",
        "record_no",
        "request_id",
        "ts",
        "action",
        "previous_action",
        gap,
    )


def stored_traces(
    df: DataFrame, flow_steps: DataFrame, trace_id: int | None = None
) -> DataFrame:
    """Number the rows of each stored trace and add the gap to the previous row, optionally filtered to `trace_id`.

    Stored timestamps have one-second precision, so ties are broken by protocol step.
    """
    if trace_id is not None:
        df = df.filter(F.col("id") == trace_id)
    entries = with_flow(
        df.select("table_name", "id", "time", F.col("log").alias("action")),
        flow_steps,
        "left",
    )
    order_by = ["time", "unlisted", "step", "action"]
    timeline = Timeline.of(
        entries.withColumn("unlisted", F.isnull("step")), ["table_name", "id"], order_by
    ).add(record_no=RunningSum(F.lit(1)), previous_time=Previous("time"))
    gap = whole_seconds_between("previous_time", "time").alias("gap_seconds")
    numbered = timeline.rows.withColumnRenamed("action", "log")
    return numbered.select(
        "table_name", "id", "record_no", "time", "log", "flow", "step", gap
    )


def full_traces(records: DataFrame) -> DataFrame:
    """Explode each record into a request row and a user row of `trace_by`, `trace_key` and a `TRACE_SCHEMA` struct."""
    epoch_seconds = (F.unix_micros("ts") / to_micros(SECOND)).alias("epoch_seconds")
    record = F.struct(
        "seq",
        epoch_seconds,
        "action",
        "log_level",
        "server_name",
        "user_id",
        "request_id",
        "data",
    )
    keys = F.create_map(F.lit("request"), "request_id", F.lit("user"), "user_id")
    return records.withColumn("record", record).select(
        F.explode(keys).alias("trace_by", "trace_key"), "record"
    )


def hourly_table_totals(df: DataFrame) -> DataFrame:
    """Aggregate row count, distinct IDs, first and last time, and seconds online per result table and hour."""
    return df.groupBy("table_name", floor_time("time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("spent").alias("total_spent"),
    )


def table_previews(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` of each result table, sorting on all columns so the result is deterministic."""
    top_rows = top_n_per_group(
        df, ["table_name"], ["time", "id", "log", "spent"], n_rows
    )
    return top_rows.select(
        "table_name", F.col("place").alias("row_no"), "id", "time", "log", "spent"
    )
