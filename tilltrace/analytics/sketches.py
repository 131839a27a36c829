"""Approximate aggregations using bounded-size sketches.

Distinct users are counted with theta sketches. They are mergeable like HyperLogLog, but are exact at low
cardinality and give the same estimate regardless of row order, duplicates or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.records import is_product_view
from tilltrace.functions.times import DAY, HOUR, floor_time, micros_between, utc_date

# 2^13 entries: at most 64 KB per sketch, with a standard error of 1.1%.
LOG2_SKETCH_ENTRIES = 13

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _distinct_users() -> Column:
    """Return an aggregate that unions a group's `users` sketches and estimates the distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg("users", LOG2_SKETCH_ENTRIES))


def hourly_user_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and a theta sketch of user IDs per hour."""
    return records.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_records"),
        F.theta_sketch_agg("user_id", LOG2_SKETCH_ENTRIES).alias("users"),
    )


def active_users(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into record counts and approximate distinct users per hour, per day and overall."""
    day_start = floor_time("hour_start", DAY)
    periods = hourly_sketches.withColumns(
        {"day_start": day_start, "first_day": day_start}
    )
    totals = periods.rollup("day_start", "hour_start").agg(
        F.get(F.lit(["hour", "day", "all"]), F.bit_count(F.grouping_id())).alias(
            "grain"
        ),
        F.min("first_day").alias("first_day"),
        F.sum("n_records").alias("n_records"),
        _distinct_users().alias("n_users"),
    )
    period_start = F.coalesce("hour_start", "day_start", "first_day").alias(
        "period_start"
    )
    return totals.select("grain", period_start, "n_records", "n_users")


def daily_viewer_sketches(records: DataFrame) -> DataFrame:
    """Compute the view count and a theta sketch of viewers per product and day."""
    return (
        records.filter(is_product_view())
        .groupBy("product_id", utc_date("ts").alias("log_date"))
        .agg(
            F.count("*").alias("views"),
            F.theta_sketch_agg("user_id", LOG2_SKETCH_ENTRIES).alias("users"),
        )
    )


def product_reach(daily_sketches: DataFrame, n_days: int = 7) -> DataFrame:
    """Compute views and approximate distinct viewers over the trailing `n_days`, for each day a product was viewed."""
    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit(list(range(n_days)))))
        .groupBy(
            "product_id", F.date_add("log_date", F.col("days_later")).alias("log_date")
        )
        .agg(
            F.min("days_later").alias("idle_days"),
            F.sum("views").alias("views"),
            _distinct_users().alias("reach"),
        )
        .filter(F.col("idle_days") == 0)
        .drop("idle_days")
    )


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency of answered requests per flow and day."""
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    percentiles = F.percentile_approx(
        micros_between("ts", "end_ts"), list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        requests.filter(F.col("status").isNotNull())
        .groupBy(utc_date("ts").alias("log_date"), "flow")
        .agg(
            F.count("*").alias("n_requests"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def heavy_users(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find daily heavy hitters: every user with at least `min_share` of the records, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the day's records. It is sized
    for an error of `min_share` / 10, and the threshold is set midway between the two guaranteed bounds.
    """
    threshold = 0.75 * min_share
    top_users = F.expr(
        f"approx_top_k(user_id, {math.ceil(2 / min_share)}, {math.ceil(35 / min_share)})"
    )
    return (
        records.groupBy(utc_date("ts").alias("log_date"))
        .agg(F.count("*").alias("day_records"), top_users.alias("users"))
        .select(
            "log_date", "day_records", F.inline("users").alias("user_id", "n_records")
        )
        .filter(F.col("n_records") >= threshold * F.col("day_records"))
        .select("log_date", "user_id", "day_records", "n_records")
    )
