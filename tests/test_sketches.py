"""Compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_expected_rows, sorted_rows
from tilltrace.analytics import sketches
from tilltrace.plans import catalog, health, traffic


def make_skewed_records_df(spark, n_users, heavy_hitters=()):
    """Build one record per user over two hours, plus extra records for each (user_id, count) in `heavy_hitters`."""
    users_df = spark.range(n_users)
    for user_id, n_records in heavy_hitters:
        users_df = users_df.union(spark.range(n_records).select(F.lit(user_id)))
    return users_df.select(
        F.col("id").alias("user_id"),
        F.timestamp_seconds(F.pmod("id", F.lit(7200))).alias("ts"),
    )


def test_active_users_are_exact_at_low_cardinality(spark, either_shop):
    sql = """
        SELECT grain, min(date_trunc(if(grain = 'hour', 'hour', 'day'), ts)), count(*), count(DISTINCT user_id)
        FROM records, (VALUES ('hour'), ('day'), ('all')) grains(grain)
        GROUP BY grain, date_trunc(if(grain = 'all', 'millennium', grain), ts)
    """
    assert sorted_rows(
        traffic.approx_active_users(spark, either_shop)
    ) == get_expected_rows(sql, either_shop)


def test_user_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    records_df = make_skewed_records_df(spark, 200_000)
    hourly_df = sketches.hourly_user_sketches(records_df)
    assert hourly_df.agg(F.max(F.length("users"))).first()[0] < 70_000
    estimates = sorted_rows(sketches.active_users(hourly_df))
    assert all(
        n_users == pytest.approx(n_records, rel=0.05)
        for *_, n_records, n_users in estimates
    )
    with_duplicates_df = sketches.active_users(
        sketches.hourly_user_sketches(records_df.union(records_df).repartition(3))
    )
    assert [row[-1] for row in sorted_rows(with_duplicates_df)] == [
        row[-1] for row in estimates
    ]


def test_product_reach_covers_the_trailing_week(spark, either_shop):
    sql = """
        WITH views AS (SELECT product_id, user_id, ts::DATE AS day FROM records WHERE action = 'CatalogProductReq')
        SELECT product_id, d.day, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT product_id, day FROM views) d JOIN views v USING (product_id)
        WHERE d.day - v.day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    assert sorted_rows(
        catalog.approx_product_reach(spark, either_shop)
    ) == get_expected_rows(sql, either_shop)


def test_latency_percentiles_are_within_rank_error(spark, either_shop):
    sql = """
        SELECT ts::DATE, flow, list_sort(list(epoch_us(end_ts) - epoch_us(ts)))
        FROM requests WHERE status IS NOT NULL GROUP BY ALL
    """
    estimates = sorted_rows(health.approx_latency_percentiles(spark, either_shop))
    for (day, flow, n, *percentiles), (*group_key, latencies) in zip(
        estimates, get_expected_rows(sql, either_shop), strict=True
    ):
        assert [day, flow, n] == [*group_key, len(latencies)]
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            allowed = (
                value
                for rank, value in enumerate(latencies, start=1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            )
            assert estimate in allowed


def test_detects_heavy_users_when_cardinality_exceeds_sketch_size(spark):
    heavy_hitters = {-1: 100_000, -2: 3_100, -3: 1_400}
    actual = sorted_rows(
        sketches.heavy_users(
            make_skewed_records_df(spark, 200_000, heavy_hitters.items())
        ).drop("log_date")
    )
    total = 200_000 + sum(heavy_hitters.values())
    assert actual == [
        (user, total, pytest.approx(heavy_hitters[user], abs=0.005 * total))
        for user in (-2, -1)
    ]


def test_heavy_users_are_within_error_bounds(spark, either_shop):
    sql = """
        SELECT ts::DATE AS day, user_id, (sum(count(*)) OVER (PARTITION BY day))::BIGINT, count(*)
        FROM records GROUP BY day, user_id
    """
    counts = get_expected_rows(sql, either_shop)
    required, allowed = (
        {row for row in counts if row[3] >= min_share * row[2]}
        for min_share in (0.01, 0.005)
    )
    assert (
        required
        <= set(sorted_rows(traffic.approx_heavy_users(spark, either_shop)))
        <= allowed
    )
