"""Test that sliced windows match regular windows and split hot keys."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, frame
from tests.comparison import sorted_rows
from tilltrace.operators.joins import as_of_join
from tilltrace.operators.medians import with_lower_median
from tilltrace.operators.slices import plan_skew_slices
from tilltrace.operators.timeline import (
    Following,
    PartitionMax,
    MinBefore,
    Previous,
    RunningSum,
    Timeline,
    PartitionSum,
)

SCHEMA = "seq bigint, owner string, ts timestamp, colour int, value bigint"


def generate_random_rows(n_rows, seed):
    rng = Random(seed)
    return [
        (
            seq,
            rng.choice(["hot", "hot", "hot", None, f"cold{rng.randrange(40)}"]),
            timestamp_at(rng.randrange(10)),
            rng.choice([1, 2, None]),
            rng.choice([None] * 8 + [rng.randrange(-9, 10)] * 2),
        )
        for seq in range(n_rows)
    ]


def reference_timeline_measures(rows, key_func):
    ordered_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    for row in rows:
        group = [other for other in ordered_rows if key_func(other) == key_func(row)]
        index = group.index(row)
        preceding, following, all_values = (
            [other[4] for other in window if other[4] is not None]
            for window in (group[:index], group[index + 1 :], group)
        )
        yield (
            *row,
            preceding[-1] if preceding else None,
            following[0] if following else None,
            min(preceding, default=None),
            max(all_values, default=None),
            sum(preceding) + (row[4] or 0),
            sum(all_values),
        )


@pytest.mark.parametrize(
    ("keys", "within", "group_of"),
    [
        (["owner"], [], lambda row: row[1]),
        (["owner"], ["colour"], lambda row: (row[1], row[3])),
        ([], [], lambda row: None),
    ],
)
def test_sliced_measures_match_reference_implementation(
    spark, tiny_slices, keys, within, group_of
):
    rows = generate_random_rows(200, seed=1)
    timeline = Timeline.of(frame(spark, SCHEMA, rows), keys).add(
        *within,
        previous=Previous("value"),
        following=Following("value"),
        lowest=MinBefore("value"),
        greatest=PartitionMax("value"),
        running=RunningSum("value"),
        total=PartitionSum("value"),
    )
    assert timeline.is_sliced
    assert sorted_rows(timeline.rows) == list(
        reference_timeline_measures(rows, group_of)
    )


def test_unskewed_keys_are_not_sliced(spark):
    assert not Timeline.of(
        frame(spark, SCHEMA, generate_random_rows(200, seed=2)), ["owner"]
    ).is_sliced


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    n_rows = 3_000_000
    owner = F.when(F.col("id") < n_rows // 3, -1).otherwise(F.shiftright("id", 6))
    df = spark.range(n_rows).select(
        owner.alias("owner"), F.timestamp_micros(F.lit(123_456)).alias("ts"), "id"
    )
    slice_sizes_df = Timeline.of(df, ["owner"], ["ts", "id"]).by_slice().count()
    max_slice_size, total = slice_sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert total == n_rows
    assert max_slice_size < n_rows // 8


def test_many_slice_boundaries_are_parsed_once_and_preserve_order(
    spark, tiny_slices, capsys
):
    df = spark.range(400_000).withColumn("owner", F.lit("hot"))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        sliced_df = df.withColumn(
            "slice", F.when(*plan_skew_slices(df, ["owner"], ["id"]))
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    sliced_df.explain()
    assert "from_json" not in capsys.readouterr().out
    slice_ranges = sorted_rows(sliced_df.groupBy("slice").agg(F.min("id"), F.max("id")))
    assert len(slice_ranges) > 3_000
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(slice_ranges)
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_nearest_event(spark, tiny_slices, forward, inclusive):
    rows = generate_random_rows(60, seed=3)
    events = generate_random_rows(120, seed=4)

    def find_nearest_value(row):
        candidates = [
            (ts, value)
            for _, owner, ts, _, value in events
            if owner == row[1]
            and value is not None
            and (inclusive if ts == row[2] else (ts > row[2]) == forward)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    left_df = frame(spark, SCHEMA, rows).drop("value")
    right_df = frame(spark, SCHEMA, events)
    joined_df = as_of_join(
        left_df, right_df, ["owner"], "value", forward=forward, inclusive=inclusive
    )
    assert sorted_rows(joined_df) == [
        (*row[:4], find_nearest_value(row)) for row in rows
    ]


def test_median_of_even_count_is_lower_middle_value(spark, tiny_slices):
    values_by_key = {"even": [9, 1, 5, 3, 7, 11], "odd": [2, 2, 2, 8, 1], "single": [4]}
    rows = [
        (key, row_id, value)
        for key, group in values_by_key.items()
        for row_id, value in enumerate(group)
    ]
    medians_df = with_lower_median(
        frame(spark, "key string, id int, value int", rows),
        ["key"],
        "value",
        "id",
        "median",
    )
    assert sorted_rows(medians_df.select("key", "median").distinct()) == [
        ("even", 5),
        ("odd", 2),
        ("single", 4),
    ]
