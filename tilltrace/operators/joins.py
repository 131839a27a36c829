"""Joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.operators.timeline import Following, Previous, Timeline


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that was just aggregated to one row per key.

    Spark splits the skewed partitions of a join only if both sides come directly from a shuffle, and an
    aggregate on the join keys does not. Reshuffling the summary enables skew handling for the larger side.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add the nearest non-null `value_col` from the events with the same `keys`, or null if there is none.

    Both sides must have `ts` and `seq`. By default, match the latest event before the row, breaking
    timestamp ties by maximum value; with `forward`, match the first event after it and the minimum value.
    `inclusive` also matches events at the row's own timestamp. The sides are unioned into one timeline,
    which avoids a many-to-many join.
    """
    rows_first = forward == inclusive
    merged = rows.withColumn("_second", F.lit(not rows_first)).unionByName(
        events.select(
            *keys,
            "ts",
            "seq",
            F.col(value_col).alias("_value"),
            F.lit(rows_first).alias("_second"),
        ),
        allowMissingColumns=True,
    )
    nearest = Following("_value") if forward else Previous("_value")
    matched = (
        Timeline.of(merged, keys, ["ts", "_second", "_value", "seq"])
        .add(**{value_col: nearest})
        .rows
    )
    return matched.filter(F.col("_second") != rows_first).select(
        *rows.columns, value_col
    )


def anti_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    offset_col: str,
    partition_filters: Sequence[Column] = (),
) -> DataFrame:
    """Return the `rows` that are absent from `stored`, whose columns are `offset_col` and any other join keys.

    Offsets increase in arrival order, so restricting `stored` to the offset range of `rows` lets Parquet
    statistics skip all files that do not overlap it. `partition_filters` are predicates that split the rows
    into partitions with independent offsets, each of which gets its own range.
    """
    partition_filters = partition_filters or [F.lit(True)]
    partition_offsets = [
        F.when(predicate, F.col(offset_col)) for predicate in partition_filters
    ]
    ranges = rows.agg(
        *(F.array(F.min(offsets), F.max(offsets)) for offsets in partition_offsets)
    ).first()
    overlaps = (
        predicate & F.col(offset_col).between(*bounds)
        for predicate, bounds in zip(partition_filters, ranges)
    )
    return rows.join(stored.filter(reduce(or_, overlaps)), stored.columns, "left_anti")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    Spark applies the limit in every input partition first, so a large group is not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
