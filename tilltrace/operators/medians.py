"""Exact medians without holding a group in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.operators.timeline import (
    PartitionMax,
    RunningSum,
    Timeline,
    PartitionSum,
)


def with_lower_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id_col: str,
    output_col: str,
) -> DataFrame:
    """Add the median of each key's non-null `value_col` as `output_col`, taking the lower of two middle values.

    `row_id_col` uniquely identifies rows within a key, so even a long run of equal values can be split into slices.
    """
    is_middle = F.col("_rank") == F.expr("(_size + 1) div 2")
    timeline = (
        Timeline.of(rows, keys, [value_col, row_id_col])
        .add(_rank=RunningSum(F.lit(1)), _size=PartitionSum(F.lit(1)))
        .add(**{output_col: PartitionMax(F.when(is_middle, F.col(value_col)))})
    )
    return timeline.rows.drop("_rank", "_size")
