"""Split skewed keys into contiguous, ordered slices of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.times import EXACT_JSON_TIME
from tilltrace.runtime.session import get_target_parallelism

# Session config for the minimum rows per slice. A key is skewed when it fills more than two slices.
MIN_SLICE_ROWS_SETTING = "spark.tilltrace.minSliceRows"
MIN_SLICE_ROWS = 50_000

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
MAX_SLICES = 20_000


def plan_skew_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return `(is_skewed, slice_index)` column expressions, or None if no key is skewed.

    The slice index is non-decreasing in `order`. Slice boundaries are quantiles of a sample of at most about
    `SAMPLES_PER_SLICE * MAX_SLICES` rows, so they adapt to data that is unevenly distributed over time.
    Sampling only affects load balancing: results are the same for any boundaries.
    """
    n_rows = df.count()
    slice_size = _compute_slice_size(df, n_rows)
    if n_rows <= 2 * slice_size:
        return None

    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_key = F.struct(key_hash.alias("key_hash"), *order)
    stride = min(SAMPLES_PER_SLICE, slice_size)
    bound_indices = F.sequence(F.lit(stride), F.size("points") - 1, F.lit(stride))
    bounds_by_key = (
        df.select(sort_key.alias("point"))
        .sample(stride / slice_size, seed=0)
        .groupBy("point.key_hash")
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .filter(F.size("points") > 2 * stride)
        .select(
            "key_hash",
            F.transform(bound_indices, lambda index: F.get("points", index)).alias(
                "cuts"
            ),
        )
    )
    hot_keys, bounds_json, n_bounds = bounds_by_key.agg(
        F.collect_list("key_hash"),
        F.to_json(F.flatten(F.collect_list("cuts")), EXACT_JSON_TIME),
        F.sum(F.size("cuts")),
    ).first()
    if not hot_keys:
        return None

    bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json), bounds_by_key.schema["cuts"].dataType, EXACT_JSON_TIME
        )
    )
    return key_hash.isin(hot_keys), search_sorted(sort_key, bounds, n_bounds)


def _compute_slice_size(df: DataFrame, n_rows: int) -> int:
    """Return the target slice size: a fraction of the average rows per task, but at least the configured minimum."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    return max(
        min_rows,
        n_rows // min(get_target_parallelism(spark) * SLICES_PER_TASK, MAX_SLICES),
    )


def search_sorted(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(n_bounds.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, count + stride) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
