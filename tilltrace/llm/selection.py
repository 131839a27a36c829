"""Filter and sample wide tables by ID, avoiding a shuffle of the wide rows where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.runtime.scratch import materialize

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the `rows` whose ID is in `ids`, which must contain only the ID column."""
    return rows.join(_with_join_hint(ids), ids.columns, "left_semi").select(rows["*"])


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the `rows` whose ID is null or not in `ids`, which must contain only the ID column."""
    return rows.join(_with_join_hint(ids), ids.columns, "left_anti").select(rows["*"])


def _with_join_hint(ids: DataFrame) -> DataFrame:
    """Deduplicate and materialize the IDs, then add a broadcast hint if they are within the limit.

    Otherwise use a shuffle hash join, which shuffles both sides but avoids sorting the wide rows.
    """
    ids = materialize(ids.distinct())
    return (
        F.broadcast(ids)
        if ids.count() <= MAX_BROADCAST_IDS
        else ids.hint("shuffle_hash")
    )


def sample_ids(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """Sample up to `size` distinct IDs uniformly by hash. The result is independent of partitioning."""
    ids = rows.select(id_column).dropna().distinct()
    return ids.orderBy(F.xxhash64(id_column), id_column).limit(size)


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows by hash, so that no task has to sort wide rows."""
    hashed = rows.select(
        F.xxhash64(*rows.columns).alias("hash"), F.struct("*").alias("row")
    )
    return with_ids(hashed, sample_ids(hashed, "hash", size)).select("row.*").distinct()
