"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tilltrace.runtime.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tilltrace-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path for this application under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tilltrace-{spark.sparkContext.applicationId}/{name}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table at `path` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(metrics: DataFrame, path: str) -> None:
    """Write a small summary DataFrame to `path` and log each row."""
    for row in write_table(metrics, path).collect():
        _log.info("%s: %s", path, row.asDict())


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table to compute them once and truncate their lineage.

    Parquet is preferred over `checkpoint()` here because downstream reads benefit from column pruning,
    and Spark plans joins from the actual size instead of an estimate.
    """
    return write_table(rows, new_folder(rows.sparkSession, "stage"))


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate `rows` for side effects by writing to the noop sink."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed.

    Populating the cache up front avoids duplicate work by concurrent readers and gives Spark accurate size statistics.
    """
    rows.persist()
    try:
        force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` (the measured size if `cached`) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
