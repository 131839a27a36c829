"""Spark session configuration for the CLI.

These settings affect only performance, not results, so the library works with any session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Defaults for every streaming job, unless the session overrides them. RocksDB keeps state on disk
# rather than on the heap, and changelog checkpointing uploads only the changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Micro-batches are cached for only seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Every micro-batch runs the same few dozen plans; cache their generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each streaming query run gets its own class loader and recompiles everything.
    "spark.sql.artifact.isolation.enabled": "false",
    # Plan descriptions are regenerated after every AQE step, so keep them simple.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each expression would dominate micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_source: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Open a file source, using `defaults` for any listing and splitting settings not set in `spark`.

    A file source reads its session's configuration on every batch, long after `temporary_settings` would have
    exited. It is therefore opened in a separate session and exposed to `spark` through a global temp view,
    leaving the settings of `spark` unchanged.
    """
    source_session = spark.newSession()
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - source_session.conf.getAll.items():
        # Spark rejects changes to application-wide settings, which both sessions share anyway.
        with suppress(AnalysisException):
            source_session.conf.set(name, value)
    view_name = f"source_{uuid4().hex}"
    read_source(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a stage that processes a whole table or batch."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `master`, or on the `spark-submit` master. `settings` override the defaults."""
    settings = dict(settings or {})
    builder = SparkSession.builder.appName("tilltrace").config(map=SETTINGS | settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        local_settings = {
            "spark.sql.shuffle.partitions": num_cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
            # Logs are highly compressible, so even one megabyte is worth splitting across several cores.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # A checksum file per state file doubles the number of files that a batch creates.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # On a local disk the default manager spawns a shell process for every rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
        for name, value in local_settings.items():
            if not spark.sparkContext.getConf().contains(name):
                spark.conf.set(name, value)
    return spark
