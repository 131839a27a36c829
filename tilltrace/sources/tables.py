"""Input table readers. Each table is a `<name>.parquet` file or folder, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

MESSAGES_SCHEMA = "seq bigint, received_at timestamp, raw string"

RECORDS_SCHEMA = """
    seq bigint, ts timestamp, action string, log_level string, server_name string,
    user_id bigint, request_id bigint, status string, product_id bigint, cart_action string,
    order_id bigint, order_action string, provider string, amount bigint,
    products array<struct<product_id: bigint, description: string, price: bigint>>,
    cart array<struct<product_id: bigint, quantity: bigint>>,
    query_text string, address string, secret string
"""

FILES_SCHEMA = "path string, modified_at timestamp, content string"
FEED_SCHEMA = "msg_offset bigint, topic string, payload string"
SAMPLES_SCHEMA = "metric string, labels map<string, string>, ts timestamp, value double"
FLOW_STEPS_SCHEMA = "action string, flow string, step int, server_name string"

PANELS_SCHEMA = """
    panel string, dashboard string, metric string, matchers array<struct<label: string, op: string, value: string>>,
    rate_minutes int, lookup_metric string, lookup_labels array<string>, combine string, group_mode string,
    group_labels array<string>, top_k int, thresholds array<double>, bands array<string>
"""


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. By default, each micro-batch reads all new files."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log topic's raw messages, one per row. `seq` gives the arrival order."""
    return _read_parquet(spark, data_dir, "log_messages", MESSAGES_SCHEMA)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed archive of well-formed log records."""
    return _read_parquet(spark, data_dir, "log_records", RECORDS_SCHEMA)


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log dumps, one file per row."""
    return _read_parquet(spark, data_dir, "log_files", FILES_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages of the five result topics."""
    return _read_parquet(spark, data_dir, "table_feed", FEED_SCHEMA)


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scraped infrastructure metrics."""
    return _read_parquet(spark, data_dir, "metric_samples", SAMPLES_SCHEMA)


def read_flow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each known action to its flow, step and server."""
    return _read_parquet(spark, data_dir, "flow_steps", FLOW_STEPS_SCHEMA)


def read_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dashboard panel definitions, one per row."""
    return _read_parquet(spark, data_dir, "dashboard_panels", PANELS_SCHEMA)
