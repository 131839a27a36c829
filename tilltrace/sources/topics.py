"""Publish/subscribe topics backed by Kafka or a file-based substitute.

Outgoing messages have `topic`, `key` and `value`, plus the originating log message's `source_seq` when they
map one-to-one to log messages. Incoming messages have `topic`, `position` (unique within the topic and
increasing in arrival order), `received_at` and `value`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.runtime.session import get_target_parallelism
from tilltrace.sources.batch_tables import AppendTable
from tilltrace.sources.tables import create_file_stream_reader

_STORAGE_SCHEMA = "source_seq bigint, received_at timestamp, key string, value string"

# Maximum partitions per topic, used to interleave per-partition offsets into a single position.
MAX_PARTITIONS = 1 << 16
_SOURCE_SEQ_HEADER = "source_seq"


class Topics(Protocol):
    """Interface for publishing to and consuming from a set of topics."""

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one batch of messages from the executors."""

    def subscribe(self, *names: str) -> DataFrame:
        """Stream messages from the given topics, starting at the earliest position."""

    def read(self, *names: str) -> DataFrame:
        """Read all messages currently in the given topics as a batch."""


class FolderTopics:
    """Topics stored as Parquet in a folder. Each batch is published exactly once.

    Subscribers receive whole batches. `max_files_per_batch` can split a batch, so use it only for unordered jobs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_files_per_batch: int | None = None
    ) -> None:
        self.max_files_per_batch = max_files_per_batch
        self.table = AppendTable(
            spark, folder, f"{_STORAGE_SCHEMA}, topic string", partition_by=["topic"]
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        timestamped_df = messages.withColumn("received_at", F.current_timestamp())
        self.table.append(
            timestamped_df.coalesce(get_target_parallelism(messages.sparkSession)),
            batch_id,
        )

    def subscribe(self, *names: str) -> DataFrame:
        self.table.create()
        schema = f"{_STORAGE_SCHEMA}, batch bigint, topic string"
        reader = create_file_stream_reader(
            self.table.spark, self.max_files_per_batch
        ).schema(schema)
        return self._incoming(reader.parquet(self.table.path), names)

    def read(self, *names: str) -> DataFrame:
        return self._incoming(self.table.read(), names)

    @staticmethod
    def _incoming(stored_df: DataFrame, names: Sequence[str]) -> DataFrame:
        filtered_df = stored_df.filter(F.col("topic").isin(*names))
        return filtered_df.select(
            "topic", F.col("source_seq").alias("position"), "received_at", "value"
        )


class KafkaTopics:
    """Kafka-backed topics. Requires the `spark-sql-kafka-0-10` package on the classpath.

    Spark's Kafka sink provides at-least-once delivery. Each message has a `source_seq` header that
    subscribers use as its position, so retried batches can be deduplicated. Do not share a topic
    with other producers.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        max_messages_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": brokers, "includeHeaders": "true"}
        self.max_messages_per_batch = max_messages_per_batch

    def send(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_rows(messages).write.format("kafka").options(**self.options).save()

    def subscribe(self, *names: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            subscribe=",".join(names), startingOffsets="earliest", **self.options
        )
        if self.max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch)
        # Set minPartitions so parsing uses all cores even when the topic has few partitions.
        return from_kafka_rows(
            reader.option(
                "minPartitions", self.spark.sparkContext.defaultParallelism
            ).load()
        )

    def read(self, *names: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            subscribe=",".join(names), **self.options
        )
        return from_kafka_rows(reader.load())


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema of Spark's Kafka sink."""
    header = F.struct(
        F.lit(_SOURCE_SEQ_HEADER).alias("key"),
        F.encode(F.col("source_seq").cast("string"), "UTF-8").alias("value"),
    )
    return messages.select(
        "topic",
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.when(F.col("source_seq").isNotNull(), F.array(header)).alias("headers"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to incoming messages.

    Kafka guarantees ordering only within a partition, so a multi-partition log topic must be keyed by user.
    """
    source_seq_headers = F.filter(
        "headers", lambda header: header["key"] == _SOURCE_SEQ_HEADER
    )
    source_seq = F.get(source_seq_headers, 0)["value"].cast("string").try_cast("bigint")
    return kafka_df.select(
        "topic",
        F.coalesce(
            source_seq, F.col("offset") * MAX_PARTITIONS + F.col("partition")
        ).alias("position"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string"),
    )


def as_log_messages(messages: DataFrame) -> DataFrame:
    """Convert incoming log topic messages to the `log_messages` schema."""
    return messages.select(
        F.col("position").alias("seq"), "received_at", F.col("value").alias("raw")
    )


def as_table_feed(messages: DataFrame) -> DataFrame:
    """Convert incoming result topic messages to the `table_feed` schema."""
    return messages.select(
        F.col("position").alias("msg_offset"), "topic", F.col("value").alias("payload")
    )
