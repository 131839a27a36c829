"""Running counts over the raw log stream, stored in tables and published on update."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.traffic import operation_counts
from tilltrace.functions.records import is_action, is_product_view
from tilltrace.functions.times import MINUTE
from tilltrace.operators.joins import attach
from tilltrace.operators.messages import (
    DEAD_LETTERS_SCHEMA,
    argument,
    dead_letters,
    is_valid_record,
    parse_messages,
    rejected_text,
)
from tilltrace.operators.requests import collect_actions, select_operations
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import AppendTable, KeyedTable
from tilltrace.sources.topics import FolderTopics, Topics
from tilltrace.streaming.findings import FindingsTopic, build_messages
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.state import multiplex_streams, share_stream, part

COUNTS_TOPIC = "counts"


class _MessageCounter(StreamJob):
    """Counts matching raw messages in Spark's state store and writes malformed ones to a dead-letter table.

    Each published count includes its `batch` ID so consumers can identify the latest value.
    """

    columns = ("seq", "raw")
    ordered = False

    # Name of the request argument required by the aggregation.
    counted_argument: str

    def __init__(
        self, spark: SparkSession, folder: str, topics: Topics | None, topic: str
    ) -> None:
        super().__init__(spark, folder)
        self.output = FindingsTopic(
            topics or FolderTopics(spark, f"{folder}/topics"), topic
        )
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA, sparse=True
        )

    @abstractmethod
    def is_counted(self) -> Column:
        """Return a predicate that selects the records to count."""

    @abstractmethod
    def count(self, records: DataFrame) -> DataFrame:
        """Aggregate a stream of matching records into running counts."""

    @abstractmethod
    def deliver(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Store and publish the counts updated by a batch."""

    def track(self, stream: DataFrame) -> DataFrame:
        fields = (
            "seq",
            "ts",
            "action",
            "user_id",
            argument(self.counted_argument),
            "reason",
            rejected_text(),
        )
        messages = share_stream(
            parse_messages(stream)
            .select(*fields)
            .filter(self.is_counted() | ~is_valid_record())
        )
        return multiplex_streams(
            counts=self.count(messages.filter(is_valid_record())),
            rejects=dead_letters(messages),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.deliver(
                part(batch_df, "counts").withColumn("batch", F.lit(batch_id)), batch_id
            ),
            lambda: self.dead_letters.append(part(batch_df, "rejects"), batch_id),
        )


class ProductViews(_MessageCounter):
    """Keeps the views per product and user, and the views and distinct viewers per product."""

    counted_argument = "product_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics | None = None,
        topic: str = COUNTS_TOPIC,
    ) -> None:
        super().__init__(spark, folder, topics, topic)
        self.by_product = KeyedTable(
            spark,
            f"{folder}/by_product",
            "product_id bigint, views bigint, viewers bigint",
            ["product_id"],
        )
        self.by_user = KeyedTable(
            spark,
            f"{folder}/by_product_and_user",
            "product_id bigint, user_id bigint, views bigint, last_ts timestamp",
            ["product_id", "user_id"],
        )

    def is_counted(self) -> Column:
        return is_product_view()

    def count(self, records: DataFrame) -> DataFrame:
        """Count views per product and user. Rows with a null `user_id` hold the product totals."""
        views = records.select(
            "product_id",
            "ts",
            F.explode(F.array("user_id", F.lit(None))).alias("user_id"),
        )
        distinct_viewers = (
            records.select("product_id", "user_id")
            .dropDuplicates()
            .select("product_id")
        )
        grouped = views.unionByName(distinct_viewers, allowMissingColumns=True).groupBy(
            "product_id", "user_id"
        )
        return grouped.agg(
            F.count("ts").alias("views"),
            F.count_if(F.isnull("ts")).alias("viewers"),
            F.max("ts").alias("last_ts"),
        )

    def deliver(self, updated_counts: DataFrame, batch_id: int) -> None:
        product_counts = updated_counts.filter(F.isnull("user_id"))
        user_counts = updated_counts.filter(F.isnotnull("user_id"))
        user_payload = F.struct("user_id", "views", "last_ts", "batch")
        messages = [
            build_messages(
                product_counts,
                "product_views",
                "product_id",
                F.struct("views", "viewers", "batch"),
            ),
            build_messages(
                user_counts,
                "product_user_views",
                "product_id",
                user_payload,
                route_by="user_id",
            ),
        ]
        run_concurrently(
            self.spark,
            lambda: self.by_product.upsert(product_counts, batch_id),
            lambda: self.by_user.upsert(user_counts, batch_id),
            lambda: self.output.send(messages, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the counts per product and user, joined with the product totals."""
        product_counts = self.by_product.read().toDF(
            "product_id", "product_views", "product_viewers"
        )
        return attach(self.by_user.read(), product_counts, ["product_id"])


class OperationCounts(_MessageCounter):
    """Maintains counts of page views, purchases and all other operations per event-time `interval`."""

    counted_argument = "order_action"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        flow_steps: DataFrame,
        interval: timedelta = MINUTE,
        topics: Topics | None = None,
        topic: str = COUNTS_TOPIC,
    ) -> None:
        super().__init__(spark, folder, topics, topic)
        self.flow_steps = flow_steps
        self.interval = interval
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, flow string, order_action string, n bigint",
            ["window_start", "flow", "order_action"],
        )

    def is_counted(self) -> Column:
        return is_action(*collect_actions(self.flow_steps.filter(F.col("step") == 0)))

    def count(self, records: DataFrame) -> DataFrame:
        counts = operation_counts(
            select_operations(records, self.flow_steps), self.interval
        )
        return counts.withColumnRenamed("hour_start", "window_start")

    def deliver(self, updated_counts: DataFrame, batch_id: int) -> None:
        value = F.struct(*self.counts.columns, "batch")
        kind = F.concat_ws(
            "/", F.lit("operations"), "flow", F.nullif("order_action", F.lit(""))
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(updated_counts, batch_id),
            lambda: self.output.send(
                [
                    build_messages(
                        updated_counts, kind, F.unix_seconds("window_start"), value
                    )
                ],
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        """Return the operation counts for all windows."""
        return self.counts.read()
