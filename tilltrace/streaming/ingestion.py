"""Streaming ingestion: raw messages to result topics, and result topics to tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.logins import attempts_and_logouts, time_since_login
from tilltrace.functions.records import failed, is_action
from tilltrace.functions.times import SECOND, floor_time
from tilltrace.operators.joins import anti_join_stored
from tilltrace.operators.messages import (
    DEAD_LETTERS_SCHEMA,
    data_status,
    dead_letters,
    is_valid_record,
    parse_messages,
    rejected_text,
)
from tilltrace.operators.timeline import ARRIVAL_ORDER, Timeline
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable, TieredTable
from tilltrace.sources.result_tables import (
    TABLE_COLUMNS,
    ResultTables,
    decode_rows,
    encode_rows,
    parse_feed,
    split_by_table,
)
from tilltrace.sources.topics import FolderTopics, Topics
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.state import (
    multiplex_streams,
    share_stream,
    part,
    get_previous_events,
)


class _Router(StreamJob):
    """Parses raw messages into rows for the five result tables and writes malformed ones to a dead-letter table."""

    columns = ("seq", "raw")
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA, sparse=True
        )

    def track(self, stream: DataFrame) -> DataFrame:
        status = F.when(is_action("LoginRep"), data_status()).alias("status")
        fields = (
            "seq",
            "ts",
            "action",
            "user_id",
            "request_id",
            status,
            "reason",
            rejected_text(),
        )
        messages = share_stream(parse_messages(stream).select(*fields))
        events = attempts_and_logouts(messages.filter(is_valid_record()))
        previous = get_previous_events(
            events.withColumns({"step": F.lit(0), "pinned": F.col("is_login")})
        )
        return multiplex_streams(
            messages=messages,
            last_logins=previous.filter("pinned").select("user_id", "ts", "seq"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = part(batch_df, "messages")
        records = messages.filter(is_valid_record()).withColumns(
            {"time": floor_time("ts", SECOND), "log": F.col("action")}
        )
        last_logins = part(batch_df, "last_logins").select(
            "user_id", "ts", "seq", F.lit(True).alias("is_login")
        )
        events = attempts_and_logouts(records).unionByName(last_logins)
        tables = {
            "request_trace": records,
            "user_trace": records,
            "online_user": records.filter(is_action("LoginReq")),
            "failed_login": records.filter(is_action("LoginRep") & failed()),
            "users_spend_time_online": time_since_login(
                Timeline.of(events, ["user_id"], ARRIVAL_ORDER)
            ),
        }
        run_concurrently(
            self.spark,
            lambda: self.deliver(tables, batch_id),
            lambda: self.dead_letters.append(dead_letters(messages), batch_id),
        )

    @abstractmethod
    def deliver(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        """Write one micro-batch of each table's rows to the sink."""


class TopicRouter(_Router):
    """Routes the log stream to the five result topics, stored under `folder` by default."""

    def __init__(
        self, spark: SparkSession, folder: str, topics: Topics | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics or FolderTopics(spark, f"{folder}/topics")

    def deliver(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        self.topics.send(encode_rows(tables), batch_id)

    def result(self) -> DataFrame:
        """Read and decode all published messages."""
        return decode_rows(self.topics.read(*TABLE_COLUMNS))


class TableIngest(_Router):
    """Writes the log stream directly to the five result tables, without intermediate topics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = ResultTables(spark, f"{folder}/tables")
        self.tables.create()

    def deliver(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        self.tables.append(tables, batch_id)

    def result(self) -> DataFrame:
        """Return the rows of all five tables."""
        return self.tables.read()


class TableLoader(StreamJob):
    """Appends the five result topics to their tables, deduplicating by offset and quarantining invalid messages."""

    ordered = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = ResultTables(spark, f"{folder}/tables")
        self.tables.create()
        self.offsets = TieredTable(
            spark,
            f"{folder}/offsets",
            "topic string, msg_offset bigint",
            sort_by=["topic", "msg_offset"],
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "topic string, msg_offset bigint, reason string, payload string",
            sparse=True,
        )

    def track(self, stream: DataFrame) -> DataFrame:
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
        return parse_feed(stream).withColumn("payload", rejected_payload)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        topic_filters = [
            *(F.col("topic") == name for name in TABLE_COLUMNS),
            ~F.col("topic").isin(*TABLE_COLUMNS),
        ]
        with cached(
            anti_join_stored(
                batch_df, self.offsets.read(batch_id), "msg_offset", topic_filters
            ).distinct()
        ) as new_rows:
            run_concurrently(
                self.spark,
                lambda: self.tables.append(split_by_table(new_rows), batch_id),
                lambda: self.quarantine.append(
                    new_rows.filter(F.col("reason").isNotNull()), batch_id
                ),
                lambda: self.offsets.append(new_rows, batch_id),
            )

    def result(self) -> DataFrame:
        """Return the rows of all five tables."""
        return self.tables.read()
