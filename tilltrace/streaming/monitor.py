"""Jobs that publish keyed findings about the raw log stream to a single output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.logins import MAX_ALLOWED_FAILURES, login_failure_windows
from tilltrace.analytics.traces import TRACE_SCHEMA, full_traces
from tilltrace.analytics.traffic import user_counters
from tilltrace.operators.messages import (
    ENVELOPE,
    argument,
    data_without_secrets,
    is_valid_record,
    parse_messages,
    reply_status,
    strictly_redacted_data,
)
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.topics import FolderTopics, Topics
from tilltrace.streaming.findings import FindingsTopic, build_messages
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.logins import (
    OnlineCounts,
    get_closed_sessions,
    build_login_history,
    get_login_states,
)
from tilltrace.streaming.state import multiplex_streams, share_stream, part

OUTPUT_TOPIC = "findings"


def _build_trace_messages(records: DataFrame) -> DataFrame:
    return build_messages(
        full_traces(records),
        F.concat("trace_by", F.lit("_trace")),
        "trace_key",
        F.col("record"),
    )


class TracePublisher(StreamJob):
    """Publishes every record twice, keyed by request and by user, with credentials redacted."""

    columns = ("seq", "raw")
    ordered = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics | None = None,
        topic: str = OUTPUT_TOPIC,
    ) -> None:
        super().__init__(spark, folder)
        self.output = FindingsTopic(
            topics or FolderTopics(spark, f"{folder}/topics"), topic
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return (
            parse_messages(stream)
            .filter(is_valid_record())
            .select(*ENVELOPE, data_without_secrets())
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.send([_build_trace_messages(batch_df)], batch_id)

    def result(self) -> DataFrame:
        """Read and decode all published traces."""
        return self.output.read(TRACE_SCHEMA).select(
            F.substring_index("kind", "_", 1).alias("trace_by"),
            "seq",
            F.col("id").alias("trace_key"),
            "epoch_seconds",
            "action",
            "log_level",
            "server_name",
            "user_id",
            "request_id",
            F.col("data").isNotNull().alias("has_data"),
            "data",
        )


class LogMonitor(StreamJob):
    """Parses each message once and publishes traces, rejections, online counts, sessions, bursts and counters.

    A rejection includes the `seq` and reason but omits the raw text, which could contain a password.
    """

    columns = ("seq", "raw")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics | None = None,
        topic: str = OUTPUT_TOPIC,
    ) -> None:
        super().__init__(spark, folder)
        self.output = FindingsTopic(
            topics or FolderTopics(spark, f"{folder}/topics"), topic
        )
        self.counts = OnlineCounts(spark, f"{folder}/online")

    def track(self, stream: DataFrame) -> DataFrame:
        fields = (
            *ENVELOPE,
            reply_status(),
            argument("cart_action"),
            strictly_redacted_data(),
            "reason",
        )
        messages = share_stream(parse_messages(stream).select(*fields))
        records = messages.filter(is_valid_record())
        bursts = login_failure_windows(records).filter(
            F.col("n_failures") > MAX_ALLOWED_FAILURES
        )
        return multiplex_streams(
            messages=messages,
            counters=user_counters(records),
            bursts=bursts,
            **build_login_history(records),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions, _ = run_concurrently(
            self.spark,
            lambda: get_closed_sessions(batch_df),
            lambda: self.counts.append(
                self.counts.after(get_login_states(batch_df), batch_id), batch_id
            ),
        )
        # Publish the stored count to avoid recomputing it from the batch.
        online_count = self.counts.read_latest(batch_id + 1)
        self.output.send(
            self._findings(batch_df, online_count, sessions, batch_id), batch_id
        )

    @staticmethod
    def _findings(
        batch_df: DataFrame, online_count: DataFrame, sessions: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        messages = part(batch_df, "messages")
        counters = part(batch_df, "counters").unpivot(
            "user_id", ["catalog_views", "cart_adds"], "kind", "n"
        )
        count_payload = F.struct("n", F.lit(batch_id).alias("batch"))
        burst_payload = F.struct("user_id", "window_start", "window_end", "n_failures")
        return [
            _build_trace_messages(messages.filter(is_valid_record())),
            build_messages(
                messages.filter(~is_valid_record()),
                "rejected",
                F.lit(0),
                F.struct("seq", "reason"),
                route_by="seq",
            ),
            build_messages(online_count.toDF("n"), "online", F.lit(0), count_payload),
            build_messages(sessions, "sessions", "user_id", F.struct("*")),
            build_messages(
                part(batch_df, "bursts"), "bursts", "user_id", burst_payload
            ),
            build_messages(
                counters.filter(F.col("n") > 0), F.col("kind"), "user_id", count_payload
            ),
        ]

    def result(self) -> DataFrame:
        """Return one row per `kind` and `id`: the latest value for counts, otherwise the number of findings."""
        # A window is republished whenever it receives another failure.
        per_window = (
            self.output.read("n bigint, batch bigint, window_start string")
            .groupBy("kind", "id", "window_start")
            .agg(F.coalesce(F.max_by("n", "batch"), F.count("*")).alias("n"))
        )
        total = F.sum(F.when(F.isnull("window_start"), F.col("n")).otherwise(1))
        return (
            per_window.groupBy("kind", "id")
            .agg(total.alias("n"))
            .filter(F.col("n") > 0)
        )
