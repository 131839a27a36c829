"""Jobs that ingest a folder of log dumps via `read_dump_text`, which never splits a file across batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.functions.records import INVALID, VALID, failed, succeeded
from tilltrace.operators.messages import (
    is_valid_record,
    parse_messages,
    rejected_text,
    reply_status,
)
from tilltrace.operators.requests import REQUEST_KEY, with_flow
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable, KeyedTable, TieredTable
from tilltrace.sources.dumps import extract_dump_messages
from tilltrace.streaming.job import ChainedJob, StreamJob

_SOURCE_LOCATION_SCHEMA = "path string, line_no bigint"
_REQUEST_KEY_SCHEMA = "user_id bigint, request_id bigint, flow string"


class _Quarantine(AppendTable):
    """Stores malformed dump messages with their file path and line number."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            f"{folder}/quarantine",
            f"{_SOURCE_LOCATION_SCHEMA}, reason string, raw string",
            sparse=True,
        )

    def sift(
        self,
        text_df: DataFrame,
        batch_id: int,
        process_records: Callable[[DataFrame], None],
    ) -> None:
        """Parse a batch of dump text once, quarantine malformed messages, and pass valid ones to `process_records`."""
        fields = (
            "path",
            "line_no",
            "ts",
            "action",
            "user_id",
            "request_id",
            reply_status(),
            "reason",
            rejected_text(),
        )
        with cached(
            parse_messages(extract_dump_messages(text_df)).select(*fields)
        ) as messages:
            run_concurrently(
                self.spark,
                lambda: process_records(messages.filter(is_valid_record())),
                lambda: self.append(messages.filter(~is_valid_record()), batch_id),
            )


class DumpLoader(StreamJob):
    """Validates the messages in log dumps and stores them with their file path and line number."""

    ordered = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = TieredTable(
            spark,
            f"{folder}/records",
            f"{_SOURCE_LOCATION_SCHEMA}, ts timestamp, action string, user_id bigint, request_id bigint",
        )
        self.quarantine = _Quarantine(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.sift(
            batch_df, batch_id, lambda records: self.records.append(records, batch_id)
        )

    def result(self) -> DataFrame:
        """Return all ingested messages. Malformed ones include only their file path and line number."""
        valid_df = self.records.read().withColumn("well_formed", F.lit(True))
        malformed_df = self.quarantine.read().select(
            "path", "line_no", F.lit(False).alias("well_formed")
        )
        messages = valid_df.unionByName(malformed_df, allowMissingColumns=True)
        return messages.select(
            "path", "line_no", "well_formed", "ts", "action", "user_id", "request_id"
        )


class DumpRequests(ChainedJob):
    """Maintains the outcome of each request, even when its records span multiple files.

    This query computes partial aggregates per request and file; a downstream query merges them.
    """

    ordered = False

    def __init__(self, spark: SparkSession, folder: str, flow_steps: DataFrame) -> None:
        partial_aggregates_schema = (
            f"{_REQUEST_KEY_SCHEMA}, n_records bigint, steps array<int>, first_ts timestamp, last_ts timestamp,"
            " failed boolean, succeeded boolean"
        )
        super().__init__(
            spark,
            folder,
            partial_aggregates_schema,
            _RequestTotals(spark, f"{folder}/totals"),
        )
        self.flow_steps = flow_steps
        self.quarantine = _Quarantine(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.sift(
            batch_df,
            batch_id,
            lambda records: self.handover.append(self._shares(records), batch_id),
        )

    def _shares(self, records: DataFrame) -> DataFrame:
        by_request_and_file = with_flow(records, self.flow_steps).groupBy(
            *REQUEST_KEY, "path"
        )
        return by_request_and_file.agg(
            F.count("*").alias("n_records"),
            F.collect_set("step").alias("steps"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.bool_or(failed()).alias("failed"),
            F.bool_or(succeeded()).alias("succeeded"),
        )


class _RequestTotals(StreamJob):
    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.requests = KeyedTable(
            spark,
            f"{folder}/requests",
            f"{_REQUEST_KEY_SCHEMA}, n_records bigint, n_steps bigint, n_files bigint, first_ts timestamp, last_ts timestamp,"
            " status string",
            REQUEST_KEY,
        )

    def track(self, stream: DataFrame) -> DataFrame:
        is_first_element = F.col("place") == 0
        steps = stream.select("*", F.posexplode("steps").alias("place", "step"))
        return steps.groupBy(*REQUEST_KEY).agg(
            F.sum(F.when(is_first_element, F.col("n_records"))).alias("n_records"),
            F.size(F.collect_set("step")).alias("n_steps"),
            F.count_if(is_first_element).alias("n_files"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.when(F.bool_or("failed"), INVALID)
            .when(F.bool_or("succeeded"), VALID)
            .alias("status"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.requests.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the current aggregates for all requests."""
        return self.requests.read()
