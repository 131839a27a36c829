"""Streaming delivery checks: unanswered requests and duplicate records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilltrace.functions.periods import IntervalSet
from tilltrace.functions.times import (
    MINUTE,
    SECOND,
    instant,
    to_micros,
    micros_between,
    shift_time,
)
from tilltrace.operators.requests import REQUEST_KEY, with_flow
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached, estimate_size_bytes
from tilltrace.runtime.session import get_target_parallelism
from tilltrace.sources.batch_tables import KeyedTable, TieredTable
from tilltrace.sources.tables import RECORDS_SCHEMA
from tilltrace.streaming.job import EventTimeClock, WatermarkedJob, StreamJob
from tilltrace.streaming.state import multiplex_streams, part

# Minimum amount of cached batch data per output file, to avoid writing small files.
MIN_BYTES_PER_FILE = 4 * 1024**2


class RecordDeduplicator(WatermarkedJob):
    """Writes the stream to a table, deduplicating on ids, action and timestamp and keeping the first record.

    The state holds only the lowest `seq` per key. `dropDuplicates` would keep an arbitrary record within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder, allowed_lateness)
        self.records = TieredTable(spark, f"{folder}/records", RECORDS_SCHEMA)

    def track(self, stream: DataFrame) -> DataFrame:
        by_dedup_key = stream.groupBy("request_id", "user_id", "action", "ts")
        return multiplex_streams(
            records=stream,
            firsts=by_dedup_key.agg(F.min("seq").alias("seq")).select("seq"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_first = F.bool_or(F.col("part") == "firsts").over(Window.partitionBy("seq"))
        n_files = min(
            max(1, estimate_size_bytes(batch) // MIN_BYTES_PER_FILE),
            get_target_parallelism(batch.sparkSession),
        )
        # Duplicates are usually rare. Once Spark knows their size, it can broadcast them and avoid a shuffle.
        with cached(
            batch.withColumn("is_first", is_first)
            .filter(~F.col("is_first"))
            .select("seq")
        ) as duplicates:
            deduplicated = part(batch, "records").join(duplicates, "seq", "left_anti")
            self.records.append_unshuffled(deduplicated.coalesce(n_files), batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated records with all their columns."""
        return self.records.read()


class UnansweredRequests(StreamJob):
    """Raises an alarm for each request with no reply within `timeout` of its start, and clears it if one arrives.

    The state per request is its opening record and its earliest and latest reply times, which is nearly always
    sufficient. Stored replies are read only if those two times fall outside the timeout on opposite sides.
    Both tables are sorted by time, and a batch reads only the minutes that it updates or makes overdue.
    """

    columns = ("seq", "ts", "user_id", "request_id", "action", "status")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        flow_steps: DataFrame,
        timeout: timedelta = 30 * SECOND,
    ) -> None:
        super().__init__(spark, folder)
        self.flow_steps = flow_steps
        self.timeout = timeout
        key_schema = "user_id bigint, request_id bigint, flow string"
        self.clock = EventTimeClock(spark, f"{folder}/clock")
        self.replies = TieredTable(
            spark,
            f"{folder}/replies",
            f"{key_schema}, reply_ts timestamp",
            sort_by=["reply_ts"],
        )
        self.unanswered = KeyedTable(
            spark,
            f"{folder}/unanswered",
            f"{key_schema}, seq bigint, ts timestamp, overdue boolean",
            ["ts", *REQUEST_KEY],
        )

    def track(self, stream: DataFrame) -> DataFrame:
        reply_ts = F.when(
            F.col("status").isNotNull() & F.col("flow").isNotNull(), F.col("ts")
        )
        records = with_flow(stream, self.flow_steps, "left").withColumn(
            "reply_ts", reply_ts
        )
        start_seq = F.when(F.col("step") == 0, F.col("seq"))
        requests = (
            records.filter((F.col("step") == 0) | F.col("reply_ts").isNotNull())
            .groupBy(*REQUEST_KEY)
            .agg(
                F.min(start_seq).alias("seq"),
                F.min_by("ts", start_seq).alias("ts"),
                F.min("reply_ts").alias("earliest_reply"),
                F.max("reply_ts").alias("latest_reply"),
            )
        )
        return multiplex_streams(
            records=records.select(*REQUEST_KEY, "ts", "reply_ts"),
            requests=requests.dropna(subset=["seq"]),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updated_requests = part(batch, "requests").drop("reply_ts")
        start_intervals, previous_ts, current_ts, _ = run_concurrently(
            self.spark,
            lambda: IntervalSet.around(updated_requests, "ts", MINUTE),
            lambda: self.clock.before(batch_id),
            lambda: self.clock.advance(batch, batch_id),
            lambda: self.replies.append(batch.dropna(subset=["reply_ts"]), batch_id),
        )
        affected_intervals = start_intervals.including(
            previous_ts and previous_ts - self.timeout, current_ts
        )
        existing = self.unanswered.read(batch_id).filter(affected_intervals.hold("ts"))
        columns = (*REQUEST_KEY, "seq", "ts")
        unchanged = existing.join(updated_requests, list(REQUEST_KEY), "left_anti")
        merged = (
            self._without_reply(updated_requests, batch_id)
            .select(*columns)
            .unionByName(unchanged.select(*columns))
        )
        is_overdue = shift_time("ts", self.timeout) < instant(current_ts)
        self.unanswered.revise(
            existing, merged.withColumn("overdue", is_overdue), batch_id
        )

    def _in_time(self, reply_ts_col: str) -> Column:
        return (
            F.abs(micros_between("ts", reply_ts_col)) <= to_micros(self.timeout)
        ).eqNullSafe(True)

    def _without_reply(self, requests: DataFrame, batch_id: int) -> DataFrame:
        candidates = requests.filter(
            ~self._in_time("earliest_reply") & ~self._in_time("latest_reply")
        )
        ambiguous = candidates.filter(
            F.col("ts").between(F.col("earliest_reply"), F.col("latest_reply"))
        )
        intervals = IntervalSet.around(ambiguous, "ts", MINUTE).widened(
            self.timeout, self.timeout
        )
        if not intervals.stretches:
            return candidates
        replies = self.replies.read(batch_id + 1).filter(intervals.hold("reply_ts"))
        answered = ambiguous.join(replies, list(REQUEST_KEY)).filter(
            self._in_time("reply_ts")
        )
        return candidates.join(answered.select("seq").distinct(), "seq", "left_anti")

    def result(self) -> DataFrame:
        """Return the unanswered requests that have timed out."""
        return self.unanswered.read().filter("overdue").drop("overdue")
