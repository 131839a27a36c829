"""Base classes for streaming jobs, each with one folder, one checkpoint and idempotent micro-batches.

An `ordered` job requires each user's rows in ascending `seq` order across batches. Kafka guarantees this
for a topic keyed by user, and `tilltrace.streaming.replay` for tables and folders. Order within a batch
does not matter. Late rows are fully processed unless the job sets `allowed_lateness`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilltrace.functions.times import (
    SECOND,
    to_duration_string,
    instant,
    shift_time,
    get_time_bounds,
)
from tilltrace.runtime.scratch import cached
from tilltrace.runtime.session import (
    STATE_STORE_SETTINGS,
    get_target_parallelism,
    temporary_settings,
)
from tilltrace.sources.batch_tables import AppendTable
from tilltrace.sources.tables import RECORDS_SCHEMA


class StreamJob(ABC):
    """A Structured Streaming query and the tables it maintains under `folder`.

    Per-key state belongs in `track` and lives in Spark's state store, so a batch accesses only its own
    keys. Order-dependent logic belongs in `process`, where it runs on a `Timeline`.
    In both cases, a hot key's rows are pre-aggregated or split before they reach a task.
    """

    # The input columns that the job reads.
    columns: tuple[str, ...] = ("*",)

    # Whether the result depends on batches being processed in arrival order.
    ordered = True

    # Spark requires "append" when `get_previous_events` is the only stateful operation.
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def relevant(self) -> Column:
        """Return a predicate for the input rows that can affect the job. Sources may skip all other rows."""
        return F.lit(True)

    def track(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. For aggregations, each batch contains the updated groups."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for one micro-batch from `track`. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's results so far from its outputs."""

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache a micro-batch so it is computed once for all outputs, then process it."""
        # Materializing the cache also commits the state store when a retry finds all outputs already written.
        # Spark disables adaptive query execution for stateful streams, but the nested batch queries need it.
        with cached(batch_df), temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            # A multiplexed batch has the partitions of all its streams, but each output needs only one stream.
            self.process(
                batch_df.coalesce(get_target_parallelism(batch_df.sparkSession)),
                batch_id,
            )

    def start(
        self, stream: DataFrame, every: timedelta = SECOND
    ) -> list[StreamingQuery]:
        """Start or resume the job on `stream`, and return its running queries, upstream ones first."""
        return [self._start(stream, processingTime=to_duration_string(every))]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all new data available in the stream, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    @contextmanager
    def running(self, stream: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the job with a zero trigger interval inside a `with` block, yielding a function that waits for it to catch up.

        Unlike repeated calls to `catch_up`, this loads the job's state only once.
        """
        queries = self.start(stream, every=timedelta(0))

        def process_all_available() -> None:
            for query in queries:
                query.processAllAvailable()

        try:
            yield process_all_available
        finally:
            for query in queries:
                query.stop()

    def _plan(self, stream: DataFrame) -> DataFrame:
        return self.track(stream)

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        writer = (
            self._plan(stream.filter(self.relevant()))
            .writeStream.foreachBatch(self.run_batch)
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        defaults = {
            name: value
            for name, value in STATE_STORE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with temporary_settings(spark, defaults):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.folder}/checkpoint",
            )


class ChainedJob(StreamJob):
    """A job with state under two different grouping keys, which Spark does not support in one query.

    Its own query appends to the staging table `handover`. The downstream job, `follower`, streams from
    that table and produces the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        staging_schema: str,
        downstream_job: StreamJob,
    ) -> None:
        super().__init__(spark, folder)
        self.handover = AppendTable(
            spark, f"{folder}/handover", staging_schema, sparse=True
        )
        self.follower = downstream_job

    def start(
        self, stream: DataFrame, every: timedelta = SECOND
    ) -> list[StreamingQuery]:
        return [
            *super().start(stream, every),
            *self.follower.start(self.handover.stream(), every),
        ]

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.follower.catch_up(self.handover.stream())

    def result(self) -> DataFrame:
        return self.follower.result()


class WatermarkedJob(StreamJob):
    """A job on log records that can bound its state by evicting entries older than `allowed_lateness`.

    Records that arrive behind the watermark may be dropped from the result, so they are saved to the `late` table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_lateness: timedelta | None
    ) -> None:
        super().__init__(spark, folder)
        self.allowed_lateness = allowed_lateness
        self.clock = EventTimeClock(spark, f"{folder}/clock")
        schema = spark.createDataFrame([], RECORDS_SCHEMA).select(*self.columns).schema
        self.late = AppendTable(spark, f"{folder}/late", schema, sparse=True)

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.allowed_lateness is None:
            super().run_batch(batch_df, batch_id)
            return
        with cached(batch_df):
            input_records = batch_df.filter(F.col("arrived").isNotNull()).select(
                "arrived.*"
            )
            watermark = shift_time(
                instant(self.clock.before(batch_id)), -self.allowed_lateness
            )
            self.late.append(input_records.filter(F.col("ts") <= watermark), batch_id)
            self.clock.advance(input_records, batch_id)
            super().run_batch(
                batch_df.filter(F.col("arrived").isNull()).drop("arrived"), batch_id
            )

    def _plan(self, stream: DataFrame) -> DataFrame:
        if self.allowed_lateness is None:
            return self.track(stream)
        transformed = self.track(
            stream.withWatermark("ts", to_duration_string(self.allowed_lateness))
        )
        return transformed.unionByName(
            stream.select(F.struct(*self.columns).alias("arrived")),
            allowMissingColumns=True,
        )


class EventTimeClock:
    """Tracks the maximum event time seen in a stream, for checking deadlines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = AppendTable(spark, path, "ts timestamp")

    def before(self, batch_id: int) -> datetime | None:
        """Return the maximum event time before a batch, or None if no rows have been seen."""
        return get_time_bounds(self.readings.read_latest(batch_id))[1]

    def advance(self, batch_df: DataFrame, batch_id: int) -> datetime | None:
        """Update the maximum event time from a batch's `ts` column and return it."""
        event_times = batch_df.select("ts").unionByName(
            self.readings.read_latest(batch_id)
        )
        self.readings.append(event_times.agg(F.max("ts").alias("ts")), batch_id)
        return self.before(batch_id + 1)
