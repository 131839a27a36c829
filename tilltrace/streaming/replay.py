"""Replay stored tables and directories through an incremental job in arrival order.

Spark's file source forms micro-batches by file count and age, regardless of row order. Rows are therefore first
range-partitioned by position into consecutive loads, which are moved into the job's landing zone one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tilltrace.functions.columns import as_column
from tilltrace.functions.times import SECOND
from tilltrace.operators.slices import search_sorted
from tilltrace.runtime.folders import Location
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable
from tilltrace.streaming.job import StreamJob

# A micro-batch is cached while its outputs are written, so its size scales with the cluster.
ROWS_PER_CORE = 2_000_000


def _compute_load_boundaries(
    df: DataFrame, position: Column, n_loads: int
) -> tuple[list[int], int]:
    """Return the positions that split `df` into `n_loads` roughly equal loads, and the total row count."""
    quantiles = F.percentile_approx(
        position, [i / n_loads for i in range(n_loads)], 50 * n_loads
    )
    start_positions, n_rows = df.agg(quantiles, F.count("*")).first()
    return (start_positions or [])[1:], n_rows


def split_into_loads(
    df: DataFrame, position: Column | str = "seq", n_loads: int = 3
) -> Iterator[DataFrame]:
    """Split `df` into consecutive ranges of `position`, which must be non-null."""
    position = as_column(position)
    boundaries, _ = _compute_load_boundaries(df, position, n_loads)
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        load = df if lower_bound is None else df.filter(position >= lower_bound)
        yield load if upper_bound is None else load.filter(position < upper_bound)


class LandingZone:
    """A job's streaming input directory and the batches staged for it."""

    def __init__(self, job: StreamJob, input_schema: str | StructType) -> None:
        self.job = job
        self.path = f"{job.folder}/replay/inbox"
        self.schema = (
            job.spark.createDataFrame([], input_schema).select(*job.columns).schema
        )
        staging_schema = StructType(
            [*self.schema.fields, StructField("load", IntegerType())]
        )
        self.staged = AppendTable(
            job.spark,
            f"{job.folder}/replay/staged",
            staging_schema,
            partition_by=["load"],
        )
        Location(job.spark, self.path).make_folder()

    def stream(self) -> DataFrame:
        """Read the landing zone as a stream. Loads are moved in atomically, so none is split across micro-batches."""
        return self.job.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stage(
        self,
        batch: DataFrame,
        batch_id: int,
        position: Column,
        min_loads: int,
        max_rows: int | None = None,
    ) -> None:
        """Stage the relevant rows as at least `min_loads` loads of up to about `max_rows` rows, one file per core."""
        if self.staged.has(batch_id):
            return
        df = batch.filter(self.job.relevant())
        n_cores = self.job.spark.sparkContext.defaultParallelism
        boundaries, n_rows = _compute_load_boundaries(df, position, min_loads)
        n_loads = max(
            min_loads, math.ceil(n_rows / (max_rows or ROWS_PER_CORE * n_cores))
        )
        if n_loads > min_loads:
            boundaries, _ = _compute_load_boundaries(df, position, n_loads)
        load_id = (
            search_sorted(position, F.lit(boundaries), len(boundaries))
            if boundaries
            else F.lit(0)
        )
        self.staged.append(
            df.withColumn("load", load_id),
            batch_id,
            rows_per_file=math.ceil(n_rows / n_loads / n_cores),
        )

    def admit(self, batch_id: int, between_loads: Callable[[], None]) -> None:
        """Move a batch's staged loads into the landing zone in order."""
        spark = self.job.spark
        batch_dir = self.staged.folder_of(batch_id)
        partition_names = (
            name
            for name in Location(spark, batch_dir).children()
            if name.startswith("load=")
        )
        for i, load_id in enumerate(
            sorted(int(name.removeprefix("load=")) for name in partition_names)
        ):
            if i:
                between_loads()
            Location(spark, f"{batch_dir}/load={load_id}").move_to(
                Location(spark, f"{self.path}/load-{batch_id}-{load_id}")
            )

    def drain(self) -> None:
        """Run the job over all landed and staged data, one load per micro-batch, and then stop it."""
        with self.job.running(self.stream()) as process_available:
            process_available()
            for batch_id in self.staged.batches():
                self.admit(batch_id, process_available)
            process_available()


def replay(
    job: StreamJob, df: DataFrame, position: Column | str = "seq", min_batches: int = 2
) -> DataFrame:
    """Stream all of `df` through `job` by ascending `position`, and return the job's result.

    An interrupted replay is safe to rerun.
    """
    landing_zone = LandingZone(job, df.schema)
    landing_zone.stage(df, 0, as_column(position), min_batches)
    landing_zone.drain()
    return job.result()


class SequenceRebatcher(StreamJob):
    """Rebatches a file stream for `job` by `seq` range instead of at file boundaries.

    Each input batch contains all new files, so their rows may interleave in any way. A batch that starts at or
    before an earlier batch's highest `seq` fails the job. `convert` optionally maps each batch to `schema` first.
    """

    def __init__(
        self,
        job: StreamJob,
        schema: str,
        convert: Callable[[DataFrame, int], DataFrame] | None = None,
        max_rows: int | None = None,
    ) -> None:
        super().__init__(job.spark, f"{job.folder}/relay")
        self.job = job
        self.convert = convert
        self.max_rows = max_rows
        self.inbox = LandingZone(job, schema)
        self.ends = AppendTable(job.spark, f"{self.folder}/ends", "seq bigint")
        self._running: list[StreamingQuery] = []

    def start(
        self, stream: DataFrame, every: timedelta = SECOND
    ) -> list[StreamingQuery]:
        self.inbox.drain()
        self._running = self.job.start(self.inbox.stream(), every)
        return [*super().start(stream, every), *self._running]

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.inbox.drain()

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.convert is None:
            self.process(batch, batch_id)
        else:
            with cached(batch):
                super().run_batch(self.convert(batch, batch_id), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        high_water_mark = self.ends.read_latest(batch_id)
        (min_seq,), (previous_max_seq,) = (
            batch.agg(F.min("seq")).first(),
            high_water_mark.agg(F.max("seq")).first(),
        )
        if (
            min_seq is not None
            and previous_max_seq is not None
            and min_seq <= previous_max_seq
        ):
            raise ValueError(
                f"the files are out of order: seq {min_seq} came after {previous_max_seq}; replay them into a new folder"
            )
        self.inbox.stage(batch, batch_id, F.col("seq"), 1, self.max_rows)
        self.ends.append(
            batch.select("seq")
            .unionByName(high_water_mark)
            .agg(F.max("seq").alias("seq")),
            batch_id,
        )
        if self._running:
            self.inbox.admit(batch_id, self._running[0].processAllAvailable)

    def result(self) -> DataFrame:
        return self.job.result()
