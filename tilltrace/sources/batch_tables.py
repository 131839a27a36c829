"""Parquet tables with exactly-once writes per batch id.

A batch is staged under `_pending` and committed by renaming it to `batch=<id>`, so readers never see a partial
batch and retries are idempotent. This requires atomic rename, as streaming checkpoints do.
Nothing is ever overwritten or deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tilltrace.operators.joins import attach, top_n_per_group
from tilltrace.runtime.folders import Location

# Number of batches in one tier that are compacted into a single batch in the next tier.
COMPACT_EVERY = 16
_COMPACTION_TIERS = 4

# The _SUCCESS marker is disabled because the rename is what commits a batch.
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader.

    Set `sparse` when many tasks each produce few rows. The rows are then rebalanced to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        sparse: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.sparse = sparse

    def create(self) -> None:
        """Create the table if it does not exist. Raise `ValueError` if it exists with a different schema."""
        schema_file = Location(self.spark, f"{self.path}/_schema.json")
        if not schema_file.exists():
            pending_path = self._new_pending_path()
            Location(self.spark, pending_path).write_text(self.schema.json())
            Location(self.spark, pending_path).move_to(schema_file)
        elif schema_file.read_text() != self.schema.json():
            raise ValueError(f"{self.path} holds a table with another schema")

    def folder_of(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return Location(self.spark, self.folder_of(batch_id)).exists()

    def batches(self, before: int | None = None) -> list[int]:
        """Return sorted committed batch ids, optionally only those below `before`. Requires a directory listing."""
        names = Location(self.spark, self.path).children()
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int, rows_per_file: int = 0) -> None:
        """Write `rows` as batch `batch_id`, unless it is already committed. New batch ids must be increasing."""
        if self.has(batch_id):
            return
        if not self.has(batch_id - 1) and batch_id < self.next_batch_id():
            raise ValueError(f"batch {batch_id} is out of order for {self.path}")
        rows = rows.select(*self.schema.names).to(self.schema)
        if self.sparse:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        pending_path = self._new_pending_path()
        writer = rows.write.option(_SUCCESS_MARKER, False).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy(*self.partition_by).parquet(pending_path)
        Location(self.spark, pending_path).move_to(
            Location(self.spark, self.folder_of(batch_id))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with ids below `before`."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one with an id below `before`."""
        latest = (
            [before - 1]
            if before and self.has(before - 1)
            else self.batches(before)[-1:]
        )
        return self.read_batches(latest).drop("batch")

    def read_batches(
        self, batch_ids: Sequence[int], partitions: Container[str] | None = None
    ) -> DataFrame:
        """Read the given committed batches, with the batch id in the `batch` column.

        If `partitions` is given, prune the scan to those values of the first partition column.
        """
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        paths = list(map(self.folder_of, batch_ids))
        if partitions is not None:
            paths = [
                f"{batch_dir}/{name}"
                for batch_dir in paths
                for name in Location(self.spark, batch_dir).children()
                if name.partition("=")[2] in partitions
            ]
        if not paths:
            return (
                self.spark.range(1)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream. A committed batch is never split across micro-batches."""
        self.create()
        return self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _new_pending_path(self) -> str:
        return f"{self.path}/_pending/{uuid4().hex}"


class TieredTable:
    """An append-only table that uses tiered compaction to keep reads fast as small batches accumulate.

    Batch ids are contiguous from 0. Every `compact_every` batches in a tier are compacted into one batch in the
    next tier, stored under the id of the last input batch. The directories that cover the table can thus be
    computed from the ids, so neither readers nor the writer need to list it. Earlier snapshots stay readable,
    so a retried batch can see the table as it was `before` that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        spread_by: Sequence[str] = (),
        compact_every: int = COMPACT_EVERY,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spread_by = spread_by or partition_by
        self.compact_every = compact_every
        self.condense = condense
        # Other Parquet readers ignore underscore-prefixed paths, so they do not see compacted rows as duplicates.
        tier_dirs = [
            path,
            *(
                f"{path}/_compacted/tier_{level + 1}"
                for level in range(_COMPACTION_TIERS)
            ),
        ]
        self.tiers = [
            AppendTable(
                spark, tier_dir, schema, partition_by=partition_by, sort_by=sort_by
            )
            for tier_dir in tier_dirs
        ]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` as the next batch, unless it is already committed, then run any compactions that are due."""
        if batch_id and not (
            self.tiers[0].has(batch_id - 1) or self.tiers[0].has(batch_id)
        ):
            raise ValueError(
                f"batch {batch_id} is out of order for {self.tiers[0].path}"
            )
        # Rebalancing hash-partitions on `spread_by` and also splits partitions skewed by a hot key.
        self.tiers[0].append(rows.hint("rebalance", *self.spread_by), batch_id)
        for level, (tier, next_tier) in enumerate(pairwise(self.tiers)):
            span = self.compact_every**level
            if (batch_id + 1) % (span * self.compact_every):
                break
            rows_to_compact = tier.read_batches(
                [batch_id - offset * span for offset in range(self.compact_every)]
            )
            next_tier.append(
                self.condense(rows_to_compact).hint("rebalance", *self.spread_by),
                batch_id,
            )

    def append_unshuffled(self, rows: DataFrame, batch_id: int) -> None:
        """Append without rebalancing, for rows whose partitioning already produces well-sized files."""
        if batch_id == 0 or self.tiers[0].has(batch_id - 1):
            self.tiers[0].append(rows, batch_id)
        # At this point `append` only runs compaction or rejects an out-of-order batch.
        self.append(rows, batch_id)

    def read(
        self, before: int | None = None, partitions: Container[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally only batches below `before` or given values of the first partition column."""
        return self.read_cover(self.cover(before), partitions).drop("batch")

    def added_in(self, batch_id: int) -> DataFrame:
        """Read the rows appended by one committed batch."""
        return self.tiers[0].read_batches([batch_id]).drop("batch")

    def cover(self, before: int | None = None) -> dict[AppendTable, list[int]]:
        """Return, per tier, the ids of the fewest directories that contain each batch below `before` exactly once."""
        ids_by_tier: dict[AppendTable, list[int]] = {}
        last_covered_id = -1
        for level, tier in reversed(list(enumerate(self.tiers))):
            span = self.compact_every**level
            while (before is None or last_covered_id + span < before) and tier.has(
                last_covered_id + span
            ):
                last_covered_id += span
                ids_by_tier.setdefault(tier, []).append(last_covered_id)
        return ids_by_tier

    def read_cover(
        self,
        cover: Mapping[AppendTable, list[int]],
        partitions: Container[str] | None = None,
    ) -> DataFrame:
        """Read the directories in `cover`, with each directory's batch id in the `batch` column."""
        tier_dfs = (
            tier.read_batches(ids, partitions)
            for tier, ids in (cover or {self.tiers[0]: []}).items()
        )
        return reduce(DataFrame.unionByName, tier_dfs)

    def superseded(self) -> list[str]:
        """List the directories no longer needed by reads or retries, which an external retention job can delete."""
        last_batch_id = self.tiers[0].next_batch_id() - 1
        required = self.cover(last_batch_id)
        committed = (
            (tier, batch_id)
            for tier in self.tiers
            for batch_id in tier.batches(last_batch_id)
        )
        return [
            tier.folder_of(batch_id)
            for tier, batch_id in committed
            if batch_id not in required.get(tier, ())
        ]


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a per-batch changelog.

    Write cost is proportional to the changed rows. Files are sorted by `keys`, so put a time column first to enable
    data skipping on it. Use this table as a sink; per-key streaming state belongs in Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.keys = list(keys)
        changelog_schema = StructType.fromDDL(f"{schema}, deleted boolean")
        self.columns = changelog_schema.names[:-1]
        self.changes = TieredTable(
            spark,
            f"{path}/changes",
            changelog_schema,
            partition_by=partition_by,
            sort_by=keys,
            compact_every=compact_every,
            condense=self._newest,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch `before`. Key filters are pushed down to the scan."""
        return self._resolve(before, lambda versions: versions)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only rows matching `keys_df`, whose columns are a subset of the key columns."""
        # A full key has few versions, but a partial key can be hot and skew the join.
        join = DataFrame.join if set(keys_df.columns) == set(self.keys) else attach
        return self._resolve(
            before,
            lambda versions: join(
                versions, keys_df.distinct(), keys_df.columns, "left_semi"
            ),
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Read the rows inserted or updated by a committed batch."""
        return (
            self.changes.added_in(batch_id)
            .filter(~F.col("deleted"))
            .select(*self.columns)
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert `rows`, replacing existing rows with the same keys."""
        self.changes.append(rows.withColumn("deleted", F.lit(False)), batch_id)

    def accumulate(
        self,
        partial_aggs: DataFrame,
        agg_exprs: Mapping[str, Column],
        batch_id: int,
        within: Column | None = None,
    ) -> None:
        """Merge partial aggregates into the stored ones; `agg_exprs` maps each non-key column to its aggregate.

        `within` is a key predicate used for partition pruning. Every row of `partial_aggs` must satisfy it.
        """
        stored_aggs = self.lookup(partial_aggs.select(*self.keys), batch_id)
        combined = partial_aggs.unionByName(
            stored_aggs if within is None else stored_aggs.filter(within)
        )
        self.upsert(
            combined.groupBy(*self.keys).agg(
                *(agg_exprs[name].alias(name) for name in agg_exprs)
            ),
            batch_id,
        )

    def revise(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Replace the table's `old_rows` with `new_rows`, writing only the inserts, updates and tombstones."""
        row_struct = F.struct(*self.columns)
        joined = old_rows.select(*self.keys, row_struct.alias("old")).join(
            new_rows.select(*self.keys, row_struct.alias("new")), self.keys, "full"
        )
        diff = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
        changes = diff.select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("deleted")
        )
        self.changes.append(changes.select("row.*", "deleted"), batch_id)

    def _resolve(
        self, before: int | None, filter_versions: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        ids_by_tier = self.changes.cover(before)
        versions = filter_versions(self.changes.read_cover(ids_by_tier))
        if sum(map(len, ids_by_tier.values())) > 1:
            versions = self._newest(versions)
        return versions.filter(~F.col("deleted")).select(*self.columns)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, self.keys, [F.desc("batch")], 1)
