"""Best-fit-decreasing bin packing over a whole table, in bulk-synchronous supersteps.

Each superstep

1. range-partitions and sorts the pending pieces and the gaps (free capacity) of open sequences by descending size;
2. scans that order to match each piece to its successor: the smallest gap that fits it. Pieces competing for
   the same gap are assigned by rank, and the rest fall back to the next larger gap;
3. opens new sequences for the longest unmatched pieces;
4. updates the gaps.

The maximum pending length roughly halves with each superstep, so the number of supersteps scales with the log of
the capacity rather than with the table size. Only per-partition and per-size counts are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.llm.batches import add_library_to_worker_path
from tilltrace.llm.ragged import flag_run_starts
from tilltrace.runtime.scratch import materialize

Histogram = Mapping[int, int]

# Entries are much smaller than the text rows that the session's partitions are sized for, and their count drops
# with every superstep. Coalesce to about this many entries per task to avoid writing many small files.
ENTRIES_PER_TASK = 20_000


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows into sequences, adding a zero-based `sequence_id` and an `offset` within the sequence.

    Each row occupies `length` positions, and offsets are contiguous from 0. Ties in length are broken by column
    values, so the result is independent of partitioning. Keep rows narrow, because all columns are shuffled.
    Duplicate rows are placed separately. Rows whose length is null or outside 1 to `capacity` get nulls. Existing
    `sequence_id` and `offset` columns are replaced.
    """
    add_library_to_worker_path(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    entries = pieces.select(
        F.struct("*").alias("piece"),
        F.col("length").alias("size"),
        F.lit(None).cast("long").alias("sequence_id"),
    )
    is_packable = F.coalesce(F.col("size").between(1, capacity), F.lit(False))
    placed = reduce(
        DataFrame.unionByName, _run_supersteps(entries.filter(is_packable), capacity)
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece")
    offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    result = placed.withColumn("offset", offset).unionByName(
        entries.filter(~is_packable), allowMissingColumns=True
    )
    return result.select("piece.*", "sequence_id", "offset")


def _run_supersteps(entries: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the pieces placed in each superstep. An entry is either a pending `piece` or the gap of a `sequence_id`."""
    is_piece = F.col("piece").isNotNull()
    is_placed = F.col("sequence_id").isNotNull()
    slots = F.lit(1)
    n_sequences = 0
    n_entries = entries.count()
    while True:
        n_tasks = n_entries // ENTRIES_PER_TASK + 1
        matched = materialize(
            _match_pieces_to_slots(_with_stack_depth(entries, slots, n_tasks)).coalesce(
                n_tasks
            )
        )
        pending, gaps = _collect_size_histograms(
            matched.filter(~is_placed), _compute_remaining_capacity(matched, capacity)
        )
        seeds = _select_seed_pieces(pending, gaps)
        new_sequence_id, n_sequences = _assign_new_sequences(
            seeds, capacity, n_sequences
        )
        assignments = matched.select(
            "piece",
            "size",
            F.coalesce("sequence_id", new_sequence_id).alias("sequence_id"),
        )
        yield assignments.filter(is_piece & is_placed)

        pending -= seeds
        if not pending:
            return
        usable_gaps = _compute_remaining_capacity(assignments, capacity).filter(
            F.col("size") >= min(pending)
        )
        entries = assignments.filter(~is_placed).unionByName(
            usable_gaps, allowMissingColumns=True
        )
        slots = _compute_slot_counts(pending, gaps, capacity)
        n_entries = pending.total() + gaps.total() + seeds.total()


def _with_stack_depth(entries: DataFrame, slots: Column, n_tasks: int) -> DataFrame:
    """Add each entry's `position` in descending size order and the stack `depth` after processing it.

    A gap pushes its `slots` onto the stack and a piece pops one, so each piece gets the smallest free gap that
    fits it. Depth is a prefix sum within each range partition, offset by the net pushes of earlier partitions.
    """

    def compute_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        depth_by_partition = Counter[int]()
        for batch in batches:
            partition_ids = batch["range"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(flag_run_starts(partition_ids)), len(partition_ids)]
            ):
                depth = depth_by_partition[partition_ids[start]] + np.cumsum(
                    batch["pushes"][start:end].to_numpy()
                )
                depth_by_partition[partition_ids[start]] = depth[-1]
                yield batch[start:end].append_column("depth", pa.array(depth))

    sort_keys = [F.desc("size"), F.asc_nulls_last("sequence_id"), "piece"]
    pushes = F.when(F.col("piece").isNull(), slots).otherwise(-1).cast("long")
    partitioned = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "pushes": pushes,
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    output_schema = partitioned.withColumn("depth", F.col("pushes")).schema
    local_depths = materialize(
        partitioned.coalesce(n_tasks).mapInArrow(compute_prefix_sums, output_schema)
    )

    totals = dict(local_depths.groupBy("range").sum("pushes").collect())
    depth_offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    return local_depths.withColumn(
        "depth", F.col("depth") + F.lit(depth_offsets)[F.col("range")]
    )


def _match_pieces_to_slots(entries: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` of the slot it pops, or otherwise its `rank` among unmatched pieces.

    Pushes and pops alternate on each stack level, so a piece matches the preceding row on its level. Each level
    is crossed at most twice per distinct size, which bounds the rows per window partition.
    """
    min_level = F.col("depth") - F.greatest("pushes", F.lit(0)) + 1
    levels = entries.select(
        "*",
        F.posexplode(F.sequence(min_level, min_level + F.abs("pushes") - 1)).alias(
            "slot", "level"
        ),
    )
    prev_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy("position")
    )
    return (
        levels.withColumn("sequence_id", F.coalesce("sequence_id", prev_sequence_id))
        .filter(F.col("slot") == 0)
        .select("piece", "size", "sequence_id", (-F.col("level")).alias("rank"))
    )


def _compute_remaining_capacity(entries: DataFrame, capacity: int) -> DataFrame:
    """Return the remaining capacity (`size`) of each `sequence_id` after subtracting its assigned pieces."""
    is_gap = F.col("piece").isNull()
    available = F.coalesce(F.max(F.when(is_gap, F.col("size"))), F.lit(capacity))
    used = F.sum(F.when(is_gap, 0).otherwise(F.col("size")))
    return (
        entries.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg((available - used).alias("size"))
    )


def _collect_size_histograms(
    pending: DataFrame, gaps: DataFrame
) -> tuple[Counter[int], Counter[int]]:
    """Collect the size histograms of the pending pieces and of the gaps."""
    sizes = pending.select("size", "sequence_id").unionByName(gaps)
    rows = (
        sizes.groupBy("size")
        .agg(F.count("*").alias("n"), F.count("sequence_id").alias("n_gaps"))
        .collect()
    )
    return +Counter({size: n - n_gaps for size, n, n_gaps in rows}), Counter(
        {size: n_gaps for size, _, n_gaps in rows}
    )


def _select_seed_pieces(pending: Histogram, gaps: Histogram) -> Counter[int]:
    """Count, by size, the pieces that start new sequences: those over half the length of the longest pending piece.

    Shorter pieces are deferred to fill the resulting gaps. Pieces that existing gaps could still fit are also deferred.
    """
    max_size = max(pending, default=0)
    candidate_sizes = sorted(size for size in pending if 2 * size > max_size)
    seeds, n_reserved = Counter[int](), 0
    gap_sizes, gap_counts = (
        np.array(list(gaps.items()), dtype=np.int64).reshape(-1, 2).T
    )
    for size in candidate_sizes:
        free_slots = max(int((gap_sizes // size) @ gap_counts) - n_reserved, 0)
        seeds[size] = pending[size] - min(free_slots, pending[size])
        n_reserved += pending[size]
    return +seeds


def _assign_new_sequences(
    seeds: Histogram, capacity: int, n_sequences: int
) -> tuple[Column, int]:
    """Return an expression mapping each seed piece's `rank` to a new sequence id, and the updated sequence count.

    Consecutively ranked pieces can share a sequence if they have the same size class, `capacity // size`.
    """
    size_classes = Counter[int]()
    for size, count in seeds.items():
        size_classes[capacity // size] += count
    sequence_id = F.when(F.lit(False), None)
    first_rank = 0
    for pieces_per_sequence, count in sorted(size_classes.items()):
        index_in_class = F.call_function(
            "div", F.col("rank") - first_rank, F.lit(pieces_per_sequence)
        )
        sequence_id = sequence_id.when(
            F.col("rank") < first_rank + count, n_sequences + index_in_class
        )
        first_rank = first_rank + count
        n_sequences = n_sequences + -(-count // pieces_per_sequence)
    return sequence_id, n_sequences


def _compute_slot_counts(pending: Histogram, gaps: Histogram, capacity: int) -> Column:
    """Return each gap's slot count: the number of pieces guaranteed to fit, capped at the number needed."""
    max_size = max(pending)

    def count_slots(limit: int) -> int:
        return sum(count * min(size // max_size, limit) for size, count in gaps.items())

    slot_limit = bisect_left(range(capacity), sum(pending.values()), key=count_slots)
    return F.greatest(
        F.least(F.floor(F.col("size") / max_size), F.lit(slot_limit)), F.lit(1)
    )
