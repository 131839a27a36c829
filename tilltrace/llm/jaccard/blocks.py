"""Distribute the R-tree search across the cluster without missing any similar pair.

Similar sets must share a token that is among the rarest few in both (the prefix filter of Chaudhuri et al.,
2006), so sets sharing a prefix token form a *block*. Blocks are partitioned into *cells* of bounded size, and
each task builds R-trees over its cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, map_batches, split_batches_by_size
from tilltrace.llm.jaccard.rtree import CountTree, PointSet
from tilltrace.llm.jaccard.shingles import Similarity
from tilltrace.llm.ragged import (
    from_lists,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tilltrace.operators.joins import attach
from tilltrace.runtime.scratch import materialize

N_GROUPS = 32

# Average number of points per tile, and per side (probe or indexed) of a cell in the full grid.
TILE_POINTS = 32
GRID_POINTS = 512


def assign_blocks(profiles: DataFrame, threshold: Similarity) -> DataFrame:
    """Return one row per `block` and member `doc_id`, with the set's `size` and count vector (`counts`).

    Each pair is searched for in the block of its rarest shared token, so a vector counts only the block's token
    and those after it. Every member probes for smaller sets, but only those that could be the smaller side of a
    pair are `indexed`. The smallest indexed member is the `pivot`. `n_members` is an upper bound on block size.
    """

    def build_points(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _build_block_points(chunk, threshold)
            for chunk in split_batches_by_size(batches, "tokens", limit=50_000)
        )

    members = map_batches(
        profiles,
        build_points,
        "block long, doc_id long, size long, indexed boolean, counts array<int>",
    )
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("n_members"),
        F.min(F.when(F.col("indexed"), F.struct("size", "doc_id"))).alias("least"),
    )
    max_overlap = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return materialize(
        attach(members, block_stats.filter(F.col("n_members") > 1), ["block"])
        .filter(threshold.links(max_overlap, F.col("size"), F.col("least.size")))
        .select(
            *members.columns,
            "n_members",
            (F.col("doc_id") == F.col("least.doc_id")).alias("pivot"),
        )
    )


def assign_pivot_cells(members: DataFrame) -> DataFrame:
    """Assign each member to a cell with its block's pivot and a few other members. Linear cost, but not exhaustive."""
    n_tiles = F.ceil(F.col("n_members") / TILE_POINTS)
    tile = F.explode(
        F.when(F.col("pivot"), _all_buckets(n_tiles)).otherwise(
            F.array(_hash_bucket(n_tiles))
        )
    )
    return members.withColumn("tile", tile).withColumns(
        {
            "cell": F.xxhash64("block", "tile"),
            "label": F.col("doc_id"),
            "probes": F.lit(True),
        }
    )


def assign_grid_cells(members: DataFrame) -> DataFrame:
    """Assign cells that pair each member with every indexed member of its block that has a different `label`.

    Members with the block's most common label are never compared with each other, so an already connected
    duplicate cluster needs no internal comparisons, however large. Minority members probe all indexed members
    and are probed by the majority.
    """
    label_counts = members.groupBy("block", "label").agg(
        F.count("*").alias("n"), F.count_if("indexed").alias("n_indexed")
    )
    block_stats = label_counts.groupBy("block").agg(
        F.max(F.struct("n", "n_indexed", "label")).alias("majority"),
        F.sum("n").alias("n"),
        F.sum("n_indexed").alias("n_indexed"),
    )
    mixed_blocks = attach(
        members, block_stats.filter(F.col("n") > F.col("majority.n")), ["block"]
    )
    is_minority = F.col("label") != F.col("majority.label")
    indexed = F.col("indexed")
    n_majority = F.col("majority.n")
    n_indexed = F.col("n_indexed")
    assignments = F.concat(
        _grid_cell_assignments(
            "outsiders", is_minority, F.col("n") - n_majority, indexed, n_indexed
        ),
        _grid_cell_assignments(
            "majority",
            ~is_minority,
            n_majority,
            indexed & is_minority,
            n_indexed - F.col("majority.n_indexed"),
        ),
    )
    return mixed_blocks.select(
        "doc_id", "size", "counts", "label", F.inline(assignments)
    ).withColumn("indexed", ~F.col("probes"))


def find_candidate_pairs(
    cells: DataFrame, threshold: Similarity, best: int | None = None
) -> DataFrame:
    """Return the pairs of `doc_id` and a smaller set `other_id` in each cell that survive R-tree pruning.

    The result may contain duplicates. `promise` ranks pairs by their similarity upper bound. If `best` is set,
    only each document's top `best` candidates per batch of cells are returned.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_cells(batches):
            yield from _search_cells(batch, threshold, best)

    partitioned = cells.select(
        "cell", "doc_id", "size", "label", "probes", "indexed", "counts"
    ).repartition("cell")
    return map_batches(
        partitioned.sortWithinPartitions("cell"),
        search_partition,
        "doc_id long, other_id long, promise double",
    )


def _build_block_points(profiles: pa.RecordBatch, threshold: Similarity) -> Columns:
    (tokens, offsets), (weights, _) = from_lists(profiles["tokens"]), from_lists(
        profiles["weights"]
    )
    parent_idx = offsets_to_parent_indices(offsets)
    sizes = profiles["size"].to_numpy()[parent_idx]
    ends = offsets[1:][parent_idx]
    cumulative_weights = lengths_to_offsets(weights)
    suffix_weights = cumulative_weights[ends] - cumulative_weights[:-1]
    prefix_idx = np.flatnonzero(threshold.may_link(suffix_weights, sizes))

    cumulative_counts = np.zeros((len(tokens) + 1, N_GROUPS), dtype=np.int64)
    cumulative_counts[np.arange(1, len(tokens) + 1), tokens % N_GROUPS] = weights
    np.cumsum(cumulative_counts, axis=0, out=cumulative_counts)
    return {
        "block": tokens[prefix_idx],
        "doc_id": profiles["doc_id"].take(parent_idx[prefix_idx]),
        "size": sizes[prefix_idx],
        "indexed": threshold.links(suffix_weights, sizes, sizes)[prefix_idx],
        "counts": matrix_to_lists(
            cumulative_counts[ends[prefix_idx]] - cumulative_counts[prefix_idx]
        ),
    }


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("block", "doc_id"), n_buckets)


def _all_buckets(n_buckets: Column) -> Column:
    return F.sequence(F.lit(0), n_buckets - 1)


def _grid_cell_assignments(
    name: str, is_probe: Column, n_probes: Column, indexed: Column, n_indexed: Column
) -> Column:
    """Return a member's `(cell, probes)` assignments in a grid of probe rows by indexed columns."""
    n_rows = F.ceil(n_probes / GRID_POINTS)
    n_columns = F.ceil(n_indexed / GRID_POINTS)

    def assign_cell(row: Column, column: Column, probes: bool) -> Column:
        return F.struct(
            F.xxhash64("block", F.lit(name), row, column).alias("cell"),
            F.lit(probes).alias("probes"),
        )

    probe_cells = F.transform(
        _all_buckets(n_columns),
        lambda column: assign_cell(_hash_bucket(n_rows), column, True),
    )
    indexed_cells = F.transform(
        _all_buckets(n_rows),
        lambda row: assign_cell(row, _hash_bucket(n_columns), False),
    )
    return F.concat(
        F.when(is_probe & (n_indexed > 0), probe_cells).otherwise(F.array()),
        F.when(indexed & (n_probes > 0), indexed_cells).otherwise(F.array()),
    )


def _align_batches_to_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no cell spans two batches. The input must be sorted by cell."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        split_idx = int(np.searchsorted(cells, cells[-1])) if buffer else 0
        if split_idx:
            yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
            buffer = []
        buffer.append(batch.slice(split_idx))
    if buffer:
        yield pa.concat_batches(buffer)


def _search_cells(
    batch: pa.RecordBatch, threshold: Similarity, best: int | None
) -> Iterator[Columns]:
    sizes = batch["size"].to_numpy()
    documents, ranks = np.unique(
        np.column_stack([sizes, batch["doc_id"].to_numpy()]),
        axis=0,
        return_inverse=True,
    )
    counts = from_lists(batch["counts"])[0].reshape(-1, N_GROUPS)
    points = PointSet(
        counts,
        sizes,
        batch["cell"].to_numpy(),
        batch["label"].to_numpy(),
        ranks.ravel(),
    )
    probes, indexed = (
        points.take(batch[flag_col].to_numpy(zero_copy_only=False))
        for flag_col in ("probes", "indexed")
    )

    for probe_idx, point_idx, max_overlap in CountTree(indexed).search(
        probes, threshold
    ):
        pair_keys, pair_idx = np.unique(
            probes.place[probe_idx] * len(documents) + indexed.place[point_idx],
            return_inverse=True,
        )
        scores = np.zeros(len(pair_keys))
        np.maximum.at(
            scores,
            pair_idx,
            max_overlap / (probes.size[probe_idx] + indexed.size[point_idx]),
        )
        larger, smaller = np.divmod(pair_keys, len(documents))
        if best is not None:
            top_idx = np.lexsort((-scores, larger))[
                np.arange(len(pair_keys)) - np.searchsorted(larger, larger) < best
            ]
            larger = larger[top_idx]
            smaller = smaller[top_idx]
            scores = scores[top_idx]
        yield {
            "doc_id": documents[larger, 1],
            "other_id": documents[smaller, 1],
            "promise": scores,
        }
