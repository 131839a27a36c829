"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task sorts one shard
along every dimension and searches those lists for one block; the per-shard results are then merged per query.
Queries scan the lists in batches so candidates are scored in one matrix product, but each terminates independently.

Edge cases: rows with a null ID, vector or vector component are ignored. Shorter vectors are zero-padded.
Duplicate IDs are deduplicated by keeping the lexicographically smallest vector. Ties are broken by ascending
`vec_id`. Scores that overflow are clamped to the int64 range. Other columns are never read.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import add_library_to_worker_path
from tilltrace.llm.ragged import from_lists
from tilltrace.operators.joins import top_n_per_group

SHARD_COMPONENTS = 2_000_000
BLOCK_COMPONENTS = 4_000_000

# Maximum number of scores a task holds in memory at once, at 8 bytes each.
MAX_SCORES = 2_000_000

# Integer sums below this limit are exact in float64, with a margin for error in estimating their magnitude.
_MAX_EXACT_DOUBLE = 2.0**52

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Non-finite components become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and an integer `vector`. A query never matches the vector with its own ID.
    """
    spark = vectors.sparkSession
    add_library_to_worker_path(spark)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(
        ceil(_count_components(vectors) / shard_components),
        spark.sparkContext.defaultParallelism,
    )
    n_blocks = max(ceil(_count_components(queries) / BLOCK_COMPONENTS), 1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    shards = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    hits = shards.cogroup(blocks).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class Hits(NamedTuple):
    """Search results as parallel arrays of `query` index, `row` index and `score`."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def merged(self, other: Hits, k: int) -> Hits:
        """Merge with `other` and return the top `k` hits per query, sorted by query and rank."""
        query, row, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((row, ~score, query))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return Hits(query[top_idx], row[top_idx], score[top_idx])

    def kth_scores(self, n_queries: int, k: int) -> np.ndarray:
        """Return the minimum score required to enter each query's top `k`. Hits must already be merged."""
        counts = np.bincount(self.query, minlength=n_queries)
        min_scores = np.full(n_queries, _LONG.min)
        min_scores[counts == k] = self.score[np.cumsum(counts)[counts == k] - 1]
        return min_scores


class SortedLists:
    """Row indices of an integer matrix, sorted ascending along each dimension. Requires at least one dimension."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        self.lists = np.argsort(matrix.T, axis=1).astype(np.int32)
        self.magnitudes = np.abs(matrix.astype(float)).max(axis=0)

    def search(self, queries: np.ndarray, k: int) -> tuple[Hits, int]:
        """Return the top `k` rows for each query and the number of query-row pairs scored.

        Each list is scanned in doubling strides from the ends that score highest for an active query. The
        vector of last-read values gives an upper bound on the score of any unseen row, so a query terminates
        once that bound is below its kth score. Equality is not enough, as a lower row index would win the tie.
        """
        hits = Hits(*np.empty((3, 0), dtype=np.int64))
        min_scores = np.full(len(queries), _LONG.min)
        unseen = np.ones(len(self.matrix), dtype=bool)
        active_idx = np.arange(len(queries))
        depth = n_scored = 0
        while len(active_idx) and unseen.any():
            active_queries = queries[active_idx]
            stride = slice(depth, 2 * depth + k)
            lowest = self.lists[:, stride]
            highest = self.lists[:, ::-1][:, stride]
            scanned = np.concatenate(
                [
                    lowest[(active_queries < 0).any(axis=0)],
                    highest[(active_queries >= 0).any(axis=0)],
                ]
            )
            new_rows = np.unique(scanned[unseen[scanned]])
            unseen[new_rows] = False

            scores = self._scores(active_queries, self.matrix[new_rows])
            query_idx, row_idx = _select_top_k_candidates(
                scores, min_scores[active_idx], k
            )
            hits = hits.merged(
                Hits(
                    active_idx[query_idx], new_rows[row_idx], scores[query_idx, row_idx]
                ),
                k,
            )
            min_scores = hits.kth_scores(len(queries), k)
            active_idx = active_idx[
                self._bounds(active_queries, lowest[:, -1], highest[:, -1])
                >= min_scores[active_idx]
            ]
            depth = stride.stop
            n_scored = n_scored + scores.size
        return hits, n_scored

    def _scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        dtype = self._exact_type(queries)
        return _as_long(queries.astype(dtype) @ vectors.astype(dtype).T)

    def _bounds(
        self, queries: np.ndarray, low_rows: np.ndarray, high_rows: np.ndarray
    ) -> np.ndarray:
        dimensions = np.arange(queries.shape[1])
        dtype = self._exact_type(queries)
        last_read = np.where(
            queries < 0,
            self.matrix[low_rows, dimensions],
            self.matrix[high_rows, dimensions],
        )
        return _as_long((queries.astype(dtype) * last_read.astype(dtype)).sum(axis=1))

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every partial sum of a score exactly."""
        max_magnitude = (np.abs(queries.astype(float)) @ self.magnitudes).max()
        return (
            float
            if max_magnitude < _MAX_EXACT_DOUBLE
            else np.int64 if max_magnitude < _LONG.max / 2 else object
        )


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k_candidates(
    scores: np.ndarray, needed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores that meet its minimum in `needed`. Lower indices win ties."""
    selected = scores >= needed[:, None]
    over_limit = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    if len(over_limit):
        row_scores = scores[over_limit]
        kth_scores = np.partition(row_scores, -k, axis=1)[:, -k, None]
        above = row_scores > kth_scores
        tied = row_scores == kth_scores
        selected[over_limit] = above | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
        )
    return np.divmod(np.flatnonzero(selected), scores.shape[1])


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's top vectors in the shard, fetching `k + 1` to allow for dropping a self-match."""
    if not shard.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    vec_ids, matrix = _to_sorted_matrix(shard)
    query_ids, queries = _to_sorted_matrix(block)
    n_dims = min(matrix.shape[1], queries.shape[1])
    batch_size = max(MAX_SCORES // len(vec_ids), 1)
    index = SortedLists(matrix[:, :n_dims])
    results = []
    for start in range(0, len(queries), batch_size):
        hits, _ = index.search(queries[start : start + batch_size, :n_dims], k + 1)
        hit_query_ids = query_ids[start + hits.query]
        hit_vec_ids = vec_ids[hits.row]
        results.append(
            pa.table(
                [hit_query_ids, hit_vec_ids, hits.score], schema=_HITS_SCHEMA
            ).filter(hit_query_ids != hit_vec_ids)
        )
    return pa.concat_tables(results)


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs in ascending order and their vectors as rows of a zero-padded matrix."""
    table = table.sort_by("vec_id")
    values, offsets = from_lists(table["vector"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((table.num_rows, lengths.max(initial=1)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _count_components(rows: DataFrame) -> int:
    """Return the number of elements in the zero-padded matrix of all `rows`."""
    return rows.agg(F.count("*") * F.max(F.size("vector"))).first()[0] or 0


def _partition_and_replicate(
    rows: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each ID to a hash partition and replicate it for every partition on the other side of the cogroup.

    Rows are deduplicated by ID first, so a frequently repeated ID cannot skew its partition.
    """
    deduplicated = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    partitioned = deduplicated.withColumn(
        partition_column, F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int")
    )
    return partitioned.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
