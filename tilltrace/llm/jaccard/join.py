"""Find near-duplicate documents by the exact Jaccard similarity of their word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by 64-bit hashes; barring
hash collisions, there are no false negatives. The steps are:

1. Deduplicate identical sets and reduce the rest to their shared tokens (`shingles`).
2. Convert them to count vectors and partition these into cells of bounded size (`blocks`).
3. Search an R-tree of each cell for candidate pairs that may meet the threshold (`rtree`).
4. Verify the candidate pairs against their tokens.

Edge cases: a text with fewer words than the shingle width is a single shingle. A null or blank text has no
shingles and matches nothing, not even other blank texts. Rows that share a `doc_id` are treated as copies of
one document, and rows with a null `doc_id` are ignored. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, map_batches, split_batches_by_size
from tilltrace.llm.jaccard.blocks import (
    assign_blocks,
    find_candidate_pairs,
    assign_grid_cells,
    assign_pivot_cells,
)
from tilltrace.llm.jaccard.shingles import (
    Similarity,
    group_identical_sets,
    build_shared_shingle_profiles,
)
from tilltrace.llm.ragged import from_lists, offsets_to_parent_indices, flag_run_starts
from tilltrace.llm.selection import without_ids
from tilltrace.operators.graphs import connected_components
from tilltrace.operators.joins import top_n_per_group
from tilltrace.runtime.scratch import materialize

DEFAULT_SIMILARITY = Similarity(width=5, percent=80)

# Candidates verified per document before the exhaustive search. Affects performance only, not the result.
N_INITIAL_CANDIDATES = 3


def find_similar_pairs(
    documents: DataFrame, threshold: Similarity = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have `doc_id`, `other_id` and `jaccard`, and identify each set by its lowest `doc_id`. The mapping
    has `doc_id`, `size` and that id as `original`. If only groups are needed, `find_similar_groups` is far cheaper.
    """
    texts = _select_texts(documents)
    shingle_sets = group_identical_sets(texts, threshold.width)
    profiles = build_shared_shingle_profiles(texts, shingle_sets, threshold)
    block_members = assign_blocks(profiles, threshold).withColumn(
        "label", F.col("doc_id")
    )
    return _find_cross_label_links(block_members, profiles, threshold), shingle_sets


def find_similar_groups(
    documents: DataFrame, threshold: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the lowest id in its connected component.

    Avoids enumerating all pairs within a large group of near duplicates. The first pass links each document to
    a few top candidates, which connects such a group in linear time. The second pass is exhaustive, but only
    compares documents that are not yet connected.
    """
    texts = _select_texts(documents)
    shingle_sets = group_identical_sets(texts, threshold.width)
    profiles = build_shared_shingle_profiles(texts, shingle_sets, threshold)
    block_members = assign_blocks(profiles, threshold)

    candidates = find_candidate_pairs(
        assign_pivot_cells(block_members), threshold, best=N_INITIAL_CANDIDATES
    )
    candidates = candidates.groupBy("doc_id", "other_id").agg(
        F.max("promise").alias("promise")
    )
    top_candidates = top_n_per_group(
        candidates, ["doc_id"], [F.desc("promise"), "other_id"], N_INITIAL_CANDIDATES
    )
    initial_roots = _find_component_roots(
        _verify_pairs(top_candidates, profiles, threshold)
    )

    labelled = block_members.join(initial_roots, "doc_id", "left").withColumn(
        "label", F.coalesce("other_id", "doc_id")
    )
    cross_links = _find_cross_label_links(labelled, profiles, threshold)
    groups = _find_component_roots(
        initial_roots.unionByName(cross_links.drop("jaccard"))
    ).withColumnRenamed("doc_id", "original")
    return shingle_sets.join(groups, "original", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("other_id", "original").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate `documents`, keeping the rows with the lowest `doc_id` in each group of near duplicates."""
    duplicates = find_similar_groups(documents, threshold).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return without_ids(documents, duplicates.select("doc_id"))


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in `edges` to the lowest id in its connected component, as `other_id`."""
    components = connected_components(
        edges.select(F.col("doc_id").alias("src"), F.col("other_id").alias("dst"))
    )
    return materialize(components.toDF("doc_id", "other_id"))


def _find_cross_label_links(
    block_members: DataFrame, profiles: DataFrame, threshold: Similarity
) -> DataFrame:
    return _verify_pairs(
        find_candidate_pairs(assign_grid_cells(block_members), threshold)
        .select("doc_id", "other_id")
        .distinct(),
        profiles,
        threshold,
    )


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold: Similarity
) -> DataFrame:
    """Return the `(doc_id, other_id)` pairs that meet the threshold, with their `jaccard` similarity."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_size(
            batches, "tokens", "other_tokens", limit=500_000
        ):
            overlap = _compute_overlap_weights(batch)
            size = batch["size"].to_numpy()
            other_size = batch["other_size"].to_numpy()
            is_similar = threshold.links(overlap, size, other_size)
            ids = {
                name: batch[name].filter(is_similar) for name in ("doc_id", "other_id")
            }
            yield ids | {
                "jaccard": (overlap / (size + other_size - overlap))[is_similar]
            }

    other_profiles = profiles.select("doc_id", "size", "tokens").toDF(
        "other_id", "other_size", "other_tokens"
    )
    paired_profiles = (
        pairs.select("doc_id", "other_id")
        .join(other_profiles, "other_id")
        .join(profiles, "doc_id")
    )
    return map_batches(
        paired_profiles, verify_batches, "doc_id long, other_id long, jaccard double"
    )


def _compute_overlap_weights(pairs: pa.RecordBatch) -> np.ndarray:
    """Sum the weights of the tokens shared by both documents of each pair."""
    (tokens, offsets), (other_tokens, other_offsets) = from_lists(
        pairs["tokens"]
    ), from_lists(pairs["other_tokens"])
    pair_indices = np.concatenate(
        [offsets_to_parent_indices(offsets), offsets_to_parent_indices(other_offsets)]
    )
    all_tokens = np.concatenate([tokens, other_tokens])
    order = np.lexsort((all_tokens, pair_indices))
    shared_indices = order[
        np.flatnonzero(~flag_run_starts(pair_indices[order], all_tokens[order])) - 1
    ]
    weights = from_lists(pairs["weights"])[0]
    return np.bincount(
        pair_indices[shared_indices], weights[shared_indices], minlength=pairs.num_rows
    ).astype(np.int64)
