"""Build word shingle sets from documents and reduce them to the shingles shared with other documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tilltrace.llm.batches import Columns, map_texts
from tilltrace.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    flag_run_starts,
    to_lists,
)
from tilltrace.llm.selection import with_ids
from tilltrace.llm.words import Words, hash_ngrams
from tilltrace.operators.joins import attach
from tilltrace.runtime.scratch import materialize

Number = TypeVar("Number", Column, np.ndarray)

# The prefilter samples this multiple of the largest fraction of unshared shingles that a near duplicate can have.
PREFILTER_MARGIN = 1.3


@dataclass(frozen=True)
class Similarity:
    """Two sets of `width`-word shingles are similar if their intersection is at least `percent` of their union."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")

    def links(self, overlap: Number, size: Number, other_size: Number) -> Number:
        """Return whether sets of these sizes with `overlap` shingles in common meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def may_link(self, overlap: Number, size: Number) -> Number:
        """Return whether a set that shares `overlap` shingles could meet the threshold with any other set."""
        return self.links(overlap, size, overlap)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, and their offsets. A short text is a single shingle."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    lengths = words.lengths()
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], dtype=np.int64)
    for ngram_width in np.unique(widths[widths > 0]):
        mask = widths == ngram_width
        ngram_hashes = hash_ngrams(word_hashes, ngram_width).view(np.int64)
        shingles[concat_ranges(offsets[:-1][mask], counts[mask])] = ngram_hashes[
            concat_ranges(words.offsets[:-1][mask], counts[mask])
        ]
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = flag_run_starts(shingles, offsets_to_parent_indices(offsets))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def group_identical_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with its set `size` and, as `original`, the lowest id with an identical set.

    Empty sets are never grouped together.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        digests = [
            xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "fingerprint": digests,
        }

    fingerprints = materialize(
        map_texts(
            documents,
            compute_fingerprints,
            "doc_id long, size long, fingerprint binary",
        ).distinct()
    )
    with_min_id = attach(
        fingerprints,
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
        ["fingerprint"],
    )
    canonical_id = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return materialize(
        with_min_id.select("doc_id", "size", canonical_id.alias("original"))
    )


def build_shared_shingle_profiles(
    documents: DataFrame, shingle_sets: DataFrame, threshold: Similarity
) -> DataFrame:
    """Return `doc_id`, `size`, `tokens` and `weights` for canonical documents that share enough shingles to match.

    Shingles that occur in exactly the same documents are equivalent in every intersection, so they are merged
    into one weighted token. This compresses a duplicated passage to one entry and preserves all overlaps.
    Tokens follow a global order, rarest first; unshared shingles count only towards `size`.
    """
    candidates = materialize(
        _prefilter_candidates(
            documents,
            shingle_sets.filter(F.col("doc_id") == F.col("original")),
            threshold,
        )
    )
    texts = materialize(with_ids(documents, candidates.select("doc_id")).distinct())
    postings = _build_postings(texts, threshold.width)
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.bit_xor(F.xxhash64("doc_id")).alias("token")
    )
    shared_postings = attach(
        postings, shingle_stats.filter(F.col("n_holders") > 1), ["shingle"]
    )
    weighted_tokens = shared_postings.groupBy("doc_id", "n_holders", "token").agg(
        F.count("*").cast("int").alias("weight")
    )
    profiles = weighted_tokens.groupBy("doc_id").agg(
        F.sum("weight").alias("n_shared"),
        F.sort_array(F.collect_list(F.struct("n_holders", "token", "weight"))).alias(
            "entries"
        ),
    )
    return materialize(
        profiles.join(candidates, "doc_id")
        .filter(threshold.may_link(F.col("n_shared"), F.col("size")))
        .select(
            "doc_id",
            "size",
            F.col("entries.token").alias("tokens"),
            F.col("entries.weight").alias("weights"),
        )
    )


def _prefilter_candidates(
    documents: DataFrame, shingle_sets: DataFrame, threshold: Similarity
) -> DataFrame:
    """Return the `doc_id` and `size` of `shingle_sets`, pruning those known to have too many unshared shingles.

    Pruning needs a sample only slightly larger than that limit, so just one range of hash values is shuffled.
    Every document emits all its shingles in that range, so a shingle unique in the sample is globally unique.
    """
    postings = _build_postings(
        documents, threshold.width, PREFILTER_MARGIN * (1 - threshold.percent / 100)
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        shingle_stats.filter(F.col("n_holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unique"))
    )
    max_overlap = F.col("size") - F.coalesce("n_unique", F.lit(0))
    return (
        shingle_sets.join(unique_counts, "doc_id", "left")
        .filter(threshold.may_link(max_overlap, F.col("size")) & (F.col("size") > 0))
        .select("doc_id", "size")
    )


def _build_postings(
    documents: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return one row per `doc_id` and `shingle` whose hash falls in the sampled fraction of the hash space."""

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        is_sampled = (shingles & 0xFFFF) < sample_fraction * 0x10000
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_lists(
                shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
            ),
        }

    shingle_lists = map_texts(
        documents, sample_shingles, "doc_id long, shingles array<long>"
    )
    return shingle_lists.select("doc_id", F.explode("shingles").alias("shingle"))
