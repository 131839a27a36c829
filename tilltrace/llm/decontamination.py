"""Detect documents that contain an exact or approximate match of a benchmark item.

Texts are compared word by word, ignoring case, whitespace and punctuation. An item of `n` words allows up to
`k = floor(n * error_rate)` word insertions, deletions or substitutions. When it is split into `k + 1` pieces,
at least one piece must be unedited, so exact piece lookups find every candidate match. The window around
each hit is then verified with the bit-parallel edit distance of Myers (1999). Items shorter than
`min_item_words` can occur in clean text by chance, so they must match a whole line with no edits.

The corpus is scanned without a shuffle. A benchmark too large for one task's memory is split into blocks,
with one corpus scan per block.

Edge cases: null and empty texts never match, and items with a null id are ignored. A contaminated document
with a null id is not reported, but is still dropped. Duplicate rows are reported once. Ties within a
document resolve to the earliest match. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, filter_texts, map_texts
from tilltrace.llm.ragged import concat_ranges, flag_run_starts
from tilltrace.llm.words import Words, hash_ngrams
from tilltrace.runtime.scratch import materialize

ERROR_RATE = 0.25
MIN_ITEM_WORDS = 5
BLOCK_BYTES = 16 * 1024 * 1024

# Selects the low hash bits that index the boolean prefilter, which is checked before the binary search.
_PREFILTER_MASK = np.uint64(2**22 - 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best match per `doc_id` and `item_id`, with its word edit distance (`edits`) and `end_word`.

    `end_word` is the one-based position of the last matched word in the document.
    """
    corpus = documents.select("doc_id", "text").dropna()
    schema = "doc_id long, item_id long, edits int, end_word long"
    indexes = _broadcast_block_indexes(
        benchmark, error_rate, min_item_words, block_bytes
    )
    matches = reduce(
        DataFrame.unionByName,
        (
            map_texts(corpus, partial(_find_chunk_matches, index), schema)
            for index in indexes
        ),
    )
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.min(F.struct("edits", "end_word")).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of `documents` that contain a `benchmark` item. Each row is evaluated independently.

    Results are materialized between the blocks of a large benchmark, so a task never holds more than one block.
    """
    for block_id, index in enumerate(
        _broadcast_block_indexes(benchmark, error_rate, min_item_words, block_bytes)
    ):
        documents = filter_texts(
            materialize(documents) if block_id else documents, partial(_is_clean, index)
        )
    return documents


class PieceIndex:
    """Index of benchmark item pieces sorted by hash, plus each item's word hashes for verifying hits."""

    def __init__(self, items: pa.Table, error_rate: float, min_item_words: int) -> None:
        words = Words.normalized(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_numpy()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.lengths = words.lengths()
        self.short = self.lengths < min_item_words
        self.budgets = np.where(
            self.short, 0, np.floor(self.lengths * error_rate).astype(np.int64)
        )

        n_pieces = np.where(self.lengths > 0, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_number = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = piece_number * self.lengths[item_idx] // n_pieces[item_idx]
        widths = (piece_number + 1) * self.lengths[item_idx] // n_pieces[
            item_idx
        ] - starts
        self.widths = np.unique(widths).tolist()
        keys = np.zeros(len(item_idx), dtype=np.uint64)
        for width in self.widths:
            keys[widths == width] = hash_ngrams(self.words, width)[
                (self.offsets[item_idx] + starts)[widths == width]
            ]

        order = np.argsort(keys)
        self.piece_keys = keys[order]
        self.piece_items = item_idx[order]
        self.piece_starts = starts[order]
        self.screen = np.zeros(int(_PREFILTER_MASK) + 1, dtype=bool)
        self.screen[keys & _PREFILTER_MASK] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item id, edit distance, end word) for the best match, if any, in each candidate window."""
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_words = Words.normalized(lines.values)
        words = replace(
            line_words, offsets=line_words.offsets[lines.offsets.to_numpy()]
        )
        hashes = line_words.hashes()
        for text_idx, item_idx, start, end in self._stretches(
            words, *self._hits(hashes, line_words)
        ):
            pattern = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            edits, match_end = find_closest_substring(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if edits <= self.budgets[item_idx]:
                yield text_idx, self.item_ids[
                    item_idx
                ], edits, start + match_end - words.offsets[text_idx]

    def _hits(self, hashes: np.ndarray, lines: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and piece index of every exact hit. Short items must match a whole line."""
        position_arrays = [np.empty(0, dtype=np.int64)]
        piece_arrays = [np.empty(0, dtype=np.int64)]
        for width in self.widths:
            keys = hash_ngrams(hashes, width)
            candidates = np.flatnonzero(self.screen[keys & _PREFILTER_MASK])
            first_match = np.searchsorted(
                self.piece_keys, keys[candidates], side="left"
            )
            counts = (
                np.searchsorted(self.piece_keys, keys[candidates], side="right")
                - first_match
            )
            position_arrays.append(np.repeat(candidates, counts))
            piece_arrays.append(concat_ranges(first_match, counts))
        positions = np.concatenate(position_arrays)
        piece_idx = np.concatenate(piece_arrays)
        item_idx = self.piece_items[piece_idx]
        line_idx = lines.text_at(positions)
        is_whole_line = (lines.offsets[line_idx] == positions) & (
            lines.offsets[line_idx + 1] == positions + self.lengths[item_idx]
        )
        is_valid = is_whole_line | ~self.short[item_idx]
        return positions[is_valid], piece_idx[is_valid]

    def _stretches(
        self, words: Words, positions: np.ndarray, piece_idx: np.ndarray
    ) -> Iterable[tuple[int, int, int, int]]:
        """Merge the word ranges around hits into disjoint candidate windows for each text and item."""
        text_idx = words.text_at(positions)
        item_idx = self.piece_items[piece_idx]
        aligned_starts = positions - self.piece_starts[piece_idx]
        order = np.lexsort((aligned_starts, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(
            aligned_starts - self.budgets[item_idx], words.offsets[text_idx]
        )
        ends = np.minimum(
            aligned_starts + self.lengths[item_idx] + self.budgets[item_idx],
            words.offsets[text_idx + 1],
        )
        is_new_window = flag_run_starts(text_idx, item_idx) | (
            starts > np.roll(ends, 1)
        )
        return zip(
            text_idx[is_new_window],
            item_idx[is_new_window],
            starts[is_new_window],
            ends[np.roll(is_new_window, -1)],
        )


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty `pattern` in `text`.

    One column of the distance matrix is encoded as two bit vectors, marking rows that are one more (`v_pos`)
    or one less (`v_neg`) than the row above. Python's arbitrary-precision integers allow any pattern length.
    """
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1

    v_pos, v_neg = all_rows_mask, 0
    distance = best_distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, start=1):
        match_mask = masks.get(symbol, 0)
        diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal_zero | v_pos)
        h_neg = v_pos & diagonal_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        if distance < best_distance:
            best_distance, best_end = distance, end
        v_pos = (h_neg << 1 | ~(diagonal_zero | h_pos << 1)) & all_rows_mask
        v_neg = h_pos << 1 & diagonal_zero & all_rows_mask
    return best_distance, best_end


def _broadcast_block_indexes(
    benchmark: DataFrame, error_rate: float, min_item_words: int, block_bytes: int
) -> Iterator[Broadcast[PieceIndex]]:
    """Measure the benchmark, split it into blocks of about `block_bytes` and yield a broadcast index for each."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select("item_id", "text").dropna().distinct()
    n_blocks = max(
        ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes),
        1,
    )
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            PieceIndex(block, error_rate, min_item_words)
        )


def _is_clean(index: Broadcast[PieceIndex], texts: pa.Array) -> np.ndarray:
    clean_mask = np.ones(len(texts), dtype=bool)
    clean_mask[[text_idx for text_idx, *_ in index.value.matches(texts)]] = False
    return clean_mask


def _find_chunk_matches(index: Broadcast[PieceIndex], chunk: pa.RecordBatch) -> Columns:
    matches = np.array(
        list(index.value.matches(chunk["text"])), dtype=np.int64
    ).reshape(-1, 4)
    text_idx, item_ids, edits, end_words = matches.T
    return {
        "doc_id": chunk["doc_id"].take(text_idx),
        "item_id": item_ids,
        "edits": edits,
        "end_word": end_words,
    }
