"""Tokenize documents and split the token ids into pieces that each fit in a training sequence.

Ids are stored as binary, four little-endian bytes each, matching the layout that training code memory-maps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tilltrace.llm.batches import Columns, map_batches, split_batches_by_size
from tilltrace.llm.ragged import lengths_to_offsets, concat_ranges
from tilltrace.llm.words import Words, hash_strings

ID_TYPE = np.dtype("<u4")

# About 50 MB per Python worker.
MAX_CACHED_WORDS = 1_000_000

# Uncached words are encoded in batches of this size, as a single string with a rare separator after each word.
WORDS_PER_CALL = 256
_WORD_SEPARATOR = " ~ "

# Latin, Greek and Cyrillic letters that remain letters when normalised (unlike İ), then any periods or commas.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]+[.,]*$"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `max_length` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` and `length` within the document, and its `ids`.

    Each document's ids end with `end_id`, and are split only if they exceed `max_length`. Null or empty text
    yields just `end_id`. Every row is treated as a document, including duplicates and rows with a null `doc_id`.
    Other columns are never read. `tokenizer_path` only needs to exist on the driver.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches_by_size(batches, "text"):
            ids, offsets = _get_cached_encoder(definition.value).encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                chunk["doc_id"],
                terminated_ids,
                offsets + np.arange(len(offsets)),
                max_length,
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), tokenize_batches, schema)


class _TokenCache:
    """Cache of token ids by word, stored in flat arrays that use a fraction of the memory of a dict."""

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._hashes = hash_strings(self._words)
        self._numbers = np.zeros(1, dtype=np.int32)
        self._ids = np.empty(0, dtype=ID_TYPE)
        self._offsets = np.zeros(2, dtype=np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, or -1 on a cache miss."""
        indices = self._numbers[
            np.searchsorted(self._hashes, hash_strings(words)) % len(self)
        ]
        return np.where(pc.equal(self._words.take(indices), words), indices, -1)

    def add(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Cache new words with their `ids` and return their indices. `lengths` is the token count per word."""
        indices = len(self) + np.arange(len(words))
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._numbers = np.insert(self._numbers, insert_positions, indices[order])
        self._words = pa.concat_arrays([self._words, words.cast(self._words.type)])
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(lengths, dtype=np.int32)
        )
        self._ids = np.append(self._ids, ids)
        return indices

    def spell(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words at `indices`, and the token count per word."""
        starts = self._offsets[indices]
        lengths = self._offsets[indices + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths


class Encoder:
    """Encodes batches of texts into token ids.

    If the tokenizer ignores whitespace and case and splits off punctuation, each distinct word is encoded once.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _TokenCache()
        self._divider, _ = self._encode_whole([_WORD_SEPARATOR])
        probe = " One two,  THREE\tfour.\nfiveish...\x0bsix.,\x0cSeven\r\n"
        self._by_word = np.array_equal(
            self._encode_whole([probe])[0], self._encode_by_word(pa.array([probe]))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.fill_null("").to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _pretokenize(texts)
        if len(self._known) > MAX_CACHED_WORDS:
            self._known = _TokenCache()
        indices = self._known.find(words.vocabulary)
        uncached = words.vocabulary.filter(indices < 0)
        if len(uncached):
            batches = (
                uncached[start : start + WORDS_PER_CALL]
                for start in range(0, len(uncached), WORDS_PER_CALL)
            )
            ids, lengths = zip(
                *(self._encode_words(batch.to_pylist()) for batch in batches)
            )
            indices[indices < 0] = self._known.add(
                uncached, np.concatenate(ids), np.concatenate(lengths)
            )
        ids, lengths = self._known.spell(indices[words.codes])
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _encode_whole(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), dtype=ID_TYPE
        ), lengths_to_offsets(np.array(list(map(len, encoded))))

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words`, and the token count per word."""
        ids, _ = self._encode_whole([_WORD_SEPARATOR.join([*words, ""])])
        separator_positions = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else []
        )
        if len(separator_positions) == len(words):
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        ids, offsets = self._encode_whole(words)
        return ids, np.diff(offsets)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return this worker's encoder. Spark reuses Python workers, so the token cache persists across tasks."""
    return Encoder(definition)


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace. In plain words, lowercase A-Z and split off trailing periods and commas."""
    words = Words.between_spaces(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words.vocabulary), r"[.,]+$", r" \0"
    )
    return words.respelled(pc.if_else(is_plain, normalized, words.vocabulary))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> Columns:
    doc_lengths = np.diff(offsets)
    n_pieces = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * max_length, max_length)
    return {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index,
        "start": piece_index * max_length,
        "length": lengths,
        "ids": [
            ids[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(lengths))
        ],
    }
