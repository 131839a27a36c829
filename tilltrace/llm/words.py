"""Vectorized tokenization and word and n-gram hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tilltrace.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, indexing `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase, NFKD-normalized runs of letters and digits in any script.

        Chinese and Japanese are written without spaces, so each of their characters counts as a word.
        """
        words = cls.between_spaces(texts)
        lowercased = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
        alphanumeric = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        return words.respelled(
            pc.replace_substring_regex(
                alphanumeric, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
            )
        )

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry with the zero or more words of the matching entry in `replacements`.

        This lets expensive transformations run once per distinct word rather than over the full text.
        """
        tokens = Words.between_spaces(replacements)
        lengths = tokens.lengths()[self.codes]
        codes = tokens.codes[concat_ranges(tokens.offsets[self.codes], lengths)]
        return Words(
            tokens.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each word's parent text."""
        return offsets_to_parent_indices(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the parent text for each word at `positions`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, encoded), dtype=np.uint64, count=len(encoded)
    )


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending the corresponding word."""
    mixed = ngram_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += word_hashes
    return mixed


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of `ngram_size` consecutive words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = extend_hashes(
            ngram_hashes, word_hashes[offset : offset + n_ngrams]
        )
    return ngram_hashes
