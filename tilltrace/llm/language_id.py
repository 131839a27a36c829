"""Identify the language of a web page by combining all signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | URL)

- The text is scored by byte trigram frequencies, counted over all labelled documents.
- The language declared in the markup is weighted by how accurate that declaration is in this crawl.
- The prior comes from the texts of the other pages on the host. It is smoothed hierarchically: host towards
  domain, domain towards suffix (TLD), and suffix towards the crawl-wide distribution or the country's language.

For long texts the text score dominates; the other signals disambiguate short and mixed-language ones.

Edge cases: null, empty or unparseable signals are ignored, so a page without any gets the crawl's most
common language. Ties are broken alphabetically. Without labelled documents every page is `und`. Each row
is treated as a page, including duplicates. Other columns are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, map_batches, map_texts, split_batches_by_size
from tilltrace.llm.ragged import matrix_to_lists, lengths_to_offsets, concat_ranges
from tilltrace.operators.joins import attach
from tilltrace.runtime.scratch import materialize

BUCKET_BITS = 16
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Text is scored in windows, each of which may be a quotation or an advert in another language.
WINDOW_BYTES = 48
FOREIGN_WINDOW_SHARE = 0.2

# Weight of the parent-level prior against the observed pages, as a pseudo-count of pages.
SMOOTHING_PAGES = 10.0

# Assumed reliability of a language declaration or a country-code TLD before any pages are observed.
DECLARED_LANG_WEIGHT = 0.9
COUNTRY_LANG_WEIGHT = 0.6

# Country-code TLDs, keyed by the country's most widely used language.
COUNTRY_SUFFIXES = {
    "de": "at ch de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_IGNORED_TAGS = ("script", "style", "nav", "aside", "footer")
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        *(rf"<{tag}\b.*?</{tag}\s*>" for tag in _IGNORED_TAGS),
        r"<!--.*?-->|<[^>]*>|&#?\w+;",
    ]
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

# Byte lookup table for trigrams: lowercases ASCII letters and maps all other ASCII bytes to a space.
_NORMALIZED_BYTES = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of every trigram bucket for each of the sorted `languages`."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (n_texts, n_languages), up to an additive constant per row."""
        buckets, offsets = _hash_trigrams(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        window_scores = np.array(
            [
                np.add.reduceat(log_probs[buckets], starts)
                for log_probs in self.log_probabilities
            ],
            dtype=float,
        )
        likelihoods = np.exp(window_scores - window_scores.max(axis=0))
        mixture_scores = np.log(
            (1 - FOREIGN_WINDOW_SHARE) * likelihoods
            + FOREIGN_WINDOW_SHARE * likelihoods.mean(axis=0)
        )
        return np.column_stack(
            [
                np.bincount(text_indices, row, minlength=len(texts))
                for row in mixture_scores
            ]
        )


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a trigram frequency model on the `text` of all documents that have a `lang`."""
    labelled = documents.select(F.lower(F.trim("lang")).alias("lang"), "text").filter(
        F.col("lang") != ""
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros(2**BUCKET_BITS, dtype=np.int64)
        )
        for batch in split_batches_by_size(batches, "text"):
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for lang_index in np.unique(lang_indices):
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(lang_indices == lang_index)
                )
                totals[lang_index] += np.bincount(buckets, minlength=2**BUCKET_BITS)
        for lang_index, counts in totals.items():
            seen_buckets = np.flatnonzero(counts)
            yield {
                "language": np.full(len(seen_buckets), lang_index),
                "bucket": seen_buckets,
                "n": counts[seen_buckets],
            }

    partial_counts = map_batches(
        labelled, count_trigrams, "language int, bucket int, n long"
    )
    table = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((max(len(languages), 1), 2**BUCKET_BITS), 0.1)
    counts[table["language"].to_numpy(), table["bucket"].to_numpy()] += table[
        "n"
    ].to_numpy()
    return TextModel(
        languages or [UNDETERMINED],
        np.log(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return `page_id`, `url`, the most likely `lang` and its `probability` for each `(page_id, url, html)` row.

    `text_lang`, `declared_lang` and `address_lang` hold the prediction from each signal on its own.
    """
    languages = F.lit(list(model.languages))
    signals = materialize(_extract_language_signals(pages, model))
    global_votes = _sum_votes(signals, [], len(model.languages)).first().votes
    global_prior = F.lit(
        [
            (votes + 1) / (sum(global_votes) + len(global_votes))
            for votes in global_votes
        ]
    )
    enriched_signals = _with_group_votes(signals, len(model.languages))

    suffix_languages = [
        (suffix, language)
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    ]
    country_language = F.create_map(*map(F.lit, chain.from_iterable(suffix_languages)))[
        F.col("suffix")
    ]
    prior = _apply_language_prior(
        global_prior, languages, country_language, COUNTRY_LANG_WEIGHT
    )
    for level in ("suffix", "domain", "host"):
        prior = _smooth_group_shares(F.col(f"{level}_votes"), prior)
    given_declared = _smooth_group_shares(
        F.col("declared_votes"),
        _apply_language_prior(
            global_prior, languages, F.col("declared"), DECLARED_LANG_WEIGHT
        ),
    )

    terms = F.arrays_zip(
        "text_scores",
        "prior",
        given_declared.alias("given_declared"),
        global_prior.alias("overall"),
    )
    scores = F.transform(
        terms,
        lambda term: term["text_scores"]
        + F.log(term["prior"] * term["given_declared"] / term["overall"]),
    )
    scored_pages = (
        enriched_signals.withColumn("prior", prior)
        .withColumn("scores", scores)
        .withColumn("top", F.array_max("scores"))
    )

    def argmax_language(col_name: str) -> Column:
        return F.element_at(
            languages, F.array_position(col_name, F.array_max(col_name)).cast("int")
        )

    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("top"))
    )
    return scored_pages.select(
        "page_id",
        "url",
        argmax_language("scores").alias("lang"),
        (1 / normalizer).alias("probability"),
        F.when(F.array_max("votes") > 0, argmax_language("votes")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        argmax_language("prior").alias("address_lang"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram ending at each byte, and per-text offsets. Runs of spaces count once."""
    padded = [
        b"  " + text for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    normalized = _NORMALIZED_BYTES[
        np.frombuffer(b"".join([*padded, b"  "]), dtype=np.uint8)
    ]
    is_space = normalized == ord(" ")
    keep_mask = ~(is_space[1:-1] & is_space[2:])
    trigrams = (normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:])[
        keep_mask
    ]
    starts = lengths_to_offsets(
        np.array([len(text) for text in padded], dtype=np.int64)
    )
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return buckets, starts - np.searchsorted(np.flatnonzero(~keep_mask), starts)


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL parts, `declared` language, `text_scores`, and their probabilities as `votes`."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = broadcast_model.value.log_likelihoods(
            pc.replace_substring_regex(batch["text"], _MARKUP_PATTERN, " ")
        )
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = (
            scores.any(axis=1, keepdims=True)
            * likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
        )
        passthrough_cols = {
            name: batch[name] for name in ("page_id", "url", "declared")
        }
        return passthrough_cols | {
            "text_scores": matrix_to_lists(scores),
            "votes": matrix_to_lists(votes),
        }

    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    declared = F.lower(F.coalesce(*declarations, F.lit("")))
    with_declared = pages.select(
        "page_id", "url", declared.alias("declared"), F.col("html").alias("text")
    )
    schema = "page_id long, url string, declared string, text_scores array<double>, votes array<double>"
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1)
    host_parts = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.substring_index("host", ".", -1),
    }
    return (
        map_texts(with_declared, score_batch, schema)
        .withColumn("host", host)
        .withColumns(host_parts)
    )


def _sum_votes(
    df: DataFrame, keys: Sequence[str], n_languages: int, output_col: str = "votes"
) -> DataFrame:
    """Sum `votes` element-wise per group. Partial aggregation before the shuffle avoids skew from large hosts."""
    sums = (
        F.coalesce(F.sum(F.col("votes")[lang_index]), F.lit(0.0))
        for lang_index in range(n_languages)
    )
    return df.groupBy(*keys).agg(F.array(*sums).alias(output_col))


def _with_group_votes(signals: DataFrame, n_languages: int) -> DataFrame:
    """Add vote totals by host, domain, suffix and declared language; null where the group key is unknown."""
    with_host = signals.filter(F.col("host") != "")
    with_declared = signals.filter(F.col("declared") != "")
    host_votes = materialize(
        _sum_votes(with_host, ["host", "domain", "suffix"], n_languages)
    )
    site_votes = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        site_votes = attach(
            site_votes,
            _sum_votes(host_votes, [level], n_languages, f"{level}_votes"),
            [level],
        )
    with_site_votes = signals.join(site_votes.drop("domain", "suffix"), "host", "left")
    # Safe to broadcast: a language code has two or three letters, so there are fewer than 20,000 rows.
    return with_site_votes.join(
        F.broadcast(
            _sum_votes(with_declared, ["declared"], n_languages, "declared_votes")
        ),
        "declared",
        "left",
    )


def _apply_language_prior(
    probs: Column, languages: Column, expected_lang: Column, weight: float
) -> Column:
    """Shift a `weight` fraction of the probability mass in `probs` to `expected_lang`, if it is in `languages`."""
    boosts = F.transform(
        languages,
        lambda language: F.when(language == expected_lang, weight).otherwise(0.0),
    )
    adjusted_probs = F.zip_with(
        probs, boosts, lambda prob, boost: (1 - weight) * prob + boost
    )
    return F.when(F.array_contains(languages, expected_lang), adjusted_probs).otherwise(
        probs
    )


def _smooth_group_shares(group_votes: Column, prior: Column) -> Column:
    """Return a group's leave-one-out language distribution, with Dirichlet smoothing towards `prior`."""
    total_votes = F.coalesce(group_votes, "votes")
    other_votes = F.zip_with(
        total_votes,
        "votes",
        lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
    )
    return F.aggregate(
        other_votes,
        F.lit(SMOOTHING_PAGES),
        lambda acc, votes: acc + votes,
        lambda total: F.zip_with(
            other_votes,
            prior,
            lambda votes, prob: (votes + SMOOTHING_PAGES * prob) / total,
        ),
    )
