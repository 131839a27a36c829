"""Score text toxicity using cumulative-link ordinal regression (McCullagh, 1980).

Grade 0 is non-toxic and higher grades are more severe. All grades share one weight per feature and differ only
in their thresholds: `P(grade > k) = sigmoid(weights . features - thresholds[k])`. Features are the words of
the full text and their prefixes, which capture inflections. Weights are non-negative, so benign padding
cannot mask toxic content. Features are selected by the lasso alone, with no minimum document frequency.

Edge cases: null or empty texts have no features and get the minimum severity. Null or negative labels are
ignored, and a document with multiple labels uses the highest. A model trained without toxic examples
rejects nothing. Every row is scored, including duplicates. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.batches import Columns, filter_texts, map_batches, map_texts
from tilltrace.llm.fitting import minimize_rprop, sigmoid
from tilltrace.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_lists,
)
from tilltrace.llm.selection import sample_ids, with_ids
from tilltrace.llm.words import Words, hash_strings
from tilltrace.runtime.scratch import materialize

MAX_EXAMPLES = 30_000
STEM_LENGTHS = (4, 5, 6)

# Maximum features added to the active set per pass. Passes continue until no inactive feature would get a weight.
FEATURES_PER_PASS = 512

LASSO, RIDGE = 0.5, 0.01
N_ITERATIONS = 300

# Multiples of this step sum exactly in floating point, so totals do not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-24

_SPARSE_ROWS_SCHEMA = "row int, columns array<int>, values array<double>"


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], minlength=self.n_rows
        )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with `weights` for the sorted feature hashes in `keys` and `thresholds` between `grades`."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of each of `grades` for each text."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return -np.diff(sigmoid(features.times(self.weights)[:, None] - cutpoints))

    def toxic_probability(self, probabilities: np.ndarray) -> np.ndarray:
        """Return `P(grade > 0)` for each text from its per-grade `probabilities`."""
        return probabilities[:, self.grades > 0].sum(axis=1).clip(max=1)

    def residuals(self, features: SparseFeatures, grades: np.ndarray) -> np.ndarray:
        """Return the derivative of each text's grade log-likelihood with respect to its linear score."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        level_idx = np.searchsorted(self.grades, grades)
        scores = features.times(self.weights)
        return sigmoid(cutpoints[level_idx] - scores) - sigmoid(
            scores - cutpoints[level_idx + 1]
        )


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    toxic_grades: int | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model to the `labels` (`doc_id`, integer `grade`) of up to `max_examples` documents, sampled by hash.

    For binary labels, set `toxic_grades` to bin the toxic examples into that many grades, using quantiles
    of their scores from an initial fit.
    """
    max_grades = (
        labels.filter(F.col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_ids = sample_ids(
        documents.select("doc_id").join(max_grades, "doc_id"), "doc_id", max_examples
    )
    texts = with_ids(documents.select("doc_id", "text"), sampled_ids)
    examples = texts.join(
        F.broadcast(with_ids(max_grades, sampled_ids)), "doc_id"
    ).dropDuplicates(["doc_id"])

    training_set = _TrainingSet(materialize(examples))
    model = training_set.fit(training_set.grades)
    is_toxic = training_set.grades > 0
    if toxic_grades is not None and is_toxic.any():
        scores = training_set.features.times(model.weights)
        bin_edges = np.quantile(
            scores[is_toxic], np.arange(1, toxic_grades) / toxic_grades
        )
        model = training_set.fit(
            np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
        )
    is_nonzero = model.weights > 0
    return replace(
        model, keys=model.keys[is_nonzero], weights=model.weights[is_nonzero]
    )


def score_severity(
    documents: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Return `doc_id`, expected `severity`, median `grade` and `toxic_probability` (`P(grade > 0)`) for each row.

    The `toxic` column flags rows where that probability exceeds `reject_above`.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        probabilities = model.probabilities(extract_features(batch["text"], model.keys))
        toxic_probability = model.toxic_probability(probabilities)
        return {
            "doc_id": batch["doc_id"],
            "severity": probabilities @ model.grades,
            "grade": model.grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)],
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > reject_above,
        }

    schema = "doc_id long, severity double, grade int, toxic_probability double, toxic boolean"
    return map_texts(documents.select("doc_id", "text"), score_batch, schema)


def drop_toxic(
    documents: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Drop the documents that the model classifies as toxic. Rows are scored independently in a single scan."""

    def is_non_toxic(texts: pa.Array) -> np.ndarray:
        return (
            model.toxic_probability(
                model.probabilities(extract_features(texts, model.keys))
            )
            <= reject_above
        )

    return filter_texts(documents, is_non_toxic)


def extract_features(texts: pa.Array, keys: np.ndarray) -> SparseFeatures:
    """Compute `log2(1 + count)` per text for each feature whose hash is in the sorted `keys`."""
    words = Words.normalized(texts)
    flat_indices = []
    for hashes in _hash_vocabulary_features(words):
        feature_idx = (
            pc.index_in(pa.array(hashes), pa.array(keys)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((feature_idx >= 0)[words.codes])
        flat_indices.append(
            words.text_at(positions) * len(keys) + feature_idx[words.codes[positions]]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseFeatures(
        *np.divmod(unique_indices, len(keys)), np.log2(1 + counts), len(texts)
    )


def fit_cumulative_link(
    keys: np.ndarray, features: SparseFeatures, grades: np.ndarray
) -> SeverityModel:
    """Fit by penalised maximum likelihood. Thresholds are fitted as increments to keep them ordered."""
    levels = np.union1d([0], grades).astype(np.int64)
    level_idx = np.searchsorted(levels, grades)
    n_weights = len(keys)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:n_weights]
        cutpoints = np.concatenate([[-np.inf], params[n_weights:].cumsum(), [np.inf]])
        scores = features.times(weights)
        # Derivatives of -log(sigmoid(upper - score) - sigmoid(lower - score)), rearranged to avoid underflow.
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 700))[level_idx]
        grad_upper = -sigmoid(scores - cutpoints[level_idx + 1]) - gap_term
        grad_lower = sigmoid(cutpoints[level_idx] - scores) + gap_term
        grad_weights = np.bincount(
            features.columns,
            -features.values * (grad_upper + grad_lower)[features.rows],
            n_weights,
        )
        grad_cutpoints = np.bincount(
            level_idx + 1, grad_upper, len(cutpoints)
        ) + np.bincount(level_idx, grad_lower, len(cutpoints))
        return np.concatenate(
            [
                grad_weights + LASSO + RIDGE * weights,
                grad_cutpoints[1:-1][::-1].cumsum()[::-1],
            ]
        )

    initial_params = np.concatenate([np.zeros(n_weights), np.ones(len(levels) - 1)])
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), np.where(np.arange(len(levels) - 1) == 0, -np.inf, 1e-3)]
    )
    fitted_params = minimize_rprop(
        compute_gradient, initial_params, N_ITERATIONS, lower_bounds
    )
    return SeverityModel(
        keys, fitted_params[:n_weights], fitted_params[n_weights:].cumsum(), levels
    )


def _hash_vocabulary_features(words: Words) -> Iterator[np.ndarray]:
    """Yield the vocabulary's hashes for each feature type: whole words, then each stem length."""
    yield hash_strings(words.vocabulary).view(np.int64)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        yield (hash_strings(stems.dictionary).view(np.int64) ^ length)[
            stems.indices.to_numpy()
        ]


class _TrainingSet:
    """Training data as a materialized feature `matrix`, with its `active` columns held on the driver as `features`.

    The lasso keeps a weight at zero unless its log-likelihood gradient exceeds `LASSO`. Once no inactive column
    exceeds it, the optimum over the active set is the global optimum, so the rest never need to be collected.
    """

    def __init__(self, examples: DataFrame) -> None:
        labels = (
            examples.select("doc_id", F.col("grade").cast("int"))
            .toArrow()
            .sort_by("doc_id")
        )
        self.grades = labels["grade"].to_numpy()
        self.keys = _collect_toxic_feature_keys(examples)
        self.matrix = materialize(
            _build_sparse_rows(examples, labels["doc_id"].combine_chunks(), self.keys)
        )
        self.active = np.zeros(len(self.keys), dtype=bool)
        self.features = SparseFeatures(
            np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0), labels.num_rows
        )

    def fit(self, grades: np.ndarray) -> SeverityModel:
        """Fit a model to `grades`, which must be ordered by document ID."""
        while True:
            model = fit_cumulative_link(self.keys[self.active], self.features, grades)
            new_columns = _select_columns_to_activate(
                self.matrix, model.residuals(self.features, grades), self.active
            )
            if not len(new_columns):
                return model
            self.active[new_columns] = True
            self.features = _collect_columns(self.matrix, self.active)


def _collect_toxic_feature_keys(examples: DataFrame) -> np.ndarray:
    """Collect the sorted feature hashes of the toxic examples. Weighting other features could only worsen the fit."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "key": np.unique(
                np.concatenate(
                    list(_hash_vocabulary_features(Words.normalized(batch["text"])))
                )
            )
        }

    keys = map_texts(
        examples.filter(F.col("grade") > 0).select("text"), hash_batch, "key long"
    )
    return np.sort(keys.distinct().toArrow()["key"].to_numpy())


def _build_sparse_rows(
    examples: DataFrame, ids: pa.Array, keys: np.ndarray
) -> DataFrame:
    """Build one sparse row per example: `row` (the index of its ID in `ids`) and its feature `columns` and `values`."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = extract_features(batch["text"], keys)
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=features.n_rows)
        )
        lists = {
            "columns": to_lists(features.columns, offsets),
            "values": to_lists(features.values, offsets),
        }
        return {"row": pc.index_in(batch["doc_id"], ids)} | lists

    return map_texts(examples, featurize_batch, _SPARSE_ROWS_SCHEMA)


def _select_columns_to_activate(
    matrix: DataFrame, residuals: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Return up to `FEATURES_PER_PASS` inactive columns where a positive weight would improve the fit."""

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gradient = np.zeros(len(active))
        doc_freq = np.zeros(len(active), dtype=np.int64)
        for batch in batches:
            (columns, offsets), (values, _) = from_lists(batch["columns"]), from_lists(
                batch["values"]
            )
            rows = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
            gradient += (
                np.bincount(
                    columns,
                    np.rint(values * residuals[rows] / _QUANTIZATION_STEP),
                    len(active),
                )
                * _QUANTIZATION_STEP
            )
            doc_freq += np.bincount(columns, minlength=len(active))
        candidates = np.flatnonzero((doc_freq > 0) & ~active)
        yield {
            "column": candidates,
            "pull": gradient[candidates],
            "n": doc_freq[candidates],
        }

    partial_sums = map_batches(matrix, sum_gradients, "column int, pull double, n long")
    totals = partial_sums.groupBy("column").agg(
        (F.sum("pull") - LASSO).alias("excess"), F.sum("n").alias("n")
    )
    # Frequent words get large gradients by chance and use more memory, so rank more informative features first.
    ranked = totals.filter(F.col("excess") > 0).orderBy(
        (F.col("excess") / F.sqrt("n")).desc(), "column"
    )
    return ranked.limit(FEATURES_PER_PASS).toArrow()["column"].to_numpy()


def _collect_columns(matrix: DataFrame, active: np.ndarray) -> SparseFeatures:
    """Collect the `active` columns to the driver, reindexed from zero."""

    def select_active_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        new_indices = lengths_to_offsets(active)
        for batch in batches:
            (columns, offsets), (values, _) = from_lists(batch["columns"]), from_lists(
                batch["values"]
            )
            is_active = active[columns]
            offsets = lengths_to_offsets(is_active)[offsets]
            lists = {
                "columns": to_lists(new_indices[columns[is_active]], offsets),
                "values": to_lists(values[is_active], offsets),
            }
            yield {"row": batch["row"]} | lists

    table = (
        map_batches(matrix, select_active_columns, _SPARSE_ROWS_SCHEMA)
        .toArrow()
        .sort_by("row")
    )
    (columns, offsets), (values, _) = (
        from_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    return SparseFeatures(
        offsets_to_parent_indices(offsets), columns, values, table.num_rows
    )
