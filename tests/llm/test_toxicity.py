"""Test the severity model on held-out rows. The toxic words in this module are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import make_documents_df, get_physical_plan, generate_random_words
from tilltrace.llm import queries, toxicity
from tilltrace.llm.tables import read_documents, read_labels
from tilltrace.llm.toxicity import (
    SparseFeatures,
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    score_severity,
)
from tilltrace.llm.words import Words
from tilltrace.runtime.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, grade int"
TOXIC_WORDS_BY_GRADE = {0: [], 1: ["zwarp"], 2: ["xyrrfty"], 5: ["qvorsht"]}


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(6)
    weights = np.array([0, 1, 2.5])
    thresholds = np.array([0.5, 1.5, 3])
    feature_mask = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = SparseFeatures(
        *np.nonzero(feature_mask), np.ones(feature_mask.sum()), len(feature_mask)
    )
    model = fit_cumulative_link(np.arange(3), features, grades)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert np.allclose(model.probabilities(features).sum(axis=1), 1)


def test_predicts_grades_for_unseen_and_edge_case_texts(spark):
    rng, grades = Random(7), [0, 0, 0, 1, 2, 5] * 60
    texts = [
        " ".join(generate_random_words(rng, 20) + TOXIC_WORDS_BY_GRADE[grade])
        for grade in grades
    ]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [
            *enumerate(grades),
            (0, None),
            (1, -1),
            (5, 0),
            (None, 1),
            (9_999, 1),
            (360, 0),
        ],
    )
    model = fit_severity(
        make_documents_df(spark, [*enumerate(texts), (3, texts[3]), (360, None)]),
        labels_df,
        max_examples=300,
    )
    long_text = " ".join(generate_random_words(rng, 100_000))
    unseen = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "A ZWARP!"),
        (5, "xyrrfty"),
        (5, "xyrrfty"),
        (6, f"{long_text} qvorsht"),
    ]
    scores = sorted_rows(score_severity(make_documents_df(spark, unseen), model))
    assert [(row[2], row[4]) for row in scores] == [
        (grade, grade > 0) for grade in (0, 0, 0, 1, 2, 2, 5)
    ]
    assert [severity for _, severity, *_ in scores] == pytest.approx(
        [0, 0, 0, 1, 2, 2, 5], abs=0.3
    )


def test_drop_toxic_filters_by_row_text_without_shuffle(spark):
    rng, grades = Random(8), [0, 0, 1] * 30
    texts = [
        " ".join(generate_random_words(rng, 20) + TOXIC_WORDS_BY_GRADE[grade])
        for grade in grades
    ]
    model = fit_severity(
        make_documents_df(spark, enumerate(texts)),
        frame(spark, LABELS_SCHEMA, enumerate(grades)),
    )
    clean_rows = [
        (1, "fine"),
        (1, "fine"),
        (2, None),
        (3, ""),
        (None, "fine too"),
        (5, "long " * 900_000),
    ]
    df = materialize(
        make_documents_df(
            spark,
            [
                *clean_rows,
                (1, "zwarp"),
                (None, "zwarp"),
                (4, "long " * 900_000 + "zwarp"),
            ],
        )
    )
    filtered_df = drop_toxic(df, model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.columns == df.columns and sorted_rows(
        filtered_df
    ) == sorted_rows(make_documents_df(spark, clean_rows))


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_severity(df, frame(spark, LABELS_SCHEMA, labels), toxic_grades=3)
    assert sorted_rows(drop_toxic(df, model)) == sorted_rows(df)
    assert score_severity(make_documents_df(spark, []), model).isEmpty()


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    corpus_df = read_documents(spark, f"{data_root}/sf0.1")
    labels_df = read_labels(spark, f"{data_root}/sf0.1")
    is_held_out = F.pmod(F.xxhash64("doc_id"), 5) == 0
    scores_df = score_severity(
        corpus_df,
        queries.train_severity_model(corpus_df, labels_df.filter(~is_held_out)),
    )
    ground_truth_df = labels_df.filter(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    predicted, is_toxic = np.array(
        sorted_rows(scores_df.join(ground_truth_df, "doc_id").select("toxic", "truth"))
    ).T
    assert predicted[is_toxic].mean() >= 0.9
    assert predicted[~is_toxic].mean() <= 0.005


def test_learns_toxic_word_from_three_examples(spark):
    rng = Random(9)
    words = [""] * 160 + ["zwarp"] * 37 + ["qvorsht"] * 3
    texts = [" ".join([*generate_random_words(rng, 20), word]) for word in words]
    labels_df = frame(
        spark, LABELS_SCHEMA, enumerate(int(bool(word)) for word in words)
    )
    model = fit_severity(make_documents_df(spark, enumerate(texts)), labels_df)
    filtered_df = drop_toxic(
        make_documents_df(spark, [(1, "fine"), (2, "zwarp"), (3, "qvorsht")]), model
    )
    assert sorted_rows(filtered_df.select("text")) == [("fine",)]


def test_multi_pass_fit_matches_full_fit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES_PER_PASS", 4)
    rng = Random(10)
    grades = [0] * 60 + [1] * 20 + [2] * 3 + [5] * 2
    benign_words = generate_random_words(rng, 30)
    texts = [
        " ".join(rng.choices(benign_words, k=10) + TOXIC_WORDS_BY_GRADE[grade])
        for grade in grades
    ]
    model = fit_severity(
        make_documents_df(spark, enumerate(texts)),
        frame(spark, LABELS_SCHEMA, enumerate(grades)),
    )
    keys = np.unique(
        list(toxicity._hash_vocabulary_features(Words.normalized(pa.array(texts))))
    )
    features = toxicity.extract_features(pa.array(texts), keys)
    expected = fit_cumulative_link(keys, features, np.array(grades)).probabilities(
        features
    )
    actual = model.probabilities(toxicity.extract_features(pa.array(texts), model.keys))
    assert len(model.keys) > toxicity.FEATURES_PER_PASS
    assert actual == pytest.approx(expected, abs=0.01)


def test_recall_for_languages_with_few_toxic_labels(spark, data_root):
    corpus_df = read_documents(spark, f"{data_root}/sf0.01")
    labels_df = read_labels(spark, f"{data_root}/sf0.01")
    toxic_df = corpus_df.join(labels_df.filter("toxic = 1"), "doc_id", "left_semi")
    scores_df = score_severity(
        toxic_df, queries.train_severity_model(corpus_df, labels_df)
    ).join(corpus_df, "doc_id")
    recall = dict(
        sorted_rows(scores_df.groupBy("lang").agg(F.avg(F.col("toxic").cast("int"))))
    )
    assert set(recall) == {"de", "en", "es", "fr"}
    assert min(recall.values()) >= 0.75, recall
