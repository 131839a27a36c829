"""Tests for language identification. The two toy languages and all URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import add_conflicting_columns
from tilltrace.llm.language_id import fit_text_model, identify_languages
from tilltrace.llm.tables import read_documents, read_pages

LETTERS_BY_LANGUAGE = {"de": "schungz", "en": "thawyo"}


def generate_text(language, n_words, seed=0):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(LETTERS_BY_LANGUAGE[language], k=5)) for _ in range(n_words)
    )


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("de", generate_text("de", 2_000)),
        (" EN", generate_text("en", 2_000)),
        (None, "xx"),
        ("", "xx"),
        ("de", None),
    ]
    return fit_text_model(frame(spark, "lang string, text string", rows))


def test_each_signal_determines_language_when_stronger_signals_are_missing(
    spark, model
):
    crawl_rows = [
        (-1, "https://a.english.example/", generate_text("en", 60, n))
        for n in range(60)
    ]
    crawl_rows += [
        (-1, "https://de.english.example/", generate_text("de", 60, n))
        for n in range(20)
    ]
    crawl_rows += [
        (-1, "http://user@WWW.German.example:80/x", generate_text("de", 60, n))
        for n in range(12)
    ]
    cases = {
        "the crawl": (None, None, "en"),
        "no address": ("::: ?", "", "en"),
        "the suffix": ("http://made-up-for-a-test.at/", None, "de"),
        "the domain": ("http://new.german.example/", "<p>42</p>", "de"),
        "the host over its domain": ("https://de.english.example/x", "", "de"),
        "the declaration": (None, "<HTML class=a LANG='de-CH'>", "de"),
        "a meta declaration": (
            None,
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        "an unknown declaration": (None, '<html lang="xx">', "en"),
        "text over all": (
            "https://a.english.example/",
            f'<html lang="en">{generate_text("de", 100_000)}',
            "de",
        ),
        "not scripts": (
            None,
            f"<script>{generate_text('en', 500)}</script>{generate_text('de', 30)}",
            "de",
        ),
    }
    rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases.values())
    ]
    predictions = sorted_rows(
        identify_languages(make_pages_df(spark, crawl_rows + rows), model).select(
            "page_id", "lang", "probability"
        )
    )
    assert len(predictions) == len(crawl_rows + rows) and all(
        0.5 <= probability <= 1 for *_, probability in predictions
    )
    assert dict(zip(cases, (row[1] for row in predictions[len(crawl_rows) :]))) == {
        name: case[2] for name, case in cases.items()
    }


def test_empty_input_returns_no_rows_or_undetermined_language(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()
    empty_model = fit_text_model(frame(spark, "lang string, text string", []))
    assert (
        identify_languages(make_pages_df(spark, [(None, None, "words")]), empty_model)
        .first()
        .lang
        == "und"
    )


def test_model_trained_on_another_corpus_predicts_undeclared_languages(
    spark, data_root
):
    pages_df = read_pages(spark, f"{data_root}/sf0.1")
    labels_df = pages_df.select(
        "page_id", F.regexp_extract("html", r'lang="(\w+)"', 1).alias("truth")
    )
    undeclared_df = pages_df.withColumn(
        "html", F.regexp_replace("html", r' lang="\w+"', "")
    )
    predictions_df = identify_languages(
        undeclared_df, fit_text_model(read_documents(spark, f"{data_root}/sf0.01"))
    )
    (accuracy,) = (
        predictions_df.join(labels_df, "page_id")
        .agg(F.avg((F.col("lang") == F.col("truth")).cast("int")))
        .first()
    )
    assert accuracy >= 0.97
