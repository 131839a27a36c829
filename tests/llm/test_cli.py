"""End-to-end tests for the training-data CLI. Texts, chat turns and the toxic word are synthetic."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.builders import frame
from tests.comparison import sorted_rows
from tilltrace.llm import cli

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def table(spark, tmp_path_factory):
    def write_table(schema, rows):
        path = f"{tmp_path_factory.mktemp('table')}/rows"
        frame(spark, schema, rows).write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(command, input_path, *options):
        output_path = f"{tmp_path_factory.mktemp('output')}/rows"
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [command, input_path, output_path, *map(str, options)]
            ),
        )
        return spark.read.parquet(output_path)

    return run_job


def test_filter_commands_respect_options(table, run):
    texts = {
        1: "menu\nred green blue white",
        2: "menu\nwhite blue green red",
        3: "one two three four five 6",
    }
    input_path = table(DOCUMENTS_SCHEMA, texts.items())
    benchmark_path = table(
        "item_id bigint, text string", [(1, "one two three four five six")]
    )
    assert dict(
        sorted_rows(run("drop-lines", input_path, "--min-chars", 4))
    ) == texts | {2: "white blue green red"}
    assert list(
        dict(sorted_rows(run("drop-duplicates", input_path, "--width", 1)))
    ) == [1, 3]
    assert list(
        dict(sorted_rows(run("drop-leaks", input_path, "--benchmark", benchmark_path)))
    ) == [1, 2]
    assert (
        run(
            "drop-leaks", input_path, "--benchmark", benchmark_path, "--error-rate", 0
        ).count()
        == 3
    )


def test_drop_toxic_trains_on_specified_label_column(table, run):
    input_path = table(DOCUMENTS_SCHEMA, enumerate(["good day", "good zwarp"] * 30))
    labels_path = table("doc_id bigint, rating int", enumerate([0, 2] * 20))
    clean_df = run(
        "drop-toxic", input_path, "--labels", labels_path, "--grade", "rating"
    )
    assert sorted_rows(clean_df) == [(doc_id, "good day") for doc_id in range(0, 60, 2)]


def test_page_commands_extract_text_and_identify_language(table, run):
    html = "<nav><a href='/'>Start</a></nav><article><p>Der Hund schläft unter dem Tisch.</p></article>"
    input_path = table("page_id bigint, url string, html string", [(1, None, html)])
    labelled_path = table(
        "lang string, text string",
        [("de", "der Hund unter dem Tisch"), ("en", "the dog sleeps")],
    )
    assert (
        run("extract-text", input_path).first().text
        == "Der Hund schläft unter dem Tisch."
    )
    assert (
        run("tell-languages", input_path, "--labelled", labelled_path).first().lang
        == "de"
    )


def test_format_scan_pack_and_search_commands_write_output(table, run):
    turns_path = table(
        "conv_id bigint, turn int, role string, text string",
        [(1, 0, "user", "Hi"), (1, 1, "bot", "Yes?")],
    )
    chat = run("format-chats", turns_path, "--trained-role", "bot").first()
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["Yes?"]

    docs_path = table(
        DOCUMENTS_SCHEMA, [(1, "all rights reserved"), (2, "all rights reserved")]
    )
    assert [
        match.label for match in run("scan-licenses", docs_path).first().matches
    ] == ["all-rights-reserved"]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (sequence,) = run(
        "pack", docs_path, "--tokenizer", tokenizer_path, "--end-id", 1, "--tokens", 8
    ).collect()
    assert [(piece.offset, piece.doc_id) for piece in sequence.pieces] == [
        (0, 1),
        (4, 2),
    ]

    vectors_path = table(
        "vec_id bigint, embedding array<float>", [(1, [1.0]), (2, [2.5]), (3, [-1.0])]
    )
    top_k_df = run(
        "search", vectors_path, "--queries", vectors_path, "-k", 1, "--scale", 2
    )
    assert sorted_rows(top_k_df) == [(1, 1, 2, 10), (2, 1, 1, 10), (3, 1, 1, -4)]


def test_existing_output_is_not_overwritten(spark, table):
    input_path = table(DOCUMENTS_SCHEMA, [(1, "text")])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run(
            spark,
            cli.build_parser().parse_args(["scan-licenses", input_path, input_path]),
        )
