"""Tests for line deduplication against hand-computed cases, brute force and its SQL definition."""

from random import Random

from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.llm.corpus import make_documents_df, get_physical_plan
from tilltrace.llm import queries
from tilltrace.llm.line_dedup import deduplicate_lines, build_keep_bitmaps


def test_duplicate_line_is_kept_only_in_first_document(spark):
    cases = [
        (
            7,
            "Shared footer\nown line of seven\n\tSHARED FOOTER \r\nnine char",
            "own line of seven\nnine char",
        ),
        (-3, "shared footer\nshared footer\nnine char\nÉcole de nuit", None),
        (8, "école de nuit\n\xa0shared footer\n😀😀😀😀😀😀😀😀😀", None),
        (9, "ÉCOLE DE NUIT\n😀😀😀😀😀😀😀😀😀\n", "😀😀😀😀😀😀😀😀😀\n"),
        (10, "shared footer", ""),
        (11, "twice in one row\nshared footer", "twice in one row"),
        (11, "twice in one row\nshared footer", "twice in one row"),
        (12, "", None),
        (13, None, None),
        (None, "shared footer", None),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    result_df = deduplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(
        sorted_rows(result_df.select("doc_id", "text", "keep_runs")), key=str
    ) == sorted(
        (
            (doc_id, text if expected_text is None else expected_text, "extra")
            for doc_id, text, expected_text in cases
        ),
        key=str,
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a line in both"),
            (2, "x\ny\na line in both\na line in both\nz"),
            (3, None),
        ],
    )
    bitmaps = {
        row.doc_id: (*row[1:3], list(map(tuple, row.keep_runs)))
        for row in build_keep_bitmaps(docs_df).collect()
    }
    assert bitmaps == {
        1: (1, 0, [(0, 1)]),
        2: (5, 2, [(0, 2), (4, 1)]),
        3: (1, 0, [(0, 1)]),
    }


def test_skewed_line_and_long_document_match_brute_force(spark):
    rng = Random(1)
    doc_lines = [
        ["the line found everywhere", f"numbered line {rng.randrange(60)}"]
        for _ in range(300)
    ]
    doc_lines.append([f"numbered line {rng.randrange(120)}" for _ in range(50_000)])
    first_doc_by_line = {
        line: doc_id
        for doc_id, lines in reversed(list(enumerate(doc_lines)))
        for line in lines
    }
    expected = [
        "\n".join(line for line in lines if first_doc_by_line[line] == doc_id)
        for doc_id, lines in enumerate(doc_lines)
    ]
    result_df = deduplicate_lines(
        make_documents_df(spark, enumerate(map("\n".join, doc_lines)))
    )
    assert sorted_rows(result_df.select("doc_id", "text")) == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_definition_without_python_udfs(spark, data_root):
    result_df = queries.deduplicated_lines(spark, f"{data_root}/sf0.01")
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Pandas", "Arrow")
    )
    assert_same_rows(
        result_df,
        run_sql(
            queries.load_sql_definition("deduplicated_lines"), f"{data_root}/sf0.01"
        ),
    )
