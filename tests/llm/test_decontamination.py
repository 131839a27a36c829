"""Tests for benchmark decontamination against a dynamic-programming edit-distance reference."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame
from tests.comparison import run_sql, sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_random_words,
    add_conflicting_columns,
)
from tilltrace.llm import queries
from tilltrace.llm.decontamination import (
    PieceIndex,
    find_closest_substring,
    drop_contaminated,
    find_contamination,
)
from tilltrace.runtime.scratch import materialize


def reference_closest_substring(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, rows):
    return add_conflicting_columns(frame(spark, "item_id bigint, text string", rows))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_substring(pattern, text) == reference_closest_substring(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.25, 0.4])
def test_piece_index_finds_all_matches(error_rate):
    rng = Random(2)
    items = [rng.choices("abc", k=rng.randint(5, 14)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]
    index = PieceIndex(
        pa.table({"item_id": range(25), "text": map(" ".join, items)}), error_rate, 5
    )
    matches = sorted(index.matches(pa.array(map(" ".join, texts))), reverse=True)
    closest = {
        (t, i): reference_closest_substring(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: best
        for pair, best in closest.items()
        if best[0] <= len(items[pair[1]]) * error_rate
    }
    assert expected and {match[:2]: match[2:] for match in matches} == expected


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_finds_items_within_max_edit_distance_regardless_of_block_size(
    spark, block_bytes
):
    rng = Random(3)
    item = generate_random_words(rng, 20)
    other_item = generate_random_words(rng, 20)

    def apply_edits(n_edits):
        return " ".join(
            "zz" if i % 3 == 1 and i < 3 * n_edits else word
            for i, word in enumerate(item)
        )

    rows = [
        (1, "Intro: " + ",\n".join(item).upper() + "!"),
        *[(2, apply_edits(5))] * 2,
        (3, apply_edits(6)),
        (4, " ".join(generate_random_words(rng, 100_000) + other_item + other_item)),
        (5, " ".join(item[:10])),
        (6, " ".join(item[10:])),
        (7, "too short"),
        (17, "a heading\n\n Too, short! \nthe rest"),
        (27, "far too short\ntoo short a line\ntoo\nshort"),
        (8, None),
        (9, ""),
        (None, apply_edits(0)),
    ]
    benchmark_df = benchmark(
        spark,
        [
            *[(10, apply_edits(0))] * 2,
            (11, " ".join(other_item)),
            (12, "too short"),
            (13, None),
            (14, ""),
        ],
    )
    matches_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert sorted_rows(matches_df) == [
        (1, 10, 0, 21),
        (2, 10, 5, 20),
        (4, 11, 0, 100_020),
        (7, 12, 0, 2),
        (17, 12, 0, 4),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert sorted_rows(clean_df) == sorted_rows(
        make_documents_df(spark, [row for row in rows if row[0] in (3, 5, 6, 8, 9, 27)])
    )


def test_drop_contaminated_does_not_shuffle(spark):
    text = "one two three four five six"
    clean_df = drop_contaminated(
        materialize(make_documents_df(spark, [(1, text), (1, "other")])),
        benchmark(spark, [(1, text)]),
    )
    assert "Exchange" not in get_physical_plan(clean_df) and sorted_rows(
        clean_df.select("doc_id", "text")
    ) == [(1, "other")]


def test_empty_input_returns_no_matches(spark):
    text = "one two three four five six"
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, text)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents_df(spark, []), benchmark(spark, [(1, text)])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    result_df = queries.contaminated_documents(spark, data_dir)
    expected = set(sorted_rows(run_sql(exact_match_sql, data_dir)))
    flagged = set(sorted_rows(result_df.filter("contaminated").select("doc_id")))
    assert expected and expected <= flagged and len(flagged) <= 1.3 * len(expected)
