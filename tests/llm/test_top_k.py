"""Test exact top-k search against brute force and its SQL definition."""

import numpy as np
import pytest

from tests.builders import frame
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.llm.corpus import add_conflicting_columns
from tilltrace.llm import queries, top_k
from tilltrace.llm.top_k import SortedLists, quantize, find_top_inner_products


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, "vec_id bigint, vector array<bigint>", rows)
    )


@pytest.mark.parametrize(
    ("n_rows", "width", "spread"),
    [(1, 3, 5), (8, 2, 1), (300, 1, 2), (300, 3, 1), (500, 16, 99), (300, 4, 2**29)],
)
def test_threshold_algorithm_matches_full_scan_including_ties(n_rows, width, spread):
    matrix = np.random.default_rng(14).integers(-spread, spread + 1, (n_rows, width))
    index = SortedLists(matrix)
    batched, _ = index.search(matrix[:60], 10)
    for query_id, query in enumerate(matrix[:60]):
        single = index.search(query[None], 10)[0]
        mask = batched.query == query_id
        expected = sorted((-score, row) for row, score in enumerate(matrix @ query))[
            :10
        ]
        assert (
            list(zip(-single.score, single.row))
            == list(zip(-batched.score[mask], batched.row[mask]))
            == expected
        )


@pytest.mark.parametrize("asked", [[[5, -3, 2]], [[5, -3, 2], [-9, 1, 0], [0, 0, 4]]])
def test_search_terminates_early_on_score_bound(asked):
    matrix = np.random.default_rng(15).integers(-1000, 1000, (20_000, 3))
    _, n_scored = SortedLists(matrix).search(np.array(asked), 10)
    assert n_scored < len(asked) * len(matrix) / 3


def test_edge_case_vectors_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 12)
    valid = {
        1: [1, 2],
        2: [1, 2],
        3: [-4],
        4: [],
        5: [0, 0],
        6: [2**62, 0, 7],
        7: [3, -1, 1],
        8: [-(2**63), 1],
    }
    df = make_vectors_df(
        spark,
        [
            (7, [3, 0]),
            *valid.items(),
            (1, [1, 2]),
            (9, None),
            (10, [1, None]),
            (None, [9, 9]),
        ],
    )

    def clamped_dot(left_id, right_id):
        return max(
            min(sum(x * y for x, y in zip(valid[left_id], valid[right_id])), 2**63 - 1),
            -(2**63),
        )

    expected = []
    for query_id in valid:
        neighbors = sorted(
            (-clamped_dot(query_id, vec_id), vec_id)
            for vec_id in valid
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -negated)
            for rank, (negated, vec_id) in enumerate(neighbors, start=1)
        ]
    assert (
        sorted_rows(find_top_inner_products(df, df, k=4, shard_components=6))
        == expected
    )


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    df = frame(
        spark,
        "x array<float>",
        [([0.9999, -0.0001, 1e30, float("nan"), float("-inf"), None],)],
    )
    assert df.select(quantize("x", 1024)).first()[0] == [
        1023,
        -1,
        2**63 - 1,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert (
        find_top_inner_products(empty_df, single_df).isEmpty()
        and find_top_inner_products(single_df, empty_df).isEmpty()
    )


def test_nearest_vectors_matches_sql_definition(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = run_sql(queries.load_sql_definition("nearest_vectors"), data_dir)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)
