"""Tests for the Jaccard similarity join against brute force and its SQL definition."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.llm.corpus import make_documents_df, generate_random_words
from tilltrace.llm import queries
from tilltrace.llm.jaccard import blocks
from tilltrace.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tilltrace.llm.jaccard.rtree import CountTree, PointSet
from tilltrace.llm.jaccard.shingles import Similarity


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, percent):
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near duplicates around the threshold, a transitive chain, texts sharing a long passage, and edge cases."""
    rng, word_lists = Random(4), []
    for n_words, n_copies in ((60, 12), (110, 90), (4_000, 3)):
        original = generate_random_words(rng, n_words)
        for _ in range(n_copies):
            word_lists.append(list(original))
            for _ in range(rng.randint(0, 3)):
                word_lists[-1][rng.randrange(n_words)] = rng.choice(["x", "y"])
    chain = generate_random_words(rng, 200)
    passage = generate_random_words(rng, 70)
    boundary_words = generate_random_words(rng, 14)
    word_lists += [chain[start : start + 80] for start in range(0, 120, 6)]
    word_lists += [
        passage + generate_random_words(rng, rng.randint(5, 30)) for _ in range(40)
    ]
    word_lists += [
        boundary_words,
        boundary_words[:12],
        boundary_words[3:],
        *(generate_random_words(rng, 50) for _ in range(20)),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Short one",
        "short\tONE ",
        "short",
        "École",
        "école",
        "a a a a a a a",
        "a a a a a",
    ]
    return dict(
        zip(
            rng.sample(range(-100, 900), len(word_lists) + len(edge_cases)),
            [*map(" ".join, word_lists), *edge_cases],
        )
    )


@pytest.fixture
def tiny_cells(monkeypatch):
    monkeypatch.setattr(blocks, "TILE_POINTS", 3)
    monkeypatch.setattr(blocks, "GRID_POINTS", 7)


@pytest.mark.parametrize("n_points", [0, 1, 9, 700])
def test_tree_search_returns_exactly_the_pairs_passing_overlap_bound(n_points):
    rng = np.random.default_rng(5)
    threshold = Similarity(percent=60)
    counts = rng.integers(0, 6, (n_points, 6))
    cells = rng.integers(0, 3, n_points)
    labels = rng.integers(0, 4, n_points)
    points = PointSet(
        counts, counts.sum(axis=1) + 1, cells, labels, rng.permutation(n_points)
    )
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    eligible = (
        (cells[:, None] == cells)
        & (labels[:, None] != labels)
        & (points.place[:, None] > points.place)
    )
    expected = np.argwhere(
        eligible & threshold.links(bounds, points.size[:, None], points.size)
    )
    actual = [
        row
        for batch in CountTree(points).search(points, threshold)
        for row in zip(*batch)
    ]
    assert sorted(actual) == [
        (probe, point, bounds[probe, point]) for probe, point in expected
    ]


def test_groups_match_brute_force(spark, texts, tiny_cells):
    shingles = {doc_id: build_shingles(text, 5) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in shingles}
    for pair in brute_force_similar_pairs(shingles, 80):
        low, high = sorted(groups[doc_id] for doc_id in pair)
        groups = {
            doc_id: low if group == high else group for doc_id, group in groups.items()
        }
    docs_df = make_documents_df(
        spark, [*texts.items(), *list(texts.items())[::9], (None, "no id")]
    )
    assert sorted_rows(find_similar_groups(docs_df)) == [
        (doc_id, len(shingles[doc_id]), groups[doc_id]) for doc_id in sorted(shingles)
    ]


def test_pairs_match_brute_force_with_custom_width_and_threshold(
    spark, texts, tiny_cells
):
    shingles = {doc_id: build_shingles(text, 3) for doc_id, text in texts.items()}
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in shingles if shingles[other_id] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, 70
    )
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), Similarity(width=3, percent=70)
    )
    assert sorted((*sorted(pair[:2]), pair.jaccard) for pair in pairs_df.collect()) == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in expected
    ]
    assert (
        dict(sorted_rows(membership_df.select("doc_id", "original"))) == canonical_ids
    )


def test_grid_skips_pairs_within_connected_component(spark):
    rows = [(1, doc_id, 10, [10], True, 0 if doc_id else -1) for doc_id in range(2_000)]
    members_df = frame(
        spark,
        "block long, doc_id long, size long, counts array<int>, indexed boolean, label long",
        rows,
    )
    cells = (
        blocks.assign_grid_cells(members_df)
        .groupBy("cell")
        .agg(F.count_if("probes"), F.count_if("indexed"))
        .collect()
    )
    assert (
        sum(n_probes * n_indexed for _, n_probes, n_indexed in cells) == 2_000 + 1_999
    )
    assert (
        max(n_probes + n_indexed for _, n_probes, n_indexed in cells)
        < 2 * blocks.GRID_POINTS
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(queries.load_sql_definition("near_duplicate_groups"), data_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
