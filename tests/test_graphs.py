"""Test graph and itemset operators against brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.builders import frame
from tests.comparison import get_expected_rows, sorted_rows
from tilltrace.operators.graphs import connected_components, page_rank
from tilltrace.operators.itemsets import find_frequent_itemsets
from tilltrace.plans import catalog

EDGES_SCHEMA = "src bigint, dst bigint"

LINKS_SQL = """
    SELECT DISTINCT * FROM (
        SELECT v.product_id AS src, unnest([p.product_id FOR p IN r.products]) AS dst
        FROM log_records v JOIN log_records r USING (user_id, request_id)
        WHERE v.action = 'CatalogProductReq' AND r.action = 'CatalogLinkedProductsDbRep' AND r.status = 'Valid'
    )
    WHERE src <> dst
"""


def reference_pagerank(edges, iterations):
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (node, in_degree[node], out_degree[node], pytest.approx(scores[node], rel=1e-9))
        for node in nodes
    ]


@pytest.mark.parametrize("hub_degree", [1, 100])
def test_page_rank_handles_dangling_nodes_sources_and_duplicate_edges(
    spark, monkeypatch, hub_degree
):
    monkeypatch.setattr("tilltrace.operators.graphs.HUB_DEGREE", hub_degree)
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (6, 7)]
    assert sorted_rows(
        page_rank(frame(spark, EDGES_SCHEMA, edges * 2), iterations=7)
    ) == reference_pagerank(edges, 7)


def test_product_rank_matches_reference_pagerank(spark, either_shop):
    links = get_expected_rows(LINKS_SQL, either_shop)
    assert sorted_rows(
        catalog.linked_product_rank(spark, either_shop)
    ) == reference_pagerank(links, 20)


def test_connected_components_handles_chain_spanning_multiple_tasks(spark):
    rng = Random(5)
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((leaf, 50) for leaf in range(1, 40)),
        (70, 70),
        (-(2**63), 2**63 - 1),
    ]
    rng.shuffle(edges)
    edges_df = frame(spark, EDGES_SCHEMA, edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        actual = dict(sorted_rows(connected_components(edges_df, edges_per_task=40)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    star = [*range(1, 40), 50]
    extremes = [-(2**63), 2**63 - 1]
    assert actual == {
        node: min(component)
        for component in (chain, star, extremes)
        for node in component
    }


@pytest.mark.parametrize("large_basket", [4, 100])
def test_itemsets_are_exact_regardless_of_large_basket_threshold(spark, large_basket):
    rng = Random(6)
    baskets = [
        sorted(rng.sample(range(25), size)) for size in [25, 24, 14, 9, 9, *[3] * 30, 1]
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    items_df = frame(
        spark,
        "basket int, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    itemsets_df = find_frequent_itemsets(
        items_df, min_baskets=3, max_size=3, large_basket=large_basket
    )
    assert sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


def test_full_catalog_baskets_avoid_combinatorial_explosion(spark):
    catalog_size = 30_000
    crawlers_df = spark.range(catalog_size).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    shoppers_df = spark.range(catalog_size).selectExpr(
        "id div 3 AS basket", "id AS item"
    )
    itemsets_df = find_frequent_itemsets(
        crawlers_df.union(shoppers_df), min_baskets=3, max_size=3
    )
    assert itemsets_df.count() == catalog_size // 3 * 4
