"""Exact, level-wise frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.operators.joins import attach, top_n_per_group
from tilltrace.runtime.scratch import materialize

# Baskets with more frequent items than this are probed rather than self-joined wherever the result stays exact.
LARGE_BASKET_THRESHOLD = 100

# An itemset is represented by its sorted `prefix` and its largest `item`.
_ITEMSET_KEY = ["prefix", "item"]


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` `items` with support `n_baskets >= min_baskets`.

    `basket_items` has one row per `basket` and `item`. As in Agrawal and Srikant's AprioriTid (1994), a
    candidate k-itemset is generated only where two frequent (k-1)-itemsets co-occur in a basket. MLlib's
    FPGrowth has no size limit, so three identical baskets of 50 items would make it enumerate 2^50 itemsets.
    """
    empty_prefix = F.slice(F.array("item"), 1, 0)
    occurrences = basket_items.select("basket", empty_prefix.alias("prefix"), "item")
    levels = []
    frequent = _filter_by_min_support(occurrences, min_baskets)
    for size in range(2, max_size + 1):
        frequent_occurrences = materialize(
            occurrences.join(frequent, _ITEMSET_KEY, "left_semi")
        )
        occurrences = _generate_candidates(
            frequent_occurrences, min_baskets, large_basket
        )
        for drop_index in range(size - 2):
            occurrences = _prune_by_subset(occurrences, frequent, drop_index)
        frequent = _filter_by_min_support(occurrences, min_baskets)
        levels.append(
            frequent.select(
                F.array_append("prefix", F.col("item")).alias("items"), "n_baskets"
            )
        )
    return reduce(DataFrame.unionByName, levels)


def _filter_by_min_support(occurrences: DataFrame, min_baskets: int) -> DataFrame:
    counts = occurrences.groupBy(*_ITEMSET_KEY).agg(F.count("*").alias("n_baskets"))
    return materialize(counts.filter(F.col("n_baskets") >= min_baskets))


def _prune_by_subset(
    occurrences: DataFrame, frequent: DataFrame, drop_index: int
) -> DataFrame:
    """Keep occurrences of itemsets whose subset without the prefix item at `drop_index` is frequent."""
    subsets = frequent.select(F.col("prefix").alias("rest"), "item")
    with_subset = occurrences.withColumn(
        "rest", F.array_except("prefix", F.slice("prefix", drop_index + 1, 1))
    )
    return with_subset.join(subsets, ["rest", "item"], "left_semi").drop("rest")


def _generate_candidates(
    occurrences: DataFrame, min_baskets: int, large_basket: int
) -> DataFrame:
    """Generate all occurrences of the candidate itemsets that are one item larger.

    A frequent itemset is generated from the smallest basket that contains it, and each of its subsets then
    also occurs in `min_baskets - 1` larger baskets. So a subset's `min_baskets - 1` largest baskets can be
    excluded from candidate generation and only probed for the candidates from other baskets. This avoids
    a quadratic self-join on a crawler's basket that holds half the catalog.
    """
    basket_sizes = occurrences.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.filter(F.col("size") > large_basket)
    if large_baskets.isEmpty():
        return _merge_itemset_pairs(_find_cooccurrences(occurrences))

    large_occurrences = attach(occurrences, large_baskets, ["basket"])
    largest = top_n_per_group(
        large_occurrences, _ITEMSET_KEY, [F.desc("size"), "basket"], min_baskets - 1
    )
    probe_only = materialize(largest.select("basket", *_ITEMSET_KEY))
    self_join_input = occurrences.join(
        probe_only, ["basket", *_ITEMSET_KEY], "left_anti"
    )
    cooccurrences = materialize(_find_cooccurrences(self_join_input))
    candidates = cooccurrences.select(*_ITEMSET_KEY, "other").distinct()
    probed_by_item = candidates.join(probe_only, _ITEMSET_KEY).join(
        _rename_item_to_other(occurrences), ["basket", "prefix", "other"]
    )
    probed_by_other = candidates.join(
        _rename_item_to_other(probe_only), ["prefix", "other"]
    ).join(self_join_input, ["basket", *_ITEMSET_KEY])
    return _merge_itemset_pairs(
        cooccurrences.unionByName(probed_by_item).unionByName(probed_by_other)
    )


def _rename_item_to_other(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumnRenamed("item", "other")


def _find_cooccurrences(occurrences: DataFrame) -> DataFrame:
    """Find pairs of frequent itemsets that share a prefix and occur in the same basket."""
    return occurrences.join(
        _rename_item_to_other(occurrences), ["basket", "prefix"]
    ).filter(F.col("item") < F.col("other"))


def _merge_itemset_pairs(cooccurrences: DataFrame) -> DataFrame:
    prefix = F.array_append("prefix", F.col("item"))
    return cooccurrences.select(
        "basket", prefix.alias("prefix"), F.col("other").alias("item")
    )
