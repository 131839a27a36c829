"""Recommend unseen products from item-to-item co-occurrence in users' view sequences.

A user's score for a product is the maximum over its candidate sources: the share of the user's views on a
source product times the transition probability from that product, or the weighted popularity share. Every
learned pair is considered without scoring users against the whole catalog. Views are paired only within a
fixed window, so training is linear in the number of views even for a crawler.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.operators.joins import attach, top_n_per_group
from tilltrace.operators.timeline import Previous, RunningSum, Timeline, PartitionSum
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import materialize

# Maximum distance, in views, at which two products count as co-viewed.
COOCCURRENCE_WINDOW = 4

# Weight of the popularity score, relative to a total weight of 1 for a user's own views.
POPULARITY_WEIGHT = 0.5

# Maximum entries read from a candidate list per iteration, which bounds the broadcast size.
MAX_STRIDE = 100_000

# Pseudo-count added to each product's total, so that a single co-occurrence does not get a high score.
SHRINKAGE = 5

_USER_PRODUCT_KEY = ["user_id", "product_id"]


@dataclass(frozen=True)
class Recommender:
    """A fitted model: view counts per user and product, co-viewed products, and product popularity."""

    tastes: DataFrame
    companions: DataFrame
    popularity: DataFrame

    @classmethod
    def learn(cls, views: DataFrame) -> Recommender:
        """Fit the model on product views with `user_id`, `product_id`, `ts` and `seq`."""
        views = views.select(*_USER_PRODUCT_KEY, "ts", "seq")
        view_counts = materialize(
            views.groupBy(*_USER_PRODUCT_KEY).agg(F.count("*").alias("views"))
        )
        return cls(
            view_counts,
            *run_concurrently(
                views.sparkSession,
                lambda: _rank_coviewed_products(views),
                lambda: _rank_by_popularity(view_counts),
            ),
        )

    def suggest(self, n_products: int = 10) -> DataFrame:
        """Return each user's top `n_products` unseen products by `score`, ranked in `place`; lower ids win ties."""
        totals = self.tastes.groupBy("user_id").agg(F.sum("views").alias("n_views"))
        weight = (F.col("views") / F.col("n_views")).alias("weight")
        coview_lists = attach(self.tastes, totals, ["user_id"]).select(
            "user_id", F.col("product_id").alias("source"), weight
        )
        return self._best_unseen(
            coview_lists.unionByName(self._popularity_lists()), n_products
        )

    def suggest_popular(self, n_products: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's unseen products with the most viewers."""
        return self._best_unseen(self._popularity_lists(), n_products).drop("score")

    def _popularity_lists(self) -> DataFrame:
        columns = {
            "source": F.lit(None).cast("bigint"),
            "weight": F.lit(POPULARITY_WEIGHT),
        }
        return self.tastes.select("user_id").distinct().withColumns(columns)

    def _best_unseen(self, candidate_lists: DataFrame, n_products: int) -> DataFrame:
        """Merge each user's `candidate_lists` into their top `n_products` unseen products.

        A list is the products co-viewed with `source`, or the popularity ranking if that is null, scaled by
        `weight`. Each is scanned in rank order in growing batches, until its score falls below that of the
        user's lowest-ranked recommendation. The result is the same as that of a full scan.
        """
        previous_results: list[DataFrame] = []
        scanned_depth = 0
        while True:
            depth = scanned_depth + min(8 * scanned_depth + 4 * n_products, MAX_STRIDE)
            candidates = materialize(
                self._entries(candidate_lists, scanned_depth + 1, depth)
            )
            unseen = candidates.select(*_USER_PRODUCT_KEY, "score").join(
                self.tastes, _USER_PRODUCT_KEY, "left_anti"
            )
            scores = (
                reduce(DataFrame.unionByName, previous_results, unseen)
                .groupBy(*_USER_PRODUCT_KEY)
                .agg(F.max("score").alias("score"))
            )
            top_products = materialize(
                top_n_per_group(
                    scores, ["user_id"], [F.desc("score"), "product_id"], n_products
                )
            )
            thresholds = top_products.filter(F.col("place") == n_products).select(
                "user_id", F.col("score").alias("bar")
            )
            last_scanned = candidates.filter(F.col("rank") == depth).join(
                thresholds, "user_id", "left"
            )
            candidate_lists = last_scanned.filter(
                F.col("score") >= F.zeroifnull("bar")
            ).select("user_id", "source", "weight")
            if candidate_lists.isEmpty():
                return top_products.select("user_id", "place", "product_id", "score")
            previous_results = [top_products.drop("place")]
            scanned_depth = depth

    def _entries(
        self, candidate_lists: DataFrame, min_rank: int, max_rank: int
    ) -> DataFrame:
        """Return each list's `product_id` and `score` at every `rank` from `min_rank` to `max_rank` inclusive."""
        in_rank_range = F.col("rank").between(min_rank, max_rank)
        ranks = candidate_lists.filter(F.isnull("source")).withColumn(
            "rank", F.explode(F.sequence(F.lit(min_rank), F.lit(max_rank)))
        )
        popular = ranks.join(F.broadcast(self.popularity.filter(in_rank_range)), "rank")
        entries = candidate_lists.join(
            self.companions.filter(in_rank_range), "source"
        ).unionByName(popular)
        return entries.withColumn("score", F.col("weight") * F.col("share")).drop(
            "share"
        )


def _rank_coviewed_products(views: DataFrame) -> DataFrame:
    """Rank the products viewed within `COOCCURRENCE_WINDOW` of each `source` by their `share` of its co-views."""
    timeline = Timeline.of(views, ["user_id"])
    lag_columns = ["product_id"]
    for offset in range(COOCCURRENCE_WINDOW):
        lag_columns.append(f"back_{offset + 1}")
        timeline = timeline.add(**{lag_columns[-1]: Previous(lag_columns[-2])})
    pairs = timeline.rows.select(
        "product_id", F.explode(F.array(*lag_columns[1:])).alias("source")
    )
    reversed_pair = F.struct(
        F.col("product_id").alias("source"), F.col("source").alias("product_id")
    )
    counts = (
        pairs.filter(F.col("product_id") != F.col("source"))
        .select(F.inline(F.array(F.struct("source", "product_id"), reversed_pair)))
        .groupBy("source", "product_id")
        .agg((-F.count("*")).alias("negated_count"))
    )
    ranked = Timeline.of(
        materialize(counts), ["source"], ["negated_count", "product_id"]
    ).add(rank=RunningSum(F.lit(1)), negated_total=PartitionSum("negated_count"))
    share = (F.col("negated_count") / (F.col("negated_total") - SHRINKAGE)).alias(
        "share"
    )
    return materialize(ranked.rows.select("source", "product_id", "rank", share))


def _rank_by_popularity(view_counts: DataFrame) -> DataFrame:
    """Rank products by distinct viewers and compute each one's `share` of the total; lower ids win ties."""
    viewers = materialize(
        view_counts.groupBy("product_id").agg((-F.count("*")).alias("negated_viewers"))
    )
    ranked = Timeline.of(viewers, [], ["negated_viewers", "product_id"]).add(
        rank=RunningSum(F.lit(1)), everyone=PartitionSum("negated_viewers")
    )
    share = (F.col("negated_viewers") / F.col("everyone")).alias("share")
    return materialize(ranked.rows.select("product_id", "rank", share))


def count_hits(holdout_views: DataFrame, **suggestions: DataFrame) -> DataFrame:
    """Count the suggestions of each named method and how many of them their users later viewed."""
    viewed = holdout_views.select(
        *_USER_PRODUCT_KEY, F.lit(True).alias("hit")
    ).distinct()
    labeled = (
        df.select(*_USER_PRODUCT_KEY, F.lit(method).alias("method"))
        for method, df in suggestions.items()
    )
    by_method = (
        reduce(DataFrame.unionByName, labeled)
        .join(viewed, _USER_PRODUCT_KEY, "left")
        .groupBy("method")
    )
    return by_method.agg(
        F.count("*").alias("n_suggestions"), F.count("hit").alias("n_hits")
    )
