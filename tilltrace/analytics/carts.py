"""Reconstruct cart state by replaying logged actions.

Add increments a product's quantity, Remove decrements it unless it is zero, and a reservation clears the cart.
This needs no iteration: the quantity is the running sum of +1 and -1 changes, minus the minimum of that
running sum if the minimum is negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.analytics.catalog import extract_product_observations
from tilltrace.functions.records import (
    in_flow,
    is_action,
    is_cart_add,
    is_order_action,
    succeeded,
)
from tilltrace.operators.itemsets import find_frequent_itemsets
from tilltrace.operators.joins import as_of_join
from tilltrace.operators.timeline import Following, MinBefore, RunningSum, Timeline
from tilltrace.runtime.scratch import materialize


def _select_cart_events(requests: DataFrame) -> DataFrame:
    """Select the requests that modify a cart: quantity changes (`change`) and reservations (`empties`)."""
    is_cart_update = (
        in_flow("cart_action") & succeeded() & F.col("product_id").isNotNull()
    )
    quantity_delta = F.when(F.col("cart_action") == "Add", 1).when(
        F.col("cart_action") == "Remove", -1
    )
    events = requests.filter(in_flow("cart_action", "order")).select(
        "user_id",
        "ts",
        "seq",
        "product_id",
        "order_id",
        F.when(is_cart_update, quantity_delta).alias("change"),
        is_order_action("Reserve").alias("empties"),
    )
    return materialize(events.filter(F.col("change").isNotNull() | F.col("empties")))


def _build_cart_lines(requests: DataFrame) -> DataFrame:
    """Compute each cart's line items at reservation time. `reservation` is null for a user's current cart."""
    timeline = (
        Timeline.of(_select_cart_events(requests), ["user_id"])
        .add(
            reservation=Following(
                F.when(F.col("empties"), F.struct("seq", "order_id", "ts"))
            )
        )
        .add("reservation", "product_id", level=RunningSum("change"))
    )
    return (
        timeline.rows.filter(~F.col("empties"))
        .groupBy("user_id", "reservation", "product_id")
        .agg((F.sum("change") - F.least(F.min("level"), F.lit(0))).alias("quantity"))
        .filter(F.col("quantity") > 0)
    )


def cart_contents(requests: DataFrame) -> DataFrame:
    """Return the products and quantities currently in each user's cart."""
    return (
        _build_cart_lines(requests)
        .filter(F.isnull("reservation"))
        .select("user_id", "product_id", "quantity")
    )


def ordered_products(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each reservation's line items, using the latest price shown to any user as of the reservation."""
    line_items = _build_cart_lines(requests).filter(F.col("reservation").isNotNull())
    line_items = line_items.select(
        "reservation.seq",
        "product_id",
        "user_id",
        "reservation.order_id",
        "reservation.ts",
        "quantity",
    )
    priced_items = as_of_join(
        materialize(line_items),
        extract_product_observations(records, "price"),
        ["product_id"],
        "price",
    )
    return priced_items.withColumn("line_total", F.try_multiply("quantity", "price"))


def cart_listing_drift(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Find cart listings whose total quantity differs from that of the reconstructed cart."""
    listed_units = F.aggregate(
        "cart.quantity", F.lit(0).cast("bigint"), lambda acc, x: acc + F.zeroifnull(x)
    )
    listings = records.filter(is_action("CardListRedisRep") & succeeded()).select(
        "user_id", "ts", "seq", F.zeroifnull(listed_units).alias("listed_units")
    )
    # A removal is a no-op if and only if it takes the running sum to a new minimum below zero.
    is_effective = F.col("level") >= F.least("lowest", F.lit(0))
    timeline = (
        Timeline.of(
            _select_cart_events(requests).unionByName(
                listings, allowMissingColumns=True
            ),
            ["user_id"],
        )
        .add(cart_no=RunningSum("empties"))
        .add("cart_no", "product_id", level=RunningSum("change"))
        .add("cart_no", "product_id", lowest=MinBefore("level"))
        .add(
            "cart_no", expected_units=RunningSum(F.when(is_effective, F.col("change")))
        )
    )
    mismatches = timeline.rows.filter(F.col("listed_units") != F.col("expected_units"))
    return mismatches.select("seq", "user_id", "ts", "listed_units", "expected_units")


def frequent_baskets(
    records: DataFrame, min_baskets: int = 3, max_size: int = 3
) -> DataFrame:
    """Find frequent itemsets and their support, treating each reserved cart's add requests as one basket."""
    is_reserve = is_action("OrderActionReq") & (F.col("order_action") == "Reserve")
    events = records.filter(
        is_reserve | (is_cart_add() & F.col("product_id").isNotNull())
    ).select(
        "user_id",
        "ts",
        "seq",
        F.col("product_id").alias("item"),
        is_reserve.alias("closes"),
    )
    timeline = Timeline.of(events, ["user_id"]).add(
        basket=Following(F.when(F.col("closes"), F.col("seq")))
    )
    basket_items = materialize(
        timeline.rows.filter(~F.col("closes") & F.col("basket").isNotNull())
        .select("basket", "item")
        .distinct()
    )
    n_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    return find_frequent_itemsets(basket_items, min_baskets, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "n_baskets",
        (F.col("n_baskets") / n_baskets).alias("support"),
    )
