"""Products: their views, their prices, and how listings lead to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.records import (
    from_service,
    is_action,
    is_product_view,
    succeeded,
)
from tilltrace.functions.times import MINUTE, shift_time, utc_date
from tilltrace.operators.graphs import page_rank
from tilltrace.operators.joins import as_of_join, top_n_per_group
from tilltrace.operators.timeline import Following, Previous, RunningSum, Timeline

OBSERVATION_ORDER = ("ts", "seq", "entry")

# The steps of the main catalog page; every other action of the service is the unknown step.
CATALOG_ACTIONS = ("CatalogReq", "CatalogDbReq", "CatalogDbRep")
UNKNOWN_STEP = 4


def catalog_step_states(records: DataFrame) -> DataFrame:
    """The catalog service's records with their state and step, a listing once for each of its products."""
    known = is_action(*CATALOG_ACTIONS)
    is_listing = is_action("CatalogDbRep")
    step = (
        F.array_position(F.lit(list(CATALOG_ACTIONS)), F.col("action")).cast("int") - 1
    )
    listed = F.posexplode_outer(F.when(is_listing, F.col("products.product_id"))).alias(
        "entry", "product_id"
    )
    return (
        records.filter(from_service("Catalog"))
        .select("seq", "user_id", "ts", "action", "status", listed)
        .select(
            "seq",
            F.zeroifnull(F.col("entry") + 1).alias("entry_no"),
            "user_id",
            "ts",
            F.when(known, F.col("action")).otherwise("unknownCommand").alias("state"),
            F.when(known, step).otherwise(UNKNOWN_STEP).alias("step"),
            (known & (~is_listing | succeeded())).alias("ok"),
            "product_id",
        )
    )


def product_views(records: DataFrame) -> DataFrame:
    """Views and distinct viewers of each product."""
    views = records.filter(is_product_view()).groupBy("product_id")
    return views.agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers")
    )


def product_user_views(records: DataFrame) -> DataFrame:
    """Views of each product by each user, with the first and the last."""
    views = records.filter(is_product_view()).groupBy("product_id", "user_id")
    return views.agg(
        F.count("*").alias("views"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_products_daily(records: DataFrame, n_products: int = 10) -> DataFrame:
    """The most viewed products of each day, with their share of the day's views."""
    views = records.filter(is_product_view()).withColumn("log_date", utc_date("ts"))
    counts = views.groupBy("log_date", "product_id").agg(F.count("*").alias("views"))
    totals = counts.groupBy("log_date").agg(F.sum("views").alias("day_views"))
    top = top_n_per_group(
        counts, ["log_date"], [F.desc("views"), "product_id"], n_products
    )
    share = (F.col("views") / F.col("day_views")).alias("share")
    return top.join(totals, "log_date").select(
        "log_date", "place", "product_id", "views", share
    )


def extract_product_observations(records: DataFrame, *fields: str) -> DataFrame:
    """One row per known product in a successful reply: its place in `SIGHTING_ORDER` and its `fields`.

    Naming the fields keeps the long descriptions out of the scan unless they are wanted.
    """
    entries = F.arrays_zip(
        *(F.col(f"products.{name}").alias(name) for name in ("product_id", *fields))
    )
    return (
        records.filter(succeeded())
        .select("ts", "seq", entries.alias("entries"))
        .select("ts", "seq", F.posexplode("entries").alias("entry", "product"))
        .select(*OBSERVATION_ORDER, "product.*")
        .filter(F.col("product_id").isNotNull())
    )


def price_history(records: DataFrame) -> DataFrame:
    """Each product's periods of one price; a period lasts until another price is sighted."""
    priced = extract_product_observations(records, "price").filter(
        F.col("price").isNotNull()
    )
    timeline = (
        Timeline.of(priced, ["product_id"], OBSERVATION_ORDER)
        .add(previous_price=Previous("price"), next_ts=Following("ts"))
        .add(period_no=RunningSum(~F.col("price").eqNullSafe(F.col("previous_price"))))
    )
    return timeline.rows.groupBy("product_id", "period_no", "price").agg(
        F.min("ts").alias("valid_from"),
        F.when(F.count("next_ts") == F.count("*"), F.max("next_ts")).alias("valid_to"),
        F.count("*").alias("n_sightings"),
    )


def _explode_listed_products(records: DataFrame, *actions: str) -> DataFrame:
    """The successful replies with one of `actions`, once for each distinct `product_id` they list."""
    listed = F.explode(F.array_distinct("products.product_id"))
    replies = records.filter(is_action(*actions) & succeeded())
    return replies.withColumn("product_id", listed).filter(
        F.col("product_id").isNotNull()
    )


def listing_click_through(
    records: DataFrame, patience: timedelta = 5 * MINUTE
) -> DataFrame:
    """Per product and kind of listing, how often it was shown and then opened within `patience`."""
    source = (
        F.when(is_action("CatalogDbRep"), "catalog").otherwise("linked").alias("source")
    )
    shown = _explode_listed_products(
        records, "CatalogDbRep", "CatalogLinkedProductsDbRep"
    )
    impressions = shown.select("user_id", "product_id", "ts", "seq", source)
    views = records.filter(is_product_view()).withColumn("view_ts", F.col("ts"))
    followed = as_of_join(
        impressions,
        views,
        ["user_id", "product_id"],
        "view_ts",
        forward=True,
        inclusive=False,
    )
    opened = F.col("view_ts") <= shift_time("ts", patience)
    return (
        followed.groupBy("source", "product_id")
        .agg(F.count("*").alias("n_impressions"), F.count_if(opened).alias("n_opened"))
        .withColumn("open_rate", F.col("n_opened") / F.col("n_impressions"))
    )


def linked_product_rank(records: DataFrame) -> DataFrame:
    """The PageRank of each product in the graph of the shop's linked-product lists."""
    request = ["request_id", "user_id"]
    viewed = (
        records.filter(is_product_view())
        .select(*request, F.col("product_id").alias("src"))
        .distinct()
    )
    linked = _explode_listed_products(records, "CatalogLinkedProductsDbRep").select(
        *request, F.col("product_id").alias("dst")
    )
    links = linked.distinct().join(viewed, request).filter(F.col("src") != F.col("dst"))
    return page_rank(links).withColumnRenamed("node", "product_id")
