"""Queries for product views, listings, prices, links and recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import catalog, sketches
from tilltrace.functions.records import is_product_view
from tilltrace.functions.times import instant
from tilltrace.models.recommendations import Recommender, count_hits
from tilltrace.plans.inputs import HOLDOUT_START
from tilltrace.runtime.scratch import new_folder, write_report, write_table
from tilltrace.sources.tables import read_messages, read_records
from tilltrace.streaming.counters import ProductViews
from tilltrace.streaming.merges import ProductCatalog
from tilltrace.streaming.replay import replay, split_into_loads


def catalog_step_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map catalog service records to steps, including the products in each listing."""
    return catalog.catalog_step_states(read_records(spark, data_dir))


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and viewers per product."""
    return catalog.product_views(read_records(spark, data_dir))


def product_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per product and user."""
    return catalog.product_user_views(read_records(spark, data_dir))


def stream_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and publish view counts per product and per product-user pair from the raw log stream."""
    return replay(
        ProductViews(spark, new_folder(spark, "product_views")),
        read_messages(spark, data_dir),
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products per day, with their share of daily views."""
    return catalog.top_products_daily(read_records(spark, data_dir))


def listing_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rates for products shown in the catalog or as linked products."""
    return catalog.listing_click_through(read_records(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price validity intervals from the prices shown in replies."""
    return catalog.price_history(read_records(spark, data_dir))


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest description and price over several incremental loads."""
    product_catalog = ProductCatalog(spark, new_folder(spark, "products"))
    return product_catalog.merge_all(split_into_loads(read_records(spark, data_dir)))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct viewers over the trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_viewer_sketches(read_records(spark, data_dir))
    return sketches.product_reach(
        write_table(daily_sketches, new_folder(spark, "viewer_sketches"))
    )


def linked_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the linked-product graph."""
    return catalog.linked_product_rank(read_records(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Write ten recommendations per user and report their holdout hits against a popularity baseline."""
    output_dir = new_folder(spark, "recommendations")
    views = read_records(spark, data_dir).filter(is_product_view())
    is_training = F.col("ts") < instant(holdout_start)
    model = Recommender.learn(views.filter(is_training))
    recommendations = write_table(model.suggest(), f"{output_dir}/suggestions")
    hits = count_hits(
        views.filter(~is_training),
        model=recommendations,
        popularity=model.suggest_popular(),
    )
    write_report(hits, f"{output_dir}/hits")
    return recommendations
