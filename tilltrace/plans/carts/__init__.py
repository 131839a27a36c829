"""Queries for current and historical cart contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analytics import carts
from tilltrace.plans.inputs import read_requests
from tilltrace.sources.tables import read_records


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's current cart from cart actions and reservations."""
    return carts.cart_contents(read_requests(spark, data_dir))


def ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the cart at each reservation, with their prices."""
    return carts.ordered_products(
        read_requests(spark, data_dir), read_records(spark, data_dir)
    )


def cart_listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart listings that do not match the cart reconstructed from logged actions."""
    return carts.cart_listing_drift(
        read_requests(spark, data_dir), read_records(spark, data_dir)
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three products that users add to the cart together."""
    return carts.frequent_baskets(read_records(spark, data_dir))
