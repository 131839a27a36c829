"""Traffic analytics: operation counts, active viewers, sessions and the purchase funnel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.records import (
    failed,
    in_flow,
    is_action,
    is_cart_add,
    is_order_action,
    is_page_view,
    succeeded,
)
from tilltrace.functions.times import HOUR, MINUTE, floor_time, shift_time, utc_date
from tilltrace.operators.timeline import Following, Timeline, flag_funnel_stages
from tilltrace.runtime.scratch import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def operation_counts(operations: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Count operations per interval and flow, breaking down the order flow by action."""
    order_action = F.coalesce(
        F.when(in_flow("order"), F.col("order_action")), F.lit("")
    )
    return operations.groupBy(
        floor_time("ts", interval).alias("hour_start"),
        "flow",
        order_action.alias("order_action"),
    ).agg(F.count("*").alias("n"))


def active_viewers(records: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Count distinct viewers and page views per interval."""
    return (
        records.filter(is_page_view())
        .groupBy(floor_time("ts", interval).alias("minute_start"))
        .agg(
            F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_views")
        )
    )


def user_counters(records: DataFrame) -> DataFrame:
    """Count main catalog page views and add-to-cart requests per user, on batch or streaming input."""
    is_catalog_view = is_action("CatalogReq")
    return (
        records.filter(is_catalog_view | is_cart_add())
        .groupBy("user_id")
        .agg(
            F.count_if(is_catalog_view).alias("catalog_views"),
            F.count_if(is_cart_add()).alias("cart_adds"),
        )
    )


def page_cart_fetches(requests: DataFrame) -> DataFrame:
    """Flag whether the user's next request after each product or catalog page fetched the cart that page displays."""
    history = materialize(requests.select("seq", "user_id", "request_id", "flow", "ts"))
    with_next_flow = (
        Timeline.of(history, ["user_id"]).add(next_flow=Following("flow")).rows
    )
    cart_loaded = F.col("next_flow").eqNullSafe("cart_list").alias("cart_loaded")
    return with_next_flow.filter(in_flow("product", "catalog")).select(
        *history.columns, "next_flow", cart_loaded
    )


def activity_sessions(records: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's records, starting a new session after inactivity longer than `gap`.

    A time bucket of width `gap` cannot span two sessions, so records are pre-aggregated to one row per user
    and bucket. This bounds the size of each window partition, even for very active users.
    """
    counts = {
        "n_records": F.count("*"),
        "n_page_views": F.count_if(is_page_view()),
        "n_errors": F.count_if(failed()),
    }
    buckets = records.groupBy("user_id", floor_time("ts", gap)).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *(count.alias(name) for name, count in counts.items()),
        F.bool_or(is_action("LogoutReq")).alias("logged_out"),
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    return (
        buckets.withColumn(
            "after_pause",
            F.col("start_ts") > shift_time(F.lag("end_ts").over(user_window), gap),
        )
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in counts),
            F.bool_or("logged_out").alias("logged_out"),
        )
        .drop("visit")
    )


def purchase_funnel(requests: DataFrame) -> DataFrame:
    """Count users per day reaching each funnel stage in order: login, product view, add to cart, reserve, pay."""
    stages = {
        "n_login": in_flow("login"),
        "n_viewed": in_flow("product"),
        "n_added": in_flow("cart_action") & (F.col("cart_action") == "Add"),
        "n_reserved": is_order_action("Reserve"),
        "n_paid": in_flow("payment"),
    }
    funnel_events = materialize(
        requests.filter(
            in_flow("login", "product", "cart_action", "order", "payment") & succeeded()
        ).select(
            "user_id",
            utc_date("ts").alias("log_date"),
            "ts",
            "seq",
            "flow",
            "status",
            "cart_action",
            "order_action",
        )
    )
    return (
        flag_funnel_stages(Timeline.of(funnel_events, ["user_id", "log_date"]), stages)
        .groupBy("user_id", "log_date")
        .agg(*(F.bool_or(name).alias(name) for name in stages))
        .filter("n_login")
        .groupBy("log_date")
        .agg(*(F.count_if(name).alias(name) for name in stages))
    )
