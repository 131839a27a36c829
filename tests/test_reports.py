"""Edge case tests for reports, with manually calculated expected rows."""

from datetime import date
from math import log

import pytest

from tests.builders import (
    timestamp_at,
    message,
    make_messages_df,
    make_record,
    records,
    request,
    samples,
    series,
)
from tests.comparison import sorted_rows
from tilltrace.analytics.metrics import (
    GROUP_LAG,
    GROUP_MAX_LAG_SECONDS,
    GROUP_OFFSET,
    LATEST_OFFSET,
)
from tilltrace.plans import get_named_queries

TODAY = date(2024, 1, 3)
TOMORROW = date(2024, 1, 4)
MIDNIGHT = 3600


@pytest.fixture
def shop(spark, flow_steps, tmp_path):
    """Provide a factory that writes input tables to Parquet and returns a function to run named queries on them."""

    def write_tables(**tables):
        for name, df in (tables | {"flow_steps": flow_steps}).items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return lambda name, *drop_columns: sorted_rows(
            get_named_queries()[name](spark, str(tmp_path)).drop(*drop_columns)
        )

    return write_tables


def order(action, seconds, order_id, **fields):
    return request("order", seconds, order_id=order_id, order_action=action, **fields)


def make_payment_request(seconds, order_id, amount, **fields):
    return request("payment", seconds, order_id=order_id, amount=amount, **fields)


def make_cart_request(action, seconds, product_id, **fields):
    return request(
        "cart_action", seconds, cart_action=action, product_id=product_id, **fields
    )


def make_listing_record(seconds, *prices, status="Valid", action="CatalogDbRep"):
    return make_record(
        action,
        seconds,
        status=status,
        products=[(product, None, price) for product, price in prices],
    )


def test_order_reports(spark, shop):
    completed = [
        order("Reserve", 0, 1),
        make_payment_request(1, 1, 30, status="Invalid"),
        make_payment_request(2, 1, 30),
        order("Paid", 3, 1),
    ]
    out_of_sequence = [make_payment_request(4, 2, 5), order("Reserve", 5, 2)]
    unpaid = [order("Reserve", 6, 3, status="Invalid"), order("Paid", 7, 3)]
    refunded = [
        make_payment_request(8, 4, 20),
        make_payment_request(9, 4, None),
        order("Refund", MIDNIGHT, 4),
        order("Refund", MIDNIGHT + 1, 4),
    ]
    run_query = shop(
        log_records=records(
            spark,
            *completed,
            *out_of_sequence,
            *unpaid,
            *refunded,
            make_payment_request(0, None, 99),
        )
    )
    assert run_query("user_orders", "user_id") == [
        (1, timestamp_at(0), timestamp_at(3), "Reserve>Paid", 2, 30),
        (2, timestamp_at(4), timestamp_at(5), "Reserve", 1, 5),
        (3, timestamp_at(6), timestamp_at(7), "Paid", 0, 0),
        (4, timestamp_at(8), timestamp_at(MIDNIGHT + 1), "Refund>Refund", 2, 20),
    ]
    assert run_query("checkout_progress", "user_id") == [
        (1, "paid", timestamp_at(0), timestamp_at(2), timestamp_at(3)),
        (2, "reserved", timestamp_at(5), None, None),
        (3, "none", None, None, None),
        (4, "none", None, None, None),
    ]
    assert run_query("payment_reconciliation", "user_id") == [
        (2, "charged_not_marked", 1, 5, 0, False),
        (3, "marked_not_charged", 0, 0, 1, False),
        (4, "charged_twice", 2, 20, 0, True),
    ]
    assert run_query("daily_sales_ledger") == [
        (TODAY, 2, 2, 0, 0, 55, 0, 55),
        (TOMORROW, 0, 0, 1, 1, 0, 20, 35),
    ]


def test_failed_payment_is_recovered_only_by_later_payment_for_same_order(spark, shop):
    failures = [
        make_payment_request(1, order_id, 10, provider="Visa", status="Invalid")
        for order_id in (1, 2, None)
    ]
    successes = [
        make_payment_request(0, 2, 7, provider="Visa"),
        make_payment_request(MIDNIGHT, 1, 10),
        make_payment_request(MIDNIGHT, None, None),
    ]
    assert shop(log_records=records(spark, *failures, *successes))(
        "provider_payment_report"
    ) == [
        (TODAY, "Visa", 4, 3, 0.75, 7, 1),
        (TOMORROW, "unknown", 2, 0, 0.0, 10, 0),
    ]


def test_cart_reports(spark, shop):
    prices = [
        make_listing_record(5, (7, 10), (7, 12)),
        make_listing_record(5, (7, 99), status="Invalid"),
        make_listing_record(6, (7, 50), (8, 50)),
    ]
    cart_updates = [
        make_cart_request("Remove", 0, 7),
        make_cart_request("Add", 1, 7),
        make_cart_request("Add", 2, 7),
        make_cart_request("Add", 3, 8),
    ]
    listings = [
        make_record("CardListRedisRep", seconds, status="Valid", cart=cart_items)
        for seconds, cart_items in [
            (2.5, [(9, 2)]),
            (4, [(7, 2), (8, None)]),
            (6, [(7, 1)]),
            (7, None),
        ]
    ]
    reservations = [order("Reserve", 5, 1), order("Reserve", 8, 2)]
    run_query = shop(
        log_records=records(spark, *reservations, prices, *cart_updates, listings)
    )
    assert run_query("ordered_products", "seq", "user_id") == [
        (7, 1, timestamp_at(5), 2, 12, 24),
        (8, 1, timestamp_at(5), 1, None, None),
    ]
    assert run_query("cart_listing_drift", "seq", "user_id") == [
        (timestamp_at(4), 2, 3),
        (timestamp_at(6), 1, 0),
    ]


def test_catalog_reports(spark, shop):
    replies = [
        make_listing_record(0, (7, 10), (7, 10), (8, None)),
        make_listing_record(100, (7, 12), (7, 10), action="CatalogLinkedProductsDbRep"),
        make_listing_record(300, (7, 10)),
    ]
    views = [
        make_record("CatalogProductReq", 300, product_id=7),
        make_record("CatalogProductReq", 300.001, product_id=8),
    ]
    run_query = shop(log_records=records(spark, replies, views, views))
    assert run_query("price_history") == [
        (7, 1, 10, timestamp_at(0), timestamp_at(100), 2),
        (7, 2, 12, timestamp_at(100), timestamp_at(100), 1),
        (7, 3, 10, timestamp_at(100), None, 2),
    ]
    assert run_query("listing_click_through") == [
        ("catalog", 7, 2, 1, 0.5),
        ("catalog", 8, 1, 0, 0.0),
        ("linked", 7, 1, 1, 1.0),
    ]


def test_visit_reports(spark, shop):
    until_midnight = [
        request("login", 0),
        request("product", 1),
        make_cart_request("Add", 2, 7),
        order("Reserve", MIDNIGHT, 1),
    ]
    out_of_sequence = [
        request("product", 0, 2),
        request("cart_list", 1, 2, status="Invalid"),
        request("login", 2, 2),
    ]
    next_day = [
        request("login", MIDNIGHT, 2),
        request("login", MIDNIGHT, 1, "Invalid"),
        request("catalog", 4000, 2),
    ]
    run_query = shop(
        log_records=records(spark, *until_midnight, *out_of_sequence, *next_day)
    )
    assert run_query("purchase_funnel") == [
        (TODAY, 2, 1, 1, 0, 0),
        (TOMORROW, 1, 0, 0, 0, 0),
    ]
    assert run_query("login_retention") == [
        (TODAY, 0, 2, 2, 1.0),
        (TODAY, 1, 1, 2, 0.5),
    ]
    assert run_query("page_cart_fetches", "seq", "request_id", "ts") == [
        (1, "product", "cart_action", False),
        (2, "catalog", None, False),
        (2, "product", "cart_list", True),
    ]


def test_surprisal_uses_transitions_learned_before_midnight(spark, shop):
    flows = {
        0: "login",
        1: "catalog",
        MIDNIGHT: "login",
        MIDNIGHT + 1: "catalog",
        MIDNIGHT + 2: "payment",
    }
    run_query = shop(
        log_records=records(
            spark, *(request(flow, seconds) for seconds, flow in flows.items())
        )
    )
    mean_surprisal = pytest.approx((log(9 / 2) + log(8)) / 2)
    max_surprisal = pytest.approx(log(8))
    assert run_query("unusual_user_days") == [
        (1, TOMORROW, 2, mean_surprisal, max_surprisal)
    ]


def test_health_reports(spark, shop):
    slow_login = [
        make_record("LoginReq", MIDNIGHT - 1),
        make_record("LoginRep", MIDNIGHT + 1.5, status="Valid"),
    ]
    failures = [
        request("login", seconds, status="Invalid")
        for seconds in (0, 0, 0, 28, 100, 130)
    ]
    run_query = shop(
        log_records=records(spark, slow_login, *failures, request("login", 9)[:2])
    )
    assert run_query("service_health") == [
        (timestamp_at(0), "login", 8, 6, 1, 0.75, 2_500_000)
    ]
    assert run_query("request_endings") == [
        (TODAY, "login", 1, 1, 0, 0.125),
        (TODAY, "login", 2, 7, 6, 0.875),
    ]
    assert run_query("failed_login_episodes") == [
        (1, 1, timestamp_at(29), timestamp_at(30), 4)
    ]


def test_delivery_quality(spark, shop):
    boundary_message = message("CatalogReq", -60)
    raw_messages = [
        boundary_message,
        boundary_message,
        message("CatalogReq", 9, wrapped=True),
        message("CatalogReq", 3),
        "x",
        "x",
    ]
    run_query = shop(log_messages=make_messages_df(spark, *raw_messages))
    assert run_query("delivery_quality_report") == [
        (timestamp_at(0), 6, 2, 1, 1, 1, 0, 61_000_000)
    ]


def test_metric_reports(spark, shop):
    def make_minute_points(*values):
        return [(60 * minute, value) for minute, value in enumerate(values)]

    samples_df = samples(
        spark,
        series(GROUP_OFFSET, make_minute_points(5, 5, 5, 5, 5), partition="0"),
        series(GROUP_LAG, make_minute_points(1, 2, 9, 2, 1), partition="0"),
        series(GROUP_OFFSET, make_minute_points(7, 7, 7, 7, 7), partition="1"),
        series(GROUP_LAG, make_minute_points(1, 1, 1, 1, 0), partition="1"),
        series(LATEST_OFFSET, make_minute_points(8), partition="0", instance="a"),
        series(LATEST_OFFSET, make_minute_points(9), partition="0", instance="b"),
        series(GROUP_MAX_LAG_SECONDS, make_minute_points(1, 2, 3), group="rising"),
        series(GROUP_MAX_LAG_SECONDS, make_minute_points(3, 2, 1), group="falling"),
        series(GROUP_MAX_LAG_SECONDS, make_minute_points(3, 2, None), group="sparse"),
        series("zookeeper_quorumsize", make_minute_points(3, 3), instance="a"),
        series("zookeeper_quorumsize", make_minute_points(3), instance="b"),
        series("zookeeper_numaliveconnections", make_minute_points(60)),
        series("zookeeper_inmemorydatatree_nodecount", make_minute_points(499)),
        series("zookeeper_inmemorydatatree_watchcount", make_minute_points(200)),
    )
    run_query = shop(metric_samples=samples_df)
    assert run_query("stalled_consumers") == [
        ("partition=0", timestamp_at(0), timestamp_at(240), 5, 5, 9)
    ]
    assert run_query("offset_progress")[:2] == [
        ("", "", "", timestamp_at(0), 12, 9, 2, 1),
        ("", "", "", timestamp_at(60), 12, None, 2, 2),
    ]
    assert run_query("lag_trend_forecast", "hour_start") == [
        ("group=falling", 3, timestamp_at(120), pytest.approx(1), 0),
        ("group=rising", 3, timestamp_at(120), pytest.approx(3), pytest.approx(18)),
    ]
    assert run_query("ensemble_status", "namespace") == [
        ("connections", timestamp_at(0), 60, "orange"),
        ("nodes", timestamp_at(60), 1, "red"),
        ("watchers", timestamp_at(0), 200, "red"),
        ("znodes", timestamp_at(0), 499, "green"),
    ]
