"""Test that every query with a SQL definition returns exactly the same rows as that definition."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tilltrace.plans import get_named_queries
from tilltrace.plans.definitions import load_sql_definitions

QUERIES = get_named_queries()
SQL_DEFINITIONS = load_sql_definitions()

# Queries that order rows within a key and therefore use a different code path for skewed keys.
ORDERED_QUERIES = (
    "request_histories",
    "user_histories",
    "time_online_by_logout",
    "confirmed_sessions",
    "online_users_by_minute",
    "unauthenticated_requests",
    "failed_login_episodes",
    "login_after_failures",
    "page_cart_fetches",
    "purchase_funnel",
    "unusual_user_days",
    "listing_click_through",
    "price_history",
    "cart_contents",
    "ordered_products",
    "cart_listing_drift",
    "frequent_baskets",
    "user_orders",
    "paid_without_reservation",
    "expired_reservations",
    "refund_before_paid_alarms",
    "checkout_progress",
    "provider_payment_report",
    "provider_outages",
    "delivery_quality_report",
    "metric_anomalies",
    "stream_confirmed_sessions",
)

# Additional queries that are sensitive to ties, boundary values or how the input is split into loads.
TIE_SENSITIVE_QUERIES = (
    "assemble_requests",
    "check_request_order",
    "activity_sessions",
    "threshold_alerts",
    "topic_throughput",
    "jvm_rate_totals",
    "offset_progress",
    "top_lagging_series",
    "dashboard_label_values",
    "stalled_consumers",
    "order_status_upsert",
    "product_catalog_upsert",
    "daily_user_summary_merge",
    "downsample_metrics",
)


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(SQL_DEFINITIONS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_every_sql_definition_has_a_query():
    assert SQL_DEFINITIONS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_shop_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", ORDERED_QUERIES + TIE_SENSITIVE_QUERIES)
def test_query_matches_sql_on_messy_data_with_sliced_keys(
    spark, messy_shop, tiny_slices, name
):
    assert_query_matches_sql(spark, name, messy_shop)
