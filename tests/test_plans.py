"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tilltrace.analytics.traces import user_histories
from tilltrace.plans import get_named_queries
from tilltrace.sources.tables import read_records


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        df = (
            get_named_queries()[query](spark, f"{data_root}/sf0.001")
            if isinstance(query, str)
            else query
        )
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_read_schemas(plan):
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize(
    "name",
    [
        "login_after_failures",
        "listing_click_through",
        "expired_reservations",
        "query_shape_stats",
        "offset_progress",
        "incident_timeline",
        "decode_reply_lists",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["decode_log_messages", "decode_reply_lists", "preview_stored_tables"]
)
def test_json_is_parsed_in_single_operator(plan_of, name):
    assert sum("parseJson" in operator for operator in plan_of(name).split("\n\n")) == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("service_health", "provider|amount|products"),
        ("price_history", "description"),
        ("listing_click_through", "description|price"),
        ("catalog_step_states", "description|price"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert not re.search(unread, get_read_schemas(plan_of(name)))


@pytest.mark.parametrize(
    "name", ["top_products_daily", "top_lagging_series", "preview_stored_tables"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit.*\n.*\n.*Partial", plan_of(name))


def test_filters_are_pushed_down_to_scan(spark, data_root, plan_of):
    assert "EqualTo(action,CatalogProductReq)" in plan_of("product_views")
    assert "EqualTo(metric,kafka_consumergroup_group_lag_seconds)" in plan_of(
        "group_max_lag"
    )
    assert re.search(
        r"PushedFilters: .*In\(action, \[OrderAction", plan_of("payment_reconciliation")
    )
    assert (
        "StringEndsWith(metric,records_lead)"
        in re.search("PushedFilters: .*", plan_of("gauge_panels"))[0]
    )
    history_df = user_histories(read_records(spark, f"{data_root}/sf0.001"), user_id=77)
    assert "EqualTo(user_id,77)" in plan_of(history_df)


@pytest.mark.parametrize(
    "name", ["assemble_requests", "user_histories", "price_history", "gauge_panels"]
)
def test_plan_has_single_shuffle(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 1
