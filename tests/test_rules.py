"""Tests for business rules, each using a minimal set of log records."""

import pytest

from tests.builders import timestamp_at, make_record, records, request
from tests.comparison import sorted_rows
from tilltrace.analytics import carts, health, logins, orders, traffic
from tilltrace.functions.times import MINUTE, instant
from tilltrace.operators.requests import (
    assemble_requests,
    check_request_order,
    select_operations,
)
from tilltrace.sources.protocol import FLOWS


@pytest.fixture
def assembled(spark, flow_steps):
    return lambda *record_groups: assemble_requests(
        records(spark, *record_groups), flow_steps
    )


def order(action, seconds, **fields):
    return request("order", seconds, **{"order_id": 9, "order_action": action} | fields)


def test_login_attempt_is_matched_to_every_subsequent_logout(spark):
    records_df = records(
        spark,
        request("login", 0.9, status="Invalid"),
        request("logout", 10.1),
        request("logout", 20),
    )
    assert sorted_rows(
        logins.time_online_by_logout(records_df).select("time", "spent")
    ) == [(timestamp_at(10), 10), (timestamp_at(20), 20)]
    assert logins.confirmed_sessions(records_df).isEmpty()


def test_failed_logout_leaves_user_offline_but_authenticated(spark, assembled):
    record_groups = [
        request("login", 0),
        request("logout", 60, status="Invalid"),
        request("catalog", 70),
    ]
    assert sorted_rows(logins.online_users(records(spark, *record_groups))) == [
        (timestamp_at(0), 1, 1),
        (timestamp_at(60), 0, -1),
    ]
    assert logins.unauthenticated_requests(assembled(*record_groups)).isEmpty()


def test_login_after_failures_uses_inclusive_bounds_for_both_windows(spark):
    failures = [
        make_record("LoginRep", seconds, status="Invalid")
        for seconds in (69.999999, 70, 80, 90, 100)
    ]
    request_ids_by_time = {100: 2, 500: 2, 1000: 3, 1001: 4}
    payments = [
        make_record("PaymentReq", seconds, request_id=request_id)
        for seconds, request_id in request_ids_by_time.items()
    ]
    records_df = records(
        spark,
        payments,
        failures,
        make_record("LoginRep", 100, status="Valid"),
        failures[-1],
    )
    assert sorted_rows(
        logins.login_after_failures(records_df).select("n_failures", "n_payments")
    ) == [(4, 2)]


def test_check_request_order_classifies_step_sequences(spark, flow_steps):
    actions = FLOWS["product"][1]
    cases = [
        ([0, 1, 2, 3, 4], "Valid", "ok"),
        ([0, 1, 2], "Invalid", "ok"),
        ([0, 1, 2], "Valid", "incomplete"),
        ([0, 2, 1], "Valid", "out_of_order"),
        ([1, 0, 1], "Valid", "duplicate"),
    ]
    log = [
        make_record(
            actions[step],
            0,
            request_id=request_id,
            status=status if step == 2 else None,
        )
        for request_id, (steps, status, _) in enumerate(cases)
        for step in steps
    ]
    result_df = check_request_order(
        records(spark, log, make_record("loginreq", 0, request_id=9)), flow_steps
    )
    assert [row[-1] for row in sorted_rows(result_df)] == [
        *(expected for *_, expected in cases),
        "unknown_action",
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    records_df = records(
        spark,
        [make_record("CatalogReq", seconds) for seconds in (10, 1810, 3610.000001)],
    )
    assert sorted_rows(
        traffic.activity_sessions(records_df).select("start_ts", "n_records")
    ) == [
        (timestamp_at(10), 2),
        (timestamp_at(3610.000001), 1),
    ]


def test_aggregation_intervals_are_configurable(spark, flow_steps):
    records_df = records(
        spark,
        request("catalog", 0),
        request("catalog", 299, user_id=2),
        request("catalog", 300),
    )
    counts = traffic.operation_counts(
        select_operations(records_df, flow_steps), 5 * MINUTE
    )
    assert sorted_rows(counts) == [
        (timestamp_at(0), "catalog", "", 2),
        (timestamp_at(300), "catalog", "", 1),
    ]
    assert sorted_rows(traffic.active_viewers(records_df, 10 * MINUTE)) == [
        (timestamp_at(0), 2, 3)
    ]


def test_removing_missing_product_is_noop_and_reservation_clears_cart(assembled):
    actions = ["Remove", "Add", "Remove", "Remove", "Add", "Add"]
    cart_updates = [
        request("cart_action", n, cart_action=action, product_id=5)
        for n, action in enumerate(actions)
    ]
    assert sorted_rows(carts.cart_contents(assembled(*cart_updates))) == [(1, 5, 2)]
    assert carts.cart_contents(assembled(*cart_updates, order("Reserve", 10))).isEmpty()


def test_out_of_sequence_order_actions_trigger_alarms(assembled):
    requests_df = assembled(
        order("Reserve", 0),
        order("Refund", 1),
        order("Paid", 2),
        order("Paid", 3, user_id=2),
    )
    assert sorted_rows(orders.refund_before_paid_alarms(requests_df).drop("seq")) == [
        (1, 9, timestamp_at(1), timestamp_at(2))
    ]
    assert sorted_rows(
        orders.paid_without_reservation(requests_df).select("user_id", "order_id")
    ) == [(2, 9)]


def test_payment_deadline_is_inclusive(assembled):
    requests_df = assembled(
        order("Reserve", 0),
        order("Reserve", 0, order_id=10),
        order("Reserve", 2000, order_id=11),
        request("payment", 900, order_id=9),
        request("payment", 901, order_id=10),
    )
    expired = orders.expired_reservations(requests_df, now=instant(timestamp_at(2900)))
    assert sorted_rows(expired.select("order_id", "deadline", "late_payment_ts")) == [
        (10, timestamp_at(900), timestamp_at(901))
    ]


def test_normalize_statement_masks_numbers_and_string_literals(spark):
    # The digest is a dummy value.
    records_df = records(
        spark,
        make_record(
            "LoginDbReq",
            0,
            query_text="SELECT 1 FROM t2\n\tWHERE digest = 'a 9f' AND x = '7",
        ),
    )
    normalized_df = records_df.select(
        health.normalize_statement("query_text").alias("shape")
    )
    assert sorted_rows(normalized_df) == [
        ("SELECT ? FROM t? WHERE digest = ? AND x = '?",)
    ]
