"""Tests for raw message decoding. All malformed messages and credentials here are synthetic."""

import json
from decimal import Decimal

from tests.builders import timestamp_at, message, make_messages_df
from tests.comparison import sorted_rows
from tilltrace.operators.messages import (
    data_without_secrets,
    decode_messages,
    decode_reply_lists,
    parse_messages,
    to_records,
)
from tilltrace.plans import ingestion
from tilltrace.sources.tables import read_flow_steps, read_records

VALID_MESSAGE = message("LoginReq")

REJECTION_CASES = [
    (VALID_MESSAGE, None),
    (f" \n{json.dumps(json.loads(VALID_MESSAGE), indent=2)}\r\n", None),
    (message("Prüfung/1", wrapped=True, data=None), None),
    (message("LoginReq", userId=-(2**63), requestId=2**63 - 1), None),
    (None, "blank"),
    (" \t\r\n", "blank"),
    (VALID_MESSAGE[:-1], "bad_json"),
    (VALID_MESSAGE + " and more", "bad_json"),
    (VALID_MESSAGE + VALID_MESSAGE, "bad_json"),
    (VALID_MESSAGE + ",1]", "bad_json"),
    (VALID_MESSAGE.replace('"', "'"), "bad_json"),
    ("NaN", "bad_json"),
    ("null", "bad_envelope"),
    ("3", "bad_envelope"),
    (f"[{VALID_MESSAGE}]", "bad_envelope"),
    (VALID_MESSAGE.replace("action", "Action"), "bad_envelope"),
    (VALID_MESSAGE.replace('"LoginReq"', "5"), "bad_envelope"),
    (message(""), "bad_envelope"),
    *(
        (message("LoginReq", userId=invalid_id), "bad_envelope")
        for invalid_id in ("314", 2.5, 5.0, True, 2**63, None, {}, [1])
    ),
    (VALID_MESSAGE.replace('"userId": 1', '"userId": 1e3'), "bad_envelope"),
    (message("LoginReq", userId={"requestId": 1}), "bad_envelope"),
    *(
        (message("LoginReq", time=invalid_time), "bad_envelope")
        for invalid_time in (
            "2023-02-29T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:00",
            "2024-01-01",
            1704067200,
        )
    ),
]


def test_messages_are_accepted_or_rejected_with_expected_reason(spark):
    parsed = parse_messages(
        make_messages_df(spark, *(text for text, _ in REJECTION_CASES))
    )
    assert [
        row[1:] for row in sorted_rows(parsed.select("seq", "raw", "reason"))
    ] == REJECTION_CASES


def test_timestamps_are_truncated_to_microseconds(spark):
    parsed = parse_messages(
        make_messages_df(
            spark, message("LoginReq", time="2024-01-03T23:00:00.999999999Z")
        )
    )
    assert sorted_rows(parsed.select("ts")) == [(timestamp_at(0.999999),)]


def test_plain_and_wrapped_formats_decode_identically(spark, flow_steps):
    plain = message("CardActionReq", data={"action": "Add", "productId": 8}, userId=5)
    wrapped = message(
        "CardActionReq",
        data={"productId": {"productId": 8}, "action": "Add"},
        userId=5,
        wrapped=True,
    )
    decoded = (
        decode_messages(make_messages_df(spark, plain, wrapped), flow_steps)
        .drop("seq")
        .distinct()
    )
    fields = decoded.select("user_id", "flow", "step", "product_id", "cart_action")
    assert sorted_rows(fields) == [(5, "cart_action", 0, 8, "Add")]


def test_type_mismatch_yields_null_without_dropping_record(spark, flow_steps):
    text = message(
        "PaymentReq",
        data={"orderId": "7", "provider": 3, "amount": 20, "status": "Valid"},
        logLevel=1,
    )
    decoded = decode_messages(make_messages_df(spark, text), flow_steps)
    fields = decoded.select("order_id", "provider", "amount", "status", "log_level")
    assert sorted_rows(fields) == [(None, None, 20, None, None)]


def test_reply_lists_keep_malformed_entries_and_skip_unsupported_payloads(spark):
    raw_messages = [
        message(
            "CatalogDbRep",
            data={
                "products": [
                    {"productId": 1, "price": {"price": 9}, "descr": "x"},
                    None,
                ]
            },
        ),
        message(
            "CatalogProductDbRep",
            data={"data": {"productId": "2", "description": "a\n😀"}},
        ),
        message("CardListRedisRep", data={"products": [[3, 4], [5]]}),
        message("CatalogProductDbRep", data={"data": None}),
        message("CatalogDbRep", data={"products": {"productId": 1}}),
    ]
    assert sorted_rows(
        decode_reply_lists(make_messages_df(spark, *raw_messages)).drop("action")
    ) == [
        (0, 1, 1, None, 9, None),
        (0, 2, None, None, None, None),
        (1, 1, None, "a\n😀", None, None),
        (2, 1, 3, None, None, 4),
        (2, 2, 5, None, None, None),
    ]


def test_json_payloads_round_trip(spark):
    payloads = [[], {"a": [1, {"b": None}]}, '{"quoted": 1}', 2.5, False]
    parsed = parse_messages(
        make_messages_df(
            spark, *(message("CatalogReq", data=data) for data in [*payloads, None])
        )
    )
    *serialized, null_payload = (
        row.data
        for row in parsed.orderBy("seq").select(data_without_secrets()).collect()
    )
    assert [json.loads(text) for text in serialized] == payloads
    assert null_payload is None


def test_duplicate_json_keys_use_last_value_in_default_session(spark):
    text = message("PaymentReq", data={"amount": 1}).replace(
        '"amount": 1', '"amount": 1, "amount": 2'
    )
    with_duplicate_keys = text.replace('"userId": 1', '"userId": "x", "userId": 7')
    assert sorted_rows(
        to_records(make_messages_df(spark.newSession(), with_duplicate_keys)).select(
            "user_id", "amount"
        )
    ) == [(7, 2)]


def test_extreme_numbers_preserve_precision(spark):
    payloads = [
        "1e400",
        f'{{"a": [-1E-400, {"7" * 45}, true, 2], "b\\"1": "x: 1e5 \\\\"}}',
        f"0.{'1' * 50}",
        '"[1e5"',
    ]
    raw_messages = [
        message("CatalogReq", data="here").replace('"here"', payload)
        for payload in payloads
    ]
    rows = (
        parse_messages(make_messages_df(spark, *raw_messages))
        .orderBy("seq")
        .select(data_without_secrets())
        .collect()
    )
    assert [json.loads(row.data, parse_float=Decimal) for row in rows] == [
        json.loads(payload, parse_float=Decimal) for payload in payloads
    ]


def test_full_records_exclude_credentials(spark):
    raw_messages = [
        message("LoginReq", data={"passwordHash": "invented"}),
        message("LoginDbReq", data={"query": "digest = 'invented'"}),
        message(
            "PaymentCredentialsReq", data={"address": "here", "password": "invented"}
        ),
        message("logindbreq", data={"query": "digest = 'invented'"}),
        message("ResetDbReq", data={"query": "SET password_hash = 'invented'"}),
    ]
    rows = sorted_rows(to_records(make_messages_df(spark, *raw_messages)))
    assert len(rows) == 5 and "here" in rows[2]
    assert "invented" not in str(rows)


def test_full_records_match_flat_decoder_output(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    full_df = ingestion.decode_log_records(spark, data_dir)
    flat_df = ingestion.decode_log_messages(spark, data_dir)
    assert full_df.dtypes == read_records(spark, data_dir).dtypes
    common_columns = [name for name in flat_df.columns if name in full_df.columns]
    assert sorted_rows(full_df.select(*common_columns)) == sorted_rows(
        flat_df.select(*common_columns)
    )

    products, cart_items = (
        full_df.selectExpr("seq", f"inline({name})") for name in ("products", "cart")
    )
    entries = products.unionByName(cart_items, allowMissingColumns=True)
    assert sorted_rows(entries) == sorted_rows(
        ingestion.decode_reply_lists(spark, data_dir).select(*entries.columns)
    )


def test_builtin_protocol_matches_dataset_flow_steps(spark, data_root, flow_steps):
    assert sorted_rows(flow_steps) == sorted_rows(
        read_flow_steps(spark, f"{data_root}/sf0.001")
    )
