"""Parse raw log messages into typed records. All functions support both batch and streaming DataFrames.

A message is `{"action": ..., "commonData": {...}, "data": ...}`. Legacy producers wrap ids and prices in
an object keyed by the field name, and one input may mix both formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.json_values import Json, with_columns_no_pushdown, with_json
from tilltrace.functions.records import (
    SENSITIVE_ACTIONS,
    is_action,
    matches_sensitive_action,
)
from tilltrace.operators.requests import ARGUMENTS, with_flow

ENVELOPE = ("seq", "ts", "action", "log_level", "server_name", "user_id", "request_id")
DEAD_LETTERS_SCHEMA = "seq bigint, reason string, raw string"

_BODY = Json.parsed("body")
_COMMON = _BODY["commonData"]
_DATA = _BODY["data"]

# Matches a credential-like field name being assigned a value, in JSON or in a query.
_SECRET_FIELD_PATTERN = r"""(?i)(?:passw|pwd|secret)[\w -]*+[\\"']*+\s*+[:=]"""


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the `raw` column once and keep every row.

    Adds the JSON as the variant `body`, the envelope fields, and `reason`. The reason is null for a valid
    record, which has a non-empty action, a valid timestamp and integer ids. Otherwise it is `blank`,
    `bad_json` or `bad_envelope`.
    """
    required = {
        "action": _BODY["action"].string(),
        "ts": _COMMON["time"].instant(),
        "user_id": _COMMON["userId"].unwrapped_integer(),
        "request_id": _COMMON["requestId"].unwrapped_integer(),
    }
    well_formed = F.col("action") != ""
    for name in required:
        well_formed &= F.col(name).isNotNull()
    reason = (
        F.when(well_formed, None)
        .when(F.col("body").isNotNull(), "bad_envelope")
        .when(F.col("raw").rlike(r"[^ \t\r\n]"), "bad_json")
        .otherwise("blank")
    )
    parsed = with_columns_no_pushdown(
        with_json(messages, "raw", "body"), {"body": F.col("body"), **required}
    )
    return parsed.withColumns(
        {
            "log_level": _COMMON["logLevel"].string(),
            "server_name": _COMMON["serverName"].string(),
            "reason": reason,
        }
    )


def is_valid_record() -> Column:
    """Check whether the parsed message is well formed."""
    return F.col("reason").isNull()


def is_wrapped() -> Column:
    """Check whether the parsed message uses the legacy wrapped format."""
    return _COMMON["userId"].is_object()


def rejected_text() -> Column:
    """Return the raw text of a malformed message, or null for a valid record, which no longer needs it."""
    return F.when(~is_valid_record(), F.col("raw")).alias("raw")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the malformed messages with their original text and rejection reason."""
    return parsed.filter(~is_valid_record()).select("seq", "reason", "raw")


def data_without_secrets() -> Column:
    """Return a parsed message's payload as JSON text, or null if it is missing or the action carries credentials."""
    return F.when(~is_action(*SENSITIVE_ACTIONS), _DATA.exact_text("raw")).alias("data")


def strictly_redacted_data() -> Column:
    """Like `data_without_secrets`, but also null for misspelt sensitive actions and payloads with credential fields."""
    return _redact_secrets(_DATA.exact_text("raw")).alias("data")


def _redact_secrets(text: Column) -> Column:
    safe_values = F.filter(
        F.array(text), lambda value: ~value.rlike(_SECRET_FIELD_PATTERN)
    )
    return F.when(~matches_sensitive_action(), F.get(safe_values, 0))


def data_status() -> Column:
    """Extract the status from a parsed message's payload, regardless of its action."""
    return _DATA["status"].string().alias("status")


def reply_status() -> Column:
    """Extract the status of a parsed reply; null for requests."""
    return F.when(F.col("action").endswith("Rep"), data_status()).alias("status")


# Maps each argument to its parser, its payload key, and the actions that carry it.
_ARGUMENT_FIELDS = {
    "product_id": (
        Json.unwrapped_integer,
        "productId",
        ("CatalogProductReq", "CardActionReq"),
    ),
    "cart_action": (Json.string, "action", ("CardActionReq",)),
    "order_id": (Json.integer, "orderId", ("OrderActionReq", "PaymentReq")),
    "order_action": (Json.string, "actionType", ("OrderActionReq",)),
    "provider": (Json.string, "provider", ("PaymentReq",)),
    "amount": (Json.integer, "amount", ("PaymentReq",)),
}


def argument(name: str) -> Column:
    """Extract one argument of a parsed request; null for other actions, or if it is missing or has the wrong type."""
    parse, key, actions = _ARGUMENT_FIELDS[name]
    return F.when(is_action(*actions), parse(_DATA[key])).alias(name)


def _list_entries() -> Column:
    """Return a parsed reply's entries as an array of variants, for both list and single-product replies."""
    single_product = _DATA["data"]
    return F.when(
        is_action("CatalogDbRep", "CatalogLinkedProductsDbRep", "CardListRedisRep"),
        _DATA["products"].elements(),
    ).when(
        is_action("CatalogProductDbRep") & single_product.is_object(),
        F.array(single_product.value()),
    )


def _parse_product(entry: Column) -> Column:
    return F.struct(
        Json(entry)["productId"].unwrapped_integer().alias("product_id"),
        Json(entry)["description"].string().alias("description"),
        Json(entry)["price"].unwrapped_integer().alias("price"),
    )


def _parse_cart_line(entry: Column) -> Column:
    return F.struct(
        Json(entry)[0].unwrapped_integer("productId").alias("product_id"),
        Json(entry)[1].integer().alias("quantity"),
    )


def decode_messages(messages: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Return one row per valid record with its envelope, flow, step, status and arguments."""
    records = parse_messages(messages).filter(is_valid_record())
    decoded = records.select(*ENVELOPE, reply_status(), *map(argument, ARGUMENTS))
    return with_flow(decoded, flow_steps, "left").select(
        *ENVELOPE, "flow", "step", "status", *ARGUMENTS
    )


def decode_reply_lists(messages: DataFrame) -> DataFrame:
    """Explode replies into one row per product or cart line, numbered in list order."""
    is_cart_reply = is_action("CardListRedisRep")
    product = _parse_product(F.col("entry"))
    cart_line = _parse_cart_line(F.col("entry"))
    return (
        parse_messages(messages)
        .filter(is_valid_record())
        .select("seq", "action", F.posexplode(_list_entries()).alias("place", "entry"))
        .select(
            "seq",
            (F.col("place") + 1).alias("entry_no"),
            "action",
            F.when(is_cart_reply, cart_line["product_id"])
            .otherwise(product["product_id"])
            .alias("product_id"),
            F.when(~is_cart_reply, product["description"]).alias("description"),
            F.when(~is_cart_reply, product["price"]).alias("price"),
            F.when(is_cart_reply, cart_line["quantity"]).alias("quantity"),
        )
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert raw messages to the typed archive schema, which the reports take as input.

    Credentials are redacted: `secret` is null, and so is the text of a query that checks a password.
    """
    is_cart_reply = is_action("CardListRedisRep")
    return (
        parse_messages(messages)
        .filter(is_valid_record())
        .select(
            *ENVELOPE,
            reply_status(),
            *map(argument, ARGUMENTS),
            F.when(~is_cart_reply, F.transform(_list_entries(), _parse_product)).alias(
                "products"
            ),
            F.when(is_cart_reply, F.transform(_list_entries(), _parse_cart_line)).alias(
                "cart"
            ),
            _redact_secrets(_DATA["query"].string()).alias("query_text"),
            F.when(is_action("PaymentCredentialsReq"), _DATA["address"].string()).alias(
                "address"
            ),
            F.lit(None).cast("string").alias("secret"),
        )
    )
