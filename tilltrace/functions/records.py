"""Domain predicates for the shop's log records and assembled requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "Valid"
INVALID = "Invalid"

# Actions whose payload contains a password or password hash.
SENSITIVE_ACTIONS = ("LoginReq", "LoginDbReq", "PaymentCredentialsReq")


def is_action(*actions: str) -> Column:
    """Match records whose action is one of `actions`."""
    return F.col("action").isin(*actions)


def matches_sensitive_action() -> Column:
    """Match records whose action is in `SENSITIVE_ACTIONS`, ignoring case and non-letter characters."""
    return F.regexp_replace(F.lower("action"), "[^a-z]", "").isin(
        *map(str.lower, SENSITIVE_ACTIONS)
    )


def from_service(server_name: str) -> Column:
    """Match records logged by `server_name`."""
    return F.col("server_name") == server_name


def in_flow(*flows: str) -> Column:
    """Match records or requests that belong to one of `flows`."""
    return F.col("flow").isin(*flows)


def succeeded() -> Column:
    """Match rows with status Valid. Null-safe, so it can be negated."""
    return F.col("status").eqNullSafe(VALID)


def failed() -> Column:
    """Match rows with status Invalid. Null-safe, so it can be negated."""
    return F.col("status").eqNullSafe(INVALID)


def is_login() -> Column:
    """Match successful login replies."""
    return is_action("LoginRep") & succeeded()


def is_refused_login() -> Column:
    """Match login replies whose status is null or anything other than Valid."""
    return is_action("LoginRep") & ~succeeded()


def is_page_view() -> Column:
    """Match records requesting the main catalog page or a product page."""
    return is_action("CatalogReq", "CatalogProductReq")


def is_product_view() -> Column:
    """Match records requesting a product page with a non-null `product_id`."""
    return is_action("CatalogProductReq") & F.col("product_id").isNotNull()


def is_cart_add() -> Column:
    """Match add-to-cart records. The upstream services spell "cart" as "card"."""
    return is_action("CardActionReq") & F.col("cart_action").eqNullSafe("Add")


def is_order_action(action: str) -> Column:
    """Match requests that successfully applied `action` (Reserve, Paid or Refund) to an order."""
    return in_flow("order") & succeeded() & F.col("order_action").eqNullSafe(action)


def is_charge() -> Column:
    """Match successful payment requests."""
    return in_flow("payment") & succeeded()
