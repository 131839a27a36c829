"""The shop's standard flow definitions, for deployments that have raw logs but no `flow_steps` table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilltrace.sources.tables import FLOW_STEPS_SCHEMA

# Maps each flow to the server that logs it and its actions in step order, starting at 0. "Card" means cart.
FLOWS = {
    "login": ("Login", ("LoginReq", "LoginDbReq", "LoginRep")),
    "logout": ("Login", ("LogoutReq", "LogoutDbReq", "LogoutRep")),
    "product": (
        "Catalog",
        (
            "CatalogProductReq",
            "CatalogProductDbReq",
            "CatalogProductDbRep",
            "CatalogLinkedProductsDbReq",
            "CatalogLinkedProductsDbRep",
        ),
    ),
    "catalog": ("Catalog", ("CatalogReq", "CatalogDbReq", "CatalogDbRep")),
    "cart_action": (
        "Card",
        ("CardActionReq", "CardActionRedisReq", "CardActionRedisRep"),
    ),
    "cart_list": ("Card", ("CardListReq", "CardListRedisReq", "CardListRedisRep")),
    "order": ("Card", ("OrderActionReq", "OrderActionDbReq", "OrderActionDbRep")),
    "payment": (
        "Card",
        ("PaymentReq", "PaymentCredentialsReq", "PaymentCredentialsRep"),
    ),
}


def build_standard_flow_steps(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with the `flow_steps` schema from `FLOWS`."""
    rows = [
        {"action": action, "flow": flow, "step": step, "server_name": server}
        for flow, (server, actions) in FLOWS.items()
        for step, action in enumerate(actions)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), FLOW_STEPS_SCHEMA)
