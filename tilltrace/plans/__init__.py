"""Named queries: functions of `(spark, data_dir)` that run a report or job on the input tables.

Queries that persist output write to a new directory under `spark.checkpoint.dir` and return the data read
back from it. To set the directory or other parameters, call the underlying report or job directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilltrace.plans import (
    carts,
    catalog,
    health,
    ingestion,
    logins,
    metrics,
    orders,
    payments,
    traces,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingestion,
    traces,
    logins,
    traffic,
    catalog,
    carts,
    orders,
    payments,
    health,
    metrics,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
