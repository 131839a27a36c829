"""Reconcile the five stored tables to detect rows lost between the log stream and storage.

Every record is written to `user_trace`, so each row in the other four tables must have a matching trace row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.columns import switch
from tilltrace.functions.times import HOUR, floor_time

# The additional table that records with each of these actions may be written to.
TARGET_TABLE_BY_ACTION = {
    "LoginReq": "online_user",
    "LoginRep": "failed_login",
    "LogoutReq": "users_spend_time_online",
}

# Tables that expect a row for every corresponding trace. The others store only failures, or logouts after a login.
COMPLETE_TABLES = ("request_trace", "online_user")


def reconcile_with_traces(rows: DataFrame) -> DataFrame:
    """Count table rows, trace rows (`n_counterparts`), surplus rows and missing rows per table and match key.

    `request_trace` matches on `time` and `log`, and the other tables on `time` and `user_id`. Both sides are
    counted in one aggregation, which avoids join fan-out on duplicate rows.
    """
    is_user_trace = F.col("table_name") == "user_trace"
    target_tables = F.array_compact(
        F.array(F.lit("request_trace"), switch("log", TARGET_TABLE_BY_ACTION))
    )
    tagged_rows = rows.withColumn(
        "compared",
        F.explode(
            F.when(is_user_trace, target_tables).otherwise(F.array("table_name"))
        ),
    )
    match_on_log = F.col("compared") == "request_trace"
    counts = tagged_rows.groupBy(
        "compared",
        "time",
        F.when(~match_on_log, F.col("id")).alias("user_id"),
        F.when(match_on_log, F.col("log")).alias("log"),
    ).agg(
        F.count_if(~is_user_trace).alias("n_rows"),
        F.count_if(is_user_trace).alias("n_counterparts"),
    )
    count_diff = F.col("n_rows") - F.col("n_counterparts")
    return counts.withColumns(
        {
            "n_surplus": F.greatest(count_diff, F.lit(0)),
            "n_missing": F.when(
                F.col("compared").isin(*COMPLETE_TABLES),
                F.greatest(-count_diff, F.lit(0)),
            ),
        }
    ).withColumnRenamed("compared", "table_name")


def find_discrepancies(comparisons: DataFrame) -> DataFrame:
    """Return the comparisons that have surplus or missing rows."""
    return comparisons.filter((F.col("n_surplus") > 0) | (F.col("n_missing") > 0))


def hourly_audit(comparisons: DataFrame) -> DataFrame:
    """Sum the reconciliation counts per table and hour. Surplus and missing rows never cancel out."""
    totals = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_counterparts", "n_surplus", "n_missing")
    )
    return comparisons.groupBy(
        "table_name", floor_time("time", HOUR).alias("hour_start")
    ).agg(*totals)
