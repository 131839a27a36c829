"""Streaming aggregations of user and service activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.traffic import user_counters
from tilltrace.functions.periods import IntervalSet
from tilltrace.functions.records import failed, is_action, is_page_view
from tilltrace.functions.times import (
    MINUTE,
    to_duration_string,
    floor_time,
    to_micros,
    micros_between,
)
from tilltrace.operators.messages import (
    DEAD_LETTERS_SCHEMA,
    ENVELOPE,
    data_status,
    dead_letters,
    is_valid_record,
    parse_messages,
    rejected_text,
)
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import AppendTable, KeyedTable
from tilltrace.streaming.job import WatermarkedJob, StreamJob


class UserCounters(StreamJob):
    """Maintains each user's running count of catalog page views and add-to-cart requests."""

    columns = ("user_id", "action", "cart_action")
    ordered = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counters = KeyedTable(
            spark,
            f"{folder}/counters",
            "user_id bigint, catalog_views bigint, cart_adds bigint",
            ["user_id"],
        )

    def relevant(self) -> Column:
        return is_action("CatalogReq", "CardActionReq")

    def track(self, stream: DataFrame) -> DataFrame:
        return user_counters(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current counters."""
        return self.counters.read()


class ActiveViewers(WatermarkedJob):
    """Maintains an exact count of distinct users with a page view in each sliding window."""

    columns = ("ts", "user_id", "action")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = 5 * MINUTE,
        slide: timedelta = MINUTE,
        allowed_lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder, allowed_lateness)
        self.window, self.slide = window, slide
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp, window_end timestamp, n_users bigint",
            ["window_start"],
        )

    def relevant(self) -> Column:
        return is_page_view()

    def track(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select(
                "user_id",
                F.window(
                    "ts",
                    to_duration_string(self.window),
                    to_duration_string(self.slide),
                ),
            )
            .dropDuplicates()
            .groupBy("window")
            .agg(F.count("*").alias("n_users"))
            .selectExpr(
                "window.start AS window_start", "window.end AS window_end", "n_users"
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the user count for each window with at least one page view."""
        return self.windows.read()


class ServiceErrors(StreamJob):
    """Counts the records and errors of each service per minute, from raw messages.

    A record whose event time is more than `tolerance` from its arrival time goes to a side output. A minute is thus
    final once arrival times are `tolerance` past it, and unlike with a watermark, nothing is silently dropped.
    """

    ordered = False

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: timedelta = 10 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.minutes = KeyedTable(
            spark,
            f"{folder}/minutes",
            "minute_start timestamp, server_name string, n_records bigint, n_error_level bigint, n_invalid bigint",
            ["minute_start", "server_name"],
        )
        self.untimely = AppendTable(
            spark,
            f"{folder}/untimely",
            "seq bigint, received_at timestamp, ts timestamp, action string, log_level string,"
            " server_name string, user_id bigint, request_id bigint, status string",
            sparse=True,
        )
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA, sparse=True
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream).select(
            *ENVELOPE, "received_at", data_status(), "reason", rejected_text()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.filter(is_valid_record())
        within_tolerance = F.abs(micros_between("ts", "received_at")) <= to_micros(
            self.tolerance
        )
        run_concurrently(
            self.spark,
            lambda: self._count(records.filter(within_tolerance), batch_id),
            lambda: self.untimely.append(records.filter(~within_tolerance), batch_id),
            lambda: self.dead_letters.append(dead_letters(batch), batch_id),
        )

    def _count(self, records: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            "n_records": F.count("*"),
            "n_error_level": F.count_if(F.col("log_level") == "Error"),
            "n_invalid": F.count_if(failed()),
        }
        minute_counts = (
            records.fillna({"server_name": "unknown"})
            .groupBy(floor_time("ts", MINUTE).alias("minute_start"), "server_name")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        is_affected = IntervalSet.around(records, "ts", MINUTE).hold("minute_start")
        self.minutes.accumulate(
            minute_counts,
            {name: F.sum(name) for name in agg_exprs},
            batch_id,
            within=is_affected,
        )

    def result(self) -> DataFrame:
        """Return the per-minute counts for each service."""
        return self.minutes.read()
