"""Dashboards that update incrementally as metric samples arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilltrace.analytics.dashboards import (
    POINTS_SCHEMA,
    Panel,
    evaluate_panels,
    select_panel_samples,
    rate_lookback,
)
from tilltrace.functions.periods import IntervalSet
from tilltrace.functions.times import (
    MINUTE,
    SECOND,
    floor_datetime,
    instant,
    to_micros,
    shift_time,
)
from tilltrace.operators.series import step_summaries
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached
from tilltrace.runtime.session import temporary_settings
from tilltrace.sources.batch_tables import KeyedTable, TieredTable
from tilltrace.streaming.job import EventTimeClock, StreamJob

REFRESH_INTERVAL = 10 * SECOND
DISPLAY_WINDOW = 15 * MINUTE

# Spark's default INT96 timestamps have no Parquet statistics, so every batch would scan the full sample history.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class LiveDashboards(StreamJob):
    """Maintains the `live` points of all `panels` over the trailing `span`, and a `log` of per-minute summaries.

    Event time advances with the latest sample. Each batch recomputes only the refreshes its samples affect,
    using the surrounding stored samples, so late data corrects past results at no extra cost.
    """

    ordered = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panels: Sequence[Panel],
        span: timedelta = DISPLAY_WINDOW,
    ) -> None:
        if span < MINUTE or span % MINUTE:
            raise ValueError(f"the span ({span}) must be a whole number of minutes")
        super().__init__(spark, folder)
        self.panels, self.span = panels, span
        self.clock = EventTimeClock(spark, f"{folder}/clock")
        self.samples = TieredTable(
            spark,
            f"{folder}/samples",
            "metric string, labels string, ts timestamp, value double",
            sort_by=["ts"],
        )
        self.live = KeyedTable(
            spark,
            f"{folder}/live",
            POINTS_SCHEMA,
            ["step_start", "dashboard", "panel", "series"],
        )
        self.log = KeyedTable(
            spark,
            f"{folder}/log",
            "dashboard string, panel string, refresh_ts timestamp, n_points bigint, n_series bigint,"
            " min_value double, max_value double, mean_value double, last_step timestamp",
            ["refresh_ts", "dashboard", "panel"],
        )

    def start(
        self, stream: DataFrame, every: timedelta = REFRESH_INTERVAL
    ) -> list[StreamingQuery]:
        return super().start(stream, every)

    def track(self, stream: DataFrame) -> DataFrame:
        # Samples that match no panel still advance the event-time clock.
        return select_panel_samples(stream, self.panels, keep_times=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples = batch_df.filter(F.col("metric").isNotNull())
        with temporary_settings(batch_df.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS):
            batch_intervals, previous_event_time, current_event_time, _ = (
                run_concurrently(
                    self.spark,
                    lambda: IntervalSet.around(batch_df, "ts", MINUTE),
                    lambda: self.clock.before(batch_id),
                    lambda: self.clock.advance(batch_df, batch_id),
                    lambda: self.samples.append(new_samples, batch_id),
                )
            )
        # Refreshes that were not yet due in the previous batch may be due now and include older samples.
        lookback = self.span + rate_lookback(self.panels)
        refresh_intervals = batch_intervals.including(
            previous_event_time, previous_event_time
        ).widened(after=lookback)
        latest_refresh = instant(
            current_event_time and floor_datetime(current_event_time, MINUTE) + MINUTE
        )
        is_due = refresh_intervals.hold("refresh_ts") & (
            F.col("refresh_ts") <= latest_refresh
        )
        in_display_window = F.col("step_start").between(
            shift_time(latest_refresh, -self.span), shift_time(latest_refresh, -MINUTE)
        )
        previous_points = self.live.read(batch_id).filter(
            F.col("step_start") >= shift_time(instant(previous_event_time), -self.span)
        )

        samples = (
            self.samples.read(batch_id)
            .unionByName(new_samples)
            .filter(refresh_intervals.widened(before=lookback).hold("ts"))
        )
        with cached(step_summaries(samples)) as summaries, cached(
            evaluate_panels(summaries, self.panels)
        ) as points:
            run_concurrently(
                self.spark,
                lambda: self.log.upsert(self._shown(points).filter(is_due), batch_id),
                lambda: self.live.revise(
                    previous_points, points.filter(in_display_window), batch_id
                ),
            )

    def _shown(self, points: DataFrame) -> DataFrame:
        """Summarize each panel's visible points per minute. Series are pre-aggregated, so no task holds a whole panel."""
        refresh_offsets = F.sequence(
            F.lit(to_micros(MINUTE)),
            F.lit(to_micros(self.span)),
            F.lit(to_micros(MINUTE)),
        )
        points_by_refresh = points.withColumn(
            "ahead", F.explode(refresh_offsets)
        ).withColumn(
            "refresh_ts",
            F.timestamp_micros(F.unix_micros("step_start") + F.col("ahead")),
        )
        return points_by_refresh.groupBy(*self.log.keys).agg(
            F.count("*").alias("n_points"),
            F.count_distinct("series").alias("n_series"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max("step_start").alias("last_step"),
        )

    def result(self) -> DataFrame:
        """Return the log of per-minute panel summaries."""
        return self.log.read()
