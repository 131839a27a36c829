"""Notifications for alerts that fire, resolve or enter the no-data state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.alerts import (
    COORDINATION_RULES,
    SERIES_TTL,
    AlertRule,
    evaluate_rules,
    find_state_changes,
    select_rule_samples,
)
from tilltrace.functions.labels import series_name
from tilltrace.functions.times import EPOCH, instant, get_time_bounds
from tilltrace.operators.series import SERIES
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import KeyedTable, TieredTable
from tilltrace.streaming.job import EventTimeClock, StreamJob


class AlertChanges(StreamJob):
    """Maintains the table of alert state changes, correcting it for late-arriving samples.

    A batch only affects evaluations after its earliest sample or the previous event-time clock value, whichever
    is earlier, so only those are recomputed. Samples in a lookback window determine each series' initial
    state; a previously seen series with no samples in that window starts as `no_data`.
    """

    ordered = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[AlertRule] = COORDINATION_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        series_schema = "metric string, labels string"
        self.clock = EventTimeClock(spark, f"{folder}/clock")
        self.samples = TieredTable(
            spark,
            f"{folder}/samples",
            f"{series_schema}, ts timestamp, value double",
            sort_by=["ts"],
        )
        self.series = KeyedTable(
            spark, f"{folder}/series", f"{series_schema}, first_ts timestamp", SERIES
        )
        self.changes = KeyedTable(
            spark,
            f"{folder}/alerts",
            f"{series_schema}, eval_ts timestamp, previous_state string, state string, mean_value double",
            ["eval_ts", *SERIES],
        )

    def relevant(self) -> Column:
        return F.col("metric").isin([rule.metric for rule in self.rules])

    def track(self, stream: DataFrame) -> DataFrame:
        return select_rule_samples(stream, self.rules)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        first_samples = batch_df.groupBy(*SERIES).agg(F.min("ts").alias("first_ts"))
        (min_event_time, _), previous_event_time, current_event_time, *_ = (
            run_concurrently(
                self.spark,
                lambda: get_time_bounds(batch_df),
                lambda: self.clock.before(batch_id),
                lambda: self.clock.advance(batch_df, batch_id),
                lambda: self.samples.append(batch_df, batch_id),
                lambda: self._note_series(first_samples, batch_id),
            )
        )
        recompute_after = min(
            filter(None, (min_event_time, previous_event_time)), default=EPOCH
        )
        lookback_start = (
            recompute_after
            - SERIES_TTL
            - max(rule.window + rule.every for rule in self.rules)
        )
        samples = self.samples.read(batch_id + 1).filter(
            F.col("ts") >= instant(lookback_start)
        )
        existing_series = self.series.read(batch_id + 1).filter(
            F.col("first_ts") < instant(lookback_start)
        )
        initial_states = existing_series.select(
            *SERIES,
            instant(lookback_start).alias("eval_ts"),
            F.lit("no_data").alias("state"),
        )
        evaluations = evaluate_rules(samples, self.rules, instant(current_event_time))
        changes = find_state_changes(
            evaluations.unionByName(initial_states, allowMissingColumns=True)
        )
        is_affected = F.col("eval_ts") > instant(recompute_after)
        self.changes.revise(
            self.changes.read(batch_id).filter(is_affected),
            changes.filter(is_affected),
            batch_id,
        )

    def _note_series(self, first_samples: DataFrame, batch_id: int) -> None:
        """Upsert series that are new or have an earlier `first_ts` than the stored value."""
        stored_df = self.series.read(batch_id).withColumnRenamed("first_ts", "known_ts")
        joined_df = first_samples.join(stored_df, list(SERIES), "left")
        self.series.upsert(
            joined_df.filter(
                F.isnull("known_ts") | (F.col("first_ts") < F.col("known_ts"))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all alert state changes."""
        return self.changes.read().select(
            "metric", series_name(), "eval_ts", "previous_state", "state", "mean_value"
        )
