"""Threshold alert rules: a series fires while its rolling mean exceeds a limit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.columns import switch
from tilltrace.functions.times import HOUR, MINUTE, floor_time, to_micros
from tilltrace.operators.series import (
    SERIES,
    SeriesSelector,
    deduplicate_samples,
    select_samples,
)

# A series with no new samples is reported as `no_data` until this TTL expires, then no longer evaluated.
SERIES_TTL = HOUR

# Treat a mean this close to its limit as equal, so floating-point summation order cannot affect the state.
_RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AlertRule:
    """At each multiple of `every`, compare the mean of `metric` over the trailing `window` with `limit`."""

    metric: str
    limit: float
    window: timedelta = 5 * MINUTE
    every: timedelta = MINUTE

    def __post_init__(self) -> None:
        if self.window < self.every or self.window % self.every:
            raise ValueError(
                f"the window ({self.window}) must be a multiple of the frequency ({self.every})"
            )


COORDINATION_RULES = (
    AlertRule("zookeeper_outstandingrequests", 10),
    AlertRule("zookeeper_avgrequestlatency", 10),
    AlertRule("zookeeper_maxrequestlatency", 20),
)


def select_rule_samples(
    raw_samples: DataFrame, rules: Sequence[AlertRule] = COORDINATION_RULES
) -> DataFrame:
    """Select the finite samples of the metrics referenced by `rules`."""
    return select_samples(raw_samples, *(SeriesSelector(rule.metric) for rule in rules))


def evaluate_rules(
    samples: DataFrame,
    rules: Sequence[AlertRule] = COORDINATION_RULES,
    now: Column | None = None,
) -> DataFrame:
    """Compute `mean_value` and `state` (ok, alerting or no_data) per series and `eval_ts`.

    Evaluation runs through the first scheduled time after `now`, which defaults to the latest sample timestamp.
    """
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError("a metric can have only one rule")
    now = samples.agg(F.max("ts")).scalar() if now is None else now
    limits_by_schedule: dict[tuple[timedelta, timedelta], dict[str, float]] = (
        defaultdict(dict)
    )
    for rule in rules:
        limits_by_schedule[rule.window, rule.every][rule.metric] = rule.limit
    evaluations = (
        _evaluate_rule_group(samples, limits, *schedule, now)
        for schedule, limits in limits_by_schedule.items()
    )
    return reduce(DataFrame.unionByName, evaluations)


def _evaluate_rule_group(
    samples: DataFrame,
    limits: dict[str, float],
    window: timedelta,
    interval: timedelta,
    now: Column,
) -> DataFrame:
    """Evaluate rules that share a schedule, pre-aggregating to one row per series and interval before windowing."""
    interval_micros = to_micros(interval)
    buckets = (
        deduplicate_samples(samples.filter(F.col("metric").isin(*limits)))
        .groupBy(
            *SERIES,
            (F.unix_micros(floor_time("ts", interval)) + interval_micros).alias(
                "sampled"
            ),
        )
        .agg(F.sum("value").alias("total"), F.count("*").alias("n_samples"))
    )
    # Fill gaps: each non-empty bucket also generates rows for the empty buckets that follow it.
    last_covered = F.least(
        F.lead("sampled").over(Window.partitionBy(*SERIES).orderBy("sampled"))
        - interval_micros,
        F.col("sampled")
        + max(to_micros(SERIES_TTL), to_micros(window))
        - interval_micros,
        F.unix_micros(now) + interval_micros,
    )
    time_grid = buckets.withColumn("last_covered", last_covered).withColumn(
        "due", F.explode(F.sequence("sampled", "last_covered", F.lit(interval_micros)))
    )
    rolling_window = (
        Window.partitionBy(*SERIES)
        .orderBy("due")
        .rangeBetween(interval_micros - to_micros(window), 0)
    )
    total, n_samples = (
        F.sum(F.when(F.col("due") == F.col("sampled"), F.col(name))).over(
            rolling_window
        )
        for name in ("total", "n_samples")
    )
    limit = switch("metric", limits)
    exceeds_limit = F.col("mean_value") > limit + F.abs(limit) * _RELATIVE_TOLERANCE
    return time_grid.select(
        *SERIES,
        F.timestamp_micros("due").alias("eval_ts"),
        (total / n_samples).alias("mean_value"),
    ).withColumn(
        "state",
        F.when(F.isnull("mean_value"), "no_data")
        .when(exceeds_limit, "alerting")
        .otherwise("ok"),
    )


def find_state_changes(evaluations: DataFrame) -> DataFrame:
    """Return the evaluations whose state differs from `previous_state`.

    `previous_state` comes from the series' preceding evaluation, regardless of its age, and defaults to ok.
    """
    previous_state = F.lag("state", default="ok").over(
        Window.partitionBy(*SERIES).orderBy("eval_ts")
    )
    return evaluations.withColumn("previous_state", previous_state).filter(
        F.col("state") != F.col("previous_state")
    )
