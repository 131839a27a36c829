"""Operators on metric time series: select, downsample, compute rates, aggregate, match and rank.

A series is identified by a `metric` and its canonical `labels`. `select_samples` normalizes scraped rows to
that form, which the other operators take as input. Their results have one `value` per series and `step_start`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.labels import (
    canonical_labels,
    label,
    select_labels,
    scraped_label,
    series_name,
)
from tilltrace.functions.times import (
    MINUTE,
    floor_time,
    in_range,
    seconds_between,
    shift_time,
)
from tilltrace.operators.joins import attach, top_n_per_group

SERIES = ("metric", "labels")
SERIES_STEP = ("step_start", *SERIES)

_COMPARISONS: dict[str, Callable[[Column, str], Column]] = {
    "=": lambda actual, expected: actual == expected,
    "!=": lambda actual, expected: actual != expected,
    "=~": lambda actual, pattern: actual.rlike(rf"\A(?s:{pattern})\z"),
    "!~": lambda actual, pattern: ~actual.rlike(rf"\A(?s:{pattern})\z"),
}


@dataclass(frozen=True)
class LabelMatcher:
    """A predicate on one label: `=`, `!=`, or `=~` and `!~` with a fully anchored regex."""

    name: str
    comparison: str
    value: str

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"comparison must be one of {list(_COMPARISONS)}, not {self.comparison!r}"
            )

    def holds(self, read_label: Callable[[str], Column] = label) -> Column:
        """Check whether a series matches; a missing label is treated as the empty string."""
        return _COMPARISONS[self.comparison](read_label(self.name), self.value)


@dataclass(frozen=True)
class SeriesSelector:
    """Selects the series of a metric that satisfy all matchers. A name starting with `*` matches by suffix."""

    metric: str
    matchers: Sequence[LabelMatcher] = ()

    def names_metric(self) -> Column:
        """Check whether a row's metric name matches, ignoring its labels."""
        if self.metric.startswith("*"):
            return F.col("metric").endswith(self.metric[1:])
        return F.col("metric") == self.metric

    def holds(self, read_label: Callable[[str], Column] = label) -> Column:
        """Check whether a series matches the metric name and all label matchers."""
        return reduce(
            and_,
            (matcher.holds(read_label) for matcher in self.matchers),
            self.names_metric(),
        )


def is_finite() -> Column:
    """Check that the sample's value is not null, NaN or infinite. The result is never null."""
    return F.col("value").isNotNull() & (F.abs("value") < float("inf"))


def select_samples(
    scraped: DataFrame,
    *selectors: SeriesSelector,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Select the finite samples in `[start, end)` that match any selector, or all of them if none is given."""
    matches_selector = reduce(
        or_,
        (selector.holds(scraped_label) for selector in selectors),
        F.lit(not selectors),
    )
    # Only a filter without label predicates is pushed down. `coalesce` keeps Spark from merging the two filters.
    matches_metric = reduce(
        or_, (selector.names_metric() for selector in selectors), F.lit(not selectors)
    )
    samples = scraped.filter(
        matches_metric
        & F.coalesce(matches_selector, F.lit(False))
        & is_finite()
        & in_range("ts", start, end)
    )
    return samples.select(
        "metric", canonical_labels("labels").alias("labels"), "ts", "value"
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Resolve duplicate and conflicting scrapes by keeping the maximum value per series and timestamp."""
    return samples.groupBy("ts", *SERIES).agg(F.max("value").alias("value"))


def latest_value(condition: Column | None = None) -> Column:
    """Aggregate to the value of the latest sample that meets `condition`, breaking ties by maximum value."""
    sample = F.struct("ts", "value")
    return F.max(sample if condition is None else F.when(condition, sample))["value"]


def downsample_to_steps(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Return the latest value per series and step. Steps without samples are not forward-filled."""
    bucketed = samples.withColumn("step_start", floor_time("ts", step))
    return bucketed.groupBy(*SERIES_STEP).agg(latest_value().alias("value"))


def _counter_increase(previous: Column, current: Column) -> Column:
    """Compute a counter's increase. A decrease indicates a reset, so the increase is then the current value."""
    return F.when(current < previous, current).otherwise(current - previous)


def step_summaries(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Return the first sample, last sample (`last_ts`, `value`) and counter increase (`rise`) per series and step."""
    window_spec = Window.partitionBy(*SERIES_STEP).orderBy("ts")
    return (
        deduplicate_samples(samples)
        .withColumn("step_start", floor_time("ts", step))
        .withColumn(
            "rise", _counter_increase(F.lag("value").over(window_spec), F.col("value"))
        )
        .groupBy(*SERIES_STEP)
        .agg(
            F.min("ts").alias("first_ts"),
            F.min_by("value", "ts").alias("first_value"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("value"),
            F.zeroifnull(F.sum("rise")).alias("rise"),
        )
    )


def compute_rates(
    summaries: DataFrame, window: timedelta = MINUTE, step: timedelta = MINUTE
) -> DataFrame:
    """Compute each series' per-second rate of increase over the trailing `window` that ends with each step.

    Expects `step_summaries` computed with the same `step`. The increase is divided by the time between the
    window's first and last sample, so at least two samples are required and nothing is extrapolated.
    """
    n_steps, remainder = divmod(window, step)
    if remainder or n_steps < 1:
        raise ValueError(
            f"the window ({window}) must be a whole number of steps ({step})"
        )
    if n_steps > 1:
        summaries = _merge_window_summaries(summaries, n_steps, step)
    rate = F.col("rise") / seconds_between("first_ts", "last_ts")
    return summaries.filter(F.col("first_ts") < F.col("last_ts")).select(
        *SERIES_STEP, rate.alias("value")
    )


def _merge_window_summaries(
    summaries: DataFrame, n_steps: int, step: timedelta
) -> DataFrame:
    """Merge the summaries in each sliding window of `n_steps` steps, keyed by the window's last step."""
    last_steps = F.array(
        *(shift_time("step_start", offset * step) for offset in range(n_steps))
    )
    window_spec = Window.partitionBy(*SERIES_STEP).orderBy("first_ts")
    boundary_increase = _counter_increase(
        F.lag("value").over(window_spec), F.col("first_value")
    )
    return (
        summaries.withColumn("step_start", F.explode(last_steps))
        .withColumn("rise", F.col("rise") + F.zeroifnull(boundary_increase))
        .groupBy(*SERIES_STEP)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("rise").alias("rise"),
        )
    )


def aggregate_series(
    values: DataFrame, agg_func: Callable[[str], Column], group_labels: Column
) -> DataFrame:
    """Aggregate the series of each metric by `group_labels`, counting them in `n_series`.

    `agg_func` is an aggregate such as `F.sum`; `group_labels` comes from `select_labels` or `drop_labels`.
    """
    return (
        values.withColumn("labels", group_labels)
        .groupBy(*SERIES_STEP)
        .agg(
            agg_func("value").cast("double").alias("value"),
            F.count("*").alias("n_series"),
        )
    )


def match_series(
    values: DataFrame, other_values: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `matched`: the maximum of `other_values` with the same step and `on` labels, or null if there is none."""
    join_labels = select_labels(*on).alias("shared")
    max_values = other_values.groupBy("step_start", join_labels).agg(
        F.max("value").alias("matched")
    )
    return attach(
        values.select("*", join_labels), max_values, ["step_start", "shared"], "left"
    ).drop("shared")


def top_k_series(values: DataFrame, k: int, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` series by value per metric, step and `group_by` labels, breaking ties by series name."""
    named_series = values.select(
        "*", series_name(), select_labels(*group_by).alias("scope")
    )
    return top_n_per_group(
        named_series, ["step_start", "metric", "scope"], [F.desc("value"), "series"], k
    ).drop("scope")


def classify_by_thresholds(
    value: Column, low: float, high: float, *, higher_is_better: bool = False
) -> Column:
    """Return green below `low`, red at or above `high`, and orange between; `higher_is_better` swaps red and green."""
    low_color, high_color = ("red", "green") if higher_is_better else ("green", "red")
    return (
        F.when(value < low, low_color)
        .when(value < high, "orange")
        .otherwise(high_color)
    )


def get_label_values(
    scraped: DataFrame, label_name: str, selector: SeriesSelector = SeriesSelector("*")
) -> DataFrame:
    """Return the distinct non-empty values of one label across the selected series."""
    values = scraped.filter(selector.holds(scraped_label)).select(
        scraped_label(label_name).alias("value")
    )
    return values.filter(F.col("value") != "").distinct()
