"""Metric reports for Kafka consumers, consumer groups and ZooKeeper nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.columns import switch
from tilltrace.functions.labels import (
    label,
    select_labels,
    drop_labels,
    scraped_label,
    series_name,
)
from tilltrace.functions.times import MINUTE, floor_time, to_micros, shift_time
from tilltrace.operators.medians import with_lower_median
from tilltrace.operators.series import (
    SERIES,
    LabelMatcher,
    SeriesSelector,
    aggregate_series,
    latest_value,
    match_series,
    deduplicate_samples,
    compute_rates,
    select_samples,
    step_summaries,
    downsample_to_steps,
    top_k_series,
    classify_by_thresholds,
)
from tilltrace.runtime.scratch import materialize

GROUP_LAG = "kafka_consumergroup_group_lag"
GROUP_LAG_SECONDS = "kafka_consumergroup_group_lag_seconds"
GROUP_MAX_LAG = "kafka_consumergroup_group_max_lag"
GROUP_MAX_LAG_SECONDS = "kafka_consumergroup_group_max_lag_seconds"
GROUP_OFFSET = "kafka_consumergroup_group_offset"
LATEST_OFFSET = "kafka_partition_latest_offset"
MEMORY_USED = "jvm_memory_bytes_used"
GC_SECONDS = "jvm_gc_collection_seconds_sum"
GC_RUNS = "jvm_gc_collection_seconds_count"
CPU_SECONDS = "process_cpu_seconds_total"

CONSUMER_JOB_MATCHER = LabelMatcher("job", "=", "consumer")
ZOOKEEPER_JOB_MATCHER = LabelMatcher("job", "=", "zookeeper")
HAS_TOPIC_MATCHER = LabelMatcher("topic", "!=", "")
NO_TOPIC_MATCHER = LabelMatcher("topic", "=", "")

CLUSTER_LABELS = ("namespace", "cluster_name")
GROUP_LABELS = (*CLUSTER_LABELS, "group")
PARTITION_LABELS = (*CLUSTER_LABELS, "topic", "partition")

# Metrics with these suffixes are monotonic counters; all others are gauges.
COUNTER_METRIC_PATTERN = r"(_total|_seconds_sum|_seconds_count|_offset)\z"

DASHBOARD_GAUGES = (
    SeriesSelector("*records_lag_avg", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*records_lead", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*fetch_size_avg", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*fetch_throttle_time_avg", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*fetch_throttle_time_max", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*response_rate", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*fetch_latency_avg"),
    SeriesSelector("*connection_count"),
    SeriesSelector("*failed_authentication_rate"),
    SeriesSelector("*group_max_lag"),
    SeriesSelector("*group_max_lag_seconds"),
    SeriesSelector("*outstandingrequests"),
    SeriesSelector("*requestlatency"),
)
DASHBOARD_COUNTERS = (
    SeriesSelector("*fetch_total", [CONSUMER_JOB_MATCHER]),
    SeriesSelector("*bytes_consumed_total", [CONSUMER_JOB_MATCHER, NO_TOPIC_MATCHER]),
    SeriesSelector("*records_consumed_total", [CONSUMER_JOB_MATCHER, NO_TOPIC_MATCHER]),
    SeriesSelector(CPU_SECONDS, [ZOOKEEPER_JOB_MATCHER]),
)

# Number of top series to report per cluster for each lag metric.
LAG_RANKING_SIZES = {
    GROUP_MAX_LAG: 50,
    GROUP_MAX_LAG_SECONDS: 50,
    GROUP_LAG: 25,
    GROUP_LAG_SECONDS: 25,
}


@dataclass(frozen=True)
class StatusIndicator:
    """A threshold-based status indicator for one metric, aggregated across a deployment's nodes."""

    metric: str
    combine: Callable[[str], Column]
    low: float
    high: float
    higher_is_better: bool = False

    def band(self) -> Column:
        """Return the status colour for the aggregated `value`."""
        return classify_by_thresholds(
            F.col("value"), self.low, self.high, higher_is_better=self.higher_is_better
        )


ENSEMBLE_INDICATORS = {
    "nodes": StatusIndicator(
        "zookeeper_quorumsize", F.count, 2, 3, higher_is_better=True
    ),
    "connections": StatusIndicator("zookeeper_numaliveconnections", F.sum, 60, 120),
    "znodes": StatusIndicator("zookeeper_inmemorydatatree_nodecount", F.avg, 500, 800),
    "watchers": StatusIndicator(
        "zookeeper_inmemorydatatree_watchcount", F.sum, 100, 200
    ),
}


def _is_metric(name: str) -> Column:
    return F.col("metric") == name


def _minute_start() -> Column:
    return F.col("step_start").alias("minute_start")


def _minute_values(scraped: DataFrame, *metrics: str) -> DataFrame:
    return downsample_to_steps(select_samples(scraped, *map(SeriesSelector, metrics)))


def _cluster_columns() -> list[Column]:
    return [label(name).alias(name) for name in CLUSTER_LABELS]


def _group_columns() -> list[Column]:
    return [*_cluster_columns(), label("group").alias("consumer_group")]


def gauge_panels(
    scraped: DataFrame,
    selectors: Sequence[SeriesSelector] = DASHBOARD_GAUGES,
    start: datetime | None = None,
    end: datetime | None = None,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Downsample the selected gauges (the dashboard gauges by default) to one value per series and step."""
    values = downsample_to_steps(
        select_samples(scraped, *selectors, start=start, end=end), step
    )
    return values.select("metric", series_name(), _minute_start(), "value")


def counter_rates(scraped: DataFrame) -> DataFrame:
    """Compute per-second rates of the byte, record, fetch and CPU counters for each minute."""
    rates = compute_rates(step_summaries(select_samples(scraped, *DASHBOARD_COUNTERS)))
    return rates.select(
        "metric", series_name(), _minute_start(), F.col("value").alias("rate")
    )


def topic_throughput(scraped: DataFrame) -> DataFrame:
    """Compute bytes consumed per second by topic, and records consumed per second by topic and instance."""
    bytes_selector = SeriesSelector(
        "*bytes_consumed_total", [CONSUMER_JOB_MATCHER, HAS_TOPIC_MATCHER]
    )
    records_selector = SeriesSelector(
        "*records_consumed_total", [CONSUMER_JOB_MATCHER, HAS_TOPIC_MATCHER]
    )
    rates = compute_rates(
        step_summaries(select_samples(scraped, bytes_selector, records_selector))
    )
    return rates.groupBy(
        F.when(bytes_selector.names_metric(), "bytes")
        .otherwise("records")
        .alias("measure"),
        label("topic").alias("topic"),
        F.when(bytes_selector.names_metric(), "")
        .otherwise(label("instance"))
        .alias("instance"),
        _minute_start(),
    ).agg(F.sum("value").alias("rate"), F.count("*").alias("n_series"))


def jvm_memory_totals(scraped: DataFrame) -> DataFrame:
    """Sum JVM memory usage across all memory areas per ZooKeeper node and minute."""
    values = downsample_to_steps(
        select_samples(scraped, SeriesSelector(MEMORY_USED, [ZOOKEEPER_JOB_MATCHER]))
    )
    totals = aggregate_series(values, F.sum, drop_labels("area"))
    return totals.select(
        series_name(), _minute_start(), F.col("value").alias("bytes_used"), "n_series"
    )


def jvm_rate_totals(scraped: DataFrame, window: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute memory growth and GC rates across all JVMs, and the GC time rate per ZooKeeper node."""
    metric_panels = {
        MEMORY_USED: "memory",
        GC_SECONDS: "gc_seconds",
        GC_RUNS: "gc_runs",
    }
    node_labels = F.when(
        SeriesSelector(GC_SECONDS, [ZOOKEEPER_JOB_MATCHER]).holds(), drop_labels("gc")
    )
    panel_labels = F.create_map(
        switch("metric", metric_panels), select_labels(), F.lit("node_gc"), node_labels
    )
    return (
        compute_rates(
            step_summaries(
                select_samples(scraped, *map(SeriesSelector, metric_panels))
            ),
            window,
        )
        .select("step_start", "value", F.explode(panel_labels).alias("panel", "labels"))
        .filter(F.col("labels").isNotNull())
        .groupBy(
            "panel", "labels", shift_time("step_start", MINUTE).alias("window_end")
        )
        .agg(F.sum("value").alias("rate"))
        .select("panel", series_name(), "window_end", "rate")
    )


def group_max_lag(scraped: DataFrame) -> DataFrame:
    """Return the maximum lag in seconds across partitions per consumer group and minute."""
    max_lag = aggregate_series(
        _minute_values(scraped, GROUP_LAG_SECONDS), F.max, select_labels(*GROUP_LABELS)
    )
    return max_lag.select(
        *_group_columns(),
        _minute_start(),
        F.col("value").alias("max_lag_seconds"),
        "n_series",
    )


def offset_progress(scraped: DataFrame) -> DataFrame:
    """Sum each consumer group's offsets and the latest offsets of the partitions it reads, per minute."""
    group_offsets = _minute_values(scraped, GROUP_OFFSET)
    latest_offsets = _minute_values(scraped, LATEST_OFFSET)
    return (
        match_series(group_offsets, latest_offsets, PARTITION_LABELS)
        .groupBy(*_group_columns(), _minute_start())
        .agg(
            F.sum("value").alias("consumed_offset"),
            F.sum("matched").alias("latest_offset"),
            F.count("*").alias("n_series"),
            F.count_if(F.isnull("matched")).alias("n_unmatched"),
        )
    )


def top_lagging_series(scraped: DataFrame) -> DataFrame:
    """Return the consumer groups and partitions with the highest lag per cluster and minute."""
    ranked = top_k_series(
        _minute_values(scraped, *LAG_RANKING_SIZES),
        max(LAG_RANKING_SIZES.values()),
        CLUSTER_LABELS,
    )
    return ranked.filter(F.col("place") <= switch("metric", LAG_RANKING_SIZES)).select(
        "metric", *_cluster_columns(), _minute_start(), "place", "series", "value"
    )


def dashboard_label_values(scraped: DataFrame) -> DataFrame:
    """Return the distinct options for each dashboard variable, with the values of its parent variables."""
    label_cols = (
        scraped_label(name).alias(name) for name in ("client_id", *GROUP_LABELS)
    )
    combinations = scraped.select(
        _is_metric(GROUP_LAG).alias("of_lag"), *label_cols
    ).distinct()

    def build_option(variable: str, *parents: str) -> Column:
        parent_cols = (
            (F.col(name) if name in parents else F.lit("")).alias(name)
            for name in CLUSTER_LABELS
        )
        return F.struct(
            F.lit(variable).alias("variable"),
            *parent_cols,
            F.col(variable).alias("choice"),
        )

    chained = (
        F.when(F.col("of_lag"), build_option(name, *GROUP_LABELS[:i]))
        for i, name in enumerate(GROUP_LABELS)
    )
    options = combinations.select(
        F.inline(F.array(build_option("client_id"), *chained))
    )
    return options.filter(F.col("choice") != "").distinct()


def ensemble_status(scraped: DataFrame) -> DataFrame:
    """Return the latest value and colour of each status indicator for each deployment's ZooKeeper ensemble."""

    def map_indicators(
        expr_fn: Callable[[str, StatusIndicator], Column | str],
    ) -> Column:
        return switch(
            "metric",
            {
                spec.metric: expr_fn(name, spec)
                for name, spec in ENSEMBLE_INDICATORS.items()
            },
        )

    return (
        _minute_values(scraped, *(spec.metric for spec in ENSEMBLE_INDICATORS.values()))
        .groupBy(label("namespace").alias("namespace"), "metric", "step_start")
        .agg(
            map_indicators(lambda _, spec: spec.combine("value").cast("double")).alias(
                "value"
            )
        )
        .groupBy("namespace", "metric")
        .agg(
            F.max("step_start").alias("minute_start"),
            F.max_by("value", "step_start").alias("value"),
        )
        .select(
            "namespace",
            map_indicators(lambda name, _: name).alias("panel"),
            "minute_start",
            "value",
            map_indicators(lambda _, spec: spec.band()).alias("band"),
        )
    )


def stalled_consumers(scraped: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find runs of consecutive minutes in which a group's partition offset did not change despite positive lag."""
    lagging = (
        select_samples(scraped, SeriesSelector(GROUP_OFFSET), SeriesSelector(GROUP_LAG))
        .groupBy(floor_time("ts", MINUTE).alias("minute"), "labels")
        .agg(
            latest_value(_is_metric(GROUP_OFFSET)).alias("stuck_offset"),
            latest_value(_is_metric(GROUP_LAG)).alias("lag"),
        )
        .filter(F.col("stuck_offset").isNotNull() & (F.col("lag") > 0))
    )
    # Gaps and islands: the minute minus its row number is constant over consecutive minutes, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("labels", "stuck_offset").orderBy("minute")
    )
    runs = (
        lagging.withColumn(
            "run",
            F.unix_micros("minute") - row_number.cast("bigint") * to_micros(MINUTE),
        )
        .groupBy("labels", "stuck_offset", "run")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count("*").alias("n_minutes"),
            F.max("lag").alias("max_lag"),
        )
    )
    stalls = runs.filter(F.col("n_minutes") >= min_minutes)
    return stalls.select(
        series_name(),
        "first_minute",
        "last_minute",
        "n_minutes",
        "stuck_offset",
        "max_lag",
    )


def anomalous_samples(scraped: DataFrame, threshold: float = 8) -> DataFrame:
    """Return gauge samples over `threshold` median absolute deviations from their series median, with their `score`."""
    gauges = deduplicate_samples(
        select_samples(scraped.filter(~F.col("metric").rlike(COUNTER_METRIC_PATTERN)))
    )
    with_median = with_lower_median(
        materialize(gauges), SERIES, "value", "ts", "center"
    )
    deviation = F.col("value") - F.col("center")
    deviations = materialize(with_median.withColumn("distance", F.abs(deviation)))
    with_mad = with_lower_median(deviations, SERIES, "distance", "ts", "spread").drop(
        "distance"
    )
    return with_mad.withColumn(
        "score", F.try_divide(deviation, F.col("spread"))
    ).filter(F.abs("score") > threshold)


def metric_anomalies(scraped: DataFrame, threshold: float = 8) -> DataFrame:
    """Return `anomalous_samples` with their series names."""
    return anomalous_samples(scraped, threshold).select(
        "metric", series_name(), "ts", "value", "center", "spread", "score"
    )
