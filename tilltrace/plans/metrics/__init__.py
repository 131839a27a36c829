"""Queries for dashboards, alerts and trends on infrastructure metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import alerts, metrics
from tilltrace.analytics.dashboards import DashboardStore, panels_from_table
from tilltrace.functions.labels import series_name
from tilltrace.models.forecasts import fit_lag_trends
from tilltrace.operators.series import SeriesSelector, select_samples
from tilltrace.runtime.scratch import new_folder, write_table
from tilltrace.sources.tables import read_panels, read_samples
from tilltrace.streaming.alerts import AlertChanges
from tilltrace.streaming.dashboards import LiveDashboards
from tilltrace.streaming.merges import MetricRollup
from tilltrace.streaming.replay import replay, split_into_loads


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and store every panel of the three dashboards, for all timestamps and variable values."""
    dashboards = DashboardStore(spark, new_folder(spark, "dashboards"))
    dashboards.refresh(read_samples(spark, data_dir))
    return dashboards.latest()


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the last 15 minutes of each panel as samples arrive, and log its displayed values per minute."""
    job = LiveDashboards(
        spark,
        new_folder(spark, "live_dashboards"),
        panels_from_table(read_panels(spark, data_dir)),
    )
    return replay(job, read_samples(spark, data_dir), F.unix_micros("ts"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the queued-request and latency rules for each minute and write the results to an alert table."""
    evaluations = alerts.evaluate_rules(
        alerts.select_rule_samples(read_samples(spark, data_dir))
    )
    alerts_df = evaluations.select(
        "metric", series_name(), "eval_ts", "mean_value", "state"
    )
    return write_table(alerts_df, new_folder(spark, "alerts"))


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification when a queued-request or latency alert fires, resolves or stops receiving data."""
    job = AlertChanges(spark, new_folder(spark, "alert_changes"))
    return replay(job, read_samples(spark, data_dir), F.unix_micros("ts"))


def gauge_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard gauges, with one value per series and minute."""
    return metrics.gauge_panels(read_samples(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates for the byte, record, fetch and CPU counters, handling counter resets."""
    return metrics.counter_rates(read_samples(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes per second by topic, and records per second by topic and instance."""
    return metrics.topic_throughput(read_samples(spark, data_dir))


def jvm_memory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total JVM memory usage per coordination node."""
    return metrics.jvm_memory_totals(read_samples(spark, data_dir))


def jvm_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rates of memory growth and garbage collection."""
    return metrics.jvm_rate_totals(read_samples(spark, data_dir))


def group_max_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum lag in seconds per consumer group and minute."""
    return metrics.group_max_lag(read_samples(spark, data_dir))


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each consumer group's summed offsets with the latest offsets of its partitions."""
    return metrics.offset_progress(read_samples(spark, data_dir))


def top_lagging_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 consumer groups and top 25 partitions by lag, per cluster and minute."""
    return metrics.top_lagging_series(read_samples(spark, data_dir))


def dashboard_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label values available for each dashboard variable."""
    return metrics.dashboard_label_values(read_samples(spark, data_dir))


def ensemble_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current health status of each deployment's coordination nodes."""
    return metrics.ensemble_status(read_samples(spark, data_dir))


def stalled_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions where a consumer group's offset stopped advancing despite a backlog."""
    return metrics.stalled_consumers(read_samples(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gauge samples that are outliers relative to their own series' baseline."""
    return metrics.metric_anomalies(read_samples(spark, data_dir))


def downsample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a five-minute rollup of every series over incremental loads that overlap in time."""
    # The table has no arrival time, so split by hash. Every load then spans the full time range.
    loads = split_into_loads(
        read_samples(spark, data_dir), F.hash("metric", "ts", "value")
    )
    return MetricRollup(spark, new_folder(spark, "rollup")).merge_all(loads)


def lag_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag trend per consumer group and hour, and forecast 15 minutes ahead."""
    return fit_lag_trends(
        select_samples(
            read_samples(spark, data_dir), SeriesSelector(metrics.GROUP_MAX_LAG_SECONDS)
        )
    )
