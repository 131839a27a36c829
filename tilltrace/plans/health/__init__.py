"""Queries for errors, latency and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analytics import health, incidents, sketches
from tilltrace.plans.inputs import read_requests
from tilltrace.runtime.scratch import new_folder
from tilltrace.sources.tables import (
    read_flow_steps,
    read_messages,
    read_records,
    read_samples,
)
from tilltrace.streaming.replay import replay
from tilltrace.streaming.traffic import ServiceErrors


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, error rate and maximum latency per flow."""
    return health.service_health(read_requests(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a flow failed far more often than during the preceding day."""
    return health.error_spikes(read_requests(spark, data_dir))


def request_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last step reached by each flow's requests, to locate where requests or logs are dropped."""
    return health.request_endings(
        read_records(spark, data_dir), read_flow_steps(spark, data_dir)
    )


def log_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log volume and failures by day, service and level, with subtotals."""
    return health.log_level_rollup(read_records(spark, data_dir))


def query_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed and slow database statements by query shape."""
    return health.query_shape_stats(
        read_records(spark, data_dir), read_flow_steps(spark, data_dir)
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly log delivery quality: malformed messages, legacy-format messages, duplicates and delays."""
    return health.delivery_quality_report(read_messages(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per flow and day."""
    return sketches.latency_percentiles(read_requests(spark, data_dir))


def stream_service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and errors per service and minute on the raw stream, separating out late records."""
    return replay(
        ServiceErrors(spark, new_folder(spark, "service_errors")),
        read_messages(spark, data_dir),
    )


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shop failures, consumer lag and coordination latency in five-minute windows."""
    return incidents.incident_timeline(
        read_records(spark, data_dir), read_samples(spark, data_dir)
    )


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spikes, outages and anomalies into incidents and rank the likely root causes of each."""
    return incidents.incident_root_causes(
        read_requests(spark, data_dir),
        read_flow_steps(spark, data_dir),
        read_samples(spark, data_dir),
    )
