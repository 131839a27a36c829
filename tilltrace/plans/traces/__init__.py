"""Queries for tracing individual requests and users across services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analytics import traces
from tilltrace.operators import requests
from tilltrace.plans.inputs import read_requests, store_result_topics
from tilltrace.runtime.scratch import new_folder
from tilltrace.sources.tables import read_flow_steps, read_messages, read_records
from tilltrace.streaming.monitor import TracePublisher
from tilltrace.streaming.replay import replay
from tilltrace.streaming.requests import UnansweredRequests


def request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered sequence of actions for each request id."""
    return traces.request_histories(read_records(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's actions, numbered in chronological order."""
    return traces.user_histories(read_records(spark, data_dir))


def trace_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traces by request id and by user id from the stored trace tables."""
    traces_df = store_result_topics(spark, data_dir, *traces.TRACE_TABLES).read(
        *traces.TRACE_TABLES
    )
    return traces.stored_traces(traces_df, read_flow_steps(spark, data_dir))


def assemble_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each request's records into one row with its arguments and outcome."""
    return read_requests(spark, data_dir)


def check_request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request ran all of its steps exactly once and in order."""
    return requests.check_request_order(
        read_records(spark, data_dir), read_flow_steps(spark, data_dir)
    )


def stream_full_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record keyed by request and by user, with credentials removed."""
    return replay(
        TracePublisher(spark, new_folder(spark, "traces")),
        read_messages(spark, data_dir),
    )


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm for each request with no reply logged within 30 seconds."""
    job = UnansweredRequests(
        spark, new_folder(spark, "unanswered"), read_flow_steps(spark, data_dir)
    )
    return replay(job, read_records(spark, data_dir))
