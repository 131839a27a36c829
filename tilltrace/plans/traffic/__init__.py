"""Traffic analytics plans: shop usage volume, active users and behaviour patterns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import sketches, traffic
from tilltrace.models import forecasts, moves, segments
from tilltrace.plans.inputs import HOLDOUT_START, read_operations, read_requests
from tilltrace.runtime.scratch import materialize, new_folder, write_report, write_table
from tilltrace.sources.tables import read_flow_steps, read_messages, read_records
from tilltrace.streaming.counters import OperationCounts
from tilltrace.streaming.merges import DailyUserSummary
from tilltrace.streaming.replay import replay, split_into_loads
from tilltrace.streaming.traffic import ActiveViewers, UserCounters

FORECAST_START = datetime(2024, 1, 6)


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, purchases and all other operations per hour."""
    return traffic.operation_counts(read_operations(spark, data_dir))


def stream_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and publish per-minute operation counts from the raw log stream."""
    job = OperationCounts(
        spark, new_folder(spark, "operation_counts"), read_flow_steps(spark, data_dir)
    )
    return replay(job, read_messages(spark, data_dir))


def active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active page viewers per minute."""
    return traffic.active_viewers(read_records(spark, data_dir))


def page_cart_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page view was followed by the cart fetch that completes the page load."""
    return traffic.page_cart_fetches(read_requests(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records by activity alone, which also covers users who never log out."""
    return traffic.activity_sessions(read_records(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel: login, product view, cart, reservation and payment."""
    return traffic.purchase_funnel(read_requests(spark, data_dir))


def daily_user_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental loads into a table of daily activity per user."""
    summary = DailyUserSummary(spark, new_folder(spark, "daily_users"))
    return summary.merge_all(split_into_loads(read_records(spark, data_dir)))


def stream_user_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of each user's catalog views and add-to-cart requests."""
    return replay(
        UserCounters(spark, new_folder(spark, "counters")),
        read_records(spark, data_dir),
    )


def stream_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain active viewer counts over a five-minute window that slides every minute."""
    return replay(
        ActiveViewers(spark, new_folder(spark, "viewers")),
        read_records(spark, data_dir),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active users per hour, per day and overall from stored hourly sketches."""
    hourly_sketches = sketches.hourly_user_sketches(read_records(spark, data_dir))
    return sketches.active_users(
        write_table(hourly_sketches, new_folder(spark, "user_sketches"))
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters by log volume without computing a count for every user."""
    return sketches.heavy_users(read_records(spark, data_dir))


def purchase_odds_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor reaches payment from each flow."""
    return moves.compute_goal_probabilities(read_operations(spark, data_dir))


def unusual_user_days(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit and save operation transition probabilities, then compute an anomaly score for each holdout user-day."""
    transitions = materialize(
        moves.count_daily_transitions(read_operations(spark, data_dir))
    )
    in_training = F.col("log_date") < F.lit(holdout_start.date())
    model = moves.fit_transition_probabilities(
        transitions.filter(in_training), read_flow_steps(spark, data_dir)
    )
    return moves.score_daily_surprisal(
        transitions.filter(~in_training),
        write_table(model, new_folder(spark, "move_chances")),
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by behaviour into four segments and save the cluster centers."""
    action_counts = materialize(
        segments.count_user_actions(read_records(spark, data_dir))
    )
    assignments = action_counts.withColumn(
        "segment", segments.fit_segments(action_counts)
    )
    centers = write_table(
        segments.compute_segment_centers(assignments),
        new_folder(spark, "segment_centers"),
    )
    return segments.with_distance(assignments, centers)


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each flow's hourly volume for two days and report the error compared with a constant baseline."""
    output_dir = new_folder(spark, "traffic_forecast")
    forecast = write_table(
        forecasts.forecast_traffic(read_operations(spark, data_dir), start),
        f"{output_dir}/hours",
    )
    write_report(forecasts.compute_forecast_errors(forecast), f"{output_dir}/errors")
    return forecast
