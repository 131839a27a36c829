"""Queries for logins, sessions and online users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analytics import logins
from tilltrace.plans.inputs import read_requests
from tilltrace.runtime.scratch import new_folder
from tilltrace.sources.tables import read_records
from tilltrace.streaming.logins import ConfirmedSessions, FailedLoginBursts, OnlineUsers
from tilltrace.streaming.replay import replay


def login_step_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map login service records to login states and steps."""
    return logins.login_step_states(read_records(spark, data_dir))


def time_online_by_logout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time online at each logout, measured from the latest preceding login attempt."""
    return logins.time_online_by_logout(read_records(spark, data_dir))


def confirmed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful login to the logout that ends its session."""
    return logins.confirmed_sessions(read_records(spark, data_dir))


def online_users_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged-in users per minute."""
    return logins.online_users(read_records(spark, data_dir))


def unauthenticated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop activity by users who were not logged in."""
    return logins.unauthenticated_requests(read_requests(spark, data_dir))


def failed_login_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per burst of failed logins, rather than one for every second the alarm is active."""
    return logins.failed_login_episodes(read_records(spark, data_dir))


def login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely account takeovers: logins right after a burst of failures, with subsequent payment attempts."""
    return logins.login_after_failures(read_records(spark, data_dir))


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning users by days since their first login."""
    return logins.login_retention(read_records(spark, data_dir))


def stream_online_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's login state and the number of online users from the stream."""
    return replay(
        OnlineUsers(spark, new_folder(spark, "online")), read_records(spark, data_dir)
    )


def stream_failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm when a user has more than three failed logins in a 30-second window sliding every second."""
    return replay(
        FailedLoginBursts(spark, new_folder(spark, "bursts")),
        read_records(spark, data_dir),
    )


def stream_confirmed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each successful login in state until its logout arrives, then publish the session duration."""
    return replay(
        ConfirmedSessions(spark, new_folder(spark, "sessions")),
        read_records(spark, data_dir),
    )
