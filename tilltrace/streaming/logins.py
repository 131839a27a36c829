"""Streaming jobs for the login service: sessions, online users and bursts of failed logins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.logins import (
    BURST_WINDOW,
    COMPLETE_LOGIN_STEPS,
    LOGIN_ACTIONS,
    MAX_ALLOWED_FAILURES,
    login_failure_windows,
    login_progress,
    pair_sessions,
)
from tilltrace.functions.records import (
    from_service,
    is_action,
    is_login,
    is_refused_login,
)
from tilltrace.functions.times import SECOND
from tilltrace.operators.joins import top_n_per_group
from tilltrace.operators.timeline import ARRIVAL_ORDER, Timeline
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import AppendTable, KeyedTable, TieredTable
from tilltrace.streaming.job import WatermarkedJob, StreamJob
from tilltrace.streaming.state import multiplex_streams, part, get_previous_events

_LOGIN_COLUMNS = ("seq", "ts", "user_id", "server_name", "action", "status")
_ADMITTED = LOGIN_ACTIONS.index("LoginRep")
_LEAVING = LOGIN_ACTIONS.index("LogoutReq")


def build_login_history(records: DataFrame) -> dict[str, DataFrame]:
    """Build two streams to multiplex: the current login service `steps` and the `earlier_steps` preceding them.

    The earlier steps are enough to determine whether a user was online and which login is active.
    """
    steps = login_progress(records).withColumn(
        "pinned", F.col("step").isin(_ADMITTED, _LEAVING)
    )
    return {
        "steps": steps,
        "earlier_steps": get_previous_events(steps, depth=len(COMPLETE_LOGIN_STEPS)),
    }


def get_closed_sessions(history: DataFrame) -> DataFrame:
    """Return the sessions that end in a batch from `build_login_history`."""
    boundaries = (
        part(history, "steps", "earlier_steps")
        .filter("pinned")
        .withColumn("is_login", F.col("step") == _ADMITTED)
    )
    timeline = Timeline.of(
        boundaries.select("user_id", "ts", "seq", "is_login", "part"),
        ["user_id"],
        ARRIVAL_ORDER,
    )
    return pair_sessions(timeline, ending=F.col("part") == "steps")


def get_login_states(history: DataFrame) -> DataFrame:
    """Return each user's current and previous online status and last step for a batch from `build_login_history`."""
    latest_steps = top_n_per_group(
        part(history, "steps", "earlier_steps"),
        ["user_id", "part"],
        [F.desc("seq")],
        len(COMPLETE_LOGIN_STEPS),
    )

    def ends_with_login(step_filter: Column) -> Column:
        newest_first = F.sort_array(
            F.collect_list(F.when(step_filter, F.struct("seq", "step"))), asc=False
        )
        return F.reverse(
            F.slice(newest_first["step"], 1, len(COMPLETE_LOGIN_STEPS))
        ) == F.lit(COMPLETE_LOGIN_STEPS)

    return latest_steps.groupBy("user_id").agg(
        ends_with_login(F.lit(True)).alias("online"),
        ends_with_login(F.col("part") == "earlier_steps").alias("was_online"),
        F.max("seq").alias("last_seq"),
        F.max_by("ts", "seq").alias("last_ts"),
    )


class OnlineCounts(AppendTable):
    """Stores the number of users online after each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "n_online bigint")

    def after(self, states: DataFrame, batch_id: int) -> DataFrame:
        """Return a single row with the online count after applying a batch's states from `get_login_states`."""
        deltas = states.select(
            (F.col("online").cast("bigint") - F.col("was_online").cast("bigint")).alias(
                "n_online"
            )
        )
        return deltas.unionByName(self.read_latest(batch_id)).agg(
            F.zeroifnull(F.sum("n_online")).alias("n_online")
        )


class ConfirmedSessions(StreamJob):
    """Keeps each user's successful login in state until their logout arrives, then publishes the session."""

    columns = _LOGIN_COLUMNS
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = TieredTable(
            spark,
            f"{folder}/sessions",
            "logout_seq bigint, user_id bigint, login_seq bigint, login_ts timestamp, logout_ts timestamp,"
            " seconds double",
        )

    def relevant(self) -> Column:
        return from_service("Login") & (is_login() | is_action("LogoutReq"))

    def track(self, stream: DataFrame) -> DataFrame:
        return multiplex_streams(**build_login_history(stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.append(get_closed_sessions(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return all closed sessions."""
        return self.sessions.read()


class OnlineUsers(StreamJob):
    """Tracks each user's login state and publishes the online user count after every batch."""

    columns = _LOGIN_COLUMNS
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.users = KeyedTable(
            spark,
            f"{folder}/users",
            "user_id bigint, online boolean, last_seq bigint, last_ts timestamp",
            ["user_id"],
        )
        self.counts = OnlineCounts(spark, f"{folder}/counts")

    def relevant(self) -> Column:
        return from_service("Login")

    def track(self, stream: DataFrame) -> DataFrame:
        return multiplex_streams(**build_login_history(stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        states = get_login_states(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.users.upsert(states, batch_id),
            lambda: self.counts.append(self.counts.after(states, batch_id), batch_id),
        )

    def result(self) -> DataFrame:
        """Return each user's state with the latest published online count."""
        return self.users.read().withColumn(
            "n_online", self.counts.read_latest().scalar()
        )


class FailedLoginBursts(WatermarkedJob):
    """Raises an alarm for each sliding window in which a user has more than `tolerated` failed logins."""

    columns = _LOGIN_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = BURST_WINDOW,
        slide: timedelta = SECOND,
        tolerated: int = MAX_ALLOWED_FAILURES,
        allowed_lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder, allowed_lateness)
        self.window = window
        self.slide = slide
        self.tolerated = tolerated
        self.alarms = KeyedTable(
            spark,
            f"{folder}/alarms",
            "user_id bigint, window_start timestamp, window_end timestamp, n_failures bigint",
            ["user_id", "window_start"],
        )

    def relevant(self) -> Column:
        return from_service("Login") & is_refused_login()

    def track(self, stream: DataFrame) -> DataFrame:
        return login_failure_windows(stream, self.window, self.slide).filter(
            F.col("n_failures") > self.tolerated
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alarms.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all alarms."""
        return self.alarms.read()
