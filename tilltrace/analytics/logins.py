"""Login and session analytics: online users, session durations and suspicious logins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.columns import switch
from tilltrace.functions.records import (
    from_service,
    in_flow,
    is_action,
    is_login,
    is_refused_login,
    succeeded,
)
from tilltrace.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    to_duration_string,
    floor_time,
    seconds_between,
    shift_time,
    utc_date,
    whole_seconds_between,
)
from tilltrace.operators.timeline import Previous, RunningSum, Timeline
from tilltrace.runtime.scratch import materialize

# Login service actions and states, indexed by step. The last state is the fallback for any other action.
LOGIN_ACTIONS = ("LoginReq", "LoginDbReq", "LoginRep", "LogoutReq")
LOGIN_STATES = (
    "initialRequest",
    "dbRequest",
    "dbResponse",
    "logoutRequest",
    "unknownCommand",
)

# A user is online while their latest login service records match these steps and all of them succeeded.
COMPLETE_LOGIN_STEPS = [0, 1, 2]

# A burst is more than this many failed logins by one user within the window.
MAX_ALLOWED_FAILURES = 3
BURST_WINDOW = 30 * SECOND


def login_step_states(records: DataFrame) -> DataFrame:
    """Return login service records with their `state`, `step` and an `ok` success flag."""
    known_step = switch(
        "action", {action: step for step, action in enumerate(LOGIN_ACTIONS)}
    )
    step = F.coalesce(known_step, F.lit(len(LOGIN_ACTIONS)))
    return records.filter(from_service("Login")).select(
        "seq",
        "user_id",
        "ts",
        F.get(F.lit(list(LOGIN_STATES)), step).alias("state"),
        step.alias("step"),
        (is_action(*LOGIN_ACTIONS) & ~is_refused_login()).alias("ok"),
    )


def login_progress(records: DataFrame) -> DataFrame:
    """Return login service records with their `step`, set to -1 for unsuccessful steps."""
    step = F.when(F.col("ok"), F.col("step")).otherwise(-1)
    return login_step_states(records).select("user_id", "ts", "seq", step.alias("step"))


def attempts_and_logouts(records: DataFrame) -> DataFrame:
    """Return the login and logout requests used to measure time online."""
    return records.filter(is_action("LoginReq", "LogoutReq")).select(
        "user_id", "ts", "seq", is_action("LoginReq").alias("is_login")
    )


def logins_and_logouts(records: DataFrame) -> DataFrame:
    """Return the successful login replies and logout requests that delimit confirmed sessions."""
    return records.filter(is_login() | is_action("LogoutReq")).select(
        "user_id", "ts", "seq", is_login().alias("is_login")
    )


def time_since_login(timeline: Timeline) -> DataFrame:
    """Return the whole seconds `spent` since the latest login for each logout. Several logouts can match one login."""
    events = timeline.add(
        login_ts=Previous(F.when(F.col("is_login"), F.col("ts")))
    ).rows
    return events.filter(~F.col("is_login") & F.col("login_ts").isNotNull()).select(
        "seq",
        "user_id",
        floor_time("ts", SECOND).alias("time"),
        whole_seconds_between("login_ts", "ts").alias("spent"),
    )


def pair_sessions(timeline: Timeline, ending: Column | None = None) -> DataFrame:
    """Return one session per login directly followed by a logout. If given, `ending` filters the logouts."""
    events = timeline.add(before=Previous(F.struct("is_login", "seq", "ts"))).rows
    events = events if ending is None else events.filter(ending)
    return events.filter(~F.col("is_login") & F.col("before.is_login")).select(
        F.col("before.seq").alias("login_seq"),
        "user_id",
        F.col("before.ts").alias("login_ts"),
        F.col("seq").alias("logout_seq"),
        F.col("ts").alias("logout_ts"),
        F.abs(seconds_between("before.ts", "ts")).alias("seconds"),
    )


def time_online_by_logout(records: DataFrame) -> DataFrame:
    """Return the seconds from the latest login attempt, successful or not, to each logout, in event time."""
    return time_since_login(Timeline.of(attempts_and_logouts(records), ["user_id"]))


def confirmed_sessions(records: DataFrame) -> DataFrame:
    """Pair each successful login with the first logout before the user's next successful login, in event time."""
    return pair_sessions(Timeline.of(logins_and_logouts(records), ["user_id"]))


def online_users(records: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Count the users online at the end of each interval that has login service records.

    Each record contributes a delta of -1, 0 or 1. Deltas are summed per interval before computing the running total.
    """
    request_step, db_step, reply_step = COMPLETE_LOGIN_STEPS
    is_awaiting_reply = (F.col("previous_step") == request_step) & (
        F.col("step") == db_step
    )
    online_flag = (
        (F.col("had_asked") & (F.col("step") == reply_step))
        .eqNullSafe(True)
        .cast("int")
    )
    states = (
        Timeline.of(login_progress(records), ["user_id"])
        .add(previous_step=Previous("step"))
        .add(had_asked=Previous(is_awaiting_reply))
        .add(was_online=Previous(online_flag))
    )
    deltas = materialize(
        states.rows.groupBy(floor_time("ts", interval).alias("minute_start")).agg(
            F.sum(online_flag - F.zeroifnull("was_online")).alias("net_change")
        )
    )
    running_totals = Timeline.of(deltas, [], ["minute_start"]).add(
        n_online=RunningSum("net_change")
    )
    return running_totals.rows.select("minute_start", "n_online", "net_change")


def unauthenticated_requests(requests: DataFrame) -> DataFrame:
    """Return shop requests made while the user was not logged in, with the last logout time, if any."""
    history = materialize(
        requests.select("seq", "user_id", "request_id", "flow", "ts", "status")
    )
    is_auth_request = in_flow("login", "logout")
    timeline = Timeline.of(history, ["user_id"]).add(
        admitted=Previous(F.when(is_auth_request & succeeded(), in_flow("login"))),
        logout_ts=Previous(F.when(in_flow("logout") & succeeded(), F.col("ts"))),
    )
    unauthenticated = timeline.rows.filter(
        ~is_auth_request & ~F.col("admitted").eqNullSafe(True)
    )
    return unauthenticated.select(
        "seq", "user_id", "request_id", "flow", "ts", "logout_ts"
    )


def login_failure_windows(
    records: DataFrame, window: timedelta = BURST_WINDOW, slide: timedelta = SECOND
) -> DataFrame:
    """Count failed logins per user and sliding window. Accepts batch or streaming input."""
    return (
        records.filter(from_service("Login") & is_refused_login())
        .groupBy(
            "user_id",
            F.window("ts", to_duration_string(window), to_duration_string(slide)),
        )
        .agg(F.count("*").alias("n_failures"))
        .selectExpr(
            "user_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_failures",
        )
    )


def failed_login_episodes(
    records: DataFrame, max_failures: int = MAX_ALLOWED_FAILURES
) -> DataFrame:
    """Merge each user's consecutive burst alarms into episodes, with the peak failure count of any window."""
    alarms = materialize(
        login_failure_windows(records).filter(F.col("n_failures") > max_failures)
    )
    is_consecutive = shift_time("previous_start", SECOND).eqNullSafe(
        F.col("window_start")
    )
    timeline = (
        Timeline.of(alarms, ["user_id"], ["window_start"])
        .add(previous_start=Previous("window_start"))
        .add(episode_no=RunningSum(~is_consecutive))
    )
    return timeline.rows.groupBy("user_id", "episode_no").agg(
        F.min("window_end").alias("first_alarm"),
        F.max("window_end").alias("last_alarm"),
        F.max("n_failures").alias("peak_failures"),
    )


def login_after_failures(
    records: DataFrame,
    window: timedelta = BURST_WINDOW,
    max_failures: int = MAX_ALLOWED_FAILURES,
    lookahead: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Return successful logins right after a burst of failures, with the payment request count within `lookahead`.

    A range join would pair every login of a high-volume account with every nearby failure. Instead, each failure
    and payment emits +1 at the start of the interval in which it affects logins and -1 at the end, so both
    counts come from running sums over a single timeline.
    """
    logins = records.filter(is_login()).select(
        "user_id", "ts", "seq", F.lit("login").alias("kind")
    )
    failures = records.filter(is_refused_login())
    deltas = _to_interval_deltas(
        failures, "failure", F.col("ts"), F.col("seq"), shift_time("ts", window)
    ).unionByName(_payment_interval_deltas(records, lookahead))
    running_totals = Timeline.of(
        logins.unionByName(deltas, allowMissingColumns=True),
        ["user_id"],
        shaped_like=records.filter(is_action("LoginRep", "PaymentReq")),
    ).add(
        n_failures=RunningSum(F.when(F.col("kind") == "failure", F.col("change"))),
        n_payments=RunningSum(F.when(F.col("kind") == "payment", F.col("change"))),
    )
    flagged = running_totals.rows.filter(
        (F.col("kind") == "login") & (F.col("n_failures") > max_failures)
    )
    return flagged.select("seq", "user_id", "ts", "n_failures", "n_payments")


def _to_interval_deltas(
    df: DataFrame, kind: str, start_ts: Column, start_seq: Column, end_ts: Column
) -> DataFrame:
    """Emit +1 at the interval start and -1 just after `end_ts`. A null `seq` sorts first among equal timestamps."""
    start_delta = F.struct(
        start_ts.alias("ts"),
        start_seq.cast("bigint").alias("seq"),
        F.lit(1).alias("change"),
    )
    end_delta = F.struct(
        shift_time(end_ts, MICROSECOND).alias("ts"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(-1).alias("change"),
    )
    return df.select(
        "user_id", F.lit(kind).alias("kind"), F.inline(F.array(start_delta, end_delta))
    )


def _payment_interval_deltas(records: DataFrame, lookahead: timedelta) -> DataFrame:
    """Emit deltas for login times up to `lookahead` before each payment request, without overlap within a request."""
    intervals = (
        records.filter(is_action("PaymentReq"))
        .groupBy("user_id", "request_id", floor_time("ts", lookahead))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    previous_end = F.lag("last_ts").over(
        Window.partitionBy("user_id", "request_id").orderBy("first_ts")
    )
    start = F.greatest(
        shift_time("first_ts", -lookahead), shift_time(previous_end, MICROSECOND)
    )
    disjoint_intervals = intervals.withColumn("first_ts", start)
    return _to_interval_deltas(
        disjoint_intervals, "payment", F.col("first_ts"), F.lit(None), F.col("last_ts")
    )


def login_retention(records: DataFrame) -> DataFrame:
    """Compute cohort retention by first login date and days since that date."""
    # After these aggregations, each user or cohort has at most one row per calendar day.
    active_days = (
        records.filter(is_login())
        .select("user_id", utc_date("ts").alias("log_date"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_date", F.min("log_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("log_date", "cohort_date").alias("days_since")
        )
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("n_users") / F.col("cohort_size"))
    )
