"""Detect payment, order and login alarms in the raw log stream and publish each once to a single topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.logins import MAX_ALLOWED_FAILURES, login_failure_windows
from tilltrace.analytics.orders import ORDER_KEY
from tilltrace.functions.records import from_service, is_action, is_refused_login
from tilltrace.operators.messages import (
    DEAD_LETTERS_SCHEMA,
    argument,
    dead_letters,
    is_valid_record,
    parse_messages,
    rejected_text,
    reply_status,
)
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import AppendTable
from tilltrace.sources.topics import FolderTopics, Topics
from tilltrace.streaming.findings import FindingsTopic, build_messages
from tilltrace.streaming.job import ChainedJob, StreamJob
from tilltrace.streaming.orders import (
    CONFIRMED_ORDER_ACTIONS,
    EFFECTS_SCHEMA,
    FAILED_PAYMENTS,
    REPEATED_FAILURES,
    get_first_order_effects,
    find_out_of_sequence_purchases,
    count_payment_failures_by_window,
)
from tilltrace.streaming.state import multiplex_streams, share_stream, part

ALARM_TOPIC = "alarms"


class AlarmPublisher(ChainedJob):
    """Publishes alarms for single and repeated payment failures, out-of-sequence purchases, and failed login bursts.

    This query parses messages and matches requests to replies; a downstream query evaluates the rules.
    Alarms contain only IDs and a timestamp, so credentials cannot leak into the topic.
    """

    columns = ("seq", "raw")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics | None = None,
        topic: str = ALARM_TOPIC,
    ) -> None:
        self.output = FindingsTopic(
            topics or FolderTopics(spark, f"{folder}/topics"), topic
        )
        events_schema = f"part string, {EFFECTS_SCHEMA}, server_name string, action string, status string"
        super().__init__(
            spark,
            folder,
            events_schema,
            _AlarmEvaluator(spark, f"{folder}/rules", self.output),
        )
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA, sparse=True
        )

    def track(self, stream: DataFrame) -> DataFrame:
        is_monitored = is_action(
            "LoginRep", *FAILED_PAYMENTS.actions, *CONFIRMED_ORDER_ACTIONS.actions
        )
        envelope_columns = (
            "seq",
            "ts",
            "action",
            "server_name",
            "user_id",
            "request_id",
            "reason",
        )
        payload_columns = (
            reply_status(),
            argument("order_id"),
            argument("order_action"),
            rejected_text(),
        )
        messages = share_stream(
            parse_messages(stream)
            .filter(is_monitored | ~is_valid_record())
            .select(*envelope_columns, *payload_columns)
        )
        records = messages.filter(is_valid_record())
        return multiplex_streams(
            messages=messages,
            payments=FAILED_PAYMENTS.match(records),
            orders=CONFIRMED_ORDER_ACTIONS.match(records),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = part(batch_df, "messages")
        payments = part(batch_df, "payments")
        events = multiplex_streams(
            refusals=payments.filter("reply_is_new").select(
                "user_id", "request_id", "reply.ts"
            ),
            failed_payments=FAILED_PAYMENTS.taking_effect(payments),
            order_actions=CONFIRMED_ORDER_ACTIONS.taking_effect(
                part(batch_df, "orders")
            ),
            failed_logins=messages.filter(
                is_valid_record() & from_service("Login") & is_refused_login()
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.handover.append(events, batch_id),
            lambda: self.dead_letters.append(dead_letters(messages), batch_id),
        )


class _AlarmEvaluator(StreamJob):
    """Evaluates alarm rules on the events that `AlarmPublisher` delivers exactly once."""

    def __init__(self, spark: SparkSession, folder: str, output: FindingsTopic) -> None:
        super().__init__(spark, folder)
        self.output = output

    def track(self, stream: DataFrame) -> DataFrame:
        aggregates = multiplex_streams(
            orders=get_first_order_effects(part(stream, "order_actions")),
            payment_windows=count_payment_failures_by_window(
                part(stream, "failed_payments")
            ),
            login_windows=login_failure_windows(part(stream, "failed_logins")),
        )
        return stream.unionByName(aggregates, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        repeated_payment_failures = _find_keys_crossing_threshold(
            REPEATED_FAILURES,
            part(batch_df, "payment_windows"),
            count_payment_failures_by_window(part(batch_df, "failed_payments")),
            [*ORDER_KEY, "window_start"],
        )
        login_bursts = _find_keys_crossing_threshold(
            MAX_ALLOWED_FAILURES + 1,
            part(batch_df, "login_windows"),
            login_failure_windows(part(batch_df, "failed_logins")),
            ["user_id", "window_start"],
        )
        out_of_sequence_purchases = find_out_of_sequence_purchases(
            part(batch_df, "order_actions"), part(batch_df, "orders")
        )
        alarms = [
            _build_alarm_messages(
                part(batch_df, "refusals"), "payment_failed", "request_id", "ts"
            ),
            _build_alarm_messages(
                repeated_payment_failures,
                "payment_failed_repeatedly",
                "order_id",
                "window_start",
            ),
            _build_alarm_messages(
                out_of_sequence_purchases, F.col("alarm"), "request_id", "ts"
            ),
            _build_alarm_messages(
                login_bursts, "login_burst", F.lit(0), "window_start"
            ),
        ]
        self.output.send(alarms, batch_id)

    def result(self) -> DataFrame:
        """Read and deserialize all published alarms."""
        return self.output.read("user_id bigint, ts timestamp").selectExpr(
            "kind AS alarm", "user_id", "id", "ts"
        )


def _find_keys_crossing_threshold(
    threshold: int, totals: DataFrame, batch_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `keys` whose cumulative `n_failures` first reaches `threshold` in this batch."""
    increments = batch_counts.select(*keys, F.col("n_failures").alias("n_added"))
    candidates = totals.select(*keys, "n_failures").filter(
        F.col("n_failures") >= threshold
    )
    return candidates.join(increments, list(keys)).filter(
        F.col("n_failures") - F.col("n_added") < threshold
    )


def _build_alarm_messages(
    df: DataFrame, alarm: Column | str, key_id: Column | str, ts_column: str
) -> DataFrame:
    return build_messages(
        df,
        alarm,
        key_id,
        F.struct("user_id", F.col(ts_column).alias("ts")),
        route_by="user_id",
    )
