"""Streaming alarms on payments, reservations and the sequence of order actions.

A request and its reply may arrive in either order with an unbounded delay. Each job matches them with a streaming
aggregation on their ids, which keeps one fixed-size state row per request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.orders import ORDER_KEY, RESERVATION_TIMEOUT, with_next_payment
from tilltrace.functions.periods import IntervalSet
from tilltrace.functions.records import INVALID, VALID, is_action, succeeded
from tilltrace.functions.times import MINUTE, floor_time, instant
from tilltrace.operators.joins import attach
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import KeyedTable, TieredTable
from tilltrace.streaming.job import ChainedJob, EventTimeClock, StreamJob
from tilltrace.streaming.state import multiplex_streams, part

# This many failed payments for one order within one tumbling window raise an alarm.
REPEATED_FAILURES = 2
FAILURE_WINDOW = 15 * MINUTE

EFFECTS_SCHEMA = """
    user_id bigint, request_id bigint, ts timestamp, order_id bigint, order_action string, effect_seq bigint
"""

_REQUEST_KEY_COLUMNS = ["request_id", "user_id"]
_COMMON_COLUMNS = (
    "seq",
    "ts",
    "user_id",
    "request_id",
    "action",
    "status",
    "order_id",
    "order_action",
)


def _first_match_by_seq(condition: Column, *fields: str) -> Column:
    """Aggregate to a struct of `seq`, `ts` and `fields` from the lowest-seq row matching `condition`, or null."""
    return F.min(F.when(condition, F.struct("seq", "ts", *fields)))


@dataclass(frozen=True)
class Exchange:
    """A `request` action paired with its expected `reply` action and reply `status`."""

    request: str
    reply: str
    status: str

    @property
    def actions(self) -> tuple[str, str]:
        """The request and reply action names."""
        return self.request, self.reply

    def involves(self) -> Column:
        """Return a predicate matching this exchange's requests and its replies with the expected status."""
        return is_action(self.request) | is_action(self.reply) & (
            F.col("status") == self.status
        )

    def match(
        self, stream: DataFrame, fields: Sequence[str] = ("order_id", "order_action")
    ) -> DataFrame:
        """Return the first `reply` and first `request` (null until it arrives) for each request key with a reply.

        A duplicate record re-emits the pair, so `request_is_new` and `reply_is_new` flag whether each side
        arrived in the current batch. Spark fixes the current timestamp per batch, including across retries.
        """
        timestamped = stream.filter(self.involves()).withColumn(
            "batch_time", F.current_timestamp()
        )
        pairs = timestamped.groupBy(*_REQUEST_KEY_COLUMNS).agg(
            _first_match_by_seq(is_action(self.request), "batch_time", *fields).alias(
                "request"
            ),
            _first_match_by_seq(is_action(self.reply), "batch_time").alias("reply"),
            F.max_by("batch_time", "seq").alias("batch_time"),
        )
        flags = {
            f"{side}_is_new": F.col(f"{side}.batch_time") == F.col("batch_time")
            for side in ("request", "reply")
        }
        return pairs.filter(F.col("reply").isNotNull()).withColumns(flags)

    @staticmethod
    def taking_effect(matched: DataFrame) -> DataFrame:
        """Return the order requests completed in a batch of `match` output, once each, as `EFFECTS_SCHEMA`."""
        is_completed = (F.col("request_is_new") | F.col("reply_is_new")) & F.col(
            "request.order_id"
        ).isNotNull()
        effect_seq = F.greatest("request.seq", "reply.seq").alias("effect_seq")
        return matched.filter(is_completed).select(
            *_REQUEST_KEY_COLUMNS,
            "request.ts",
            "request.order_id",
            "request.order_action",
            effect_seq,
        )


FAILED_PAYMENTS = Exchange("PaymentReq", "PaymentCredentialsRep", INVALID)
CONFIRMED_ORDER_ACTIONS = Exchange("OrderActionReq", "OrderActionDbRep", VALID)


def count_payment_failures_by_window(
    failures: DataFrame, window: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Count failed payments per order and tumbling window in a batch or streaming DataFrame."""
    return failures.groupBy(
        *ORDER_KEY, floor_time("ts", window).alias("window_start")
    ).agg(
        F.count("*").alias("n_failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def get_first_order_effects(actions: DataFrame) -> DataFrame:
    """Return the `effect_seq` at which each order was first `reserved` and first `refunded`."""

    def first_effect_seq(action: str) -> Column:
        return F.min(F.when(F.col("order_action") == action, F.col("effect_seq")))

    return actions.groupBy(*ORDER_KEY).agg(
        first_effect_seq("Reserve").alias("reserved"),
        first_effect_seq("Refund").alias("refunded"),
    )


def find_out_of_sequence_purchases(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per out-of-sequence purchase and `alarm`, given `orders` from `get_first_order_effects`."""
    effect_seq = F.col("effect_seq")
    alarms = F.array(
        F.when(F.col("refunded") < effect_seq, "paid_after_refund"),
        F.when(
            F.isnull("reserved") | (F.col("reserved") > effect_seq),
            "paid_before_reserve",
        ),
    )
    purchases = actions.filter(F.col("order_action") == "Paid").select(
        *ORDER_KEY, "request_id", "ts", "effect_seq"
    )
    joined = purchases.join(
        orders.select(*ORDER_KEY, "reserved", "refunded"), ORDER_KEY
    )
    return joined.withColumn("alarm", F.explode(F.array_compact(alarms)))


class _RequestReplyJob(StreamJob):
    """Base class for jobs that match the requests and replies of one `exchange`."""

    columns = _COMMON_COLUMNS
    exchange: Exchange

    def relevant(self) -> Column:
        return self.exchange.involves()

    def track(self, stream: DataFrame) -> DataFrame:
        return self.exchange.match(stream)

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark 4.1 fails to prune the columns of a cached DataFrame with a sort order. Coalescing to the
        # batch's existing partition count drops that ordering without moving any data.
        n_partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        super().run_batch(batch.coalesce(n_partitions), batch_id)


class _PerOrderJob(_RequestReplyJob, ChainedJob):
    """Forwards each completed request to a downstream job whose state is keyed by order."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.handover.append(self.exchange.taking_effect(batch), batch_id)


class PaymentFailureAlarms(_RequestReplyJob):
    """Raises one alarm per failed payment, and fills in its details if the request arrives after the reply."""

    columns = (*_COMMON_COLUMNS, "provider", "amount")
    exchange = FAILED_PAYMENTS
    ordered = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alarms = KeyedTable(
            spark,
            f"{folder}/alarms",
            "user_id bigint, request_id bigint, ts timestamp, order_id bigint, provider string, amount bigint",
            _REQUEST_KEY_COLUMNS,
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return self.exchange.match(stream, ("order_id", "provider", "amount")).select(
            *_REQUEST_KEY_COLUMNS,
            "reply.ts",
            "request.order_id",
            "request.provider",
            "request.amount",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alarms.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return all alarms."""
        return self.alarms.read()


class RepeatedPaymentFailures(_PerOrderJob):
    """Raises an alarm when at least `threshold` payments for one order fail within one tumbling `window`."""

    exchange = FAILED_PAYMENTS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = FAILURE_WINDOW,
        threshold: int = REPEATED_FAILURES,
    ) -> None:
        super().__init__(
            spark,
            folder,
            EFFECTS_SCHEMA,
            _FailureWindowAggregator(spark, f"{folder}/orders", window, threshold),
        )


class _FailureWindowAggregator(StreamJob):
    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta, threshold: int
    ) -> None:
        super().__init__(spark, folder)
        self.window, self.threshold = window, threshold
        self.alarms = KeyedTable(
            spark,
            f"{folder}/alarms",
            "user_id bigint, order_id bigint, window_start timestamp, n_failures bigint, first_ts timestamp,"
            " last_ts timestamp",
            [*ORDER_KEY, "window_start"],
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return count_payment_failures_by_window(stream, self.window).filter(
            F.col("n_failures") >= self.threshold
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alarms.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return all alarms."""
        return self.alarms.read()


class OrderSequenceAlarms(_PerOrderJob):
    """Raises an alarm when a purchase takes effect after a refund or before any reservation.

    An action takes effect once both its request and a successful reply have arrived.
    """

    exchange = CONFIRMED_ORDER_ACTIONS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            EFFECTS_SCHEMA,
            _OrderSequenceValidator(spark, f"{folder}/orders"),
        )


class _OrderSequenceValidator(StreamJob):
    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alarms = TieredTable(
            spark,
            f"{folder}/alarms",
            "effect_seq bigint, alarm string, user_id bigint, order_id bigint, request_id bigint, ts timestamp",
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return multiplex_streams(actions=stream, orders=get_first_order_effects(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alarms.append(
            find_out_of_sequence_purchases(
                part(batch, "actions"), part(batch, "orders")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all alarms."""
        return self.alarms.read()


class ReservationOutcomes(StreamJob):
    """Tracks each reservation until it is paid or expires, and updates the outcome when late data arrives.

    Only payments within `hold` of a reservation count, so a batch reads only rows within `hold` of its event times.
    """

    columns = _COMMON_COLUMNS

    def __init__(
        self, spark: SparkSession, folder: str, hold: timedelta = RESERVATION_TIMEOUT
    ) -> None:
        super().__init__(spark, folder)
        self.hold = hold
        self.clock = EventTimeClock(spark, f"{folder}/clock")
        self.payments = TieredTable(
            spark,
            f"{folder}/payments",
            "user_id bigint, order_id bigint, seq bigint, ts timestamp",
            sort_by=["ts"],
        )
        self.outcomes = KeyedTable(
            spark,
            f"{folder}/outcomes",
            "user_id bigint, request_id bigint, order_id bigint, seq bigint, ts timestamp,"
            " payment_ts timestamp, outcome string",
            ["ts", "seq", *ORDER_KEY],
        )

    def track(self, stream: DataFrame) -> DataFrame:
        is_confirmed = is_action("OrderActionDbRep") & succeeded()
        is_paid = is_action("PaymentCredentialsRep") & succeeded()
        is_relevant = is_action("OrderActionReq", "PaymentReq") | is_confirmed | is_paid
        order_request = _first_match_by_seq(
            is_action("OrderActionReq"), "order_id", "order_action"
        )
        payment_request = _first_match_by_seq(is_action("PaymentReq"), "order_id")
        # Group all other records under a null key so they still advance the event-time clock.
        return stream.groupBy(
            *(
                F.when(is_relevant, F.col(name)).alias(name)
                for name in _REQUEST_KEY_COLUMNS
            )
        ).agg(
            F.when(F.bool_or(is_confirmed), order_request).alias("order"),
            F.when(F.bool_or(is_paid), payment_request).alias("payment"),
            F.max("ts").alias("ts"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        reservations = (
            batch.select(*_REQUEST_KEY_COLUMNS, "order.*")
            .filter(F.col("order_action") == "Reserve")
            .dropna()
        )
        payments = batch.select("user_id", "payment.*").dropna()
        payment_intervals, previous_ts, current_ts, _ = run_concurrently(
            self.spark,
            lambda: IntervalSet.around(payments, "ts", MINUTE),
            lambda: self.clock.before(batch_id),
            lambda: self.clock.advance(batch, batch_id),
            lambda: self.payments.append(payments, batch_id),
        )
        columns = (*self.outcomes.keys, "request_id")
        stored = self.outcomes.read(batch_id).select(*columns)
        newly_due = stored.filter(
            F.col("ts").between(
                *(instant(ts and ts - self.hold) for ts in (previous_ts, current_ts))
            )
        )
        candidates = stored.filter(
            payment_intervals.widened(before=self.hold).hold("ts")
        )
        newly_paid = attach(
            candidates, payments.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
        )
        with cached(
            reservations.select(*columns)
            .unionByName(newly_due)
            .unionByName(newly_paid)
            .distinct()
        ) as affected:
            within_hold = (
                IntervalSet.around(affected, "ts", MINUTE)
                .widened(after=self.hold)
                .hold("ts")
            )
            stored_payments = (
                self.payments.read(batch_id + 1).filter(within_hold).distinct()
            )
            is_on_time = F.col("payment_ts") <= F.col("deadline")
            outcome = (
                F.when(is_on_time, "paid")
                .when(F.col("deadline") < instant(current_ts), "expired")
                .otherwise("open")
            )
            outcomes = with_next_payment(
                affected, stored_payments, self.hold
            ).withColumns(
                {
                    "outcome": outcome,
                    "payment_ts": F.when(is_on_time, F.col("payment_ts")),
                }
            )
            self.outcomes.upsert(outcomes, batch_id)

    def result(self) -> DataFrame:
        """Return every reservation with its outcome: paid, expired or open."""
        return self.outcomes.read().selectExpr(
            "user_id",
            "request_id",
            "order_id",
            "ts AS reserved_ts",
            "payment_ts",
            "outcome",
        )
