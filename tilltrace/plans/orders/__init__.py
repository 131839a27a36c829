"""Queries for order history, order status and out-of-sequence alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import orders
from tilltrace.plans.inputs import read_requests
from tilltrace.runtime.scratch import new_folder
from tilltrace.sources.tables import read_flow_steps, read_records
from tilltrace.streaming.merges import OrderBook
from tilltrace.streaming.orders import OrderSequenceAlarms, ReservationOutcomes
from tilltrace.streaming.replay import replay, split_into_loads


def user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and paid amount of each order."""
    return orders.user_orders(read_requests(spark, data_dir, "order", "payment"))


def paid_without_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases with no prior reservation."""
    return orders.paid_without_reservation(read_requests(spark, data_dir, "order"))


def expired_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that were not paid within 15 minutes, as of the latest record."""
    as_of_ts = read_records(spark, data_dir).agg(F.max("ts")).scalar()
    return orders.expired_reservations(
        read_requests(spark, data_dir, "order", "payment"), as_of_ts
    )


def refund_before_paid_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were purchased after being cancelled."""
    return orders.refund_before_paid_alarms(read_requests(spark, data_dir, "order"))


def checkout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's progress through the checkout funnel: reservation, payment and being marked paid."""
    return orders.checkout_progress(read_requests(spark, data_dir, "order", "payment"))


def daily_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily reservations, purchases, cancellations and returns, with gross, refunded and net amounts."""
    return orders.daily_sales_ledger(read_requests(spark, data_dir, "order", "payment"))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's status from its latest successful action over several incremental loads."""
    order_book = OrderBook(
        spark, new_folder(spark, "order_book"), read_flow_steps(spark, data_dir)
    )
    return order_book.merge_all(split_into_loads(read_records(spark, data_dir)))


def stream_order_sequence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm immediately when a purchase arrives after a cancellation or before any reservation."""
    return replay(
        OrderSequenceAlarms(spark, new_folder(spark, "order_alarms")),
        read_records(spark, data_dir),
    )


def stream_reservation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each reservation on the stream until it is paid or expires after 15 minutes."""
    return replay(
        ReservationOutcomes(spark, new_folder(spark, "reservations")),
        read_records(spark, data_dir),
    )
