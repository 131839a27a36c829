"""Queries for payment reconciliation, providers, failures and fraud."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import orders, payments
from tilltrace.functions.times import instant
from tilltrace.models import payment_failures
from tilltrace.plans.inputs import HOLDOUT_START, read_requests
from tilltrace.runtime.scratch import materialize, new_folder, write_report, write_table
from tilltrace.sources.tables import read_messages, read_records
from tilltrace.streaming.alarms import AlarmPublisher
from tilltrace.streaming.orders import PaymentFailureAlarms, RepeatedPaymentFailures
from tilltrace.streaming.replay import replay


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose charges do not match their paid status."""
    return orders.payment_reconciliation(
        read_requests(spark, data_dir, "order", "payment")
    )


def provider_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue, failures and recovered payments per provider."""
    return payments.provider_payment_report(read_requests(spark, data_dir, "payment"))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a provider rejected every payment."""
    return payments.provider_outages(read_requests(spark, data_dir, "payment"))


def shared_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts connected through shared payment addresses."""
    return payments.shared_address_rings(read_records(spark, data_dir))


def stream_payment_failure_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm for every failed payment, with its order, provider and amount."""
    return replay(
        PaymentFailureAlarms(spark, new_folder(spark, "payment_alarms")),
        read_records(spark, data_dir),
    )


def stream_repeated_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm when payment for the same order fails repeatedly within 15 minutes."""
    job = RepeatedPaymentFailures(spark, new_folder(spark, "repeated_failures"))
    return replay(job, read_records(spark, data_dir))


def publish_alarms_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payment, order and login alarms from the raw log stream to one topic and return them."""
    return replay(
        AlarmPublisher(spark, new_folder(spark, "alarms")),
        read_messages(spark, data_dir),
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save a payment failure model, score the holdout payments, and write evaluation metrics."""
    output_dir = new_folder(spark, "payment_model")
    dataset = materialize(
        payment_failures.build_payment_features(read_requests(spark, data_dir))
    )
    is_training = F.col("ts") < instant(holdout_start)
    payment_failures.train(dataset.filter(is_training)).save(f"{output_dir}/model")
    model = LogisticRegressionModel.load(f"{output_dir}/model")
    predictions = write_table(
        payment_failures.predict(model, dataset.filter(~is_training)),
        f"{output_dir}/predictions",
    )
    write_report(
        payment_failures.evaluate(predictions, dataset.filter(is_training)),
        f"{output_dir}/quality",
    )
    return predictions
