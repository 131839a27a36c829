"""Predict payment failures using only information available before the provider responds."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.analytics.payments import payment_requests
from tilltrace.functions.records import failed
from tilltrace.operators.timeline import Previous, RunningSum, Timeline
from tilltrace.runtime.scratch import materialize

N_FEATURES = 7

# Keeps predictions strictly between 0 and 1, so that their log loss is finite.
_PROBABILITY_EPSILON = 1e-6


def _historical_log_odds(prefix: str) -> Column:
    """Return the smoothed log odds of failure over earlier payments, excluding the current one."""
    n_failed = F.col(f"{prefix}_failed") - F.col("failed").cast("int")
    return F.log((n_failed + 1) / (F.col(f"{prefix}_count") - n_failed + 2))


def build_payment_features(requests: DataFrame) -> DataFrame:
    """Build the `failed` label and `features` array per payment with a response. Features use only earlier outcomes."""
    completed = payment_requests(requests).filter(F.col("status").isNotNull())
    payments = materialize(completed.withColumn("failed", failed()))
    user_timeline = (
        Timeline.of(payments, ["user_id"])
        .add(user_count=RunningSum(F.lit(1)), user_failed=RunningSum("failed"))
        .add(
            "order_id",
            last_try_failed=Previous(
                F.when(F.col("order_id").isNotNull(), F.col("failed"))
            ),
        )
    )
    provider_timeline = (
        Timeline.of(user_timeline.rows, ["provider"], shaped_like=payments)
        .add(provider_count=RunningSum(F.lit(1)), provider_failed=RunningSum("failed"))
        .add(
            last_success=Previous(F.when(~F.col("failed"), F.col("provider_count"))),
            last_failure=Previous(F.when(F.col("failed"), F.col("provider_count"))),
        )
    )
    features = [
        F.sqrt(F.greatest("amount", F.lit(0))),
        F.col("last_try_failed"),
        ~F.col("last_try_failed"),
        _historical_log_odds("user"),
        _historical_log_odds("provider"),
        F.log(F.col("provider_count") - F.zeroifnull("last_success")),
        F.log(F.col("provider_count") - F.zeroifnull("last_failure")),
    ]
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    return provider_timeline.rows.select(
        "seq", "user_id", "request_id", "ts", "failed", feature_array.alias("features")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of `build_payment_features`.

    As in Laplace smoothing, one failure and one success are added as a prior, which keeps the fit defined
    when the training set is empty or contains only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        "id", F.lit([0.0] * N_FEATURES)
    )
    labelled = examples.select(
        F.col("failed").cast("double").alias("label"), "features"
    ).union(prior)
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return estimator.fit(labelled.withColumn("features", array_to_vector("features")))


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each payment's predicted failure `probability` alongside its actual outcome."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    rounded = F.bround(vector_to_array("probability")[1], 9)
    probability = F.least(
        F.greatest(rounded, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return scored.select(
        "seq", "user_id", "request_id", "failed", probability.alias("probability")
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, log loss and baseline log loss of predicting the training failure rate."""
    base_rate = training.agg(F.avg(F.col("failed").cast("double"))).scalar()
    n_failed = F.col("n_failed")
    n_paid = F.col("n_paid")

    def log_loss(probability: Column) -> Column:
        return -F.sum(
            n_failed * F.log(probability) + n_paid * F.log(1 - probability)
        ) / F.sum(n_failed + n_paid)

    outcome_counts = predictions.groupBy("probability").agg(
        F.count_if("failed").alias("n_failed"),
        F.count_if(~F.col("failed")).alias("n_paid"),
    )
    ranked = Timeline.of(
        outcome_counts, [], ["probability"], shaped_like=predictions
    ).add(paid_so_far=RunningSum(n_paid))
    concordant_pairs = F.sum(n_failed * (F.col("paid_so_far") - n_paid / 2))
    return ranked.rows.withColumn("usual", base_rate).agg(
        F.sum(n_failed + n_paid).alias("n_payments"),
        F.try_divide(
            concordant_pairs, F.sum(n_failed).cast("double") * F.sum(n_paid)
        ).alias("roc_auc"),
        log_loss(F.col("probability")).alias("log_loss"),
        log_loss(F.col("usual")).alias("baseline_log_loss"),
    )
