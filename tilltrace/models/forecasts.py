"""Forecasts of request volume and consumer lag, fitted with Spark's regression aggregates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.functions.labels import series_name
from tilltrace.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    instant,
    to_micros,
    micros_between,
    seconds_between,
)
from tilltrace.operators.series import deduplicate_samples
from tilltrace.runtime.scratch import materialize

HOURS_PER_DAY = DAY // HOUR

# Operation count at which a flow's own daily seasonality gets the same weight as the global seasonality.
SEASONALITY_PRIOR_OPERATIONS = 20_000

# Active hours at which a flow's slope is shrunk by half. Slope precision grows with the cube of the history length.
TREND_SHRINKAGE_HOURS = HOURS_PER_DAY

# Projected lag below this many seconds is treated as zero.
NEGLIGIBLE_LAG = 0.001


def forecast_traffic(
    operations: DataFrame, start: datetime, n_hours: int = 48
) -> DataFrame:
    """Return the `forecast`, a constant `baseline` and the `actual` count per flow and hour from `start`.

    The forecast is a linear trend times hour-of-day seasonality, fitted on data before `start`. The logs are first
    aggregated to one count per flow and hour, so window sizes depend on the time range rather than the log volume.
    """
    hour = F.floor(micros_between(instant(start), "ts") / to_micros(HOUR)).alias("hour")
    hourly_counts = materialize(
        operations.groupBy("flow", hour).agg(F.count("*").alias("actual"))
    )
    history = hourly_counts.filter(F.col("hour") < 0)
    all_hours = F.sequence(history.agg(F.min("hour")).scalar(), F.lit(n_hours - 1))
    grid = (
        history.select("flow")
        .distinct()
        .withColumn("hours", all_hours)
        .select("flow", F.explode("hours").alias("hour"))
        .join(hourly_counts, ["flow", "hour"], "left")
        .fillna(0, ["actual"])
        .withColumns(
            {
                "seen": F.when(F.col("hour") < 0, F.col("actual")),
                "hour_of_day": F.pmod("hour", F.lit(HOURS_PER_DAY)),
            }
        )
    )

    flow_window = Window.partitionBy("flow")
    flow_weight = F.sum("seen").over(flow_window) / (
        F.sum("seen").over(flow_window) + SEASONALITY_PRIOR_OPERATIONS
    )
    flow_seasonality = F.avg("seen").over(
        Window.partitionBy("flow", "hour_of_day")
    ) / F.col("baseline")
    global_seasonality = F.col("shop_level") / F.avg(
        F.when(F.col("hour") < 0, F.col("shop_level"))
    ).over(flow_window)
    with_seasonality = (
        grid.withColumn(
            "shop_level", F.avg("seen").over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("baseline", F.avg("seen").over(flow_window))
        .withColumn(
            "rhythm",
            F.coalesce(
                flow_weight * flow_seasonality + (1 - flow_weight) * global_seasonality,
                F.lit(1.0),
            ),
        )
    )
    hour_start = F.timestamp_micros(
        F.unix_micros(instant(start)) + F.col("hour") * to_micros(HOUR)
    )
    return (
        with_seasonality.withColumn(
            "forecast",
            F.greatest(_estimate_trend_level() * F.col("rhythm"), F.lit(0.0)),
        )
        .filter(F.col("hour") >= 0)
        .select(
            "flow", hour_start.alias("hour_start"), "actual", "baseline", "forecast"
        )
    )


def _estimate_trend_level() -> Column:
    """Evaluate each flow's linear trend at `hour`, fitted to its past `seen / rhythm` and weighted by seasonality."""
    flow_window = Window.partitionBy("flow")
    hour = F.col("hour")
    weight = F.when(F.col("hour") < 0, F.col("rhythm"))

    def weighted_mean(weighted_value: Column) -> Column:
        return F.sum(weighted_value).over(flow_window) / F.sum(weight).over(flow_window)

    mean_hour = weighted_mean(weight * hour)
    level = weighted_mean(F.col("seen"))
    slope = F.try_divide(
        weighted_mean(F.col("seen") * hour) - mean_hour * level,
        weighted_mean(weight * hour * hour) - mean_hour * mean_hour,
    )
    precision = (
        F.count_if(F.col("seen") > 0).over(flow_window) / TREND_SHRINKAGE_HOURS
    ) ** 3
    return level + F.zeroifnull(slope) * precision / (precision + 1) * (
        hour - mean_hour
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the baseline for each flow."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecasts.groupBy("flow").agg(*errors)


def fit_lag_trends(
    samples: DataFrame, horizon: timedelta = 15 * MINUTE, min_samples: int = 3
) -> DataFrame:
    """Fit a least-squares line per series and hour, and evaluate it at the last sample and `horizon` later."""
    elapsed = seconds_between("hour_start", "ts")
    fits = (
        deduplicate_samples(samples)
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy("labels", "hour_start")
        .agg(
            F.count("*").alias("n_samples"),
            F.max("ts").alias("last_ts"),
            F.regr_slope("value", elapsed).alias("slope"),
            F.regr_intercept("value", elapsed).alias("intercept"),
        )
    )

    def predict_lag(offset: timedelta) -> Column:
        target_seconds = (
            seconds_between("hour_start", "last_ts") + offset.total_seconds()
        )
        lag = F.col("intercept") + F.col("slope") * target_seconds
        return F.when(lag < NEGLIGIBLE_LAG, 0.0).otherwise(lag)

    return fits.filter(F.col("n_samples") >= min_samples).select(
        series_name(),
        "hour_start",
        "n_samples",
        "last_ts",
        predict_lag(timedelta()).alias("lag_now"),
        predict_lag(horizon).alias("lag_ahead"),
    )
