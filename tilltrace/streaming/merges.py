"""Tables maintained by merging incremental loads.

Loads must be merged in ascending id order. Merging is idempotent, even when retrying after a partial
failure. `merge` has the signature of a `foreachBatch` sink, so a stream can also write to these tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics.catalog import OBSERVATION_ORDER, extract_product_observations
from tilltrace.analytics.orders import ORDER_KEY, order_statuses
from tilltrace.functions.labels import series_name
from tilltrace.functions.periods import IntervalSet
from tilltrace.functions.records import (
    failed,
    in_flow,
    is_action,
    is_login,
    is_page_view,
    is_product_view,
    succeeded,
)
from tilltrace.functions.times import MINUTE, floor_time, utc_date
from tilltrace.operators.requests import collect_actions, with_flow
from tilltrace.operators.series import (
    SERIES,
    is_finite,
    deduplicate_samples,
    select_samples,
)
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.folders import Location
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable, KeyedTable, TieredTable
from tilltrace.sources.tables import SAMPLES_SCHEMA


class MergedTable(ABC):
    """An incremental table that matches a full recompute over all merged loads, however the input was split."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._ledger = f"{folder}/loads"

    def merge(self, load_df: DataFrame, load_id: int) -> None:
        """Merge one load. Load ids may have gaps, so they are logged and mapped to consecutive batch ids from 0."""
        known_ids = sorted(map(int, Location(self.spark, self._ledger).children()))
        if load_id not in known_ids and known_ids and load_id < known_ids[-1]:
            raise ValueError(f"load {load_id} is out of order after {known_ids[-1]}")
        Location(self.spark, f"{self._ledger}/{load_id}").make_folder()
        self._merge(load_df, bisect_left(known_ids, load_id))

    @abstractmethod
    def _merge(self, load_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one load under the given batch id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored table."""

    def merge_all(self, loads: Iterable[DataFrame]) -> DataFrame:
        """Merge the loads with ids starting at 0 and return the stored table."""
        for load_id, load_df in enumerate(loads):
            self.merge(load_df, load_id)
        return self.result()


class OrderBook(MergedTable):
    """Maintains each order's status, defined as its last successful action.

    A later load can mark a request as failed or supply its order id. Each request is therefore stored as one
    row that later records are merged into, and a load recomputes only the orders affected by its requests.
    """

    def __init__(self, spark: SparkSession, folder: str, flow_steps: DataFrame) -> None:
        super().__init__(spark, folder)
        self.order_steps = flow_steps.filter(in_flow("order"))
        self.is_order_record = is_action(*collect_actions(self.order_steps))
        self.requests = KeyedTable(
            spark,
            f"{folder}/requests",
            "request_id bigint, user_id bigint, failed boolean, succeeded boolean,"
            " first struct<step: int, ts: timestamp, seq: bigint, order_id: bigint, order_action: string>",
            ["request_id", "user_id"],
        )
        self.actions = KeyedTable(
            spark,
            f"{folder}/actions",
            "order_id bigint, user_id bigint, request_id bigint, ts timestamp, seq bigint, order_action string",
            ["order_id", "user_id", "request_id"],
        )
        self.orders = KeyedTable(
            spark,
            f"{folder}/orders",
            "user_id bigint, order_id bigint, status string, status_ts timestamp, status_seq bigint",
            ORDER_KEY,
        )

    def _merge(self, load_df: DataFrame, batch_id: int) -> None:
        step_struct = F.struct("step", "ts", "seq", "order_id", "order_action")
        records = with_flow(
            load_df.filter(self.is_order_record), self.order_steps
        ).withColumns(
            {"failed": failed(), "succeeded": succeeded(), "first": step_struct}
        )
        agg_exprs = {
            "failed": F.bool_or("failed"),
            "succeeded": F.bool_or("succeeded"),
            "first": F.min("first"),
        }
        incoming = records.groupBy(*self.requests.keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        with cached(incoming), cached(
            self.requests.lookup(incoming.select(*self.requests.keys), batch_id)
        ) as existing:
            grouped = incoming.unionByName(existing).groupBy(*self.requests.keys)
            self.requests.upsert(
                grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
                batch_id,
            )
            updated = self.requests.changed_in(batch_id)
            self.actions.revise(
                self._actions_of(existing), self._actions_of(updated), batch_id
            )
        changed_order_keys = self.actions.changes.added_in(batch_id).select(*ORDER_KEY)
        statuses = order_statuses(self.actions.lookup(changed_order_keys, batch_id + 1))
        self.orders.revise(
            self.orders.lookup(changed_order_keys, batch_id), statuses, batch_id
        )

    @staticmethod
    def _actions_of(requests: DataFrame) -> DataFrame:
        """Return the successful order actions from merged requests."""
        return (
            requests.filter(F.col("succeeded") & ~F.col("failed"))
            .select("user_id", "request_id", "first.*")
            .dropna()
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class ProductCatalog(MergedTable):
    """Maintains every product's latest description and price, each stored with its observation's sort key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        sort_key = "ts: timestamp, seq: bigint, entry: int"
        self.products = KeyedTable(
            spark,
            f"{folder}/products",
            f"product_id bigint, description struct<{sort_key}, value: string>, price struct<{sort_key}, value: bigint>,"
            " first_seen timestamp, last_seen timestamp, n_sightings bigint",
            ["product_id"],
        )

    def _merge(self, load_df: DataFrame, batch_id: int) -> None:
        fields = ("description", "price")
        versioned_fields = (
            F.when(
                F.col(name).isNotNull(),
                F.struct(*OBSERVATION_ORDER, F.col(name).alias("value")),
            ).alias(name)
            for name in fields
        )
        agg_exprs = {
            **{name: F.max(name) for name in (*fields, "last_seen")},
            "first_seen": F.min("first_seen"),
            "n_sightings": F.sum("n_sightings"),
        }
        product_updates = (
            extract_product_observations(load_df, *fields)
            .select("product_id", "ts", *versioned_fields)
            .withColumns(
                {
                    "first_seen": F.col("ts"),
                    "last_seen": F.col("ts"),
                    "n_sightings": F.lit(1),
                }
            )
            .groupBy("product_id")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        with cached(product_updates):
            self.products.accumulate(product_updates, agg_exprs, batch_id)

    def result(self) -> DataFrame:
        return self.products.read().withColumns(
            {"description": F.col("description.value"), "price": F.col("price.value")}
        )


class DailyUserSummary(MergedTable):
    """Maintains daily activity per user, partitioned by date. A load reads and writes only the affected partitions.

    Distinct counts are not additive, so the request and product ids seen each day are also stored, and a
    load counts only the new ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = "log_date date, user_id bigint"
        self.seen_ids = TieredTable(
            spark,
            f"{folder}/seen_ids",
            f"{key_schema}, is_product boolean, id bigint",
            partition_by=["log_date"],
        )
        self.days = KeyedTable(
            spark,
            f"{folder}/days",
            f"{key_schema}, n_records bigint, n_requests bigint, n_logins bigint, n_failed_logins bigint,"
            " n_page_views bigint, n_products bigint, first_ts timestamp, last_ts timestamp",
            ["log_date", "user_id"],
            partition_by=["log_date"],
        )

    def _merge(self, load_df: DataFrame, batch_id: int) -> None:
        records = load_df.withColumn("log_date", utc_date("ts"))
        activity = records.groupBy(*self.days.keys).agg(
            F.count("*").alias("n_records"),
            F.count_if(is_login()).alias("n_logins"),
            F.count_if(is_action("LoginRep") & failed()).alias("n_failed_logins"),
            F.count_if(is_page_view()).alias("n_page_views"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        agg_exprs = {
            name: F.sum(name) for name in self.days.columns if name.startswith("n_")
        }
        agg_exprs |= {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts")}
        with cached(activity):
            date_filter = F.col("log_date").isin(
                activity.agg(F.collect_set("log_date")).first()[0]
            )
            deltas = activity.unionByName(
                self._count_new_ids(records, date_filter, batch_id),
                allowMissingColumns=True,
            )
            self.days.accumulate(deltas, agg_exprs, batch_id, within=date_filter)

    def _count_new_ids(
        self, records: DataFrame, date_filter: Column, batch_id: int
    ) -> DataFrame:
        """Store the ids not yet seen for their user and day, and return a count of 1 for each."""
        ids = F.create_map(
            F.lit(False),
            "request_id",
            F.lit(True),
            F.when(is_product_view(), F.col("product_id")),
        )
        incoming_ids = (
            records.select(*self.days.keys, F.explode(ids).alias("is_product", "id"))
            .dropna()
            .distinct()
        )
        existing_ids = self.seen_ids.read(batch_id).filter(date_filter)
        self.seen_ids.append(
            incoming_ids.join(existing_ids, incoming_ids.columns, "left_anti"), batch_id
        )
        return self.seen_ids.added_in(batch_id).select(
            *self.days.keys,
            (~F.col("is_product")).cast("bigint").alias("n_requests"),
            F.col("is_product").cast("bigint").alias("n_products"),
        )

    def result(self) -> DataFrame:
        return self.days.read()


class MetricRollup(MergedTable):
    """Maintains a downsampled rollup of every series for long-range dashboards.

    A later load can increase the value at a timestamp that was already aggregated. Samples are therefore
    stored partitioned by date and sorted by time, and a load reads and recomputes only the affected windows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, width: timedelta = 5 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        series_schema = "metric string, labels string"
        self.unusable = AppendTable(spark, f"{folder}/unusable", SAMPLES_SCHEMA)
        self.samples = TieredTable(
            spark,
            f"{folder}/samples",
            f"{series_schema}, window_start timestamp, ts timestamp, value double, sample_date date",
            partition_by=["sample_date"],
            sort_by=["ts"],
            spread_by=["window_start"],
        )
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            f"{series_schema}, window_start timestamp, n_samples bigint, min_value double, max_value double,"
            " mean_value double, last_value double, last_ts timestamp",
            ["window_start", *SERIES],
        )

    def _merge(self, load_df: DataFrame, batch_id: int) -> None:
        join_keys = self.windows.keys
        window_start = floor_time("ts", self.width)
        samples = select_samples(load_df).withColumns(
            {"window_start": window_start, "sample_date": utc_date("ts")}
        )
        dates, intervals, *_ = run_concurrently(
            load_df.sparkSession,
            lambda: samples.agg(
                F.collect_set(F.col("sample_date").cast("string"))
            ).first()[0],
            lambda: IntervalSet.around(samples, "ts", self.width),
            lambda: self.samples.append(samples, batch_id),
            lambda: self.unusable.append(load_df.filter(~is_finite()), batch_id),
        )
        new_samples = self.samples.added_in(batch_id)
        candidate_samples = self.samples.read(batch_id, partitions=dates).filter(
            intervals.hold("ts")
        )
        existing_samples = candidate_samples.join(
            new_samples.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        windows = (
            deduplicate_samples(new_samples.unionByName(existing_samples))
            .groupBy(window_start.alias("window_start"), *SERIES)
            .agg(
                F.count("*").alias("n_samples"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.avg("value").alias("mean_value"),
                F.max_by("value", "ts").alias("last_value"),
                F.max("ts").alias("last_ts"),
            )
        )
        self.windows.upsert(windows, batch_id)

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("labels", series_name())
            .withColumnRenamed("labels", "series")
        )
