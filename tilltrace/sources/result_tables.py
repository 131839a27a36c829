"""The five result tables and the JSON serialization of their source topics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilltrace.functions.json_values import Json, with_columns_no_pushdown, with_json
from tilltrace.functions.times import MICROSECOND, as_utc, utc_date
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.sources.batch_tables import COMPACT_EVERY, TieredTable

# Columns of each table, with the ID column first. Each table is loaded from the topic of the same name.
TABLE_COLUMNS = {
    "request_trace": ("request_id", "time", "log"),
    "user_trace": ("user_id", "time", "log"),
    "online_user": ("user_id", "time"),
    "failed_login": ("user_id", "time"),
    "users_spend_time_online": ("user_id", "time", "spent"),
}
_COLUMN_TYPES = {
    "request_id": "bigint",
    "user_id": "bigint",
    "time": "timestamp",
    "log": "string",
    "spent": "bigint",
}
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timeZone": "UTC",
}

# The redundant filter on `year` enables partition pruning.
_RANGE_SCAN_SQL = """
    SELECT * FROM IDENTIFIER(:name)
    WHERE year BETWEEN :first_year AND :last_year AND time >= :start AND time < :end
"""


def encode_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize each table's rows as JSON messages for its topic. Rows must include their source `seq`."""
    messages = (
        df.select(
            F.lit(name).alias("topic"),
            F.col("seq").alias("source_seq"),
            F.lit(None).cast("string").alias("key"),
            F.to_json(F.struct(*TABLE_COLUMNS[name]), _JSON_TIMESTAMP_OPTIONS).alias(
                "value"
            ),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, messages)


def decode_rows(messages: DataFrame) -> DataFrame:
    """Deserialize messages from `encode_rows`. Use `parse_feed` to validate messages from other producers."""
    row = F.from_json("value", _build_schema(_COLUMN_TYPES), _JSON_TIMESTAMP_OPTIONS)
    decoded_df = messages.select("topic", "position", F.inline(F.array(row)))
    return decoded_df.selectExpr(
        "topic",
        "position AS seq",
        "coalesce(request_id, user_id) AS id",
        "time",
        "log",
        "spent",
    )


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {_COLUMN_TYPES[column]}" for column in columns)


def _topic_has_column(column: str) -> Column:
    return F.col("topic").isin(
        [name for name, columns in TABLE_COLUMNS.items() if column in columns]
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse `id`, `time`, `log` and `spent` from topic messages and add a rejection `reason` to invalid ones.

    A message is valid if its topic matches a table and its `payload` contains all of that table's columns.
    """
    body = Json.parsed("body")
    fields = {
        "id": F.when(
            _topic_has_column("request_id"), body["request_id"].integer()
        ).otherwise(body["user_id"].integer()),
        "time": body["time"].utc_seconds(),
        "log": F.when(_topic_has_column("log"), body["log"].string()),
        "spent": F.when(_topic_has_column("spent"), body["spent"].integer()),
    }
    has_missing_field = F.isnull("id")
    for name in ("time", "log", "spent"):
        has_missing_field |= _topic_has_column(name) & F.isnull(name)
    reason = F.when(~F.col("topic").isin(*TABLE_COLUMNS), "unknown_topic").when(
        has_missing_field, "bad_payload"
    )
    return (
        with_columns_no_pushdown(with_json(feed, "payload", "body"), fields)
        .drop("body")
        .withColumn("reason", reason)
    )


def deduplicate_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse a complete feed and return its valid messages, deduplicating redeliveries."""
    return parse_feed(feed).filter(F.isnull("reason")).drop("payload").distinct()


def split_by_table(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split the valid messages of a parsed feed into one DataFrame per table."""
    valid_df = parsed_df.filter(F.isnull("reason"))
    return {
        name: valid_df.filter(F.col("topic") == name).select(
            F.col("id").alias(id_column), *value_columns
        )
        for name, (id_column, *value_columns) in TABLE_COLUMNS.items()
    }


class ResultTables:
    """The five result tables in one folder: partitioned by year, sorted by time, distributed by ID, and compacted."""

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self.spark = spark
        self.tables = {
            name: TieredTable(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(f"{_build_schema(columns)}, year int"),
                partition_by=["year"],
                sort_by=["time"],
                spread_by=columns[:1],
                compact_every=compact_every,
            )
            for name, columns in TABLE_COLUMNS.items()
        }

    def create(self) -> None:
        """Create any missing tables. Empty tables can still be read with their declared schemas."""
        for table in self.tables.values():
            table.tiers[0].create()

    def append(self, rows: Mapping[str, DataFrame], batch_id: int) -> None:
        """Append a batch to the given tables, skipping any that committed it in an earlier attempt."""

        def write_table(name: str) -> None:
            self.tables[name].append(
                rows[name].withColumn("year", F.year(utc_date("time"))), batch_id
            )

        run_concurrently(self.spark, *(partial(write_table, name) for name in rows))

    def read(self, *names: str) -> DataFrame:
        """Union the given tables (all by default) with `table_name` and `id` columns. Missing columns are null."""
        return _stack({name: self.tables[name].read() for name in names or self.tables})

    def register(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> None:
        """Register each table's current rows as a temp view of the same name, pruned to the range's years if given."""
        years = (
            start
            and end
            and {
                str(year)
                for year in range(
                    as_utc(start).year, as_utc(end - MICROSECOND).year + 1
                )
            }
        )
        for name, table in self.tables.items():
            table.read(partitions=years).createOrReplaceTempView(name)


def scan_registered_tables(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    names: Iterable[str] = tuple(TABLE_COLUMNS),
) -> DataFrame:
    """Read rows with `start <= time < end` from registered tables, using the schema of `ResultTables.read`."""
    bounds = {
        "start": as_utc(start),
        "end": as_utc(end),
        "first_year": as_utc(start).year,
        "last_year": as_utc(end - MICROSECOND).year,
    }
    return _stack(
        {
            name: spark.sql(_RANGE_SCAN_SQL, args={"name": name, **bounds})
            for name in names
        }
    )


def _stack(tables: Mapping[str, DataFrame]) -> DataFrame:
    def align_schema(name: str, rows: DataFrame) -> DataFrame:
        id_column, *value_columns = TABLE_COLUMNS[name]
        aligned_columns = (
            (
                F.col(column)
                if column in value_columns
                else F.lit(None).cast(_COLUMN_TYPES[column]).alias(column)
            )
            for column in ("time", "log", "spent")
        )
        return rows.select(
            F.lit(name).alias("table_name"),
            F.col(id_column).alias("id"),
            *aligned_columns,
        )

    return reduce(
        DataFrame.unionByName,
        (align_schema(name, rows) for name, rows in tables.items()),
    )
