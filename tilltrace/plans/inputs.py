"""Derived inputs shared by multiple queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.functions.records import in_flow, is_action
from tilltrace.operators.requests import (
    collect_actions,
    assemble_requests,
    select_operations,
)
from tilltrace.runtime.scratch import cached, new_folder
from tilltrace.sources.result_tables import (
    TABLE_COLUMNS,
    ResultTables,
    deduplicate_valid_messages,
    split_by_table,
)
from tilltrace.sources.tables import read_feed, read_flow_steps, read_records

# The named model queries train on data before this timestamp and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 1, 4, tzinfo=timezone.utc)


def read_requests(spark: SparkSession, data_dir: str, *flows: str) -> DataFrame:
    """Assemble archived records into requests. If `flows` is given, read only the records of those flows."""
    records = read_records(spark, data_dir)
    flow_steps = read_flow_steps(spark, data_dir)
    if flows:
        records = records.filter(
            is_action(*collect_actions(flow_steps.filter(in_flow(*flows))))
        )
    return assemble_requests(records, flow_steps)


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived records that start a request."""
    return select_operations(
        read_records(spark, data_dir), read_flow_steps(spark, data_dir)
    )


def store_result_topics(
    spark: SparkSession, data_dir: str, *topics: str
) -> ResultTables:
    """Write the given result topics (all by default) to new tables, as the storage job would."""
    topics = topics or tuple(TABLE_COLUMNS)
    tables = ResultTables(spark, new_folder(spark, "tables"))
    with cached(
        deduplicate_valid_messages(
            read_feed(spark, data_dir).filter(F.col("topic").isin(*topics))
        )
    ) as valid_df:
        tables.append(
            {
                name: df
                for name, df in split_by_table(valid_df).items()
                if name in topics
            },
            batch_id=0,
        )
    return tables
