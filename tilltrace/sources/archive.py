"""Long-term archive of log records, partitioned by action, with credentials removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.operators.joins import anti_join_stored
from tilltrace.operators.messages import (
    DEAD_LETTERS_SCHEMA,
    ENVELOPE,
    data_without_secrets,
    dead_letters,
    is_valid_record,
    parse_messages,
    rejected_text,
)
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable

_ARCHIVE_SCHEMA = """
    seq bigint, ts timestamp, exact_action string, log_level string, server_name string,
    user_id bigint, request_id bigint, data string, action string
"""


def _partition_name(action: Column) -> Column:
    """Return the partition value: the action itself if it is a portable directory name, otherwise its hash."""
    hashed = F.concat(F.lit("~"), F.hex(F.xxhash64(action)))
    return F.when(action.rlike(r"\A[A-Za-z][A-Za-z0-9]{0,99}\z"), action).otherwise(
        hashed
    )


class LogArchive:
    """An archive that stores each valid record once per `seq` and routes malformed messages to a dead-letter table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = AppendTable(
            spark,
            f"{folder}/records",
            _ARCHIVE_SCHEMA,
            partition_by=["action"],
            sort_by=["seq"],
        )
        self.dead_letters = AppendTable(
            spark, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA, sparse=True
        )

    def add(self, messages: DataFrame) -> None:
        """Append only the messages that are not yet archived, so reruns are idempotent."""
        archived_seqs = (
            self.records.read()
            .select("seq")
            .unionByName(self.dead_letters.read().select("seq"))
        )
        parsed = parse_messages(anti_join_stored(messages, archived_seqs, "seq"))
        with cached(
            parsed.select(*ENVELOPE, data_without_secrets(), "reason", rejected_text())
        ) as rows:
            valid_rows = rows.filter(is_valid_record()).withColumn(
                "exact_action", F.col("action")
            )
            partitioned = valid_rows.withColumn(
                "action", _partition_name(F.col("action"))
            ).hint("rebalance", "action")
            self.records.append(partitioned, self.records.next_batch_id())
            self.dead_letters.append(
                dead_letters(rows), self.dead_letters.next_batch_id()
            )

    def read(self, action: str | None = None) -> DataFrame:
        """Read the archived records, optionally filtering by `action` with partition pruning."""
        records = self.records.read()
        if action is not None:
            partition_filter = F.col("action") == _partition_name(F.lit(action))
            records = records.filter(
                partition_filter & (F.col("exact_action") == action)
            )
        return records.withColumn("action", F.col("exact_action")).select(
            *ENVELOPE, "data"
        )

    def summary(self) -> DataFrame:
        """Return record counts, distinct user counts and the time range for each archived action."""
        return (
            self.read()
            .groupBy("action")
            .agg(
                F.count("*").alias("n_records"),
                F.count_distinct("user_id").alias("n_users"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("data").alias("n_with_data"),
            )
        )
