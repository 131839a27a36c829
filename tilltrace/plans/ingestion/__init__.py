"""Queries for log ingestion: decoding, routing, storage and archiving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import audits
from tilltrace.analytics.traces import hourly_table_totals, table_previews
from tilltrace.operators import messages
from tilltrace.plans.inputs import store_result_topics
from tilltrace.runtime.scratch import materialize, new_folder, write_table
from tilltrace.sources.archive import LogArchive
from tilltrace.sources.dumps import read_dump_text, write_dump_files, decode_dump_path
from tilltrace.sources.result_tables import (
    deduplicate_valid_messages,
    scan_registered_tables,
)
from tilltrace.sources.tables import (
    read_feed,
    read_files,
    read_flow_steps,
    read_messages,
    read_records,
)
from tilltrace.streaming.dumps import DumpLoader, DumpRequests
from tilltrace.streaming.ingestion import TableIngest, TableLoader, TopicRouter
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.monitor import LogMonitor
from tilltrace.streaming.replay import replay
from tilltrace.streaming.requests import RecordDeduplicator

YEAR_BOUNDARY_RANGE = (datetime(2022, 12, 30), datetime(2023, 1, 4))

DUMPS_PER_BATCH = 10_000


def route_logs_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the raw log stream to the five result topics and return all published messages."""
    return replay(
        TopicRouter(spark, new_folder(spark, "routing")), read_messages(spark, data_dir)
    )


def load_topics_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five result topics into their tables and return the stored rows."""
    return replay(
        TableLoader(spark, new_folder(spark, "loading")),
        read_feed(spark, data_dir),
        "msg_offset",
    )


def ingest_logs_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five result tables in one pass over the raw log stream and return their hourly totals."""
    ingested_df = replay(
        TableIngest(spark, new_folder(spark, "ingest")), read_messages(spark, data_dir)
    )
    return hourly_table_totals(ingested_df).drop("first_time", "last_time")


def monitor_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish traces, rejected messages, sessions, bursts and counts from one log stream, and summarise the output."""
    return replay(
        LogMonitor(spark, new_folder(spark, "monitor")), read_messages(spark, data_dir)
    )


def replay_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log dumps to a directory and stream them into validated records with their source file and line."""
    return _stream_dumps(
        DumpLoader(spark, new_folder(spark, "dumps")), read_files(spark, data_dir)
    )


def stream_requests_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of log dumps and maintain each request's latest outcome across files."""
    job = DumpRequests(
        spark, new_folder(spark, "dump_requests"), read_flow_steps(spark, data_dir)
    )
    return _stream_dumps(job, read_files(spark, data_dir))


def _stream_dumps(job: StreamJob, files: DataFrame) -> DataFrame:
    write_dump_files(files, f"{job.folder}/files")
    text_stream = read_dump_text(
        job.spark,
        f"{job.folder}/files",
        streaming=True,
        max_files_per_batch=DUMPS_PER_BATCH,
    )
    job.catch_up(text_stream.withColumn("path", decode_dump_path("path")))
    return job.result()


def archive_logs_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records by action with credentials removed, and return a summary of the archive."""
    archive = LogArchive(spark, new_folder(spark, "archive"))
    archive.add(read_messages(spark, data_dir))
    return archive.summary()


def scan_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five result tables, register them for SQL, and compute hourly totals around the year boundary."""
    store_result_topics(spark, data_dir).register(*YEAR_BOUNDARY_RANGE)
    return hourly_table_totals(
        scan_registered_tables(spark, *YEAR_BOUNDARY_RANGE)
    ).drop("total_spent")


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the five result tables with each other, write all discrepancies, and return hourly totals."""
    comparisons = materialize(
        audits.reconcile_with_traces(store_result_topics(spark, data_dir).read())
    )
    write_table(
        audits.find_discrepancies(comparisons), new_folder(spark, "audit_findings")
    )
    return audits.hourly_audit(comparisons)


def preview_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of each of the five result tables."""
    return table_previews(
        deduplicate_valid_messages(read_feed(spark, data_dir)).withColumn(
            "table_name", F.col("topic")
        )
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a dead-letter directory, with the rejection reason."""
    parsed_df = messages.parse_messages(read_messages(spark, data_dir))
    return write_table(
        messages.dead_letters(parsed_df), new_folder(spark, "dead_letters")
    )


def decode_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages in either log format into typed records with flow, step and arguments."""
    return messages.decode_messages(
        read_messages(spark, data_dir), read_flow_steps(spark, data_dir)
    )


def decode_reply_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products and cart line items from raw replies."""
    return messages.decode_reply_lists(read_messages(spark, data_dir))


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into the full archive schema, including lists, so any report can run on new logs."""
    return messages.to_records(read_messages(spark, data_dir))


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the record stream to a table, deduplicating records that producers resent."""
    deduplicated_df = replay(
        RecordDeduplicator(spark, new_folder(spark, "resends")),
        read_records(spark, data_dir),
    )
    return deduplicated_df.select(
        "seq", "ts", "user_id", "request_id", "action", "status"
    )
