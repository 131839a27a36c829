"""CLI subcommand that starts or resumes a streaming job."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilltrace.analytics.dashboards import all_panels, panels_from_table
from tilltrace.operators.messages import to_records
from tilltrace.sources.dumps import lines_as_messages, read_dump_text
from tilltrace.sources.protocol import build_standard_flow_steps
from tilltrace.sources.result_tables import TABLE_COLUMNS
from tilltrace.sources.tables import (
    FEED_SCHEMA,
    MESSAGES_SCHEMA,
    RECORDS_SCHEMA,
    SAMPLES_SCHEMA,
    create_file_stream_reader,
)
from tilltrace.sources.topics import (
    FolderTopics,
    KafkaTopics,
    as_log_messages,
    as_table_feed,
)
from tilltrace.streaming.alarms import AlarmPublisher
from tilltrace.streaming.alerts import AlertChanges
from tilltrace.streaming.counters import OperationCounts, ProductViews
from tilltrace.streaming.dashboards import LiveDashboards
from tilltrace.streaming.dumps import DumpLoader, DumpRequests
from tilltrace.streaming.ingestion import TableIngest, TableLoader, TopicRouter
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.logins import ConfirmedSessions, FailedLoginBursts, OnlineUsers
from tilltrace.streaming.monitor import LogMonitor, TracePublisher
from tilltrace.streaming.orders import (
    OrderSequenceAlarms,
    PaymentFailureAlarms,
    RepeatedPaymentFailures,
    ReservationOutcomes,
)
from tilltrace.streaming.replay import SequenceRebatcher
from tilltrace.streaming.requests import RecordDeduplicator, UnansweredRequests
from tilltrace.streaming.traffic import ActiveViewers, ServiceErrors, UserCounters

# Job name -> (job class, input kind).
JOBS: dict[str, tuple[type[StreamJob], str]] = {
    "route": (TopicRouter, "messages"),
    "load": (TableLoader, "feed"),
    "ingest": (TableIngest, "messages"),
    "monitor": (LogMonitor, "messages"),
    "traces": (TracePublisher, "messages"),
    "service-errors": (ServiceErrors, "messages"),
    "alarms": (AlarmPublisher, "messages"),
    "product-views": (ProductViews, "messages"),
    "operation-counts": (OperationCounts, "messages"),
    "dumps": (DumpLoader, "dumps"),
    "dump-requests": (DumpRequests, "dumps"),
    "online-users": (OnlineUsers, "records"),
    "sessions": (ConfirmedSessions, "records"),
    "login-bursts": (FailedLoginBursts, "records"),
    "user-counters": (UserCounters, "records"),
    "active-viewers": (ActiveViewers, "records"),
    "payment-failures": (PaymentFailureAlarms, "records"),
    "repeated-payment-failures": (RepeatedPaymentFailures, "records"),
    "order-sequence": (OrderSequenceAlarms, "records"),
    "reservations": (ReservationOutcomes, "records"),
    "unanswered": (UnansweredRequests, "records"),
    "drop-resent": (RecordDeduplicator, "records"),
    "alert-changes": (AlertChanges, "samples"),
    "dashboards": (LiveDashboards, "samples"),
}

# Source name -> supported input kinds.
SOURCES = {
    "kafka": ("messages", "records", "feed"),
    "topics": ("messages", "records", "feed"),
    "parquet": ("messages", "records", "feed", "samples"),
    "lines": ("messages", "records", "dumps"),
}
_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "records": RECORDS_SCHEMA,
    "feed": FEED_SCHEMA,
    "samples": SAMPLES_SCHEMA,
}
_LINE_READERS = {
    "messages": lines_as_messages,
    "records": lambda df, batch_id: to_records(lines_as_messages(df, batch_id)),
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# Job-specific options, keyed by constructor parameter name.
_JOB_PARAMETERS = {
    "window": (
        _parse_seconds,
        "seconds per window of login-bursts, active-viewers or repeated-payment-failures",
    ),
    "slide": (
        _parse_seconds,
        "seconds between windows of login-bursts or active-viewers",
    ),
    "tolerated": (int, "failures per window that login-bursts lets pass"),
    "threshold": (int, "failures per window at which repeated-payment-failures alarms"),
    "hold": (_parse_seconds, "seconds that reservations wait for their payment"),
    "timeout": (_parse_seconds, "seconds that unanswered waits for a reply"),
    "allowed_lateness": (
        _parse_seconds,
        "seconds after which login-bursts, active-viewers or drop-resent forget",
    ),
    "interval": (_parse_seconds, "seconds per interval of operation-counts"),
    "span": (_parse_seconds, "seconds that dashboards look back"),
}


def add_command(add_parser: Callable[..., ArgumentParser]) -> None:
    """Register the `stream` subcommand. Its I/O options fall back to `TILLTRACE_<OPTION>` environment variables."""
    parser = add_parser("stream", help="Start or resume a streaming job.")
    parser.set_defaults(run=run)

    def add_option(
        name: str, description: str, default: str | None = None, required: bool = False
    ) -> None:
        env_var = "TILLTRACE_" + name.upper().replace("-", "_")
        value = os.environ.get(env_var, default)
        parser.add_argument(
            f"--{name}",
            default=value,
            required=required and value is None,
            help=f"{description} (${env_var})",
        )

    parser.add_argument("job", choices=JOBS)
    add_option(
        "folder", "where the job keeps its checkpoint, state and tables", required=True
    )
    add_option(
        "source",
        "kafka, topics (a folder standing in for it), parquet or lines",
        "kafka",
    )
    add_option("location", "the source's brokers or folder", required=True)
    add_option("topic", "the topic with the raw logs", "shop-logs")
    add_option("output-brokers", "publish to Kafka instead of to <folder>/topics")
    add_option(
        "output-topic",
        "the topic for findings, alarms or counts, instead of the one of that name",
    )
    add_option(
        "panels",
        "a dashboard_panels table for dashboards, instead of the built-in panels",
    )
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        help="seconds between batches (default: 1, for dashboards 10)",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    for name, (parse, description) in _JOB_PARAMETERS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=parse, help=description)
    parser.add_argument(
        "--max-messages",
        type=int,
        default=10_000_000,
        help="per batch, cut in arrival order",
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=1_000,
        help="per batch, for jobs to which order is irrelevant",
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the job until it is stopped or, with `--once`, until all available data is processed."""
    job_cls, input_kind = JOBS[args.job]
    if input_kind not in SOURCES.get(args.source, ()):
        supported_sources = ", ".join(
            source for source, kinds in SOURCES.items() if input_kind in kinds
        )
        raise SystemExit(
            f"{args.job} cannot read from {args.source}; choose from: {supported_sources}"
        )
    job = _build_job(spark, job_cls, args)
    convert = _LINE_READERS.get(input_kind) if args.source == "lines" else None
    if convert or job.ordered and args.source != "kafka":
        job = SequenceRebatcher(job, _SCHEMAS[input_kind], convert, args.max_messages)
    stream = _open_source(
        spark, input_kind, args, max_files=None if job.ordered else args.max_files
    )
    if args.once:
        job.catch_up(stream)
    else:
        _run_until_stopped(
            job.start(stream) if args.every is None else job.start(stream, args.every)
        )


def _run_until_stopped(queries: list[StreamingQuery]) -> None:
    """Block until any query terminates or fails, then stop the others."""
    try:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def _build_job(
    spark: SparkSession, job_cls: type[StreamJob], args: Namespace
) -> StreamJob:
    job_params = inspect.signature(job_cls).parameters
    kwargs = {
        name: getattr(args, name)
        for name in _JOB_PARAMETERS
        if getattr(args, name) is not None
    }
    if args.output_brokers:
        if "topics" not in job_params:
            raise SystemExit(
                f"{args.job} only writes tables; alarms, monitor and the counters publish to a topic"
            )
        kwargs["topics"] = KafkaTopics(spark, args.output_brokers)
    if args.output_topic:
        kwargs["topic"] = args.output_topic
    if args.panels or "panels" in job_params:
        kwargs["panels"] = (
            panels_from_table(spark.read.parquet(args.panels))
            if args.panels
            else all_panels()
        )
    if unknown_params := sorted(kwargs.keys() - job_params.keys()):
        raise SystemExit(f"{args.job} has no parameter {', '.join(unknown_params)}")
    if "flow_steps" in job_params:
        kwargs["flow_steps"] = build_standard_flow_steps(spark)
    return job_cls(spark, args.folder, **kwargs)


def _open_source(
    spark: SparkSession, input_kind: str, args: Namespace, max_files: int | None
) -> DataFrame:
    if args.source == "lines":
        return read_dump_text(
            spark, args.location, streaming=True, max_files_per_batch=max_files
        )
    if args.source == "parquet":
        return (
            create_file_stream_reader(spark, max_files)
            .schema(_SCHEMAS[input_kind])
            .parquet(args.location, recursiveFileLookup=True)
        )
    if args.source == "kafka":
        topics = KafkaTopics(spark, args.location, args.max_messages)
    else:
        topics = FolderTopics(spark, args.location, max_files)
    if input_kind == "feed":
        return as_table_feed(topics.subscribe(*TABLE_COLUMNS))
    messages = as_log_messages(topics.subscribe(args.topic))
    return to_records(messages) if input_kind == "records" else messages
