"""CLI subcommands that run batch jobs over stored data."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analytics.dashboards import DashboardStore, DashboardVariables
from tilltrace.analytics.traces import request_histories, stored_traces, user_histories
from tilltrace.functions.times import SECOND
from tilltrace.operators.messages import to_records
from tilltrace.plans import get_named_queries
from tilltrace.runtime.folders import Location
from tilltrace.sources.archive import LogArchive
from tilltrace.sources.protocol import build_standard_flow_steps
from tilltrace.sources.result_tables import (
    TABLE_COLUMNS,
    ResultTables,
    scan_registered_tables,
)
from tilltrace.sources.tables import read_messages, read_records, read_samples
from tilltrace.streaming.merges import (
    DailyUserSummary,
    MetricRollup,
    OrderBook,
    ProductCatalog,
)

Report = Callable[[SparkSession, Namespace], DataFrame]

_DATA_HELP = "the folder with the input tables"
_TABLES_HELP = "the folder with the five result tables"

# Incrementally maintained tables: name -> (table factory, reader for one load).
_MERGED_TABLES = {
    "orders": (
        lambda spark, folder: OrderBook(
            spark, folder, build_standard_flow_steps(spark)
        ),
        read_records,
    ),
    "products": (ProductCatalog, read_records),
    "daily-users": (DailyUserSummary, read_records),
    "metric-rollup": (MetricRollup, read_samples),
}


def list_queries() -> None:
    """Print each named query with its description."""
    for name, query in get_named_queries().items():
        print(f"{name:34}{query.__doc__}")


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    """Register the batch subcommands."""

    def add_subcommand(name: str, report: Report) -> ArgumentParser:
        parser = add_parser(name, help=report.__doc__, description=report.__doc__)
        parser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="otherwise, how many rows to print"
        )
        parser.set_defaults(
            run=lambda spark, args: _write_or_show(report(spark, args), args)
        )
        return parser

    query = add_subcommand("query", _run_query)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help=_DATA_HELP)

    trace = add_subcommand("trace", _trace)
    source_group = trace.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument(
        "--tables", help=f"{_TABLES_HELP}, which a job may be filling"
    )
    id_group = trace.add_mutually_exclusive_group(required=True)
    id_group.add_argument("--user", type=int)
    id_group.add_argument("--request", type=int)

    sql = add_subcommand("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("--tables", required=True, help=_TABLES_HELP)

    scan = add_subcommand("scan", _run_scan)
    scan.add_argument("--tables", required=True, help=_TABLES_HELP)
    scan.add_argument(
        "--table", choices=TABLE_COLUMNS, action="append", help="default: all five"
    )
    _add_time_range_options(scan, required=True)

    decode = add_subcommand("decode", _run_decode)
    decode.add_argument("--data", required=True, help=_DATA_HELP)
    decode.add_argument(
        "--into",
        required=True,
        help="the folder for the new log_records and flow_steps",
    )

    archive = add_subcommand("archive", _run_archive)
    archive.add_argument("--data", required=True, help=_DATA_HELP)
    archive.add_argument("--folder", required=True, help="the archive")

    compact = add_subcommand("compact", _run_compact)
    compact.add_argument("--tables", required=True, help=_TABLES_HELP)
    compact.add_argument("--into", required=True, help="the folder for the copy")

    merge = add_subcommand("merge", _merge)
    merge.add_argument("table", choices=_MERGED_TABLES)
    merge.add_argument(
        "--data", required=True, help="the folder with this load's input table"
    )
    merge.add_argument(
        "--load-id",
        type=int,
        required=True,
        help="rises from load to load; a repeat is ignored",
    )
    merge.add_argument("--folder", required=True, help="the merged table")

    dashboards = add_subcommand("dashboards", _run_dashboards)
    dashboards.add_argument("--data", required=True, help=_DATA_HELP)
    dashboards.add_argument(
        "--folder", required=True, help="where each refresh is stored"
    )
    dashboards.add_argument(
        "--step", type=int, default=60, help="seconds between points"
    )
    _add_time_range_options(dashboards, required=False)
    for flag in ("--namespace", "--cluster-name", "--consumer-group", "--client-id"):
        dashboards.add_argument(flag, help="default: all")


def _add_time_range_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--start", type=datetime.fromisoformat, required=required, help="UTC, included"
    )
    parser.add_argument(
        "--end", type=datetime.fromisoformat, required=required, help="UTC, excluded"
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    return get_named_queries()[args.name](spark, args.data)


def _trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the history of one user or one request id, in the archived records or in the result tables."""
    if args.tables:
        table, trace_id = (
            ("request_trace", args.request)
            if args.user is None
            else ("user_trace", args.user)
        )
        traces = ResultTables(spark, args.tables).read(table)
        return stored_traces(
            traces, build_standard_flow_steps(spark), trace_id
        ).orderBy("record_no")
    records = read_records(spark, args.data)
    if args.user is None:
        return request_histories(records, args.request)
    return user_histories(records, args.user).orderBy("record_no")


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the five result tables."""
    ResultTables(spark, args.tables).register()
    return spark.sql(args.statement)


def _run_scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a time range of the result tables."""
    ResultTables(spark, args.tables).register(args.start, args.end)
    return scan_registered_tables(
        spark, args.start, args.end, args.table or TABLE_COLUMNS
    )


def _run_decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn raw log messages into the typed tables that the reports read."""
    to_records(read_messages(spark, args.data)).write.parquet(
        f"{args.into}/log_records.parquet"
    )
    build_standard_flow_steps(spark).coalesce(1).write.parquet(
        f"{args.into}/flow_steps.parquet", mode="ignore"
    )
    return read_records(spark, args.into).groupBy("action").count().orderBy("action")


def _run_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add raw log messages to the archive."""
    archive = LogArchive(spark, args.folder)
    archive.add(read_messages(spark, args.data))
    return archive.summary().orderBy("action")


def _run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the result tables into few large files, for readers that do not know their compacted tiers."""
    if Location(spark, args.into).exists():
        raise SystemExit(f"{args.into} exists already")
    target = ResultTables(spark, args.into)
    target.append(
        {
            name: table.read()
            for name, table in ResultTables(spark, args.tables).tables.items()
        },
        batch_id=0,
    )
    return target.read().groupBy("table_name").count().orderBy("table_name")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one load into a maintained table."""
    table_factory, read_load = _MERGED_TABLES[args.table]
    table = table_factory(spark, args.folder)
    table.merge(read_load(spark, args.data), args.load_id)
    return table.result()


def _run_dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the three dashboards."""
    store = DashboardStore(spark, args.folder)
    variables = DashboardVariables(
        args.namespace, args.cluster_name, args.consumer_group, args.client_id
    )
    store.refresh(
        read_samples(spark, args.data),
        variables,
        args.start,
        args.end,
        args.step * SECOND,
    )
    return store.latest()
