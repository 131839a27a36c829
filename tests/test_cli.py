"""Test CLI commands end to end, from argument parsing to printed or stored results."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import message, make_messages_df, make_record, records, request
from tests.comparison import sorted_rows
from tilltrace.cli import build_parser, main
from tilltrace.sources.tables import RECORDS_SCHEMA
from tilltrace.streaming.logins import ConfirmedSessions, FailedLoginBursts
from tilltrace.streaming.monitor import LogMonitor
from tilltrace.streaming.orders import OrderSequenceAlarms
from tilltrace.streaming.replay import SequenceRebatcher

SESSION_MESSAGES = [
    message("LoginReq", 0),
    message("LoginDbReq", 0),
    message("LoginRep", 0, {"status": "Valid"}, wrapped=True),
    "not json",
    message("LogoutReq", 42, requestId=2),
]


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "product_views                     Views and viewers per product."
        in capsys.readouterr().out
    )


def test_log_lines_are_routed_loaded_and_queried(run, tmp_path):
    lines_dir = tmp_path / "lines"
    route_dir = tmp_path / "route"
    load_dir = tmp_path / "load"
    lines_dir.mkdir()
    for filename, messages in {
        "first.log": SESSION_MESSAGES[:3],
        "second.log": SESSION_MESSAGES[3:],
    }.items():
        (lines_dir / filename).write_text("\n".join(messages))
        run(
            "stream",
            "route",
            "--source",
            "lines",
            "--location",
            lines_dir,
            "--folder",
            route_dir,
            "--once",
        )
        run(
            "stream",
            "load",
            "--source",
            "topics",
            "--location",
            route_dir / "topics",
            "--folder",
            load_dir,
            "--once",
        )
    tables_dir = load_dir / "tables"
    assert "|42 " in run(
        "sql", "SELECT spent FROM users_spend_time_online", "--tables", tables_dir
    )
    assert "LogoutReq |logout|0   |42 " in run(
        "trace", "--tables", tables_dir, "--user", 1
    )
    run("compact", "--tables", tables_dir, "--into", tmp_path / "compact")
    scan_output = run(
        "scan",
        "--tables",
        tmp_path / "compact",
        "--start",
        "2024-01-03",
        "--end",
        "2024-01-04",
    )
    assert scan_output.count("user_trace") == 4


def test_monitor_reads_source_config_from_environment(
    spark, run, tmp_path, monkeypatch
):
    make_messages_df(spark, *SESSION_MESSAGES).write.parquet(str(tmp_path / "in"))
    for name, value in {
        "SOURCE": "parquet",
        "LOCATION": tmp_path / "in",
        "FOLDER": tmp_path / "job",
    }.items():
        monkeypatch.setenv(f"TILLTRACE_{name}", str(value))
    run("stream", "monitor", "--once")
    assert sorted_rows(LogMonitor(spark, str(tmp_path / "job")).result()) == [
        ("rejected", 0, 1),
        ("request_trace", 1, 3),
        ("request_trace", 2, 1),
        ("sessions", 1, 1),
        ("user_trace", 1, 4),
    ]


def test_job_rejects_unsupported_source(run, tmp_path):
    with pytest.raises(SystemExit, match="choose from: parquet"):
        run(
            "stream",
            "alert-changes",
            "--source",
            "lines",
            "--location",
            tmp_path,
            "--folder",
            tmp_path,
        )


def test_job_without_topic_rejects_output_brokers(run, tmp_path):
    with pytest.raises(SystemExit, match="only writes tables"):
        run(
            "stream",
            "sessions",
            "--location",
            "in:9092",
            "--output-brokers",
            "out:9092",
            "--folder",
            tmp_path,
        )


@pytest.mark.parametrize(
    "limits", [("--max-files", 1, "--max-messages", 3), ("--max-files", 1_000)]
)
def test_sessions_from_interleaved_files_are_independent_of_batch_size(
    spark, run, tmp_path, limits
):
    log_df = records(
        spark,
        *(
            [
                make_record("LoginRep", n, status="Valid"),
                make_record("LogoutReq", 2 * n),
            ]
            for n in (1, 2, 3)
        ),
    )
    for parity in (1, 0):
        log_df.filter(f"seq % 2 = {parity}").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in")
        )
    argv = [
        "stream",
        "sessions",
        "--source",
        "parquet",
        "--location",
        tmp_path / "in",
        "--folder",
        tmp_path / "job",
    ]
    run(*argv, "--once", *limits)
    sessions_df = ConfirmedSessions(spark, str(tmp_path / "job")).result()
    assert sorted_rows(sessions_df.select("login_seq", "logout_seq", "seconds")) == [
        (0, 1, 1),
        (2, 3, 2),
        (4, 5, 3),
    ]
    log_df.filter("seq = 3").write.mode("append").parquet(str(tmp_path / "in"))
    with pytest.raises(StreamingQueryException, match="out of order"):
        run(*argv, "--once", *limits)


def test_record_based_job_reads_log_lines(spark, run, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "visit.log").write_text("\n".join(SESSION_MESSAGES))
    run(
        "stream",
        "sessions",
        "--source",
        "lines",
        "--location",
        tmp_path / "lines",
        "--folder",
        tmp_path,
        "--once",
    )
    assert sorted_rows(
        ConfirmedSessions(spark, str(tmp_path)).result().select("seconds")
    ) == [(42,)]


def test_running_rebatcher_feeds_two_query_job(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rebatcher = SequenceRebatcher(
        OrderSequenceAlarms(spark, str(tmp_path / "job")), RECORDS_SCHEMA
    )
    queries = rebatcher.start(
        spark.readStream.schema(RECORDS_SCHEMA).parquet(str(tmp_path / "in"))
    )
    purchase_df = records(spark, request("order", 0, order_id=9, order_action="Paid"))
    purchase_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert sorted_rows(rebatcher.result().select("alarm")) == [("paid_before_reserve",)]


def test_job_accepts_only_supported_parameters(spark, run, tmp_path):
    records(spark, make_record("LoginRep", 0, status="Invalid")).write.parquet(
        str(tmp_path / "in")
    )
    argv = [
        "stream",
        "login-bursts",
        "--source",
        "parquet",
        "--location",
        tmp_path / "in",
        "--folder",
        tmp_path / "job",
    ]
    run(*argv, "--once", "--tolerated", 0, "--window", 5)
    assert FailedLoginBursts(spark, str(tmp_path / "job")).result().count() == 5
    with pytest.raises(SystemExit, match="no parameter hold"):
        run(*argv, "--once", "--hold", 60)


def test_merge_is_idempotent_per_load_id(spark, run, tmp_path):
    records(spark, make_record("CatalogReq", 0)).write.parquet(
        str(tmp_path / "log_records.parquet")
    )
    argv = [
        "merge",
        "daily-users",
        "--data",
        tmp_path,
        "--folder",
        tmp_path / "table",
        "--load-id",
        20240103,
    ]
    first_output = run(*argv)
    assert "2024-01-03" in first_output
    assert run(*argv) == first_output


def test_raw_messages_are_decoded_queried_and_traced(spark, run, tmp_path):
    make_messages_df(spark, *SESSION_MESSAGES).write.parquet(
        str(tmp_path / "log_messages.parquet")
    )
    run("decode", "--data", tmp_path, "--into", tmp_path)
    run(
        "query",
        "confirmed_sessions",
        "--data",
        tmp_path,
        "--output",
        tmp_path / "sessions",
    )
    assert spark.read.parquet(str(tmp_path / "sessions")).first().seconds == 42
    assert "LoginReq>LoginDbReq>LoginRep" in run(
        "trace", "--data", tmp_path, "--request", 1
    )
    assert "42000000" in run("trace", "--data", tmp_path, "--user", 1)
