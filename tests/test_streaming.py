"""Test that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from datetime import timedelta
from threading import Lock
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    frame,
    message,
    make_messages_df,
    make_record,
    records,
    request,
    samples,
    series,
)
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.messy_shop import PANELS
from tilltrace.analytics.dashboards import panels_from_table
from tilltrace.operators.series import step_summaries
from tilltrace.plans.definitions import load_sql_definitions
from tilltrace.runtime.session import temporary_settings
from tilltrace.sources.batch_tables import AppendTable
from tilltrace.sources.protocol import build_standard_flow_steps
from tilltrace.sources.tables import (
    FEED_SCHEMA,
    PANELS_SCHEMA,
    RECORDS_SCHEMA,
    read_feed,
    read_messages,
    read_records,
    read_samples,
)
from tilltrace.streaming.alarms import AlarmPublisher
from tilltrace.streaming.alerts import AlertChanges
from tilltrace.streaming.counters import OperationCounts, ProductViews
from tilltrace.streaming.dashboards import LiveDashboards
from tilltrace.streaming.ingestion import TableIngest, TableLoader, TopicRouter
from tilltrace.streaming.logins import ConfirmedSessions, FailedLoginBursts, OnlineUsers
from tilltrace.streaming.monitor import OUTPUT_TOPIC, LogMonitor, TracePublisher
from tilltrace.streaming.orders import (
    OrderSequenceAlarms,
    PaymentFailureAlarms,
    RepeatedPaymentFailures,
    ReservationOutcomes,
)
from tilltrace.streaming.replay import replay
from tilltrace.streaming.requests import (
    MIN_BYTES_PER_FILE,
    RecordDeduplicator,
    UnansweredRequests,
)
from tilltrace.streaming.traffic import ActiveViewers, ServiceErrors, UserCounters


def unanswered_requests(spark, folder):
    return UnansweredRequests(spark, folder, build_standard_flow_steps(spark))


def operation_counts(spark, folder):
    return OperationCounts(spark, folder, build_standard_flow_steps(spark))


def live_dashboards(spark, folder, **options):
    return LiveDashboards(
        spark, folder, panels_from_table(frame(spark, PANELS_SCHEMA, PANELS)), **options
    )


# Query name -> (job factory, input reader, arrival order). Metric samples arrive out of event-time order.
JOBS = {
    "route_logs_to_topics": (TopicRouter, read_messages, "seq"),
    "load_topics_into_tables": (TableLoader, read_feed, "msg_offset"),
    "monitor_log_stream": (LogMonitor, read_messages, "seq"),
    "stream_full_traces": (TracePublisher, read_messages, "seq"),
    "stream_service_errors": (ServiceErrors, read_messages, "seq"),
    "publish_alarms_to_topic": (AlarmPublisher, read_messages, "seq"),
    "stream_product_views": (ProductViews, read_messages, "seq"),
    "stream_operation_counts": (operation_counts, read_messages, "seq"),
    "stream_online_users": (OnlineUsers, read_records, "seq"),
    "stream_failed_login_bursts": (FailedLoginBursts, read_records, "seq"),
    "stream_confirmed_sessions": (ConfirmedSessions, read_records, "seq"),
    "stream_user_counters": (UserCounters, read_records, "seq"),
    "stream_active_viewers": (ActiveViewers, read_records, "seq"),
    "stream_payment_failure_alarms": (PaymentFailureAlarms, read_records, "seq"),
    "stream_repeated_payment_failures": (RepeatedPaymentFailures, read_records, "seq"),
    "stream_order_sequence_alarms": (OrderSequenceAlarms, read_records, "seq"),
    "stream_reservation_outcomes": (ReservationOutcomes, read_records, "seq"),
    "stream_unanswered_requests": (unanswered_requests, read_records, "seq"),
    "stream_drop_resent_records": (RecordDeduplicator, read_records, "seq"),
    "stream_alert_changes": (AlertChanges, read_samples, "hash(ts, value)"),
    "stream_dashboard_refresh": (
        live_dashboards,
        read_samples,
        "hash(date_trunc('minute', ts))",
    ),
}


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail the second micro-batch after one successful write. Return a callable that removes the injected failure."""
    original_append = AppendTable.append
    lock = Lock()
    written_tables = []

    def failing_append(table, df, batch_id, **options):
        if batch_id != 1:
            return original_append(table, df, batch_id, **options)
        with lock:
            if not written_tables:
                original_append(table, df, batch_id)
                written_tables.append(table)
        raise OSError("staged crash")

    monkeypatch.setattr(AppendTable, "append", failing_append)
    return monkeypatch.undo


@pytest.fixture
def write_plans(monkeypatch, tmp_path):
    """Capture the optimized plan of the latest write to each table under `tmp_path`, stopping at cached relations."""
    original_append, plans = AppendTable.append, {}

    def flatten_plan(node):
        children = node.children()
        child_lines = (
            line
            for index in range(children.size())
            for line in flatten_plan(children.apply(index))
        )
        return [node.simpleString(100), *child_lines]

    def spy_append(table, df, batch_id, **options):
        if not table.has(batch_id):
            plan = df._jdf.queryExecution().optimizedPlan()
            plans[table.path.removeprefix(f"{tmp_path}/")] = "\n".join(
                flatten_plan(plan)
            )
        original_append(table, df, batch_id, **options)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    return plans


def feed(job, batch_df):
    """Start `job`, process `batch_df` as its next micro-batch, then stop it."""
    input_dir = f"{job.folder}/inbox"
    batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))


def make_micro_batch(spark, first_seq, *record_groups):
    return records(spark, *record_groups).withColumn("seq", F.col("seq") + first_seq)


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, messy_shop, tmp_path, crash_in_second_batch, name
):
    make_job, read_input, order_expr = JOBS[name]
    input_df = read_input(spark, messy_shop)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        replay(
            make_job(spark, str(tmp_path)), input_df, F.expr(order_expr), min_batches=3
        )
    crash_in_second_batch()
    result_df = replay(
        make_job(spark, str(tmp_path)), input_df, F.expr(order_expr), min_batches=3
    )
    expected = run_sql(load_sql_definitions()[name], messy_shop)
    assert expected.num_rows > 0
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_backfill_starts_job_once_and_runs_one_batch_per_load(
    spark, messy_shop, tmp_path, monkeypatch
):
    job = OnlineUsers(spark, str(tmp_path))
    monkeypatch.setattr(job, "start", Mock(wraps=job.start))
    replay(job, read_records(spark, messy_shop), min_batches=3)
    assert (
        job.start.call_count == 1
        and job.counts.batches() == [0, 1, 2]
        and not spark.streams.active
    )


def test_ingest_resumes_after_crash_between_table_writes(
    spark, messy_shop, tmp_path, monkeypatch
):
    messages_df = read_messages(spark, messy_shop)
    failing_job = TableIngest(spark, str(tmp_path))

    def failing_append(df, batch_id):
        raise OSError("staged crash")

    monkeypatch.setattr(
        failing_job.tables.tables["users_spend_time_online"], "append", failing_append
    )
    with pytest.raises(StreamingQueryException, match="staged crash"):
        replay(failing_job, messages_df)
    assert failing_job.tables.tables["user_trace"].tiers[0].batches() == [0]

    stored_df = replay(
        TableIngest(spark, str(tmp_path)), messages_df
    ).withColumnRenamed("table_name", "topic")
    assert_same_rows(
        stored_df,
        run_sql(
            load_sql_definitions()["route_logs_to_topics"], messy_shop
        ).drop_columns("seq"),
    )


def test_redelivered_offsets_are_deduplicated_across_batches(spark, tmp_path):
    payload = '{"user_id": 1, "time": "2023-01-01T00:00:00"}'
    job = TableLoader(spark, str(tmp_path))
    feed(
        job,
        frame(
            spark, FEED_SCHEMA, [(5, "online_user", payload), (6, "online_user", None)]
        ),
    )
    next_batch = [
        (5, "online_user", payload),
        (6, "online_user", None),
        (5, "failed_login", payload),
        (2, "online_user", payload),
    ]
    feed(job, frame(spark, FEED_SCHEMA, next_batch))
    assert sorted_rows(job.result().groupBy("table_name").count()) == [
        ("failed_login", 1),
        ("online_user", 2),
    ]
    assert sorted_rows(job.quarantine.read()) == [
        ("online_user", 6, "bad_payload", None)
    ]


def test_monitor_does_not_publish_credentials(spark, tmp_path):
    # Dummy secret used only in this test.
    secret = "not-a-real-secret"
    login = message("LoginReq", data={"passwordHash": secret})
    db_request = message("LoginDbReq", data={"query": f"digest = '{secret}'"})
    payment = message(
        "PaymentCredentialsReq", data={"address": "a", "password": secret}
    )
    misspelt_action = message("logindbreq ", data={"query": f"digest = '{secret}'"})
    unknown_action = message("ResetReq", data={"user": {"newPassword": secret}})
    job = LogMonitor(spark, str(tmp_path))
    feed(
        job,
        make_messages_df(
            spark,
            login,
            db_request,
            payment,
            misspelt_action,
            unknown_action,
            login[:-1],
        ),
    )
    published = [row.value for row in job.output.topics.read(OUTPUT_TOPIC).collect()]
    assert sum('"rejected"' in payload for payload in published) == 1
    assert sum("_trace" in payload for payload in published) == 10
    assert not any(secret in payload for payload in published)


def test_monitor_computes_online_count_once(spark, tmp_path, write_plans):
    feed(LogMonitor(spark, str(tmp_path)), make_messages_df(spark, message("LoginReq")))
    tables_using_row_number = [
        table for table, plan in write_plans.items() if "row_number" in plan
    ]
    assert set(write_plans) == {"online", "topics"} and tables_using_row_number == [
        "online"
    ]


def test_monitor_publishes_count_after_empty_malformed_and_duplicate_input(
    spark, tmp_path
):
    login = [
        message("LoginReq"),
        message("LoginDbReq"),
        message("LoginRep", data={"status": "Valid"}),
    ]
    # Synthetic malformed messages for this test.
    malformed = [None, "", "not json", message("LogoutReq", userId=None)]
    job = LogMonitor(spark, str(tmp_path))
    for batch_id, payloads in enumerate(
        [[], login, malformed, [message("LogoutReq", 5)] * 2]
    ):
        feed(
            job,
            make_messages_df(spark, *payloads).withColumn(
                "seq", F.col("seq") + batch_id * 10
            ),
        )
    published_df = job.output.read("batch bigint, n bigint").filter("kind = 'online'")
    assert sorted_rows(published_df.select("batch", "n")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert sorted_rows(job.result()) == [
        ("rejected", 0, 4),
        ("request_trace", 1, 5),
        ("sessions", 1, 1),
        ("user_trace", 1, 5),
    ]


def test_online_count_is_published_after_every_batch(spark, tmp_path):
    job = OnlineUsers(spark, str(tmp_path))
    for seq, row in enumerate([*request("login", 0), make_record("LogoutReq", 5)]):
        feed(job, make_micro_batch(spark, seq, row))
    counts_df = job.counts.read_batches(job.counts.batches()).select(
        "batch", "n_online"
    )
    assert sorted_rows(counts_df) == [(0, 0), (1, 0), (2, 1), (3, 0)]


def test_late_request_enriches_payment_alarm(spark, tmp_path):
    job = PaymentFailureAlarms(spark, str(tmp_path))
    feed(
        job,
        make_micro_batch(
            spark, 0, make_record("PaymentCredentialsRep", 2, status="Invalid")
        ),
    )
    assert sorted_rows(job.result()) == [(1, 1, timestamp_at(2), None, None, None)]
    feed(
        job,
        make_micro_batch(
            spark,
            1,
            make_record("PaymentReq", 0, order_id=9, provider="Visa", amount=30),
        ),
    )
    assert sorted_rows(job.result()) == [(1, 1, timestamp_at(2), 9, "Visa", 30)]


def test_open_reservation_expires_then_is_corrected_by_late_payment(spark, tmp_path):
    job = ReservationOutcomes(spark, str(tmp_path))
    batches = {
        "open": [
            request("order", 0, order_id=9, order_action="Reserve"),
            make_record("HealthPing", 900),
        ],
        "expired": [make_record("HealthPing", 901)],
        "paid": [request("payment", 900, order_id=9)],
    }
    for batch_id, (outcome, record_groups) in enumerate(batches.items()):
        feed(job, make_micro_batch(spark, batch_id * 10, *record_groups))
        assert [row.outcome for row in job.result().collect()] == [outcome]


def test_unanswered_alarm_is_retracted_only_by_reply_within_timeout(spark, tmp_path):
    job = unanswered_requests(spark, str(tmp_path))
    out_of_window_replies = [
        make_record("LoginRep", seconds, status="Valid") for seconds in (69, 131)
    ]
    feed(
        job,
        make_micro_batch(spark, 0, make_record("LoginReq", 100), out_of_window_replies),
    )
    assert sorted_rows(job.result()) == [(1, 1, "login", 0, timestamp_at(100))]
    feed(
        job, make_micro_batch(spark, 10, make_record("LoginRep", 130, status="Timeout"))
    )
    assert job.result().isEmpty()


@pytest.mark.parametrize(
    ("allowed_lateness", "n_alarms"), [(None, 30), (timedelta(minutes=1), 0)]
)
def test_late_fourth_failure_counts_unless_lateness_is_bounded(
    spark, tmp_path, allowed_lateness, n_alarms
):
    job = FailedLoginBursts(spark, str(tmp_path), allowed_lateness=allowed_lateness)
    failure = make_record("LoginRep", 0, status="Invalid")
    feed(
        job,
        make_micro_batch(
            spark, 0, [failure] * 3, make_record("LoginRep", 600, user_id=2)
        ),
    )
    assert job.result().isEmpty()
    feed(job, make_micro_batch(spark, 10, failure))
    assert job.result().count() == n_alarms
    assert sorted_rows(job.late.read().select("seq")) == (
        [(10,)] if allowed_lateness else []
    )


def test_batch_accesses_state_only_for_its_keys_and_parses_input_once(spark, tmp_path):
    def make_logins_df(user_ids, first_seq):
        payloads = [
            message("LoginRep", data={"status": "Valid"}, userId=user_id)
            for user_id in user_ids
        ]
        return make_messages_df(spark, *payloads).withColumn(
            "seq", F.col("seq") + first_seq
        )

    job = LogMonitor(spark, str(tmp_path))
    small_batch_df = make_logins_df(range(5), 1_000)
    feed(job, make_logins_df(range(500), 0))
    small_batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
    (query,) = job.start(
        spark.readStream.schema(small_batch_df.schema).parquet(f"{tmp_path}/inbox")
    )
    query.processAllAvailable()
    query.stop()
    (progress,) = (
        progress for progress in query.recentProgress if progress.numInputRows
    )
    assert progress.numInputRows == 5
    assert (
        5
        <= sum(
            state.customMetrics["rocksdbGetCount"] for state in progress.stateOperators
        )
        <= 15
    )


@pytest.mark.parametrize(
    ("min_bytes", "in_one_file"), [(MIN_BYTES_PER_FILE, True), (1, False)]
)
def test_deduplicated_records_are_written_without_shuffle(
    spark, tmp_path, monkeypatch, write_plans, min_bytes, in_one_file
):
    monkeypatch.setattr("tilltrace.streaming.requests.MIN_BYTES_PER_FILE", min_bytes)
    records_df = records(
        spark, [make_record("LoginReq", seconds % 30) for seconds in range(40)]
    )
    deduplicated_df = replay(
        RecordDeduplicator(spark, str(tmp_path)), records_df, min_batches=1
    )
    assert sorted_rows(deduplicated_df.select("seq")) == [(seq,) for seq in range(30)]
    assert "RebalancePartitions" not in write_plans["records"]
    assert (len(deduplicated_df.inputFiles()) == 1) == in_one_file


def test_deduplication_handles_null_keys_duplicate_seqs_and_empty_batches(
    spark, tmp_path
):
    login = make_record("LoginReq", 0)
    logout = make_record("LogoutReq", 5)
    null_record = {}
    batches = [
        [
            (2, login | {"status": "again"}),
            (1, login),
            (3, null_record),
            (4, null_record),
            (5, logout),
            (5, logout),
        ],
        [],
        [
            (6, null_record),
            (7, login),
            (7, login),
            (8, make_record("loginreq", 0)),
            (None, login),
        ],
    ]
    job = RecordDeduplicator(spark, str(tmp_path))
    for batch in batches:
        feed(
            job,
            frame(spark, RECORDS_SCHEMA, [row | {"seq": seq} for seq, row in batch]),
        )
    assert sorted_rows(job.result().select("seq", "action")) == [
        (None, "LoginReq"),
        (1, "LoginReq"),
        (3, None),
        (5, "LogoutReq"),
        (5, "LogoutReq"),
        (8, "loginreq"),
    ]


def test_duplicate_beyond_allowed_lateness_is_routed_to_late_table(spark, tmp_path):
    job = RecordDeduplicator(
        spark, str(tmp_path), allowed_lateness=timedelta(minutes=1)
    )
    logins = [make_record("LoginReq", 0), make_record("LoginReq", 600)]
    feed(job, make_micro_batch(spark, 0, logins))
    feed(job, make_micro_batch(spark, 10, logins, make_record("LoginReq", 601)))
    assert sorted_rows(job.result().select("seq")) == [(0,), (1,), (12,)]
    assert sorted_rows(job.late.read().select("seq")) == [(10,)]


def test_out_of_order_user_records_fail_the_job(spark, tmp_path):
    job = ConfirmedSessions(spark, str(tmp_path))
    feed(job, make_micro_batch(spark, 10, request("login", 0)))
    with pytest.raises(StreamingQueryException, match="out of order"):
        feed(job, make_micro_batch(spark, 0, request("logout", 5)))


def test_alarm_is_published_once_when_triggered_repeatedly(spark, tmp_path):
    def make_failed_payment(seconds, request_id):
        reply = message(
            "PaymentCredentialsRep",
            seconds + 1,
            {"status": "Invalid"},
            requestId=request_id,
        )
        return [
            reply,
            message("PaymentReq", seconds, {"orderId": 9}, requestId=request_id),
        ]

    purchase = [
        message("OrderActionReq", 7, {"orderId": 9, "actionType": "Paid"}),
        message("OrderActionDbRep", 8, {"status": "Valid"}),
    ]
    first_batch = [
        *make_failed_payment(0, 2),
        *make_failed_payment(899, 3),
        *purchase,
        "not json",
    ]
    messages_df = make_messages_df(
        spark,
        *first_batch,
        *first_batch,
        *make_failed_payment(5, 4),
        *make_failed_payment(900, 5),
    )
    job = AlarmPublisher(spark, str(tmp_path))
    feed(job, messages_df.filter(F.col("seq") < len(first_batch)))
    feed(job, messages_df.filter(F.col("seq") >= len(first_batch)))
    assert sorted_rows(job.result()) == [
        ("paid_before_reserve", 1, 1, timestamp_at(7)),
        ("payment_failed", 1, 2, timestamp_at(1)),
        ("payment_failed", 1, 3, timestamp_at(900)),
        ("payment_failed", 1, 4, timestamp_at(6)),
        ("payment_failed", 1, 5, timestamp_at(901)),
        ("payment_failed_repeatedly", 1, 9, timestamp_at(0)),
    ]
    assert job.dead_letters.read().count() == 2


def test_order_action_takes_effect_when_reply_arrives(spark, tmp_path):
    reserve, paid, refund, paid_again = (
        request("order", seconds, order_id=9, order_action=action)
        for seconds, action in enumerate(["Reserve", "Paid", "Refund", "Paid"])
    )
    job = OrderSequenceAlarms(spark, str(tmp_path))
    feed(job, records(spark, reserve[0], paid, reserve[2], refund, paid_again))
    alarms_df = job.result().select("effect_seq", "alarm", "ts")
    assert sorted_rows(alarms_df) == [
        (3, "paid_before_reserve", timestamp_at(1)),
        (10, "paid_after_refund", timestamp_at(3)),
    ]


def test_repeated_failures_count_distinct_requests_per_15_minute_window(
    spark, tmp_path
):
    failures = [
        request("payment", seconds, status="Invalid", order_id=9)
        for seconds in (0, 899, 900)
    ]
    job = RepeatedPaymentFailures(spark, str(tmp_path))
    feed(
        job, records(spark, *failures, failures[2], request("payment", 901, order_id=9))
    )
    assert sorted_rows(job.result()) == [
        (1, 9, timestamp_at(0), 2, timestamp_at(0), timestamp_at(899))
    ]


def test_series_recovers_from_no_data_after_long_gap(spark, tmp_path):
    job = AlertChanges(spark, str(tmp_path))
    for sample in [(0, 11.0), (10_000, 10.0), (30_000, 10.0)]:
        instance = "other" if sample[0] == 10_000 else "returning"
        feed(
            job,
            samples(
                spark,
                series("zookeeper_avgrequestlatency", [sample], instance=instance),
            ),
        )
    assert sorted_rows(
        job.result().filter("series = 'instance=returning'").drop("metric", "series")
    ) == [
        (timestamp_at(60), "ok", "alerting", 11.0),
        (timestamp_at(360), "alerting", "no_data", None),
        (timestamp_at(30_060), "no_data", "ok", 10.0),
    ]


def test_live_points_track_latest_sample_and_late_data_corrects_refresh_log(
    spark, tmp_path
):
    job = live_dashboards(spark, str(tmp_path), span=timedelta(minutes=2))
    feed(job, samples(spark, series("zookeeper_avgrequestlatency", [(0, 1.0)])))
    assert sorted_rows(job.live.read().select("step_start", "value", "band")) == [
        (timestamp_at(0), 1.0, "green")
    ]
    feed(
        job,
        samples(spark, series("zookeeper_avgrequestlatency", [(3600, 9.0), (30, 5.0)])),
    )
    assert sorted_rows(job.live.read().select("step_start", "value", "band")) == [
        (timestamp_at(3600), 9.0, "red")
    ]
    refresh_log_df = job.result().select("refresh_ts", "max_value")
    assert sorted_rows(refresh_log_df) == [
        (timestamp_at(60), 5.0),
        (timestamp_at(120), 5.0),
        (timestamp_at(3660), 9.0),
    ]


def test_refresh_avoids_rereading_batch_and_writes_stats_for_data_skipping(
    spark, tmp_path, monkeypatch
):
    step_summaries_spy = Mock(wraps=step_summaries)
    monkeypatch.setattr(
        "tilltrace.streaming.dashboards.step_summaries", step_summaries_spy
    )
    job = live_dashboards(spark, str(tmp_path))
    with temporary_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        feed(job, samples(spark, series("zookeeper_avgrequestlatency", [(0, 1.0)])))
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert step_summaries_spy.call_args.args[0].inputFiles() == []
    (metadata,) = map(pq.read_metadata, tmp_path.glob("samples/batch=0/*.parquet"))
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("ts"))
        .statistics.has_min_max
    )


def test_refresh_log_counts_series_once_across_gaps_and_ignored_samples_only_advance_time(
    spark, tmp_path
):
    metric = "zookeeper_avgrequestlatency"
    job = live_dashboards(spark, str(tmp_path), span=timedelta(minutes=3))
    with_gaps = series(
        metric, [(0, 1.0), (0, 1.0), (120, 3.0), (360, 5.0)], instance="a"
    )
    colliding_series = series(metric, [(60, 2.0)], a="1", b="2") + series(
        metric, [(60, 4.0)], a="1,b=2"
    )
    with_nulls = [
        (metric, None, timestamp_at(60), 9.0),
        (metric, [], None, 7.0),
        (None, [], timestamp_at(0), 7.0),
    ]
    feed(job, samples(spark, with_gaps, colliding_series, with_nulls))
    feed(job, samples(spark))
    feed(
        job,
        samples(
            spark,
            with_gaps[:1],
            series(metric, [(400, None), (420, float("nan"))], instance="a"),
        ),
    )
    assert sorted_rows(job.result().agg(F.max("refresh_ts"))) == [(timestamp_at(480),)]
    feed(job, samples(spark, series("on_no_panel", [(480, 7.0)])))
    assert sorted_rows(job.result().drop("dashboard", "panel")) == [
        (timestamp_at(60), 1, 1, 1.0, 1.0, 1.0, timestamp_at(0)),
        (timestamp_at(120), 4, 2, 1.0, 9.0, 4.0, timestamp_at(60)),
        (timestamp_at(180), 5, 2, 1.0, 9.0, 3.8, timestamp_at(120)),
        (timestamp_at(240), 4, 2, 2.0, 9.0, 4.5, timestamp_at(120)),
        (timestamp_at(300), 1, 1, 3.0, 3.0, 3.0, timestamp_at(120)),
        *(
            (timestamp_at(seconds), 1, 1, 5.0, 5.0, 5.0, timestamp_at(360))
            for seconds in (420, 480, 540)
        ),
    ]
    assert sorted_rows(job.live.read().select("step_start", "value")) == [
        (timestamp_at(360), 5.0)
    ]
    assert job.samples.read().count() == 9
