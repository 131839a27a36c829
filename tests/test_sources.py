"""Tests for stored tables, Kafka topics, dump directories and the log archive."""

import json
from datetime import datetime
from unittest.mock import MagicMock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import timestamp_at, frame, message, make_messages_df
from tests.comparison import sorted_rows
from tilltrace.plans import ingestion
from tilltrace.runtime.folders import Location
from tilltrace.sources.archive import LogArchive
from tilltrace.sources.batch_tables import AppendTable, KeyedTable, TieredTable
from tilltrace.sources.dumps import (
    extract_dump_messages,
    read_dump_text,
    write_dump_files,
    decode_dump_path,
)
from tilltrace.sources.result_tables import (
    TABLE_COLUMNS,
    ResultTables,
    encode_rows,
    scan_registered_tables,
)
from tilltrace.sources.tables import FILES_SCHEMA
from tilltrace.sources.topics import KafkaTopics, from_kafka_rows, to_kafka_rows
from tilltrace.streaming.dumps import DumpLoader, DumpRequests

ID_NAME_SCHEMA = "id bigint, name string"
GENERIC_TABLE_SCHEMA = "seq bigint, request_id bigint, user_id bigint, time timestamp, log string, spent bigint"


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    table.append(frame(spark, ID_NAME_SCHEMA, [(1, "first")]), 0)
    table.append(frame(spark, ID_NAME_SCHEMA, [(1, "retry")]), 0)
    failing_df = spark.range(8).withColumn(
        "name", F.assert_true(F.col("id") < 7, "staged failure").cast("string")
    )
    with pytest.raises(Exception, match="staged failure"):
        table.append(failing_df, 1)
    assert (
        sorted_rows(table.read())
        == sorted_rows(spark.read.parquet(str(tmp_path)).drop("batch"))
        == [(1, "first")]
    )


def test_append_rejects_out_of_order_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    df = frame(spark, ID_NAME_SCHEMA, [(1, "a")])
    table.append(df, 5)
    with pytest.raises(ValueError, match="out of order"):
        table.append(df, 4)


def test_create_rejects_schema_mismatch(spark, tmp_path):
    for _ in range(2):
        AppendTable(spark, str(tmp_path), ID_NAME_SCHEMA).create()
    with pytest.raises(ValueError, match="another schema"):
        AppendTable(spark, str(tmp_path), "id bigint").create()


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_NAME_SCHEMA, ["id"], compact_every=2)
    versions = [
        [(1, "a"), (2, "b")],
        [(1, "a"), (3, None)],
        [(1, "c"), (3, None)],
        [(2, "d")],
        [(2, "d"), (4, "e")],
    ]
    for batch_id, rows in enumerate(versions):
        table.revise(table.read(batch_id), frame(spark, ID_NAME_SCHEMA, rows), batch_id)
    assert [
        sorted_rows(table.read(batch_id + 1)) for batch_id in range(len(versions))
    ] == versions
    assert sorted_rows(table.changed_in(2)) == [(1, "c")]
    assert sorted_rows(table.lookup(frame(spark, "id bigint", [(1,), (2,), (2,)]))) == [
        (2, "d")
    ]

    active_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    assert [
        folder.removeprefix(f"{tmp_path}/changes/")
        for folder in table.changes.superseded()
    ] == [
        *(f"batch={batch_id}" for batch_id in range(4)),
        "_compacted/tier_1/batch=1",
        "_compacted/tier_1/batch=3",
    ]
    assert not any(
        f"{folder}/" in file
        for folder in table.changes.superseded()
        for file in active_files
    )


def test_result_tables_are_partitioned_sorted_and_pruned_by_utc_year(spark, tmp_path):
    times = [
        datetime(2023, 1, 1, 2),
        datetime(2021, 6, 1),
        datetime(2023, 1, 1),
        datetime(2022, 12, 31, 23, 59, 59),
    ]
    df = frame(spark, GENERIC_TABLE_SCHEMA, [(0, 1, 1, time, "x", 0) for time in times])
    tables = ResultTables(spark, str(tmp_path))
    tables.append(dict.fromkeys(TABLE_COLUMNS, df), 0)
    (file,) = tmp_path.glob("user_trace/batch=0/year=2023/*.parquet")
    arrow_table = pq.ParquetFile(file).read()
    assert arrow_table.column_names == ["user_id", "time", "log"]
    assert [time.hour for time in arrow_table["time"].to_pylist()] == [0, 2]

    # Corrupt the 2021 partition so the scan succeeds only if it is pruned.
    for pruned_file in tmp_path.glob("*/batch=0/year=2021/*.parquet"):
        pruned_file.write_bytes(b"not parquet")
    tables.register()
    scanned_df = scan_registered_tables(
        spark, datetime(2022, 12, 31), datetime(2023, 1, 1, 2), ["failed_login"]
    )
    assert sorted_rows(scanned_df.select("time")) == [(times[3],), (times[2],)]


def test_range_scan_uses_compacted_tiers_and_prunes_year_partitions(spark, tmp_path):
    tables, times = ResultTables(spark, str(tmp_path), compact_every=3), []
    for batch_id in range(13):
        times += [datetime(year, 6, 1, batch_id) for year in (2022, 2023)]
        df = frame(
            spark,
            GENERIC_TABLE_SCHEMA,
            [(0, 1, 1, time, "x", 0) for time in times[-2:]],
        )
        tables.append({"online_user": df}, batch_id)
    assert sorted_rows(tables.read().select("time")) == [
        (time,) for time in sorted(times)
    ]
    time_range = (datetime(2023, 1, 1), datetime(2024, 1, 1))
    tables.register(*time_range)
    scanned_df = scan_registered_tables(spark, *time_range)
    assert sorted_rows(scanned_df.select("time")) == [(time,) for time in times[1::2]]
    assert sorted(
        file.partition("online_user/")[2].rpartition("/")[0]
        for file in scanned_df.inputFiles()
    ) == [
        "_compacted/tier_1/batch=11/year=2023",
        "_compacted/tier_2/batch=8/year=2023",
        "batch=12/year=2023",
    ]


@pytest.mark.parametrize(("n_batches", "n_folders"), [(300, 15), (30 * 86_400, 60)])
def test_tiers_cover_all_batches_with_few_directories_and_no_listing(
    spark, monkeypatch, n_batches, n_folders
):
    monkeypatch.setattr(
        AppendTable, "has", lambda table, batch_id: batch_id < n_batches
    )
    monkeypatch.delattr(Location, "children")
    table = TieredTable(spark, "unused", ID_NAME_SCHEMA)
    batch_counts = [
        16 ** table.tiers.index(tier)
        for tier, batch_ids in table.cover().items()
        for _ in batch_ids
    ]
    assert (sum(batch_counts), len(batch_counts)) == (n_batches, n_folders)


def test_append_unshuffled_is_idempotent_enforces_order_and_compacts(spark, tmp_path):
    table = TieredTable(spark, str(tmp_path), ID_NAME_SCHEMA, compact_every=2)
    for batch_id in (0, 1, 1):
        table.append_unshuffled(
            frame(spark, ID_NAME_SCHEMA, [(batch_id, "a")]), batch_id
        )
    with pytest.raises(ValueError, match="out of order"):
        table.append_unshuffled(frame(spark, ID_NAME_SCHEMA, [(3, "a")]), 3)
    assert table.tiers[0].batches() == [0, 1] and table.cover() == {table.tiers[1]: [1]}
    assert sorted_rows(table.read()) == [(0, "a"), (1, "a")]


def test_kafka_options_set_topics_and_rate_limit(spark):
    session = MagicMock()
    reader = session.readStream
    writer = session.rows.select().write
    for builder in (reader, writer):
        builder.format.return_value = builder.option.return_value = (
            builder.options.return_value
        ) = builder
    topics = KafkaTopics(session, "broker.example:9092", max_messages_per_batch=500)
    topics.subscribe("a", "b")
    topics.send(session.rows, 0)
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "includeHeaders": "true",
    }
    reader.options.assert_called_once_with(
        subscribe="a,b", startingOffsets="earliest", **common_options
    )
    reader.option.assert_any_call("maxOffsetsPerTrigger", 500)
    writer.options.assert_called_once_with(**common_options)
    assert reader.format.call_args.args == writer.format.call_args.args == ("kafka",)


def test_messages_round_trip_through_kafka_rows(spark):
    df = frame(spark, GENERIC_TABLE_SCHEMA, [(41, 2, 3, timestamp_at(5), "Prüfung", 0)])
    produced_df = to_kafka_rows(encode_rows({"user_trace": df}))
    assert json.loads(bytes(produced_df.first().value).decode("utf-8")) == {
        "user_id": 3,
        "time": "2024-01-03T23:00:05",
        "log": "Prüfung",
    }
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(1), "offset": F.lit(2), "timestamp": F.current_timestamp()}
    )
    assert from_kafka_rows(consumed_df).first().position == 41
    no_headers_df = consumed_df.withColumn(
        "headers", F.lit(None).cast(produced_df.schema["headers"].dataType)
    )
    assert from_kafka_rows(no_headers_df).first().position == 2 * 65_536 + 1


def test_archive_keeps_edge_case_actions_distinct_and_is_idempotent(spark, tmp_path):
    actions = [
        "LoginReq",
        "loginreq",
        "LoginReq ",
        "a/b=1",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "ü" * 300,
    ]
    raw_df = make_messages_df(
        spark, *map(message, actions), "not json", message("CatalogReq")
    )
    archive = LogArchive(spark, str(tmp_path))
    archive.add(raw_df.filter("seq < 8"))
    archive.add(raw_df)
    archive.add(raw_df)
    assert sorted_rows(archive.summary().select("action", "n_records")) == [
        (action, 1) for action in sorted([*actions, "CatalogReq"])
    ]
    assert sorted_rows(archive.read("a/b=1").select("seq", "data")) == [(3, "[]")]
    assert archive.dead_letters.read().count() == 1
    assert list(tmp_path.glob("records/batch=0/action=LoginReq"))


def test_dump_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a b/c+d.log",
        "a b",
        "_hidden/.x",
        "../escape",
        "/root.gz",
        "ü%20*?:#.json",
        "n" * 400,
        "a//b/",
    ]
    dump_dir = tmp_path / "some dumps"
    write_dump_files(
        frame(spark, FILES_SCHEMA, [(name, timestamp_at(0), name) for name in names]),
        str(dump_dir),
    )
    messages_df = extract_dump_messages(read_dump_text(spark, str(dump_dir)))
    assert sorted_rows(messages_df.select(decode_dump_path("path"), "raw")) == [
        (name, name) for name in sorted(names)
    ]
    assert list(tmp_path.iterdir()) == [dump_dir]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_dump_of_any_size_is_split_by_line_unless_single_json_object(
    spark, tmp_path, whole_file_bytes
):
    document = json.dumps(json.loads(message("LoginReq")), indent=1)
    files = {
        "document": f"\n\n{document}\n",
        "lines": "{}\r\n \t\n\n{}",
        "array": "[\n1]",
        "cut": "{\r\n1",
        "return": "a\rb",
        "empty": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    text_df = read_dump_text(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert sorted_rows(extract_dump_messages(text_df).drop("modified_at")) == [
        ("array", 1, "["),
        ("array", 2, "1]"),
        ("cut", 1, "{"),
        ("cut", 2, "1"),
        ("document", 1, files["document"]),
        ("lines", 1, "{}"),
        ("lines", 4, "{}"),
        ("return", 1, "a\rb"),
    ]


def test_line_numbers_continue_across_input_splits(spark, tmp_path, tiny_slices):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 600)]
    (tmp_path / "large.log").write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        text_df = read_dump_text(spark, str(tmp_path), whole_file_bytes=100)
        assert text_df.select("split_start").distinct().count() > 5
        actual = sorted_rows(extract_dump_messages(text_df).select("line_no", "raw"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (line_no, line) for line_no, line in enumerate(lines, start=1) if line
    ]


def test_restart_does_not_reprocess_dumps(spark, tmp_path):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    for name in ("first.log", "second.log"):
        (dump_dir / name).write_text(f"{message('LoginReq')}\nnot json\n")
        loader = DumpLoader(spark, str(tmp_path / "job"))
        loader.catch_up(read_dump_text(spark, str(dump_dir), streaming=True))
    assert sorted_rows(loader.result().select("path", "line_no", "well_formed")) == [
        ("first.log", 1, True),
        ("first.log", 2, False),
        ("second.log", 1, True),
        ("second.log", 2, False),
    ]
    batch_loader = DumpLoader(spark, str(tmp_path / "at_once"))
    batch_loader.run_batch(read_dump_text(spark, str(dump_dir)), 0)
    assert sorted_rows(batch_loader.result()) == sorted_rows(loader.result())


def test_later_dump_completes_request(spark, flow_steps, tmp_path):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    login_request = message("LoginReq", 5)
    files = {
        "first": [login_request, message("LoginRep", 6, {"status": "Valid"})],
        "second": [
            login_request,
            "not json",
            message("LoginRep", 4, {"status": "Invalid"}),
            message("Unlisted"),
        ],
    }
    for name, lines in files.items():
        (dump_dir / name).write_text("\n".join(lines))
        job = DumpRequests(spark, str(tmp_path / "job"), flow_steps)
        job.catch_up(read_dump_text(spark, str(dump_dir), streaming=True))
    assert sorted_rows(job.result()) == [
        (1, 1, "login", 4, 2, 2, timestamp_at(4), timestamp_at(6), "Invalid")
    ]
    assert sorted_rows(job.quarantine.read()) == [("second", 2, "bad_json", "not json")]


def count_launched_tasks(spark):
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default file listing and split settings."""
    return spark.newSession()


@pytest.mark.parametrize("n_folders", [1, 100])
def test_replaying_small_dumps_avoids_one_task_per_file(untuned, tmp_path, n_folders):
    files = [
        (
            f"{n % n_folders}/{n}.log",
            timestamp_at(0),
            f"{message('LoginReq')}\nnot json",
        )
        for n in range(400)
    ]
    frame(untuned, FILES_SCHEMA, files).write.parquet(
        str(tmp_path / "log_files.parquet")
    )
    tasks_before = count_launched_tasks(untuned)
    result_df = ingestion.replay_log_files(untuned, str(tmp_path))
    assert count_launched_tasks(untuned) - tasks_before < len(files) / 4
    assert sorted_rows(result_df.select("path", "line_no", "well_formed")) == sorted(
        (path, line_no, line_no == 1) for path, _, _ in files for line_no in (1, 2)
    )


def test_loading_small_remote_dumps_avoids_one_task_per_file(untuned, tmp_path):
    dump_dir, n_files = tmp_path / "dumps", 400
    dump_dir.mkdir()
    for n in range(n_files):
        (dump_dir / f"{n}.log").write_text(message("LoginReq"))
    untuned._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./dumps", dump_dir.as_uri()
    )
    loader = DumpLoader(untuned, str(tmp_path / "job"))
    tasks_before = count_launched_tasks(untuned)
    loader.catch_up(read_dump_text(untuned, "viewfs://remote/dumps", streaming=True))
    assert count_launched_tasks(untuned) - tasks_before < n_files / 4
    assert sorted_rows(loader.result().select("path")) == sorted(
        (f"{n}.log",) for n in range(n_files)
    )


def test_dump_stream_uses_caller_session_and_preserves_its_config(untuned, tmp_path):
    (tmp_path / "dumps").mkdir()
    original_conf = untuned.conf.getAll
    text_df = read_dump_text(untuned, str(tmp_path / "dumps"), streaming=True)
    with DumpLoader(untuned, str(tmp_path / "job")).running(text_df) as wait:
        wait()
        assert len(untuned.streams.active) == 1
        assert untuned.conf.getAll == original_conf
    assert untuned.catalog.listTables("global_temp") == []


def test_request_assembly_from_small_dumps_avoids_one_task_per_file(
    untuned, flow_steps, tmp_path
):
    files = [(f"{n}.log", timestamp_at(n), message("LoginReq", n)) for n in range(399)]
    files.append(
        ("reply.log", timestamp_at(399), message("LoginRep", 399, {"status": "Valid"}))
    )
    frame(untuned, FILES_SCHEMA, files).write.parquet(
        str(tmp_path / "log_files.parquet")
    )
    flow_steps.write.parquet(str(tmp_path / "flow_steps.parquet"))
    tasks_before = count_launched_tasks(untuned)
    result_df = ingestion.stream_requests_from_dumps(untuned, str(tmp_path))
    assert count_launched_tasks(untuned) - tasks_before < len(files) / 4
    assert sorted_rows(result_df) == [
        (1, 1, "login", 400, 2, 400, timestamp_at(0), timestamp_at(399), "Valid")
    ]


def make_fake_remote_uri(spark, local_dir, scheme):
    """Mount a local directory on a fake remote file system and return its URI under `scheme`."""
    store = f"store-{uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.bucket.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{store}.link./dumps", local_dir.as_uri())
    return f"{scheme}://{store}/dumps"


def count_request_assembly_tasks(spark, flow_steps, base_dir, scheme, n_folders):
    """Split one request across 40 dump files, verify it is reassembled, and return the number of tasks launched."""
    dump_dir = base_dir / "dumps"
    for name in [
        *(f"host {n % n_folders}/{n}.log" for n in range(40)),
        "_pending/a.log",
        "host 0/.b.log",
    ]:
        (dump_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (dump_dir / name).write_text(message("LoginReq", 5))
    source_path = (
        str(dump_dir)
        if scheme == "file"
        else make_fake_remote_uri(spark, dump_dir, scheme)
    )
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    job = DumpRequests(spark, str(base_dir / "job"), flow_steps)
    tasks_before = count_launched_tasks(spark)
    job.catch_up(read_dump_text(spark, source_path, streaming=True))
    n_tasks = count_launched_tasks(spark) - tasks_before
    assert sorted_rows(job.result()) == [
        (1, 1, "login", 40, 1, 40, timestamp_at(5), timestamp_at(5), None)
    ]
    return n_tasks


def test_listing_dumps_on_cluster_file_system_launches_no_spark_job(
    untuned, flow_steps, tmp_path
):
    local_tasks = count_request_assembly_tasks(
        untuned, flow_steps, tmp_path / "disk", "file", n_folders=40
    )
    assert (
        count_request_assembly_tasks(
            untuned, flow_steps, tmp_path / "remote", "viewfs", n_folders=40
        )
        == local_tasks
    )


def test_object_store_task_count_is_independent_of_directory_count(
    untuned, flow_steps, tmp_path
):
    single_dir_tasks = count_request_assembly_tasks(
        untuned, flow_steps, tmp_path / "one", "bucket", n_folders=1
    )
    assert (
        count_request_assembly_tasks(
            untuned, flow_steps, tmp_path / "many", "bucket", n_folders=40
        )
        == single_dir_tasks
    )
