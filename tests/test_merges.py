"""Test tables maintained by merging incremental loads."""

import pytest

from tests.builders import timestamp_at, make_record, records, request, samples, series
from tests.comparison import sorted_rows
from tilltrace.sources.protocol import build_standard_flow_steps
from tilltrace.sources.tables import read_records, read_samples
from tilltrace.streaming.merges import (
    DailyUserSummary,
    MetricRollup,
    OrderBook,
    ProductCatalog,
)
from tilltrace.streaming.replay import split_into_loads


def order_book(spark, folder):
    return OrderBook(spark, folder, build_standard_flow_steps(spark))


def test_split_into_loads_preserves_rows_and_order(spark, messy_shop):
    records_df = read_records(spark, messy_shop)
    loads = [sorted_rows(load.select("seq")) for load in split_into_loads(records_df)]
    assert len(loads) == 3 and all(loads)
    assert [row for load in loads for row in load] == sorted_rows(
        records_df.select("seq")
    )


@pytest.mark.parametrize(
    ("new_table", "read"),
    [
        (order_book, read_records),
        (ProductCatalog, read_records),
        (DailyUserSummary, read_records),
        (MetricRollup, read_samples),
    ],
)
def test_merge_is_idempotent_after_restart(
    spark, messy_shop, tmp_path, new_table, read
):
    load_df = read(spark, messy_shop)
    first_result = sorted_rows(new_table(spark, str(tmp_path)).merge_all([load_df]))
    assert first_result
    assert (
        sorted_rows(new_table(spark, str(tmp_path)).merge_all([load_df]))
        == first_result
    )


def test_late_failure_reply_removes_order(spark, tmp_path):
    records_df = records(
        spark,
        make_record("OrderActionReq", 0, order_id=9, order_action="Reserve"),
        make_record("OrderActionDbRep", 0, status="Valid"),
        make_record("OrderActionDbRep", 0, status="Invalid"),
    )
    book = order_book(spark, str(tmp_path))
    snapshots = []
    for load_id in range(3):
        book.merge(records_df.filter(f"seq = {load_id}"), load_id)
        snapshots.append(sorted_rows(book.result()))
    assert snapshots == [[], [(1, 9, "Reserve", timestamp_at(0), 0)], []]


def test_merge_recomputes_only_affected_orders(spark, tmp_path):
    records_df = records(
        spark,
        *(
            request("order", n, order_id=n % 20, order_action=f"Step {n}")
            for n in range(21)
        ),
    )
    book = order_book(spark, str(tmp_path))
    book.merge(records_df.filter("seq < 60"), 20240103)
    book.merge(records_df.filter("seq >= 60"), 20240110)
    for table in (book.requests, book.actions, book.orders):
        assert table.changes.added_in(1).count() == 1
    assert sorted_rows(book.result().select("order_id", "status"))[:2] == [
        (0, "Step 20"),
        (1, "Step 1"),
    ]
    with pytest.raises(ValueError, match="out of order"):
        book.merge(records_df, 20240104)


def test_merge_writes_only_affected_date_partitions(spark, tmp_path):
    df = records(
        spark,
        make_record("CatalogReq", 0),
        make_record("CatalogReq", 7200),
        make_record("CatalogReq", 5),
    )
    summary_df = DailyUserSummary(spark, str(tmp_path)).merge_all(
        [df.filter("seq < 2"), df.filter("seq = 2")]
    )
    assert sorted_rows(summary_df.select("n_records", "n_requests")) == [(1, 1), (2, 1)]
    assert [path.name for path in tmp_path.glob("days/changes/batch=1/log_date=*")] == [
        "log_date=2024-01-03"
    ]


def test_rollup_keeps_max_value_per_timestamp_across_loads(spark, tmp_path):
    rollup = MetricRollup(spark, str(tmp_path))
    first_load = series("m", [(0, 1.0), (20, 4.0), (40, None)])
    second_load = series("m", [(0, 6.0), (20, 2.0)])
    windows_df = rollup.merge_all(
        [samples(spark, first_load), samples(spark, second_load)]
    )
    assert sorted_rows(windows_df) == [
        ("m", "", timestamp_at(0), 2, 4.0, 6.0, 5.0, 4.0, timestamp_at(20))
    ]
    assert rollup.unusable.read().count() == 1
