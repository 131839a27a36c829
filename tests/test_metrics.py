"""Tests for time series operators, alert rules and dashboards."""

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, samples, series
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tilltrace.analytics.alerts import AlertRule, evaluate_rules
from tilltrace.analytics.dashboards import (
    DashboardStore,
    DashboardVariables,
    all_panels,
)
from tilltrace.analytics.metrics import GC_RUNS, GROUP_MAX_LAG, gauge_panels
from tilltrace.functions.labels import label, drop_labels, series_name
from tilltrace.functions.times import MINUTE
from tilltrace.operators.series import (
    LabelMatcher,
    SeriesSelector,
    get_label_values,
    compute_rates,
    select_samples,
    step_summaries,
    downsample_to_steps,
)
from tilltrace.plans import metrics
from tilltrace.plans.definitions import load_sql_definitions


def test_series_identity_ignores_label_order_and_empty_labels(spark):
    samples_df = samples(
        spark,
        series("m", [(0, 1.0)], a1="x", a="y"),
        series("m", [(0, 2.0)], a="y", rack="", a1="x"),
    )
    assert sorted_rows(
        downsample_to_steps(select_samples(samples_df)).select(series_name(), "value")
    ) == [("a=y,a1=x", 2.0)]


def test_delimiters_in_label_values_are_treated_as_literals(spark):
    samples_df = samples(
        spark, series("m", [(0, 1.0)], a="1,b=2"), series("m", [(0, 2.0)], a="1", b="2")
    )
    values = (
        downsample_to_steps(select_samples(samples_df))
        .withColumn("b", label("b"))
        .withColumn("labels", drop_labels("b"))
    )
    assert sorted_rows(values.select("b", series_name(), "value")) == [
        ("", "a=1,b=2", 1.0),
        ("2", "a=1", 2.0),
    ]


@pytest.mark.parametrize(
    ("matcher", "picked"),
    [
        (LabelMatcher("topic", "=", ""), ["none"]),
        (LabelMatcher("topic", "!=", "log"), ["long", "none"]),
        (LabelMatcher("topic", "=~", "lo.|x"), ["short"]),
        (LabelMatcher("topic", "!~", ".+"), ["none"]),
    ],
)
def test_matchers_use_full_match_and_treat_missing_labels_as_empty(
    spark, matcher, picked
):
    samples_df = samples(
        spark,
        series("m", [(0, 1.0)], id="none"),
        series("m", [(0, 1.0)], id="short", topic="log"),
        series("m", [(0, 1.0)], id="long", topic="logs"),
    )
    assert [
        value
        for (value,) in sorted_rows(
            get_label_values(samples_df, "id", SeriesSelector("m", [matcher]))
        )
    ] == picked


def test_time_range_and_step_are_configurable(spark):
    samples_df = samples(
        spark, series("m", [(0, 1.0), (60, 2.0), (119, 3.0), (120, 4.0), (180, 5.0)])
    )
    values = gauge_panels(
        samples_df,
        [SeriesSelector("m")],
        start=timestamp_at(60),
        end=timestamp_at(180),
        step=2 * MINUTE,
    )
    assert sorted_rows(values.select("minute_start", "value")) == [
        (timestamp_at(0), 3.0),
        (timestamp_at(120), 4.0),
    ]


def test_rate_handles_counter_resets_and_requires_two_samples(spark):
    samples_df = samples(
        spark,
        series(
            "m",
            [
                (0, 10.0),
                (10, 7.0),
                (10, 40.0),
                (20, 5.0),
                (30, float("nan")),
                (60, 9.0),
            ],
        ),
    )
    assert sorted_rows(
        compute_rates(step_summaries(select_samples(samples_df))).select(
            "step_start", "value"
        )
    ) == [(timestamp_at(0), 1.75)]


def test_alerts_use_per_rule_threshold_window_and_frequency(spark):
    rules = [
        AlertRule("quick", 10, window=MINUTE),
        AlertRule("slow", 1, window=4 * MINUTE, every=2 * MINUTE),
    ]
    samples_df = samples(
        spark,
        series("quick", [(0, 9.9), (30, 10.1), (130, 11.0)]),
        series("slow", [(0, 2.0)]),
    )
    assert sorted_rows(
        evaluate_rules(select_samples(samples_df), rules).select(
            "metric", "eval_ts", "state"
        )
    ) == [
        ("quick", timestamp_at(60), "ok"),
        ("quick", timestamp_at(120), "no_data"),
        ("quick", timestamp_at(180), "alerting"),
        ("slow", timestamp_at(120), "alerting"),
        ("slow", timestamp_at(240), "alerting"),
    ]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="multiple"):
        AlertRule("m", 1, window=3 * MINUTE, every=2 * MINUTE)
    with pytest.raises(ValueError, match="comparison"):
        LabelMatcher("job", "<", "x")


@pytest.fixture(scope="module")
def points(spark, data_root):
    return metrics.refresh_dashboards(spark, f"{data_root}/sf0.01")


def test_every_panel_has_points(points):
    expected_panels = sorted((panel.dashboard, panel.name) for panel in all_panels())
    assert len(expected_panels) == 37
    assert (
        sorted_rows(points.select("dashboard", "panel").distinct()) == expected_panels
    )


@pytest.mark.parametrize(
    ("panels", "query", "selection"),
    [
        (
            "mean_.*|max_.*|min_latency|lead|open_connections|failed_.*|response_rate|group_lag_.*|queued_requests",
            "gauge_panels",
            "minute_start, value",
        ),
        (
            "byte_rate|record_rate|fetch_rate|node_cpu",
            "counter_rates",
            "minute_start, rate",
        ),
        (".*_by_topic", "topic_throughput", "minute_start, rate"),
        ("top_.*", "top_lagging_series", "minute_start, value"),
        ("worst_partition_seconds", "group_max_lag", "minute_start, max_lag_seconds"),
        ("consumed_offsets", "offset_progress", "minute_start, consumed_offset"),
        ("latest_offsets", "offset_progress", "minute_start, latest_offset"),
        ("node_memory", "jvm_memory_totals", "minute_start, bytes_used"),
        (
            "memory_growth|gc_seconds|gc_runs|node_gc",
            "jvm_rate_totals",
            "window_end - INTERVAL 1 MINUTE, rate",
        ),
    ],
)
def test_panels_match_report_sql_definitions(
    points, data_root, panels, query, selection
):
    sql = f"FROM (SELECT {selection} FROM ({load_sql_definitions()[query]})) points(step_start, value) WHERE value NOTNULL"
    actual_df = points.filter(F.col("panel").rlike(f"^({panels})$")).select(
        "step_start", "value"
    )
    assert_same_rows(actual_df, run_sql(sql, f"{data_root}/sf0.01"))


def test_refresh_applies_time_range_and_variables_and_retains_previous_batches(
    spark, tmp_path
):
    lag = [(0, 1.0), (60, 2.0), (120, 3.0)]
    samples_df = samples(
        spark,
        series(GROUP_MAX_LAG, lag, namespace="east", group="billing"),
        series(GROUP_MAX_LAG, lag, namespace="east", group="mail"),
        series(GROUP_MAX_LAG, lag, namespace="west", group="billing"),
        series(GC_RUNS, [(0, 0.0), (60, 30.0)]),
        series("zookeeper_quorumsize", [(60, 3.0)], namespace="east"),
    )
    store = DashboardStore(spark, str(tmp_path))
    store.refresh(samples_df)
    store.refresh(
        samples_df,
        DashboardVariables(namespace="east", consumer_group="bill.*"),
        start=timestamp_at(60),
        end=timestamp_at(120),
    )
    assert store.points.batches() == [0, 1]
    assert sorted_rows(store.latest().drop("dashboard")) == [
        ("gc_runs", "", timestamp_at(60), 0.5, None),
        (
            "group_lag_offsets",
            "group=billing,namespace=east",
            timestamp_at(60),
            2.0,
            None,
        ),
        ("nodes", "namespace=east", timestamp_at(60), 1.0, "red"),
        (
            "top_groups_by_offsets",
            "group=billing,namespace=east",
            timestamp_at(60),
            2.0,
            None,
        ),
    ]
