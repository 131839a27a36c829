"""Panel definitions and evaluation for the consumer, lag and coordination dashboards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tilltrace.analytics import metrics
from tilltrace.analytics.metrics import (
    CONSUMER_JOB_MATCHER,
    ZOOKEEPER_JOB_MATCHER,
    HAS_TOPIC_MATCHER,
    NO_TOPIC_MATCHER,
)
from tilltrace.functions.columns import switch
from tilltrace.functions.labels import select_labels, drop_labels, series_name
from tilltrace.functions.times import MINUTE, floor_datetime, in_range
from tilltrace.operators.joins import top_n_per_group
from tilltrace.operators.series import (
    SERIES_STEP,
    LabelMatcher,
    SeriesSelector,
    is_finite,
    match_series,
    compute_rates,
    select_samples,
    step_summaries,
)
from tilltrace.runtime.scratch import cached
from tilltrace.sources.batch_tables import AppendTable

POINTS_SCHEMA = "panel string, series string, step_start timestamp, value double, band string, dashboard string"


@dataclass(frozen=True)
class DashboardVariables:
    """User-selected filters. None matches all; `consumer_group` and `client_id` are full-match regexes."""

    namespace: str | None = None
    cluster_name: str | None = None
    consumer_group: str | None = None
    client_id: str | None = None


@dataclass(frozen=True)
class Panel:
    """A dashboard panel that plots one or more time series.

    Its input is the values of the selected series, their rate over `rate_over`, or the values of the `partner`
    metric joined on the `partner_on` labels. Series are grouped by the `by` labels, or by all labels except
    `without`. Each group can be aggregated with `combine` or limited to its `top` highest-valued series.
    `band` maps a value to a colour.
    """

    dashboard: str
    name: str
    selector: SeriesSelector
    rate_over: timedelta | None = None
    partner: str | None = None
    partner_on: Sequence[str] = metrics.PARTITION_LABELS
    combine: Callable[[str], Column] | None = None
    by: Sequence[str] = ()
    without: Sequence[str] | None = None
    top: int | None = None
    band: Callable[[], Column] | None = None

    @property
    def reading(self) -> str:
        """A key identifying the panel's rate and lookup settings; panels with the same key share that computation."""
        return f"{self.rate_over}/{self.partner and (self.partner, *self.partner_on)}"

    def group(self) -> Column:
        """Return the grouping labels of a series."""
        return (
            select_labels(*self.by)
            if self.without is None
            else drop_labels(*self.without)
        )

    def kept_labels(self) -> Column:
        """Return the output labels: the grouping labels if the panel aggregates, otherwise all labels."""
        return self.group() if self.combine else F.col("labels")


def panels_from_table(table: DataFrame) -> list[Panel]:
    """Build panels from a `dashboard_panels` table, which holds only configuration (one row per panel)."""
    agg_functions = {
        "sum": F.sum,
        "max": F.max,
        "avg": F.avg,
        "count": F.count,
        "top": None,
        "none": None,
    }

    def build_panel(row: Row) -> Panel:
        return Panel(
            row.dashboard,
            row.panel,
            SeriesSelector(
                row.metric, [LabelMatcher(*matcher) for matcher in row.matchers]
            ),
            rate_over=row.rate_minutes * MINUTE or None,
            partner=row.lookup_metric or None,
            partner_on=row.lookup_labels,
            combine=agg_functions[row.combine],
            top=row.top_k if row.combine == "top" else None,
            band=(
                partial(_threshold_colour, row.thresholds, row.bands)
                if row.bands
                else None
            ),
            **{row.group_mode: row.group_labels},
        )

    return [
        build_panel(row) for row in sorted(table.collect(), key=lambda row: row.panel)
    ]


def _threshold_colour(thresholds: Sequence[float], colours: Sequence[str]) -> Column:
    """Map `value` to a colour, indexing `colours` by the number of ascending `thresholds` it meets or exceeds."""
    return F.get(
        F.lit(list(colours)),
        sum((F.col("value") >= threshold).cast("int") for threshold in thresholds),
    )


def _optional_matchers(
    label: str, operator: str, value: str | None
) -> list[LabelMatcher]:
    return [] if value is None else [LabelMatcher(label, operator, value)]


def consumer_panels(variables: DashboardVariables) -> list[Panel]:
    """Build the panels for log consumer throughput, lag and connection health."""
    client_matchers = _optional_matchers("client_id", "=~", variables.client_id)

    def build_panel(
        name: str, metric: str, *matchers: LabelMatcher, **options: object
    ) -> Panel:
        return Panel(
            "consumers",
            name,
            SeriesSelector(f"kafka_consumer_consumer_{metric}", matchers),
            **options,
        )

    def build_fetch_panel(
        name: str, metric: str, *matchers: LabelMatcher, **options: object
    ) -> Panel:
        return build_panel(
            name, f"fetch_manager_metrics_{metric}", *matchers, **options
        )

    def build_rate_panel(
        name: str, metric: str, *matchers: LabelMatcher, **options: object
    ) -> Panel:
        return build_fetch_panel(
            name, metric, CONSUMER_JOB_MATCHER, *matchers, rate_over=MINUTE, **options
        )

    return [
        build_rate_panel(
            "byte_rate", "bytes_consumed_total", NO_TOPIC_MATCHER, *client_matchers
        ),
        build_rate_panel(
            "byte_rate_by_topic",
            "bytes_consumed_total",
            HAS_TOPIC_MATCHER,
            combine=F.sum,
            by=["topic"],
        ),
        build_rate_panel("record_rate", "records_consumed_total", NO_TOPIC_MATCHER),
        build_rate_panel(
            "record_rate_by_topic",
            "records_consumed_total",
            HAS_TOPIC_MATCHER,
            combine=F.sum,
            by=["topic", "instance"],
        ),
        build_rate_panel("fetch_rate", "fetch_total"),
        build_fetch_panel("mean_lag", "records_lag_avg", CONSUMER_JOB_MATCHER),
        build_fetch_panel("lead", "records_lead", CONSUMER_JOB_MATCHER),
        build_fetch_panel("mean_fetch_size", "fetch_size_avg", CONSUMER_JOB_MATCHER),
        build_fetch_panel("mean_fetch_latency", "fetch_latency_avg"),
        build_fetch_panel(
            "mean_throttle_time", "fetch_throttle_time_avg", CONSUMER_JOB_MATCHER
        ),
        build_fetch_panel(
            "max_throttle_time", "fetch_throttle_time_max", CONSUMER_JOB_MATCHER
        ),
        build_panel("open_connections", "metrics_connection_count"),
        build_panel("failed_authentication_rate", "metrics_failed_authentication_rate"),
        build_panel(
            "response_rate", "node_metrics_response_rate", CONSUMER_JOB_MATCHER
        ),
    ]


def lag_panels(variables: DashboardVariables) -> list[Panel]:
    """Build the panels for consumer group lag and JVM load."""
    matchers = [
        *_optional_matchers("namespace", "=", variables.namespace),
        *_optional_matchers("cluster_name", "=", variables.cluster_name),
        *_optional_matchers("group", "=~", variables.consumer_group),
    ]

    def build_group_panel(
        name: str,
        metric: str,
        by: Sequence[str] = metrics.GROUP_LABELS,
        **options: object,
    ) -> Panel:
        return Panel("lag", name, SeriesSelector(metric, matchers), by=by, **options)

    def build_top_n_panel(name: str, metric: str) -> Panel:
        return build_group_panel(
            name, metric, metrics.CLUSTER_LABELS, top=metrics.LAG_RANKING_SIZES[metric]
        )

    def build_jvm_panel(name: str, metric: str) -> Panel:
        return Panel(
            "lag", name, SeriesSelector(metric), rate_over=5 * MINUTE, combine=F.sum
        )

    return [
        build_top_n_panel("top_groups_by_seconds", metrics.GROUP_MAX_LAG_SECONDS),
        build_top_n_panel("top_groups_by_offsets", metrics.GROUP_MAX_LAG),
        build_top_n_panel("top_partitions_by_seconds", metrics.GROUP_LAG_SECONDS),
        build_top_n_panel("top_partitions_by_offsets", metrics.GROUP_LAG),
        build_group_panel("group_lag_seconds", metrics.GROUP_MAX_LAG_SECONDS),
        build_group_panel("group_lag_offsets", metrics.GROUP_MAX_LAG),
        build_group_panel(
            "worst_partition_seconds", metrics.GROUP_LAG_SECONDS, combine=F.max
        ),
        build_group_panel("consumed_offsets", metrics.GROUP_OFFSET, combine=F.sum),
        build_group_panel(
            "latest_offsets",
            metrics.GROUP_OFFSET,
            partner=metrics.LATEST_OFFSET,
            combine=F.sum,
        ),
        build_jvm_panel("memory_growth", metrics.MEMORY_USED),
        build_jvm_panel("gc_seconds", metrics.GC_SECONDS),
        build_jvm_panel("gc_runs", metrics.GC_RUNS),
    ]


def coordination_panels() -> list[Panel]:
    """Build the panels for ZooKeeper node status, load and latency."""

    def build_panel(
        name: str, metric: str, *matchers: LabelMatcher, **options: object
    ) -> Panel:
        return Panel("coordination", name, SeriesSelector(metric, matchers), **options)

    return [
        *(
            build_panel(
                name,
                indicator.metric,
                combine=indicator.combine,
                by=["namespace"],
                band=indicator.band,
            )
            for name, indicator in metrics.ENSEMBLE_INDICATORS.items()
        ),
        build_panel("queued_requests", "zookeeper_outstandingrequests"),
        build_panel("min_latency", "zookeeper_minrequestlatency"),
        build_panel("mean_latency", "zookeeper_avgrequestlatency"),
        build_panel("max_latency", "zookeeper_maxrequestlatency"),
        build_panel(
            "node_cpu", metrics.CPU_SECONDS, ZOOKEEPER_JOB_MATCHER, rate_over=MINUTE
        ),
        build_panel(
            "node_memory",
            metrics.MEMORY_USED,
            ZOOKEEPER_JOB_MATCHER,
            combine=F.sum,
            without=["area"],
        ),
        build_panel(
            "node_gc",
            metrics.GC_SECONDS,
            ZOOKEEPER_JOB_MATCHER,
            rate_over=5 * MINUTE,
            combine=F.sum,
            without=["gc"],
        ),
    ]


def all_panels(variables: DashboardVariables = DashboardVariables()) -> list[Panel]:
    """Build the panels for all three dashboards."""
    return [*consumer_panels(variables), *lag_panels(variables), *coordination_panels()]


def _rate_window(panel: Panel, step: timedelta) -> timedelta:
    """Return the panel's rate window, rounded up to a multiple of `step`."""
    return -(-(panel.rate_over or step) // step) * step


def rate_lookback(panels: Sequence[Panel], step: timedelta = MINUTE) -> timedelta:
    """Return how much sample history before the start of a step is needed to evaluate `panels`."""
    return max(_rate_window(panel, step) for panel in panels) - step


def select_panel_samples(
    raw_samples: DataFrame, panels: Sequence[Panel], *, keep_times: bool = False
) -> DataFrame:
    """Select the finite samples of the metrics referenced by `panels`.

    With `keep_times`, all other rows are retained as placeholders with their original `ts` and a null `metric`.
    """
    metric_names = {panel.selector.metric for panel in panels} | {
        panel.partner for panel in panels if panel.partner
    }
    is_panel_metric = F.col("metric").isin(*sorted(metric_names))
    if not keep_times:
        return select_samples(raw_samples.filter(is_panel_metric))
    defaults = {"metric": None, "labels": None, "value": 0.0}
    masked_columns = {
        name: F.when(is_panel_metric & is_finite(), F.col(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return select_samples(raw_samples.withColumns(masked_columns))


def _get_panel_inputs(
    summaries: DataFrame, panels: Sequence[Panel], step: timedelta
) -> DataFrame:
    """Return the input values for `panels`, repeated for each matching panel with its index in `number`."""
    input_dfs = []
    for input_key in dict.fromkeys(panel.reading for panel in panels):
        panel_group = {
            index: panel
            for index, panel in enumerate(panels)
            if panel.reading == input_key
        }
        first_panel = next(iter(panel_group.values()))
        values = summaries.filter(
            F.col("metric").isin(
                [panel.selector.metric for panel in panel_group.values()]
            )
        )
        if first_panel.rate_over:
            values = compute_rates(values, _rate_window(first_panel, step), step)
        if first_panel.partner:
            lookup_series = summaries.filter(F.col("metric") == first_panel.partner)
            matched = match_series(values, lookup_series, first_panel.partner_on)
            values = matched.withColumn("value", F.col("matched")).dropna(
                subset=["value"]
            )
        series_keys = (
            F.when(
                panel.selector.holds(),
                F.struct(
                    F.lit(index).alias("number"), panel.kept_labels().alias("labels")
                ),
            )
            for index, panel in panel_group.items()
        )
        input_dfs.append(
            values.select(
                "step_start",
                "metric",
                "value",
                F.inline(F.array_compact(F.array(*series_keys))),
            )
        )
    return reduce(DataFrame.unionByName, input_dfs)


def _switch_by_panel(
    panels: Sequence[Panel], value_fn: Callable[[Panel], Column | str | int | None]
) -> Column:
    """Build an expression that returns `value_fn(panel)` for the panel indexed by the row's `number`."""
    return switch("number", dict(enumerate(map(value_fn, panels))))


def _aggregate_series(readings: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    agg_expr = _switch_by_panel(
        panels, lambda panel: panel.combine("value").cast("double")
    )
    return readings.groupBy("number", *SERIES_STEP).agg(agg_expr.alias("value"))


def _select_top_series(readings: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    named_series = readings.select(
        "*", series_name(), _switch_by_panel(panels, Panel.group).alias("scope")
    )
    order_by = [F.desc("value"), "series"]
    max_top_n = max(panel.top for panel in panels)
    ranked = top_n_per_group(
        named_series, ["number", "step_start", "scope"], order_by, max_top_n
    )
    return ranked.filter(
        F.col("place") <= _switch_by_panel(panels, lambda panel: panel.top)
    )


def evaluate_panels(
    summaries: DataFrame, panels: Sequence[Panel], step: timedelta = MINUTE
) -> DataFrame:
    """Compute the data points (`POINTS_SCHEMA`) for `panels` from the `step_summaries` of their metrics.

    Panels are evaluated together, so the number of shuffles does not grow with the number of panels.
    """
    panel_groups = [
        ([panel for panel in panels if panel.combine], _aggregate_series),
        ([panel for panel in panels if panel.top], _select_top_series),
        (
            [panel for panel in panels if not panel.combine and not panel.top],
            lambda readings, _: readings,
        ),
    ]
    points = (
        transform(_get_panel_inputs(summaries, panel_group, step), panel_group).select(
            _switch_by_panel(panel_group, lambda panel: panel.dashboard).alias(
                "dashboard"
            ),
            _switch_by_panel(panel_group, lambda panel: panel.name).alias("panel"),
            series_name(),
            "step_start",
            "value",
            _switch_by_panel(panel_group, lambda panel: panel.band and panel.band())
            .cast("string")
            .alias("band"),
        )
        for panel_group, transform in panel_groups
        if panel_group
    )
    return reduce(DataFrame.unionByName, points)


class DashboardStore:
    """Stores the data points from every refresh, partitioned by refresh and dashboard."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.points = AppendTable(
            spark, folder, POINTS_SCHEMA, partition_by=["dashboard"], sort_by=["panel"]
        )

    def refresh(
        self,
        raw_samples: DataFrame,
        variables: DashboardVariables = DashboardVariables(),
        start: datetime | None = None,
        end: datetime | None = None,
        step: timedelta = MINUTE,
    ) -> None:
        """Evaluate all panels from `start` to `end` (unbounded by default) and append the points as a new batch."""
        panels = all_panels(variables)
        first_step = start and floor_datetime(start, step)
        lookback_start = first_step and first_step - rate_lookback(panels, step)
        samples = select_panel_samples(raw_samples, panels).filter(
            in_range("ts", lookback_start, end)
        )
        with cached(step_summaries(samples, step)) as summaries:
            points = evaluate_panels(summaries, panels, step).filter(
                in_range("step_start", first_step, end)
            )
            self.points.append(points, self.points.next_batch_id())

    def latest(self) -> DataFrame:
        """Return the data points from the latest refresh."""
        return self.points.read_latest().select(
            "dashboard", "panel", "series", "step_start", "value", "band"
        )
