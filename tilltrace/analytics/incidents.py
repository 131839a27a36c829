"""Incident analysis: correlate shop failures with infrastructure metrics."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.analytics.health import error_spikes
from tilltrace.analytics.metrics import GROUP_MAX_LAG_SECONDS, anomalous_samples
from tilltrace.analytics.payments import payment_requests, provider_outages
from tilltrace.functions.columns import switch
from tilltrace.functions.labels import label
from tilltrace.functions.records import failed, succeeded
from tilltrace.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    get_time_bounds,
)
from tilltrace.operators.joins import attach
from tilltrace.operators.series import is_finite
from tilltrace.operators.timeline import MaxBefore, Previous, RunningSum, Timeline
from tilltrace.runtime.concurrency import run_concurrently
from tilltrace.runtime.scratch import materialize

# A namespace's episode is linked to a shop incident only if the probability of a coincidence is below this value.
COINCIDENCE_THRESHOLD = 0.2

# Services depend on providers and nodes, so a service that fails alongside one is less likely to be the root cause.
PRIOR_WEIGHTS = {"provider": 1.5, "node": 1.25, "service": 1.0}

_EPISODE_KEY = ["scope", "onset"]
_SUSPECT_KEY = ["suspect_kind", "namespace", "suspect"]


def incident_timeline(
    records: DataFrame, scraped: DataFrame, width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the maximum lag, maximum latency and shop error statistics for each window that has metrics."""
    window_start = floor_time("ts", width).alias("window_start")

    def max_metric_value(metric: str) -> Column:
        return F.max(F.when((F.col("metric") == metric) & is_finite(), F.col("value")))

    infra_stats = scraped.groupBy(window_start).agg(
        max_metric_value(GROUP_MAX_LAG_SECONDS).alias("max_lag_seconds"),
        max_metric_value("zookeeper_maxrequestlatency").alias("max_latency"),
    )
    shop_stats = (
        records.filter(succeeded() | failed())
        .groupBy(window_start)
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(failed()).alias("n_invalid"),
            F.count_distinct(F.when(failed(), F.col("user_id"))).alias("n_users_hit"),
        )
    )
    joined = infra_stats.join(shop_stats, "window_start", "left").fillna(
        0, ["n_replies", "n_invalid", "n_users_hit"]
    )
    return joined.withColumn("error_rate", F.try_divide("n_invalid", "n_replies"))


def _to_signals(
    df: DataFrame,
    kind: str,
    suspect: Column,
    start: Column,
    end: Column,
    evidence: Column,
) -> DataFrame:
    """Project `df` to the common signal schema. `evidence` is log-odds against chance; only nodes have a namespace."""
    signals = df.select(
        F.lit(kind).alias("suspect_kind"),
        (
            F.col("namespace")
            if kind == "node"
            else F.lit(None).cast("string").alias("namespace")
        ),
        suspect.alias("suspect"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        F.greatest(evidence, F.lit(0.0)).alias("evidence"),
    )
    return materialize(signals)


def _service_signals(requests: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Return error spike signals, weighted by the log-likelihood ratio of the hourly and baseline error rates."""
    baseline_rate = (F.col("base_failed") + 1) / (F.col("base_requests") + 2)
    n_not_failed = F.col("n_requests") - F.col("n_failed")
    evidence = F.col("n_failed") * F.log(
        F.col("error_rate") / baseline_rate
    ) + F.zeroifnull(
        n_not_failed * F.log((1 - F.col("error_rate")) / (1 - baseline_rate))
    )
    servers = flow_steps.groupBy("flow").agg(
        F.min_by("server_name", "step").alias("server_name")
    )
    spikes = error_spikes(requests).join(F.broadcast(servers), "flow")
    suspect = F.concat_ws("/", "server_name", "flow")
    return _to_signals(
        spikes,
        "service",
        suspect,
        F.col("hour_start"),
        shift_time("hour_start", HOUR),
        evidence,
    )


def _provider_signals(requests: DataFrame) -> DataFrame:
    """Return outage signals, weighted by how unlikely the run of failures is at the provider's baseline rate."""
    provider_totals = (
        payment_requests(requests)
        .groupBy("provider")
        .agg(
            F.count("status").alias("n_answered"),
            F.count_if(failed()).alias("n_refused"),
        )
    )
    baseline_rate = (F.col("n_refused") - F.col("n_failed") + 1) / (
        F.col("n_answered") - F.col("n_failed") + 2
    )
    evidence = -F.col("n_failed") * F.log(baseline_rate) - F.log("n_answered")
    outages = provider_outages(requests).join(provider_totals, "provider")
    return _to_signals(
        outages,
        "provider",
        F.col("provider"),
        F.col("start_ts"),
        F.col("end_ts"),
        evidence,
    )


def _node_signals(scraped: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Aggregate anomalous samples into one signal per node and window, weighted by their count and magnitude."""
    anomalies = (
        anomalous_samples(scraped)
        .groupBy(
            label("namespace").alias("namespace"),
            label("instance").alias("node"),
            floor_time("ts", width),
        )
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.sum(F.log(F.abs("score"))).alias("strength"),
        )
    )
    return _to_signals(
        anomalies,
        "node",
        F.col("node"),
        F.col("first"),
        F.col("last"),
        F.col("strength"),
    )


def _assign_episodes(signals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize signals per scope (shop or namespace) into episodes keyed by `onset`, split on gaps over `max_gap`."""
    scoped = signals.withColumn("scope", F.struct("namespace"))
    onset = F.when(
        F.isnull("busy_until")
        | (F.col("start_ts") > shift_time("busy_until", max_gap)),
        F.col("start_ts"),
    )
    timeline = (
        Timeline.of(
            scoped,
            ["scope"],
            ["start_ts", "suspect_kind", "suspect", "end_ts", "evidence"],
        )
        .add(busy_until=MaxBefore("end_ts"))
        .add(onset=Previous(onset))
    )
    return materialize(timeline.rows.withColumn("onset", F.coalesce(onset, "onset")))


def _correlate_with_shop_episodes(
    signals: DataFrame, watched: timedelta, max_gap: timedelta
) -> DataFrame:
    """Match namespace episodes to the nearest correlated shop episode, identified by `shop_onset`.

    The onsets must be at most an hour apart, and close enough that a coincidence is unlikely given the rate of
    equally strong or stronger episodes in all namespaces over the period `watched`. Frequent noise never matches.
    """
    strength = F.floor(F.log2(1 + F.sum("evidence"))).alias("strength")
    episodes = materialize(signals.groupBy(*_EPISODE_KEY).agg(strength))
    shop_df = episodes.filter(F.isnull("scope.namespace"))
    node_df = episodes.filter(F.isnotnull("scope.namespace"))
    counts = dict(node_df.groupBy("strength").count().collect())
    tail_count = switch(
        "strength",
        {
            level: sum(n for other, n in counts.items() if other >= level)
            for level in counts
        },
    )

    hour_buckets = F.array(
        *(floor_time(shift_time("onset", offset * HOUR), HOUR) for offset in (-1, 0, 1))
    )
    shop_onsets = shop_df.select(
        F.col("onset").alias("shop_onset"), F.explode(hour_buckets).alias("hour")
    )
    onset_gap = F.abs(micros_between("onset", "shop_onset"))
    coincidence_prob = tail_count * (
        (2 * onset_gap + to_micros(max_gap)) / to_micros(watched + max_gap)
    )
    return (
        node_df.withColumn("hour", floor_time("onset", HOUR))
        .join(shop_onsets, "hour")
        .filter(
            (onset_gap <= to_micros(HOUR)) & (coincidence_prob < COINCIDENCE_THRESHOLD)
        )
        .groupBy(*_EPISODE_KEY)
        .agg(F.min(F.struct(onset_gap, "shop_onset"))["shop_onset"].alias("shop_onset"))
    )


def rank_suspects(
    signals: DataFrame, watched: timedelta, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Group signals into incidents and rank each incident's suspects. `watched` is the time span of the node metrics.

    Weak signals are retained and produce incidents and suspects with a low `score`. The score increases with a
    suspect's evidence and prior weight, and halves for every hour between the incident start and its first signal.
    No decay applies in the first hour because error spikes have hourly granularity.
    """
    sessionized = _assign_episodes(signals, max_gap)
    correlated = attach(
        sessionized,
        _correlate_with_shop_episodes(sessionized, watched, max_gap),
        _EPISODE_KEY,
        "left",
    )
    incident_scope = F.when(F.isnull("shop_onset"), F.col("namespace"))
    incident_key = F.struct(
        F.coalesce("shop_onset", "onset").alias("onset"), incident_scope.alias("scope")
    )
    suspects = materialize(
        correlated.groupBy(incident_key.alias("incident"), *_SUSPECT_KEY).agg(
            F.count("*").alias("n_signals"),
            F.min("start_ts").alias("first_seen"),
            F.max("end_ts").alias("last_seen"),
            F.sum("evidence").alias("evidence"),
        )
    )
    incident_bounds = suspects.groupBy("incident").agg(
        F.min("first_seen").alias("incident_start"),
        F.max("last_seen").alias("incident_end"),
    )
    incidents = (
        Timeline.of(incident_bounds, [], ["incident"])
        .add(incident_no=RunningSum(F.lit(1)))
        .rows
    )

    delay_hours = micros_between("incident_start", "first_seen") / to_micros(HOUR)
    time_decay = F.pow(F.lit(0.5), F.greatest(delay_hours - 1, F.lit(0.0)))
    score = switch("suspect_kind", PRIOR_WEIGHTS) * time_decay * F.log1p("evidence")
    scored = materialize(
        suspects.join(incidents, "incident").withColumns(
            {"score": score, "negated_score": -score}
        )
    )
    ranked = Timeline.of(scored, ["incident_no"], ["negated_score", *_SUSPECT_KEY]).add(
        place=RunningSum(F.lit(1))
    )
    detail_cols = ("n_signals", "first_seen", "evidence", "score")
    return ranked.rows.select(
        "incident_no",
        "incident_start",
        "incident_end",
        "place",
        *_SUSPECT_KEY,
        *detail_cols,
    )


def incident_root_causes(
    requests: DataFrame, flow_steps: DataFrame, scraped: DataFrame
) -> DataFrame:
    """Build incidents from error spikes, provider outages and metric anomalies, and rank their likely root causes."""
    signals = run_concurrently(
        requests.sparkSession,
        partial(_service_signals, requests, flow_steps),
        partial(_provider_signals, requests),
        partial(_node_signals, scraped),
    )
    min_ts, max_ts = get_time_bounds(scraped)
    return rank_suspects(
        reduce(DataFrame.unionByName, signals),
        watched=max_ts - min_ts if min_ts else timedelta(),
    )
