"""Tests that evaluate models on held-out data or against brute-force reference implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    frame,
    make_record,
    records,
    request,
    samples,
    series,
)
from tests.comparison import get_expected_rows, sorted_rows
from tilltrace.analytics.incidents import incident_root_causes, rank_suspects
from tilltrace.functions.times import DAY
from tilltrace.models import forecasts, moves, payment_failures, segments
from tilltrace.models.recommendations import POPULARITY_WEIGHT, Recommender, count_hits
from tilltrace.operators.requests import assemble_requests, select_operations
from tilltrace.plans import catalog, health, payments, traffic
from tilltrace.runtime.session import temporary_settings

SIGNALS_SCHEMA = "suspect_kind string, namespace string, suspect string, start_ts timestamp, end_ts timestamp, evidence double"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def log_loss(labels, probabilities):
    return -np.mean(np.where(labels, np.log(probabilities), np.log(1 - probabilities)))


def test_payment_model_outperforms_base_rate(spark, data_dir):
    predictions = payments.payment_failure_model(spark, data_dir).toArrow()
    failed, probabilities = (
        predictions[name].to_numpy() for name in ("failed", "probability")
    )
    sql = """
        SELECT count(*) FILTER (ts >= '2024-01-04'), avg((status = 'Invalid')::INT) FILTER (ts < '2024-01-04')
        FROM requests WHERE flow = 'payment' AND status IS NOT NULL
    """
    ((n_holdout, base_rate),) = get_expected_rows(sql, data_dir)
    assert (
        len(probabilities) == n_holdout
        and 0 < probabilities.min()
        and probabilities.max() < 1
    )
    assert np.mean(probabilities[failed][:, None] > probabilities[~failed]) >= 0.75
    assert log_loss(failed, probabilities) < log_loss(failed, base_rate)


def test_payment_features_do_not_leak_current_or_future_labels(
    spark, flow_steps, tiny_slices
):
    def build_features(*statuses):
        log = [
            request("payment", n, status=status, order_id=1, provider="Visa")
            for n, status in enumerate(statuses)
        ]
        examples = payment_failures.build_payment_features(
            assemble_requests(records(spark, *log), flow_steps)
        )
        return sorted_rows(examples.select("seq", "features"))

    original = build_features("Valid", "Invalid", "Valid", "Valid")
    relabeled = build_features("Valid", "Invalid", "Invalid", "Invalid")
    assert original[:3] == relabeled[:3]
    assert original[3] != relabeled[3]


def test_payment_model_scores_dirty_data_deterministically(spark, messy_shop):
    first_run, second_run = (
        sorted_rows(payments.payment_failure_model(spark, messy_shop)) for _ in range(2)
    )
    sql = """
        SELECT seq, user_id, request_id, status = 'Invalid'
        FROM requests WHERE flow = 'payment' AND status IS NOT NULL AND ts >= '2024-01-04'
    """
    assert [row[:-1] for row in first_run] == get_expected_rows(sql, messy_shop)
    assert [row[-1] for row in first_run] == pytest.approx(
        [row[-1] for row in second_run]
    )


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.2)]
    predictions = frame(spark, "failed boolean, probability double", rows)
    failed, probabilities = map(np.array, zip(*rows))
    expected = (4, 0.875, log_loss(failed, probabilities), np.log(2))
    assert tuple(
        payment_failures.evaluate(predictions, predictions).first()
    ) == pytest.approx(expected)


def min_clustering_cost(points, n_clusters, n_starts=60):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_starts):
        centroids = rng.choice(np.unique(points, axis=0), n_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_form_four_near_optimal_clusters(spark, data_root, scale):
    rows = np.array(sorted_rows(traffic.user_segments(spark, f"{data_root}/{scale}")))
    points = np.log1p(rows[:, 1:6])
    segment = rows[:, 6].astype(int)
    distance = rows[:, 7]
    assert set(segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segment == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(distances[np.arange(len(rows)), segment])
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.95
    assert (distance**2).sum() <= 1.1 * min_clustering_cost(points, 4)


def test_segments_are_independent_of_partition_count(spark, data_dir):
    def compute_segments(n_partitions):
        settings = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with temporary_settings(spark, settings):
            return sorted_rows(
                traffic.user_segments(spark, data_dir).select("user_id", "segment")
            )

    assert compute_segments("2") == compute_segments("11")


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_low_cardinality_input_yields_one_segment_per_feature_vector(spark, n_kinds):
    log = [
        make_record("LoginReq", 0, user_id=user)
        for user in range(8)
        for _ in range(1 + user % n_kinds)
    ]
    counts = segments.count_user_actions(records(spark, log))
    assignments = counts.select(
        "n_logins", segments.fit_segments(counts).alias("segment")
    ).distinct()
    assert sorted_rows(assignments) == [
        (segment + 1, segment) for segment in range(n_kinds)
    ]


def test_recommendations_exclude_seen_products_and_outperform_popularity_baseline(
    spark, data_dir
):
    sql = """
        SELECT DISTINCT user_id, product_id, ts < '2024-01-04'
        FROM records WHERE action = 'CatalogProductReq' AND product_id IS NOT NULL
    """
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    recommended = defaultdict(dict)
    for user, product, in_training in get_expected_rows(sql, data_dir):
        (train_views if in_training else holdout_views)[user].add(product)
    for user, rank, product, score in sorted_rows(
        catalog.product_recommendations(spark, data_dir)
    ):
        recommended[user][product] = score
        assert rank == len(recommended[user]) and score == min(
            recommended[user].values()
        )
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )

    assert recommended.keys() == train_views.keys()
    assert all(
        len(products.keys() & viewer_counts.keys() - train_views[user]) == 10
        for user, products in recommended.items()
    )
    hits = sum(
        len(holdout_views[user] & recommended[user].keys()) for user in train_views
    )
    baseline = sum(
        len(
            holdout_views[user].intersection(
                [p for p in popular if p not in train_views[user]][:10]
            )
        )
        for user in train_views
    )
    assert hits >= 1.5 * baseline > 0


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(1)
    viewed = {
        user: rng.choices(range(60), k=rng.choice([1, 5, 120])) for user in range(20)
    }
    log = [
        make_record("CatalogProductReq", 0, user, product_id=product)
        for user in viewed
        for product in viewed[user]
    ]
    model = Recommender.learn(records(spark, log))
    cooccurrences = sorted_rows(model.companions)
    popularity = sorted_rows(model.popularity)
    expected = []
    for user, user_views in viewed.items():
        scores = {
            product: POPULARITY_WEIGHT * share for product, _, share in popularity
        }
        for source, product, _, share in cooccurrences:
            scores[product] = max(
                scores[product], user_views.count(source) / len(user_views) * share
            )
        top_products = sorted(
            scores.keys() - user_views, key=lambda product: (-scores[product], product)
        )[:2]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]
    assert sorted_rows(model.suggest(2)) == expected


def test_small_catalog_yields_all_unseen_products(spark, tiny_slices):
    viewed = {1: [1, 2, 3], 2: [1, 1], 3: [2, 1]}
    log = [
        make_record("CatalogProductReq", 0, user, product_id=product)
        for user in viewed
        for product in viewed[user]
    ]
    model = Recommender.learn(records(spark, log))
    recommendations = model.suggest()
    assert sorted_rows(recommendations.drop("score")) == [
        (2, 1, 2),
        (2, 2, 3),
        (3, 1, 3),
    ]
    holdout_df = records(
        spark, [make_record("CatalogProductReq", 9, 2, product_id=3)] * 2
    )
    hits = count_hits(
        holdout_df, model=recommendations, popularity=model.suggest_popular(1)
    )
    assert sorted_rows(hits) == [("model", 3, 1), ("popularity", 2, 0)]


def test_traffic_forecast_outperforms_constant_baseline(spark, data_dir):
    sql = """
        SELECT flow, count(*) FILTER (ts >= '2024-01-06' AND ts < '2024-01-08'),
               count(*) FILTER (ts < '2024-01-06') / date_diff('hour', min(min(ts)) OVER (), TIMESTAMP '2024-01-06')
        FROM steps WHERE step = 0 GROUP BY flow
    """
    forecast_df = traffic.traffic_forecast(spark, data_dir)
    per_flow = forecast_df.groupBy("flow").agg(
        F.count("*"), F.sum("actual"), F.max("baseline")
    )
    assert sorted_rows(per_flow) == [
        (flow, 48, n, pytest.approx(mean))
        for flow, n, mean in get_expected_rows(sql, data_dir)
    ]
    actual, baseline, forecast = np.array(
        sorted_rows(forecast_df.select("actual", "baseline", "forecast"))
    ).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 0.6 * np.abs(baseline - actual).sum()


def test_forecast_captures_trend_and_daily_seasonality(spark):
    def get_volume(hour):
        return 40 + hour // 6 if hour % 24 >= 8 else 0

    log = [
        ("catalog", timestamp_at(hour * 3600))
        for hour in range(-144, 48)
        for _ in range(get_volume(hour))
    ]
    log += [("login", timestamp_at(-3600)), ("payment", timestamp_at(0))]
    forecast_df = forecasts.forecast_traffic(
        frame(spark, "flow string, ts timestamp", log), start=timestamp_at(0)
    )
    rows = sorted_rows(forecast_df.select("flow", "hour_start", "forecast"))
    assert Counter(flow for flow, *_ in rows) == {"catalog": 48, "login": 48}
    assert [row[2] for row in rows[:48]] == pytest.approx(
        [get_volume(hour) for hour in range(48)], rel=0.08
    )


def test_purchase_odds_match_iterated_markov_chain(spark, data_dir):
    sql = "SELECT flow, if(next_ts <= ts + INTERVAL 30 MINUTE, next_flow, 'exit'), count(*) FROM moves GROUP BY ALL"
    counts = defaultdict(Counter)
    for flow, target, n_transitions in get_expected_rows(sql, data_dir):
        counts[flow][target] = n_transitions
    probabilities = {"payment": 1.0}
    for _ in range(2_000):
        updated = {
            flow: sum(
                n * probabilities.get(next_flow, 0) for next_flow, n in outgoing.items()
            )
            / outgoing.total()
            for flow, outgoing in counts.items()
        }
        probabilities = updated | {"payment": 1.0}
    expected = [
        (flow, outgoing.total(), outgoing["exit"], pytest.approx(probabilities[flow]))
        for flow, outgoing in counts.items()
    ]
    assert sorted_rows(traffic.purchase_odds_by_flow(spark, data_dir)) == expected


def test_purchase_odds_are_zero_when_payment_is_unreachable(spark, flow_steps):
    log = records(
        spark, request("catalog", 0), request("catalog", 1), request("payment", 1802)
    )
    probabilities = moves.compute_goal_probabilities(select_operations(log, flow_steps))
    assert sorted_rows(probabilities) == [
        ("catalog", 2, 1, 0.0),
        ("payment", 1, 1, 1.0),
    ]


def test_overlapping_signals_merge_into_one_incident_with_ranked_causes(
    spark, tiny_slices
):
    signals = [
        ("service", None, "Card/payment", timestamp_at(0), timestamp_at(3600), 40.0),
        ("provider", None, "Visa", timestamp_at(3000), timestamp_at(3300), 40.0),
        ("provider", None, "Btc", timestamp_at(3900), timestamp_at(3950), 0.5),
        ("provider", None, "Btc", timestamp_at(4251), timestamp_at(4300), 0.5),
    ]
    ranked = rank_suspects(frame(spark, SIGNALS_SCHEMA, signals), watched=DAY)
    assert sorted_rows(
        ranked.select(
            "incident_no", "incident_start", "incident_end", "place", "suspect"
        )
    ) == [
        (1, timestamp_at(0), timestamp_at(3950), 1, "Visa"),
        (1, timestamp_at(0), timestamp_at(3950), 2, "Card/payment"),
        (1, timestamp_at(0), timestamp_at(3950), 3, "Btc"),
        (2, timestamp_at(4251), timestamp_at(4300), 1, "Btc"),
    ]


def test_incidents_split_by_namespace_and_only_significant_faults_merge_with_service_incidents(
    spark,
):
    noise = [
        (
            "node",
            f"site-{n % 100}",
            "keeper",
            timestamp_at(n * 60),
            timestamp_at(n * 60),
            3.0,
        )
        for n in range(400)
    ]
    faults = [
        ("service", None, "Login/login", timestamp_at(3600), timestamp_at(7200), 30.0),
        ("node", "east", "east-1", timestamp_at(3590), timestamp_at(5000), 90.0),
        ("node", "west", "west-1", timestamp_at(9000), timestamp_at(9900), 90.0),
        ("node", "west", "west-2", timestamp_at(9500), timestamp_at(9500), 3.0),
        ("node", "north", "north-1", timestamp_at(9000), timestamp_at(9900), 90.0),
    ]
    ranked = rank_suspects(frame(spark, SIGNALS_SCHEMA, noise + faults), watched=DAY)
    incidents = defaultdict(list)
    for incident_no, _, suspect in sorted_rows(
        ranked.select("incident_no", "place", "suspect")
    ):
        incidents[incident_no].append(suspect)
    assert len(incidents) == len(noise) + 3
    assert [suspects for suspects in incidents.values() if suspects != ["keeper"]] == [
        ["east-1", "Login/login"],
        ["north-1"],
        ["west-1", "west-2"],
    ]


def test_injected_outage_ranks_above_isolated_spike(spark, flow_steps):
    healthy = [
        request("payment", n * 100, provider=("Visa", "Btc", None)[n % 3])
        for n in range(72)
    ]
    outage = [
        request("payment", 7200 + n, provider="Visa", status="Invalid")
        for n in range(12)
    ]
    noise = [
        request("login", 50, status="Invalid"),
        request("payment", 60, status=None),
        healthy[0],
    ]
    spike_series = series(
        "gauge",
        [*((n * 20, float(n % 3)) for n in range(30)), (610, 900.0), (630, None)],
    )
    requests = assemble_requests(records(spark, *healthy, *outage, *noise), flow_steps)
    causes = incident_root_causes(requests, flow_steps, samples(spark, spike_series))
    by_score = (
        causes.orderBy(F.desc("score"))
        .select("incident_no", "place", "suspect")
        .collect()
    )
    assert list(map(tuple, by_score)) == [
        (2, 1, "Visa"),
        (2, 2, "Card/payment"),
        (1, 1, ""),
    ]


def test_largest_outage_is_attributed_to_its_provider(spark, data_dir):
    outages = payments.provider_outages(spark, data_dir).select(
        "n_failed", "provider", "start_ts"
    )
    _, provider, outage_start = sorted_rows(outages)[-1]
    causes = health.incident_root_causes(spark, data_dir)
    ranked = sorted_rows(
        causes.select(
            "incident_start", "incident_end", "place", "suspect_kind", "suspect"
        )
    )
    assert {kind for *_, kind, _ in ranked} == {"service", "provider", "node"}
    assert provider in [
        suspect
        for start, end, rank, _, suspect in ranked
        if start <= outage_start <= end and rank <= 2
    ]
