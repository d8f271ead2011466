"""Tests for anomaly rule boundaries, isolation forest scoring and peer group clustering."""

from collections import defaultdict
from math import ceil
from random import Random
from statistics import median
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.models.isolation import isolation_scores
from spendlens.operators import anomaly_signals, spend_patterns
from spendlens.operators.anomaly_reports import find_anomalies
from spendlens.operators.anomaly_rules import (
    DetectionRules,
    classify_anomalies,
    classify_recent_days,
)
from spendlens.operators.anomaly_signals import (
    IsolationForestConfig,
    score_isolation,
    split_phases,
)
from spendlens.operators.series import daily_cost_series
from spendlens.queries import anomalies as queries
from spendlens.queries.defaults import TODAY
from spendlens.sources.schemas import ANOMALIES, PROJECT_COSTS
from tests.factories import make_daily_cost_rows, day, make_df, records, values


def points(**series):
    return daily_cost_series(
        make_df(
            PROJECT_COSTS,
            *[row for item in series.items() for row in make_daily_cost_rows(*item)],
        )
    )


def findings(rules=DetectionRules(), **series):
    return classify_recent_days(points(**series), TODAY, rules, forest=None).filter(
        "anomaly_type IS NOT NULL"
    )


def test_spike_severity_scales_with_excess_over_expected_cost():
    latest_costs = {"a": 500, "b": 240, "c": 150, "d": 110, "fall": 0}
    anomalies_df = findings(
        **{project_id: [100] * 8 + [cost] for project_id, cost in latest_costs.items()}
    )
    assert values(
        anomalies_df, "project_id", "expected_cost", "anomaly_type", "severity"
    ) == [
        ("a", 157.14, "spike", "critical"),
        ("b", 120.00, "spike", "high"),
        ("c", 107.14, "spike", "medium"),
        ("d", 101.43, "spike", "low"),
        ("fall", 85.71, "spike", "low"),
    ]


def test_label_drops_classifies_cost_decreases_as_drops():
    anomalies_df = findings(
        DetectionRules(label_drops=True), fall=[100] * 8 + [0], rise=[100] * 8 + [500]
    )
    assert values(anomalies_df, "project_id", "anomaly_type") == [
        ("fall", "drop"),
        ("rise", "spike"),
    ]


def test_trend_change_requires_slope_above_ten_and_training_data():
    history = [1, *[None] * 8]
    anomalies_df = findings(
        steep=[*history, 100, 111, 122],
        exact=[*history, 100.1, 110.1, 120.1],
        new=[100, 200],
    )
    assert values(
        anomalies_df, "project_id", "usage_date", "anomaly_type", "severity"
    ) == [
        ("steep", day(-1), "trend_change", "medium"),
        ("steep", day(0), "trend_change", "medium"),
    ]


def test_pattern_anomaly_takes_precedence_over_trend_with_score_based_severity(spark):
    signals_df = spark.sql(
        """SELECT explode(array(-0.51D, -0.5D, -0.3D, 0D)) AS anomaly_score, 'p' AS project_id, 11D AS slope,
                  current_date AS usage_date, 1.0 AS total_cost, 1.0 AS recent_total, 1 AS recent_size,
                  false AS is_spike"""
    )
    assert values(
        classify_anomalies(signals_df), "anomaly_score", "anomaly_type", "severity"
    ) == [
        (-0.51, "pattern_anomaly", "high"),
        (-0.5, "pattern_anomaly", "medium"),
        (-0.3, "pattern_anomaly", "low"),
        (0, "trend_change", "medium"),
    ]


def test_zscores_for_single_point_constant_and_short_series():
    series_df = points(
        lone=[5],
        flat=[33333333.33] * 7,
        short=[100] * 4 + [10_000],
        spike=[100] * 7 + [500],
    )
    today_df = anomaly_signals.compute_zscores(series_df).filter(
        f"usage_date = '{TODAY}'"
    )
    assert values(
        today_df, "project_id", "total_cost_zscore", "total_cost_anomaly"
    ) == [
        ("flat", 0, False),
        ("lone", None, False),
        ("short", pytest.approx(4 / 5**0.5), False),
        ("spike", pytest.approx(7 / 8**0.5), True),
    ]


def test_cost_equal_to_iqr_bound_is_not_an_outlier():
    training_costs = [10.1, 10.2, 10.3, 10.4, 10.5]
    recent_costs = [10.7, 10.71, 9.9, 9.89, *[None] * 4]
    outliers_df = anomaly_signals.find_iqr_outliers(
        split_phases(points(p=training_costs + recent_costs), TODAY)
    )
    assert values(outliers_df, "total_cost", "anomaly_type") == [
        (9.89, "drop"),
        (10.71, "spike"),
    ]


def test_find_anomalies_filters_by_project_severity_and_age():
    anomalies_df = make_df(
        ANOMALIES,
        {"anomaly_id": "wanted", "severity": "low", "usage_date": day(-9)},
        {"severity": "low", "usage_date": day(-10)},
        {"severity": "low", "project_id": "p' OR 'a' = 'a"},
        {"severity": "high"},
    )
    assert values(find_anomalies(anomalies_df, TODAY, 9, "p", "low"), "anomaly_id") == [
        "wanted"
    ]


def test_isolation_forest_flags_injected_outliers_but_not_inliers():
    rng = np.random.default_rng(0)
    series = {f"p{n}": [*rng.normal(100, 5, 29), 100, 400] for n in range(30)}
    scores_by_project = defaultdict(list)
    scored_df = score_isolation(split_phases(points(**series), TODAY))
    for project_id, _, score in values(
        scored_df, "project_id", "usage_date", "anomaly_score"
    ):
        scores_by_project[project_id].append(score)
    for scores in scores_by_project.values():
        training_scores, outlier_score = scores[:23], scores[-1]
        assert all(-1 < score < 1 for score in scores)
        assert sum(score < 0 for score in training_scores) <= ceil(
            0.1 * len(training_scores)
        )
        assert outlier_score < median(training_scores)
    # A point outside the training range follows the most extreme training point's path, so some outliers are missed.
    assert (
        sum(scores[-1] < 0 for scores in scores_by_project.values())
        > len(scores_by_project) / 2
    )
    assert all(scores[-2] > 0 for scores in scores_by_project.values())


def reference_path_length(
    point: list, sample: list, rng: Random, depth: int = 0
) -> float:
    """Return a point's path length in one random isolation tree (standard algorithm, maximum depth 5)."""
    feature_ranges = [(min(column), max(column)) for column in zip(*sample)]
    splittable_features = [
        feature
        for feature, (low, high) in enumerate(feature_ranges)
        if high - low > 1e-7
    ]
    if depth == 5 or not splittable_features:
        return (
            depth
            + 2 * sum(1 / n for n in range(1, len(sample)))
            - 2 * (len(sample) - 1) / len(sample)
        )
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(*feature_ranges[feature])
    child_sample = [
        other
        for other in sample
        if (other[feature] > threshold) == (point[feature] > threshold)
    ]
    return reference_path_length(point, child_sample, rng, depth + 1)


def test_isolation_scores_match_reference_implementation():
    rng = Random(0)
    phased_df = split_phases(
        points(p=[*(rng.gauss(100, 5) for _ in range(30)), 400]), TODAY
    )
    scaled_df = anomaly_signals.scale_features(phased_df)
    features = [
        row[1:]
        for row in values(scaled_df, "usage_date", *anomaly_signals.SCALED_FEATURES)
    ]
    depths = [
        np.mean([reference_path_length(point, features[:23], rng) for _ in range(1500)])
        for point in features
    ]
    raw_scores = 2 ** (-np.array(depths) / reference_path_length([0], [[0]] * 23, rng))
    scores = values(
        score_isolation(phased_df, IsolationForestConfig(trees=5000)),
        "usage_date",
        "anomaly_score",
    )
    assert [score for _, score in scores] == pytest.approx(
        np.quantile(raw_scores[:23], 0.9) - raw_scores, abs=0.015
    )


def test_isolation_scores_depend_on_seed_but_not_on_other_projects():
    costs = np.random.default_rng(1).normal(100, 5, 31).tolist()

    def compute_scores(config, **other_series):
        scored_df = score_isolation(
            split_phases(points(own=costs, **other_series), TODAY), config
        )
        return values(
            scored_df.filter("project_id = 'own'"), "usage_date", "anomaly_score"
        )

    baseline = compute_scores(IsolationForestConfig())
    assert baseline == compute_scores(
        IsolationForestConfig(),
        **{f"p{n}": [n + cost for cost in costs[::-1]] for n in range(12)},
    )
    assert baseline != compute_scores(IsolationForestConfig(seed=1))


def test_single_training_day_scores_zero_and_long_window_is_subsampled():
    series_df = points(
        lone=[5, *[None] * 8, 900], long=[100 + n % 5 for n in range(399)] + [900]
    )
    scored_df = score_isolation(split_phases(series_df, TODAY, train_days=400))
    single_day_row, (long_id, long_score) = values(
        scored_df.filter(f"usage_date = '{TODAY}'"), "project_id", "anomaly_score"
    )
    assert (
        single_day_row == ("lone", 0) and long_id == "long" and -1 < long_score < 0.05
    )


def test_peer_group_clustering_converges_and_is_deterministic(spark, sample_dir):
    rows, rerun_rows = (
        sorted(
            records(queries.spend_pattern_groups(spark, sample_dir)),
            key=lambda row: row["project_id"],
        )
        for _ in range(2)
    )
    profiles = np.array([row["profile"] for row in rows])
    labels = np.array([row["group_id"] for row in rows])
    centroids = np.array(
        [
            next(row["centre"] for row in rows if row["group_id"] == group_id)
            for group_id in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert rows == rerun_rows
    assert [row["distance"] for row in rows] == pytest.approx(distances.min(axis=1))
    assert centroids == pytest.approx(
        np.array([profiles[labels == n].mean(axis=0) for n in range(4)]), abs=1e-5
    )
    assert (distances.min(axis=1) ** 2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_peer_group_count_is_capped_at_distinct_profile_count(shapes):
    series = {
        f"p{shape}x{size}": [size * (1 + shape), *[size] * 6] * 2
        for shape in range(shapes)
        for size in (0.07, 3, 11)
    }
    clustered_df = spend_patterns.cluster_profiles(
        spend_patterns.weekday_profiles(points(**series), TODAY)
    )
    assert values(clustered_df, "group_id") == sorted([*range(shapes)] * 3)
    assert values(clustered_df, "distance") == pytest.approx(
        [0] * len(series), abs=1e-12
    )


def test_clustering_raises_when_every_attempt_has_an_empty_cluster(monkeypatch):
    stub_model = SimpleNamespace(
        clusterCenters=lambda: np.eye(2, 7),
        summary=SimpleNamespace(clusterSizes=[2, 0]),
    )
    monkeypatch.setattr(spend_patterns.KMeans, "fit", lambda *_: stub_model)
    with pytest.raises(RuntimeError, match="groups empty"):
        spend_patterns.cluster_profiles(
            spend_patterns.weekday_profiles(points(a=[1] * 14, b=range(14)), TODAY)
        )


def test_each_tree_uses_the_full_training_set(spark):
    def average_path_length(size: int) -> float:
        return 2 * sum(1 / n for n in range(1, size)) - 2 * (size - 1) / size

    # Each tree isolates the outlier at the first split and cannot split the 399 identical points.
    training_col = F.expr("array_repeat(0D, 399) || array(1D)")
    scores = (
        spark.range(1)
        .select(isolation_scores(training_col, F.array(F.lit(1.0)), 1, 20, 0.1, 0))
        .first()[0]
    )
    inlier_score, outlier_score = (
        2 ** -(depth / average_path_length(400))
        for depth in (1 + average_path_length(399), 1)
    )
    assert scores[-1] == pytest.approx(inlier_score - outlier_score)
