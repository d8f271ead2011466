"""Tests comparing sketch-based estimates with exact values, including inputs large enough to force approximation."""

import pytest

from spendlens.operators import estimates
from spendlens.sources.schemas import PROJECT_COSTS
from tests.factories import day, make_df, values


def test_low_cardinality_footprint_is_exact_and_counts_empty_strings_but_not_nulls():
    costs_df = make_df(
        PROJECT_COSTS,
        {"project_id": "", "cluster_id": None, "total_cost": 1},
        {"project_id": "", "cluster_id": "", "usage_date": day(-7)},
        {"usage_date": day(-7)},
    )
    assert values(estimates.regional_footprint(costs_df)) == [
        ("north", None, 1, 2, 2),
        ("north", day(-8), None, 2, 2),
        ("north", day(-1), 1, 1, 0),
    ]


def test_high_cardinality_footprint_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    costs_df = spark.range(120_000).selectExpr(
        "'north' AS region",
        "DATE'2025-09-01' + int(id % 14) AS usage_date",
        "string(id DIV 14) AS project_id",
        "string(id) AS cluster_id",
        "0.0 AS total_cost",
    )
    footprint = values(estimates.regional_footprint(costs_df))
    assert [row[4] for row in footprint] == pytest.approx(
        [120_000, 60_000, 60_000], rel=0.03
    )
    assert footprint == values(
        estimates.regional_footprint(costs_df.union(costs_df).repartition(5))
    )


def test_rolling_active_users_spans_30_calendar_days_and_omits_days_without_events(
    spark,
):
    audit_df = spark.range(90_000).selectExpr(
        "string(id) AS user_id",
        "timestamp_seconds(86400 * array(0, 29, 30)[int(id % 3)]) AS accessed_at",
    )
    rows = values(estimates.rolling_active_users(audit_df))
    assert [row[1] for row in rows] == [30_000] * 3
    assert [row[2] for row in rows] == pytest.approx([30_000] * 3, rel=0.03)
    assert [row[3] for row in rows] == pytest.approx([30_000, 60_000, 60_000], rel=0.03)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark):
    logs_df = spark.range(100_000).selectExpr(
        "'load' AS pipeline_name",
        "CAST((id * 7919 % 100000 + 1) / 4 AS DECIMAL(10,2)) AS execution_time_seconds",
    )
    ((_, run_count, *percentiles),) = values(estimates.run_time_percentiles(logs_df))
    ranks = [4 * duration for duration in percentiles]
    assert run_count == 100_000 and all(rank.is_integer() for rank in ranks)
    assert ranks == pytest.approx([50_000, 95_000, 99_000], abs=50)
