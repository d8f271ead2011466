"""Check query plan properties that only matter at data volumes too large to test directly."""

import re
from types import SimpleNamespace

import pytest

from spendlens.operators.skew import (
    LargeGroups,
    SmallGroups,
    broadcast_if_small,
    join_summary,
)
from spendlens.queries.index import all_queries
from spendlens.session import get_shared_folder, using_settings
from tests.factories import values

# Disable automatic broadcast joins and lower the skew thresholds so a few megabytes exceed them.
_LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_summary_uses_skew_join_for_hot_key(spark, capsys, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 500)) AS project_id"
    )
    with using_settings(spark, _LARGE_SCALE_CONF):
        joined = join_summary(df, df.groupBy("project_id").count(), ["project_id"], how)
        joined.toArrow()
        joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, capsys, max_bytes, join
):
    rates = spark.range(3).selectExpr("id", "repeat('x', 1000) AS region")
    with using_settings(spark, _LARGE_SCALE_CONF):
        spark.range(10).join(broadcast_if_small(rates, max_bytes), "id").explain()
    assert join in capsys.readouterr().out


def test_large_group_positions_match_window_implementation(spark):
    df = spark.range(5000).selectExpr(
        "id * 7919 % 5000 AS value", "nullif(least(id % 9, 3), 0) AS key"
    )
    with using_settings(
        spark,
        _LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        actual = values(LargeGroups(["key"]).with_position(df, ["value"]))
    assert actual == values(SmallGroups(["key"]).with_position(df, ["value"]))


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("compute_breakdown", "GreaterThanOrEqual(usage_date,2025-09-23)", "team"),
        (
            "anomaly_isolation_scores",
            "GreaterThanOrEqual(usage_date,2025-08-31)",
            "cluster_id",
        ),
        (
            "seasonal_trend_forecast",
            "GreaterThanOrEqual(usage_date,2025-08-01)",
            "dbu_cost",
        ),
        ("forecast_accuracy", "LessThanOrEqual(usage_date,2025-09-29)", "infra_cost"),
        ("suspicious_activity", "GreaterThanOrEqual(accessed_at,", "user_agent"),
        ("realized_savings", "GreaterThanOrEqual(usage_date,", "cluster_id"),
        ("run_health", "GreaterThanOrEqual(start_time,", "log_id"),
    ],
)
def test_scan_applies_date_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, name, pushed, unread
):
    all_queries()[name](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_isolation_scores",
        "seasonal_trend_forecast",
        "arima_forecast",
        "forecast_backtest",
    ],
)
def test_models_use_one_arrow_udf_pass_and_two_shuffles(
    spark, sample_dir, capsys, name
):
    all_queries()[name](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 2)


@pytest.mark.parametrize(
    "name",
    [
        "project_daily_costs",
        "cost_trends_with_forecast",
        "anomaly_details",
        "open_anomalies",
        "compute_breakdown",
        "regional_analysis",
        "monthly_security_report",
        "team_monthly_chargeback",
    ],
)
def test_fact_table_is_scanned_once_and_hash_aggregated_before_sort_or_expand(
    spark, sample_dir, capsys, name
):
    all_queries()[name](spark, sample_dir).explain()
    plan_above_scan, _ = re.split(
        r"FileScan parquet \[[^]]*(?:total_cost|accessed_at)", capsys.readouterr().out
    )
    assert (
        re.findall(r"HashAggregate|SortAggregate|Expand", plan_above_scan)[-1]
        == "HashAggregate"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
