"""Anomaly signals per project-day, computed from the output of ``series.daily_cost_series``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days
from spendlens.functions.statistics import rolling_mean, trailing_slope
from spendlens.models.isolation import isolation_scores
from spendlens.operators.frames import repartition_across_cores

# Isolation forest features. The weekday is cyclically encoded (Monday = 0) so that Sunday and Monday are adjacent.
FEATURES = {
    "total": "CAST(total_cost AS DOUBLE)",
    "dbu": "CAST(dbu_cost AS DOUBLE)",
    "infra": "CAST(infra_cost AS DOUBLE)",
    "share": "CAST(dbu_cost AS DOUBLE) / (CAST(total_cost AS DOUBLE) + 1e-8)",
    "sin": "sin(2 * pi() * weekday(usage_date) / 7)",
    "cos": "cos(2 * pi() * weekday(usage_date) / 7)",
}
SCALED_FEATURES = [f"{name}_scaled" for name in FEATURES]
_COST_COLUMNS = ("total_cost", "dbu_cost", "infra_cost")


@dataclass(frozen=True)
class IsolationForestConfig:
    """Isolation forest hyperparameters. ``contamination`` is the expected outlier fraction of the training data."""

    trees: int = 100
    contamination: float = 0.1
    seed: int = 42


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a per-project window of up to ``num_rows`` rows ending at the current row, ignoring date gaps."""
    return (
        Window.partitionBy("project_id")
        .orderBy("usage_date")
        .rowsBetween(1 - num_rows, 0)
    )


def point_number() -> Column:
    return F.expr("row_number() OVER (PARTITION BY project_id ORDER BY usage_date)")


def split_phases(
    daily_costs: DataFrame, as_of: date, train_days: int = 30, detect_days: int = 7
) -> DataFrame:
    """Label recent rows 'detect' and earlier rows 'train', keeping only projects that have both."""
    phase = F.when(
        date_in_last_days("usage_date", as_of, detect_days), "detect"
    ).otherwise("train")
    project_window = Window.partitionBy("project_id")
    return (
        repartition_across_cores(
            daily_costs.filter(date_in_last_days("usage_date", as_of, train_days)),
            "project_id",
        )
        .withColumn("phase", phase)
        .withColumn(
            "has_both",
            F.min("phase").over(project_window) != F.max("phase").over(project_window),
        )
        .filter("has_both")
        .drop("has_both")
    )


def scale_features(phased_costs: DataFrame) -> DataFrame:
    """Add features standardised on each project's training data. Constant features are only centred."""

    def standardise(feature_sql: str) -> str:
        over_training = (
            f"(IF(phase = 'train', {feature_sql}, NULL)) OVER (PARTITION BY project_id)"
        )
        mean = f"avg{over_training}"
        stddev = f"stddev_pop{over_training}"
        return f"({feature_sql} - {mean}) / IF({stddev} < 1e-9, 1, {stddev})"

    return phased_costs.selectExpr(
        "*", *[f"{standardise(sql)} AS {name}_scaled" for name, sql in FEATURES.items()]
    )


def score_isolation(
    phased_costs: DataFrame, forest: IsolationForestConfig = IsolationForestConfig()
) -> DataFrame:
    """Fit an isolation forest on each project's training data and score all of the project's days.

    Adds ``anomaly_score`` (negative for outliers) and ``anomaly_prediction`` (-1 for outliers, otherwise 1).
    The score is null for projects whose model could not be fitted.
    """
    feature_cols = ", ".join(SCALED_FEATURES)
    passthrough_cols = ", ".join(
        name
        for name in phased_costs.columns
        if name not in ("project_id", "usage_date")
    )
    day_struct = (
        f"struct(usage_date, {passthrough_cols}, array({feature_cols}) AS features)"
    )
    series = (
        scale_features(phased_costs)
        .groupBy("project_id")
        .agg(F.expr(f"sort_array(collect_list({day_struct})) AS days"))
    )
    train_features, detect_features = (
        F.expr(f"flatten(filter(days, day -> day.phase = '{phase}').features)")
        for phase in ("train", "detect")
    )
    scores = isolation_scores(
        train_features,
        detect_features,
        len(FEATURES),
        forest.trees,
        forest.contamination,
        forest.seed,
    )
    return (
        series.withColumn("anomaly_score", scores)
        .selectExpr(
            "project_id",
            "inline(arrays_zip(days, coalesce(anomaly_score, array()))) AS (day, anomaly_score)",
        )
        .selectExpr(
            "project_id",
            "day.*",
            "anomaly_score",
            "IF(anomaly_score < 0, -1, 1) AS anomaly_prediction",
        )
        .drop("features")
    )


def compute_zscores(daily_costs: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Compute absolute z-scores per project using the sample standard deviation, and flag those above ``threshold``."""

    def zscore_sql(cost_col: str) -> str:
        # Subtracting the minimum is exact in decimal arithmetic, so constant costs score exactly 0 at any magnitude.
        over_project = f"(above_{cost_col}) OVER (PARTITION BY project_id)"
        return f"abs(above_{cost_col} - avg{over_project}) / (stddev_samp{over_project} + 1e-8) AS {cost_col}_zscore"

    offsets_from_min = [
        f"CAST({cost} - min({cost}) OVER (PARTITION BY project_id) AS DOUBLE) AS above_{cost}"
        for cost in _COST_COLUMNS
    ]
    anomaly_flags = [
        f"coalesce({cost}_zscore > {threshold}, false) AS {cost}_anomaly"
        for cost in _COST_COLUMNS
    ]
    return (
        daily_costs.selectExpr("project_id", "usage_date", *offsets_from_min)
        .selectExpr("project_id", "usage_date", *map(zscore_sql, _COST_COLUMNS))
        .selectExpr("*", *anomaly_flags)
    )


def compute_baselines(daily_costs: DataFrame) -> DataFrame:
    """Compute expected costs as 7-row and 30-row rolling means, and the trend as the 7-row slope."""
    return daily_costs.withColumn("position", point_number()).select(
        "project_id",
        "usage_date",
        "total_cost",
        rolling_mean("total_cost", trailing_window(7)).alias("expected_cost_7d"),
        rolling_mean("total_cost", trailing_window(30)).alias("expected_cost_30d"),
        trailing_slope("total_cost", "position", trailing_window(7)).alias(
            "cost_trend"
        ),
    )


def find_iqr_outliers(
    phased_costs: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return detection days more than ``iqr_multiplier`` interquartile ranges outside the training quartiles."""
    # Quartiles of whole cents are exact in floating point, so a cost exactly on an IQR bound is never flagged.
    quartiles = "percentile(IF(phase = 'train', cents, NULL), array(0.25, 0.75)) OVER (PARTITION BY project_id)"
    return (
        phased_costs.selectExpr("*", "CAST(100 * total_cost AS DOUBLE) AS cents")
        .selectExpr("*", f"{quartiles} AS quartiles")
        .selectExpr("*", "quartiles[0] AS low", "quartiles[1] AS high")
        .filter(
            f"phase = 'detect' AND greatest(cents - high, low - cents) > {iqr_multiplier} * (high - low)"
        )
        .selectExpr(
            "project_id",
            "usage_date",
            "total_cost",
            "low / 100 AS q1",
            "high / 100 AS q3",
            "IF(cents > high, 'spike', 'drop') AS anomaly_type",
        )
    )
