"""Rules that classify anomaly signals by type and severity and generate a description."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions.dates import timestamp_lit
from spendlens.functions.ids import stable_id
from spendlens.functions.money import MONEY
from spendlens.functions.statistics import Moments, trailing_slope
from spendlens.operators.anomaly_signals import (
    IsolationForestConfig,
    trailing_window,
    point_number,
    score_isolation,
    split_phases,
)
from spendlens.operators.costs import PROJECT_DAY

_RECENT_POINTS = 7
# (threshold, severity) pairs for spikes more than the threshold percentage above the expected cost.
SPIKE_SEVERITIES = ((100, "critical"), (50, "high"), (25, "medium"))
# (threshold, severity) pairs for pattern anomalies with an isolation forest score below the threshold.
PATTERN_SEVERITIES = ((-0.5, "high"), (-0.3, "medium"))


@dataclass(frozen=True)
class DetectionRules:
    """Thresholds and window sizes for anomaly detection.

    Attributes:
        deviations: a cost more than this many standard deviations from the detection window's mean is a 'spike'.
        slope: a recent trend whose absolute slope per data point exceeds this is a 'trend_change'.
        label_drops: whether to label a spike below the expected cost as a 'drop'.
        train_days, detect_days: lookback of the training and detection windows, in days.
    """

    deviations: float = 2
    slope: float = 10
    label_drops: bool = False
    train_days: int = 30
    detect_days: int = 7


def classify_recent_days(
    daily_costs: DataFrame,
    as_of: date,
    rules: DetectionRules = DetectionRules(),
    forest: IsolationForestConfig | None = IsolationForestConfig(),
) -> DataFrame:
    """Score and classify every day in the detection window; type and severity are null on normal days.

    Projects without training data are skipped. If ``forest`` is None, only spikes and trend changes are detected.
    """
    phased_costs = split_phases(daily_costs, as_of, rules.train_days, rules.detect_days)
    scored = (
        score_isolation(phased_costs, forest)
        if forest
        else _add_null_score(phased_costs)
    )
    detection_stats = Moments.of("total_cost", Window.partitionBy("project_id"))
    recent_window = trailing_window(_RECENT_POINTS)
    signals = {
        "is_spike": detection_stats.is_beyond(F.col("total_cost"), rules.deviations),
        "recent_size": F.count("*").over(recent_window),
        "recent_total": F.sum("total_cost").over(recent_window),
        "slope": trailing_slope("total_cost", "position", recent_window),
    }
    return classify_anomalies(
        scored.filter("phase = 'detect'")
        .withColumn("position", point_number())
        .withColumns(signals),
        rules,
    )


def replay_rules(
    daily_costs: DataFrame, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Backtest the rules: return the spikes and trend changes each daily run would have detected for its run date."""
    project_window = Window.partitionBy("project_id").orderBy("day_number")
    detection_window = project_window.rangeBetween(-rules.detect_days, 0)
    training_window = project_window.rangeBetween(
        -rules.train_days, -rules.detect_days - 1
    )
    recent_window = project_window.rowsBetween(1 - _RECENT_POINTS, 0)
    detection_stats = Moments.of("total_cost", detection_window)

    def aggregate_recent_rows(agg_fn: Callable[[WindowSpec], Column]) -> Column:
        """Aggregate over the last seven rows, or over the detection window if it has fewer."""
        return F.when(
            detection_stats.size >= _RECENT_POINTS, agg_fn(recent_window)
        ).otherwise(agg_fn(detection_window))

    signals = {
        "is_trained": F.count("*").over(training_window) > 0,
        "is_spike": detection_stats.is_beyond(F.col("total_cost"), rules.deviations),
        "recent_size": F.least(detection_stats.size, F.lit(_RECENT_POINTS)),
        "recent_total": aggregate_recent_rows(F.sum("total_cost").over),
        "slope": aggregate_recent_rows(
            partial(trailing_slope, "total_cost", "position")
        ),
    }
    with_signals = (
        _add_null_score(daily_costs)
        .withColumn("day_number", F.unix_date("usage_date"))
        .withColumn("position", F.row_number().over(project_window))
        .withColumns(signals)
        .filter("is_trained")
    )
    return (
        classify_anomalies(with_signals, rules)
        .filter("anomaly_type IS NOT NULL")
        .drop("anomaly_score")
    )


def classify_anomalies(
    signals: DataFrame, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Classify each day by the first matching rule: spike, pattern anomaly, trend change, or none.

    The expected cost is supplied as ``recent_total`` and ``recent_size`` so that thresholds are never compared
    against a rounded mean. The other input signals are ``is_spike``, ``anomaly_score`` and ``slope``.
    """
    spike_severity_cases = " ".join(
        f"WHEN recent_total > 0 AND 100 * excess > {threshold_pct} * recent_total THEN '{severity}'"
        for threshold_pct, severity in SPIKE_SEVERITIES
    )
    pattern_severity_cases = " ".join(
        f"WHEN anomaly_score < {threshold} THEN '{severity}'"
        for threshold, severity in PATTERN_SEVERITIES
    )
    classified = signals.selectExpr(
        "*",
        "recent_size * total_cost - recent_total AS excess",
        f"CAST(recent_total / recent_size AS {MONEY}) AS expected_cost",
        f"""CASE WHEN is_spike THEN IF({rules.label_drops} AND excess < 0, 'drop', 'spike')
                 WHEN anomaly_score < 0 THEN 'pattern_anomaly'
                 WHEN abs(slope) > {rules.slope} THEN 'trend_change' END AS anomaly_type""",
    )
    return classified.selectExpr(
        *PROJECT_DAY,
        "total_cost AS actual_cost",
        "expected_cost",
        "anomaly_score",
        "anomaly_type",
        f"""CASE WHEN is_spike THEN CASE {spike_severity_cases} ELSE 'low' END
                 WHEN anomaly_type = 'pattern_anomaly' THEN CASE {pattern_severity_cases} ELSE 'low' END
                 WHEN anomaly_type = 'trend_change' THEN 'medium' END AS severity""",
        """CASE WHEN is_spike
                THEN format_string('The day cost %s where about %s was expected.', total_cost, expected_cost)
                WHEN anomaly_type = 'pattern_anomaly'
                THEN format_string('The mix of costs is unlike the weeks before (score %.3f).', anomaly_score)
                WHEN anomaly_type = 'trend_change'
                THEN format_string('Daily cost is moving by %+.2f from one day to the next.', slope)
           END AS description""",
    )


def to_findings(classified: DataFrame, now: datetime) -> DataFrame:
    """Convert anomalous days to open records for the anomalies table, with a deterministic ID per project-day."""
    return classified.filter("anomaly_type IS NOT NULL").withColumns(
        {
            "anomaly_id": stable_id(*PROJECT_DAY),
            "anomaly_score": F.expr("CAST(coalesce(anomaly_score, 0) AS DECIMAL(5,4))"),
            "detected_at": timestamp_lit(now),
            "status": F.lit("open"),
        }
    )


def _add_null_score(daily_costs: DataFrame) -> DataFrame:
    return daily_costs.selectExpr("*", "CAST(NULL AS DOUBLE) AS anomaly_score")
