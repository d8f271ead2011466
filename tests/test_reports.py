"""Check reports against hand-calculated results on small datasets covering nulls, ties and boundary values."""

from datetime import date

from pytest import approx

from spendlens.operators import (
    anomaly_reports,
    cost_reports,
    forecast_reports,
    runs,
    savings,
    validation,
    visibility,
)
from spendlens.operators.anomaly_rules import replay_rules
from spendlens.operators.anomaly_signals import compute_baselines
from spendlens.operators.extraction import sum_charges
from spendlens.operators.series import daily_cost_series
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import schemas
from tests.factories import ago, make_daily_cost_rows, day, make_df, values


def table(spec, columns: str, *rows: tuple):
    return make_df(
        spec, *[dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def series(*totals: float | None):
    return make_df(schemas.PROJECT_COSTS, *make_daily_cost_rows("p", totals))


def make_user_permissions():
    return table(
        schemas.USER_PERMISSIONS,
        "user_id project_id permission_level is_active",
        *[("ann", "p", "read", True)] * 2,
        ("root", None, "admin", True),
        ("left", "p", "admin", False),
        ("cased", "q", "Admin", True),
    )


def test_project_summary_aggregates_by_day_and_excludes_null_costs_from_average():
    cost_rows = [
        ("p", day(-8), "a", 99),
        ("p", day(-7), "a", 4),
        ("p", day(-7), "b", 6),
        ("p", day(0), None, 30),
    ]
    cost_rows += [("p", day(1), "a", None), ("q", day(0), "a", 0)]
    costs = table(
        schemas.PROJECT_COSTS, "project_id usage_date cluster_id total_cost", *cost_rows
    )
    anomalies = table(
        schemas.ANOMALIES,
        "status severity",
        ("open", "high"),
        ("open", None),
        ("resolved", "high"),
    )
    forecasts = table(
        schemas.FORECASTS,
        "forecast_date predicted_cost",
        (day(7), 25),
        (day(8), 99),
        (day(0), None),
    )
    summary = cost_reports.project_summary(costs, anomalies, forecasts, TODAY)
    columns = "project_id days_with_data avg_daily_cost active_clusters anomaly_count high_severity_anomalies"
    assert values(
        summary, *columns.split(), "forecasted_change_pct", "cost_volatility_pct"
    ) == [
        ("p", 3, 20, 2, 2, 1, 25, approx(100 * 200**0.5 / 20)),
        ("q", 1, 0, 1, 0, 0, None, 0),
    ]


def test_regional_analysis_counts_distinct_values_and_averages_non_null_project_days():
    costs = table(
        schemas.PROJECT_COSTS,
        "region project_id usage_date cluster_id compute_type total_cost",
        ("north", "p", day(-7), "a", "Jobs", 1),
        ("north", "p", day(-7), "b", "Jobs", 2),
        ("north", "p", day(57), "a", None, 3),
        ("north", "q", day(-7), None, "SQL", 6),
        ("north", "q", day(0), "a", "SQL", None),
        (None, "p", day(0), None, None, None),
    )
    columns = "region project_count total_cost_7d avg_daily_cost_per_project total_clusters compute_types_used"
    assert values(
        cost_reports.regional_analysis(costs, TODAY),
        *columns.split(),
        "last_activity_date",
    ) == [
        (None, 1, None, None, 0, 0, day(0)),
        ("north", 2, 12, 4, 2, 2, day(57)),
    ]


def test_cost_trends_use_row_based_windows_within_date_range():
    trends = cost_reports.cost_trends(series(99, 10, *[None] * 29, 20), TODAY)
    assert values(
        trends, "usage_date", "prev_day_cost", "week_ago_cost", "rolling_7day_avg"
    ) == [
        (day(-30), None, None, 10),
        (day(0), 10, None, 15),
    ]


def test_change_pct_requires_positive_previous_cost_and_today_has_actual_and_forecast_rows():
    forecasts = table(
        schemas.FORECASTS,
        "forecast_date predicted_cost",
        (day(-1), 1),
        (day(0), 2),
        (day(8), 3),
    )
    trends = cost_reports.trends_with_forecast(series(0, 10, 15), forecasts, TODAY)
    assert values(
        trends, "usage_date", "data_type", "total_cost", "day_over_day_change_pct"
    ) == [
        (day(-2), "actual", 0, None),
        (day(-1), "actual", 10, None),
        (day(0), "actual", 15, 50),
        (day(0), "forecast", 2, None),
    ]


def test_chargeback_keeps_untagged_spend_and_returns_null_shares_for_zero_monthly_total():
    august = date(2025, 8, 1)
    september = date(2025, 9, 1)
    cost_rows = [
        (day(-30), "a", 5),
        (day(-30), "b", -5),
        (day(-29), None, 10),
        (day(0), "a", 30),
        (day(0), "b", None),
    ]
    chargeback = cost_reports.monthly_chargeback(
        table(schemas.PROJECT_COSTS, "usage_date team total_cost", *cost_rows)
    )
    assert values(chargeback, "cost_month", "team", "share_pct") == [
        *[(august, "a", None), (august, "b", None)],
        *[(september, None, 25), (september, "a", 75), (september, "b", None)],
    ]


def test_baselines_use_row_based_windows():
    baselines = compute_baselines(daily_cost_series(series(80, None, *[10] * 7)))
    rows = values(
        baselines, "usage_date", "expected_cost_7d", "expected_cost_30d", "cost_trend"
    )
    assert [rows[0], rows[1], rows[-1]] == [
        (day(-8), 80, 80, None),
        (day(-6), 45, 45, -70),
        (day(0), 10, 18.75, 0),
    ]


def test_replay_rules_require_minimum_history_and_slope_strictly_above_ten():
    spend = {
        "spike": [100] * 8 + [800],
        "young": [100] * 7 + [800],
        "ten": range(0, 90, 10),
        "steep": range(0, 99, 11),
    }
    costs = make_df(
        schemas.PROJECT_COSTS,
        *[
            row
            for name, totals in spend.items()
            for row in make_daily_cost_rows(name, totals)
        ],
    )
    assert values(
        replay_rules(daily_cost_series(costs)),
        "project_id",
        "expected_cost",
        "anomaly_type",
        "severity",
    ) == [
        ("spike", 200, "spike", "critical"),
        ("steep", 55, "trend_change", "medium"),
    ]


def test_anomalies_join_highest_cost_row_and_open_anomalies_drop_unmatched():
    rows = [
        ("east", "Jobs", 4),
        ("east", "Jobs", 4),
        ("north", "SQL", 5),
        ("west", None, 5),
        ("zone", "SQL", None),
    ]
    costs = table(schemas.PROJECT_COSTS, "region compute_type total_cost", *rows)
    anomalies = table(
        schemas.ANOMALIES,
        "anomaly_id usage_date status severity actual_cost expected_cost",
        ("a", day(0), "open", "critical", 15, 10),
        ("b", day(0), "Open", "HIGH", 15, 0),
        ("c", day(-30), "open", "low", None, 10),
        ("d", day(-31), "open", "low", 1, 1),
    )
    details = anomaly_reports.anomaly_details(anomalies, costs, TODAY)
    assert values(
        details,
        "anomaly_id",
        "region",
        "compute_type",
        "cost_deviation_pct",
        "severity_score",
    ) == [
        ("a", "west", None, 50, 4),
        ("b", "west", None, None, 0),
        ("c", None, None, None, 1),
    ]
    assert values(
        anomaly_reports.open_anomalies(anomalies, costs, TODAY), "anomaly_id", "region"
    ) == [("a", "west")]


def test_forecast_errors_cover_completed_days_and_return_null_percentage_for_zero_actual():
    predictions = [
        (day(-8), "a", 1),
        (day(-7), "a", 15),
        (day(-7), None, None),
        (day(-2), "a", 1),
        (day(-1), "b", 3),
    ]
    forecasts = table(
        schemas.FORECASTS,
        "forecast_date model_version predicted_cost",
        *predictions,
        (day(0), "a", 1),
    )
    errors = forecast_reports.forecast_errors(
        forecasts, series(9, 20, *[None] * 5, 0, 9), TODAY
    )
    accuracy = forecast_reports.forecast_accuracy(errors)
    assert values(accuracy, "forecast_date", "absolute_error", "percentage_error") == [
        (day(-7), None, None),
        (day(-7), 5, 25),
        (day(-1), 3, None),
    ]
    assert values(forecast_reports.overall_accuracy(errors)) == [(3, 4, 25)]
    by_model = forecast_reports.overall_accuracy(errors, "model_version")
    assert values(by_model) == [
        (None, 1, None, None),
        ("a", 1, 5, 25),
        ("b", 1, 3, None),
    ]


def test_blend_uses_latest_prediction_per_model_and_breaks_ties_by_highest_id():
    forecasts = table(
        schemas.FORECASTS,
        "model_version created_at predicted_cost confidence_lower",
        *[("a", ago(hours=2), 99, 99), ("a", ago(hours=1), 10, 8), ("a", NOW, None, 1)],
        *[(None, NOW, 99, 99), (None, NOW, 20, None)],
    )
    blend = forecast_reports.blend_stored_models(forecasts)
    assert values(blend, "model_count", "predicted_cost", "confidence_lower") == [
        (2, 15, 8)
    ]


def test_forecast_breaches_use_latest_forecast_and_exclusive_threshold():
    forecasts = table(
        schemas.FORECASTS,
        "project_id forecast_date created_at predicted_cost",
        *[
            ("p", day(0), ago(hours=1), 5000),
            ("p", day(0), NOW, 1000),
            ("p", day(7), NOW, 1000.01),
        ],
        *[("p", day(8), NOW, 5000), ("q", day(1), NOW, 2000)],
    )
    assert values(
        forecast_reports.find_forecast_breaches(forecasts, series(1000, 5000), TODAY)
    ) == [
        ("p", 1, day(7), 1000.01, 1000, False),
        ("q", 1, day(1), 2000, None, False),
    ]


def test_sla_compliance_accepts_values_at_thresholds_and_null_durations():
    on_target = [
        (NOW, "failed", "broke", 900),
        (NOW, "success", None, 0),
        (NOW, "success", None, 0),
    ]
    on_target += [(NOW, "success", None, 300)] * 17
    others = [
        (ago(days=1), "success", None, None),
        (ago(days=2), "partial", "", 900.01),
        (ago(days=31), None, "", 999),
    ]
    logs = table(
        schemas.RUN_LOGS,
        "start_time status error_message execution_time_seconds",
        *on_target,
        *others,
    )
    assert values(runs.sla_compliance(logs, TODAY)) == [
        ("load", 3, 1, 1, 1, 1, 2, approx(200 / 3))
    ]


def test_realized_savings_exclude_implementation_date_and_require_costs_before_and_after():
    recommendations = table(
        schemas.RECOMMENDATIONS,
        "project_id status implemented_at",
        *[
            ("p", "implemented", ago(days=8)),
            ("q", "implemented", NOW),
            ("p", "implemented", None),
            ("p", None, NOW),
        ],
    )
    costs = series(999, 30, *[None] * 5, 10, 999, *[None] * 6, 5, 999)
    columns = "project_id days_before avg_cost_before days_after realized_daily_savings"
    realized = savings.realized_savings(recommendations, costs)
    assert values(realized, *columns.split()) == [
        ("p", 2, 20, 1, 15),
        ("q", 0, None, 0, None),
    ]
    assert savings.realized_savings(recommendations.limit(0), costs).isEmpty()


def test_visible_row_counts_deduplicate_grants_and_require_active_lowercase_admin_for_full_access():
    tables = {
        "costs": table(schemas.PROJECT_COSTS, "project_id", *zip("ppr")),
        "none": make_df(schemas.ANOMALIES),
    }
    row_counts = visibility.count_visible_rows(tables, make_user_permissions())
    assert values(
        row_counts.filter("status = 'ACTIVE'"), "user_id", "table_name", "visible_rows"
    ) == [
        ("ann", "costs", 2),
        ("root", "costs", 3),
    ]
    assert row_counts.count() == 8


def test_urgent_digest_selects_largest_excess_cost_and_breaks_ties_by_highest_id():
    anomalies = table(
        schemas.ANOMALIES,
        "anomaly_id project_id status severity actual_cost expected_cost",
        *[
            ("a", "p", "open", "high", 8, 3),
            ("b", "p", "open", "critical", 6, 1),
            ("c", "p", "open", "high", None, 1),
        ],
        *[
            ("d", "r", "open", "high", 9, 0),
            ("e", "p", "open", "medium", 99, 0),
            ("f", "p", "resolved", "high", 99, 0),
        ],
    )
    assert values(
        visibility.urgent_digest(anomalies, make_user_permissions(), TODAY)
    ) == [
        ("ann", 3, 1, 1, 10, "b"),
        ("root", 4, 1, 2, 19, "d"),
    ]


def test_unauthorized_access_distinguishes_revoked_from_missing_grants():
    events = [(user, "p", NOW) for user in ("ann", "root", "left", "cased")]
    events += [
        ("ann", None, NOW),
        ("ann", "q", ago(days=30, hours=23)),
        ("ann", "q", ago(days=30, hours=23.01)),
    ]
    audit_logs = table(schemas.AUDIT_LOGS, "user_id resource_id accessed_at", *events)
    unauthorized = visibility.find_unauthorized_access(
        audit_logs, make_user_permissions(), TODAY
    )
    assert values(
        unauthorized, "user_id", "project_id", "access_count", "had_grant"
    ) == [
        ("ann", "q", 1, False),
        ("cased", "p", 1, False),
        ("left", "p", 1, True),
    ]


def test_attribution_gaps_count_each_record_once_under_first_failed_check():
    rates = [
        ("w", True, -1),
        ("w", True, 1),
        ("unpriced", True, None),
        ("closed", None, 1),
    ]
    config = table(
        schemas.WORKSPACE_CONFIG, "workspace_id is_active dbu_rate_jobs", *rates
    )
    tagged = {"ProjectID": ""}
    usage = [
        ("w", tagged, 0),
        ("w", tagged, 2),
        ("w", tagged, None),
        ("w", {"projectid": "p"}, -1),
    ]
    usage += [("unpriced", tagged, 1), ("closed", tagged, -1), (None, None, 1)]
    gaps = validation.attribution_gaps(
        table(schemas.BILLING_USAGE, "workspace_id tags usage_quantity", *usage), config
    )
    assert values(
        gaps, "workspace_id", "outcome", "record_count", "usage_quantity"
    ) == [
        (None, "untagged", 1, 1),
        ("closed", "inactive_workspace", 1, -1),
        ("unpriced", "rejected", 1, 1),
        *[("w", "rejected", 1, None), ("w", "untagged", 1, -1), ("w", "valid", 2, 2)],
    ]


def test_charge_gaps_validate_net_charges_and_check_unparseable_dates_first():
    today, untagged = str(TODAY), {"vendor": VENDOR}
    tagged = untagged | {"ProjectID": "p"}
    charges = [
        (today, "even", tagged, 3),
        (f"{today}T23:00", "even", tagged, -3),
        (today, "credit", tagged, -1),
    ]
    charges += [
        (today, "blank", tagged, None),
        (today, "stray", untagged, -2),
        ("2025-09-31", "stray", untagged, 4),
    ]
    net_charges = sum_charges(
        table(schemas.INFRA_CHARGES, "usage_time resource_id tags cost", *charges),
        VENDOR,
    )
    assert values(validation.charge_gaps(net_charges)) == [
        (None, "unreadable_day", 1, 4),
        *[(TODAY, "negative_cost", 1, -1), (TODAY, "null_cost", 1, None)],
        *[(TODAY, "null_project", 1, -2), (TODAY, "valid", 1, 0)],
    ]
