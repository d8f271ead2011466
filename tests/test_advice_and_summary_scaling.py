"""Tests that cost summaries and savings recommendations are cheap per row, run in parallel, and stay exact."""

from decimal import Decimal
from functools import partial

import pytest

from spendlens.functions.money import MONEY, UNROUNDED_MONEY, money_sum
from spendlens.operators import savings
from spendlens.operators.cost_reports import daily_summary, weekly_summary
from spendlens.plans.costs import run_savings_advice
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources.schemas import BILLING_USAGE, PROJECT_COSTS, RECOMMENDATIONS
from tests.factories import ago, make_df, records, values

SUMMARIES = {
    "total_cost": daily_summary,
    "weekly_total_cost": partial(weekly_summary, as_of=TODAY),
}


def make_idle_project_usage(*project_ids: str):
    usage = [
        {"tags": {"ProjectID": project_id}, "last_activity_time": ago(days=2)}
        for project_id in project_ids
    ]
    return make_df(BILLING_USAGE, *usage)


@pytest.mark.parametrize("total", SUMMARIES)
def test_summaries_use_integer_sums(capsys, total):
    SUMMARIES[total](make_df(PROJECT_COSTS, {"total_cost": 1})).explain("formatted")
    plan = capsys.readouterr().out
    # Only decimal sums have an isEmpty flag in their aggregation buffer.
    assert "partial_sum" in plan and "isEmpty" not in plan


@pytest.mark.parametrize("total", SUMMARIES)
@pytest.mark.parametrize(
    ("kind", "amounts"),
    [
        (MONEY, ["9999999999999999.99", "-0.02", "0.01", None]),
        (MONEY, [None]),
        (UNROUNDED_MONEY, ["0.004"] * 4),
    ],
)
def test_summaries_equal_decimal_sums(spark, total, kind, amounts):
    amounts_df = spark.createDataFrame(
        [(amount and Decimal(amount),) for amount in amounts], f"total_cost {kind}"
    )
    costs_df = make_df(PROJECT_COSTS, {}).drop("total_cost").crossJoin(amounts_df)
    assert records(SUMMARIES[total](costs_df).select(total)) == records(
        amounts_df.select(money_sum("total_cost", total))
    )


def test_single_day_of_recommendations_is_written_by_multiple_tasks(warehouse):
    billing_df = make_idle_project_usage(*[f"p{i}" for i in range(600)])
    run_savings_advice(billing_df, make_df(PROJECT_COSTS), warehouse, TODAY, NOW)
    stored_df = warehouse.read(RECOMMENDATIONS)
    assert stored_df.count() == 600 and len(stored_df.inputFiles()) > 1


def test_filters_existing_recommendations_without_exploding_rows(capsys):
    billing_df = make_idle_project_usage(
        "same id", "same matter", "same wording", "long done", "unknown"
    )
    recommendations_df = savings.recommendations(
        billing_df, make_df(PROJECT_COSTS), TODAY, NOW
    )
    by_project = {
        row["project_id"]: row
        for row in records(recommendations_df.drop("workspace_id", "cluster_id"))
    }

    def make_prior_recommendation(project_id: str) -> dict:
        return by_project[project_id] | {
            "recommendation_id": by_project[project_id]["recommendation_id"][:-1]
        }

    implemented = {"status": "implemented", "implemented_at": ago(days=30)}
    stored_df = make_df(
        RECOMMENDATIONS,
        by_project["same id"] | implemented,
        make_prior_recommendation("same matter")
        | {"status": "dismissed", "description": None},
        by_project["same wording"] | {"recommendation_id": "imported-1"},
        make_prior_recommendation("long done") | implemented,
    )
    new_df = savings.filter_new_recommendations(recommendations_df, stored_df, TODAY)
    new_df.explain()
    assert values(new_df, "project_id") == ["long done", "unknown"]
    assert "Generate" not in capsys.readouterr().out
