"""Tests for extraction, pricing, validation and allocation, using inputs whose results can be verified by hand."""

import json
from random import Random

import pytest

from spendlens.operators import extraction, savings, validation
from spendlens.operators.costs import allocate_costs, combine_costs, usage_rollup
from spendlens.operators.pricing import price_usage
from spendlens.operators.series import daily_costs
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import Snapshot
from spendlens.sources.schemas import (
    BILLING_USAGE,
    INFRA_CHARGES,
    PROJECT_COSTS,
    WORKSPACE_CONFIG,
)
from tests.factories import ago, make_daily_cost_rows, day, make_df, values


def priced(*usage_rows, config=({},)):
    return price_usage(
        make_df(BILLING_USAGE, *usage_rows), make_df(WORKSPACE_CONFIG, *config)
    )


def get_valid_charges(*charge_rows):
    return validation.valid_charges(
        extraction.sum_charges(make_df(INFRA_CHARGES, *charge_rows), VENDOR)
    )


def test_seven_day_lookback_includes_start_date_and_future_dates():
    billing_df = make_df(
        BILLING_USAGE, *[{"usage_date": day(offset)} for offset in (-8, -7, 1)]
    )
    extracted_df = extraction.extract_usage(
        billing_df, make_df(WORKSPACE_CONFIG, {}, {}), TODAY, NOW
    )
    assert values(extracted_df, "usage_date") == [day(-7), day(1)]


def test_extract_usage_is_empty_without_active_workspace():
    config_df = make_df(WORKSPACE_CONFIG, {"is_active": False}, {"is_active": None})
    assert extraction.extract_usage(
        make_df(BILLING_USAGE, {}), config_df, TODAY, NOW
    ).isEmpty()


def test_pricing_uses_first_matching_sku_rule_and_defaults_to_all_purpose_rate():
    usage_df = priced(
        *[{"sku_name": name} for name in ("Jobs SQL Task", "SQL Pro", "jobs", None)]
    )
    assert values(usage_df, "sku_name", "compute_type", "dbu_cost") == [
        (None, "Unknown", 3),
        ("Jobs SQL Task", "Jobs", 1),
        ("SQL Pro", "SQL Warehouse", 2),
        ("jobs", "Unknown", 3),
    ]


def test_every_record_is_valid_or_rejected_with_reasons():
    usage_df = priced(
        {"usage_quantity": 0},
        {"usage_quantity": -1},
        {"usage_quantity": None, "tags": None},
        {"workspace_id": "unregistered", "sku_name": "Odd Product"},
    )
    rejected_df = validation.rejected_usage(usage_df)
    assert values(validation.valid_usage(usage_df), "dbu_cost") == [0]
    assert values(rejected_df, "reasons") == [
        "negative_quantity,negative_cost",
        "null_cost",
        "null_project,null_quantity,null_cost",
    ]
    (record,) = map(
        json.loads, values(rejected_df.filter("origin = 'unregistered'"), "record")
    )
    assert (record["sku_name"], record["tags"]["ProjectID"]) == ("Odd Product", "p")


def test_single_pass_validation_preserves_costs_and_duplicate_rejected_records(
    spark, awkward_dir
):
    read_table = Snapshot(spark, awkward_dir).read
    usage_df = price_usage(read_table(BILLING_USAGE), read_table(WORKSPACE_CONFIG))
    valid_df, rejected_df = validation.split_valid_and_rejected_usage(usage_df)
    assert values(usage_rollup(valid_df)) == values(
        usage_rollup(validation.valid_usage(usage_df))
    )
    assert values(rejected_df) == values(validation.rejected_usage(usage_df))


def test_extract_charges_ignores_timezone_offset_and_drops_unparseable_dates():
    valid_times = ["2025-09-29", "2025-09-29T23:30:00-07:00", "2025-09-29T"]
    invalid_times = [
        None,
        "",
        "29/09/2025",
        "2025-09-29 10:00",
        "2025-09-29\n",
        "2025-09-2",
        "2025-09-31",
    ]
    charges_df = make_df(
        INFRA_CHARGES,
        *[{"usage_time": time, "cost": 1} for time in valid_times + invalid_times],
    )
    assert values(
        extraction.extract_charges(charges_df, VENDOR, TODAY),
        "usage_date",
        "infra_cost",
    ) == [(day(-1), 3)]


def test_credit_offsets_only_charges_for_the_same_resource():
    line_items = [("a", 10), ("a", -4), ("b", -100), ("c", None)]
    charges_df = get_valid_charges(
        *[{"resource_id": resource, "cost": cost} for resource, cost in line_items]
    )
    assert values(charges_df, "resource_id", "infra_cost") == [("a", 6)]


def test_rollup_repeats_charge_per_row_and_allocation_prorates_it():
    usage_df = validation.valid_usage(
        priced(*[{"sku_name": name} for name in ("All-Purpose", "Jobs", "SQL")])
    )
    charges_df = get_valid_charges({"cost": 1}, {"cost": 5, "usage_time": str(day(-1))})
    assert values(combine_costs(usage_df, charges_df), "infra_cost") == [1, 1, 1]
    assert values(
        allocate_costs(usage_df, charges_df),
        "compute_type",
        "cluster_id",
        "dbu_cost",
        "infra_cost",
    ) == [
        ("All-Purpose", "c", 3, 0.50),
        ("Jobs", "c", 1, 0.17),
        ("SQL Warehouse", "c", 2, 0.33),
        ("Unknown", None, 0, 5),
    ]


@pytest.mark.parametrize("quantity", [0, 1])
def test_allocation_breaks_remainder_ties_by_key_ascending_nulls_first(quantity):
    usage_df = priced(
        *[
            {"cluster_id": cluster, "usage_quantity": quantity}
            for cluster in ("b", None, "a")
        ]
    )
    allocated_df = allocate_costs(
        validation.valid_usage(usage_df), get_valid_charges({"cost": 1.01})
    )
    assert values(allocated_df, "cluster_id", "infra_cost") == [
        (None, 0.34),
        ("a", 0.34),
        ("b", 0.33),
    ]


def test_allocation_is_unchanged_when_skewed_project_day_is_split_across_tasks():
    rng = Random(1)
    skewed_rows = [
        {"cluster_id": f"c{n}", "usage_quantity": rng.choice([0, 1, 1, 2.5])}
        for n in range(300)
    ]
    usage_df = validation.valid_usage(
        priced(*skewed_rows, {"usage_date": day(-1)}, {"cluster_id": None})
    )
    charges_df = get_valid_charges(
        {"cost": 123.45}, {"cost": 7, "usage_time": str(day(-1))}
    )
    allocated_df = allocate_costs(usage_df, charges_df, small_group_rows=10)
    assert values(allocated_df) == values(allocate_costs(usage_df, charges_df))
    assert sum(values(allocated_df, "infra_cost")) == pytest.approx(130.45, abs=1e-9)


def test_daily_costs_take_attributes_from_highest_cost_row():
    rows = [("east", 6), ("west", 4), ("west", 4), ("zulu", None)]
    costs_df = make_df(
        PROJECT_COSTS,
        *[{"region": region, "total_cost": cost} for region, cost in rows],
    )
    assert values(daily_costs(costs_df), "region", "total_cost", "dbu_cost") == [
        ("east", 14, None)
    ]


def test_cluster_is_idle_only_if_latest_activity_is_older_than_24_hours():
    activity = [("busy", 30), ("busy", 1), ("borderline", 24), ("idle", 24.01)]
    billing_df = make_df(
        BILLING_USAGE,
        *[
            {"cluster_id": cluster, "last_activity_time": ago(hours=hours)}
            for cluster, hours in activity
        ],
        {"cluster_id": "silent", "last_activity_time": None},
    )
    ((cluster, description),) = values(
        savings.recommend_idle_cluster_shutdown(billing_df, NOW),
        "cluster_id",
        "description",
    )
    assert cluster == "idle" and "idle" in description


def test_project_review_savings_use_only_high_cost_days():
    costs_df = make_df(
        PROJECT_COSTS,
        *make_daily_cost_rows("p", [200, 210, 220, 230]),
        *make_daily_cost_rows("q", [200, 900, 900]),
    )
    recommendations_df = savings.recommend_costly_project_review(costs_df, TODAY)
    ((project, saving, description),) = values(
        recommendations_df, "project_id", "potential_savings", "description"
    )
    assert (
        (project, saving) == ("p", 66)
        and "220.00" in description
        and " 3 " in description
    )
