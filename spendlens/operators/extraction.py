"""Extract metered compute usage and cloud provider charges from the raw feeds into flat rows."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days, days_before, timestamp_lit
from spendlens.functions.money import money_sum
from spendlens.sources.schemas import USAGE_EXTRACT

# Matches a yyyy-MM-dd date, alone or followed by a time. Year 0000 is not a valid calendar year.
_ISO_DATE_PATTERN = r"^((?!0000)\d{4}-\d{2}-\d{2})(?:T|\z)"


def filter_active_workspaces(config: DataFrame) -> DataFrame:
    """Return the active workspace configuration rows. A workspace can have several."""
    return config.filter("is_active")


def extract_tags(billing: DataFrame) -> DataFrame:
    """Add ``project_id``, ``environment`` and ``team`` from the tags; a missing tag gives null."""
    return billing.selectExpr(
        "*",
        "tags['ProjectID'] AS project_id",
        "tags['Environment'] AS environment",
        "tags['Team'] AS team",
    )


def extract_usage(
    billing: DataFrame, config: DataFrame, as_of: date, now: datetime, days: int = 7
) -> DataFrame:
    """Extract recent usage records that have a project tag and belong to an active workspace."""
    tagged_usage = extract_tags(
        billing.filter(date_in_last_days("usage_date", as_of, days))
    ).filter("project_id IS NOT NULL")
    active_usage = tagged_usage.join(
        filter_active_workspaces(config), "workspace_id", "left_semi"
    )
    return active_usage.withColumn("extracted_at", timestamp_lit(now)).selectExpr(
        *USAGE_EXTRACT.columns
    )


def sum_charges(charges: DataFrame, vendor: str) -> DataFrame:
    """Sum one vendor's charges, net of credits, per date, resource, project and environment.

    The date is taken as reported by the provider, ignoring the time and UTC offset; it is null if it cannot be parsed.
    """
    return (
        charges.filter(F.expr("tags['vendor']") == vendor)
        .groupBy(
            F.regexp_extract("usage_time", _ISO_DATE_PATTERN, 1)
            .try_cast("date")
            .alias("usage_date"),
            "resource_id",
            F.expr("tags['ProjectID'] AS project_id"),
            F.expr("tags['Environment'] AS environment"),
        )
        .agg(money_sum("cost", "infra_cost"))
    )


def extract_charges(
    charges: DataFrame, vendor: str, as_of: date, days: int = 7
) -> DataFrame:
    """Apply ``sum_charges`` to the dates from ``days`` days before ``as_of`` through ``as_of``."""
    # ISO dates sort lexicographically, so this filter is pushed down to the scan and other dates are never parsed.
    start_date = days_before(as_of, days).isoformat()
    end_date_exclusive = (as_of + timedelta(days=1)).isoformat()
    recent_charges = charges.filter(
        f"usage_time >= '{start_date}' AND usage_time < '{end_date_exclusive}'"
    )
    return sum_charges(recent_charges, vendor).filter("usage_date IS NOT NULL")
