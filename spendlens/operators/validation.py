"""Validate priced usage and aggregated charges before they are loaded into the cost tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import money_sum
from spendlens.operators.costs import preaggregate_usage
from spendlens.operators.frames import replicate_rows
from spendlens.operators.pricing import apply_rates, build_rate_card
from spendlens.session import checkpoint_dataframe
from spendlens.sources.schemas import REJECTED_ROWS

# Rejection reasons mapped to their SQL conditions, in reporting order. Zero is valid.
USAGE_REJECT_RULES = {
    "null_project": "project_id IS NULL",
    "null_quantity": "usage_quantity IS NULL",
    "negative_quantity": "usage_quantity < 0",
    "null_cost": "dbu_cost IS NULL",
    "negative_cost": "dbu_cost < 0",
}
CHARGE_REJECT_RULES = {
    "null_project": "project_id IS NULL",
    "null_cost": "infra_cost IS NULL",
    "negative_cost": "infra_cost < 0",
}

# By default, to_json truncates timestamps to milliseconds and omits null fields, which can hide the rejection cause.
_RECORD_JSON_SQL = r"""to_json(struct(*), map(
    'timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX', 'ignoreNullFields', 'false'))"""
_VALID_USAGE_COLUMNS = (
    "project_id",
    "usage_date",
    "workspace_id",
    "region",
    "cluster_id",
    "compute_type",
    "usage_quantity",
    "dbu_rate",
    "dbu_cost",
    "environment",
    "team",
)


def filter_valid_rows(df: DataFrame, reject_rules: Mapping[str, str]) -> DataFrame:
    return df.filter(f"NOT {_any_condition_sql(reject_rules)}")


def valid_usage(priced_usage: DataFrame) -> DataFrame:
    return filter_valid_rows(priced_usage, USAGE_REJECT_RULES).selectExpr(
        *_VALID_USAGE_COLUMNS
    )


def valid_charges(charges: DataFrame) -> DataFrame:
    """Return the valid aggregated charges. Those without a parseable date cannot be loaded and are also dropped."""
    return filter_valid_rows(charges, CHARGE_REJECT_RULES).filter(
        "usage_date IS NOT NULL"
    )


def rejected_usage(
    priced_usage: DataFrame, reject_rules: Mapping[str, str] = USAGE_REJECT_RULES
) -> DataFrame:
    """Return the invalid usage records in the quarantine table schema."""
    return (
        priced_usage.filter(_any_condition_sql(reject_rules))
        .select(_usage_quarantine_struct(reject_rules).alias("reject"))
        .select("reject.*")
    )


def rejected_charges(charges: DataFrame) -> DataFrame:
    """Return the invalid aggregated charges in the quarantine table schema."""
    quarantine_row = _quarantine_struct(
        CHARGE_REJECT_RULES,
        source="'infra'",
        origin="resource_id",
        cost="infra_cost",
        usage_quantity="NULL",
    )
    return (
        charges.filter(_any_condition_sql(CHARGE_REJECT_RULES))
        .select(quarantine_row.alias("reject"))
        .select("reject.*")
    )


def split_valid_and_rejected_usage(
    priced_usage: DataFrame, reject_rules: Mapping[str, str] = USAGE_REJECT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-aggregated valid usage and the ``rejected_usage`` rows from a single pass over the input."""
    flagged = priced_usage.withColumn(
        "reject",
        F.when(
            F.expr(_any_condition_sql(reject_rules)),
            _usage_quarantine_struct(reject_rules),
        ),
    )
    preaggregated = checkpoint_dataframe(preaggregate_usage(flagged, "reject"))
    rejected = replicate_rows(
        preaggregated.filter("reject IS NOT NULL").select("reject.*", "copies")
    ).drop("ordinal")
    return preaggregated.filter("reject IS NULL").drop("reject"), rejected


def attribution_gaps(billing: DataFrame, config: DataFrame) -> DataFrame:
    """Count usage records per day, workspace and outcome. Each counts once, under its first failed check or 'valid'."""
    # A record is valid under some rate-card row if and only if it is valid at the highest rate.
    highest_rates = (
        build_rate_card(config)
        .groupBy("workspace_id", "compute_type")
        .agg(F.max("dbu_rate").alias("dbu_rate"), F.lit(True).alias("is_active"))
    )
    priced_usage = apply_rates(billing, highest_rates)
    outcome = F.expr(f"""CASE WHEN project_id IS NULL THEN 'untagged'
                 WHEN is_active IS NULL THEN 'inactive_workspace'
                 WHEN {_any_condition_sql(USAGE_REJECT_RULES)} THEN 'rejected'
                 ELSE 'valid' END AS outcome""")
    return priced_usage.groupBy("usage_date", "workspace_id", outcome).agg(
        F.count("*").alias("record_count"),
        F.sum("usage_quantity").alias("usage_quantity"),
    )


def charge_gaps(charges: DataFrame) -> DataFrame:
    """Count aggregated charges per day and outcome. Each counts once, under its first failed check or 'valid'."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in CHARGE_REJECT_RULES.items()
    )
    outcome = F.expr(
        f"CASE WHEN usage_date IS NULL THEN 'unreadable_day' {when_clauses} ELSE 'valid' END AS outcome"
    )
    return charges.groupBy("usage_date", outcome).agg(
        F.count("*").alias("charge_count"), money_sum("infra_cost")
    )


def _any_condition_sql(reject_rules: Mapping[str, str]) -> str:
    return f"({' OR '.join(reject_rules.values())})"


def _usage_quarantine_struct(reject_rules: Mapping[str, str]) -> Column:
    return _quarantine_struct(
        reject_rules, source="'usage'", origin="workspace_id", cost="dbu_cost"
    )


def _quarantine_struct(reject_rules: Mapping[str, str], **column_exprs: str) -> Column:
    """Build a quarantine table row as a struct, including the rejection reasons and the full record as JSON."""
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in reject_rules.items()
    )
    column_exprs |= {
        "reasons": f"concat_ws(',', {reasons_sql})",
        "record": _RECORD_JSON_SQL,
    }
    fields = [
        f"CAST({column_exprs.get(name, name)} AS {data_type}) AS {name}"
        for name, data_type in REJECTED_ROWS.columns.items()
    ]
    return F.expr(f"struct({', '.join(fields)})")
