"""Price usage records: billed compute units (DBUs) multiplied by the workspace's rate for the product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import UNROUNDED_MONEY
from spendlens.operators.extraction import filter_active_workspaces, extract_tags
from spendlens.operators.skew import broadcast_if_small

# Entries are (SKU name substring, compute type, rate column). The first match wins.
PRODUCTS = (
    ("All-Purpose", "All-Purpose", "dbu_rate_all_purpose"),
    ("Jobs", "Jobs", "dbu_rate_jobs"),
    ("SQL", "SQL Warehouse", "dbu_rate_sql_warehouse"),
)
UNKNOWN_TYPE = "Unknown"
UNKNOWN_TYPE_RATE = "dbu_rate_all_purpose"


def build_rate_card(config: DataFrame) -> DataFrame:
    """Unpivot each active workspace configuration row into one ``dbu_rate`` per ``compute_type``."""
    rate_columns = {
        compute_type: rate_column for _, compute_type, rate_column in PRODUCTS
    } | {UNKNOWN_TYPE: UNKNOWN_TYPE_RATE}
    stack_args = ", ".join(
        f"'{compute_type}', {rate_column}"
        for compute_type, rate_column in rate_columns.items()
    )
    return filter_active_workspaces(config).selectExpr(
        "workspace_id",
        "region",
        f"stack({len(rate_columns)}, {stack_args}) AS (compute_type, dbu_rate)",
    )


def classify_products(usage: DataFrame) -> DataFrame:
    """Add ``compute_type`` based on the SKU name. Matching is case-sensitive."""
    when_clauses = " ".join(
        f"WHEN contains(sku_name, '{substring}') THEN '{compute_type}'"
        for substring, compute_type, _ in PRODUCTS
    )
    return usage.withColumn(
        "compute_type", F.expr(f"CASE {when_clauses} ELSE '{UNKNOWN_TYPE}' END")
    )


def apply_rates(billing: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join usage records to ``rates`` and add the unrounded ``dbu_cost``. Multiple matches yield multiple rows."""
    return (
        classify_products(extract_tags(billing))
        .join(broadcast_if_small(rates), ["workspace_id", "compute_type"], "left")
        .withColumn(
            "dbu_cost", F.expr(f"CAST(usage_quantity * dbu_rate AS {UNROUNDED_MONEY})")
        )
    )


def price_usage(billing: DataFrame, config: DataFrame) -> DataFrame:
    """Enrich raw usage records with tags, region, compute type, rate and cost. Also supports streaming DataFrames."""
    return apply_rates(billing, build_rate_card(config))
