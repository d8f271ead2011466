"""Profile stored tables to verify a load, an export or a compaction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from spendlens.functions.money import money_sum
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.frames import union_by_name
from spendlens.operators.skew import join_summary
from spendlens.sources.spec import TableSpec


def count_rows_per_day(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count rows per table and partition date; the date is null for an unpartitioned table."""
    partition_days = union_by_name(
        df.select(
            F.lit(spec.name).alias("table_name"),
            (spec.day() if spec.day_column else F.lit(None).cast("date")).alias(
                "partition_day"
            ),
        )
        for spec, df in tables.items()
    )
    return partition_days.groupBy("table_name", "partition_day").agg(
        F.count("*").alias("row_count")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus the total length of string columns."""
    value_counts = (
        union_by_name(
            _unpivot_cells(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name", "is_text", "value")
        .agg(F.sum("weight").alias("copies"))
    )
    return (
        value_counts.groupBy("table_name", "column_name", "is_text")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                "IF(is_text, coalesce(sum(copies * length(value)), 0), NULL) AS text_length"
            ),
        )
        .drop("is_text")
    )


def profile_file_distribution(costs: DataFrame) -> DataFrame:
    """Return rows, cost and files per project-day, plus each day's file count. ``costs`` must be read from storage."""
    with_file_name = costs.withColumn("file", F.input_file_name())
    project_stats = with_file_name.groupBy(*PROJECT_DAY).agg(
        F.count("*").alias("row_count"),
        money_sum("total_cost"),
        F.countDistinct("file").alias("project_files"),
    )
    daily_file_counts = with_file_name.groupBy("usage_date").agg(
        F.countDistinct("file").alias("date_files")
    )
    return join_summary(project_stats, daily_file_counts, ["usage_date"])


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, cast to string. A zero-weight null row ensures an empty table's columns appear."""

    def build_stack_args(field: StructField) -> str:
        value_sql = (
            f"unix_micros({field.name})"
            if field.dataType == TimestampType()
            else field.name
        )
        return f"'{field.name}', {field.dataType == StringType()}, string({value_sql})"

    weighted = union_by_name(
        [df.withColumn("weight", F.lit(1)), df.sparkSession.sql("SELECT 0 AS weight")]
    )
    stack_args = ", ".join(map(build_stack_args, df.schema))
    return weighted.selectExpr(
        "weight",
        f"stack({len(df.schema)}, {stack_args}) AS (column_name, is_text, value)",
    )
