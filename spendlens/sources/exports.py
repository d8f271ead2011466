"""Export table specs. Each export is a warehouse table, so it has its own directory and can be overwritten."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.money import MONEY
from spendlens.sources.schemas import PROJECT_COSTS
from spendlens.sources.spec import TableSpec

# RFC 4180 quoting, with no trimming or normalisation. Null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Keep microsecond precision in timestamps. Cap the file size because multiline CSV files are not splittable.
_CSV_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": "250000",
}

BI_EXPORT = TableSpec(
    "bi_project_costs",
    {
        **PROJECT_COSTS.columns,
        "anomaly_count": "BIGINT",
        "high_severity_anomalies": "BIGINT",
        "avg_forecasted_cost": "DOUBLE",
        "total_forecasted_cost": MONEY,
        "potential_savings": MONEY,
        "recommendation_count": "BIGINT",
    },
)


def csv_export_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_csv",
        spec.columns,
        file_format="csv",
        options=CSV_DIALECT | _CSV_WRITE_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a directory of exported CSV files, failing on a header mismatch or a malformed row."""
    # Spark reads both an empty field and nullValue as null. Set nullValue to a sentinel that appears
    # in no file, otherwise quoted empty strings would also be read as null.
    read_options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(csv_export_spec(spec).stored_schema)
        .options(**CSV_DIALECT, **read_options)
        .csv(path)
    )
