"""Readers for source files. Schemas are always explicit, never inferred."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.schemas import INFRA_CHARGES, TAGS
from spendlens.sources.spec import TableSpec


@dataclass(frozen=True)
class Snapshot:
    """A read-only directory with one Parquet file or dataset, ``<table>.parquet``, per table."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )
        return df if since is None else df.filter(spec.day() >= F.lit(since))


def read_charge_export(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read the cloud provider's charge export from JSON Lines, Parquet or CSV.

    CSV files have a header and encode the tags as a JSON object. A malformed record fails the
    read, because skipping it would silently understate costs.
    """
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    if file_format != "csv":
        return reader.schema(INFRA_CHARGES.schema).load(path)
    raw_df = reader.schema(INFRA_CHARGES.schema.replace(TAGS, "STRING")).load(
        path, header=True, escape='"'
    )
    return raw_df.withColumn("tags", F.from_json("tags", TAGS, {"mode": "FAILFAST"}))
