"""Data-quality jobs over the facts and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carapace.operators import models as M
from carapace.operators import quality as Q
from carapace.session import new_output_dir, read_table


def _models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return M.build_models(read_table(spark, tables_dir, "occurrences"))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the six columns facts and report promise to fill."""
    m = _models(spark, tables_dir)
    return Q.check_not_null(m["facts"], m["report"])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact basin labels outside the accepted six, with their row counts."""
    return Q.check_accepted_values(_models(spark, tables_dir)["facts"])


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seven checks, keep them as a table, and raise if any fails."""
    m = _models(spark, tables_dir)
    path = f"{new_output_dir(spark, 'checks')}/quality_checks"
    Q.quality_checks(m["facts"], m["report"]).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    Q.enforce_gate(stored)
    return stored
