"""Declarative data checks on the facts and the monthly report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carapace.functions.basin import ACCEPTED_BASINS

FACT_NOT_NULL: tuple[str, ...] = ("occurrence_id", "latitude", "longitude", "ocean_basin")
REPORT_NOT_NULL: tuple[str, ...] = ("ocean_basin", "sighting_count")


class QualityGateError(RuntimeError):
    """Raised when at least one data check fails."""


def _null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    # One pass over the table counts NULLs in every checked column; the row is
    # then unpivoted into one row per column.
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("failures"))
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.model", "r.column_name", F.col("r.failures").cast("bigint").alias("failures"))


def check_not_null(facts: DataFrame, report: DataFrame) -> DataFrame:
    """NULL count of each column that facts and the report promise to fill."""
    return _null_counts(facts, "facts", FACT_NOT_NULL).unionByName(
        _null_counts(report, "report", REPORT_NOT_NULL)
    )


def check_accepted_values(
    facts: DataFrame, column: str = "ocean_basin", accepted: Sequence[str] = ACCEPTED_BASINS
) -> DataFrame:
    """Offending values of ``column`` outside ``accepted`` with their row counts.

    NULL is left to the not-null check.  The aggregate is partial, so only one
    row per offending value and task crosses the shuffle.
    """
    col = F.col(column)
    return (
        facts.where(col.isNotNull() & ~col.isin(list(accepted)))
        .groupBy(col.alias(column))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def quality_checks(
    facts: DataFrame, report: DataFrame, accepted: Sequence[str] = ACCEPTED_BASINS
) -> DataFrame:
    """All seven checks, one row each: model, column, check, failures, passed."""
    not_null = check_not_null(facts, report).select(
        "model", "column_name", F.lit("not_null").alias("check_name"), "failures"
    )
    basin = F.col("ocean_basin")
    accepted_row = facts.agg(
        F.count_if(basin.isNotNull() & ~basin.isin(list(accepted))).cast("bigint").alias("failures")
    ).select(
        F.lit("facts").alias("model"),
        F.lit("ocean_basin").alias("column_name"),
        F.lit("accepted_values").alias("check_name"),
        "failures",
    )
    return not_null.unionByName(accepted_row).withColumn("passed", F.col("failures") == 0)


def enforce_gate(checks: DataFrame) -> DataFrame:
    """Collect the (seven-row) check table and raise if any check failed."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(
            f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']} rows)" for r in failed
        )
        raise QualityGateError(f"data checks failed: {detail}")
    return checks
