"""Warehouse models: staging, facts and the monthly basin report.

All three are plain projections, filters and one grouped aggregation, so
Catalyst prunes columns down to the Parquet scan, pushes the coordinate
filters into it and aggregates partially before the only shuffle.  Repeated
occurrence rows are counted each time; the models never deduplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carapace.functions.basin import BASIN_RULES, OTHER_BASIN, ocean_basin
from carapace.functions.dates import date_parts, month_start, safe_date
from carapace.operators.positions import with_global_position
from carapace.schemas import REPORT_COLUMNS, REPORT_KEYS, STAGING_COLUMNS

#: Catalog database of the published models.
MODEL_DATABASE = "sightings"


def staging_model(occurrences: DataFrame) -> DataFrame:
    """Located occurrences with the event date parsed and split into year and month.

    Rows without both coordinates are dropped; undated rows stay with NULL
    date parts.  ``depth`` becomes ``depth_m``; no text is trimmed or recased.
    """
    parsed = safe_date("event_date")
    year, month = date_parts(parsed)
    return occurrences.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "occurrence_id",
        "scientific_name",
        "species",
        "latitude",
        "longitude",
        parsed.alias("event_date"),
        year.alias("year"),
        month.alias("month"),
        F.col("depth").alias("depth_m"),
        "life_stage",
        "basis_of_record",
        "sea_surface_temp",
        "sea_surface_salinity",
        "dataset_id",
    )


def valid_sightings(staging: DataFrame) -> DataFrame:
    """Staging rows inside the globe's coordinate range and with a parsed date."""
    return staging.where(
        F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
        & F.col("year").isNotNull()
    ).select(*STAGING_COLUMNS)


def with_basin(rows: DataFrame, rules: Sequence = BASIN_RULES) -> DataFrame:
    """Append ``ocean_basin`` by the first matching box."""
    return rows.withColumn("ocean_basin", ocean_basin("latitude", "longitude", rules))


def fact_sightings(staging: DataFrame, rules: Sequence = BASIN_RULES) -> DataFrame:
    """Valid, dated sightings labelled with their ocean basin."""
    return with_basin(valid_sightings(staging), rules)


def reportable_rows(labelled: DataFrame, other: str = OTHER_BASIN) -> DataFrame:
    """Rows eligible for the report: a basin other than ``Other`` and a known month."""
    return labelled.where(
        (F.col("ocean_basin") != F.lit(other))
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
    )


def monthly_report(facts: DataFrame, other: str = OTHER_BASIN) -> DataFrame:
    """Sightings and mean sea conditions per basin, scientific name and month.

    Names are grouped exactly as stored, NULL included as its own group.  Means
    skip NULL measures and are NULL when a group has none.
    """
    return (
        reportable_rows(facts, other)
        .groupBy(*REPORT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("sighting_count"),
            F.avg("sea_surface_temp").alias("avg_sst"),
            F.avg("sea_surface_salinity").alias("avg_sss"),
            F.avg("depth_m").alias("avg_depth"),
        )
        .select(*REPORT_COLUMNS)
    )


def build_models(occurrences: DataFrame, rules: Sequence = BASIN_RULES) -> dict[str, DataFrame]:
    """Staging, facts and report, each defined over the previous one."""
    staging = staging_model(occurrences)
    facts = fact_sightings(staging, rules)
    report = monthly_report(facts)
    return {"staging": staging, "facts": facts, "report": report}


def publish_models(
    occurrences: DataFrame, folder: str, database: str = MODEL_DATABASE, rules: Sequence = BASIN_RULES
) -> dict[str, DataFrame]:
    """Rebuild staging, facts and report as catalog tables that any session can read by name.

    Each model is built from the stored one before it.  The data go to ``folder``,
    a new one for every run: a name changes to the new data when they are whole,
    and queries already reading the old data can finish.
    """
    spark = occurrences.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def publish(name: str, model: DataFrame) -> DataFrame:
        model.write.parquet(f"{folder}/{name}")
        schema = spark.read.parquet(f"{folder}/{name}").schema
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        return spark.catalog.createTable(f"{database}.{name}", f"{folder}/{name}", "parquet", schema)

    staging = publish("staging", staging_model(occurrences))
    facts = publish("facts", fact_sightings(staging, rules))
    report = publish("report", monthly_report(facts))
    return {"staging": staging, "facts": facts, "report": report}


def report_sorted(report: DataFrame) -> DataFrame:
    """Scorer input columns with their 1-based position in (basin, name, year, month) order.

    Strings order by code point and NULLs come first.
    """
    cols = ["ocean_basin", "scientific_name", "year", "month", "sighting_count", "avg_sst"]
    order = [F.col(c).asc_nulls_first() for c in REPORT_KEYS]
    return with_global_position(report.select(*cols), order, "row_pos").select(
        "row_pos", *cols
    )


def timeline_sorted(report: DataFrame) -> DataFrame:
    """The report in time order with basin and name breaking ties, with positions."""
    cols = ["ocean_basin", "scientific_name", "year", "month", "sighting_count"]
    order = [
        F.col("year").asc_nulls_first(),
        F.col("month").asc_nulls_first(),
        F.col("ocean_basin").asc_nulls_first(),
        F.col("scientific_name").asc_nulls_first(),
    ]
    return with_global_position(report.select(*cols), order, "row_pos").select(
        "row_pos", *cols
    )


def month_starts(report: DataFrame) -> DataFrame:
    """Distinct reported (year, month) with the first day of that month."""
    return (
        report.select("year", "month")
        .distinct()
        .select("year", "month", month_start("year", "month").alias("month_start"))
    )


def basin_timeline(report: DataFrame) -> DataFrame:
    """Report rows with their first-of-month date, not summed over names."""
    return report.select(*REPORT_COLUMNS, month_start("year", "month").alias("month_start"))
