"""Model jobs over the warehouse occurrence table.

``model_build`` rebuilds staging, facts and the monthly report from the
source on every call and publishes them as tables; the other functions return
one model or one of its building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.functions import dates as DT
from carapace.functions.basin import ocean_basin as basin_label
from carapace.operators import models as M
from carapace.session import new_output_dir, read_table
from carapace.sources.silver import species_parts

OCCURRENCES = "occurrences"

# DuckDB SQL of the models over a table named ``occurrences``: the staging and
# facts views as common table expressions, then each query over them.
MODELS_SQL_PREFIX = """
WITH staging AS (
    SELECT occurrence_id, scientific_name, species, latitude, longitude, event_date AS raw_date,
           CASE WHEN regexp_full_match(trim(event_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND NOT starts_with(trim(event_date), '0000')
                THEN try_strptime(trim(event_date), '%Y-%m-%d')::DATE END AS event_date,
           depth AS depth_m, life_stage, basis_of_record, sea_surface_temp, sea_surface_salinity, dataset_id
    FROM occurrences
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), labelled AS (
    SELECT *, CAST(year(event_date) AS BIGINT) AS year, CAST(month(event_date) AS BIGINT) AS month,
        CASE
            WHEN longitude BETWEEN -180 AND -100 THEN 'North Pacific'
            WHEN longitude BETWEEN -100 AND -60 AND latitude BETWEEN 0 AND 90 THEN 'North Atlantic'
            WHEN longitude BETWEEN -100 AND -60 AND latitude BETWEEN -90 AND 0 THEN 'South Atlantic'
            WHEN longitude BETWEEN -60 AND 20 THEN 'South Atlantic'
            WHEN longitude BETWEEN 20 AND 147 THEN 'Indian Ocean'
            WHEN longitude BETWEEN 147 AND 180 THEN 'South Pacific'
            ELSE 'Other'
        END AS ocean_basin
    FROM staging
), facts AS (
    SELECT * FROM labelled
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND year IS NOT NULL
), report AS (
    SELECT ocean_basin, scientific_name, year, month,
           CAST(count(*) AS BIGINT) AS sighting_count,
           avg(sea_surface_temp) AS avg_sst,
           avg(sea_surface_salinity) AS avg_sss,
           avg(depth_m) AS avg_depth
    FROM facts
    WHERE ocean_basin <> 'Other' AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ocean_basin, scientific_name, year, month
)
"""

MONTHLY_REPORT_SQL = MODELS_SQL_PREFIX + "SELECT * FROM report"

FACT_SIGHTINGS_SQL = MODELS_SQL_PREFIX + """
SELECT occurrence_id, scientific_name, species, latitude, longitude, event_date, year, month, depth_m,
       life_stage, basis_of_record, sea_surface_temp, sea_surface_salinity, dataset_id, ocean_basin
FROM facts
"""

REPORTABLE_ROWS_SQL = MODELS_SQL_PREFIX + """
SELECT occurrence_id, scientific_name, species, latitude, longitude, event_date, year, month, depth_m,
       life_stage, basis_of_record, sea_surface_temp, sea_surface_salinity, dataset_id, ocean_basin
FROM labelled WHERE ocean_basin <> 'Other' AND year IS NOT NULL AND month IS NOT NULL
"""

SAFE_DATE_SQL = MODELS_SQL_PREFIX.replace("WHERE latitude IS NOT NULL AND longitude IS NOT NULL", "") + """
SELECT DISTINCT raw_date AS event_date, event_date AS parsed FROM staging
"""

OCEAN_BASIN_SQL = MODELS_SQL_PREFIX + """
SELECT DISTINCT latitude, longitude, ocean_basin FROM labelled
"""

REPORT_SORTED_SQL = MODELS_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY ocean_basin NULLS FIRST, scientific_name NULLS FIRST,
                                        year NULLS FIRST, month NULLS FIRST) AS BIGINT) AS row_pos,
       ocean_basin, scientific_name, year, month, sighting_count, avg_sst
FROM report
"""

TIMELINE_SORTED_SQL = MODELS_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY year, month, ocean_basin NULLS FIRST,
                                        scientific_name NULLS FIRST) AS BIGINT) AS row_pos,
       ocean_basin, scientific_name, year, month, sighting_count
FROM report
"""

MONTH_START_SQL = MODELS_SQL_PREFIX + """
SELECT DISTINCT year, month, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS month_start FROM report
"""

CHECK_NOT_NULL_SQL = MODELS_SQL_PREFIX + """
SELECT 'facts' AS model, 'occurrence_id' AS column_name, CAST(count(*) FILTER (WHERE occurrence_id IS NULL) AS BIGINT) AS failures FROM facts
UNION ALL SELECT 'facts', 'latitude', CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) FROM facts
UNION ALL SELECT 'facts', 'longitude', CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) FROM facts
UNION ALL SELECT 'facts', 'ocean_basin', CAST(count(*) FILTER (WHERE ocean_basin IS NULL) AS BIGINT) FROM facts
UNION ALL SELECT 'report', 'ocean_basin', CAST(count(*) FILTER (WHERE ocean_basin IS NULL) AS BIGINT) FROM report
UNION ALL SELECT 'report', 'sighting_count', CAST(count(*) FILTER (WHERE sighting_count IS NULL) AS BIGINT) FROM report
"""


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OCCURRENCES)


def staging_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located occurrences with parsed date parts."""
    return M.staging_model(occurrences(spark, tables_dir))


def valid_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows in range and dated."""
    return M.valid_sightings(staging_model(spark, tables_dir))


def fact_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings with their ocean basin."""
    return M.fact_sightings(staging_model(spark, tables_dir))


def reportable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered staging rows with a basin label other than Other and a known month."""
    return M.reportable_rows(M.with_basin(staging_model(spark, tables_dir)))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings and mean conditions per basin, name and month."""
    return M.monthly_report(fact_sightings(spark, tables_dir))


def model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build staging, facts and report and publish them in the catalog; return the report."""
    return M.publish_models(occurrences(spark, tables_dir), new_output_dir(spark, "models"))["report"]


def safe_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw event date with the date parsed from it."""
    raw = occurrences(spark, tables_dir).select("event_date").distinct()
    return raw.select("event_date", DT.safe_date("event_date").alias("parsed"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw event date with the year and month of its parsed date."""
    raw = occurrences(spark, tables_dir).select("event_date").distinct()
    year, month = DT.date_parts(DT.safe_date("event_date"))
    return raw.select("event_date", year.alias("year"), month.alias("month"))


def ocean_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct coordinate pair with its basin label, no range filter."""
    pairs = occurrences(spark, tables_dir).select("latitude", "longitude").distinct()
    return pairs.select("latitude", "longitude", basin_label("latitude", "longitude").alias("ocean_basin"))


def report_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorer columns of the report with positions in key order."""
    return M.report_sorted(monthly_report(spark, tables_dir))


def timeline_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in time order with positions."""
    return M.timeline_sorted(monthly_report(spark, tables_dir))


def month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of each reported month."""
    return M.month_starts(monthly_report(spark, tables_dir))


def basin_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with their first-of-month date."""
    return M.basin_timeline(monthly_report(spark, tables_dir))


def union_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parts of all species as one table, repeated rows and shared ids included."""
    return species_parts(occurrences(spark, tables_dir))
