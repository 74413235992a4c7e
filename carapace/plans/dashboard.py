"""Dashboard jobs: the cached sightings frame and the data of each panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carapace.operators import dashboard as D
from carapace.session import read_table

# DuckDB SQL of the dashboard frame over a table named ``occurrences``.
DASHBOARD_SQL_PREFIX = """
WITH rows AS (
    SELECT occurrence_id, scientific_name, latitude, longitude, event_date, depth, life_stage,
           basis_of_record, sea_surface_temp, sea_surface_salinity, dataset_id,
           CASE WHEN contains(lower(scientific_name), 'dermochelys coriacea') THEN 'Leatherback'
                WHEN contains(lower(scientific_name), 'chelonia mydas') THEN 'Green Turtle'
                WHEN contains(lower(scientific_name), 'caretta caretta') THEN 'Loggerhead'
                WHEN contains(lower(scientific_name), 'eretmochelys imbricata') THEN 'Hawksbill'
                ELSE 'Other' END AS common_name,
           coalesce(life_stage, 'Unknown') AS life_stage_clean
    FROM occurrences WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
"""

DASHBOARD_ROWS_SQL = DASHBOARD_SQL_PREFIX + "SELECT * FROM rows"

SUMMARY_STATS_SQL = DASHBOARD_SQL_PREFIX + """
SELECT CAST(count(*) AS BIGINT) AS sightings, avg(sea_surface_temp) AS avg_sst, avg(depth) AS avg_depth,
       CAST(count(DISTINCT dataset_id) AS BIGINT) AS unique_datasets FROM rows
"""

LIFE_STAGE_COUNTS_SQL = DASHBOARD_SQL_PREFIX + """
SELECT life_stage_clean AS life_stage, CAST(count(*) AS BIGINT) AS sighting_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, life_stage_clean) AS INTEGER) AS rank_pos
FROM rows GROUP BY life_stage_clean
"""

FACET_OPTIONS_SQL = DASHBOARD_SQL_PREFIX + """
SELECT life_stage, CAST(row_number() OVER (ORDER BY life_stage) AS INTEGER) AS pos
FROM (SELECT DISTINCT life_stage_clean AS life_stage FROM rows)
"""

HISTOGRAMS_SQL = DASHBOARD_SQL_PREFIX + """
, vals AS (
    SELECT 'sea_surface_temp' AS measure, sea_surface_temp AS v FROM rows WHERE sea_surface_temp IS NOT NULL
    UNION ALL SELECT 'depth', depth FROM rows WHERE depth IS NOT NULL
), b AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM vals GROUP BY measure),
binned AS (
    SELECT vals.measure, lo, hi, (hi - lo) / 40.0 AS w,
           CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 40.0)) AS INTEGER) + 1, 40) END AS bin
    FROM vals JOIN b USING (measure)
)
SELECT measure, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, CAST(count(*) AS BIGINT) AS value_count
FROM binned GROUP BY measure, bin, lo, w
"""


def dashboard_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed columns of located occurrences."""
    return D.dashboard_sightings(read_table(spark, tables_dir, "occurrences"))


def dashboard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located occurrences with common name and filled life stage, cached for the panels of one refresh."""
    return DashboardRefresh(spark, tables_dir).rows


def _located_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dashboard_rows(read_table(spark, tables_dir, "occurrences"))


class DashboardRefresh:
    """One dashboard refresh: the rows frame is cached once and every panel
    is computed from it, then released with :meth:`close`."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        common_names: Sequence[str] | None = None,
        life_stages: Sequence[str] | None = None,
    ):
        self.rows = _located_rows(spark, tables_dir).cache()
        self.filtered = D.facet_filter(self.rows, common_names, life_stages)

    def panels(self) -> dict[str, DataFrame]:
        stats = D.summary_stats(self.filtered)
        return {
            "map_points": D.map_points(self.filtered),
            "summary_stats": stats,
            "format_stats": D.format_stats(stats),
            "histograms": D.histograms(self.filtered),
            "life_stage_counts": D.life_stage_counts(self.filtered),
            "scatter_points": D.scatter_points(self.filtered),
            "facet_options": D.facet_options(self.rows),
        }

    def close(self) -> None:
        self.rows.unpersist()


def facet_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by the default facet selection (every value of each facet)."""
    return D.facet_filter(_located_rows(spark, tables_dir))


def common_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scientific name with its common name."""
    from carapace.functions.names import common_name as label

    names = read_table(spark, tables_dir, "occurrences").select("scientific_name").distinct()
    return names.select("scientific_name", label("scientific_name").alias("common_name"))


def life_stage_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct life stage with its filled value."""
    from carapace.functions.names import life_stage_fill as fill

    stages = read_table(spark, tables_dir, "occurrences").select("life_stage").distinct()
    return stages.select("life_stage", fill("life_stage").alias("life_stage_clean"))


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.map_points(facet_filter(spark, tables_dir))


def map_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sighting density per map cell at zoom levels 0 to 10."""
    return D.map_pyramid(_located_rows(spark, tables_dir))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.scatter_points(facet_filter(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.summary_stats(facet_filter(spark, tables_dir))


def format_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.format_stats(D.summary_stats(facet_filter(spark, tables_dir)))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.histograms(facet_filter(spark, tables_dir))


def life_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.life_stage_counts(facet_filter(spark, tables_dir))


def facet_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.facet_options(_located_rows(spark, tables_dir))


def approx_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_summary_stats(_located_rows(spark, tables_dir))


def env_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.env_quantiles(_located_rows(spark, tables_dir))
