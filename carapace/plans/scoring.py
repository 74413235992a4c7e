"""Anomaly scoring jobs: series selection, robust STL, flags, summary and run log.

``score_report`` is the whole job.  It writes the per-month components and
flags as a Parquet table first and derives everything else from that table,
so the decomposition runs once and later steps do not recompute it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.operators import series as S
from carapace.operators.stl import STLParams
from carapace.plans.models import MODELS_SQL_PREFIX, monthly_report
from carapace.session import new_output_dir, read_table, shared_dir
from carapace.sources import results as R

MODEL_NAME = "STL"

# DuckDB SQL of the series steps over the report, with the median-centred
# residual standing in for the decomposition's.
_SERIES_SQL = """
, keyed AS (
    SELECT * FROM report WHERE ocean_basin IS NOT NULL AND scientific_name IS NOT NULL
), lengths AS (
    SELECT ocean_basin, scientific_name, CAST(count(*) AS BIGINT) AS n_months FROM keyed GROUP BY 1, 2
), scored AS (
    SELECT k.*, median(k.sighting_count) OVER (PARTITION BY k.ocean_basin, k.scientific_name) AS med,
           max(k.sighting_count) OVER (PARTITION BY k.ocean_basin, k.scientific_name) AS top
    FROM keyed k JOIN lengths l USING (ocean_basin, scientific_name) WHERE l.n_months >= 24
), resid AS (
    SELECT ocean_basin, scientific_name, year, month, sighting_count, top,
           CAST(sighting_count - med AS DOUBLE) AS residual FROM scored
), stats AS (
    SELECT *, avg(residual) OVER w AS m, stddev_pop(residual) OVER w AS s
    FROM resid WINDOW w AS (PARTITION BY ocean_basin, scientific_name)
), flags AS (
    SELECT ocean_basin, scientific_name, year, month, residual,
           (s >= 1e-9 * greatest(1, top) AND abs(residual - m) > 2 * s) AS is_anomaly
    FROM stats
), summary AS (
    SELECT ocean_basin, scientific_name, CAST(count(*) AS BIGINT) AS n_months,
           CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomaly_count,
           avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual
    FROM flags GROUP BY 1, 2
)
"""

MIN_HISTORY_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + "SELECT * FROM lengths WHERE n_months >= 24"
SKIPPED_SERIES_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + "SELECT * FROM lengths WHERE n_months < 24"
SERIES_ORDER_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + """
SELECT ocean_basin, scientific_name, year, month, sighting_count,
       CAST(row_number() OVER (PARTITION BY ocean_basin, scientific_name ORDER BY year, month) - 1 AS INTEGER) AS position
FROM scored
"""
RESIDUAL_FLAGS_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + "SELECT * FROM flags"
ANOMALY_SUMMARY_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + "SELECT * FROM summary"
RUN_METRICS_SQL = MODELS_SQL_PREFIX + _SERIES_SQL + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM report) AS total_rows,
       (SELECT CAST(coalesce(sum(anomaly_count), 0) AS BIGINT) FROM summary) AS total_anomalies,
       (SELECT CAST(count(*) AS BIGINT) FROM summary) AS groups_scored
"""


@dataclass
class ScoringRun:
    """Where one scoring run put its outputs, and its summary."""

    run_id: str
    components_path: str
    skipped_path: str
    results_path: str
    runs_path: str
    summary: DataFrame
    run_record: DataFrame


def score_report(
    spark: SparkSession,
    report: DataFrame,
    out_root: str,
    runs_path: str | None = None,
    min_rows: int = S.MIN_ROWS,
    params: STLParams = STLParams(),
    threshold: float = S.THRESHOLD_STD,
) -> ScoringRun:
    """Score every long-enough series of ``report`` and record the run.

    Writes under ``out_root``: ``components`` (per-month trend, seasonal,
    residual and flag), ``skipped`` (series too short), and
    ``results/<run_id>`` (the summary CSV).  Appends one record to the runs
    table at ``runs_path`` (default ``out_root/runs``).
    """
    run_id = R.new_run_id()
    components_path = f"{out_root}/components"
    skipped_path = f"{out_root}/skipped"
    results_path = f"{out_root}/results/{run_id}"
    runs_path = runs_path or f"{out_root}/runs"

    components, _ = S.score_series(report, min_rows, params, threshold)
    components.write.mode("overwrite").parquet(components_path)
    S.skipped_series(report, min_rows).write.mode("overwrite").parquet(skipped_path)

    stored = spark.read.parquet(components_path)
    summary = S.round_stats(S.anomaly_summary(stored))
    R.write_results_csv(summary, results_path)
    summary = R.read_results_csv(spark, results_path)
    metrics = S.run_metrics(report, summary)
    record = R.append_run(spark, runs_path, run_id, metrics, MODEL_NAME, params.period, threshold)
    return ScoringRun(run_id, components_path, skipped_path, results_path, runs_path, summary, record)


def notification_lines(spark: SparkSession, results_path: str) -> DataFrame:
    """Lines reporting each series' anomaly count and the total, from a summary CSV.

    A missing file gives no lines.
    """
    from carapace.session import path_exists

    if not path_exists(spark, results_path):
        return spark.createDataFrame([], "kind string, line string")
    return S.anomaly_report(R.read_results_csv(spark, results_path))


# ---------------------------------------------------------------- query jobs


def min_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.min_history(monthly_report(spark, tables_dir))


def skipped_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.skipped_series(monthly_report(spark, tables_dir))


def series_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_order(monthly_report(spark, tables_dir))


def stl_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stl_decompose(monthly_report(spark, tables_dir))


def stl_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of every nesting site's series, in the form other STL programs can be compared with."""
    return S.decompose_arrays(read_table(spark, tables_dir, "site_series"), "site_id", "monthly_index")


def _median_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ordered = S.series_order(monthly_report(spark, tables_dir))
    return S.residual_flags(S.median_residuals(ordered), scale="sighting_count")


def residual_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags on the median-centred residual of each scored series."""
    return _median_flags(spark, tables_dir).select(
        "ocean_basin", "scientific_name", "year", "month", "residual", "is_anomaly"
    )


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.anomaly_summary(_median_flags(spark, tables_dir))


def round_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.round_stats(anomaly_summary(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.run_metrics(monthly_report(spark, tables_dir), anomaly_summary(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.anomaly_report(anomaly_summary(spark, tables_dir))


def results_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rounded summary as CSV and return its rows read back."""
    path = f"{new_output_dir(spark, 'results')}/anomaly_results"
    R.write_results_csv(round_stats(spark, tables_dir), path)
    return R.read_results_csv(spark, path)


def results_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back a summary CSV written from the rounded summary."""
    return results_csv_write(spark, tables_dir)


def anomaly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole scoring job over the monthly report; returns the summary."""
    run = score_report(spark, monthly_report(spark, tables_dir), new_output_dir(spark, "scoring"))
    return run.summary


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the report and return the record that it appended to the standing runs table."""
    runs = f"{shared_dir(spark)}/carapace/scoring-runs"
    run = score_report(spark, monthly_report(spark, tables_dir), new_output_dir(spark, "scoring"), runs)
    return run.run_record


def anomaly_notification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the report, then report the latest summary file as text lines."""
    out_root = new_output_dir(spark, "scoring")
    run = score_report(spark, monthly_report(spark, tables_dir), out_root)
    lines = notification_lines(spark, run.results_path)
    # The run's log: the lines as one small text file (one line per series).
    lines.select("line").coalesce(1).write.mode("overwrite").text(f"{out_root}/notification")
    return lines
