"""Queries with a plain-SQL statement agree with DuckDB on the sf0.01 and odd tables."""

import pytest

from carapace.plans import dashboard, models, quality, scoring
from tests.oracle import assert_same

CASES = [
    (models.monthly_report, models.MONTHLY_REPORT_SQL),
    (models.fact_sightings, models.FACT_SIGHTINGS_SQL),
    (models.reportable_rows, models.REPORTABLE_ROWS_SQL),
    (models.safe_date, models.SAFE_DATE_SQL),
    (models.ocean_basin, models.OCEAN_BASIN_SQL),
    (models.report_sorted, models.REPORT_SORTED_SQL),
    (models.timeline_sorted, models.TIMELINE_SORTED_SQL),
    (models.month_start, models.MONTH_START_SQL),
    (quality.check_not_null, models.CHECK_NOT_NULL_SQL),
    (dashboard.dashboard_rows, dashboard.DASHBOARD_ROWS_SQL),
    (dashboard.summary_stats, dashboard.SUMMARY_STATS_SQL),
    (dashboard.life_stage_counts, dashboard.LIFE_STAGE_COUNTS_SQL),
    (dashboard.facet_options, dashboard.FACET_OPTIONS_SQL),
    (dashboard.histograms, dashboard.HISTOGRAMS_SQL),
    (scoring.min_history, scoring.MIN_HISTORY_SQL),
    (scoring.skipped_series, scoring.SKIPPED_SERIES_SQL),
    (scoring.series_order, scoring.SERIES_ORDER_SQL),
    (scoring.residual_flags, scoring.RESIDUAL_FLAGS_SQL),
    (scoring.anomaly_summary, scoring.ANOMALY_SUMMARY_SQL),
    (scoring.run_metrics, scoring.RUN_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_duckdb(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)
