"""Whole jobs and panel queries against plain-Python versions or hand-made rows."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np

from carapace.functions.json import record_array
from carapace.operators import dashboard as D
from carapace.operators import models as M
from carapace.operators import series as S
from carapace.operators.stl import stl
from carapace.plans import dashboard, ingest, models, scoring, silver
from carapace.session import read_table
from test_ingest import Pages, _listing, _taxa


def test_members_keep_their_source_text(spark):
    cases = {
        '[{"id":"a","depth":49.0,"sst":4.50},{"id":1e2,"depth":true}]': [("a", "49.0", "4.50"), ("1e2", "true", None)],
        '[{"id":"a","id":"b","flags":{"depth":1.50}}]': [("b", None, None)],  # a repeated member
        '[{"id":"x"},5,null,{"depth":2.50}]': [("x", None, None), None, None, (None, "2.50", None)],
        '[{"id":"say \\"depth\\": 1.50"}]': [('say "depth": 1.50', None, None)],
        ' [ ] ': [],
        '[{"id":"a"}] x': None,
        '[{"id":"a"}],[{"id":"b"}]': None,
        '[{"id":"a"},{"id":': None,
        '{"id":"a"}': None,
        "": None,
    }
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    got = {r[0]: r[1] for r in df.select("body", record_array("body", ["id", "depth", "sst"])).collect()}
    for body, want in cases.items():
        assert (None if got[body] is None else [e and tuple(e) for e in got[body]]) == want, body


def test_rerun_without_records_empties_the_day(spark, scratch):
    full, empty = Pages(), Pages()
    full.walk(1, 10, 10, 5)
    empty.walk(2, 10, 10, 0)
    taxa = _taxa(spark, [10])
    ingest.land_bronze(spark, full.df(spark), taxa, scratch)
    assert _listing(scratch) == ["raw_page_001.json"]
    ingest.land_bronze(spark, empty.df(spark), taxa, scratch)
    assert _listing(scratch) == []


def test_models_are_read_by_another_session(spark, tables):
    report = models.model_build(spark, tables)
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    occurrences = models.occurrences(spark, tables)
    expected = {"staging": M.staging_model(occurrences), "facts": models.fact_sightings(spark, tables), "report": report}
    for name, want in expected.items():
        stored = other.table(f"{M.MODEL_DATABASE}.{name}")
        assert stored.columns == want.columns
        assert Counter(map(str, stored.collect())) == Counter(map(str, want.collect()))


def test_runs_are_appended_to_one_table(spark, tables):
    first, second = scoring.run_log(spark, tables).first(), scoring.run_log(spark, tables).first()
    assert first.run_id != second.run_id and first[1:] == second[1:]
    runs = spark.read.parquet(f"{ingest.new_output_dir(spark, 'x').rpartition('/')[0]}/scoring-runs")
    assert runs.where(runs.run_id.isin(first.run_id, second.run_id)).count() == 2


def test_site_series_components(spark):
    line = [2 + 0.5 * i + math.sin(math.pi * i / 6) for i in range(60)]
    sites = spark.createDataFrame(
        [(1, line), (2, [None, float("nan"), *map(float, range(23))]), (3, [5.0, None] * 30), (4, [])],
        "site long, y array<double>",
    )
    rows = S.decompose_arrays(sites, "site", "y").collect()
    assert Counter(r.site for r in rows) == {1: 60, 3: 30}
    got = sorted((r.position, r.observed, r.trend, r.seasonal, r.residual) for r in rows if r.site == 1)
    assert np.allclose(got, np.column_stack([range(60), line, *stl(np.array(line))]))


def _bodies(spark, tables):
    for f in read_table(spark, tables, "bronze_files").collect():
        try:
            yield f, json.loads(f.body)
        except (TypeError, ValueError):
            yield f, None


def test_day_selection_and_stage_counts(spark, odd_tables):
    files = list(_bodies(spark, odd_tables))
    latest = max(f.ingest_date for f, _ in files)
    got = {(r.file_path, r.parses) for r in silver.bronze_day_select(spark, odd_tables).collect()}
    assert got == {(f.file_path, b is not None) for f, b in files if f.ingest_date == latest}

    want = defaultdict(lambda: [0, 0, 0])
    for f, body in files:
        counts = want[f.species_key, f.ingest_date]
        counts[0] += 1
        counts[1] += body is None
        counts[2] += len(body or [])
    stages = silver.stage_counts(spark, odd_tables).collect()
    assert {(r.species_key, r.ingest_date): [r.files, r.rejected_files, r.raw_records] for r in stages} == want
    clean = silver.clean_rows(
        read_table(spark, odd_tables, "bronze_files"), ("species_key", "ingest_date", "occurrence_id")
    ).collect()
    assert Counter((r.species_key, r.ingest_date) for r in clean) == Counter(
        {(r.species_key, r.ingest_date): r.clean_records for r in stages}
    )


def test_changes_between_two_runs(spark):
    def day(date, records):
        body = json.dumps([{"decimalLatitude": 1, "decimalLongitude": 2, **r} for r in records])
        return (f"a/{date}", "a", date, body)

    first, second = dt.date(2026, 3, 8), dt.date(2026, 3, 15)
    files = spark.createDataFrame(
        [
            day(first, [{"id": "gone"}, {"id": "same"}, {"id": "deeper", "depth": 1}]),
            day(second, [{"id": "new"}, {"id": "same"}, {"id": "deeper", "depth": 2}, {"id": "late"}]),
        ],
        "file_path string, species_key string, ingest_date date, body string",
    )
    rows = silver.changes_between_runs(files).collect()
    assert [tuple(r) for r in rows] == [("a", second, first, 2, 1, 1, 1)]


def test_refresh_panels(spark, tables):
    refresh = dashboard.DashboardRefresh(spark, tables, common_names=["Loggerhead"])
    rows = [r for r in refresh.rows.collect() if r.common_name == "Loggerhead"]
    panels = refresh.panels()
    points = Counter((r.latitude, r.longitude) for r in panels["map_points"].collect())
    assert points == Counter((r.latitude, r.longitude) for r in rows)
    both = [r for r in rows if r.sea_surface_temp is not None and r.depth is not None]
    scatter = Counter((r.sea_surface_temp, r.depth) for r in panels["scatter_points"].collect())
    assert scatter == Counter((r.sea_surface_temp, r.depth) for r in both)
    assert refresh.rows.is_cached
    refresh.close()


def test_timeline_months(spark, tables):
    report = {tuple(r)[:5] for r in models.monthly_report(spark, tables).collect()}
    timeline = models.basin_timeline(spark, tables).collect()
    assert {(r.ocean_basin, r.scientific_name, r.year, r.month, r.sighting_count) for r in timeline} == report
    assert all(r.month_start == dt.date(r.year, r.month, 1) for r in timeline)


def test_quantiles_are_close_to_exact_ones(spark, tables):
    rows = D.dashboard_rows(read_table(spark, tables, "occurrences"))
    exact = defaultdict(list)
    for r in rows.collect():
        for measure in ("sea_surface_temp", "depth"):
            if r[measure] is not None:
                exact[r.common_name, measure].append(r[measure])
    got = D.env_quantiles(rows).collect()
    assert {(r.common_name, r.measure): r.n for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        values = sorted(exact[r.common_name, r.measure])
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert low - 2 <= share * len(values) <= high + 2
