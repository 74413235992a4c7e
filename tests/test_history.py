"""Versions, report revisions, map cells, dataset overlap and the weekly chain.

All records and pages are made up for the tests.
"""

import datetime as dt
import json
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carapace.operators import dashboard as D
from carapace.operators import history as H
from carapace.operators import provenance as PR
from carapace.plans import ingest as I
from carapace.plans import pipeline
from carapace.plans import silver as SI
from carapace.schemas import SILVER_TABLE_SCHEMA
from carapace.streaming import upsert as U

DAYS = [dt.date(2026, 3, d) for d in (1, 8, 15, 22)]


def _snapshots(spark, held):
    """``held``: (day number, id, depth)."""
    rows = [("k", i, "Caretta caretta", None, 20.0, -50.0, "2020-05-01", depth, None, None, None, None, None, DAYS[d]) for d, i, depth in held]
    return spark.createDataFrame(rows, SILVER_TABLE_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", ingest_date date")


def _days(spark):
    return H.run_days(spark.createDataFrame([(d,) for d in DAYS] + [(None,)], "ingest_date date"))


def test_versions_end_when_values_change_or_a_run_lacks_the_id(spark):
    held = [(0, "same", 1.0), (1, "same", 1.0), (2, "same", 1.0), (3, "same", 1.0)]
    held += [(0, "changed", None), (1, "changed", None), (2, "changed", 2.0), (0, "back", 3.0), (2, "back", 3.0), (3, "back", 3.0)]
    got = {(r.occurrence_id, r.valid_from, r.valid_to, r.depth) for r in H.occurrence_versions(_snapshots(spark, held), _days(spark)).collect()}
    a, b, c, d = DAYS
    assert got == {("same", a, None, 1.0), ("changed", a, c, None), ("changed", c, d, 2.0), ("back", a, b, 3.0), ("back", c, None, 3.0)}


def test_history_gives_back_every_snapshot(spark, tables):
    rows, days = SI._active_snapshots(spark, tables)
    history = SI.occurrence_history(spark, tables)
    valid = (F.col("valid_from") <= F.col("ingest_date")) & F.expr("coalesce(valid_to > ingest_date, true)")
    rebuilt = history.join(days.select("ingest_date"), valid).select("species_key", "ingest_date", "occurrence_id", *H._VALUES)
    rows = rows.select(*rebuilt.columns)
    assert rows.count() == rebuilt.count() > 0 and rows.exceptAll(rebuilt).isEmpty()


def test_report_revisions(spark):
    held = [(0, "x", None), (0, "y", None), (1, "x", None), (2, "x", None)]
    got = H.report_revisions(_snapshots(spark, held), _days(spark)).collect()
    assert {(r.ingest_date, r.previous_date, r.year, r.month, r.previous_count, r.new_count) for r in got} == {
        (DAYS[1], DAYS[0], 2020, 5, 2, 1),
        (DAYS[3], DAYS[2], 2020, 5, 1, 0),
    }


def test_map_cells(spark):
    points = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (12.3, -45.6), (12.3, -45.6), (91.0, 0.0), (float("nan"), 0.0)]
    rows = spark.createDataFrame([(*p, "Other") for p in points], "latitude double, longitude double, common_name string")
    want = Counter()
    for level in range(5):
        size = 360 / 2**level
        for lat, lon in points[:5]:
            want[level, min(int((lon + 180) // size), 2**level - 1), min(int((lat + 90) // size), max(2**level // 2, 1) - 1)] += 1
    assert {(r.level, r.cell_x, r.cell_y): r.sightings for r in D.map_pyramid(rows, range(5)).collect()} == want


def test_dataset_overlap(spark):
    held = {"a": {1, 2, 3}, "b": {2, 3, 4}, "B": {3}, "": {9}}
    rows = [("k", f"2020-01-0{n}", 1.0, 2.0, name) for name, days in held.items() for n in days for _ in range(2)]
    rows += [("k", "no date", 1.0, 2.0, "a"), ("k", "2020-01-01", 1.0, 2.0, None)]
    got = PR.dataset_overlap(spark.createDataFrame(rows, "species_key string, event_date string, latitude double, longitude double, dataset_id string"))
    want = {(x, y, len(held[x] & held[y]), len(held[x]), len(held[y])) for x, y in combinations(sorted(held), 2) if held[x] & held[y]}
    assert {tuple(r) for r in got.collect()} == want


def test_top_dataset_of_an_anomalous_month(spark):
    month = ("North Atlantic", "Caretta caretta", 2020, 5)
    facts = [(*month, i, d) for i, d in [("1", "b"), ("1", "b"), ("2", "a"), ("3", "a"), ("4", None), ("5", None)]]
    keys = "ocean_basin string, scientific_name string, year bigint, month bigint"
    facts = spark.createDataFrame(facts, keys + ", occurrence_id string, dataset_id string")
    components = spark.createDataFrame([(*month, 1.0, 0.5, True), (*month[:3], 6, 1.0, 0.5, False)], keys + ", trend double, seasonal double, is_anomaly boolean")
    assert [tuple(r) for r in PR.anomaly_sources(facts, components).collect()] == [(*month, 6, 1.5, 5, 2, "a", 2)]


def test_weekly_run_is_one_chain(spark, scratch):
    record = lambda i: {"id": f"r{i}", "decimalLatitude": 20.0, "decimalLongitude": -50.0, "eventDate": "2020-05-01", "scientificName": "Caretta caretta"}
    page = lambda crawl, taxon, day, n: (crawl * 10 + taxon, crawl, taxon, 100, 0, dt.datetime(2026, 3, day, 5), 200, json.dumps({"results": [record(i) for i in range(n)]}))
    schema = "request_id bigint, crawl_id bigint, taxon_id bigint, page_size int, page_offset bigint, fetched_at timestamp, http_status int, body string"
    pages = spark.createDataFrame([page(1, 1, 8, 3), page(1, 2, 8, 4), page(2, 1, 15, 9)], schema)
    taxa = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", False)], "taxon_id bigint, species_key string, active boolean")
    steps = pipeline.run_pipeline(spark, pages, taxa, f"{scratch}/run").orderBy("step").collect()
    assert {r.run_date for r in steps} == {dt.date(2026, 3, 8)}
    assert [r.row_count for r in steps] == [7, 7, 7, 1, 0, 0, 0]
    with pytest.raises(I.IngestError):
        pipeline.run_pipeline(spark, pages, taxa, f"{scratch}/later", dt.date(2026, 3, 15))


def test_a_failed_batch_loses_no_row(spark, scratch, monkeypatch):
    body = lambda depth: json.dumps([{"id": "x", "decimalLatitude": 1.0, "decimalLongitude": 2.0, "depth": depth}])
    files = lambda k: spark.createDataFrame([(f"a/{k}.json", "a", DAYS[k], body(k))], "file_path string, species_key string, ingest_date date, body string")
    target, depth = f"{scratch}/silver", lambda: [(r.occurrence_id, r.depth) for r in U.read_target(spark, target).collect()]
    U.merge_batch(files(1), target, f"{scratch}/rejects", 0)
    with monkeypatch.context() as broken:
        broken.setattr(U, "best_versions", lambda rows: rows.withColumn("depth", F.raise_error(F.lit("lost")).cast("double")))
        with pytest.raises(Exception, match="lost"):
            U.merge_batch(files(2), target, f"{scratch}/rejects", 1)
    assert depth() == [("x", 1.0)]
    for _ in range(2):
        U.merge_batch(files(2), target, f"{scratch}/rejects", 1)
    U.merge_batch(files(0), target, f"{scratch}/rejects", 2)
    assert depth() == [("x", 2.0)]
