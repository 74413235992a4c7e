"""Bronze parsing, typing, deduplication and silver storage on hand-made files.

The records here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from carapace.plans import silver as SI
from carapace.sources import bronze as B

DAY = dt.date(2026, 3, 8)
FILES = "file_path string, species_key string, ingest_date date, body string"


def _file(path, species, records, day=DAY, raw=None):
    body = raw if raw is not None else json.dumps(records, indent=2)
    return (path, species, day, body)


def _rec(i, **kw):
    base = {"id": i, "decimalLatitude": 10.0, "decimalLongitude": 20.0, "scientificName": "Caretta caretta"}
    base.update(kw)
    return base


def test_truncated_file_is_rejected_whole(spark):
    good = _file("a/2026/03/08/raw_page_001.json", "a", [_rec("x"), _rec("y")])
    bad = _file("a/2026/03/08/raw_page_002.json", "a", None, raw='[\n  {"id": "q"},\n  {"id": "r", "dep')
    null = _file("a/2026/03/08/raw_page_003.json", "a", None, raw=None)
    files = spark.createDataFrame([good, bad, (null[0], null[1], null[2], None)], FILES)
    assert B.bronze_records(files).count() == 2
    rejects = {r.file_path: r.body_chars for r in B.rejected_files(files).collect()}
    assert rejects == {bad[0]: len(bad[3]), null[0]: 0}


def test_silver_job_and_warehouse_load(spark, scratch):
    d1, d2 = dt.date(2026, 3, 8), dt.date(2026, 3, 15)
    files = spark.createDataFrame(
        [
            _file("a/2026/03/08/raw_page_001.json", "a", [_rec("1"), _rec("2")], d1),
            _file("a/2026/03/15/raw_page_001.json", "a", [_rec("1"), _rec("1"), _rec("3", decimalLatitude=None)], d2),
            _file("b/2026/03/15/raw_page_001.json", "b", [_rec("1")], d2),
        ],
        FILES,
    )
    root = f"{scratch}/silver"
    run = SI.run_silver(spark, files, ["a", "b", "c"], root, d2)
    assert (run.raw_records, run.clean_records) == (4, 2)
    got = sorted((r.species_key, r.occurrence_id) for r in run.rows.collect())
    assert got == [("a", "1"), ("b", "1")]
    table = SI.load_warehouse(spark, root, ["a", "b", "c"], f"{scratch}/warehouse")
    assert table.count() == 2


def test_weekly_changes_counts(spark, tables):
    out = SI.weekly_changes(spark, tables).collect()
    assert out
    for r in out:
        assert r.added >= 0 and r.removed >= 0 and r.changed >= 0 and r.unchanged >= 0
