"""Paged replay, record cap, restart offsets and bronze landing on hand-made pages.

All page bodies and ids here are made up for the tests.
"""

import datetime as dt
import json
import os

from carapace.plans import ingest as I
from carapace.sources import bronze as B
from carapace.sources import pages as P

T0 = dt.datetime(2026, 3, 8, 1, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "request_id bigint, crawl_id bigint, taxon_id bigint, page_size int, page_offset bigint, "
    "fetched_at timestamp, http_status int, body string"
)


def _records(start, n, taxon):
    return [{"id": f"t{taxon}-{i}", "depth": i} for i in range(start, start + n)]


def _body(records=None, with_results=True):
    doc = {"total": 999}
    if with_results:
        doc["results"] = records or []
    return json.dumps(doc)


class Pages:
    def __init__(self):
        self.rows = []

    def add(self, crawl, taxon, size, offset, status=200, body=None, minutes=0):
        rid = len(self.rows) + 1
        self.rows.append((rid, crawl, taxon, size, offset, T0 + dt.timedelta(minutes=minutes + rid), status, body))

    def walk(self, crawl, taxon, size, total):
        off = 0
        while True:
            n = max(0, min(size, total - off))
            self.add(crawl, taxon, size, off, body=_body(_records(off, n, taxon)))
            if n < size:
                break
            off += size

    def df(self, spark):
        return spark.createDataFrame(self.rows, SCHEMA)


def _taxa(spark, ids, inactive=()):
    rows = [(t, f"sp_{t}", f"Sp {t}", f"C{t}", t not in inactive) for t in ids]
    return spark.createDataFrame(rows, "taxon_id bigint, species_key string, scientific_name string, common_name string, active boolean")


def test_walk_stop_rules_and_failures(spark):
    p = Pages()
    p.walk(1, 10, 10, 0)  # one empty page
    p.walk(1, 20, 10, 20)  # two full pages, then an empty one
    p.walk(1, 30, 10, 25)  # short last page
    p.add(1, 40, 10, 0, body=_body(with_results=False))  # no results member
    p.add(1, 50, 10, 0, body=_body(_records(0, 10, 50)))
    p.add(1, 50, 10, 10, status=500, body=None)  # error never retried
    p.add(1, 60, 10, 0, status=503, body="<html>busy</html>")
    p.add(1, 60, 10, 0, body=_body(_records(0, 3, 60)), minutes=5)  # retry succeeds
    p.add(1, 70, 10, 0, body=_body(_records(0, 10, 70)))
    p.add(1, 70, 10, 20, body=_body(_records(20, 2, 70)))  # offset 10 missing
    pages, taxa = p.df(spark), _taxa(spark, [10, 20, 30, 40, 50, 60, 70])
    recs = I.paged_records(pages, taxa).groupBy("taxon_id").count().collect()
    assert {r.taxon_id: r["count"] for r in recs} == {20: 20, 30: 25, 60: 3}
    status = {r.taxon_id: r for r in I.pair_status(pages, taxa).collect()}
    assert status[10].status == "complete" and status[10].records_kept == 0
    assert status[40].status == "complete"
    assert (status[50].status, status[50].resume_offset, status[50].records_kept) == ("failed", 10, 10)
    assert (status[60].status, status[60].resume_offset) == ("complete", None)
    assert (status[70].status, status[70].resume_offset) == ("incomplete", 10)


def test_record_cap_rounds_up_to_a_page(spark):
    p = Pages()
    for off in range(0, 100, 10):
        p.add(1, 10, 10, off, body=_body(_records(off, 10, 10)))
    pages = p.df(spark)
    summary = P.walk_summary(pages, cap=15).first()
    assert (summary.pages_read, summary.records_kept, summary.capped) == (2, 20, True)
    assert P.kept_records(pages, cap=15).count() == 20


def test_inactive_taxa_are_skipped(spark):
    p = Pages()
    p.walk(1, 10, 10, 5)
    p.walk(1, 11, 10, 5)
    recs = I.paged_records(p.df(spark), _taxa(spark, [10, 11], inactive={11}))
    assert {r.taxon_id for r in recs.select("taxon_id").distinct().collect()} == {10}


def test_json_records_keeps_retries_and_skips_bad_bodies(spark):
    p = Pages()
    p.add(1, 10, 10, 0, body=_body([{"id": "a"}, {"id": 7}]))
    p.add(1, 10, 10, 0, body=_body([{"id": "a"}, {"id": 7}]))
    p.add(1, 10, 10, 10, body='{"total": 3, "results": [{"id": "b"')  # truncated
    p.add(1, 10, 10, 20, status=500, body=None)
    rows = P.json_records(p.df(spark)).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.position, r.occurrence_id) for r in rows] == [(1, 0, "a"), (1, 1, None), (2, 0, "a"), (2, 1, None)]
    assert json.loads(rows[1].record) == {"id": 7}


def test_landing_round_trip(spark, scratch):
    p = Pages()
    p.walk(1, 10, 1000, 2500)
    pages, taxa = p.df(spark), _taxa(spark, [10])
    run = I.land_bronze(spark, pages, taxa, scratch, chunk_size=1000)
    files = {r.file_path: r for r in run.files.collect()}
    assert sorted(files) == [f"sp_10/2026/03/08/raw_page_00{k}.json" for k in (1, 2, 3)]
    assert [files[f].record_count for f in sorted(files)] == [1000, 1000, 500]
    with open(os.path.join(scratch, "sp_10/2026/03/08/raw_page_002.json")) as fh:
        body = json.load(fh)
    assert body[0] == {"id": "t10-1000", "depth": 1000} and len(body) == 1000
    assert _listing(scratch) == sorted(os.path.basename(f) for f in files)
    back = B.bronze_records(B.read_bronze_folder(spark, scratch))
    assert back.count() == 2500
    # A smaller rerun of the same day replaces the folder: no stale chunks.
    q = Pages()
    q.walk(2, 10, 1000, 900)
    I.land_bronze(spark, q.df(spark), taxa, scratch, chunk_size=1000)
    assert _listing(scratch) == ["raw_page_001.json"]


def _listing(root):
    # Hidden files are the local file system's checksums of the chunk files.
    return sorted(f for f in os.listdir(os.path.join(root, "sp_10/2026/03/08")) if not f.startswith("."))
