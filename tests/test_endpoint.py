"""Page walks through exchangeable transports.  All responses are made up for the tests."""

import json
import sys
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle

from carapace.sources import endpoint as E

# Executors can't import this module, so its transports travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Collection:
    """An endpoint that holds ``size`` records; listed tries of an offset fail."""

    size: int
    total: int | None = None
    #: (offset, attempt) -> status, or None for a lost connection.
    faults: tuple = ()

    def fetch(self, request, attempt):
        faults = dict(self.faults)
        if (request.offset, attempt) in faults:
            status = faults[request.offset, attempt]
            if status is None:
                raise ConnectionError("connection lost")
            return E.Response(status, "<html>busy</html>")
        stop = min(self.size, request.offset + request.size)
        results = [{"id": f"r{i}", "depth": 4.5} for i in range(request.offset, stop)]
        return E.Response(200, json.dumps({"total": self.total, "results": results}))


def _walk(spark, transport, size=10, **options):
    pages = E.fetch_walks(spark, transport, [E.PageRequest(1, 7, size, 0)], **options)
    return sorted(map(tuple, E.page_records(pages).drop("record").collect()), key=lambda r: (r[2], r[3] or 0))


@pytest.mark.parametrize("total", [None, 25, 5, 900])
def test_walk_reads_every_record_whatever_total_is_claimed(spark, total):
    rows = _walk(spark, Collection(25, total))
    assert [(r[2], r[3], r[4]) for r in rows] == [(i // 10 * 10, i % 10, f"r{i}") for i in range(25)]
    assert {r[5:] for r in rows} == {(1, 200)}


def test_full_last_page_and_empty_collection(spark):
    assert len(_walk(spark, Collection(20, 20))) == 20
    assert _walk(spark, Collection(0)) == []


def test_failed_try_is_repeated(spark):
    rows = _walk(spark, Collection(25, 25, (((10, 1), None), ((20, 1), 503))))
    assert {(r[2], r[5], r[6]) for r in rows} == {(0, 1, 200), (10, 2, 200), (20, 2, 200)}


def test_needed_page_that_keeps_failing(spark):
    lost = Collection(25, 25, (((10, 1), 429), ((10, 2), None)))
    with pytest.raises(E.EndpointError, match="offset 10 .status 429"):
        _walk(spark, lost)
    assert _walk(spark, lost, on_failure="row") == [(1, 7, 10, None, None, 2, 429)]
    never = Collection(25, 25, (((0, 1), None), ((0, 2), None)))
    assert _walk(spark, never, on_failure="row") == [(1, 7, 0, None, None, 2, None)]


def test_failure_beyond_the_last_page_does_not_count(spark):
    assert len(_walk(spark, Collection(15, 900, (((20, 1), 500), ((20, 2), 500))))) == 15


def test_record_cap_ends_with_a_whole_page(spark):
    assert len(_walk(spark, Collection(95, 95), record_cap=15, max_parallel=1)) == 20


def test_page_must_be_a_json_object(spark):
    for body in ("[]", "", "{", '{"results": [NaN]}', None):
        assert E._page(E.Response(200, body)) is None
    transport = Replies('{"results": null}')
    assert E.fetch_page(transport, E.PageRequest(1, 2, 5, 0), 2) == (1, 2, 5, 0, 1, 200, None, [])


@dataclass(frozen=True)
class Replies:
    body: str

    def fetch(self, request, attempt):
        return E.Response(200, self.body)


def test_recorded_responses_are_replayed_try_by_try(spark, scratch):
    rows = [(1, 7, 0, 20, 2, 200, '{"results": [{"id": "a"}]}'), (1, 7, 0, 10, 1, 500, None)]
    recorded = spark.createDataFrame(
        rows, "crawl_id long, taxon_id long, page_offset long, fetched_at int, request_id long, http_status int, body string"
    )
    transport = E.record_responses(recorded, f"{scratch}/recorded")
    request = E.PageRequest(1, 7, 10, 0)
    assert transport.fetch(request, 1) == E.Response(500, None)
    assert transport.fetch(request, 2).status == 200
    for missing in ((request, 3), (E.PageRequest(1, 7, 10, 10), 1)):
        with pytest.raises(ConnectionError):
            transport.fetch(*missing)
