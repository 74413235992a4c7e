"""The paged occurrence endpoint as a Spark data source.

A walk reads the pages 0, s, 2s, ... of one taxon up to the first page shorter
than s.  Every page is one partition of the source, fetched on an executor
through a transport.  Pages are requested in waves: the first page of every walk
tells how many records to expect, so the rest follow together.  Fetched waves
are kept as Parquet, so a lost executor repeats only requests of its own wave.

A transport is any picklable object with ``fetch(request, attempt)`` that returns a
``Response`` or raises ``OSError`` when the connection fails.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.window import Window

from carapace.session import new_output_dir
from carapace.sources.files import file_system

PAGE_SIZE = 10_000
#: Pages of one walk that are requested together, whatever total the endpoint claims.
PAGES_PER_WAVE = 256
PAIR = ("crawl_id", "taxon_id")

PAGE_SCHEMA = (
    "crawl_id bigint, taxon_id bigint, page_size int, page_offset bigint, attempts int, http_status int, "
    "total bigint, records array<struct<occurrence_id: string, record: string>>"
)


class EndpointError(RuntimeError):
    """Pages that a walk needs could not be fetched."""


@dataclass(frozen=True)
class PageRequest:
    """``crawl_id`` names the run that asks; the endpoint does not see it."""

    crawl_id: int
    taxon_id: int
    size: int
    offset: int


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None


class Transport(Protocol):
    def fetch(self, request: PageRequest, attempt: int) -> Response: ...


@dataclass(frozen=True)
class HttpTransport:
    """Requests pages over HTTP, by ``taxonid``, ``size`` and ``offset``."""

    url: str
    timeout: float = 60.0

    def fetch(self, request: PageRequest, attempt: int) -> Response:
        query = urllib.parse.urlencode(
            {"taxonid": request.taxon_id, "size": request.size, "offset": request.offset}
        )
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as reply:
                return Response(reply.status, reply.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as error:
            return Response(error.code, None)
        except HTTPException as error:
            raise ConnectionError(str(error)) from error


@dataclass(frozen=True)
class ReplayTransport:
    """Answers from recorded responses, the nth try of a request with its nth one.

    A try without a recorded response is a lost connection.
    """

    folder: str

    def fetch(self, request: PageRequest, attempt: int) -> Response:
        store, root = file_system(self.folder)
        folder = f"{root}/crawl_id={request.crawl_id}/taxon_id={request.taxon_id}/page_offset={request.offset}"
        if store.get_file_info(folder).type == fs.FileType.NotFound:
            raise ConnectionError(f"no response recorded for {request}")
        tries = ds.dataset(folder, filesystem=store, format="parquet").to_table(filter=ds.field("attempt") == attempt)
        if not tries.num_rows:
            raise ConnectionError(f"no response recorded for try {attempt} of {request}")
        row = tries.to_pylist()[0]
        return Response(row["http_status"], row["body"])


def record_responses(responses: DataFrame, folder: str) -> ReplayTransport:
    """Store recorded responses so that executors can look up single requests."""
    request = [*PAIR, "page_offset"]
    tries = F.row_number().over(Window.partitionBy(*request).orderBy("fetched_at", "request_id"))
    numbered = responses.select(*request, tries.alias("attempt"), "http_status", "body")
    numbered.write.partitionBy(*request).parquet(folder)
    return ReplayTransport(folder)


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _page(response: Response) -> dict | None:
    """The page of a usable response: status 200 and a JSON object."""
    if response.status != 200 or response.body is None:
        return None
    try:
        page = json.loads(response.body, parse_constant=_refuse)
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def fetch_page(transport: Transport, request: PageRequest, attempts: int) -> tuple:
    """One row of ``PAGE_SCHEMA``; ``records`` is None if every try failed."""
    status = None
    for attempt in range(1, attempts + 1):
        try:
            response = transport.fetch(request, attempt)
        except OSError:
            continue
        status = response.status
        page = _page(response)
        if page is not None:
            results, total = page.get("results"), page.get("total")
            records = [
                (
                    r["id"] if isinstance(r, dict) and isinstance(r.get("id"), str) else None,
                    json.dumps(r, ensure_ascii=False, separators=(",", ":")),
                )
                for r in (results if isinstance(results, list) else [])
            ]
            known = total if isinstance(total, int) and 0 <= total < 1 << 62 else None
            return (*_key(request), attempt, status, known, records)
    return (*_key(request), attempts, status, None, None)


def _key(request: PageRequest) -> tuple:
    return request.crawl_id, request.taxon_id, request.size, request.offset


class _PagePartition(InputPartition):
    def __init__(self, request: PageRequest):
        super().__init__(request)
        self.request = request


class _PageReader(DataSourceReader):
    def __init__(self, transport: Transport, requests: Sequence[PageRequest], attempts: int):
        self.transport, self.requests, self.attempts = transport, requests, attempts

    def partitions(self) -> list[_PagePartition]:
        return [_PagePartition(r) for r in self.requests]

    def read(self, partition: _PagePartition) -> Iterator[tuple]:
        yield fetch_page(self.transport, partition.request, self.attempts)


def endpoint_pages(
    spark: SparkSession, transport: Transport, requests: Sequence[PageRequest], attempts: int = 2
) -> DataFrame:
    """One row per request, each fetched in a partition of its own when the result is read."""

    class PagedEndpoint(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_endpoint"

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _PageReader(transport, requests, attempts)

    spark.dataSource.register(PagedEndpoint)
    return spark.read.format("paged_endpoint").load()


def _ended() -> Column:
    # A walk ends with its first short page, or with one that could not be fetched.
    return F.col("records").isNull() | (F.size("records") < F.col("page_size"))


def fetch_walks(
    spark: SparkSession,
    transport: Transport,
    walks: Sequence[PageRequest],
    attempts: int = 2,
    record_cap: int | None = None,
    max_parallel: int | None = None,
    on_failure: str = "raise",
) -> DataFrame:
    """The pages of every walk, from its first request to its end.

    Pages requested beyond a short page are dropped.  With ``record_cap``, a walk
    also ends with the page that reaches it.  ``max_parallel`` bounds the number of
    simultaneous requests.  If a needed page fails ``attempts`` times, the call
    raises ``EndpointError``; with ``on_failure="row"`` the walk consists of that page
    alone, without records.
    """
    if on_failure not in ("raise", "row"):
        raise ValueError(f"on_failure is 'raise' or 'row', not {on_failure!r}")
    if any(w.size < 1 for w in walks):
        raise ValueError("pages hold at least one record")
    folder = new_output_dir(spark, "fetched")
    last_page = {
        (w.crawl_id, w.taxon_id): None if record_cap is None else w.offset + (-(-record_cap // w.size) - 1) * w.size
        for w in walks
    }
    wave = list(walks)
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(folder)
    while wave:
        pages = endpoint_pages(spark, transport, wave, attempts)
        if max_parallel:
            pages = pages.coalesce(max_parallel)
        pages.write.mode("append").parquet(folder)
        # One row per unfinished walk.
        state = (
            spark.read.parquet(folder)
            .groupBy(*PAIR, "page_size")
            .agg(
                F.bool_or(_ended()).alias("ended"),
                F.max("page_offset").alias("reached"),
                F.max("total").alias("total"),
            )
            .where(~F.col("ended"))
        )
        wave = []
        for walk in state.collect():
            following = walk.reached + walk.page_size
            # A total that is a multiple of the page size needs an empty page as its end.
            expected = ((walk.total or 0) - following) // walk.page_size + 1
            last = last_page[walk.crawl_id, walk.taxon_id]
            offsets = range(following, following + max(1, min(expected, PAGES_PER_WAVE)) * walk.page_size, walk.page_size)
            wave += [
                PageRequest(walk.crawl_id, walk.taxon_id, walk.page_size, offset)
                for offset in offsets
                if last is None or offset <= last
            ]
    pages = spark.read.parquet(folder)
    # One row per walk: its first short or failed page.
    end = F.min(F.struct("page_offset", F.col("records").isNull().alias("failed"))).alias("end")
    ends = pages.where(_ended()).groupBy(*PAIR).agg(end)
    up_to_end = F.coalesce(F.col("page_offset") <= F.col("end.page_offset"), F.lit(True))
    needed = (
        pages.join(ends, [*PAIR], "left")
        .withColumn("failed", F.coalesce("end.failed", F.lit(False)))
        .where(F.when(F.col("failed"), F.col("page_offset") == F.col("end.page_offset")).otherwise(up_to_end))
    )
    if on_failure == "raise":
        failed = needed.where("failed").orderBy(*PAIR).limit(10).collect()
        if failed:
            places = ", ".join(f"taxon {r.taxon_id} at offset {r.page_offset} (status {r.http_status})" for r in failed)
            raise EndpointError(f"failed {attempts} times: {places}")
    return needed.drop("end", "failed")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record; a failed page keeps one row without a record."""
    place = F.when(F.col("records").isNotNull(), F.col("position"))
    return (
        pages.where("records IS NULL OR size(records) > 0")
        .select("*", F.posexplode_outer("records").alias("position", "item"))
        .select(*PAIR, "page_offset", place.alias("position"), "item.*", "attempts", "http_status")
    )
