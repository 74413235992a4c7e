"""Recorded responses of the paged occurrence endpoint.

Each row of the recorded table is one HTTP request: (crawl, taxon, offset,
time, status, body).  A crawl walks the offsets 0, s, 2s, ... of every taxon
and stops after an empty page, a short page, or once the records kept reach
a cap; a missing or unusable page at a needed offset ends the walk as a
failure.

The walk is computed on page *metadata* only (ids, offsets, status and the
record count of each page), with a window per (crawl, taxon) ordered by
offset.  Page bodies are parsed in a narrow stage and joined back by request
id, so no shuffle groups bodies by a possibly huge taxon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carapace.functions.json import member_string, object_array_member, parse_json_object, to_json_text

#: More records than any walk has; callers that want a cap pass their own.
NO_CAP = 1 << 62
PAIR = ("crawl_id", "taxon_id")


def page_results(pages: DataFrame) -> DataFrame:
    """Pages with ``results``: the record array of a usable response, else NULL.

    A response is usable when its status is 200 and its body is a JSON
    object; an absent or null ``results`` is an empty page.
    """
    obj = F.when(F.col("http_status") == 200, parse_json_object("body"))
    return pages.withColumn("results", object_array_member(obj, "results"))


def json_records(pages: DataFrame) -> DataFrame:
    """One row per record of every usable recorded page, retries included."""
    return (
        page_results(pages)
        # The outer form: for the plain one, the optimizer adds a filter that parses again.
        .select("request_id", F.posexplode_outer("results").alias("position", "elem"))
        .where(F.col("elem").isNotNull())
        .select(
            "request_id",
            F.col("position").cast("int").alias("position"),
            member_string("elem", "id").alias("occurrence_id"),
            to_json_text("elem").alias("record"),
        )
    )


def active_pages(pages: DataFrame, taxa: DataFrame) -> DataFrame:
    """Recorded pages of active taxa, tagged with the taxon's ``species_key``.

    The taxon registry is a fixed, tiny table, so it is broadcast.
    """
    registry = taxa.where(F.col("active")).select("taxon_id", "species_key")
    return pages.join(F.broadcast(registry), "taxon_id")


def latest_responses(pages: DataFrame) -> DataFrame:
    """Page metadata of the latest response at each (crawl, taxon, offset).

    Columns: crawl_id, taxon_id, page_size, page_offset, request_id,
    fetched_at, usable, n_records.  Bodies are reduced to a record count here,
    in a narrow stage, before any shuffle.
    """
    meta = page_results(pages).select(
        *PAIR,
        "page_size",
        "page_offset",
        "request_id",
        "fetched_at",
        F.col("results").isNotNull().alias("usable"),
        F.size("results").alias("n_records"),
    )
    newest = Window.partitionBy(*PAIR, "page_offset").orderBy(
        F.col("fetched_at").desc(), F.col("request_id").desc()
    )
    return (
        meta.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .withColumn("n_records", F.when(F.col("usable"), F.col("n_records")))
    )


def walk_pages(pages: DataFrame, cap: int = NO_CAP) -> DataFrame:
    """Replay the paging walk of every (crawl, taxon) on page metadata.

    Returns one row per latest page with the walk state: ``step`` (0-based
    place in offset order), ``records_before`` (records kept on earlier
    pages), ``end_kind`` for the page where the walk ends ('stop' when a stop
    rule fires on it, 'failed' when it is unusable, 'gap' when an offset
    before it is missing), ``kept`` for pages walked up to the end, and
    ``complete`` when the pair's walk ended on a stop rule.
    """
    latest = latest_responses(pages)
    by_pair = Window.partitionBy(*PAIR).orderBy("page_offset")
    upto = by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("page_size").cast("bigint")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    stepped = latest.withColumn("step", F.row_number().over(by_pair) - 1).withColumn(
        "cum", F.sum(n).over(upto)
    )
    gap = F.col("page_offset") != F.col("step") * s
    stop = F.col("usable") & ((n == 0) | (n < s) | (F.col("cum") >= F.lit(cap)))
    kind = (
        F.when(gap, F.lit("gap"))
        .when(~F.col("usable"), F.lit("failed"))
        .when(stop, F.lit("stop"))
    )
    marked = stepped.withColumn("event", kind)
    first_event = F.min(F.when(F.col("event").isNotNull(), F.col("step"))).over(
        Window.partitionBy(*PAIR)
    )
    return (
        marked.withColumn("end_step", first_event)
        .withColumn("records_before", F.col("cum") - n)
        .withColumn(
            "kept",
            (F.col("step") < F.col("end_step"))
            | ((F.col("step") == F.col("end_step")) & (F.col("event") == "stop")),
        )
        .withColumn(
            "complete",
            F.max(F.when(F.col("step") == F.col("end_step"), F.col("event") == "stop")).over(
                Window.partitionBy(*PAIR)
            ),
        )
    )


def walk_summary(pages: DataFrame, cap: int = NO_CAP, walked: DataFrame | None = None) -> DataFrame:
    """One row per (crawl, taxon): how its walk ended.

    ``walked`` is the result of ``walk_pages`` where the caller has it already.

    Columns: crawl_id, taxon_id, status ('complete', 'failed' or
    'incomplete'), resume_offset, pages_read, records_kept (records on usable
    walked pages, before the failure for a failed walk), capped and
    last_fetched_at (latest fetch of the pair, retries included).
    """
    walked = walk_pages(pages, cap) if walked is None else walked
    s = F.col("page_size").cast("bigint")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    at_end = F.col("step") == F.col("end_step")
    before_end = F.col("end_step").isNull() | (F.col("step") < F.col("end_step"))
    walked_page = before_end | (at_end & (F.col("event") == "stop"))
    summary = walked.groupBy(*PAIR).agg(
        F.max(F.when(at_end, F.col("event"))).alias("end_event"),
        F.max(F.when(at_end, F.col("page_offset"))).alias("end_offset"),
        F.max(F.when(at_end, F.col("step") * s)).alias("expected_offset"),
        F.max(F.when(at_end & (F.col("event") == "stop"), (n == s) & (F.col("cum") >= F.lit(cap)))).alias("cap_stop"),
        F.count_if(walked_page).alias("pages_read"),
        F.sum(F.when(walked_page, n).otherwise(F.lit(0))).alias("records_kept"),
        (F.max(F.col("step")) + 1).alias("n_pages"),
        F.max(s).alias("page_size"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    status = (
        F.when(F.col("end_event") == "stop", F.lit("complete"))
        .when(F.col("end_event") == "failed", F.lit("failed"))
        .otherwise(F.lit("incomplete"))
    )
    resume = (
        F.when(F.col("end_event") == "stop", F.lit(None).cast("bigint"))
        .when(F.col("end_event") == "failed", F.col("end_offset"))
        .when(F.col("end_event") == "gap", F.col("expected_offset"))
        .otherwise(F.col("n_pages") * F.col("page_size"))
    )
    return summary.select(
        *PAIR,
        status.alias("status"),
        resume.cast("bigint").alias("resume_offset"),
        F.col("pages_read").cast("int").alias("pages_read"),
        F.col("records_kept").cast("bigint").alias("records_kept"),
        F.coalesce(F.col("cap_stop"), F.lit(False)).alias("capped"),
        "last_fetched_at",
    )


def utc_day(ts) -> "F.Column":
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def crawl_days(pages: DataFrame) -> DataFrame:
    """UTC day of each crawl: the date of its earliest fetch, over all taxa."""
    return pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_started_at")).select(
        "crawl_id", "crawl_started_at", utc_day(F.col("crawl_started_at")).alias("crawl_day")
    )


def kept_records(pages: DataFrame, cap: int = NO_CAP, walked: DataFrame | None = None) -> DataFrame:
    """Records of complete walks, one row per record.

    Columns: crawl_id, taxon_id, page_offset, position, pair_position (0-based
    place of the record in the pair's offset order), occurrence_id, record.
    The kept-page list is page metadata; it is joined to the parsed records
    by request id, a unique, evenly spread key.
    """
    kept_pages = (
        (walk_pages(pages, cap) if walked is None else walked)
        .where(F.col("kept") & F.col("complete"))
        .select(*PAIR, "request_id", "page_offset", "records_before")
    )
    records = json_records(pages)
    joined = records.join(kept_pages, "request_id")
    return joined.select(
        *PAIR,
        F.col("page_offset").cast("bigint").alias("page_offset"),
        "position",
        (F.col("records_before") + F.col("position")).cast("bigint").alias("pair_position"),
        "occurrence_id",
        "record",
    )
