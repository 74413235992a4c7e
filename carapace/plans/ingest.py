"""Ingest jobs: replay recorded endpoint pages and land bronze chunk files.

``land_bronze`` is the whole weekly ingest.  For every (taxon, UTC day) the
records of the latest complete crawl of that day are landed as chunk files;
failed walks are reported, and a (taxon, day) without any complete crawl
fails the run unless the caller asks to continue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carapace.functions import paths as PATHS
from carapace.functions.paths import DEFAULT_CHUNK_SIZE
from carapace.session import cut_lineage, new_output_dir, read_table
from carapace.sources import bronze as B
from carapace.sources import endpoint as E
from carapace.sources import pages as P
from carapace.sources.files import qualified


class IngestError(RuntimeError):
    """A (taxon, day) of the run has no complete crawl to land."""


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, tables_dir, "api_pages")
    taxa = read_table(spark, tables_dir, "taxa")
    return pages, taxa


def walk_active(pages: DataFrame, taxa: DataFrame, cap: int = P.NO_CAP) -> DataFrame:
    """Page metadata of every active taxon's walks, stored, so that bodies are parsed for it once."""
    return cut_lineage(P.walk_pages(P.active_pages(pages, taxa).drop("species_key"), cap))


def paged_records(
    pages: DataFrame, taxa: DataFrame, cap: int = P.NO_CAP, walked: DataFrame | None = None
) -> DataFrame:
    """Records of every complete (crawl, active taxon) walk with their crawl day."""
    active = P.active_pages(pages, taxa)
    registry = taxa.where(F.col("active")).select("taxon_id", "species_key")
    recs = P.kept_records(active.drop("species_key"), cap, walked)
    days = P.crawl_days(pages)
    return recs.join(F.broadcast(registry), "taxon_id").join(days, "crawl_id")


def pair_status(
    pages: DataFrame, taxa: DataFrame, cap: int = P.NO_CAP, walked: DataFrame | None = None
) -> DataFrame:
    """Walk outcome of every (crawl, active taxon), with its species and crawl day."""
    active = P.active_pages(pages, taxa)
    registry = taxa.where(F.col("active")).select("taxon_id", "species_key")
    summary = P.walk_summary(active.drop("species_key"), cap, walked)
    return summary.join(F.broadcast(registry), "taxon_id").join(P.crawl_days(pages), "crawl_id")


def failed_pairs(status: DataFrame) -> DataFrame:
    """The walks that did not complete, each with the offset that failed or is missing."""
    return status.where("status != 'complete'").select(
        "crawl_id", "taxon_id", "species_key", "crawl_day", "status", "resume_offset"
    )


def _report_failed(status: DataFrame) -> None:
    for r in failed_pairs(status).orderBy("crawl_day", "species_key", "crawl_id").toLocalIterator():
        print(f"ingest: crawl {r.crawl_id} of {r.species_key} {r.status} at offset {r.resume_offset}")


def landing_records(recs: DataFrame, status: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Records to land: per (taxon, day) those of the latest complete crawl of that day.

    "Latest" is the crawl whose earliest fetch is latest.  The choice is made
    on the per-pair status table (one row per crawl and taxon), then the
    records of the chosen pairs are selected with a semi-join.
    """
    newest = Window.partitionBy("taxon_id", "crawl_day").orderBy(
        F.col("crawl_started_at").desc(), F.col("crawl_id").desc()
    )
    chosen = (
        status.where("status = 'complete'")
        .withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select("crawl_id", "taxon_id")
    )
    return B.assign_chunks(
        recs.join(chosen, ["crawl_id", "taxon_id"], "left_semi").withColumnRenamed("crawl_day", "ingest_date"),
        chunk_size,
    ).select(
        "species_key",
        "ingest_date",
        "file_path",
        "position_in_file",
        "chunk",
        "crawl_id",
        "taxon_id",
        "occurrence_id",
        "record",
    )


def missing_days(status: DataFrame) -> DataFrame:
    """(taxon, day) pairs of active taxa that have crawls but none complete."""
    return (
        status.groupBy("taxon_id", "species_key", "crawl_day")
        .agg(F.count_if(F.col("status") == "complete").alias("complete_crawls"))
        .where(F.col("complete_crawls") == 0)
    )


@dataclass
class IngestRun:
    bronze_root: str
    landed: DataFrame
    files: DataFrame
    failed_pairs: DataFrame
    folders: list[str]


def land_bronze(
    spark: SparkSession,
    pages: DataFrame,
    taxa: DataFrame,
    bronze_root: str,
    cap: int = P.NO_CAP,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    fail_on_missing: bool = True,
) -> IngestRun:
    """Land the records of every (taxon, day) as chunk files under ``bronze_root``.

    A (taxon, day) whose complete crawl has no records loses its earlier chunks;
    one without a complete crawl keeps them.  Returns the landed records, one row per
    written file, the failed (crawl, taxon) pairs with their failing offset, and the
    replaced folders.
    """
    walked = walk_active(pages, taxa, cap)
    status = cut_lineage(pair_status(pages, taxa, cap, walked))
    landed = landing_records(paged_records(pages, taxa, cap, walked), status, chunk_size)
    # Bodies are stored once in the shared checkpoint folder; the files and the
    # table of files are both read from there.
    chunks = cut_lineage(B.chunk_bodies(landed))
    complete_days = status.where("status = 'complete'").select(
        "species_key", F.col("crawl_day").alias("ingest_date")
    )
    folders = B.write_chunks(chunks, complete_days.distinct(), bronze_root)
    # Everything landable has landed; a day left without any complete crawl
    # then fails the run (or is only reported, when the caller continues).
    _report_failed(status)
    missing = missing_days(status).collect()
    if missing:
        detail = ", ".join(f"{r['species_key']} on {r['crawl_day']}" for r in missing)
        if fail_on_missing:
            raise IngestError(f"no complete crawl for: {detail}")
        print(f"ingest: no complete crawl for: {detail}")
    return IngestRun(bronze_root, landed, chunks.drop("body"), failed_pairs(status), folders)


# ---------------------------------------------------------------- query jobs

#: The endpoint jobs stop a walk after the page that reaches this many records.
RECORD_CAP = 500_000


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every usable recorded page, retries included."""
    return P.json_records(read_table(spark, tables_dir, "api_pages"))


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of complete walks of active taxa, one row per record; failed walks are reported."""
    pages, taxa = _pages(spark, tables_dir)
    walked = walk_active(pages, taxa, RECORD_CAP)
    _report_failed(pair_status(pages, taxa, RECORD_CAP, walked))
    return paged_records(pages, taxa, RECORD_CAP, walked).select(
        "crawl_id", "taxon_id", "species_key", "page_offset", "position", "occurrence_id", "record"
    )


def live_paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk every active taxon page by page through a transport that replays the recorded responses.

    One row per record; a walk with a page that failed twice gives one row for that page.
    """
    pages, taxa = _pages(spark, tables_dir)
    recorded = P.active_pages(pages, taxa)
    transport = E.record_responses(recorded, qualified(spark, new_output_dir(spark, "recorded")))
    # One request per walk; the pages after it are planned from its answer.
    walks = [
        E.PageRequest(r.crawl_id, r.taxon_id, r.page_size, 0)
        for r in recorded.select("crawl_id", "taxon_id", "page_size").distinct().collect()
    ]
    return E.page_records(E.fetch_walks(spark, transport, walks, on_failure="row"))


def record_cap(spark: SparkSession, tables_dir: str, cap: int = RECORD_CAP) -> DataFrame:
    """Pages and records each walk keeps under a record cap."""
    pages, taxa = _pages(spark, tables_dir)
    active = P.active_pages(pages, taxa).drop("species_key")
    summary = P.walk_summary(active, cap)
    complete = F.col("status") == "complete"
    return summary.select(
        "crawl_id",
        "taxon_id",
        "pages_read",
        F.when(complete, F.col("records_kept")).otherwise(F.lit(0)).cast("bigint").alias("records_kept"),
        (F.col("capped") & complete).alias("capped"),
        complete.alias("complete"),
    )


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each walk completed and where a resumed read must continue."""
    pages, taxa = _pages(spark, tables_dir)
    return pair_status(pages, taxa, RECORD_CAP).select(
        "crawl_id",
        "taxon_id",
        "species_key",
        "status",
        "resume_offset",
        F.col("records_kept").alias("records_before"),
        "last_fetched_at",
    )


def chunk_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze file name of every record of every complete walk."""
    pages, taxa = _pages(spark, tables_dir)
    recs = paged_records(pages, taxa, RECORD_CAP)
    return recs.select(
        "crawl_id",
        "taxon_id",
        "page_offset",
        "position",
        PATHS.chunk_path("species_key", "crawl_day", PATHS.chunk_number("pair_position")).alias("file_path"),
    )


def weekly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's records as chunk files; return the landed records."""
    pages, taxa = _pages(spark, tables_dir)
    run = land_bronze(spark, pages, taxa, new_output_dir(spark, "bronze"), RECORD_CAP, fail_on_missing=False)
    return run.landed.select(
        "species_key", "ingest_date", "file_path", "position_in_file", "crawl_id", "occurrence_id", "record"
    )


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's records as chunk files; return one row per file."""
    pages, taxa = _pages(spark, tables_dir)
    run = land_bronze(spark, pages, taxa, new_output_dir(spark, "bronze"), RECORD_CAP, fail_on_missing=False)
    return run.files
