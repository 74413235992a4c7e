"""Bronze: raw JSON chunk files of endpoint records, by species and UTC day.

A chunk file ``species/YYYY/MM/DD/raw_page_NNN.json`` holds a JSON array of
up to ``chunk_size`` records in their fetch order.  Each chunk's body is built
from its records (a bounded group of at most ``chunk_size``) and written by the
executor that holds it.  Each (species, day) folder is replaced as a whole, so a
smaller or empty rerun leaves no stale chunks.

The reader turns bodies into one row per record with the twelve source
members as text.  A body that is not a whole JSON array is rejected as a
unit: it contributes no records and is listed with the rejects instead of
failing its species or the run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from carapace.functions.json import record_array
from carapace.functions.paths import DEFAULT_CHUNK_SIZE, chunk_number, chunk_path, day_folder
from carapace.schemas import BRONZE_FIELDS
from carapace.session import path_exists
from carapace.sources.files import file_system, qualified

# Writes without the marker file that Spark adds to a finished folder.
_NO_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# file_path, species_key, ingest_date of a landed file, parsed from its path.
_PATH_SHAPE = r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"


def assign_chunks(records: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Add chunk number, file path and place in file to landed records.

    ``records`` needs species_key, ingest_date and ``pair_position`` (0-based
    place in fetch order within its species and day).
    """
    pos = F.col("pair_position")
    return records.withColumn("chunk", chunk_number(pos, chunk_size)).withColumn(
        "file_path", chunk_path("species_key", "ingest_date", "chunk")
    ).withColumn("position_in_file", (pos % F.lit(chunk_size)).cast("int"))


def chunk_bodies(landed: DataFrame) -> DataFrame:
    """One row per chunk file: its path, metadata and JSON array body.

    Records are grouped by file path; a group holds at most one chunk of
    records, so no group grows with the data.  The body is a 2-space indented
    array of the records in order.
    """
    grouped = landed.groupBy("file_path", "species_key", "ingest_date", "chunk").agg(
        F.sort_array(
            F.collect_list(F.struct("position_in_file", "record", "occurrence_id"))
        ).alias("items")
    )
    body = F.concat(
        F.lit("[\n  "),
        F.array_join(F.transform("items", lambda x: x["record"]), ",\n  "),
        F.lit("\n]"),
    )
    return grouped.select(
        "file_path",
        "species_key",
        "ingest_date",
        F.col("chunk").cast("int").alias("chunk"),
        F.size("items").cast("int").alias("record_count"),
        F.col("items")[0]["occurrence_id"].alias("first_occurrence_id"),
        F.element_at("items", -1)["occurrence_id"].alias("last_occurrence_id"),
        body.alias("body"),
    )


class _ChunksWritten(WriterCommitMessage):
    def __init__(self, paths: list[str]):
        self.paths = paths


class _ChunkWriter(DataSourceWriter):
    """Writes each (path, body) row as one file, on the executor that holds the row."""

    def __init__(self, root: str):
        self.root = root

    def write(self, rows: Iterator[Row]) -> _ChunksWritten:
        store, root = file_system(self.root)
        paths = []
        try:
            for path, body in rows:
                target = f"{root}/{path}"
                store.create_dir(target.rpartition("/")[0])
                # A reader never sees half a chunk, nor two attempts of one task in a file.
                part = f"{target}.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(body.encode())
                store.move(part, target)
                paths.append(target)
        except BaseException:
            self.abort([_ChunksWritten(paths)])
            raise
        return _ChunksWritten(paths)

    def commit(self, messages: list[_ChunksWritten | None]) -> None:
        print(f"bronze: {sum(len(m.paths) for m in messages if m)} chunk files written")

    def abort(self, messages: list[_ChunksWritten | None]) -> None:
        """Removes what this run wrote, so that a failed run leaves no partial day."""
        store, _ = file_system(self.root)
        for path in (p for m in messages if m for p in m.paths):
            if store.get_file_info(path).type == fs.FileType.File:
                store.delete_file(path)


class BronzeChunks(DataSource):
    """Sink for chunk files: ``path`` is the bronze root, rows are (file_path, body)."""

    @classmethod
    def name(cls) -> str:
        return "bronze_chunks"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _ChunkWriter(self.options["path"])


def write_chunks(chunks: DataFrame, folders: DataFrame, bronze_root: str) -> list[str]:
    """Write every chunk body as ``<bronze_root>/<file_path>``.

    ``folders`` lists the (species_key, ingest_date) pairs to replace, one per species
    and run day.  A pair without chunks ends up empty; others are untouched.
    Earlier chunks go first, by Spark's overwrite; until the new ones are written,
    a reader finds the folder empty.  Returns the replaced folders.
    """
    spark = chunks.sparkSession
    root = qualified(spark, bronze_root)
    replaced = sorted(r[0] for r in folders.select(day_folder("species_key", "ingest_date")).collect())
    nothing = spark.createDataFrame([], "body string, chunk string")
    for folder in replaced:
        if path_exists(spark, f"{root}/{folder}"):
            nothing.write.mode("overwrite").partitionBy("chunk").option(_NO_MARKER, "false").text(f"{root}/{folder}")
    spark.dataSource.register(BronzeChunks)
    chunks.select("file_path", "body").write.format("bronze_chunks").mode("append").save(root)
    return replaced


def read_bronze_folder(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Landed chunk files as (file_path, species_key, ingest_date, body) rows.

    Each file is read whole; species and day come from its path relative to
    ``bronze_root``.
    """
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(bronze_root)
    )
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, _PATH_SHAPE, 0)
    return raw.select(
        rel.alias("file_path"),
        F.regexp_extract(full, _PATH_SHAPE, 1).alias("species_key"),
        F.make_date(
            F.regexp_extract(full, _PATH_SHAPE, 2).cast("int"),
            F.regexp_extract(full, _PATH_SHAPE, 3).cast("int"),
            F.regexp_extract(full, _PATH_SHAPE, 4).cast("int"),
        ).alias("ingest_date"),
        F.col("value").alias("body"),
    )


def with_parsed_body(files: DataFrame) -> DataFrame:
    """Add ``elems``: the records of a body that is a whole JSON array, else NULL."""
    return files.withColumn("elems", record_array("body", BRONZE_FIELDS))


def bronze_records(files: DataFrame) -> DataFrame:
    """One row per object element of every parsing file, members as text.

    Columns: file_path, species_key, ingest_date, position and the twelve
    source members.  A string member gives its value, a number or boolean its
    text as written, null or absence NULL.  Other members are ignored.
    """
    # The outer form: for the plain one, the optimizer adds a filter that parses again.
    exploded = with_parsed_body(files).select(
        "file_path", "species_key", "ingest_date", F.posexplode_outer("elems").alias("position", "elem")
    ).where(F.col("elem").isNotNull())
    return exploded.select(
        "file_path",
        "species_key",
        "ingest_date",
        F.col("position").cast("int").alias("position"),
        "elem.*",
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Files whose body is NULL or not a whole JSON array, with the body length."""
    return with_parsed_body(files).where(F.col("elems").isNull()).select(
        "file_path",
        "species_key",
        "ingest_date",
        F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("body_chars"),
    )


def select_day(files: DataFrame, day=None, species_key: str | None = None) -> DataFrame:
    """Files of one run day (by the day in the path) and optionally one species."""
    out = files
    if day is not None:
        out = out.where(F.col("ingest_date") == F.lit(day).cast("date"))
    if species_key is not None:
        out = out.where(F.col("species_key") == F.lit(species_key))
    return out
