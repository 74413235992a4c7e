"""Incremental silver: merge bronze chunk files into silver as they land.

A file stream over the bronze root feeds ``foreachBatch``.  Each micro-batch is
parsed and cleaned like the batch silver job and adds its best rows to the
target, in a folder of its own.  Nothing that an earlier batch wrote is touched,
so a crash loses no row, and a batch that is replayed replaces only itself.

Readers pick the newest version of each (species_key, occurrence_id): that of
the latest run day, ties broken by the same ordering as the batch
deduplication.  The order in which files arrive makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carapace.operators.cleaning import DEDUP_ORDER, required_fields, silver_project
from carapace.schemas import SILVER_TABLE_SCHEMA
from carapace.session import path_exists
from carapace.sources import bronze as B

_PATH_SHAPE = r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"

TARGET_SCHEMA = T.StructType([*SILVER_TABLE_SCHEMA.fields, T.StructField("ingest_date", T.DateType(), True)])


def bronze_file_stream(spark: SparkSession, bronze_root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of landed chunk files as (file_path, species_key, ingest_date, body)."""
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{bronze_root.rstrip('/')}/*/*/*/*/*.json")
    )
    full = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(full, _PATH_SHAPE, 0).alias("file_path"),
        F.regexp_extract(full, _PATH_SHAPE, 1).alias("species_key"),
        F.make_date(
            F.regexp_extract(full, _PATH_SHAPE, 2).cast("int"),
            F.regexp_extract(full, _PATH_SHAPE, 3).cast("int"),
            F.regexp_extract(full, _PATH_SHAPE, 4).cast("int"),
        ).alias("ingest_date"),
        F.col("value").alias("body"),
    )


def _ranking(df: DataFrame):
    # Newest run day first, then the batch deduplication order, NULLs last.
    parts = [(-F.datediff(F.col("ingest_date"), F.lit("1970-01-01"))).alias("_day")]
    for c in DEDUP_ORDER:
        parts.append(F.col(c).isNull().alias(f"{c}__null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def best_versions(rows: DataFrame) -> DataFrame:
    """One row per (species_key, occurrence_id): newest day, then dedup order."""
    best = rows.groupBy("species_key", "occurrence_id").agg(F.min(_ranking(rows)).alias("_b"))
    return best.select(
        "species_key",
        "occurrence_id",
        *[F.col(f"_b.{c}").alias(c) for c in DEDUP_ORDER],
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("_b._day")).alias("ingest_date"),
    )


def merge_batch(files: DataFrame, target: str, rejects: str, batch_id: int) -> None:
    """Add one batch of files to the target table and record its rejects."""
    B.rejected_files(files).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
    typed = required_fields(silver_project(B.bronze_records(files)))
    best_versions(typed).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def start_upsert(
    spark: SparkSession,
    bronze_root: str,
    target: str,
    checkpoint: str,
    rejects: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
):
    """Start the streaming upsert; returns the ``StreamingQuery``.

    With ``available_now`` the query processes every file present and stops,
    which suits a scheduled run; otherwise it keeps watching the bronze root.
    """
    rejects = rejects or f"{target}_rejects"
    stream = bronze_file_stream(spark, bronze_root, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: merge_batch(df, target, rejects, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The upserted silver table: species_key, twelve columns and ingest_date."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], TARGET_SCHEMA)
    stored = spark.read.schema(TARGET_SCHEMA).parquet(target)
    return best_versions(stored).select(*[f.name for f in TARGET_SCHEMA.fields])
