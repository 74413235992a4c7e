"""Silver and warehouse jobs over landed bronze files.

``run_silver`` is the whole silver job for one run day: parse the day's
files (a damaged file is rejected whole), type twelve fields, drop unlocated
records, keep one record per (species, occurrence id) and replace each active
species' silver partition.  ``load_warehouse`` refreshes the warehouse
occurrence table from the stored silver snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carapace.operators import cleaning as C
from carapace.operators import history as H
from carapace.schemas import SILVER_COLUMNS, SILVER_TABLE_SCHEMA
from carapace.session import new_output_dir, read_table
from carapace.sources import bronze as B
from carapace.sources import silver as SV

DEFAULT_SPECIES = "chelonia_mydas"


def latest_day(files: DataFrame):
    """The latest ingest date present (one aggregate row)."""
    return files.agg(F.max("ingest_date")).first()[0]


def earliest_day(files: DataFrame):
    return files.agg(F.min("ingest_date")).first()[0]


def active_species(taxa: DataFrame) -> list[str]:
    """Species keys of the active taxa (a fixed, tiny registry)."""
    return sorted(r[0] for r in taxa.where(F.col("active")).select("species_key").collect())


def clean_rows(files: DataFrame, keys=("species_key", "occurrence_id")) -> DataFrame:
    """Typed, located, deduplicated records of ``files`` (species_key + 12 columns)."""
    typed = C.silver_project(B.bronze_records(files))
    return C.dedup_occurrences(C.required_fields(typed), keys=keys)


@dataclass
class SilverRun:
    run_date: object
    silver_root: str
    rows: DataFrame
    rejects: DataFrame
    raw_records: int
    clean_records: int
    #: Raw and clean records of each species.
    counts: dict[str, tuple[int, int]]


def run_silver(
    spark: SparkSession,
    files: DataFrame,
    species: list[str],
    silver_root: str,
    run_date,
    only_species: str | None = None,
) -> SilverRun:
    """Silver job for one run day; replaces the partitions of ``species``.

    The rejects table is written next to silver (``<silver_root>/_rejects``);
    raw and clean counts are observed during the write, not by extra scans.
    """
    day_files = B.select_day(files, run_date, only_species)
    raw_obs = Observation("silver_raw")
    targets = [only_species] if only_species else species
    found = [F.count_if(F.col("species_key") == key).alias(f"n{i}") for i, key in enumerate(targets)]
    parsed = B.bronze_records(day_files).observe(raw_obs, F.count(F.lit(1)).alias("raw"), *found)
    typed = C.silver_project(parsed)
    clean = C.dedup_occurrences(C.required_fields(typed))
    clean_obs = Observation("silver_clean")
    rows = clean.select(*[f.name for f in SILVER_TABLE_SCHEMA.fields]).observe(
        clean_obs, F.count(F.lit(1)).alias("clean")
    )
    written = SV.write_silver(spark, rows, silver_root, targets)
    rejects = B.rejected_files(day_files)
    rejects.write.mode("overwrite").parquet(f"{silver_root}/_rejects/{run_date}")
    raw_metrics = SV.observed_metrics(raw_obs)
    raw, kept = int(raw_metrics.get("raw", 0)), int(SV.observed_metrics(clean_obs).get("clean", 0))
    counts = {key: (int(raw_metrics.get(f"n{i}", 0)), written[key]) for i, key in enumerate(targets)}
    for key, (n_raw, n_clean) in counts.items():
        print(f"silver {key} {run_date}: {n_raw} raw records, {n_clean} clean records")
    stored = SV.read_silver(spark, silver_root)
    if only_species:
        stored = stored.where(F.col("species_key") == F.lit(only_species))
    return SilverRun(run_date, silver_root, stored, rejects, raw, kept, counts)


def load_warehouse(spark: SparkSession, silver_root: str, species: list[str], table_path: str) -> DataFrame:
    """Refresh the warehouse table from the silver snapshot, species by species.

    The first species truncates the table and the others append, so earlier
    contents disappear even for species that now have no rows.  Returns the
    table as loaded.
    """
    silver = SV.read_silver(spark, silver_root)
    parts = [silver.where(F.col("species_key") == F.lit(k)) for k in species]
    total = SV.load_table(spark, parts, table_path)
    print(f"warehouse load: {total} rows")
    return spark.read.schema(SILVER_TABLE_SCHEMA).parquet(table_path)


# ---------------------------------------------------------------- query jobs


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_files")


def bronze_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every parsing bronze file, members as text."""
    return B.bronze_records(_files(spark, tables_dir))


def bronze_day_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the latest run day, every species, with whether each parses."""
    files = _files(spark, tables_dir)
    day = latest_day(files)
    return B.with_parsed_body(B.select_day(files, day)).select(
        "file_path", "species_key", "ingest_date", "landed_at", F.col("elems").isNotNull().alias("parses")
    )


def bad_input_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze files that cannot be read, with their body length."""
    return B.rejected_files(_files(spark, tables_dir))


def silver_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver fields of every bronze record."""
    return C.silver_project(B.bronze_records(_files(spark, tables_dir)))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with an id and both coordinates."""
    return C.required_fields(silver_project(spark, tables_dir))


def dedup_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (species, occurrence id) over all bronze files."""
    return C.dedup_occurrences(required_fields(spark, tables_dir)).select(
        *[f.name for f in SILVER_TABLE_SCHEMA.fields]
    )


def _run_latest(spark: SparkSession, tables_dir: str, purpose: str) -> SilverRun:
    files = _files(spark, tables_dir)
    taxa = read_table(spark, tables_dir, "taxa")
    root = new_output_dir(spark, purpose)
    return run_silver(spark, files, active_species(taxa), root, latest_day(files))


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver job for the latest run day; returns the stored silver rows."""
    return _run_latest(spark, tables_dir, "silver").rows


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver for the latest day, then read every species back."""
    run = _run_latest(spark, tables_dir, "silver")
    return SV.read_silver(spark, run.silver_root)


def silver_overwrite(spark: SparkSession, tables_dir: str, species_key: str = DEFAULT_SPECIES) -> DataFrame:
    """Silver of the earliest day, then one species replaced by the latest day."""
    files = _files(spark, tables_dir)
    taxa = read_table(spark, tables_dir, "taxa")
    root = new_output_dir(spark, "silver")
    run_silver(spark, files, active_species(taxa), root, earliest_day(files))
    run_silver(spark, files, active_species(taxa), root, latest_day(files), only_species=species_key)
    return SV.read_silver(spark, root)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver for the latest day, then a full refresh of the warehouse table."""
    species = active_species(read_table(spark, tables_dir, "taxa"))
    run = _run_latest(spark, tables_dir, "silver")
    table = f"{run.silver_root}_warehouse/occurrences"
    return load_warehouse(spark, run.silver_root, species, table)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rejects, raw and clean records per species and run day."""
    files = _files(spark, tables_dir)
    parsed = B.with_parsed_body(files)
    per_file = parsed.groupBy("species_key", "ingest_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("elems").isNull()).alias("rejected_files"),
        F.coalesce(F.sum(F.when(F.col("elems").isNotNull(), F.size("elems"))), F.lit(0)).alias("raw_records"),
    )
    clean = (
        clean_rows(files, keys=("species_key", "ingest_date", "occurrence_id"))
        .groupBy("species_key", "ingest_date")
        .agg(F.count(F.lit(1)).alias("clean_records"))
    )
    return per_file.join(clean, ["species_key", "ingest_date"], "left").select(
        "species_key",
        "ingest_date",
        F.col("files").cast("bigint"),
        F.col("rejected_files").cast("bigint"),
        F.col("raw_records").cast("bigint"),
        F.coalesce(F.col("clean_records"), F.lit(0)).cast("bigint").alias("clean_records"),
    )


def schema_enforce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try a conforming write, a write with an extra column and one with a
    retyped column against a stored silver table; report which were refused."""
    run = _run_latest(spark, tables_dir, "silver")
    rows = SV.read_silver(spark, run.silver_root)
    attempts = {
        "conforming": rows,
        "extra_column": rows.withColumn("flags", F.lit("x")),
        "retyped_column": rows.withColumn("depth", F.col("depth").cast("string")),
        "missing_column": rows.drop("dataset_id"),
    }
    out = []
    for case, df in attempts.items():
        try:
            SV.enforce_schema(spark, df, run.silver_root)
            out.append((case, False, ""))
        except SV.SchemaConflictError as err:
            out.append((case, True, str(err)))
    return spark.createDataFrame(out, "case string, refused boolean, detail string")


def weekly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed, changed and unchanged per species between consecutive run days."""
    return changes_between_runs(_files(spark, tables_dir))


def changes_between_runs(files: DataFrame) -> DataFrame:
    """Per (species, run day D except the first): ids added, removed, changed
    and unchanged in silver(D) against silver(previous day).

    Every day's silver is computed in one pass.  Each silver row is emitted
    twice, as the current version on its own day and as the previous version
    on the next run day, and one aggregation by (species, day, id) pairs the
    two, so no join of snapshots is needed.  Values compare NULL-safely.
    """
    day_pairs = files.select("ingest_date").distinct().select(
        "ingest_date", F.lag("ingest_date").over(Window.orderBy("ingest_date")).alias("previous_date")
    )
    # One row per run day: a handful per year, broadcast by design.
    next_day = day_pairs.where(F.col("previous_date").isNotNull()).select(
        F.col("previous_date").alias("ingest_date"), F.col("ingest_date").alias("next_date")
    )
    snapshots = clean_rows(files, keys=("species_key", "ingest_date", "occurrence_id"))
    values = F.struct(*[c for c in SILVER_COLUMNS if c != "occurrence_id"])
    tagged = snapshots.join(F.broadcast(next_day), "ingest_date", "left").select(
        "species_key",
        "occurrence_id",
        F.explode(
            F.array(
                F.struct(F.col("ingest_date").alias("day"), F.lit(True).alias("current"), values.alias("v")),
                F.struct(F.col("next_date").alias("day"), F.lit(False).alias("current"), values.alias("v")),
            )
        ).alias("t"),
    ).where(F.col("t.day").isNotNull())
    paired = tagged.groupBy("species_key", F.col("t.day").alias("ingest_date"), "occurrence_id").agg(
        F.max(F.when(F.col("t.current"), F.col("t.v"))).alias("cur"),
        F.max(F.when(~F.col("t.current"), F.col("t.v"))).alias("prev"),
    )
    in_cur, in_prev = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    same = F.col("cur").eqNullSafe(F.col("prev"))
    counts = paired.groupBy("species_key", "ingest_date").agg(
        F.count_if(in_cur & ~in_prev).alias("added"),
        F.count_if(~in_cur & in_prev).alias("removed"),
        F.count_if(in_cur & in_prev & ~same).alias("changed"),
        F.count_if(in_cur & in_prev & same).alias("unchanged"),
    )
    present = (
        files.select("species_key")
        .distinct()
        .crossJoin(F.broadcast(day_pairs))  # species of the registry and run days, both few
        .where(F.col("previous_date").isNotNull())
    )
    return present.join(counts, ["species_key", "ingest_date"], "left").select(
        "species_key",
        "ingest_date",
        "previous_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def _active_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    # Every run's silver rows of active species, and the run days.
    files = _files(spark, tables_dir)
    species = active_species(read_table(spark, tables_dir, "taxa"))
    rows = clean_rows(files.where(F.col("species_key").isin(species)), keys=("species_key", "ingest_date", "occurrence_id"))
    return rows, H.run_days(files)


def occurrence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each occurrence, kept as a table next to the rejected files."""
    out = new_output_dir(spark, "history")
    rows, days = _active_snapshots(spark, tables_dir)
    H.occurrence_versions(rows, days).write.parquet(f"{out}/versions")
    B.rejected_files(_files(spark, tables_dir)).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/versions")


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published months whose count a later weekly run changed."""
    return H.report_revisions(*_active_snapshots(spark, tables_dir))
