"""What successive weekly snapshots say about each other.

Run days are few, about one a week, so their table is broadcast.  An occurrence
has at most one row per run, which bounds every window and group below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carapace.functions.dates import date_parts, safe_date
from carapace.operators import models as M
from carapace.schemas import REPORT_KEYS, SILVER_COLUMNS

_VALUES = [c for c in SILVER_COLUMNS if c != "occurrence_id"]


def run_days(files: DataFrame) -> DataFrame:
    """Each ``ingest_date`` with its number ``run`` and the days before and after it."""
    in_order = Window.orderBy("ingest_date")
    return files.where("ingest_date is not null").select("ingest_date").distinct().select(
        "ingest_date",
        F.row_number().over(in_order).alias("run"),
        F.lag("ingest_date").over(in_order).alias("previous_date"),
        F.lead("ingest_date").over(in_order).alias("next_date"),
    )


def occurrence_versions(snapshots: DataFrame, days: DataFrame) -> DataFrame:
    """One row per version: a longest stretch of successive runs with equal values.

    ``snapshots`` holds every run's silver rows with their ``ingest_date``.
    ``valid_to`` is the first run without the version, NULL if it is current.
    An id that is missing from a run starts a new version when it returns.
    """
    by_id = Window.partitionBy("species_key", "occurrence_id").orderBy("run")
    held = snapshots.join(F.broadcast(days), "ingest_date").withColumn("held", F.struct(*_VALUES))
    goes_on = (F.lag("run").over(by_id) == F.col("run") - 1) & F.lag("held").over(by_id).eqNullSafe(F.col("held"))
    started = held.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("ingest_date")))
    placed = started.withColumn("valid_from", F.max("start").over(by_id))
    versions = placed.groupBy("species_key", "occurrence_id", "valid_from").agg(
        F.max(F.struct("run", "next_date")).alias("last"), F.min("held").alias("held")
    )
    return versions.select("species_key", "occurrence_id", "valid_from", F.col("last.next_date").alias("valid_to"), "held.*")


def report_revisions(snapshots: DataFrame, days: DataFrame) -> DataFrame:
    """Months of the basin report whose count differs from the run before.

    Counts are aggregated per run first.  Each then stands for its own run and,
    as the old count, for the next one, so runs are compared without a join.
    """
    year, month = date_parts(safe_date("event_date"))
    dated = M.with_basin(snapshots.withColumns({"year": year, "month": month}))
    on_globe = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    counts = M.reportable_rows(dated.where(on_globe)).groupBy("ingest_date", *REPORT_KEYS).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("ingest_date").alias("day"), none.alias("old"), F.col("n").alias("new")),
        F.struct(F.col("next_date").alias("day"), F.col("n").alias("old"), none.alias("new")),
    )
    paired = counts.join(F.broadcast(days), "ingest_date").select(*REPORT_KEYS, F.explode(sides).alias("s"))
    changed = paired.groupBy(F.col("s.day").alias("ingest_date"), *REPORT_KEYS).agg(
        F.sum("s.old").alias("previous_count"), F.sum("s.new").alias("new_count")
    )
    later = days.where("previous_date is not null").select("ingest_date", "previous_date")
    return changed.where("previous_count != new_count").join(F.broadcast(later), "ingest_date").select(
        "ingest_date", "previous_date", *REPORT_KEYS, "previous_count", "new_count"
    )
