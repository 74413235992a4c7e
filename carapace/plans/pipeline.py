"""The weekly run: ingest, silver, load, models, quality gate, scoring, notification.

The steps form a chain on one run date: each reads only what the steps before
it wrote under the run's output folder, so a lost executor never replays the
whole run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.operators import models as M
from carapace.operators import quality as Q
from carapace.plans import ingest as I
from carapace.plans import scoring as SC
from carapace.plans import silver as SI
from carapace.session import new_output_dir, read_table
from carapace.sources import bronze as B
from carapace.sources import pages as P

_STEPS = "run_date date, step int, name string, row_count bigint"


def complete_days(pages: DataFrame, taxa: DataFrame, cap: int = P.NO_CAP) -> list[datetime.date]:
    """Days on which every active taxon has a complete crawl, in order."""
    needed = taxa.where("active").select("taxon_id").distinct().count()
    complete = I.pair_status(pages, taxa, cap).where("status = 'complete'")
    days = complete.groupBy("crawl_day").agg(F.count_distinct("taxon_id").alias("n")).where(F.col("n") == needed)
    return sorted(r["crawl_day"] for r in days.collect())


def run_pipeline(
    spark: SparkSession,
    pages: DataFrame,
    taxa: DataFrame,
    out_root: str,
    run_date: datetime.date | None = None,
    cap: int = P.NO_CAP,
) -> DataFrame:
    """Run every step for ``run_date`` and return one row per step with its row count.

    Without a date, the latest day with complete crawls is run; if there is
    none, there are no rows.  A given date that lacks an active taxon's complete
    crawl raises ``IngestError``, and a failed data check stops the run before
    scoring.
    """
    days = complete_days(pages, taxa, cap)
    if run_date is None and not days:
        return spark.createDataFrame([], _STEPS)
    day = run_date or days[-1]
    if day not in days:
        raise I.IngestError(f"not every active taxon has a complete crawl on {day}")
    crawls = P.crawl_days(pages).where(F.col("crawl_day") == F.lit(day)).select("crawl_id")
    ingest = I.land_bronze(spark, pages.join(crawls, "crawl_id", "left_semi"), taxa, f"{out_root}/bronze", cap)
    landed = ingest.files.agg(F.coalesce(F.sum("record_count"), F.lit(0))).first()[0]

    species = SI.active_species(taxa)
    # A day without any record has no files to read.
    files = B.read_bronze_folder(spark, f"{out_root}/bronze") if landed else ingest.files.withColumn("body", F.lit(""))
    silver = SI.run_silver(spark, files, species, f"{out_root}/silver", day)
    loaded = SI.load_warehouse(spark, f"{out_root}/silver", species, f"{out_root}/warehouse/occurrences")

    models = M.publish_models(loaded, f"{out_root}/models")
    report = models["report"]

    Q.quality_checks(models["facts"], report).write.parquet(f"{out_root}/checks")
    checks = spark.read.parquet(f"{out_root}/checks")
    Q.enforce_gate(checks)

    run = SC.score_report(spark, report, f"{out_root}/scoring")
    SC.notification_lines(spark, run.results_path).select("line").repartition(1).write.text(f"{out_root}/notification")

    total = lambda df, column: df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
    counts = {
        "ingest": landed,
        "silver": silver.rows.count(),
        "load": loaded.count(),
        "models": report.count(),
        "quality_gate": total(checks, "failures"),
        "scoring": run.summary.count(),
        "notification": total(run.summary, "anomaly_count"),
    }
    return spark.createDataFrame([(day, i, name, int(n)) for i, (name, n) in enumerate(counts.items(), 1)], _STEPS)


def weekly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly run over the recorded endpoint pages, for the latest complete day."""
    pages, taxa = read_table(spark, tables_dir, "api_pages"), read_table(spark, tables_dir, "taxa")
    return run_pipeline(spark, pages, taxa, new_output_dir(spark, "weekly"), cap=I.RECORD_CAP)
