"""Which source datasets stand behind the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carapace.functions.dates import safe_date
from carapace.operators import models as M
from carapace.schemas import REPORT_KEYS
from carapace.session import cut_lineage


def dataset_overlap(occurrences: DataFrame) -> DataFrame:
    """Per pair of datasets, how many sightings both publish, under whatever ids.

    A sighting is a distinct species, date and position.  Sightings are counted
    by the set of datasets that hold them before pairs are formed, so the pairs
    grow with the number of different sets and not with the sightings.
    """
    dated = occurrences.select("species_key", safe_date("event_date").alias("day"), "latitude", "longitude", "dataset_id")
    known = dated.where("day is not null and dataset_id is not null")
    holders = known.groupBy("species_key", "day", "latitude", "longitude").agg(F.sort_array(F.collect_set("dataset_id")).alias("ids"))
    sets = cut_lineage(holders.groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    totals = sets.select(F.explode("ids").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
    first = sets.where("size(ids) > 1").select("ids", "n", F.posexplode("ids").alias("at", "dataset_a"))
    pairs = first.select("dataset_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("dataset_b"), "n")
    shared = pairs.groupBy("dataset_a", "dataset_b").agg(F.sum("n").alias("shared"))
    of = lambda side: totals.select(F.col("id").alias(f"dataset_{side}"), F.col("n").alias(f"sightings_{side}"))
    return shared.join(of("a"), "dataset_a").join(of("b"), "dataset_b").select(
        "dataset_a", "dataset_b", "shared", "sightings_a", "sightings_b"
    )


def anomaly_sources(facts: DataFrame, components: DataFrame) -> DataFrame:
    """Each flagged month with its expected count and the dataset that supplied most of it.

    Rows without a dataset count as one candidate for the top; ties go to the
    smallest id, none last.
    """
    flagged = components.where("is_anomaly").select(*REPORT_KEYS, (F.col("trend") + F.col("seasonal")).alias("expected"))
    behind = M.reportable_rows(facts).join(flagged, list(REPORT_KEYS))
    keys = [*REPORT_KEYS, "expected"]
    ids = behind.groupBy(*keys).agg(F.count_distinct("occurrence_id").alias("distinct_ids"))
    supplied = behind.groupBy(*keys, "dataset_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("least"), F.col("dataset_id").isNull().alias("unknown"), "dataset_id")
    months = supplied.groupBy(*keys).agg(
        F.sum("n").alias("observed"), F.count("dataset_id").alias("datasets"), F.min(order).alias("top")
    )
    return months.join(ids.drop("expected"), list(REPORT_KEYS)).select(
        *REPORT_KEYS,
        "observed",
        "expected",
        "distinct_ids",
        "datasets",
        F.col("top.dataset_id").alias("top_dataset_id"),
        (-F.col("top.least")).alias("top_count"),
    )
