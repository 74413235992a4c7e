"""Dashboard data: the filtered sightings frame and the data of each panel.

The dashboard reads the warehouse occurrence table, not the facts, so
undated and out-of-range rows are shown too.  Each panel is an aggregate or
projection of the filtered frame; only aggregates leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carapace.functions.formatting import format_count, format_mean
from carapace.functions.names import COMMON_NAMES, OTHER_NAME, common_name, life_stage_fill
from carapace.operators.positions import with_global_position
from carapace.schemas import DASHBOARD_COLUMNS

ALL_COMMON_NAMES: tuple[str, ...] = tuple(label for label, _ in COMMON_NAMES) + (OTHER_NAME,)
MEASURES: tuple[str, ...] = ("sea_surface_temp", "depth")


def dashboard_sightings(occurrences: DataFrame) -> DataFrame:
    """The eleven displayed columns of rows with both coordinates."""
    return occurrences.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(*DASHBOARD_COLUMNS)


def dashboard_rows(occurrences: DataFrame) -> DataFrame:
    """Displayed rows with ``common_name`` and a filled ``life_stage_clean``."""
    return dashboard_sightings(occurrences).select(
        *DASHBOARD_COLUMNS,
        common_name("scientific_name").alias("common_name"),
        life_stage_fill("life_stage").alias("life_stage_clean"),
    )


def facet_filter(
    rows: DataFrame,
    common_names: Sequence[str] | None = None,
    life_stages: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose common name and filled life stage are both selected.

    ``None`` selects every value of that facet; an empty selection keeps
    nothing.
    """
    out = rows
    if common_names is not None:
        out = out.where(F.col("common_name").isin(list(common_names))) if common_names else out.where(F.lit(False))
    if life_stages is not None:
        out = out.where(F.col("life_stage_clean").isin(list(life_stages))) if life_stages else out.where(F.lit(False))
    return out


def map_points(filtered: DataFrame) -> DataFrame:
    """One (latitude, longitude) point per sighting, repeats kept."""
    return filtered.select("latitude", "longitude").na.drop()


def map_pyramid(rows: DataFrame, levels: Sequence[int] = range(11)) -> DataFrame:
    """Sightings per map cell and common name at every zoom level.

    Level n has square cells of 360 / 2**n degrees.  Rows are counted once at
    the finest level; coarser cells add up those counts, as halving a cell's
    numbers gives the cell around it.
    """
    finest = max(levels)
    size = 360.0 / 2**finest
    cell = lambda degrees, edge, n: F.least(F.floor((F.col(degrees) + edge) / size), F.lit(n - 1)).cast("int")
    on_globe = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    x, y = cell("longitude", 180.0, 2**finest), cell("latitude", 90.0, max(2**finest // 2, 1))
    fine = rows.where(on_globe).groupBy(x.alias("x"), y.alias("y"), "common_name").agg(F.count(F.lit(1)).alias("n"))
    zoomed = F.explode(
        F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("x", finest - k).alias("cell_x"), F.shiftright("y", finest - k).alias("cell_y")) for k in levels])
    )
    return fine.select(zoomed.alias("c"), "common_name", "n").groupBy("c.level", "c.cell_x", "c.cell_y", "common_name").agg(F.sum("n").alias("sightings"))


def scatter_points(filtered: DataFrame) -> DataFrame:
    """Temperature, depth and common name of sightings with both measures."""
    return filtered.select("sea_surface_temp", "depth", "common_name").na.drop()


def summary_stats(filtered: DataFrame) -> DataFrame:
    """Row count, mean temperature, mean depth and exact distinct dataset count."""
    return filtered.agg(
        F.count(F.lit(1)).alias("sightings"),
        F.avg("sea_surface_temp").alias("avg_sst"),
        F.avg("depth").alias("avg_depth"),
        F.count_distinct("dataset_id").cast("bigint").alias("unique_datasets"),
    )


def format_stats(stats: DataFrame) -> DataFrame:
    """Headline numbers as display strings."""
    return stats.select(
        format_count("sightings").alias("total_sightings"),
        format_mean("avg_sst").alias("avg_sst"),
        format_mean("avg_depth").alias("avg_depth"),
        F.col("unique_datasets").cast("string").alias("unique_datasets"),
    )


def histograms(filtered: DataFrame, measures: Sequence[str] = MEASURES, nbins: int = 40) -> DataFrame:
    """Equal-width ``nbins``-bin distribution of each measure's non-NULL values.

    Values are unpivoted to (measure, value); the per-measure minimum and
    maximum form a table of one row per measure, joined back by broadcast (its
    size is the number of measures).  A value's bin is
    ``floor((v - lo) / w) + 1`` with the maximum in the last bin, and every
    value in bin 1 when all values are equal.
    """
    values = filtered.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
        ).alias("mv")
    ).select("mv.measure", "mv.v").where(F.col("v").isNotNull())
    bounds = values.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(nbins))
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width) + 1
    bin_col = (
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(nbins)))
        .cast("int")
    )
    counted = (
        values.join(F.broadcast(bounds), "measure")
        .select("measure", "lo", "hi", bin_col.alias("bin"))
        .groupBy("measure", "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    return counted.select(
        "measure",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        "value_count",
    )


def life_stage_counts(filtered: DataFrame) -> DataFrame:
    """Sightings per filled life stage, ranked by count then by name."""
    counts = filtered.groupBy(F.col("life_stage_clean").alias("life_stage")).agg(
        F.count(F.lit(1)).alias("sighting_count")
    )
    ranked = with_global_position(
        counts, [F.col("sighting_count").desc(), F.col("life_stage").asc()], "rank_pos"
    )
    return ranked.select("life_stage", "sighting_count", F.col("rank_pos").cast("int"))


def facet_options(rows: DataFrame) -> DataFrame:
    """Distinct filled life stages of all rows, with their sorted position."""
    stages = rows.select(F.col("life_stage_clean").alias("life_stage")).distinct()
    ranked = with_global_position(stages, [F.col("life_stage").asc()], "pos")
    return ranked.select("life_stage", F.col("pos").cast("int"))


def approx_summary_stats(rows: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per common name: exact counts and means, and distinct datasets by a HyperLogLog sketch.

    The sketch has ``2 ** log_registers`` registers: small counts are exact,
    large ones lie within about 1 %.
    """
    return rows.groupBy("common_name").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.avg("sea_surface_temp").alias("avg_sst"),
        F.avg("depth").alias("avg_depth"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("dataset_id", log_registers)), F.lit(0)).cast("bigint").alias("approx_datasets"),
    )


def env_quantiles(
    rows: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of each measure per common name.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and its rank error is at most ``n / accuracy``.
    """
    values = rows.select(
        "common_name",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
        ).alias("mv"),
    ).select("common_name", "mv.measure", "mv.v").where(F.col("v").isNotNull())
    q = values.groupBy("common_name", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("common_name", "measure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
