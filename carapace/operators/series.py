"""Monthly series of the report: selection, ordering, decomposition and flags.

A series is one (ocean_basin, scientific_name) of the monthly report, one row
per month with sightings; empty months are not filled, so "period 12" means
12 rows.  Every per-series step is a window or a grouped operation keyed by
the series, so one shuffle by series key serves the whole chain, and a
series is bounded by the number of calendar months whatever the data volume.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carapace.operators.stl import STLParams, stl
from carapace.schemas import SERIES_KEYS

MIN_ROWS = 24
THRESHOLD_STD = 2.0

_SERIES = list(SERIES_KEYS)


def _keyed(report: DataFrame) -> DataFrame:
    return report.where(F.col("ocean_basin").isNotNull() & F.col("scientific_name").isNotNull())


def series_lengths(report: DataFrame) -> DataFrame:
    """Rows per series with non-NULL keys."""
    return _keyed(report).groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_months"))


def min_history(report: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Series with at least ``min_rows`` report rows."""
    return series_lengths(report).where(F.col("n_months") >= min_rows)


def skipped_series(report: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Series too short to score, with their length."""
    return series_lengths(report).where(F.col("n_months") < min_rows)


def series_order(report: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows of long-enough series numbered from 0 in (year, month) order.

    The length filter and the numbering share one partitioning by series key.
    """
    by_series = Window.partitionBy(*_SERIES)
    in_order = by_series.orderBy("year", "month")
    return (
        _keyed(report)
        .select(
            *SERIES_KEYS,
            "year",
            "month",
            "sighting_count",
            F.count(F.lit(1)).over(by_series).alias("_n"),
            (F.row_number().over(in_order) - 1).cast("int").alias("position"),
        )
        .where(F.col("_n") >= min_rows)
        .drop("_n")
    )


_COMPONENT_SCHEMA = (
    "ocean_basin string, scientific_name string, year bigint, month bigint, position int, "
    "observed double, trend double, seasonal double, residual double"
)


def stl_decompose(
    report: DataFrame, params: STLParams = STLParams(), min_rows: int = MIN_ROWS
) -> DataFrame:
    """Trend, seasonal and residual of every long-enough series, one row per series row.

    ``report`` holds monthly report rows (``series_order`` rows work too).  Each
    series goes to one ``applyInPandas`` call, which orders it by (year,
    month), numbers it from 0, skips it when shorter than ``min_rows`` and
    decomposes it; so the result ignores input order and partitioning.

    The decomposition is CPU-bound Python on little data, so the rows are
    hash-repartitioned by series key into a fixed number of partitions (one
    per shuffle slot or core).  Adaptive execution does not coalesce such an
    explicit repartition, and the grouped map reuses it without a further
    shuffle.
    """

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return _empty_components()
        pdf = pdf.sort_values(["year", "month"], kind="mergesort")
        y = pdf["sighting_count"].to_numpy(dtype=float)
        trend, seasonal, resid = stl(y, params)
        return pd.DataFrame(
            {
                "ocean_basin": pdf["ocean_basin"].to_numpy(),
                "scientific_name": pdf["scientific_name"].to_numpy(),
                "year": pdf["year"].to_numpy(dtype="int64"),
                "month": pdf["month"].to_numpy(dtype="int64"),
                "position": np.arange(len(pdf), dtype="int32"),
                "observed": y,
                "trend": trend,
                "seasonal": seasonal,
                "residual": resid,
            }
        )

    return (
        _keyed(report)
        .select(*SERIES_KEYS, "year", "month", "sighting_count")
        .repartition(_slots(report), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .applyInPandas(decompose, schema=_COMPONENT_SCHEMA)
    )


def decompose_arrays(
    sites: DataFrame, key: str, values: str, params: STLParams = STLParams(), min_values: int = MIN_ROWS
) -> DataFrame:
    """Trend, seasonal and residual of series that are stored as one array per row.

    NULL and NaN elements are left out and the others numbered from 0; a series with
    fewer than ``min_values`` left has no rows.  ``key`` identifies a series.
    """
    series = sites.select(key, F.filter(values, lambda v: v.isNotNull() & ~F.isnan(v)).alias("y")).where(
        F.size("y") >= min_values
    )

    def decompose(batches):
        for batch in batches:
            for site, y in zip(batch[key], batch["y"]):
                trend, seasonal, resid = stl(y, params)
                position = np.arange(len(y), dtype="int32")
                yield pd.DataFrame(
                    {key: site, "position": position, "observed": y, "trend": trend, "seasonal": seasonal, "residual": resid}
                )

    # The work is CPU-bound on little data, which would fill one or two tasks.
    schema = f"{key} {sites.schema[key].dataType.simpleString()}, position int, " + ", ".join(
        f"{c} double" for c in ("observed", "trend", "seasonal", "residual")
    )
    return series.repartition(_slots(sites)).mapInPandas(decompose, schema)


def _slots(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


_COMPONENT_DTYPES = {
    "ocean_basin": object,
    "scientific_name": object,
    "year": "int64",
    "month": "int64",
    "position": "int32",
    "observed": "float64",
    "trend": "float64",
    "seasonal": "float64",
    "residual": "float64",
}


def _empty_components() -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in _COMPONENT_DTYPES.items()})


def residual_flags(
    residuals: DataFrame,
    residual: str = "residual",
    scale: str = "observed",
    threshold: float = THRESHOLD_STD,
) -> DataFrame:
    """Flag rows whose residual is strictly more than ``threshold`` population
    standard deviations from the series' mean residual.

    Nothing is flagged in a series whose deviation is below
    ``1e-9 * max(1, max |scale|)``, i.e. pure rounding noise.
    """
    w = Window.partitionBy(*_SERIES)
    r = F.col(residual)
    m = F.avg(r).over(w)
    # From the squared distances to the mean: merged variances round differently with the order of rows.
    s = F.sqrt(F.avg(F.pow(r - F.col("_mean"), F.lit(2.0))).over(w))
    noise = F.lit(1e-9) * F.greatest(F.lit(1.0), F.max(F.abs(F.col(scale))).over(w))
    flag = (s >= noise) & (F.abs(r - F.col("_mean")) > F.lit(threshold) * s)
    return residuals.withColumn("_mean", m).withColumn("is_anomaly", F.coalesce(flag, F.lit(False))).drop("_mean")


def median_residuals(ordered: DataFrame) -> DataFrame:
    """A decomposition-free residual: each count minus its series' median count.

    Useful to check flagging and summaries against plain SQL.
    """
    w = Window.partitionBy(*_SERIES)
    return ordered.select(
        *SERIES_KEYS,
        "year",
        "month",
        "sighting_count",
        (F.col("sighting_count") - F.median("sighting_count").over(w)).cast("double").alias("residual"),
    )


def anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Per series: months, flagged months, mean and population deviation of residuals."""
    mean = F.avg("residual").over(Window.partitionBy(*_SERIES))
    return flagged.withColumn("_off", F.col("residual") - mean).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if("is_anomaly").cast("bigint").alias("anomaly_count"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("_off", F.lit(2.0)))).alias("std_residual"),
    )


def round_stats(summary: DataFrame, places: int = 4) -> DataFrame:
    """Summary with the residual mean and deviation rounded for publication."""
    return summary.select(
        *SERIES_KEYS,
        "n_months",
        "anomaly_count",
        F.round("mean_residual", places).alias("mean_residual"),
        F.round("std_residual", places).alias("std_residual"),
    )


def run_metrics(report: DataFrame, summary: DataFrame) -> DataFrame:
    """Report rows read, anomalies found and series scored, in one pass.

    The two inputs are tagged and unioned into a single aggregate, so no join
    is needed and an empty input gives zeros.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    tagged = report.select(one.alias("r"), zero.alias("a"), zero.alias("g")).unionByName(
        summary.select(zero.alias("r"), F.col("anomaly_count").cast("bigint").alias("a"), one.alias("g"))
    )
    return tagged.agg(
        F.coalesce(F.sum("r"), zero).alias("total_rows"),
        F.coalesce(F.sum("a"), zero).alias("total_anomalies"),
        F.coalesce(F.sum("g"), zero).alias("groups_scored"),
    )


def anomaly_report(summary: DataFrame) -> DataFrame:
    """One line per series and a closing total line."""
    series = summary.select(
        F.lit("series").alias("kind"),
        F.format_string(
            "%s / %s: %d anomalies", F.col("ocean_basin"), F.col("scientific_name"), F.col("anomaly_count").cast("bigint")
        ).alias("line"),
    )
    total = summary.agg(F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("t")).select(
        F.lit("total").alias("kind"),
        F.format_string("Total anomalies detected: %d", F.col("t")).alias("line"),
    )
    return series.unionByName(total)


def score_series(
    report: DataFrame,
    min_rows: int = MIN_ROWS,
    params: STLParams = STLParams(),
    threshold: float = THRESHOLD_STD,
) -> tuple[DataFrame, DataFrame]:
    """Decompose and flag every long-enough series.

    Returns (components with flags, per-series summary rounded to 4 places).
    """
    components = residual_flags(stl_decompose(report, params, min_rows), threshold=threshold)
    return components, round_stats(anomaly_summary(components))
