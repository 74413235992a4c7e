"""Exact global row numbers without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carapace.session import cut_lineage


def with_global_position(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Attach a 1-based global position in ``order`` without a single-task window.

    The rows are range-partitioned and sorted by ``order`` and tagged with
    their partition and in-partition index; the tagged rows are checkpointed
    so that every later use sees the same partitions.  Each partition's
    offset is the number of rows in earlier partitions, from a per-partition
    count (one row per partition, broadcast), so numbering runs in parallel
    at any size.
    """
    tagged = cut_lineage(
        df.sort(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id encodes (partition << 33) + row-in-partition.
    local = F.col("_idx") - (F.col("_part").cast("bigint") * F.lit(1 << 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint").alias(name),
    )
