"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carapace.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has the longs ``a`` and ``b``.  Every round, a node takes the
    smallest label among its own, its neighbours' and its label's label, so
    long chains shrink by half.  Rounds are written to the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    )
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("component").alias("seen"))
        near = both.join(of, "b").select(F.col("a").alias("node"), "seen")
        jump = labels.join(of.withColumnRenamed("b", "component"), "component").select("node", "seen")
        best = near.union(jump).groupBy("node").agg(F.min("seen").alias("seen"))
        new = cut_lineage(labels.join(best, "node").select("node", F.least("component", "seen").alias("component"), (F.col("seen") < F.col("component")).alias("moved")))
        if new.filter("moved").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
