"""Jobs that trace counts back to their source datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carapace.operators import models as M
from carapace.operators import provenance as P
from carapace.operators import series as S
from carapace.session import cut_lineage, read_table


def dataset_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of datasets that publish the same sightings."""
    return P.dataset_overlap(read_table(spark, tables_dir, "occurrences"))


def anomaly_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was expected, counted and supplied in each anomalous month."""
    models = M.build_models(read_table(spark, tables_dir, "occurrences"))
    components, _ = S.score_series(models["report"])
    return P.anomaly_sources(models["facts"], cut_lineage(components))
