"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate, its target share of the mixture over its
share of the corpus.  Every document is then repeated a Poisson-distributed
number of times with that mean, found by inverting the distribution at a
number hashed from the document and a seed.  Counts need no coordination
between tasks, are the same in every rerun, and add up to the target shares.
The copies are dealt out and sorted by a hashed key, which shuffles the whole
mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.llm.arrays import let
from carapace.session import new_output_dir, read_table


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """The distribution function ``upto`` at ``first``, ``first + 1``, ... where it lies between 0 and 1 in double precision.

    That is a range of about 24 standard deviations, so work grows with the rate at most.
    """
    reach = 12 * F.sqrt(rate) + 30
    first = F.greatest(F.floor(rate - reach), F.lit(0))
    start = F.struct(F.lit(1.0).alias("p"), F.array(F.lit(1.0)).alias("upto"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + p)).alias("upto"))

    sums = F.aggregate(F.sequence(first + 1, F.ceil(rate + reach)), start, step, lambda acc: acc["upto"])
    return F.struct(first.alias("first"), let(sums, lambda x: F.transform(x, lambda upto: upto / F.element_at(x, -1))).alias("upto"))


def poisson_count(steps: Column, u: Column) -> Column:
    """The Poisson number at which the distribution of :func:`poisson_steps` first exceeds ``u``."""
    return steps["first"] + F.size(F.filter(steps["upto"], lambda upto: upto <= u))


def repetition_rates(
    sizes: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """``source`` and ``rate``: how often a document of each source is repeated on average.

    ``sizes`` has one row per ``source`` with its ``size``.  ``weights`` names
    target shares (any scale; a source that is missing gets none).  Without
    it, shares follow ``size ** exponent``, which lifts small sources.  The
    mixture is ``epochs`` times as large as the corpus.
    """
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        named = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(named, F.col("source")).cast("double"), F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, epochs * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
    return weighted.crossJoin(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixture: the rows of ``docs`` in random order, each repeated by its count.

    Source sizes are UTF-8 bytes plus one per document, so empty texts count.
    NULL sources are one source, which ``weights`` can't name.  Rows that agree
    in id and text get the same count.  The result has the columns of
    ``docs``; see :func:`repetition_rates` for the targets.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    packed = docs.select(row).withColumn("source", F.col("row")[source_col].cast("string"))
    size = F.coalesce(F.octet_length(F.col("row")[text_col]), F.lit(0)) + 1
    rates = repetition_rates(packed.groupBy("source").agg(F.sum(size).alias("size")), weights, exponent, epochs)
    # As a written table its size is known, so that Spark broadcasts it only where it is small.
    table = new_output_dir(docs.sparkSession, "rates")
    rates.select(F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps")).write.parquet(table)
    rates = docs.sparkSession.read.parquet(table)
    joined = packed.join(rates, F.col("source").eqNullSafe(F.col("of")))
    key = (F.col("row")[id_col], F.xxhash64(F.col("row")[text_col]))
    u = uniform(F.lit(seed), *key)
    copies = joined.select("row", poisson_count(F.col("steps"), u).alias("n")).filter("n > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    order = copies.withColumn("at", F.xxhash64(F.lit(seed + 1), *key, "copy"))
    return order.repartition("at").sortWithinPartitions("at").select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of all documents, in reading order, with small sources lifted."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
