"""How much the vocabulary of each source differs from the other sources of its language.

Counts of terms per (language, source) are columns over the vocabulary of the
language.  Terms with equal counts everywhere are merged and the vocabulary is sorted
by its counts, so that each column is a short list of runs.  Two sources are compared
run by run: between two boundaries the difference of the shares is constant, so it is
computed once and multiplied by the length.  The vocabulary is cut into blocks of
bounded size, whose sums add up.

Shares are whole billionths with one added to every count, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carapace.operators.positions import with_global_position
from carapace.session import cut_lineage, read_table

#: Distinct (source, term) entries that a task adds up before it passes them on.
ENTRIES_PER_FLUSH = 500_000
#: Distinct count patterns in one block of the vocabulary.
BLOCK = 4096

# A-Z become a-z, other ASCII except letters separates terms, bytes of non-ASCII characters stay.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """Per (lang, source, term): ``n`` occurrences in ``docs`` documents.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.  NULL
    text, lang and source count as empty.
    """

    names = ["term", "n", "docs", "lang", "source"]

    def rows(counts: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            in_docs = list(map(documents[lang, source].__getitem__, terms))
            columns = [pa.array(terms, pa.binary()), pa.array(list(found.values())), pa.array(in_docs)]
            if terms:
                yield pa.record_batch([*columns, pa.repeat(lang, len(terms)), pa.repeat(source, len(terms))], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for text, *group in zip(*(batch[c].to_pylist() for c in ("text", "lang", "source"))):
                terms = text.translate(_TERM_BYTES).split()
                counts[*group].update(terms)
                documents[*group].update(set(terms))
                if sum(map(len, counts.values())) > ENTRIES_PER_FLUSH:
                    yield from rows(counts, documents)
                    counts.clear(), documents.clear()
        yield from rows(counts, documents)

    filled = docs.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    counted = filled.mapInArrow(count, "term binary, n long, docs long, lang string, source string")
    # Dealt out by term, so that all later grouping by term needs no further shuffle.
    return (
        counted.withColumn("term", F.col("term").cast("string"))
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count, total, div=_div):
    """1 + floor(10^9 * count / total) for columns or, with ``div``, arrays.

    Long division by thousands keeps every step within 64 bits.
    """
    whole, rest = 0, count
    for _ in range(3):
        whole, rest = whole * 1000 + div(rest * 1000, total), (rest * 1000) % total
    return whole + 1


def _run_lengths(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
    return starts, column[starts]


def compare_columns(shares: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(a, b, sum of weight * floor((p - q)^2 / q)) of every ordered pair of columns of ``shares``."""
    runs = [_run_lengths(column) for column in shares.T]
    upto = np.concatenate(([0], np.cumsum(weights)))
    for a, b in combinations(range(len(runs)), 2):
        starts = np.union1d(runs[a][0], runs[b][0])
        lengths = np.diff(upto[np.append(starts, len(weights))])
        p, q = (values[np.searchsorted(at, starts, "right") - 1] for at, values in (runs[a], runs[b]))
        square = (p - q) ** 2
        yield a, b, int((square // q * lengths).sum())
        yield b, a, int((square // p * lengths).sum())


def _pair_sums(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums over the vocabulary per ordered pair of sources with a common language."""
    patterns = (
        vocabulary.groupBy("lang", F.array_sort("counts").alias("counts")).agg(F.count(F.lit(1)).alias("weight"))
    )
    placed = with_global_position(patterns, ["lang", "counts"], "place").withColumn(
        "block", _div(F.col("place") - 1, F.lit(BLOCK))
    )
    cells = placed.select("lang", "block", "place", "weight", F.inline("counts"))
    # New names for the columns keep the two sides of the cogroup apart.
    blocks = placed.select("lang", F.col("block").alias("at")).distinct()
    members = blocks.join(groups, "lang").toDF("of", "at", "source", "total")

    def compare(cells: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        sources = np.sort(members["source"].to_numpy(dtype=object))
        totals = members.set_index("source")["total"].loc[sources].to_numpy()
        places, row = np.unique(cells["place"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(places), len(sources)), dtype=np.int64)
        counts[row, np.searchsorted(sources, cells["source"].to_numpy(dtype=object))] = cells["n"]
        weights = np.zeros(len(places), dtype=np.int64)
        weights[row] = cells["weight"]
        shares = _share(counts + 1, totals, np.floor_divide)
        found = [(members["of"].iloc[0], sources[a], sources[b], value) for a, b, value in compare_columns(shares, weights)]
        return pd.DataFrame(found, columns=["lang", "source", "item", "value"])

    return (
        cells.groupBy("lang", "block")
        .cogroup(members.groupBy("of", "at"))
        .applyInPandas(compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def source_divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms it favours.

    ``docs`` needs text, lang and source; other columns are ignored.  A language keeps
    the terms found in at least ``min_docs`` of its documents.  Rows with part ``pair``
    name every other source of the language; rows with part ``term`` name the ``top``
    terms whose share is above that of the whole language.  Both are ranked by value,
    then by name.  Sources without terms take part with no counts.  As the result lists
    all pairs of sources, a language should have thousands of them at most.
    """
    vocabulary = cut_lineage(
        term_counts(docs)
        .groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("n").alias("n_lang"),
            F.collect_list(F.struct("source", "n")).alias("counts"),
        )
        .where(F.col("docs") >= min_docs)
    )
    cells = vocabulary.select("lang", "term", "n_lang", F.inline("counts"))
    languages = vocabulary.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_terms"), (F.sum("n_lang") + F.count(F.lit(1))).alias("lang_total")
    )
    names = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    # One row per source; ``total`` includes the one added to each count.
    groups = cut_lineage(
        names.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("found")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", "lang_total", (F.coalesce("found", F.lit(0)) + F.col("n_terms")).alias("total"))
    )

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source")
        .join(others, "lang")
        .where("source != item")
        .join(_pair_sums(vocabulary, groups.select("lang", "source", "total")), ["lang", "source", "item"], "left")
        .withColumn("value", F.coalesce("value", F.lit(0)))
    )
    p = _share(F.col("n") + 1, F.col("total"))
    q = _share(F.col("n_lang") + 1, F.col("lang_total"))
    terms = (
        cells.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .withColumn("value", _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank)
    ranked_terms = terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked_pairs.select(columns).unionByName(ranked_terms.select(columns))


def document_source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the sources of ``documents``."""
    return source_divergences(read_table(spark, tables_dir, "documents"))
