"""Removes runs of lines that occurred earlier in the corpus.

The corpus is a sequence of line ids, cut at document ends.  Prefix doubling
ranks its suffixes: after round k, two suffixes have the same rank if their
first ``2**k`` lines agree.  Suffixes that agree in their first lines form an
interval of the suffix array, and the run they share has a first copy and
later ones; the later ones are deleted.

A run counts once it weighs ``min_words`` words, each line weighing at least
one, so that a lone short line stays while boilerplate goes.  Every longer run
is the union of such smallest runs, anchored at each of its lines and reaching
forward or backward.  Hence no more than log2(min_words) rounds are needed,
and only suffixes that begin with a repeated line take part in them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.llm.arrays import let, running_total
from carapace.session import cut_lineage, read_table

MIN_WORDS = 5
_WORD = r"[^\x20\x09-\x0D]+"


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that occurs again: ``id``, ``doc``, ``line``, ``rank``, and its two smallest runs.

    ``forward`` and ``backward`` count the lines that a run starting or ending
    here needs to weigh enough; NULL where the document is too short for it.
    """
    lines = F.split("text", "\n", -1)
    weights = F.transform(lines, lambda x: F.greatest(F.regexp_count(x, F.lit(_WORD)), F.lit(1)).cast("long"))
    df = docs.select("id", "doc", F.transform(lines, lambda x: F.xxhash64(x)).alias("ranks"), weights.alias("weights"))
    df = df.withColumn("ends", running_total(F.col("weights")))
    end, begin = lambda i: F.get("ends", i), lambda i: F.get("ends", i) - F.get("weights", i)

    def measured(rank, i):
        ahead = F.filter(F.slice("ends", i + 1, min_words), lambda e: e < begin(i) + min_words)
        behind = F.filter(F.slice("ends", F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words))), lambda e: e > end(i) - min_words)
        return F.struct(
            i.alias("line"),
            rank.alias("rank"),
            F.when(F.element_at("ends", -1) >= begin(i) + min_words, F.size(ahead) + 1).alias("forward"),
            F.when(end(i) >= min_words, F.size(behind)).alias("backward"),
        )

    every = df.select("id", "doc", F.explode(F.transform("ranks", measured)).alias("s")).select("id", "doc", "s.*")
    again = every.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank")
    return every.join(again, "rank").distinct()


def _double(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by the first ``2 * length`` lines, for the suffixes that still have an equal."""
    after = ranks.select("doc", (F.col("line") - length).alias("line"), F.col("rank").alias("after"))
    pairs = ranks.join(after, ["doc", "line"])
    equal = pairs.groupBy("rank", "after").agg(F.min(F.xxhash64("doc", "line")).alias("new"), F.count(F.lit(1)).alias("n"))
    return pairs.join(equal.filter("n > 1"), ["rank", "after"]).select("doc", "line", F.col("new").alias("rank"))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``start``, ``size`` of runs that have an earlier copy; ``docs`` has ``id``, ``doc``, ``text``."""
    suffixes = cut_lineage(_suffixes(docs, min_words))
    runs = suffixes.select("id", "doc", F.col("line").alias("start"), F.col("forward").alias("size")).union(
        suffixes.select("id", "doc", F.col("line") - F.col("backward") + 1, "backward")
    )
    runs = cut_lineage(runs.filter("size is not null").distinct())
    ranks, length, found = suffixes.select("doc", "line", "rank"), 1, []
    while True:
        # A run of up to twice the length is told by the ranks of its first and its last lines.
        own = runs.filter((F.col("size") >= length) & (F.col("size") < 2 * length))
        first = ranks.select("doc", F.col("line").alias("start"), F.col("rank").alias("head"))
        last = ranks.select("doc", F.col("line").alias("last"), F.col("rank").alias("tail"))
        named = own.withColumn("last", F.col("start") + F.col("size") - length).join(first, ["doc", "start"]).join(last, ["doc", "last"])
        place = F.struct("id", "doc", "start")
        original = named.groupBy("size", "head", "tail").agg(F.min(place).alias("original"))
        found.append(named.join(original, ["size", "head", "tail"]).filter(place != F.col("original")).select("doc", "start", "size"))
        if 2 * length > min_words:
            return reduce(DataFrame.union, found)
        ranks, length = cut_lineage(_double(ranks, length)), 2 * length


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the later copies of repeated runs of lines cut from the text.

    The first copy, in order of id and line, stays.  Runs may repeat within one
    document.  Rows that agree in id and text count as one document.  NULL and
    empty texts stay as they are, and a text of which nothing is left becomes
    empty.  Lines end at line feeds and are compared as they are, by 64-bit
    hashes.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = row.select("row", F.xxhash64(F.col("row")[id_col], F.col("row")[text_col]).alias("doc"))
    texts = keyed.select(F.col("row")[id_col].alias("id"), "doc", F.col("row")[text_col].alias("text"))
    copies = later_copies(texts.filter("text != ''"), min_words)
    lines = copies.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("line"))
    cut = lines.groupBy("doc").agg(F.collect_set("line").alias("cut"))
    left = let(
        F.split(F.col("row")[text_col], "\n", -1),
        lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut"), lambda i: F.get(lines, i)),
    )
    new = F.when(F.col("cut").isNull(), F.col("row")[text_col]).otherwise(F.array_join(left, "\n"))
    return keyed.join(cut, "doc", "left").select(F.col("row").withField(f"`{text_col}`", new).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
