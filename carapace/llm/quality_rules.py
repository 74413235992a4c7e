"""Rule-based document quality: a threshold table compiled into one projection.

Every metric is a built-in column expression over the whole text, so scoring a
corpus is a single pass without a shuffle.  A rule bounds one metric; a
document is kept when every rule of the table holds.

Words are runs of characters other than ASCII white space.  NULL text counts
as empty.  Empty tables give empty results, repeated rows are scored alike,
and further columns of the input are ignored by :func:`score` and returned
untouched by :func:`keep_good`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
WINDOW = 8

#: Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "a", "for",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "ein", "nicht", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "pour", "dans",
    "el", "los", "las", "y", "del", "por", "con", "para", "una", "su", "se", "es",
)


class Rule(NamedTuple):
    """Bounds (both inclusive, None: open) on one metric of :func:`metrics`."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value, held = F.col(self.metric), F.lit(True)
        if self.least is not None:
            held = held & (value >= self.least)
        if self.most is not None:
            held = held & (value <= self.most)
        return F.coalesce(held, F.lit(False))


#: Too short, or mostly text that repeats itself.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeats_itself", "repeat_percent", most=30),
)

#: Shape of running prose.  The bounds are wide: a clean document of any language passes.
PROSE_RULES = (
    Rule("odd_word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("digits", "digit_share", most=0.3),
    Rule("no_stop_words", "n_stop_words", least=1),
    Rule("repeated_lines", "dup_line_share", most=0.5),
    Rule("cut_off_lines", "ellipsis_line_share", most=0.3),
    Rule("bullet_lines", "bullet_line_share", most=0.9),
)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _chars_among(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def metrics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id and every metric the rules may bound.

    ``n_repeat_words`` counts the words inside 8-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hash; only
    documents with a repeated hash pay for locating the windows.
    """
    text, words, hashes = F.col("body"), F.col("words"), F.col("hashes")
    lines = F.split(text, "\n", -1)
    df = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    df = df.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE, -1), "").alias("words"),
        F.filter(lines, lambda x: F.length(F.translate(x, SPACE_CHARS, "")) > 0).alias("full_lines"),
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        _chars_among(text, SYMBOLS).alias("n_symbols"),
        _chars_among(text, DIGITS).alias("n_digits"),
    )
    full = F.col("full_lines")
    df = df.select(
        "doc_id",
        "word_chars",
        "n_symbols",
        "n_digits",
        F.size(words).cast("long").alias("n_words"),
        F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        F.size(full).cast("long").alias("n_lines"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(full, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).alias("n_ellipsis_lines"),
        F.size(F.filter(full, lambda x: F.substring(F.ltrim(x), 1, 1).isin("-", "*", "•"))).alias("n_bullet_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.when(
        F.col("n_words") > WINDOW,
        F.transform(
            F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        ),
    )
    df = df.withColumn("windows", windows).drop("hashes")
    windows = F.col("windows")
    df = df.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    ordered = F.col("ordered")
    twice = F.filter(
        ordered,
        lambda w, k: F.coalesce(F.get(ordered, k - 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get(ordered, k + 1)["h"] == w["h"], F.lit(False)),
    )
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("ordered")
    starts = F.col("starts")
    covered = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("starts").withColumns(
        {
            "repeat_percent": _share("n_repeat_words", "n_words") * 100,
            "mean_word_chars": _share("word_chars", "n_words"),
            "symbols_per_word": _share("n_symbols", "n_words"),
            "digit_share": _share("n_digits", "word_chars"),
            "dup_line_share": _share("n_dup_lines", "n_lines"),
            "ellipsis_line_share": _share("n_ellipsis_lines", "n_lines"),
            "bullet_line_share": _share("n_bullet_lines", "n_lines"),
        }
    )


def score(
    docs: DataFrame,
    base: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = PROSE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Metrics plus ``base_failed``, ``kept`` and the names of the broken rules."""
    broken = F.array_compact(F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in (*base, *rules)]))
    names = [F.lit(r.name) for r in base]
    return (
        metrics(docs, id_col, text_col)
        .withColumn("broken_rules", broken)
        .withColumn("base_failed", F.arrays_overlap("broken_rules", F.array(*names)) if names else F.lit(False))
        .withColumn("kept", F.size("broken_rules") == 0)
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with all their columns and no shuffle.

    The whole row rides along as the id of :func:`score`, so that no column of
    the input can clash with a metric and no join is needed.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = score(row.select("row", F.col("row")[text_col].alias("body")), id_col="row", text_col="body").withColumn("part", F.spark_partition_id())
    # Tied to the partition, the verdict can't be pushed below the projections, where it would repeat them all.
    return kept.filter(F.col("kept") & (F.col("part") >= 0)).select("doc_id.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"]
    return score(read_table(spark, tables_dir, "documents")).select(*columns)
