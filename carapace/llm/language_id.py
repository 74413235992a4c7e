"""Language identification by compression.

Each language is a list of its common words, used as a raw-content dictionary of the
Zstandard compressor.  A text is compressed once with every dictionary; the one that
shares most strings with it gives the smallest result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carapace.session import read_table

#: Texts sampled for each language, the characters taken from each, and the words and pairs kept in all.
SAMPLE_TEXTS, SAMPLE_CHARS, DICTIONARY_ENTRIES = 1000, 20_000, 20_000
#: Long texts are compressed in pieces, since after some time a text resembles itself more than any dictionary.
PIECE = 8192
LEVEL = 3
#: Narrowest accepted saving of the best dictionary over the second best.
MARGIN = 0.01
UNDETERMINED = "und"


def _letters(text: str = "text") -> Column:
    """Letters in lower case, all else as single spaces; NULL if there is no letter."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), words)


def learn_languages(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS, entries: int = DICTIONARY_ENTRIES
) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (text, lang), from a sample of bounded size.

    At most ``texts`` texts of each language are sampled, by the hash of the text, and
    ``chars`` characters taken from each.  The dictionary lists the ``entries`` words and
    pairs of neighbouring words that most of them hold, the commonest last, where
    references to them are shortest.  Words instead of whole texts keep copies of one text under a wrong label from
    deciding.  Rows without a language or letters are ignored.
    """
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    common = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "entry"))
    all_but_one = F.size("words") - 1
    pairs = F.zip_with(
        F.slice("words", F.lit(1), all_but_one), F.slice("words", F.lit(2), all_but_one), lambda a, b: F.concat_ws(" ", a, b)
    )
    dictionaries = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .withColumn("place", chosen)
        .where(F.col("place") <= texts)
        .select("lang", F.split(F.substring(_letters(), 1, chars), " ").alias("words"))
        .select("lang", F.explode(F.array_distinct(F.concat("words", pairs))).alias("entry"))
        .groupBy("lang", "entry")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("place", common)
        .where(F.col("place") <= entries)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "entry")), asc=False)["entry"].alias("entries"))
    )
    return {row["lang"]: " ".join(row["entries"]).encode() for row in dictionaries.orderBy("lang").collect()}


def _compressors(languages: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, sample in languages.items():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    return out


def _sizes(compressors: dict[str, zstandard.ZstdCompressor], text: bytes) -> list[tuple[int, str]]:
    """Compressed size of the whole text with each dictionary."""
    pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
    return [(sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors.items()]


def identify_languages(docs: DataFrame, languages: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_rejected``, from the whole ``text`` alone.

    ``score`` is the share by which the best dictionary's result is smaller than the
    second best one's (0 to 1; 1 if only one language is known), and ``lang_rejected`` tells
    that it is below ``margin``.  Texts that are NULL or have no letter are ``und``
    with score 0, as is everything if no language is known; they count as rejected.
    Ties go to the language that comes first by name.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_rejected")]
    names = [f"c{i}" for i in range(len(kept))]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(languages)
        for batch in batches:
            found = []
            for text in batch["letters"].to_pylist():
                if text is None or not compressors:
                    found.append((UNDETERMINED, 0.0))
                    continue
                best, *others = sorted(_sizes(compressors, text))
                found.append((best[1], max(0.0, 1 - best[0] / others[0][0]) if others else 1.0))
            predictions = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64()))]
            yield pa.record_batch([*(batch[n] for n in names), *predictions], [*names, "lang_pred", "score"])

    columns = [F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)]
    rows = docs.select(*columns, _letters().cast("binary").alias("letters"))
    fields = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(kept, names)]
    predicted = rows.mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double"]))
    return predicted.toDF(*kept, "lang_pred", "score").withColumn("lang_rejected", F.col("score") < margin)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of ``documents``; a quarter of them, by the checksum of the id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    languages = learn_languages(docs.where("NOT held_out"))
    # Only the text is passed on to the prediction.
    predicted = identify_languages(docs.drop("lang"), languages)
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")
