"""Turns a raw document table into packed training sequences, stage by stage.

Each stage reads what the previous one kept.  All but the last return the
columns of ``documents``; the last returns the packed pieces.  Stages are
written as Parquet in between, so a lost executor never reruns earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.llm import jaccard_join, line_dedup, packing, quality_rules, source_mixing
from carapace.session import new_output_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines that an earlier document holds; documents of which too little is left go.

    A document with three quarters of its text in earlier ones is a near copy.  Its few
    changed lines would no longer look like one to the next stage.
    """
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    cut = line_dedup.remove_repeated_lines(docs.withColumn("n_chars", size))
    left = F.length("text")
    return cut.filter((left > 0) & (4 * left > F.col("n_chars"))).withColumn("n_chars", size)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    out = new_output_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
