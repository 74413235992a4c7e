"""Shards that keep rows with similar metadata together, along a Hilbert curve.

Several metadata columns are quantised into cells of equal row counts, each
row gets the position of its cell on a Hilbert curve, and the curve's order is
cut into runs of equal length.  Neighbours on the curve are neighbours in
every dimension, so the files of a shard span narrow ranges of all columns and
a reader can skip files by any of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carapace.operators.positions import with_global_position
from carapace.session import cut_lineage, read_table


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine, one step for each bit plane.

    A state is an orientation of the cube (entry corner and main axis).  For
    state ``s`` and the plane's coordinate bits ``b``, the two lists hold, at
    ``s * 2**dims + b``, the next curve digit and the next state.
    """
    size = 1 << dims
    turn = lambda x, k: ((x >> k % dims) | (x << (dims - k % dims))) & (size - 1)
    gray = [i ^ (i >> 1) for i in range(size)]
    rank = {g: i for i, g in enumerate(gray)}
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, size)]
    low_ones = lambda i: (~i & (i + 1)).bit_length() - 1
    axis = [0] + [low_ones(i if i % 2 else i - 1) % dims for i in range(1, size)]
    digits, states = [], []
    for corner in range(size):
        for main in range(dims):
            for bits in range(size):
                digit = rank[turn(bits ^ corner, main + 1)]
                digits.append(digit)
                new_corner = corner ^ turn(entry[digit], dims - (main + 1) % dims)
                states.append(new_corner * dims + (main + axis[digit] + 1) % dims)
    return digits, states


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Curve position (long) of integer coordinates from 0 to ``2**bits - 1``."""
    dims = len(cells)
    digits, states = (F.lit(x) for x in _curve_steps(dims))
    planes = F.array(
        *[
            sum((F.shiftright(c, plane).bitwiseAND(1) * (1 << (dims - 1 - k)) for k, c in enumerate(cells)), F.lit(0))
            for plane in reversed(range(bits))
        ]
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("state"))

    def step(acc: Column, plane: Column) -> Column:
        key = acc["state"] * (1 << dims) + plane
        return F.struct((acc["at"] * (1 << dims) + F.get(digits, key)).alias("at"), F.get(states, key).alias("state"))

    return F.aggregate(planes, start, step, lambda acc: acc["at"])


def _as_number(df: DataFrame, name: str, prefix: str) -> Column:
    """An order-preserving number: the value, or the first six bytes after the common prefix."""
    if isinstance(df.schema[name].dataType, (T.StringType, T.BinaryType)):
        rest = F.substring(F.col(name).cast("binary"), len(prefix.encode()) + 1, 6)
        return F.conv(F.rpad(F.hex(rest), 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def _cell(number: Column, edges: list[float] | None) -> Column:
    """How many quantiles lie below the number; NULL lies in the first cell."""
    if not edges:
        return F.lit(0)
    return F.when(number.isNull(), 0).otherwise(F.size(F.filter(F.lit(edges), lambda edge: edge < number)))


def hilbert_shards(df: DataFrame, dims: Sequence[str], ties: Sequence[str], shards: int, bits: int = 6) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, gapless in a shard).

    Shard sizes differ by one row at most.  ``ties`` orders rows of the same
    cell, so a cell that holds much of the table is cut like any other run and
    the result doesn't depend on partitioning; equal rows are interchangeable.
    NULL metadata lies in the first cell of its dimension.  ``df`` should hold
    what a shard's manifest needs, not the texts; columns named ``shard`` or
    ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    text_dims = [d for d in dims if isinstance(df.schema[d].dataType, (T.StringType, T.BinaryType))]
    ends = df.agg(F.count(F.lit(1)).alias("n"), *[f(F.col(d).cast("string")) for d in text_dims for f in (F.min, F.max)]).first()
    prefixes = {d: os.path.commonprefix([ends[2 * i + 1] or "", ends[2 * i + 2] or ""]) for i, d in enumerate(text_dims)}
    numbers = [_as_number(df, d, prefixes.get(d, "")) for d in dims]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(x, steps, 10_000) for x in numbers]).first()
    cells = [_cell(x, cut) for x, cut in zip(numbers, cuts, strict=True)]
    names = [f"_cell{k}" for k in range(len(cells))]
    keyed = df.withColumns(dict(zip(names, cells, strict=True)))
    keyed = keyed.withColumn("_curve", hilbert_index([F.col(c) for c in names], bits)).drop(*names)
    order = [F.col(c).asc_nulls_first() for c in ("_curve", *ties)]
    placed = with_global_position(keyed, order, "_row")
    # Shard k holds the rows from floor(k * n / shards) on.
    n = ends["n"]
    shard = F.expr(f"(_row * {shards} - 1) div {max(n, 1)}")
    first = F.expr(f"(shard * {n}L) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_row") - 1 - first).drop("_row", "_curve")


def write_shards(df: DataFrame, manifest: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write the full rows of ``df`` under ``path/shard=k`` in slot order, by a manifest of :func:`hilbert_shards`.

    Both sides are numbered in order of ``keys`` and joined by number, so every row is
    written once, also where keys are NULL or repeated; rows of equal keys are interchangeable.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    places = with_global_position(manifest.select(*keys, "shard", "slot"), order, "_row").select("_row", "shard", "slot")
    placed = with_global_position(df.drop("shard", "slot"), order, "_row").join(places, "_row").drop("_row")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 8 shards of equal row counts, clustered by language, source and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "lang",
        "source",
        F.length(text).alias("n_chars"),
    )
    return hilbert_shards(cut_lineage(docs), ["lang", "source", "n_chars"], ["doc_id", "size", "text_crc32"], 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
    )
