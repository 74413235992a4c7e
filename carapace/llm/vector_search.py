"""Nearest neighbours by inner product with cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns a unit vector, and the signed axis nearest to the result is its bucket.
Vectors are entered into several such tables.  A query looks into the buckets
of its several nearest axes in every table, and what it finds there is ranked
by the exact inner product of the original vectors.

Buckets are searched in blocks of bounded size, so one that holds much of the
table is shared among tasks.  Queries that find too few neighbours look into
every bucket of one table, which is an exact search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carapace.session import cut_lineage, read_table

TABLES = 8
PROBES = 18
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
_PAIRS = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def axis_scores(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How near each row lies to every signed axis (positive ones first) after the table's rotation."""
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, x.shape[1]))
    for sign in signs:
        x = hadamard(x * sign)
    return np.concatenate([x, -x], axis=1)


def _usable(vector: Column, dim: int) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0)


def _hashed(vectors: DataFrame, dim: int, longest: float, even: bool, tables: int, probes: int, seed: int) -> DataFrame:
    """Adds ``buckets`` (one per table) and, for queries, the ``probes`` to look into."""
    width = 1 << (dim - 1 if even else dim).bit_length()
    kind = vectors.schema["embedding"].dataType.simpleString()

    def on_sphere(x: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose angle follows the inner product, by one more coordinate where norms differ."""
        norm = np.linalg.norm(x, axis=1, keepdims=True)
        out = np.zeros((len(x), width))
        out[:, :dim] = x / (norm if even or query else longest)
        if not even and not query:
            out[:, dim] = np.sqrt(np.maximum(0.0, 1.0 - (norm[:, 0] / longest) ** 2))
        return out

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy()).astype(np.float64)
            asks = batch["is_query"].to_numpy()
            rows, looks = on_sphere(x, False), on_sphere(x[asks], True)
            buckets = np.stack([axis_scores(rows, t, seed).argmax(axis=1) + 2 * width * t for t in range(tables)], axis=1)
            near = [np.argsort(-axis_scores(looks, t, seed), axis=1)[:, :probes] + 2 * width * t for t in range(tables)]
            found = np.full(len(batch), None, dtype=object)
            for row, probed in zip(np.flatnonzero(asks), np.concatenate(near, axis=1), strict=True):
                found[row] = probed
            yield batch.drop(columns="is_query").assign(buckets=list(buckets), probes=found)

    return vectors.mapInPandas(place, f"vec_id long, embedding {kind}, buckets array<int>, probes array<int>")


def _best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest of one query's scores, ties to the smaller id, recomputed in one fixed order of summation."""
    scores = np.where(ids == own, -np.inf, scores)
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)) if np.isfinite(least) else np.flatnonzero(scores > -np.inf)
    exact = (vectors[near] * queries).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return ids[near][order], exact[order]


def _search(hashed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each bucket block that a query looks into."""
    entries = hashed.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
    asks = queries.select("vec_id", "embedding", F.explode("probes").alias("bucket"))
    # One row per bucket: tables times axes, whatever the number of vectors.
    held = entries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("vector_blocks"))
    asked = asks.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    blocks = F.broadcast(cut_lineage(held.join(asked, "bucket")))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    vectors = entries.join(blocks, "bucket").select("bucket", own("vector_blocks").alias("v"), every("query_blocks").alias("q"), "vec_id", "embedding")
    asking = asks.join(blocks, "bucket").select("bucket", own("query_blocks").alias("q"), every("vector_blocks").alias("v"), "vec_id", "embedding")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            x = np.stack(left["embedding"].to_numpy()).astype(np.float64)
            y = np.stack(right["embedding"].to_numpy()).astype(np.float64)
            ids = right["vec_id"].to_numpy()
            for own_id, query, scores in zip(left["vec_id"], x, x @ y.T, strict=True):
                found, exact = _best(scores, query, y, ids, own_id, k)
                out.append(pd.DataFrame({"query_id": own_id, "vec_id": found, "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["bucket", "q", "v"]
    return asking.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(compare, _PAIRS)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES, seed: int = 0
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    Reads ``vec_id`` and ``embedding``.  A row is never its own neighbour.
    Rows without id, and vectors that are NULL, zero, of another length than
    most, or that hold NULL or non-finite components, take no part.  Rows that
    repeat an id and vector count once.  Of equal vectors only the ``k + 1``
    smallest ids can be among a query's nearest, so no more are entered.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), is_query.alias("is_query"))
    rows = rows.filter("vec_id is not null and embedding is not null")
    common = rows.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim = common["dim"] if common else 1
    rows = cut_lineage(rows.filter(_usable(F.col("embedding"), dim)).dropDuplicates(["vec_id", "embedding"]))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    ends = rows.agg(F.min(norm).alias("least"), F.max(norm).alias("most")).first()
    most = ends["most"] or 1.0
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entered = rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    hashing = (dim, most, (ends["least"] or most) > 0.999 * most, tables)
    hashed = cut_lineage(_hashed(entered.withColumn("is_query", F.lit(False)), *hashing, probes, seed))
    asking = cut_lineage(_hashed(rows.filter("is_query"), *hashing, probes, seed))

    found = cut_lineage(_ranked(_search(hashed, asking, k), k))
    full = found.groupBy("query_id").count().filter(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(asking.join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    one_table = hashed.withColumn("buckets", F.slice("buckets", 1, 1))
    buckets = [r[0] for r in one_table.select(F.explode("buckets")).distinct().collect()]
    rest = _ranked(_search(one_table, short.withColumn("probes", F.lit(buckets)), k), k)
    return found.join(short, F.col("query_id") == short["vec_id"], "left_anti").union(rest)


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
