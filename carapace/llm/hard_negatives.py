"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact inner products of integer vectors, found with look-up tables instead
of multiplications.  For every eight dimensions of an anchor, a table holds the sum of
each of the 256 subsets of its components.  A candidate's components are stored as bit
planes, eight dimensions to a byte.  A byte is thus the place of a subset sum, and a
score is the sum of the looked-up values of each plane, shifted by the plane's place.

Anchors are a part of all rows and meet every row, block by block.  A task keeps only
the best of what it has scored for each anchor.  The first pass scores rows of the
anchor's own label and finds the positives, the second all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carapace.session import cut_lineage

#: Rows in a block of candidates and in a block of anchors.
CANDIDATES, ANCHORS = 4096, 1024
#: Anchors scored at a time, so that their tables stay in the processor's cache.
_STRIP = 128
#: Most tasks over the candidates; more would only find more rows to discard later.
MAX_TASKS = 1000
#: Places after a score for the row's place in its block; scores stay within 49 bits.
_PLACE = CANDIDATES.bit_length() - 1
#: Scaled components must be smaller than this, so that no sum can overflow.
COMPONENT_BOUND = 1 << 20
_FOUND = 100_000


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(scale * x).

    Rows without a label or vector, and vectors with a component that is NULL, not
    finite or at least ``COMPONENT_BOUND / scale`` in size, take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < COMPONENT_BOUND / scale, F.lit(False)))
    return rows.where(F.col("label").isNotNull() & usable).select("vec_id", "label", scaled.cast("array<int>").alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal width, a multiple of eight; missing components are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), -(-int(lengths.max(initial=1)) // 8) * 8), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's complement planes, lowest first: (planes, dimensions / 8, rows) bytes."""
    width = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(width)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(dimensions / 8, 256, rows): the sum of the components whose bits are set in the index."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=np.int64)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + groups[:, bit, None]
    return sums


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    # Half the width is twice as fast and enough for vectors of about unit length.
    narrow = int(np.abs(tables).max(initial=0)) * len(tables) << len(planes) < 1 << 31
    tables = tables.astype(np.int32 if narrow else np.int64)
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=tables.dtype)
    looked_up = np.empty_like(total)
    for number, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, places in zip(tables, plane):
            np.take(table, places, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if number == 0:  # the sign's plane
            np.negative(total, out=total)
    return total


def _packed(rows: DataFrame, size: int, n_rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per block of up to ``size`` rows, each column as a list."""
    names = ["vec_id", "label", "vector", *extra]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("vec_id").combine_chunks()
            for start in range(0, len(table), size):
                part = table.slice(start, size).combine_chunks()
                lists = [pa.array([part[n].to_pylist()], pa.list_(part.schema.field(n).type)) for n in names]
                yield pa.record_batch(lists, names)

    schema = ", ".join(f"{n} array<{rows.schema[n].dataType.simpleString()}>" for n in names)
    return rows.select(names).repartition(max(1, min(-(-n_rows // size), MAX_TASKS))).mapInArrow(pack, schema)


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch[name].flatten()


def _keep_best(found: np.ndarray, keys: int, best: int) -> np.ndarray:
    """The ``best`` rows by (score descending, id) for each value of the first ``keys`` columns."""
    *key, score, row = found.T
    found = found[np.lexsort((row, -score, *key[::-1]))]
    new = np.append(True, (found[1:, :keys] != found[:-1, :keys]).any(axis=1))
    starts = np.flatnonzero(new)
    return found[np.arange(len(found)) - starts[np.cumsum(new) - 1] < best]


def _search(
    candidates: DataFrame, anchors: DataFrame, same_label: bool, pick: Callable, keys: tuple[str, ...], best: int
) -> DataFrame:
    """Scores every candidate with every anchor; the ``best`` that ``pick`` finds for each of ``keys``.

    ``pick`` gets a strip of anchors, as columns, and the sorted scores of one anchor
    each, with the candidate's place, counted from the end, in the last bits.
    """
    names = [*keys, "score", "vec_id"]

    def batch_of(found: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in found.T], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [np.zeros((0, len(names)), dtype=np.int64)], 0
        for batch in batches:
            for n in range(batch.num_rows):
                pair = batch.slice(n, 1)
                ids, labels = (_column(pair, c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                anchor = {c: _column(pair, f"anchor_{c}") for c in ("vec_id", "label", *extra)}
                anchor_labels = anchor["label"].to_numpy(zero_copy_only=False)
                planes, anchor_vectors = bit_planes(_matrix(_column(pair, "vector"))), _matrix(_column(pair, "anchor_vector"))
                # Dimensions that one side lacks are 0 and add nothing.
                groups = min(planes.shape[1], anchor_vectors.shape[1] // 8)
                for label in np.unique(anchor_labels):
                    chosen = np.flatnonzero((labels == label) == same_label)
                    columns = np.flatnonzero(anchor_labels == label)
                    if not len(chosen):
                        continue
                    part = planes[:, :groups, chosen]
                    place = len(chosen) - 1 - np.arange(len(chosen))
                    for start in range(0, len(columns), _STRIP):
                        strip = columns[start : start + _STRIP]
                        scored = scores(subset_sums(anchor_vectors[strip, : groups * 8]), part).T
                        ranked = np.sort((scored.astype(np.int64) << _PLACE) | place, axis=1)
                        rows = pick({c: v.take(pa.array(strip)) for c, v in anchor.items()}, ranked)
                        rows[:, -1] = ids[chosen[len(chosen) - 1 - rows[:, -1]]]
                        found.append(rows)
                        held += len(rows)
                if held > _FOUND:
                    found = [_keep_best(np.concatenate(found), len(keys), best)]
                    held = 0
        yield batch_of(_keep_best(np.concatenate(found), len(keys), best))

    extra = tuple(c for c in anchors.columns if c not in ("vec_id", "label", "vector"))
    # The query set meets all rows in blocks, one row each.
    pairs = candidates.join(anchors.toDF(*[f"anchor_{c}" for c in anchors.columns]), how="cross")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return (
        pairs.mapInArrow(search, ", ".join(f"{n} long" for n in names))
        .withColumn("rank", rank)
        .where(F.col("rank") <= best)
    )


def _pick_last(ranked: np.ndarray, ends: np.ndarray, floors: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of the last ``best`` values of each row before ``ends``, if not below ``floors``."""
    at = ends[:, None] - 1 - np.arange(best)
    row = np.broadcast_to(np.arange(len(ranked))[:, None], at.shape)
    values = ranked[row, np.maximum(at, 0)]
    good = (at >= 0) & (values >= floors[:, None])
    return row[good], values[good]


def _split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values >> _PLACE, values & (CANDIDATES - 1)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
) -> DataFrame:
    """Up to ``n_negatives`` rows for each anchor and each of its ``n_positives``.

    ``rows`` and ``anchors``, a part of them, need vec_id (unique), label and embedding;
    other columns are ignored.  Positives are the highest scoring other rows of the
    anchor's label.  Negatives are the highest scoring rows of other labels that reach
    ``lowest`` to ``highest`` percent of the positive's score.  Equal scores rank by
    vec_id.  See ``integer_vectors`` for rows that take no part.
    """
    vectors, queries = cut_lineage(integer_vectors(rows)), cut_lineage(integer_vectors(anchors))
    n_queries = queries.count()
    candidates = cut_lineage(_packed(vectors, CANDIDATES, vectors.count()))

    def nearest(anchor: dict[str, pa.Array], ranked: np.ndarray) -> np.ndarray:
        ends = np.full(len(ranked), ranked.shape[1])
        # One more, because an anchor finds itself.
        row, values = _pick_last(ranked, ends, np.full(len(ranked), np.iinfo(np.int64).min), n_positives + 1)
        return np.column_stack([anchor["vec_id"].to_numpy()[row], *_split(values)])

    found = _search(candidates, _packed(queries, ANCHORS, n_queries), True, nearest, ("anchor_id",), n_positives + 1)
    others = found.where("vec_id != anchor_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy("rank"))
    )
    positives = cut_lineage(
        others.where(F.col("rank") <= n_positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    )

    def below(anchor: dict[str, pa.Array], ranked: np.ndarray) -> np.ndarray:
        ids, lists = anchor["vec_id"].to_numpy(), anchor["positives"]
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        positive, score = (lists.flatten().field(f).to_numpy() for f in ("id", "score"))
        least, most = -(-lowest * score // 100), highest * score // 100
        out = []
        for k in range(n_positives):
            # The kth positive of every anchor that has one.
            mine = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner) == k)
            part = ranked[owner[mine]]
            ends = (part < ((most[mine] + 1) << _PLACE)[:, None]).sum(axis=1)
            row, values = _pick_last(part, ends, least[mine] << _PLACE, n_negatives)
            out.append(np.column_stack([ids[owner[mine[row]]], positive[mine[row]], score[mine[row]], *_split(values)]))
        return np.concatenate(out)

    with_positives = _packed(queries.join(positives, "vec_id"), ANCHORS, n_queries, ("positives",))
    negatives = _search(
        candidates, with_positives, False, below, ("anchor_id", "positive_id", "positive_score"), n_negatives
    )
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
