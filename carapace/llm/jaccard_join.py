"""Exact near-duplicate groups: documents linked by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap by at least three quarters
of their union.  Equal sets are one node.  The others are found through an
inverted index of each set's rarest shingles: sets that link share one of the
first ``n - ceil(0.75 n) + 1`` shingles of any common order, and with rare
shingles first, passages that many documents share never bring them together.
Lists hold the place of the shingle in each set's order.  A pair is made only where
the sets first meet, as far as the block of places before tells, and only if what
follows in both is long enough for a link.

Answers are derived from similar sets instead of comparing all pairs of a
list.  Every index list has a pivot, the set whose shingles are the most
common, as those of an original are among its copies.  Members are compared to
it first, which tells what each of them lacks and adds.  Members that link to
the pivot need no comparison among themselves.  For any others, two sets agree
beyond the pivot only in what both lack and what both add.  So they can link
only if they lack enough, or if they share additions, and those are found
through an index of the additions alone.  What is left is compared exactly, so
no link between different groups is lost.

Before whole sets are fetched, small parity bitmaps are compared.  Every
shingle flips one bit, so two bitmaps differ in no more bits than the sets
differ in shingles, and a pair that is too far apart by them cannot link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carapace.llm.components import connected_components
from carapace.llm.shingles import set_id, shingle_sets
from carapace.session import cut_lineage, read_table

#: Shingle frequencies are counted in this many slots; the table's size doesn't depend on the corpus.
SLOTS = 1 << 18
#: Up to this many ids select documents by broadcast, more by a shuffled join.
BROADCAST_IDS = 500_000
#: Two sets are not paired again at a shingle if they share one of this many places before it.
BLOCK = 8
#: Sets link if this many times their difference is within the sum of their sizes: a similarity of 3/4.
LINK = 7
#: The same for sets that are related to a pivot, linked or not: a similarity of 1/3.
RELATED = 2


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"].tolist()):
                np.add.at(total, _slot(shingles), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    slots = docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SLOTS, dtype=np.int64)
    table[slots["slot"]] = slots["n"]
    return table


def _index(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Each set's rarest shingles, with their ``place`` in its order.

    Columns: ``shingle``, ``node``, set size ``n``, ``place`` from 0 and the mean
    frequency ``common``.
    """
    known = docs.sparkSession.sparkContext.broadcast(np.minimum(frequencies, (1 << 24) - 1).astype(np.uint64))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple[np.ndarray, int, int, float]] = []
            held = 0
            for shingles in shingle_sets(batch["text"].tolist()):
                n = len(shingles)
                if not n:
                    continue
                order = (known.value[_slot(shingles)] << np.uint64(40)) | (shingles >> np.uint64(24))
                last = n - (3 * n + 3) // 4
                chosen = np.flatnonzero(order <= np.partition(order, last)[last])
                picked = shingles[chosen[np.argsort(order[chosen], kind="stable")]]
                out.append((picked, set_id(shingles), n, float(known.value[_slot(picked)].mean())))
                held += len(picked)
                if held > 200_000:
                    yield _rows(out)
                    out, held = [], 0
            if out:
                yield _rows(out)

    return docs.select("text").mapInPandas(rarest, "shingle long, node long, n int, place int, common double")


def _rows(found: list) -> pd.DataFrame:
    picked, node, n, common = zip(*found, strict=True)
    lengths = [len(x) for x in picked]
    return pd.DataFrame(
        {
            "shingle": np.concatenate(picked).view(np.int64),
            "node": np.repeat(np.array(node, dtype=np.int64), lengths),
            "n": np.repeat(np.array(n, dtype=np.int32), lengths),
            "place": np.concatenate([np.arange(k, dtype=np.int32) for k in lengths]),
            "common": np.repeat(np.array(common), lengths),
        }
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each residue, set if an odd number of shingles have it; 4 to 8 bits a shingle."""
    bits = max(8, 1 << (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A number of shingles in which the sets of two parity bitmaps differ at least."""
    short, long = sorted((x, y), key=len)
    folded = 0
    for at in range(0, len(long), len(short)):
        folded ^= int.from_bytes(long[at : at + len(short)], "little")
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def _nodes(docs: DataFrame) -> DataFrame:
    """Every document's set: ``doc_id``, size ``n_shingles``, ``node`` (NULL for an empty set) and ``parity`` bitmap."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(s), set_id(s), parity_bitmap(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.pop("text").tolist())]
            n, node, parity = zip(*sets, strict=True) if sets else ((), (), ())
            yield batch.assign(n_shingles=n, node=pd.array(node, dtype="Int64"), parity=parity).astype({"doc_id": "Int64"})

    return docs.mapInPandas(describe, "doc_id long, n_shingles long, node long, parity binary")


def _possible(pairs: DataFrame, nodes: DataFrame, times: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) of which, by their parity bitmaps, ``times`` the difference may be within the sum of their sizes."""
    known = nodes.filter("node is not null").select("node", F.struct(F.col("n_shingles").alias("n"), "parity").alias("set")).dropDuplicates(["node"])

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["n"], batch["x"], batch["y"], strict=True)
            yield batch.loc[[times * least_difference(x, y) <= n for n, x, y in rows], ["a", "b"]]

    left = pairs.join(known.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
    full = left.join(known.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
    return full.select("a", "b", F.expr("x.n + y.n").alias("n"), "x.parity", F.col("y.parity").alias("y")).withColumnRenamed("parity", "x").mapInPandas(near, "a long, b long")


def _sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its whole set, as bytes, for the ``wanted`` nodes."""
    ids = cut_lineage(nodes.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    few = ids.count() <= BROADCAST_IDS
    chosen = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                sets = [s for s in shingle_sets(batch["text"].tolist()[lo : lo + 500]) if len(s)]
                yield pd.DataFrame({"node": np.array([set_id(s) for s in sets], dtype=np.int64), "shingles": [s.tobytes() for s in sets]})

    return chosen.select("text").mapInPandas(whole, "node long, shingles binary").dropDuplicates(["node"])


def _compare(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, times: int = LINK) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are not too far apart, compared exactly.

    ``n`` is the size of ``a``, ``removed`` counts what only ``b`` holds, and
    ``added`` lists what only ``a`` holds.
    """
    pairs = cut_lineage(_possible(pairs, nodes, times))
    sets = _sets_of(docs, nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())

    def overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                added = np.setdiff1d(x, y, assume_unique=True).view(np.int64)
                rows.append((len(x), len(y) - len(x) + len(added), added))
            n, removed, added = zip(*rows, strict=True) if rows else ((), (), ())
            yield batch[["a", "b"]].assign(n=n, removed=removed, added=added)

    left = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    full = left.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return full.select("a", "b", "left", "right").mapInPandas(overlap, "a long, b long, n long, removed long, added array<long>")


def _related(tested: DataFrame, groups: DataFrame) -> DataFrame:
    """What is known of each ``node`` from its pivot ``near``; pivots without another are their own.

    With ``cost``, 7 times the distance to the pivot less the set's size, two
    sets of one pivot link if their costs add up to no more than 14 times the
    number of shingles that both lack or both add.
    """
    own = tested.groupBy(F.col("b").alias("a")).agg(F.max(F.expr("n + removed - size(added)")).alias("n"))
    own = own.select("a", F.col("a").alias("near"), "n", F.lit(0).cast("long").alias("removed"), F.array().cast("array<long>").alias("added"))
    others = tested.select("a", F.col("b").alias("near"), "n", "removed", "added")
    known = own.join(tested, "a", "left_anti").union(others).withColumnRenamed("a", "node").join(groups, "node", "left")
    return known.select("node", "near", "removed", "added", F.expr(f"{LINK} * (size(added) + removed) - n").alias("cost"), F.coalesce("component", "node").alias("component"))


def _apart(index: DataFrame, groups: DataFrame, related: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share rare shingles and may link without common additions to one pivot."""
    placed = index.join(groups, "node", "left").join(related.drop("component"), "node", "left")
    placed = cut_lineage(placed.withColumn("component", F.coalesce("component", "node")))
    # Where a list has one pivot, most members are too far from it to link with any other.
    lists = placed.groupBy("shingle").agg(
        F.expr("count(near) = count(1) and min(near) = max(near)").alias("alike"), F.min(F.expr("cost - 14 * removed")).alias("least")
    )
    placed = placed.join(lists, "shingle").filter("not alike or cost + least <= 0").drop("alike", "least")
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = placed.join(split.select("shingle"), "shingle")
    earlier = Window.partitionBy("node").orderBy("place").rowsBetween(-BLOCK, -1)
    placed = cut_lineage(placed.withColumn("before", F.collect_list("shingle").over(earlier)))
    x, y = placed.alias("x"), placed.alias("y")
    apart = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & F.expr("(x.n, x.node) < (y.n, y.node) and 4 * x.n >= 3 * y.n")
        # Where two sets first meet, the rest of both must be long enough to link.
        & F.expr("7 * least(x.n - x.place, y.n - y.place) >= 3 * (x.n + y.n)")
        & ~F.expr("coalesce(x.near = y.near and x.cost + y.cost > 14 * least(x.removed, y.removed), false)")
        & ~F.expr("coalesce(x.near = y.node, false) or coalesce(y.near = x.node, false)")
        # Sets that met in the block of places before this one are a pair already.
        & ~F.arrays_overlap("x.before", "y.before")
    )
    return x.join(y, apart).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _adding_alike(related: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that add enough of the same shingles to one pivot to link."""
    added = related.select("near", "node", "component", "removed", "cost", F.size("added").alias("adds"), F.explode("added").alias("shingle"))
    split = added.groupBy("near", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    added = cut_lineage(added.join(split.select("near", "shingle"), ["near", "shingle"]))
    x, y = added.alias("x"), added.alias("y")
    same = F.expr("x.near = y.near and x.shingle = y.shingle and x.component != y.component and x.node < y.node")
    near = F.expr("x.cost + y.cost <= 14 * (least(x.removed, y.removed) + least(x.adds, y.adds))")
    met = x.join(y, same & near).groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    met = met.agg(F.count(F.lit(1)).alias("both"), F.first(F.expr("x.cost + y.cost - 14 * least(x.removed, y.removed)")).alias("needed"))
    return met.filter("needed <= 14 * both").select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Texts without words, and NULL texts, have no shingles and link with
    nothing.  Repeated rows are copies of each other.  Other columns are
    ignored.  Sets are told apart by 64-bit fingerprints.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    nodes = cut_lineage(_nodes(docs))
    listed = Window.partitionBy("shingle")
    shared = (
        _index(docs, _frequencies(docs))
        .withColumns({"least": F.min("node").over(listed), "most": F.max("node").over(listed)})
        .filter("least < most")
        .select("shingle", "node", "n", "place", F.max(F.struct("common", "node", "n")).over(listed).alias("pivot"))
    )
    index = cut_lineage(shared.distinct())

    # First each set against the pivot it meets in most lists.
    met = index.filter("node != pivot.node and 4 * least(n, pivot.n) >= 3 * greatest(n, pivot.n)").groupBy("node", "pivot").count()
    first = met.groupBy("node").agg(F.max(F.struct("count", "pivot")).alias("m")).select(F.col("node").alias("a"), F.col("m.pivot.node").alias("b"))
    tested = cut_lineage(_compare(cut_lineage(first), docs, nodes, RELATED))
    linked = F.expr(f"{LINK} * (size(added) + removed) <= 2 * n + removed - size(added)")
    groups = connected_components(tested.filter(linked))

    # Then what shares a list but no group, unless what is known from a common pivot rules it out.
    related = cut_lineage(_related(tested, groups))
    rest = _apart(index.select("shingle", "node", "n", "place"), groups, related.drop("added")).union(_adding_alike(related))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = tested.filter(linked).select("a", "b").union(_compare(cut_lineage(rest), docs, nodes).filter(linked).select("a", "b"))
    groups = connected_components(links)

    member = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = cut_lineage(member)
    smallest = member.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id, and without repeated rows."""
    groups = cut_lineage(near_duplicates(docs, id_col, text_col))
    copies = cut_lineage(groups.filter("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct())
    few = copies.count() <= BROADCAST_IDS
    kept = docs.join(F.broadcast(copies) if few else copies, id_col, "left_anti")
    repeated = groups.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([id_col, text_col])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
