"""Removes every byte that lies in a long string which occurs more than once.

A string of ``LENGTH`` bytes is the head of a suffix, so repeated strings are
neighbours in suffix order.  Sorting all suffixes of a corpus would move every
byte hundreds of times; three steps leave only those that need sorting:

1. Each string has an anchor, the smallest of its hashed ``GRAM``-byte pieces.
   Equal strings have equal anchors, so an anchor that occurs once rules out
   all strings around it.
2. Successive strings with the same anchor form a stretch.  A stretch that
   occurs again as a whole is repeated in full; one of each is kept on.
3. The suffixes that start in the other stretches are partitioned by sampled
   splitters of their leading bytes, sorted within the partitions, and compared
   with their neighbours, also across partition borders.

What follows a suffix's leading bytes is compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.llm.shingles import _mix
from carapace.session import cut_lineage, new_output_dir, read_table

LENGTH = 400
GRAM = 256
#: Long texts are hashed this many string starts at a time.
SEGMENT = 1 << 20

_rng = np.random.default_rng(7_400)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D
_INDEX = np.uint64((1 << 24) - 1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 17), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Hashes:
    """Hashes of any piece of a byte string, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self.upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _power(_BASE, len(data)))))
        self.undo = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.upto[ends] - self.upto[starts]) * self.undo[starts])

    def all(self, size: int) -> np.ndarray:
        n = len(self.upto) - size
        return _mix((self.upto[size:] - self.upto[:n]) * self.undo[:n])


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    n = len(x) - width + 1
    padded = np.concatenate((x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segments(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        yield at, data[at : at + SEGMENT + LENGTH - 1]


def stretches(data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of string starts that share their anchor: first start, count, anchor hash and hash of the whole run."""
    for at, part in _segments(data):
        hashes = Hashes(part)
        grams = hashes.all(GRAM)
        least = _sliding_least((grams & ~_INDEX) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
        anchor = (least & _INDEX).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(first, append=len(anchor))
        place = (anchor[first] - first) * LENGTH + count
        whole = hashes.of(first, first + count + LENGTH - 1) ^ _mix(place.astype(np.uint64))
        yield {"first": at + first, "n": count, "anchor": grams[anchor[first]].view(np.int64), "whole": whole.view(np.int64)}


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _all_stretches(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                for found in stretches(_bytes(text)):
                    out.append(pd.DataFrame({"doc": doc, **found}))
                    held += len(out[-1])
                if held > 100_000:
                    yield pd.concat(out)
                    out, held = [], 0
            if out:
                yield pd.concat(out)

    return docs.mapInPandas(find, "doc long, first long, n int, anchor long, whole long")


def _compressed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as compressed bytes, for joins that have to move whole texts."""

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            yield batch.assign(text=[packer.compress(_bytes(text).tobytes()) for text in batch["text"]])

    others = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in docs.columns if c != "text"]
    return docs.select(*[c for c in docs.columns if c != "text"], "text").mapInPandas(compress, ", ".join([*others, "text binary"]))


def _decompressed(text: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(text), dtype=np.uint8)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once; as Parquet, many small numbers take half the space of a checkpoint."""
    path = new_output_dir(rows.sparkSession, "strings")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeated_suffixes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc`` and ``start`` of the strings in ``places`` (``doc``, ``first``, ``n``) that occur there more than once."""
    by_doc = places.groupBy("doc").agg(F.collect_list(F.struct("first", "n")).alias("places"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["places"], strict=True):
                data = _decompressed(text)
                starts = np.sort(np.concatenate([np.arange(p["first"], p["first"] + p["n"]) for p in wanted]))
                for at, part in _segments(data):
                    own = starts[(starts >= at) & (starts < at + SEGMENT)] - at
                    if len(own):
                        lead = part[own[:, None] + np.arange(8)].copy().view(">u8").ravel().astype(np.uint64)
                        rest = Hashes(part).of(own, own + LENGTH)
                        yield pd.DataFrame({"lead": lead.view(np.int64), "rest": rest.view(np.int64), "doc": doc, "start": own + at})

    key = ["lead", "rest", "doc", "start"]
    rows = _compressed(docs).join(by_doc, "doc").select("doc", "text", "places").mapInPandas(suffixes, "lead long, rest long, doc long, start long")
    ordered = _stored(rows).repartitionByRange(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Suffixes with an equal neighbour, and the first and last of the partition."""
        held, first = None, True
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            lead, rest = rows["lead"].to_numpy(), rows["rest"].to_numpy()
            same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
            before = np.concatenate(([False if held is None else held_equal], same))
            rows = rows.assign(equal=before | np.concatenate((same, [False])), edge=False)
            if first and len(rows):
                rows.loc[0, "edge"], first = True, False
            done, held = rows.iloc[:-1], rows.iloc[-1:][key]
            held_equal, held_edge = bool(before[-1]), bool(rows["edge"].iloc[-1])
            yield done[done["equal"] | done["edge"]]
        if held is not None:
            yield held.assign(equal=held_equal, edge=True)

    marked = cut_lineage(ordered.mapInPandas(compare, "lead long, rest long, doc long, start long, equal boolean, edge boolean"))
    # Two rows per partition: a key at the end of one and the start of the next is repeated.
    ends = marked.filter("edge").groupBy("lead", "rest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("lead", "rest")
    across = marked.filter("not equal").join(F.broadcast(ends), ["lead", "rest"], "left_semi")
    return marked.filter("equal").select("doc", "start").union(across.select("doc", "start"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc``, ``first`` and ``n``: runs of string starts whose strings occur more than once; ``docs`` has ``doc``, ``text``."""
    found = _stored(_all_stretches(docs))
    # Equal stretches are counted before they are dealt out, so that a common passage is a few rows.
    kinds = found.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "n")).alias("one")
    )
    anchors = kinds.groupBy("anchor").agg(
        F.sum("copies").alias("times"), F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")
    )
    # Most anchors occur once and are not stored again.
    kinds = _stored(kinds.join(anchors.filter("times > 1"), "anchor"))
    twins = found.join(kinds.filter("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc", "first", "n")
    # Where an anchor has a stretch without a twin, its different stretches are compared string by string.
    places = kinds.filter("kinds > 1 and least = 1").select("one.*")
    single = _repeated_suffixes(docs, places).select("doc", F.col("start").alias("first"), F.lit(1).alias("n"))
    return twins.union(single)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes.

    All occurrences go, the first one too, within and across documents, and
    strings are judged on the input.  Spans are maximal, sorted and exclude
    their end.  NULL texts count as empty.  A repeated row is another document,
    so both lose what is long enough.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    runs = repeated_strings(texts.select("doc", "text"))
    by_doc = runs.groupBy("doc").agg(F.collect_set(F.struct("first", "n")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.pop("text"), batch.pop("runs"), strict=True):
                data = _decompressed(text)
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                for run in runs if runs is not None else ():
                    edge[run["first"]] += 1
                    edge[run["first"] + run["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                out.append((len(data), [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)], data[~gone].tobytes()))
            yield batch.assign(n_bytes=[x[0] for x in out], spans=[x[1] for x in out], kept=[x[2] for x in out])

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    moved = _compressed(texts.select(F.col("doc_id").cast("long"), "doc", "text"))
    return moved.join(by_doc, "doc", "left").select("doc_id", "text", "runs").mapInPandas(cut, schema)


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of what is left."""
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
