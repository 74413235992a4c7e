"""Packing token sequences of fixed length from documents, shortest pack first.

Documents longer than a sequence are cut into full pieces and a rest.  The
packing itself works on the histogram of piece lengths, not on pieces: lengths
are placed longest first, always into the packs with the fewest tokens, and
packs that are filled alike are counted, not listed.  The histogram has at
most one entry for each length up to the sequence's, so the plan stays small
however large the corpus is.  Pieces are then numbered in order of length and
find their place in the plan by that rank.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carapace.operators.positions import with_global_position
from carapace.session import cut_lineage, read_table

#: Words whose ids a worker remembers; the memory starts anew beyond it.
KNOWN_WORDS = 400_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Signs that never join the word before them; an apostrophe may, and special tokens end in ">".
SIGNS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
_known: dict[str, _WordIds] = {}


class _WordIds(dict[str, bytes]):
    """Ids of words as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(SIGNS)
        plain = core.lower() if core.isascii() else core
        if plain != word and core[-1:].isalpha():
            ids = self[plain] + (self[word[len(core) :]] if len(core) < len(word) else b"")
        elif word.isascii() and word.isalpha():
            ids = np.array([token.id for token in self.model.tokenize(word)], dtype="<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of whole texts by a tokenizer that lower-cases and splits at white space and between letters and signs.

    Each distinct word is encoded once and remembered, without regard to case and
    to the signs after it.  Texts are split at spaces and line breaks only; what
    else counts as white space is left to the tokenizer.
    """

    def __init__(self, path: str) -> None:
        if path not in _known:
            _known[path] = _WordIds(path)
        self.known = _known[path]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        for text in texts:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            yield b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` ids of each document, whose ids end with ``end_id``.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.ids(batch["text"].tolist()), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, _PIECES)


def plan_packs(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Where pieces go, by their rank from the longest to the shortest.

    Row by row: pieces from rank ``first`` on, as many as up to the next row,
    go to sequences from ``sequence`` on, one each, at ``offset``.
    """
    packs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, number of sequences
    rows, rank, opened = [], 0, 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if packs and packs[0][0] + size <= length:
                filled, first, n = heapq.heappop(packs)
                if n > left:
                    heapq.heappush(packs, (filled, first + left, n - left))
                    n = left
            else:
                filled, first, n = 0, opened, left
                opened += n
            rows.append((rank, first, filled))
            rank, left = rank + n, left - n
            if filled + size < length:
                heapq.heappush(packs, (filled + size, first, n))
    return pd.DataFrame(rows, columns=["first", "sequence", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Reads ``doc_id`` and ``text``; NULL and empty texts hold the end id alone,
    repeated rows are packed as often as they occur, and other columns are
    ignored.  Pieces lie in a sequence without gaps from offset 0.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, length))
    order = [F.col("length").desc(), *[F.col(c).asc_nulls_first() for c in ("doc_id", "start", "ids_crc32")]]
    ranked = with_global_position(pieces, order, "rank")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packs(counts, length).to_numpy())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, sequence, offset = plan.value.T
        for batch in batches:
            rank = batch.pop("rank").to_numpy() - 1
            row = np.searchsorted(first, rank, side="right") - 1
            yield batch.assign(sequence_id=sequence[row] + rank - first[row], offset=offset[row])

    return ranked.mapInPandas(place, f"{_PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
