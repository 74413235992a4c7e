"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

SHINGLE = 5
#: Texts are hashed together up to about this many bytes, which bounds a worker's memory.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20_240_601)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; A-Z count as a-z."""
    word = ~_IS_SPACE[data]
    edge = np.diff(word.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    inside = np.flatnonzero(word)
    lengths = ends - starts
    place = inside - np.repeat(starts, lengths)
    power = np.multiply.accumulate(np.full(lengths.max() + 1, _STEP))
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return _mix(np.add.reduceat(_mix(_BYTE[data[inside]] + power[place]), first)), starts


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer words is one shingle; without words the set is empty.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _sets(chunk)
            chunk, size = [], 0
    yield from _sets(chunk)


def _sets(chunk: list[bytes]) -> Iterator[np.ndarray]:
    if not chunk:
        return
    words, starts = _word_hashes(np.frombuffer(b" ".join(chunk), dtype=np.uint8))
    ends = np.cumsum([len(x) + 1 for x in chunk])
    upto = np.searchsorted(starts, ends)
    n = max(len(words) - SHINGLE + 1, 0)
    joined = _mix(sum((words[k : k + n] * _PLACE[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
    first = 0
    for last in upto:
        if last - first >= SHINGLE:
            yield np.unique(joined[first : last - SHINGLE + 1])
        elif last > first:
            few = words[first:last]
            yield _mix((few * _PLACE[: len(few)]).sum(keepdims=True) + np.uint64(len(few)))
        else:
            yield np.empty(0, np.uint64)
        first = last


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
