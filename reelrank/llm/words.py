"""Words of whole Arrow columns of text as numpy arrays, without a Python object a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: What each byte counts as: 0 outside words. Bytes over 127 belong to letters of other scripts.
ANY = np.array([0 if chr(b) in " \t\n\x0b\x0c\r" else b for b in range(256)], np.uint8)
LETTERS = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 0 for b in range(128)] + list(range(128, 256)), np.uint8)

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hashes:
    """Hashes of any run of bytes of one array, from sums of its prefixes."""

    _up, _down = _powers(_FACTOR, 1), _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes._up) <= len(data):
            Hashes._up, Hashes._down = (_powers(b, len(data) + 1) for b in (_FACTOR, _INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches' rows, at most ``rows`` at a time, to bound what a task unpacks."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def pieces(texts: pa.Array, longest: int = 1 << 20, together: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in order, about ``together`` bytes at a time, so memory stays bounded.

    Each step has the bytes, where each piece begins in them and which text
    it belongs to. A text is one piece for every ``longest`` bytes begun, at
    least one; a null text counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    counts = np.maximum(1, -(-np.diff(offsets) // longest))
    owners = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[owners] + longest * (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts))
    cuts = np.flatnonzero(np.diff((starts - starts[0]) // together, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(starts)]):
        end = starts[high] if high < len(starts) else offsets[-1]
        yield data[starts[low] : end], starts[low:high] - starts[low], owners[low:high]


def gaps(data: np.ndarray, kinds: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that together make up ``data`` and end outside words."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and kinds[data[end]]:
            end += 1
        yield start, end
        start = end


def words(data: np.ndarray, begins: np.ndarray, kinds: np.ndarray = ANY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece number, start and end of every word of the pieces that begin at ``begins``."""
    kind = kinds[data]
    inside = kind > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = begins[(begins > 0) & (begins < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Hashes(kind).of(starts, ends), np.searchsorted(begins, starts, "right") - 1, starts, ends
