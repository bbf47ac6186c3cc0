"""A minimal perfect hash over a fixed set of 128-bit keys, in numpy.

Every level is a bit array with two bits a key. A key whose bit no other key
wants settles there; the others go on to the next level. A key's index is
the number of bits set before its own, so ``n`` keys get the indexes 0 to
``n - 1`` for about four bits a key.
"""

from __future__ import annotations

import numpy as np


def _slots(keys: np.ndarray, more: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys + np.uint64(level) * (more | np.uint64(1))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray, more: np.ndarray) -> bytes:
    """The hash of distinct pairs of ``keys`` and ``more`` (both uint64), packed.

    The bytes hold the number of levels, the levels' lengths and their bits.
    """
    levels: list[bytes] = []
    while len(keys):
        size = 16 * (len(keys) // 8 + 1)
        slots = _slots(keys, more, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        left = ~alone[slots]
        keys, more = keys[left], more[left]
    head = np.array([len(levels), *map(len, levels)], np.int64)
    return head.tobytes() + b"".join(levels)


def _levels(packed: bytes) -> list[np.ndarray]:
    count = int(np.frombuffer(packed, np.int64, 1)[0])
    ends = np.cumsum(np.frombuffer(packed, np.int64, count, 8))
    return np.split(np.frombuffer(packed, np.uint8, offset=8 * (count + 1)), ends[:-1]) if count else []


def index(packed: bytes, keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Each key's index; a key outside the set gets -1 or any index."""
    found = np.full(len(keys), -1, np.int64)
    open_keys, before = np.arange(len(keys)), 0
    for level, bits in enumerate(map(np.unpackbits, _levels(packed))):
        ranks = np.cumsum(bits, dtype=np.int64)
        slots = _slots(keys[open_keys], more[open_keys], level, len(bits))
        hit = bits[slots] == 1
        found[open_keys[hit]] = before + ranks[slots[hit]] - 1
        open_keys, before = open_keys[~hit], before + int(ranks[-1])
    return found
