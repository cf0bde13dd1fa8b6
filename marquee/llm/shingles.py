"""Hashed word shingles of whole texts, and exact overlaps between them."""

from __future__ import annotations

import hashlib

import numpy as np

WIDTH = 5
_BLOCK = 1 << 20

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_IS_SPACE] = 0
_PLACE = _rng.integers(1, 1 << 63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_ORDER = _rng.integers(1, 1 << 63, WIDTH + 1, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word, words being runs of bytes other than white space."""
    is_start = ~_IS_SPACE[data]
    is_start[1:] &= _IS_SPACE[data[:-1]]
    starts = np.flatnonzero(is_start)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weight = _PLACE[place & 0xFFF]
    far = np.flatnonzero(place > 0xFFF)
    # A table entry is used again far into a word, mixed with how often it was before.
    weight[far] = mixed(weight[far] + (place[far] >> 12).astype(np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(_BYTE[data] * weight, starts))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z lower-cased.

    A text of fewer words gives one hash for the whole sequence, one without
    words none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    hashes, lo = [], 0
    while lo < len(data):
        hi = min(lo + _BLOCK, len(data))
        while hi < len(data) and not _IS_SPACE[data[hi]]:
            further = np.flatnonzero(_IS_SPACE[data[hi : hi + _BLOCK]])
            hi = hi + int(further[0]) if len(further) else min(hi + _BLOCK, len(data))
        hashes.append(_word_hashes(data[lo:hi]))
        lo = hi
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    if not len(words):
        return words
    n = min(WIDTH, len(words))
    total = np.full(len(words) - n + 1, _ORDER[WIDTH] * np.uint64(n), np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _ORDER[i]
    return np.unique(mixed(total))


def set_id(shingles: np.ndarray) -> int:
    """An even 64-bit id of the whole set; equal sets share it."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) & ~1


def overlaps(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set shares with each pivot."""
    shared = np.zeros((len(sets), len(pivots)), np.int64)
    if not sets or not pivots:
        return shared
    tokens = np.concatenate(pivots)
    order = np.argsort(tokens, kind="stable")
    owner = np.repeat(np.arange(len(pivots)), [len(p) for p in pivots])[order]
    tokens, first, count = np.unique(tokens[order], return_index=True, return_counts=True)
    if not len(tokens):
        return shared
    for i, own in enumerate(sets):
        at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
        at = at[tokens[at] == own]
        if len(at):
            n = count[at]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            shared[i] = np.bincount(owner[np.repeat(first[at], n) + offset], minlength=len(pivots))
    return shared
