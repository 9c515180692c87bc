"""Word shingles and HyperMinHash sketches in numpy, many documents at a time.

A shingle is a run of consecutive words, kept as a 64-bit hash. A sketch has a register
for each bucket of hashes: the leading zeros of the bucket's smallest hash and the bits
that follow them, in 16 bits.
"""

from __future__ import annotations

import functools

import numpy as np

REGISTERS = 192
MANTISSA = 10  # bits kept after the leading zeros
_SPACE = np.isin(np.arange(256), (32, *range(9, 14)))
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(start: int, count: int) -> np.ndarray:
    """Fixed pseudo-random odd numbers."""
    return mix((np.arange(start, start + count, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE = _numbers(1 << 40, 256)[_FOLD.astype(int)]


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: ``width`` words each, A-Z in lower case.
    A text with fewer words is one shingle; without words it has none."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    sizes = ends - starts
    inside = np.flatnonzero(~gap)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    words = mix(np.add.reduceat(_BYTE[data[inside]] * _numbers(0, int(sizes.max()))[place], first))

    text_ends = np.cumsum([len(r) + 1 for r in raw])
    until = np.searchsorted(starts, text_ends)  # words up to the end of each text
    factors = _numbers(1 << 41, width)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    out, a = [], 0
    for b in until.tolist():
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            few = words[a:b] * factors[: b - a] + np.uint64(b - a)
            out.append(mix(few.sum(keepdims=True)) if b > a else np.empty(0, np.uint64))
        a = b
    return out


@functools.cache
def _lenders(registers: int) -> tuple[np.ndarray, np.ndarray]:
    """For each register (row) the buckets in the order it asks them: its own, then all others
    in a fixed pseudo-random order. And for each bucket (row) its place in every such order."""
    asked = mix(_numbers(1 << 42, registers * registers)).reshape(registers, registers)
    np.fill_diagonal(asked, 0)
    order = np.argsort(asked, axis=1)
    return order, np.ascontiguousarray(np.argsort(order, axis=1).T.astype(np.uint16))


def sketches(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """A row of registers for each set, so that small sets can be compared as well: the
    register of an empty bucket borrows from the first full one in an order of its own.
    Registers thus borrow independently, and a differing shingle spoils only its share of them."""
    least = np.full((len(sets), registers), np.iinfo(np.uint64).max)
    source = np.tile(np.arange(registers), (len(sets), 1))
    order, place = _lenders(registers)
    for row, lender, s in zip(least, source, sets):
        # sorted hashes: written backwards, the smallest of each bucket stays
        row[((s & np.uint64(0xFFFFF)) % np.uint64(registers)).astype(np.int64)[::-1]] = s[::-1]
        full = np.flatnonzero(row != np.iinfo(np.uint64).max)
        if 0 < len(full) < registers:
            lender[:] = order[np.arange(registers), place[full].min(axis=0)]
    share, power = np.frexp((least >> np.uint64(11)).astype(float))
    out = ((53 - power) << MANTISSA | ((2 * share - 1) * (1 << MANTISSA)).astype(np.int64).clip(0)).astype(np.uint16)
    return np.take_along_axis(out, source, 1)


def chance_match(size: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """How often registers of unrelated sets of ``size`` shingles agree by chance."""
    per_bucket = np.maximum(1.0, np.asarray(size, float) / registers)[:, None]
    zeros = 2.0 ** -np.arange(0, 40)[None, :]
    below = (1 - zeros / 2) ** per_bucket - np.where(zeros < 1, (1 - zeros), 0) ** per_bucket
    return (below**2).sum(1) / (1 << MANTISSA)


def estimate(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Jaccard similarity by the share of equal registers, corrected for chance matches."""
    chance = chance_match(size, a.shape[1])
    return ((a == b).mean(axis=1) - chance) / (1 - chance)
