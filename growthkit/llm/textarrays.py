"""Arrow text columns as NumPy arrays: byte views, word spans, span hashes and shingles.

Everything here works on the UTF-8 bytes that Arrow already holds, so a batch of
texts is cut into words and hashed without making a Python string per word.
Nulls count as empty texts. Memory grows with the slice of texts at hand (about
40 bytes per text byte), which :func:`text_slices` keeps small; only a single text
longer than the slice limit makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
GROUP_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C13  # 3 modulo 8, so powers of it stay far apart
_WRAP = (1 << 64) - 1


def _mix_scalar(x: int) -> int:
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _WRAP
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _WRAP
    return x ^ (x >> 31)


def seeds(name: int, count: int) -> np.ndarray:
    """``count`` fixed odd 64-bit numbers that differ by ``name``."""
    return np.array([_mix_scalar((name << 32) + i + 1) | 1 for i in range(count)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(keep: bytes | range, rest: bool = False) -> np.ndarray:
    """A lookup table over byte values: true for ``keep``; with ``rest``, true for all others."""
    table = np.full(256, rest)
    table[list(keep)] = not rest
    return table


ALNUM_WORD = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
"""Bytes of words of letters and digits; every byte of a non-ASCII character counts as a letter."""

SPACED_WORD = byte_table([0x20, *range(0x09, 0x0E)], rest=True)
"""Bytes of words between ASCII white space."""

_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column in one array, and the ``n + 1`` offsets of the texts in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) and not pa.types.is_large_binary(column.type) else b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, count=column.offset + n + 1)[column.offset:].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of at most ``limit`` text bytes each; a longer text gets a slice of its own."""
    _, offsets = text_bytes(batch.column(column))
    at, n = 0, batch.num_rows
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n + 1`` of each."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n, GROUP_BYTES * 2) + 1
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        made = []
        for base in (_MULTIPLIER, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > GROUP_BYTES * 2 + 1:
            return made[0], made[1]
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def rolling_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums ``s`` and factors ``f`` such that ``(s[b] - s[a]) * f[a]`` depends on bytes ``a`` to ``b`` alone."""
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT[data] * powers[:len(data)], out=sums[1:])
    return sums, inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, given in ascending order; ``fold`` ignores the case of A-Z.

    A polynomial hash over random byte values: equal spans hash alike wherever
    they stand, so it needs one pass over the bytes however long the spans are.
    """
    table = _FOLDED if fold else _EXACT
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + GROUP_BYTES, side="right")))
        high = int(ends[to - 1])
        powers, inverses = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * powers[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of ``word`` bytes, none crossing texts, and the offset of each text's first word."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, word: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts, and the offset of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets, word)
    return span_hashes(data, starts, ends, fold), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, and the offset of each text's first one.

    A text with fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(offsets[-1]) + np.repeat(firsts[:-1] - offsets[:-1], made)
    factors = seeds(width, width + 1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total += padded[at + j] * factors[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for j in range(width - 1):
            own += np.where(j < counts[short], padded[firsts[short] + j], np.uint64(0)) * factors[j]
        total[offsets[short]] = own + counts[short].astype(np.uint64) * factors[width]
    return mix(total), offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the texts' new offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column with ``values[offsets[i]:offsets[i + 1]]`` in row ``i``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
