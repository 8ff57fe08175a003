"""Weighted acyclic automata that count phrases of two and three words.

An automaton has one state for each pair of neighbouring words, reached by reading
them, and from there an arc for each third word; states and arcs carry counts. It is
built from the sorted phrases of one shard of text. States whose arcs agree share
them, which most do, since most pairs are followed by one word once. States are
ordered by a hash of their pair, so an automaton can be cut into prefix ranges, and
the pieces that all shards have for a range are united by adding their counts.

Words are held as 64-bit symbols. Everything is done for all states at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from growthkit.llm.textarrays import mix

NONE = np.uint64(0)
"""Stands for "no third word"; a symbol is never 0."""


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The values by which states are ordered; evenly spread, so equal ranges hold about as many states."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for c in columns:
        fresh[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(fresh)


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs ``[start, start + size)``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class PhraseAutomaton:
    """States ``first, second, count`` in key order; ``tail`` names the shared list of arcs of each.

    List ``t`` holds the arcs from ``cuts[t]`` to ``cuts[t + 1]`` of ``third`` and ``third_count``.
    """

    first: np.ndarray
    second: np.ndarray
    count: np.ndarray
    tail: np.ndarray
    cuts: np.ndarray
    third: np.ndarray
    third_count: np.ndarray

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, third: np.ndarray, count: np.ndarray | None = None) -> PhraseAutomaton:
        """From phrases in any order; a phrase without third word counts its pair alone, one with it counts the triple alone."""
        keys = pair_keys(first, second)
        order = np.lexsort((third, keys))
        first, second, third, keys = first[order], second[order], third[order], keys[order]
        count = np.ones(len(first), np.int64) if count is None else count[order]
        arcs = _starts(first, second, third)
        totals = np.add.reduceat(count, arcs) if len(arcs) else count[:0]
        first, second, third = first[arcs], second[arcs], third[arcs]
        states = _starts(first, second)
        sizes = np.diff(np.append(states, len(first)))
        pair_count = np.where(third[states] == NONE, totals[states], 0) if len(states) else totals[:0]
        real = third != NONE
        return cls._shared(first[states], second[states], pair_count, sizes - (third[states] == NONE), third[real], totals[real])

    @classmethod
    def _shared(cls, first, second, count, sizes, third, third_count) -> PhraseAutomaton:
        """Let states with equal arcs share one list. Lists meet by a hash and are compared before they are shared."""
        starts = np.cumsum(sizes) - sizes
        sums = np.concatenate([[NONE], np.cumsum(mix(third + mix(third_count.astype(np.uint64))), dtype=np.uint64)])
        marks = mix(sums[starts + sizes] - sums[starts] + sizes.astype(np.uint64))
        _, leader, tail = np.unique(marks, return_index=True, return_inverse=True)
        model = leader[tail]
        same = sizes == sizes[model]
        at, other = _flat(starts[same], sizes[same]), _flat(starts[model[same]], sizes[same])
        unlike = (third[at] != third[other]) | (third_count[at] != third_count[other])
        same[np.repeat(np.flatnonzero(same), sizes[same])[unlike]] = False
        own = np.flatnonzero(~same)
        tail[own] = len(leader) + np.arange(len(own))
        kept = np.concatenate([leader, own])
        places = _flat(starts[kept], sizes[kept])
        return cls(first, second, count, tail, np.concatenate([[0], np.cumsum(sizes[kept])]), third[places], third_count[places])

    def _arcs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every state's number of arcs, and all arcs state by state."""
        sizes = np.diff(self.cuts)[self.tail]
        places = _flat(self.cuts[self.tail], sizes)
        return sizes, self.third[places], self.third_count[places]

    def ranges(self, bits: int) -> Iterator[tuple[int, PhraseAutomaton]]:
        """The automaton cut by the first ``bits`` of the states' keys, as ``(range, piece)``."""
        ranges = (pair_keys(self.first, self.second) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self.first), np.int64)
        sizes, third, third_count = self._arcs()
        arcs = np.concatenate([[0], np.cumsum(sizes)])
        starts = _starts(ranges) if len(ranges) else []
        for a, b in zip(starts, [*starts[1:], len(ranges)]):
            yield int(ranges[a]), self._shared(self.first[a:b], self.second[a:b], self.count[a:b], sizes[a:b], third[arcs[a]:arcs[b]], third_count[arcs[a]:arcs[b]])

    @classmethod
    def union(cls, automata: list[PhraseAutomaton]) -> PhraseAutomaton:
        """One automaton with the summed counts of all."""
        parts = []
        for a in automata:
            sizes, third, third_count = a._arcs()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            parts += [(a.first, a.second, np.zeros(len(sizes), np.uint64), a.count), (a.first[owner], a.second[owner], third, third_count)]
        return cls.build(*(np.concatenate(c) for c in zip(*parts)))

    def phrases(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``first, second, third, count`` of all phrases counted ``least`` times or more; pairs have ``NONE`` for a third word."""
        sizes, third, third_count = self._arcs()
        often = np.flatnonzero(third_count >= least)
        owner, pairs = np.repeat(np.arange(len(sizes)), sizes)[often], np.flatnonzero(self.count >= least)
        return (np.concatenate([self.first[pairs], self.first[owner]]), np.concatenate([self.second[pairs], self.second[owner]]),
                np.concatenate([np.zeros(len(pairs), np.uint64), third[often]]), np.concatenate([self.count[pairs], third_count[often]]))

    def to_bytes(self) -> bytes:
        """Sizes of the arrays, then the arrays; counts and places take four bytes where they fit."""
        arrays = [a if a.dtype == np.uint64 or a.max(initial=0) >= 1 << 31 else a.astype(np.int32) for a in (getattr(self, f.name) for f in fields(self))]
        head = np.array([[len(a), a.itemsize] for a in arrays], np.int64)
        return head.tobytes() + b"".join(a.tobytes() for a in arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> PhraseAutomaton:
        names = [f.name for f in fields(cls)]
        at, arrays = 16 * len(names), []
        for name, (size, width) in zip(names, np.frombuffer(data, np.int64, 2 * len(names)).reshape(-1, 2).tolist()):
            kind = np.uint64 if name in ("first", "second", "third") else np.int64 if width == 8 else np.int32
            arrays.append(np.frombuffer(data, kind, size, at).astype(np.uint64 if kind is np.uint64 else np.int64))
            at += size * width
        return cls(*arrays)
