"""Find copies of licence notices in texts: MinHash over overlapping windows, then exact containment.

A notice of ``n`` shingles is looked for in windows of three blocks, each at least
5/8 of it long, that move on by one block. So a copy up to a quarter longer than its
notice lies whole in some window, and a copy with 80 % of the notice's shingles is at
least 0.2 alike to that window. Each of the 64 hash functions is a band of one row, so
such a window is missed with a chance of at most 0.8 ** 64, less than one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.license_notices import NOTICES
from growthkit.llm.textarrays import ALNUM_WORD, seeds, shingle_hashes, span_hashes, text_bytes, text_slices, word_spans

WIDTH = 5
BANDS = 64
LOW = np.uint64(0xFFFF)
FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, each text's first one and first word, and the words' byte spans."""
    data, offsets = text_bytes(column)
    starts, ends, words = word_spans(data, offsets, ALNUM_WORD)
    shingles, firsts = shingle_hashes(span_hashes(data, starts, ends, fold=True), words, WIDTH)
    return shingles, firsts, words, np.stack([starts, ends]), offsets


def _block(size: int) -> int:
    """The smallest power of two such that two blocks and one shingle hold 5/4 of ``size`` shingles."""
    block = 1
    while 2 * block + 1 < size * 5 / 4:
        block *= 2
    return block


class Templates:
    """The notices' shingle sets and, by block length, their MinHash values in every band."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        shingles, firsts, words, _, _ = _shingles(pa.array([text for _, text in notices], pa.string()))
        if len(notices) and np.diff(words).min() < WIDTH:
            raise ValueError(f"a notice needs {WIDTH} words or more")
        self.names = [name for name, _ in notices]
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
        self.factors = seeds(31, BANDS)
        self.levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        blocks = np.array([_block(len(s)) for s in self.sets])
        for block in np.unique(blocks).tolist():
            members = np.flatnonzero(blocks == block)
            minima = np.array([[(self.sets[t] * f).min() for t in members] for f in self.factors])
            marks = np.zeros((BANDS, int(LOW) + 1), bool)
            marks[np.arange(BANDS)[:, None], (minima & LOW).astype(np.int64)] = True
            self.levels[block] = members, minima, marks

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and template of every window that shares a band with a template."""
        found: dict[int, list[np.ndarray]] = {block: [] for block in self.levels}
        largest = max(self.levels)
        padded = np.full((-(-len(shingles) // largest) + 2) * largest, np.iinfo(np.uint64).max, np.uint64)
        for band, factor in enumerate(self.factors):
            np.multiply(shingles, factor, out=padded[:len(shingles)])
            low = padded
            for length in (1 << power for power in range(largest.bit_length())):
                if length > 1:
                    low = np.minimum(low[::2], low[1::2])
                if length in self.levels:
                    members, minima, marks = self.levels[length]
                    window = np.minimum(np.minimum(low[:-2], low[1:-1]), low[2:])
                    at = np.flatnonzero(marks[band][(window & LOW).astype(np.int64)])
                    row, column = np.nonzero(window[at][:, None] == minima[band][None, :])
                    found[length].append(at[row] * len(self.sets) + members[column])
        for block, keys in found.items():
            for key in np.unique(np.concatenate(keys)).tolist():
                at, template = divmod(key, len(self.sets))
                yield at * block, min((at + 3) * block, len(shingles)), template


def _copies(kinds: list[int], places: list[int], size: int, share: float) -> Iterator[tuple[int, int]]:
    """Ranges of ``places`` that hold copies of a notice of ``size`` shingles; ``kinds`` says which shingle is where.

    Each copy is the shortest range with the most distinct shingles, first among those
    up to a quarter longer than the notice, then among all. What lies before and after
    it is searched in the same way.
    """
    waiting = [(0, len(places))]
    while waiting:
        low, high = waiting.pop()
        if high - low < share * size:
            continue
        for reach in (size * 5 / 4, np.inf):
            counts: dict[int, int] = {}
            best, start = (0, 0.0, low, low), low
            for at in range(low, high):
                counts[kinds[at]] = counts.get(kinds[at], 0) + 1
                while places[at] - places[start] >= reach or counts[kinds[start]] > 1:
                    counts[kinds[start]] -= 1
                    if not counts[kinds[start]]:
                        del counts[kinds[start]]
                    start += 1
                best = max(best, (len(counts), float(places[start] - places[at]), start, at + 1))
            if best[0] / size >= share:
                yield best[2], best[3]
                waiting += [(low, best[2]), (best[3], high)]
                break


def _passages(copies: set[tuple[int, int, int]], shingles: np.ndarray, templates: Templates, share: float) -> list[tuple[int, int, int, float]]:
    """Template, first and last shingle and containment of each passage of one text.

    ``copies`` has the first three for all copies found in any window. Where several lie
    on the same words, the one with the most shingles keeps them, and others stay only if
    enough of theirs lie elsewhere.
    """
    waiting: list[tuple[int, int, int, int, int]] = []
    taken: set[int] = set()
    kept = []

    def free(template: int, first: int, last: int) -> tuple[int, list[int]]:
        places = first + np.flatnonzero(np.isin(shingles[first:last + 1], templates.sets[template]))
        left = [p for p in places.tolist() if p not in taken]
        return len(set(shingles[left].tolist())), left

    def offer(held: int, template: int, first: int, last: int) -> None:
        if held / len(templates.sets[template]) >= share:
            heappush(waiting, (-held, last - first, template, first, last))

    for copy in copies:
        offer(free(*copy)[0], *copy)
    while waiting:
        most, _, template, first, last = heappop(waiting)
        held, places = free(template, first, last)
        if held == -most:
            kept.append((template, first, last, len(np.intersect1d(shingles[first:last + 1], templates.sets[template])) / len(templates.sets[template])))
            taken.update(places)
        else:
            offer(held, template, first, last)
    return kept


def _scan(batches: Iterator[pa.RecordBatch], notices: Sequence[tuple[str, str]], share: float) -> Iterator[pa.RecordBatch]:
    templates = Templates(notices)
    for batch in batches:
        for part in text_slices(batch, "text"):
            shingles, firsts, words, spans, offsets = _shingles(part.column("text"))
            passages: list[dict[int, list[list]]] = [{} for _ in range(part.num_rows)]
            for start, end, template in templates.candidates(shingles) if templates.levels else ():
                wanted = templates.sets[template]
                while start < end:
                    text = int(np.searchsorted(firsts, start, side="right")) - 1
                    stop = min(end, int(firsts[text + 1]))
                    own = shingles[start:stop]
                    places = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
                    held = len(np.unique(own[places])) / len(wanted)
                    if held >= share:
                        first, last = start + int(places[0]), start + int(places[-1])
                        known = passages[text].setdefault(template, [])
                        if known and first <= known[-1][1]:
                            known[-1][1:] = [max(last, known[-1][1]), max(held, known[-1][2])]
                        else:
                            known.append([first, last, held])
                    start = stop
            rows = []
            for text, found in enumerate(passages):
                to_word, base = int(words[text] - firsts[text]), int(offsets[text])
                rows.append(sorted(({"license": templates.names[t], "start": int(spans[0, a + to_word]) - base, "end": int(spans[1, b + to_word + WIDTH - 1]) - base, "containment": held}
                                    for t, known in found.items() for a, b, held in known), key=lambda f: (f["start"], f["end"], f["license"])))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, FOUND)], names=["doc_id", "licenses"])


def _scan(batches: Iterator[pa.RecordBatch], notices: Sequence[tuple[str, str]], share: float) -> Iterator[pa.RecordBatch]:
    templates = Templates(notices)
    for batch in batches:
        for part in text_slices(batch, "text"):
            shingles, firsts, words, spans, offsets = _shingles(part.column("text"))
            found: list[set[tuple[int, int, int]]] = [set() for _ in range(part.num_rows)]
            for start, end, template in templates.candidates(shingles) if templates.levels else ():
                wanted = templates.sets[template]
                while start < end:
                    text = int(np.searchsorted(firsts, start, side="right")) - 1
                    stop = min(end, int(firsts[text + 1]))
                    own = shingles[start:stop]
                    kinds = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
                    places = np.flatnonzero(wanted[kinds] == own)
                    if len(np.unique(kinds[places])) / len(wanted) >= share:
                        for low, high in _copies(kinds[places].tolist(), places.tolist(), len(wanted), share):
                            found[text].add((template, start + int(places[low]), start + int(places[high - 1])))
                    start = stop
            rows = []
            for text, copies in enumerate(found):
                to_word, base = int(words[text] - firsts[text]), int(offsets[text])
                rows.append(sorted(({"license": templates.names[t], "start": int(spans[0, a + to_word]) - base, "end": int(spans[1, b + to_word + WIDTH - 1]) - base, "containment": held}
                                    for t, a, b, held in _passages(copies, shingles, templates, share)), key=lambda f: (f["start"], f["end"], f["license"])))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, FOUND)], names=["doc_id", "licenses"])


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, share: float = 0.8) -> DataFrame:
    """Licence notices in every text, one row per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    letters and digits in either case, shingles are five words. ``notices`` are
    (licence, text) pairs of five words or more that every task holds in memory; a
    notice counts as found where a window holds ``share`` of its shingles. Returns
    ``doc_id`` and ``licenses``: licence, byte span and containment of each passage, by
    place. Each copy is a passage of its own. Where several notices match the same words,
    only the one with the most shingles there is reported, so a short notice within a
    longer one is not. Null and empty texts have none, repeated rows stay, and an empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_scan, notices=list(notices), share=share), "doc_id long, licenses array<struct<license:string,start:long,end:long,containment:double>>")
