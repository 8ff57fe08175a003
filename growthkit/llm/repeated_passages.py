"""Remove byte passages that repeat across or within documents.

A full suffix array sorts every suffix; passages of a fixed length need less. As in
the difference-cover construction, only suffixes at sampled places are named first:
for any two places some step of less than ``PERIOD`` bytes leads both to sampled
ones, so two equal passages always have equal names there. Places with a sample near
whose name occurs again are then merged in by their full prefixes, and equal
neighbours in sorted order are the repeats.

Names are hashes, dealt to buckets that hold a bounded part of the corpus. Within its
bucket a full prefix has seven bytes, so a single one is taken for a repeat less than
once in ten billion, whatever the corpus size; a sample has four, since a false match
there only leads to one more prefix to compare. Slices of text get back one bit per
name, not the names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.textarrays import GROUP_BYTES, mix, rolling_sums, text_bytes, text_slices

PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
"""A perfect difference set: each step from 1 to 132 is the difference of one pair modulo 133."""
SLICE = 2 << 20
SAMPLE_BYTES, FULL_BYTES = 4, 7
BUCKET_BYTES = 8 << 20

_SAMPLED = np.zeros(PERIOD, bool)
_SAMPLED[list(COVER)] = True


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in text_slices(batch, "text", SLICE):
            data, offsets = text_bytes(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([offsets[1:]], pa.list_(pa.int64())),
                 pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary())], names=["slice", "doc_ids", "ends", "data"])
            number += 1


def _unpacked(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], batch.column("ends")[i].values.to_numpy()]).astype(np.int64)
    return np.frombuffer(pa.decompress(batch.column("data")[i].as_py(), int(offsets[-1]), "zstd", asbytes=True), np.uint8), offsets


def _hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each of the ascending places ``at``."""
    out, low = np.empty(len(at), np.uint64), 0
    while low < len(at):
        first = int(at[low])
        high = int(np.searchsorted(at, first + GROUP_BYTES))
        sums, inverses = rolling_sums(data[first:int(at[high - 1]) + length])
        own = at[low:high] - first
        out[low:high] = (sums[own + length] - sums[own]) * inverses[own]
        low = high
    return mix(out)


def _room(offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes of the same text follow from each place."""
    fits = np.ones(offsets[-1], bool)
    for end, start in zip(offsets[1:], offsets[:-1]):
        fits[max(start, end - length + 1):end] = False
    return fits


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    sampled = np.concatenate([np.resize(_SAMPLED, n) for n in np.diff(offsets)]) if len(offsets) > 1 else np.zeros(0, bool)
    return np.flatnonzero(sampled & _room(offsets, length - PERIOD + 1))


def _cuts(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket's part of the ascending hashes begins, and the hashes' places within their buckets."""
    half, low, count = np.uint64(32), np.uint64((1 << 32) - 1), np.uint64(buckets)
    rest = (values & low) * count
    full = (values >> half) * count + (rest >> half)
    return np.searchsorted(full >> half, np.arange(buckets + 1, dtype=np.uint64)), (full & low) << half | (rest & low)


def _packed(names: np.ndarray, size: int) -> bytes:
    """Ascending names of ``size`` bytes as the steps between them, whose high bytes are mostly zero."""
    steps = np.diff(names, prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes(), "zstd", asbytes=True)


def _names(packed: bytes, count: int, size: int) -> np.ndarray:
    steps = np.zeros((count, 8), np.uint8)
    steps[:, :size] = np.frombuffer(pa.decompress(packed, count * size, "zstd", asbytes=True), np.uint8).reshape(size, count).T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(number: int, hashes: np.ndarray, buckets: int, size: int) -> pa.RecordBatch:
    """A slice's names by bucket, each once, with a bit that tells whether the slice holds it more often."""
    values, counts = np.unique(hashes, return_counts=True)
    cuts, within = _cuts(values, buckets)
    names, more = within >> np.uint64(64 - 8 * size), counts > 1
    full = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[b], cuts[b + 1]) for b in full]
    return pa.RecordBatch.from_arrays([pa.array(full), pa.array(np.full(len(full), number)), pa.array(np.diff(cuts)[full]), pa.array([_packed(names[p], size) for p in parts], pa.binary()),
                                       pa.array([np.packbits(more[p]).tobytes() for p in parts], pa.binary())], names=["bucket", "slice", "count", "names", "more"])


def _repeats(group: pa.Table, size: int) -> pa.Table:
    """For each slice, one bit per name: whether it occurs at least twice in the bucket."""
    _, _, counts, packed, more = (column.to_pylist() for column in group.select(["bucket", "slice", "count", "names", "more"]).columns)
    names = np.concatenate([_names(n, count, size) for n, count in zip(packed, counts)])
    again = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=count) for m, count in zip(more, counts)]).astype(bool)
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    bits = [np.packbits(part).tobytes() for part in np.split(again, np.cumsum(counts)[:-1])]
    return pa.table({"slice": group.column("slice"), "bucket": group.column("bucket"), "bits": pa.array(bits, pa.binary())})


def _known(hashes: np.ndarray, repeated: list[dict], buckets: int) -> np.ndarray:
    """Which of a slice's hashes have repeated names."""
    values, at = np.unique(hashes, return_inverse=True)
    cuts, known = _cuts(values, buckets)[0], np.zeros(len(values), bool)
    for found in repeated or ():
        part = slice(cuts[found["bucket"]], cuts[found["bucket"] + 1])
        known[part] = np.unpackbits(np.frombuffer(found["bits"], np.uint8), count=part.stop - part.start)
    return known[at]


def _candidates(data: np.ndarray, offsets: np.ndarray, repeated: list[dict], length: int, buckets: int) -> np.ndarray:
    """Places from which fewer than ``PERIOD`` steps lead to a sampled suffix with a repeated name."""
    samples = _samples(data, offsets, length)
    again = np.zeros(len(data) + PERIOD + 1, np.int32)
    again[samples[_known(_hashes(data, samples, length - PERIOD + 1), repeated, buckets)] + 1] = 1
    before = np.cumsum(again)
    return np.flatnonzero((before[PERIOD:PERIOD + len(data)] > before[:len(data)]) & _room(offsets, length))


def _sample_names(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            data, offsets = _unpacked(batch, i)
            yield _dealt(batch.column("slice")[i].as_py(), _hashes(data, _samples(data, offsets, length), length - PERIOD + 1), buckets, SAMPLE_BYTES)


def _full_names(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            data, offsets = _unpacked(batch, i)
            places = _candidates(data, offsets, batch.column("samples")[i].as_py(), length, buckets)
            yield _dealt(batch.column("slice")[i].as_py(), _hashes(data, places, length), buckets, FULL_BYTES)


def _cut(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for i in range(batch.num_rows):
            data, offsets = _unpacked(batch, i)
            places = _candidates(data, offsets, batch.column("samples")[i].as_py(), length, buckets)
            places = places[_known(_hashes(data, places, length), batch.column("prefixes")[i].as_py(), buckets)]
            change = np.zeros(len(data) + 1, np.int32)
            change[places] += 1
            change[places + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            removed, kept = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]]).astype(np.int8)))
                removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, pa.array(np.diff(offsets)), pa.array(removed, spans), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    ``docs`` is read from files and has ``doc_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_bytes``, ``removed`` (byte spans, end exclusive) and
    ``kept`` (the remaining bytes, which may end within a character). All copies go,
    the first included; copies may overlap and may lie in one text. Strings never
    cross texts. Null and empty texts have no bytes; an empty table gives no rows.
    """
    if length < 2 * PERIOD - 66:
        raise ValueError(f"length must be {2 * PERIOD - 66} or more")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    # All branches below read this one exchange, so a slice's number means the same texts in each.
    sliced = texts.mapInArrow(_slices, "slice long, doc_ids array<long>, ends array<long>, data binary").repartition("slice")

    def repeated(source: DataFrame, names, size: int, column: str) -> DataFrame:
        dealt = source.mapInArrow(partial(names, length=length, buckets=buckets), "bucket long, slice long, count long, names binary, more binary")
        found = dealt.groupBy("bucket").applyInArrow(lambda group: _repeats(group, size), "slice long, bucket long, bits binary")
        return source.join(found.groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias(column)), "slice", "left")

    sampled = repeated(sliced, _sample_names, SAMPLE_BYTES, "samples")
    return repeated(sampled, _full_names, FULL_BYTES, "prefixes").mapInArrow(
        partial(_cut, length=length, buckets=buckets), "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
