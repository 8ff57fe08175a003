"""Short codes for vectors: each part is replaced by the number of the nearest entry of a small codebook.

Vectors are scaled to integers and cut into parts. The codebook of each part position
is refined over a few rounds: every part goes to its nearest entry, and every entry
moves to the mean of its parts. Distances are exact integers, but most are never
computed. As in the LAESA scheme, each part's distances to a few fixed pivots are
stored once. Each round needs only the pivots' distances to the entries: by the triangle
inequality the difference of the two bounds the part's distance to the entry from
below. The entry with the lowest bound is tried first, and entries whose bound is
beyond the best distance so far are left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.session import stage_dir, write_and_reload

SCALE = 1024
LARGEST = 1 << 24
"""Scaled components are held to this magnitude, so that squared distances fit 64 bits."""
PIVOTS = 6
ROWS = 8192


@dataclass(frozen=True)
class Codebooks:
    """Integer codebooks, ``entries[part, entry, position]``, and fixed ``pivots`` of the same layout."""

    entries: np.ndarray
    pivots: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors, row by row."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def floor_roots(squares: np.ndarray) -> np.ndarray:
    """The integer part of the square root of each value."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) * (roots + 1) <= squares)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries that lie far from each other: each next one is the farthest from those before."""
    chosen = [0]
    nearest = squared_distances(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each part its nearest entry (ties to the lower number), the squared distance, and how many distances that took.

    ``to_pivots`` and the entries' distances to the pivots are rounded down, so their
    difference less one never exceeds the true distance.
    """
    entry_to_pivots = floor_roots(squared_distances(entries[:, None], pivots[None]))
    bounds = np.zeros((len(entries), len(parts)), np.int64)
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(entry_to_pivots[:, p, None] - to_pivots[None, :, p]) - 1, out=bounds)
    bounds *= bounds
    nearest = bounds.argmin(axis=0)
    best = squared_distances(parts, entries[nearest])
    tried = len(parts)
    for number in np.argsort(bounds.mean(axis=1), kind="stable"):
        rows = np.flatnonzero(bounds[number] <= best)
        found = squared_distances(parts[rows], entries[number])
        better = (found < best[rows]) | ((found == best[rows]) & (number < nearest[rows]))
        best[rows[better]], nearest[rows[better]] = found[better], number
        tried += len(rows)
    return nearest, best, tried


def _integers(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows with finite vectors, their components as integers, padded with zeros to ``width``."""
    for batch in batches:
        column = batch.column("vector")
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        usable = column.is_valid().to_numpy(zero_copy_only=False)
        usable[row[~np.isfinite(values)]] = False
        wide = np.zeros((len(sizes), width), np.int32)
        held = usable[row]
        wide[row[held], place[held]] = np.clip(np.floor(SCALE * values[held]), -LARGEST, LARGEST)
        kept = pa.array(usable)
        parts = pa.ListArray.from_arrays(pa.array(np.arange(usable.sum() + 1) * width, pa.int32()), pa.array(wide[usable].reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(kept), batch.column("label").filter(kept), parts], names=["vec_id", "label", "parts"])


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), *shape)


def _measured(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds each part's distances to the pivots of its position, rounded down."""
    for batch in batches:
        parts = _matrix(batch.column("parts"), len(pivots), pivots.shape[2])
        apart = floor_roots(squared_distances(parts[:, :, None], pivots[None])).reshape(len(parts), -1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * apart.shape[1], pa.int32()), pa.array(apart.reshape(-1).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Row slices with their parts, and each part's entry and squared distance."""
    positions, pivots, width = books.pivots.shape
    for start in range(0, batch.num_rows, ROWS):
        rows = batch.slice(start, ROWS)
        parts, apart = _matrix(rows.column("parts"), positions, width), _matrix(rows.column("to_pivots"), positions, pivots)
        found = [nearest_entries(parts[:, i], apart[:, i], books.entries[i], books.pivots[i])[:2] for i in range(positions)]
        yield rows, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _totals(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Per part position and entry: how many of the partition's parts are nearest to it, and their sums."""
    positions, entries, width = books.entries.shape
    counts, sums = np.zeros(positions * entries, np.int64), np.zeros((positions * entries, width), np.int64)
    for batch in batches:
        for _, parts, nearest, _ in _assigned(batch, books):
            at = (nearest + np.arange(positions) * entries).reshape(-1)
            counts += np.bincount(at, minlength=len(counts))
            np.add.at(sums, at, parts.reshape(-1, width))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *(pa.array(sums[used, i]) for i in range(width))],
                                     names=["entry", "count", *(f"sum{i}" for i in range(width))])


def _coded(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, nearest, apart in _assigned(batch, books):
            codes = [c.tobytes() for c in nearest.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(codes, pa.binary()), pa.array(apart.sum(axis=1))],
                                             names=["vec_id", "label", "code", "error"])


def compress_vectors(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks ``[part, entry, position in part]`` that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other
    columns are ignored. The result has ``vec_id``, ``label``, ``code`` (one byte per part) and
    ``error`` (the squared distances of the parts to their entries, summed). At most 256 entries fit a code.

    Rows whose vector is null or holds a null or non-finite component are left out.
    Components become ``floor(1024 * x)``, held to 16,384 in magnitude. Vectors shorter
    than the longest, or than a multiple of ``positions``, count as padded with zeros. The
    codebooks start as the parts of the vectors with the smallest ids (null ids come
    last, equal ids are ordered by their components); fewer vectors make smaller
    codebooks. Entries that no part is nearest to stay. Repeated rows count each time.
    An empty table gives no rows and empty codebooks.

    Every round sends the driver one sum per entry and component, whatever the number of
    vectors. Stored integers and pivot distances survive lost executors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be 1 to 256")
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    kind = given.schema["label"].dataType.simpleString()
    longest = given.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // positions))
    whole = given.mapInArrow(partial(_integers, width=width * positions), f"vec_id long, label {kind}, parts array<int>")
    first = whole.select("vec_id", "parts").orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id long, label {kind}, code binary, error long"), np.zeros((positions, 0, width), np.int64)
    books = np.array([r["parts"] for r in first], np.int64).reshape(-1, positions, width).transpose(1, 0, 2).copy()
    fixed = np.stack([choose_pivots(book, pivots) for book in books])
    stored = write_and_reload(
        whole.mapInArrow(partial(_measured, pivots=fixed), f"vec_id long, label {kind}, parts array<int>, to_pivots array<int>"),
        stage_dir(spark, "vector-parts", uuid.uuid4().hex),
    )
    sums = [f"sum{i}" for i in range(width)]
    for _ in range(rounds):
        found = stored.select("parts", "to_pivots").mapInArrow(partial(_totals, books=Codebooks(books, fixed)), ", ".join(f"{c} long" for c in ["entry", "count", *sums]))
        flat = books.reshape(-1, width).copy()
        for row in found.groupBy("entry").agg(*(F.sum(c) for c in ["count", *sums])).collect():
            flat[row[0]] = [total // row[1] for total in row[2:]]
        books = flat.reshape(books.shape)
    return stored.mapInArrow(partial(_coded, books=Codebooks(books, fixed)), f"vec_id long, label {kind}, code binary, error long"), books
