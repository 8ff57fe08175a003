import math

import numpy as np
import pytest

from growthkit.llm.vector_codes import choose_pivots, compress_vectors, floor_roots, nearest_entries, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, parts int"


def by_trying_all(rows, positions, entries, rounds):
    """Codes, errors and codebooks from all distances, with Python's own integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // positions
    parts = [[v[p * width:(p + 1) * width] for p in range(positions)] for _, v in kept]
    books = [[part[p] for part in parts[:entries]] for p in range(positions)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(positions):
            members = {}
            for part in parts:
                members.setdefault(nearest(p, part[p])[1], []).append(part[p])
            for n, own in members.items():
                books[p][n] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(p, part[p]) for p in range(positions)] for part in parts]
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, books


@pytest.mark.parametrize("entries", [12, 256])
def test_codes_equal_those_of_all_distances(spark, entries):
    chance = np.random.default_rng(2)
    rows = [(i * 3, [float(np.float32(x)) for x in v]) for i, v in enumerate(chance.normal(0, 0.2, (300, 8)))]
    rows += [(1000 + i, rows[5][1]) for i in range(60)] + [(-1, None), (-2, [float("nan")] * 8), (-3, [None, *rows[0][1][1:]]), (-4, [float("inf")] * 8), (5000, [0.0] * 8)]
    made = spark.createDataFrame([(i, v, 1, "x", "y", 2) for i, v in rows], SCHEMA).repartition(4)
    codes, books = compress_vectors(made, 4, entries, 3)
    want, want_books = by_trying_all(rows, 4, entries, 3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_odd_tables_of_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.shape[1] == 0
    rows = [(1, [0.5] * 4), (1, [0.5] * 4), (None, [1e30] * 4), (2, [0.25]), (3, [])]
    found, _ = compress_vectors(spark.createDataFrame([(i, v, None, "", "", 0) for i, v in rows], SCHEMA))
    assert sorted(r.error for r in found.collect()) == [0] * 5


def test_bounds_spare_most_distances():
    chance = np.random.default_rng(1)
    centres = chance.integers(-800, 800, (64, 16))
    parts = centres[chance.integers(0, 64, 4000)] + chance.integers(-40, 40, (4000, 16))
    pivots = choose_pivots(centres, 6)
    nearest, best, tried = nearest_entries(parts, floor_roots(squared_distances(parts[:, None], pivots[None])), centres, pivots)
    every = squared_distances(parts[:, None], centres[None])
    assert (nearest == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert tried < every.size / 4
