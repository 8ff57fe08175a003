"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; part of the hash names a bin and the rest competes for
its minimum. Empty bins copy from full ones by optimal densification: every empty bin
draws bins at random, the same for all texts, until it meets a full one. Only the
lowest bits of each bin are stored, and likeness is corrected for the matches that
so few bits make by chance.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.textarrays import SPACED_WORD, mix, seeds, shingle_hashes, text_slices, word_hashes
from growthkit.session import stage_dir, write_and_reload

WIDTH = 5
BINS = 256
"""Bins per fingerprint; 8 bits of each are stored."""


def fingerprints(column: pa.Array, width: int = WIDTH, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` bytes per text. Texts without words have all zeros."""
    shingles, offsets = shingle_hashes(*word_hashes(column, SPACED_WORD), width)
    n = len(offsets) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full((n, bins), empty)
    text = np.repeat(np.arange(n), np.diff(offsets))
    np.minimum.at(least.reshape(-1), text * bins + ((shingles >> np.uint64(32)) % np.uint64(bins)).astype(np.int64), mix(shingles) >> np.uint64(1))
    full, worded = least != empty, np.diff(offsets) > 0
    rows, places = np.nonzero(~full & worded[:, None])
    out = least.copy()
    turn = 0
    while len(rows):
        source = (mix(places.astype(np.uint64) * np.uint64(0x10001) + seeds(10, 1) * np.uint64(turn + 1)) % np.uint64(bins)).astype(np.int64)
        hit = full[rows, source]
        out[rows[hit], places[hit]] = least[rows[hit], source[hit]]
        rows, places, turn = rows[~hit], places[~hit], turn + 1
    packed = (mix(out) & np.uint64(0xFF)).astype(np.uint8)
    packed[~worded] = 0
    return packed


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, 0 to 1, of fingerprints row by row."""
    chance = 1 / 256
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _described(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [spliced(a, b) for a, b in zip(texts, following)]
    own, new, after = (fingerprints(pa.array(t, pa.large_string())) for t in (texts, edited, following))
    columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t.encode()).digest() for t in edited]),
               pa.array([f.tobytes() for f in own]), pa.array([f.tobytes() for f in new]), pa.array(likeness(own, new)), pa.array(likeness(own, after))]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")
ENDS = "first_id long, first_text string, last_id long, last_text string"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for all texts of an ordered partition but the last, and a row with its first and last text."""
    results, first, last = len(RESULT.split(",")), None, None
    names = [f.split()[0] for f in f"{RESULT}, {ENDS}".split(", ")]
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
            first = first or (ids[0], texts[0])
            if last:
                ids, texts = [last[0], *ids], [last[1], *texts]
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                done = _described(ids[:-1], texts[:-1], texts[1:])
                blank = [pa.nulls(done.num_rows, t) for t in (pa.int64(), pa.string()) * 2]
                yield pa.RecordBatch.from_arrays([*done.columns, *blank], names=names)
    if last:
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds[:results]), pa.array([first[0]], pa.int64()), pa.array([first[1]], pa.string()),
                                          pa.array([last[0]], pa.int64()), pa.array([last[1]], pa.string())], names=names)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _described(*([batch.column(c)[i].as_py()] for c in ("last_id", "last_text", "following")))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how like they and the next text's are.

    The next document is that with the next larger doc_id, after the last the first;
    the edited text has its last half replaced by the next text's beginning. Equal
    doc_ids are ordered by text, null ones come first. Null texts count as empty;
    texts without words have an all-zero fingerprint and are fully alike. Columns
    other than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.

    Texts are sorted across partitions, which moves each once. Only the first and last
    text of each partition meet again, to join neighbours in different partitions.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    done = ordered.mapInArrow(_neighbours, f"{RESULT}, {ENDS}").withColumn("part", F.spark_partition_id())
    done = write_and_reload(done, stage_dir(spark, "fingerprints", uuid.uuid4().hex))
    ends = done.where("last_text is not null")
    order = [r["part"] for r in ends.select("part").orderBy("part").collect()]
    after = spark.createDataFrame(list(zip(order, order[1:] + order[:1])), "part int, next_part int")
    following = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    borders = ends.select("part", "last_id", "last_text").join(after, "part").join(following, "next_part")
    fields = [f.split() for f in RESULT.split(", ")]
    found = done.where("last_text is null").select(*(name for name, _ in fields)).unionByName(borders.select("last_id", "last_text", "following").mapInArrow(_borders, RESULT))
    return found.select(*(F.lower(F.hex(name)).alias(name) if kind == "binary" else name for name, kind in fields))
