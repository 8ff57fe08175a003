"""Benchmark decontamination with a positional inverted index over the training texts.

The index is cut by documents: each segment holds the postings (positions in
ascending order) of every word of a run of documents, so building it moves no text
between tasks and searching it needs one task per segment. A phrase is found by
taking the posting list of its rarest word in the segment, shifting it to the
phrase's start, and intersecting it with the other words' shifted lists, rarest
first. Most phrases end at their first word.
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

from growthkit.llm.textarrays import ALNUM_WORD, text_slices, word_hashes
from growthkit.session import stage_dir, write_and_reload

SEGMENT_WORDS = 1 << 20
GAP = 64
"""Unused positions between documents, so that no phrase reaches from one into the next."""
MAX_SLOP = 24
BLOCK_WORDS = 2_000_000
CANDIDATES = 1 << 20

INDEX_SCHEMA = ("rows array<long>, doc_ids array<long>, starts array<int>, sizes array<int>, "
                "terms binary, ends binary, positions binary")
HIT_SCHEMA = "segment long, ordinal int, spans array<struct<start:int,end:int>>, items array<string>"


def _segment(rows: list, ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + GAP) - sizes
    tokens = np.concatenate(words)
    positions = np.arange(len(tokens)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    last = np.flatnonzero(np.append(tokens[1:] != tokens[:-1], True)) if len(tokens) else np.zeros(0, np.int64)
    packed = (tokens[last].astype("<u8"), (last + 1).astype("<u4"), positions[order].astype("<u4"))
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    columns = [pa.array([rows], longs), pa.array([ids], longs), pa.array([starts], ints), pa.array([sizes], ints)]
    return pa.RecordBatch.from_arrays(columns + [pa.array([p.tobytes()], pa.binary()) for p in packed],
                                      names=["rows", "doc_ids", "starts", "sizes", "terms", "ends", "positions"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, ids, words, held = [], [], [], 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, firsts = word_hashes(part.column("text"), ALNUM_WORD)
            rows += part.column("row").to_pylist()
            ids += part.column("doc_id").to_pylist()
            words += np.split(hashes, firsts[1:-1])
            held += len(hashes)
            if held >= SEGMENT_WORDS:
                yield _segment(rows, ids, words)
                rows, ids, words, held = [], [], [], 0
    if rows:
        yield _segment(rows, ids, words)


def build_index(docs: DataFrame, folder: str, row: str | None = None) -> DataFrame:
    """Write the postings of every word of every text under ``folder`` and return the index, one row per segment."""
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = texts.mapInArrow(_segments, INDEX_SCHEMA).withColumn("segment", F.monotonically_increasing_id())
    return write_and_reload(index, f"{folder}/index")


@dataclass
class Phrases:
    """Distinct phrases: word numbers in ``vocabulary`` (-1 beyond a short phrase's end) and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray
    names: list[str]


def phrases_of(items: list[tuple[str, np.ndarray]], window: int) -> Phrases:
    """All runs of ``window`` words of each item, or the whole item where it is shorter."""
    runs, owners = [], []
    for number, (_, words) in enumerate(items):
        padded = np.full(max(window, len(words)), 0, np.uint64)
        padded[:len(words)] = words
        own = np.lib.stride_tricks.sliding_window_view(padded, window)
        filled = np.broadcast_to(np.arange(window) < len(words), own.shape)
        runs.append((own, filled))
        owners.append(np.full(len(own), number))
    hashes = np.concatenate([r[0] for r in runs])
    filled = np.concatenate([r[1] for r in runs])
    vocabulary = np.unique(hashes[filled])
    words = np.where(filled, np.searchsorted(vocabulary, hashes), -1).astype(np.int32)
    words, inverse = np.unique(words, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([inverse.reshape(-1), np.concatenate(owners)]), axis=1)
    return Phrases(vocabulary, words, np.searchsorted(pairs[0], np.arange(len(words)), side="right"), pairs[1], [name for name, _ in items])


def _expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``starts[i] .. starts[i] + sizes[i]`` of all i in a row, and the i of each."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def _nearest(keys: np.ndarray, least: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Indexes of the keys closest to the wanted ones, the lower one of two; none below ``least`` if there is a choice."""
    above = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    below = np.maximum(above - 1, 0)
    return np.where((keys[below] >= least) & (np.abs(wanted - keys[below]) <= np.abs(keys[above] - wanted)), below, above)


def occurrences(terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase numbers, first positions and ends of all matches in one segment's postings."""
    begins = np.concatenate([[0], ends[:-1]])
    at = np.searchsorted(terms, phrases.vocabulary)
    found = at < len(terms)
    found[found] = terms[at[found]] == phrases.vocabulary[found]
    sizes = np.zeros(len(at), np.int64)
    sizes[found] = (ends - begins)[at[found]]
    used = phrases.words >= 0
    counts = np.where(used, sizes[phrases.words], np.iinfo(np.int64).max)
    live = np.flatnonzero(counts.min(axis=1) > 0)
    if not len(live):
        return live, live, live
    keys = (np.repeat(np.arange(len(terms)), ends - begins) << 32) | positions
    order = np.argsort(counts[live], axis=1, kind="stable")
    rarest = np.take_along_axis(counts[live], order[:, :1], axis=1)[:, 0]
    shifts = np.arange(-slop, slop + 1)
    out, total, low = [], np.cumsum(rarest * len(shifts)), 0
    while low < len(live):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + CANDIDATES, side="right")))
        chosen, offsets = live[low:high], order[low:high]
        first = at[phrases.words[chosen, offsets[:, 0]]]
        places, owner = _expand(begins[first], rarest[low:high])
        start = (positions[places] - offsets[owner, 0])[:, None] + shifts
        opened = closed = np.repeat(positions[places], len(shifts))
        start, owner = start.reshape(-1), np.repeat(owner, len(shifts))
        if slop:  # the rarest word's closest place may be another one than the start was taken from
            opened, closed = np.full(len(start), np.iinfo(np.int64).max), np.full(len(start), -1)
        for turn in range(0 if slop else 1, phrases.words.shape[1]):
            offset = offsets[owner, turn]
            word = phrases.words[chosen[owner], offset]
            wanted = (at[word] << 32) + start + offset
            near = _nearest(keys, at[word] << 32, wanted) if slop else np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            keep = (word < 0) | (np.abs(keys[near] - wanted) <= slop)
            place = np.where(word < 0, opened, keys[near] & 0xFFFFFFFF)[keep]
            start, owner = start[keep], owner[keep]
            opened, closed = np.minimum(opened[keep], place), np.maximum(closed[keep], place)
        out.append((chosen[owner], opened, closed + 1))
        low = high
    which, opened, closed = (np.concatenate(part) for part in zip(*out))
    return which, opened, closed


def _search(batches: Iterator[pa.RecordBatch], phrases, slop: int) -> Iterator[pa.RecordBatch]:
    phrases = phrases.value
    count = len(phrases.words)
    item_begins = np.concatenate([[0], phrases.item_ends[:-1]])
    for batch in batches:
        for i in range(batch.num_rows):
            terms, ends, positions = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("terms", "<u8"), ("ends", "<u4"), ("positions", "<u4")))
            which, start, end = occurrences(terms, ends.astype(np.int64), positions.astype(np.int64), phrases, slop)
            if not len(which):
                continue
            starts, sizes = (batch.column(c)[i].values.to_numpy().astype(np.int64) for c in ("starts", "sizes"))
            change = np.zeros(starts[-1] + sizes[-1] + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)))
            opened, closed = edges[::2], edges[1::2]
            run_doc = np.searchsorted(starts, opened, side="right") - 1
            seen = np.unique((np.searchsorted(starts, start, side="right") - 1) * count + which)
            places, owner = _expand(item_begins[seen % count], (phrases.item_ends - item_begins)[seen % count])
            named = np.unique((seen // count)[owner] * len(phrases.names) + phrases.items[places])
            docs = np.unique(run_doc)
            spans = [[{"start": int(a - starts[d]), "end": int(min(b - starts[d], sizes[d]))} for a, b in zip(opened[run_doc == d], closed[run_doc == d])] for d in docs]
            items = [[phrases.names[x % len(phrases.names)] for x in named[np.searchsorted(named, d * len(phrases.names)):np.searchsorted(named, (d + 1) * len(phrases.names))]] for d in docs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("segment")[i].as_py()] * len(docs), pa.int64()), pa.array(docs, pa.int32()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(items, pa.list_(pa.string()))],
                names=["segment", "ordinal", "spans", "items"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, firsts = word_hashes(batch.column("text"), ALNUM_WORD)
        words = pa.array([w.tobytes() for w in np.split(hashes, firsts[1:-1])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("item"), words], names=["item", "words"])


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The benchmark's items in blocks of about ``limit`` words, read one partition at a time."""
    encoded = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").mapInArrow(_item_words, "item string, words binary")
    block, held = [], 0
    for row in encoded.where("length(words) > 0").toLocalIterator():
        block.append((row["item"], np.frombuffer(row["words"], np.uint64)))
        held += len(block[-1][1])
        if held >= limit:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0, block_words: int = BLOCK_WORDS, row: str | None = None) -> DataFrame:
    """Benchmark passages in training texts, one row per document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; ``row``
    may name a column of ``docs`` with a stored number per document, else the documents
    are numbered as they are indexed. Other columns are ignored. A passage is any run of
    ``window`` words of an item, or a whole item of fewer words. With ``slop`` above 0
    each word may stand up to that many places from where the exact phrase has it. Of a
    word's places the one closest to the expected one counts, and a match reaches from
    its first word to its last.

    Returns ``row`` (the document's number), ``doc_id``, ``n_words``, ``n_hit``
    (words inside any match), ``spans`` (matched runs as word positions, end
    exclusive) and ``items`` (ids of the matched items as text, sorted, each once).
    Words are runs of letters and digits and ignore the case of A-Z. Null and empty
    texts have no words and no match. An item without an id is named ``null``. Items
    may repeat; repeated documents each get their row. Empty tables are allowed.

    The benchmark is searched for in blocks of about ``block_words`` words, so what
    is sent to the executors at once has a fixed bound whatever the benchmark's size.
    """
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must be from 0 to {MAX_SLOP}")
    spark = docs.sparkSession
    index = build_index(docs, stage_dir(spark, "phrase-index", uuid.uuid4().hex), row)
    hits = spark.createDataFrame([], HIT_SCHEMA)
    for block in _blocks(benchmark, block_words):
        phrases = spark.sparkContext.broadcast(phrases_of(block, window))
        searched = index.select("segment", "starts", "sizes", "terms", "ends", "positions")
        hits = hits.unionByName(searched.mapInArrow(partial(_search, phrases=phrases, slop=slop), HIT_SCHEMA))
    merged = hits.groupBy("segment", "ordinal").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct((a.n + F.greatest(s.end - F.greatest(s.start, a.to), F.lit(0))).alias("n"), F.greatest(a.to, s.end).alias("to")), lambda a: a.n)
    documents = index.select("segment", F.posexplode(F.arrays_zip("rows", "doc_ids", "sizes")).alias("ordinal", "of"))
    return documents.join(merged.withColumn("n_hit", covered), ["segment", "ordinal"], "left").select(
        F.col("of.rows").alias("row"), F.col("of.doc_ids").alias("doc_id"), F.col("of.sizes").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
