"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

A document's set holds its distinct word shingles. Its signature follows the
SuperMinHash scheme: each shingle visits the signature's slots in a random order
of its own and offers ``rank + random`` to each, so the slots are filled evenly and
the estimate varies less than with independent hashes. A document stops as soon as
all its slots hold values that later ranks can't beat, which for texts of usual
length happens after one to three ranks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.llm.components import connected_components
from growthkit.llm.textarrays import (
    SPACED_WORD,
    distinct_per_text,
    list_array,
    mix,
    seeds,
    shingle_hashes,
    text_slices,
    word_hashes,
)
from growthkit.session import small_batches, stage_dir, write_and_reload

RANK_BITS = 56
ROUNDS = 3


def super_minhash(values: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """Signatures, one row of ``slots`` values per text, of the texts' distinct values.

    ``slots`` is a power of two from 32 to 128. The order in which a value visits the
    slots is a random progression with an odd step. Texts without values keep the
    largest value in every slot.
    """
    if slots not in (32, 64, 128):
        raise ValueError("slots must be 32, 64 or 128")
    n, sizes = len(offsets) - 1, np.diff(offsets)
    signature = np.full((n, slots), np.iinfo(np.uint64).max, np.uint64)
    text = np.repeat(np.arange(n), sizes)
    order = mix(values ^ seeds(5, 1)[0])
    start, step = order.astype(np.int64) & (slots - 1), (order >> np.uint64(32)).astype(np.int64) | 1
    for rank, seed in enumerate(seeds(6, slots)):
        offer = np.uint64(rank << RANK_BITS) | (mix(values + seed) >> np.uint64(64 - RANK_BITS))
        np.minimum.at(signature.reshape(-1), text * slots + ((start + rank * step) & (slots - 1)), offer)
        live = np.unique(text) if rank else np.flatnonzero(sizes)
        open_ = np.zeros(n, bool)
        open_[live[signature[live].max(axis=1) >= np.uint64((rank + 1) << RANK_BITS)]] = True
        left = open_[text]
        if not left.any():
            break
        values, text, start, step = values[left], text[left], start[left], step[left]
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring slots; keys of different bands differ."""
    n, slots = signature.shape
    bands = slots // rows
    cut = signature[:, :bands * rows].reshape(n, bands, rows)
    return mix((cut * seeds(7, rows)).sum(axis=2, dtype=np.uint64) + seeds(8, bands))


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, firsts = word_hashes(batch.column("text"), SPACED_WORD)
    return distinct_per_text(*shingle_hashes(words, firsts, width))


def _sign(batches: Iterator[pa.RecordBatch], width: int, slots: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            values, offsets = _sets(part, width)
            signature = super_minhash(values, offsets, slots)
            keys = band_keys(signature, rows)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ s), dtype=np.uint64)]) for s in seeds(9, 2)]
            high, low = (pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums)
            bands = list_array(keys.reshape(-1).view(np.int64), np.arange(len(keys) + 1) * keys.shape[1])
            columns = [part.column("row"), part.column("doc_id"), pa.array(np.diff(offsets)), high, low, bands]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_shingles", "set_high", "set_low", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            values, offsets = _sets(part, width)
            yield pa.RecordBatch.from_arrays([part.column("row"), list_array(values.view(np.int64), offsets)], names=["node", "shingles"])


def similar(a: str, b: str, percent: int) -> Column:
    """Whether two arrays of distinct values have 100 * intersection >= percent * union."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(100 * small >= percent * large, 100 * shared >= percent * (small + large - shared)).otherwise(False)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_of_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("_of_a", "_of_b", percent)).select("a", "b")


def _pair(a: str | Column, b: str | Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once with a ``row`` number, and read back.

    Numbers made anew at each read would differ whenever Spark splits the files
    differently, which it does when executors join or are lost.
    """
    path = stage_dir(docs.sparkSession, "numbered", uuid.uuid4().hex)
    return write_and_reload(docs.withColumn("row", F.monotonically_increasing_id()), path)


def _grouped(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    return buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _largest(grouped: DataFrame, turn: int) -> DataFrame:
    """Per bucket with several groups: the largest (``main``) and one member of it (``pivot``), another each turn.

    Ties and members are settled by hashes of the nodes alone, so that buckets with the
    same members agree and the pairs to check repeat instead of adding up.
    """
    parts = grouped.groupBy("band", "component").agg(F.count("*").alias("size"), F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("pivot"))
    order = F.struct("size", F.xxhash64("component"))
    return parts.groupBy("band").agg(F.max_by(F.struct("component", "pivot"), order).alias("lead"), F.count("*").alias("parts")).where("parts > 1").select(
        "band", F.col("lead.component").alias("main"), F.col("lead.pivot").alias("pivot"))


def _alike_in_rarest(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """All pairs of sets of different components, one of them ``outside``, that could reach the threshold.

    Order every set's shingles from the rarest to the most frequent. Two sets that share
    ``overlap`` of them meet in a shingle that has fewer than ``size - overlap + 1`` rarer ones in
    either set, so only such meetings count. Copies with many edits of their own meet few others
    there, however large their group, and no pair is lost.
    """
    held = sets.select("node", "component", "outside", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    owners = held.groupBy("shingle").agg(F.count("*").alias("owners"))
    ordered = held.join(owners, "shingle").groupBy("node", "component", "outside", "size").agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("ordered"))
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rarest = ordered.select("node", "component", "outside", "size", F.posexplode(F.slice("ordered", F.lit(1), length.cast("int"))).alias("place", "rare"))
    rarest = write_and_reload(rarest.where("rare.owners > 1").select("node", "component", "outside", "size", "place", "rare.shingle"), path)
    one, other = rarest.where("outside").alias("one"), rarest.alias("other")
    overlap = F.ceil(percent * (F.col("one.size") + F.col("other.size")) / (100 + percent))
    met = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.component") != F.col("other.component"))
                   & (F.col("one.place") + overlap <= F.col("one.size")) & (F.col("other.place") + overlap <= F.col("other.size")))
    return met.select(*_pair("one.node", "other.node")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, slots: int = 128, rows: int = 4, row: str | None = None) -> DataFrame:
    """Groups of documents linked, directly or through others, by a similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; ``row`` may name a column of stored numbers, one
    per document, as :func:`numbered` gives them. Without it a numbered copy is written
    first. Other columns are ignored. Returns one row per document: ``row``, ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest doc_id) and
    ``first`` (true for one row of each group, that with the smallest doc_id).

    Words lie between ASCII white space and ignore the case of A-Z. A text of fewer
    than ``width`` words has its whole sequence as its one shingle. Null, empty and
    blank texts have none and stand alone. Repeated rows belong to one group. A null
    doc_id counts as larger than any number. An empty table gives no rows.

    With the defaults two documents at the threshold share one of 32 bands with a
    probability of 1 - 5e-8. Equal sets are merged before anything is compared. Then a
    few rounds check the members of each bucket that are outside its largest group
    against one member of that group, each round another, which joins large groups of
    copies without making all their pairs. What is still apart afterwards is compared with
    all it could be linked with, which an exact filter on each set's rarest shingles finds.
    Links are always confirmed on full sets.
    """
    spark = docs.sparkSession
    folder = stage_dir(spark, "near-duplicates", uuid.uuid4().hex)
    stored = docs.select(F.col(row).alias("row"), "doc_id", "text") if row else numbered(docs.select("doc_id", "text"))
    texts = stored.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "row long, doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"
    with small_batches(spark):
        signed = write_and_reload(texts.mapInArrow(partial(_sign, width=width, slots=slots, rows=rows), schema), f"{folder}/signatures")

    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    sets = write_and_reload(
        signed.where("n_shingles > 0").groupBy("set_high", "set_low").agg(F.min(lead).alias("lead")).withColumn("node", F.col("lead.row")),
        f"{folder}/sets",
    )
    banded = signed.join(sets.select(F.col("node").alias("row")), "row").select(F.explode("bands").alias("band"), F.col("row").alias("node"), "n_shingles")
    live = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    buckets = write_and_reload(banded.join(live, "band"), f"{folder}/buckets")
    members = buckets.select("node").distinct()
    compared = texts.join(members.withColumnRenamed("node", "row"), "row", "left_semi").select("row", "text")
    with small_batches(spark):
        shingles = write_and_reload(compared.mapInArrow(partial(_shingle_sets, width=width), "node long, shingles array<long>"), f"{folder}/shingles")

    groups = spark.createDataFrame([], "node long, component long")

    def join_groups(pairs: DataFrame, name: str) -> tuple[DataFrame, bool]:
        found = write_and_reload(_verified(pairs, shingles, percent), f"{folder}/links-{name}")
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found)
        return (connected_components(links, folder), True) if found.head(1) else (groups, False)

    for turn in range(ROUNDS):
        grouped = _grouped(buckets, groups)
        leads = _largest(grouped, turn)
        tests = grouped.join(leads, "band").where("component != main").select(*_pair("node", "pivot")).distinct()
        groups, more = join_groups(tests, str(turn))
        if not more:
            break

    grouped = _grouped(buckets, groups)
    apart = grouped.join(_largest(grouped, ROUNDS).select("band", "main"), "band").groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    rest = write_and_reload(_alike_in_rarest(shingles.join(apart, "node"), percent, f"{folder}/rarest"), f"{folder}/rest")
    groups, _ = join_groups(rest, "rest")

    placed = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    leads = placed.groupBy("component").agg(F.min("lead").alias("group_lead"))
    of_set = placed.join(leads, "component").select("set_high", "set_low", "group_lead")
    return signed.join(of_set, ["set_high", "set_low"], "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("group_lead.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("group_lead.row") == F.col("row")).otherwise(True).alias("first"),
    )
