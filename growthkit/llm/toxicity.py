"""Toxic passages by maximum-scoring segments over token log-odds.

Words and word beginnings that labelled toxic documents use more than others get a
log-odds score with a Dirichlet prior; all other words pull a running sum down a
little. The linear-time scan for all maximal scoring segments then finds each
passage where toxic words gather. How high a segment must score to mean something
follows from extreme-value statistics: among texts without toxicity the best of
``n`` words exceeds ``x`` about ``K * n * exp(-lambda * x)`` times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.llm.textarrays import ALNUM_WORD, span_hashes, text_bytes, text_slices, word_spans
from growthkit.session import stage_dir, write_and_reload

BEGINNINGS = (4, 5)
"""Lengths in bytes of the word beginnings that count as tokens besides whole words."""
PRIOR_DOCUMENTS = 20.0
LEAST_PRIOR = 1.0
"""The prior counts as this many documents at least, else a token that no clean document has would never be well attested."""
LEAST_DOCUMENTS = 5
LEAST_Z = 3.0
"""A token scores its log-odds less this many standard deviations, so only well-attested ones score."""
DRIFT = 0.2
"""What every word takes from a running segment's score."""
MASK = (1 << 22) - 1
SLICE = 1 << 20
"""Bytes of text cut into tokens at a time, which takes about 40 times as much memory."""
PASSAGES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))


@dataclass
class ToxicityModel:
    """Scored tokens (hashes in ascending order), the extreme-value parameters, and the final logistic step."""

    tokens: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 1e-4
    intercept: float = -3.0
    slope: float = 0.3


def _levels(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [span_hashes(data, starts, ends, fold=True)] + [span_hashes(data, starts, np.minimum(ends, starts + n), fold=True) for n in BEGINNINGS]


def _member_mask(tokens: np.ndarray) -> np.ndarray:
    mask = np.zeros(MASK + 1, bool)
    mask[(tokens & np.uint64(MASK)).astype(np.int64)] = True
    return mask


def _lookup(hashes: np.ndarray, tokens: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those hashes that are tokens, and the tokens' places."""
    at = np.flatnonzero(mask[(hashes & np.uint64(MASK)).astype(np.int64)])
    found = np.searchsorted(tokens, hashes[at])
    same = found < len(tokens)
    same[same] = tokens[found[same]] == hashes[at[same]]
    return at[same], found[same]


def _document_counts(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """In how many texts each token occurs, by slice; only ``known`` tokens if given."""
    mask = _member_mask(known) if known is not None else None
    for batch in batches:
        for part in text_slices(batch, "text", SLICE):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, firsts = word_spans(data, offsets, ALNUM_WORD)
            owner = np.repeat(np.arange(len(firsts) - 1, dtype=np.int64), np.diff(firsts))
            tokens, owners = [], []
            for hashes in _levels(data, starts, ends):
                at = np.arange(len(hashes)) if known is None else _lookup(hashes, known, mask)[0]
                tokens.append(hashes[at])
                owners.append(owner[at])
            all_, own = np.concatenate(tokens), np.concatenate(owners)
            order = np.lexsort((own, all_))
            all_, own = all_[order], own[order]
            fresh = np.ones(len(all_), bool)
            fresh[1:] = (all_[1:] != all_[:-1]) | (own[1:] != own[:-1])
            values, counts = np.unique(all_[fresh], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["token", "documents"])


def maximal_segments(places: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, word after the last, score)`` of one text.

    ``places`` and ``scores`` name the words that score above 0, in order; each
    other word counts ``-drift``. Linear in the number of scoring words.
    """
    left: list[float] = []
    right: list[float] = []
    spans: list[list[int]] = []
    total, before = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= drift * (place - before - 1)
        low, high, span = total, total + score, [place, place + 1]
        total, before = high, place
        held = None
        while True:
            j = len(left) - 1 if held is None else held
            while j >= 0 and left[j] >= low:
                j -= 1
            if j < 0 or right[j] >= high:
                break
            low, span = left[j], [spans[j][0], span[1]]
            del left[j:], right[j:], spans[j:]
            held = None
        left.append(low)
        right.append(high)
        spans.append(span)
    return [(a, b, high - low) for (a, b), low, high in zip(spans, left, right)]


def _segments(part: pa.RecordBatch, model: ToxicityModel, mask: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    data, offsets = text_bytes(part.column("text"))
    starts, ends, firsts = word_spans(data, offsets, ALNUM_WORD)
    score = np.zeros(len(starts))
    for hashes in _levels(data, starts, ends):
        at, token = _lookup(hashes, model.tokens, mask)
        score[at] = np.maximum(score[at], model.scores[token])
    scoring = np.flatnonzero(score > 0)
    cuts = np.searchsorted(scoring, firsts)
    found = [maximal_segments(scoring[a:b] - first, score[scoring[a:b]], DRIFT) if a < b else [] for a, b, first in zip(cuts[:-1], cuts[1:], firsts)]
    return np.diff(firsts), found


def evidence(sizes: np.ndarray, segments: list[list[tuple[int, int, float]]], model: ToxicityModel) -> np.ndarray:
    """Per text, the summed surprise (in nats, 0 to 100) of its segments that exceed what chance gives in so many words."""
    out = np.zeros(len(sizes))
    for i, found in enumerate(segments):
        if found:
            floor = np.log(model.rate * max(int(sizes[i]), 1))
            out[i] = min(100.0, sum(max(0.0, model.decay * s[2] - floor) for s in found))
    return out


def _measure(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    mask = _member_mask(model.tokens)
    for batch in batches:
        for part in text_slices(batch, "text", SLICE):
            sizes, found = _segments(part, model, mask)
            scores = pa.array([[s[2] for s in f] for f in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sizes), scores], names=["toxic", "n_words", "scores"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic fit on one feature, lightly regularised (Newton's method)."""
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_labels: int = 200_000) -> ToxicityModel:
    """Learn token scores and calibration from documents whose ``labels.toxic`` is 0 or 1.

    At most ``most_labels`` labelled documents are used, chosen by a hash of doc_id,
    and only those for which ``usable`` (a condition on doc_id) holds. That bound is
    what allows the labels to be broadcast and the per-document scores to be fitted
    in one place. A document with both labels counts as toxic. Without labels of
    both kinds every text gets the same low score. For the token scores each distinct
    text counts once under each label, so copies of a text don't lend weight to its words.
    """
    spark = docs.sparkSession
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).where(F.lit(True) if usable is None else usable)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    rows = chosen.toPandas()
    sizes = np.array([(rows["toxic"] == k).sum() for k in (0, 1)], float)
    if not sizes.min():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    chosen = F.broadcast(spark.createDataFrame(rows))
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").select("text", "toxic")

    distinct = write_and_reload(labelled.distinct(), stage_dir(spark, "labelled-texts", uuid.uuid4().hex))
    per_label = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    if len(per_label) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    sizes = np.array([per_label[0], per_label[1]], float)

    def counted(toxic: int, known: np.ndarray | None) -> DataFrame:
        texts = distinct.where(F.col("toxic") == toxic).select("text")
        found = texts.mapInArrow(partial(_document_counts, known=known), "token long, documents long")
        return found.groupBy("token").agg(F.sum("documents").alias("documents"))

    seen = counted(1, None).where(F.col("documents") >= LEAST_DOCUMENTS).toPandas().sort_values("token", key=lambda t: t.to_numpy().view(np.uint64))
    tokens, toxic = seen["token"].to_numpy(np.int64).view(np.uint64), seen["documents"].to_numpy(float)
    clean = np.zeros(len(tokens))
    other = counted(0, tokens).toPandas()
    clean[np.searchsorted(tokens, other["token"].to_numpy(np.int64).view(np.uint64))] = other["documents"].to_numpy(float)
    prior = np.maximum(LEAST_PRIOR, PRIOR_DOCUMENTS * (toxic + clean) / sizes.sum())
    odds = [np.log((y + prior) / np.maximum(n + PRIOR_DOCUMENTS - y - prior, 0.5)) for y, n in ((toxic, sizes[1]), (clean, sizes[0]))]
    score = odds[0] - odds[1] - LEAST_Z * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)) - DRIFT
    kept = score > 0
    model = ToxicityModel(tokens[kept], score[kept])

    measured = labelled.mapInArrow(partial(_measure, model=spark.sparkContext.broadcast(model)), "toxic long, n_words long, scores array<double>").toPandas()
    is_toxic, words = measured["toxic"].to_numpy(), measured["n_words"].to_numpy()
    by_chance = np.concatenate([np.zeros(0), *measured["scores"][is_toxic == 0]])
    model.decay = (len(by_chance) + 1) / (by_chance.sum() + 1)
    model.rate = (len(by_chance) + 0.5) / max(1, words[is_toxic == 0].sum())
    x = evidence(words, [[(0, 0, s) for s in scores] for scores in measured["scores"]], model)
    model.intercept, model.slope = _logistic(x, is_toxic.astype(float))
    return model


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    mask = _member_mask(model.tokens)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        for part in text_slices(batch, "text", SLICE):
            sizes, found = _segments(part, model, mask)
            p = 1 / (1 + np.exp(-(model.intercept + model.slope * evidence(sizes, found, model))))
            passages = [[{"start": a, "end": b, "score": s} for a, b, s in f if model.rate * size * np.exp(-model.decay * s) < 1] for f, size in zip(found, sizes)]
            arrays = [part.column(c) for c in part.schema.names] + [pa.array(p), pa.array(passages, spans)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, "toxicity", "toxic_passages"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (word spans with their scores).

    The whole ``text`` counts; no other column does. Null and empty texts score as
    texts without toxic words. All columns are kept, but for earlier columns under
    the two new names, which are replaced. Repeated rows score alike.
    """
    plain = docs.drop("toxicity", "toxic_passages")
    fields = T.StructType([*plain.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_passages", PASSAGES)])
    return plain.mapInArrow(partial(_score, model=docs.sparkSession.sparkContext.broadcast(model)), fields)
