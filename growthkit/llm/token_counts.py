"""Token counts by the tokenizers library, lengths only.

Texts are cut at safe boundaries, which leaves their tokens as they are, so a very
long text is no larger a piece of work than short ones. Each distinct piece goes to
the library once, in batches of about equal numbers of bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from growthkit.llm.byte_pairs import piece_starts
from growthkit.llm.textarrays import span_hashes, text_bytes, text_slices

BATCH_BYTES = 1 << 16
CACHED_PIECES = 1_000_000


def check_cuttable(definition: str) -> None:
    """Raise unless texts may be cut before words: a byte-level tokenizer whose added tokens hold no white space."""
    rules = json.loads(definition)
    before = rules.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and not rules.get("normalizer") and before.get("use_regex", True)
    added = all(not (t.get("lstrip") or t.get("rstrip") or any(c.isspace() for c in t["content"])) for t in rules.get("added_tokens", []))
    if not plain or not added:
        raise ValueError("only byte-level tokenizers without a normalizer, prefix space or spaces in added tokens can be counted by pieces")


class Counter:
    """Counts tokens of columns of texts, remembering pieces seen before."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[int, int] = {}

    def count(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        starts = piece_starts(data, offsets, signs=False)
        ends = np.append(starts[1:], len(data))
        hashes, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        counts = np.array([self.known.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(counts < 0)
        a, b, held = starts[first[new]], ends[first[new]], data.tobytes()
        cuts = np.append(np.searchsorted(np.cumsum(b - a), np.arange(0, int((b - a).sum()), BATCH_BYTES)), len(a))
        for low, high in zip(cuts[:-1], cuts[1:]):
            pieces = [held[i:j].decode() for i, j in zip(a[low:high].tolist(), b[low:high].tolist())]
            counts[new[low:high]] = [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.known.update(zip(hashes[new].tolist(), counts[new].tolist()))
        totals = np.concatenate([[0], np.cumsum(counts[inverse])])
        return np.diff(totals[np.searchsorted(starts, offsets)])


counter = lru_cache(maxsize=2)(Counter)
"""One counter per tokenizer and Python worker."""


def _count(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    own = counter(definition.value)
    for batch in batches:
        for part in text_slices(batch, "text"):
            column = part.column("text")
            arrays = [part.column(i) for i, name in enumerate(part.schema.names) if name != "text"]
            arrays += [pa.array(np.diff(text_bytes(column)[1])), pa.array(own.count(column))]
            yield pa.RecordBatch.from_arrays(arrays, names=[n for n in part.schema.names if n != "text"] + ["n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without ``text`` and with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``definition`` is the content of a tokenizer's JSON file. Special strings inside
    texts count as the library counts them by default; none are added. Null and empty
    texts have 0 of both. Earlier columns of the two names are replaced.
    """
    check_cuttable(definition)
    plain = docs.drop("n_bytes", "n_tokens")
    fields = [f for f in plain.schema.fields if f.name != "text"] + [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_tokens")]
    return plain.mapInArrow(partial(_count, definition=docs.sparkSession.sparkContext.broadcast(definition)), T.StructType(fields))
