"""Byte-level BPE encoding and decoding.

Merges run through a rank queue: one bucket per merge rank holds the places of the
pairs that have it, and a two-level bitmap over the ranks finds the lowest filled
bucket by find-first-set. Tokens form a linked list over the bytes. Entries whose
pair has changed since are skipped when they come up, so a pre-token of any length
takes a number of steps in proportion to it.

Texts are cut around words (see :func:`piece_starts`), and each distinct piece of a
slice of texts is encoded once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from growthkit.llm.textarrays import byte_table, span_hashes, text_bytes, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are cut into pre-tokens, each of which is encoded by itself."""

WORD_BITS = 8
CACHED_PIECES = 700_000

_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[0x21:0x7F] = True
_AFTER_SPACE[0x80:] = True
_AFTER_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False  # first bytes of all non-ASCII white space


_LETTER = byte_table([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_SIGN = byte_table([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])
_SIGN_ALONE = _SIGN.copy()
_SIGN_ALONE[0x27] = False  # an apostrophe may belong to the letters after it


def piece_starts(data: np.ndarray, offsets: np.ndarray, signs: bool = True) -> np.ndarray:
    """Where texts can be cut without changing their tokens.

    That is at each text's start, at each space before a visible character and, with
    ``signs``, where letters and ASCII signs meet.
    """
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 0x20) & _AFTER_SPACE[data[1:]]
    if signs and len(data) > 2:
        letter, sign = _LETTER[data], _SIGN[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # Latin letters with accents
        cut[1:] |= (letter[:-1] & sign[1:]) | (_SIGN_ALONE[data[:-1]] & _LETTER[data[1:]])
    ends = offsets[1:] - 1
    cut[ends[ends >= 0]] = False  # a text's last space is no cut, whatever the next text begins with
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(cut)


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


class MergeQueue:
    """Merges pre-tokens with one set of ranks; its buckets and bitmap are empty again after each."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        top = max(ranks.values(), default=0) + 1
        self.ranks = ranks
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.buckets: list[list[int] | None] = [None] * top
        self.words = [0] * ((top >> WORD_BITS) + 1)

    def merge(self, text: bytes) -> bytes:
        """Packed token ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost among equals."""
        codes, buckets, words, rank_of = self.codes, self.buckets, self.words, self.ranks.get
        if text in codes:
            return codes[text]
        n, low_bits = len(text), (1 << WORD_BITS) - 1
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        pair = [rank_of(text[i:i + 2], -1) for i in range(n - 1)] + [-1, -1]
        filled, fresh = 0, enumerate(pair)
        while True:
            for place, rank in fresh:
                if rank < 0:
                    continue
                held = buckets[rank]
                if held is None:
                    buckets[rank] = [place]
                    words[rank >> WORD_BITS] |= 1 << (rank & low_bits)
                    filled |= 1 << (rank >> WORD_BITS)
                else:
                    heappush(held, place)
            if not filled:
                break
            high = (filled & -filled).bit_length() - 1
            word = words[high]
            rank = (high << WORD_BITS) + (word & -word).bit_length() - 1
            held = buckets[rank]
            place = heappop(held)
            if not held:
                buckets[rank] = None
                words[high] = word = word & (word - 1)
                if not word:
                    filled &= filled - 1
            if pair[place] != rank:
                fresh = ()
                continue
            gone = after[place]
            end = after[gone]
            after[place], before[end], pair[gone] = end, place, -1
            pair[place] = right = rank_of(text[place:after[end]], -1) if end < n else -1
            if place:
                left = before[place]
                pair[left] = rank_of(text[left:end], -1)
                fresh = ((place, right), (left, pair[left]))
            else:
                fresh = ((place, right),)
        out, place = [], 0
        while place < n:
            out.append(codes[text[place:after[place]]])
            place = after[place]
        return b"".join(out)


class Encoder:
    """Encodes columns of texts with one vocabulary, remembering pieces seen before."""

    def __init__(self, vocabulary: bytes, pattern: str) -> None:
        self.merge = MergeQueue(read_ranks(vocabulary)).merge
        self.split = regex.compile(pattern).findall
        self.known: dict[int, bytes] = {}

    def piece(self, text: bytes) -> bytes:
        return b"".join([self.merge(token.encode()) for token in self.split(text.decode())])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and the ``n + 1`` offsets of the texts in them."""
        data, offsets = text_bytes(column)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        held, known = data.tobytes(), self.known
        encoded = []
        for key, a, b in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
            ids = known.get(key)
            if ids is None:
                known[key] = ids = self.piece(held[a:b])
            encoded.append(ids)
        sizes = np.array([len(e) for e in encoded], np.int64) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[inverse]
        totals = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(totals[-1]) + np.repeat(begins[inverse] - totals[:-1], counts)
        return np.frombuffer(b"".join(encoded), "<u4")[places], totals[np.searchsorted(starts, offsets)]


encoder = lru_cache(maxsize=2)(Encoder)
"""One encoder per vocabulary and Python worker, so that tasks after the first find pieces known."""


def _binary(values: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values)])


def _encode(batches: Iterator[pa.RecordBatch], vocabulary, pattern: str) -> Iterator[pa.RecordBatch]:
    own = encoder(vocabulary.value, pattern)
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, offsets = own.encode(part.column("text"))
            arrays = [part.column(i) for i in range(part.num_columns)] + [_binary(ids.tobytes(), offsets * 4)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, "tokens"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    of = {rank: token for token, rank in read_ranks(vocabulary.value).items()}
    for batch in batches:
        for part in text_slices(batch, "tokens"):
            data, offsets = text_bytes(part.column("tokens"))
            ids = np.frombuffer(data.tobytes(), "<u4")
            texts = [b"".join(map(of.__getitem__, ids[a:b].tolist())) for a, b in zip(offsets[:-1] // 4, offsets[1:] // 4)]
            arrays = [part.column(i) for i in range(part.num_columns)] + [pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, "decoded"])


def _adding(docs: DataFrame, name: str) -> tuple[DataFrame, T.StructType]:
    plain = docs.drop(name)
    return plain, T.StructType([*plain.schema.fields, T.StructField(name, T.BinaryType())])


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``tokens``: the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a rank file (base64 token and rank per line). No
    special tokens are made or recognised. Null and empty texts have no tokens. Other
    columns are kept; an earlier ``tokens`` column is replaced.
    """
    plain, schema = _adding(docs, "tokens")
    return plain.mapInArrow(partial(_encode, vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary), pattern=pattern), schema)


def decode_tokens(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``tokens`` stand for. Null and empty tokens give no bytes."""
    plain, schema = _adding(encoded, "decoded")
    return plain.mapInArrow(partial(_decode, vocabulary=encoded.sparkSession.sparkContext.broadcast(vocabulary)), schema)
