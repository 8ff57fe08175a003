"""Collocations: phrases of two or three words that stand together more than their parts suggest.

Each shard of texts becomes a weighted automaton of its phrases. Automata are cut into
prefix ranges, and the pieces of each range are united into one that holds the
corpus counts. Of the frequent phrases, composing the counts with each phrase's parts
gives how often the words before and after every cut occur, and with them the score.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthkit.llm.phrase_automata import NONE, PhraseAutomaton
from growthkit.llm.textarrays import byte_table, mix, span_hashes, text_bytes, text_slices, word_spans
from growthkit.session import stage_dir, write_and_reload

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD = byte_table(b" \t" + BREAKS, rest=True)
BREAK = byte_table(BREAKS)
UNKNOWN = "und"
SHARD_BYTES = 4 << 20
RANGE_WORDS = 500_000
"""About how many words of the corpus one prefix range stands for. Uniting a range takes about 150 bytes a word."""
STEP_BITS = 10
"""Automata are cut into at most 1024 times as many ranges at once; larger corpora take several steps."""
SALTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _symbols(part: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The slice's languages; its bytes; and each word's start, end, language and symbol."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, firsts = word_spans(data, offsets, WORD)
    named = part.column("lang").dictionary_encode()
    languages = named.dictionary.to_pylist()
    codes = np.repeat(named.indices.to_numpy(zero_copy_only=False), np.diff(firsts))
    named_bytes, cuts = text_bytes(pa.array(languages, pa.string()))
    salts = span_hashes(named_bytes, cuts[:-1], cuts[1:])
    # Salts are mixed once more, or the word "de" in "fr" would have the symbol of "fr" in "de".
    return languages, data, starts, ends, codes, mix(span_hashes(data, starts, ends, fold=True) ^ mix(salts)[codes]) | np.uint64(1)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased strings of the given byte spans."""
    sizes = ends - starts
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    letters = _LOWER[data[np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], sizes)]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(letters))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each slice with their counts."""
    for batch in batches:
        for part in text_slices(batch, "text", SHARD_BYTES):
            languages, data, starts, ends, codes, symbols = _symbols(part)
            values, at, counts = np.unique(symbols, return_index=True, return_counts=True)
            lang = pa.DictionaryArray.from_arrays(pa.array(codes[at], pa.int32()), pa.array(languages, pa.string())).dictionary_decode()
            yield pa.RecordBatch.from_arrays([lang, pa.array(values.view(np.int64)), _spelled(data, starts[at], ends[at]), pa.array(counts)],
                                             names=["lang", "symbol", "word", "n"])


def _pieces(automaton: PhraseAutomaton, bits: int, shard: int) -> pa.RecordBatch:
    cut = [(number, shard, piece.to_bytes()) for number, piece in automaton.ranges(bits)]
    columns = zip(*cut) if cut else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["range", "shard", "automaton"])


def _automata(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each slice's automaton, cut into prefix ranges."""
    for batch in batches:
        for part in text_slices(batch, "text", SHARD_BYTES):
            _, data, starts, _, _, symbols = _symbols(part)
            _, offsets = text_bytes(part.column("text"))
            piece = np.cumsum(BREAK[data])[starts] + np.searchsorted(offsets, starts, side="right")
            pairs = np.flatnonzero(piece[1:] == piece[:-1])
            triples = pairs[:-1][np.diff(pairs) == 1]
            first = np.concatenate([symbols[pairs], symbols[triples]])
            second = np.concatenate([symbols[pairs + 1], symbols[triples + 1]])
            third = np.concatenate([np.full(len(pairs), NONE), symbols[triples + 2]])
            yield _pieces(PhraseAutomaton.build(first, second, third), bits, int(mix(symbols.sum(keepdims=True))[0] >> np.uint64(1)))


def _united(group: pa.Table) -> PhraseAutomaton:
    return PhraseAutomaton.union([PhraseAutomaton.from_bytes(a.as_py()) for a in group["automaton"]])


def _recut(bits: int) -> Callable[[pa.Table], pa.Table]:
    return lambda group: pa.Table.from_batches([_pieces(_united(group), bits, group["shard"][0].as_py())])


def _frequent(group: pa.Table, least: int) -> pa.Table:
    first, second, third, count = _united(group).phrases(least)
    names = ["first", "second", "third", "a"]
    return pa.table([pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(third.view(np.int64), mask=third == NONE), pa.array(count)], names=names)


def count_phrases(texts: DataFrame, n_words: int, least: int, range_words: int = RANGE_WORDS, step_bits: int = STEP_BITS) -> DataFrame:
    """``first, second, third, a``: all phrases of ``texts (lang, text)`` that occur ``least`` times or more.

    The number of prefix ranges follows from ``n_words``, the size of the corpus. Where
    that is more than one cut can make, automata of a coarse range are first united in
    packs and cut again, so neither the pieces per shard nor the rows of a task
    grow with the corpus.
    """
    bits = max(0, int(np.ceil(np.log2(max(1, n_words) / range_words))))
    done = min(bits, step_bits)
    schema = "range long, shard long, automaton binary"
    pieces = texts.mapInArrow(partial(_automata, bits=done), schema)
    while done < bits:
        finer = min(bits, done + step_bits)
        packs = F.pmod("shard", F.lit(1 << (bits - done)))
        pieces = pieces.groupBy("range", packs.alias("pack")).applyInArrow(_recut(finer), schema)
        done = finer
    return pieces.groupBy("range").applyInArrow(lambda group: _frequent(group, least), "first long, second long, third long, a long")


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in exact arithmetic."""
    whole = "decimal(15,0)"
    return F.expr(f"(cast(1000000 as decimal(7,0)) * cast({a} as {whole}) * cast({a} as {whole})) div (cast({left} as {whole}) * cast({right} as {whole}))")


def find_collocations(docs: DataFrame, least: int = 10, cover: int = 50, top: int = 2000, **sizes: int) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how closely they hold together.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. Returns ``lang, rank, phrase, a,
    l, r, n, score``. Texts fall into pieces at ``. , ; : ! ?`` and line ends, pieces into words at
    blanks and tabs; case of A-Z is ignored. Only phrases within a piece that occur
    ``least`` times or more count (``a``). Cutting a phrase gives a score of ``1000000 * a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` count both parts on their own; its weakest cut counts. A pair
    is left out when some triple with both its words has at least ``cover`` percent of its count. ``n`` is
    the number of words of the language.

    Null texts are empty, a null language is named ``und``, repeated rows count each time, and an empty
    table gives no rows. Counts lie below 10**15. Words are told apart by 64-bit hashes: among a billion
    different words, the chance that any two are taken for one is about 3 percent.
    """
    spark = docs.sparkSession
    folder = stage_dir(spark, "collocations", uuid.uuid4().hex)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_words, "lang string, symbol long, word string, n long").groupBy("lang", "symbol").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
    words = write_and_reload(counted, f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    phrases = write_and_reload(count_phrases(texts, n_words, least, **sizes), f"{folder}/phrases")

    often = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("third is null").drop("third"), phrases.where("third is not null")

    def word(name: str) -> DataFrame:
        """Spelling and count of the frequent words, to be composed with phrases on the word in place ``name``."""
        return often.select(F.col("symbol").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"n_{name}"), *(["lang"] if name == "first" else []))

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select(F.col("first").alias(first), F.col("second").alias(second), F.col("a").alias(f"n_{first}_{second}"))

    covered = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "a")
    covered = covered.groupBy("pair").agg(F.max("a").alias("longest")).select("pair.*", "longest")
    of_two = pairs.join(covered, ["first", "second"], "left").where(F.coalesce(100 * F.col("longest") < cover * F.col("a"), F.lit(True)))
    of_two = of_two.join(word("first"), "first").join(word("second"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
        F.struct(_score("a", "n_first", "n_second").alias("score"), F.lit(1).alias("cut"), F.col("n_first").alias("l"), F.col("n_second").alias("r")).alias("weakest"))
    of_three = triples.join(pair("first", "second"), ["first", "second"]).join(pair("second", "third"), ["second", "third"])
    of_three = of_three.join(word("first"), "first").join(word("second"), "second").join(word("third"), "third").select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
        F.least(F.struct(_score("a", "n_first", "n_second_third").alias("score"), F.lit(1).alias("cut"), F.col("n_first").alias("l"), F.col("n_second_third").alias("r")),
                F.struct(_score("a", "n_first_second", "n_third").alias("score"), F.lit(2).alias("cut"), F.col("n_first_second").alias("l"), F.col("n_third").alias("r"))).alias("weakest"))

    order = [F.col("weakest.score").desc(), F.col("a").desc(), F.col("phrase")]
    found = of_two.unionByName(of_three).withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for groups in (["lang", "salt"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
