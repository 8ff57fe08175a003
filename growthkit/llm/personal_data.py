"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every kind has a pattern that proposes spans and a check that confirms them: the Luhn
sum for payment cards, the remainder modulo 97 for bank accounts, value ranges for
the rest. A confirmed span starts with the kind's own confidence and gains some when a
word that people write next to such data stands close by. Kinds that are easily
mistaken for other numbers are reported only with such a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.textarrays import text_slices

CONTEXT = 50
"""How many characters before and after a span are searched for context words."""
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Spans = Iterator[tuple[int, int]]


def passes_luhn(digits: str) -> bool:
    """Whether the Luhn sum of a string of digits is a multiple of ten."""
    total = sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international account number without blanks leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Spans:
    """Addresses. The part before each @ is read backwards, so long words cost no more than their length."""
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            free = found.end()
            yield start, free


def ip_addresses(text: str) -> Spans:
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split("."))):
            yield found.span()


def cards(text: str) -> Spans:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(number := _digits(found[0])) <= 19 and passes_luhn(number):
            yield found.span()


def phones(text: str) -> Spans:
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield found.span()


def accounts(text: str) -> Spans:
    """International bank account numbers. A capitalised word that follows in the same rhythm is cut off again."""
    for found in _ACCOUNT.finditer(text):
        number = found[0]
        while len(number) >= 15:
            if passes_mod97(number.replace(" ", "")):
                yield found.start(), found.start() + len(number)
                break
            number = number.rpartition(" ")[0]


def social_numbers(text: str) -> Spans:
    """Numbers of the form 123-45-6789 in the ranges that are issued."""
    for found in _SOCIAL.finditer(text):
        area, group, serial = found[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield found.span()


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed and confirmed, and what stands near it."""

    name: str
    find: Callable[[str], Spans]
    confidence: float
    context: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile("|".join(words), re.I)


KINDS = (
    Kind("email", emails, 0.7, _words("mail", "correo", "courriel", "contact", "kontakt", "write to")),
    Kind("ip", ip_addresses, 0.5, _words(r"\bip\b", "address", "adresse", "server", "host", "login", "client")),
    Kind("card", cards, 0.6, _words("card", "carte", "karte", "tarjeta", "visa", "payment", "cvv", "cvc")),
    Kind("phone", phones, 0.6, _words("phone", "call", "tel", "mobil", "móvil", "fax", "appel", "llam", "anruf")),
    Kind("account", accounts, 0.7, _words("iban", "bank", "account", "compte", "konto", "cuenta")),
    Kind("social", social_numbers, 0.3, _words("social security", r"\bssn\b", "tax id", "taxpayer")),
)
"""All kinds, in the order in which spans with the same start are listed."""


def personal_spans(text: str, kinds: tuple[Kind, ...] = KINDS, least_score: float = LEAST_SCORE) -> list[tuple[int, str, int, float]]:
    """``(start, kind, end, score)`` of all findings in one text that score ``least_score`` or more, ordered by start."""
    out = []
    for order, kind in enumerate(kinds):
        for start, end in kind.find(text):
            near = kind.context.search(text, max(0, start - CONTEXT), start) or kind.context.search(text, end, end + CONTEXT)
            score = min(1.0, kind.confidence + (CONTEXT_GAIN if near else 0.0))
            if score >= least_score:
                out.append((start, order, end, score))
    return [(start, kinds[order].name, end, score) for start, order, end, score in sorted(out)]


_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch], least_score: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = [[{"start": a, "kind": k, "end": b, "score": s} for a, k, b, s in personal_spans(t or "", least_score=least_score)]
                     for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, _FOUND)], names=["doc_id", "personal_data"])


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id`` and ``personal_data``: every finding's place in characters (end exclusive), kind and score, by start.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, whatever their
    names. Each row is searched by itself and gives one row, repeated ones too. Null
    and empty texts have no findings, and an empty table gives no rows. Emails, network
    addresses, cards and phone numbers reach the default ``least_score`` without any
    context; a higher one keeps only those with words near that speak of such data.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_find, least_score=least_score), "doc_id long, personal_data array<struct<start:int,end:int,kind:string,score:double>>")
