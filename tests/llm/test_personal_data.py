"""All personal data here is made up for the tests."""

import re

from growthkit.llm.personal_data import find_personal_data, passes_luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_findings_equal_plain_patterns(corpus, prose):
    texts = [None, "", "é mail ana@b.example, x@y @z.example a@b.c._d@e.f", "1.2.3.4.5.6.7.8 10.0.0.256 010.000.1.0255 9999.1.2.3.4", "4111 1111-1111 1111 and 4111111111111112",
             "+49 (30) 1234-5678. +1 2 +12345678901234567", prose(20000) + " a.b@c.example", "12345678901234567890123 79927398713 0000 0000 0000 00", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 " * 20]
    for row in find_personal_data(corpus(enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        want = [(m.start(), kind, m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if confirmed(kind, m[0])]
        assert [(s.start, s.kind, s.end) for s in row.personal_data if s.kind in PATTERNS] == sorted(want, key=lambda s: (s[0], list(PATTERNS).index(s[1])))
    assert find_personal_data(corpus([])).count() == 0


def test_checksums_confirm_and_context_adjusts(corpus):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 HERE", "IBAN GB83 WEST 1234 5698 7654 32", "social security 123-45-6789", "part 123-45-6789", "card 4111111111111111", "4111111111111111"]
    found = {r.doc_id: [(s.kind, s.end - s.start) for s in r.personal_data if s.kind in ("account", "social")] for r in find_personal_data(corpus(enumerate(texts))).collect()}
    assert found == {0: [("account", 27)], 1: [], 2: [("social", 11)], 3: [], 4: [], 5: []}
    sure = {r.doc_id: len(r.personal_data) for r in find_personal_data(corpus(enumerate(texts)), least_score=0.8).collect()}
    assert (sure[4], sure[5]) == (1, 0)
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")


def test_long_words_take_linear_time(corpus):
    text = "a" * 300_000 + " " + "7" * 300_000 + " " + "1." * 150_000 + " +" + "1 " * 150_000
    assert len(find_personal_data(corpus([(1, text)])).collect()) == 1
