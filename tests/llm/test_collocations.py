import re
import tracemalloc
from collections import Counter

import numpy as np

from growthkit.llm.collocations import RANGE_WORDS, find_collocations
from growthkit.llm.phrase_automata import PhraseAutomaton


def by_counting(rows, least, cover, top):
    """The same table from plain counts of all phrases, with Python's own integers."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = {}
    for (lang, *words), a in often.items():
        inside = [b for (other, *longer), b in often.items() if other == lang and len(longer) > len(words) == 2 and words in (longer[:2], longer[1:])]
        if any(100 * b >= cover * a for b in inside):
            continue
        cuts = [(1000000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
            for lang, all_ in found.items() for i, (score, a, p, l, r) in enumerate(sorted(all_)[:top])}


def texts(spark, rows):
    return spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(5)


def test_collocations_equal_plain_counts(spark, prose):
    common = prose(12).split()
    rows = [(("en", "de", None)[i % 3], " ".join(common[(i * j) % 12] + (". ", " ", " ", "\t", ", ")[(i + j) % 5] for j in range(40))) for i in range(90)]
    rows += [("en", "New York  City new york CITY, new york"), ("en", None), ("en", ""), (None, " .,; "), ("fr", "Été à Paris été à Paris"), ("en", prose(20000))] * 7
    rows += [("und", "à la carte à la carte")] * 6
    for sizes in ({}, {"range_words": 2000, "step_bits": 2}):
        found = find_collocations(texts(spark, rows), least=10, top=30, **sizes).collect()
        assert {tuple(r) for r in found} == by_counting(rows, 10, 50, 30)
    assert find_collocations(texts(spark, [])).count() == 0


def test_words_spelled_like_languages_stay_apart(spark):
    rows = [("fr", "de de la en fr"), ("de", "fr de fr de"), ("en", "en en de fr"), (None, "und und en")] * 12
    assert {tuple(r) for r in find_collocations(texts(spark, rows)).collect()} == by_counting(rows, 10, 50, 2000)


def test_automata_give_back_what_was_counted():
    chance = np.random.default_rng(4)
    first, second, third = (chance.integers(1, 9, 5000).astype(np.uint64) for _ in range(3))
    third[::7] = 0
    want = Counter(zip(first.tolist(), second.tolist(), third.tolist()))
    halves = [PhraseAutomaton.build(first[s], second[s], third[s]) for s in (slice(0, 2000), slice(2000, None))]
    pieces = [PhraseAutomaton.from_bytes(p.to_bytes()) for half in halves for _, p in half.ranges(3)]
    found = zip(*(c.tolist() for c in PhraseAutomaton.union(pieces).phrases(1)))
    assert {(a, b, c): n for a, b, c, n in found} == want
    assert max(len(h.cuts) for h in halves) <= len(halves[0].first) + 1


def test_uniting_a_range_takes_little_memory():
    rng = np.random.default_rng(3)
    first, second, third = rng.integers(1, 1 << 62, (3, RANGE_WORDS), dtype=np.uint64)
    none = np.zeros(RANGE_WORDS, np.uint64)
    pieces = [PhraseAutomaton.build(*(np.concatenate([x[k::4], y[k::4]]) for x, y in ((first, first), (second, second), (none, third)))) for k in range(4)]
    tracemalloc.start()
    try:
        united = PhraseAutomaton.union(pieces)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(united.first) == RANGE_WORDS
    assert peak < 256 << 20
