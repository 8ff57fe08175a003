import collections
import random
import re

import pytest

from growthkit.llm.license_notices import NOTICES
from growthkit.llm.license_scan import find_licenses
from growthkit.llm.phrase_index import find_benchmark_passages
from growthkit.llm.repeated_passages import remove_repeated_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_benchmark_passages_equal_a_plain_search(spark, corpus, prose):
    long, short = prose(40), "only three words"
    items = [("a", long), ("b", short), ("c", None), ("d", "!?"), ("e", prose(12)), ("e2", long), (None, "Nameless item")]
    cut = " ".join(long.split()[5:20])
    rows = [(1, None), (2, ""), (3, f"{prose(30)} {cut.upper()}, {prose(5)}"), (4, f"Only  three-words! {cut} {cut}"), (5, prose(20000) + " " + short), (6, "a nameless ITEM"), (7, cut[:30]), (7, cut[:30])]
    found = find_benchmark_passages(corpus(rows), spark.createDataFrame(items, "item_id string, text string"), block_words=30).collect()
    want = []
    for doc_id, text in rows:
        own, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            for start in range(max(1, len(item) - 9) if item else 0):
                window = item[start:start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at] == window[0] and own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name or "null")
        want.append((doc_id, len(own), len(hit), sorted(names)))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)


def test_benchmark_search_allows_empty_tables_and_slack(spark, corpus):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in find_benchmark_passages(corpus([(1, "a b c")]), none).collect()] == [0]
    assert find_benchmark_passages(corpus([]), none).count() == 0
    item = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    texts = corpus([(1, "red or green blue")])
    assert find_benchmark_passages(texts, item).first().n_hit == 0
    assert find_benchmark_passages(texts, item, slop=1).first().n_hit == 4


def test_loose_matches_equal_a_plain_search(spark, corpus):
    chance = random.Random(3)
    phrase, slop = "red green blue red".split(), 1
    texts = [(1, "green red blue red"), (2, "one red green"), (3, "blue red")]
    texts += [(i, " ".join(chance.choices("red green blue one two".split(), k=chance.randint(0, 14)))) for i in range(4, 300)]
    want = {}
    for doc_id, text in texts:
        words, hit = text.split(), set()
        for start in range(-slop, len(words) + slop):
            near = [[(abs(at - start - i), at) for at, w in enumerate(words) if w == word and abs(at - start - i) <= slop] for i, word in enumerate(phrase)]
            if all(near):
                places = [min(found)[1] for found in near]
                hit.update(range(min(places), max(places) + 1))
        want[doc_id] = (len(hit), ["a"] if hit else [])
    item = spark.createDataFrame([("a", " ".join(phrase))], "item_id string, text string")
    found = find_benchmark_passages(corpus(texts), item, slop=slop).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == want
    assert want[1][0] == 4 and not want[2][0] and not want[3][0]


def test_repeated_passages_equal_a_count_of_all_substrings(corpus, prose):
    shared = prose(100)
    rows = [(1, None), (2, ""), (3, shared[:199]), (4, prose(40) + shared + prose(30)), (5, "é" + shared[7:407]), (6, "ab" * 300), (7, prose(50000)), (8, shared[50:249]), (9, prose(60)), (9, "x" + shared[100:300])]
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = collections.Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want.append((doc_id, len(text), bytes(b for b, g in zip(text, gone) if not g)))
    found = remove_repeated_passages(corpus(rows)).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == sorted(want)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in found)
    assert remove_repeated_passages(corpus([])).count() == 0
    removed = remove_repeated_passages(corpus(rows))
    removed.collect()
    assert "ReusedExchange" in removed._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus([]), length=100)


def test_licence_notices_are_found_with_their_places(corpus, prose):
    notice = "Released under the MIT License"
    header = 'Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met'
    rows = [(1, None), (2, ""), (3, notice), (4, f"{prose(30000)}\n{notice.upper()}. é {prose(9)}"), (5, "the MIT License"), (6, prose(300)), (3, notice)]
    found = {r.doc_id: r.licenses for r in find_licenses(corpus(rows)).collect()}
    assert {i: [f.license for f in f_] for i, f_ in found.items()} == {1: [], 2: [], 3: ["MIT"], 4: ["MIT"], 5: [], 6: []}
    assert rows[3][1].encode()[found[4][0].start:found[4][0].end].decode() == notice.upper()
    edited = find_licenses(corpus([(1, f"{prose(40)} {header}")]), share=0.6).first().licenses
    assert [f.license for f in edited] == ["BSD"] and 0.6 <= edited[0].containment < 1
    assert find_licenses(corpus([])).count() == 0
    with pytest.raises(Exception, match="5 words"):
        find_licenses(corpus([(1, "a")]), [("short", "two words")]).collect()


def test_each_licence_is_named_by_its_own_header_or_text(corpus, prose):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    headers = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
               "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3")}
    texts = {name: text for name, text in NOTICES if len(text) > 500}
    cases = [([name], header.format(*of)) for name, of in headers.items()] + [([name], f"{prose(50)} {text} {prose(50)}") for name, text in texts.items()]
    cases += [(list(headers), "\n".join(header.format(*of) for of in headers.values())), (["MIT", "MIT"], "Released under the MIT License. Released under the MIT License."),
              (["CC-BY-SA-4.0"], "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
              (["BSD-3-Clause"], texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Works Ltd nor"))]
    found = {r.doc_id: [f.license for f in r.licenses] for r in find_licenses(corpus([(i, text) for i, (_, text) in enumerate(cases)])).collect()}
    assert found == {i: names for i, (names, _) in enumerate(cases)}
