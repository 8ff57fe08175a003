import re

import numpy as np

from growthkit.llm.near_duplicates import near_duplicates, super_minhash
from growthkit.session import BATCH_BYTES, write_and_reload


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def grouped(rows):
    """Smallest reachable id of every document, by comparing all pairs."""
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a] = root[b]
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(corpus, prose):
    base, other = prose(200), prose(60)
    chain = base.split()
    rows = [(1, None), (2, ""), (3, " \t"), (4, "two words"), (5, "Two  WORDS"), (6, other), (7, prose(30000)), (8, other + " tail")]
    rows += [(20 - i, " ".join(chain[i * 8:] + prose(i * 8).split())) for i in range(6)] + [(30 + i, base) for i in range(40)]
    found = near_duplicates(corpus(rows), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == grouped(rows)


def test_repeated_rows_and_null_ids_leave_one_document(corpus, prose):
    text = prose(50)
    found = near_duplicates(corpus([(1, text), (1, text), (None, text), (None, None)])).collect()
    assert len(found) == 4
    assert sorted((r.n_shingles, r.component_id) for r in found if r.first and r.n_shingles) == [(46, 1)]
    assert near_duplicates(corpus([])).count() == 0


def test_signatures_estimate_similarity():
    values = np.random.default_rng(3).integers(0, 2**63, 1500).astype(np.uint64)
    both = super_minhash(np.concatenate([values[:1000], values[500:]]), np.array([0, 1000, 2000]), 128)
    assert abs((both[0] == both[1]).mean() - 1 / 3) < 0.15


def test_edited_copies_are_linked_as_by_all_pairs(corpus, prose):
    """Every copy of one text has its own edits, about as many as the threshold allows between two of them."""
    chance, base = np.random.default_rng(6), prose(120).split()
    rows = []
    for i in range(90):
        words = list(base)
        for at in chance.choice(120, chance.integers(1, 8), replace=False):
            words[at] = f"edit{chance.integers(40)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(corpus(rows), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == grouped(rows)


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    sizes = {}

    def write(df, path):
        sizes[path.rsplit("/", 1)[1]] = spark.conf.get(BATCH_BYTES, None)
        return write_and_reload(df, path)

    monkeypatch.setattr("growthkit.llm.near_duplicates.write_and_reload", write)
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six")], "doc_id long, text string")
    assert near_duplicates(docs).where("first").count() == 1
    assert sizes["signatures"] == sizes["shingles"] == "4m"
    assert spark.conf.get(BATCH_BYTES, None) is None
