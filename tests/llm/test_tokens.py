import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from growthkit.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts
from growthkit.llm.fingerprints import compare_with_next
from growthkit.llm.token_counts import BATCH_BYTES, Counter, count_tokens


@pytest.fixture
def odd_texts(prose):
    return [None, "", " ", "\n\n  \t x", "don't  stop<|endoftext|>now", "Ünïcödé 世界 🙂‍🙂", "a" * 5000, "=-" * 3000, prose(20000), "1234567 8.9", "same", "same", "  x \r\n"]


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_tokens_equal_the_library_and_decode_to_the_text(corpus, odd_texts):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}, special_tokens={})
    for row in decode_tokens(encode_texts(corpus(enumerate(odd_texts)), ranks), ranks).collect():
        text = odd_texts[row.doc_id] or ""
        assert bytes(row.tokens) == b"".join(t.to_bytes(4, "little") for t in library.encode_ordinary(text))
        assert bytes(row.decoded).decode() == text
    assert encode_texts(corpus([]), ranks).count() == 0


def test_token_counts_equal_the_library(corpus, odd_texts):
    definition = vocabulary("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    for row in count_tokens(corpus(enumerate(odd_texts)), definition).collect():
        text = odd_texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert count_tokens(corpus([]), definition).count() == 0


def test_pieces_that_fill_batches_exactly_are_all_counted():
    definition = vocabulary("byte_bpe_50k.json").decode()
    texts = [letter * (BATCH_BYTES // 8) for letter in "abcdefgh"]
    assert Counter(definition).count(pa.array(texts)).tolist() == [len(Tokenizer.from_str(definition).encode(t).ids) for t in texts]


def test_fingerprints_follow_likeness(corpus, prose):
    text = prose(2000)
    rows = [(1, text), (2, text), (3, prose(2000)), (4, None), (5, ""), (6, "one"), (None, "x y"), (6, "one")]
    found = compare_with_next(corpus(rows)).orderBy("doc_id", "n_chars").collect()
    assert len(found) == len(rows)
    of = {r.doc_id: r for r in found}
    assert of[1].fingerprint == of[2].fingerprint and of[1].near_next == 1
    assert of[2].near_next < 0.1 and 0.2 < of[2].near_edited < 0.5
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert compare_with_next(corpus([])).count() == 0
