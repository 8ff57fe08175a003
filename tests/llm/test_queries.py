"""Digest columns of the queries, from small tables that the tests write."""

from hashlib import sha256

from growthkit.llm import queries


def test_personal_data_digest(spark, tmp_path):
    """The personal data is made up for the test."""
    rows = [(1, "é a@b.example +49 30 1234567"), (2, None), (3, "IBAN GB82 WEST 1234 5698 7654 32")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.personal_data_in_documents(spark, str(tmp_path)).collect()}
    assert tuple(found[1])[1:5] == (1, 0, 0, 1)
    assert found[1].spans == "email:2:13,phone:14:28" and found[1].base_sha256 == sha256(found[1].spans.encode()).hexdigest()
    assert (found[2].spans, found[2].base_sha256) == ("", sha256(b"").hexdigest())
    assert found[3].spans.startswith("account:5:32")


def test_vector_code_digest(spark, tmp_path):
    rows = [(1, [0.5, 0.0, -0.25, 1.0], 1), (2, [0.5, 0.0, -0.25, 1.0], None), (3, None, 1), (4, [0.0] * 4, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error, r.label_error) for i, r in found.items()} == {1: ("00000000", 0, 0), 2: ("00000000", 0, 0), 4: ("02000202", 0, 0)}
    assert found[4].codebooks_sha256 == sha256(b"512,512,0,0,0,0,-256,-256,0,1024,1024,0").hexdigest()


def test_fingerprints_of_texts_and_their_edits(spark, tmp_path, prose):
    """Likeness follows the share of common shingles, and equal texts have equal fingerprints."""
    texts = [prose(300), prose(300), "", None]
    texts.append(texts[0])
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    for i, row in enumerate(found):
        text, after = texts[i] or "", texts[(i + 1) % 5] or ""
        half = len(text) // 2
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest())
    assert found[0].fingerprint == found[4].fingerprint and found[4].near_next == 1 and found[0].near_next < 0.1
    assert 0.2 < found[0].near_edited < 0.5
