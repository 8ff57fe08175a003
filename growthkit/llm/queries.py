"""Ready-to-run jobs over a folder of Parquet tables, one function per job."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.byte_pairs import decode_tokens, encode_texts
from growthkit.llm.collocations import find_collocations
from growthkit.llm.fingerprints import compare_with_next
from growthkit.llm.license_scan import find_licenses
from growthkit.llm.near_duplicates import near_duplicates
from growthkit.llm.personal_data import find_personal_data
from growthkit.llm.phrase_index import find_benchmark_passages
from growthkit.llm.repeated_passages import remove_repeated_passages
from growthkit.llm.secrets import find_secrets, span_list
from growthkit.llm.token_counts import count_tokens
from growthkit.llm.toxicity import fit_toxicity, score_toxicity
from growthkit.llm.vector_codes import compress_vectors
from growthkit.session import stage_dir, write_and_reload


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles; the smallest doc_id of each is kept."""
    found = near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in ten-word passages of benchmark items, and of which items."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "spans",
    )


def held_out() -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels"), usable=~held_out())
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), F.col("toxic_passages").alias("passages"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the strong kinds, a digest of their places, and all findings."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary and decoded again; digests of both."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited form and of the next document."""
    return compare_with_next(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token context."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode())
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte passages that occur more than once in the corpus."""
    found = remove_repeated_passages(_table(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "removed",
    )


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices, with their places, and the distinct licences they name."""
    found = find_licenses(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest-knit phrases of two or three words of every language."""
    return find_collocations(_table(spark, data_dir, "documents"), least=10, cover=50, top=2000)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, each one's squared error and its label's, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, data_dir, "embeddings"), positions=4, entries=256, rounds=4)
    codes = write_and_reload(codes, stage_dir(spark, "vector-codes", data_dir))
    per_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts of the main kinds, a digest of their places, and all findings."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    main = F.filter("personal_data", lambda s: s.kind.isin("email", "ip", "card", "phone"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"), F.sha2(span_list(main), 256).alias("base_sha256"), span_list(F.col("personal_data")).alias("spans"))
