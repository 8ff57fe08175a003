"""Convert legacy ARC web archives to WARC, and read WARC archives.

ARC records begin with one header line whose fields depend on the archive's version;
its last field declares the length of what follows. WARC needs more than ARC has, so
identifiers, timestamps, record types and digests are made from each record's own
content: converting an archive again gives the same records.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {1: 5, 2: 10}
"""Fields of a record's header line by the archive's version: URL, address, date, type, (four to six more,) length."""
HEADER_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\r\n]* [0-9]{14} [^\r\n]*[0-9]\r?$", re.MULTILINE)
"""How a header line looks; reading goes on at the next one after damaged bytes."""
UNKNOWN_DATE = "19700101000000"
LEAST_REVISIT = 100
"""Payloads of fewer bytes are always written in full."""
RECORD_END = "\r\n\r\n"

ARC_SCHEMA = ("archive string, offset long, url string, address string, captured string, content_type string, "
              "truncated boolean, head binary, payload binary")
WARC_SCHEMA = ("type string, record_id string, date string, target_uri string, payload_digest string, refers_to string, "
               "refers_to_date string, head binary, payload binary")


def _plain(content: bytes) -> bytes:
    """The content without gzip compression; of a damaged file, what comes before the damage."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    with gzip.open(io.BytesIO(content)) as file:
        try:
            while part := file.read1(1 << 20):
                parts.append(part)
        except (EOFError, OSError, zlib.error):
            pass
    return b"".join(parts)


def _head_and_payload(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message cut after its blank line."""
    at = block.find(b"\r\n\r\n")
    return (block, b"") if at < 0 else (block[:at + 4], block[at + 4:])


def arc_records(content: bytes) -> Iterator[tuple]:
    """``(offset, url, address, date, type, truncated, head, payload)`` of each record of one ARC file.

    Bytes where a header line should stand but none can be read become one truncated
    record without a URL, which reaches to the next header line and has the date of the
    record before it.
    """
    content, at, version, date = _plain(content), 0, 1, UNKNOWN_DATE
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        line_end = content.find(b"\n", at)
        line = content[at:line_end if line_end >= 0 else len(content)].rstrip(b"\r")
        described = line.startswith(b"filedesc:")
        if at == 0 and described:
            version = 2 if content[line_end + 1:line_end + 2] == b"2" else 1
        fields = line.split(b" ") if described else line.rsplit(b" ", ARC_FIELDS[version] - 1)
        if len(fields) < ARC_FIELDS[1] or not fields[-1].isdigit() or not re.fullmatch(rb"[0-9]{8,14}", fields[2]):
            following = HEADER_LINE.search(content, at + len(line) + 1)
            end = following.start() if following else len(content)
            yield at, None, None, date, None, True, b"", content[at:end]
            at = end
            continue
        length, start = int(fields[-1]), line_end + 1 if line_end >= 0 else len(content)
        block = content[start:start + length]
        url, address, date, kind = (f.decode("utf-8", "replace") for f in fields[:4])
        head, payload = _head_and_payload(block) if url.lower().startswith(("http:", "https:")) else (b"", block)
        yield at, url, address, date, kind, len(block) < length, head, payload
        at = start + length


def _rows(found: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*found), fields)], names=[n for n, _ in fields])


def _parse_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            if found := [(path, *r) for r in arc_records(content.as_py() or b"")]:
                yield _rows(found, ARC_SCHEMA)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.

    Plain and gzipped archives of versions 1 and 2 are read; one that names another version
    is read as version 1. An empty or null file has no records; one that ends within a
    record marks that record ``truncated``. Damaged header lines lose nothing: the bytes
    up to the next header line become a truncated record without a URL.
    """
    return archives.select("path", "content").mapInArrow(_parse_arc, ARC_SCHEMA)


def _uuid(*parts: str | Column) -> Column:
    """A name-based identifier: the same parts give the same one."""
    h = F.sha2(F.concat_ws("\n", *parts), 256)
    return F.concat(F.lit("<urn:uuid:"), F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-5"), F.substring(h, 13, 3), F.lit("-a"),
                    F.substring(h, 16, 3), F.lit("-"), F.substring(h, 19, 12), F.lit(">"))


def to_warc(records: DataFrame, first_by: Sequence[Column] = ()) -> DataFrame:
    """WARC records as text without the blank lines that end them, one per ARC record.

    Among HTTP records with equal payloads of 100 bytes or more, the first by ``first_by``,
    then by date, URL, archive and offset is the response; the others become revisits
    that name it. The archive's own description becomes ``warcinfo``, other schemes and
    records without a URL ``resource``. Repeated records each get theirs. An empty
    table gives no records.
    """
    web = F.coalesce(F.lower("url").rlike("^https?:"), F.lit(False))
    day = F.regexp_replace(F.rpad("captured", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    named = records.withColumn("digest", F.sha2("payload", 256)).withColumn("date", day)
    named = named.withColumn("id", _uuid("url", "date", "digest", "archive", F.col("offset").cast("string")))
    same = named.where(web & (F.length("payload") >= LEAST_REVISIT)).groupBy("digest").agg(
        F.min(F.struct(*(c.alias(f"by_{i}") for i, c in enumerate(first_by)), "date", "url", "archive", "offset", "id")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = named.join(same.select("digest", "first"), "digest", "left")
    joined = joined.withColumn("first", F.when(web & (F.length("payload") >= LEAST_REVISIT) & (F.col("first.id") != F.col("id")), F.col("first")))
    kind = F.when(F.col("first").isNotNull(), "revisit").when(web, "response").when(F.col("url").startswith("filedesc:"), "warcinfo").otherwise("resource")
    block = F.when(F.col("first").isNotNull(), F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: str | Column) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", "id"), line("WARC-Date", "date"), line("WARC-Target-URI", F.when(kind != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(web, F.col("address"))), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(F.col("first").isNotNull(), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Refers-To", "first.id"), line("WARC-Refers-To-Target-URI", "first.url"), line("WARC-Refers-To-Date", "first.date"),
        line("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        line("Content-Type", F.when(web, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(header.cast("binary"), block).cast("string").alias("record"))


def write_warc(warc: DataFrame, path: str) -> None:
    """Write WARC records as gzipped archives, one per partition, to a new folder on any store Spark writes to.

    Null records are written as blank lines, which readers skip.
    """
    warc.select("record").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, in the order of ``WARC_SCHEMA``."""
    content, at = _plain(content), 0
    while (at := content.find(b"WARC/", at)) >= 0 and (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (text.partition(":") for text in lines)}
        start, length = end + 4, int(fields.get("content-length", 0))
        block = content[start:start + length]
        head, payload = _head_and_payload(block) if fields.get("content-type", "").startswith("application/http") else (b"", block)
        named = (fields.get(f) for f in ("warc-type", "warc-record-id", "warc-date", "warc-target-uri", "warc-payload-digest", "warc-refers-to", "warc-refers-to-date"))
        yield (*named, head, payload)
        at = start + length + len(RECORD_END)


def _parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            if found := list(warc_records(content.as_py())):
                yield _rows(found, WARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives in a folder; a revisit has its HTTP head but no payload.

    Header fields that a record lacks are null. Empty archives have no records.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse_warc, WARC_SCHEMA)
