"""Compressed survey archives holding statistical-package (Stata) files.

Archives are listed and read with Spark's ``binaryFile`` source, one archive
per row; members are unzipped and decoded in memory on executors by
``mapInPandas``, so no archive passes through the driver and no temporary
files are written. Archives parallelise per file; land the decoded modules
as Parquet so later scans get column pruning and filter pushdown.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = "archive string, member string, content binary"
CATALOG_SCHEMA = "archive string, member string, position int, column_name string, label string"


def _matches(name: str, pattern: str) -> bool:
    """Exact name, ``*suffix``, or a substring, case-insensitive on the base name."""
    base = name.rsplit("/", 1)[-1].lower()
    p = pattern.lower()
    if p.startswith("*"):
        return base.endswith(p[1:])
    return base == p or p in base


def read_archive(spark: SparkSession, glob: str, member_pattern: str, require: bool = True) -> DataFrame:
    """``(archive, member, content)`` for every archive member matching ``member_pattern``.

    With ``require``, an archive with no matching member is an error.
    """
    files = spark.read.format("binaryFile").load(glob).select(F.col("path").alias("archive"), "content")

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, blob in zip(pdf["archive"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    names = [n for n in zf.namelist() if not n.endswith("/") and _matches(n, member_pattern)]
                    if require and not names:
                        raise FileNotFoundError(f"{archive}: no member matches {member_pattern!r}")
                    for n in names:  # one at a time, since a batch may hold many archives
                        yield pd.DataFrame({"archive": [archive], "member": [n], "content": [zf.read(n)]})

    return files.mapInPandas(unzip, MEMBER_SCHEMA)


def _varlist(reader) -> list[str]:
    return list(getattr(reader, "varlist", None) or reader._varlist)


def _lbllist(reader) -> list[str]:
    return list(getattr(reader, "lbllist", None) or reader._lbllist)


def _plain_text(v) -> str | None:
    if v is None or (isinstance(v, float) and v != v) or v == "":
        return None
    return repr(v) if isinstance(v, float) else str(v)


def _labelled_text(code, labels: dict) -> str | None:
    if code is None or (isinstance(code, float) and code != code):
        return None
    if isinstance(code, float) and code.is_integer():
        code = int(code)
    return labels.get(code, str(code) if not isinstance(code, float) else repr(code))


def read_stata(members: DataFrame, schema: str | T.StructType, labelled: bool = True, chunksize: int = 100_000) -> DataFrame:
    """Decode Stata members into rows of ``schema`` (names lower-cased; ``_row_pos`` is added).

    With ``labelled`` a value carrying a value label is returned as its
    label text; otherwise the raw codes are kept. Files are read in chunks,
    so a large member never sits in memory whole as a frame.
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in struct.fields if f.name != "_row_pos"]
    out_schema = T.StructType([*[f for f in struct.fields if f.name != "_row_pos"], T.StructField("_row_pos", T.LongType())])
    kinds = {f.name: f.dataType for f in struct.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for blob in pdf["content"]:
                reader = pd.read_stata(io.BytesIO(blob), convert_categoricals=False, iterator=True, chunksize=chunksize)
                with reader:
                    value_labels = reader.value_labels() if labelled else {}
                    label_names = dict(zip([c.lower() for c in _varlist(reader)], _lbllist(reader))) if labelled else {}
                    pos = 0
                    for chunk in reader:
                        chunk.columns = [c.lower() for c in chunk.columns]
                        frame = pd.DataFrame(index=chunk.index)
                        for c in names:
                            col = chunk[c] if c in chunk.columns else pd.Series([None] * len(chunk), index=chunk.index)
                            lbl = value_labels.get(label_names.get(c, ""), {}) if labelled else {}
                            if lbl and isinstance(kinds[c], T.StringType):
                                frame[c] = [_labelled_text(v, lbl) for v in col.tolist()]
                            elif isinstance(kinds[c], T.StringType):
                                frame[c] = [_plain_text(v) for v in col.tolist()]
                            else:
                                frame[c] = col.astype("float64") if isinstance(kinds[c], T.DoubleType) else col
                        frame["_row_pos"] = range(pos, pos + len(chunk))
                        pos += len(chunk)
                        yield frame

    return members.select("content").mapInPandas(decode, out_schema)


def read_stata_catalog(members: DataFrame) -> DataFrame:
    """Metadata only: each member's column names and question labels, in file order."""

    def catalog(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for archive, member, blob in zip(pdf["archive"], pdf["member"], pdf["content"]):
                with pd.read_stata(io.BytesIO(blob), iterator=True) as reader:
                    labels = reader.variable_labels()
                    for i, c in enumerate(_varlist(reader)):
                        rows.append((archive, member, i, c.lower(), labels.get(c, "")))
            yield pd.DataFrame(rows, columns=["archive", "member", "position", "column_name", "label"])

    return members.mapInPandas(catalog, CATALOG_SCHEMA)


def member_module(member: str) -> str:
    """Module name of a member file (``b5_cov.dta`` -> ``b5_cov``)."""
    return re.sub(r"\.dta$", "", member.rsplit("/", 1)[-1].lower())
