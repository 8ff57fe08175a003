"""Delimited-text input and table output for stage and report tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, overrides: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """CSV with a header. With a schema, types are fixed up front; ``overrides`` replace single column types.

    Overrides are applied to the schema before the read (so identifiers such as
    ``"0012345"`` stay text and keep their leading zeros); without a schema the
    types are inferred first and the overridden columns re-read as declared.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in inferred.fields])
    if overrides:
        schema = T.StructType([T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in schema.fields])
    return reader.schema(schema).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a table as Parquet (default) or CSV with a header; an existing path is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
