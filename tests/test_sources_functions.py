"""Readers, archives and scalar column functions on small made-up inputs, odd values included."""

from __future__ import annotations

import io
import math
import os
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from growthkit.functions.codes import normalize_id, parse_code, parse_code_below, parse_sex
from growthkit.functions.encode import recode_binary
from growthkit.functions.growth import adjust_for_posture, lms_zscore
from growthkit.sources import archives
from growthkit.sources.modules import SchemaMismatch, read_table
from growthkit.sources.tables import read_csv, write_table


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="growthkit-src-", dir="/tmp")


def test_schema_drift_is_rejected(spark):
    d = _tmp()
    spark.createDataFrame([(1, "x")], "sex string, age_months string").write.parquet(os.path.join(d, "growth_standard.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, d, "growth_standard")


def test_nan_becomes_null(spark):
    d = _tmp()
    spark.createDataFrame([(1, 0, float("nan"), 1.0, 0.1)], "sex int, age_months int, l double, m double, s double").write.parquet(
        os.path.join(d, "growth_standard.parquet")
    )
    assert read_table(spark, d, "growth_standard").first()["l"] is None


def test_identifier_and_code_parsing(spark):
    rows = [("010000101",), ("10000101",), ("10000101.0",), ("9990001123456",), ("12D",), ("",), (None,), ("-5",), ("007.9",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(normalize_id("v")).collect()]
    assert got == ["010000101", "010000101", "010000101", "9990001123456", None, None, None, None, "000000007"]
    codes = [("3:Lives here",), (" 12 ",), ("12D",), ("abc",), ("3.0",), ("51:Lives elsewhere",), (None,)]
    got = [r[0] for r in spark.createDataFrame(codes, "v string").select(parse_code("v")).collect()]
    assert got == [3.0, 12.0, None, None, 3.0, 51.0, None]
    months = [("9:September",), ("98:Don't know",), ("97",), ("0",), ("9.0",)]
    got = [r[0] for r in spark.createDataFrame(months, "v string").select(parse_code_below("v", 98)).collect()]
    assert got == [9, None, 97, 0, 9]
    sexes = [("1:Male",), ("3:Female",), ("1.0",), ("2:Other",), (None,), ("3.9",)]
    got = [r[0] for r in spark.createDataFrame(sexes, "v string").select(parse_sex("v")).collect()]
    assert got == [1, 2, 1, None, None, 2]


def test_recode_binary_rules(spark):
    vals = [(1.0,), (10.0,), (95.0,), (98.0,), (None,), (float("nan"),), (7.0,)]
    df = spark.createDataFrame(vals, "v double")
    water = [r[0] for r in df.select(recode_binary("v", (1, 2, 3, 4, 5, 10), None, (95, 99))).collect()]
    assert water == [1, 1, None, 0, None, None, 0]
    tv = [r[0] for r in df.select(recode_binary("v", (1,), (3,))).collect()]
    assert tv == [1, None, None, None, None, None, None]


def test_posture_and_lms(spark):
    rows = [(80.0, 20, "2:Standing up"), (80.0, 24, "1:Lying down"), (80.0, 23, "lying"), (80.0, None, "2:Standing up"), (80.0, 30, None)]
    got = [r[0] for r in spark.createDataFrame(rows, "h double, a int, p string").select(adjust_for_posture("h", "a", "p")).collect()]
    assert got == pytest.approx([80.7, 79.3, 80.0, 80.0, 80.0])
    std = spark.createDataFrame([(1, 10, 0.5, 75.0, 0.04), (1, 10, 0.5, 75.0, 0.04), (2, 10, 1.0, 74.0, 0.035)],
                                "sex int, age_months int, l double, m double, s double")
    df = spark.createDataFrame([(1, 1, 10, 72.0), (2, 2, 10, 74.0), (3, 1, 61, 90.0), (4, None, 10, 70.0)],
                               "id int, sex int, age int, h double")
    got = {r["id"]: r["z"] for r in lms_zscore(df, std, "h", "age", "sex").collect()}
    assert got[1] == round(((72.0 / 75.0) ** 0.5 - 1) / (0.5 * 0.04), 4)
    assert got[2] == 0.0 and got[3] is None and got[4] is None


def test_csv_overrides_keep_leading_zeros(spark):
    d = _tmp()
    path = os.path.join(d, "t.csv")
    with open(path, "w") as fh:
        fh.write("hhid14,value\n0100001,1.5\n0100002,2\n")
    from pyspark.sql import types as T

    df = read_csv(spark, path, overrides={"hhid14": T.StringType()})
    assert [r["hhid14"] for r in df.orderBy("hhid14").collect()] == ["0100001", "0100002"]
    write_table(df, os.path.join(d, "out"), fmt="csv")
    assert spark.read.option("header", True).csv(os.path.join(d, "out")).count() == 2


def test_stata_archive_round_trip(spark):
    # A made-up module: a labelled answer column, a text column and numbers.
    frame = pd.DataFrame({"src_row": [0.0, 1.0, 2.0], "sex": [1.0, 3.0, float("nan")], "pidlink": ["010000101", "", "7"],
                          "age": [2.0, float("nan"), 4.0]})
    buf = io.BytesIO()
    frame.to_stata(buf, write_index=False, value_labels={"sex": {1: "1:Male", 3: "3:Female"}},
                   variable_labels={"sex": "Child sex", "age": "Age in years"}, version=118)
    d = _tmp()
    with zipfile.ZipFile(os.path.join(d, "b5.zip"), "w") as zf:
        zf.writestr("data/b5_cov.dta", buf.getvalue())
        zf.writestr("data/readme.txt", "not a module")
    members = archives.read_archive(spark, os.path.join(d, "*.zip"), "b5_cov.dta")
    assert members.count() == 1
    schema = "src_row bigint, sex string, pidlink string, age double"
    labelled = {r["src_row"]: r for r in archives.read_stata(members, schema, labelled=True).collect()}
    assert labelled[0]["sex"] == "1:Male" and labelled[1]["sex"] == "3:Female" and labelled[2]["sex"] is None
    assert labelled[1]["pidlink"] is None and labelled[2]["age"] == 4.0
    coded = {r["src_row"]: r for r in archives.read_stata(members, schema, labelled=False).collect()}
    assert coded[0]["sex"] == "1.0"
    cat = {r["column_name"]: r["label"] for r in archives.read_stata_catalog(members).collect()}
    assert cat["sex"] == "Child sex" and cat["age"] == "Age in years"
    with pytest.raises(Exception):
        archives.read_archive(spark, os.path.join(d, "*.zip"), "missing.dta").count()
    assert math.isfinite(labelled[0]["age"])
