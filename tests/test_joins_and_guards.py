"""Joins with missing keys, filters that reach the files, and counts taken while writing."""

import pytest
from pyspark.sql import functions as F

from growthkit.operators.evaluate import threshold_sweep
from growthkit.operators.link import JoinFanOut, check_same_count, spread_nulls
from growthkit.plans.cohort import young_children
from growthkit.session import write_and_measure
from growthkit.sources.modules import Modules


def test_rows_without_a_key_spread_over_tasks_and_match_nothing(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.format_string("%09d", "id")).alias("key"))
    keyed = rows.withColumn("key", spread_nulls(F.col("key"), F.col("id")))
    lookup = spark.createDataFrame([("000000004", 1), ("000000005", 2)], "of string, found int")
    joined = keyed.join(lookup, F.col("key") == F.col("of"), "left")
    assert [(r.id, r.found) for r in joined.where("found is not null").collect()] == [(4, 1)] and joined.count() == 4000
    dealt = keyed.repartition(8, "key").groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) == 8 and max(r["count"] for r in dealt) < 1000


def test_the_age_filter_reaches_the_files(spark, sf0001, capsys):
    young_children(Modules(spark, sf0001)).select("age").explain("formatted")
    assert "GreaterThanOrEqual(age" in capsys.readouterr().out


@pytest.mark.parametrize("n", [0, 1000])
def test_counts_are_taken_while_writing(spark, tmp_path, n):
    table = spark.range(n).repartition(4, "id")
    written, seen = write_and_measure(table, str(tmp_path / "t"), rows=F.count(F.lit(1)), even=F.count_if(F.col("id") % 2 == 0))
    assert seen == {"rows": n, "even": n // 2} and written.count() == n
    with pytest.raises(JoinFanOut):
        check_same_count(n + 1, seen["rows"], "table")


def test_the_sweep_leaves_out_unscored_rows(spark):
    scored = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.2), (0, None), (None, 0.9)], "label int, probability double")
    found = {r.threshold: (r.tp, r.fp, r.fn, r.tn) for r in threshold_sweep(scored, ["0.50", "0.60"]).collect()}
    assert found == {0.5: (1, 1, 1, 0), 0.6: (0, 0, 2, 1)}
    assert [(r.tp, r.tn, r.f1) for r in threshold_sweep(scored.limit(0), ["0.50"]).collect()] == [(0, 0, 0.0)]
