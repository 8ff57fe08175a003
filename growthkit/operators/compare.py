"""Compare two groups of rows, or two models on the same rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.operators.ordered import running_totals
from growthkit.operators.profile import long_values
from growthkit.session import stage_dir, write_and_reload


def distribution_distance(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: values and means on both sides, and the largest gap between the two cumulative shares.

    Values are counted first and the counts stored, so all rows are read once and the
    rest passes over distinct values.
    """
    both = long_values(a, cols).withColumn("in_a", F.lit(1)).unionByName(long_values(b, cols).withColumn("in_a", F.lit(0))).where("value is not null")
    counted = both.groupBy("feature", "value").agg(F.sum("in_a").alias("a"), F.sum(1 - F.col("in_a")).alias("b"))
    counts = write_and_reload(counted, stage_dir(a.sparkSession, "value_counts", uuid.uuid4().hex))
    sides = counts.groupBy("feature").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
        *(F.try_divide(F.sum(F.when(F.col(s) > 0, F.col("value") * F.col(s))), F.sum(s)).alias(f"mean_{s}") for s in "ab"))
    # One row per column.
    shares = running_totals(counts, ["feature"], ["value"], ["a", "b"]).join(F.broadcast(sides.select("feature", "n_a", "n_b")), "feature")
    gaps = shares.groupBy("feature").agg(F.max(F.abs(F.try_divide("cum_a", "n_a") - F.try_divide("cum_b", "n_b"))).alias("distance"))
    names = a.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(sides, "feature", "left").join(gaps, "feature", "left").fillna(0, ["n_a", "n_b"])


def group_gaps(df: DataFrame, kept: str, cols: Sequence[str]) -> DataFrame:
    """Per column: values and means of kept and lost rows, and their gap in pooled standard deviations.

    ``kept`` names a boolean column. All columns are summarised in one pass.
    """
    aggs = []
    for c in cols:
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        for side, rows in (("kept", F.col(kept)), ("lost", ~F.col(kept))):
            own = F.when(rows, value)
            aggs += [F.count(own).alias(f"{c}|{side}|n"), F.avg(own).alias(f"{c}|{side}|mean"), F.var_samp(own).alias(f"{c}|{side}|var")]
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("column_name"), *(F.col(f"{c}|{side}|{s}").alias(f"{side}_{s}") for side in ("kept", "lost") for s in ("n", "mean", "var"))) for c in cols))))
    spread = F.sqrt((F.col("kept_var") + F.col("lost_var")) / 2)
    return long.select("column_name", F.col("kept_n").alias("kept_values"), F.col("lost_n").alias("lost_values"), "kept_mean", "lost_mean",
                       F.when(spread > 0, (F.col("kept_mean") - F.col("lost_mean")) / spread).alias("gap"))


def auc_differences(scored: DataFrame) -> DataFrame:
    """For every pair of models, both AUCs on the records that both scored, with a confidence interval of the difference.

    ``scored`` has ``record_id``, ``model_name``, ``label`` and ``probability``, one row per record and
    model. A record's placing under a model is the share of the other class that it is
    ranked rightly against; the variances of the differences in placing give the
    standard error. Placings come from running totals over distinct probabilities.
    """
    names = sorted(r[0] for r in scored.select("model_name").distinct().collect())
    pairs = scored.sparkSession.createDataFrame([(a, b) for a in names for b in names if a < b], "model_a string, model_b string")
    a = scored.select("record_id", "label", F.col("model_name").alias("model_a"), F.col("probability").alias("p_a"))
    b = scored.select("record_id", "label", F.col("model_name").alias("model_b"), F.col("probability").alias("p_b"))
    both = a.join(b, ["record_id", "label"]).where("model_a < model_b")

    sides = F.explode(F.array(F.struct(F.lit("a").alias("side"), F.col("p_a").alias("p")), F.struct(F.lit("b").alias("side"), F.col("p_b").alias("p"))))
    counts = both.select("model_a", "model_b", "label", sides.alias("of")).groupBy("model_a", "model_b", "of.side", "of.p").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    sizes = both.groupBy("model_a", "model_b").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    ranked = running_totals(counts, ["model_a", "model_b", "side"], ["p"], ["pos", "neg"]).join(F.broadcast(sizes), ["model_a", "model_b"])
    placed = ranked.select("model_a", "model_b", "side", "p",
                           F.try_divide(F.col("cum_neg") - F.col("neg") / 2, "negatives").alias("if_pos"),
                           F.try_divide(F.col("positives") - F.col("cum_pos") + F.col("pos") / 2, "positives").alias("if_neg"))
    for side in "ab":
        own = placed.where(F.col("side") == side).select("model_a", "model_b", F.col("p").alias(f"p_{side}"), F.struct("if_pos", "if_neg").alias(f"place_{side}"))
        both = both.join(own, ["model_a", "model_b", f"p_{side}"])
    place = {s: F.when(F.col("label") == 1, F.col(f"place_{s}.if_pos")).when(F.col("label") == 0, F.col(f"place_{s}.if_neg")) for s in "ab"}
    apart = place["a"] - place["b"]
    found = both.groupBy("model_a", "model_b").agg(
        *(F.avg(F.when(F.col("label") == 1, place[s])).alias(f"auc_{s}") for s in "ab"),
        F.var_samp(F.when(F.col("label") == 1, apart)).alias("var_pos"), F.var_samp(F.when(F.col("label") == 0, apart)).alias("var_neg"))
    out = pairs.join(sizes, ["model_a", "model_b"], "left").join(found, ["model_a", "model_b"], "left").fillna(0, ["positives", "negatives"])
    out = out.withColumn("difference", F.col("auc_a") - F.col("auc_b")).withColumn("std_error", F.sqrt(F.col("var_pos") / F.col("positives") + F.col("var_neg") / F.col("negatives")))
    return out.select("model_a", "model_b", "positives", "negatives", "auc_a", "auc_b", "difference", "std_error",
                      (F.col("difference") - 1.96 * F.col("std_error")).alias("low"), (F.col("difference") + 1.96 * F.col("std_error")).alias("high"))
