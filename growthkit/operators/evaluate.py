"""Model evaluation over scored tables.

A scored table has one row per (model, split, record) with the true label and
P(class 1). Every function takes grouping columns, so one job evaluates all
models and splits at once. Counts come from map-side partial aggregation;
ranking metrics (ROC AUC, ROC curve) first reduce rows to one per distinct
score, then use bucketed running totals, so a large model/split group is
never sorted in one task. A ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators.ordered import running_totals

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def predicted(prob: str = "probability", threshold: float | Column = 0.5, inclusive: bool = False) -> Column:
    """Predicted class: 1 when P(class 1) is above (or, inclusively, at least) the threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return ((F.col(prob) >= t) if inclusive else (F.col(prob) > t)).cast("int")


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: Column | None = None,
) -> DataFrame:
    """``n, tp, fp, fn, tn`` per group."""
    pred = prediction if prediction is not None else predicted()
    y = F.col(label)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y != 1) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred != 1)).alias("fn"),
        F.count_if((y != 1) & (pred != 1)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of the positive class to confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": ratio(tp + tn, F.col("n")),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        }
    )


def binary_metrics(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: Column | None = None) -> DataFrame:
    """Rows, accuracy, precision, recall and F1 per group."""
    out = with_rates(confusion_counts(scored, by, label, prediction))
    return out.select(*by, "n", "accuracy", "precision", "recall", "f1")


def confusion_matrix(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: Column | None = None) -> DataFrame:
    """Four cells per group, empty ones included, with each cell's share of its true class."""
    c = confusion_counts(scored, by, label, prediction)
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"), F.col(name).alias("count"),
                     ratio(F.col(name), F.col(a) + F.col(b)).alias("share"))
            for t, p, name, a, b in [
                (0, 0, "tn", "tn", "fp"),
                (0, 1, "fp", "tn", "fp"),
                (1, 0, "fn", "fn", "tp"),
                (1, 1, "tp", "fn", "tp"),
            ]
        ]
    )
    return c.select(*by, F.inline(cells))


def classification_report(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: Column | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    c = confusion_counts(scored, by, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    c = c.withColumns(
        {
            "p0": p0, "r0": r0, "f0": ratio(F.lit(2) * tn, F.lit(2) * tn + fn + fp), "s0": (tn + fp).cast("double"),
            "p1": p1, "r1": r1, "f1_": ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn), "s1": (tp + fn).cast("double"),
            "acc": ratio(tp + tn, n),
        }
    )

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1_score"), s.alias("support"))

    P0, R0, F0, S0, P1, R1, F1_, S1, A = (F.col(x) for x in ("p0", "r0", "f0", "s0", "p1", "r1", "f1_", "s1", "acc"))
    total = n.cast("double")
    rows = F.array(
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1_, S1),
        row("accuracy", A, A, A, A),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1_) / 2, total),
        row("weighted avg", ratio(P0 * S0 + P1 * S1, total), ratio(R0 * S0 + R1 * S1, total), ratio(F0 * S0 + F1_ * S1, total), total),
    )
    return c.select(*by, F.inline(rows))


def score_counts(scored: DataFrame, by: Sequence[str], label: str = "label", prob: str = "probability") -> DataFrame:
    """Positives and negatives per distinct score within each group."""
    return scored.groupBy(*by, prob).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str], label: str = "label", prob: str = "probability") -> DataFrame:
    """Exact ROC AUC per group (ties count half); null when a class is absent.

    AUC = sum over distinct scores s of pos(s) * (negatives below s + neg(s) / 2),
    divided by positives * negatives.
    """
    counts = score_counts(scored, by, label, prob)
    ranked = running_totals(counts, by, [prob], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (below + F.col("neg") * F.lit(0.5))).alias("_pairs"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def roc_curve(scored: DataFrame, by: Sequence[str], label: str = "label", prob: str = "probability") -> DataFrame:
    """ROC points from the origin, dropping points inside straight stretches.

    For each distinct score t (descending), fp(t) and tp(t) count rows scored
    at least t. A point is kept when it is the first or last, or when the
    step into it differs from the step out of it.
    """
    counts = score_counts(scored, by, label, prob)
    cum = running_totals(counts, by, [prob], ["neg", "pos"], descending=True, next_cols=["neg", "pos"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    first = (F.col("cum_neg") == F.col("neg")) & (F.col("cum_pos") == F.col("pos"))
    last = F.col("next_neg").isNull()
    turn = (F.col("next_neg") != F.col("neg")) | (F.col("next_pos") != F.col("pos"))
    kept = cum.filter(first | last | turn).withColumn("_one", F.lit(1))
    numbered = running_totals(kept, by, [prob], ["_one"], descending=True, prefix="point_")
    points = numbered.select(
        *by,
        F.col("point__one").cast("int").alias("point"),
        F.col(prob).alias("threshold"),
        F.col("cum_neg").alias("fp"),
        F.col("cum_pos").alias("tp"),
    )
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"))
    curve = points.unionByName(origin).join(F.broadcast(totals), list(by), "left") if by else points.unionByName(origin).crossJoin(totals)
    return curve.select(
        *by,
        "point",
        "threshold",
        ratio(F.col("fp"), F.col("negatives")).alias("fpr"),
        ratio(F.col("tp"), F.col("positives")).alias("tpr"),
    )


def compare_models(scored: DataFrame, model: str = "model_name", label: str = "label", prob: str = "probability") -> DataFrame:
    """One row per model: accuracy, precision, recall, F1 (at p > 0.5) and ROC AUC."""
    metrics = binary_metrics(scored, [model], label)
    auc = roc_auc(scored, [model], label, prob).select(model, F.col("auc").alias("roc_auc"))
    return metrics.join(auc, model, "left").select(model, "accuracy", "precision", "recall", "f1", "roc_auc")


def model_rank(model: str = "model_name") -> Column:
    """Listing order of the model families (unknown names after them)."""
    order = F.create_map(*[x for i, m in enumerate(presets.MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(F.try_element_at(order, F.col(model)), F.lit(len(presets.MODEL_ORDER)))


def select_best_model(comparison: DataFrame, model: str = "model_name") -> DataFrame:
    """The model with the highest F1, then recall, then AUC (null lowest), then listing order."""
    return comparison.orderBy(
        F.col("f1").desc(), F.col("recall").desc(), F.col("roc_auc").desc_nulls_last(), model_rank(model), F.col(model)
    ).limit(1)


def metrics_long(comparison: DataFrame, model: str = "model_name") -> DataFrame:
    """Wide model comparison to one row per (model, metric)."""
    return comparison.unpivot(model, list(METRICS), "metric", "score")


def overfit_gap(scored: DataFrame, model: str = "model_name", split: str = "split", label: str = "label", prob: str = "probability") -> DataFrame:
    """Train, test and train - test value of five metrics per model."""
    metrics = binary_metrics(scored, [model, split], label)
    auc = roc_auc(scored, [model, split], label, prob).select(model, split, F.col("auc").alias("roc_auc"))
    wide = metrics.join(auc, [model, split], "left")
    long = wide.unpivot([model, split], list(METRICS), "metric", "value")
    pivot = long.groupBy(model, "metric").pivot(split, ["train", "test"]).agg(F.first("value"))
    return pivot.select(model, "metric", "train", "test", (F.col("train") - F.col("test")).alias("gap"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[str], label: str = "label", prob: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts and rates at each threshold, predicting 1 when p >= t.

    One pass counts both classes at all thresholds, so tasks send a single row per
    group. Without ``by`` an empty table still gets one row per threshold.
    """
    y, p = F.col(label), F.col(prob)
    both = (("pos", y == 1), ("neg", y != 1))
    hits = [F.count_if(of & (p >= float(t))).alias(f"{name}_{i}") for i, t in enumerate(thresholds) for name, of in both]
    wide = scored.groupBy(*by).agg(*(F.count_if(of & p.isNotNull()).alias(name) for name, of in both), *hits)
    agg = wide.select(*by, F.inline(F.array(*(
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"pos_{i}").alias("tp"), F.col(f"neg_{i}").alias("fp"),
                 (F.col("pos") - F.col(f"pos_{i}")).alias("fn"), (F.col("neg") - F.col(f"neg_{i}")).alias("tn"))
        for i, t in enumerate(thresholds)))))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        *by, "threshold", "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def best_threshold(sweep: DataFrame, allowed: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Row with the highest F1 (lowest threshold on a tie), optionally within an allowed grid."""
    if allowed is not None:
        sweep = sweep.filter(F.col("threshold").isin([float(t) for t in allowed]))
    return _top(sweep, F.col("f1"), by)


def screening_threshold(sweep: DataFrame, weights=presets.SCREENING_WEIGHTS, by: Sequence[str] = ()) -> DataFrame:
    """Row with the highest ``w_recall * recall + w_f1 * F1`` (lowest threshold on a tie)."""
    w_r, w_f = weights
    scored = sweep.withColumn("score", F.lit(w_r) * F.col("recall") + F.lit(w_f) * F.col("f1"))
    return _top(scored, F.col("score"), by).select(*by, "threshold", "precision", "recall", "f1", "score")


def _top(df: DataFrame, metric: Column, by: Sequence[str]) -> DataFrame:
    if not by:
        return df.orderBy(metric.desc(), F.col("threshold").asc()).limit(1)
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(metric.desc(), F.col("threshold").asc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def pick_example(scored: DataFrame, label: str = "label", order_by: str = "record_id") -> DataFrame:
    """The first positive row by ``order_by``, or the first row if none is positive."""
    return scored.orderBy((F.col(label) == 1).desc(), F.col(order_by).asc()).limit(1)
