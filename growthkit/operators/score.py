"""Scoring requests: the input contract, risk labels and nested responses.

Payloads are parsed in the JVM with built-in JSON functions, never in
Python. Nothing here shuffles except the one
aggregation that keeps a request's earliest arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.functions.codes import PLAIN_DECIMAL
from growthkit.sources.bundle import ScoringBundle

MALFORMED = "payload: malformed"


def first_arrival(requests: DataFrame, id_col: str = "request_id", time_col: str = "received_at") -> DataFrame:
    """One row per request id: its earliest arrival (retries repeat the payload).

    Ties on arrival time are broken by payload and source text, so the pick is
    the same however the table is partitioned.
    """
    cols = [c for c in requests.columns if c != id_col]
    tie = [c for c in ("payload", "source") if c in cols]
    order = F.struct(F.col(time_col), *[F.col(c) for c in tie])
    return (
        requests.groupBy(id_col)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
        .select(id_col, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


# Text of a JSON number token as the parser renders it (sign, digits, fraction, exponent).
NUMBER_TOKEN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def enforce_contract(requests: DataFrame, features: Sequence[str] = presets.FEATURES, payload: str = "payload") -> DataFrame:
    """Typed feature columns, ``errors`` and ``valid`` for each request payload.

    A field is good when present, not null, and a JSON number or a string
    holding a plain decimal number; fields other than the two fractional ones
    must be whole. Extra fields are ignored. A payload that is not one strict
    JSON object gets the single error ``payload: malformed``.

    The payload is parsed once into a map from each top-level key to its
    value's text (numbers as number text, strings without quotes). Text that
    is a plain decimal number is good either way; other number-looking text
    (a sign or an exponent) is good only when the payload did not quote it.
    The parser stops after the first value, so the text must also parse inside a
    list and inside an object, which only a single whole value does.
    Each step is its own projection over an array with one place per feature;
    written out feature by feature, the steps would compile to methods too long
    for the JVM to optimise. Functions over arrays use only their own arguments,
    since a column from outside would be derived again for each place. The
    expressions are SQL text so that building the plan costs one call per column.
    """
    keep = [f"`{c}`" for c in requests.columns]
    p = f"`{payload}`"
    plain, token, opening = _sql_text(PLAIN_DECIMAL), _sql_text(NUMBER_TOKEN), _sql_text(r"^[ \t\r\n]*\{")
    df = requests.selectExpr(
        *keep,
        f"from_json({p}, 'map<string,string>') AS _m",
        f"coalesce({p} RLIKE {opening} AND try_parse_json('[' || {p} || ']') IS NOT NULL AND try_parse_json('{{\"_\":' || {p} || '}}') IS NOT NULL, false) AS _is_obj",
    )
    texts = ", ".join(f"element_at(_m, '{f}')" for f in features)
    df = df.selectExpr(*keep, "_is_obj", f"array({texts}) AS _texts")
    quoted = ", ".join(f"schema_of_variant(try_variant_get(try_parse_json({p}), '$.{f}', 'variant')) = 'STRING'" for f in features)
    df = df.selectExpr(
        *keep, "_is_obj", "_texts",
        f"CASE WHEN exists(_texts, t -> NOT t RLIKE {plain} AND t RLIKE {token}) THEN array({quoted}) ELSE array() END AS _quoted",
    )
    number = f"(t, quoted) -> CASE WHEN t RLIKE {plain} OR (t RLIKE {token} AND NOT quoted) THEN try_cast(t AS double) END"
    fractional = ", ".join(str(f in presets.FRACTIONAL_FEATURES) for f in features)
    good = "(x, fractional) -> CASE WHEN NOT isnan(x) AND (fractional OR x = rint(x)) THEN x END"
    # Filters on the result would derive all steps again for every feature, but they stop at an inlined struct.
    df = df.selectExpr(*keep, f"inline(array(struct(_is_obj, _texts, zip_with(zip_with(_texts, _quoted, {number}), array({fractional}), {good}) AS _good)))")
    errors = ", ".join(
        f"CASE WHEN _texts[{i}] IS NULL THEN '{f}: missing' WHEN _good[{i}] IS NULL THEN '{f}: invalid' END" for i, f in enumerate(features)
    )
    return df.selectExpr(
        *keep,
        f"CASE WHEN _is_obj THEN filter(array({errors}), e -> e IS NOT NULL) ELSE array('{MALFORMED}') END AS errors",
        *[f"CASE WHEN _is_obj THEN _good[{i}] END AS `{f}`" for i, f in enumerate(features)],
    ).selectExpr("*", "size(errors) = 0 AS valid")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Earliest arrival of each request, checked against the input contract.

    Every arrival is checked first and the earliest is kept afterwards (a
    retry repeats its payload), so filtering on ``valid`` stops at the
    aggregation instead of re-deriving the checks below it.
    """
    checked = enforce_contract(requests)
    first = first_arrival(checked)
    return first.select(
        "request_id",
        F.col("received_at").cast("timestamp").alias("received_at"),
        "valid",
        "errors",
        *[F.col(f).cast("double").alias(f) for f in presets.FEATURES],
        "source",
        F.col("sent_at").cast("timestamp").alias("sent_at"),
    )


def risk_label(prediction: Column | str) -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1, F.lit(presets.RISK_LABELS[1])).otherwise(F.lit(presets.RISK_LABELS[0]))


def score_batch(valid: DataFrame, bundle: ScoringBundle) -> DataFrame:
    """Prediction, risk label, rounded probability and threshold, model version."""
    scored = bundle.score(valid)
    return scored.select(
        "request_id",
        "prediction",
        risk_label("prediction").alias("risk_label"),
        F.round("probability", 4).alias("probability"),
        F.round(F.lit(bundle.decision_threshold), 4).alias("threshold"),
        F.lit(bundle.model_version).alias("model_version"),
    )


def ranked_attributions(attrs: Column) -> Column:
    """Attributions sorted by absolute value, largest first, ties in feature order.

    Sorting structs led by ``(-|phi|, feature_idx)`` uses Spark's natural
    ordering, so no comparator lambda runs per row.
    """
    keyed = F.transform(
        attrs,
        lambda a: F.struct(
            (-F.abs(a["phi"])).alias("_key"),
            a["feature_idx"].alias("feature_idx"),
            a["feature"].alias("feature"),
            a["value"].alias("value"),
            a["phi"].alias("phi"),
        ),
    )
    return F.sort_array(keyed)


def top_factors(ranked: Column, n: int = 5) -> Column:
    """The first ``n`` of an already ranked attribution array, with direction and message.

    ``ranked`` should be a column reference (see :func:`ranked_attributions`),
    so the sort runs once per row.
    """
    factors = []
    for i in range(n):
        x = F.element_at(ranked, i + 1)
        impact = F.when(x["phi"] > 0, F.lit("increase_risk")).otherwise(F.lit("decrease_risk"))
        message = F.concat(x["feature"], F.lit(presets.FACTOR_MESSAGE_JOIN), F.regexp_replace(impact, "_", " "))
        factors.append(
            F.struct(
                F.lit(i + 1).alias("rank"),
                x["feature"].alias("feature"),
                impact.alias("impact"),
                x["value"].alias("value"),
                message.alias("message"),
            )
        )
    return F.filter(F.array(*factors), lambda f: f["feature"].isNotNull())


def waterfall(df: DataFrame, ranked: str, base: str, n_features: int, key: str = "request_id", shown: int = 11) -> DataFrame:
    """Waterfall steps from the base value to the margin, one row per (key, step).

    ``ranked`` is the attribution array ordered by absolute value (ties by
    feature order). The first ``shown`` are kept; the rest fold into step 1;
    the kept ones follow from the smallest (step 2) to the largest (last
    step). Each step starts where the previous ended. All steps are chained
    within the row, before it is exploded.
    """
    shown = min(shown, n_features)
    rest = list(range(shown + 1, n_features + 1))
    folded = F.lit(0.0)
    for k in rest:
        folded = folded + F.element_at(F.col(ranked), k)["phi"]
    steps = [F.struct(F.lit(f"{len(rest)} other features").alias("label"), folded.alias("phi"))]
    for k in range(shown, 0, -1):
        x = F.element_at(F.col(ranked), k)
        steps.append(F.struct(x["feature"].alias("label"), x["phi"].alias("phi")))
    totals = F.aggregate("_steps", F.array().cast("array<double>"), lambda a, s: F.array_append(a, F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0.0)) + s["phi"]))
    held = df.select(key, base, F.array(*steps).alias("_steps")).withColumn("_totals", totals)
    long = held.select(key, base, F.posexplode(F.arrays_zip("_steps", "_totals")).alias("_pos", "_s"))
    end = F.col(base) + F.col("_s._totals")
    return long.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("step"),
        F.col("_s._steps.label").alias("label"),
        F.col("_s._steps.phi").alias("phi"),
        (end - F.col("_s._steps.phi")).alias("start_value"),
        end.alias("end_value"),
    )


def response_json(prediction: str, risk: str, prob: str, threshold: str, version: str, factors: str) -> Column:
    """The nested response document, every field present (nulls written as null)."""
    explanation = F.struct(
        F.lit(presets.EXPLANATION_METHOD).alias("method"),
        F.transform(
            F.col(factors),
            lambda x: F.struct(x["feature"].alias("feature"), x["impact"].alias("impact"), x["value"].alias("value"), x["message"].alias("message")),
        ).alias("top_factors"),
    )
    doc = F.struct(
        F.col(prediction).alias("prediction"),
        F.col(risk).alias("risk_label"),
        F.col(prob).alias("probability"),
        F.col(threshold).alias("threshold"),
        F.col(version).alias("model_version"),
        explanation.alias("explanation"),
        F.array().cast("array<string>").alias("recommendations"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})
