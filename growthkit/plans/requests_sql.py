"""Reference SQL (DuckDB dialect) for the scoring-request jobs.

The input contract is restated with DuckDB's own JSON functions, which report
each value's JSON type, and scoring with a join to the coefficient table.
"""

from __future__ import annotations

from growthkit import presets

_F = presets.FEATURES


def _field(f: str) -> str:
    t = f"json_type(js, '$.{f}')"
    s = f"json_extract_string(js, '$.{f}')"
    value = (
        f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END"
    )
    whole = "" if f in presets.FRACTIONAL_FEATURES else f" AND ({value}) = floor({value})"
    good = f"(({value}) IS NOT NULL{whole})"
    error = f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN '{f}: missing' WHEN NOT {good} THEN '{f}: invalid' END"
    return value, good, error


def _checked() -> str:
    values, errors = [], []
    for f in _F:
        v, g, e = _field(f)
        values.append(f"CASE WHEN is_obj AND {g} THEN {v} END AS {f}")
        errors.append(e)
    errs = ", ".join(errors)
    return f"""
firsts AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, payload, source) = 1),
valid_json AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS js FROM firsts),
objs AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_obj FROM valid_json),
checked AS (
  SELECT request_id, received_at, sent_at, source,
         CASE WHEN is_obj THEN list_filter([{errs}], lambda e: e IS NOT NULL) ELSE ['{'payload: malformed'}'] END AS errors,
         {", ".join(values)}
  FROM objs),
validated AS (SELECT *, len(errors) = 0 AS valid FROM checked),
valid AS (SELECT * FROM validated WHERE valid)"""


_BUNDLE = """
coef AS (SELECT DISTINCT model_name, model_version, feature_idx, feature, coefficient, intercept, threshold,
                impute_median, center, scale FROM model_coefficients),
lr AS (SELECT * FROM coef WHERE model_name = 'lr_balanced')"""


def _long(model_filter: str = "lr") -> str:
    cases = " ".join(f"WHEN '{f}' THEN v.{f}" for f in _F)
    return f"""
attrs AS (
  SELECT v.request_id, c.model_name, c.feature_idx, c.feature, c.intercept, c.threshold, c.model_version,
         (coalesce(CASE c.feature {cases} END, c.impute_median) - c.center) / c.scale AS value,
         c.coefficient * (coalesce(CASE c.feature {cases} END, c.impute_median) - c.center) / c.scale AS phi
  FROM valid v CROSS JOIN {model_filter} c),
margins AS (
  SELECT request_id, model_name, min(intercept) + sum(phi) AS margin, min(threshold) AS threshold,
         min(model_version) AS model_version
  FROM attrs GROUP BY request_id, model_name),
probs AS (
  SELECT *, 1 / (1 + exp(-margin)) AS p, coalesce(threshold, 0.5) AS t FROM margins)"""


_BASE = "WITH " + ",".join([_checked(), _BUNDLE, _long()])

VALIDATE_SCORE_REQUESTS_SQL = "WITH " + _checked() + f"""
SELECT request_id, CAST(received_at AS TIMESTAMP) AS received_at, valid, errors, {", ".join(_F)} FROM validated"""

REQUEST_VALIDATION_SUMMARY_SQL = "WITH " + _checked() + """
SELECT source, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE errors = ['payload: malformed']) AS malformed
FROM validated GROUP BY source"""

SCORE_REQUESTS_BATCH_SQL = _BASE + """
SELECT request_id, CAST(p >= t AS INTEGER) AS prediction, CASE WHEN p >= t THEN 'high_risk' ELSE 'low_risk' END AS risk_label,
       round(p, 4) AS probability, round(t, 4) AS threshold, model_version
FROM probs"""

LINEAR_ATTRIBUTIONS_SQL = _BASE + """
SELECT request_id, feature_idx, feature, value, phi, intercept AS base_value FROM attrs"""

_RANKED = """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY abs(phi) DESC, feature_idx) AS r FROM attrs)"""

TOP_RISK_FACTORS_SQL = _BASE + _RANKED + """
SELECT request_id, CAST(r AS INTEGER) AS rank, feature,
       CASE WHEN phi > 0 THEN 'increase_risk' ELSE 'decrease_risk' END AS impact, value,
       feature || ' berkontribusi terhadap ' || CASE WHEN phi > 0 THEN 'increase risk' ELSE 'decrease risk' END AS message
FROM ranked WHERE r <= 5"""

_IMPORTANCE = """,
imp AS (SELECT feature_idx, feature, avg(abs(phi)) AS mean_abs_phi FROM attrs GROUP BY feature_idx, feature),
imp_ranked AS (SELECT *, row_number() OVER (ORDER BY mean_abs_phi DESC, feature_idx) AS rank FROM imp)"""

GLOBAL_FEATURE_IMPORTANCE_SQL = _BASE + _IMPORTANCE + """
SELECT CAST(rank AS INTEGER) AS rank, feature, mean_abs_phi, rank <= 5 AS is_top5 FROM imp_ranked"""

ATTRIBUTION_WATERFALL_SQL = _BASE + _RANKED + """,
steps AS (
  SELECT request_id, CASE WHEN r > 11 THEN 1 ELSE 13 - r END AS step,
         CASE WHEN r > 11 THEN '7 other features' ELSE feature END AS label, phi, intercept FROM ranked),
folded AS (SELECT request_id, step, min(label) AS label, sum(phi) AS phi, min(intercept) AS base FROM steps GROUP BY 1, 2)
SELECT request_id, CAST(step AS INTEGER) AS step, label, phi,
       base + sum(phi) OVER w - phi AS start_value, base + sum(phi) OVER w AS end_value
FROM folded WINDOW w AS (PARTITION BY request_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ATTRIBUTION_SUMMARY_SQL = _BASE + _IMPORTANCE + """
SELECT a.request_id, a.feature, CAST(i.rank AS INTEGER) AS rank, a.value, a.phi
FROM attrs a JOIN imp_ranked i ON i.feature = a.feature WHERE i.rank <= 15"""

PREDICTION_RESPONSES_SQL = _BASE + _RANKED + """,
factors AS (
  SELECT request_id, list({'feature': feature, 'impact': CASE WHEN phi > 0 THEN 'increase_risk' ELSE 'decrease_risk' END,
         'value': value, 'message': feature || ' berkontribusi terhadap ' ||
         CASE WHEN phi > 0 THEN 'increase risk' ELSE 'decrease risk' END} ORDER BY r) AS top_factors
  FROM ranked WHERE r <= 5 GROUP BY request_id)
SELECT p.request_id, CAST(to_json({'prediction': CAST(p.p >= p.t AS INTEGER),
       'risk_label': CASE WHEN p.p >= p.t THEN 'high_risk' ELSE 'low_risk' END,
       'probability': round(p.p, 4), 'threshold': round(p.t, 4), 'model_version': p.model_version,
       'explanation': {'method': 'SHAP', 'top_factors': f.top_factors}, 'recommendations': []::VARCHAR[]}) AS VARCHAR) AS response
FROM probs p JOIN factors f USING (request_id)"""

EXPLANATION_COVERAGE_CHECK_SQL = _BASE + _IMPORTANCE + """,
m AS (SELECT (SELECT count(*) FROM valid) AS v, (SELECT count(DISTINCT request_id) FROM attrs) AS r,
             (SELECT count(DISTINCT feature) FROM attrs) AS f,
             (SELECT count(*) FROM imp_ranked WHERE rank <= 5) AS t)
SELECT 'explainability' AS area, 'attribution_shape' AS "check",
       CASE WHEN r = v AND f = 18 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(r AS VARCHAR) || ' x ' || CAST(f AS VARCHAR) AS value, CAST(v AS VARCHAR) || ' x 18' AS expected FROM m
UNION ALL SELECT 'explainability', 'local_explanations', CASE WHEN r = v AND v > 0 THEN 'PASS' ELSE 'FAIL' END,
       CAST(r AS VARCHAR), CAST(v AS VARCHAR) FROM m
UNION ALL SELECT 'explainability', 'top5_features', CASE WHEN t = 5 THEN 'PASS' ELSE 'FAIL' END, CAST(t AS VARCHAR), '5' FROM m"""

MODEL_BUNDLE_ROUNDTRIP_SQL = "WITH " + ",".join([_checked(), _BUNDLE, _long("coef")]) + """
SELECT model_name, request_id, p AS probability, CAST(p >= t AS INTEGER) AS prediction FROM probs"""
