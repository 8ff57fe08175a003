"""Reference SQL (DuckDB dialect) for the monitoring, comparison and distribution jobs."""

from __future__ import annotations

from growthkit import presets
from growthkit.plans.profiling_sql import _BASE, CORRELATION_MATRIX_SQL, TOP_LABEL_CORRELATIONS_SQL
from growthkit.plans.modelling_sql import SCORE_COHORT_FEATURES_SQL
from growthkit.plans.requests_sql import SCORE_REQUESTS_BATCH_SQL, VALIDATE_SCORE_REQUESTS_SQL
from growthkit.plans.survey_sql import _ALL, CHILD_COHORT_SQL, MODEL_FEATURES_SQL

_F = presets.FEATURES

HOUSEHOLD_FOLLOW_UP_SQL = f"""
WITH s AS ({SCORE_REQUESTS_BATCH_SQL}),
r AS (SELECT request_id, min(hhid14) AS hhid14, min(received_at) AS arrived FROM score_requests GROUP BY request_id)
SELECT r.hhid14, count(*) AS requests, count(*) FILTER (WHERE s.prediction = 1) AS high_risk, max(s.probability) AS top_probability,
       arg_max(s.request_id, (r.arrived, s.request_id)) AS latest_request_id, arg_max(s.risk_label, (r.arrived, s.request_id)) AS latest_risk_label
FROM s JOIN r USING (request_id) WHERE r.hhid14 IS NOT NULL GROUP BY r.hhid14"""

_SIDES = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x, 1 AS surveyed FROM fs UNION ALL SELECT '{f}', CAST({f} AS DOUBLE), 0 FROM rq WHERE valid" for f in _F)

REQUEST_FEATURE_DRIFT_SQL = f"""
WITH fs AS ({MODEL_FEATURES_SQL}), rq AS ({VALIDATE_SCORE_REQUESTS_SQL}),
sides AS ({_SIDES}),
n AS (SELECT feature, count(x) FILTER (WHERE surveyed = 1) AS survey_rows, count(x) FILTER (WHERE surveyed = 0) AS request_rows,
             avg(x) FILTER (WHERE surveyed = 1) AS survey_mean, avg(x) FILTER (WHERE surveyed = 0) AS request_mean FROM sides GROUP BY feature),
counted AS (SELECT feature, x, count(*) FILTER (WHERE surveyed = 1) AS a, count(*) FILTER (WHERE surveyed = 0) AS b FROM sides WHERE x IS NOT NULL GROUP BY feature, x),
upto AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM counted WINDOW w AS (PARTITION BY feature ORDER BY x))
SELECT n.feature, survey_rows, request_rows, survey_mean, request_mean, max(abs(u.a / nullif(survey_rows, 0) - u.b / nullif(request_rows, 0))) AS distance
FROM n LEFT JOIN upto u ON u.feature = n.feature GROUP BY ALL"""

CALIBRATED_REQUEST_RISK_SQL = f"""
WITH c AS ({SCORE_COHORT_FEATURES_SQL}), s AS ({SCORE_REQUESTS_BATCH_SQL}),
p AS (SELECT round(probability, 4) AS p, count(*) AS n, sum(is_stunted) AS y FROM c WHERE model_name = 'lr_balanced' GROUP BY 1),
k AS (SELECT p, sum(n) OVER (ORDER BY p) AS upto, sum(y) OVER (ORDER BY p) AS ill, n, y FROM p),
spans AS (SELECT a.p AS a, b.p AS b, (b.ill - a.ill + a.y) / (b.upto - a.upto + a.n) AS share FROM k a JOIN k b ON a.p <= b.p),
lows AS (SELECT a, b AS p, min(share) OVER (PARTITION BY a ORDER BY b DESC) AS low FROM spans),
risk AS (SELECT p, max(low) AS risk FROM lows GROUP BY p)
SELECT s.request_id, s.probability, coalesce(r.risk, (SELECT min(risk) FROM risk)) AS calibrated_risk
FROM s ASOF LEFT JOIN risk r ON s.probability >= r.p"""

FEATURE_DISTRIBUTIONS_SQL = _BASE + """,
v AS (SELECT feature, is_stunted, value FROM long WHERE feature <> 'is_stunted' AND value IS NOT NULL),
span AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature HAVING count(DISTINCT value) > 5),
grid AS (SELECT feature, lo, hi, (hi - lo) / 24 AS w, c.is_stunted, b.bin FROM span, (VALUES (0), (1)) c(is_stunted), range(1, 25) b(bin)),
own AS (SELECT feature, is_stunted, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h FROM v GROUP BY ALL)
SELECT g.feature, g.is_stunted, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo,
       count(*) FILTER (WHERE least(1 + floor(24 * (v.value - g.lo) / (g.hi - g.lo)), 24) = g.bin) AS count,
       count(*) FILTER (WHERE least(1 + floor(24 * (v.value - g.lo) / (g.hi - g.lo)), 24) = g.bin) / (o.n * g.w) AS density,
       CASE WHEN o.h > 0 THEN sum(exp(-pow((g.lo + (g.bin - 0.5) * g.w - v.value) / nullif(o.h, 0), 2) / 2)) / (o.n * o.h * sqrt(2 * pi())) END AS curve
FROM grid g LEFT JOIN v USING (feature, is_stunted) LEFT JOIN own o USING (feature, is_stunted)
GROUP BY g.feature, g.is_stunted, g.bin, g.lo, g.w, o.n, o.h"""

LABEL_CORRELATION_HEATMAP_SQL = f"""
WITH top AS ({TOP_LABEL_CORRELATIONS_SQL}), m AS ({CORRELATION_MATRIX_SQL})
SELECT a.rank AS rank_a, b.rank AS rank_b, a.feature AS col_a, b.feature AS col_b, m.r
FROM top a JOIN top b ON b.rank <= a.rank JOIN m ON m.col_a = a.feature AND m.col_b = b.feature"""

_VALUES = " ".join(f"WHEN '{f}' THEN CAST(x.{f} AS DOUBLE)" for f in _F)

ATTRIBUTIONS_AGAINST_TRAINING_SQL = _ALL + f""",
x AS (SELECT min(row_id) AS row_id, {", ".join(_F)}, is_stunted FROM features GROUP BY ALL),
coef AS (SELECT DISTINCT * FROM model_coefficients),
z AS (SELECT c.*, x.row_id, (coalesce(CASE c.feature {_VALUES} END, c.impute_median) - c.center) / c.scale AS value FROM x, coef c),
m AS (SELECT model_name, feature_idx, avg(value) AS mean FROM z GROUP BY ALL),
base AS (SELECT model_name, min(intercept) + sum(coefficient * mean) AS base_value FROM coef JOIN m USING (model_name, feature_idx) GROUP BY model_name)
SELECT z.model_name, z.row_id, z.feature_idx, z.feature, z.value, z.coefficient * (z.value - m.mean) AS phi, base_value
FROM z JOIN m USING (model_name, feature_idx) JOIN base USING (model_name)"""

_LOST = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS x, kept FROM k" for c in presets.ATTRITION_COLUMNS)

ATTRITION_BIAS_SQL = f"""
WITH c AS ({CHILD_COHORT_SQL}), f AS ({MODEL_FEATURES_SQL}),
k AS (SELECT *, child_src_row IN (SELECT row_id FROM f) AS kept FROM c),
v AS ({_LOST}),
s AS (SELECT column_name, count(x) FILTER (WHERE kept) AS kept_values, count(x) FILTER (WHERE NOT kept) AS lost_values,
             avg(x) FILTER (WHERE kept) AS kept_mean, avg(x) FILTER (WHERE NOT kept) AS lost_mean,
             sqrt((var_samp(x) FILTER (WHERE kept) + var_samp(x) FILTER (WHERE NOT kept)) / 2) AS spread FROM v GROUP BY column_name)
SELECT column_name, kept_values, lost_values, kept_mean, lost_mean, CASE WHEN spread > 0 THEN (kept_mean - lost_mean) / spread END AS gap FROM s"""

MODEL_AUC_DIFFERENCES_SQL = """
WITH t AS (SELECT DISTINCT record_id, model_name, label, probability FROM predictions WHERE split = 'test'),
names AS (SELECT DISTINCT model_name FROM t),
b AS (SELECT x.model_name AS model_a, y.model_name AS model_b, record_id, label, x.probability AS pa, y.probability AS pb
      FROM t x JOIN t y USING (record_id, label) WHERE x.model_name < y.model_name),
placed AS (
  SELECT i.model_a, i.model_b, i.record_id, i.label,
         avg(CASE WHEN i.pa = j.pa THEN 0.5 WHEN (i.pa > j.pa) = (i.label = 1) THEN 1 ELSE 0 END) AS va,
         avg(CASE WHEN i.pb = j.pb THEN 0.5 WHEN (i.pb > j.pb) = (i.label = 1) THEN 1 ELSE 0 END) AS vb
  FROM b i JOIN b j ON i.model_a = j.model_a AND i.model_b = j.model_b AND i.label = 1 - j.label GROUP BY ALL),
n AS (SELECT model_a, model_b, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM b GROUP BY ALL),
s AS (SELECT model_a, model_b, avg(va) FILTER (WHERE label = 1) AS auc_a, avg(vb) FILTER (WHERE label = 1) AS auc_b,
             var_samp(va - vb) FILTER (WHERE label = 1) AS p, var_samp(va - vb) FILTER (WHERE label = 0) AS q FROM placed GROUP BY ALL),
d AS (SELECT x.model_name AS model_a, y.model_name AS model_b, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc_a, auc_b,
             auc_a - auc_b AS difference, sqrt(p / positives + q / negatives) AS std_error
      FROM names x JOIN names y ON x.model_name < y.model_name LEFT JOIN n ON n.model_a = x.model_name AND n.model_b = y.model_name
      LEFT JOIN s ON s.model_a = x.model_name AND s.model_b = y.model_name)
SELECT *, difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high FROM d"""
