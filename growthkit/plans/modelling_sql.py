"""Reference SQL (DuckDB dialect) for scoring the feature table with the fixed bundles."""

from __future__ import annotations

from growthkit import presets
from growthkit.plans.survey_sql import _ALL

_F = presets.FEATURES
_CASES = " ".join(f"WHEN '{f}' THEN CAST(x.{f} AS DOUBLE)" for f in _F)

_SCORES = _ALL + f""",
coef AS (SELECT DISTINCT model_name, feature_idx, feature, coefficient, intercept, threshold, impute_median, center, scale
         FROM model_coefficients),
contrib AS (
  SELECT c.model_name, x.row_id, x.is_stunted, c.feature_idx, c.feature, c.intercept, c.threshold,
         c.coefficient * (coalesce(CASE c.feature {_CASES} END, c.impute_median) - c.center) / c.scale AS phi
  FROM features x CROSS JOIN coef c),
scores AS (
  SELECT model_name, row_id, min(is_stunted) AS is_stunted, 1 / (1 + exp(-(min(intercept) + sum(phi)))) AS probability,
         coalesce(min(threshold), 0.5) AS t
  FROM contrib GROUP BY model_name, row_id)"""

SCORE_COHORT_FEATURES_SQL = _SCORES + """
SELECT model_name, row_id, probability, CAST(probability >= t AS INTEGER) AS prediction, is_stunted FROM scores"""

EVALUATE_COHORT_SCORES_SQL = _SCORES + """,
p AS (SELECT *, CAST(probability >= t AS INTEGER) AS prediction FROM scores),
c AS (SELECT model_name, count(*) AS n,
             count(*) FILTER (WHERE is_stunted = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE is_stunted <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE is_stunted = 1 AND prediction <> 1) AS fn, count(*) FILTER (WHERE is_stunted <> 1 AND prediction <> 1) AS tn,
             count(*) FILTER (WHERE is_stunted = 1) AS pos, count(*) FILTER (WHERE is_stunted <> 1) AS neg
      FROM p GROUP BY model_name),
auc AS (SELECT a.model_name, sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0 END) AS pairs
        FROM p a JOIN p b ON a.model_name = b.model_name AND a.is_stunted = 1 AND b.is_stunted <> 1 GROUP BY a.model_name)
SELECT c.model_name, c.n, coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       CASE WHEN pos > 0 AND neg > 0 THEN auc.pairs / (pos * neg) END AS roc_auc
FROM c LEFT JOIN auc USING (model_name)"""

EXPLAIN_COHORT_SCORES_SQL = _SCORES + """,
e AS (SELECT feature_idx, feature, avg(abs(phi)) AS mean_abs_phi, avg(phi) FILTER (WHERE is_stunted = 1) AS mean_phi_stunted,
             avg(phi) FILTER (WHERE is_stunted = 0) AS mean_phi_normal
      FROM contrib WHERE model_name = 'lr_balanced' GROUP BY feature_idx, feature)
SELECT CAST(row_number() OVER (ORDER BY mean_abs_phi DESC NULLS LAST, feature_idx) AS INTEGER) AS rank, feature,
       mean_abs_phi, mean_phi_stunted, mean_phi_normal FROM e"""
