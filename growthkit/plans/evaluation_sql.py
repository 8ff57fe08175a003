"""Reference SQL (DuckDB dialect) for the evaluation jobs over ``predictions``."""

from __future__ import annotations

_COUNTS = """
counts AS (
  SELECT model_name, split, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
         count(*) FILTER (WHERE label <> 1 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5) AS fn,
         count(*) FILTER (WHERE label <> 1 AND NOT probability > 0.5) AS tn
  FROM predictions GROUP BY model_name, split)"""


def _r(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0)"


_RATES = f"""
rates AS (
  SELECT *, {_r('tp + tn', 'n')} AS accuracy, {_r('tp', 'tp + fp')} AS precision,
         {_r('tp', 'tp + fn')} AS recall, {_r('2 * tp', '2 * tp + fp + fn')} AS f1
  FROM counts)"""

# AUC by brute force over all (positive, negative) pairs of a group.
_AUC = """
auc AS (
  SELECT g.model_name, g.split, g.positives, g.negatives,
         CASE WHEN g.positives > 0 AND g.negatives > 0 THEN
           (SELECT sum(CASE WHEN p.probability > q.probability THEN 1.0 WHEN p.probability = q.probability THEN 0.5 ELSE 0 END)
            FROM predictions p JOIN predictions q ON p.model_name = q.model_name AND p.split = q.split
            WHERE p.label = 1 AND q.label <> 1 AND p.model_name = g.model_name AND p.split = g.split)
           / (g.positives * g.negatives) END AS auc
  FROM (SELECT model_name, split, count(*) FILTER (WHERE label = 1) AS positives,
               count(*) FILTER (WHERE label <> 1) AS negatives FROM predictions GROUP BY 1, 2) g)"""

BINARY_METRICS_SQL = f"WITH {_COUNTS}, {_RATES} SELECT model_name, split, n, accuracy, precision, recall, f1 FROM rates"

CONFUSION_MATRIX_SQL = f"""WITH {_COUNTS},
cells AS (
  SELECT model_name, split, 0 AS true_class, 0 AS predicted_class, tn AS count, {_r('tn', 'tn + fp')} AS share FROM counts
  UNION ALL SELECT model_name, split, 0, 1, fp, {_r('fp', 'tn + fp')} FROM counts
  UNION ALL SELECT model_name, split, 1, 0, fn, {_r('fn', 'fn + tp')} FROM counts
  UNION ALL SELECT model_name, split, 1, 1, tp, {_r('tp', 'fn + tp')} FROM counts)
SELECT * FROM cells"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_COUNTS},
cls AS (
  SELECT model_name, split, n,
    {_r('tn', 'tn + fn')} AS p0, {_r('tn', 'tn + fp')} AS r0, {_r('2 * tn', '2 * tn + fn + fp')} AS f0, CAST(tn + fp AS DOUBLE) AS s0,
    {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1, {_r('2 * tp', '2 * tp + fp + fn')} AS f1, CAST(tp + fn AS DOUBLE) AS s1,
    {_r('tp + tn', 'n')} AS acc
  FROM counts)
SELECT model_name, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM cls
UNION ALL SELECT model_name, split, '1', p1, r1, f1, s1 FROM cls
UNION ALL SELECT model_name, split, 'accuracy', acc, acc, acc, acc FROM cls
UNION ALL SELECT model_name, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS DOUBLE) FROM cls
UNION ALL SELECT model_name, split, 'weighted avg', {_r('p0 * s0 + p1 * s1', 'n')}, {_r('r0 * s0 + r1 * s1', 'n')},
                 {_r('f0 * s0 + f1 * s1', 'n')}, CAST(n AS DOUBLE) FROM cls"""

ROC_AUC_SQL = f"WITH {_AUC} SELECT model_name, split, positives, negatives, auc FROM auc"

ROC_CURVE_SQL = """
WITH dist AS (
  SELECT model_name, split, probability AS t,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions GROUP BY 1, 2, 3),
seq AS (
  SELECT *, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp,
         lag(t) OVER (PARTITION BY model_name, split ORDER BY t DESC) AS prev_t,
         lead(neg) OVER (PARTITION BY model_name, split ORDER BY t DESC) AS next_neg,
         lead(pos) OVER (PARTITION BY model_name, split ORDER BY t DESC) AS next_pos
  FROM dist
  WINDOW w AS (PARTITION BY model_name, split ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (
  SELECT * FROM seq WHERE prev_t IS NULL OR next_neg IS NULL OR next_neg <> neg OR next_pos <> pos),
totals AS (SELECT model_name, split, sum(pos) AS positives, sum(neg) AS negatives FROM dist GROUP BY 1, 2),
points AS (
  SELECT model_name, split, CAST(row_number() OVER (PARTITION BY model_name, split ORDER BY t DESC) AS INTEGER) AS point,
         t AS threshold, fp, tp FROM kept
  UNION ALL SELECT model_name, split, 0, NULL, 0, 0 FROM totals)
SELECT p.model_name, p.split, p.point, p.threshold,
       coalesce(CAST(p.fp AS DOUBLE) / nullif(t.negatives, 0), 0.0) AS fpr,
       coalesce(CAST(p.tp AS DOUBLE) / nullif(t.positives, 0), 0.0) AS tpr
FROM points p JOIN totals t USING (model_name, split)"""

_TEST_COUNTS = _COUNTS.replace("FROM predictions GROUP BY model_name, split", "FROM predictions WHERE split = 'test' GROUP BY model_name, split")
_TEST_AUC = _AUC.replace("FROM predictions GROUP BY 1, 2) g", "FROM predictions WHERE split = 'test' GROUP BY 1, 2) g")

COMPARE_MODELS_SQL = f"""WITH {_TEST_COUNTS}, {_RATES}, {_TEST_AUC}
SELECT r.model_name, r.accuracy, r.precision, r.recall, r.f1, a.auc AS roc_auc
FROM rates r JOIN auc a ON a.model_name = r.model_name AND a.split = r.split"""

SELECT_BEST_MODEL_SQL = f"""WITH cmp AS ({COMPARE_MODELS_SQL})
SELECT * FROM cmp ORDER BY f1 DESC, recall DESC, roc_auc DESC NULLS LAST,
  CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 WHEN 'boosted_trees' THEN 2 ELSE 3 END,
  model_name LIMIT 1"""

METRICS_LONG_SQL = f"""WITH cmp AS ({COMPARE_MODELS_SQL})
SELECT model_name, 'accuracy' AS metric, accuracy AS score FROM cmp
UNION ALL SELECT model_name, 'precision', precision FROM cmp
UNION ALL SELECT model_name, 'recall', recall FROM cmp
UNION ALL SELECT model_name, 'f1', f1 FROM cmp
UNION ALL SELECT model_name, 'roc_auc', roc_auc FROM cmp"""

OVERFIT_GAP_SQL = f"""WITH {_COUNTS}, {_RATES}, {_AUC},
wide AS (SELECT r.model_name, r.split, r.accuracy, r.precision, r.recall, r.f1, a.auc AS roc_auc
         FROM rates r JOIN auc a ON a.model_name = r.model_name AND a.split = r.split),
long AS (
  SELECT model_name, split, 'accuracy' AS metric, accuracy AS v FROM wide
  UNION ALL SELECT model_name, split, 'precision', precision FROM wide
  UNION ALL SELECT model_name, split, 'recall', recall FROM wide
  UNION ALL SELECT model_name, split, 'f1', f1 FROM wide
  UNION ALL SELECT model_name, split, 'roc_auc', roc_auc FROM wide)
SELECT model_name, metric, max(v) FILTER (WHERE split = 'train') AS train, max(v) FILTER (WHERE split = 'test') AS test,
       max(v) FILTER (WHERE split = 'train') - max(v) FILTER (WHERE split = 'test') AS gap
FROM long GROUP BY model_name, metric"""

THRESHOLD_SWEEP_SQL = f"""
WITH grid AS (SELECT CAST(x AS DOUBLE) AS threshold FROM (VALUES ('0.20'), ('0.25'), ('0.30'), ('0.35'), ('0.40'), ('0.45'),
       ('0.50'), ('0.55'), ('0.60'), ('0.65'), ('0.70'), ('0.75'), ('0.80')) v(x)),
lr AS (SELECT * FROM predictions WHERE model_name = 'logistic_regression' AND split = 'test'),
c AS (
  SELECT g.threshold,
    count(l.label) FILTER (WHERE l.label = 1 AND l.probability >= g.threshold) AS tp,
    count(l.label) FILTER (WHERE l.label <> 1 AND l.probability >= g.threshold) AS fp,
    count(l.label) FILTER (WHERE l.label = 1 AND l.probability < g.threshold) AS fn,
    count(l.label) FILTER (WHERE l.label <> 1 AND l.probability < g.threshold) AS tn
  FROM grid g LEFT JOIN lr l ON TRUE GROUP BY g.threshold)
SELECT threshold, tp, fp, fn, tn, {_r('tp', 'tp + fp')} AS precision, {_r('tp', 'tp + fn')} AS recall,
       {_r('2 * tp', '2 * tp + fp + fn')} AS f1
FROM c"""

BEST_F1_THRESHOLD_SQL = f"""WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT * FROM s WHERE threshold IN (CAST('0.30' AS DOUBLE), CAST('0.35' AS DOUBLE), CAST('0.40' AS DOUBLE),
  CAST('0.45' AS DOUBLE), CAST('0.50' AS DOUBLE)) ORDER BY f1 DESC, threshold LIMIT 1"""

SCREENING_THRESHOLD_SQL = f"""WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT threshold, precision, recall, f1, 0.6 * recall + 0.4 * f1 AS score FROM s ORDER BY score DESC, threshold LIMIT 1"""

PICK_EXPLANATION_EXAMPLE_SQL = """
SELECT record_id, label, probability FROM predictions
WHERE model_name = 'logistic_regression' AND split = 'test'
ORDER BY (label = 1) DESC, record_id LIMIT 1"""
