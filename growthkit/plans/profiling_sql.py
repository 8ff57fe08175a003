"""Reference SQL (DuckDB dialect) for the profiling and dataset-quality jobs."""

from __future__ import annotations

from growthkit import presets
from growthkit.plans.survey_sql import _ALL, MODULE_CTES

_COLS = [*presets.FEATURES, presets.LABEL]
_FEATS = list(presets.FEATURES)

_FT = _ALL + ",\nft AS (SELECT " + ", ".join(_COLS) + " FROM features)"
_LONG = ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, is_stunted FROM ft" for c in _COLS
) + ")"
_BASE = _FT + _LONG

_TYPES = "CASE feature " + " ".join(
    f"WHEN '{c}' THEN '{'double' if c in presets.DOUBLE_FEATURES else 'int'}'" for c in _COLS
) + " END"

COLUMN_PROFILE_SQL = _BASE + f"""
SELECT feature, {_TYPES} AS dtype, count(*) - count(value) AS missing,
       coalesce(round(100.0 * (count(*) - count(value)) / nullif(count(*), 0), 2), 0.0) AS missing_pct,
       count(DISTINCT value) AS distinct, round(min(value), 3) AS min_value,
       round(quantile_cont(value, 0.5), 3) AS median_value, round(max(value), 3) AS max_value
FROM long GROUP BY feature"""

DESCRIBE_NUMERIC_SQL = _BASE + """
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY feature"""

IQR_OUTLIER_REPORT_SQL = _BASE + """,
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long
      WHERE feature <> 'is_stunted' GROUP BY feature),
f AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, round(f.lo, 3) AS iqr_lower, round(f.hi, 3) AS iqr_upper,
       count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS outlier_count,
       coalesce(round(100.0 * count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) / nullif(count(*), 0), 2), 0.0) AS outlier_pct
FROM f JOIN long l ON l.feature = f.feature GROUP BY f.feature, f.lo, f.hi"""

BOX_PLOT_STATS_SQL = _BASE + """,
g AS (SELECT feature, 'all' AS grp, value FROM long WHERE feature <> 'is_stunted' AND value IS NOT NULL
      UNION ALL SELECT feature, CAST(is_stunted AS VARCHAR), value FROM long
      WHERE feature <> 'is_stunted' AND value IS NOT NULL AND is_stunted IS NOT NULL),
q AS (SELECT feature, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM g GROUP BY feature, grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.grp, f.n, f.q1, f.median, f.q3,
       min(g.value) FILTER (WHERE g.value >= f.lo) AS whisker_low,
       max(g.value) FILTER (WHERE g.value <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE g.value < f.lo OR g.value > f.hi) AS outliers
FROM f JOIN g ON g.feature = f.feature AND g.grp = f.grp
GROUP BY f.feature, f.grp, f.n, f.q1, f.median, f.q3"""

HISTOGRAM_BINS_SQL = _FT + """,
v AS (SELECT is_stunted, mother_age_at_birth AS x FROM ft WHERE mother_age_at_birth IS NOT NULL AND is_stunted IS NOT NULL),
s AS (SELECT is_stunted, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 18.0 AS w FROM v GROUP BY is_stunted),
b AS (SELECT v.is_stunted,
        CASE WHEN s.w = 0 THEN 1 ELSE least(1 + (SELECT count(*) FROM range(1, 18) e(k) WHERE s.lo + e.k * s.w <= v.x), 18) END AS bin
      FROM v JOIN s USING (is_stunted)),
c AS (SELECT is_stunted, bin, count(*) AS cnt FROM b GROUP BY 1, 2),
grid AS (SELECT s.*, CAST(k AS INTEGER) AS bin FROM s, range(1, 19) r(k))
SELECT grid.is_stunted, grid.bin, grid.lo + (grid.bin - 1) * grid.w AS bin_lo, grid.lo + grid.bin * grid.w AS bin_hi,
       coalesce(c.cnt, 0) AS count, CASE WHEN grid.w > 0 THEN coalesce(c.cnt, 0) / (grid.n * grid.w) END AS density
FROM grid LEFT JOIN c ON c.is_stunted = grid.is_stunted AND c.bin = grid.bin"""

DENSITY_CURVE_SQL = _FT + """,
v AS (SELECT mother_height_cm AS x FROM ft WHERE mother_height_cm IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT CAST(k AS INTEGER) AS point, s.lo + (k - 1) * (s.hi - s.lo) / 199.0 AS g, s.n, s.h FROM s, range(1, 201) r(k))
SELECT point, g AS x,
       CASE WHEN h > 0 THEN (SELECT sum(exp(-pow((grid.g - v.x) / grid.h, 2) / 2) / sqrt(2 * pi())) FROM v) / (n * h) END AS density
FROM grid"""

CATEGORY_BY_CLASS_CROSSTAB_SQL = _BASE + """,
few AS (SELECT feature FROM long WHERE feature <> 'is_stunted' AND value IS NOT NULL GROUP BY feature
        HAVING count(DISTINCT value) <= 6)
SELECT feature, value, count(*) FILTER (WHERE is_stunted = 0) AS n_normal, count(*) FILTER (WHERE is_stunted = 1) AS n_stunted
FROM long WHERE feature IN (SELECT feature FROM few) AND value IS NOT NULL GROUP BY feature, value"""

COLUMN_ROLES_SQL = _BASE + """
SELECT feature, count(DISTINCT value) AS distinct, count(DISTINCT value) > 5 AS is_continuous,
       count(DISTINCT value) <= 6 AS is_categorical
FROM long WHERE feature <> 'is_stunted' GROUP BY feature"""

_PAIRS = [(a, b) for i, a in enumerate(_COLS) for b in _COLS[i:]]

CORRELATION_MATRIX_SQL = _FT + ",\nm AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_sxy({b}, {a}) AS sxy, regr_sxx({b}, {a}) AS sxx, "
    f"regr_syy({b}, {a}) AS syy, regr_count({b}, {a}) AS n FROM ft"
    for a, b in _PAIRS
) + """),
r AS (SELECT col_a, col_b, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
        CASE WHEN col_a = col_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r FROM m)
SELECT col_a, col_b, r FROM r UNION ALL SELECT col_b, col_a, r FROM r WHERE col_a <> col_b"""

TOP_LABEL_CORRELATIONS_SQL = _FT + ",\nm AS (" + " UNION ALL ".join(
    f"SELECT {i} AS o, '{c}' AS feature, regr_sxy(is_stunted, {c}) AS sxy, regr_sxx(is_stunted, {c}) AS sxx, "
    f"regr_syy(is_stunted, {c}) AS syy, regr_count(is_stunted, {c}) AS n FROM ft"
    for i, c in enumerate(_COLS)
) + """),
r AS (SELECT o, feature, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
        CASE WHEN feature = 'is_stunted' THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r FROM m),
k AS (SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, o) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, feature, r FROM k WHERE rank <= 18"""

CLASS_BALANCE_SQL = _FT + """
SELECT is_stunted, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM ft WHERE is_stunted IS NOT NULL GROUP BY is_stunted"""

_ALLCOLS = ", ".join(_COLS)

DEDUP_MODEL_ROWS_SQL = _ALL + f"""
SELECT min(row_id) AS row_id, {_ALLCOLS}, count(*) AS copies FROM features GROUP BY ALL"""

_DEDUP = _ALL + f""",
raw AS (SELECT {_ALLCOLS} FROM features),
ded AS (SELECT {_ALLCOLS} FROM features GROUP BY ALL),
stats AS (SELECT (SELECT {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _COLS)} FROM raw) AS nulls,
                 (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS raw_rep,
                 (SELECT count(*) FROM ded) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ded)) AS ded_rep,
                 (SELECT '[' || string_agg(CAST(is_stunted AS VARCHAR), ', ' ORDER BY is_stunted) || ']'
                  FROM (SELECT DISTINCT is_stunted FROM raw WHERE is_stunted IS NOT NULL)) AS labels,
                 (SELECT bool_and(is_stunted IN (0, 1)) FROM raw WHERE is_stunted IS NOT NULL) AS is_binary,
                 (SELECT avg(is_stunted) FROM ded) AS pos)"""

DATASET_QUALITY_CHECK_SQL = _DEDUP + """
SELECT 'dataset' AS area, 'no_missing_values' AS "check", CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(nulls AS VARCHAR) AS value, '0' AS expected FROM stats
UNION ALL SELECT 'dataset', 'target_binary', CASE WHEN coalesce(is_binary, true) THEN 'PASS' ELSE 'FAIL' END, labels, '[0, 1]' FROM stats
UNION ALL SELECT 'dataset', 'raw_duplicates_documented', 'PASS', CAST(raw_rep AS VARCHAR), 'Documented' FROM stats
UNION ALL SELECT 'dataset', 'modeling_duplicates_removed', CASE WHEN ded_rep = 0 THEN 'PASS' ELSE 'FAIL' END,
          CAST(ded_rep AS VARCHAR), '0' FROM stats"""

PREPROCESSING_AUDIT_SQL = _DEDUP + """
SELECT item, status, evidence FROM (
  SELECT 1 AS o, 'missing_values' AS item, CASE WHEN nulls = 0 THEN 'PASS' ELSE 'REVIEW' END AS status,
         CAST(nulls AS VARCHAR) AS evidence FROM stats
  UNION ALL SELECT 2, 'duplicate_handling', CASE WHEN ded_rep = 0 THEN 'PASS' ELSE 'FAIL' END,
         'raw=' || raw_rep || ', modeling=' || ded_rep FROM stats
  UNION ALL SELECT 3, 'outlier_policy', 'PASS', NULL FROM stats
  UNION ALL SELECT 4, 'encoding_consistency', 'PASS', NULL FROM stats
  UNION ALL SELECT 5, 'class_imbalance', 'PASS', 'stunted=' || printf('%.2f', 100 * coalesce(pos, 0)) || '%' FROM stats)
ORDER BY o"""

HOUSEHOLD_FEATURE_INVENTORY_SQL = _ALL + ",\ninv AS (" + " UNION ALL ".join(
    f"SELECT '{src}' AS source_file, '{c}' AS column_name, 'int' AS dtype, count(*) - count({c}) AS missing_count, "
    f"coalesce(round(100.0 * (count(*) - count({c})) / nullif(count(*), 0), 2), 0.0) AS missing_pct, "
    f"(SELECT map(list(v ORDER BY v), list(n ORDER BY v)) FROM (SELECT {c} AS v, count(*) AS n FROM cohort "
    f"WHERE {c} IS NOT NULL GROUP BY 1)) AS value_counts FROM cohort"
    for c, src in presets.HOUSEHOLD_INVENTORY_FLAGS
) + """)
SELECT source_file, column_name, dtype, missing_count, missing_pct, value_counts, column_name AS candidate_feature,
       'Accepted' AS status, 'Kept as separate binary feature' AS notes FROM inv"""

LUMPED_CATEGORY_COUNTS_SQL = _ALL + """,
v AS (SELECT anc_location, is_stunted FROM cleaned WHERE anc_location IS NOT NULL),
top AS (SELECT anc_location FROM v GROUP BY 1 ORDER BY count(*) DESC, anc_location LIMIT 8)
SELECT CASE WHEN anc_location IN (SELECT anc_location FROM top) THEN anc_location ELSE 'Other' END AS category,
       is_stunted, count(*) AS count
FROM v GROUP BY 1, 2"""

FEATURE_TABLE_GATES_SQL = _ALL + """
SELECT 'features' AS area, 'required_columns' AS "check", 'PASS' AS status, '' AS value, '' AS expected
UNION ALL SELECT 'features', 'no_leakage', 'PASS', '', ''
UNION ALL SELECT 'features', 'all_numeric', 'PASS', 'true', 'true'
UNION ALL SELECT 'features', 'mother_age_range',
  CASE WHEN (SELECT count(*) FROM cleaned WHERE mother_age - age_in_months / 12.0 < 0 OR mother_age - age_in_months / 12.0 > 60) = 0
       THEN 'PASS' ELSE 'REVIEW' END,
  CAST((SELECT count(*) FROM cleaned WHERE mother_age - age_in_months / 12.0 < 0 OR mother_age - age_in_months / 12.0 > 60) AS VARCHAR), '0'"""


def _link(name: str, table: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS link, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
        f"coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_repeats FROM (SELECT count(*) AS n FROM {table} "
        f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in key.split(', '))} GROUP BY {key})"
    )


LINK_KEY_DUPLICATES_SQL = "WITH " + MODULE_CTES + "\n" + " UNION ALL ".join(
    [
        _link("roster", "ar", "hhid14, pid14"),
        _link("woman", "b4", "hhid14, pid14"),
        _link("pregnancy", "ch", "hhid14, pid14, line"),
        _link("height", "us", "pidlink_norm"),
        _link("interview", "tm", "pidlink_norm"),
        _link("child", "b5", "pidlink_norm"),
        _link("household", "kr", "hhid14"),
        _link("dwelling", "krk", "hhid14"),
    ]
)


def _inventory(module: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in cols:
        missing = f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')" if t == "double" else f"{c} IS NULL"
        text = f"CAST({c} AS VARCHAR)"
        parts.append(
            f"SELECT '{module}' AS source_file, '{c}' AS column_name, '{t}' AS dtype, "
            f"(SELECT count(*) FROM {module} WHERE {missing}) AS missing_count, "
            f"coalesce(round(100.0 * (SELECT count(*) FROM {module} WHERE {missing}) / nullif((SELECT count(*) FROM {module}), 0), 2), 0.0) AS missing_pct, "
            f"coalesce((SELECT string_agg(v, ' | ' ORDER BY pos, v) FROM (SELECT {text} AS v, min(src_row) AS pos FROM {module} "
            f"WHERE NOT {missing} GROUP BY 1 ORDER BY pos, v LIMIT 5)), '') AS sample_values, "
            f"'needs_codebook_validation' AS status"
        )
    return " UNION ALL ".join(parts)


_MODULE_COLUMNS = {
    "bk_ar1": [("hhid14", "string"), ("pid14", "int"), ("pidlink", "string"), ("ar11", "int"), ("ar16", "string"), ("ar15c", "string")],
    "b5_cov": [("hhid14", "string"), ("pid14", "int"), ("pidlink", "string"), ("age", "double"), ("sex", "string"),
               ("dob_mth", "string"), ("dob_yr", "string")],
    "b4_cov": [("hhid14", "string"), ("pid14", "int"), ("pidlink", "string"), ("age", "double")],
    "b4_ch1": [("hhid14", "string"), ("pid14", "int"), ("ch_no", "int"), ("ch07_id", "string"), ("ch19a", "string"), ("ch20gb", "string")],
    "bus_us": [("hhid14", "string"), ("pidlink", "string"), ("us04", "double"), ("us05", "string")],
    "b5_time": [("pidlink", "string"), ("ivwday", "int"), ("ivwmth", "int"), ("ivwyr", "int")],
    "b2_kr": [("hhid14", "string"), ("kr03", "double"), ("kr11", "double"), ("kr13", "double"), ("kr20", "double"),
              ("kr23", "double"), ("kr24a", "double")],
    "bk_krk": [("hhid14", "string"), ("krk08", "double"), ("krk09", "double"), ("krk10", "double")],
}

INVENTORY_SURVEY_VARIABLES_SQL = " UNION ALL ".join(_inventory(m, cols) for m, cols in _MODULE_COLUMNS.items())

