"""Reference SQL (DuckDB dialect) for the survey pipeline, used to test the Spark plans.

Each constant is a complete query over the raw tables registered as views
under their own names. They restate the linking and coding rules in plain
SQL, independently of the DataFrame code.
"""

from __future__ import annotations


def _norm(col: str) -> str:
    """Canonical person id: plain decimal text, integer part, zero-padded to 9."""
    whole = f"regexp_extract({col}, '^([0-9]+)', 1)"
    digits = f"(CASE WHEN ltrim({whole}, '0') = '' THEN '0' ELSE ltrim({whole}, '0') END)"
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]+(\\.[0-9]+)?') "
        f"THEN lpad({digits}, CAST(greatest(length({digits}), 9) AS INTEGER), '0') END)"
    )


def _code(col: str) -> str:
    """Trimmed text before the first colon, as a double when it is a number."""
    t = f"trim(split_part({col}, ':', 1))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


def _labelled_code(col: str) -> str:
    return f"(CASE WHEN contains({col}, ':') THEN {_code(col)} END)"


def _nan(col: str) -> str:
    # Tested through the text form: a NaN test on the column itself can be folded
    # away from Parquet statistics that do not record NaN.
    return f"(CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END)"


def _sentinel(col: str) -> str:
    return (
        f"(CASE WHEN {col} IN ('98:Don''t know', '99:Missing', '9:Missing', '98:DK') "
        f"OR contains(lower({col}), 'don''t know') OR starts_with({col}, '99:') THEN NULL ELSE {col} END)"
    )


MODULE_CTES = f"""
ar AS (SELECT src_row, hhid14, pid14, pidlink, ar11, ar16, ar15c, {_norm('pidlink')} AS pidlink_norm FROM bk_ar1),
b5 AS (SELECT src_row, hhid14, pid14, pidlink, {_nan('age')} AS age, sex, dob_mth, dob_yr,
              {_norm('pidlink')} AS pidlink_norm FROM b5_cov),
b4 AS (SELECT src_row, hhid14, pid14, pidlink, {_nan('age')} AS age, {_norm('pidlink')} AS pidlink_norm FROM b4_cov),
ch AS (SELECT src_row, hhid14, pid14, ch19a, ch20gb, {_code('ch07_id')} AS line FROM b4_ch1),
us AS (SELECT src_row, {_norm('pidlink')} AS pidlink_norm, {_nan('us04')} AS us04, us05 FROM bus_us),
tm AS (SELECT src_row, {_norm('pidlink')} AS pidlink_norm, ivwmth, ivwyr FROM b5_time),
kr AS (SELECT src_row, hhid14, {_nan('kr03')} AS kr03, {_nan('kr11')} AS kr11, {_nan('kr13')} AS kr13,
              {_nan('kr20')} AS kr20, {_nan('kr23')} AS kr23, {_nan('kr24a')} AS kr24a FROM b2_kr),
krk AS (SELECT src_row, hhid14, {_nan('krk08')} AS krk08, {_nan('krk09')} AS krk09, {_nan('krk10')} AS krk10 FROM bk_krk)
"""

FLAG_CTES = """
kr_first AS (SELECT * FROM kr QUALIFY row_number() OVER (PARTITION BY hhid14 ORDER BY src_row) = 1),
krk_first AS (SELECT * FROM krk QUALIFY row_number() OVER (PARTITION BY hhid14 ORDER BY src_row) = 1),
kr_flags AS (
  SELECT hhid14,
    CASE WHEN kr13 IS NULL OR kr13 IN (95, 99) THEN NULL WHEN kr13 IN (1, 2, 3, 4, 5, 10) THEN 1 ELSE 0 END AS improved_water,
    CASE WHEN kr20 IS NULL OR kr20 IN (95, 99) THEN NULL WHEN kr20 = 1 THEN 1 ELSE 0 END AS improved_sanitation,
    CASE WHEN kr03 IS NULL OR kr03 IN (98, 99) THEN NULL WHEN kr03 = 1 THEN 1 ELSE 0 END AS home_ownership,
    CASE WHEN kr11 = 1 THEN 1 WHEN kr11 = 3 THEN 0 END AS has_electricity,
    CASE WHEN kr23 = 1 THEN 1 WHEN kr23 IN (3, 6) THEN 0 END AS has_refrigerator,
    CASE WHEN kr24a = 1 THEN 1 WHEN kr24a = 3 THEN 0 END AS has_tv
  FROM kr_first),
krk_flags AS (
  SELECT hhid14,
    CASE WHEN krk08 IN (1, 2, 3) THEN 1 WHEN krk08 IN (4, 5, 6) THEN 0 END AS quality_floor,
    CASE WHEN krk09 = 1 THEN 1 WHEN krk09 IN (2, 3) THEN 0 END AS quality_wall,
    CASE WHEN krk10 IN (1, 3, 4, 5) THEN 1 WHEN krk10 IN (2, 6) THEN 0 END AS quality_roof
  FROM krk_first),
flags AS (
  SELECT coalesce(a.hhid14, b.hhid14) AS hhid14,
    CAST(a.improved_water AS INTEGER) AS improved_water, CAST(a.improved_sanitation AS INTEGER) AS improved_sanitation,
    CAST(a.home_ownership AS INTEGER) AS home_ownership, CAST(a.has_electricity AS INTEGER) AS has_electricity,
    CAST(a.has_refrigerator AS INTEGER) AS has_refrigerator, CAST(a.has_tv AS INTEGER) AS has_tv,
    CAST(b.quality_floor AS INTEGER) AS quality_floor, CAST(b.quality_wall AS INTEGER) AS quality_wall,
    CAST(b.quality_roof AS INTEGER) AS quality_roof
  FROM kr_flags a FULL OUTER JOIN krk_flags b ON a.hhid14 = b.hhid14)
"""

COHORT_CTES = """
children AS (
  SELECT src_row AS child_src_row, hhid14 AS household_id, pid14 AS child_id, pidlink AS child_unique_id,
         age AS child_age, sex AS child_gender
  FROM b5 WHERE age BETWEEN 0 AND 4),
ptr AS (SELECT hhid14, pid14, ar11 FROM ar QUALIFY row_number() OVER (PARTITION BY hhid14, pid14 ORDER BY src_row) = 1),
wom AS (SELECT hhid14, pid14, pidlink, age, pidlink_norm FROM b4
        QUALIFY row_number() OVER (PARTITION BY hhid14, pid14 ORDER BY src_row) = 1),
sch AS (SELECT pidlink_norm, ar16, ar15c FROM ar WHERE pidlink_norm IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pidlink_norm ORDER BY src_row) = 1),
hgt AS (SELECT pidlink_norm, us04 FROM us WHERE pidlink_norm IS NOT NULL AND us04 BETWEEN 100 AND 250
        QUALIFY row_number() OVER (PARTITION BY pidlink_norm ORDER BY src_row) = 1),
preg AS (SELECT hhid14, pid14, line, ch19a, ch20gb FROM ch WHERE line IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY hhid14, pid14, line ORDER BY src_row) = 1),
cohort AS (
  SELECT c.child_src_row, c.household_id, c.child_id, c.child_unique_id, c.child_age, c.child_gender,
         p.ar11, w.pid14 AS mother_pid14, w.pidlink AS mother_pidlink, w.age AS mother_age,
         g.ch19a AS anc_location, g.ch20gb AS delivery_insurance,
         s.ar16 AS mother_education_level, s.ar15c AS mother_employment_status,
         h.us04 AS mother_height_cm,
         f.improved_water, f.improved_sanitation, f.home_ownership, f.has_electricity, f.has_refrigerator,
         f.has_tv, f.quality_floor, f.quality_wall, f.quality_roof
  FROM children c
  LEFT JOIN ptr p ON p.hhid14 = c.household_id AND p.pid14 = c.child_id
  LEFT JOIN wom w ON w.hhid14 = c.household_id AND w.pid14 = p.ar11
  LEFT JOIN sch s ON s.pidlink_norm = w.pidlink_norm
  LEFT JOIN hgt h ON h.pidlink_norm = w.pidlink_norm
  LEFT JOIN preg g ON g.hhid14 = c.household_id AND g.pid14 = w.pid14 AND g.line = CAST(c.child_id AS DOUBLE)
  LEFT JOIN flags f ON f.hhid14 = c.household_id)
"""

_month = f"(CASE WHEN trunc({_code('dob_mth')}) < 98 THEN CAST(trunc({_code('dob_mth')}) AS INTEGER) END)"
_year = f"(CASE WHEN trunc({_code('dob_yr')}) < 9000 THEN CAST(trunc({_code('dob_yr')}) AS INTEGER) END)"
_sex = f"(CASE trunc({_code('c.child_gender')}) WHEN 1 THEN 1 WHEN 3 THEN 2 END)"

TARGET_CTES = f"""
birth AS (SELECT pidlink_norm, {_month} AS mth, {_year} AS yr FROM b5 WHERE pidlink_norm IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY pidlink_norm ORDER BY src_row) = 1),
visit AS (SELECT pidlink_norm, ivwmth, ivwyr FROM tm WHERE pidlink_norm IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY pidlink_norm ORDER BY src_row) = 1),
ages AS (SELECT b.pidlink_norm, CAST(12 * (v.ivwyr - b.yr) + (v.ivwmth - b.mth) AS INTEGER) AS age_in_months
         FROM birth b JOIN visit v ON v.pidlink_norm = b.pidlink_norm),
meas AS (SELECT pidlink_norm, us04, us05 FROM us WHERE pidlink_norm IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY pidlink_norm ORDER BY src_row) = 1),
lms AS (SELECT DISTINCT sex, age_months, l, m, s FROM growth_standard),
measured AS (
  SELECT c.*, a.age_in_months, me.us04 AS height_cm, me.us05 AS posture, {_sex} AS sex_code
  FROM cohort c
  LEFT JOIN ages a ON a.pidlink_norm = {_norm('c.child_unique_id')}
  LEFT JOIN meas me ON me.pidlink_norm = {_norm('c.child_unique_id')}),
adjusted AS (
  SELECT *, CASE WHEN age_in_months < 24 AND contains(posture, 'Standing') THEN height_cm + 0.7
                 WHEN age_in_months >= 24 AND contains(posture, 'Lying') THEN height_cm - 0.7
                 ELSE height_cm END AS adj_height
  FROM measured),
scored AS (
  SELECT d.*, round((pow(d.adj_height / g.m, g.l) - 1) / (g.l * g.s), 4) AS z_raw
  FROM adjusted d LEFT JOIN lms g ON g.sex = d.sex_code AND g.age_months = d.age_in_months),
labelled AS (
  SELECT child_src_row, household_id, child_id, child_unique_id, child_age, child_gender, ar11, mother_pid14,
         mother_pidlink, mother_age, anc_location, delivery_insurance, mother_education_level,
         mother_employment_status, mother_height_cm, improved_water, improved_sanitation, home_ownership,
         has_electricity, has_refrigerator, has_tv, quality_floor, quality_wall, quality_roof,
         age_in_months, height_cm, CASE WHEN isnan(z_raw) OR isinf(z_raw) THEN NULL ELSE z_raw END AS haz_score
  FROM scored),
target AS (SELECT *, CAST(CASE WHEN haz_score < -2 THEN 1 WHEN haz_score IS NOT NULL THEN 0 END AS INTEGER) AS is_stunted
           FROM labelled),
cleaned AS (SELECT * FROM target WHERE haz_score IS NOT NULL AND haz_score BETWEEN -6 AND 6)
"""

_edu_code = _labelled_code("edu")
_care_code = _labelled_code("anc")

FEATURE_CTES = f"""
nulled AS (
  SELECT child_src_row, mother_age, age_in_months, mother_height_cm, improved_water, improved_sanitation,
         home_ownership, has_electricity, has_refrigerator, has_tv, is_stunted,
         {_sentinel('child_gender')} AS gender, {_sentinel('mother_education_level')} AS edu,
         {_sentinel('mother_employment_status')} AS emp, {_sentinel('anc_location')} AS anc,
         {_sentinel('delivery_insurance')} AS ins
  FROM cleaned),
encoded AS (
  SELECT CAST(child_src_row AS BIGINT) AS row_id,
    CAST(CASE gender WHEN '1:Male' THEN 1 WHEN '3:Female' THEN 0 END AS INTEGER) AS child_gender,
    CAST(CASE WHEN {_edu_code} IN (1) THEN 0 WHEN {_edu_code} IN (2, 11, 12, 15, 72, 95) THEN 1
              WHEN {_edu_code} IN (3, 4, 14, 17, 73) THEN 2 WHEN {_edu_code} IN (5, 6, 74) THEN 3
              WHEN {_edu_code} IN (13, 60) THEN 4 WHEN {_edu_code} IN (61, 62, 63) THEN 5 END AS INTEGER)
      AS mother_education_level,
    CAST(CASE WHEN {_labelled_code('emp')} = 1 THEN 1 ELSE 0 END AS INTEGER) AS mother_employment_status,
    CAST(mother_height_cm AS DOUBLE) AS mother_height_cm,
    improved_water, improved_sanitation, home_ownership, has_electricity, has_refrigerator, has_tv,
    mother_age - age_in_months / 12.0 AS mother_age_at_birth,
    CAST(CASE WHEN ins IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_delivery_insurance,
    CASE WHEN {_care_code} IN (1, 2, 3) THEN 'hospital' WHEN {_care_code} IN (4, 5, 6, 7) THEN 'clinic_midwife'
         WHEN {_care_code} IN (8, 95) THEN 'traditional_other' ELSE 'unknown' END AS care,
    is_stunted
  FROM nulled),
features AS (
  SELECT row_id, child_gender, mother_education_level, mother_employment_status, mother_height_cm,
    improved_water, improved_sanitation, home_ownership, has_electricity, has_refrigerator, has_tv,
    mother_age_at_birth,
    CAST(mother_age_at_birth < 20 AS INTEGER) AS is_teenage_mother,
    CAST(mother_age_at_birth < 18 OR mother_age_at_birth > 35 AS INTEGER) AS is_high_risk_mother_age,
    has_delivery_insurance,
    CAST(care = 'clinic_midwife' AS INTEGER) AS anc_clinic_midwife,
    CAST(care = 'hospital' AS INTEGER) AS anc_hospital,
    CAST(care = 'traditional_other' AS INTEGER) AS anc_traditional_other,
    CAST(care = 'unknown' AS INTEGER) AS anc_unknown,
    is_stunted
  FROM encoded
  WHERE mother_age_at_birth IS NOT NULL AND mother_education_level IS NOT NULL AND mother_height_cm IS NOT NULL
    AND child_gender IS NOT NULL AND improved_water IS NOT NULL AND improved_sanitation IS NOT NULL
    AND home_ownership IS NOT NULL AND has_electricity IS NOT NULL AND has_refrigerator IS NOT NULL
    AND has_tv IS NOT NULL)
"""

_ALL = "WITH " + ",".join([MODULE_CTES, FLAG_CTES, COHORT_CTES, TARGET_CTES, FEATURE_CTES])

HOUSEHOLD_AMENITY_FLAGS_SQL = "WITH " + ",".join([MODULE_CTES, FLAG_CTES]) + " SELECT * FROM flags"
CHILD_COHORT_SQL = _ALL + " SELECT * FROM cohort"
MOTHER_MATCH_RATE_SQL = _ALL + """
SELECT count(*) AS total, count(mother_pidlink) AS matched, count(*) - count(mother_pidlink) AS unmatched,
       coalesce(100.0 * count(mother_pidlink) / nullif(count(*), 0), 0.0) AS match_pct
FROM cohort"""
HAZ_TARGET_SQL = _ALL + """
SELECT child_src_row, household_id, child_unique_id, age_in_months, height_cm, haz_score, is_stunted FROM target"""
CLEAN_HAZ_TARGET_SQL = _ALL + """
SELECT child_src_row, household_id, child_unique_id, age_in_months, height_cm, haz_score, is_stunted FROM cleaned"""
PREVALENCE_BY_AGE_SEX_SQL = _ALL + """
SELECT 'age' AS dimension, CAST(CAST(child_age AS BIGINT) AS VARCHAR) AS value,
       count(*) FILTER (WHERE is_stunted = 1) AS stunted, count(*) AS children,
       100.0 * count(*) FILTER (WHERE is_stunted = 1) / count(*) AS prevalence_pct
FROM cleaned GROUP BY 2
UNION ALL
SELECT 'sex', child_gender, count(*) FILTER (WHERE is_stunted = 1), count(*),
       100.0 * count(*) FILTER (WHERE is_stunted = 1) / count(*)
FROM cleaned GROUP BY 2"""
TARGET_SUMMARY_SQL = _ALL + """
SELECT count(*) AS rows, count(haz_score) AS scored, count(*) - count(haz_score) AS missing,
       count(*) FILTER (WHERE is_stunted = 1) AS stunted, count(*) FILTER (WHERE is_stunted = 0) AS not_stunted,
       coalesce(100.0 * count(*) FILTER (WHERE is_stunted = 1) / nullif(count(haz_score), 0), 0.0) AS prevalence_pct,
       avg(haz_score) AS haz_mean, stddev_samp(haz_score) AS haz_sd
FROM target"""
ATTRITION_FUNNEL_SQL = _ALL + """,
counts AS (SELECT count(*) AS n, count(*) FILTER (WHERE haz_score IS NULL) AS r1,
                  count(*) FILTER (WHERE haz_score < -6 OR haz_score > 6) AS r2 FROM target)
SELECT 1 AS step, 'missing_target' AS rule, n AS rows_before, r1 AS removed, n - r1 AS rows_after FROM counts
UNION ALL
SELECT 2, 'implausible_target', n - r1, r2, n - r1 - r2 FROM counts"""
MODEL_FEATURES_SQL = _ALL + " SELECT * FROM features"
AMENITY_PREVALENCE_SQL = _ALL + """,
long AS (
  SELECT 'improved_water' AS flag, improved_water AS value, is_stunted FROM cleaned
  UNION ALL SELECT 'improved_sanitation' AS flag, improved_sanitation AS value, is_stunted FROM cleaned
  UNION ALL SELECT 'home_ownership' AS flag, home_ownership AS value, is_stunted FROM cleaned
  UNION ALL SELECT 'has_electricity' AS flag, has_electricity AS value, is_stunted FROM cleaned
  UNION ALL SELECT 'has_refrigerator' AS flag, has_refrigerator AS value, is_stunted FROM cleaned
  UNION ALL SELECT 'has_tv' AS flag, has_tv AS value, is_stunted FROM cleaned)
SELECT flag, value, count(*) AS children, count(*) FILTER (WHERE is_stunted = 1) AS stunted,
       100.0 * count(*) FILTER (WHERE is_stunted = 1) / count(*) AS prevalence_pct
FROM long GROUP BY flag, value"""
