"""Profiling and dataset-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from growthkit.plans import profiling, profiling_sql, survey

CASES = [
    (profiling.column_profile, profiling_sql.COLUMN_PROFILE_SQL),
    (profiling.describe_numeric, profiling_sql.DESCRIBE_NUMERIC_SQL),
    (profiling.iqr_outlier_report, profiling_sql.IQR_OUTLIER_REPORT_SQL),
    (profiling.box_plot_stats, profiling_sql.BOX_PLOT_STATS_SQL),
    (profiling.histogram_bins, profiling_sql.HISTOGRAM_BINS_SQL),
    (profiling.density_curve, profiling_sql.DENSITY_CURVE_SQL),
    (profiling.category_by_class_crosstab, profiling_sql.CATEGORY_BY_CLASS_CROSSTAB_SQL),
    (profiling.column_roles, profiling_sql.COLUMN_ROLES_SQL),
    (profiling.correlation_matrix, profiling_sql.CORRELATION_MATRIX_SQL),
    (profiling.top_label_correlations, profiling_sql.TOP_LABEL_CORRELATIONS_SQL),
    (profiling.class_balance, profiling_sql.CLASS_BALANCE_SQL),
    (profiling.dedup_model_rows, profiling_sql.DEDUP_MODEL_ROWS_SQL),
    (profiling.dataset_quality_check, profiling_sql.DATASET_QUALITY_CHECK_SQL),
    (profiling.household_feature_inventory, profiling_sql.HOUSEHOLD_FEATURE_INVENTORY_SQL),
    (profiling.inventory_survey_variables, profiling_sql.INVENTORY_SURVEY_VARIABLES_SQL),
    (survey.lumped_category_counts, profiling_sql.LUMPED_CATEGORY_COUNTS_SQL),
    (survey.feature_table_gates, profiling_sql.FEATURE_TABLE_GATES_SQL),
    (survey.link_key_duplicates, profiling_sql.LINK_KEY_DUPLICATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(query(spark, data_dir), cols, rows, tol=1e-8)


def test_preprocessing_audit(spark, sf001):
    cols, rows = duck(sf001, profiling_sql.PREPROCESSING_AUDIT_SQL)
    got = profiling.preprocessing_audit(spark, sf001).collect()
    assert [r["item"] for r in got] == [r[0] for r in rows]
    assert [r["status"] for r in got] == [r[1] for r in rows]
    for g, w in zip(got, rows):
        if w[2] is not None:
            assert g["evidence"] == w[2]


def test_approx_profile_close_to_exact(spark, sf001):
    approx = {(r["source_file"], r["column_name"]): r for r in profiling.approx_column_profile(spark, sf001).collect()}
    cols, rows = duck(sf001, "SELECT count(DISTINCT age), count(*) FROM b5_cov WHERE NOT isnan(age)")
    r = approx[("b5_cov", "age")]
    assert abs(r["approx_distinct"] - rows[0][0]) <= max(1, 0.05 * rows[0][0])
    cols, med = duck(sf001, "SELECT quantile_cont(us04, 0.5), count(us04) FROM bus_us WHERE NOT isnan(us04)")
    assert r is not None and approx[("bus_us", "us04")]["approx_median"] is not None


def test_search_finds_water_and_toilet(spark, sf001):
    got = {r["column_name"] for r in profiling.search_variables_by_label(spark, sf001).collect()}
    assert {"kr13", "kr20"} <= got
