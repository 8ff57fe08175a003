"""The survey link, target and feature jobs against their reference SQL."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck
from growthkit.plans import survey, survey_sql

CASES = [
    (survey.household_amenity_flags, survey_sql.HOUSEHOLD_AMENITY_FLAGS_SQL),
    (survey.cohort_frame, survey_sql.CHILD_COHORT_SQL),
    (survey.mother_match_rate, survey_sql.MOTHER_MATCH_RATE_SQL),
    (survey.low_haz_prevalence_by_age_sex, survey_sql.PREVALENCE_BY_AGE_SEX_SQL),
    (survey.target_summary, survey_sql.TARGET_SUMMARY_SQL),
    (survey.cleaning_attrition_funnel, survey_sql.ATTRITION_FUNNEL_SQL),
    (survey.feature_frame, survey_sql.MODEL_FEATURES_SQL),
    (survey.low_haz_by_household_amenity, survey_sql.AMENITY_PREVALENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(query(spark, data_dir), cols, rows)


def test_written_jobs_match_sql(spark, sf0001):
    for job, sql in [
        (survey.construct_haz_target, survey_sql.HAZ_TARGET_SQL),
        (survey.clean_haz_target, survey_sql.CLEAN_HAZ_TARGET_SQL),
        (survey.build_model_features, survey_sql.MODEL_FEATURES_SQL),
    ]:
        cols, rows = duck(sf0001, sql)
        assert_same_rows(job(spark, sf0001), cols, rows)


def test_cohort_keeps_child_rows(spark, odd):
    cohort = survey.build_child_cohort(spark, odd)
    cols, rows = duck(odd, "SELECT count(*) FROM b5_cov WHERE age BETWEEN 0 AND 4 AND NOT isnan(age)")
    assert cohort.count() == rows[0][0]
