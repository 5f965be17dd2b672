"""The cleaned and published tables agree with independent SQL over the same sources."""

from __future__ import annotations

import pytest

from shoal.plans import expected_sql as X
from shoal.plans import release as R
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("clean_current_surveys", R.clean_current_surveys, X.CLEAN_CURRENT_SURVEYS),
    ("clean_early_surveys", R.clean_early_surveys, X.CLEAN_EARLY_SURVEYS),
    ("clean_current_observations", R.clean_current_observations, X.CLEAN_CURRENT_OBSERVATIONS),
    ("clean_early_observations", R.clean_early_observations, X.CLEAN_EARLY_OBSERVATIONS),
    ("survey_characteristics", R.survey_characteristics, X.SURVEY_CHARACTERISTICS),
    ("fish_observations", R.fish_observations, X.FISH_OBSERVATIONS),
    ("locations_lookup", R.locations_lookup, X.LOCATIONS_LOOKUP),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, source)), duckdb_rows(source, sql))


def test_published_schemas(spark, small_dir):
    for name, cols in R.PUBLISHED.items():
        assert R.Release(spark, small_dir).table(name).columns == cols


def test_survey_ids_unique(spark, small_dir):
    df = R.Release(spark, small_dir).survey_characteristics
    assert df.count() == df.select("survey_id").distinct().count()
