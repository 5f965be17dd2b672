"""Jobs over large tables shuffle and sort no more than they must."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shoal.operators.joins import in_blocks, join_blocks, numbers_in_blocks, split_repeated
from shoal.operators.profile import column_domains
from shoal.plans import audits, profiles, release, reports
from shoal.plans.release import Release
from shoal.sources.catalog import SourceCatalog
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture
def no_automatic_broadcast(spark):
    """Tables of any size are joined as large ones are, unless a job asks for a broadcast itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_share_a_key_are_set_apart(spark):
    alone, shared = [(2, "c"), (3, None)], [(1, "a"), (1, "a"), (1, "b"), (None, "d"), (None, None)]
    found = split_repeated(spark.createDataFrame(alone + shared, "id int, source string"), "id")
    assert_same_rows(spark_rows(found[0]), alone)
    assert_same_rows(spark_rows(found[1]), shared)


def test_ids_are_counted_in_blocks(spark, monkeypatch):
    ids = [*range(-70, 200), 5, 5, 2**63 - 1, -2**63, None, None]
    table = spark.createDataFrame([(n,) for n in ids], "id bigint")
    assert numbers_in_blocks(table, "id").count() == 9
    assert spark_rows(column_domains(table, "t")) == [("t", "id", 2, 272, str(-2**63), str(2**63 - 1))]
    assert spark_rows(column_domains(table.limit(0), "t")) == [("t", "id", 0, 0, None, None)]
    alone, shared = split_repeated(table, "id")
    assert_same_rows(spark_rows(shared), [(5,)] * 3 + [(None,)] * 2)
    assert alone.count() == 271
    # No aggregation keeps single ids.
    monkeypatch.setattr(type(table), "checkpoint", lambda df: df)
    assert not re.search(r"Aggregate\(keys?=\[(id|value)#", _plan(column_domains(table, "t")))


def test_values_are_found_in_blocks_of_keys(spark):
    values = {(n, flag): f"{n} {flag}" for n in (-65, -64, -1, 0, 1, 63, 64, 2**63 - 1, -2**63) for flag in (True, False)}
    table = spark.createDataFrame([(*k, v) for k, v in values.items()], "n bigint, flag boolean, value string")
    blocks = in_blocks(table, F.col("n"), F.col("flag"), "value")
    assert blocks.count() == 12
    wanted = [*values, *values, (2, True), (-2, False), (None, True)]
    found = join_blocks(spark.createDataFrame(wanted, "n bigint, flag boolean"), blocks, F.col("n"), F.col("flag"), "value")
    assert_same_rows(spark_rows(found), [(*k, v) for k, v in values.items()] * 2)


@pytest.mark.parametrize("job", [reports.habitat_use, reports.unit_detections])
def test_dates_that_do_not_fit_a_broadcast_give_the_same_rows(spark, small_dir, monkeypatch, job):
    expected = spark_rows(job(spark, small_dir))
    monkeypatch.setattr(release, "fits_broadcast", lambda df: False)
    assert_same_rows(spark_rows(job(spark, small_dir)), expected)


def test_habitat_use_reads_observations_once(spark, small_dir):
    assert "FileScan" not in _plan(reports.habitat_use(spark, small_dir))


def test_detections_are_dated_in_place(spark, small_dir, no_automatic_broadcast):
    plan = _plan(reports.unit_detections(spark, small_dir))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_observations_are_shuffled_once_and_not_sorted(spark, small_dir, no_automatic_broadcast, monkeypatch):
    dated_in_place = _plan(Release(spark, small_dir).fish_observations)
    assert "SortMergeJoin" not in dated_in_place and "ShuffledHashJoin" not in dated_in_place
    # Survey dates that are too many to broadcast.
    monkeypatch.setattr(release, "fits_broadcast", lambda df: False)
    plan = _plan(Release(spark, small_dir).fish_observations)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan
    # Only rows whose id repeats are compared as a whole.
    assert re.search(r"LeftAnti", plan) and re.search(r"LeftSemi", plan)


def test_checked_rows_stay_where_they_are(spark, small_dir, no_automatic_broadcast):
    src = SourceCatalog(spark, small_dir)
    for flagged in (audits.flag_surveys(src.snorkel_surveys),
                    audits.flag_observations(src.fish_counts, "SID", src.snorkel_surveys)):
        assert "Exchange hashpartitioning" not in _plan(flagged)


def test_surveys_of_a_unit_are_counted_without_listing_them(spark, small_dir):
    plan = audits.reconcile_unit_sections(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan


def test_coverage_does_not_sort_observations(spark, small_dir):
    assert not re.search(r"SortAggregate\(key=\[SID", _plan(profiles.field_coverage_by_year(spark, small_dir)))
