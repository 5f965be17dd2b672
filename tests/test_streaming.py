"""Incremental jobs give the batch result whatever the batching, order, restarts or replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shoal.plans.release import Release
from shoal.sources.catalog import SourceCatalog
from shoal.streaming.observations import start_observation_stream
from shoal.streaming import upsert
from shoal.streaming.upsert import merge_batch, merged_surveys
from tests.conftest import assert_same_rows, spark_rows


def test_stream_equals_batch_cleaning(spark, small_dir):
    work = tempfile.mkdtemp(prefix="shoal-stream-test-")
    raw = SourceCatalog(spark, small_dir).fish_counts
    # The observation table arrives as several files, each picked up by its own micro-batch.
    raw.repartition(4).write.parquet(f"{work}/incoming")
    target, checkpoint = f"{work}/target", f"{work}/checkpoint"
    q = start_observation_stream(spark, f"{work}/incoming", small_dir, target, checkpoint,
                                 files_per_batch=1)
    q.awaitTermination()
    # A restart over the same input finds nothing new and repeats nothing.
    start_observation_stream(spark, f"{work}/incoming", small_dir, target, checkpoint,
                             files_per_batch=1).awaitTermination()
    expected = Release(spark, small_dir).current_observations
    expected = expected.dropDuplicates(["observation_id"])
    assert_same_rows(spark_rows(spark.read.parquet(target)), spark_rows(expected))


def test_upsert_equals_published_current_rows(spark, small_dir):
    work = tempfile.mkdtemp(prefix="shoal-upsert-test-")
    src = SourceCatalog(spark, small_dir)
    raw = src.snorkel_surveys
    target = f"{work}/surveys"
    late = F.year("EnteredAt") >= 2015
    # Later entries first, then the earlier ones, then a replay of the first batch.
    for batch in (raw.where(late), raw.where(~late), raw.where(late)):
        merge_batch(batch, target, src, buckets=8)
    published = Release(spark, small_dir).survey_characteristics
    expected = published.where(F.col("survey_id").endswith("_current"))
    assert_same_rows(spark_rows(merged_surveys(spark, target)), spark_rows(expected))


def test_merge_stopped_before_the_switch_loses_nothing(spark, small_dir, monkeypatch):
    target = f"{tempfile.mkdtemp(prefix='shoal-upsert-test-')}/surveys"
    src = SourceCatalog(spark, small_dir)
    late = F.year("EnteredAt") >= 2015
    older, newer = src.snorkel_surveys.where(~late), src.snorkel_surveys.where(late)
    merge_batch(older, target, src, buckets=8)
    before = spark_rows(merged_surveys(spark, target))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "list_buckets", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_batch(newer, target, src, buckets=8)
    assert_same_rows(spark_rows(merged_surveys(spark, target)), before)
    merge_batch(newer, target, src, buckets=8)
    expected = Release(spark, small_dir).survey_characteristics.where(
        F.col("survey_id").endswith("_current"))
    assert_same_rows(spark_rows(merged_surveys(spark, target)), spark_rows(expected))


def test_the_later_entry_of_a_survey_wins_whatever_the_batching(spark, small_dir):
    """The later entry has the smaller values, so a merge by value would keep the earlier one."""
    src = SourceCatalog(spark, small_dir)
    one = src.snorkel_surveys.where("Date is not null").orderBy("SurveyID").limit(1)
    early = one.withColumns({"EnteredAt": F.expr("timestamp'2012-01-01'"), "Flow": F.lit(900.0),
                             "Date": F.expr("date'2011-12-31'")})
    late = one.withColumns({"EnteredAt": F.expr("timestamp'2012-02-01'"), "Flow": F.lit(100.0),
                            "Date": F.expr("date'2011-12-01'")})
    undated = late.withColumns({"EnteredAt": F.expr("timestamp'2012-03-01'"),
                                "Date": F.lit(None).cast("date")})
    every = early.unionByName(late).unionByName(undated)
    for batches in ([every], [early, undated, late], [late, early, undated]):
        target = f"{tempfile.mkdtemp(prefix='shoal-upsert-test-')}/surveys"
        for batch in batches:
            merge_batch(batch, target, src, buckets=2)
        (row,) = merged_surveys(spark, target).collect()
        assert (row.flow, str(row.date)) == (100.0, "2011-12-01")
