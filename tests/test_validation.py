"""Source validation sets failing rows aside and passes the others on unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoal.plans import audits
from shoal.session import output_path
from shoal.sources.catalog import SourceCatalog
from tests.conftest import assert_same_rows, spark_rows


def test_clean_and_quarantined_rows_partition_each_source(spark, odd_dir):
    counts = {(r.table_name, r.check): r.bad_rows
              for r in audits.validate_sources(spark, odd_dir).collect()}
    src = SourceCatalog(spark, odd_dir)
    clean = audits.clean_source_rows(spark, odd_dir)
    for table, passing in clean.items():
        raw = src.table(table)
        assert passing.columns == raw.columns
        bad = spark.read.parquet(output_path(spark, "quarantine", table))
        # one quarantine row per failed check, each carrying its check name
        per_check = {r.check: r.n for r in bad.groupBy("check")
                     .agg(F.count(F.lit(1)).alias("n")).collect()}
        assert all(counts[(table, c)] == n for c, n in per_check.items())
        # the passing rows are source rows, unchanged, and the rest are exactly the quarantined
        assert passing.exceptAll(raw).count() == 0
        failed = raw.exceptAll(passing)
        assert failed.count() == raw.count() - passing.count()
        quarantined = bad.drop("check").distinct()
        assert failed.distinct().exceptAll(quarantined).count() == 0
        assert quarantined.exceptAll(failed.distinct()).count() == 0
    surveys = clean["snorkel_surveys"]
    assert surveys.where(F.col("Date").isNull()).count() == 0
    assert surveys.groupBy("SurveyID").count().where("count > 1").count() == 0
