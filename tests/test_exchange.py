"""Staging, publication and header normalisation."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoal.functions.names import clean_names, snake_case
from shoal.plans import exchange
from shoal.plans.release import PUBLISHED, Release
from shoal.sources.files import csv_scan
from shoal.sources.schemas import SOURCE_SCHEMAS
from tests.conftest import SOURCE_TABLES, assert_same_rows, duckdb_rows, spark_rows


def test_snake_case_examples():
    assert snake_case("HUCunit") == "hu_cunit"
    assert snake_case("SnorkelTimeStart") == "snorkel_time_start"
    assert snake_case("RiverMile") == "river_mile"
    assert snake_case("SID") == "sid"
    assert snake_case("X..of.divers") == "x_of_divers"
    assert clean_names(["Species", "species", "SPECIES"]) == ["species", "species_2", "species_3"]


def test_snapshot_counts_rows_and_null_cells(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="shoal-stage-test-")
    got = {r.table_name: (r.row_count, r.null_cells)
           for r in exchange.snapshot_sources(spark, odd_dir, target).collect()}
    assert set(got) == set(SOURCE_TABLES)
    for t in SOURCE_TABLES:
        rows = duckdb_rows(odd_dir, f"SELECT * FROM {t}")
        assert got[t] == (len(rows), sum(v is None for r in rows for v in r)), t
        staged = spark.read.parquet(f"{target}/{t}")
        assert staged.count() == len(rows)
        assert staged.columns == clean_names([f.name for f in SOURCE_SCHEMAS[t].fields])


def test_published_csv_reads_back(spark, small_dir):
    target = tempfile.mkdtemp(prefix="shoal-release-test-")
    report = {r.table_name: r for r in exchange.publish_release(spark, small_dir, target).collect()}
    rel = Release(spark, small_dir)
    for name, cols in PUBLISHED.items():
        table = rel.table(name)
        assert report[name].columns == ",".join(cols)
        assert report[name].column_count == len(cols)
        # Plain CSV reading, which keeps outer blanks: the files hold the rows as they are.
        back = (spark.read.schema(table.schema).option("header", True).option("escape", '"')
                .option("nullValue", "NA").option("emptyValue", "").csv(f"{target}/{name}"))
        assert report[name].row_count == back.count()
        assert_same_rows(spark_rows(back), spark_rows(table))
    # A rerun replaces the files and reports the same rows.
    again = {r.table_name: r for r in exchange.publish_release(spark, small_dir, target).collect()}
    assert again == report
