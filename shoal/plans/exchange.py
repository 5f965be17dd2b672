"""Publication to CSV and staging of the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.plans.release import PUBLISHED, Release
from shoal.session import output_path
from shoal.sources.catalog import SourceCatalog
from shoal.sources.files import csv_sink, stage_table
from shoal.sources.schemas import SOURCE_SCHEMAS

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType()),
                              T.StructField("column_count", T.IntegerType()),
                              T.StructField("columns", T.StringType())])


def publish_release(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the three published tables as headed CSV folders (NULL as ``NA``, overwriting)
    and reports the rows and columns written. Row counts are observed during the write."""
    rel = Release(spark, source_dir)
    root = target or output_path(spark, "release")
    rows = []
    for name, cols in PUBLISHED.items():
        obs = Observation(name)
        csv_sink(rel.table(name).observe(obs, F.count(F.lit(1)).alias("rows")),
                 f"{root}/{name}")
        rows.append((name, int(obs.get["rows"]), len(cols), ",".join(cols)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


SNAPSHOT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("row_count", T.LongType()),
                                T.StructField("null_cells", T.LongType())])


def snapshot_sources(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Lands every source table under ``target/<name>`` with snake_case headers and declared
    types (overwriting) and reports rows and null cells, both gathered during the write."""
    src = SourceCatalog(spark, source_dir)
    root = target or output_path(spark, "staging")
    rows = []
    for name in SOURCE_SCHEMAS:
        n, nulls = stage_table(src.table(name), f"{root}/{name}")
        rows.append((name, n, nulls))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
