"""CSV import and publication, Parquet staging.

CSV is the exchange format (survey exports in, published tables out); Parquet is the working
format. All writers overwrite through Spark's job commit, so a rerun after an interrupted run
replaces the partial output with the same complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.names import with_clean_names

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
_EDGE_SPACE = r"^\s+|\s+$"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: tuple[str, ...] = ("NA",)) -> DataFrame:
    """Reads headed CSV (a file, folder, glob or any Hadoop URI) with a declared schema.

    Fields may be quoted and span lines. Text is trimmed of surrounding white space and a
    field that is empty or a null token after trimming becomes NULL. A malformed line fails the
    read (FAILFAST) instead of being skipped. Quoted multi-line records make each file a single
    split, so large exports should arrive as many files.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", True).option("escape", '"')
          .option("nullValue", null_tokens[0] if null_tokens else "")
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("mode", "FAILFAST").option("enforceSchema", False)
          .option("timestampFormat", TIMESTAMP_FORMAT).option("dateFormat", DATE_FORMAT)
          .csv(path))
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            t = F.regexp_replace(c, _EDGE_SPACE, "")
            c = F.when(~F.coalesce(t.isin("", *null_tokens), F.lit(False)), t)
        out.append(c.alias(f.name))
    return df.select(*out)


def csv_sink(df: DataFrame, path: str, null_token: str = "NA") -> None:
    """Overwrites a folder of headed CSV files, NULL written as ``null_token`` and text as it is,
    outer blanks included."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", null_token)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("timestampFormat", TIMESTAMP_FORMAT)
     .option("dateFormat", DATE_FORMAT).csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrites a Parquet table and returns it read back (which also cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_table(df: DataFrame, path: str) -> tuple[int, int]:
    """Writes ``df`` with snake_case headers to ``path`` (overwrite) and returns
    (row_count, null_cells), gathered in the same pass as the write."""
    staged = with_clean_names(df)
    nulls = [F.count_if(F.col(c).isNull()) for c in staged.columns]
    total = nulls[0] if nulls else F.lit(0)
    for n in nulls[1:]:
        total = total + n
    obs = Observation("stage")
    observed = staged.observe(obs, F.count(F.lit(1)).alias("rows"),
                              total.cast("bigint").alias("nulls"))
    observed.write.mode("overwrite").parquet(path)
    metrics = obs.get
    return int(metrics.get("rows", 0)), int(metrics.get("nulls", 0) or 0)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small inline table (a code list written in code)."""
    return spark.createDataFrame(rows, schema)
