"""Whole-table reads from a relational database, split into parallel range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def db_table_scan(spark: SparkSession, url: str, table: str, schema: T.StructType,
                  split_column: str | None = None, num_partitions: int = 8,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Reads one database table in ``num_partitions`` parallel range queries on
    ``split_column`` (an integral key), then applies the declared schema by name.

    The key's bounds come from one ``MIN``/``MAX`` query pushed to the database, so every row
    lands in exactly one partition (Spark leaves the outer ranges open).
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    if split_column:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                   f"FROM {table}")
                  .options(**props).load().first())
        if bounds is not None and bounds[0] is not None:
            reader = (reader.option("partitionColumn", split_column)
                      .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                      .option("numPartitions", str(num_partitions)))
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       if f.name.lower() in by_lower else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
