"""Reading the source tables of one release folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.operators.joins import checked_broadcast
from shoal.sources.schemas import EXPORT_SCHEMAS, SOURCE_SCHEMAS

_SCHEMAS = SOURCE_SCHEMAS | EXPORT_SCHEMAS


class DimensionKeyError(ValueError):
    """A lookup table's key is missing or repeated, so joining on it would drop or fan out."""


def dimension_scan(spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                   fmt: str = "parquet", max_rows: int = 200_000) -> DataFrame:
    """Loads a hand-kept lookup (a Parquet or headed CSV export) for joining on ``key``.

    The key is checked before use: NULL or repeated keys raise ``DimensionKeyError`` with a few
    examples. The table is returned behind ``F.broadcast`` only when its row count is proven to
    be at most ``max_rows``; a larger one is returned as it is, for a shuffle join.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("nullValue", "NA")
    df = reader.format(fmt).load(path)
    any_null = None
    for k in key:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    bad = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
           .where((F.col("__n") > 1) | any_null).limit(5).collect())
    if bad:
        raise DimensionKeyError(f"{path}: key {key} is null or repeated, e.g. "
                                f"{[tuple(r[k] for k in key) for r in bad]}")
    return checked_broadcast(df, max_rows)


class SourceCatalog:
    """The source tables of one folder (``<root>/<name>.parquet``), read lazily.

    Each table is read with its declared schema, so column pruning and filter pushdown reach the
    Parquet scan and a type change upstream fails loudly instead of changing results.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def stream_path(self, name: str) -> str:
        """A glob naming the table's file or folder, usable as a file-stream source (which
        needs a pattern or folder rather than a single file path)."""
        return f"{self.root}/{name}[.]{self.fmt}"

    def table(self, name: str) -> DataFrame:
        schema = _SCHEMAS[name]
        return self.spark.read.format(self.fmt).schema(schema).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in _SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def rules(self):
        from shoal.operators.rules import RuleBook

        return RuleBook(self.table("recode_rules"))
