"""Set operations over columns and sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(frames: dict[str, DataFrame], tag: str | None = "source") -> DataFrame:
    """Appends by column name, keeps duplicates, fills absent columns with NULL and optionally
    tags each row with its source name."""
    tagged = [df.withColumn(tag, F.lit(name)) if tag else df for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def shared_values(a: DataFrame, col_a: str, b: DataFrame, col_b: str, out: str) -> DataFrame:
    """Distinct non-null values found in both columns (exact comparison)."""
    return (a.select(F.col(col_a).alias(out)).where(F.col(out).isNotNull())
            .intersect(b.select(F.col(col_b).alias(out))))


def values_only_in(a: DataFrame, col_a: str, b: DataFrame, col_b: str, out: str) -> DataFrame:
    """Distinct non-null values of ``a.col_a`` absent from ``b.col_b`` (set difference)."""
    return (a.select(F.col(col_a).alias(out)).where(F.col(out).isNotNull())
            .subtract(b.select(F.col(col_b).alias(out))))
