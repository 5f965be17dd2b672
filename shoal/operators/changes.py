"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.joins import checked_broadcast
from shoal.session import checkpoint_dir


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart, NULLs and their places included."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit(1), nulls, *columns).alias("b"))


def table_changes(new: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """The key of every row that differs between two versions, which have the same columns and a
    unique ``key`` without NULLs.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` lists the differing
    columns of a changed row in the order of ``new``, joined by commas. NULL equals NULL. Only keys
    and digests of all rows are shuffled; whole rows are fetched for changed keys alone, in a second
    pass over both tables, which should therefore be stored ones.
    """
    checkpoint_dir(new.sparkSession)
    values = [c for c in new.columns if c not in key]
    after = new.select(*key, row_digest(values).alias("__after"))
    before = old.select(*key, row_digest(values).alias("__before"))
    change = (F.when(F.col("__before").isNull(), "added").when(F.col("__after").isNull(), "removed")
              .otherwise("changed"))
    differing = (after.join(before, key, "full").where(~F.col("__after").eqNullSafe(F.col("__before")))
                 .select(*key, change.alias("change")).checkpoint())
    changed = checked_broadcast(differing.where("change = 'changed'").drop("change"))
    pairs = (new.join(changed, key).withColumnsRenamed({c: f"__new_{c}" for c in values})
             .join(old.join(changed, key), key))
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"__new_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in values]))
    # A digest also tells apart what compares as equal, such as 0.0 and -0.0.
    compared = (pairs.select(*key, F.lit("changed").alias("change"), names.alias("names"))
                .where(F.size("names") > 0)
                .select(*key, "change", F.array_join("names", ",").alias("changed_columns")))
    return differing.where("change != 'changed'").withColumn(
        "changed_columns", F.lit(None).cast("string")).unionByName(compared)
