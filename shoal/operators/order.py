"""Total orders, stable positions and slices without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoal.session import checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1..n in the given order (which should be total).

    Rows are range-partitioned and sorted within partitions, tagged with their partition and a
    per-partition increasing id, and checkpointed to the shared checkpoint folder so the order is
    fixed and survives executor loss. Offsets come from one count per partition (a table as
    small as the partition count); no step gathers the rows into one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"),
                                        F.min("__mono").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__first",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__mono") - F.col("__first") + 1)
                        .cast("bigint"))
            .drop("__pid", "__mono", "__first", "__offset"))


def slice_rows(df: DataFrame, order: list[Column], offset: int, n: int,
               name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of the total order, with their position.

    Each partition keeps only its first ``offset + n`` rows (a bounded top-k), so only those
    reach the final merge.
    """
    head = df.orderBy(*order).limit(offset + n)
    w = Window.orderBy(*order)
    return (head.withColumn(name, F.row_number().over(w).cast("bigint"))
            .where(F.col(name) > offset))


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first whole row of each key in the order of ``order`` (ties broken by the remaining
    columns, so the choice is deterministic).

    One aggregation keeps the smallest (order, row) struct per key; it combines map-side, so a
    key holding a large share of the rows is reduced in every task before the shuffle, and no
    window has to sort a whole key group in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = [c for c in order if c in rest] + [c for c in rest if c not in order]
    best = F.min(F.struct(*[F.col(c).alias(c) for c in ordered]))
    return (df.groupBy(*keys).agg(best.alias("__first"))
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])
            .select(*df.columns))


def runs_without(days: DataFrame, order: str, recorded: str, by: list[str], rows: str = "rows") -> DataFrame:
    """(by, first, last, steps, rows, resumed): the longest stretches of successive steps without
    ``recorded``, per group. ``resumed`` is the step after the stretch, NULL if it lasts to the end.

    One task sees all steps of a group, so ``days`` should hold one row per group and step.
    """
    steps = Window.partitionBy(*by).orderBy(order)
    marked = days.withColumns({"__run": F.count_if(F.col(recorded)).over(steps), "__next": F.lead(order).over(steps)})
    return (marked.where(~F.col(recorded)).groupBy(*by, "__run")
            .agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("steps"),
                 F.sum(rows).cast("bigint").alias("rows"), F.max_by("__next", order).alias("resumed"))
            .drop("__run"))


def interpolate_gaps(df: DataFrame, position: str, values: list[str]) -> DataFrame:
    """Fills rows whose ``values`` are NULL from the nearest rows on both sides that have them, in
    proportion to the distance in ``position``, or from the nearest one if only one side has any.

    One task sees all rows, so ``df`` should hold one row per position of a short scale.
    """
    order = Window.orderBy(position)
    known = F.struct(F.col(position).alias("at"), *values)
    sides = {"__low": F.last(F.when(F.col(values[0]).isNotNull(), known), ignorenulls=True).over(
                 order.rowsBetween(Window.unboundedPreceding, 0)),
             "__high": F.first(F.when(F.col(values[0]).isNotNull(), known), ignorenulls=True).over(
                 order.rowsBetween(0, Window.unboundedFollowing))}
    low, high = F.col("__low"), F.col("__high")
    share = F.coalesce(F.try_divide(F.col(position) - low["at"], high["at"] - low["at"]), F.lit(0.0))
    return (df.withColumns(sides).withColumns({
        v: F.coalesce(low[v] + (high[v] - low[v]) * share, low[v], high[v]) for v in values})
        .drop("__low", "__high"))
