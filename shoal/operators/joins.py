"""Lookup joins with explicit NULL semantics and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.session import checkpoint_dir

# Largest lookup broadcast to every task without question. Larger sides are left to the
# planner (sort-merge join, or AQE's own runtime broadcast when the measured size is small).
BROADCAST_MAX_ROWS = 200_000
# The same for a bare list of ids, which takes about 50 bytes an id.
BROADCAST_MAX_IDS = 2_000_000
# Consecutive whole numbers that share a row; a power of two, 64 at most (a bigint has a bit for each).
BLOCK = 64
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

_checked: dict[tuple, bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; the check reads at most ``max_rows + 1``
    rows and is remembered per plan and set of input files (a rewritten table has new files)."""
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its row count is proven to be within ``max_rows``; otherwise
    ``df`` unchanged, so the planner falls back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows that alone have their ``key``, rows that share it), so that only the latter need be shuffled
    to find copies.

    Keys are counted and compared by their hash: NULL is a key like others, and a collision just puts two
    rows among those that share one. If millions of keys repeat, all rows are given as such. Whole numbers
    are only counted in blocks that have more rows than numbers.
    """
    checkpoint_dir(df.sparkSession)
    hashed, counted = F.xxhash64(key), df
    if isinstance(df.schema[key].dataType, WHOLE):
        crowded = (numbers_in_blocks(df, key).where(F.col("__rows") > F.coalesce(F.bit_count("__found"), F.lit(1)))
                   .select("__block").checkpoint())
        if fits_broadcast(crowded, BROADCAST_MAX_IDS):
            counted = df.join(F.broadcast(crowded), _number_block(F.col(key)).eqNullSafe(F.col("__block")), "left_semi")
    repeated = (counted.groupBy(hashed.alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("__id").checkpoint())
    if not fits_broadcast(repeated, BROADCAST_MAX_IDS):
        return df.where(F.lit(False)), df
    alone, shared = (df.join(F.broadcast(repeated), hashed == F.col("__id"), how) for how in ("left_anti", "left_semi"))
    return alone, shared


def numbers_in_blocks(df: DataFrame, column: str) -> DataFrame:
    """(__block, __found, __rows): which of ``BLOCK`` consecutive whole numbers ``column`` holds, a bit for
    each, and in how many rows. NULL is a block without bits. Numbers that stand close together in the
    table combine before the shuffle, even if none repeats; scattered ones take a row each at most."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(F.col(column)).cast("int"))
    return (df.groupBy(_number_block(F.col(column)).alias("__block"))
            .agg(F.bit_or(bit).alias("__found"), F.count(F.lit(1)).alias("__rows")))


def in_blocks(df: DataFrame, key: Column, flag: Column, value: str) -> DataFrame:
    """(__block, __values): the ``value`` of every (whole number ``key``, boolean ``flag``), which is
    unique, with those of ``BLOCK`` consecutive keys in one row. Keys that are numbered through take a
    few bytes each this way, so millions fit a broadcast; scattered ones stay as many rows as they were."""
    entry = F.struct(_place(key).alias("place"), F.col(value).alias("value"))
    return (df.where(key.isNotNull()).groupBy(_block(key, flag).alias("__block"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias("__values")))


def join_blocks(df: DataFrame, blocks: DataFrame, key: Column, flag: Column, out: str) -> DataFrame:
    """Inner join adding ``out``, the value that ``in_blocks`` holds for (``key``, ``flag``)."""
    return (df.join(F.broadcast(blocks), _block(key, flag) == F.col("__block"))
            .withColumn(out, F.try_element_at("__values", _place(key))).where(F.col(out).isNotNull())
            .drop("__block", "__values"))


def _block(key: Column, flag: Column) -> Column:
    return _number_block(key) * 2 + flag.cast("int")


def _number_block(key: Column) -> Column:
    return F.shiftright(key.cast("bigint"), BLOCK.bit_length() - 1)


def _place(key: Column) -> Column:
    return key.bitwiseAND(F.lit(BLOCK - 1)).cast("tinyint")


def _eq(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def decode_lookup(df: DataFrame, dim: DataFrame, code: str, key: str, label: str, out: str,
                  null_safe: bool = False) -> DataFrame:
    """Adds ``out`` = the ``label`` of the ``dim`` row whose ``key`` equals ``code``.

    Unknown codes give NULL. The dimension columns are aliased before the join, so names that
    collide with fact columns (even by case only) never clash.
    """
    k, v = f"__{out}_key", f"__{out}_label"
    small = checked_broadcast(dim.select(F.col(key).alias(k), F.col(label).alias(v)))
    return (df.join(small, _eq(F.col(code), F.col(k), null_safe), "left")
            .withColumnRenamed(v, out).drop(k))


def enrich_left(df: DataFrame, dim: DataFrame, left_on: list[str], right_on: list[str],
                cols: list[str], null_safe: bool = True, broadcast: bool = True) -> DataFrame:
    """Left join adding ``cols`` of ``dim``. NULL keys match each other when ``null_safe``
    (as in R joins) and repeated dimension keys fan out, exactly like a relational left join."""
    ren = {c: f"__r_{c}" for c in {*right_on, *cols}}
    right = dim.select(*[F.col(c).alias(a) for c, a in ren.items()])
    if broadcast:
        right = checked_broadcast(right)
    cond = None
    for lk, rk in zip(left_on, right_on):
        term = _eq(F.col(lk), F.col(ren[rk]), null_safe)
        cond = term if cond is None else cond & term
    out = df.join(right, cond, "left")
    for c in cols:
        out = out.withColumn(c, F.col(ren[c]))
    return out.drop(*ren.values())


def unmatched_keys(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
                   null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` matches no ``dim`` key (a left anti join)."""
    dk = dim_key or key
    right = dim.select(F.col(dk).alias("__dim_key")).where(F.col("__dim_key").isNotNull()
                                                           if not null_safe else F.lit(True))
    return df.join(right.distinct(), _eq(F.col(key), F.col("__dim_key"), null_safe), "left_anti")


def fill_from_lookup(df: DataFrame, coarse: DataFrame, on: list[str], cols: list[str],
                     source_col: str | None = None, fine_label: str = "fine",
                     coarse_label: str = "coarse") -> DataFrame:
    """Fills NULL ``cols`` from ``coarse`` (one row per ``on`` key), preferring the existing
    (finer) values. Optionally records where each row's values came from."""
    ren = {c: f"__coarse_{c}" for c in cols}
    right = coarse.select(*on, *[F.col(c).alias(a) for c, a in ren.items()])
    # The choice is made once per row, from the values before any column is replaced.
    out = (df.join(right, on, "left")
           .withColumn("__fine", F.col(cols[0]).isNotNull())
           .withColumn("__coarse", F.col(ren[cols[0]]).isNotNull()))
    fine_present, coarse_present = F.col("__fine"), F.col("__coarse")
    replaced = {c: F.when(fine_present, F.col(c)).otherwise(F.col(ren[c])) for c in cols}
    if source_col:
        replaced[source_col] = (F.when(fine_present, F.lit(fine_label))
                                .when(coarse_present, F.lit(coarse_label)))
    return out.withColumns(replaced).drop(*ren.values(), "__fine", "__coarse")
