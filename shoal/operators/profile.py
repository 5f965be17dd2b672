"""Profiles and audits: value lists, counts, summaries, histograms and key checks.

Every profile reads its input once: per-column statistics are gathered in a single aggregation
over the wide table and only the small result is reshaped to one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoal.operators.joins import WHOLE, numbers_in_blocks
from shoal.session import checkpoint_dir

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip text in plain notation for exponents -4 to 15 and
    scientific notation (``1e-05``, ``1.5e+16``) beyond, the way most tools print doubles.

    Spark prints the same shortest digits but switches to ``1.0E7`` style outside
    [1e-3, 1e7); such texts are rewritten from their mantissa digits and exponent.
    """
    s = c.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "")
    e = F.regexp_extract(s, pat, 4).cast("int")
    # Some JVMs print a 17th digit where 16 already identify the double; the 16-digit rounding
    # is used whenever it converts back to the same value.
    alt = F.format_string("%.15e", c)
    alt_pat = r"^-?(\d)\.(\d+)e([+-]\d+)$"
    shorter = F.coalesce(c.isNotNull() & (F.length(F.concat(lead, frac)) == 17)
                         & (alt.try_cast("double") == c), F.lit(False))
    lead = F.when(shorter, F.regexp_extract(alt, alt_pat, 1)).otherwise(lead)
    frac = F.when(shorter, F.regexp_replace(F.regexp_extract(alt, alt_pat, 2), "0+$", "")) \
        .otherwise(frac)
    e = F.when(shorter, F.regexp_extract(alt, alt_pat, 3).cast("int")).otherwise(e)
    digits = F.concat(lead, frac)
    sci = F.concat(sign, lead, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(""),
                   F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")),
                   F.abs(e).cast("string"))
    int_len = e + 1
    padded = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
    big = F.concat(sign, padded.substr(F.lit(1), int_len), F.lit("."),
                   F.when(F.length(digits) > int_len,
                          digits.substr(int_len + 1, F.length(digits)))
                   .otherwise(F.lit("0")))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    return (F.when(~s.contains("E"), s)
            .when((e >= 16) | (e < -4), sci)
            .when(e >= 0, big)
            .otherwise(small))


def as_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """A value as text: integers without decimals, doubles in shortest round-trip form (see
    ``double_text``), dates ISO."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    return c.cast("string")


def _unpivot_one_row(row_df: DataFrame, ids: list[str], entries: list[tuple[str, list[Column]]],
                     names: list[str]) -> DataFrame:
    """Reshapes a small aggregate result to one row per entry with the given field names."""
    structs = [F.struct(F.lit(label).alias(names[0]),
                        *[v.alias(n) for v, n in zip(values, names[1:])])
               for label, values in entries]
    return row_df.select(*ids, F.inline(F.array(*structs)))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows): each column's distinct values as text, NULL included.

    One scan; the values of all columns are stacked and counted with a partial (map-side)
    aggregation, so a hot value is combined before the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(F.col(c), types[c]).alias("value"))
        for c in cols])).alias("kv")).select("kv.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def group_count(df: DataFrame, keys: list[str | Column], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, col: str, include_null: bool = True,
                    name: str = "rows") -> DataFrame:
    """Rows per value of ``col``; NULL is one of the values unless ``include_null`` is off."""
    src = df if include_null else df.where(F.col(col).isNotNull())
    return group_count(src, [col], name)


def count_distinct_values(df: DataFrame, col: str) -> DataFrame:
    """(distinct_values, non_null_values, null_rows): distinct values of ``col`` with NULL
    counted as one value when present, distinct non-NULL values, and rows holding NULL."""
    c = F.col(col)
    non_null = F.count_distinct(c)
    nulls = F.count_if(c.isNull())
    return df.agg((non_null + F.when(nulls > 0, 1).otherwise(0)).alias("distinct_values"),
                  non_null.alias("non_null_values"), nulls.alias("null_rows"))


def agreement_count(df: DataFrame, a: str, b: str) -> DataFrame:
    """(both, equal, only_a, only_b, neither): how often two columns that should agree are both
    recorded, equal, or recorded on one side only."""
    x, y = F.col(a), F.col(b)
    return df.agg(F.count_if(x.isNotNull() & y.isNotNull()).alias("both"),
                  F.count_if(x == y).alias("equal"),
                  F.count_if(x.isNotNull() & y.isNull()).alias("only_a"),
                  F.count_if(x.isNull() & y.isNotNull()).alias("only_b"),
                  F.count_if(x.isNull() & y.isNull()).alias("neither"))


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return group_count(df, keys, name).where(F.col(name) > 1)


def value_tallies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows): how often each value of the numeric and date columns occurs, NULL
    included. Values are doubles, dates days since 1970-01-01. Each column is read and counted on its
    own, so rows aren't copied and a common value combines before the shuffle."""
    types = {f.name: f.dataType for f in df.schema.fields}
    tallies = None
    for c in cols:
        x = F.unix_date(F.col(c)) if isinstance(types[c], T.DateType) else F.col(c)
        tally = (df.groupBy(x.cast("double").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(c).alias("column_name"), "value", "rows"))
        tallies = tally if tallies is None else tallies.unionByName(tally)
    return tallies


def exact_quantiles(tallies: DataFrame, shares: list[float]) -> DataFrame:
    """(column_name, quantiles): for each share p the value at position 1 + (n - 1) p of the column's n
    sorted values, interpolated between neighbours, from ``value_tallies``.

    The tallies are range-partitioned, and totals per partition tell which ones hold the wanted
    positions; only those are counted through, each in its own task.
    """
    spark = tallies.sparkSession
    checkpoint_dir(spark)
    placed = (tallies.where(F.col("value").isNotNull())
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "column_name", "value")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    in_order = Window.partitionBy("column_name").orderBy("part")
    totals = (placed.groupBy("column_name", "part").agg(F.sum("rows").alias("held"))
              .withColumns({"before": F.sum("held").over(in_order) - F.col("held"),
                            "n": F.sum("held").over(Window.partitionBy("column_name"))}))
    wanted = (totals.select("column_name", "part", "before", "held", F.posexplode(F.array(
        *[(F.col("n") - 1) * p for p in shares])).alias("number", "at"))
              .withColumn("position", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))))
              .where((F.col("position") >= F.col("before"))
                     & (F.col("position") < F.col("before") + F.col("held"))))
    parts = wanted.groupBy("column_name", "part", "before").agg(
        F.collect_list(F.struct("number", "at", "position")).alias("wanted"))
    up_to = F.sum("rows").over(Window.partitionBy("column_name", "part").orderBy("value"))
    found = (placed.join(F.broadcast(parts), ["column_name", "part"])
             .withColumn("end", F.col("before") + up_to)
             .select("column_name", "value", "end", "rows", F.inline("wanted"))
             .where((F.col("position") < F.col("end")) & (F.col("position") >= F.col("end") - F.col("rows"))))
    low, high = F.min_by("value", "position"), F.max_by("value", "position")
    return (found.groupBy("column_name", "number", "at")
            .agg((low + (high - low) * (F.col("at") - F.floor("at"))).alias("quantile"))
            .groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("number", "quantile")))
                                        .alias("by_number"))
            .select("column_name", F.transform(F.sequence(F.lit(0), F.lit(len(shares) - 1)),
                                               lambda i: F.element_at("by_number", i)).alias("quantiles")))


def numeric_summary(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, n, nulls, min, q1, median, q3, mean, max) per column.

    Quartiles interpolate between order statistics (position 1 + (n-1)p), like R's default and
    DuckDB's ``quantile_cont``. Dates count as days since 1970-01-01. Everything comes from one
    tally of the values; for continuous measures, of which few repeat, ``approx_quartiles`` does
    without it.
    """
    checkpoint_dir(df.sparkSession)
    tallies = value_tallies(df, cols).checkpoint()
    value, rows = F.col("value"), F.col("rows")
    n = F.coalesce(F.sum(F.when(value.isNotNull(), rows)), F.lit(0))
    summary = tallies.groupBy("column_name").agg(
        n.alias("n"), F.coalesce(F.sum(F.when(value.isNull(), rows)), F.lit(0)).alias("nulls"),
        F.min("value").alias("min"), F.try_divide(F.sum(value * rows), n).alias("mean"), F.max("value").alias("max"))
    names = df.sparkSession.range(1).select(F.explode(F.lit(cols)).alias("column_name"))
    q = F.col("quantiles")
    return (names.join(summary, "column_name", "left")
            .join(exact_quantiles(tallies, [0.25, 0.5, 0.75]), "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", F.coalesce("n", F.lit(0)).alias("n"),
                    F.coalesce("nulls", F.lit(0)).alias("nulls"), "min", q[0].alias("q1"), q[1].alias("median"),
                    q[2].alias("q3"), "mean", "max"))


def approx_quartiles(df: DataFrame, table_name: str, cols: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """(table_name, column_name, n, q1, median, q3) with a bounded-memory quantile sketch: each
    reported quantile's rank is within n/accuracy of the exact one."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    row = df.agg(*aggs)
    entries = [(c, [F.col(f"n{i}"), F.col(f"q{i}")[0], F.col(f"q{i}")[1], F.col(f"q{i}")[2]])
               for i, c in enumerate(cols)]
    out = _unpivot_one_row(row, [], entries, ["column_name", "n", "q1", "median", "q3"])
    return out.select(F.lit(table_name).alias("table_name"), "*")


def column_domains(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count, distinct_count, min_value, max_value) per column.

    Bounds are given for numeric and date columns only, as text. Each column is read and tallied on
    its own, so no row is copied; ``df`` should therefore be a stored table. Whole numbers are counted in
    blocks, since ids would otherwise be shuffled one by one.
    """
    columns = None
    for f in df.schema.fields:
        c, nothing = F.col("value"), F.lit(None)
        bounded = isinstance(f.dataType, NUMERIC + (T.DateType,))
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        # Bounds travel as (double, other text), so that one expression formats all doubles. The
        # checkpoint below keeps it from being copied into the plan of every column.
        bounds = [(b(c) if bounded and is_double == double else nothing).cast("double" if double else "string")
                  .alias(f"{name}_{'d' if double else 't'}")
                  for name, b in (("lo", F.min), ("hi", F.max)) for double in (True, False)]
        if isinstance(f.dataType, WHOLE):
            column = numbers_in_blocks(df, f.name).agg(
                F.coalesce(F.sum(F.when(F.col("__block").isNull(), F.col("__rows"))), F.lit(0)).alias("null_count"),
                F.coalesce(F.sum(F.bit_count("__found")), F.lit(0)).alias("distinct_count")
            ).crossJoin(df.select(F.col(f.name).alias("value")).agg(*bounds))
        else:
            tally = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            column = tally.agg(F.coalesce(F.sum(F.when(c.isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                               F.count(c).alias("distinct_count"), *bounds)
        column = column.withColumn("column_name", F.lit(f.name))
        columns = column if columns is None else columns.unionByName(column)
    checkpoint_dir(df.sparkSession)
    return columns.checkpoint().select(F.lit(table_name).alias("table_name"), "column_name", "null_count", "distinct_count",
                          *[F.coalesce(F.col(f"{b}_t"), double_text(F.col(f"{b}_d"))).alias(name)
                            for b, name in (("lo", "min_value"), ("hi", "max_value"))])


def histogram_bounds(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """(min, max) of a column: one aggregation whose single-row result is fetched."""
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"),
                 F.max(F.col(col).cast("double")).alias("hi")).first()
    return row.lo, row.hi


def bin_of(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins of ``x`` on [lo, hi]; ``hi`` falls in the last bin and every
    value falls in bin 1 when lo = hi. A value on an edge belongs to the bin that starts there:
    the quotient may round to either side, so it is checked against the edges themselves."""
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    w, value = (hi - lo) / bins, x.cast("double")
    raw = F.floor((value - F.lit(lo)) / F.lit(w)) + 1
    near = (raw + F.when(value >= bin_edge(lo, w, raw), 1).otherwise(0)
            - F.when(value < bin_edge(lo, w, raw - 1), 1).otherwise(0))
    return F.least(F.greatest(near, F.lit(1)), F.lit(bins)).cast("int")


def bin_edge(lo: float, width: float, number: Column) -> Column:
    """Upper edge of a bin, and lower edge of the next one."""
    return F.lit(lo) + number * F.lit(width)


def histogram(df: DataFrame, col: str, bins: int = 30, by: list[str] | None = None,
              extra: list[Column] | None = None, bounds=None,
              weight: str | None = None) -> DataFrame:
    """Counts of non-null ``col`` in equal-width bins from its minimum to its maximum.

    Without ``by``: one row per bin (empty bins included) with lower, upper and rows. With
    ``by``: one row per (group, bin) that has rows, plus any ``extra`` aggregates. ``weight``
    names a column of row counts when ``df`` is already a tally of (value, rows).
    """
    spark = df.sparkSession
    lo, hi = bounds if bounds is not None else histogram_bounds(df, col)
    if lo is None:
        if by:
            return df.limit(0).select(*by, F.lit(None).cast("int").alias("bin"),
                                      F.lit(0).cast("bigint").alias("rows"))
        return spark.range(0).select(F.lit(None).cast("int").alias("bin"),
                                     F.lit(None).cast("double").alias("lower"),
                                     F.lit(None).cast("double").alias("upper"),
                                     F.lit(0).cast("bigint").alias("rows"))
    binned = df.where(F.col(col).isNotNull()).withColumn("bin", bin_of(F.col(col), lo, hi, bins))
    rows = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    aggs = [rows.alias("rows"), *(extra or [])]
    if by:
        return binned.groupBy(*by, "bin").agg(*aggs)
    counts = binned.groupBy("bin").agg(*aggs)
    w = (hi - lo) / bins
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        bin_edge(lo, w, F.col("id") - 1).alias("lower"),
        bin_edge(lo, w, F.col("id")).alias("upper"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows")))


def side_by_side(a: DataFrame, b: DataFrame, value_a: str, value_b: str,
                 name_a: str, name_b: str) -> DataFrame:
    """(value, <name_a>, <name_b>): each value's row count in two inputs, zero where absent,
    NULL counted as a value. One union and one partially aggregated shuffle."""
    left = a.select(F.col(value_a).cast("string").alias("value"), F.lit(1).alias("__a"),
                    F.lit(0).alias("__b"))
    right = b.select(F.col(value_b).cast("string").alias("value"), F.lit(0).alias("__a"),
                     F.lit(1).alias("__b"))
    return (left.unionByName(right).groupBy("value")
            .agg(F.sum("__a").cast("bigint").alias(name_a),
                 F.sum("__b").cast("bigint").alias(name_b)))


def key_audit(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """(table_name, key_columns, rows, null_keys, repeated_keys, rows_in_repeats) for one key.

    Rows with any NULL key column are counted and left out of the repeat check.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    repeated = ~any_null & (F.col("n") > 1)
    return per_key.agg(
        F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("rows_in_repeats"))
