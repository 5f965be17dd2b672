"""Generic operators on small rows built here, odd rows (NULLs, repeats, stray case) included."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from shoal.functions.text import (collapse_repeats, digits_to_number, leading_number,
                                  list_tokens, normalize_name, sort_chars, title_case)
from shoal.operators.clean import (classify_membership, fill_since, in_values, match_pattern,
                                   merge_by_era, merge_flag_code, namespace_key, split_key_suffix)
from shoal.operators.joins import decode_lookup, enrich_left, fill_from_lookup, unmatched_keys
from shoal.operators.order import first_per_key, slice_rows, with_position
from shoal.operators.profile import (agreement_count, bin_of, count_distinct_values,
                                     frequency_table, histogram, numeric_summary)
from shoal.operators.rules import RuleBook, rule_conflicts
from shoal.operators.spatial import polygon_area, polygon_centroid
from shoal.sources.catalog import DimensionKeyError, dimension_scan


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_text_helpers(spark):
    s = "x string"
    assert values(spark, [("ECB",), ("CC",), (None,)], s, sort_chars("x")) == ["BCE", "CC", None]
    assert values(spark, [("CCD",), ("CBC",), (None,)], s, collapse_repeats("x")) == \
        ["CD", "CBC", None]
    assert values(spark, [("g-95  side",), ("k-42 (side)",), ("MO'S ditch",)], s,
                  normalize_name("x")) == ["G 95 Side", "K42 Side", "Mos Ditch"]
    assert values(spark, [("lower eye-pool (side/main)",), ("big bar,mcfarland",)], s,
                  title_case("x")) == ["Lower Eye-Pool (Side/Main)", "Big Bar,Mcfarland"]
    assert values(spark, [("2",), ("2F",), (" 3",), ("3.5",), (None,)], s,
                  digits_to_number("x", "int", strip_spaces=True)) == [2, None, 3, None, None]
    assert values(spark, [("329.5",), ("77-80",), ("A12",)], s, leading_number("x")) == \
        [329, 77, None]
    assert values(spark, [("26, 33,29-32",), ("19.23.24.25.",), (None,), (" , ",)], s,
                  list_tokens("x")) == [["26", "33", "29", "32"], ["19.23.24.25."], None, []]


def test_cleaning_helpers(spark):
    s = "x string"
    labels = ["77-80", "446/449"]
    assert values(spark, [("77-80",), ("77",), (None,)], s, ~in_values(F.col("x"), labels)) == \
        [False, True, True]
    assert values(spark, [("Eye-Pool",), (None,)], s, match_pattern(F.col("x"), "Pool")) == \
        [True, False]
    assert values(spark, [(20,), (21,), (None,)], "x int",
                  classify_membership(F.col("x"), list(range(1, 21)), "permanent", "random")) \
        == ["permanent", "random", "random"]
    assert values(spark, [(3,)], "x bigint", namespace_key(F.col("x"), "historical")) == \
        ["3_historical"]
    d = "t string, d date"
    rows = [(None, dt.date(2014, 12, 31)), (None, dt.date(2015, 1, 1)), ("permanent", None)]
    assert values(spark, rows, d, fill_since(F.col("t"), F.col("d"), 2015, "random")) == \
        [None, "random", "permanent"]
    rows = [("new", "old", dt.date(2005, 6, 1)), ("new", "old", dt.date(2006, 1, 1)),
            ("new", "old", None)]
    assert values(spark, rows, "a string, b string, d date",
                  merge_by_era(F.col("a"), F.col("b"), F.col("d"), 2005)) == ["old", "new", None]
    units = [("215A",), ("32a",), ("329.5",), ("77-80",)]
    df = spark.createDataFrame(units, s)
    u, sub = split_key_suffix(F.col("x"))
    assert [tuple(r) for r in df.select(u, sub).collect()] == \
        [("215", "A"), ("32", "A"), ("329.5", None), ("77-80", None)]


@pytest.mark.parametrize("as_set,expected", [
    (False, ["CD", "CBC", "CNA", "", None]),
    (True, ["CD", "BC", "C", "BE", "BE"]),
])
def test_woody_debris_merge(spark, as_set, expected):
    rows = [("CD", 1.0), ("BC", 1.0), (None, 1.0), ("BE", 0.0), ("BE", None)]
    got = values(spark, rows, "c string, lwd double",
                 merge_flag_code(F.col("c"), F.col("lwd"), as_set=as_set))
    assert got == expected


def rules_table(spark):
    # Made-up rules for the test: exact and regex rules interleaved, a repeated pattern, a
    # NULL target, several targets in one exact run, and one ruleset that drops unmatched values.
    rows = [
        ("sp", 1, "exact", "Chinook- Fall", "chinook", "keep"),
        ("sp", 2, "exact", "Chinook- Spring", "chinook", "keep"),
        ("sp", 3, "exact", "Squawfish", "pikeminnow", "keep"),
        ("sp", 4, "exact", "NO FISH", None, "keep"),
        ("sp", 5, "regex", "^Unid", "unidentified", "keep"),
        ("sp", 6, "exact", "Unid Sculpin", "sculpin", "keep"),
        ("sp", 7, "exact", "Squawfish", "other", "keep"),
        ("wx", 1, "exact", "CLR", "clear", "null"),
        ("wx", 2, "exact", "Clear", "clear", "null"),
        ("wx", 3, "regex", "^RA", "precipitation", "null"),
    ]
    return spark.createDataFrame(rows, "ruleset string, priority int, kind string, "
                                       "pattern string, target string, unmatched string")


def test_rulebook_first_match_and_policies(spark):
    book = RuleBook(rules_table(spark))
    df = spark.createDataFrame([("Chinook- Fall",), ("Squawfish",), ("NO FISH",),
                                ("Unid Sculpin",), ("Dace",), (None,), ("squawfish",)], "x string")
    got = [r[0] for r in df.select(book.apply("sp", F.col("x"))).collect()]
    assert got == ["chinook", "pikeminnow", None, "unidentified", "Dace", None, "squawfish"]
    w = spark.createDataFrame([("CLR",), ("clr",), ("RAIN",), (None,)], "x string")
    assert [r[0] for r in w.select(book.apply("wx", F.col("x"))).collect()] == \
        ["clear", None, "precipitation", None]
    conflicts = {(r.ruleset, r.priority): (r.reason, r.shadowed_by)
                 for r in rule_conflicts(rules_table(spark)).collect()}
    assert conflicts == {("sp", 6): ("regex_shadow", 5), ("sp", 7): ("repeat", 3)}


def test_rulebook_reads_a_large_rule_table_whole(spark):
    rows = rules_table(spark).unionByName(spark.range(21_000).selectExpr(
        "'many' AS ruleset", "cast(id AS int) AS priority", "'exact' AS kind",
        "concat('p', id) AS pattern", "concat('t', id % 7) AS target", "'keep' AS unmatched"))
    x = spark.createDataFrame([("p20999",), ("p3",), ("other",)], "x string")
    assert [r[0] for r in x.select(RuleBook(rows).apply("many", F.col("x"))).collect()] == [
        "t6", "t3", "other"]


def test_a_value_on_an_edge_starts_the_next_bin(spark):
    """Quotients such as (0.4 - 0.1) / 0.1 round to either side of the edge."""
    lo, hi, bins = 0.1, 3.1, 30
    w = (hi - lo) / bins
    edges = [lo + k * w for k in range(bins + 1)]
    df = spark.createDataFrame([(e,) for e in edges], "v double")
    counts = {r.bin: r.rows for r in histogram(df, "v", bins, bounds=(lo, hi)).collect()}
    assert counts == {b: 1 for b in range(1, bins)} | {bins: 2}


def test_lookup_joins(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "a"), (3, None), (4, "Z")], "id int, code string")
    # The code table's label column collides with a fact column by case only.
    dim = spark.createDataFrame([("A", "alpha"), ("B", "beta")], "Code string, Label string")
    got = {r.id: r.label for r in decode_lookup(facts, dim, "code", "Code", "Label",
                                                "label").collect()}
    assert got == {1: "alpha", 2: None, 3: None, 4: None}
    # NULL keys match each other in enrich_left, and a repeated key fans out
    dim2 = spark.createDataFrame([("A", 1), ("A", 2), (None, 9)], "k string, v int")
    rows = sorted((r.id, r.v) for r in enrich_left(facts, dim2, ["code"], ["k"], ["v"])
                  .collect())
    assert rows == [(1, 1), (1, 2), (2, None), (3, 9), (4, None)]
    assert sorted(r.id for r in unmatched_keys(facts, dim, "code", "Code").collect()) == [2, 3, 4]
    fine = spark.createDataFrame([("u1", "s1", 1.0, 2.0), ("u2", "s1", None, None),
                                  ("u3", "s9", None, None)],
                                 "unit string, section string, lat double, lon double")
    coarse = spark.createDataFrame([("s1", 5.0, 6.0)], "section string, lat double, lon double")
    out = {r.unit: (r.lat, r.lon, r.src) for r in
           fill_from_lookup(fine, coarse, ["section"], ["lat", "lon"], "src", "unit",
                            "section").collect()}
    assert out == {"u1": (1.0, 2.0, "unit"), "u2": (5.0, 6.0, "section"),
                   "u3": (None, None, None)}


def test_dimension_scan_checks_key(spark):
    folder = tempfile.mkdtemp(prefix="shoal-dim-test-")
    schema = "code string, label string"
    spark.createDataFrame([("A", "x"), ("B", "y")], schema).write.parquet(f"{folder}/good")
    spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z")], schema) \
        .write.parquet(f"{folder}/bad")
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    good = dimension_scan(spark, f"{folder}/good", st, ["code"])
    assert good.count() == 2
    with pytest.raises(DimensionKeyError):
        dimension_scan(spark, f"{folder}/bad", st, ["code"])


def test_orders_and_first_rows(spark):
    rows = [(k, i, f"v{i}") for k in ("hot", "cold") for i in range(5)] + [("cold", 0, "v0")]
    df = spark.createDataFrame(rows, "k string, i int, v string")
    first = {r.k: (r.i, r.v) for r in first_per_key(df, ["k"], ["i"]).collect()}
    assert first == {"hot": (0, "v0"), "cold": (0, "v0")}
    positioned = with_position(spark.range(0, 1000).select((999 - F.col("id")).alias("x")),
                               [F.col("x").asc()], partitions=7)
    assert [(r.x, r.position) for r in positioned.orderBy("position").collect()] == \
        [(i, i + 1) for i in range(1000)]
    sliced = slice_rows(spark.range(0, 20).toDF("x"), [F.col("x").asc()], 4, 6)
    assert [(r.position, r.x) for r in sliced.orderBy("position").collect()] == \
        [(p, p - 1) for p in range(5, 11)]


def test_profiles(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (None, 3.0), (None, None), (4.0, 4.0),
                                (2.0, 2.0)], "a double, b double")
    freq = {r.a: r.rows for r in frequency_table(df, "a").collect()}
    assert freq == {1.0: 1, 2.0: 2, None: 2, 4.0: 1}
    assert None not in {r.a for r in frequency_table(df, "a", include_null=False).collect()}
    assert tuple(count_distinct_values(df, "a").first()) == (4, 3, 2)
    assert tuple(agreement_count(df, "a", "b").first()) == (3, 3, 1, 1, 1)
    s = numeric_summary(df, "t", ["a"]).first()
    # quartiles at position 1 + (n-1)p of the sorted values 1, 2, 2, 4
    assert (s.n, s.nulls, s.min, s.q1, s.median, s.q3, s.max) == (4, 2, 1.0, 1.75, 2.0, 2.5, 4.0)
    assert math.isclose(s.mean, 2.25)
    h = histogram(df, "a", bins=3)
    assert sum(r.rows for r in h.collect()) == 4
    assert [r[0] for r in spark.createDataFrame([(1.0,), (4.0,)], "x double")
            .select(bin_of(F.col("x"), 1.0, 4.0, 3)).collect()] == [1, 3]


def test_polygon_measures_of_known_shapes(spark):
    # A closed 2 x 1 rectangle in degrees, listed clockwise and counter-clockwise.
    ring = "0,0,0 2,0,0 2,1,0 0,1,0 0,0,0"
    rev = "0,0,0 0,1,0 2,1,0 2,0,0 0,0,0"
    df = spark.createDataFrame([(1, "r", f"\n {ring} \n"), (2, "r", rev)],
                               "polygon_id int, name string, coordinates string")
    cent = {r.polygon_id: (r.longitude, r.latitude) for r in polygon_centroid(df).collect()}
    for c in cent.values():
        assert math.isclose(c[0], 1.0) and math.isclose(c[1], 0.5)
    area = {r.polygon_id: r for r in polygon_area(df, about_first_vertex=True).collect()}
    radius = 6378137.0
    y1 = radius * math.log(math.tan(math.pi / 4 + math.radians(1) / 2))
    expected = radius * math.radians(2) * y1
    for r in area.values():
        assert math.isclose(r.area_sq_m, expected, rel_tol=1e-12)
        assert math.isclose(r.ground_sq_m, expected * math.cos(math.radians(0.5)) ** 2,
                            rel_tol=1e-12)


def test_wall_clock_date_ignores_session_zone(spark):
    from shoal.functions.text import wall_clock_date

    df = spark.createDataFrame([(dt.datetime(2019, 5, 14, 6, 14, 1),),
                                (dt.datetime(2019, 5, 14, 23, 59, 59),), (None,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            fixed = spark.createDataFrame(df.collect(), "t timestamp")
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in fixed.select(wall_clock_date("t")).collect()]
            assert got == [dt.date(2019, 5, 14), dt.date(2019, 5, 14), None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_double_text_shortest_round_trip(spark):
    from shoal.operators.profile import double_text

    vals = [None, 0.0, 2.5, 0.1, 1e-05, 0.0005, 15000000.0, 1e16, 1e22, -2.5e-07, 750000.0]
    got = values(spark, [(v,) for v in vals], "x double", double_text(F.col("x")))
    assert got == [None if v is None else repr(v) for v in vals]
