"""Point location, table differences, code sets, gaps and quantiles on rows written by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.operators.changes import table_changes
from shoal.operators.clean import code_set, codes_in_set
from shoal.operators.order import interpolate_gaps, runs_without
from shoal.operators.profile import exact_quantiles, value_tallies
from shoal.operators.spatial import locate_points
from tests.conftest import spark_rows


def _ring(points: list[tuple]) -> str:
    return "\n" + " ".join(f"{x},{y},0" for x, y in points) + "\n"


def test_points_in_polygons(spark):
    """A square, an L-shaped ring that reaches into it, and a second ring with the square's name."""
    square = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    corner = [(2, 2), (9, 2), (9, 3), (3, 3), (3, 9), (2, 9), (2, 2)]
    far = [(20, 20), (21, 20), (20, 21), (20, 20)]
    points = [(1, 1.0, 1.0), (2, 2.5, 2.5), (3, 8.0, 2.5), (4, 8.0, 8.0), (5, 20.2, 20.2), (6, 20.9, 20.9),
              (7, -50.0, 1.0), (8, None, 1.0), (1, 1.0, 1.0)]
    expected = [(1, "square"), (1, "square"), (2, "square"), (2, "corner"), (3, "corner"), (4, None),
                (5, "square"), (6, None), (7, None), (8, None)]
    df = spark.createDataFrame(points, "id int, longitude double, latitude double")
    turned = [square[2:] + square[1:3], corner[::-1], far[::-1]]
    for rings in ([square, corner, far], turned):
        for cells in (1, 7, 64):
            polygons = spark.createDataFrame(
                list(zip(["square", "corner", "square"], map(_ring, rings))), "name string, coordinates string")
            found = locate_points(df, polygons, cells=cells).select("id", "polygon")
            assert sorted(spark_rows(found), key=str) == sorted(expected, key=str)
    assert locate_points(df, polygons.limit(0)).where("polygon is null").count() == len(points)


def test_table_changes(spark):
    schema = "id long, source string, name string, note string, size double"
    old = [(1, "a", "x", None, 0.0), (1, "b", "x", None, 1.0), (2, "a", None, "x", 2.0), (3, "a", "y", "", None),
           (4, "a", "gone", None, None)]
    new = [(1, "a", "x", None, -0.0), (1, "b", "X", None, 1.5), (2, "a", "x", None, 2.0), (3, "a", "y", None, None),
           (5, "a", None, None, None)]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert sorted(spark_rows(table_changes(after, before, ["id", "source"]))) == [
        (1, "b", "changed", "name,size"), (2, "a", "changed", "name,note"), (3, "a", "changed", "note"),
        (4, "a", "removed", None), (5, "a", "added", None)]
    assert table_changes(after, after, ["id", "source"]).count() == 0
    assert table_changes(after.limit(0), before, ["id", "source"]).where("change = 'removed'").count() == 5


def test_code_sets_ignore_order_case_and_repetition(spark):
    df = spark.createDataFrame([("BCA",), ("aabcz",), ("cbA",), ("",), (None,), ("zz",)], "packed string")
    bits = code_set(F.col("packed"), "ABC")
    assert spark_rows(df.select(bits, codes_in_set(bits, "ABC"))) == 3 * [(7, ["A", "B", "C"])] + 3 * [(0, [])]


def test_runs_without_records(spark):
    days = [("a", 1, False), ("a", 3, False), ("a", 4, True), ("a", 9, False), ("a", 10, True), ("a", 11, True),
            ("a", 12, False), ("b", 1, True), ("c", 5, False)]
    df = spark.createDataFrame([(*d, 10) for d in days], "field string, day int, seen boolean, rows long")
    found = runs_without(df, "day", "seen", ["field"])
    assert sorted(spark_rows(found), key=str) == [
        ("a", 1, 3, 2, 20, 4), ("a", 12, 12, 1, 10, None), ("a", 9, 9, 1, 10, 10), ("c", 5, 5, 1, 10, None)]


def test_interpolated_gaps(spark):
    rows = [(1, None), (2, 10.0), (3, None), (6, 30.0), (8, None)]
    df = spark.createDataFrame(rows, "mile int, latitude double")
    assert spark_rows(interpolate_gaps(df, "mile", ["latitude"]).orderBy("mile")) == [
        (1, 10.0), (2, 10.0), (3, 15.0), (6, 30.0), (8, 30.0)]
    nothing = interpolate_gaps(df.where("latitude is null"), "mile", ["latitude"])
    assert nothing.where("latitude is null").count() == 3


def test_quantiles_across_partitions(spark):
    """Many distinct values, a value that holds most rows, and a column without any."""
    values = [float(x * x % 997) for x in range(800)] + [5.0] * 1500 + [None] * 7
    df = spark.createDataFrame([(v, None, 3) for v in values], "a double, b double, c int")
    found = {r["column_name"]: r["quantiles"] for r in
             exact_quantiles(value_tallies(df, ["a", "b", "c"]), [0.0, 0.1, 0.8, 1.0]).collect()}
    expected = [float(q) for q in np.quantile([v for v in values if v is not None], [0, 0.1, 0.8, 1])]
    assert found == {"a": pytest.approx(expected), "c": [3.0] * 4}
