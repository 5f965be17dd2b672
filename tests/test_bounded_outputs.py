"""Queries whose output is bounded rather than exact: approximate quartiles and map jitter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoal.plans import locations, profiles
from shoal.sources.catalog import SourceCatalog

COLUMNS = {"fish_counts": ["Count", "EstSize", "WaterDepthM"],
           "fish_counts_early": ["Number", "FL", "Depth", "Velocity"]}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_quartiles_within_rank_tolerance(spark, request, which):
    source = request.getfixturevalue(which)
    src = SourceCatalog(spark, source)
    out = {(r.table_name, r.column_name): r
           for r in profiles.approx_numeric_profile(spark, source).collect()}
    assert set(out) == {(t, c) for t, cs in COLUMNS.items() for c in cs}
    for table, cols in COLUMNS.items():
        df = src.table(table)
        for c in cols:
            row = out[(table, c)]
            x = F.col(c).cast("double")
            n = df.where(x.isNotNull()).count()
            assert row.n == n
            for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
                if n == 0:
                    assert q is None
                    continue
                below = df.where(x < q).count()
                at_most = df.where(x <= q).count()
                assert at_most > below, f"{table}.{c}: {q} is not a value of the column"
                # some rank r of the value q lies in [below + 1, at_most]
                nearest = min(max(p * n, below + 1), at_most)
                assert abs(nearest - p * n) <= 0.01 * n, (table, c, p, q)


def test_jitter_is_bounded_and_reproducible(spark, small_dir):
    a = locations.jittered_river_miles(spark, small_dir)
    b = locations.jittered_river_miles(spark, small_dir)
    miles = sorted({r.river_mile for r in a.select("river_mile").distinct().collect()})
    gaps = [y - x for x, y in zip(miles, miles[1:])]
    d = min(gaps) if gaps else (abs(miles[0]) / 50 or 1)
    bound = locations.JITTER_FACTOR * d / 5
    rows_a = sorted(a.collect(), key=lambda r: (r.unit, r.unit_sub_level, r.area_sq_m))
    rows_b = sorted(b.collect(), key=lambda r: (r.unit, r.unit_sub_level, r.area_sq_m))
    assert rows_a == rows_b
    assert len(rows_a) == SourceCatalog(spark, small_dir).unit_centroids.join(
        SourceCatalog(spark, small_dir).river_mile_units,
        F.col("unit").cast("string") == F.col("SnorkelSections")).count()
    assert all(abs(r.jittered - r.river_mile) <= bound + 1e-9 for r in rows_a)
    assert len({r.jittered for r in rows_a}) > len(miles)
