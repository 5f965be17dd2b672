"""Shared fixtures: one local Spark session, the test-data folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

SOURCE_TABLES = ["snorkel_surveys", "snorkel_surveys_early", "fish_counts", "fish_counts_early",
                 "species_codes", "species_taxa", "weather_codes", "section_units",
                 "unit_centroids", "river_mile_units", "section_polygons", "recode_rules"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("shoal-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoal-test-ckpt-"))
    if not session.conf.get("spark.shoal.output.dir", None):
        session.conf.set("spark.shoal.output.dir", tempfile.mkdtemp(prefix="shoal-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.execute("SET TimeZone = 'UTC'")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.10g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y, rel_tol: float) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, rel_tol) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9)
    return False


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 0.0):
    """Equal as multisets of rows; floats are compared rounded to six places, or within
    ``rel_tol`` when it is given (for sums of large products, whose last digits depend on the
    order of summation)."""
    if rel_tol:
        a = sorted((tuple(v for v in r) for r in actual), key=_key)
        e = sorted((tuple(v for v in r) for r in expected), key=_key)
        assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
        for x, y in zip(a, e):
            assert _close(x, y, rel_tol), f"{x} != {y}"
        return
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
