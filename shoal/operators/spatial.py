"""Planar measures of digitised polygons, computed per polygon row.

A polygon row carries its ring as text (``lon,lat,alt`` triples separated by white space).
Area and centroid are folded over the ring's vertex arrays with Spark's higher-order functions,
so each polygon is measured where it is read: no shuffle, no window, whatever the vertex count.
By default the sums are the textbook shoelace sums about the coordinate origin, so results
agree with other implementations of the same formula to the last digits; ``about_first_vertex``
takes them about the ring's first vertex instead, which avoids the cancellation error of
multiplying large coordinates (about eight significant digits are otherwise lost).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.order import with_position

#: Cells along each side of the grid that points and polygons are joined on, and the most polygon
#: edges in all cells that are sent to every task.
GRID_CELLS = 64
BROADCAST_EDGES = 1_000_000

EARTH_RADIUS_M = 6378137.0  # WGS84 semi-major axis, the Web Mercator sphere radius


def ring_tokens(coords: Column) -> Column:
    """The vertex tokens of a ring text, surrounding white space removed."""
    trimmed = F.regexp_replace(coords, r"^\s+|\s+$", "")
    return F.filter(F.split(trimmed, r"\s+"), lambda t: t != "")


def ring_points(coords: Column) -> Column:
    """array<struct<lon: double, lat: double>> of a ring text (altitude dropped)."""
    return F.transform(ring_tokens(coords), lambda t: F.struct(
        F.split(t, ",")[0].cast("double").alias("lon"),
        F.split(t, ",")[1].cast("double").alias("lat")))


def number_polygons(df: DataFrame, name: str, coords: str, out: str = "polygon_id") -> DataFrame:
    """Numbers polygon rows 1..n by (name, ring text) in code-point order."""
    return (with_position(df, [F.col(name).asc(), F.col(coords).asc()], out)
            .withColumn(out, F.col(out).cast("int")))


def polygon_vertices(polygons: DataFrame, name: str = "name", coords: str = "coordinates",
                     polygon_id: str = "polygon_id") -> DataFrame:
    """(polygon_id, name, position, lon, lat): one row per vertex, the closing one included."""
    return (polygons.select(polygon_id, name, F.posexplode(ring_points(F.col(coords)))
                            .alias("__pos", "__pt"))
            .select(polygon_id, name, (F.col("__pos") + 1).cast("int").alias("position"),
                    F.col("__pt.lon").alias("lon"), F.col("__pt.lat").alias("lat")))


def _mercator(p: Column) -> Column:
    lon, lat = p["lon"], p["lat"]
    return F.struct((F.lit(EARTH_RADIUS_M) * F.radians(lon)).alias("x"),
                    (F.lit(EARTH_RADIUS_M)
                     * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))).alias("y"))


def _planar(p: Column) -> Column:
    return F.struct(p["lon"].alias("x"), p["lat"].alias("y"))


def _moments(df: DataFrame, points: str, out: str, about_first_vertex: bool = False
             ) -> DataFrame:
    """Adds ``out`` = struct(a2, sx, sy, ox, oy) of the ring of (x, y) points in column
    ``points``: twice the signed area and the first moments (times 6A), all taken about the
    origin (ox, oy): (0, 0), or the ring's first vertex when ``about_first_vertex``. Each vertex
    is paired with its successor (wrapping around) by zipping the array with its rotation, and
    the pairs are folded once."""
    pts = F.col(points)
    o = (F.element_at(pts, 1) if about_first_vertex
         else F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y")))
    rel = F.transform(pts, lambda p: F.struct((p["x"] - o["x"]).alias("x"),
                                              (p["y"] - o["y"]).alias("y")))
    staged = df.withColumn("__rel", rel).withColumn("__o", o)
    r = F.col("__rel")
    nxt = F.concat(F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), F.slice(r, 1, 1))
    pairs = F.arrays_zip(r.alias("a"), nxt.alias("b"))

    def step(acc, pair):
        p0, p1 = pair["a"], pair["b"]
        cross = p0["x"] * p1["y"] - p1["x"] * p0["y"]
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["sx"] + (p0["x"] + p1["x"]) * cross).alias("sx"),
                        (acc["sy"] + (p0["y"] + p1["y"]) * cross).alias("sy"))

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    acc = F.aggregate(pairs, zero, step)
    return (staged.withColumn(out, F.struct(acc["a2"].alias("a2"), acc["sx"].alias("sx"),
                                            acc["sy"].alias("sy"), F.col("__o.x").alias("ox"),
                                            F.col("__o.y").alias("oy")))
            .drop("__rel", "__o"))


def polygon_area(polygons: DataFrame, name: str = "name", coords: str = "coordinates",
                 polygon_id: str = "polygon_id", about_first_vertex: bool = False) -> DataFrame:
    """(polygon_id, name, area_sq_m, ground_sq_m) per polygon.

    area_sq_m is the shoelace area of the ring projected to Web Mercator metres; ground_sq_m
    scales it by cos^2 of the mean latitude of the ring's distinct vertices, undoing the
    projection's areal stretch.
    """
    p = polygons.select(polygon_id, name, ring_points(F.col(coords)).alias("__pts"))
    p = p.withColumn("__xy", F.transform("__pts", _mercator))
    distinct_lat = F.transform(F.array_distinct("__pts"), lambda q: q["lat"])
    p = p.withColumn("__lat", F.aggregate(distinct_lat, F.lit(0.0), lambda a, v: a + v)
                     / F.size(distinct_lat))
    m = _moments(p, "__xy", "__m", about_first_vertex)
    area = F.abs(F.col("__m.a2")) / 2
    return m.select(polygon_id, name, area.alias("area_sq_m"),
                    (area * F.pow(F.cos(F.radians("__lat")), 2)).alias("ground_sq_m"))


def polygon_centroid(polygons: DataFrame, name: str = "name", coords: str = "coordinates",
                     polygon_id: str = "polygon_id", about_first_vertex: bool = False
                     ) -> DataFrame:
    """(polygon_id, name, longitude, latitude): area-weighted centroid of the planar ring
    (x = lon, y = lat). Reversing the vertex order leaves it unchanged."""
    p = polygons.select(polygon_id, name, F.transform(ring_points(F.col(coords)), _planar)
                        .alias("__xy"))
    m = _moments(p, "__xy", "__m", about_first_vertex)
    six_a = F.col("__m.a2") * 3
    return m.select(polygon_id, name, (F.col("__m.ox") + F.col("__m.sx") / six_a)
                    .alias("longitude"),
                    (F.col("__m.oy") + F.col("__m.sy") / six_a).alias("latitude"))


def _edges(points: Column) -> Column:
    """array<struct<a, b>> of a ring's sides, the closing one included."""
    following = F.concat(F.slice(points, 2, F.greatest(F.size(points) - 1, F.lit(0))),
                         F.slice(points, 1, 1))
    return F.arrays_zip(points.alias("a"), following.alias("b"))


def _encloses(edges: Column, lon: Column, lat: Column) -> Column:
    """Whether a line from the point eastwards crosses an odd number of edges."""
    def step(odd, e):
        a, b = e["a"], e["b"]
        spans = (a["lat"] > lat) != (b["lat"] > lat)
        at = a["lon"] + (b["lon"] - a["lon"]) * F.try_divide(lat - a["lat"], b["lat"] - a["lat"])
        return odd != F.coalesce(spans & (lon < at), F.lit(False))

    return F.aggregate(edges, F.lit(False), step)


def locate_points(points: DataFrame, polygons: DataFrame, name: str = "name",
                  coords: str = "coordinates", lon: str = "longitude", lat: str = "latitude",
                  out: str = "polygon", cells: int = GRID_CELLS) -> DataFrame:
    """Adds ``out``, the name of the polygon around each point: one row per point and distinct name,
    or one with NULL if there is none.

    A grid over all polygons gives the join key. Each cell lists the polygons that reach it, with
    only those edges that a line from the cell eastwards can cross, so every point meets one row and
    a few edges. Degrees are taken as planar coordinates; the direction and the first vertex of a
    ring don't matter.
    """
    rings = polygons.select(F.col(name).alias("name"), ring_points(F.col(coords)).alias("ring"))
    vertices = rings.select(F.explode("ring").alias("v"))
    west, east, south, north = vertices.agg(F.min("v.lon"), F.max("v.lon"), F.min("v.lat"),
                                            F.max("v.lat")).first()
    if west is None:
        return points.withColumn(out, F.lit(None).cast("string"))

    def column(x: Column) -> Column:
        return F.floor((x - west) * (cells / ((east - west) or 1.0)))

    def row(y: Column) -> Column:
        return F.floor((y - south) * (cells / ((north - south) or 1.0)))

    lons, lats = F.col("ring.lon"), F.col("ring.lat")
    reached = (rings.withColumns({"edges": _edges(F.col("ring")), "first": column(F.array_min(lons)),
                                  "last": column(F.array_max(lons)), "low": row(F.array_min(lats)),
                                  "high": row(F.array_max(lats))})
               .withColumn("__column", F.explode(F.sequence("first", "last")))
               .withColumn("__row", F.explode(F.sequence("low", "high"))))
    in_reach = F.filter("edges", lambda e: (
        (row(F.least(e["a"]["lat"], e["b"]["lat"])) <= F.col("__row"))
        & (row(F.greatest(e["a"]["lat"], e["b"]["lat"])) >= F.col("__row"))
        & (column(F.greatest(e["a"]["lon"], e["b"]["lon"])) >= F.col("__column"))))
    listed = reached.select("__column", "__row", "name", in_reach.alias("edges")).where(F.size("edges") > 0)
    grid = listed.groupBy("__column", "__row").agg(
        F.collect_list(F.struct("name", "edges")).alias("__polygons"))
    if listed.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0] <= BROADCAST_EDGES:
        grid = F.broadcast(grid)
    around = F.transform(F.filter("__polygons", lambda p: _encloses(p["edges"], F.col(lon), F.col(lat))),
                         lambda p: p["name"])
    return (points.withColumns({"__column": column(F.col(lon)), "__row": row(F.col(lat))})
            .join(grid, ["__column", "__row"], "left")
            .withColumn(out, F.explode_outer(F.array_distinct(around)))
            .drop("__column", "__row", "__polygons"))


def vertex_mean(vertices: DataFrame, by: str = "name") -> DataFrame:
    """One point per group: the mean of all its vertices, pooled over its polygons."""
    return vertices.groupBy(by).agg(F.avg("lon").alias("longitude"),
                                    F.avg("lat").alias("latitude"),
                                    F.count(F.lit(1)).alias("vertices"))


def jitter(df: DataFrame, col: str, key: list[str], out: str, factor: float = 10.0) -> DataFrame:
    """Adds ``out`` = ``col`` plus reproducible uniform noise within factor*d/5, where d is the
    smallest gap between distinct values (|value|/50 for a single value, 1 if that is 0).

    d comes from the distinct values: they are numbered in order (see ``with_position``) and
    each is joined to its successor by position, so no step sorts all values in one task. The
    noise is a hash of the row's key columns, so reruns give the same values.
    """
    values = (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
              .distinct())
    ranked = with_position(values, [F.col("v").asc()], "p")
    succ = ranked.select((F.col("p") - 1).alias("p"), F.col("v").alias("v_next"))
    stats = (ranked.join(succ, "p", "left")
             .agg(F.min(F.col("v_next") - F.col("v")).alias("d"), F.count(F.lit(1)).alias("n"),
                  F.max(F.abs("v")).alias("a"))).first()
    if stats.n == 0:
        return df.withColumn(out, F.col(col).cast("double"))
    d = stats.d if stats.d is not None else (stats.a / 50 if stats.a != 0 else 1.0)
    amount = factor * d / 5
    h = F.xxhash64(*[F.col(k) for k in key])
    unit = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)) * 2 - 1
    return df.withColumn(out, F.col(col).cast("double") + unit * F.lit(amount))
