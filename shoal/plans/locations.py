"""Site geometry: polygon vertices, section points, areas, centroids and map jitter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators import spatial
from shoal.operators.clean import strip_unit_letter
from shoal.operators.joins import checked_broadcast, fill_from_lookup
from shoal.operators.order import interpolate_gaps
from shoal.plans.ordering import site_river_miles
from shoal.plans.release import Release
from shoal.sources.catalog import SourceCatalog

JITTER_FACTOR = 10.0


def numbered_polygons(src: SourceCatalog) -> DataFrame:
    """Section polygons with their ring text and a polygon_id by (name, ring text)."""
    p = src.section_polygons.select(
        "name", F.col("Polygon.outerBoundaryIs.LinearRing.coordinates").alias("coordinates"))
    return spatial.number_polygons(p, "name", "coordinates")


def polygon_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.polygon_vertices(numbered_polygons(SourceCatalog(spark, source_dir)))


def section_vertex_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    p = src.section_polygons.select(
        "name", F.col("Polygon.outerBoundaryIs.LinearRing.coordinates").alias("coordinates"))
    v = p.select("name", F.explode(spatial.ring_points(F.col("coordinates"))).alias("pt")) \
        .select("name", F.col("pt.lon").alias("lon"), F.col("pt.lat").alias("lat"))
    return spatial.vertex_mean(v, "name")


def polygon_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas in projected metres are sums of products near 1e13, so they are taken about each
    ring's first vertex, which keeps their digits exact well below a square metre."""
    return spatial.polygon_area(numbered_polygons(SourceCatalog(spark, source_dir)),
                                about_first_vertex=True)


def polygon_centroid(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.polygon_centroid(numbered_polygons(SourceCatalog(spark, source_dir)))


def fill_location_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit coordinates from the unit centroids, else the mean vertex of the unit's section
    polygons; the source column says which one was used."""
    src = SourceCatalog(spark, source_dir)
    units = src.section_units.where(F.col("unit").isNotNull()).select("unit", "section_name")
    fine = (src.unit_centroids.groupBy(F.col("unit").cast("string").alias("__fu"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))
    with_fine = (units.join(checked_broadcast(fine), F.col("unit") == F.col("__fu"), "left")
                 .drop("__fu"))
    coarse = section_vertex_mean(spark, source_dir).select(
        F.col("name").alias("section_name"), "latitude", "longitude")
    filled = fill_from_lookup(with_fine, checked_broadcast(coarse), ["section_name"],
                              ["latitude", "longitude"], source_col="source",
                              fine_label="unit", coarse_label="section")
    return filled.select("unit", "section_name", "latitude", "longitude", "source")


def locate_units_in_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every digitised unit with the section polygons around it, and whether the section lookup lists
    the unit under that name. Units outside all sections keep one row without a section."""
    src = SourceCatalog(spark, source_dir)
    polygons = src.section_polygons.select(
        "name", F.col("Polygon.outerBoundaryIs.LinearRing.coordinates").alias("coordinates"))
    located = spatial.locate_points(src.unit_centroids, polygons, out="section_name")
    listed = checked_broadcast(src.section_units.select(
        F.col("unit").alias("__unit"), F.col("section_name").alias("__section")).distinct())
    return (located.join(listed, (F.col("unit").cast("string") == F.col("__unit"))
                         & (F.col("section_name") == F.col("__section")), "left")
            .select("unit", "unit_sub_level", "area_sq_m", "latitude", "longitude", "section_name",
                    F.when(F.col("section_name").isNotNull(), F.col("__unit").isNotNull())
                    .alias("in_lookup")))


def estimate_site_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sampling site with coordinates for the map: those of its digitised unit, else the point of
    its river mile, which is ``estimated``.

    A mile's point is the mean of the locations on it, or lies between the nearest miles that have
    any. Sites with neither a digitised unit nor a river mile have no coordinates.
    """
    src = SourceCatalog(spark, source_dir)
    own = (src.unit_centroids.groupBy(F.col("unit").cast("string").alias("__base"))
           .agg(F.avg("latitude").alias("__latitude"), F.avg("longitude").alias("__longitude")))
    sites = site_river_miles(spark, source_dir).select("unit", "section_name", "river_mile")
    sites = sites.join(checked_broadcast(own), strip_unit_letter(F.col("unit")) == F.col("__base"), "left")

    known = (Release(spark, source_dir).locations_lookup.where(F.col("river_mile").isNotNull())
             .groupBy("river_mile").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))
    every = src.river_mile_units.select(F.col("RiverMile").alias("river_mile")).distinct()
    miles = interpolate_gaps(every.join(known, "river_mile", "left"), "river_mile", ["latitude", "longitude"])
    at_mile = miles.select(F.col("river_mile").alias("__mile"), "latitude", "longitude")
    digitised = F.col("__base").isNotNull()
    return (sites.join(checked_broadcast(at_mile), F.col("river_mile") == F.col("__mile"), "left")
            .select("unit", "section_name", "river_mile",
                    *[F.when(digitised, F.col(f"__{c}")).otherwise(F.col(c)).alias(c)
                      for c in ("latitude", "longitude")],
                    F.when(digitised, False).when(F.col("latitude").isNotNull(), True).alias("estimated")))


def jittered_river_miles(spark: SparkSession, source_dir: str,
                         factor: float = JITTER_FACTOR) -> DataFrame:
    loc = Release(spark, source_dir).locations_lookup.where(F.col("river_mile").isNotNull())
    key = ["unit", "unit_sub_level", "area_sq_m", "latitude", "longitude"]
    return spatial.jitter(loc, "river_mile", key, "jittered", factor) \
        .select("unit", "unit_sub_level", "area_sq_m", "river_mile", "jittered")
