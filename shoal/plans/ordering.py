"""Ordered listings and set comparisons of unit labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.clean import in_values
from shoal.operators.order import slice_rows, with_position
from shoal.operators.sets import shared_values
from shoal.plans.release import MULTI_UNIT_LABELS, Release
from shoal.sources.catalog import SourceCatalog, dimension_scan
from shoal.sources.schemas import RIVER_MILE_UNITS


def surveys_in_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    sc = Release(spark, source_dir).survey_characteristics.select("survey_id", "date")
    return with_position(sc, [F.col("date").asc_nulls_last(), F.col("survey_id").asc()]) \
        .select("position", "survey_id", "date")


def sorted_unit_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The units of the published observations in order. Pairs of survey and unit are enough to tell
    which units have a dated observation, so single observations aren't shuffled."""
    rel = Release(spark, source_dir)
    visited = rel.undated_observations.where(F.col("unit").isNotNull()).select("survey_id", "unit").distinct()
    units = visited.join(rel.survey_dates, "survey_id").select("unit").distinct()
    return with_position(units, [F.col("unit").asc()]).select("position", "unit")


def survey_slice(spark: SparkSession, source_dir: str, offset: int = 4, n: int = 6) -> DataFrame:
    s = SourceCatalog(spark, source_dir).snorkel_surveys.distinct()
    lead = [F.col("Date").asc_nulls_last(), F.col("SurveyID").asc(), F.col("EnteredAt").asc()]
    rest = [F.col(c).asc() for c in s.columns if c not in ("Date", "SurveyID", "EnteredAt")]
    return slice_rows(s, lead + rest, offset, n).select("position", "SurveyID", "Date",
                                                        "SectionName")


def shared_unit_values(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    return shared_values(src.fish_counts, "Unit", src.fish_counts_early, "Unit", "unit")


def units_only_in_current(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    counts = (src.fish_counts.where(F.col("Unit").isNotNull())
              .groupBy(F.col("Unit").alias("unit")).agg(F.count(F.lit(1)).alias("rows")))
    early = src.fish_counts_early.select(F.col("Unit").alias("__u")) \
        .where(F.col("__u").isNotNull()).distinct()
    return counts.join(early, F.col("unit") == F.col("__u"), "left_anti")


def site_river_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The completed unit lookup with each site's river mile and channel type, null for sites
    with no place on the river. Fails if the river-mile lookup has a null or repeated unit."""
    src = SourceCatalog(spark, source_dir)
    miles = dimension_scan(spark, src.path("river_mile_units"), RIVER_MILE_UNITS,
                           ["SnorkelSections"])
    return (complete_site_lookup(spark, source_dir)
            .join(miles, F.col("unit") == F.col("SnorkelSections"), "left")
            .select("unit", "section_name", "section_number", "section_type",
                    F.col("RiverMile").alias("river_mile"), F.col("Channel").alias("channel_type")))


def complete_site_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    lookup = src.section_units.where(F.col("unit").isNotNull())
    seen = (src.fish_counts.select(src.rules.apply("unit_current", F.col("Unit")).alias("unit"))
            .where(F.col("unit").isNotNull() & ~in_values(F.col("unit"), MULTI_UNIT_LABELS))
            .distinct())
    added = (seen.join(lookup.select(F.col("unit").alias("__u")).distinct(),
                       F.col("unit") == F.col("__u"), "left_anti")
             .select("unit", F.lit(None).cast("string").alias("section_name"),
                     F.lit(None).cast("int").alias("section_number"),
                     F.lit("random").alias("section_type"), F.lit(True).alias("added")))
    return lookup.select("unit", "section_name", "section_number", "section_type",
                         F.lit(False).alias("added")).unionByName(added)
