"""Summary reports over the published tables and the survey sources.

Aggregations run on the observation grain with partial (map-side) aggregation, so a hot unit,
survey or species is combined before the shuffle; lookups of unit areas and locations are small
(one row per digitised unit) and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.operators.clean import code_set, codes_in_set, strip_unit_letter
from shoal.operators.joins import checked_broadcast
from shoal.operators.reshape import explode_list
from shoal.plans.release import CURRENT, HISTORICAL, Release
from shoal.session import checkpoint_dir
from shoal.sources.catalog import SourceCatalog

CLIP_SPECIES = ["chinook salmon", "o. mykiss"]  # the salmonids; their hatchery fish are clipped
HABITAT_CODES = {"instream_cover": "ABCDEF", "substrate": "0123456789"}  # the codes of each packed column
RUN_SPECIES = "chinook salmon"  # the species recorded with a run


def _source_of(survey_id: str = "survey_id"):
    return F.when(F.col(survey_id).endswith("_" + HISTORICAL), F.lit(HISTORICAL)) \
        .when(F.col(survey_id).endswith("_" + CURRENT), F.lit(CURRENT))


def species_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    obs = Release(spark, source_dir).observations("species", "count")
    return (obs.groupBy(_source_of().alias("source"), "species")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.sum("count").cast("bigint").alias("fish")))


def active_days_per_year(spark: SparkSession, source_dir: str,
                         section_type: str = "permanent") -> DataFrame:
    sc = Release(spark, source_dir).survey_characteristics
    return (sc.where(F.col("section_type") == section_type)
            .groupBy(F.year("date").alias("year"))
            .agg(F.count_distinct("date").alias("survey_days"),
                 F.count(F.lit(1)).alias("surveys")))


def dated_totals(rel: Release, column: str) -> DataFrame:
    """``fish`` and ``observations`` per survey and value of ``column``, with the survey's date.
    The join to the dates sees one row per pair, however many observations a survey holds."""
    return (rel.undated(column, "count").groupBy("survey_id", column)
            .agg(F.sum("count").alias("fish"), F.count(F.lit(1)).alias("observations"))
            .join(rel.survey_dates, "survey_id"))


def fish_totals_by_species_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return (dated_totals(Release(spark, source_dir), "species")
            .groupBy(F.year("date").alias("year"), "species")
            .agg(F.sum("fish").cast("bigint").alias("fish"),
                 F.sum("observations").cast("bigint").alias("observations"),
                 F.count(F.lit(1)).alias("surveys")))


def clipped_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    obs = Release(spark, source_dir).observations("species", "clipped", "count") \
        .where(F.col("species").isin(CLIP_SPECIES))

    def fish_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0)).cast("bigint")

    per = obs.groupBy(F.year("date").alias("year"), "species").agg(
        fish_where(F.col("clipped")).alias("clipped_fish"),
        fish_where(~F.col("clipped")).alias("unclipped_fish"),
        fish_where(F.col("clipped").isNull()).alias("unknown_fish"))
    known = F.col("clipped_fish") + F.col("unclipped_fish")
    return per.withColumn("clipped_share",
                          F.when(known != 0, F.col("clipped_fish") / known))


def unit_areas(centroids: DataFrame) -> DataFrame:
    """Digitised area per unit (as text), summed over its sub-levels."""
    return centroids.groupBy(F.col("unit").cast("string").alias("__unit")) \
        .agg(F.sum("area_sq_m").alias("area_sq_m"))


def fish_density_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    per = (dated_totals(rel, "unit").where(F.col("unit").isNotNull())
           .groupBy(F.year("date").alias("year"), "unit")
           .agg(F.sum("fish").cast("bigint").alias("fish"),
                F.count(F.lit(1)).alias("surveys")))
    areas = checked_broadcast(unit_areas(rel.sources.unit_centroids))
    return (per.join(areas, F.col("unit") == F.col("__unit"), "left")
            .select("year", "unit", "fish", "surveys", "area_sq_m",
                    (F.col("fish") / (F.col("surveys") * F.col("area_sq_m"))).alias("density")))


def run_composition_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)

    def dated(obs: DataFrame, surveys: DataFrame, source: str) -> DataFrame:
        # Totals per (survey, run) first: the join to the survey dates then sees one row per
        # pair, and a survey holding many of the rows is combined map-side.
        per_survey = (obs.where(F.col("species") == RUN_SPECIES)
                      .groupBy("survey_id", "run")
                      .agg(F.sum("count").alias("__fish"), F.count(F.lit(1)).alias("__n")))
        dates = (surveys.where(F.col("Date").isNotNull())
                 .groupBy(F.col("SurveyID").alias("__sid")).agg(F.min("Date").alias("__date")))
        return (per_survey.join(dates, F.col("survey_id") == F.col("__sid"))
                .select(F.lit(source).alias("source"), F.year("__date").alias("year"), "run",
                        "__fish", "__n"))

    both = dated(rel.early_observations, rel.sources.snorkel_surveys_early, HISTORICAL) \
        .unionByName(dated(rel.current_observations, rel.sources.snorkel_surveys, CURRENT))
    return (both.groupBy("source", "year", "run")
            .agg(F.coalesce(F.sum("__fish"), F.lit(0)).cast("bigint").alias("fish"),
                 F.sum("__n").cast("bigint").alias("observations")))


def survey_effort_by_section_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Release(spark, source_dir).current_surveys.distinct().where(F.col("date").isNotNull())
    return (s.groupBy(F.year("date").alias("year"), "section_name")
            .agg(F.count_distinct("survey_id").alias("surveys"),
                 F.max("section_number").alias("section_number"),
                 F.avg("flow").alias("mean_flow"), F.max("flow").alias("max_flow"))
            .select("year", "section_name", "section_number", "surveys", "mean_flow",
                    "max_flow"))


def observations_per_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    per = (dated_totals(rel, "species").groupBy("survey_id", "date")
           .agg(F.sum("observations").alias("observations"), F.sum("fish").alias("fish"),
                F.count("species").alias("species")))
    surveys = rel.survey_characteristics.select("survey_id", "date").distinct()
    return (surveys.join(per, ["survey_id", "date"], "left")
            .select("survey_id", "date",
                    F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
                    F.coalesce("fish", F.lit(0)).cast("bigint").alias("fish"),
                    F.coalesce("species", F.lit(0)).cast("bigint").alias("species")))


def survey_unit_lists(src: SourceCatalog) -> DataFrame:
    """(survey_id, source, date, units) of both survey tables. Current surveys are stored with
    copies, which share their id; early ones without."""
    cur = src.snorkel_surveys.select(
        F.col("SurveyID").alias("survey_id"), F.lit(CURRENT).alias("source"),
        F.col("Date").alias("date"), F.col("UnitsCovered").alias("units")).distinct()
    early = src.snorkel_surveys_early.select(
        F.col("SurveyID").alias("survey_id"), F.lit(HISTORICAL).alias("source"),
        F.col("Date").alias("date"), F.col("Units").alias("units"))
    return cur.unionByName(early)


def surveys_with_units(spark: SparkSession, source_dir: str) -> DataFrame:
    lists = survey_unit_lists(SourceCatalog(spark, source_dir))
    return explode_list(lists, "units", "unit").select("survey_id", "source", "date", "unit")


def explode_units_covered(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceCatalog(spark, source_dir).snorkel_surveys.select(
        F.col("SurveyID").alias("survey_id"), "UnitsCovered").distinct()
    return explode_list(s, "UnitsCovered", "unit", ordinal="ordinal") \
        .select("survey_id", "ordinal", "unit")


def unit_visit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    tokens = explode_list(survey_unit_lists(SourceCatalog(spark, source_dir)), "units", "unit")
    return (tokens.where(F.col("unit").isNotNull()).withColumn("unit", F.upper("unit"))
            .groupBy("unit")
            .agg(F.count_distinct("source", "survey_id").alias("surveys"),
                 F.count_distinct("date").alias("days"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def location_per_unit(locations: DataFrame) -> DataFrame:
    """One location row per unit: river mile and channel of the smallest-area row that has a
    river mile, and the mean coordinates of all its rows."""
    best = F.min(F.when(F.col("river_mile").isNotNull(),
                        F.struct("area_sq_m", "river_mile", "channel_type")))
    return (locations.groupBy(F.col("unit").alias("__lu"))
            .agg(best.alias("__best"), F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"))
            .select("__lu", F.col("__best.river_mile").alias("river_mile"),
                    F.col("__best.channel_type").alias("channel_type"), "latitude", "longitude"))


def denormalized_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    per_unit = checked_broadcast(location_per_unit(rel.locations_lookup))
    obs = rel.observations("unit", "count", "species").withColumn("unit_base", strip_unit_letter(F.col("unit")))
    return (obs.join(per_unit, F.col("unit_base") == F.col("__lu"), "left")
            .select("observation_id", "survey_id", "date", "unit", "unit_base", "count",
                    "species", "river_mile", "channel_type", "latitude", "longitude"))


def abundance_by_river_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fish per survey of Chinook salmon and steelhead, per year and river mile.

    ``surveys`` counts every survey with an observation there, whatever its species, so a mile
    where a species was looked for in vain has 0 fish. ``share`` is the mile's part of the year's
    fish of that species. Units with no river mile form a group of their own.
    """
    per_survey = (denormalized_observations(spark, source_dir)
                  .groupBy(F.year("date").alias("year"), "river_mile", "survey_id")
                  .agg(*[F.sum(F.when(F.col("species") == s, F.col("count"))).alias(s)
                         for s in CLIP_SPECIES]))
    per_mile = per_survey.groupBy("year", "river_mile").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.array(*[F.struct(F.lit(s).alias("species"),
                           F.coalesce(F.sum(f"`{s}`"), F.lit(0)).cast("bigint").alias("fish"))
                  for s in CLIP_SPECIES]).alias("found"))
    # One row per year, mile and species is left: few enough to total in a window.
    total = F.sum("fish").over(Window.partitionBy("year", "species"))
    return (per_mile.select("year", "river_mile", "surveys", F.inline("found"))
            .select("year", "river_mile", "species", "surveys", "fish",
                    (F.col("fish") / F.col("surveys")).alias("fish_per_survey"),
                    F.when(total != 0, F.col("fish") / total).alias("share")))


def unit_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every dated survey and unit it listed or observed: whether it did either, and how many
    Chinook salmon and steelhead it found there. Units listed without a fish are the absences."""
    rel = Release(spark, source_dir)

    def canonical(unit: str, historical: Column) -> Column:
        return F.upper(F.when(historical, rel.rules.apply("unit_early", F.col(unit)))
                       .otherwise(rel.rules.apply("unit_current", F.col(unit))))

    lists = explode_list(survey_unit_lists(rel.sources), "units", "unit")
    listed = lists.select(
        F.concat_ws("_", F.col("survey_id").cast("string"), "source").alias("survey_id"),
        canonical("unit", F.col("source") == HISTORICAL).alias("unit"), F.lit(True).alias("listed"),
        F.lit(False).alias("observed"), *[F.lit(0).cast("bigint").alias(s) for s in CLIP_SPECIES])
    observed = rel.undated("unit", "species", "count").select(
        "survey_id", canonical("unit", _source_of() == HISTORICAL).alias("unit"),
        F.lit(False).alias("listed"), F.lit(True).alias("observed"),
        *[F.when(F.col("species") == s, F.col("count")).otherwise(0).alias(s)
          for s in CLIP_SPECIES])
    chinook, mykiss = (F.sum(f"`{s}`").cast("bigint") for s in CLIP_SPECIES)
    found = (listed.unionByName(observed).where(F.col("unit").isNotNull())
             .groupBy("survey_id", "unit")
             .agg(F.max("listed").alias("listed"), F.max("observed").alias("observed"),
                  chinook.alias("chinook_fish"), mykiss.alias("mykiss_fish")))
    return (rel.dated(found)
            .select("survey_id", "unit", "date", "listed", "observed", "chinook_fish",
                    "mykiss_fish"))


def woody_debris_by_section_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The woody-debris counts recorded on each day in each section, which publication drops.

    One row per date, section and count (zeros included) with the distinct ``observations``
    behind it. The section is that of the observed unit; a unit listed under several sections
    counts in each, and units that the lookup doesn't know are left out.
    """
    src = SourceCatalog(spark, source_dir)
    days = src.snorkel_surveys.where("Date is not null").select(
        F.col("SurveyID").alias("survey"), F.col("Date").alias("date")).distinct()
    sections = checked_broadcast(src.section_units.select(
        F.col("unit").alias("listed"), "section_name").distinct())
    obs = src.fish_counts.where("LWD is not null").select(
        "ObsID", F.col("SID").alias("survey"), F.col("LWD").alias("lwd"),
        src.rules.apply("unit_current", F.col("Unit")).alias("unit"))
    return (obs.join(sections, F.col("unit") == F.col("listed")).join(days, "survey")
            .groupBy("date", "section_name", "lwd")
            .agg(F.count_distinct("ObsID").alias("observations")))


def habitat_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which cover and substrate types each species was seen using.

    An observation counts in full under each of its codes. ``share`` is the fish under a code as a
    part of the species' fish wherever that attribute was recorded. The packed codes are tallied as
    sets, of which there are few, and only the tallies are taken apart. They are stored, since the
    totals are taken from them too.
    """
    checkpoint_dir(spark)
    rel = Release(spark, source_dir, cover_as_set=True)
    tallies = (rel.observations("species", "count", *HABITAT_CODES).where("species is not null")
               .groupBy("species",
                        *[code_set(F.col(c).cast("string"), codes).alias(c) for c, codes in HABITAT_CODES.items()])
               .agg(F.count("*").alias("observations"), F.sum("count").alias("fish")).checkpoint())
    attributes = F.array(*[F.struct(F.lit(c).alias("attribute"), codes_in_set(F.col(c), codes).alias("codes"))
                           for c, codes in HABITAT_CODES.items()])
    recorded = (tallies.select("species", "observations", "fish", F.inline(attributes))
                .where(F.size("codes") > 0))
    totals = recorded.groupBy("species", "attribute").agg(F.sum("fish").alias("all_fish"))
    return (recorded.withColumn("code", F.explode("codes")).groupBy("species", "attribute", "code")
            .agg(F.sum("observations").alias("observations"), F.sum("fish").alias("fish"))
            .join(totals, ["species", "attribute"])
            .select("species", "attribute", "code", "observations", "fish",
                    F.try_divide("fish", "all_fish").alias("share")))
