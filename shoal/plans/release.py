"""The three published tables and the shared context the reports build on.

``Release`` wires the sources of one folder to the cleaners and publishers, building each
table's lazy plan once per instance. Only the publish jobs write; reports compose the plans.

Scale notes. The one large join attaches survey dates to observations. Surveys are numbered
through, so the dates of millions fit a broadcast and observations stay where they are. If they
don't fit, both sides are shuffled, and each task keeps its dates in a hash table instead of sorting
its observations; AQE splits a hot survey. Observation duplicates are removed *before* that join:
ids are counted first, and only the few observations whose id repeats are shuffled for it. Reports
name the columns they need, and only those are read and shuffled. Code tables are broadcast after
a row-count check.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import wall_clock_date
from shoal.operators.clean import fill_since, in_values, namespace_key
from shoal.operators.joins import (checked_broadcast, fits_broadcast, in_blocks, join_blocks,
                                   split_repeated)
from shoal.plans import cleaning
from shoal.sources.catalog import SourceCatalog
from shoal.sources.files import write_table
from shoal.session import output_path

# Observation unit labels that name several units at once and so cannot be placed; such rows
# are left out of the published observations.
MULTI_UNIT_LABELS = ["77-80", "446/449", "12, 13", "200-203", "88 & 89", "310/311"]

# Section type is filled as "random" from this year on, survey type as "unit" from that one on.
RANDOM_SECTION_FROM_YEAR = 2015
UNIT_SURVEY_FROM_YEAR = 2001

SURVEY_COLUMNS = ["survey_id", "date", "survey_type", "section_type", "flow", "weather",
                  "turbidity", "temperature", "visibility"]
OBSERVATION_COLUMNS = ["observation_id", "survey_id", "date", "unit", "count", "species",
                       "fork_length", "size_class", "clipped", "substrate", "instream_cover",
                       "overhead_cover", "channel_geomorphic_unit", "depth", "velocity"]
LOCATION_COLUMNS = ["unit", "unit_sub_level", "channel_type", "river_mile", "area_sq_m",
                    "latitude", "longitude"]

HISTORICAL, CURRENT = "historical", "current"


def section_types(sections: DataFrame) -> DataFrame:
    """Distinct (section_number, section_type) of the unit lookup, type lower-cased and trimmed:
    the unit-grain lookup reduced to section grain before it is joined."""
    return sections.select("section_number",
                           F.lower(F.trim("section_type")).alias("section_type")).distinct()


def publish_surveys(early: DataFrame, current: DataFrame, sections: DataFrame,
                    fill: bool = True) -> DataFrame:
    """survey_characteristics from the cleaned surveys of both sources.

    Ids are namespaced by source; section type comes from the lookup by section number (NULL
    matching NULL; the recorded early type is ignored); the two fills apply from their years;
    undated rows are dropped and duplicate rows collapse. ``fill=False`` leaves the fills out
    (used to audit them).
    """
    e = early.select(namespace_key(F.col("survey_id"), HISTORICAL).alias("survey_id"), "date",
                     "survey_type", F.lit(None).cast("int").alias("section_number"), "flow",
                     "weather", F.lit(None).cast("double").alias("turbidity"), "temperature",
                     "visibility")
    c = current.select(namespace_key(F.col("survey_id"), CURRENT).alias("survey_id"), "date",
                       "survey_type", "section_number", "flow", "weather", "turbidity",
                       "temperature", "visibility")
    types = checked_broadcast(section_types(sections).withColumnRenamed("section_number", "__n"))
    s = (e.unionByName(c).where(F.col("date").isNotNull())
         .join(types, F.col("section_number").eqNullSafe(F.col("__n")), "left"))
    if fill:
        s = s.withColumns({
            "section_type": fill_since(F.col("section_type"), F.col("date"),
                                       RANDOM_SECTION_FROM_YEAR, "random"),
            "survey_type": fill_since(F.col("survey_type"), F.col("date"),
                                      UNIT_SURVEY_FROM_YEAR, "unit")})
    return s.select(*SURVEY_COLUMNS).distinct()


def corrections(rules) -> dict[str, Column]:
    """The columns of observations that publication corrects: listed species patches are applied and
    missing counts set to 0."""
    return {"species": rules.patch("observation_species_patch",
                                   F.col("observation_id").cast("string"), F.col("species")),
            "count": F.coalesce(F.col("count"), F.lit(0).cast("bigint"))}


def union_observations(early: DataFrame, current: DataFrame, rules,
                       drop_multi_unit: bool = True, corrected: bool = True) -> DataFrame:
    """Both sources' cleaned observations in published shape, before dating: ids namespaced,
    multi-unit labels dropped (NULL units kept; ``drop_multi_unit=False`` keeps them too),
    habitat lower-cased, and if ``corrected``, ``corrections`` made."""
    e = early.select(
        "observation_id", namespace_key(F.col("survey_id"), HISTORICAL).alias("survey_id"),
        "unit", "count", "species", "fork_length", F.lit(None).cast("string").alias("size_class"),
        "clipped", "substrate", "instream_cover", "overhead_cover", "channel_geomorphic_unit",
        "depth", "velocity")
    c = current.select(
        "observation_id", namespace_key(F.col("survey_id"), CURRENT).alias("survey_id"),
        "unit", "count", "species", "fork_length", "size_class", "clipped", "substrate",
        "instream_cover", "overhead_cover", "channel_geomorphic_unit", "depth",
        F.lit(None).cast("double").alias("velocity"))
    u = e.unionByName(c)
    if drop_multi_unit:
        u = u.where(~in_values(F.col("unit"), MULTI_UNIT_LABELS))
    u = u.withColumn("channel_geomorphic_unit", F.lower("channel_geomorphic_unit"))
    return u.withColumns(corrections(rules)) if corrected else u


def first_dates(early: DataFrame, current: DataFrame) -> DataFrame:
    """(survey_id, date) of every dated survey of both sources. A survey recorded with several
    dates counts as of the first, so that no observation is doubled by joining them."""

    def dated(surveys: DataFrame, source: str) -> DataFrame:
        return surveys.select(namespace_key(F.col("survey_id"), source).alias("survey_id"), "date")

    return (dated(early, HISTORICAL).unionByName(dated(current, CURRENT))
            .where(F.col("date").isNotNull()).groupBy("survey_id")
            .agg(F.min("date").alias("date")))


def publish_locations(centroids: DataFrame, miles: DataFrame) -> DataFrame:
    """locations_lookup: one row per unit polygon with the river mile and channel of its unit."""
    lookup = checked_broadcast(miles.select(F.col("SnorkelSections").alias("__k"),
                                            F.col("RiverMile").alias("river_mile"),
                                            F.col("Channel").alias("channel_type")))
    c = centroids.withColumn("unit", F.col("unit").cast("string"))
    return (c.join(lookup, F.col("unit") == F.col("__k"), "left").select(*LOCATION_COLUMNS))


class Release:
    """Lazily built tables of one source folder.

    ``entered_before`` leaves out current surveys keyed on that day or later, and with them their
    observations. ``corrected=False`` keeps observations of several units, species and missing
    counts as they were recorded. ``cover_as_set`` keeps every cover code of an observation.
    """

    def __init__(self, spark: SparkSession, source_dir: str, entered_before: date | None = None,
                 corrected: bool = True, cover_as_set: bool = False):
        self.spark = spark
        self.sources = SourceCatalog(spark, source_dir)
        self.rules = self.sources.rules
        self.entered_before = entered_before
        self.corrected = corrected
        self.cover_as_set = cover_as_set

    @cached_property
    def current_surveys(self) -> DataFrame:
        raw = self.sources.snorkel_surveys
        if self.entered_before:
            raw = raw.where(wall_clock_date("EnteredAt") < F.lit(self.entered_before))
        return cleaning.clean_current_surveys(raw, self.rules)

    @cached_property
    def early_surveys(self) -> DataFrame:
        return cleaning.clean_early_surveys(self.sources.snorkel_surveys_early,
                                            self.sources.weather_codes, self.rules)

    @cached_property
    def current_observations(self) -> DataFrame:
        return self._clean_current(self.sources.fish_counts)

    @cached_property
    def early_observations(self) -> DataFrame:
        return self._clean_early(self.sources.fish_counts_early)

    def _clean_current(self, raw: DataFrame) -> DataFrame:
        return cleaning.clean_current_observations(raw, self.sources.species_codes, self.rules,
                                                   self.cover_as_set)

    def _clean_early(self, raw: DataFrame) -> DataFrame:
        return cleaning.clean_early_observations(raw, self.sources.species_taxa, self.rules)

    def _shaped(self, early: DataFrame, current: DataFrame) -> DataFrame:
        return union_observations(self._clean_early(early), self._clean_current(current), self.rules,
                                  self.corrected, self.corrected)

    @cached_property
    def survey_characteristics(self) -> DataFrame:
        return publish_surveys(self.early_surveys, self.current_surveys,
                               self.sources.section_units)

    @cached_property
    def undated_observations(self) -> DataFrame:
        return self._shaped(self.sources.fish_counts_early, self.sources.fish_counts)

    @cached_property
    def survey_dates(self) -> DataFrame:
        return first_dates(self.early_surveys, self.current_surveys)

    def undated(self, *columns: str) -> DataFrame:
        """The observations with their ids and ``columns``, copies removed, before the join that
        dates them and drops those of unknown surveys. Copies share their observation id, so the
        other columns aren't needed to find them."""
        alone, shared = (self._shaped(early, current).select("observation_id", "survey_id", *columns)
                         for early, current in zip(split_repeated(self.sources.fish_counts_early, "ObsID"),
                                                   split_repeated(self.sources.fish_counts, "ObsID")))
        return alone.unionByName(shared.distinct())

    def dated(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``date`` of their ``survey_id``, less those of unknown or undated surveys."""
        number = F.substring_index("survey_id", "_", 1).try_cast("bigint")
        current = F.col("survey_id").endswith("_" + CURRENT)
        blocks = in_blocks(self.survey_dates, number, current, "date")
        if fits_broadcast(blocks):
            return join_blocks(rows, blocks, number, current, "date")
        return rows.join(self.survey_dates.hint("shuffle_hash"), "survey_id")

    def observations(self, *columns: str) -> DataFrame:
        """``fish_observations`` with its ids, ``date`` and ``columns`` only."""
        return self.dated(self.undated(*columns))

    @cached_property
    def fish_observations(self) -> DataFrame:
        measures = [c for c in OBSERVATION_COLUMNS
                    if c not in ("observation_id", "survey_id", "date")]
        return self.observations(*measures).select(*OBSERVATION_COLUMNS)

    @cached_property
    def locations_lookup(self) -> DataFrame:
        return publish_locations(self.sources.unit_centroids, self.sources.river_mile_units)

    def table(self, name: str) -> DataFrame:
        return {"survey_characteristics": self.survey_characteristics,
                "fish_observations": self.fish_observations,
                "locations_lookup": self.locations_lookup}[name]


PUBLISHED = {"survey_characteristics": SURVEY_COLUMNS, "fish_observations": OBSERVATION_COLUMNS,
             "locations_lookup": LOCATION_COLUMNS}


def _publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = Release(spark, source_dir).table(name)
    return write_table(df, output_path(spark, "published", name))


def clean_current_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Release(spark, source_dir).current_surveys


def clean_early_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Release(spark, source_dir).early_surveys


def clean_current_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Release(spark, source_dir).current_observations


def clean_early_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Release(spark, source_dir).early_observations


def survey_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes (overwriting) the survey table; returns it as written."""
    return _publish(spark, source_dir, "survey_characteristics")


def fish_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes (overwriting) the observation table; returns it as written."""
    return _publish(spark, source_dir, "fish_observations")


def locations_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes (overwriting) the locations table; returns it as written."""
    return _publish(spark, source_dir, "locations_lookup")
