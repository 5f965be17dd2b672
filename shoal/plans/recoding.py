"""Reports on single recoding steps: how raw codes map through the rules, and the rules' own
health. Where a report is per distinct raw value, the raw values are counted first (a partially
aggregated shuffle) and the rules run once per distinct value instead of once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import (digits_to_number, leading_number, normalize_name, sort_chars)
from shoal.operators.clean import (canonical_packed, classify_membership, in_values,
                                   merge_by_era, merge_flag_code, split_key_suffix)
from shoal.operators.joins import decode_lookup
from shoal.operators.rules import EXACT
from shoal.operators.rules import rule_conflicts as find_rule_conflicts
from shoal.operators.spelling import nearest_spellings
from shoal.plans.release import CURRENT, HISTORICAL, MULTI_UNIT_LABELS, Release
from shoal.sources.catalog import SourceCatalog

PERMANENT_SECTIONS = list(range(1, 21))  # section numbers of the permanent sampling sections
LAST_EARLY_HABITAT_YEAR = 2005  # early habitat codes apply up to this year, current ones after


def _count_by(df: DataFrame, col: str, alias: str = "raw") -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(alias)) \
        .agg(F.count(F.lit(1)).alias("rows"))


def exclude_multi_unit_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    fc = SourceCatalog(spark, source_dir).fish_counts
    return (fc.where(~in_values(F.col("Unit"), MULTI_UNIT_LABELS))
            .select("ObsID", "SID", "Unit", "Species", "Count"))


def overhead_cover_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    rules = src.rules
    raw = F.col("HUCocover")
    return src.fish_counts_early.select(
        F.col("ObsID").alias("observation_id"), raw.alias("raw"),
        digits_to_number(rules.apply("overhead_early", raw), "int", strip_spaces=True)
        .alias("overhead_cover"))


def habitat_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    rules = src.rules
    cur = (src.fish_counts.groupBy(F.col("HydrologyCode").alias("raw"))
           .agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit(CURRENT).alias("source"),
                   F.lower(rules.apply("habitat_current", F.col("raw"))).alias("habitat"), "n"))
    early = (src.fish_counts_early.groupBy(F.col("HUCunit").alias("raw"))
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(HISTORICAL).alias("source"),
                     F.lower(rules.apply("habitat_early", F.col("raw"))).alias("habitat"), "n"))
    return (cur.unionByName(early).groupBy("source", "habitat")
            .agg(F.sum("n").cast("bigint").alias("rows")))


def canonical_cover_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    counts = _count_by(src.fish_counts, "ICover")
    return counts.select("raw", src.rules.apply("cover_current", canonical_packed(F.col("raw")))
                         .alias("cover"), "rows")


def canonical_substrate(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    counts = _count_by(src.fish_counts, "Substrate")
    fixed = src.rules.apply("substrate_current", sort_chars(F.col("raw")))
    return counts.select("raw", digits_to_number(fixed).alias("substrate"), "rows")


def woody_debris_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    cover = src.rules.apply("cover_current", canonical_packed(F.col("ICover")))
    s = src.fish_counts.select(F.col("ObsID").alias("observation_id"),
                               F.col("LWD").alias("lwd"), cover.alias("cover"))
    return s.select("observation_id", "lwd", "cover",
                    merge_flag_code(F.col("cover"), F.col("lwd")).alias("merged"),
                    merge_flag_code(F.col("cover"), F.col("lwd"), as_set=True)
                    .alias("merged_set"))


def normalize_units(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    rules = src.rules
    cur = (src.fish_counts.groupBy(F.col("Unit").alias("raw_unit"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit(CURRENT).alias("source"), "raw_unit",
                   rules.apply("unit_current", F.col("raw_unit")).alias("unit"), "rows"))
    early = (src.fish_counts_early.groupBy(F.col("Unit").alias("raw_unit"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(HISTORICAL).alias("source"), "raw_unit",
                     rules.apply("unit_early", F.upper("raw_unit")).alias("unit"), "rows"))
    return cur.unionByName(early)


def split_unit_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    units = (src.fish_counts.select(F.col("Unit").alias("raw"))
             .union(src.fish_counts_early.select(F.col("Unit").alias("raw")))
             .where(F.col("raw").isNotNull()).distinct())
    unit, sub = split_key_suffix(F.col("raw"))
    return units.select("raw", unit.alias("unit"), sub.alias("sub_level"))


def unit_leading_number(spark: SparkSession, source_dir: str) -> DataFrame:
    units = (SourceCatalog(spark, source_dir).fish_counts.select(F.col("Unit").alias("raw"))
             .where(F.col("raw").isNotNull()).distinct())
    return units.select("raw", leading_number(F.col("raw")).alias("number"))


def section_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    su = SourceCatalog(spark, source_dir).section_units
    m = classify_membership(F.col("section_number"), PERMANENT_SECTIONS, "permanent", "random")
    recorded = F.lower(F.trim("section_type"))
    return su.select("unit", "section_name", "section_number", m.alias("membership"),
                     recorded.alias("recorded_type"), (m == recorded).alias("agrees"))


def species_decompose(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    rules = src.rules
    label = F.col("Species")
    return src.species_codes.select(
        F.col("SpeciesCode").alias("code"), label.alias("label"),
        F.lower(rules.apply("species_current", label)).alias("species"),
        rules.apply("run_current", label).alias("run"),
        rules.apply("clipped_current", label).try_cast("boolean").alias("clipped"))


def weather_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    cur = (src.snorkel_surveys.groupBy(F.col("WeatherCode").alias("raw"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit(CURRENT).alias("source"), "raw",
                   src.rules.apply("weather_current", F.col("raw")).alias("weather"), "rows"))
    early_counts = (src.snorkel_surveys_early.groupBy(F.col("WeatherCode").alias("raw"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    early = (decode_lookup(early_counts, src.weather_codes, "raw", "WeatherCode", "Weather",
                           "label")
             .select(F.lit(HISTORICAL).alias("source"), "raw",
                     F.lower("label").alias("weather"), "rows"))
    return cur.unionByName(early)


def section_name_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    rules = src.rules
    counts = _count_by(src.snorkel_surveys, "SectionName")
    named = counts.select("raw", normalize_name(F.col("raw")).alias("normalised"), "rows")
    named = named.withColumn("section_name", rules.apply("section_current", F.col("normalised")))
    return named.select("raw", "normalised", "section_name",
                        rules.apply("section_number", F.col("section_name")).try_cast("int")
                        .alias("section_number"), "rows")


def era_merged_habitat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observation's habitat from the column of its own era: the current column after
    the last early year, the early column up to it, NULL when the era and source disagree or the
    survey date is unknown. A repeated survey id takes its earliest date."""
    src = SourceCatalog(spark, source_dir)

    def dates(df):
        return df.groupBy(F.col("SurveyID").alias("__sid")).agg(F.min("Date").alias("date"))

    cur = (src.fish_counts.select("ObsID", "SID", "HydrologyCode")
           .join(dates(src.snorkel_surveys), F.col("SID") == F.col("__sid"), "left")
           .select(F.lit(CURRENT).alias("source"), F.col("ObsID").alias("observation_id"),
                   "date", merge_by_era(F.col("HydrologyCode"), F.lit(None).cast("string"),
                                        F.col("date"), LAST_EARLY_HABITAT_YEAR).alias("habitat")))
    early = (src.fish_counts_early.select("ObsID", "SurveyID", "HUCunit")
             .join(dates(src.snorkel_surveys_early), F.col("SurveyID") == F.col("__sid"), "left")
             .select(F.lit(HISTORICAL).alias("source"), F.col("ObsID").alias("observation_id"),
                     "date", merge_by_era(F.lit(None).cast("string"), F.col("HUCunit"),
                                          F.col("date"), LAST_EARLY_HABITAT_YEAR)
                     .alias("habitat")))
    return cur.unionByName(early)


def rule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return find_rule_conflicts(SourceCatalog(spark, source_dir).recode_rules)


def _folded(value: str) -> Column:
    return F.lower(normalize_name(F.col(value)))


def spelling_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """A likely spelling for every section name and weather entry that the cleaning leaves unresolved,
    for whoever keeps the rules.

    A section is unresolved if the unit lookup doesn't know its cleaned name, a weather entry if no
    rule matches it. Letter case, punctuation and spacing don't count. One row per value and nearest
    known spelling, with what the rules make of that (``proposal``); ``known_spelling``, ``proposal``
    and ``distance`` are NULL where none is near: more than 2 away, or half the value's length or more.
    ``surveys`` is how many surveys have the value.
    """
    rel = Release(spark, source_dir)
    rules = rel.rules
    names = rel.sources.section_units.select(F.col("section_name").alias("known_spelling")).distinct()
    folded_names = names.select(_folded("known_spelling").alias("value")).distinct()

    def recorded(surveys: DataFrame, source: str, field: str, value: Column) -> DataFrame:
        return surveys.select(F.lit(field).alias("field"), value.alias("value"),
                              F.lit(source).alias("source"), "survey_id")

    sections = (recorded(rel.current_surveys, CURRENT, "section", _folded("section_name"))
                .unionByName(recorded(rel.early_surveys, HISTORICAL, "section", _folded("section_name")))
                .join(folded_names, "value", "left_anti"))
    raw = rel.sources.snorkel_surveys.withColumnRenamed("SurveyID", "survey_id")
    weather = recorded(raw.where(~rules.matches("weather_current", F.col("WeatherCode"))), CURRENT,
                       "weather", F.col("WeatherCode"))
    unresolved = (sections.unionByName(weather).where(F.col("value").rlike(r"\S")).distinct()
                  .groupBy("field", "value").agg(F.count(F.lit(1)).alias("surveys"))
                  .withColumn("folded", _folded("value")))

    def patterns(ruleset: str) -> DataFrame:
        return rel.sources.recode_rules.where((F.col("ruleset") == ruleset) & (F.col("kind") == EXACT))

    known_sections = names.union(patterns("section_current").join(
        names, F.col("target") == F.col("known_spelling"), "left_semi").select("pattern"))
    known = (known_sections.select(F.lit("section").alias("field"), "known_spelling",
                                   rules.apply("section_current", F.col("known_spelling")).alias("proposal"))
             .union(patterns("weather_current").select(F.lit("weather"), "pattern",
                                                       rules.apply("weather_current", F.col("pattern"))))
             .distinct().withColumn("known_folded", _folded("known_spelling")))
    near = nearest_spellings(unresolved.where("folded != ''"), known, "field")
    close = (near.join(known.drop("known_folded"), ["field", "known_spelling"])
             .where(F.col("distance") * 2 < F.length(_folded("value"))))
    return (unresolved.join(close, ["field", "value"], "left")
            .select("field", "value", "surveys", "known_spelling", "proposal", "distance"))
