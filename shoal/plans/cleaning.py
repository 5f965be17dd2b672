"""Cleaning of the four fact sources into shared names and vocabularies.

Each cleaner is a single lazy projection over its source (plus broadcast lookups of tiny code
tables), so it fuses into the scan's whole-stage code and pushes column pruning to the files.
Rules come from the rule table (see ``operators.rules``); every recode reads the original value
unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.names import with_clean_names
from shoal.functions.text import (digits_to_number, normalize_name, sort_chars, title_case)
from shoal.operators.clean import canonical_packed, merge_flag_code
from shoal.operators.joins import decode_lookup
from shoal.operators.rules import RuleBook

CURRENT_SURVEY_COLUMNS = ["survey_id", "date", "flow", "weather", "section_name",
                          "section_number", "units_covered", "turbidity", "temperature",
                          "visibility", "survey_type"]
EARLY_SURVEY_COLUMNS = ["survey_id", "date", "flow", "section_name", "survey_type",
                        "section_type", "units_covered", "visibility", "temperature", "weather"]
CURRENT_OBSERVATION_COLUMNS = ["observation_id", "survey_id", "unit", "count", "species", "run",
                               "clipped", "fork_length", "size_class", "substrate",
                               "instream_cover", "overhead_cover", "channel_geomorphic_unit",
                               "depth"]
EARLY_OBSERVATION_COLUMNS = ["observation_id", "survey_id", "unit", "count", "species", "run",
                             "clipped", "fork_length", "substrate", "instream_cover",
                             "overhead_cover", "channel_geomorphic_unit", "depth", "velocity"]


def clean_current_surveys(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Current surveys in shared names: weather recoded (unlisted spellings become NULL),
    section names normalised then canonicalised, section numbers looked up from the name.
    Crew, comments and times are dropped; repeated rows are kept."""
    s = with_clean_names(raw.drop("Snorkelers", "ShoreCrew", "Comments", "TimeOfTemperature",
                                  "SnorkelStartTime", "SnorkelEndTime"))
    s = s.withColumn("__normalised", normalize_name(F.col("section_name")))
    named = s.select(
        "survey_id", "date", "flow",
        rules.apply("weather_current", F.col("weather_code")).alias("weather"),
        rules.apply("section_current", F.col("__normalised")).alias("section_name"),
        "units_covered", "turbidity", "temperature", "visibility", "survey_type")
    numbered = named.withColumn(
        "section_number",
        rules.apply("section_number", F.col("section_name")).try_cast("int"))
    return numbered.select(*CURRENT_SURVEY_COLUMNS)


def clean_early_surveys(raw: DataFrame, weather: DataFrame, rules: RuleBook) -> DataFrame:
    """Early surveys in shared names: weather codes decoded through the weather table, locations
    title-cased then canonicalised, categorical fields lower-cased. Zero flows are kept."""
    s = with_clean_names(raw.select("SurveyID", "Date", "RiverFlow", "Location", "SurveyType",
                                    "SectionType", "Units", "Visibility", "Temperature",
                                    "WeatherCode"))
    s = decode_lookup(s, weather, "weather_code", "WeatherCode", "Weather", "weather_label")
    s = s.withColumn("__titled", title_case(F.col("location")))
    return s.select(
        "survey_id", "date", F.col("river_flow").alias("flow"),
        F.lower(rules.apply("section_early", F.col("__titled"))).alias("section_name"),
        F.lower("survey_type").alias("survey_type"), F.lower("section_type").alias("section_type"),
        F.col("units").alias("units_covered"), "visibility", "temperature",
        F.lower("weather_label").alias("weather"))


def clean_current_observations(raw: DataFrame, species: DataFrame, rules: RuleBook,
                               cover_as_set: bool = False) -> DataFrame:
    """Current observations: the species label decoded and split into species, run and a
    three-valued clip flag (each read from the original label); habitat, cover, substrate and
    unit codes canonicalised; the woody-debris count folded into the cover code as ``C``, which
    loses codes where no debris was counted, unless ``cover_as_set``."""
    s = with_clean_names(raw.drop("Observer", "Comments"))
    s = decode_lookup(s, species, "species", "SpeciesCode", "Species", "label")
    # The sorted codes get their own projection, so each rule branch reads a column instead of
    # repeating the sort (Catalyst keeps a non-trivial expression used several times apart).
    s = s.withColumns({"__cover": canonical_packed(F.col("i_cover")),
                       "__substrate": sort_chars(F.col("substrate"))})
    label = F.col("label")
    cover = rules.apply("cover_current", F.col("__cover"))
    substrate = rules.apply("substrate_current", F.col("__substrate"))
    return s.select(
        F.col("obs_id").alias("observation_id"), F.col("sid").alias("survey_id"),
        rules.apply("unit_current", F.col("unit")).alias("unit"), "count",
        F.lower(rules.apply("species_current", label)).alias("species"),
        rules.apply("run_current", label).alias("run"),
        rules.apply("clipped_current", label).try_cast("boolean").alias("clipped"),
        F.col("est_size").alias("fork_length"), "size_class",
        digits_to_number(substrate).alias("substrate"),
        merge_flag_code(cover, F.col("lwd"), as_set=cover_as_set).alias("instream_cover"),
        F.col("o_cover").alias("overhead_cover"),
        rules.apply("habitat_current", F.col("hydrology_code")).alias("channel_geomorphic_unit"),
        F.col("water_depth_m").alias("depth"))


def clean_early_observations(raw: DataFrame, taxa: DataFrame, rules: RuleBook,
                             keep_missing_unit: bool = False) -> DataFrame:
    """Early observations: species codes decoded through the taxonomy and split into species,
    run and clip flag; habitat, cover, overhead cover and unit canonicalised (units upper-cased
    first); rows left without a unit are dropped unless ``keep_missing_unit``."""
    s = with_clean_names(raw.drop("MaxFL", "BankDistance", "FishDepth", "AdjVelocity",
                                  "Snorkler", "Comments"))
    s = decode_lookup(s, taxa, "species", "OrganismCode", "CommonName", "label")
    s = s.withColumns({"__unit": F.upper("unit"), "__cover": canonical_packed(F.col("hu_cicover"))})
    label = F.col("label")
    out = s.select(
        F.col("obs_id").alias("observation_id"), "survey_id",
        rules.apply("unit_early", F.col("__unit")).alias("unit"),
        F.col("number").alias("count"),
        F.lower(rules.apply("species_early", label)).alias("species"),
        rules.apply("run_early", label).alias("run"),
        rules.apply("clipped_early", label).try_cast("boolean").alias("clipped"),
        F.col("fl").alias("fork_length"), F.col("hu_csubstrate").alias("substrate"),
        rules.apply("cover_early", F.col("__cover")).alias("instream_cover"),
        digits_to_number(rules.apply("overhead_early", F.col("hu_cocover")), "int",
                         strip_spaces=True).alias("overhead_cover"),
        F.lower(rules.apply("habitat_early", F.col("hu_cunit"))).alias("channel_geomorphic_unit"),
        "depth", "velocity")
    return out if keep_missing_unit else out.where(F.col("unit").isNotNull())
