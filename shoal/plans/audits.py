"""Audits of the sources and of the path from raw rows to the published tables.

Repeat checks count per key with a partially aggregated group-by and join the (usually few)
offending keys back, instead of windowing over every key, so a hot key is combined map-side. These
keys are stored and, unless there are millions, broadcast, so the checked rows aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.names import clean_names
from shoal.functions.text import list_tokens, wall_clock_date
from shoal.operators.clean import fill_since, in_values, strip_unit_letter
from shoal.operators.joins import BROADCAST_MAX_IDS, checked_broadcast, unmatched_keys
from shoal.operators.keys import smallest_keys
from shoal.operators.profile import agreement_count, key_audit
from shoal.plans import cleaning
from shoal.plans.release import (CURRENT, HISTORICAL, MULTI_UNIT_LABELS,
                                 RANDOM_SECTION_FROM_YEAR, SURVEY_COLUMNS, UNIT_SURVEY_FROM_YEAR,
                                 Release, publish_surveys, union_observations)
from shoal.session import checkpoint_dir, output_path
from shoal.sources.catalog import SourceCatalog
from shoal.sources.files import write_table
from shoal.sources.schemas import EXPORT_SCHEMAS, SOURCE_SCHEMAS

SURVEY_CHECKS = ["survey_null_date", "survey_repeated_id"]
OBSERVATION_CHECKS = ["observation_orphan", "observation_null_unit", "observation_repeated_id"]


def _offending(keys: DataFrame) -> DataFrame:
    checkpoint_dir(keys.sparkSession)
    return checked_broadcast(keys.checkpoint(), BROADCAST_MAX_IDS)


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, flagged, for a left join back onto ``df``."""
    return _offending(df.groupBy(F.col(key).alias("__rk")).agg(F.count(F.lit(1)).alias("__n"))
                      .where(F.col("__n") > 1).select("__rk", F.lit(True).alias("__repeated")))


def _with_checks(df: DataFrame, flags: dict[str, object]) -> DataFrame:
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    return df.withColumn("__checks", F.filter(names, lambda x: x.isNotNull()))


def flag_surveys(surveys: DataFrame) -> DataFrame:
    """Survey rows with the array ``__checks`` of the checks they fail."""
    j = surveys.join(_repeated(surveys, "SurveyID"), F.col("SurveyID") == F.col("__rk"), "left")
    return _with_checks(j, {"survey_null_date": F.col("Date").isNull(),
                            "survey_repeated_id": F.coalesce(F.col("__repeated"),
                                                             F.lit(False))}) \
        .drop("__rk", "__repeated")


def flag_observations(obs: DataFrame, survey_key: str, surveys: DataFrame) -> DataFrame:
    """Observation rows with the array ``__checks`` of the checks they fail."""
    known = surveys.select(F.col("SurveyID").alias("__sk"))
    unknown = _offending(unmatched_keys(obs.select(F.col(survey_key).alias("__sk")).distinct(), known, "__sk")
                         .withColumn("__unknown", F.lit(True)))
    j = (obs.join(_repeated(obs, "ObsID"), F.col("ObsID") == F.col("__rk"), "left")
         .join(unknown, F.col(survey_key) == F.col("__sk"), "left"))
    blank = F.coalesce(F.trim(F.regexp_replace("Unit", r"\s", " ")) == "", F.lit(True))
    return _with_checks(j, {
        "observation_orphan": F.col("__unknown").isNotNull() | F.col(survey_key).isNull(),
        "observation_null_unit": blank,
        "observation_repeated_id": F.coalesce(F.col("__repeated"), F.lit(False)),
    }).drop("__rk", "__repeated", "__sk", "__unknown")


def split_checked(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, violating rows with one row per failed ``check``)."""
    clean = flagged.where(F.size("__checks") == 0).drop("__checks")
    bad = flagged.where(F.size("__checks") > 0).select("*", F.explode("__checks").alias("check")) \
        .drop("__checks")
    return clean, bad


def _flagged_sources(src: SourceCatalog) -> dict[str, tuple[DataFrame, list[str]]]:
    s_cur, s_early = src.snorkel_surveys, src.snorkel_surveys_early
    return {
        "snorkel_surveys": (flag_surveys(s_cur), SURVEY_CHECKS),
        "snorkel_surveys_early": (flag_surveys(s_early), SURVEY_CHECKS),
        "fish_counts": (flag_observations(src.fish_counts, "SID", s_cur), OBSERVATION_CHECKS),
        "fish_counts_early": (flag_observations(src.fish_counts_early, "SurveyID", s_early),
                              OBSERVATION_CHECKS),
    }


def clean_source_rows(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The rows of each checked source table that pass every check, columns unchanged: the
    input of the next step once ``validate_sources`` has set the failing rows aside."""
    flagged = _flagged_sources(SourceCatalog(spark, source_dir))
    return {table: split_checked(df)[0] for table, (df, _) in flagged.items()}


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts rows failing each source check; failing rows are written to a quarantine table
    per source (one row per failed check, with the check name), and ``clean_source_rows`` gives
    the passing rows unchanged."""
    flagged = _flagged_sources(SourceCatalog(spark, source_dir))
    counts = []
    for table, (df, _) in flagged.items():
        _, bad = split_checked(df)
        written = write_table(bad, output_path(spark, "quarantine", table))
        counts.append(written.groupBy("check").agg(F.count(F.lit(1)).alias("bad_rows"))
                      .withColumn("table_name", F.lit(table)))
    applicable = spark.createDataFrame(
        [(t, c) for t, (_, checks) in flagged.items() for c in checks],
        "table_name string, check string")
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    return (applicable.join(found, ["table_name", "check"], "left")
            .select("table_name", "check",
                    F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")))


def multi_section_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    tokens = (src.snorkel_surveys_early
              .select("SurveyID", F.explode(list_tokens(F.col("Units"))).alias("token"))
              .distinct())
    sections = checked_broadcast(src.section_units.where(F.col("unit").isNotNull())
                                 .select(F.col("unit").alias("token"), "section_name")
                                 .where(F.col("section_name").isNotNull()).distinct())
    pairs = tokens.join(sections, "token").select("SurveyID", "section_name").distinct()
    return (pairs.groupBy(F.col("SurveyID").alias("survey_id"))
            .agg(F.count(F.lit(1)).alias("n_sections"),
                 F.array_join(F.sort_array(F.collect_list("section_name")), "|").alias("sections"))
            .where(F.col("n_sections") >= 2))


def early_survey_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """One section for every early survey, from the units that it listed or observed, since the
    recorded location names follow no convention.

    The section with the most ``units`` is chosen; if several share that number, the one recorded for
    the survey, or none if that doesn't settle it. ``agrees`` tells whether the chosen section was the
    recorded one. Only distinct pairs of survey and unit are counted.
    """
    rel = Release(spark, source_dir)
    surveys = rel.sources.snorkel_surveys_early.select(F.col("SurveyID").alias("survey_id"), "Units")
    listed = surveys.select("survey_id", F.explode(list_tokens(F.col("Units"))).alias("token")).distinct()
    units = (listed.select("survey_id", rel.rules.apply("unit_early", F.upper("token")).alias("unit"))
             .unionByName(rel.early_observations.select("survey_id", "unit"))
             .where(F.col("unit").isNotNull()).distinct())
    sections = checked_broadcast(rel.sources.section_units.where("unit is not null and section_name is not null")
                                 .select("unit", "section_name").distinct())
    recorded = (rel.early_surveys.where(F.col("section_name").isNotNull())
                .select("survey_id", F.lower("section_name").alias("folded"), F.lit(True).alias("recorded")).distinct())
    counted = (units.join(sections, "unit").groupBy("survey_id", "section_name")
               .agg(F.count(F.lit(1)).alias("matched")).withColumn("folded", F.lower("section_name"))
               .join(recorded, ["survey_id", "folded"], "left"))
    ties = counted.groupBy("survey_id", "matched").agg(
        F.count(F.lit(1)).alias("sections"), F.min("section_name").alias("section"),
        F.count("recorded").alias("recorded"), F.min(F.when(F.col("recorded"), F.col("section_name"))).alias("known"))
    chosen = (ties.groupBy("survey_id").agg(F.max_by(F.struct(*ties.columns[1:]), "matched").alias("best"))
              .select("survey_id", "best.*")
              .withColumn("section_name", F.when(F.col("sections") == 1, F.col("section"))
                          .when(F.col("recorded") == 1, F.col("known"))))
    found = F.col("section_name").isNotNull()
    return (surveys.select("survey_id").distinct()
            .join(units.groupBy("survey_id").agg(F.count(F.lit(1)).alias("units")), "survey_id", "left")
            .join(chosen, "survey_id", "left")
            .select("survey_id", "section_name", F.coalesce("units", F.lit(0)).alias("units"),
                    F.when(found, F.col("matched")).otherwise(0).alias("matched_units"),
                    F.when(found, F.col("recorded") > 0).alias("agrees")))


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest sets of columns that identify the rows of each source table, to know before tables
    without declared keys are joined. A table that holds some row twice has one row with size 0."""
    src = SourceCatalog(spark, source_dir)
    found = []
    for name in SOURCE_SCHEMAS | EXPORT_SCHEMAS:
        keys = smallest_keys(src.table(name))
        found += [(name, ",".join(key), len(key)) for key in keys] or [(name, None, 0)]
    return spark.createDataFrame(found, "table_name string, key_columns string, size int")


def enrichment_by_unit(locations: DataFrame) -> DataFrame:
    """(unit, enriched): whether any location row of a unit has a river mile and a latitude."""
    return locations.groupBy(F.col("unit").alias("__lu")).agg(
        F.bool_or(F.col("river_mile").isNotNull() & F.col("latitude").isNotNull())
        .alias("__ok"))


def missing_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    by_unit = checked_broadcast(enrichment_by_unit(rel.locations_lookup))
    by_base = by_unit.select(F.col("__lu").alias("__bu"), F.col("__ok").alias("__bok"))
    obs = rel.observations("unit")
    j = (obs.join(by_unit, F.col("unit") == F.col("__lu"), "left")
         .join(checked_broadcast(by_base),
               (strip_unit_letter(F.col("unit")) == F.col("__bu"))
               & (F.col("unit") != F.col("__bu")), "left"))
    lacking = j.where(~F.coalesce(F.col("__ok"), F.lit(False))
                      & ~F.coalesce(F.col("__bok"), F.lit(False)))
    first = F.min(F.struct("observation_id", "survey_id", "unit"))
    return (lacking.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_observations"), first.alias("__first"))
            .select("date", "n_observations",
                    F.col("__first.observation_id").alias("example_observation_id"),
                    F.col("__first.unit").alias("example_unit")))


def units_missing_from_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    units = (src.fish_counts.select(F.col("Unit").alias("unit"))
             .unionByName(src.fish_counts_early.select(F.col("Unit").alias("unit")))
             .where(F.col("unit").isNotNull())
             .groupBy("unit").agg(F.count(F.lit(1)).alias("rows")))
    known = checked_broadcast(src.section_units.where(F.col("unit").isNotNull())
                              .select(F.col("unit").alias("__k")).distinct())
    return units.join(known, F.col("unit") == F.col("__k"), "left_anti")


def reconcile_unit_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units whose lookup section differs from the canonical section of the current surveys
    that observed them: unit, lookup_section, survey_section, observations, surveys.

    Unit labels are cleaned first, so that variants such as ``32A`` meet the lookup's ``32``.
    Surveys without a section name say nothing about a unit's section and are left out.
    """
    rel = Release(spark, source_dir)
    surveys = rel.current_surveys.select(F.col("survey_id").alias("__sid"),
                                         F.col("section_name").alias("survey_section")) \
        .where(F.col("survey_section").isNotNull()).distinct()
    # Observations are counted per (survey, unit) before the join, so the join sees one row
    # per pair rather than one per observation, and a hot unit or survey is combined map-side.
    pairs = (rel.sources.fish_counts
             .select("SID", rel.rules.apply("unit_current", F.col("Unit")).alias("unit"))
             .where(F.col("unit").isNotNull()).groupBy("SID", "unit")
             .agg(F.count(F.lit(1)).alias("__n")))
    # A pair meets each section of its survey once, so rows count surveys without a list of them.
    seen = (pairs.join(surveys, F.col("SID") == F.col("__sid"))
            .groupBy("unit", "survey_section")
            .agg(F.sum("__n").cast("bigint").alias("observations"),
                 F.count(F.lit(1)).alias("surveys")))
    lookup = checked_broadcast(rel.sources.section_units.where(F.col("unit").isNotNull())
                               .select(F.col("unit").alias("__u"),
                                       F.col("section_name").alias("lookup_section")).distinct())
    return (seen.join(lookup, F.col("unit") == F.col("__u"))
            .where(~F.col("lookup_section").eqNullSafe(F.col("survey_section")))
            .select("unit", "lookup_section", "survey_section", "observations", "surveys"))


def duplicate_survey_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)

    def dups(df: DataFrame, source: str) -> DataFrame:
        whole = F.struct(*df.columns)
        return (df.groupBy(F.col("SurveyID").alias("survey_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(whole).alias("__lo"),
                     F.max(whole).alias("__hi"))
                .where(F.col("n") >= 2)
                .select(F.lit(source).alias("source"), "survey_id", "n",
                        F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))

    return dups(src.snorkel_surveys, CURRENT).unionByName(
        dups(src.snorkel_surveys_early, HISTORICAL))


LOOKUP_KEYS = {
    "species_codes": ["SpeciesCode"],
    "species_taxa": ["OrganismCode"],
    "weather_codes": ["WeatherCode"],
    "section_units": ["unit"],
    "unit_centroids": ["unit", "unit_sub_level"],
    "river_mile_units": ["SnorkelSections"],
}


def lookup_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    parts = [key_audit(src.table(t), t, keys) for t, keys in LOOKUP_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OUTCOMES = ["null_unit", "multi_unit", "no_survey", "duplicate", "published"]


def raw_to_published_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw observation row's outcome, by the first reason that applies: null unit
    (early rows), multi-unit label, no dated survey, duplicate of a kept row, else published.

    One pass: each source is cleaned once and every row is tagged with its first reason. Rows
    already accounted for have their columns blanked, so they collapse into one group per
    (source, reason); the others are grouped on all published columns, which counts the kept
    rows (groups) and their duplicates (rows beyond the first) together.
    """
    rel = Release(spark, source_dir)
    early = cleaning.clean_early_observations(rel.sources.fish_counts_early,
                                              rel.sources.species_taxa, rel.rules,
                                              keep_missing_unit=True)
    shaped = union_observations(early, rel.current_observations, rel.rules,
                                drop_multi_unit=False)
    cols = shaped.columns
    known = rel.survey_characteristics.select(F.col("survey_id").alias("__sid")).distinct() \
        .withColumn("__known", F.lit(True))
    j = shaped.join(known, F.col("survey_id") == F.col("__sid"), "left")
    source = F.when(F.col("survey_id").endswith("_" + HISTORICAL), F.lit(HISTORICAL)) \
        .otherwise(F.lit(CURRENT))
    reason = (F.when((source == HISTORICAL) & F.col("unit").isNull(), F.lit("null_unit"))
              .when(in_values(F.col("unit"), MULTI_UNIT_LABELS), F.lit("multi_unit"))
              .when(F.col("__known").isNull(), F.lit("no_survey")))
    tagged = j.select(source.alias("source"), reason.alias("outcome"), *cols)
    keyed = tagged.select("source", "outcome", *[F.when(F.col("outcome").isNull(), F.col(c))
                                                  .alias(c) for c in cols])
    per_row = keyed.groupBy("source", "outcome", *cols).agg(F.count(F.lit(1)).alias("__n"))
    per_reason = per_row.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("__groups"), F.sum("__n").alias("__rows"))
    entries = (F.when(F.col("outcome").isNull(), F.array(
        F.struct(F.lit("published").alias("outcome"), F.col("__groups").alias("rows")),
        F.struct(F.lit("duplicate").alias("outcome"),
                 (F.col("__rows") - F.col("__groups")).alias("rows"))))
        .otherwise(F.array(F.struct(F.col("outcome").alias("outcome"),
                                    F.col("__rows").alias("rows")))))
    found = per_reason.select("source", F.inline(entries))
    frame = spark.createDataFrame([(s, o) for s in (CURRENT, HISTORICAL) for o in OUTCOMES],
                                  "source string, outcome string")
    return (frame.join(found, ["source", "outcome"], "left")
            .select("source", "outcome",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def shared_survey_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    stacked = (rel.sources.snorkel_surveys.select(F.col("SurveyID").cast("string").alias("k"),
                                                  F.lit(1).alias("c"), F.lit(0).alias("h"),
                                                  F.lit(0).alias("p"))
               .unionByName(rel.sources.snorkel_surveys_early.select(
                   F.col("SurveyID").cast("string").alias("k"), F.lit(0).alias("c"),
                   F.lit(1).alias("h"), F.lit(0).alias("p")))
               .unionByName(rel.survey_characteristics.select(
                   F.concat(F.lit("published:"), "survey_id").alias("k"), F.lit(0).alias("c"),
                   F.lit(0).alias("h"), F.lit(1).alias("p")))
               .where(F.col("k").isNotNull()))
    per_key = stacked.groupBy("k").agg(F.max("c").alias("c"), F.max("h").alias("h"),
                                       F.max("p").alias("p"))
    return per_key.agg(F.sum("c").cast("bigint").alias("current_ids"),
                       F.sum("h").cast("bigint").alias("historical_ids"),
                       F.sum(F.col("c") * F.col("h")).cast("bigint").alias("shared_ids"),
                       F.sum("p").cast("bigint").alias("published_ids")) \
        .select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("current_ids", "historical_ids", "shared_ids", "published_ids")])


def survey_type_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = Release(spark, source_dir)
    pre = publish_surveys(rel.early_surveys, rel.current_surveys, rel.sources.section_units,
                          fill=False)
    both = pre.select(
        *[c for c in SURVEY_COLUMNS if c not in ("survey_type", "section_type")],
        fill_since(F.col("survey_type"), F.col("date"), UNIT_SURVEY_FROM_YEAR, "unit")
        .alias("survey_type"),
        fill_since(F.col("section_type"), F.col("date"), RANDOM_SECTION_FROM_YEAR, "random")
        .alias("section_type"),
        F.col("survey_type").isNull().alias("__st_null"),
        F.col("section_type").isNull().alias("__sec_null"))
    rows = both.groupBy(*SURVEY_COLUMNS).agg(F.bool_and("__st_null").alias("st_was_null"),
                                             F.bool_and("__sec_null").alias("sec_was_null"))
    return (rows.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(F.col("st_was_null") & F.col("survey_type").isNotNull())
        .alias("survey_type_filled"),
        F.count_if(F.col("survey_type").isNull()).alias("survey_type_null"),
        F.count_if(F.col("sec_was_null") & F.col("section_type").isNotNull())
        .alias("section_type_filled"),
        F.count_if(F.col("section_type").isNull()).alias("section_type_null")))


LATE_ENTRY_DAYS = 365


def late_entered_surveys(spark: SparkSession, source_dir: str,
                         threshold: int = LATE_ENTRY_DAYS) -> DataFrame:
    s = SourceCatalog(spark, source_dir).snorkel_surveys.select(
        "SurveyID", "Date", "EnteredAt").distinct().where(F.col("Date").isNotNull())
    lag = F.datediff(wall_clock_date("EnteredAt"), F.col("Date"))
    return (s.withColumn("__lag", lag).groupBy(F.year("Date").alias("year"))
            .agg(F.count(F.lit(1)).alias("surveys"),
                 F.count_if(F.col("__lag") > threshold).alias("late"),
                 F.max("__lag").cast("int").alias("max_lag_days")))


def presence_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceCatalog(spark, source_dir).snorkel_surveys
    fields = {"has_flow": "Flow", "has_weather": "WeatherCode", "has_turbidity": "Turbidity",
              "has_temperature": "Temperature", "has_visibility": "Visibility",
              "has_units": "UnitsCovered"}
    return s.groupBy(F.col("SurveyID").alias("survey_id")).agg(
        F.min("Date").alias("date"),
        *[F.bool_or(F.col(c).isNotNull()).alias(n) for n, c in fields.items()])


def size_field_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    fe = SourceCatalog(spark, source_dir).fish_counts_early
    return agreement_count(fe, "FL", "MaxFL").withColumnsRenamed(
        {"only_a": "fl_only", "only_b": "max_only"})


def count_distinct_units(spark: SparkSession, source_dir: str) -> DataFrame:
    per_unit = (Release(spark, source_dir).observations("unit").groupBy("unit")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_unit.agg(F.count(F.lit(1)).alias("distinct_units"),
                        F.count("unit").alias("non_null_units"),
                        F.coalesce(F.sum(F.when(F.col("unit").isNull(), F.col("n"))), F.lit(0))
                        .cast("bigint").alias("null_rows"))


HEADER_TABLES = ["snorkel_surveys", "snorkel_surveys_early", "fish_counts", "fish_counts_early",
                 "species_codes", "species_taxa", "weather_codes", "river_mile_units"]


def normalized_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw headers as the files carry them, with their snake_case names and positions."""
    src = SourceCatalog(spark, source_dir)
    rows = []
    for t in HEADER_TABLES:
        raw = spark.read.parquet(src.path(t)).columns
        for i, (r, c) in enumerate(zip(raw, clean_names(raw)), start=1):
            rows.append((t, r, c, i))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("raw_name", T.StringType()),
                           T.StructField("clean_name", T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def section_name_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned section names of both sources in lower case: how many surveys of each source
    carry a name, where it is found, and whether the section lookup knows it."""
    rel = Release(spark, source_dir)
    name = F.lower("section_name").alias("name")
    both = (rel.current_surveys.select(name, F.col("survey_id").alias("current"),
                                       F.lit(None).cast("bigint").alias("historical"))
            .unionByName(rel.early_surveys.select(
                name, F.lit(None).cast("bigint").alias("current"),
                F.col("survey_id").alias("historical"))).where("name is not null"))
    counts = both.groupBy("name").agg(F.count_distinct("current").alias("current_surveys"),
                                      F.count_distinct("historical").alias("historical_surveys"))
    known = rel.sources.section_units.select(F.lower("section_name").alias("name")).where(
        "name is not null").distinct().withColumn("known", F.lit(True))
    current, historical = F.col("current_surveys") > 0, F.col("historical_surveys") > 0
    return counts.join(known, "name", "left").select(
        "name", "current_surveys", "historical_surveys",
        F.when(current & historical, "both").when(current, "current").otherwise("historical")
        .alias("found_in"), F.coalesce("known", F.lit(False)).alias("in_lookup"))
