"""Column profiles of the raw and published tables, for release metadata and data review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoal.operators.joins import checked_broadcast
from shoal.operators.order import runs_without
from shoal.operators.profile import (approx_quartiles, as_text, column_domains, distinct_values,
                                     histogram, numeric_summary, side_by_side)
from shoal.plans.release import PUBLISHED, Release
from shoal.session import checkpoint_dir, scratch_path
from shoal.sources.catalog import SourceCatalog
from shoal.sources.files import write_table

HISTOGRAM_BINS = 30


def distinct_field_values(spark: SparkSession, source_dir: str) -> DataFrame:
    fc = SourceCatalog(spark, source_dir).fish_counts
    cols = [c for c in fc.columns if c not in ("ObsID", "SID", "Comments")]
    return distinct_values(fc, cols)


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    surveys = numeric_summary(src.snorkel_surveys, "snorkel_surveys",
                              ["Date", "Flow", "Turbidity", "Temperature", "Visibility"])
    obs = numeric_summary(src.fish_counts, "fish_counts",
                          ["Count", "EstSize", "OCover", "WaterDepthM", "LWD"])
    return surveys.unionByName(obs)


def approx_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    return approx_quartiles(src.fish_counts, "fish_counts", ["Count", "EstSize", "WaterDepthM"]) \
        .unionByName(approx_quartiles(src.fish_counts_early, "fish_counts_early",
                                      ["Number", "FL", "Depth", "Velocity"]))


def fork_length_tallies(spark: SparkSession, source_dir: str) -> DataFrame:
    """(species, fork_length, rows, fish) over the published observations with a fork length,
    checkpointed: the bounds and the bins of the histograms are both taken from this tally, so
    the observations are built and read once. Measured lengths repeat, so the tally is far
    smaller than the observations (and never larger)."""
    checkpoint_dir(spark)
    obs = Release(spark, source_dir).observations("fork_length", "species", "count") \
        .where(F.col("fork_length").isNotNull())
    return (obs.groupBy("species", "fork_length")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("count").alias("fish"))
            .checkpoint(eager=True))


def fork_length_histogram(spark: SparkSession, source_dir: str,
                          bins: int = HISTOGRAM_BINS) -> DataFrame:
    return histogram(fork_length_tallies(spark, source_dir), "fork_length", bins, weight="rows")


def fork_length_by_species_histogram(spark: SparkSession, source_dir: str,
                                     bins: int = HISTOGRAM_BINS) -> DataFrame:
    tally = fork_length_tallies(spark, source_dir)
    return histogram(tally, "fork_length", bins, by=["species"], weight="rows",
                     extra=[F.sum("fish").cast("bigint").alias("fish")]) \
        .select("species", "bin", "rows", "fish")


def compare_habitat_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceCatalog(spark, source_dir)
    return side_by_side(src.fish_counts, src.fish_counts_early, "HydrologyCode", "HUCunit",
                        "current_rows", "historical_rows")


COVERAGE_FIELDS = ["EstSize", "Substrate", "ICover", "OCover", "HydrologyCode", "WaterDepthM",
                   "LWD"]


def field_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and field: rows, recorded values and the range, in one aggregation per year
    over the dated observations (the result is reshaped to one row per field).

    The range of a text field is taken from its distinct values per survey, then per year: Spark can
    keep texts as keys of a hash table, but sorts all rows to keep the smallest and largest of each."""
    src = SourceCatalog(spark, source_dir)
    dates = (src.snorkel_surveys.where(F.col("Date").isNotNull())
             .groupBy(F.col("SurveyID").alias("__sid")).agg(F.min("Date").alias("__date")))
    types = {f.name: f.dataType for f in src.fish_counts.schema.fields}
    # Statistics per survey first (they combine map-side), so the join to the survey dates
    # sees one row per survey; the per-year figures are then combined from those.
    year = F.year("__date").alias("year")
    texts = {i: c for i, c in enumerate(COVERAGE_FIELDS) if isinstance(types[c], StringType)}
    per_survey, aggs = [F.count(F.lit(1)).alias("n")], [F.sum("n").cast("bigint").alias("rows")]
    for i, c in enumerate(COVERAGE_FIELDS):
        per_survey.append(F.count(c).alias(f"r{i}"))
        aggs.append(F.sum(f"r{i}").cast("bigint").alias(f"r{i}"))
        if i not in texts:
            per_survey += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            aggs += [F.min(f"lo{i}").alias(f"lo{i}"), F.max(f"hi{i}").alias(f"hi{i}")]
    per_year = (src.fish_counts.groupBy("SID").agg(*per_survey)
                .join(dates, F.col("SID") == F.col("__sid")).groupBy(year).agg(*aggs))
    for i, c in texts.items():
        values = (src.fish_counts.where(F.col(c).isNotNull()).select("SID", c).distinct()
                  .join(dates, F.col("SID") == F.col("__sid")).select(year, c).distinct())
        per_year = per_year.join(values.groupBy("year").agg(F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")),
                                 "year", "left")
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"r{i}").alias("recorded"),
                                 as_text(F.col(f"lo{i}"), types[c]).alias("min_value"),
                                 as_text(F.col(f"hi{i}"), types[c]).alias("max_value"))
                        for i, c in enumerate(COVERAGE_FIELDS)])
    return per_year.select("year", "rows", F.inline(entries)) \
        .select("year", "field", "rows", "recorded", "min_value", "max_value")


CATEGORY_FIELDS = ["channel_geomorphic_unit", "instream_cover", "overhead_cover", "substrate"]


def category_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which years each habitat, cover and substrate category was recorded.

    One row per field, value found anywhere (null included) and year of the published
    observations: its ``observations`` and the ``days`` among them, 0 where the category is
    missing from a year. Observations are tallied per day first, so a common category combines
    before the shuffle. The tallies are stored, since the years are listed from them too.
    """
    daily = (Release(spark, source_dir).observations(*CATEGORY_FIELDS)
             .groupBy("date", *CATEGORY_FIELDS).agg(F.count(F.lit(1)).alias("n")))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                       for c in CATEGORY_FIELDS])
    per_day = (daily.select("date", "n", F.inline(fields)).groupBy("field", "value", "date")
               .agg(F.sum("n").alias("n")))
    found = (per_day.groupBy("field", "value", F.year("date").alias("year"))
             .agg(F.sum("n").alias("observations"), F.count(F.lit(1)).alias("days")))
    found = write_table(found, scratch_path(spark, "category-years"))
    per_value = found.groupBy("field", "value").agg(F.map_from_entries(F.collect_list(
        F.struct("year", F.struct("observations", "days")))).alias("by_year"))
    years = [r.year for r in found.select("year").distinct().collect()]
    here = F.try_element_at("by_year", F.col("year"))
    return (per_value.withColumn("year", F.explode(F.lit(sorted(years)).cast("array<int>")))
            .select("field", "value", "year",
                    F.coalesce(here["observations"], F.lit(0)).alias("observations"),
                    F.coalesce(here["days"], F.lit(0)).alias("days")))


def attribute_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounds, nulls and distinct values of every published column. The tables are stored first,
    since each of their columns is read on its own."""
    rel = Release(spark, source_dir)
    parts = [column_domains(write_table(rel.table(name), scratch_path(spark, name)), name)
             for name in PUBLISHED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recording_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stretches of survey days on which a published column was never recorded, which date the
    undocumented changes of field protocol.

    Survey days are the dates in the table; days without a survey neither break nor lengthen a gap.
    NULL and blank text are no value. Everything is reduced to one row per column and day before the
    days are put in order, and their number doesn't grow with the surveys made on them.
    """
    rel = Release(spark, source_dir)

    def days(rows: DataFrame, name: str, date_of: DataFrame | None = None) -> DataFrame:
        columns = {f.name: f.dataType for f in rows.schema.fields if f.name not in ("observation_id", "survey_id", "date")}
        seen = {c: F.col(c).rlike(r"\S") if isinstance(t, StringType) else F.col(c).isNotNull()
                for c, t in columns.items()}
        key = "date" if date_of is None else "survey_id"
        daily = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *[
            F.coalesce(F.max(x), F.lit(False)).alias(c) for c, x in seen.items()])
        if date_of is not None:
            daily = daily.join(date_of, key).groupBy("date").agg(
                F.sum("rows").alias("rows"), *[F.max(c).alias(c) for c in columns])
        fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("recorded")) for c in columns])
        return daily.select(F.lit(name).alias("table_name"), "date", "rows", F.inline(fields))

    measures = [c for c in PUBLISHED["fish_observations"] if c not in ("observation_id", "survey_id", "date")]
    every = days(rel.survey_characteristics, "survey_characteristics").unionByName(
        days(rel.undated(*measures), "fish_observations", rel.survey_dates))
    return runs_without(every, "date", "recorded", ["table_name", "column_name"]).select(
        "table_name", "column_name", F.col("first").alias("first_day"), F.col("last").alias("last_day"),
        F.col("steps").alias("survey_days"), "rows", "resumed")


def taxonomic_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published species with its observations, fish and taxonomy (matched on the
    lower-cased common name; empty ranks count as missing; several matches give the smallest)."""
    rel = Release(spark, source_dir)
    per_species = (rel.observations("species", "count").where(F.col("species").isNotNull())
                   .groupBy("species")
                   .agg(F.count(F.lit(1)).alias("observations"),
                        F.sum("count").cast("bigint").alias("fish")))

    def rank(c):
        return F.min(F.when(F.col(c) != "", F.col(c)))

    taxa = (rel.sources.species_taxa.groupBy(F.lower("CommonName").alias("__name"))
            .agg(rank("Family").alias("family"), rank("Genus").alias("genus"),
                 rank("Species").alias("species_epithet")))
    return (per_species.join(checked_broadcast(taxa), F.col("species") == F.col("__name"), "left")
            .select("species", "family", "genus", "species_epithet", "observations", "fish"))
