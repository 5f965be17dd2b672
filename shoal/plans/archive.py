"""Splitting the older wide one-row-per-fish export into survey, site and observation tables.

The export covers both eras in one table, with the values of its survey repeated on every row. Its
cleaning differs from that of the database tables: it has rules of its own (``export_rules``), zeros
of flow and temperature are placeholders, overhead cover 4 means unrecorded, rows without a count
are dropped, and a section is permanent if it has a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.clean import classify_membership, merge_by_era, null_sentinels
from shoal.operators.joins import checked_broadcast, decode_lookup
from shoal.operators.rules import RuleBook
from shoal.plans.recoding import LAST_EARLY_HABITAT_YEAR
from shoal.session import checkpoint_dir, output_path
from shoal.sources.catalog import SourceCatalog
from shoal.sources.files import write_table

UNRECORDED_OVERHEAD_COVER = 4
NUMBERED_SECTIONS = list(range(1, 21))

SURVEY_FIELDS = ["survey_id", "date", "flow", "temperature", "turbidity", "visibility", "weather",
                 "start_time", "end_time", "units_covered", "section_name", "section_number",
                 "section_type"]
SITE_FIELDS = ["unit", "section_name", "section_number", "section_type"]
OBSERVATION_FIELDS = ["survey_id", "date", "unit", "channel_geomorphic_unit", "species", "count",
                      "fork_length", "substrate", "instream_cover", "overhead_cover",
                      "water_depth_m", "tagged", "clipped"]


def clean_wide_export(wide: DataFrame, taxa: DataFrame, rules: RuleBook) -> DataFrame:
    """The export's rows with decoded species, one habitat column and recoded values."""
    w = decode_lookup(wide, taxa, "species", "OrganismCode", "CommonName", "label")
    habitat = merge_by_era(F.col("hydrology"), F.col("unit_type"), F.col("date"),
                           LAST_EARLY_HABITAT_YEAR)
    recorded = rules.apply("clipped", F.col("label")).try_cast("boolean")
    return w.withColumns({
        "flow": null_sentinels(F.col("flow"), [0.0]),
        "temperature": null_sentinels(F.col("temperature"), [0.0]),
        "section_name": rules.apply("section", F.col("section_name")),
        "section_type": classify_membership(F.col("section_number"), NUMBERED_SECTIONS,
                                            "permanent", "random"),
        "unit": F.upper(rules.apply("unit", F.col("unit"))),
        "species": F.initcap(rules.apply("species", F.col("label"))),
        "clipped": F.coalesce(recorded, F.col("clipped")),
        "channel_geomorphic_unit": rules.apply("hydrology", habitat),
        "instream_cover": rules.apply("cover", F.upper("instream_cover")),
        "overhead_cover": null_sentinels(F.col("overhead_cover"), [UNRECORDED_OVERHEAD_COVER]),
    })


def split_cleaned_export(cleaned: DataFrame, sections: DataFrame,
                         miles: DataFrame) -> dict[str, DataFrame]:
    """``surveys``, ``sites`` and ``observations`` of the cleaned export.

    Sites are the curated units and those seen in the export only, each with its river mile and
    channel type. Rows without a unit have no place, so they are kept for their survey only.
    """
    placed = cleaned.where(F.col("unit").isNotNull())
    curated = sections.where(F.col("unit").isNotNull()).withColumns(
        {"unit": F.upper("unit"), "section_type": F.lower(F.trim("section_type"))})
    known = checked_broadcast(curated.select(F.col("unit").alias("known")).distinct())
    seen = placed.select(*SITE_FIELDS).distinct().join(known, F.col("unit") == F.col("known"),
                                                       "left_anti")
    sites = curated.select(*SITE_FIELDS).unionByName(seen)
    river = checked_broadcast(miles.select(F.col("SnorkelSections").alias("place"),
                                           F.col("RiverMile").alias("river_mile"),
                                           F.col("Channel").alias("channel_type")))
    return {
        "surveys": cleaned.select(*SURVEY_FIELDS).distinct(),
        "sites": sites.join(river, F.col("unit") == F.col("place"), "left").drop("place"),
        "observations": placed.where(F.col("count").isNotNull()).select(*OBSERVATION_FIELDS),
    }


def split_wide_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the three tables, replacing earlier ones, and returns their rows and columns."""
    src = SourceCatalog(spark, source_dir)
    # Kept in the shared checkpoint folder, so the export is cleaned once for all three tables.
    checkpoint_dir(spark)
    cleaned = clean_wide_export(src.wide_export, src.species_taxa,
                                RuleBook(src.export_rules)).checkpoint(eager=True)
    counts = []
    for name, table in split_cleaned_export(cleaned, src.section_units,
                                            src.river_mile_units).items():
        written = write_table(table, output_path(spark, "wide_export", name))
        counts.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(counts, "table_name string, rows bigint, columns int")
