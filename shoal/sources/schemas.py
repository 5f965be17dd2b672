"""Declared schemas of the source tables, under their raw database headers.

Every source is read with one of these schemas instead of trusting what a file carries, so that a
column that changes type upstream fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, DT, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.DateType(), T.TimestampType())

SNORKEL_SURVEYS = _schema(
    ("SurveyID", L), ("Date", DT), ("Flow", D), ("WeatherCode", S), ("SectionName", S),
    ("UnitsCovered", S), ("Turbidity", D), ("Temperature", D), ("Visibility", D),
    ("SurveyType", S), ("Snorkelers", S), ("ShoreCrew", S), ("Comments", S),
    ("TimeOfTemperature", S), ("SnorkelStartTime", S), ("SnorkelEndTime", S), ("EnteredAt", TS),
)

SNORKEL_SURVEYS_EARLY = _schema(
    ("SurveyID", L), ("Date", DT), ("RiverFlow", D), ("Location", S), ("SurveyType", S),
    ("SectionType", S), ("Units", S), ("Visibility", D), ("Temperature", D), ("WeatherCode", S),
    ("VisibilityComments", S), ("NumberOfDivers", I), ("Comments", S), ("TempTime", S),
    ("SnorkelTimeStart", S), ("SnorkelTimeStop", S), ("SnorkelCrew", S), ("Recorder", S),
)

FISH_COUNTS = _schema(
    ("ObsID", L), ("SID", L), ("Unit", S), ("Species", S), ("Count", L), ("EstSize", D),
    ("SizeClass", S), ("Substrate", S), ("ICover", S), ("OCover", I), ("HydrologyCode", S),
    ("WaterDepthM", D), ("LWD", D), ("Observer", S), ("Comments", S),
)

FISH_COUNTS_EARLY = _schema(
    ("ObsID", L), ("SurveyID", L), ("Unit", S), ("Species", S), ("Number", L), ("FL", D),
    ("MaxFL", D), ("HUCunit", S), ("HUCicover", S), ("HUCocover", S), ("HUCsubstrate", L),
    ("Depth", D), ("Velocity", D), ("BankDistance", D), ("FishDepth", D), ("AdjVelocity", D),
    ("Snorkler", S), ("Comments", S),
)

SPECIES_CODES = _schema(("SpeciesCode", S), ("Species", S))

SPECIES_TAXA = _schema(
    ("OrganismCode", S), ("CommonName", S), ("Order1", S), ("Family", S), ("Genus", S),
    ("Species", S),
)

WEATHER_CODES = _schema(("WeatherCode", S), ("Weather", S))

SECTION_UNITS = _schema(
    ("unit", S), ("section_name", S), ("section_number", I), ("section_type", S),
)

UNIT_CENTROIDS = _schema(
    ("area_sq_m", D), ("unit", I), ("unit_sub_level", S), ("latitude", D), ("longitude", D),
)

RIVER_MILE_UNITS = _schema(("SnorkelSections", S), ("RiverMile", I), ("Channel", S))

SECTION_POLYGONS = T.StructType([
    T.StructField("name", S, True),
    T.StructField("Polygon", T.StructType([
        T.StructField("outerBoundaryIs", T.StructType([
            T.StructField("LinearRing", T.StructType([
                T.StructField("coordinates", S, True),
            ]), True),
        ]), True),
    ]), True),
])

RECODE_RULES = _schema(
    ("ruleset", S), ("priority", I), ("kind", S), ("pattern", S), ("target", S),
    ("unmatched", S),
)

EXPORT_RULES = RECODE_RULES

WIDE_EXPORT = _schema(
    ("survey_id", L), ("date", DT), ("flow", D), ("weather", S), ("turbidity", D),
    ("temperature", D), ("visibility", D), ("start_time", S), ("end_time", S),
    ("section_name", S), ("section_number", I), ("units_covered", S), ("unit", S),
    ("hydrology", S), ("unit_type", S), ("species", S), ("count", L), ("fork_length", D),
    ("substrate", S), ("instream_cover", S), ("overhead_cover", I), ("water_depth_m", D),
    ("tagged", T.BooleanType()), ("clipped", T.BooleanType()),
)

# Tables of the older combined export, which has its own cleaning.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "wide_export": WIDE_EXPORT,
    "export_rules": EXPORT_RULES,
}

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "snorkel_surveys": SNORKEL_SURVEYS,
    "snorkel_surveys_early": SNORKEL_SURVEYS_EARLY,
    "fish_counts": FISH_COUNTS,
    "fish_counts_early": FISH_COUNTS_EARLY,
    "species_codes": SPECIES_CODES,
    "species_taxa": SPECIES_TAXA,
    "weather_codes": WEATHER_CODES,
    "section_units": SECTION_UNITS,
    "unit_centroids": UNIT_CENTROIDS,
    "river_mile_units": RIVER_MILE_UNITS,
    "section_polygons": SECTION_POLYGONS,
    "recode_rules": RECODE_RULES,
}

# Lookup tables whose size does not grow with the survey data; joins may broadcast them after
# their row count has been checked (see operators.joins.checked_broadcast).
DIMENSIONS = ("species_codes", "species_taxa", "weather_codes", "section_units",
              "unit_centroids", "river_mile_units", "section_polygons", "recode_rules")
