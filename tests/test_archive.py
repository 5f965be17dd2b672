"""The wide export's own cleaning rules and its split, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from shoal.operators.rules import RuleBook
from shoal.plans.archive import clean_wide_export, split_cleaned_export
from shoal.sources.schemas import (EXPORT_RULES, RIVER_MILE_UNITS, SECTION_UNITS, SPECIES_TAXA,
                                   WIDE_EXPORT)


def _rows(spark, schema, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _rule(ruleset, priority, pattern, target, unmatched="keep"):
    return {"ruleset": ruleset, "priority": priority, "kind": "exact", "pattern": pattern,
            "target": target, "unmatched": unmatched}


def test_wide_export_split(spark):
    early, late = dt.date(2003, 5, 1), dt.date(2010, 5, 1)
    wide = _rows(
        spark, WIDE_EXPORT,
        {"survey_id": 1, "date": early, "flow": 0.0, "section_name": "Vale", "section_number": 13,
         "unit": "32a", "unit_type": "g", "hydrology": "pool", "species": "7", "count": 3,
         "instream_cover": "bg", "overhead_cover": 4},
        {"survey_id": 2, "date": late, "flow": 900.0, "unit": "500", "unit_type": "g",
         "hydrology": "pool", "species": "1", "count": 2, "instream_cover": "ab", "clipped": False},
        {"survey_id": 2, "date": late, "flow": 900.0, "unit": "77-80", "species": "1", "count": 5},
        {"survey_id": 2, "date": late, "flow": 900.0, "unit": "500", "species": "99"})
    taxa = _rows(spark, SPECIES_TAXA, {"OrganismCode": "1", "CommonName": "Chinook Salmon- Fall"},
                 {"OrganismCode": "7", "CommonName": "Steelhead Trout (clipped)"})
    rules = RuleBook(_rows(
        spark, EXPORT_RULES, _rule("species", 1, "Chinook Salmon- Fall", "Chinook Salmon"),
        _rule("species", 2, "Steelhead Trout (clipped)", "Steelhead Trout"),
        _rule("clipped", 1, "Steelhead Trout (clipped)", "true", "null"),
        _rule("hydrology", 1, "g", "glide"), _rule("cover", 1, "BG", None),
        _rule("section", 1, "Vale", "Vale Riffle"), _rule("unit", 1, "77-80", None)))
    sections = _rows(spark, SECTION_UNITS, {"unit": "32A", "section_name": "Vale Riffle",
                                            "section_number": 13, "section_type": "Permanent"})
    miles = _rows(spark, RIVER_MILE_UNITS,
                  {"SnorkelSections": "500", "RiverMile": 7, "Channel": "LFC"})
    parts = split_cleaned_export(clean_wide_export(wide, taxa, rules), sections, miles)

    fish = parts["observations"].orderBy("survey_id").collect()
    assert [(r["unit"], r["species"], r["channel_geomorphic_unit"], r["instream_cover"],
             r["overhead_cover"], r["clipped"]) for r in fish] == [
        ("32A", "Steelhead Trout", "glide", None, None, True),
        ("500", "Chinook Salmon", "pool", "AB", None, False)]
    surveys = parts["surveys"].orderBy("survey_id").collect()
    assert [(r["survey_id"], r["flow"], r["section_name"], r["section_type"]) for r in surveys] == [
        (1, None, "Vale Riffle", "permanent"), (2, 900.0, None, "random")]
    assert sorted((r["unit"], r["section_type"], r["river_mile"])
                  for r in parts["sites"].collect()) == [("32A", "permanent", None),
                                                         ("500", "random", 7)]
