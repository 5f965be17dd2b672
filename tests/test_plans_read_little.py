"""Reports read and shuffle only the columns they need."""

from __future__ import annotations

import re

import pytest

from shoal.plans import audits, ordering, reports


def _read_columns(df) -> dict[str, set[str]]:
    """Columns scanned per source file, over all scans of the plan."""
    plan = df._jdf.queryExecution().toString()
    found: dict[str, set[str]] = {}
    for table, schema in re.findall(r"/(\w+)\.parquet\][^\n]*?ReadSchema: struct<([^\n]*)>", plan):
        found.setdefault(table, set()).update(re.findall(r"(\w+):", schema))
    return found


def test_unit_counts_scan_ids_and_units(spark, small_dir):
    read = _read_columns(audits.count_distinct_units(spark, small_dir))
    # The species code stays: it is the key of the join that decodes it.
    assert read["fish_counts"] == {"ObsID", "SID", "Unit", "Species"}
    assert read["snorkel_surveys"] == {"SurveyID", "Date"}


def test_late_surveys_scan_their_dates(spark, small_dir):
    read = _read_columns(audits.late_entered_surveys(spark, small_dir))
    assert read["snorkel_surveys"] == {"SurveyID", "Date", "EnteredAt"}


@pytest.mark.parametrize("job", [reports.fish_totals_by_species_year, reports.fish_density_by_unit,
                                 reports.observations_per_survey])
def test_dates_join_totals_per_survey(spark, small_dir, job):
    """Below the join that adds the dates, observations are already totalled."""
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    before, after = plan.split("Join Inner", 1)
    assert "sum(count" in after and "sum(count" not in before
