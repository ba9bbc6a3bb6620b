"""Reports over the boundary patients, with every expected row derived by hand."""

import pytest

from cohortkit.plans import funnel, reports
from tests.boundary import boundary_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return boundary_inputs(spark)


def rows(df, *columns):
    return {tuple(None if v is None else str(v) for v in r) for r in df.select(*columns).collect()}


def test_sources_of_diagnosed_patients(inputs):
    got = rows(reports.diagnosis_source_overlap(inputs), "sources", "patients")
    assert got == {("inpatient", "5"), ("outpatient", "4"), ("carrier", "2"), ("carrier+outpatient", "1")}


def test_codes(inputs):
    got = rows(reports.diabetes_code_prevalence(inputs), "code", "events", "patients", "first_event_date")
    assert got == {
        ("25000", "10", "8", "2009-02-01"),
        ("25001", "1", "1", "2009-01-01"),
        ("2500", "1", "1", "2009-12-31"),
        ("250", "1", "1", "2009-06-10"),
        ("25002", "1", "1", "2009-06-10"),
    }


def test_patient_only_in_the_unread_slot(inputs):
    got = rows(reports.omitted_slot_patients(inputs), "patient_id", "effect", "index_date", "index_date_all_slots")
    assert got == {("P09", "enters", None, "2009-04-01")}


def test_why_exposed_patients_drop_out(inputs):
    got = rows(reports.age_step_dropouts(inputs), "patient_id", "index_date", "reason", "max_age_years")
    young = {(p, "2009-06-10", "under_age", "64") for p in ("P06", "P07", "P08")}
    assert got == young | {("P14", "2009-03-15", "no_beneficiary", None)}


def test_ages_of_exposed_patients(inputs):
    got = rows(reports.age_histogram_at_index(inputs), "age_years", "patients")
    assert got == {("79", "2"), ("65", "1"), ("64", "3"), (None, "1")}
    got = rows(reports.age_threshold_counts(inputs), "min_age", "patients")
    assert got == {("18", "6"), ("45", "6"), ("65", "3"), ("75", "2"), ("85", "0")}


def test_patients_on_whom_the_rules_differ(inputs):
    got = rows(reports.rule_difference_patients(inputs), "patient_id", "passes_default", "passes_latest_days365")
    assert got == {("P06", "False", "True"), ("P07", "False", "True"), ("P15", "True", "False")}


def test_window_lengths(inputs):
    got = rows(funnel.exposure_by_window_months(inputs), "window_months", "patients")
    assert got == {("3", "6"), ("6", "6"), ("12", "7"), ("24", "9")}


def test_funnel_by_index_month(inputs):
    report = funnel.attrition_by_index_month(inputs).collect()
    got = {}
    for r in sorted(report, key=lambda r: r.step):
        got.setdefault(r.index_month, []).append(r.patients)
    assert got == {
        "2009-01": [1, 0, 0],
        "2009-02": [1, 0, 0],
        "2009-03": [4, 3, 2],
        "2009-06": [5, 4, 1],
        "2009-12": [1, 0, 0],
    }
