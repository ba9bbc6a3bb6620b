"""Hand-derived results on the boundary patients: each rule and quirk in turn."""

import pytest

from cohortkit.operators import diagnoses, exposure
from cohortkit.params import StudyParams
from cohortkit.plans import funnel
from tests.boundary import boundary_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return boundary_inputs(spark)


def counts(df):
    return [r.patients for r in df.orderBy("step").collect()]


def final_patients(inputs, params):
    flags = funnel.patient_flags(inputs, params)
    return sorted(r.patient_id for r in flags.where("aged").collect())


def test_default_rules(inputs):
    assert counts(funnel.attrition_funnel(inputs)) == [12, 7, 3]
    assert final_patients(inputs, StudyParams()) == ["P01", "P05", "P15"]


def test_days_over_365(inputs):
    params = StudyParams(age_rule="days365")
    assert counts(funnel.attrition_funnel(inputs, params)) == [12, 7, 5]
    assert final_patients(inputs, params) == ["P01", "P05", "P06", "P07", "P15"]


def test_latest_row_and_days_over_365(inputs):
    params = StudyParams(age_rule="days365", person_rule="latest")
    assert counts(funnel.attrition_funnel(inputs, params)) == [12, 7, 4]
    assert final_patients(inputs, params) == ["P01", "P05", "P06", "P07"]


def test_all_carrier_slots(inputs):
    params = StudyParams(all_carrier_slots=True)
    assert counts(funnel.attrition_funnel(inputs, params)) == [13, 8, 4]
    assert final_patients(inputs, params) == ["P01", "P05", "P09", "P15"]


def test_row_counts_of_steps(inputs):
    events = diagnoses.diagnosis_events(inputs.claims(), "250", 2009)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, "lovastatin"))
    idx = diagnoses.index_dates(inputs.claims(), "250", 2009)
    assert events.count() == 14
    assert fills.count() == 14
    assert exposure.exposure_events(idx, fills, 12).count() == 8


def test_index_date_ignores_other_years(inputs):
    idx = {r.patient_id: r.index_date for r in diagnoses.index_dates(inputs.claims(), "250", 2009).collect()}
    assert str(idx["P12"]) == "2009-02-01"
    assert "P10" not in idx and "P11" not in idx and "P09" not in idx


def test_empty_groups_still_get_three_zero_rows(inputs):
    by_year = funnel.funnel_by_study_year(inputs, years=(2009, 2015))
    rows = sorted((r.study_year, r.step, r.patients) for r in by_year.collect())
    assert rows == [(2009, 1, 12), (2009, 2, 7), (2009, 3, 3), (2015, 1, 0), (2015, 2, 0), (2015, 3, 0)]
    by_list = funnel.attrition_by_drug_list(inputs).collect()
    assert sorted((r.list_name, r.step, r.patients) for r in by_list) == [
        ("lovastatin", 1, 12),
        ("lovastatin", 2, 7),
        ("lovastatin", 3, 3),
    ]
