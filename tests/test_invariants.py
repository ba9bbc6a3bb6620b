"""Invariants of the funnel and its steps, and properties of the date functions."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.functions import age_days365, age_years, parse_ymd
from cohortkit.operators import demographics, diagnoses, exposure
from cohortkit.plans import funnel
from cohortkit.sources import ClaimInputs, load_inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "odd"))


def counts(df):
    return [r.patients for r in df.orderBy("step").collect()]


def test_funnel_equals_step_tables(inputs):
    n1, n2, n3 = counts(funnel.attrition_funnel(inputs))
    assert n1 >= n2 >= n3
    idx = diagnoses.index_dates(inputs.claims(), "250", 2009)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, "lovastatin"))
    exposed = exposure.exposed_cohort(idx, fills, 12)
    assert diagnoses.diagnosis_cohort(inputs.claims(), "250", 2009).count() == n1
    assert exposed.count() == n2
    assert demographics.age_cohort(exposed, inputs.persons, 65).count() == n3


def test_duplicated_and_repartitioned_input_changes_nothing(inputs):
    def twice(df):
        return df.unionByName(df).repartition(7)

    doubled = ClaimInputs(*(twice(getattr(inputs, f)) for f in ("inpatient", "outpatient", "carrier", "drugs", "persons", "ndc")))
    assert counts(funnel.attrition_funnel(doubled)) == counts(funnel.attrition_funnel(inputs))
    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert rows(funnel.patient_flags(doubled)) == rows(funnel.patient_flags(inputs))


def calendar_age(on: dt.date, born: dt.date) -> int:
    """Completed years, counting a 29 February birthday as passed on 1 March."""
    years = on.year - born.year
    return years - 1 if (on.month, on.day) < (born.month, born.day) else years


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31))


@settings(max_examples=1, deadline=None, derandomize=True)
@given(st.lists(st.tuples(dates, dates), min_size=200, max_size=200))
def test_ages_match_python_calendar(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "on date, born date")
    got = df.select(age_years("on", "born"), age_days365("on", "born")).collect()
    for (on, born), (years, days) in zip(pairs, got):
        if on >= born:
            assert years == calendar_age(on, born)
        assert days == (on - born).days / 365


@settings(max_examples=1, deadline=None, derandomize=True)
@given(st.lists(st.one_of(dates.map(lambda d: d.strftime("%Y%m%d")), st.text(max_size=10)), min_size=200, max_size=200))
def test_parse_matches_strict_python_parse(spark, texts):
    def strict(t):
        if len(t) != 8 or not all("0" <= c <= "9" for c in t):
            return None
        try:
            return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ymd("t")).collect()]
    assert got == [strict(t) for t in texts]
