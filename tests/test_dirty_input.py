"""Dirty and calendar edge cases. All ids, dates and codes are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions import age_years, parse_ymd, window_end
from cohortkit.operators import diagnoses
from cohortkit.params import StudyParams
from cohortkit.plans import funnel
from tests.boundary import make_inputs


def counts(df):
    return [r.patients for r in df.orderBy("step").collect()]


def test_null_patient_counts_once_and_never_joins(spark):
    claims = "1,inpatient,-,20090315,ICD9_DGNS_CD_1,25000\n2,carrier,-,20090401,ICD9_DGNS_CD_1,25001"
    inputs = make_inputs(spark, claims, "-,20090601,00000000011", "-,19300101")
    assert counts(funnel.attrition_funnel(inputs)) == [1, 0, 0]


def test_empty_birth_date_stops_at_exposure(spark):
    claims = "1,inpatient,A1,20090315,ICD9_DGNS_CD_1,25000"
    inputs = make_inputs(spark, claims, "A1,20090601,00000000011", "A1,-")
    flags = funnel.patient_flags(inputs).collect()
    assert flags[0].age_years is None and flags[0].exposed and not flags[0].aged
    assert counts(funnel.attrition_funnel(inputs)) == [1, 1, 0]


def test_leap_day_index_window_end(spark):
    claims = "1,inpatient,A1,20080229,ICD9_DGNS_CD_1,25000"
    fills = "A1,20090228,00000000011"
    inputs = make_inputs(spark, claims, fills, "A1,19300101")
    params = StudyParams(study_year=2008)
    flags = funnel.patient_flags(inputs, params).collect()
    assert flags[0].index_date == dt.date(2008, 2, 29) and not flags[0].exposed
    end = spark.range(1).select(window_end(F.lit("2008-02-29").cast("date"), 12)).first()[0]
    assert end == dt.date(2009, 2, 28)


def test_malformed_dates_count_at_step_one_with_null_index(spark):
    claims = "\n".join(
        f"{i},outpatient,B{i},{d},ICD9_DGNS_CD_1,25000" for i, d in enumerate(["20090230", "2009031", "20090315X"])
    )
    inputs = make_inputs(spark, claims, "B0,20090601,00000000011", "B0,19300101")
    idx = diagnoses.index_dates(inputs.claims(), "250", 2009).collect()
    assert len(idx) == 3 and all(r.index_date is None for r in idx)
    assert counts(funnel.attrition_funnel(inputs)) == [3, 0, 0]


def test_short_row_has_null_slots(spark):
    claims = "1,carrier,C1,20090315,-,-"
    inputs = make_inputs(spark, claims, "C1,20090601,00000000011", "C1,19300101")
    assert counts(funnel.attrition_funnel(inputs)) == [0, 0, 0]


def test_no_matching_claims_gives_three_zero_rows(spark):
    inputs = make_inputs(spark, "1,inpatient,D1,20090315,ICD9_DGNS_CD_1,4019", "D1,20090601,00000000011", "D1,19300101")
    rows = funnel.attrition_funnel(inputs).orderBy("step").collect()
    assert [(r.step, r.criterion, r.patients) for r in rows] == [(1, "diagnosis", 0), (2, "exposure", 0), (3, "age", 0)]


def test_calendar_age_on_leap_birthday(spark):
    df = spark.createDataFrame(
        [("19440229", "20090228"), ("19440229", "20090301"), ("19440610", "20090610"), ("19440611", "20090610")],
        "b string, i string",
    )
    ages = [r[0] for r in df.select(age_years(parse_ymd("i"), parse_ymd("b"))).collect()]
    assert ages == [64, 65, 65, 64]


def test_parse_only_eight_valid_digits(spark):
    texts = ["20090315", "20090230", "2009031", "20090315X", "2009-03-15", " 20090315", "20090315 ", "２００９０３１５", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in df.select(parse_ymd("t")).collect()]
    assert parsed[0] == dt.date(2009, 3, 15) and all(p is None for p in parsed[1:])
