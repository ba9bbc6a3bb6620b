"""Comparison patients, first fills and costs on made-up patients, with results worked out by hand."""

from datetime import date, timedelta

import pytest

from cohortkit.operators import comparison, followup
from cohortkit.sources.tables import SCHEMAS
from tests.boundary import rows_for

INDEX = date(2009, 1, 31)  # the window ends before 2010-01-31
FLAGS = "patient_id string, index_date date, first_fill_date date, exposed boolean, birth_date date, age_years int"


def day(n):
    return INDEX + timedelta(n)


def flags(spark, rows):
    """rows: patient_id, index_date, day of the first fill after INDEX or None, birth_date, age."""
    return spark.createDataFrame([(p, i, None if f is None else day(f), f is not None, b, a) for p, i, f, b, a in rows], FLAGS)


def table(spark, name, rows):
    return spark.createDataFrame(rows_for(SCHEMAS[name], rows), SCHEMAS[name])


def persons(spark, rows):
    return table(spark, "beneficiary_summary", [{"DESYNPUF_ID": p, "FILE_YEAR": y, "BENE_SEX_IDENT_CD": s, "BENE_DEATH_DT": d} for p, y, s, d in rows])


def test_pairs(spark):
    rows = [("a", 1, 70), ("b", 5, 70), ("c", 9, 70), ("d", None, 70), ("e", None, 70), ("f", None, 71), ("g", 3, None), ("h", 3, 80), ("i", None, 80)]
    found = comparison.matched_pairs(
        flags(spark, [(p, INDEX, f, None, a) for p, f, a in rows] + [(None, INDEX, 1, None, 70)]),
        # h was 2 in its last row; i has no row at all
        persons(spark, [(p, 2009, "1", None) for p in "abcdefgh"] * 2 + [("h", 2010, "2", None), ("h", 2008, "1", None)]),
    )
    assert {(r.patient_id, r.sex_code, r.control_id) for r in found.collect()} == {("a", "1", "d"), ("b", "1", "e"), ("c", "1", None), ("g", "1", None), ("h", "2", None)}


def test_pairs_of_one_large_group(spark):
    rows = [(f"{i:04}", INDEX, 1 if i % 3 == 0 else None, None, 70) for i in range(900)]
    known = persons(spark, [(r[0], 2009, "1", None) for r in rows])
    exposed, others = [r[0] for r in rows if r[2]], [r[0] for r in rows if not r[2]]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.patient_id: r.control_id for r in comparison.matched_pairs(flags(spark, rows), known).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == dict(zip(exposed, others))


def test_controls_at_risk(spark):
    born = date(1940, 1, 10)
    rows = [
        ("case", INDEX, 100, born, 69),
        ("b-twin", INDEX, None, born, 69),
        ("a-twin", INDEX, None, born, 69),
        ("later", INDEX, 101, date(1940, 1, 13), 69),  # starts a day after the case, so still at risk
        ("same-day", INDEX, 100, born, 69),  # starts on the same day: a case of its own
        ("older", INDEX, None, date(1940, 1, 7), 69),
        ("far", INDEX, None, date(1920, 1, 1), 89),
        ("dead", INDEX, None, born, 69),  # on the case's day
        ("new", day(100), None, born, 69),  # diagnosed on the case's day
        ("over", date(2008, 5, 11), None, born, 69),  # followed until the day before
        ("man", INDEX, None, born, 69),
        ("unborn", INDEX, None, None, None),
    ]
    known = persons(spark, [(r[0], 2009, "1" if r[0] == "man" else "2", "20090511" if r[0] == "dead" else None) for r in rows])
    found = comparison.risk_set_controls(flags(spark, rows), known, 12).collect()
    assert day(100) == date(2009, 5, 11)
    first = [("a-twin", 0), ("b-twin", 0), ("later", 3), ("older", 3)]
    want = {(c, day(100), k + 1, *control, 5) for c in ("case", "same-day") for k, control in enumerate(first)}
    # A day later the new patient is at risk too.
    want |= {("later", day(101), k + 1, *control, 5) for k, control in enumerate([("a-twin", 3), ("b-twin", 3), ("new", 3), ("older", 6)])}
    assert {tuple(r) for r in found} == want


@pytest.mark.parametrize("first, last", [(14275, 14639), (14275, 14275), (14275, 14274), (14336, 15359), (1, 4100)])
def test_slices_make_up_a_span(spark, first, last):
    span = spark.createDataFrame([(first, last)], "first int, last int").select(comparison.slices_of_span("first", "last").alias("s")).first().s
    days = sorted(d for s in span for d in range(s["at"] << s["length"], (s["at"] + 1) << s["length"]))
    assert days == list(range(first, last + 1)) and len(span) <= 2 * comparison.TOP + 4


def test_first_fill_curve(spark):
    rows = [("a", 10), ("b", 10), ("c", 30), ("d", 30), ("e", None), ("f", None), ("g", None), ("h", 50)]
    known = [
        ("d", 2009, "1", "20090302"),  # dies on the day of the fill: still a start
        ("e", 2009, "1", "20090220"),  # dies on day 20
        ("f", 2009, "1", "20090131"),  # a death that can't be right: on the index date
        ("h", 2009, "1", "20090301"),  # a fill after death is none
    ]
    assert day(30) == date(2009, 3, 2)
    found = followup.first_fill_curve(flags(spark, [(p, INDEX, f, None, None) for p, f in rows]), persons(spark, known * 2), 12).collect()
    got = [(r.day, r.at_risk, r.starts, round(r.share_without_fill, 12)) for r in sorted(found)]
    assert got == [(10, 8, 2, 0.75), (30, 4, 2, 0.375)]


def claim(i, patient, when, amount, load, segment=1, **more):
    from datetime import datetime

    return {"CLM_ID": i, "PDE_ID": i, "SEGMENT": segment, "DESYNPUF_ID": patient, "CLM_FROM_DT": when, "SRVC_DT": when, "LOAD_TS": datetime(2010, 1, load)} | {
        c: amount for c in ("CLM_PMT_AMT", "LINE_NCH_PMT_AMT", "TOT_RX_CST_AMT")
    }


def test_costs(spark):
    cohort = spark.createDataFrame([("a", INDEX), ("b", INDEX), ("c", INDEX)], "patient_id string, index_date date")
    inpatient = [
        claim(1, "a", "20090301", 10.0, 1),
        claim(1, "b", "20090301", 99.0, 2),  # sent again under another patient: changes nothing
        claim(1, "a", "20090301", 5.0, 3, segment=2),
        claim(2, "x", "20090301", 7.0, 1),  # first came for someone outside the cohort
        claim(2, "a", "20090301", 7.0, 2),
    ]
    outpatient = [claim(1, "a", "20090131", 1.0, 1), claim(2, "a", "20100131", 1.0, 1), claim(3, "a", "20090201", 2.0, 1), claim(4, "a", "2009", 4.0, 1)]
    carrier = [claim(1, "b", "20100130", 3.0, 1)] * 2
    drugs = [claim(1, "b", "20090601", 4.0, 5), claim(1, "b", "20110601", 8.0, 4)]  # the first copy lies outside
    tables = [table(spark, n, r) for n, r in (("inpatient_claims", inpatient), ("outpatient_claims", outpatient), ("carrier_claims", carrier), ("drug_events", drugs))]
    got = {r.patient_id: tuple(r)[2:] for r in followup.followup_costs(cohort, *tables, 12).collect()}
    assert got == {"a": (15.0, 2.0, 0.0, 0.0, 17.0), "b": (0.0, 0.0, 3.0, 0.0, 3.0), "c": (0.0, 0.0, 0.0, 0.0, 0.0)}


def test_costs_do_not_depend_on_row_order(spark):
    cohort = spark.createDataFrame([("a", INDEX)], "patient_id string, index_date date")
    fills = [claim(i, "a", "20090301", amount, 1) for i, amount in enumerate((0.1, 0.2, 0.3))]
    for rows in (fills, fills[::-1]):
        tables = [table(spark, n, []) for n in ("inpatient_claims", "outpatient_claims", "carrier_claims")]
        (got,) = followup.followup_costs(cohort, *tables, table(spark, "drug_events", rows), 12).collect()
        assert (got.drug_cost, got.total_cost) == (0.6, 0.6)
