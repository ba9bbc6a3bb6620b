"""Propensities, treatment orders, publishable counts, id repairs and intervals on made-up rows, against plain versions."""

import itertools
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from cohortkit.operators import disclosure, followup, propensity, treatments
from tests.test_comparison import INDEX, day, flags, persons


def test_propensity_equals_a_plain_solver(spark):
    rng = random.Random(1)
    rows = [(f"p{i}", INDEX, rng.choice([None, 9]), None, rng.randint(50, 90)) for i in range(80)]
    sexes = {r[0]: rng.choice("12") for r in rows[1:]}  # the first one has no beneficiary row
    seen = [(p, c, day(rng.randint(-5, 2))) for p, *_ in rows for c in rng.sample(["250", "401", "", "V58"], 2)] + [("p3", "xyz", day(-1))]
    first = spark.createDataFrame(seen, "patient_id string, category string, first_day date")
    known = persons(spark, [(p, 2009, s, None) for p, s in sexes.items()])
    got = {r.patient_id: (r.exposed, r.propensity) for r in propensity.exposure_propensity(flags(spark, rows + [("x", INDEX, 1, None, None)]), known, first).collect()}

    names = sorted({c for _, c, _ in seen})
    has = {(p, c) for p, c, d in seen if d < INDEX}
    x = np.array([[1, a / 10, sexes.get(p) == "2", *((p, c) in has for c in names)] for p, _, _, _, a in rows], float)
    y = np.array([f is not None for _, _, f, _, _ in rows], float)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        q = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (q * (1 - q))) @ x + np.eye(len(w)), x.T @ (q - y) + w)
    want = 1 / (1 + np.exp(-x @ w))
    assert len(got) == len(rows)
    for k, (p, _, f, _, _) in enumerate(rows):
        assert got[p][0] == (f is not None) and got[p][1] == pytest.approx(want[k], abs=1e-6)
    assert sum(e - q for e, q in got.values()) == pytest.approx(w[0], abs=1e-4)
    assert propensity.exposure_propensity(flags(spark, []), known, first).collect() == []


def test_treatment_orders_equal_enumeration(spark):
    rng = random.Random(2)
    fills = [(rng.choice("abc"), f"p{p}", day(rng.randint(-1, 12))) for p in range(30) for _ in range(rng.randint(0, 5))]
    index = spark.createDataFrame([(f"p{p}", INDEX) for p in range(30)] + [(None, INDEX), ("q", None)], "patient_id string, index_date date")
    days = defaultdict(lambda: defaultdict(set))
    for name, p, d in fills:
        if d > INDEX:
            days[p][d].add(name)
    counts = defaultdict(int)
    for own in days.values():
        found = {()}
        for d in sorted(own):
            found |= {(*s, name) for s in found for name in own[d]}
        for s in found - {()}:
            counts[s] += 1
    table = spark.createDataFrame(fills * 2, "list_name string, patient_id string, fill_date date")
    got = {tuple(r.sequence): r.patients for r in treatments.treatment_sequences(index, table, 12, least=3, share=0.11).collect()}
    assert got == {s: n for s, n in counts.items() if n >= 4} and max(map(len, got)) > 1
    assert treatments.treatment_sequences(index, table.where("list_name = 'z'"), 12).collect() == []


def test_publishable_counts(spark):
    rng = random.Random(3)
    codes = ["25000", "25001", "2500199", "2501", "250", "25", "3", "V58", "V581", "", "4019 ", "x9999", None]
    events = [(2009 + i % 2, rng.choices(codes, [9, 3, 2, 3, 3, 1, 1, 2, 2, 1, 9, 1, 1])[0], rng.choice([f"p{rng.randint(0, 40)}", None])) for i in range(500)]
    cells, inside = defaultdict(set), defaultdict(set)
    for year, code, patient in events:
        if code is not None and patient is not None:
            cells[year, code[:5]].add(patient)
            inside[year, code[:5]].add(code[:5])
    for length in range(5, 0, -1):
        for year, cell in [c for c in cells if len(c[1]) == length and len(cells[c]) < 11]:
            cells[year, cell[:-1]] |= cells.pop((year, cell))
            inside[year, cell[:-1]] |= inside.pop((year, cell))
    want = {(*c, len(who), len(inside[c])) for c, who in cells.items() if len(who) >= 11}
    table = spark.createDataFrame(events * 2, "claim_year int, code string, patient_id string")
    assert {tuple(r) for r in disclosure.publishable_counts(table).collect()} == want


def test_hospital_stays(spark):
    rows = [
        ("a", 1, "20090101", "20090105"),
        ("a", 1, "20090103", "20090104"),  # second segment, inside the first
        ("a", 2, "20090105", "20090107"),  # moved on the day of discharge
        ("a", 3, "20090108", "20090109"),  # the next day: a new stay
        ("a", 4, "20090208", "20090208"),  # 30 days later
        ("a", 5, "20090311", "20090312"),  # 31 days later
        ("a", 6, "20090402", "20090401"),
        ("b", 1, "20090101", "2009"),
        (None, 1, "20090101", "20090105"),
    ]
    claims = spark.createDataFrame(rows * 2, "DESYNPUF_ID string, CLM_ID long, CLM_FROM_DT string, CLM_THRU_DT string")
    d = date
    assert sorted(tuple(r) for r in followup.hospital_stays(claims).collect()) == [
        ("a", d(2009, 1, 1), d(2009, 1, 7), 2, d(2009, 1, 8), True),
        ("a", d(2009, 1, 8), d(2009, 1, 9), 1, d(2009, 2, 8), True),
        ("a", d(2009, 2, 8), d(2009, 2, 8), 1, d(2009, 3, 11), False),
        ("a", d(2009, 3, 11), d(2009, 3, 12), 1, None, False),
    ]


def test_outcomes(spark):
    controls = [("a", day(0), 1, "x", 0, 2), ("a", day(0), 2, "y", 0, 2), ("b", day(10), 1, "x", 0, 1)]
    table = spark.createDataFrame(controls, "patient_id string, case_date date, control_rank int, control_id string, days_apart int, at_risk long")
    known = persons(spark, [("x", 2009, "1", f"{day(20):%Y%m%d}"), ("a", 2009, "1", None)])
    stays = spark.createDataFrame([("x", f"{day(20):%Y%m%d}"), ("a", f"{day(0):%Y%m%d}"), ("b", f"{day(15):%Y%m%d}"), ("b", f"{day(12):%Y%m%d}")] * 2, "DESYNPUF_ID string, CLM_FROM_DT string")
    got = {(r.group, r.outcome): tuple(r)[2:5] for r in followup.outcome_rates(table, known, stays, 12, f"{INDEX + timedelta(100)}").collect()}
    assert got == {
        ("started", "death"): (2, 0, 190),
        ("started", "hospital"): (2, 1, 102),
        ("control", "death"): (3, 2, 130),
        ("control", "hospital"): (3, 2, 130),
    }
