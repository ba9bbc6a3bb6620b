"""The funnel against a plain-Python reading of its rules, on random small inputs.

All patients, dates and codes are made up by the test generator.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit import presets
from cohortkit.params import StudyParams
from cohortkit.plans import funnel
from cohortkit.sources.tables import SCHEMAS, ClaimInputs

PATIENTS = ["AAAAAAAAAAAAAAA1", "AAAAAAAAAAAAAAA2", "AAAAAAAAAAAAAAA3", "aaaaaaaaaaaaaaa1", None]
DATES = ["20090101", "20090228", "20091231", "20081231", "20100115", "20090230", "2009031", "20090315X", "20090601", None]
CODES = ["250", "25000", "25002", "4250", " 25000", "V250", "2500X", "4019", None]
FILL_DATES = ["20090102", "20090301", "20100101", "20100301", "20090601", "20090230", None]
DRUGS = ["00000000011", "11", "00000000022", None]
BIRTHS = ["19440101", "19440301", "19700101", "19440229", "2000013", None]

TABLES = {"inpatient": presets.HOSPITAL_SLOTS, "outpatient": presets.HOSPITAL_SLOTS, "carrier": presets.CARRIER_SLOTS_ALL}

claim = st.tuples(
    st.sampled_from(sorted(TABLES)),
    st.sampled_from(PATIENTS),
    st.sampled_from(DATES),
    st.dictionaries(st.integers(0, 20), st.sampled_from(CODES), max_size=3),
)
fill = st.tuples(st.sampled_from(PATIENTS), st.sampled_from(FILL_DATES), st.sampled_from(DRUGS))
person = st.tuples(st.sampled_from(PATIENTS[:4]), st.integers(2008, 2010), st.sampled_from(BIRTHS))


def parse(text):
    if text is None or len(text) != 8 or not text.isascii() or not text.isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def add_months(d, months):
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, day)
        except ValueError:
            continue


def brute_force(claims, fills, persons, params):
    index = {}
    for source, pid, day, slots in claims:
        names = TABLES[source] if source != "carrier" or params.all_carrier_slots else presets.CARRIER_SLOTS_STUDY
        codes = [code for k, code in slots.items() if k < len(TABLES[source]) and TABLES[source][k] in names]
        if day is not None and day.startswith("2009") and any(c is not None and c.startswith("250") for c in codes):
            d = parse(day)
            index.setdefault(pid, set())
            if d is not None:
                index[pid].add(d)
    first = {pid: min(ds) if ds else None for pid, ds in index.items()}
    exposed = set()
    for pid, start in first.items():
        if pid is None or start is None:
            continue
        end = add_months(start, params.window_months)
        for fpid, fday, code in fills:
            f = parse(fday)
            if fpid == pid and code in ("00000000011", "00000000022") and f is not None and start < f < end:
                exposed.add(pid)
    aged = set()
    for pid in exposed:
        rows = [(year, birth) for ppid, year, birth in persons if ppid == pid]
        if params.person_rule == "latest" and rows:
            rows = [max(rows, key=lambda r: r[0])]
        for _, birth in rows:
            b = parse(birth)
            if b is None:
                continue
            if params.age_rule == "calendar":
                age = (int(first[pid].strftime("%Y%m%d")) - int(b.strftime("%Y%m%d"))) // 10000
            else:
                age = (first[pid] - b).days / 365
            if age >= params.min_age:
                aged.add(pid)
    return [len(first), len(exposed), len(aged)]


def to_inputs(spark, claims, fills, persons):
    def frame(table, records):
        names = SCHEMAS[table].fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], SCHEMAS[table])

    by_table = {t: [] for t in TABLES}
    for i, (source, pid, day, slots) in enumerate(claims):
        row = {"CLM_ID": i, "SEGMENT": 1, "DESYNPUF_ID": pid, "CLM_FROM_DT": day}
        row.update({TABLES[source][k]: c for k, c in slots.items() if k < len(TABLES[source])})
        by_table[source].append(row)
    return ClaimInputs(
        inpatient=frame("inpatient_claims", by_table["inpatient"]),
        outpatient=frame("outpatient_claims", by_table["outpatient"]),
        carrier=frame("carrier_claims", by_table["carrier"]),
        drugs=frame("drug_events", [{"DESYNPUF_ID": p, "SRVC_DT": d, "PROD_SRVC_ID": c} for p, d, c in fills]),
        persons=frame(
            "beneficiary_summary", [{"DESYNPUF_ID": p, "FILE_YEAR": y, "BENE_BIRTH_DT": b} for p, y, b in persons]
        ),
        ndc=frame("ndc_lists", [{"list_name": "lovastatin", "code": c, "line_no": i} for i, c in enumerate(["00000000011", "00000000022"])]),
    )


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(claim, min_size=1, max_size=40),
    st.lists(fill, max_size=30),
    st.lists(person, max_size=12, unique_by=lambda p: (p[0], p[1])),
    st.booleans(),
    st.sampled_from(["calendar", "days365"]),
    st.sampled_from(["any", "latest"]),
)
def test_funnel_matches_brute_force(spark, claims, fills, persons, all_slots, age_rule, person_rule):
    params = StudyParams(all_carrier_slots=all_slots, age_rule=age_rule, person_rule=person_rule)
    inputs = to_inputs(spark, claims, fills, persons)
    got = [r.patients for r in funnel.attrition_funnel(inputs, params).orderBy("step").collect()]
    assert got == brute_force(claims, fills, persons, params)


ARRIVALS = ["2009-06-15 00:00:00", "2009-12-31 23:59:59", "2010-01-05 00:00:00", "2010-02-20 00:00:00", "2010-03-31 12:00:00"]


@settings(max_examples=3, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(claim, st.sampled_from(ARRIVALS)), min_size=1, max_size=25),
    st.lists(st.tuples(fill, st.sampled_from(ARRIVALS)), max_size=15),
    st.lists(person, max_size=8, unique_by=lambda p: (p[0], p[1])),
)
def test_upsert_matches_one_shot(spark, arrived_claims, arrived_fills, persons):
    import uuid

    from pyspark.sql import functions as F

    from cohortkit.plans import incremental
    from cohortkit.session import shared_dir

    claims = [c for c, _ in arrived_claims]
    fills = [f for f, _ in arrived_fills]
    base = to_inputs(spark, claims, fills, persons)
    claim_ts = F.element_at(F.array(*[F.lit(t) for _, t in arrived_claims]), F.col("CLM_ID").cast("int") + 1)
    fill_ts = F.element_at(F.array(*[F.lit(t) for _, t in arrived_fills] or [F.lit(ARRIVALS[0])]), F.col("PDE_ID").cast("int") + 1)

    def stamp(df, ts):
        return df.withColumn("LOAD_TS", ts.cast("timestamp_ntz"))

    drugs = spark.createDataFrame(
        [(p, i, d, c) for i, (p, d, c) in enumerate(fills)], "DESYNPUF_ID string, PDE_ID long, SRVC_DT string, PROD_SRVC_ID string"
    )
    inputs = ClaimInputs(
        inpatient=stamp(base.inpatient, claim_ts),
        outpatient=stamp(base.outpatient, claim_ts),
        carrier=stamp(base.carrier, claim_ts),
        drugs=stamp(drugs, fill_ts),
        persons=base.persons,
        ndc=base.ndc,
    )
    batches = incremental.monthly_batches(dt.datetime(2010, 1, 1), [dt.date(2010, m, 1) for m in (1, 2, 3)])
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    got = incremental.cohort_flags_upsert(spark, inputs, root, batches)

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert rows(got) == rows(funnel.patient_flags(inputs))
