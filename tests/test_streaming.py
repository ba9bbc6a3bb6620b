"""Streaming jobs resume from their checkpoint and end equal to the batch jobs.

Made-up claims arrive in two waves; the second holds a late claim that moves
an index date earlier and a re-sent copy of a claim. Each job runs over the
first wave, stops, then runs again on the same output folder after the second
wave lands.
"""

import uuid

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import diagnoses, exposure, quality
from cohortkit.plans import funnel
from cohortkit.session import shared_dir
from cohortkit.sources.tables import SCHEMAS, load_inputs
from cohortkit.streaming import jobs
from tests.boundary import make_inputs

WAVE1 = """\
1,inpatient,P01,20090315,ICD9_DGNS_CD_1,25000
2,outpatient,P05,20090610,ICD9_DGNS_CD_2,25002
3,carrier,P07,20090901,ICD9_DGNS_CD_1,25001
4,carrier,-,20090401,ICD9_DGNS_CD_1,25000"""

# P07 gets an earlier claim late; claim 2 is re-sent; P09 arrives for the first time.
WAVE2 = """\
5,carrier,P07,20090110,LINE_ICD9_DGNS_CD_3,25000
2,outpatient,P05,20090610,ICD9_DGNS_CD_2,25002
6,inpatient,P09,20091120,ADMTNG_ICD9_DGNS_CD,250"""

FILLS1 = "P01,20090601,00000000011\nP07,20090301,00000000011"
FILLS2 = "P05,20090611,00000000011\nP09,20091201,00000000011"
PERSONS = "P01,19300101\nP05,19440610\nP07,19300101\nP09,19700101"

TABLES = ("inpatient_claims", "outpatient_claims", "carrier_claims", "drug_events")


def stamped(inputs, when):
    frames = dict(zip(TABLES, (inputs.inpatient, inputs.outpatient, inputs.carrier, inputs.drugs)))
    return {t: df.withColumn("LOAD_TS", F.lit(when).cast("timestamp_ntz")) for t, df in frames.items()}


@pytest.fixture(scope="module")
def waves(spark):
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    first = make_inputs(spark, WAVE1, FILLS1, PERSONS)
    second = make_inputs(spark, WAVE2, FILLS2, PERSONS)
    static = f"{root}/static"
    first.persons.write.parquet(f"{static}/beneficiary_summary.parquet")
    first.ndc.write.parquet(f"{static}/ndc_lists.parquet")
    return root, stamped(first, "2009-07-01 00:00:00"), stamped(second, "2010-02-01 00:00:00"), static


def land(root, wave):
    for table, df in wave.items():
        df.coalesce(1).write.mode("append").parquet(f"{root}/landing/{table}")


def union_all(spark, root, static, waves_in):
    """The whole input as batch tables, for the expected results."""
    data = f"{root}/batch-{uuid.uuid4().hex}"
    for table in TABLES:
        frames = [w[table] for w in waves_in]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        df.write.parquet(f"{data}/{table}.parquet")
    for table in ("beneficiary_summary", "ndc_lists"):
        spark.read.parquet(f"{static}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    return load_inputs(spark, data)


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def run(spark, waves):
    """Run every streaming job over wave 1, land wave 2, run them again on the same folders."""
    root, first, second, static = waves
    out = {name: f"{root}/out/{name}" for name in ("events", "fills", "index", "dedup", "quarantine", "attrition")}
    landing = f"{root}/landing"

    def all_jobs():
        return {
            "events": jobs.stream_diagnosis_events(spark, landing, out["events"]),
            "fills": jobs.stream_drug_fills(spark, landing, static, out["fills"]),
            "index": jobs.stream_index_dates(spark, landing, out["index"]),
            "dedup": jobs.stream_claims_dedup(spark, landing, out["dedup"]),
            "quarantine": jobs.stream_claim_quarantine(spark, landing, out["quarantine"]),
            "attrition": jobs.stream_attrition(spark, landing, static, out["attrition"]),
        }

    land(root, first)
    after_first = {k: rows(v) for k, v in all_jobs().items()}
    land(root, second)
    after_second = {k: rows(v) for k, v in all_jobs().items()}
    rerun = {k: rows(v) for k, v in all_jobs().items()}
    return after_first, after_second, rerun, union_all(spark, root, static, [first, second])


def test_events_and_fills_neither_lost_nor_repeated(run):
    _, after, rerun, inputs = run
    assert after["events"] == rows(diagnoses.diagnosis_events(inputs.claims(), "250", 2009))
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, "lovastatin"))
    assert after["fills"] == rows(fills)
    assert rerun["events"] == after["events"] and rerun["fills"] == after["fills"]


def test_late_claim_lowers_index_date(run):
    first, after, rerun, inputs = run
    assert ("P07", "2009-09-01") in first["index"]
    assert ("P07", "2009-01-10") in after["index"]
    assert after["index"] == rows(diagnoses.index_dates(inputs.claims(), "250", 2009))
    assert rerun["index"] == after["index"]


def test_resent_claim_passes_once(run):
    _, after, _, _ = run
    keys = [r[:3] for r in after["dedup"]]
    assert len(keys) == len(set(keys)) == 6
    resent = [r for r in after["dedup"] if r[1] == "2"]
    assert resent[0][5].startswith("2009-07-01")


def test_quarantine_equals_batch_rules(run):
    _, after, rerun, inputs = run
    assert after["quarantine"] == rows(quality.quarantined_rows(inputs.claims()))
    assert sum(r[5] == "missing_patient" for r in after["quarantine"]) == 1
    assert rerun["quarantine"] == after["quarantine"]


def test_attrition_report_revised_by_late_rows(run):
    first, after, rerun, inputs = run
    assert after["attrition"] == rows(funnel.attrition_funnel(inputs))
    assert first["attrition"] != after["attrition"]
    assert rerun["attrition"] == after["attrition"]


def test_daily_counts_close_after_lateness(spark):
    """A claim for a day already closed by the watermark is dropped; others count."""
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    landing = f"{root}/landing"
    early = make_inputs(spark, "1,inpatient,P01,20090105,ICD9_DGNS_CD_1,25000\n2,inpatient,P02,20090105,ICD9_DGNS_CD_1,25001", "", "")
    later = make_inputs(spark, "3,carrier,P03,20090320,ICD9_DGNS_CD_1,25000", "", "")
    more = make_inputs(spark, "6,carrier,P06,20090321,ICD9_DGNS_CD_1,25000", "", "")
    late = make_inputs(spark, "4,outpatient,P04,20090106,ICD9_DGNS_CD_1,25000\n5,outpatient,P05,20090318,ICD9_DGNS_CD_1,25000", "", "")
    # Spark drops a row as late against the watermark of the previous micro-batch,
    # so the late wave comes two batches after the claim that moved the watermark.
    waves = ((early, "2009-01-20"), (later, "2009-04-01"), (more, "2009-04-05"), (late, "2009-05-01"))
    for wave, when in waves:
        land(root, {t: df for t, df in stamped(wave, when).items() if t != "drug_events"})
    daily = jobs.stream_daily_diagnoses(spark, landing, f"{root}/out", lateness="10 days")
    got = sorted((str(r.claim_date), r.events) for r in daily.collect())
    # 2009-01-06 arrives after the watermark passed 2009-03-10 and is dropped;
    # 2009-03-18 is within ten days of 2009-03-20 and still open.
    assert ("2009-01-05", 2) in got
    assert all(day != "2009-01-06" for day, _ in got)


def test_daily_counts_reach_the_end_of_the_year(spark):
    """Claims of the next year close December; neither a claim dated 2099 nor the session's time zone moves days."""
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    days = "\n".join(f"{d},carrier,P{d:02},200912{d:02},ICD9_DGNS_CD_1,25000" for d in range(1, 32))
    ahead = "40,carrier,P40,20100301,ICD9_DGNS_CD_1,25000"
    late = "41,carrier,P41,20091215,ICD9_DGNS_CD_1,25000"
    wrong = "42,carrier,P42,20990101,ICD9_DGNS_CD_1,25000"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for lines, when in ((wrong, "2009-11-01"), (wrong, "2009-11-02"), (days, "2010-01-20"), (ahead, "2010-04-01"), (ahead, "2010-04-02"), (late, "2010-05-01")):
            land(root, {t: df for t, df in stamped(make_inputs(spark, lines, "", ""), when).items() if t != "drug_events"})
        daily = jobs.stream_daily_diagnoses(spark, f"{root}/landing", f"{root}/out", lateness="10 days").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((str(r.claim_date), r.events) for r in daily) == [(f"2009-12-{d:02}", 1) for d in range(1, 32)]


# Made-up fills: patient, date, drug code, days of supply.
SUPPLY1 = """\
P1,20090101,00000000011,30
P2,20090620,00000000011,30
P3,20090101,00000000099,30
P4,20090101,00000000011,0
-,20090101,00000000011,30
P5,20090101,00000000011,60
P5,20090110,00000000011,10
P5,20090401,00000000011,10"""

# P1's late fill shortens its first gap to 15 days and opens another; the last day without an alert is 30 days before arrival.
SUPPLY2 = """\
P1,20090215,00000000011,10
P1,20090801,00000000011,5
P1,20090101,00000000011,30
P6,20100102,00000000011,1
P7,20100101,00000000011,1"""


def test_supply_gaps_follow_late_fills_and_the_clock(spark, waves):
    """Gaps come up without further rows of the patient, late fills move them, and a run without new files changes nothing."""
    static = waves[3]
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"

    def run(lines, when):
        if lines:
            fills = [line.split(",") for line in lines.splitlines()]
            drugs = make_inputs(spark, "", "\n".join(",".join(f[:3]) for f in fills), "").drugs.drop("DAYS_SUPLY_NUM")
            days = spark.createDataFrame([(i, int(f[3])) for i, f in enumerate(fills)], "PDE_ID long, DAYS_SUPLY_NUM int")
            land(root, {"drug_events": drugs.join(days, "PDE_ID").withColumn("LOAD_TS", F.lit(when).cast("timestamp_ntz"))})
        return rows(jobs.stream_supply_gaps(spark, f"{root}/landing", static, f"{root}/out"))

    assert run(SUPPLY1, "2009-07-01 12:00:00") == [
        ("P1", "2009-01-30", "None"),
        ("P5", "2009-03-01", "2009-04-01"),
        ("P5", "2009-04-10", "None"),
    ]
    after = [
        ("P1", "2009-02-24", "2009-08-01"),
        ("P1", "2009-08-05", "None"),
        ("P2", "2009-07-19", "None"),
        ("P5", "2009-03-01", "2009-04-01"),
        ("P5", "2009-04-10", "None"),
        ("P7", "2010-01-01", "None"),
    ]
    assert run(SUPPLY2, "2010-02-01 00:00:00") == after
    assert run("", "") == after
