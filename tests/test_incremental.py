"""Batch-by-batch upserts end equal to the one-shot results, and repeats are harmless."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import diagnoses
from cohortkit.plans import funnel, incremental
from cohortkit.session import shared_dir
from tests.boundary import make_inputs

# Made-up claims: B1's earliest claim arrives last; B2 has only an unparsable date at first.
CLAIMS = """\
1,inpatient,B1,20090601,ICD9_DGNS_CD_1,25000
2,carrier,B2,2009031,ICD9_DGNS_CD_1,25000
3,outpatient,B1,20090105,ICD9_DGNS_CD_1,25001
4,carrier,B2,20090320,ICD9_DGNS_CD_2,25000
5,carrier,-,20090401,ICD9_DGNS_CD_1,25000"""
FILLS = "B1,20090201,00000000011\nB2,20090401,00000000011"
PERSONS = "B1,19300101\nB2,19800101"
ARRIVALS = {1: "2009-06-10", 2: "2009-03-05", 3: "2010-02-15", 4: "2010-01-20", 5: "2009-12-01"}


@pytest.fixture(scope="module")
def inputs(spark):
    base = make_inputs(spark, CLAIMS, FILLS, PERSONS)
    stamp = F.create_map(*[x for k, v in ARRIVALS.items() for x in (F.lit(k), F.lit(v))])
    fill_stamp = F.when(F.col("DESYNPUF_ID") == "B1", "2010-03-01").otherwise("2009-05-01")

    def claims(df):
        return df.withColumn("LOAD_TS", F.element_at(stamp, F.col("CLM_ID").cast("int")).cast("timestamp_ntz"))

    return base.__class__(
        inpatient=claims(base.inpatient),
        outpatient=claims(base.outpatient),
        carrier=claims(base.carrier),
        drugs=base.drugs.withColumn("LOAD_TS", fill_stamp.cast("timestamp_ntz")),
        persons=base.persons,
        ndc=base.ndc,
    )


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


BATCHES = incremental.monthly_batches(dt.datetime(2010, 1, 1), [dt.date(2010, m, 1) for m in (1, 2, 3)])


def test_index_dates_upsert_equals_one_shot(spark, inputs):
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    got = incremental.index_dates_upsert(spark, inputs, root, BATCHES)
    assert rows(got) == rows(diagnoses.index_dates(inputs.claims(), "250", 2009))
    assert ("B1", "2009-01-05") in rows(got)


def test_repeated_batch_changes_nothing(spark, inputs):
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    once = incremental.index_dates_upsert(spark, inputs, root, BATCHES)
    root2 = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    twice = incremental.index_dates_upsert(spark, inputs, root2, BATCHES + BATCHES[2:3])
    assert rows(once) == rows(twice)


def test_cohort_flags_upsert_equals_one_shot(spark, inputs):
    root = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"
    got = incremental.cohort_flags_upsert(spark, inputs, root, BATCHES + BATCHES[1:2])
    want = funnel.patient_flags(inputs)
    assert rows(got) == rows(want)
    b1 = [r for r in rows(got) if r[0] == "B1"][0]
    assert b1[1] == "2009-01-05" and b1[3] == "True"


def test_late_index_changes(spark, inputs):
    got = rows(incremental.late_index_changes(inputs, dt.datetime(2010, 1, 1)))
    assert got == [("B1", "moved", "2009-06-01", "2009-01-05"), ("B2", "moved", "None", "2009-03-20")]


def test_only_months_with_arrivals_make_batches(spark):
    stamps = ["2009-12-31 10:00:00", "2010-02-28 23:59:59", "2010-02-01 00:00:00", "9999-12-31 00:00:00", None]
    table = spark.createDataFrame([(s,) for s in stamps], "LOAD_TS string").select(F.col("LOAD_TS").cast("timestamp_ntz"))
    cutoff = dt.datetime(2010, 1, 1)
    batches = incremental.monthly_batches(cutoff, incremental.arrival_months([table, table], cutoff))
    assert [table.where(b.predicate()).count() for b in batches] == [1, 2, 1]
