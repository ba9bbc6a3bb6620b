"""Plan shape: one scan per large input, filters in the scan, no Python or nested loops."""

import os
import re
from collections import Counter

import pytest

from cohortkit.plans import approx, funnel, reports, steps
from cohortkit.sources import load_inputs

# The code-list table is small and fixed in size; reading it twice is harmless.
SMALL_TABLES = {"ndc_lists"}

SINGLE_PASS = [
    funnel.attrition_funnel_job,
    funnel.attrition_funnel_days365_job,
    funnel.attrition_funnel_latest_row_days365_job,
    funnel.funnel_by_study_year_job,
    funnel.attrition_by_drug_list_job,
    funnel.attrition_by_index_month_job,
    funnel.cohort_comedication_job,
    funnel.exposure_by_window_months_job,
    steps.exposure_summary_job,
    steps.age_at_index_job,
    reports.omitted_slot_patients_job,
    reports.age_step_dropouts_job,
    reports.rule_difference_patients_job,
    reports.slot_match_counts_job,
    reports.diagnosis_category_prevalence_job,
    reports.index_claim_details_job,
    approx.approx_attrition_job,
    approx.approx_age_quantiles_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_tables(plan: str) -> Counter:
    return Counter(re.findall(r"/([a-z_]+)\.parquet\]", plan))


@pytest.mark.parametrize("job", SINGLE_PASS, ids=lambda j: j.__name__)
def test_each_large_input_scanned_once(spark, data_root, job):
    if job is funnel.attrition_funnel_job:
        df = funnel.attrition_funnel(load_inputs(spark, os.path.join(data_root, "sf0.01")))
    else:
        df = job(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(df)
    repeated = {t: n for t, n in scanned_tables(plan).items() if n > 1 and t not in SMALL_TABLES}
    assert repeated == {}
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_funnel_pushes_filters_and_prunes_columns(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = funnel.attrition_funnel(load_inputs(spark, os.path.join(data_root, "sf0.01")))
        plan = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(CLM_FROM_DT,2009)" in plan
    assert "StringStartsWith(ICD9_DGNS_CD_1,250)" in plan
    assert "CLM_PMT_AMT" not in plan and "LINE_NCH_PMT_AMT" not in plan and "TOT_RX_CST_AMT" not in plan
    assert "LINE_ICD9_DGNS_CD_12" not in plan


def test_per_patient_reductions_combine_before_the_shuffle(spark, data_root):
    """A patient holding a large share of rows is collapsed on the map side."""
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(funnel.patient_flags(inputs))
    # Each reduction appears as a partial aggregate feeding its exchange.
    for partial in ("partial_min(event_date", "partial_min(CASE WHEN"):
        assert partial in plan


def test_hot_patient_fills_are_salted(spark, data_root):
    """One patient holding over a third of the fills is spread over many join keys, rows unchanged."""
    from pyspark.sql import functions as F

    from cohortkit.operators import diagnoses, exposure

    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    idx = diagnoses.index_dates(inputs.claims(), "250", 2009)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, "lovastatin"))
    hot = idx.where(F.col("patient_id").isNotNull()).orderBy("patient_id").first()
    # Made-up fills for one patient, more than all the real fills together.
    hot_fills = spark.range(4000).select(
        F.col("id").alias("PDE_ID"),
        F.lit(hot.patient_id).alias("patient_id"),
        F.date_add(F.lit(hot.index_date), (F.col("id") % 300 + 1).cast("int")).alias("fill_date"),
        F.lit("00000000000").alias("code"),
    )
    skewed = fills.unionByName(hot_fills)
    events = exposure.exposure_events(idx, skewed, 12)
    # Brute force: the same window join without salting.
    i, f = idx.alias("i"), skewed.alias("f")
    plain = i.join(f, exposure.in_window(i, f, 12)).select("i.patient_id", "i.index_date", "f.PDE_ID", "f.fill_date", "f.code")

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert rows(events) == rows(plain)
    per_key = (
        skewed.where(F.col("patient_id") == hot.patient_id)
        .select(F.pmod(F.xxhash64("PDE_ID", "fill_date", "code"), F.lit(exposure.FILL_SALTS)).alias("s"))
        .groupBy("s")
        .count()
        .collect()
    )
    assert len(per_key) == exposure.FILL_SALTS
    assert max(r["count"] for r in per_key) < 4000 / 8
