"""Approximate reports for very large claim sets.

Distinct patient counts use HyperLogLog sketches (Apache DataSketches, via
hll_sketch_agg), which merge partial sketches instead of shuffling every
patient id to a deduplicating stage. While a group is small the sketch keeps
exact hash coupons, so small groups are counted exactly rather than estimated.
Quantiles use Spark's Greenwald-Khanna percentile_approx.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import age_days365
from cohortkit.operators import demographics, diagnoses, exposure
from cohortkit.params import StudyParams
from cohortkit.plans.funnel import STEPS
from cohortkit.plans.reports import claim_categories
from cohortkit.sources import ClaimInputs, load_inputs

DEFAULT = StudyParams()

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error of about 0.8%, keeping a 5% bound six standard errors away, in about
# 8 KB per sketch.
SKETCH_LG_K = 14


def distinct_estimate(col: Column) -> Column:
    """Estimated number of distinct non-null values of col."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def _approx_ids(col: str = "patient_id"):
    """Estimated distinct ids, a null id counting as one."""
    return distinct_estimate(F.col(col)) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))


def approx_attrition(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Estimated funnel counts: step, criterion, patients (double).

    The index dates are exact (the window needs them). Fills are reduced to
    distinct (patient, day) on the map side, so a very active patient cannot
    overload one join task; every in-window fill day then joins its patient's
    index and birth date, and three sketches over those rows estimate the
    three steps in one aggregate, with no per-patient deduplication.
    """
    idx = diagnoses.index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, params.drug_list))
    fills = exposure.fill_days(fills).alias("f")
    i = idx.alias("i")
    rows = i.join(fills, exposure.in_window(i, fills, params.window_months), "left").select(
        F.col("i.patient_id").alias("patient_id"),
        F.col("i.index_date").alias("index_date"),
        F.col("f.fill_date").isNotNull().alias("exposed"),
    )
    births = demographics.birth_dates(inputs.persons, params.person_rule)
    old_enough = demographics.age_on(F.col("index_date"), F.col("birth_date"), params.age_rule) >= params.min_age
    counts = rows.join(births, "patient_id", "left").agg(
        _approx_ids().alias("_n1"),
        distinct_estimate(F.when(F.col("exposed"), F.col("patient_id"))).alias("_n2"),
        distinct_estimate(F.when(F.col("exposed") & old_enough, F.col("patient_id"))).alias("_n3"),
    )
    return counts.select(F.expr(STEPS)).select(
        "step", "criterion", F.col("patients").cast("double").alias("patients")
    )


def approx_diagnosis_category_prevalence(inputs: ClaimInputs) -> DataFrame:
    """Exact claim counts and estimated distinct patients per (claim_year, category)."""
    return claim_categories(inputs).groupBy("claim_year", "category").agg(
        F.count(F.lit(1)).alias("claims"),
        distinct_estimate(F.col("patient_id")).alias("patients"),
    )


QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)

# Rank accuracy of percentile_approx: the error is at most n / ACCURACY ranks.
QUANTILE_ACCURACY = 10_000


def approx_age_quantiles(inputs: ClaimInputs, levels=QUANTILE_LEVELS, params: StudyParams = DEFAULT) -> DataFrame:
    """Approximate quantiles of age (days / 365) at index among exposed patients.

    Each exposed patient with a parsed birth date contributes one value from
    its earliest birth date. Columns: quantile, age, n (exact population).
    """
    idx = diagnoses.index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, params.drug_list))
    exposed = exposure.exposed_cohort(idx, fills, params.window_months)
    ages = exposed.join(demographics.earliest_birth_dates(inputs.persons), "patient_id", "inner").where(
        F.col("birth_date").isNotNull()
    )
    lv = F.array(*[F.lit(float(q)) for q in levels])
    summary = ages.agg(
        F.percentile_approx(age_days365("index_date", "birth_date"), lv, QUANTILE_ACCURACY).alias("ages"),
        F.count(F.lit(1)).alias("n"),
    )
    return summary.select(F.explode(F.arrays_zip(lv.alias("quantile"), F.col("ages").alias("age"))).alias("z"), "n").select(
        "z.quantile", "z.age", "n"
    )


def approx_attrition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated funnel counts."""
    return approx_attrition(load_inputs(spark, data_dir))


def approx_diagnosis_category_prevalence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category prevalence with estimated distinct patients."""
    return approx_diagnosis_category_prevalence(load_inputs(spark, data_dir))


def approx_age_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quantiles of the exposed cohort."""
    return approx_age_quantiles(load_inputs(spark, data_dir))


