"""Estimates stay within their stated error of the exact answers."""

import math
import os

import pytest

from cohortkit.functions import age_days365
from cohortkit.operators import demographics
from cohortkit.plans import approx, funnel, reports
from cohortkit.sources import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    return load_inputs(spark, os.path.join(data_root, request.param))


def test_funnel_estimate_within_five_percent(inputs):
    exact = {r.step: r.patients for r in funnel.attrition_funnel(inputs).collect()}
    estimate = {r.step: r.patients for r in approx.approx_attrition(inputs).collect()}
    for step, n in exact.items():
        assert abs(estimate[step] - n) <= 0.05 * n


def test_category_estimate_same_rows_within_five_percent(inputs):
    exact = {(r.claim_year, r.category): r.patients for r in reports.diagnosis_category_prevalence(inputs).collect()}
    estimate = {
        (r.claim_year, r.category): r.patients for r in approx.approx_diagnosis_category_prevalence(inputs).collect()
    }
    assert set(estimate) == set(exact)
    assert all(abs(estimate[k] - n) <= 0.05 * n for k, n in exact.items())


def test_age_quantiles_within_rank_band(inputs):
    from pyspark.sql import functions as F

    births = demographics.earliest_birth_dates(inputs.persons)
    rows = approx.approx_age_quantiles(inputs).collect()
    # Brute force: every exposed patient's age from its earliest parsed birth date, sorted.
    cohort = reports._exposed(inputs).join(births, "patient_id").where(F.col("birth_date").isNotNull())
    ages = sorted(r[0] for r in cohort.select(age_days365("index_date", "birth_date")).collect())
    n = len(ages)

    def exact(p):
        k = max(1, math.ceil(min(max(p, 0.0), 1.0) * n))
        return ages[k - 1]

    for r in rows:
        assert r.n == n
        assert exact(r.quantile - 0.01) <= r.age <= exact(r.quantile + 0.01)
