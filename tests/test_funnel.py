import os

import pytest

from cohortkit.plans import funnel
from cohortkit.plans.sql import query_sql
from cohortkit.params import StudyParams
from cohortkit.sources import load_inputs
from tests.conftest import duck


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_funnel_matches_duckdb(spark, data_root, sf):
    data_dir = os.path.join(data_root, sf)
    got = rows(funnel.attrition_funnel(load_inputs(spark, data_dir)))
    want = sorted(duck(data_dir).execute(query_sql("attrition_funnel")).fetchall())
    assert got == want


def test_funnel_never_rises_and_variants_bound(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    base = [r.patients for r in funnel.attrition_funnel(inputs).orderBy("step").collect()]
    days = [r.patients for r in funnel.attrition_funnel(inputs, StudyParams(age_rule="days365")).orderBy("step").collect()]
    wide = [r.patients for r in funnel.attrition_funnel(inputs, StudyParams(all_carrier_slots=True)).orderBy("step").collect()]
    assert base[0] >= base[1] >= base[2]
    assert days[:2] == base[:2] and days[2] >= base[2]
    assert wide[0] >= base[0]


def test_funnel_plans_one_scan_per_input(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    plan = funnel.attrition_funnel(inputs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
