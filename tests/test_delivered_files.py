"""The study from CSV files, and reports on empty inputs."""

import uuid

from cohortkit import StudyParams
from cohortkit.plans import approx, funnel, quality
from cohortkit.session import shared_dir
from cohortkit.sources.csv import load_csv_inputs, read_csv_table, write_csv
from tests.boundary import boundary_inputs, make_inputs


def folder(spark):
    return f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}"


def test_files_bind_by_their_own_header(spark):
    root = folder(spark)
    write_csv(spark.createDataFrame([("01", "a\nb", "x")], "id string, note string, more string"), root, mode="append")
    write_csv(spark.createDataFrame([('say "hi", ', "02")], "note string, id string"), root, mode="append")
    rows = read_csv_table(spark, root, ["id", "note", "more"]).collect()
    assert set(map(tuple, rows)) == {("01", "a\nb", "x"), ("02", 'say "hi", ', None)}


def test_study_from_files_equals_study_from_tables(spark):
    root, inputs = folder(spark), boundary_inputs(spark)
    tables = {
        "inpatient_claims": inputs.inpatient,
        "outpatient_claims": inputs.outpatient,
        "carrier_claims": inputs.carrier,
        "drug_events": inputs.drugs,
        "beneficiary_summary": inputs.persons,
    }
    for name, df in tables.items():
        write_csv(df.limit(3), f"{root}/{name}", mode="append")
        write_csv(df.exceptAll(df.limit(3)).select(*df.columns[::-1]), f"{root}/{name}", mode="append")
    inputs.ndc.where("list_name = 'lovastatin'").select("code").write.text(f"{root}/codes")
    found = funnel.attrition_funnel(load_csv_inputs(spark, root, f"{root}/codes", "lovastatin"))
    assert sorted(found.collect()) == sorted(funnel.attrition_funnel(inputs).collect())


def test_large_files_are_split_without_line_breaks_in_values(spark):
    root, inputs = folder(spark), boundary_inputs(spark)
    for name in ("inpatient_claims", "outpatient_claims", "carrier_claims", "drug_events", "beneficiary_summary"):
        write_csv(inputs.persons.crossJoin(spark.range(50)).drop("id").coalesce(1), f"{root}/{name}")
    inputs.ndc.select("code").write.text(f"{root}/codes")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        whole, split = (load_csv_inputs(spark, root, f"{root}/codes", "x", multiline=m).persons for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_estimates_are_zero_without_patients(spark):
    rows = approx.approx_attrition(boundary_inputs(spark), StudyParams(study_year=1999)).collect()
    assert sorted((r.step, r.patients) for r in rows) == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_quarantine_with_an_empty_table(spark):
    out, inputs = folder(spark), make_inputs(spark, "1,inpatient,P01,20090230,ICD9_DGNS_CD_1,25000", "", "")
    quality.write_quarantine(inputs, out)
    assert [r.source for r in quality.read_quarantine(spark, out).collect()] == ["inpatient"]
