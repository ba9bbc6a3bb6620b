"""Readers keep text exactly: leading zeros, spaces and odd rows survive."""

import os
import uuid

from cohortkit.operators import exposure
from cohortkit.session import shared_dir
from cohortkit.sources.codes import read_code_file
from cohortkit.sources.csv import read_csv_table, write_csv


def test_code_file_keeps_lines_as_written(spark):
    path = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}/codes.txt"
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(os.path.dirname(local))
    with open(local, "w") as fh:
        fh.write("00000000011\n00000000011\n11\n00000000022 \n\n")
    codes = exposure.code_list(read_code_file(spark, path, "lovastatin"), "lovastatin")
    assert sorted(r.code for r in codes.collect()) == ["", "00000000011", "00000000022 ", "11"]


def test_csv_binds_by_header_and_keeps_text(spark):
    # Made-up claim rows for the test, with padding, unicode and an empty field.
    rows = [("A1", "00123", " 250 ", "２５０００", ""), ("A2", "7", "4019", None, "x,y")]
    df = spark.createDataFrame(rows, "DESYNPUF_ID string, CLM_ID string, C1 string, C2 string, C3 string")
    path = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}/extract"
    write_csv(df.select("C3", "C2", "DESYNPUF_ID", "C1", "CLM_ID"), path)
    got = read_csv_table(spark, path, ["DESYNPUF_ID", "CLM_ID", "C1", "C2", "C3", "MISSING"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A1", "00123", " 250 ", "２５０００", None, None),
        ("A2", "7", "4019", None, "x,y", None),
    ]


def test_csv_short_row_gets_trailing_nulls(spark):
    path = f"{shared_dir(spark)}/cohortkit-tests/{uuid.uuid4().hex}/short.csv"
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(os.path.dirname(local))
    with open(local, "w") as fh:
        fh.write("DESYNPUF_ID,CLM_FROM_DT,ICD9_DGNS_CD_1\nB1,20090315\n")
    got = read_csv_table(spark, path, ["DESYNPUF_ID", "CLM_FROM_DT", "ICD9_DGNS_CD_1"]).collect()
    assert [tuple(r) for r in got] == [("B1", "20090315", None)]
