"""Data-quality jobs: quarantine, deduplication, date profiling and code-list checks.

Jobs that the pipeline depends on write their outputs as tables in the shared
folder so later steps read clean data instead of re-validating raw claims.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import exposure, quality
from cohortkit.params import StudyParams
from cohortkit.session import new_run_dir
from cohortkit.sources import ClaimInputs, load_inputs

DEFAULT = StudyParams()


def write_side_by_side(writes) -> None:
    """Run independent Spark writes as concurrent jobs (each write is a callable)."""
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def write_quarantine(inputs: ClaimInputs, out_dir: str) -> tuple[dict[str, str], str]:
    """Split each claim table into clean rows and quarantined rows in one pass.

    Each table is written once, partitioned by a 'status' column, so the clean
    table (status=clean) keeps every input column and the quarantine table
    (status=quarantine) adds the reason. Returns the clean table paths per
    source and the quarantine folder.
    """
    clean, writes = {}, []
    for s in inputs.claims():
        path = f"{out_dir}/{s.name}"
        split = quality.with_quarantine_reason(s).withColumn(
            "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
        )
        writes.append(lambda df=split, p=path: df.write.mode("overwrite").partitionBy("status").parquet(p))
        clean[s.name] = f"{path}/status=clean"
    write_side_by_side(writes)
    return clean, out_dir


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    frames = [quality.read_quarantined(spark, f"{out_dir}/{name}") for name in ("inpatient", "outpatient", "carrier")]
    return reduce(DataFrame.unionByName, frames)


def claim_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined claims; return the quarantined rows with their reason."""
    out = new_run_dir(spark, "claim_quarantine")
    write_quarantine(load_inputs(spark, data_dir), out)
    return read_quarantine(spark, out)


SUMMARY = ["source", "CLM_ID", "SEGMENT", "DESYNPUF_ID", "CLM_FROM_DT", "first_load_ts", "last_load_ts", "copies"]


def claims_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per claim segment (first arrival, all columns); return the summary columns."""
    out = new_run_dir(spark, "claims_dedup")
    sources = load_inputs(spark, data_dir).claims()
    write_side_by_side(
        [
            lambda s=s: quality.first_arrivals(s).write.mode("overwrite").parquet(f"{out}/{s.name}")
            for s in sources
        ]
    )
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{out}/{s.name}").select(*SUMMARY) for s in sources])


def code_list_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem lines of the drug code lists."""
    return quality.code_list_problems(load_inputs(spark, data_dir).ndc)


def drug_code_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-drug fills lost to code formatting."""
    inputs = load_inputs(spark, data_dir)
    return quality.misformatted_fills(inputs.drugs, exposure.code_list(inputs.ndc, DEFAULT.drug_list))


def normalize_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw date text in the inputs with its parsed date."""
    i = load_inputs(spark, data_dir)
    return quality.date_profile(
        [
            (i.inpatient, ["CLM_FROM_DT", "CLM_THRU_DT", "CLM_ADMSN_DT"]),
            (i.outpatient, ["CLM_FROM_DT", "CLM_THRU_DT"]),
            (i.carrier, ["CLM_FROM_DT", "CLM_THRU_DT"]),
            (i.drugs, ["SRVC_DT"]),
            (i.persons, ["BENE_BIRTH_DT", "BENE_DEATH_DT"]),
        ]
    )
