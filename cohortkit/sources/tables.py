"""Declared schemas and Parquet readers for the six study inputs.

Columns bind by name through a declared schema, so extra columns in a file are
ignored and no type is inferred: ids, codes and dates stay text exactly as
delivered (leading zeros and malformed values included).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit import presets

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_HOSPITAL_DIAG = [(c, S) for c in presets.HOSPITAL_SLOTS]
_CARRIER_DIAG = [(c, S) for c in presets.CARRIER_SLOTS_ALL]

SCHEMAS: dict[str, T.StructType] = {
    "inpatient_claims": _schema(
        ("DESYNPUF_ID", S), ("CLM_ID", L), ("SEGMENT", I), ("CLM_FROM_DT", S), ("CLM_THRU_DT", S),
        ("CLM_ADMSN_DT", S), ("CLM_PMT_AMT", D), *_HOSPITAL_DIAG, ("LOAD_TS", TS),
    ),
    "outpatient_claims": _schema(
        ("DESYNPUF_ID", S), ("CLM_ID", L), ("SEGMENT", I), ("CLM_FROM_DT", S), ("CLM_THRU_DT", S),
        ("CLM_PMT_AMT", D), *_HOSPITAL_DIAG, ("LOAD_TS", TS),
    ),
    "carrier_claims": _schema(
        ("DESYNPUF_ID", S), ("CLM_ID", L), ("CLM_FROM_DT", S), ("CLM_THRU_DT", S), *_CARRIER_DIAG,
        ("LINE_NCH_PMT_AMT", D), ("LOAD_TS", TS),
    ),
    "drug_events": _schema(
        ("DESYNPUF_ID", S), ("PDE_ID", L), ("SRVC_DT", S), ("PROD_SRVC_ID", S), ("QTY_DSPNSD_NUM", D),
        ("DAYS_SUPLY_NUM", I), ("PTNT_PAY_AMT", D), ("TOT_RX_CST_AMT", D), ("LOAD_TS", TS),
    ),
    "beneficiary_summary": _schema(
        ("DESYNPUF_ID", S), ("FILE_YEAR", I), ("BENE_BIRTH_DT", S), ("BENE_DEATH_DT", S),
        ("BENE_SEX_IDENT_CD", S), ("BENE_RACE_CD", S), ("BENE_ESRD_IND", S), ("SP_STATE_CODE", S),
        ("BENE_COUNTY_CD", S), ("BENE_HI_CVRAGE_TOT_MONS", I),
    ),
    "ndc_lists": _schema(("list_name", S), ("code", S), ("line_no", I)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from data_dir/name.parquet under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ClaimSource:
    """One wide claim table: its name and the diagnosis columns to search."""

    name: str
    df: DataFrame
    slots: tuple[str, ...]


@dataclass(frozen=True)
class ClaimInputs:
    inpatient: DataFrame
    outpatient: DataFrame
    carrier: DataFrame
    drugs: DataFrame
    persons: DataFrame
    ndc: DataFrame

    def claims(self, all_carrier_slots: bool = False) -> list[ClaimSource]:
        return claim_sources(self.inpatient, self.outpatient, self.carrier, all_carrier_slots)


def claim_sources(inpatient, outpatient, carrier, all_carrier_slots: bool = False) -> list[ClaimSource]:
    carrier_slots = presets.CARRIER_SLOTS_ALL if all_carrier_slots else presets.CARRIER_SLOTS_STUDY
    return [
        ClaimSource("inpatient", inpatient, presets.HOSPITAL_SLOTS),
        ClaimSource("outpatient", outpatient, presets.HOSPITAL_SLOTS),
        ClaimSource("carrier", carrier, carrier_slots),
    ]


def load_inputs(spark: SparkSession, data_dir: str) -> ClaimInputs:
    """Lazily bind all six inputs under data_dir; nothing is read yet."""
    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return ClaimInputs(
        inpatient=r("inpatient_claims"),
        outpatient=r("outpatient_claims"),
        carrier=r("carrier_claims"),
        drugs=r("drug_events"),
        persons=r("beneficiary_summary"),
        ndc=r("ndc_lists"),
    )
