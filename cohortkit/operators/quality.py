"""Data-quality operators: validate, deduplicate and profile raw claim inputs."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import iso_text, normalized_ndc, parse_ymd
from cohortkit.sources import ClaimSource

QUARANTINED = ("source", "CLM_ID", "LOAD_TS", "DESYNPUF_ID", "CLM_FROM_DT", "reason")
_QUARANTINE_SCHEMA = (
    "source string, CLM_ID bigint, LOAD_TS timestamp_ntz, DESYNPUF_ID string, CLM_FROM_DT string, reason string, status string"
)

# A patient id is sixteen upper-case hexadecimal characters.
PATIENT_ID_PATTERN = "^[0-9A-F]{16}$"


def quarantine_reason(patient: str = "DESYNPUF_ID", from_date: str = "CLM_FROM_DT") -> Column:
    """Why a claim row is unusable, first rule that applies; null for a good row."""
    pid = F.col(patient)
    well_formed = (F.length(pid) == 16) & pid.rlike(PATIENT_ID_PATTERN)
    return (
        F.when(pid.isNull(), F.lit("missing_patient"))
        .when(~well_formed, F.lit("bad_patient"))
        .when(parse_ymd(from_date).isNull(), F.lit("bad_from_date"))
    )


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows of a claim table written by status; none if nothing was written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], _QUARANTINE_SCHEMA).select(*QUARANTINED)
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(path).where(F.col("status") == "quarantine").select(*QUARANTINED)


def with_quarantine_reason(source: ClaimSource) -> DataFrame:
    """The claim table with source and reason columns added (reason null when good)."""
    return source.df.withColumn("source", F.lit(source.name)).withColumn("reason", quarantine_reason())


def quarantined_rows(sources: Sequence[ClaimSource]) -> DataFrame:
    """Bad claim rows of all tables: source, CLM_ID, LOAD_TS, DESYNPUF_ID, CLM_FROM_DT, reason."""
    frames = [
        with_quarantine_reason(s)
        .where(F.col("reason").isNotNull())
        .select("source", "CLM_ID", "LOAD_TS", "DESYNPUF_ID", "CLM_FROM_DT", "reason")
        for s in sources
    ]
    return reduce(DataFrame.unionByName, frames)


def earliest_copy(ts: str, columns: list[str]):
    """Aggregate picking the copy with the smallest ts; among copies sharing it,
    the one whose columns are non-null first, then smallest by value.

    Copies sharing ts should be identical; the tie-break only makes the choice
    deterministic (and prefers complete rows) when they are not. It is a
    minimum of a struct, which Spark aggregates partially before the shuffle.
    """
    keys = []
    for c in columns:
        keys += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    return F.min(F.struct(F.col(ts), *keys))


def first_arrivals(source: ClaimSource) -> DataFrame:
    """One row per claim segment (CLM_ID, SEGMENT), from its earliest-arriving copy.

    All input columns are kept, plus copies (rows of the segment) and
    first_load_ts / last_load_ts.
    """
    df = source.df
    if "SEGMENT" not in df.columns:
        df = df.withColumn("SEGMENT", F.lit(1))
    others = [c for c in df.columns if c not in ("CLM_ID", "SEGMENT", "LOAD_TS")]
    return (
        df.groupBy("CLM_ID", "SEGMENT")
        .agg(
            earliest_copy("LOAD_TS", others).alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.max("LOAD_TS").alias("last_load_ts"),
        )
        .select(
            F.lit(source.name).alias("source"),
            "CLM_ID",
            "SEGMENT",
            *[F.col(f"_first.{c}").alias(c) for c in others],
            F.col("_first.LOAD_TS").alias("LOAD_TS"),
            F.col("_first.LOAD_TS").alias("first_load_ts"),
            "last_load_ts",
            "copies",
        )
    )


def code_list_problems(ndc: DataFrame) -> DataFrame:
    """Lines of the code lists that are blank, not eleven digits, or repeat an earlier line.

    Columns: list_name, line_no, code, problem. The window is partitioned by
    (list_name, code), so each partition holds only the copies of one line.
    """
    first_line = F.min("line_no").over(Window.partitionBy("list_name", "code"))
    code = F.col("code")
    problem = (
        F.when(code.rlike("^\\s*$"), F.lit("blank"))
        .when(~((F.length(code) == 11) & code.rlike("^[0-9]{11}$")), F.lit("not_11_digits"))
        .when(F.col("line_no") > first_line, F.lit("repeat"))
    )
    return (
        ndc.select("list_name", "line_no", "code", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def misformatted_fills(drugs: DataFrame, codes: DataFrame) -> DataFrame:
    """Fills that miss the code list as written but match once zero-padded.

    Columns: PDE_ID, DESYNPUF_ID, SRVC_DT, PROD_SRVC_ID, normalized_code.
    """
    listed = codes.select(F.col("code").alias("_code")).distinct()
    eleven = listed.where((F.length("_code") == 11) & F.col("_code").rlike("^[0-9]{11}$"))
    unlisted = drugs.join(listed, drugs["PROD_SRVC_ID"] == listed["_code"], "left_anti").withColumn(
        "normalized_code", normalized_ndc("PROD_SRVC_ID")
    )
    return unlisted.join(eleven, unlisted["normalized_code"] == eleven["_code"], "left_semi").select(
        "PDE_ID", "DESYNPUF_ID", "SRVC_DT", "PROD_SRVC_ID", "normalized_code"
    )


def date_profile(columns: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Every distinct non-null raw date text over the given (table, columns).

    Columns: raw_date, parsed_date, iso_text, occurrences (cells holding it).
    """
    frames = [
        df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_date")).where(
            F.col("raw_date").isNotNull()
        )
        for df, cols in columns
    ]
    counts = reduce(DataFrame.unionByName, frames).groupBy("raw_date").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.select(
        "raw_date",
        parse_ymd("raw_date").alias("parsed_date"),
        iso_text(parse_ymd("raw_date")).alias("iso_text"),
        "occurrences",
    )
