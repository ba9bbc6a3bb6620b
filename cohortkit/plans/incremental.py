"""Keeping cohort tables current as claim and fill rows arrive late.

Rows carry LOAD_TS, the time they reached the feed. A late claim can add a
patient or move an index date earlier, which in turn can change exposure and
age. These jobs apply arrivals batch by batch and merge each batch into stored
patient tables; merges are idempotent, so applying a batch twice is harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import demographics, diagnoses, exposure
from cohortkit.operators.snapshots import AppendLog, SnapshotTable
from cohortkit.params import StudyParams
from cohortkit.plans.funnel import flags_from_parts
from cohortkit.session import new_run_dir
from cohortkit.sources import ClaimInputs, load_inputs

DEFAULT = StudyParams()

INDEX_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.StringType()), T.StructField("index_date", T.DateType())]
)
FILL_DAY_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.StringType()), T.StructField("fill_date", T.DateType())]
)
FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("index_date", T.DateType()),
        T.StructField("first_fill_date", T.DateType()),
        T.StructField("exposed", T.BooleanType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("age_years", T.IntegerType()),
        T.StructField("aged", T.BooleanType()),
    ]
)


def ts(value: dt.datetime | str) -> Column:
    """A timestamp-without-time-zone literal, comparable with LOAD_TS."""
    return F.lit(str(value)).cast("timestamp_ntz")


def same_patient(a: DataFrame, b: DataFrame) -> Column:
    """Patient ids equal, a null id matching the null id."""
    return a["patient_id"].eqNullSafe(b["patient_id"])


# Known versus final index dates --------------------------------------------


def late_index_changes(inputs: ClaimInputs, as_of: dt.datetime, params: StudyParams = DEFAULT) -> DataFrame:
    """Patients whose index date is added or moved by claim rows arriving at or after as_of.

    One pass over the claims computes, per patient, the index date known
    before as_of and the final one.
    """
    q = diagnoses.qualifying_claims(
        inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year, extra=("LOAD_TS",)
    )
    early = F.col("LOAD_TS") < ts(as_of)
    per = q.groupBy("patient_id").agg(
        F.max(early).alias("known"),
        F.min(F.when(early, F.col("event_date"))).alias("index_date_known"),
        F.min("event_date").alias("index_date_final"),
    )
    change = F.when(~F.col("known"), F.lit("added")).when(
        ~F.col("index_date_known").eqNullSafe(F.col("index_date_final")), F.lit("moved")
    )
    return (
        per.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "patient_id",
            "change",
            F.when(F.col("known"), F.col("index_date_known")).alias("index_date_known"),
            "index_date_final",
        )
    )


LATE_AS_OF = dt.datetime(2010, 3, 1)


def late_index_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index dates added or moved by claims arriving on or after 2010-03-01."""
    return late_index_changes(load_inputs(spark, data_dir), LATE_AS_OF)


# Arrival batches ------------------------------------------------------------


@dataclass(frozen=True)
class Batch:
    """Rows with start <= LOAD_TS < end (an open side is None)."""

    start: dt.datetime | None
    end: dt.datetime | None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col("LOAD_TS") >= ts(self.start))
        if self.end is not None:
            cond = cond & (F.col("LOAD_TS") < ts(self.end))
        return cond


def monthly_batches(first_cutoff: dt.datetime, months: Iterable[dt.date]) -> list[Batch]:
    """Batch 0 holds everything before first_cutoff; then one batch for each given month, the last one open.

    months: the first day of every month that has arrivals from first_cutoff on.
    """
    starts = [max(first_cutoff, dt.datetime(m.year, m.month, 1)) for m in sorted(months)]
    return [Batch(None, first_cutoff), *(Batch(a, b) for a, b in zip(starts, [*starts[1:], None]))]


def arrival_months(frames: list[DataFrame], since: dt.datetime) -> list[dt.date]:
    """First day of each month in which rows of the given tables arrived, so a stray far-off LOAD_TS adds one month only."""
    stamps = reduce(DataFrame.union, [f.select("LOAD_TS") for f in frames])
    months = stamps.where(F.col("LOAD_TS") >= ts(since)).select(F.trunc("LOAD_TS", "month").alias("month")).distinct()
    return [r.month for r in months.collect()]


def by_batch(rows: DataFrame, batches: list[Batch]) -> DataFrame:
    """Rows with the position of each batch they arrived in, as version; a row without LOAD_TS is in none."""
    versions = F.array(*[F.when(b.predicate(), F.lit(k)) for k, b in enumerate(batches)])
    return rows.withColumn("version", F.explode(F.array_compact(versions)))


def write_batches(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with one folder per version, so that each merge reads its own batch only.

    Rebalancing keeps the number of files low and splits a batch too large for one task.
    """
    rows.hint("rebalance", F.col("version")).write.mode("overwrite").partitionBy("version").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def index_dates_by_batch(inputs: ClaimInputs, batches: list[Batch], params: StudyParams) -> DataFrame:
    """version, patient_id, index_date: the earliest claim date among each batch's claims, in one scan of the claims."""
    sources = inputs.claims(params.all_carrier_slots)
    claims = diagnoses.qualifying_claims(sources, params.code_prefix, params.study_year, extra=("LOAD_TS",))
    return by_batch(claims, batches).groupBy("version", "patient_id").agg(F.min("event_date").alias("index_date"))


def batch_rows(staged: DataFrame, version: int) -> DataFrame:
    return staged.where(F.col("version") == version).drop("version")


# Merges ---------------------------------------------------------------------


def merge_index_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new patients and keep each patient's earliest index date.

    A null index date gives way to any real one. Merging the same batch again
    returns the same table.
    """
    s, b = stored.alias("s"), batch.alias("b")
    return s.join(b, same_patient(s, b), "full_outer").select(
        F.coalesce(F.col("s.patient_id"), F.col("b.patient_id")).alias("patient_id"),
        F.least(F.col("s.index_date"), F.col("b.index_date")).alias("index_date"),
    )


def index_dates_upsert(
    spark: SparkSession, inputs: ClaimInputs, root: str, batches: list[Batch], params: StudyParams = DEFAULT
) -> DataFrame:
    """Apply arrival batches in order to a stored index-date table under root."""
    store = SnapshotTable(spark, f"{root}/index_dates", INDEX_SCHEMA)
    staged = write_batches(index_dates_by_batch(inputs, batches, params), f"{root}/arrivals")
    current = store.read(-1)
    for version in range(len(batches)):
        current = store.write(merge_index_dates(current, batch_rows(staged, version)), version)
    return current


INDEX_CUTOFF = dt.datetime(2010, 1, 1)


def _claim_batches(inputs: ClaimInputs, with_drugs: bool = False) -> list[Batch]:
    frames = [inputs.inpatient, inputs.outpatient, inputs.carrier] + ([inputs.drugs] if with_drugs else [])
    return monthly_batches(INDEX_CUTOFF, arrival_months(frames, INDEX_CUTOFF))


def index_dates_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored index-date table current, one monthly arrival batch at a time."""
    inputs = load_inputs(spark, data_dir)
    root = new_run_dir(spark, "index_dates_upsert")
    return index_dates_upsert(spark, inputs, root, _claim_batches(inputs))


@dataclass
class CohortStores:
    """The stored tables behind an incrementally maintained patient cohort.

    The patient flags table (which also holds each patient's index date) is a
    snapshot per batch; the study-drug fill days are an append-only log, since
    they only ever grow. A day that arrives again is in the log again.
    """

    fill_days: AppendLog
    flags: SnapshotTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "CohortStores":
        return cls(
            AppendLog(spark, f"{root}/fill_days", FILL_DAY_SCHEMA),
            SnapshotTable(spark, f"{root}/patient_flags", FLAGS_SCHEMA),
        )


def merge_cohort_batch(
    stores: CohortStores,
    version: int,
    batch_idx: DataFrame,
    batch_days: DataFrame,
    births: DataFrame,
    params: StudyParams = DEFAULT,
) -> DataFrame:
    """Merge one batch of index dates and fill days into the stores, writing version.

    Only patients whose index date changed or who have a fill in the batch are
    recomputed; all other patient rows are carried over unchanged. Returns the
    patient flags table as of version.
    """
    stored = stores.flags.read(version - 1)
    new_days = stores.fill_days.write(batch_days.distinct(), version)
    days = stores.fill_days.read_through(version)

    # Stored rows, the batch's index dates and its fills meet in one grouping by patient (a null id is one
    # patient too). A patient has one stored row at most, so max() returns that row's values.
    facts = [c for c in FLAGS_SCHEMA.fieldNames() if c not in ("patient_id", "index_date")]
    rows = (
        stored.withColumns({"_stored": F.lit(True), "_stored_date": F.col("index_date"), "_indexed": F.lit(True)})
        .unionByName(batch_idx.withColumn("_indexed", F.lit(True)), allowMissingColumns=True)
        .unionByName(new_days.select("patient_id", F.lit(True).alias("_filled")), allowMissingColumns=True)
    )
    merged = (
        rows.groupBy("patient_id")
        .agg(
            F.min("index_date").alias("index_date"),
            *[F.max(c).alias(c) for c in (*facts, "_stored", "_stored_date", "_indexed", "_filled")],
        )
        .where("_indexed")
    )
    same = F.col("_stored").isNotNull() & F.col("_filled").isNull() & F.col("index_date").eqNullSafe(F.col("_stored_date"))
    fresh = flags_from_parts(merged.where(~same).select("patient_id", "index_date"), days, births, params)
    columns = FLAGS_SCHEMA.fieldNames()
    return stores.flags.write(merged.where(same).select(*columns).unionByName(fresh.select(*columns)), version)


def fill_days_by_batch(drugs: DataFrame, codes: DataFrame, batches: list[Batch]) -> DataFrame:
    """Distinct version, patient_id, fill_date of the fills whose code is listed, in one scan of the fills."""
    fills = exposure.drug_fills(drugs, codes, extra=("LOAD_TS",))
    return by_batch(fills, batches).select("version", "patient_id", "fill_date").distinct()


def cohort_flags_upsert(
    spark: SparkSession, inputs: ClaimInputs, root: str, batches: list[Batch], params: StudyParams = DEFAULT
) -> DataFrame:
    """Apply claim and fill arrival batches in order to stored patient tables under root.

    Claims and fills are scanned once and written by batch. Beneficiaries do
    not change between batches, so the birth dates are written once too.
    """
    stores = CohortStores.under(spark, root)
    codes = exposure.code_list(inputs.ndc, params.drug_list)
    claims = write_batches(index_dates_by_batch(inputs, batches, params), f"{root}/arrivals/claims")
    fills = write_batches(fill_days_by_batch(inputs.drugs, codes, batches), f"{root}/arrivals/fills")
    births = write_once(demographics.birth_dates(inputs.persons, params.person_rule), f"{root}/births")
    flags = stores.flags.read(-1)
    for version in range(len(batches)):
        flags = merge_cohort_batch(
            stores, version, batch_rows(claims, version), batch_rows(fills, version), births, params
        )
    return flags


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a static input of the merges as a table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cohort_flags_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored patient cohort table current, one monthly arrival batch at a time."""
    inputs = load_inputs(spark, data_dir)
    root = new_run_dir(spark, "cohort_flags_upsert")
    return cohort_flags_upsert(spark, inputs, root, _claim_batches(inputs, with_drugs=True))
