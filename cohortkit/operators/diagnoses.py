"""Step 1 of a cohort: find diagnosed patients and their index dates.

A claim qualifies when its CLM_FROM_DT text starts with the study year and at
least one of its diagnosis slots starts with the code prefix. Both tests run on
the raw text and are written as prefix predicates, so Spark pushes them into
the Parquet scan of each claim table: one scan per table, however many slots.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import any_slot_startswith, parse_ymd
from cohortkit.sources import ClaimSource


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, duplicates kept."""
    return reduce(DataFrame.unionByName, frames)


def claim_filter(source: ClaimSource, prefix: str, year: int | str) -> Column:
    """Row predicate of a qualifying claim in one table."""
    return F.col("CLM_FROM_DT").startswith(str(year)) & any_slot_startswith(source.slots, prefix)


def qualifying_claims(
    sources: Sequence[ClaimSource], prefix: str, year: int | str, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per qualifying claim row: patient_id, event_date, source (+ extra columns).

    Duplicate claim rows stay; event_date is null when CLM_FROM_DT does not parse.
    """
    return union_all(
        s.df.where(claim_filter(s, prefix, year)).select(
            F.col("DESYNPUF_ID").alias("patient_id"),
            parse_ymd("CLM_FROM_DT").alias("event_date"),
            F.lit(s.name).alias("source"),
            *extra,
        )
        for s in sources
    )


def diagnosis_events(
    sources: Sequence[ClaimSource], prefix: str, year: int | str, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per (qualifying claim row, matching slot).

    Columns: patient_id, event_date, source, slot (column name), code (slot
    text as written), plus any extra claim columns requested.
    """
    frames = []
    for s in sources:
        rows = s.df.where(claim_filter(s, prefix, year)).select(
            F.col("DESYNPUF_ID").alias("patient_id"),
            parse_ymd("CLM_FROM_DT").alias("event_date"),
            F.lit(s.name).alias("source"),
            *extra,
            *s.slots,
        )
        ids = ["patient_id", "event_date", "source", *extra]
        frames.append(
            rows.unpivot(ids, list(s.slots), "slot", "code")
            .where(F.col("code").startswith(prefix))
            .select("patient_id", "event_date", "source", "slot", "code", *extra)
        )
    return union_all(frames)


def index_dates(sources: Sequence[ClaimSource], prefix: str, year: int | str) -> DataFrame:
    """One row per diagnosed patient (a null id is one patient): patient_id, index_date.

    index_date is the earliest parsed claim date among the patient's qualifying
    claims; null when none parses. The minimum is computed partially on each
    map task, so a very active patient is collapsed before the shuffle.
    """
    return (
        qualifying_claims(sources, prefix, year)
        .groupBy("patient_id")
        .agg(F.min("event_date").alias("index_date"))
    )


def diagnosis_cohort(sources: Sequence[ClaimSource], prefix: str, year: int | str) -> DataFrame:
    """Distinct patients with at least one qualifying claim (step 1)."""
    return qualifying_claims(sources, prefix, year).select("patient_id").distinct()


def index_dates_by_year(sources: Sequence[ClaimSource], prefix: str, years: Sequence[int]) -> DataFrame:
    """Index dates for several study years in one pass: study_year, patient_id, index_date.

    A claim belongs to year Y when its CLM_FROM_DT text starts with Y; a
    patient can have an index date in several years.
    """
    texts = [str(y) for y in years]
    frames = []
    for s in sources:
        in_years = reduce(lambda a, b: a | b, [F.col("CLM_FROM_DT").startswith(t) for t in texts])
        frames.append(
            s.df.where(in_years & any_slot_startswith(s.slots, prefix)).select(
                F.substring("CLM_FROM_DT", 1, 4).cast("int").alias("study_year"),
                F.col("DESYNPUF_ID").alias("patient_id"),
                parse_ymd("CLM_FROM_DT").alias("event_date"),
            )
        )
    return (
        union_all(frames)
        .groupBy("study_year", "patient_id")
        .agg(F.min("event_date").alias("index_date"))
    )


def condition_index_dates(
    sources: Sequence[ClaimSource], conditions: Sequence[tuple[str, str]], year: int | str
) -> DataFrame:
    """Index dates for several conditions in one pass: condition, patient_id, index_date.

    conditions are (name, code prefix) pairs; a claim row counts for every
    condition whose prefix starts one of its slots.
    """
    frames = []
    for s in sources:
        any_condition = reduce(lambda a, b: a | b, [any_slot_startswith(s.slots, p) for _, p in conditions])
        matched = F.array(*[F.when(any_slot_startswith(s.slots, p), F.lit(name)) for name, p in conditions])
        frames.append(
            s.df.where(F.col("CLM_FROM_DT").startswith(str(year)) & any_condition).select(
                F.col("DESYNPUF_ID").alias("patient_id"),
                parse_ymd("CLM_FROM_DT").alias("event_date"),
                F.explode(F.filter(matched, lambda c: c.isNotNull())).alias("condition"),
            )
        )
    return (
        union_all(frames)
        .groupBy("condition", "patient_id")
        .agg(F.min("event_date").alias("index_date"))
    )
