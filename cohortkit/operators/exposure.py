"""Step 2 of a cohort: drug fills inside each patient's follow-up window.

The window is open at both ends: a fill counts when its date is after the
index date and before the index date plus N calendar months (day clamped to
the month end). The join is an equi-join on patient id with the window as an
extra condition, so each fill meets exactly one index row and the output is
never larger than the fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import parse_ymd, window_end
from cohortkit.operators import skew


def code_list(ndc: DataFrame, list_name: str) -> DataFrame:
    """The distinct code texts of one list, exactly as written (no trim or pad)."""
    return ndc.where(F.col("list_name") == list_name).select("code").distinct()


def drug_fills(drugs: DataFrame, codes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Fills whose PROD_SRVC_ID equals a listed code as exact text; duplicates kept.

    Columns: PDE_ID, patient_id, fill_date, code (+ extra columns).
    """
    listed = codes.select(F.col("code").alias("_code")).distinct()
    return (
        drugs.join(listed, drugs["PROD_SRVC_ID"] == listed["_code"], "left_semi")
        .select(
            "PDE_ID",
            F.col("DESYNPUF_ID").alias("patient_id"),
            parse_ymd("SRVC_DT").alias("fill_date"),
            F.col("PROD_SRVC_ID").alias("code"),
            *extra,
        )
    )


def list_fills(drugs: DataFrame, ndc: DataFrame) -> DataFrame:
    """Fills of every list at once: list_name, PDE_ID, patient_id, fill_date, code.

    A code on two lists yields one row per list.
    """
    lines = ndc.select("list_name", F.col("code").alias("_code")).distinct()
    return drugs.join(lines, drugs["PROD_SRVC_ID"] == lines["_code"], "inner").select(
        "list_name",
        "PDE_ID",
        F.col("DESYNPUF_ID").alias("patient_id"),
        parse_ymd("SRVC_DT").alias("fill_date"),
        F.col("PROD_SRVC_ID").alias("code"),
    )


def followup_window(index: DataFrame, months: int) -> DataFrame:
    """patient_id, index_date, window_end (both ends excluded)."""
    return index.select("patient_id", "index_date", window_end("index_date", months).alias("window_end"))


def in_window(index: DataFrame, fills: DataFrame, months: int):
    return (
        (index["patient_id"] == fills["patient_id"])
        & (fills["fill_date"] > index["index_date"])
        & (fills["fill_date"] < window_end(index["index_date"], months))
    )


# Each patient's raw fills are spread over this many join keys, so a patient
# holding a large share of all fills is split over as many tasks.
FILL_SALTS = skew.SALTS


def exposure_events(index: DataFrame, fills: DataFrame, months: int, salts: int = FILL_SALTS) -> DataFrame:
    """One row per (index row, fill) with the fill inside the window.

    Columns: patient_id, index_date, PDE_ID, fill_date, code. Fills are joined
    row by row (nothing to pre-aggregate), so the join key is salted: each
    fill gets a salt hashed from its own columns and each index row is
    repeated for every salt.
    """
    f = skew.salt_rows(fills, ["PDE_ID", "fill_date", "code"], salts).alias("f")
    i = skew.repeat_per_salt(index, salts).alias("i")
    return i.join(f, in_window(i, f, months) & skew.same_salt("i", "f"), "inner").select(
        F.col("i.patient_id").alias("patient_id"), "i.index_date", "f.PDE_ID", "f.fill_date", "f.code"
    )


def fill_days(fills: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys..., patient_id, fill_date) with both present.

    Deduplicating before the join collapses repeated and re-sent fills on the
    map side, which also bounds how much of a very active patient's history
    crosses the shuffle.
    """
    return (
        fills.where(F.col("patient_id").isNotNull() & F.col("fill_date").isNotNull())
        .select(*keys, "patient_id", "fill_date")
        .distinct()
    )


def with_first_fill(index: DataFrame, fills: DataFrame, months: int) -> DataFrame:
    """Every index row plus first_fill_date, its earliest fill inside the window (or null).

    index needs patient_id and index_date and may carry more key columns
    (such as a study year); they pass through. A left join followed by a
    per-row minimum: the aggregate reuses the join's partitioning on
    patient_id, so the index side is shuffled once and no index row is lost.
    """
    days = fill_days(fills).alias("f")
    i = index.alias("i")
    return (
        i.join(days, in_window(i, days, months), "left")
        .groupBy(*[F.col(f"i.{c}").alias(c) for c in index.columns])
        .agg(F.min("f.fill_date").alias("first_fill_date"))
    )


def exposed_cohort(index: DataFrame, fills: DataFrame, months: int) -> DataFrame:
    """Index rows with at least one fill in the window (step 2): patient_id, index_date."""
    days = fill_days(fills).alias("f")
    i = index.alias("i")
    return i.join(days, in_window(i, days, months), "left_semi").select("patient_id", "index_date")
