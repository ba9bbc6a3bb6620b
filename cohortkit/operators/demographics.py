"""Step 3 of a cohort: birth dates and age on the index date.

A patient may have several yearly beneficiary rows that disagree on the birth
date. Under the 'any' rule a patient passes when any row qualifies; because
age only falls as the birth date moves later, that is the same as using the
patient's earliest parsed birth date, so beneficiaries reduce to one row per
patient before they meet the cohort. Under the 'latest' rule only the row with
the greatest FILE_YEAR counts, even when its birth date is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import age_days365, age_years, parse_ymd


def earliest_birth_dates(persons: DataFrame) -> DataFrame:
    """One row per beneficiary patient: patient_id, birth_date (earliest parsed, maybe null)."""
    return persons.groupBy(F.col("DESYNPUF_ID").alias("patient_id")).agg(
        F.min(parse_ymd("BENE_BIRTH_DT")).alias("birth_date")
    )


def latest_person_row(persons: DataFrame, order_col: str = "FILE_YEAR", extra: tuple[str, ...] = ()) -> DataFrame:
    """Each patient's row with the greatest order_col.

    Columns: patient_id, file_year (the order value), raw_birth_date,
    birth_date, plus extra columns of that row. Rows sharing patient and order
    value are copies, so taking the maximum of the whole row is deterministic.
    """
    latest = F.max(F.struct(F.col(order_col).alias("file_year"), F.col("BENE_BIRTH_DT").alias("raw_birth_date"), *extra))
    return (
        persons.groupBy(F.col("DESYNPUF_ID").alias("patient_id"))
        .agg(latest.alias("r"))
        .select("patient_id", "r.*")
        .withColumn("birth_date", parse_ymd("raw_birth_date"))
    )


def person_birth_summary(persons: DataFrame) -> DataFrame:
    """Both birth-date rules in one pass over the beneficiaries.

    Columns: patient_id, birth_date (earliest parsed over all rows) and
    latest_birth_date (the parse of the greatest-FILE_YEAR row, maybe null).
    """
    return (
        persons.groupBy(F.col("DESYNPUF_ID").alias("patient_id"))
        .agg(
            F.min(parse_ymd("BENE_BIRTH_DT")).alias("birth_date"),
            F.max(F.struct("FILE_YEAR", "BENE_BIRTH_DT")).alias("_latest"),
        )
        .select("patient_id", "birth_date", parse_ymd("_latest.BENE_BIRTH_DT").alias("latest_birth_date"))
    )


def birth_dates(persons: DataFrame, person_rule: str = "any") -> DataFrame:
    """patient_id, birth_date under the chosen rule ('any' or 'latest')."""
    if person_rule == "any":
        return earliest_birth_dates(persons)
    if person_rule == "latest":
        return latest_person_row(persons).select("patient_id", "birth_date")
    raise ValueError(f"unknown person_rule {person_rule!r}")


def age_on(index_date: Column, birth_date: Column, age_rule: str = "calendar") -> Column:
    if age_rule == "calendar":
        return age_years(index_date, birth_date)
    if age_rule == "days365":
        return age_days365(index_date, birth_date)
    raise ValueError(f"unknown age_rule {age_rule!r}")


def age_at_index(cohort: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per (cohort patient, distinct raw birth date text, null included).

    Columns: patient_id, index_date, raw_birth_date, birth_date, age_years,
    age_days365. Patients without a beneficiary row are absent.
    """
    raw = persons.select(
        F.col("DESYNPUF_ID").alias("patient_id"), F.col("BENE_BIRTH_DT").alias("raw_birth_date")
    ).distinct()
    return (
        cohort.select("patient_id", "index_date")
        .join(raw, "patient_id", "inner")
        .withColumn("birth_date", parse_ymd("raw_birth_date"))
        .withColumn("age_years", age_years("index_date", "birth_date"))
        .withColumn("age_days365", age_days365("index_date", "birth_date"))
    )


def age_cohort(
    cohort: DataFrame, persons: DataFrame, min_age: int, age_rule: str = "calendar", person_rule: str = "any"
) -> DataFrame:
    """Cohort patients aged min_age or more on the index date: patient_id, index_date."""
    births = birth_dates(persons, person_rule)
    return (
        cohort.select("patient_id", "index_date")
        .join(births, "patient_id", "inner")
        .where(age_on(F.col("index_date"), F.col("birth_date"), age_rule) >= min_age)
        .select("patient_id", "index_date")
    )


def beneficiary_birth_conflicts(persons: DataFrame) -> DataFrame:
    """Patients whose rows carry at least two distinct parsed birth dates.

    Columns: patient_id, earliest_birth_date, latest_birth_date,
    distinct_dates, file_years (sorted distinct FILE_YEAR values).
    """
    return (
        persons.withColumn("birth_date", parse_ymd("BENE_BIRTH_DT"))
        .groupBy(F.col("DESYNPUF_ID").alias("patient_id"))
        .agg(
            F.min("birth_date").alias("earliest_birth_date"),
            F.max("birth_date").alias("latest_birth_date"),
            F.count_distinct("birth_date").cast("int").alias("distinct_dates"),
            F.array_sort(F.collect_set("FILE_YEAR")).alias("file_years"),
        )
        .where(F.col("distinct_dates") >= 2)
    )
