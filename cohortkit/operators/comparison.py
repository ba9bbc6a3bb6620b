"""Comparison patients for exposed ones: matched pairs, and patients at risk on the same day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import parse_ymd, window_end
from cohortkit.operators.demographics import latest_person_row
from cohortkit.operators.running import row_numbers, running_totals, sorted_parts

CONTROLS = 4


def latest_sex(persons: DataFrame) -> DataFrame:
    """patient_id and sex_code, as written in the patient's latest beneficiary row."""
    return latest_person_row(persons, extra=("BENE_SEX_IDENT_CD",)).select("patient_id", F.col("BENE_SEX_IDENT_CD").alias("sex_code"))


def death_dates(persons: DataFrame) -> DataFrame:
    """patient_id and death_date, the earliest valid one over all beneficiary rows (maybe null)."""
    return persons.groupBy(F.col("DESYNPUF_ID").alias("patient_id")).agg(F.min(parse_ymd("BENE_DEATH_DT")).alias("death_date"))


def matched_pairs(flags: DataFrame, persons: DataFrame) -> DataFrame:
    """Each exposed patient with an unexposed one of the same sex and age, used once.

    flags is the patient table of the funnel. Within a sex and age, exposed and
    unexposed patients are numbered by patient_id, and equal numbers are a pair.
    One row per exposed patient: patient_id, index_date, sex_code, age_years,
    control_id, control_index_date. Both control columns are null when the
    unexposed run out, or when sex or age is unknown.
    """
    patients = flags.where("patient_id IS NOT NULL AND index_date IS NOT NULL").select("patient_id", "index_date", "age_years", "exposed")
    patients = patients.join(latest_sex(persons), "patient_id", "left")
    group = ["sex_code", "age_years"]
    numbered = row_numbers(patients, [*group, "exposed"], ["patient_id"])
    controls = numbered.where("NOT exposed").select(*group, "number", F.col("patient_id").alias("control_id"), F.col("index_date").alias("control_index_date"))
    pairs = numbered.where("exposed").join(controls, [*group, "number"], "left")
    return pairs.select("patient_id", "index_date", *group, "control_id", "control_index_date")


# Days are cut into slices of 1, 2, 4, ... 2 ** TOP days. Any span of days is made
# up of a few whole slices, and each day lies in one slice of each length.
TOP = 10


def slices_of_span(first: str, last: str) -> Column:
    """The fewest slices that make up the days from first to last, both included; none if last is earlier."""
    return F.expr(
        f"""flatten(transform(sequence(0, {TOP}), k -> CASE
              WHEN ceil({first} / pow(2, k)) >= floor(({last} + 1) / pow(2, k)) THEN array()
              WHEN k = {TOP} THEN transform(sequence(ceil({first} / pow(2, k)), floor(({last} + 1) / pow(2, k)) - 1), at -> struct(k AS length, at AS at))
              ELSE filter(array(
                if(ceil({first} / pow(2, k)) % 2 != 0, struct(k AS length, ceil({first} / pow(2, k)) AS at), NULL),
                if(floor(({last} + 1) / pow(2, k)) % 2 != 0, struct(k AS length, floor(({last} + 1) / pow(2, k)) - 1 AS at), NULL)), s -> s IS NOT NULL)
            END))"""
    )


def slices_of_day(day: str) -> Column:
    """The slice of each length that holds the day."""
    return F.expr(f"transform(sequence(0, {TOP}), k -> struct(k AS length, floor({day} / pow(2, k)) AS at))")


def next_in_order(rows: DataFrame, probes: DataFrame, groups: Sequence[str], count: int) -> DataFrame:
    """For each of probes (groups, key, case_id) the first count rows (groups, key, id) of its group with a key as large or larger.

    Columns: case_id, id and key of the row found, in the order of key and id. All
    rows are sorted once and looked up by their place, however large a group is.
    """
    both = rows.select(*groups, "key", F.lit(1).cast("long").alias("is_row"), "id")
    both = both.unionByName(probes.select(*groups, "key", F.lit(0).cast("long").alias("is_row"), F.col("case_id").alias("id")))
    order = ["key", "is_row", "id"]
    placed = running_totals(sorted_parts(both, [*groups, *order]), groups, order, {"place": F.col("is_row")})
    wanted = placed.where("is_row = 0").select(*groups, F.col("id").alias("case_id"), F.explode(F.expr(f"sequence(place + 1, place + {count})")).alias("place"))
    return wanted.join(placed.where("is_row = 1").select(*groups, "place", "id", "key"), [*groups, "place"]).select("case_id", "id", "key")


def at_risk_spans(patients: DataFrame, months: int) -> DataFrame:
    """patients with the days, counted from 1970, on which they are under observation, alive and without a fill: first_day to last_day."""
    end = F.least(window_end("index_date", months), "death_date", "first_fill_date")
    return patients.withColumn("first_day", F.unix_date("index_date") + 1).withColumn("last_day", F.unix_date(end) - 1)


def risk_set_controls(flags: DataFrame, persons: DataFrame, months: int, count: int = CONTROLS) -> DataFrame:
    """For each patient starting the drug, the patients most like them who are at risk on that day.

    flags is the patient table of the funnel. At risk are patients of the same sex
    who are alive, within their own follow-up window of months and still without a
    fill; later starters can be controls, and a patient can serve many cases. Those
    born closest to the case come first, ties by patient_id.

    Columns: patient_id, case_date, control_rank (from 1), control_id, days_apart
    and at_risk, how many were at risk. Cases with none are absent.

    A patient is at risk for a span of days, which is made up of a few slices of
    time. A case looks into the slices that hold its day, and in each only at the
    patients born next to it, so no case meets everyone at risk on its day.
    """
    patients = flags.where("patient_id IS NOT NULL AND index_date IS NOT NULL AND birth_date IS NOT NULL")
    patients = patients.join(latest_sex(persons), "patient_id").join(death_dates(persons), "patient_id")
    patients = patients.select(F.col("patient_id").alias("id"), "sex_code", "index_date", "first_fill_date", "death_date", F.unix_date("birth_date").alias("born"))
    slice_of = ["sex_code", "length", "at"]
    spans = at_risk_spans(patients, months).where("sex_code IS NOT NULL")
    spans = spans.select("id", "sex_code", "born", F.inline(slices_of_span("first_day", "last_day")))
    cases = patients.where("first_fill_date IS NOT NULL AND (death_date IS NULL OR death_date > first_fill_date)")
    cases = cases.withColumn("day", F.unix_date("first_fill_date"))
    looks = cases.select(F.col("id").alias("case_id"), "sex_code", "born", F.inline(slices_of_day("day")))
    # Born on the case's day or later, then earlier: the same search with turned signs.
    later = next_in_order(spans.withColumn("key", F.col("born")), looks.withColumn("key", F.col("born")), slice_of, count)
    earlier = next_in_order(spans.withColumn("key", -F.col("born")), looks.withColumn("key", 1 - F.col("born")), slice_of, count)
    found = later.unionByName(earlier.withColumn("key", -F.col("key"))).withColumnRenamed("id", "control_id")
    cases = cases.select(F.col("id").alias("patient_id"), "sex_code", "day", F.col("first_fill_date").alias("case_date"), "born")
    found = found.join(cases.withColumnRenamed("patient_id", "case_id"), "case_id")
    # At most count controls from either side for each slice length.
    near = F.struct(F.abs(F.col("key") - F.col("born")).alias("days_apart"), "control_id")
    best = found.groupBy(F.col("case_id").alias("patient_id"), "case_date", "sex_code", "day").agg(F.slice(F.array_sort(F.collect_list(near)), 1, count).alias("best"))
    days = cases.select("sex_code", "day").distinct()
    at_risk = days.select("*", F.inline(slices_of_day("day"))).join(spans.groupBy(*slice_of).agg(F.count("*").alias("n")), slice_of)
    at_risk = at_risk.groupBy("sex_code", "day").agg(F.sum("n").alias("at_risk"))
    out = best.join(at_risk, ["sex_code", "day"]).select("patient_id", "case_date", "at_risk", F.posexplode("best").alias("place", "control"))
    return out.select("patient_id", "case_date", (F.col("place") + 1).alias("control_rank"), "control.control_id", "control.days_apart", "at_risk")
