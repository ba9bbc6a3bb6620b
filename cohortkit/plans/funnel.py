"""The attrition funnel: diagnosis, then drug exposure, then age.

Everything is keyed on patient_id. The claims reduce to one index row per
patient, the fills to the earliest in-window fill per patient, and the
beneficiaries to one birth date per patient; the three meet in left joins that
reuse the hash partitioning of the aggregates, and one final aggregate counts
all three steps. The whole report is a single plan with one scan per input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import age_years, window_end
from cohortkit.operators.demographics import age_on, birth_dates
from cohortkit.operators.diagnoses import index_dates, index_dates_by_year
from cohortkit.operators.exposure import (
    code_list,
    drug_fills,
    fill_days,
    in_window,
    list_fills,
    with_first_fill,
)
from cohortkit.params import StudyParams
from cohortkit.session import new_run_dir
from cohortkit.sources import ClaimInputs, load_inputs

STEPS = "stack(3, 1, 'diagnosis', _n1, 2, 'exposure', _n2, 3, 'age', _n3) AS (step, criterion, patients)"


def aged_flag(exposed: Column, index_date: Column, birth_date: Column, params: StudyParams) -> Column:
    """Exposed and old enough under the study's age rule; false when age is unknown."""
    old_enough = age_on(index_date, birth_date, params.age_rule) >= params.min_age
    return exposed & F.coalesce(old_enough, F.lit(False))


def flags_from_index(idx: DataFrame, inputs: ClaimInputs, params: StudyParams) -> DataFrame:
    """Attach first in-window fill, birth date, age and step flags to index rows.

    idx has patient_id, index_date and possibly more key columns, kept as is.
    """
    fills = drug_fills(inputs.drugs, code_list(inputs.ndc, params.drug_list))
    births = birth_dates(inputs.persons, params.person_rule)
    return flags_from_parts(idx, fills, births, params)


def flags_from_parts(idx: DataFrame, fills: DataFrame, births: DataFrame, params: StudyParams) -> DataFrame:
    """flags_from_index over given fills (patient_id, fill_date) and births (patient_id, birth_date)."""
    keys = [c for c in idx.columns if c not in ("patient_id", "index_date")]
    joined = with_first_fill(idx, fills, params.window_months).join(births, "patient_id", "left")
    exposed = F.col("first_fill_date").isNotNull()
    return joined.select(
        *keys,
        "patient_id",
        "index_date",
        "first_fill_date",
        exposed.alias("exposed"),
        "birth_date",
        age_years("index_date", "birth_date").alias("age_years"),
        aged_flag(exposed, F.col("index_date"), F.col("birth_date"), params).alias("aged"),
    )


def patient_flags(inputs: ClaimInputs, params: StudyParams = StudyParams()) -> DataFrame:
    """One row per step-1 patient with the facts behind every step.

    Columns: patient_id, index_date, first_fill_date, exposed, birth_date,
    age_years, aged. birth_date follows params.person_rule; age_years is the
    calendar age; aged follows params.age_rule.
    """
    idx = index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    return flags_from_index(idx, inputs, params)


def attrition(flags: DataFrame, *by: str, groups: DataFrame | None = None) -> DataFrame:
    """Count patients remaining after each step: (*by, step, criterion, patients).

    flags needs one row per patient with boolean exposed and aged columns.
    When groups (one row per wanted value of by) is given, groups without any
    patient still get their three rows, with zeros.
    """
    counts = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n1"),
        F.count_if("exposed").alias("_n2"),
        F.count_if("aged").alias("_n3"),
    )
    if groups is not None:
        counts = groups.join(counts, list(by), "left").fillna(0, subset=["_n1", "_n2", "_n3"])
    return counts.select(*by, F.expr(STEPS))


def attrition_funnel(inputs: ClaimInputs, params: StudyParams = StudyParams()) -> DataFrame:
    """The three-row report: step, criterion, patients."""
    return attrition(patient_flags(inputs, params))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet at path and return a DataFrame over what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Jobs over a folder of input tables ------------------------------------------------


def attrition_funnel_job(spark: SparkSession, data_dir: str, params: StudyParams = StudyParams()) -> DataFrame:
    """Run the study funnel and write the report as a table in the shared folder."""
    report = attrition_funnel(load_inputs(spark, data_dir), params)
    return write_table(report, new_run_dir(spark, "attrition_funnel"))


def attrition_funnel_days365_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with age as whole days over 365."""
    return attrition_funnel(load_inputs(spark, data_dir), StudyParams(age_rule="days365"))


def attrition_funnel_latest_row_days365_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with age as days over 365 and only the latest beneficiary row deciding."""
    params = StudyParams(age_rule="days365", person_rule="latest")
    return attrition_funnel(load_inputs(spark, data_dir), params)


def attrition_funnel_all_carrier_slots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with all 21 carrier diagnosis columns read."""
    return attrition_funnel(load_inputs(spark, data_dir), StudyParams(all_carrier_slots=True))


def cohort_patient_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient-level cohort table, written so reports can reuse it without rescanning claims."""
    flags = patient_flags(load_inputs(spark, data_dir))
    return write_table(flags, new_run_dir(spark, "cohort_patient_flags"))


STUDY_YEARS = (2008, 2009, 2010)


def funnel_by_study_year(inputs: ClaimInputs, years=STUDY_YEARS, params: StudyParams = StudyParams()) -> DataFrame:
    """The funnel for several study years in one job: study_year, step, criterion, patients."""
    idx = index_dates_by_year(inputs.claims(params.all_carrier_slots), params.code_prefix, years)
    flags = flags_from_index(idx, inputs, params)
    spark = inputs.ndc.sparkSession
    wanted = spark.createDataFrame([(int(y),) for y in years], "study_year int")
    return attrition(flags, "study_year", groups=wanted)


def attrition_by_index_month(inputs: ClaimInputs, params: StudyParams = StudyParams()) -> DataFrame:
    """Funnel counts by the 'yyyy-MM' month of each patient's index date (null month kept)."""
    flags = patient_flags(inputs, params).withColumn("index_month", F.date_format("index_date", "yyyy-MM"))
    return attrition(flags, "index_month")


def list_names(ndc: DataFrame) -> DataFrame:
    return ndc.select("list_name").distinct()


def lists_in_window(idx: DataFrame, days: DataFrame, months: int) -> DataFrame:
    """Every index row plus lists: the drug lists with a fill day in the patient's window.

    days has list_name, patient_id, fill_date. The array holds at most one
    entry per drug list, so it stays small however many fills a patient has.
    """
    f, i = days.alias("f"), idx.alias("i")
    return (
        i.join(f, in_window(i, f, months), "left")
        .groupBy(*[F.col(f"i.{c}").alias(c) for c in idx.columns])
        .agg(F.collect_set("f.list_name").alias("lists"))
    )


def list_fill_days(inputs: ClaimInputs) -> DataFrame:
    """Distinct (list_name, patient_id, fill_date) over the fills of every list."""
    return fill_days(list_fills(inputs.drugs, inputs.ndc), "list_name")


def attrition_by_drug_list(inputs: ClaimInputs, params: StudyParams = StudyParams()) -> DataFrame:
    """The funnel once per drug list of the code-list table: list_name, step, criterion, patients.

    One per-patient table carries the set of lists filled in the window and
    the age flag. Each patient emits one row per list in its set plus one row
    with a null list, so a single aggregate yields steps 2 and 3 per list and,
    in the null group, step 1. A window over that aggregate, which holds one
    row per drug list, copies step 1 to every list.
    """
    idx = index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    births = birth_dates(inputs.persons, params.person_rule)
    patients = lists_in_window(idx, list_fill_days(inputs), params.window_months).join(births, "patient_id", "left")
    aged = aged_flag(F.lit(True), F.col("index_date"), F.col("birth_date"), params)
    with_total = F.concat(F.array(F.lit(None).cast("string")), F.col("lists"))
    counts = (
        patients.select(F.explode(with_total).alias("list_name"), aged.alias("_aged"))
        .groupBy("list_name")
        .agg(F.count(F.lit(1)).alias("_n2"), F.count_if("_aged").alias("_n3"))
    )
    everyone = F.max(F.when(F.col("list_name").isNull(), F.col("_n2"))).over(Window.partitionBy())
    return (
        list_names(inputs.ndc)
        .join(counts, "list_name", "full")
        .withColumn("_n1", F.coalesce(everyone, F.lit(0)))
        .where(F.col("list_name").isNotNull())
        .fillna(0, subset=["_n2", "_n3"])
        .select("list_name", F.expr(STEPS))
    )


def cohort_comedication(inputs: ClaimInputs, params: StudyParams = StudyParams()) -> DataFrame:
    """For the final cohort, patients filling each drug list in their window: list_name, patients.

    The final cohort's window is the exposure window, so one per-patient set
    of lists filled in the window decides both: a patient is in the cohort
    when the set holds the study list and the age test passes, and then
    counts once for every list in the set.
    """
    idx = index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    births = birth_dates(inputs.persons, params.person_rule)
    patients = lists_in_window(idx, list_fill_days(inputs), params.window_months).join(births, "patient_id", "left")
    exposed = F.array_contains("lists", params.drug_list)
    final = patients.where(aged_flag(exposed, F.col("index_date"), F.col("birth_date"), params))
    counts = (
        final.select(F.explode("lists").alias("list_name"))
        .groupBy("list_name")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    return list_names(inputs.ndc).join(counts, "list_name", "left").fillna(0, subset=["patients"])


WINDOW_LENGTHS = (3, 6, 12, 24)


def exposure_by_window_months(
    inputs: ClaimInputs, lengths=WINDOW_LENGTHS, params: StudyParams = StudyParams()
) -> DataFrame:
    """Exposed cohort size for several window lengths: window_months, patients.

    One join with the longest window finds each patient's first fill after the
    index date; a shorter window holds a fill exactly when it holds that one.
    """
    idx = index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    fills = drug_fills(inputs.drugs, code_list(inputs.ndc, params.drug_list))
    first = with_first_fill(idx, fills, max(lengths)).where(F.col("first_fill_date").isNotNull())
    counts = first.agg(
        *[F.count_if(F.col("first_fill_date") < window_end("index_date", m)).alias(f"_m{m}") for m in lengths]
    )
    pairs = ", ".join(f"{int(m)}, _m{m}" for m in lengths)
    return counts.select(F.expr(f"stack({len(lengths)}, {pairs}) AS (window_months, patients)"))


def funnel_by_study_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel for study years 2008, 2009 and 2010."""
    return funnel_by_study_year(load_inputs(spark, data_dir))


def attrition_by_index_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts by month of the index date."""
    return attrition_by_index_month(load_inputs(spark, data_dir))


def attrition_by_drug_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel for every drug list."""
    return attrition_by_drug_list(load_inputs(spark, data_dir))


def cohort_comedication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other listed drugs filled by the final cohort in the window."""
    return cohort_comedication(load_inputs(spark, data_dir))


def exposure_by_window_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed cohort size for 3, 6, 12 and 24 month windows."""
    return exposure_by_window_months(load_inputs(spark, data_dir))
