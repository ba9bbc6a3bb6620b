"""Descriptive reports around the cohort: where diagnoses come from, how codes
and slots contribute, and how exposed patients fall out at the age step.

Every report is one plan over the input tables; per-patient facts are reduced
with map-side partial aggregation before any shuffle on patient_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import age_days365, age_years, parse_ymd
from cohortkit.functions.codes import any_slot_startswith
from cohortkit.operators import demographics, diagnoses, exposure, skew
from cohortkit.operators.diagnoses import union_all
from cohortkit.params import StudyParams
from cohortkit.sources import ClaimInputs, load_inputs

DEFAULT = StudyParams()


def rows_and_patients(df: DataFrame, keys: list[str], null_is_patient: bool = False) -> DataFrame:
    """Per group of keys: rows (duplicates counted) and distinct patient_id values.

    Two plain aggregates instead of a distinct aggregate: first rows per
    (keys, patient), combined on the map side, then per keys the sum of those
    counts and the number of patients. A null patient_id counts as a patient
    only when null_is_patient is set.
    """
    per_patient = df.groupBy(*keys, "patient_id").agg(F.count(F.lit(1)).alias("_rows"))
    patients = F.count(F.lit(1)) if null_is_patient else F.count("patient_id")
    return per_patient.groupBy(*keys).agg(F.sum("_rows").alias("rows"), patients.alias("patients"))


# Diagnosis-side reports -----------------------------------------------------


def diagnosis_source_overlap(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """How many diagnosed patients have qualifying claims in each combination of sources."""
    q = diagnoses.qualifying_claims(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    per_patient = q.groupBy("patient_id").agg(
        *[F.max(F.col("source") == s).alias(s) for s in sorted(presets.SOURCES)]
    )
    sources = F.concat_ws("+", *[F.when(F.col(s), F.lit(s)) for s in sorted(presets.SOURCES)])
    return per_patient.groupBy(sources.alias("sources")).agg(F.count(F.lit(1)).alias("patients"))


def diabetes_code_prevalence(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Per matching code text: events, distinct patients (null id counts once), first event date."""
    ev = diagnoses.diagnosis_events(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    per_patient = ev.groupBy("code", "patient_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("event_date").alias("_first")
    )
    return per_patient.groupBy("code").agg(
        F.sum("_rows").alias("events"),
        F.count(F.lit(1)).alias("patients"),
        F.min("_first").alias("first_event_date"),
    )


def claim_codes(inputs: ClaimInputs, length: int) -> DataFrame:
    """One row per (claim row, distinct diagnosis text cut to length among all its slots).

    Columns: claim_date, patient_id, code. Claim rows whose CLM_FROM_DT does not
    parse are left out. All 43 slots are read.
    """
    frames = []
    for s in inputs.claims(all_carrier_slots=True):
        codes = F.array(*[F.substring(c, 1, length) for c in s.slots])
        frames.append(
            s.df.withColumn("_d", parse_ymd("CLM_FROM_DT"))
            .where(F.col("_d").isNotNull())
            .select(
                F.col("_d").alias("claim_date"),
                F.col("DESYNPUF_ID").alias("patient_id"),
                F.explode(F.array_distinct(F.filter(codes, lambda c: c.isNotNull()))).alias("code"),
            )
        )
    return union_all(frames)


def claim_categories(inputs: ClaimInputs) -> DataFrame:
    """One row per (claim row, distinct three-character category among all its slots): claim_year, category, patient_id."""
    return claim_codes(inputs, 3).select(F.year("claim_date").alias("claim_year"), F.col("code").alias("category"), "patient_id")


def diagnosis_category_prevalence(inputs: ClaimInputs) -> DataFrame:
    """Claim rows and distinct non-null patients per (claim_year, three-character category)."""
    counts = rows_and_patients(claim_categories(inputs), ["claim_year", "category"])
    return counts.select("claim_year", "category", F.col("rows").alias("claims"), "patients")


def slot_catalog(spark: SparkSession) -> DataFrame:
    """All 43 (source, slot) pairs, and whether the study reads each one."""
    tables = [
        ("inpatient", presets.HOSPITAL_SLOTS, presets.HOSPITAL_SLOTS),
        ("outpatient", presets.HOSPITAL_SLOTS, presets.HOSPITAL_SLOTS),
        ("carrier", presets.CARRIER_SLOTS_ALL, presets.CARRIER_SLOTS_STUDY),
    ]
    rows = [(source, slot, slot in read) for source, slots, read in tables for slot in slots]
    return spark.createDataFrame(rows, "source string, slot string, read boolean")


def slot_match_counts(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Per (source, slot) over all 43 slots: read flag, matching claim rows and distinct patients."""
    ev = diagnoses.diagnosis_events(inputs.claims(all_carrier_slots=True), params.code_prefix, params.study_year)
    counts = rows_and_patients(ev, ["source", "slot"]).withColumnRenamed("rows", "events")
    return (
        slot_catalog(inputs.ndc.sparkSession)
        .join(counts, ["source", "slot"], "left")
        .fillna(0, subset=["events", "patients"])
        .select("source", "slot", "read", "events", "patients")
    )


def omitted_slot_patients(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Patients who enter, or get an earlier index date, when the unread carrier slot is read.

    One pass over the claims computes both index dates per patient.
    """
    frames = []
    study = {s.name: s.slots for s in inputs.claims(False)}
    for s in inputs.claims(True):
        frames.append(
            s.df.where(diagnoses.claim_filter(s, params.code_prefix, params.study_year)).select(
                F.col("DESYNPUF_ID").alias("patient_id"),
                parse_ymd("CLM_FROM_DT").alias("event_date"),
                F.coalesce(any_slot_startswith(study[s.name], params.code_prefix), F.lit(False)).alias("in_study"),
            )
        )
    per_patient = union_all(frames).groupBy("patient_id").agg(
        F.max("in_study").alias("in_study"),
        F.min(F.when(F.col("in_study"), F.col("event_date"))).alias("index_date"),
        F.min("event_date").alias("index_date_all_slots"),
    )
    effect = F.when(~F.col("in_study"), F.lit("enters")).when(
        ~F.col("index_date").eqNullSafe(F.col("index_date_all_slots")), F.lit("earlier_index")
    )
    return (
        per_patient.withColumn("effect", effect)
        .where(F.col("effect").isNotNull())
        .select(
            "patient_id",
            "effect",
            F.when(F.col("in_study"), F.col("index_date")).alias("index_date"),
            "index_date_all_slots",
        )
    )


def index_claim_details(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """The claims and slots dated on each patient's index date (distinct rows).

    The distinct diagnosis events, a small filtered part of the claims, are
    checkpointed to the shared checkpoint folder so that both the per-patient
    minimum and the join back read them without rescanning the claim tables.
    The join is on (patient_id, date) and a salt hashed from each event, so
    even one patient-day holding a large share of the events spreads over
    many tasks.
    """
    sources = inputs.claims(params.all_carrier_slots)
    events = (
        diagnoses.diagnosis_events(sources, params.code_prefix, params.study_year, extra=("CLM_ID",))
        .select("patient_id", "event_date", "source", "CLM_ID", "slot", "code")
        .distinct()
        .checkpoint()
    )
    idx = (
        events.groupBy("patient_id")
        .agg(F.min("event_date").alias("index_date"))
        .where(F.col("index_date").isNotNull())
    )
    e = skew.salt_rows(events, ["source", "CLM_ID", "slot", "code"]).alias("e")
    i = skew.repeat_per_salt(idx).alias("i")
    cond = (
        F.col("i.patient_id").eqNullSafe(F.col("e.patient_id"))
        & (F.col("i.index_date") == F.col("e.event_date"))
        & skew.same_salt("i", "e")
    )
    return i.join(e, cond, "inner").select(
        F.col("i.patient_id").alias("patient_id"), "i.index_date", "e.source", "e.CLM_ID", "e.slot", "e.code"
    )


CONDITIONS = (
    ("diabetes", "250"),
    ("hypertension", "401"),
    ("hyperlipidemia", "272"),
    ("heart_failure", "428"),
    ("kidney_disease", "585"),
)


def multi_condition_index_dates(inputs: ClaimInputs, conditions=CONDITIONS, params: StudyParams = DEFAULT) -> DataFrame:
    """Index dates for several conditions at once: condition, patient_id, index_date."""
    return diagnoses.condition_index_dates(inputs.claims(params.all_carrier_slots), conditions, params.study_year)


# Age-step reports -----------------------------------------------------------


def _exposed(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    idx = diagnoses.index_dates(inputs.claims(params.all_carrier_slots), params.code_prefix, params.study_year)
    fills = exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, params.drug_list))
    return exposure.exposed_cohort(idx, fills, params.window_months)


def _person_summary(persons: DataFrame) -> DataFrame:
    """patient_id, has_row, birth_date (earliest parsed) for every beneficiary patient."""
    return demographics.earliest_birth_dates(persons).withColumn("has_row", F.lit(True))


def exposed_ages(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Exposed patients with has_row, earliest birth_date and the largest calendar age."""
    return (
        _exposed(inputs, params)
        .join(_person_summary(inputs.persons), "patient_id", "left")
        .withColumn("max_age_years", age_years("index_date", "birth_date"))
    )


def age_step_dropouts(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Exposed patients failing the age step, with the reason."""
    ages = exposed_ages(inputs, params)
    reason = (
        F.when(F.col("has_row").isNull(), F.lit("no_beneficiary"))
        .when(F.col("birth_date").isNull(), F.lit("no_birth_date"))
        .otherwise(F.lit("under_age"))
    )
    return (
        ages.where(~F.coalesce(F.col("max_age_years") >= params.min_age, F.lit(False)))
        .withColumn("reason", reason)
        .select(
            "patient_id",
            "index_date",
            "reason",
            F.when(reason == "under_age", F.col("max_age_years")).alias("max_age_years"),
        )
    )


AGE_THRESHOLDS = (18, 45, 65, 75, 85)


def age_threshold_counts(inputs: ClaimInputs, thresholds=AGE_THRESHOLDS, params: StudyParams = DEFAULT) -> DataFrame:
    """Exposed patients passing the age step for several minimum ages: min_age, patients."""
    counts = exposed_ages(inputs, params).agg(
        *[F.count_if(F.col("max_age_years") >= a).alias(f"_a{a}") for a in thresholds]
    )
    pairs = ", ".join(f"{int(a)}, _a{a}" for a in thresholds)
    return counts.select(F.expr(f"stack({len(thresholds)}, {pairs}) AS (min_age, patients)"))


def age_histogram_at_index(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Exposed patients by calendar age on the index date (null when unknown)."""
    return (
        exposed_ages(inputs, params)
        .groupBy(F.col("max_age_years").alias("age_years"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def age_cohort_demographics(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """The final cohort by sex and race code of each patient's latest beneficiary row."""
    final = demographics.age_cohort(_exposed(inputs, params), inputs.persons, params.min_age)
    latest = demographics.latest_person_row(
        inputs.persons, extra=(F.col("BENE_SEX_IDENT_CD").alias("sex_code"), F.col("BENE_RACE_CD").alias("race_code"))
    )
    return (
        final.join(latest, "patient_id", "inner")
        .groupBy("sex_code", "race_code")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def rule_difference_patients(inputs: ClaimInputs, params: StudyParams = DEFAULT) -> DataFrame:
    """Exposed patients whose age-step outcome differs between the two rule sets."""
    births = demographics.person_birth_summary(inputs.persons)
    both = _exposed(inputs, params).join(births, "patient_id", "left")
    default = F.coalesce(age_years("index_date", "birth_date") >= params.min_age, F.lit(False))
    latest_days = F.coalesce(age_days365("index_date", "latest_birth_date") >= params.min_age, F.lit(False))
    return (
        both.select("patient_id", "index_date", default.alias("passes_default"), latest_days.alias("passes_latest_days365"))
        .where(F.col("passes_default") != F.col("passes_latest_days365"))
    )


# Jobs -----------------------------------------------------------------------


def _over_folder(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(load_inputs(spark, data_dir))

    run.__name__ = f"{report.__name__}_job"
    run.__doc__ = report.__doc__
    return run


diagnosis_source_overlap_job = _over_folder(diagnosis_source_overlap)
diabetes_code_prevalence_job = _over_folder(diabetes_code_prevalence)
diagnosis_category_prevalence_job = _over_folder(diagnosis_category_prevalence)
slot_match_counts_job = _over_folder(slot_match_counts)
omitted_slot_patients_job = _over_folder(omitted_slot_patients)
index_claim_details_job = _over_folder(index_claim_details)
multi_condition_index_dates_job = _over_folder(multi_condition_index_dates)
age_step_dropouts_job = _over_folder(age_step_dropouts)
age_threshold_counts_job = _over_folder(age_threshold_counts)
age_histogram_at_index_job = _over_folder(age_histogram_at_index)
age_cohort_demographics_job = _over_folder(age_cohort_demographics)
rule_difference_patients_job = _over_folder(rule_difference_patients)
