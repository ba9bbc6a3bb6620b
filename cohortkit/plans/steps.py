"""Each step of the study as its own query over a folder of input tables.

These expose the intermediate tables of the funnel (events, cohorts, windows,
ages) so that analysts can inspect who entered or left the cohort and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import demographics, diagnoses, exposure, followup
from cohortkit.params import StudyParams
from cohortkit.sources import load_inputs

DEFAULT = StudyParams()


def _indexed(spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT):
    inputs = load_inputs(spark, data_dir)
    sources = inputs.claims(params.all_carrier_slots)
    return inputs, diagnoses.index_dates(sources, params.code_prefix, params.study_year)


def _fills(inputs, params: StudyParams = DEFAULT) -> DataFrame:
    return exposure.drug_fills(inputs.drugs, exposure.code_list(inputs.ndc, params.drug_list))


def _exposed(spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT):
    inputs, idx = _indexed(spark, data_dir, params)
    return inputs, exposure.exposed_cohort(idx, _fills(inputs, params), params.window_months)


def diagnosis_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study-year diagnosis: one row per claim row and matching slot."""
    inputs = load_inputs(spark, data_dir)
    return diagnoses.diagnosis_events(inputs.claims(), DEFAULT.code_prefix, DEFAULT.study_year)


def diagnosis_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct diagnosed patients (step 1)."""
    inputs = load_inputs(spark, data_dir)
    return diagnoses.diagnosis_cohort(inputs.claims(), DEFAULT.code_prefix, DEFAULT.study_year)


def index_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosed patient's index date."""
    return _indexed(spark, data_dir)[1]


def code_list_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact code texts of the study drug list."""
    return exposure.code_list(load_inputs(spark, data_dir).ndc, DEFAULT.drug_list)


def drug_fills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fills of the study drug list, any date, duplicates kept."""
    return _fills(load_inputs(spark, data_dir))


def followup_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indexed patient's open follow-up window."""
    return exposure.followup_window(_indexed(spark, data_dir)[1], DEFAULT.window_months)


def exposure_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study-drug fill inside a diagnosed patient's window."""
    inputs, idx = _indexed(spark, data_dir)
    return exposure.exposure_events(idx, _fills(inputs), DEFAULT.window_months)


def exposed_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosed patients with a fill in the window (step 2)."""
    return _exposed(spark, data_dir)[1]


def age_at_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth dates and both ages on the index date for exposed patients."""
    inputs, exposed = _exposed(spark, data_dir)
    return demographics.age_at_index(exposed, inputs.persons)


def age_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed patients old enough on the index date (step 3)."""
    inputs, exposed = _exposed(spark, data_dir)
    return demographics.age_cohort(exposed, inputs.persons, DEFAULT.min_age)


def latest_person_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest yearly beneficiary row."""
    return demographics.latest_person_row(load_inputs(spark, data_dir).persons)


def beneficiary_birth_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose yearly rows disagree on the birth date."""
    return demographics.beneficiary_birth_conflicts(load_inputs(spark, data_dir).persons)


def exposure_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposed patient: first and last in-window fill, days to first, distinct fills and codes."""
    inputs, idx = _indexed(spark, data_dir)
    events = exposure.exposure_events(idx, _fills(inputs), DEFAULT.window_months)
    return events.groupBy("patient_id", "index_date").agg(
        F.min("fill_date").alias("first_fill_date"),
        F.max("fill_date").alias("last_fill_date"),
        F.datediff(F.min("fill_date"), F.col("index_date")).alias("days_to_first_fill"),
        F.count_distinct("PDE_ID").alias("fills_in_window"),
        F.count_distinct("code").alias("distinct_codes"),
    )


def drug_supply_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adherence: on how many days of the window each exposed patient had supply at hand."""
    inputs, exposed = _exposed(spark, data_dir)
    codes = exposure.code_list(inputs.ndc, DEFAULT.drug_list)
    return followup.supply_coverage(exposed, inputs.drugs, codes, DEFAULT.window_months)


def cohort_death_censoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed patients whose window is cut short by death."""
    inputs, exposed = _exposed(spark, data_dir)
    return followup.deaths_in_window(exposed, inputs.persons, DEFAULT.window_months)
