"""What happened during each patient's follow-up window: drug supply, deaths, first fills and costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import parse_ymd, window_end
from cohortkit.operators import skew
from cohortkit.operators.comparison import death_dates
from cohortkit.operators.diagnoses import union_all
from cohortkit.operators.exposure import followup_window
from cohortkit.operators.quality import earliest_copy


def supply_coverage(exposed: DataFrame, drugs: DataFrame, codes: DataFrame, months: int) -> DataFrame:
    """Share of each patient's window days with supply of a listed drug at hand.

    Columns: patient_id, index_date, covered_days, coverage. A fill covers its
    days of supply from the fill date on, cut to the window; supply from before
    the window counts where it reaches into it. A day counts once, however many
    fills cover it. Spans that begin on the same window day are reduced to the
    longest first, so no patient has more spans than the window has days.
    """
    supply = drugs.join(codes.select(F.col("code").alias("PROD_SRVC_ID")), "PROD_SRVC_ID", "left_semi").select(
        F.col("DESYNPUF_ID").alias("patient_id"), parse_ymd("SRVC_DT").alias("fill_date"), "DAYS_SUPLY_NUM"
    )
    supply = supply.where("DAYS_SUPLY_NUM > 0").groupBy("patient_id", "fill_date").agg(F.max("DAYS_SUPLY_NUM").alias("days"))
    windows = followup_window(exposed, months).withColumn("first_day", F.date_add("index_date", 1))
    spans = (
        windows.join(supply, "patient_id")
        .withColumn("start", F.greatest("first_day", "fill_date"))
        .withColumn("stop", F.least("window_end", F.date_add("fill_date", F.col("days"))))
        .where("fill_date IS NOT NULL AND start < stop")
        .groupBy("patient_id", "start")
        .agg(F.max("stop").alias("stop"))
    )
    earlier = Window.partitionBy("patient_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new_days = F.greatest(F.datediff("stop", F.greatest("start", F.max("stop").over(earlier))), F.lit(0))
    covered = spans.select("patient_id", new_days.alias("days")).groupBy("patient_id").agg(F.sum("days").alias("days"))
    return (
        windows.join(covered, "patient_id", "left")
        .withColumn("covered_days", F.coalesce("days", F.lit(0)).cast("int"))
        .select("patient_id", "index_date", "covered_days", (F.col("covered_days") / F.datediff("window_end", "first_day")).alias("coverage"))
    )


def deaths_in_window(exposed: DataFrame, persons: DataFrame, months: int) -> DataFrame:
    """Patients who die inside their window, which cuts their follow-up short.

    Columns: patient_id, index_date, window_end, death_date, days_observed. The
    earliest valid death date over a patient's beneficiary rows counts; a death
    on either end of the window is outside.
    """
    return (
        followup_window(exposed, months)
        .join(death_dates(persons), "patient_id")
        .where("death_date > index_date AND death_date < window_end")
        .withColumn("days_observed", F.datediff("death_date", "index_date"))
    )


def first_fill_curve(flags: DataFrame, persons: DataFrame, months: int) -> DataFrame:
    """How soon patients start the drug, allowing for deaths: a Kaplan-Meier estimate by day after the index date.

    flags is the patient table of the funnel. A patient leaves with the first fill,
    with death (after the index date) or at the end of the window, whichever comes
    first; a fill on the day of death is still a start. One row per day with a
    start: day, at_risk (patients leaving on that day or later), starts and
    share_without_fill.

    Patients are first counted by day, so what is summed in order is one row for
    each day of the window.
    """
    patients = flags.where("patient_id IS NOT NULL AND index_date IS NOT NULL").join(death_dates(persons), "patient_id", "left")
    death = F.when(F.col("death_date") > F.col("index_date"), F.col("death_date"))
    left = F.least("first_fill_date", death, window_end("index_date", months))
    starts = F.coalesce(F.col("first_fill_date") == left, F.lit(False))
    by_day = patients.groupBy(F.datediff(left, "index_date").alias("day")).agg(F.count("*").alias("leaving"), F.count_if(starts).alias("starts"))
    by_day = by_day.withColumn("at_risk", F.sum("leaving").over(Window.orderBy(F.desc("day"))))
    share = F.product(1 - F.col("starts") / F.col("at_risk")).over(Window.orderBy("day"))
    return by_day.where("starts > 0").select("day", "at_risk", "starts", share.alias("share_without_fill"))


def _first_copies(rows: DataFrame, keys: list[str], date: str, amount: str, cohort: DataFrame) -> DataFrame:
    """patient_id, day and amount of each claim's first arrival, for claims of which some copy lies in the cohort's follow-up.

    Only these claims are gathered with all their copies; the others can't count,
    whichever of their copies came first.
    """
    rows = rows.select(F.col("DESYNPUF_ID").alias("patient_id"), parse_ymd(date).alias("day"), F.col(amount).alias("amount"), *keys, "LOAD_TS")
    touching = _in_followup(rows, cohort, keys).select(*keys).distinct()
    copies = rows.join(touching, keys, "left_semi").groupBy(*keys).agg(earliest_copy("LOAD_TS", ["patient_id", "day", "amount"]).alias("first"))
    return copies.select("first.patient_id", "first.day", "first.amount")


def _in_followup(rows: DataFrame, cohort: DataFrame, spread_by: list[str]) -> DataFrame:
    """rows (patient_id, day, ...) with a day inside the window of their patient in cohort. A very active patient is spread over tasks."""
    r, c = skew.salt_rows(rows, spread_by).alias("r"), skew.repeat_per_salt(cohort).alias("c")
    inside = (F.col("r.patient_id") == F.col("c.patient_id")) & (F.col("r.day") > F.col("c.index_date")) & (F.col("r.day") < F.col("c.window_end"))
    return r.join(c, inside & skew.same_salt("r", "c"), "left_semi").drop(skew.SALT)


COSTS = {"inpatient_paid": "CLM_PMT_AMT", "outpatient_paid": "CLM_PMT_AMT", "carrier_paid": "LINE_NCH_PMT_AMT", "drug_cost": "TOT_RX_CST_AMT"}


def followup_costs(cohort: DataFrame, inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame, drugs: DataFrame, months: int) -> DataFrame:
    """What each patient's care cost inside the follow-up window, for all diagnoses and drugs.

    Columns: patient_id, index_date, inpatient_paid, outpatient_paid, carrier_paid,
    drug_cost and total_cost; 0 where nothing falls inside. A claim segment or fill
    that was sent again counts once, with patient, date and amount as they first
    arrived. Sums are rounded to six decimals, so they don't depend on the order of
    the rows.
    """
    windows = followup_window(cohort, months)
    segment, tables = ["CLM_ID", "SEGMENT"], (inpatient, outpatient, carrier, drugs)
    keys = (segment, segment, ["CLM_ID"], ["PDE_ID"])
    dates = ("CLM_FROM_DT", "CLM_FROM_DT", "CLM_FROM_DT", "SRVC_DT")
    paid = union_all(
        _first_copies(table, key, date, amount, windows).withColumn("kind", F.lit(kind)) for table, key, date, (kind, amount) in zip(tables, keys, dates, COSTS.items())
    )
    paid = _in_followup(paid, windows, ["day", "amount", "kind"]).groupBy("patient_id").agg(*[F.round(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), 6).alias(kind) for kind in COSTS])
    out = cohort.select("patient_id", "index_date").join(paid, "patient_id", "left").fillna(0.0, list(COSTS))
    return out.withColumn("total_cost", F.round(sum((F.col(kind) for kind in COSTS), F.lit(0.0)), 6))


def hospital_stays(inpatient: DataFrame, within: int = 30) -> DataFrame:
    """Hospital stays put together from claims, and whether another one followed within so many days.

    Columns: patient_id, admitted, discharged, claims (distinct claim ids),
    next_admitted and readmitted. Claims of a patient that share a day are one stay,
    so a transfer on the day of discharge continues it; an admission on the next day
    is a new one. Claims without patient or with dates that can't be are left out.
    A patient's claims are first reduced to one span for each first day.
    """
    rows = inpatient.select(F.col("DESYNPUF_ID").alias("patient_id"), "CLM_ID", parse_ymd("CLM_FROM_DT").alias("start"), parse_ymd("CLM_THRU_DT").alias("stop"))
    rows = rows.where("patient_id IS NOT NULL AND start <= stop")
    spans = rows.groupBy("patient_id", "start").agg(F.max("stop").alias("stop"))
    in_order = Window.partitionBy("patient_id").orderBy("start")
    new = F.col("start") > F.coalesce(F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit("0001-01-01").cast("date"))
    spans = spans.withColumn("new", new).withColumn("stay", F.sum(F.col("new").cast("int")).over(in_order))
    claims = rows.join(spans.select("patient_id", "start", "stay"), ["patient_id", "start"]).groupBy("patient_id", "stay").agg(F.count_distinct("CLM_ID").alias("claims"))
    stays = spans.groupBy("patient_id", "stay").agg(F.min("start").alias("admitted"), F.max("stop").alias("discharged"))
    stays = stays.withColumn("next_admitted", F.lead("admitted").over(Window.partitionBy("patient_id").orderBy("stay")))
    readmitted = F.coalesce(F.datediff("next_admitted", "discharged") <= within, F.lit(False)).alias("readmitted")
    return stays.join(claims, ["patient_id", "stay"]).select("patient_id", "admitted", "discharged", "claims", "next_admitted", readmitted)


def outcome_rates(controls: DataFrame, persons: DataFrame, inpatient: DataFrame, months: int, data_end: str) -> DataFrame:
    """Deaths and hospital admissions after the case's first fill, for cases and their controls.

    controls is what risk_set_controls returns; a control counts once for each of
    its cases. Both are followed from the case's first fill to the outcome, death,
    the end of the window or data_end ('yyyy-MM-dd'), whichever comes first. Four
    rows: group ('started', 'control'), outcome ('death', 'hospital'), persons,
    events, person_days and yearly_rate (null without days).
    """
    started = controls.select(F.lit("started").alias("group"), "patient_id", "case_date").distinct()
    people = started.unionByName(controls.select(F.lit("control").alias("group"), F.col("control_id").alias("patient_id"), "case_date"))
    people = people.groupBy("group", "patient_id", "case_date").agg(F.count("*").alias("times")).join(death_dates(persons), "patient_id", "left")
    # One row for each day a patient has been admitted, however many claims there are.
    admitted = inpatient.select(F.col("DESYNPUF_ID").alias("patient_id"), parse_ymd("CLM_FROM_DT").alias("day")).where("day IS NOT NULL").distinct().alias("a")
    p = people.alias("p")
    later = (F.col("p.patient_id") == F.col("a.patient_id")) & (F.col("a.day") > F.col("p.case_date"))
    people = p.join(admitted, later, "left").groupBy(*[F.col(f"p.{c}").alias(c) for c in people.columns]).agg(F.min("a.day").alias("hospital"))
    rows = people.select("group", "case_date", "times", "death_date", F.expr("stack(2, 'death', death_date, 'hospital', hospital) AS (outcome, at)"))
    rows = rows.withColumn("end", F.least("at", "death_date", window_end("case_date", months), F.lit(data_end).cast("date")))
    event = F.coalesce(F.col("at") == F.col("end"), F.lit(False)).cast("long")
    sums = rows.groupBy("group", "outcome").agg(
        F.sum("times").alias("persons"), F.sum(event * F.col("times")).alias("events"), F.sum(F.datediff("end", "case_date") * F.col("times")).alias("person_days")
    )
    every = controls.sparkSession.createDataFrame([(g, o) for g in ("started", "control") for o in ("death", "hospital")], "group string, outcome string")
    out = every.join(sums, ["group", "outcome"], "left").fillna(0, ["persons", "events", "person_days"])
    return out.withColumn("yearly_rate", F.col("events") * 365 / F.nullif("person_days", F.lit(0)))


def supply_gaps(supply: DataFrame, as_of: date | None, quiet_days: int = 30) -> DataFrame:
    """Days on which a patient's drug supply ended with none on the next quiet_days days, all of them before as_of.

    supply has patient_id, fill_date and days: each fill covers that many days
    from its date on, and supply still at hand is not carried forward. Returns
    patient_id, supply_end and resumed_on, the next day with supply, null if
    there is none. Rows without patient, date or days cover nothing; repeated
    ones change nothing. Without as_of no gap is complete.
    """
    runs = supply.where("patient_id IS NOT NULL AND fill_date IS NOT NULL AND days > 0")
    # One row per patient and day, so that a window holds no more than a patient's days.
    runs = runs.groupBy("patient_id", "fill_date").agg(F.max("days").alias("days"))
    in_order = Window.partitionBy("patient_id").orderBy("fill_date")
    runs = runs.select(
        "patient_id",
        F.max(F.expr("date_add(fill_date, days - 1)")).over(in_order).alias("supply_end"),
        F.lead("fill_date").over(in_order).alias("resumed_on"),
    )
    ended = F.col("resumed_on").isNull() | (F.datediff("resumed_on", "supply_end") > quiet_days)
    return runs.where(ended & (F.datediff(F.lit(as_of).cast("date"), "supply_end") > quiet_days))
