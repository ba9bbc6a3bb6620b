"""Streaming cohort jobs over a landing folder of claim and drug feeds.

Each job takes the landing folder and an output folder, runs until every file
present has been processed (availableNow), and returns its result table. The
same call on the same output folder after a stop resumes from the checkpoint.
files_per_batch sets how many new files of each feed one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions import parse_ymd
from cohortkit.operators import demographics, diagnoses, exposure, followup, quality
from cohortkit.operators.diagnoses import union_all
from cohortkit.operators.snapshots import AppendLog, SnapshotTable
from cohortkit.params import StudyParams
from cohortkit.plans.funnel import attrition
from cohortkit.plans.incremental import INDEX_SCHEMA, CohortStores, merge_cohort_batch
from cohortkit.session import written
from cohortkit.sources import ClaimSource, read_table
from cohortkit.streaming.feeds import claim_feeds, read_feed

DEFAULT = StudyParams()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_files(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run df into a Parquet file sink (exactly once) until the input is drained."""
    return finish(
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# Append-only jobs -----------------------------------------------------------


def stream_diagnosis_events(
    spark: SparkSession, landing: str, out: str, params: StudyParams = DEFAULT, files_per_batch: int = 1
) -> DataFrame:
    """Diagnosis events appended as claim rows arrive."""
    sources = claim_feeds(spark, landing, files_per_batch, params.all_carrier_slots)
    events = diagnoses.diagnosis_events(sources, params.code_prefix, params.study_year)
    append_to_files(events, f"{out}/events", f"{out}/_checkpoint")
    return spark.read.schema(events.schema).parquet(f"{out}/events")


def stream_drug_fills(
    spark: SparkSession, landing: str, data_dir: str, out: str, params: StudyParams = DEFAULT, files_per_batch: int = 1
) -> DataFrame:
    """Study-drug fills appended as prescription rows arrive; the code list is static."""
    codes = exposure.code_list(read_table(spark, data_dir, "ndc_lists"), params.drug_list)
    fills = exposure.drug_fills(read_feed(spark, landing, "drug_events", files_per_batch), codes)
    append_to_files(fills, f"{out}/fills", f"{out}/_checkpoint")
    return spark.read.schema(fills.schema).parquet(f"{out}/fills")


def stream_claim_quarantine(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Route each arriving claim row to the clean or the quarantine sink.

    Each micro-batch is written once, partitioned by status, under its batch
    id; a replayed batch overwrites its own folder with the same rows.
    """
    queries = []
    for s in claim_feeds(spark, landing, files_per_batch):

        def write(batch: DataFrame, batch_id: int, name=s.name, slots=s.slots) -> None:
            annotated = quality.with_quarantine_reason(ClaimSource(name, batch, slots))
            status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
            (
                annotated.withColumn("status", status)
                .write.mode("overwrite")
                .partitionBy("status")
                .parquet(f"{out}/{name}/batch_id={batch_id}")
            )

        queries.append(
            s.df.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/_checkpoint/{s.name}")
            .trigger(availableNow=True)
            .start()
        )
    # The three feeds are independent queries and run side by side.
    for query in queries:
        finish(query)
    return union_all(quality.read_quarantined(spark, f"{out}/{name}") for name in ("inpatient", "outpatient", "carrier"))


FIRST_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("CLM_ID", T.LongType()),
        T.StructField("SEGMENT", T.IntegerType()),
        T.StructField("DESYNPUF_ID", T.StringType()),
        T.StructField("CLM_FROM_DT", T.StringType()),
        T.StructField("first_load_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_claims_dedup(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Pass on only the first arrival of each claim segment.

    Spark's state store keeps, per segment, its earliest copy and the first
    and latest micro-batch times that touched it (current_timestamp() is fixed
    per micro-batch and restored on replay). In update mode each micro-batch
    emits the segments it touched; those first touched by this very batch are
    the new ones, and only they are written, under the batch id. No batch
    reads the sink, so the cost of a batch follows its own size.
    """
    sink = f"{out}/first_arrivals"
    frames = []
    for s in claim_feeds(spark, landing, files_per_batch):
        seg = F.col("SEGMENT") if "SEGMENT" in s.df.columns else F.lit(1)
        frames.append(
            s.df.select(
                F.lit(s.name).alias("source"),
                "CLM_ID",
                seg.cast("int").alias("SEGMENT"),
                "DESYNPUF_ID",
                "CLM_FROM_DT",
                "LOAD_TS",
            )
        )
    keys = ["source", "CLM_ID", "SEGMENT"]
    stamped = union_all(frames).withColumn("_batch_time", F.current_timestamp())
    segments = stamped.groupBy(*keys).agg(
        quality.earliest_copy("LOAD_TS", ["DESYNPUF_ID", "CLM_FROM_DT"]).alias("f"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(
            *keys, "f.DESYNPUF_ID", "f.CLM_FROM_DT", F.col("f.LOAD_TS").alias("first_load_ts")
        )
        new.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    finish(
        segments.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(FIRST_ARRIVAL_SCHEMA).parquet(sink).drop("batch_id")


# Stateful jobs ---------------------------------------------------------------


def stream_index_dates(
    spark: SparkSession, landing: str, out: str, params: StudyParams = DEFAULT, files_per_batch: int = 1
) -> DataFrame:
    """Per-patient index dates kept current while claims stream in.

    Spark's state store keeps each patient's running minimum; every micro-batch
    emits the patients it touched (update mode) and writes only those, version
    = batch id, so a replayed batch rewrites its own rows. A running minimum
    never rises, so the least date written for a patient is the newest.
    """
    log = AppendLog(spark, f"{out}/index_dates", INDEX_SCHEMA)
    sources = claim_feeds(spark, landing, files_per_batch, params.all_carrier_slots)
    running = (
        diagnoses.qualifying_claims(sources, params.code_prefix, params.study_year)
        .groupBy("patient_id")
        .agg(F.min("event_date").alias("index_date"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    finish(
        running.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return log.read_latest().groupBy("patient_id").agg(F.min("index_date").alias("index_date"))


SUPPLY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("fill_date", T.DateType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("arrived", T.TimestampNTZType()),
    ]
)


def stream_supply_gaps(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    out: str,
    quiet_days: int = 30,
    params: StudyParams = DEFAULT,
    files_per_batch: int = 1,
) -> DataFrame:
    """Alerts for patients whose study-drug supply ended, with no fill in the quiet_days days after.

    Returns the alerts that stand after the last micro-batch: patient_id,
    supply_end and resumed_on (the next day with supply, or null). The clock is
    the latest arrival of any drug row, so an alert comes up in time even if its
    patient has no further rows. A late fill withdraws or moves the alerts that
    it disproves.

    Spark's state store keeps the longest supply of each patient and fill date,
    and under a null patient the latest arrival of all other drug rows. Every
    micro-batch writes only what it touched, version = batch id, so a replayed
    batch rewrites its own rows. As both values only grow, the greatest one
    written is the newest.
    """
    log = AppendLog(spark, f"{out}/supply", SUPPLY_SCHEMA)
    codes = exposure.code_list(read_table(spark, data_dir, "ndc_lists"), params.drug_list)
    drugs = read_feed(spark, landing, "drug_events", files_per_batch)
    drugs = drugs.join(codes.select(F.col("code").alias("PROD_SRVC_ID"), F.lit(True).alias("_listed")), "PROD_SRVC_ID", "left")
    drugs = drugs.withColumn("_date", parse_ymd("SRVC_DT"))
    counts = F.col("_listed") & F.col("DESYNPUF_ID").isNotNull() & F.col("_date").isNotNull() & (F.col("DAYS_SUPLY_NUM") > 0)
    supply = drugs.groupBy(
        F.when(counts, F.col("DESYNPUF_ID")).alias("patient_id"), F.when(counts, F.col("_date")).alias("fill_date")
    ).agg(F.max(F.when(counts, F.col("DAYS_SUPLY_NUM"))).alias("days"), F.max("LOAD_TS").alias("arrived"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    finish(
        supply.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    known = log.read_latest()
    as_of = known.agg(F.max(F.to_date("arrived"))).first()[0]
    return followup.supply_gaps(known, as_of, quiet_days)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("patients", T.LongType()),
    ]
)


def stream_attrition(
    spark: SparkSession, landing: str, data_dir: str, out: str, params: StudyParams = DEFAULT, files_per_batch: int = 1
) -> DataFrame:
    """The attrition report maintained while claims and fills stream in.

    Claim and fill rows arrive as one stream of per-patient facts. Each
    micro-batch merges its index dates and fill days into the stored patient
    tables (recomputing only the patients it touches, since a late claim can
    move an index date and with it the exposure) and rewrites the report.
    Beneficiaries and code lists are static.
    """
    stores = CohortStores.under(spark, f"{out}/state")
    report = SnapshotTable(spark, f"{out}/report", REPORT_SCHEMA)
    codes = exposure.code_list(read_table(spark, data_dir, "ndc_lists"), params.drug_list)
    births = written(demographics.birth_dates(read_table(spark, data_dir, "beneficiary_summary"), params.person_rule), "births")

    sources = claim_feeds(spark, landing, files_per_batch, params.all_carrier_slots)
    claims = diagnoses.qualifying_claims(sources, params.code_prefix, params.study_year).select(
        "patient_id", F.lit("claim").alias("kind"), F.col("event_date").alias("day")
    )
    fills = exposure.drug_fills(read_feed(spark, landing, "drug_events", files_per_batch), codes).select(
        "patient_id", F.lit("fill").alias("kind"), F.col("fill_date").alias("day")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_idx = (
                batch.where(F.col("kind") == "claim")
                .groupBy("patient_id")
                .agg(F.min("day").alias("index_date"))
            )
            batch_days = exposure.fill_days(
                batch.where(F.col("kind") == "fill").select("patient_id", F.col("day").alias("fill_date"))
            )
            flags = merge_cohort_batch(stores, batch_id, batch_idx, batch_days, births, params)
            report.write(attrition(flags), batch_id)
        finally:
            batch.unpersist()

    finish(
        claims.unionByName(fills)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return report.read_latest()


def stream_daily_diagnoses(
    spark: SparkSession,
    landing: str,
    out: str,
    lateness: str = "30 days",
    params: StudyParams = DEFAULT,
    files_per_batch: int = 1,
) -> DataFrame:
    """Daily counts of diagnosis events by claim date, closed after a lateness allowance.

    The claim date is the event time. A day's count is written once the
    watermark (latest claim date seen minus the allowance) passes the end of
    the day; claims for days already closed are dropped, as are events whose
    claim date does not parse or lies after the claim's arrival, as such a date
    would close all days before it. Spark judges lateness against the watermark
    as of the previous micro-batch.
    """
    sources = claim_feeds(spark, landing, files_per_batch, params.all_carrier_slots)
    # Claims of later years move the watermark on, which closes the last days of the study year.
    events = diagnoses.diagnosis_events(sources, params.code_prefix, year="", extra=("LOAD_TS",))
    daily = (
        events.where(F.col("event_date") <= F.to_date("LOAD_TS"))
        .withColumn("event_time", F.col("event_date").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .where(F.year("event_time") == int(params.study_year))
        .groupBy("event_time")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.to_date("event_time").alias("claim_date"), "events")
    )
    append_to_files(daily, f"{out}/daily", f"{out}/_checkpoint")
    return spark.read.schema(daily.schema).parquet(f"{out}/daily")
