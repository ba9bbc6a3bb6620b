"""Streaming readers for the claim and drug feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.tables import SCHEMAS, ClaimSource, claim_sources

CLAIM_TABLES = ("inpatient_claims", "outpatient_claims", "carrier_claims")


def read_feed(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over landing_dir/table, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing_dir.rstrip('/')}/{table}")
    )


def claim_feeds(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1, all_carrier_slots: bool = False
) -> list[ClaimSource]:
    """The three claim tables as streaming sources."""
    ip, op, cr = (read_feed(spark, landing_dir, t, files_per_batch) for t in CLAIM_TABLES)
    return claim_sources(ip, op, cr, all_carrier_slots)
