"""From raw documents to training tokens, one written table for each stage.

Toxic documents go; of near duplicates one stays; documents with benchmark
passages go; secrets are blacked out; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, near_dups, secret_scan, sentencepiece_codec, toxicity
from cohortkit.llm.tables import Scratch, read


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.train_on(docs, read(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dups.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.redact(docs, secret_scan.train_ratios(secret_scan.samples_from(docs)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    encoded = sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under data_dir; each reads what the one before has written."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir), name)
    return docs
