"""Drug code lists kept as text files: one code per line, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_code_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A code-list file as rows of (list_name, code), one per line.

    Lines are kept exactly as written: no trimming, no padding, so a code that
    lost its leading zeros or carries a trailing space stays distinct, and a
    blank line is the empty code.
    """
    return spark.read.text(path, lineSep="\n").select(F.lit(list_name).alias("list_name"), F.col("value").alias("code"))
