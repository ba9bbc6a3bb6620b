"""Comma-separated claim extracts with a header line.

Columns bind by header name and every value stays text: no type is inferred,
so codes and ids keep their leading zeros and dates stay as delivered. Empty
fields read as null, and a row with too few fields gets nulls at its end.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.codes import read_code_file
from cohortkit.sources.tables import SCHEMAS, ClaimInputs

# Quote and escape with '"' (RFC 4180 style), and never trim values.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write df as headed, UTF-8, comma-separated text; empty text is written as an empty field."""
    df.write.mode(mode).options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)


def _files(spark: SparkSession, path: str) -> list[str]:
    """The data files at path, a file or a folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    statuses = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(s.getPath().toString() for s in statuses if s.isFile() and s.getPath().getName()[0] not in "_.")


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True) -> DataFrame:
    """Read the named columns of a headed CSV extract, all as text.

    Each file binds by its own header, so files may order their columns
    differently. Extra columns are ignored; a column that a file lacks is null on
    its rows. With multiline, values may hold line breaks, and each file is read
    by one task; without it, large files are split.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("mode", "PERMISSIVE").option("multiLine", str(multiline).lower())
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in _files(spark, path):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = []
    for header, files in by_header.items():
        raw = reader.schema(", ".join(f"`{c.replace('`', '``')}` string" for c in header)).csv(files)
        cells = (F.nullif(F.col(f"`{c}`"), F.lit("")) if c in header else F.lit(None).cast("string") for c in columns)
        parts.append(raw.select(*(cell.alias(c) for cell, c in zip(cells, columns))))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def load_csv_inputs(spark: SparkSession, folder: str, code_file: str, list_name: str, multiline: bool = True) -> ClaimInputs:
    """The study's inputs from delivered files: folder/TABLE holds each patient table's CSV files.

    code_file has the codes of one drug list, one on each line. Numbers and
    arrival times that don't parse are null; all other values stay text. Turn
    multiline off where no value holds a line break, so that large files are split.
    """

    def table(name: str) -> DataFrame:
        schema = SCHEMAS[name]
        text = read_csv_table(spark, f"{folder.rstrip('/')}/{name}", schema.fieldNames(), multiline)
        return text.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))

    codes = read_code_file(spark, code_file, list_name).withColumn("line_no", F.lit(None).cast("int"))
    names = ("inpatient_claims", "outpatient_claims", "carrier_claims", "drug_events", "beneficiary_summary")
    return ClaimInputs(*map(table, names), ndc=codes)
