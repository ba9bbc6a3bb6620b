"""Counts that may be published: no cell shows fewer than a least number of patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import written

LEAST = 11
LONGEST = 5  # characters of a code


def publishable_counts(events: DataFrame, least: int = LEAST) -> DataFrame:
    """claim_year, cell, patients and codes: patients per diagnosis code, rare codes merged into broader ones.

    events has claim_year, code and patient_id. Each code, cut to five characters,
    starts as a cell of its own. From the longest names to the shortest, a cell with
    too few patients goes into the one named without its last character. What ends
    in the empty name is left out if it is still too little. patients counts each
    patient of a cell once; codes tells how many codes ended in it.

    Only small cells move, each with fewer patients than `least`, so all rows are
    shuffled once and each further length adds little.
    """
    rows = events.where("patient_id IS NOT NULL AND code IS NOT NULL").select("claim_year", F.substring("code", 1, LONGEST).alias("cell"), "patient_id").distinct()
    rows = written(rows, "code_patients")
    codes = rows.select("claim_year", "cell").distinct().withColumn("codes", F.lit(1).cast("long"))
    key, kept, moved, moved_codes = ["claim_year", "cell"], [], None, None
    for length in range(LONGEST, -1, -1):
        at, at_codes = (table.where(F.length("cell") == length) for table in (rows, codes))
        if moved is not None:
            at, at_codes = at.unionByName(moved).distinct(), at_codes.unionByName(moved_codes)
        cells = at.groupBy(key).agg(F.count("*").alias("patients")).join(at_codes.groupBy(key).agg(F.sum("codes").alias("codes")), key)
        cells = written(cells, "cells")
        kept.append(cells.where(F.col("patients") >= least))
        small, broader = cells.where(F.col("patients") < least), F.expr(f"substring(cell, 1, {length - 1})").alias("cell")
        if length:
            moved = written(at.join(small, key, "left_semi").select("claim_year", broader, "patient_id"), "moved")
            moved_codes = small.select("claim_year", broader, "codes")
    out = kept[0]
    for cells in kept[1:]:
        out = out.unionByName(cells)
    return out
