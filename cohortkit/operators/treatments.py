"""Which orders of drug treatment are common."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.exposure import fill_days, in_window
from cohortkit.session import written

LEAST_PATIENTS, LEAST_SHARE = 11, 0.01


def treatment_sequences(index: DataFrame, fills: DataFrame, months: int, least: int = LEAST_PATIENTS, share: float = LEAST_SHARE) -> DataFrame:
    """sequence (list names) and patients, for every order of treatments that enough patients have.

    index has patient_id and index_date; fills has list_name, patient_id and
    fill_date. A patient has a sequence when fills of these lists, in this order,
    lie on later and later days of the follow-up window, whatever lies between.
    Reported are sequences of any length that at least `least` patients and at
    least this share of all have. A patient has one entry a day at most, so no
    sequence is longer than the window.
    """
    index = index.where("patient_id IS NOT NULL AND index_date IS NOT NULL")
    needed = max(least, math.ceil(share * index.count()))
    f, i = fill_days(fills, "list_name").alias("f"), index.alias("i")
    days = i.join(f, in_window(i, f, months)).groupBy("f.patient_id", "f.fill_date").agg(F.collect_set("list_name").alias("lists"))
    sequences = days.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("fill_date", "lists"))).alias("days"))
    sequences = written(sequences.select(F.col("days.lists").alias("sequence")), "treatments")
    treated = sequences.count()
    if treated < needed:
        return sequences.sparkSession.createDataFrame([], "sequence array<string>, patients long")
    found = PrefixSpan(minSupport=(needed - 0.5) / treated, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    return found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("patients"))
