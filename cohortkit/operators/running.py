"""Row numbers and running totals over groups of any size.

A window function orders each group inside one task, which a group with a third
of all rows would fill. Here the rows are first sorted by range over all tasks,
so a large group spans many parts. Each part is added up, and the totals of a
group's earlier parts are carried into the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import written

PART = "_part"


def sorted_parts(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """rows with _part: parts follow each other in the given order, and rows equal in it share one.

    Written to the shared folder, as the bounds of the parts may differ between runs.
    """
    return written(rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()), "sorted_parts")


def running_totals(parts: DataFrame, groups: Sequence[str], order: Sequence[str | Column], totals: dict[str, Column]) -> DataFrame:
    """parts with one more column for each of totals: its sum over the group's rows up to this one.

    parts comes from sorted_parts, sorted by groups and then order. Equal rows
    are counted one after the other. A null in groups is a group of its own.
    """
    values = [value.alias(name) for name, value in totals.items()]
    rows = parts.select("*", *values, F.lit(False).alias("_carried"))
    sums = rows.groupBy(PART, *groups).agg(*[F.sum(name).alias(name) for name in totals])
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(PART, *groups, *[F.sum(name).over(earlier).alias(name) for name in totals], F.lit(True).alias("_carried"))
    both = rows.unionByName(carried.where(F.col(next(iter(totals))).isNotNull()), allowMissingColumns=True)
    so_far = Window.partitionBy(PART, *groups).orderBy(F.desc("_carried"), *order).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in parts.columns if c != PART]
    return both.select("_carried", *kept, *[F.sum(name).over(so_far).alias(name) for name in totals]).where("NOT _carried").drop("_carried")


def row_numbers(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "number") -> DataFrame:
    """rows with their number, from 1, within their group."""
    return running_totals(sorted_parts(rows, [*groups, *order]), groups, order, {name: F.lit(1).cast("long")})
