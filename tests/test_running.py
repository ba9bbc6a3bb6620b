"""Numbers and totals of groups that span many tasks."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.running import PART, row_numbers, running_totals, sorted_parts


@pytest.fixture
def many_parts(spark):
    """Keeps small tables spread over eight parts."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_totals_of_a_group_over_many_parts(spark, many_parts):
    rows = [("a", i, i % 7) for i in range(500)] + [("b", 1, 5), ("b", 1, 5), (None, 3, 2), (None, 4, 2)]
    parts = sorted_parts(spark.createDataFrame(rows, "k string, at int, n int"), ["k", "at"])
    assert parts.where("k = 'a'").select(PART).distinct().count() >= 4
    want = defaultdict(list)
    for k, _, n in rows:
        want[k].append(n + (want[k][-1] if want[k] else 0))
    got = defaultdict(list)
    for r in sorted(running_totals(parts, ["k"], ["at"], {"total": F.col("n")}).collect(), key=lambda r: (r.at, r.total)):
        got[r.k].append(r.total)
    assert got == want


def test_numbers_without_groups(spark, many_parts):
    rows = spark.range(300).selectExpr("(id * 7919) % 300 AS x")
    assert [(r.x, r.number) for r in row_numbers(rows, [], ["x"]).orderBy("x").collect()] == [(i, i + 1) for i in range(300)]
    assert row_numbers(rows.where("x < 0"), [], ["x"]).collect() == []
