"""Salting for joins where one key may hold a large share of the rows.

The side with many rows per key gets a salt hashed from its own columns, so
the same row always gets the same salt, even when a lost task is recomputed.
The side with one row per key is repeated once per salt. Joining on the key
and the salt then spreads a hot key's rows over that many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16
SALT = "_salt"


def salt_rows(df: DataFrame, columns: Sequence[str], salts: int = SALTS) -> DataFrame:
    """Add a salt in [0, salts) hashed from the given columns."""
    return df.withColumn(SALT, F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int"))


def repeat_per_salt(df: DataFrame, salts: int = SALTS) -> DataFrame:
    """Repeat every row once per salt value."""
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def same_salt(left: str, right: str) -> Column:
    """Join condition on the salts of two aliased sides."""
    return F.col(f"{left}.{SALT}") == F.col(f"{right}.{SALT}")
