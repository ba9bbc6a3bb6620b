"""Predicates and normalisations for diagnosis and drug code text."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def startswith(column: str, prefix: str) -> Column:
    """Case-sensitive, untrimmed prefix test; null never matches.

    Written as a plain prefix test so Spark pushes it into the Parquet scan.
    """
    return F.col(column).startswith(prefix)


def any_slot_startswith(slots: Iterable[str], prefix: str) -> Column:
    """True when at least one slot column starts with prefix."""
    return reduce(or_, [startswith(s, prefix) for s in slots])


def normalized_ndc(code) -> Column:
    """The ASCII digits of a drug code, left-padded with zeros to 11.

    Null when the code has no digit or more than eleven digits.
    """
    c = F.col(code) if isinstance(code, str) else code
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when((F.length(digits) >= 1) & (F.length(digits) <= 11), F.lpad(digits, 11, "0"))
