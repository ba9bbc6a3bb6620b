"""Date parsing and age arithmetic on yyyyMMdd text.

Claim files carry dates as text. Only exactly eight ASCII digits forming a
real calendar date parse; anything else ('20090230', '2009031', '20090315X',
'2009-03-15', padded text) becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text) -> Column:
    """yyyyMMdd text to a date; null unless eight digits form a valid date."""
    t = _col(text)
    # The length test also rejects a trailing newline, which '$' would allow.
    eight_digits = (F.length(t) == 8) & t.rlike("^[0-9]{8}$")
    return F.when(eight_digits, F.try_to_date(t, "yyyyMMdd"))


def iso_text(date) -> Column:
    """A date as 'yyyy-MM-dd' text; null stays null."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def ymd_number(date) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(date)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(on, birth) -> Column:
    """Completed calendar years from birth to on.

    (on as yyyyMMdd minus birth as yyyyMMdd) div 10000, which agrees with a
    calendar period: born 1944-02-29 is 64 on 2009-02-28 and 65 on 2009-03-01.
    """
    diff = ymd_number(on) - ymd_number(birth)
    return (diff / 10000).cast("int")


def age_days365(on, birth) -> Column:
    """Whole days from birth to on, divided by 365."""
    return F.datediff(_col(on), _col(birth)) / F.lit(365.0)


def window_end(start, months: int) -> Column:
    """start plus a number of calendar months, the day clamped to month end."""
    return F.add_months(_col(start), months)
