"""Calendar expressions: integer date keys and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE_KEY = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyymmdd as an int for a date or timestamp; -1 when it is NULL."""
    d = _col(c).cast("date")
    return F.coalesce(F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d),
                      F.lit(UNKNOWN_DATE_KEY))


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, possibly
    negative, NULL if either end is NULL (23:59 to 00:01 the next day is 1)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def year_month(c: str | Column) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(c).cast("date"), "yyyy-MM")
