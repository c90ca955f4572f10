"""Date handling: exported expiry text, calendar days and report months."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = "0000-00-00"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: Column | str) -> Column:
    """Calendar date of exactly-ten-character YYYY-MM-DD text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_YMD), F.try_to_date(c, "yyyy-MM-dd"))


def is_zero_date(c: Column | str) -> Column:
    """True exactly for the database's zero date; NULL text gives false."""
    return F.coalesce(_col(c) == F.lit(ZERO_DATE), F.lit(False))


def day_of(c: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(c))


def month_key(c: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def valid_month(month: str | None, as_of: dt.date) -> str:
    """The requested 'YYYY-MM' when well formed, else the month of as_of."""
    if month is not None and _MONTH.fullmatch(month):
        return month
    return as_of.strftime("%Y-%m")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last calendar day of a 'YYYY-MM' month."""
    year, mon = int(month[:4]), int(month[5:7])
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)
