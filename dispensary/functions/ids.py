"""Text ids made of a prefix and a zero-padded number (``BILL1043``, ``P001``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_number(c: Column | str, prefix_len: int) -> Column:
    """Leading run of digits after the first ``prefix_len`` characters, 0 if none."""
    tail = F.substring(_col(c), prefix_len + 1, 1 << 30)
    digits = F.regexp_extract(tail, r"^([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def format_id(prefix: str, number: Column | str) -> Column:
    """Prefix plus the number with at least three digits ('P001', 'BILL1000')."""
    return F.format_string(f"{prefix}%03d", _col(number).cast("bigint"))
