"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, *key: str) -> DataFrame:
    """One row per key. Rows sharing the key are verbatim copies, so any copy will do."""
    return df.dropDuplicates(list(key))


def ts_lit(day: dt.date) -> Column:
    """Midnight of a calendar day as a TIMESTAMP_NTZ literal, built from text so no time zone applies."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def on_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """Timestamp whose calendar day lies in [first, last], written as a range on the raw column.

    A range on the stored column reaches the Parquet reader as a pushed filter.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_lit(first)) & (ts < ts_lit(last + dt.timedelta(days=1)))


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def money(c: Column, precision: int = 18) -> Column:
    return c.cast(f"decimal({precision},2)")


def zero_money(precision: int = 18) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def reuse(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage, for results that several later steps read.

    A reliable checkpoint writes to the session's checkpoint folder
    (``spark.checkpoint.dir``), which every executor reaches, so a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    return df.checkpoint(eager=True)


def lookup_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` appears in ``keys`` (a bulk form of point lookups)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")
