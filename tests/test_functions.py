"""Column expressions on odd text (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dispensary.functions import (clean, day_label, format_id, html_escape, id_number, is_zero_date, parse_ymd,
                                   stamp_label)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first().o


def test_clean_trims_php_set_only(spark):
    assert one(spark, clean("v"), "\x00\x0b\t a b \r\n") == "a b"
    assert one(spark, clean("v"), "\x0c a") == "\x0c a"
    assert one(spark, clean("v"), None) == ""


def test_dates(spark):
    assert one(spark, parse_ymd("v"), "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2025-02-30", "0000-00-00", " 2024-01-01", "2024-01-01\n", "2024-1-01", None):
        assert one(spark, parse_ymd("v"), bad) is None, bad
    assert one(spark, is_zero_date("v"), "0000-00-00") is True
    assert one(spark, is_zero_date("v"), None) is False


def test_ids(spark):
    assert one(spark, id_number("v", 4), "BILL1043") == 1043
    assert one(spark, id_number("v", 4), "BILLx12") == 0
    assert one(spark, id_number("v", 1), "P001a") == 1
    assert one(spark, format_id("P", F.col("v")), 1, "v bigint") == "P001"
    assert one(spark, format_id("BILL", F.col("v")), 1000, "v bigint") == "BILL1000"


def test_labels(spark):
    ts = dt.datetime(2024, 5, 31, 21, 5)
    assert one(spark, stamp_label("v"), ts, "v timestamp_ntz") == "31 May 2024, 09:05 PM"
    assert one(spark, day_label("v"), dt.date(2024, 5, 1), "v date") == "01 May"
    assert one(spark, html_escape("v"), "<a href=\"x\">Tom & Jerry's</a>") == \
        "&lt;a href=&quot;x&quot;&gt;Tom &amp; Jerry&#039;s&lt;/a&gt;"


def test_more_labels(spark):
    from dispensary.functions import date_label, money_text, month_label, or_default, short_date
    ts = dt.datetime(2024, 5, 31, 21, 5)
    assert one(spark, month_label("v"), ts, "v timestamp_ntz") == "May 2024"
    assert one(spark, date_label("v"), ts, "v timestamp_ntz") == "31 May 2024"
    assert one(spark, short_date("v"), ts, "v timestamp_ntz") == "31-05-2024"
    assert one(spark, money_text("v"), Decimal("1234.505"), "v decimal(12,3)") == "1,234.51"
    assert one(spark, or_default("v", "-"), "") == "-"
    assert one(spark, or_default("v", "-"), None) == "-"
    assert one(spark, or_default("v", "-"), "x") == "x"
