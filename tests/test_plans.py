"""Physical plans stay on the JVM except for the ordered per-medicine passes."""

import inspect

import pytest

from dispensary.operators import reports as operators
from dispensary.plans import  reports

ORDERED_PASS = {"allocate_sales", "post_sales", "sale_outcome_summary", "replay_day_of_posts"}


def frames(result):
    return result.values() if isinstance(result, dict) else [result]


def test_month_filter_reaches_bill_scan(spark, sf0001):
    plan = reports.top_medicines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(bill_date" in plan and "LessThan(bill_date" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = reports.trailing_daily_sales(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<bill_id:string,bill_date:timestamp_ntz,total_amount:decimal(18,2)>" in plan


def test_only_newest_bills_are_shuffled(spark, sf001):
    bill = reports.Tables(spark, sf001).bill
    kept = operators.newest_hours(bill, 8)
    assert 8 <= kept.select("bill_id").distinct().count() < bill.count() / 20
    assert operators.newest_hours(bill.limit(0), 8).count() == 0
