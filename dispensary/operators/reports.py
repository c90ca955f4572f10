"""Dashboard and monthly report figures.

Every figure reads stored bill and purchase totals except where noted, and
counts a repeated bill or purchase row once. Months are ``YYYY-MM`` text; an
ill-formed month falls back to the month of ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.dates import month_bounds, valid_month
from dispensary.functions.labels import day_label, stamp_label
from dispensary.operators.common import as_date, date_lit, money, on_days, once, zero_money
from dispensary.sources.schemas import BILL_MONTH
from dispensary.operators.numbering import top_k, with_position


def month_of(month: str | None, as_of: dt.date | str) -> str:
    return valid_month(month, as_of_date(as_of))


def as_of_date(as_of: dt.date | str) -> dt.date:
    return as_date(as_of)


def bills_in(bill: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Bills whose calendar day of ``bill_date`` lies in [first, last], one per bill_id.

    Of bills stored in a folder per month, only those of these months are read.
    """
    if BILL_MONTH in bill.columns:
        bill = bill.filter(F.col(BILL_MONTH).between(f"{first:%Y-%m}", f"{last:%Y-%m}")).drop(BILL_MONTH)
    return once(bill.filter(on_days("bill_date", first, last)), "bill_id")


def month_bills(bill: DataFrame, month: str | None, as_of: dt.date | str) -> DataFrame:
    """The bills of a month, falling back to the month of ``as_of`` for ill-formed text."""
    first, last = month_bounds(month_of(month, as_of))
    return bills_in(bill, first, last)


def purchases_in(purchase: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return once(purchase.filter(F.col("purchase_date").between(date_lit(first), date_lit(last))), "purchase_id")


def sales_summary(bill: DataFrame, month: str) -> DataFrame:
    """``month``, sales_total, bill_count, avg_bill (half away from zero); zeros for an empty month."""
    first, last = month_bounds(month)
    agg = bills_in(bill, first, last).agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("bill_count")
    )
    total = F.coalesce(F.col("s"), zero_money())
    return agg.select(
        F.lit(month).alias("month"),
        money(total).alias("sales_total"),
        F.col("bill_count"),
        F.when(F.col("bill_count") > 0, F.round(total / F.col("bill_count"), 2))
        .otherwise(0).cast("decimal(18,2)").alias("avg_bill"),
    )


def purchase_summary(purchase: DataFrame, month: str) -> DataFrame:
    """``month``, purchase_total from stored header totals, purchase_count."""
    first, last = month_bounds(month)
    agg = purchases_in(purchase, first, last).agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("purchase_count")
    )
    return agg.select(
        F.lit(month).alias("month"),
        money(F.coalesce(F.col("s"), zero_money())).alias("purchase_total"),
        "purchase_count",
    )


def stock_health(stock: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Counts over all batches, ignoring any month: out (= 0), low (1 to 9), expired (real date before as_of)."""
    d = date_lit(as_of_date(as_of))
    return stock.agg(
        F.count_if(F.col("quantity") == 0).alias("out_stock"),
        F.count_if(F.col("quantity").between(1, 9)).alias("low_stock"),
        F.count_if(F.col("expiry_date").isNotNull() & (F.col("expiry_date") < d)).alias("expired_stock"),
    )


def monthly_headline(
    bill: DataFrame, purchase: DataFrame, stock: DataFrame, month: str | None, as_of: dt.date | str
) -> DataFrame:
    """The monthly report's one-row headline: sales, purchases, their difference and stock health."""
    m = month_of(month, as_of)
    sales = sales_summary(bill, m)
    buys = purchase_summary(purchase, m)
    health = stock_health(stock, as_of).withColumn("month", F.lit(m))
    return (
        sales.join(buys, "month").join(health, "month")
        .select(
            "month", "sales_total", "bill_count", "avg_bill", "purchase_total", "purchase_count",
            money(F.col("sales_total") - F.col("purchase_total")).alias("gross_delta"),
            "out_stock", "low_stock", "expired_stock",
        )
    )


def day_spine(spark, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from first to last."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("interval 1 day"))).alias(name)
    )


def daily_totals(bill: DataFrame, first: dt.date, last: dt.date, day: str = "day") -> DataFrame:
    """Per calendar day in range: stored sales total and bill count."""
    return bills_in(bill, first, last).groupBy(F.to_date("bill_date").alias(day)).agg(
        F.sum("total_amount").alias("sales_total"), F.count(F.lit(1)).alias("bill_count")
    )


def trailing_daily_sales(bill: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Exactly ``days`` rows ending on as_of, gaps as 0, labelled 'dd MMM'."""
    last = as_of_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    spine = day_spine(bill.sparkSession, first, last, "sale_day")
    totals = daily_totals(bill, first, last, "sale_day")
    return (
        spine.join(totals, "sale_day", "left")
        .select(
            "sale_day", day_label("sale_day").alias("label"),
            money(F.coalesce("sales_total", zero_money())).alias("sales_total"),
        )
    )


def series_json(df: DataFrame, label: str, value: str, order: str, key: str, key_value) -> DataFrame:
    """One row: ``{"labels": [...], "values": [...]}`` over ``df`` in ``order``.

    An empty series reads as one 'No Data' label with value 0, as the charts show it.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(label).alias("l"),
                                                 F.col(value).cast("double").alias("v"))))
    agg = df.agg(pairs.alias("p"))
    labels = F.when(F.size("p") > 0, F.transform("p", lambda x: x["l"])).otherwise(F.array(F.lit("No Data")))
    values = F.when(F.size("p") > 0, F.transform("p", lambda x: x["v"])).otherwise(F.array(F.lit(0.0)))
    return agg.select(
        F.lit(key_value).alias(key),
        F.to_json(F.struct(labels.alias("labels"), values.alias("values"))).alias("series_json"),
    )


def sales_chart_series(bill: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """The seven-day chart's JSON document; the series has a fixed, small length."""
    d = as_of_date(as_of)
    return series_json(trailing_daily_sales(bill, d, days), "label", "sales_total", "sale_day", "as_of", d).select(
        F.col("as_of").cast("date"), "series_json"
    )


def daily_sales_vs_purchases(bill: DataFrame, purchase: DataFrame, month: str | None, as_of=None) -> DataFrame:
    """One row per day of the month with stored sales and purchase totals, gaps as 0."""
    m = month if as_of is None else month_of(month, as_of)
    first, last = month_bounds(m)
    spine = day_spine(bill.sparkSession, first, last, "sale_day")
    sales = daily_totals(bill, first, last, "sale_day").select("sale_day", "sales_total")
    buys = purchases_in(purchase, first, last).groupBy(F.col("purchase_date").alias("sale_day")).agg(
        F.sum("total_amount").alias("purchase_total")
    )
    return spine.join(sales, "sale_day", "left").join(buys, "sale_day", "left").select(
        "sale_day", day_label("sale_day").alias("label"),
        money(F.coalesce("sales_total", zero_money())).alias("sales_total"),
        money(F.coalesce("purchase_total", zero_money())).alias("purchase_total"),
    )


def payment_mix(bill: DataFrame, month: str) -> DataFrame:
    """Bills and amount per raw payment method; NULL is its own group, shown as 'Unknown'."""
    first, last = month_bounds(month)
    groups = bills_in(bill, first, last).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("bill_count"), money(F.sum("total_amount")).alias("amount")
    )
    ranked = with_position(groups, [F.col("amount").desc(), F.col("payment_method").asc_nulls_last()])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        F.coalesce("payment_method", F.lit("Unknown")).alias("method"),
        F.col("payment_method").isNull().alias("is_null"),
        "bill_count", "amount",
    )


def top_medicines(
    bill: DataFrame, bill_line: DataFrame, medicine: DataFrame, month: str, k: int = 8
) -> DataFrame:
    """Best sellers of a month by units, then revenue; lines of unknown bills or medicines drop out."""
    first, last = month_bounds(month)
    per_med = sold_per_medicine(bills_in(bill, first, last).select("bill_id"), bill_line)
    named = per_med.join(medicine.select("medicine_id", "medicine_name"), "medicine_id")
    ranked = top_k(named, [F.col("qty_sold").desc(), F.col("revenue").desc(), F.col("medicine_id")], k)
    return ranked.select("position", "medicine_id", "medicine_name", "qty_sold", "revenue")


def lines_of(bills: DataFrame, bill_line: DataFrame) -> DataFrame:
    """Lines (one per bill_detail_id) of the given bills (one row per bill_id).

    Lines join first and are de-duplicated after: when the bills are few the
    join is a broadcast that drops other lines before any shuffle, and when
    it is a sort-merge join its bill_id partitioning already satisfies the
    de-duplication, so the line table is shuffled at most once.
    """
    # copies are verbatim, so distinct rows are one per (bill_id, bill_detail_id); grouping on
    # whole rows hash-aggregates, where keeping a first() of each text column would sort
    return bill_line.join(bills, "bill_id").distinct()


def sold_per_medicine(bills: DataFrame, bill_line: DataFrame) -> DataFrame:
    """Units and revenue per medicine over the lines of ``bills`` (aggregated before any join)."""
    return lines_of(bills, bill_line).groupBy("medicine_id").agg(
        F.sum("quantity").cast("bigint").alias("qty_sold"),
        money(F.sum(F.col("quantity") * F.col("selling_price"))).alias("revenue"),
    )


def recent_bills(bill: DataFrame, month: str, k: int = 8) -> DataFrame:
    """The month's newest bills, with '-' for a missing customer or payment method."""
    first, last = month_bounds(month)
    ranked = top_k(bills_in(bill, first, last), [F.col("bill_date").desc(), F.col("bill_id")], k)
    return ranked.select(
        "position", "bill_id", "bill_date", stamp_label("bill_date").alias("date_label"),
        F.coalesce("customer_name", F.lit("-")).alias("customer_name"),
        F.coalesce("payment_method", F.lit("-")).alias("payment_method"),
        "total_amount",
    )


def newest_hours(bill: DataFrame, k: int) -> DataFrame:
    """The bills of the ``k`` newest hours that have any, and so at least the ``k`` newest bills.

    Hours are few and combine map-side, so older bills are never shuffled.
    """
    hours = bill.select(F.date_trunc("hour", "bill_date").cast("timestamp_ntz").alias("hour")).distinct()
    since = hours.orderBy(F.col("hour").desc()).limit(k).agg(F.min("hour").alias("since"))
    return bill.filter(F.col("bill_date") >= since.scalar())


def recent_transactions(bill: DataFrame, employee: DataFrame, k: int = 8) -> DataFrame:
    """Newest bills over all time with the employee's username, '-' when unknown."""
    ranked = top_k(once(newest_hours(bill, k), "bill_id"), [F.col("bill_date").desc(), F.col("bill_id")], k)
    names = employee.select("emp_id", F.col("username").alias("employee_name"))
    return ranked.join(names, "emp_id", "left").select(
        "position", "bill_id", "bill_date", "customer_name", "total_amount",
        F.coalesce("employee_name", F.lit("-")).alias("employee_name"),
    ).orderBy("position")


def employee_leaderboard(
    employee: DataFrame, bill: DataFrame, as_of: dt.date | str, days: int = 30, k: int = 5
) -> DataFrame:
    """Top employees by sales over as_of - days .. as_of (days + 1 calendar days), idle ones included.

    The date range is applied to bills before the outer join, so idle employees stay.
    """
    last = as_of_date(as_of)
    first = last - dt.timedelta(days=days)
    per_emp = bills_in(bill, first, last).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("bill_count"), F.sum("total_amount").alias("s")
    )
    board = employee.select("emp_id", "username").join(per_emp, "emp_id", "left").select(
        "emp_id", "username",
        F.coalesce("bill_count", F.lit(0)).cast("bigint").alias("bill_count"),
        money(F.coalesce("s", zero_money())).alias("total_sales"),
    )
    ranked = top_k(
        board,
        [F.col("total_sales").desc(), F.col("bill_count").desc(), F.lower("username"), F.col("emp_id")],
        k, name="rank",
    )
    return ranked.select("rank", "emp_id", "username", "bill_count", "total_sales")


def dashboard_figures(stock: DataFrame, bill: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """The dashboard's one-row warnings and today's sales.

    low_stock_count: quantity below 10, whatever the expiry. expiring_count:
    expiry on or before as_of + days, zero dates included, NULL excluded, with no
    lower bound.
    """
    d = as_of_date(as_of)
    horizon = date_lit(d + dt.timedelta(days=days))
    warn = stock.agg(
        F.count_if(F.col("quantity") < 10).alias("low_stock_count"),
        F.count_if(F.col("expiry_is_zero") | (F.col("expiry_date") <= horizon)).alias("expiring_count"),
    ).withColumn("as_of", date_lit(d))
    today = bills_in(bill, d, d).agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("today_bill_count")
    ).withColumn("as_of", date_lit(d))
    return warn.join(today, "as_of").select(
        "as_of", "low_stock_count", "expiring_count",
        money(F.coalesce("s", zero_money())).alias("today_sales"), "today_bill_count",
    )


def parse_series(text: str) -> dict:
    """Read back a chart document written by :func:`series_json`."""
    return json.loads(text)
