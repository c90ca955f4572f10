"""Whole-history series: monthly and daily figures, demand, rankings per month and sketches.

These run the report logic over every month or day at once, grouped by the
period instead of filtered to one, so a backfill is one pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.dates import month_bounds
from dispensary.functions.labels import day_label
from dispensary.operators.common import money, once, zero_money
from dispensary.operators.numbering import top_k_per_group
from dispensary.operators.reports import bills_in, day_spine, lines_of, purchases_in

# Relative standard deviation of the distinct-count sketch; 5% is five of these.
CUSTOMER_SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _month(c: str):
    return F.date_format(c, "yyyy-MM")


def monthly_history(bill: DataFrame, purchase: DataFrame) -> DataFrame:
    """Sales and purchase headline figures for every month holding a bill or a purchase."""
    sales = once(bill, "bill_id").groupBy(_month("bill_date").alias("month")).agg(
        F.sum("total_amount").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    buys = once(purchase, "purchase_id").groupBy(_month("purchase_date").alias("month")).agg(
        F.sum("total_amount").alias("_p"), F.count(F.lit(1)).alias("_m")
    )
    j = sales.join(buys, "month", "full")
    s = F.coalesce("_s", zero_money())
    p = F.coalesce("_p", zero_money())
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return j.select(
        "month", money(s).alias("sales_total"), n.alias("bill_count"),
        F.when(n > 0, F.round(s / n, 2)).otherwise(0).cast("decimal(18,2)").alias("avg_bill"),
        money(p).alias("purchase_total"), F.coalesce("_m", F.lit(0)).cast("bigint").alias("purchase_count"),
        money(s - p).alias("gross_delta"),
    )


def daily_history(bill: DataFrame, purchase: DataFrame) -> DataFrame:
    """Dense daily series from the first to the last day with a bill or purchase, gaps as 0."""
    sales = once(bill, "bill_id").groupBy(F.to_date("bill_date").alias("day")).agg(
        F.sum("total_amount").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    buys = once(purchase, "purchase_id").groupBy(F.col("purchase_date").alias("day")).agg(
        F.sum("total_amount").alias("_p"), F.count(F.lit(1)).alias("_m")
    )
    # repeated rows do not move the first or last day
    days = bill.agg(F.min(F.to_date("bill_date")).alias("a"), F.max(F.to_date("bill_date")).alias("b")).unionByName(
        purchase.agg(F.min("purchase_date").alias("a"), F.max("purchase_date").alias("b")))
    spine = days.agg(F.min("a").alias("a"), F.max("b").alias("b")).filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 day"))).alias("day")
    )
    return spine.join(sales, "day", "left").join(buys, "day", "left").select(
        "day",
        money(F.coalesce("_s", zero_money())).alias("sales_total"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("bill_count"),
        money(F.coalesce("_p", zero_money())).alias("purchase_total"),
        F.coalesce("_m", F.lit(0)).cast("bigint").alias("purchase_count"),
    )


def top_medicines_by_month(bill: DataFrame, bill_line: DataFrame, medicine: DataFrame, k: int = 8) -> DataFrame:
    """The report's best sellers for every month; aggregated per (month, medicine) before ranking."""
    bills = once(bill, "bill_id").select("bill_id", _month("bill_date").alias("month"))
    per = lines_of(bills, bill_line).groupBy("month", "medicine_id").agg(
        F.sum("quantity").cast("bigint").alias("qty_sold"),
        money(F.sum(F.col("quantity") * F.col("selling_price"))).alias("revenue"),
    )
    named = per.join(medicine.select("medicine_id", "medicine_name"), "medicine_id")
    ranked = top_k_per_group(named, ["month"], [F.col("qty_sold").desc(), F.col("revenue").desc(), "medicine_id"], k)
    return ranked.select("month", "position", "medicine_id", "medicine_name", "qty_sold", "revenue")


def employee_monthly_sales(bill: DataFrame, employee: DataFrame) -> DataFrame:
    """Bills and sales per stored emp_id (NULL its own group) and month, known or removed."""
    per = once(bill, "bill_id").groupBy("emp_id", _month("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bill_count"), money(F.sum("total_amount")).alias("total_sales")
    )
    names = employee.select("emp_id", "username", F.lit(True).alias("_k"))
    return per.join(names, "emp_id", "left").select(
        "emp_id", "month", F.coalesce("username", F.lit("-")).alias("username"),
        F.coalesce("_k", F.lit(False)).alias("known"), "bill_count", "total_sales",
    )


def medicine_daily_demand(bill: DataFrame, bill_line: DataFrame) -> DataFrame:
    """Units, revenue and lines per medicine per calendar day, over lines whose bill exists.

    The hot medicine is combined map-side by the partial aggregate, so its rows
    never meet in one task before they are summed.
    """
    bills = once(bill, "bill_id").select("bill_id", F.to_date("bill_date").alias("day"))
    return lines_of(bills, bill_line).groupBy("medicine_id", "day").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum(F.col("quantity") * F.col("selling_price"))).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def customer_count_by_month(bill: DataFrame) -> DataFrame:
    """Exact bill count and sketched distinct customers (contact digits) per month."""
    digits = F.regexp_replace(F.coalesce("customer_contact", F.lit("")), "[^0-9]", "")
    return once(bill, "bill_id").groupBy(_month("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.approx_count_distinct(F.when(digits != "", digits), CUSTOMER_SKETCH_RSD).cast("double").alias("customers"),
    )


def bill_amount_quantiles(bill: DataFrame) -> DataFrame:
    """Exact bill count and sketched p50, p90, p99 of stored bill totals per month."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return once(bill, "bill_id").groupBy(_month("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bill_count"), q.alias("_q")
    ).select("month", "bill_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def chart_documents(bill: DataFrame, bill_line: DataFrame, purchase: DataFrame, medicine: DataFrame, first_month: str, last_month: str,
                    k: int = 8) -> DataFrame:
    """The monthly report's four charts for every month of a range, each as arrays and as a JSON document.

    Days without sales or purchases count 0. A month without payments or
    best sellers shows one 'No Data' label with the value 0. A chart holds a
    month's days, its payment methods or its ``k`` best sellers, which are
    summed before they are gathered.
    """
    first, last = month_bounds(first_month)[0], month_bounds(last_month)[1]
    bills, purchases = bills_in(bill, first, last), purchases_in(purchase, first, last)
    days = day_spine(bill.sparkSession, first, last)
    sold = bills.groupBy(F.to_date("bill_date").alias("day")).agg(F.sum("total_amount").alias("amount"))
    bought = purchases.groupBy(F.col("purchase_date").alias("day")).agg(F.sum("total_amount").alias("amount"))
    method = F.col("payment_method")
    payments = bills.groupBy(_month("bill_date").alias("month"), "payment_method").agg(F.sum("total_amount").alias("amount"))
    best = top_medicines_by_month(bills, bill_line, medicine, k)

    def points(rows: DataFrame, chart: str, month, order, label, value) -> DataFrame:
        return rows.select(month.alias("month"), F.lit(chart).alias("chart"), F.struct(
            *[c.alias(f"o{i}") for i, c in enumerate(order)], label.alias("label"), F.coalesce(value, F.lit(0)).cast("double").alias("value")).alias("point"))
    no_text, day = F.lit(""), F.date_format("day", "yyyy-MM-dd")
    zero = F.lit(0).cast("decimal(38,2)")
    every = (
        points(days.join(sold, "day", "left"), "daily_sales", _month("day"), [zero, F.lit(0), day], day_label("day"), F.col("amount"))
        .unionByName(points(days.join(bought, "day", "left"), "daily_purchases", _month("day"), [zero, F.lit(0), day], day_label("day"), F.col("amount")))
        .unionByName(points(payments, "payment_mix", F.col("month"), [(-F.col("amount")).cast("decimal(38,2)"), method.isNull().cast("int"), method],
                            F.coalesce(method, F.lit("Unknown")), F.col("amount")))
        .unionByName(points(best, "top_medicines", F.col("month"), [zero, F.col("position"), no_text], F.col("medicine_name"), F.col("qty_sold"))))
    charts = every.groupBy("month", "chart").agg(F.array_sort(F.collect_list("point")).alias("points"))
    frame = days.select(_month("day").alias("month")).distinct().withColumn(
        "chart", F.explode(F.array(*map(F.lit, ("payment_mix", "top_medicines", "daily_sales", "daily_purchases")))))
    filled = frame.join(charts, ["month", "chart"], "left").select(
        "month", "chart", F.coalesce(F.col("points.label"), F.array(F.lit("No Data"))).alias("labels"),
        F.coalesce(F.col("points.value"), F.array(F.lit(0.0))).alias("values"))
    return filled.withColumn("document", F.to_json(F.struct("labels", "values")))
