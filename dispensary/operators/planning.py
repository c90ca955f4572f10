"""Margins, demand forecasts and orders, from sales and purchase histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.dates import month_bounds
from dispensary.operators.common import as_date, date_lit, money, once
from dispensary.operators.history import medicine_daily_demand
from dispensary.operators.inventory import sellable_stock
from dispensary.operators.numbering import total_before
from dispensary.operators.reports import bills_in, sold_per_medicine

#: Units per stretch in which sold and received units of a medicine are matched.
STRETCH = 512
#: What a forecast may weigh: days after which a sale counts half, and days of average demand added to a medicine's own.
HALF_LIVES, PRIOR_DAYS = (30, 90, 270), (0, 15, 60)
WEIGHT = 1_000_000


def _in_stretches(lines: DataFrame, chunk: str, order: list[str]) -> DataFrame:
    """Lines with the units they cover, counted per medicine in order, cut into stretches of STRETCH units.

    A medicine's lines are counted within each ``chunk`` and the chunks then
    added up, so the best seller's lines never meet in one task.
    """
    counted = total_before(lines, ["medicine_id"], chunk, order, "quantity", "_first")
    last = F.col("_first") + F.col("quantity")
    part = F.explode(F.sequence(F.expr(f"_first div {STRETCH}"), F.expr(f"(_first + quantity - 1) div {STRETCH}")))
    return counted.withColumn("_last", last).withColumn("stretch", part).withColumn(
        "first", F.greatest("_first", F.col("stretch") * STRETCH)).withColumn(
        "last", F.least("_last", (F.col("stretch") + 1) * STRETCH)).drop("_first", "_last")


def fifo_gross_margin(bill: DataFrame, bill_line: DataFrame, purchase: DataFrame, purchase_line: DataFrame) -> DataFrame:
    """Revenue less cost per medicine and month of sale, where the n-th unit sold cost what the n-th unit received did.

    Units sold beyond the last one received have no cost, and their revenue is
    left out. Sold and received lines meet by stretches of units, so a stretch
    holds at most STRETCH lines of either side, however much a medicine sells.
    """
    bills = once(bill.select("bill_id", "bill_date"), "bill_id")
    sold = once(bill_line.filter("quantity > 0"), "bill_detail_id").join(bills, "bill_id").select(
        "medicine_id", "bill_date", "bill_detail_id", F.col("quantity").cast("bigint"), "selling_price",
        F.date_format("bill_date", "yyyy-MM").alias("month"), F.date_trunc("hour", "bill_date").alias("hour"))
    receipts = once(purchase.select("purchase_id", "purchase_date"), "purchase_id")
    received = once(purchase_line.filter("quantity > 0"), "purchase_detail_id").join(receipts, "purchase_id").select(
        "medicine_id", "purchase_date", "purchase_detail_id", F.col("quantity").cast("bigint"), "cost_price")
    ours = _in_stretches(sold, "hour", ["bill_date", "bill_detail_id"])
    theirs = _in_stretches(received, "purchase_date", ["purchase_detail_id"]).select(
        "medicine_id", "stretch", F.col("first").alias("_first"), F.col("last").alias("_last"), "cost_price")
    costed = ours.join(theirs, ["medicine_id", "stretch"]).withColumn(
        "units", F.least("last", "_last") - F.greatest("first", "_first")).filter("units > 0")
    every = sold.select("medicine_id", "month", F.col("quantity").alias("sold")).unionByName(
        costed.select("medicine_id", "month", "units", (F.col("units") * F.col("selling_price")).alias("revenue"),
                      (F.col("units") * F.col("cost_price")).alias("cost")), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return every.groupBy("medicine_id", "month").agg(
        total("sold").cast("bigint").alias("units_sold"), (total("sold") - total("units")).cast("bigint").alias("uncosted_units"),
        money(total("revenue")).alias("revenue"), money(total("cost")).alias("cost"),
        money(total("revenue") - total("cost")).alias("margin"))


def _weight_of_days(days: int, half_life: int) -> int:
    return sum(int(WEIGHT * 0.5 ** (age / half_life)) for age in range(days))


def demand_forecast(bill: DataFrame, bill_line: DataFrame, month: str) -> DataFrame:
    """Units of each medicine that will sell in a month, from the days before it, beside those that did sell.

    A medicine's daily rate is its average over the history, recent days
    weighing more, drawn towards the average medicine's rate. How fast weights
    fall and how far rates are drawn is learned: the last month before the
    forecast is forecast from the days before it with every choice, and the one
    with the least total error is used. Weights are whole numbers, so sums do
    not depend on their order and reruns agree.
    """
    first, last = month_bounds(month)
    trial_last = first - dt.timedelta(days=1)
    trial_first = trial_last.replace(day=1)
    daily = medicine_daily_demand(bill, bill_line).select("medicine_id", "day", "units")
    start = daily.filter(F.col("day") < date_lit(trial_first)).agg(F.min("day")).first()[0] or trial_first

    def weighted(cut: dt.date, half_life: int):
        age = F.datediff(date_lit(cut), F.col("day")) - 1
        weight = F.floor(F.lit(WEIGHT) * F.pow(F.lit(0.5), age / half_life))
        return F.coalesce(F.sum(F.when(F.col("day") < date_lit(cut), F.col("units") * weight)), F.lit(0))

    def sold(a: dt.date, b: dt.date):
        return F.coalesce(F.sum(F.when(F.col("day").between(date_lit(a), date_lit(b)), F.col("units"))), F.lit(0))
    cuts = {"trial": trial_first, "final": first}
    per = daily.groupBy("medicine_id").agg(
        F.min("day").alias("since"), sold(trial_first, trial_last).alias("trial_units"), sold(first, last).alias("actual_units"),
        *[weighted(cut, h).alias(f"{name}_{h}") for name, cut in cuts.items() for h in HALF_LIVES]).filter(
        F.col("since") < date_lit(first)).checkpoint(eager=True)
    means = per.agg(F.count("*").alias("n"), *[F.sum(f"{name}_{h}").alias(f"{name}_{h}") for name in cuts for h in HALF_LIVES]).first()

    def forecast(name: str, half_life: int, prior: int, days: int):
        seen = max(1, _weight_of_days((cuts[name] - start).days, half_life))
        average = (means[f"{name}_{half_life}"] or 0) / seen / max(1, means["n"])
        rate = (F.col(f"{name}_{half_life}") + prior * WEIGHT * average) / (seen + prior * WEIGHT)
        return F.greatest(F.lit(0.0), rate * days)
    choices = [(h, k) for h in HALF_LIVES for k in PRIOR_DAYS]
    errors = per.agg(*[F.sum(F.round(1000 * F.abs(forecast("trial", h, k, trial_last.day) - F.col("trial_units"))).cast("bigint"))
                       for h, k in choices]).first()
    best = min(range(len(choices)), key=lambda i: errors[i] or 0)
    return per.select("medicine_id", forecast("final", *choices[best], last.day).alias("forecast_units"), F.col("actual_units").cast("bigint"))


def reorder_plan(medicine: DataFrame, stock: DataFrame, bill: DataFrame, bill_line: DataFrame, purchase: DataFrame,
                 purchase_line: DataFrame, vendor: DataFrame, as_of: dt.date | str, days: int = 90, cover: int = 30) -> DataFrame:
    """What to order so that sellable stock covers ``cover`` days of the last ``days`` days' demand.

    Vendor and cost are those of the medicine's latest purchase from a known vendor.
    """
    last = as_date(as_of)
    demand = sold_per_medicine(bills_in(bill, last - dt.timedelta(days=days - 1), last).select("bill_id"), bill_line)
    on_hand = sellable_stock(stock, last).groupBy("medicine_id").agg(F.sum("quantity").alias("on_hand"))
    receipts = once(purchase.select("purchase_id", "purchase_date", "vendor_id"), "purchase_id").join(vendor.select("vendor_id"), "vendor_id", "left_semi")
    latest = once(purchase_line, "purchase_detail_id").join(receipts, "purchase_id").groupBy("medicine_id").agg(
        F.max_by(F.struct("vendor_id", "cost_price"), F.struct("purchase_date", "purchase_detail_id")).alias("latest"))
    needed = F.ceil(F.col("demand_units") * cover / days) - F.col("on_hand")
    return (
        medicine.select("medicine_id").join(demand.select("medicine_id", F.col("qty_sold").alias("demand_units")), "medicine_id", "left")
        .join(on_hand, "medicine_id", "left").na.fill(0, ["demand_units", "on_hand"])
        .withColumn("order_quantity", needed).filter("order_quantity > 0").join(latest, "medicine_id", "left")
        .select("medicine_id", F.col("demand_units").cast("bigint"), F.col("on_hand").cast("bigint"), "order_quantity", "latest.vendor_id",
                "latest.cost_price", money(F.col("order_quantity") * F.col("latest.cost_price")).alias("order_value")))
