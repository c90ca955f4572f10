"""Stock status, listings, alerts and first-expiry-first-out selection.

Stock comes conformed (:func:`dispensary.sources.tables.conform_stock`):
``expiry_date`` is a DATE or NULL and ``expiry_is_zero`` marks the zero date.
NULL and unparseable expiries are never sellable; pages disagree on whether
they count as expired, and each operator keeps its page's rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.operators.common import as_date, date_lit, money
from dispensary.operators.numbering import top_k, with_position
from dispensary.operators.reports import lines_of


def expiry_class() -> Column:
    """Sort class of an expiry: 0 for NULL or unparseable, 1 for the zero date, 2 for a real date."""
    return (
        F.when(F.col("expiry_is_zero"), F.lit(1))
        .when(F.col("expiry_date").isNull(), F.lit(0))
        .otherwise(F.lit(2))
    )


def status_of(as_of: dt.date | str) -> Column:
    """Inventory label: Expired, Out of Stock, Low Stock or In Stock, first match wins."""
    d = date_lit(as_date(as_of))
    return (
        F.when(F.col("expiry_date").isNull() | (F.col("expiry_date") < d), F.lit("Expired"))
        .when(F.col("quantity") <= 0, F.lit("Out of Stock"))
        .when(F.col("quantity") <= 10, F.lit("Low Stock"))
        .otherwise(F.lit("In Stock"))
    )


def stock_status(stock: DataFrame, as_of: dt.date | str) -> DataFrame:
    return stock.select("stock_id", "medicine_id", "quantity", status_of(as_of).alias("status"))


def known_batches(stock: DataFrame, medicine: DataFrame) -> DataFrame:
    """Batches of catalogued medicines, with the medicine name."""
    return stock.join(medicine.select("medicine_id", "medicine_name"), "medicine_id")


def stock_list(stock: DataFrame, medicine: DataFrame, as_of: dt.date | str, status: str = "all") -> DataFrame:
    """Batches of known medicines with name and status, soonest expiry first.

    ``status`` is one of the inventory filters ('expired', 'out_of_stock',
    'low_stock', 'in_stock'); any other value lists every batch.
    """
    rows = known_batches(stock, medicine).filter(filter_condition(status, as_of))
    rows = rows.withColumn("status", status_of(as_of)).withColumn("_c", expiry_class())
    ranked = with_position(rows, ["_c", "expiry_date", "stock_id"])
    return ranked.select(
        "position", "stock_id", "medicine_id", "medicine_name", "batch_no", "expiry_date",
        "expiry_is_zero", "quantity", "selling_price", "status",
    )


STOCK_FILTERS = ("expired", "out_of_stock", "low_stock", "in_stock")


def filter_condition(name: str, as_of: dt.date | str) -> Column:
    """The inventory page's filter; an unknown name means every batch."""
    d = date_lit(as_date(as_of))
    fresh = F.col("expiry_date") >= d
    q = F.col("quantity")
    return {
        "expired": F.col("expiry_is_zero") | (F.col("expiry_date") < d),
        "out_of_stock": fresh & (q <= 0),
        "low_stock": fresh & q.between(1, 10),
        "in_stock": fresh & (q > 10),
    }.get(name, F.lit(True))


def stock_list_by_filter(stock: DataFrame, medicine: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The four inventory filters as ordered lists: zero date first, then expiry, then stock_id.

    The filters are disjoint, so each batch is tagged with its one filter and
    positions are numbered within each filter in one pass.
    """
    tag = F.lit(None).cast("string")
    for name in reversed(STOCK_FILTERS):
        tag = F.when(filter_condition(name, as_of), F.lit(name)).otherwise(tag)
    rows = known_batches(stock, medicine).withColumn("filter", tag).filter(F.col("filter").isNotNull())
    ranked = with_position(rows, [F.col("expiry_is_zero").desc(), "expiry_date", "stock_id"], group=["filter"])
    return ranked.select("filter", "position", "stock_id", "medicine_name", "expiry_date", "quantity")


def sellable(as_of: dt.date | str | Column) -> Column:
    """Quantity above 0 and a real expiry on or after the day; a batch sells on its expiry day."""
    d = as_of if isinstance(as_of, Column) else date_lit(as_date(as_of))
    return (F.col("quantity") > 0) & F.col("expiry_date").isNotNull() & (F.col("expiry_date") >= d)


def sellable_stock(stock: DataFrame, as_of: dt.date | str) -> DataFrame:
    return stock.filter(sellable(as_of)).select(
        "stock_id", "medicine_id", "batch_no", "expiry_date", "quantity", "selling_price"
    )


def fefo_batch(stock: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per medicine, the sellable batch with the earliest expiry, then the lowest stock_id.

    ``min_by`` over a struct is a plain aggregate, so it combines map-side and a
    medicine with many batches never gathers them in one place.
    """
    best = F.min(F.struct("expiry_date", "stock_id", "quantity", "selling_price"))
    return (
        stock.filter(sellable(as_of)).groupBy("medicine_id").agg(best.alias("b"))
        .select("medicine_id", "b.stock_id", "b.expiry_date", "b.quantity", "b.selling_price")
    )


def stock_alerts(stock: DataFrame, medicine: DataFrame, as_of: dt.date | str, k: int = 10) -> DataFrame:
    """Most urgent batches: expired (real past date) first, then empty, then low (below 10)."""
    d = date_lit(as_date(as_of))
    expired = F.col("expiry_date").isNotNull() & (F.col("expiry_date") < d)
    rows = known_batches(stock, medicine).filter((F.col("quantity") < 10) | expired).select(
        "*",
        F.when(expired, 1).when(F.col("quantity") == 0, 2).otherwise(3).alias("_priority"),
        expiry_class().alias("_c"),
    )
    ranked = top_k(rows, ["_priority", "quantity", "_c", "expiry_date", "stock_id"], k)
    label = (
        F.when(F.col("_priority") == 1, "Expired")
        .when(F.col("quantity") <= 0, "Out of Stock")
        .otherwise("Low Stock")
    )
    return ranked.select(
        "position", "stock_id", "medicine_id", "medicine_name", "batch_no", "quantity", "expiry_date",
        label.alias("label"),
    )


def product_stock_totals(medicine: DataFrame, stock: DataFrame, search: str | None = None,
                         sort_by: str = "id") -> DataFrame:
    """Every medicine with its summed quantity over all batches (0 if none), numbered in order.

    ``search`` keeps medicines whose name or id matches '%search%' case-insensitively
    (untrimmed; '%' and '_' act as wildcards, a backslash is literal). ``sort_by``
    is 'name' (lower-cased name, then id) or anything else for id order. Stock is
    aggregated per medicine before the join.
    """
    meds = medicine
    if search:
        pattern = F.lit("%" + search.lower().replace("\\", "\\\\") + "%")
        meds = meds.filter(F.like(F.lower("medicine_name"), pattern) | F.like(F.lower("medicine_id"), pattern))
    per_med = stock.groupBy("medicine_id").agg(F.sum("quantity").alias("q"))
    rows = meds.join(per_med, "medicine_id", "left").withColumn(
        "total_quantity", F.coalesce("q", F.lit(0)).cast("bigint")
    )
    order = [F.lower("medicine_name"), "medicine_id"] if sort_by == "name" else ["medicine_id"]
    return with_position(rows, order).select(
        "position", "medicine_id", "medicine_name", "description", "total_quantity"
    )


def inventory_page(medicine: DataFrame, stock: DataFrame, search: str, sort_by: str, stock_status: str, as_of: dt.date | str) -> DataFrame:
    """The inventory page's two lists: products by ``search`` and ``sort_by``, and batches by ``stock_status``.

    See ``product_stock_totals`` and ``stock_list`` for what the arguments do.
    """
    products = product_stock_totals(medicine, stock, search, sort_by).select(
        F.lit("products").alias("section"), "position", F.col("medicine_id").alias("record_id"), "medicine_name",
        F.col("total_quantity").alias("quantity"))
    batches = stock_list(stock, medicine, as_of, stock_status).select(
        F.lit("stock").alias("section"), "position", F.col("stock_id").alias("record_id"), "medicine_name", F.col("quantity").cast("bigint"))
    return products.unionByName(batches)


def stock_expiry_exposure(stock: DataFrame) -> DataFrame:
    """Quantity and selling value of in-stock batches by month of expiry ('zero' and 'none' apart)."""
    key = (
        F.when(F.col("expiry_is_zero"), F.lit("zero"))
        .when(F.col("expiry_date").isNull(), F.lit("none"))
        .otherwise(F.date_format("expiry_date", "yyyy-MM"))
    )
    return stock.filter(F.col("quantity") > 0).groupBy(key.alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money(F.sum(F.col("quantity") * F.col("selling_price"))).alias("value"),
    )


def duplicate_batches(stock: DataFrame) -> DataFrame:
    """(medicine_id, batch_no) pairs, compared exactly, held by two or more batches."""
    return (
        stock.groupBy("medicine_id", "batch_no")
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sort_array(F.collect_list("stock_id")).alias("stock_ids"),
        )
        .filter(F.col("batch_count") >= 2)
    )



def expiry_loss_forecast(stock: DataFrame, bills: DataFrame, bill_line: DataFrame, medicine: DataFrame,
                         as_of: dt.date | str, window_days: int = 90) -> DataFrame:
    """Sellable stock likely to expire before it sells at the recent rate of demand.

    Demand is the units sold over the ``window_days`` days ending on as_of.
    Each medicine's sellable batches are used up in first-expiry-first-out
    order: by a batch's expiry day, floor(units x days / window) units will
    have sold (days counted from as_of through the expiry day), less what
    earlier batches sold before they expired; the rest of the batch is at risk. ``bills`` are the
    bills of the window, one per bill_id. Per medicine with sellable stock:
    units sold in the window, on hand, units and selling value at risk, and
    the first expiry day with a loss. Batches are ordered within one
    medicine's window, so no single partition holds more than one medicine.
    """
    d = as_date(as_of)
    sold = lines_of(bills.select("bill_id"), bill_line).groupBy("medicine_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold")
    )
    w = Window.partitionBy("medicine_id").orderBy("expiry_date", "stock_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    days = F.datediff("expiry_date", date_lit(d)) + 1
    batches = stock.filter(sellable(d)).join(sold, "medicine_id", "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint")
    ).withColumn("_stocked", F.sum("quantity").over(upto)).withColumn(
        "_demand", F.floor(F.col("units_sold") * days / F.lit(window_days)).cast("bigint")
    )
    # sold up to a batch: all stock so far, less the largest shortfall of demand met on the way
    batches = batches.withColumn(
        "_sold", F.col("_stocked") + F.least(F.lit(0), F.min(F.col("_demand") - F.col("_stocked")).over(upto)))
    sells_here = F.col("_sold") - F.coalesce(F.lag("_sold").over(w), F.lit(0))
    batches = batches.withColumn("_risk", (F.col("quantity") - sells_here).cast("bigint"))
    per_med = batches.groupBy("medicine_id").agg(
        F.first("units_sold").alias("units_sold_window"),
        F.sum("quantity").cast("bigint").alias("on_hand"),
        F.sum("_risk").cast("bigint").alias("units_at_risk"),
        money(F.sum(F.col("_risk") * F.col("selling_price"))).alias("value_at_risk"),
        F.min(F.when(F.col("_risk") > 0, F.col("expiry_date"))).alias("first_loss_date"),
    )
    return per_med.join(medicine.select("medicine_id", "medicine_name"), "medicine_id", "left").select(
        "medicine_id", "medicine_name", "units_sold_window", "on_hand", "units_at_risk", "value_at_risk",
        "first_loss_date",
    )
