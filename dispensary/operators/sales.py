"""Sale validation, first-expiry-first-out allocation and sale posting.

Allocation is sequential within a medicine: each valid request, in
request_seq order, draws on the one earliest-expiring batch that is sellable on
its day, never spills into a second batch, and a rejection consumes nothing,
so no running sum can stand in for it. Medicines are independent. Requests and
sellable batches are hash-partitioned by medicine and sorted, and one streaming
pass per partition (``mapInPandas``) carries the batch balances of the current
medicine only: memory is bounded by one medicine's batches, never by its
requests, and sorted input spills to disk like any Spark sort. Everything else
(validation, prices, amounts, ids, the new stock) is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ids import format_id, id_number
from dispensary.operators import fefo_pass
from dispensary.functions.text import clean, utf8_bytes
from dispensary.operators.common import money, reuse
from dispensary.operators.numbering import max_id_number, with_position

PAYMENT_METHODS = ("Cash", "UPI", "Card")
CONTACT_PATTERN = r"^[0-9+\- \t\n\x0b\x0c\r]{7,20}\z"
MAX_QUANTITY = 10000
MAX_NAME_BYTES = 100

OUTCOMES = ("ok", "no_stock", "insufficient_stock")


def validate_sale_requests(requests: DataFrame, employee: DataFrame) -> DataFrame:
    """First failing check of each sale post, else 'ok'.

    Order of checks: bad_name, bad_contact, no_employee, bad_payment,
    no_medicine, bad_quantity, unknown_employee. Returns request_seq,
    request_ts, outcome, the trimmed fields and quantity_value (set when the
    outcome is 'ok' or 'unknown_employee').
    """
    t = requests.select(
        "request_seq", "request_ts",
        *[clean(c).alias(c) for c in ("customer_name", "customer_contact", "emp_id", "payment_method",
                                      "medicine_id", "quantity")],
    )
    known = employee.select(F.col("emp_id").alias("_known")).distinct()
    t = t.join(known, t["emp_id"] == known["_known"], "left")
    q = F.col("quantity")
    digits = q.rlike(r"^[0-9]+\z")
    value = q.try_cast("decimal(38,0)")
    outcome = (
        F.when((F.col("customer_name") == "") | (utf8_bytes("customer_name") > MAX_NAME_BYTES), "bad_name")
        .when(~F.col("customer_contact").rlike(CONTACT_PATTERN), "bad_contact")
        .when(F.col("emp_id") == "", "no_employee")
        .when(~F.col("payment_method").isin(*PAYMENT_METHODS), "bad_payment")
        .when(F.col("medicine_id") == "", "no_medicine")
        .when(~digits | value.isNull() | (value <= 0) | (value > MAX_QUANTITY), "bad_quantity")
        .when(F.col("_known").isNull(), "unknown_employee")
        .otherwise("ok")
    )
    return t.withColumn("outcome", outcome).select(
        "request_seq", "request_ts", "outcome", "customer_name", "customer_contact", "emp_id",
        "payment_method", "medicine_id",
        F.when(F.col("outcome").isin("ok", "unknown_employee"), value.cast("int")).alias("quantity_value"),
    )


def allocate_sales(valid: DataFrame, stock: DataFrame) -> DataFrame:
    """First expiry, first out over valid requests, one at a time in request_seq order.

    ``valid``: request_seq, request_ts, medicine_id, quantity_value (already
    'ok'). ``stock``: conformed batches. Returns request_seq, outcome ('ok',
    'no_stock', 'insufficient_stock'), stock_id, available, amount.

    Medicines without any batch that could ever sell are settled as 'no_stock'
    by an anti join and never enter the ordered pass.
    """
    req = valid.select(
        "request_seq", "medicine_id",
        F.unix_date(F.to_date("request_ts")).alias("day"),
        F.col("quantity_value").alias("quantity"),
    )
    candidates = stock.filter((F.col("quantity") > 0) & F.col("expiry_date").isNotNull()).select(
        "medicine_id", "stock_id", F.unix_date("expiry_date").alias("day"), "quantity",
        (F.col("selling_price") * 100).cast("bigint").alias("price_cents"),
    )
    stocked = candidates.select("medicine_id").distinct()
    hopeless = req.join(stocked, "medicine_id", "left_anti").select(
        "request_seq", F.lit("no_stock").alias("outcome"),
        F.lit(None).cast("string").alias("stock_id"), F.lit(None).cast("int").alias("available"),
        "quantity", F.lit(None).cast("bigint").alias("price_cents"),
    )
    live = req.join(stocked, "medicine_id", "left_semi")
    stream = (
        candidates.select("medicine_id", F.lit(0).alias("kind"), "day", "stock_id", "quantity", "price_cents",
                          F.lit(None).cast("bigint").alias("request_seq"))
        .unionByName(live.select("medicine_id", F.lit(1).alias("kind"), "day",
                                 F.lit(None).cast("string").alias("stock_id"), "quantity",
                                 F.lit(None).cast("bigint").alias("price_cents"), "request_seq"))
    )
    # batches first in (expiry, stock_id) order, then requests in request_seq order
    ordered = stream.repartition("medicine_id").sortWithinPartitions(
        "medicine_id", "kind",
        F.when(F.col("kind") == 0, F.col("day")),
        F.when(F.col("kind") == 0, F.col("stock_id")),
        "request_seq",
    )
    drawn = ordered.mapInPandas(fefo_pass.allocate_partition, fefo_pass.OUTPUT_SCHEMA)
    amount = money(F.col("quantity").cast("decimal(20,0)") * F.col("price_cents") / 100)
    return drawn.unionByName(hopeless).select(
        "request_seq", "outcome", "stock_id", "available",
        F.when(F.col("outcome") == "ok", amount).alias("amount"),
    )


def stock_after_draws(stock_raw: DataFrame, allocations: DataFrame, quantities: DataFrame) -> DataFrame:
    """The stock extract with every accepted draw subtracted from its batch."""
    draws = allocations.filter(F.col("outcome") == "ok").join(quantities, "request_seq").groupBy("stock_id").agg(
        F.sum("quantity_value").alias("_drawn")
    )
    return stock_raw.join(draws, "stock_id", "left").select(
        "stock_id", "medicine_id", "batch_no", "expiry_date",
        (F.col("quantity") - F.coalesce("_drawn", F.lit(0))).cast("int").alias("quantity"),
        "selling_price",
    )


@dataclass
class PostedSales:
    """Everything one posting run of sale requests produces."""

    outcomes: DataFrame
    bills: DataFrame
    bill_lines: DataFrame
    stock: DataFrame


def post_sales(
    requests: DataFrame, employee: DataFrame, stock: DataFrame, stock_raw: DataFrame, bill: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> PostedSales:
    """Validate, allocate and number sales; returns outcomes, new bills and lines, and the new stock.

    Accepted requests take bill ids 'BILL' + consecutive numbers above the
    largest existing one, in request_seq order; the line id is 'BD' plus the
    same number. Totals are quantity x batch price with no tax or discount.
    ``materialize`` (for example write-and-read-back) is applied to the
    numbered outcomes, which every other output derives from.
    """
    checked = reuse(validate_sale_requests(requests, employee))
    valid = checked.filter(F.col("outcome") == "ok")
    # the numbering and the outcomes both read the allocation; the ordered pass runs once
    alloc = reuse(allocate_sales(valid, stock))
    outcomes = checked.join(alloc.withColumnRenamed("outcome", "_alloc"), "request_seq", "left").select(
        "request_seq", "request_ts",
        F.coalesce("_alloc", "outcome").alias("outcome"),
        "stock_id", "available", "amount",
        F.col("quantity_value").alias("quantity"),
        "emp_id", "customer_name", "customer_contact", "payment_method", "medicine_id",
    )
    accepted = with_position(outcomes.filter(F.col("outcome") == "ok"), ["request_seq"], "_n")
    accepted = accepted.withColumn("_num", F.col("_n") + max_id_number(bill, "bill_id", 4).scalar())
    numbers = accepted.select("request_seq", format_id("BILL", "_num").alias("bill_id"))
    result = outcomes.join(numbers, "request_seq", "left")
    result = materialize(result) if materialize is not None else reuse(result)
    accepted = result.filter(F.col("outcome") == "ok").withColumn("_num", id_number("bill_id", 4))
    bills = accepted.select(
        format_id("BILL", "_num").alias("bill_id"), "emp_id", F.col("request_ts").alias("bill_date"),
        F.col("amount").cast("decimal(18,2)").alias("total_amount"), "payment_method",
        "customer_name", "customer_contact",
    )
    # the amount is quantity x batch price exactly, so the price is recovered without a join
    lines = accepted.select(
        format_id("BD", "_num").alias("bill_detail_id"), format_id("BILL", "_num").alias("bill_id"),
        "medicine_id", F.col("quantity").cast("int"),
        (F.col("amount") / F.col("quantity")).cast("decimal(12,2)").alias("selling_price"),
    )
    new_stock = stock_after_draws(stock_raw, accepted.select("request_seq", "outcome", "stock_id"),
                                  accepted.select("request_seq", F.col("quantity").alias("quantity_value")))
    return PostedSales(outcomes=result, bills=bills, bill_lines=lines, stock=new_stock)


def sale_outcomes(posted: DataFrame) -> DataFrame:
    """The per-request view of a posting run."""
    return posted.select(
        "request_seq", "outcome", "bill_id", "stock_id",
        F.col("quantity").cast("int"), F.col("available").cast("int"), money(F.col("amount")).alias("amount"),
    )


def sale_outcome_summary(posted: DataFrame) -> DataFrame:
    """Requests per calendar day and outcome, with units and money of accepted ones."""
    ok = F.col("outcome") == "ok"
    return posted.groupBy(F.to_date("request_ts").alias("request_day"), "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(ok, F.col("quantity"))), F.lit(0)).cast("bigint").alias("quantity_sold"),
        money(F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0))).alias("amount"),
    )


def rejections_by_employee(checked: DataFrame) -> DataFrame:
    """Field-check rejections per posted employee id, calendar day and reason, with that day's post count."""
    day = F.to_date("request_ts").alias("request_day")
    posts = checked.groupBy("emp_id", day).agg(F.count(F.lit(1)).alias("posts"))
    rejected = checked.filter(F.col("outcome") != "ok").groupBy("emp_id", day, "outcome").agg(
        F.count(F.lit(1)).alias("requests"))
    return rejected.join(posts, ["emp_id", "request_day"]).select(
        "emp_id", "request_day", "outcome", "requests", "posts")


_POSTED_FIELDS = ("customer_name", "customer_contact", "emp_id", "payment_method", "medicine_id",
                  "medicine_query", "quantity")


def double_submits(requests: DataFrame) -> DataFrame:
    """Posts whose fields all equal (NULL equal to NULL) those of the post just before in request_seq.

    ``lag`` over one global order would put every request in one task, so the
    previous request is found by a self join on request_seq rank: each request
    is numbered in order (range-partitioned) and joined to number - 1.
    """
    numbered = with_position(requests, ["request_seq"], "_n")
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col("request_seq").alias("previous_seq"),
        F.col("request_ts").alias("_pts"), *[F.col(c).alias(f"_p_{c}") for c in _POSTED_FIELDS],
    )
    same = F.lit(True)
    for c in _POSTED_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return numbered.join(prev, "_n").filter(same).select(
        "request_seq", "previous_seq",
        F.timestamp_diff("MICROSECOND", F.col("_pts"), F.col("request_ts")).alias("_us"),
    ).select(
        "request_seq", "previous_seq",
        F.when(F.col("_us") >= 0, F.floor(F.col("_us") / 1000000)).otherwise(-F.floor(-F.col("_us") / 1000000))
        .cast("bigint").alias("gap_seconds"),
    )


def next_ids(bill: DataFrame, purchase: DataFrame, purchase_line: DataFrame,
             medicine: DataFrame, stock: DataFrame) -> DataFrame:
    """The next id each posting job would hand out, per id family."""
    families = [("BILL", bill, "bill_id"), ("PUR", purchase, "purchase_id"),
                ("PD", purchase_line, "purchase_detail_id"), ("P", medicine, "medicine_id"),
                ("S", stock, "stock_id")]
    out = None
    for prefix, df, col in families:
        row = df.agg(F.coalesce(F.max(id_number(col, len(prefix))), F.lit(0)).cast("bigint").alias("max_number"))
        row = row.select(F.lit(prefix).alias("prefix"), "max_number",
                         format_id(prefix, F.col("max_number") + 1).alias("next_id"))
        out = row if out is None else out.unionByName(row)
    return out

