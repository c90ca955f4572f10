"""Invoice lines, recomputed invoice totals, HTML invoices and reconciliation audits.

The printed invoice recomputes its grand total from its lines and leaves out
lines of medicines no longer in the catalog; the stored bill total is kept as
it was posted, so the two can differ. Repeated lines are verbatim copies, so
after partitioning by bill_id they are dropped with a hash-aggregated distinct
that needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.labels import html_escape, money_text, short_date
from dispensary.operators.common import money, once, zero_money


def invoice_lines(bill_line: DataFrame, medicine: DataFrame) -> DataFrame:
    """Printable lines: known medicines only, numbered from 1 within each bill by detail id."""
    lines = bill_line.repartition("bill_id").distinct()
    named = lines.join(medicine.select("medicine_id", "medicine_name"), "medicine_id")
    w = Window.partitionBy("bill_id").orderBy("bill_detail_id")
    return named.select(
        "bill_id", F.row_number().over(w).cast("int").alias("line_no"), "bill_detail_id",
        "medicine_id", "medicine_name", "quantity", "selling_price",
        money(F.col("quantity") * F.col("selling_price")).alias("line_total"),
    )


def invoice_totals(bill: DataFrame, lines: DataFrame) -> DataFrame:
    """Every bill header with line count and grand total from its printable lines (0 and 0 if none)."""
    per_bill = lines.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("g")
    )
    return once(bill, "bill_id").join(per_bill, "bill_id", "left").select(
        "bill_id", "emp_id", "bill_date", "payment_method", "customer_name", "customer_contact",
        F.col("total_amount").alias("stored_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        money(F.coalesce("g", zero_money())).alias("grand_total"),
    )


def invoice_documents(bill: DataFrame, lines: DataFrame) -> DataFrame:
    """One escaped HTML invoice per bill: header, numbered lines and grand total, or 'No items found.'.

    A bill's lines are few (the sale form posts one), so they are gathered per
    bill with ``collect_list`` and rendered with array functions on the JVM.
    """
    row = F.format_string(
        "<tr><td>%d</td><td>%s</td><td>%d</td><td>%s</td><td>%s</td></tr>",
        F.col("line_no"), html_escape("medicine_name"), F.col("quantity"),
        money_text(F.col("selling_price")), money_text(F.col("line_total")),
    )
    per_bill = lines.groupBy("bill_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", row.alias("html")))).alias("rows"),
        F.sum("line_total").alias("grand_total"),
    )
    header = F.format_string(
        "<h2>Invoice %s</h2><p>Date: %s</p><p>Customer: %s</p><p>Contact: %s</p><p>Payment: %s</p>",
        html_escape("bill_id"), short_date("bill_date"),
        html_escape(F.coalesce("customer_name", F.lit("-"))),
        html_escape(F.coalesce("customer_contact", F.lit("-"))),
        html_escape(F.coalesce("payment_method", F.lit("-"))),
    )
    table = F.concat(
        F.lit("<table><tr><th>#</th><th>Medicine</th><th>Qty</th><th>Price</th><th>Total</th></tr>"),
        F.array_join(F.transform("rows", lambda r: r["html"]), ""),
        F.lit("<tr><td colspan=\"4\">Grand Total</td><td>"),
        money_text(F.col("grand_total")),
        F.lit("</td></tr></table>"),
    )
    body = F.when(F.col("rows").isNull(), F.lit("<p>No items found.</p>")).otherwise(table)
    return once(bill, "bill_id").join(per_bill, "bill_id", "left").select(
        "bill_id",
        F.coalesce(F.size("rows"), F.lit(0)).cast("bigint").alias("line_count"),
        money(F.coalesce("grand_total", zero_money())).alias("grand_total"),
        F.concat(F.lit("<html><body>"), header, body, F.lit("</body></html>")).alias("html"),
    )


def bill_reconciliation(bill: DataFrame, bill_line: DataFrame) -> DataFrame:
    """Bills whose stored total differs from the sum of all their lines (0 without lines)."""
    lines = bill_line.repartition("bill_id").distinct()
    per_bill = lines.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity") * F.col("selling_price")).alias("s")
    )
    rows = once(bill, "bill_id").join(per_bill, "bill_id", "left").select(
        "bill_id", F.to_date("bill_date").alias("sale_day"),
        F.col("total_amount").alias("stored_total"),
        money(F.coalesce("s", zero_money())).alias("line_total"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"),
    )
    return rows.filter(F.col("stored_total") != F.col("line_total")).select(
        "bill_id", "sale_day", "stored_total", "line_total",
        money(F.col("stored_total") - F.col("line_total")).alias("difference"), "line_count",
    )
