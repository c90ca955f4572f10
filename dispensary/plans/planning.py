"""Margin, forecast, order, catalog-merge, inventory page and chart jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import history, inventory, master_data, planning
from dispensary.plans import REPORT_DAY, REPORT_MONTH
from dispensary.plans import sql_text as sql
from dispensary.sources.snapshots import materialize, new_run_folder, write_snapshot
from dispensary.sources.tables import Tables


def fifo_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """True gross margin per medicine and month: sold units cost what they cost on receipt, first in, first out."""
    t = Tables(spark, root)
    return planning.fifo_gross_margin(t.bill, t.bill_line, t.purchase, t.purchase_line)


def medicine_demand_forecast(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Units of each medicine expected to sell in ``month``, learned from the days before it."""
    t = Tables(spark, root)
    return planning.demand_forecast(t.bill, t.bill_line, month)


def reorder_plan(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, out: str | None = None) -> DataFrame:
    """What to order now; writes one order list per vendor to ``{out}/orders``, a folder each."""
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "reorder")
    plan = materialize(planning.reorder_plan(t.medicine, t.stock, t.bill, t.bill_line, t.purchase, t.purchase_line, t.vendor, as_of), f"{folder}/plan")
    write_snapshot(plan.withColumn("vendor", F.col("vendor_id")).repartition("vendor"), f"{folder}/orders", partition_by=["vendor"])
    return plan


def merge_duplicate_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge medicines that differ in case and spacing of their name; writes the four new tables to ``out``."""
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "merged-medicines")
    result = master_data.merge_duplicate_medicines(t.medicine, t.raw("stock_batch"), t.bill_line, t.purchase_line)
    for name in ("medicine", "stock", "bill_line", "purchase_line"):
        write_snapshot(getattr(result, name), f"{folder}/{name}")
    return materialize(result.merged, f"{folder}/merged")


def inventory_page(spark: SparkSession, root: str, search: str = "mg%tablet", sort_by: str = "name", stock_status: str = "low_stock",
                   as_of: dt.date = REPORT_DAY) -> DataFrame:
    """The inventory page: products matching ``search`` in the order of ``sort_by``, and batches by ``stock_status``."""
    t = Tables(spark, root)
    return inventory.inventory_page(t.medicine, t.stock, search, sort_by, stock_status, as_of)


def report_chart_documents(spark: SparkSession, root: str, first_month: str = "2023-01", last_month: str = "2024-06") -> DataFrame:
    """The monthly report's charts for every month from ``first_month`` to ``last_month``."""
    t = Tables(spark, root)
    return history.chart_documents(t.bill, t.bill_line, t.purchase, t.medicine, first_month, last_month)


FIFO_GROSS_MARGIN_SQL = f"""
WITH {sql.BILLS}, {sql.LINES}, {sql.PURCHASES}, {sql.PLINES},
sold AS (SELECT medicine_id, strftime(bill_date, '%Y-%m') AS month, quantity, selling_price,
        sum(quantity) OVER (PARTITION BY medicine_id ORDER BY bill_date, bill_detail_id) AS upto
    FROM lines JOIN bills USING (bill_id) WHERE quantity > 0),
received AS (SELECT medicine_id, quantity, cost_price,
        sum(quantity) OVER (PARTITION BY medicine_id ORDER BY purchase_date, purchase_detail_id) AS upto
    FROM plines JOIN purchases USING (purchase_id) WHERE quantity > 0),
matched AS (SELECT s.medicine_id, month, selling_price, cost_price,
        CAST(least(s.upto, r.upto) - greatest(s.upto - s.quantity, r.upto - r.quantity) AS BIGINT) AS units
    FROM sold s JOIN received r ON r.medicine_id = s.medicine_id AND s.upto - s.quantity < r.upto AND r.upto - r.quantity < s.upto),
costed AS (SELECT medicine_id, month, sum(units) AS units, sum(units * selling_price) AS revenue, sum(units * cost_price) AS cost FROM matched GROUP BY ALL),
every AS (SELECT medicine_id, month, sum(quantity) AS units_sold FROM sold GROUP BY ALL)
SELECT medicine_id, month, CAST(units_sold AS BIGINT) AS units_sold, CAST(units_sold - coalesce(units, 0) AS BIGINT) AS uncosted_units,
    CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS cost,
    CAST(coalesce(revenue - cost, 0) AS DECIMAL(18,2)) AS margin
FROM every LEFT JOIN costed USING (medicine_id, month)
"""

REORDER_PLAN_SQL = f"""
WITH {sql.BILLS}, {sql.LINES}, {sql.PURCHASES}, {sql.PLINES}, {sql.STOCK},
demand AS (SELECT medicine_id, sum(quantity) AS units FROM lines JOIN bills USING (bill_id)
    WHERE CAST(bill_date AS DATE) BETWEEN DATE '2024-03-03' AND DATE '2024-05-31' GROUP BY 1),
held AS (SELECT medicine_id, sum(quantity) AS units FROM stock WHERE quantity > 0 AND expiry_date >= DATE '2024-05-31' GROUP BY 1),
latest AS (SELECT medicine_id, arg_max(vendor_id, (purchase_date, purchase_detail_id)) AS vendor_id,
        arg_max(cost_price, (purchase_date, purchase_detail_id)) AS cost_price
    FROM plines JOIN purchases USING (purchase_id) WHERE vendor_id IN (SELECT vendor_id FROM vendor) GROUP BY 1),
needs AS (SELECT m.medicine_id, CAST(coalesce(d.units, 0) AS BIGINT) AS demand_units, CAST(coalesce(h.units, 0) AS BIGINT) AS on_hand
    FROM medicine m LEFT JOIN demand d USING (medicine_id) LEFT JOIN held h USING (medicine_id))
SELECT medicine_id, demand_units, on_hand, CAST(ceil(demand_units / 3) - on_hand AS BIGINT) AS order_quantity, vendor_id, cost_price,
    CAST((ceil(demand_units / 3) - on_hand)::BIGINT * cost_price AS DECIMAL(18,2)) AS order_value
FROM needs LEFT JOIN latest USING (medicine_id) WHERE ceil(demand_units / 3) > on_hand
"""

_FOLDED = r"trim(regexp_replace(lower(medicine_name), '[ \t\n\r\x0b\f]+', ' ', 'g'))"

MERGE_DUPLICATE_MEDICINES_SQL = f"""
WITH {sql.LINES}, {sql.PLINES},
named AS (SELECT medicine_id, {_FOLDED} AS name FROM medicine WHERE {_FOLDED} <> ''),
moves AS (SELECT medicine_id, (SELECT min(medicine_id) FROM named o WHERE o.name = n.name) AS survivor_id FROM named n)
SELECT medicine_id, survivor_id, (SELECT count(*) FROM stock_batch s WHERE s.medicine_id = m.medicine_id) AS batch_count,
    (SELECT count(*) FROM lines s WHERE s.medicine_id = m.medicine_id) AS bill_line_count,
    (SELECT count(*) FROM plines s WHERE s.medicine_id = m.medicine_id) AS purchase_line_count
FROM moves m WHERE medicine_id <> survivor_id
"""

INVENTORY_PAGE_SQL = f"""
WITH {sql.STOCK}
SELECT 'products' AS section, row_number() OVER (ORDER BY lower(medicine_name), medicine_id) AS position, medicine_id AS record_id, medicine_name,
    CAST(coalesce((SELECT sum(quantity) FROM stock s WHERE s.medicine_id = m.medicine_id), 0) AS BIGINT) AS quantity
FROM medicine m WHERE lower(medicine_name) LIKE '%mg%tablet%' OR lower(medicine_id) LIKE '%mg%tablet%'
UNION ALL
SELECT 'stock', row_number() OVER (ORDER BY expiry_date, stock_id), stock_id, medicine_name, CAST(quantity AS BIGINT)
FROM stock JOIN medicine USING (medicine_id) WHERE expiry_date >= DATE '2024-05-31' AND quantity BETWEEN 1 AND 10
"""
