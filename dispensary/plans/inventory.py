"""Inventory, invoice, listing and audit jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import audits, inventory, invoices, purchasing, search
from dispensary.operators import reports as reports_op
from dispensary.operators.numbering import with_position
from dispensary.operators.sales import next_ids as next_id_table
from dispensary.plans import REPORT_DAY
from dispensary.plans import sql_text as sql
from dispensary.sources.tables import Tables


def conform_stock_batches(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).stock


def stock_status(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return inventory.stock_status(Tables(spark, root).stock, as_of)


def stock_list(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, root)
    return inventory.stock_list(t.stock, t.medicine, as_of)


def stock_list_by_filter(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, root)
    return inventory.stock_list_by_filter(t.stock, t.medicine, as_of)


def sellable_stock(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return inventory.sellable_stock(Tables(spark, root).stock, as_of)


def fefo_batch(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return inventory.fefo_batch(Tables(spark, root).stock, as_of)


def stock_alerts(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return inventory.stock_alerts(t.stock, t.medicine, as_of, k)


def product_stock_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.product_stock_totals(t.medicine, t.stock)


def stock_expiry_exposure(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_expiry_exposure(Tables(spark, root).stock)


def duplicate_batch_report(spark: SparkSession, root: str) -> DataFrame:
    return inventory.duplicate_batches(Tables(spark, root).stock)


def medicine_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    return search.medicine_name_clashes(Tables(spark, root).medicine)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices.invoice_lines(t.bill_line, t.medicine)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices.invoice_totals(t.bill, invoices.invoice_lines(t.bill_line, t.medicine))


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices.invoice_documents(t.bill, invoices.invoice_lines(t.bill_line, t.medicine))


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices.bill_reconciliation(t.bill, t.bill_line)


def purchase_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.purchase_reconciliation(t.purchase, t.purchase_line)


def purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.purchase_totals(t.purchase, t.purchase_line, t.vendor)


def vendor_purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.vendor_purchase_totals(t.purchase, t.purchase_line, t.vendor)


def purchase_detail_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchasing.purchase_detail_list(t.purchase_line, t.medicine, t.admin)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.orphan_references(t.bill, t.bill_line, t.purchase, t.purchase_line, t.staff_login,
                                    t.raw("stock_batch"), t.medicine, t.vendor, t.employee, t.admin)


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return next_id_table(t.bill, t.purchase, t.purchase_line, t.medicine, t.raw("stock_batch"))


def medicine_directory(spark: SparkSession, root: str) -> DataFrame:
    """The billing and purchasing pick list: every medicine by lower-cased name, then id."""
    m = Tables(spark, root).medicine
    return with_position(m, [F.lower("medicine_name"), "medicine_id"]).select(
        "position", "medicine_id", "medicine_name",
        F.concat_ws(" | ", "medicine_name", "medicine_id").alias("label"),
    )


def vendor_directory(spark: SparkSession, root: str) -> DataFrame:
    v = Tables(spark, root).vendor
    return with_position(v, [F.lower("name"), "vendor_id"]).select("position", "vendor_id", "name", "phone", "address")


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    e = Tables(spark, root).employee
    return with_position(e, [F.lower("username"), "emp_id"]).select("position", "emp_id", "username", "email")


def admin_directory(spark: SparkSession, root: str) -> DataFrame:
    a = Tables(spark, root).admin
    return with_position(a, [F.lower("username"), "admin_id"]).select(
        "position", "admin_id", "username", F.concat_ws(" - ", "admin_id", "username").alias("label")
    )


def login_history(spark: SparkSession, root: str) -> DataFrame:
    """The login log newest first, with the employee's username or '-' and a still-logged-in marker."""
    t = Tables(spark, root)
    rows = t.staff_login.distinct().join(t.employee.select("emp_id", "username"), "emp_id", "left")
    ranked = with_position(rows, [F.col("login_time").desc(), "emp_id", F.col("logout_time").asc_nulls_first()])
    return ranked.select(
        "position", "emp_id", F.coalesce("username", F.lit("-")).alias("username"), "login_time", "logout_time",
        F.when(F.col("logout_time").isNull(), F.lit("Still Logged In")).alias("logout_label"),
    )


# ---------------------------------------------------------------- expected-result SQL (DuckDB), default parameters

_STATUS = ("CASE WHEN expiry_date IS NULL OR expiry_date < DATE '2024-05-31' THEN 'Expired' "
           "WHEN quantity <= 0 THEN 'Out of Stock' WHEN quantity <= 10 THEN 'Low Stock' ELSE 'In Stock' END")
_EXPIRY_CLASS = "CASE WHEN expiry_is_zero THEN 1 WHEN expiry_date IS NULL THEN 0 ELSE 2 END"

CONFORM_STOCK_BATCHES_SQL = f"WITH {sql.STOCK} SELECT * FROM stock"

STOCK_STATUS_SQL = f"WITH {sql.STOCK} SELECT stock_id, medicine_id, quantity, {_STATUS} AS status FROM stock"

STOCK_LIST_SQL = f"""
WITH {sql.STOCK}
SELECT row_number() OVER (ORDER BY {_EXPIRY_CLASS}, expiry_date, stock_id) AS position, s.stock_id, s.medicine_id,
       m.medicine_name, s.batch_no, s.expiry_date, s.expiry_is_zero, s.quantity, s.selling_price, {_STATUS} AS status
FROM stock s JOIN medicine m ON m.medicine_id = s.medicine_id
"""

STOCK_LIST_BY_FILTER_SQL = f"""
WITH {sql.STOCK},
k AS (SELECT s.*, m.medicine_name, CASE
        WHEN expiry_is_zero OR expiry_date < DATE '2024-05-31' THEN 'expired'
        WHEN expiry_date >= DATE '2024-05-31' AND quantity <= 0 THEN 'out_of_stock'
        WHEN expiry_date >= DATE '2024-05-31' AND quantity BETWEEN 1 AND 10 THEN 'low_stock'
        WHEN expiry_date >= DATE '2024-05-31' AND quantity > 10 THEN 'in_stock' END AS filter
      FROM stock s JOIN medicine m ON m.medicine_id = s.medicine_id)
SELECT filter, row_number() OVER (PARTITION BY filter ORDER BY expiry_is_zero DESC, expiry_date, stock_id) AS position,
       stock_id, medicine_name, expiry_date, quantity
FROM k WHERE filter IS NOT NULL
"""

SELLABLE_STOCK_SQL = f"""
WITH {sql.STOCK}
SELECT stock_id, medicine_id, batch_no, expiry_date, quantity, selling_price FROM stock
WHERE quantity > 0 AND expiry_date >= DATE '2024-05-31'
"""

FEFO_BATCH_SQL = f"""
WITH {sql.STOCK},
r AS (SELECT *, row_number() OVER (PARTITION BY medicine_id ORDER BY expiry_date, stock_id) AS rn FROM stock
      WHERE quantity > 0 AND expiry_date >= DATE '2024-05-31')
SELECT medicine_id, stock_id, expiry_date, quantity, selling_price FROM r WHERE rn = 1
"""

STOCK_ALERTS_SQL = f"""
WITH {sql.STOCK},
c AS (SELECT s.*, m.medicine_name,
             CASE WHEN expiry_date < DATE '2024-05-31' THEN 1 WHEN quantity = 0 THEN 2 ELSE 3 END AS pr
      FROM stock s JOIN medicine m ON m.medicine_id = s.medicine_id
      WHERE quantity < 10 OR expiry_date < DATE '2024-05-31')
SELECT CAST(row_number() OVER (ORDER BY pr, quantity, {_EXPIRY_CLASS}, expiry_date, stock_id) AS INTEGER) AS position,
       stock_id, medicine_id, medicine_name, batch_no, quantity, expiry_date,
       CASE WHEN pr = 1 THEN 'Expired' WHEN quantity <= 0 THEN 'Out of Stock' ELSE 'Low Stock' END AS label
FROM c ORDER BY pr, quantity, {_EXPIRY_CLASS}, expiry_date, stock_id LIMIT 10
"""

PRODUCT_STOCK_TOTALS_SQL = """
WITH q AS (SELECT medicine_id, sum(quantity) AS q FROM stock_batch GROUP BY 1)
SELECT row_number() OVER (ORDER BY m.medicine_id) AS position, m.medicine_id, m.medicine_name, m.description,
       CAST(coalesce(q.q, 0) AS BIGINT) AS total_quantity
FROM medicine m LEFT JOIN q ON q.medicine_id = m.medicine_id
"""

STOCK_EXPIRY_EXPOSURE_SQL = f"""
WITH {sql.STOCK}
SELECT CASE WHEN expiry_is_zero THEN 'zero' WHEN expiry_date IS NULL THEN 'none'
            ELSE strftime(expiry_date, '%Y-%m') END AS expiry_month,
       CAST(count(*) AS BIGINT) AS batch_count, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * selling_price) AS DECIMAL(18,2)) AS value
FROM stock WHERE quantity > 0 GROUP BY 1
"""

DUPLICATE_BATCH_REPORT_SQL = """
SELECT medicine_id, batch_no, CAST(count(*) AS BIGINT) AS batch_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       list_sort(list(stock_id)) AS stock_ids
FROM stock_batch GROUP BY 1, 2 HAVING count(*) >= 2
"""

MEDICINE_NAME_CLASHES_SQL = """
SELECT lower(medicine_name) AS name_key, CAST(count(*) AS BIGINT) AS medicine_count, min(medicine_id) AS winner_id,
       list_sort(list(medicine_id)) AS medicine_ids
FROM medicine GROUP BY 1 HAVING count(*) >= 2
"""

_INVOICE_LINES = f"""{sql.LINES},
il AS (SELECT l.bill_id, CAST(row_number() OVER (PARTITION BY l.bill_id ORDER BY l.bill_detail_id) AS INTEGER) AS line_no,
              l.bill_detail_id, l.medicine_id, m.medicine_name, l.quantity, l.selling_price,
              CAST(l.quantity * l.selling_price AS DECIMAL(18,2)) AS line_total
       FROM lines l JOIN medicine m ON m.medicine_id = l.medicine_id)"""

INVOICE_LINES_SQL = f"WITH {_INVOICE_LINES} SELECT * FROM il"

INVOICE_TOTALS_SQL = f"""
WITH {_INVOICE_LINES}, {sql.BILLS},
t AS (SELECT bill_id, count(*) AS n, sum(line_total) AS g FROM il GROUP BY 1)
SELECT b.bill_id, b.emp_id, b.bill_date, b.payment_method, b.customer_name, b.customer_contact,
       b.total_amount AS stored_total, CAST(coalesce(t.n, 0) AS BIGINT) AS line_count,
       CAST(coalesce(t.g, 0) AS DECIMAL(18,2)) AS grand_total
FROM bills b LEFT JOIN t ON t.bill_id = b.bill_id
"""

BILL_RECONCILIATION_SQL = f"""
WITH {sql.BILLS}, {sql.LINES},
t AS (SELECT bill_id, count(*) AS n, sum(quantity * selling_price) AS s FROM lines GROUP BY 1),
j AS (SELECT b.bill_id, CAST(b.bill_date AS DATE) AS sale_day, b.total_amount AS stored_total,
             CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS line_total, CAST(coalesce(t.n, 0) AS BIGINT) AS line_count
      FROM bills b LEFT JOIN t ON t.bill_id = b.bill_id)
SELECT bill_id, sale_day, stored_total, line_total, CAST(stored_total - line_total AS DECIMAL(18,2)) AS difference,
       line_count
FROM j WHERE stored_total <> line_total
"""

_PURCHASE_TOTALS = f"""{sql.PURCHASES}, {sql.PLINES},
t AS (SELECT purchase_id, count(*) AS n, sum(quantity * cost_price) AS s FROM plines GROUP BY 1),
pt AS (SELECT p.purchase_id, p.vendor_id, p.purchase_date, p.total_amount AS stored_total,
              CAST(coalesce(t.n, 0) AS BIGINT) AS line_count, CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS total_amount
       FROM purchases p LEFT JOIN t ON t.purchase_id = p.purchase_id)"""

PURCHASE_RECONCILIATION_SQL = f"""
WITH {_PURCHASE_TOTALS}
SELECT purchase_id, stored_total, total_amount AS line_total,
       CAST(stored_total - total_amount AS DECIMAL(18,2)) AS difference, line_count
FROM pt WHERE stored_total <> total_amount
"""

PURCHASE_TOTALS_SQL = f"""
WITH {_PURCHASE_TOTALS}
SELECT row_number() OVER (ORDER BY purchase_date DESC, pt.purchase_id DESC) AS position, pt.purchase_id, pt.vendor_id,
       coalesce(v.name, '-') AS vendor_name, purchase_date, line_count, total_amount
FROM pt LEFT JOIN vendor v ON v.vendor_id = pt.vendor_id
"""

VENDOR_PURCHASE_TOTALS_SQL = f"""
WITH {_PURCHASE_TOTALS},
g AS (SELECT vendor_id, strftime(purchase_date, '%Y-%m') AS month, count(*) AS c, sum(line_count) AS n,
             sum(total_amount) AS s FROM pt GROUP BY 1, 2)
SELECT g.vendor_id, month, coalesce(v.name, '-') AS vendor_name, CAST(c AS BIGINT) AS purchase_count,
       CAST(n AS BIGINT) AS line_count, CAST(s AS DECIMAL(18,2)) AS total_amount
FROM g LEFT JOIN vendor v ON v.vendor_id = g.vendor_id
"""

PURCHASE_DETAIL_LIST_SQL = f"""
WITH {sql.PLINES}, {sql.ADMINS}
SELECT row_number() OVER (ORDER BY l.purchase_detail_id DESC) AS position, l.purchase_detail_id, l.purchase_id,
       l.medicine_id, coalesce(m.medicine_name, '-') AS medicine_name, l.admin_id, coalesce(a.username, '-') AS admin_name,
       l.quantity, l.cost_price, CAST(l.quantity * l.cost_price AS DECIMAL(18,2)) AS subtotal
FROM plines l LEFT JOIN medicine m ON m.medicine_id = l.medicine_id LEFT JOIN adm a ON a.admin_id = l.admin_id
"""


def _orphan_check(name: str, rows: str, col: str, target: str, target_col: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(DISTINCT r.{col}) AS BIGINT) AS distinct_values FROM {rows} r "
            f"WHERE r.{col} IS NULL OR r.{col} NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)")


ORPHAN_REFERENCE_REPORT_SQL = f"""
WITH {sql.BILLS}, {sql.LINES}, {sql.PURCHASES}, {sql.PLINES}, {sql.EMPLOYEES}, {sql.ADMINS},
logins AS (SELECT DISTINCT * FROM staff_login)
{" UNION ALL ".join([
    _orphan_check("bill.emp_id", "bills", "emp_id", "emp", "emp_id"),
    _orphan_check("bill_line.bill_id", "lines", "bill_id", "bills", "bill_id"),
    _orphan_check("bill_line.medicine_id", "lines", "medicine_id", "medicine", "medicine_id"),
    _orphan_check("purchase.vendor_id", "purchases", "vendor_id", "vendor", "vendor_id"),
    _orphan_check("purchase_line.purchase_id", "plines", "purchase_id", "purchases", "purchase_id"),
    _orphan_check("purchase_line.medicine_id", "plines", "medicine_id", "medicine", "medicine_id"),
    _orphan_check("purchase_line.admin_id", "plines", "admin_id", "adm", "admin_id"),
    _orphan_check("staff_login.emp_id", "logins", "emp_id", "emp", "emp_id"),
    _orphan_check("stock_batch.medicine_id", "stock_batch", "medicine_id", "medicine", "medicine_id"),
])}
"""


def _max_id(prefix: str, table: str, col: str) -> str:
    n = len(prefix)
    digits = f"regexp_extract(substr({col}, {n + 1}), '^[0-9]+')"
    return (f"SELECT '{prefix}' AS prefix, CAST(coalesce(max(CASE WHEN {digits} <> '' THEN CAST({digits} AS BIGINT) "
            f"ELSE 0 END), 0) AS BIGINT) AS max_number FROM {table}")


NEXT_IDS_SQL = f"""
WITH m AS ({" UNION ALL ".join([
    _max_id("BILL", "bill", "bill_id"), _max_id("PUR", "purchase", "purchase_id"),
    _max_id("PD", "purchase_line", "purchase_detail_id"), _max_id("P", "medicine", "medicine_id"),
    _max_id("S", "stock_batch", "stock_id")])})
SELECT prefix, max_number, printf('%s%03d', prefix, max_number + 1) AS next_id
FROM m
"""

MEDICINE_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY lower(medicine_name), medicine_id) AS position, medicine_id, medicine_name,
       medicine_name || ' | ' || medicine_id AS label
FROM medicine
"""

VENDOR_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY lower(name), vendor_id) AS position, vendor_id, name, phone, address FROM vendor
"""

EMPLOYEE_DIRECTORY_SQL = f"""
WITH {sql.EMPLOYEES}
SELECT row_number() OVER (ORDER BY lower(username), emp_id) AS position, emp_id, username, email FROM emp
"""

ADMIN_DIRECTORY_SQL = f"""
WITH {sql.ADMINS}
SELECT row_number() OVER (ORDER BY lower(username), admin_id) AS position, admin_id, username,
       admin_id || ' - ' || username AS label
FROM adm
"""

LOGIN_HISTORY_SQL = f"""
WITH {sql.EMPLOYEES}, logins AS (SELECT DISTINCT * FROM staff_login)
SELECT row_number() OVER (ORDER BY l.login_time DESC, l.emp_id, l.logout_time ASC NULLS FIRST) AS position, l.emp_id,
       coalesce(e.username, '-') AS username, l.login_time, l.logout_time,
       CASE WHEN l.logout_time IS NULL THEN 'Still Logged In' END AS logout_label
FROM logins l LEFT JOIN emp e ON e.emp_id = l.emp_id
"""


def expiry_loss_forecast(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY,
                         window_days: int = 90) -> DataFrame:
    """Stock at risk of expiring unsold, per medicine, at the demand of the last ``window_days`` days."""
    t = Tables(spark, root)
    first = as_of - dt.timedelta(days=window_days - 1)
    bills = reports_op.bills_in(t.bill, first, as_of)
    return inventory.expiry_loss_forecast(t.stock, bills, t.bill_line, t.medicine, as_of, window_days)


EXPIRY_LOSS_FORECAST_SQL = f"""
WITH {sql.STOCK}, {sql.BILLS}, {sql.LINES},
sold AS (SELECT l.medicine_id, sum(l.quantity) AS u FROM lines l JOIN bills b ON b.bill_id = l.bill_id
         WHERE b.bill_date >= TIMESTAMP '2024-03-03' AND b.bill_date < TIMESTAMP '2024-06-01' GROUP BY 1),
s AS (SELECT st.*, coalesce(sold.u, 0) AS u,
             sum(quantity) OVER (PARTITION BY st.medicine_id ORDER BY expiry_date, stock_id
                                 ROWS UNBOUNDED PRECEDING) AS stocked,
             CAST(floor(coalesce(sold.u, 0) * (date_diff('day', DATE '2024-05-31', expiry_date) + 1) / 90) AS BIGINT)
               AS demand
      FROM stock st LEFT JOIN sold ON sold.medicine_id = st.medicine_id
      WHERE quantity > 0 AND expiry_date >= DATE '2024-05-31'),
c AS (SELECT *, stocked + least(0, min(demand - stocked) OVER (PARTITION BY medicine_id ORDER BY expiry_date, stock_id
                                                               ROWS UNBOUNDED PRECEDING)) AS sold FROM s),
r AS (SELECT *, quantity - (sold - coalesce(lag(sold) OVER (PARTITION BY medicine_id ORDER BY expiry_date, stock_id), 0))
        AS risk FROM c)
SELECT r.medicine_id, m.medicine_name, CAST(any_value(u) AS BIGINT) AS units_sold_window,
       CAST(sum(quantity) AS BIGINT) AS on_hand, CAST(sum(risk) AS BIGINT) AS units_at_risk,
       CAST(sum(risk * selling_price) AS DECIMAL(18,2)) AS value_at_risk,
       min(CASE WHEN risk > 0 THEN expiry_date END) AS first_loss_date
FROM r LEFT JOIN medicine m ON m.medicine_id = r.medicine_id
GROUP BY r.medicine_id, m.medicine_name
"""
