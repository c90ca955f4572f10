"""Dashboard, monthly report and whole-history report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import history, inventory, reports
from dispensary.plans import REPORT_DAY, REPORT_MONTH
from dispensary.plans import sql_text as sql
from dispensary.sources.snapshots import new_run_folder, write_snapshot
from dispensary.sources.tables import Tables


def monthly_report_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.monthly_history(t.bill, t.purchase)


def daily_sales_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.daily_history(t.bill, t.purchase)


def top_medicines_by_month(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    t = Tables(spark, root)
    return history.top_medicines_by_month(t.bill, t.bill_line, t.medicine, k)


def employee_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.employee_monthly_sales(t.bill, t.employee)


def medicine_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.medicine_daily_demand(t.bill, t.bill_line)


def customer_count_by_month_approx(spark: SparkSession, root: str) -> DataFrame:
    return history.customer_count_by_month(Tables(spark, root).bill)


def bill_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return history.bill_amount_quantiles(Tables(spark, root).bill)


def trailing_daily_sales(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.trailing_daily_sales(Tables(spark, root).bill, as_of)


def sales_chart_series(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.sales_chart_series(Tables(spark, root).bill, as_of)


def daily_sales_vs_purchases(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                             as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, root)
    return reports.daily_sales_vs_purchases(t.bill, t.purchase, month, as_of)


def payment_mix(spark: SparkSession, root: str, month: str = REPORT_MONTH, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return reports.payment_mix(Tables(spark, root).bill, reports.month_of(month, as_of))


def top_medicines(spark: SparkSession, root: str, month: str = REPORT_MONTH, as_of: dt.date = REPORT_DAY,
                  k: int = 8) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_medicines(t.bill, t.bill_line, t.medicine, reports.month_of(month, as_of), k)


def recent_bills(spark: SparkSession, root: str, month: str = REPORT_MONTH, as_of: dt.date = REPORT_DAY,
                 k: int = 8) -> DataFrame:
    return reports.recent_bills(Tables(spark, root).bill, reports.month_of(month, as_of), k)


def employee_leaderboard(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, days: int = 30,
                         k: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return reports.employee_leaderboard(t.employee, t.bill, as_of, days, k)


def recent_transactions(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    t = Tables(spark, root)
    return reports.recent_transactions(t.bill, t.employee, k)


def billing_list(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The billing page's newest bills; the same ranking as the dashboard with a longer list."""
    t = Tables(spark, root)
    return reports.recent_transactions(t.bill, t.employee, k)


def month_bills(spark: SparkSession, root: str, month: str | None = None, as_of: dt.date = REPORT_DAY) -> DataFrame:
    """Bills of ``month``; text that is not a valid 'YYYY-MM' (or None) selects the month of as_of."""
    return reports.month_bills(Tables(spark, root).bill, month, as_of)


def monthly_headline(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                     as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, root)
    return reports.monthly_headline(t.bill, t.purchase, t.stock, month, as_of)


def dashboard_figures(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, root)
    return reports.dashboard_figures(t.stock, t.bill, as_of)


def monthly_report_outputs(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                           as_of: dt.date = REPORT_DAY) -> dict[str, DataFrame]:
    """Every output of the monthly report page, keyed by name; an invalid month falls back."""
    t = Tables(spark, root)
    m = reports.month_of(month, as_of)
    return {
        "monthly_report": reports.monthly_headline(t.bill, t.purchase, t.stock, m, as_of),
        "daily_sales_vs_purchases": reports.daily_sales_vs_purchases(t.bill, t.purchase, m),
        "payment_mix": reports.payment_mix(t.bill, m),
        "top_medicines": reports.top_medicines(t.bill, t.bill_line, t.medicine, m),
        "stock_alerts": inventory.stock_alerts(t.stock, t.medicine, as_of),
        "recent_bills": reports.recent_bills(t.bill, m),
    }


def dashboard_outputs(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> dict[str, DataFrame]:
    """Every output of the dashboard page, keyed by name."""
    t = Tables(spark, root)
    return {
        "dashboard_snapshot": reports.dashboard_figures(t.stock, t.bill, as_of),
        "employee_leaderboard": reports.employee_leaderboard(t.employee, t.bill, as_of),
        "recent_transactions": reports.recent_transactions(t.bill, t.employee),
        "trailing_daily_sales": reports.trailing_daily_sales(t.bill, as_of),
        "sales_chart_series": reports.sales_chart_series(t.bill, as_of),
    }


def write_outputs(outputs: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each output as its own Parquet folder under ``folder``; returns name -> path."""
    paths = {}
    for name, df in outputs.items():
        paths[name] = write_snapshot(df, f"{folder}/{name}")
    return paths


def monthly_report(spark: SparkSession, root: str, month: str = REPORT_MONTH, as_of: dt.date = REPORT_DAY,
                   out: str | None = None) -> DataFrame:
    """Writes every monthly report output into ``out`` (a new folder by default) and returns the headline.

    The returned headline is read back from what was written.
    """
    folder = out or new_run_folder(spark, "monthly_report")
    paths = write_outputs(monthly_report_outputs(spark, root, month, as_of), folder)
    return spark.read.parquet(paths["monthly_report"])


def dashboard_snapshot(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY,
                       out: str | None = None) -> DataFrame:
    """Writes every dashboard output into ``out`` (a new folder by default) and returns its figures row."""
    folder = out or new_run_folder(spark, "dashboard")
    paths = write_outputs(dashboard_outputs(spark, root, as_of), folder)
    return spark.read.parquet(paths["dashboard_snapshot"])


# ---------------------------------------------------------------- expected-result SQL (DuckDB), default parameters

MONTHLY_REPORT_HISTORY_SQL = f"""
WITH {sql.BILLS}, {sql.PURCHASES},
s AS (SELECT strftime(bill_date, '%Y-%m') AS month, sum(total_amount) AS st, count(*) AS n FROM bills GROUP BY 1),
q AS (SELECT strftime(purchase_date, '%Y-%m') AS month, sum(total_amount) AS pt, count(*) AS m FROM purchases GROUP BY 1),
j AS (SELECT coalesce(s.month, q.month) AS month, coalesce(st, 0) AS st, coalesce(n, 0) AS n,
             coalesce(pt, 0) AS pt, coalesce(m, 0) AS m FROM s FULL JOIN q ON s.month = q.month)
SELECT month, CAST(st AS DECIMAL(18,2)) AS sales_total, CAST(n AS BIGINT) AS bill_count,
       {sql.avg_cents('st', 'n')} AS avg_bill, CAST(pt AS DECIMAL(18,2)) AS purchase_total,
       CAST(m AS BIGINT) AS purchase_count, CAST(st - pt AS DECIMAL(18,2)) AS gross_delta
FROM j
"""

DAILY_SALES_HISTORY_SQL = f"""
WITH {sql.BILLS}, {sql.PURCHASES},
s AS (SELECT CAST(bill_date AS DATE) AS day, sum(total_amount) AS st, count(*) AS n FROM bills GROUP BY 1),
q AS (SELECT purchase_date AS day, sum(total_amount) AS pt, count(*) AS m FROM purchases GROUP BY 1),
d AS (SELECT day FROM s UNION SELECT day FROM q),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT spine.day, CAST(coalesce(st, 0) AS DECIMAL(18,2)) AS sales_total, CAST(coalesce(n, 0) AS BIGINT) AS bill_count,
       CAST(coalesce(pt, 0) AS DECIMAL(18,2)) AS purchase_total, CAST(coalesce(m, 0) AS BIGINT) AS purchase_count
FROM spine LEFT JOIN s ON s.day = spine.day LEFT JOIN q ON q.day = spine.day
"""

TOP_MEDICINES_BY_MONTH_SQL = f"""
WITH {sql.BILLS}, {sql.LINES},
agg AS (SELECT strftime(b.bill_date, '%Y-%m') AS month, l.medicine_id, m.medicine_name,
               sum(l.quantity) AS q, sum(l.quantity * l.selling_price) AS r
        FROM lines l JOIN bills b ON b.bill_id = l.bill_id JOIN medicine m ON m.medicine_id = l.medicine_id
        GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY q DESC, r DESC, medicine_id) AS pos FROM agg)
SELECT month, CAST(pos AS INTEGER) AS position, medicine_id, medicine_name, CAST(q AS BIGINT) AS qty_sold,
       CAST(r AS DECIMAL(18,2)) AS revenue
FROM r WHERE pos <= 8
"""

EMPLOYEE_MONTHLY_SALES_SQL = f"""
WITH {sql.BILLS}, {sql.EMPLOYEES},
agg AS (SELECT emp_id, strftime(bill_date, '%Y-%m') AS month, count(*) AS n, sum(total_amount) AS s
        FROM bills GROUP BY 1, 2)
SELECT a.emp_id, a.month, coalesce(e.username, '-') AS username, e.emp_id IS NOT NULL AS known,
       CAST(a.n AS BIGINT) AS bill_count, CAST(a.s AS DECIMAL(18,2)) AS total_sales
FROM agg a LEFT JOIN emp e ON e.emp_id = a.emp_id
"""

MEDICINE_DAILY_DEMAND_SQL = f"""
WITH {sql.BILLS}, {sql.LINES}
SELECT l.medicine_id, CAST(b.bill_date AS DATE) AS day, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.selling_price) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS line_count
FROM lines l JOIN bills b ON b.bill_id = l.bill_id
GROUP BY 1, 2
"""

TRAILING_DAILY_SALES_SQL = f"""
WITH {sql.BILLS},
spine AS (SELECT CAST(unnest(generate_series(DATE '2024-05-25', DATE '2024-05-31', INTERVAL 1 DAY)) AS DATE) AS sale_day),
s AS (SELECT CAST(bill_date AS DATE) AS sale_day, sum(total_amount) AS st FROM bills GROUP BY 1)
SELECT spine.sale_day, strftime(spine.sale_day, '%d %b') AS label, CAST(coalesce(st, 0) AS DECIMAL(18,2)) AS sales_total
FROM spine LEFT JOIN s ON s.sale_day = spine.sale_day
"""

DAILY_SALES_VS_PURCHASES_SQL = f"""
WITH {sql.BILLS}, {sql.PURCHASES},
spine AS (SELECT CAST(unnest(generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY)) AS DATE) AS sale_day),
s AS (SELECT CAST(bill_date AS DATE) AS sale_day, sum(total_amount) AS st FROM bills GROUP BY 1),
q AS (SELECT purchase_date AS sale_day, sum(total_amount) AS pt FROM purchases GROUP BY 1)
SELECT spine.sale_day, strftime(spine.sale_day, '%d %b') AS label, CAST(coalesce(st, 0) AS DECIMAL(18,2)) AS sales_total,
       CAST(coalesce(pt, 0) AS DECIMAL(18,2)) AS purchase_total
FROM spine LEFT JOIN s ON s.sale_day = spine.sale_day LEFT JOIN q ON q.sale_day = spine.sale_day
"""

PAYMENT_MIX_SQL = f"""
WITH {sql.BILLS},
g AS (SELECT payment_method, count(*) AS n, sum(total_amount) AS amount FROM bills
      WHERE bill_date >= TIMESTAMP '2024-05-01' AND bill_date < TIMESTAMP '2024-06-01' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, payment_method ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(payment_method, 'Unknown') AS method, payment_method IS NULL AS is_null,
       CAST(n AS BIGINT) AS bill_count, CAST(amount AS DECIMAL(18,2)) AS amount
FROM g
"""

TOP_MEDICINES_SQL = f"""
WITH {sql.BILLS}, {sql.LINES},
agg AS (SELECT l.medicine_id, m.medicine_name, sum(l.quantity) AS q, sum(l.quantity * l.selling_price) AS r
        FROM lines l JOIN bills b ON b.bill_id = l.bill_id JOIN medicine m ON m.medicine_id = l.medicine_id
        WHERE b.bill_date >= TIMESTAMP '2024-05-01' AND b.bill_date < TIMESTAMP '2024-06-01'
        GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY q DESC, r DESC, medicine_id) AS INTEGER) AS position, medicine_id,
       medicine_name, CAST(q AS BIGINT) AS qty_sold, CAST(r AS DECIMAL(18,2)) AS revenue
FROM agg ORDER BY q DESC, r DESC, medicine_id LIMIT 8
"""

RECENT_BILLS_SQL = f"""
WITH {sql.BILLS}
SELECT CAST(row_number() OVER (ORDER BY bill_date DESC, bill_id) AS INTEGER) AS position, bill_id, bill_date,
       strftime(bill_date, '%d %b %Y, %I:%M %p') AS date_label, coalesce(customer_name, '-') AS customer_name,
       coalesce(payment_method, '-') AS payment_method, total_amount
FROM bills WHERE bill_date >= TIMESTAMP '2024-05-01' AND bill_date < TIMESTAMP '2024-06-01'
ORDER BY bill_date DESC, bill_id LIMIT 8
"""

EMPLOYEE_LEADERBOARD_SQL = f"""
WITH {sql.BILLS}, {sql.EMPLOYEES},
agg AS (SELECT emp_id, count(*) AS n, sum(total_amount) AS s FROM bills
        WHERE bill_date >= TIMESTAMP '2024-05-01' AND bill_date < TIMESTAMP '2024-06-01' GROUP BY 1),
board AS (SELECT e.emp_id, e.username, coalesce(a.n, 0) AS n, coalesce(a.s, 0) AS s FROM emp e
          LEFT JOIN agg a ON a.emp_id = e.emp_id)
SELECT CAST(row_number() OVER (ORDER BY s DESC, n DESC, lower(username), emp_id) AS INTEGER) AS rank, emp_id, username,
       CAST(n AS BIGINT) AS bill_count, CAST(s AS DECIMAL(18,2)) AS total_sales
FROM board ORDER BY s DESC, n DESC, lower(username), emp_id LIMIT 5
"""


def _newest_bills_sql(k: int) -> str:
    return f"""
WITH {sql.BILLS}, {sql.EMPLOYEES},
r AS (SELECT *, row_number() OVER (ORDER BY bill_date DESC, bill_id) AS pos FROM bills)
SELECT CAST(pos AS INTEGER) AS position, r.bill_id, r.bill_date, r.customer_name, r.total_amount,
       coalesce(e.username, '-') AS employee_name
FROM r LEFT JOIN emp e ON e.emp_id = r.emp_id WHERE pos <= {k}
"""


RECENT_TRANSACTIONS_SQL = _newest_bills_sql(8)
BILLING_LIST_SQL = _newest_bills_sql(50)

MONTH_BILLS_SQL = f"""
WITH {sql.BILLS}
SELECT * FROM bills WHERE bill_date >= TIMESTAMP '2024-05-01' AND bill_date < TIMESTAMP '2024-06-01'
"""

MONTHLY_REPORT_SQL = f"""
WITH {sql.BILLS}, {sql.PURCHASES}, {sql.STOCK},
s AS (SELECT coalesce(sum(total_amount), 0) AS st, count(*) AS n FROM bills
      WHERE bill_date >= TIMESTAMP '2024-05-01' AND bill_date < TIMESTAMP '2024-06-01'),
q AS (SELECT coalesce(sum(total_amount), 0) AS pt, count(*) AS m FROM purchases
      WHERE purchase_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'),
h AS (SELECT count(*) FILTER (WHERE quantity = 0) AS o, count(*) FILTER (WHERE quantity BETWEEN 1 AND 9) AS l,
             count(*) FILTER (WHERE expiry_date < DATE '2024-05-31') AS x FROM stock)
SELECT '2024-05' AS month, CAST(st AS DECIMAL(18,2)) AS sales_total, CAST(n AS BIGINT) AS bill_count,
       {sql.avg_cents('st', 'n')} AS avg_bill, CAST(pt AS DECIMAL(18,2)) AS purchase_total,
       CAST(m AS BIGINT) AS purchase_count, CAST(st - pt AS DECIMAL(18,2)) AS gross_delta,
       CAST(o AS BIGINT) AS out_stock, CAST(l AS BIGINT) AS low_stock, CAST(x AS BIGINT) AS expired_stock
FROM s, q, h
"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {sql.BILLS}, {sql.STOCK},
w AS (SELECT count(*) FILTER (WHERE quantity < 10) AS low,
             count(*) FILTER (WHERE expiry_is_zero OR expiry_date <= DATE '2024-06-30') AS exp FROM stock),
t AS (SELECT coalesce(sum(total_amount), 0) AS s, count(*) AS n FROM bills
      WHERE CAST(bill_date AS DATE) = DATE '2024-05-31')
SELECT DATE '2024-05-31' AS as_of, CAST(low AS BIGINT) AS low_stock_count, CAST(exp AS BIGINT) AS expiring_count,
       CAST(s AS DECIMAL(18,2)) AS today_sales, CAST(n AS BIGINT) AS today_bill_count
FROM w, t
"""
