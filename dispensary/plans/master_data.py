"""Master-data edit jobs. Each writes its new snapshots into a new folder and returns the outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import master_data as md
from dispensary.plans import REPORT_DAY
from dispensary.plans import sql_text as sql
from dispensary.sources.snapshots import new_run_folder, write_snapshot
from dispensary.sources.tables import Tables


def _folder(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_folder(spark, job)


def update_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.update_medicines(t.change_request, t.medicine)
    write_snapshot(snap, f"{_folder(spark, out, 'update_medicines')}/medicine")
    return outcomes


def delete_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.delete_medicines(t.change_request, t.medicine, t.raw("stock_batch"))
    write_snapshot(snap, f"{_folder(spark, out, 'delete_medicines')}/medicine")
    return outcomes


def update_stock_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.update_stock_batches(t.change_request, t.raw("stock_batch"))
    write_snapshot(snap, f"{_folder(spark, out, 'update_stock')}/stock_batch")
    return outcomes


def purge_expired_stock(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY,
                        out: str | None = None) -> DataFrame:
    """Keyed stock deletes and the whole-table purge as of ``as_of``, each on the given stock."""
    t = Tables(spark, root)
    folder = _folder(spark, out, "purge_expired_stock")
    keyed, after_keyed = md.purge_expired_keyed(t.change_request, t.raw("stock_batch"))
    purged, after_all = md.purge_expired_all(t.raw("stock_batch"), as_of)
    write_snapshot(after_keyed, f"{folder}/stock_after_keyed")
    write_snapshot(after_all, f"{folder}/stock_after_purge")
    return keyed.unionByName(purged)


def apply_vendor_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.apply_vendor_changes(t.change_request, t.vendor)
    write_snapshot(snap, f"{_folder(spark, out, 'vendor_changes')}/vendor")
    return outcomes


def register_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.register_accounts(t.change_request, t.staff_account)
    write_snapshot(snap, f"{_folder(spark, out, 'register_accounts')}/staff_account")
    return outcomes


def delete_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, snap = md.delete_employees(t.change_request, t.staff_account)
    write_snapshot(snap, f"{_folder(spark, out, 'delete_employees')}/staff_account")
    return outcomes


def apply_change_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All edit posts in order; writes the new medicine, stock, vendor and staff account snapshots."""
    t = Tables(spark, root)
    folder = _folder(spark, out, "apply_change_requests")
    applied = md.apply_change_requests(t.change_request, t.medicine, t.raw("stock_batch"), t.vendor,
                                       t.staff_account)
    write_snapshot(applied.outcomes, f"{folder}/outcomes")
    write_snapshot(applied.medicine, f"{folder}/medicine")
    write_snapshot(applied.stock, f"{folder}/stock_batch")
    write_snapshot(applied.vendor, f"{folder}/vendor")
    write_snapshot(applied.staff_account, f"{folder}/staff_account")
    return spark.read.parquet(f"{folder}/outcomes")


def change_target_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return md.change_targets(t.change_request, t.medicine, t.raw("stock_batch"), t.vendor, t.staff_account)


# ---------------------------------------------------------------- expected-result SQL (DuckDB), default parameters

_T = sql.php_trim

UPDATE_MEDICINES_SQL = f"""
WITH t AS (SELECT change_seq, {_T('record_id')} AS id, {_T('form.medicine_name')} AS n FROM change_request
           WHERE action = 'update_product')
SELECT change_seq, id AS medicine_id,
       CASE WHEN id = '' OR n = '' THEN 'invalid' WHEN id NOT IN (SELECT medicine_id FROM medicine) THEN 'not_found'
            ELSE 'updated' END AS outcome
FROM t
"""

DELETE_MEDICINES_SQL = f"""
WITH t AS (SELECT change_seq, {_T('record_id')} AS id FROM change_request WHERE action = 'delete_product'),
f AS (SELECT *, id IN (SELECT medicine_id FROM stock_batch) AS stocked, id IN (SELECT medicine_id FROM medicine) AS ex
      FROM t),
g AS (SELECT *, min(CASE WHEN id <> '' AND NOT stocked AND ex THEN change_seq END) OVER (PARTITION BY id) AS first FROM f)
SELECT change_seq, id AS medicine_id,
       CASE WHEN id = '' THEN 'invalid_id' WHEN stocked THEN 'has_stock' WHEN change_seq = first THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM g
"""

UPDATE_STOCK_BATCHES_SQL = f"""
WITH t AS (SELECT change_seq, {_T('record_id')} AS id, {_T('form.batch_no')} AS b, form.expiry_date AS e,
                  form.quantity AS q, form.selling_price AS p FROM change_request WHERE action = 'update_stock'),
o AS (SELECT *, CASE WHEN id = '' THEN 'invalid_id' WHEN id NOT IN (SELECT stock_id FROM stock_batch) THEN 'not_found'
                     ELSE 'updated' END AS outcome FROM t)
SELECT change_seq, id AS stock_id, outcome,
       CASE WHEN outcome = 'updated' THEN b END AS batch_no,
       CASE WHEN outcome = 'updated' THEN (CASE WHEN {sql.ymd('e')} IS NOT NULL THEN e ELSE '0000-00-00' END) END
         AS expiry_date,
       CASE WHEN outcome = 'updated' THEN coalesce({sql.php_int('q')}, 0) END AS quantity,
       CAST(CASE WHEN outcome = 'updated' THEN round({sql.php_float('p')}, 2) END AS DECIMAL(12,2)) AS selling_price
FROM o
"""

PURGE_EXPIRED_STOCK_SQL = f"""
WITH t AS (SELECT change_seq, {_T('record_id')} AS id, CAST(posted_at AS DATE) AS d FROM change_request
           WHERE action = 'delete_stock'),
j AS (SELECT t.*, s.stock_id IS NOT NULL AS ex,
             ({sql.ymd('s.expiry_date')} IS NULL OR {sql.ymd('s.expiry_date')} < t.d) AS expd
      FROM t LEFT JOIN stock_batch s ON s.stock_id = t.id),
g AS (SELECT *, min(CASE WHEN ex AND expd THEN change_seq END) OVER (PARTITION BY id) AS f FROM j)
SELECT change_seq, id AS stock_id,
       CASE WHEN NOT ex THEN 'not_found' WHEN f IS NULL OR change_seq < f THEN 'not_expired'
            WHEN change_seq = f THEN 'deleted' ELSE 'not_found' END AS outcome
FROM g
UNION ALL
SELECT CAST(NULL AS BIGINT), stock_id, 'deleted' FROM stock_batch
WHERE {sql.ymd('expiry_date')} IS NULL OR {sql.ymd('expiry_date')} < DATE '2024-05-31'
"""

APPLY_VENDOR_CHANGES_SQL = """
WITH t AS (SELECT change_seq, record_id AS vendor_id, action FROM change_request
           WHERE action IN ('add_vendor', 'update_vendor', 'remove_vendor')),
o AS (SELECT t.*, EXISTS (SELECT 1 FROM vendor v WHERE v.vendor_id = t.vendor_id) AS orig FROM t),
s AS (SELECT *, coalesce(last_value(CASE WHEN action = 'add_vendor' THEN true WHEN action = 'remove_vendor' THEN false END
                                    IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY change_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), orig) AS present FROM o)
SELECT change_seq, vendor_id, action,
       CASE WHEN action = 'add_vendor' THEN (CASE WHEN present THEN 'exists' ELSE 'added' END)
            WHEN action = 'update_vendor' THEN (CASE WHEN present THEN 'updated' ELSE 'not_found' END)
            ELSE (CASE WHEN present THEN 'removed' ELSE 'not_found' END) END AS outcome
FROM s
"""

REGISTER_ACCOUNTS_SQL = f"""
WITH t AS (SELECT change_seq,
                  CASE WHEN action = 'register' AND form.role = 'admin' THEN 'admin' ELSE 'employee' END AS role,
                  {_T('record_id')} AS id, {_T('form.username')} AS u, {_T('form.email')} AS e
           FROM change_request WHERE action IN ('create_user', 'register')),
o AS (SELECT t.*, EXISTS (SELECT 1 FROM staff_account a WHERE a.role = t.role AND a.account_id = t.id) AS orig,
             id <> '' AND u <> '' AND e <> '' AS valid FROM t),
g AS (SELECT *, min(CASE WHEN valid THEN change_seq END) OVER (PARTITION BY role, id) AS f FROM o)
SELECT change_seq, role, id AS account_id,
       CASE WHEN NOT valid THEN 'missing_field' WHEN orig OR change_seq > f THEN 'exists' ELSE 'created' END AS outcome
FROM g
"""

DELETE_EMPLOYEES_SQL = """
WITH t AS (SELECT change_seq, record_id AS emp_id FROM change_request WHERE action = 'delete_user'),
o AS (SELECT t.*, EXISTS (SELECT 1 FROM staff_account a WHERE a.role = 'employee' AND a.account_id = t.emp_id) AS orig
      FROM t),
g AS (SELECT *, min(CASE WHEN orig THEN change_seq END) OVER (PARTITION BY emp_id) AS f FROM o)
SELECT change_seq, emp_id, CASE WHEN change_seq = f THEN 'deleted' ELSE 'not_found' END AS outcome FROM g
"""

CHANGE_TARGET_LOOKUP_SQL = f"""
WITH t AS (SELECT change_seq,
                  CASE WHEN action IN ('update_product', 'delete_product') THEN 'medicine'
                       WHEN action IN ('update_stock', 'delete_stock') THEN 'stock_batch'
                       WHEN action IN ('add_vendor', 'update_vendor', 'remove_vendor') THEN 'vendor'
                       WHEN action = 'register' AND form.role = 'admin' THEN 'admin'
                       WHEN action IN ('create_user', 'delete_user', 'register') THEN 'employee' END AS target,
                  {_T('record_id')} AS record_key FROM change_request),
k AS (SELECT 'medicine' AS t, medicine_id AS k FROM medicine UNION SELECT 'stock_batch', stock_id FROM stock_batch
      UNION SELECT 'vendor', vendor_id FROM vendor UNION SELECT role, account_id FROM staff_account)
SELECT change_seq, target, record_key,
       EXISTS (SELECT 1 FROM k WHERE k.t = t.target AND k.k = t.record_key) AS found
FROM t
"""
