"""Sale validation, allocation, posting and typed-text lookup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import sales, search
from dispensary.plans import sql_text as sql
from dispensary.sources.snapshots import materialize, new_run_folder, write_snapshot
from dispensary.sources.tables import Tables


def validate_sale_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.validate_sale_requests(t.sale_request, t.employee).select(
        "request_seq", "outcome", "emp_id", "medicine_id", "quantity_value"
    )


def allocate_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """FEFO allocation of every valid request; writes the allocation and the stock left after all draws."""
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "allocate_sales")
    valid = sales.validate_sale_requests(t.sale_request, t.employee).filter(F.col("outcome") == "ok")
    alloc = materialize(sales.allocate_sales(valid, t.stock), f"{folder}/allocations")
    left = sales.stock_after_draws(t.raw("stock_batch"), alloc, valid.select("request_seq", "quantity_value"))
    write_snapshot(left, f"{folder}/stock_batch")
    return alloc


def post_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post every sale request; writes outcomes, bills, bill lines and the new stock into a new folder."""
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "post_sales")
    posted = sales.post_sales(
        t.sale_request, t.employee, t.stock, t.raw("stock_batch"), t.bill,
        materialize=lambda df: materialize(df, f"{folder}/requests"),
    )
    write_snapshot(posted.bills, f"{folder}/bill")
    write_snapshot(posted.bill_lines, f"{folder}/bill_line")
    write_snapshot(posted.stock, f"{folder}/stock_batch")
    return sales.sale_outcomes(posted.outcomes)


def sale_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    posted = sales.post_sales(t.sale_request, t.employee, t.stock, t.raw("stock_batch"), t.bill)
    return sales.sale_outcome_summary(posted.outcomes)


def double_submit_report(spark: SparkSession, root: str) -> DataFrame:
    return sales.double_submits(Tables(spark, root).sale_request)


def resolve_medicine_queries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search.resolve_queries(t.sale_request, t.medicine)


def search_medicines(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return search.search_medicines(search.unresolved_terms(t.sale_request), t.medicine, k)


def inventory_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    terms = search.unresolved_terms(t.sale_request).filter(F.col("term") != "")
    return search.inventory_search(terms, t.medicine, t.stock)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_T = sql.php_trim

VALIDATE_SALE_REQUESTS_SQL = f"""
WITH {sql.EMPLOYEES},
t AS (SELECT request_seq, {_T('customer_name')} AS n, {_T('customer_contact')} AS c, {_T('emp_id')} AS e,
             {_T('payment_method')} AS p, {_T('medicine_id')} AS m, {_T('quantity')} AS q FROM sale_request),
o AS (SELECT *, CASE
        WHEN n = '' OR strlen(n) > 100 THEN 'bad_name'
        WHEN NOT regexp_full_match(c, '[0-9+\\- \\t\\n\\x0b\\x0c\\r]{{7,20}}') THEN 'bad_contact'
        WHEN e = '' THEN 'no_employee'
        WHEN p NOT IN ('Cash', 'UPI', 'Card') THEN 'bad_payment'
        WHEN m = '' THEN 'no_medicine'
        WHEN NOT regexp_full_match(q, '[0-9]+') OR TRY_CAST(q AS DECIMAL(38,0)) IS NULL
             OR TRY_CAST(q AS DECIMAL(38,0)) = 0 OR TRY_CAST(q AS DECIMAL(38,0)) > 10000 THEN 'bad_quantity'
        WHEN e NOT IN (SELECT emp_id FROM emp) THEN 'unknown_employee'
        ELSE 'ok' END AS outcome FROM t)
SELECT request_seq, outcome, e AS emp_id, m AS medicine_id,
       CASE WHEN outcome IN ('ok', 'unknown_employee') THEN CAST(q AS INTEGER) END AS quantity_value
FROM o
"""

RESOLVE_MEDICINE_QUERIES_SQL = f"""
WITH keys AS (SELECT medicine_id, lower(medicine_name) AS lname,
                     unnest([lower(medicine_name), lower(medicine_id), lower(medicine_name || ' | ' || medicine_id)]) AS q
              FROM medicine),
best AS (SELECT q, first(medicine_id ORDER BY lname, medicine_id) AS id FROM keys GROUP BY q),
r AS (SELECT request_seq, lower({_T('medicine_query')}) AS q FROM sale_request)
SELECT r.request_seq, CASE WHEN r.q <> '' THEN best.id END AS resolved_id FROM r LEFT JOIN best ON best.q = r.q
"""

_TERMS = f"terms AS (SELECT DISTINCT coalesce(medicine_query, '') AS term FROM sale_request WHERE {_T('medicine_id')} = '')"

SEARCH_MEDICINES_SQL = f"""
WITH {_TERMS},
t AS (SELECT term, lower({_T('term')}) AS k FROM terms),
m AS (SELECT medicine_id, medicine_name, lower(medicine_name) AS ln FROM medicine),
h AS (SELECT t.term, t.k, m.medicine_id, m.medicine_name,
             row_number() OVER (PARTITION BY t.term ORDER BY m.ln, m.medicine_id) AS pos
      FROM t JOIN m ON t.k = '' OR contains(m.ln, t.k) OR contains(lower(m.medicine_id), t.k))
SELECT term, CAST(pos AS INTEGER) AS position, medicine_id, medicine_name FROM h
WHERE pos <= CASE WHEN k = '' THEN 12 ELSE 20 END
"""

INVENTORY_SEARCH_SQL = f"""
WITH {_TERMS},
t AS (SELECT term, '%' || replace(lower(term), '\\', '\\\\') || '%' AS pat FROM terms WHERE term <> ''),
q AS (SELECT medicine_id, sum(quantity) AS q FROM stock_batch GROUP BY 1),
h AS (SELECT t.term, m.medicine_id, coalesce(q.q, 0) AS q FROM t JOIN medicine m
        ON lower(m.medicine_name) LIKE t.pat ESCAPE '\\' OR lower(m.medicine_id) LIKE t.pat ESCAPE '\\'
      LEFT JOIN q ON q.medicine_id = m.medicine_id)
SELECT t.term, CAST(count(h.medicine_id) AS BIGINT) AS match_count, CAST(coalesce(sum(h.q), 0) AS BIGINT) AS total_quantity
FROM t LEFT JOIN h ON h.term = t.term GROUP BY t.term
"""

DOUBLE_SUBMIT_REPORT_SQL = """
WITH r AS (SELECT request_seq, request_ts, customer_name, customer_contact, emp_id, payment_method, medicine_id,
                  medicine_query, quantity,
                  lag(request_seq) OVER w AS ps, lag(request_ts) OVER w AS pts,
                  lag(customer_name) OVER w AS p1, lag(customer_contact) OVER w AS p2, lag(emp_id) OVER w AS p3,
                  lag(payment_method) OVER w AS p4, lag(medicine_id) OVER w AS p5, lag(medicine_query) OVER w AS p6,
                  lag(quantity) OVER w AS p7
           FROM sale_request WINDOW w AS (ORDER BY request_seq))
SELECT request_seq, ps AS previous_seq,
       CAST(trunc((epoch_us(request_ts) - epoch_us(pts)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM r
WHERE ps IS NOT NULL AND customer_name IS NOT DISTINCT FROM p1 AND customer_contact IS NOT DISTINCT FROM p2
  AND emp_id IS NOT DISTINCT FROM p3 AND payment_method IS NOT DISTINCT FROM p4
  AND medicine_id IS NOT DISTINCT FROM p5 AND medicine_query IS NOT DISTINCT FROM p6 AND quantity IS NOT DISTINCT FROM p7
"""


def sale_rejections_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Sale posts rejected by the field checks, per employee id as posted, day and reason."""
    t = Tables(spark, root)
    return sales.rejections_by_employee(sales.validate_sale_requests(t.sale_request, t.employee))


SALE_REJECTIONS_BY_EMPLOYEE_SQL = f"""
WITH v AS ({VALIDATE_SALE_REQUESTS_SQL}),
r AS (SELECT v.*, CAST(s.request_ts AS DATE) AS request_day FROM v JOIN sale_request s ON s.request_seq = v.request_seq),
p AS (SELECT emp_id, request_day, count(*) AS posts FROM r GROUP BY 1, 2)
SELECT r.emp_id, r.request_day, r.outcome, CAST(count(*) AS BIGINT) AS requests, CAST(any_value(p.posts) AS BIGINT) AS posts
FROM r JOIN p ON p.emp_id = r.emp_id AND p.request_day = r.request_day
WHERE r.outcome <> 'ok' GROUP BY 1, 2, 3
"""
