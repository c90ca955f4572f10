"""Shared fragments of the expected-result SQL (DuckDB dialect) that tests compare jobs against.

The expected-result SQL restates each query's definition directly over the raw
tables, registered as views under their table names, so it serves as an
independent statement of the result.
"""

# PHP trim() with its default character set, NULL read as empty.
def php_trim(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^[ \\t\\n\\r\\x00\\x0b]+|[ \\t\\n\\r\\x00\\x0b]+$', '', 'g')"


# Calendar date of exactly-ten-character YYYY-MM-DD text, else NULL.
def ymd(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


# total / n as DECIMAL(18,2), rounded half away from zero to cents in exact integer arithmetic.
def avg_cents(total: str, n: str) -> str:
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CAST(CASE WHEN {n} > 0 THEN "
            f"CAST(sign({cents}) * ((abs({cents}) * 2 + {n}) // (2 * {n})) AS DECIMAL(38,0)) * 0.01 "
            f"ELSE 0 END AS DECIMAL(18,2))")


BILLS = "bills AS (SELECT DISTINCT * FROM bill)"
LINES = "lines AS (SELECT DISTINCT * FROM bill_line)"
PURCHASES = "purchases AS (SELECT DISTINCT * FROM purchase)"
PLINES = "plines AS (SELECT DISTINCT * FROM purchase_line)"
EMPLOYEES = "emp AS (SELECT DISTINCT account_id AS emp_id, username, email FROM staff_account WHERE role = 'employee')"
ADMINS = "adm AS (SELECT DISTINCT account_id AS admin_id, username, email FROM staff_account WHERE role = 'admin')"
STOCK = (
    "stock AS (SELECT stock_id, medicine_id, batch_no, " + ymd("expiry_date") + " AS expiry_date, "
    "coalesce(expiry_date = '0000-00-00', false) AS expiry_is_zero, quantity, selling_price FROM stock_batch)"
)


# PHP numeric reading of text: leading white space, then the longest signed decimal with fraction and exponent.
_PHP_NUMBER = "'^[ \\t\\n\\r\\x0b\\x0c]*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)'"


def php_float(expr: str) -> str:
    prefix = f"regexp_extract(coalesce({expr}, ''), {_PHP_NUMBER}, 1)"
    return f"coalesce(TRY_CAST({prefix} AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10)))"


def php_int(expr: str) -> str:
    prefix = f"regexp_extract(coalesce({expr}, ''), {_PHP_NUMBER}, 1)"
    return f"TRY_CAST(trunc(coalesce(TRY_CAST({prefix} AS DOUBLE), 0)) AS INTEGER)"
