"""Declared schemas of the twelve raw tables of the pharmacy extract.

Ids are text. Money is DECIMAL. Timestamps are local wall-clock time without a
zone, so they are TIMESTAMP_NTZ. Stock expiry is kept as the exported text
(``YYYY-MM-DD``, the zero date ``0000-00-00`` or NULL) and is conformed into a
DATE plus a zero-date flag by :func:`dispensary.sources.tables.conform_stock`.
Form posts keep every field as the text that was typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHANGE_FORM = _struct(
    ("medicine_name", S), ("description", S), ("batch_no", S), ("expiry_date", S),
    ("quantity", S), ("selling_price", S), ("name", S), ("phone", S), ("address", S),
    ("username", S), ("email", S), ("role", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "medicine": _struct(("medicine_id", S), ("medicine_name", S), ("description", S)),
    "stock_batch": _struct(
        ("stock_id", S), ("medicine_id", S), ("batch_no", S), ("expiry_date", S),
        ("quantity", T.IntegerType()), ("selling_price", PRICE),
    ),
    "vendor": _struct(("vendor_id", S), ("name", S), ("phone", S), ("address", S)),
    "staff_account": _struct(("account_id", S), ("role", S), ("username", S), ("email", S)),
    "bill": _struct(
        ("bill_id", S), ("emp_id", S), ("bill_date", TS), ("total_amount", TOTAL),
        ("payment_method", S), ("customer_name", S), ("customer_contact", S),
    ),
    "bill_line": _struct(
        ("bill_detail_id", S), ("bill_id", S), ("medicine_id", S),
        ("quantity", T.IntegerType()), ("selling_price", PRICE),
    ),
    "purchase": _struct(
        ("purchase_id", S), ("vendor_id", S), ("purchase_date", T.DateType()), ("total_amount", TOTAL),
    ),
    "purchase_line": _struct(
        ("purchase_detail_id", S), ("purchase_id", S), ("medicine_id", S), ("admin_id", S),
        ("quantity", T.IntegerType()), ("cost_price", PRICE),
    ),
    "staff_login": _struct(("emp_id", S), ("login_time", TS), ("logout_time", TS)),
    "sale_request": _struct(
        ("request_seq", T.LongType()), ("request_ts", TS), ("customer_name", S),
        ("customer_contact", S), ("emp_id", S), ("payment_method", S), ("medicine_id", S),
        ("medicine_query", S), ("quantity", S),
    ),
    "purchase_request": _struct(
        ("request_seq", T.LongType()), ("line_no", T.IntegerType()), ("form", S), ("posted_at", TS),
        ("vendor_id", S), ("purchase_date", S), ("purchase_id", S), ("purchase_detail_id", S),
        ("medicine_id", S), ("medicine_name", S), ("description", S), ("admin_id", S),
        ("batch_no", S), ("expiry_date", S), ("quantity", S), ("cost_price", S), ("selling_price", S),
    ),
    "change_request": _struct(
        ("change_seq", T.LongType()), ("posted_at", TS), ("action", S), ("record_id", S),
        ("form", CHANGE_FORM),
    ),
    "stock_movement": _struct(
        ("movement_id", T.LongType()), ("moved_at", TS), ("stock_id", S), ("medicine_id", S), ("kind", S),
        ("quantity", T.IntegerType()), ("bill_detail_id", S),
    ),
}

# The tables of every extract; the movement log is delivered apart from them.
TABLE_NAMES = tuple(name for name in RAW_SCHEMAS if name != "stock_movement")

# Columns that identify a row. Fact extracts repeat rows verbatim, and rows
# sharing these columns are copies, so de-duplicating on them is exact.
# Tables absent here have no key and are de-duplicated on every column.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "medicine": ("medicine_id",),
    "stock_batch": ("stock_id",),
    "vendor": ("vendor_id",),
    "staff_account": ("role", "account_id"),
    "bill": ("bill_id",),
    "bill_line": ("bill_detail_id",),
    "purchase": ("purchase_id",),
    "purchase_line": ("purchase_detail_id",),
    "sale_request": ("request_seq",),
    "purchase_request": ("request_seq", "line_no"),
    "change_request": ("change_seq",),
    "stock_movement": ("movement_id",),
}

# Tables the extract promises hold no verbatim repeats: no de-duplication pass.
UNIQUE_TABLES = frozenset(
    {"medicine", "stock_batch", "vendor", "staff_account", "sale_request", "purchase_request", "change_request",
     "stock_movement"}
)

CONFORMED_STOCK = _struct(
    ("stock_id", S), ("medicine_id", S), ("batch_no", S), ("expiry_date", T.DateType()),
    ("expiry_is_zero", T.BooleanType()), ("quantity", T.IntegerType()), ("selling_price", PRICE),
)

#: Snapshots hold bills in one folder per month of bill_date, named by this column.
BILL_MONTH = "bill_month"

#: Where snapshots are typed otherwise than the raw tables.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "stock_batch": _struct(
        ("stock_id", S), ("medicine_id", S), ("batch_no", S), ("expiry_date", T.DateType()), ("expiry_is_zero", T.BooleanType()),
        ("quantity", T.IntegerType()), ("selling_price", PRICE),
    ),
    "bill": T.StructType([*RAW_SCHEMAS["bill"].fields, T.StructField(BILL_MONTH, S, True)]),
}
