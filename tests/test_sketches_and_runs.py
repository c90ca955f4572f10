"""Sketch accuracy, loading, report runs and invoices."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dispensary.plans import inventory, loading, report_run, reports
from dispensary.sources.tables import SchemaMismatch, read_table
from tests.reference import duck


def test_customer_count_within_five_percent(spark, sf001):
    got = {r.month: (r.bill_count, r.customers) for r in reports.customer_count_by_month_approx(spark, sf001).collect()}
    exact = dict(((m, (n, c)) for m, n, c in duck(sf001).sql("""
        WITH b AS (SELECT DISTINCT * FROM bill)
        SELECT strftime(bill_date, '%Y-%m'), count(*),
               count(DISTINCT nullif(regexp_replace(coalesce(customer_contact, ''), '[^0-9]', '', 'g'), ''))
        FROM b GROUP BY 1""").fetchall()))
    assert got.keys() == exact.keys()
    for month, (n, c) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - c) <= 0.05 * c, month


def test_quantiles_rank_error(spark, sf001):
    values = {}
    for month, total in duck(sf001).sql(
            "SELECT strftime(bill_date, '%Y-%m'), CAST(total_amount AS DOUBLE) FROM (SELECT DISTINCT * FROM bill)"
    ).fetchall():
        values.setdefault(month, []).append(total)
    for r in reports.bill_amount_quantiles_approx(spark, sf001).collect():
        xs = sorted(values[r.month])
        n = len(xs)
        assert r.bill_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n + 1, (r.month, q)


def test_load_raw_tables_counts_and_snapshots(spark, sf0001):
    out = tempfile.mkdtemp(prefix="snap-")
    got = {r.table_name: (r.rows_read, r.rows_written) for r in loading.load_raw_tables(spark, sf0001, out).collect()}
    con = duck(sf0001)
    for name, (read, written) in got.items():
        assert read == con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert written == con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
    assert "bill_month=2024-05" in os.listdir(os.path.join(out, "bill"))
    stock = spark.read.parquet(os.path.join(out, "stock_batch"))
    assert dict(stock.dtypes)["expiry_date"] == "date" and "expiry_is_zero" in stock.columns


def test_schema_drift_fails(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    # a made-up vendor file whose phone column drifted to an integer
    pq.write_table(pa.table({"vendor_id": ["V1"], "name": ["n"], "phone": [5], "address": ["a"]}),
                   os.path.join(folder, "vendor.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "vendor")


def test_report_run_lists_outputs_and_reruns(spark, sf0001):
    base = tempfile.mkdtemp(prefix="runs-")
    first = {r.output_name: r.row_count for r in report_run.report_run(spark, sf0001, base=base).collect()}
    assert len(first) == 11
    assert (first["trailing_daily_sales"], first["daily_sales_vs_purchases"], first["monthly_report"],
            first["dashboard_snapshot"], first["sales_chart_series"]) == (7, 31, 1, 1, 1)
    second = {r.output_name: r.row_count for r in report_run.report_run(spark, sf0001, base=base).collect()}
    assert first == second
    import datetime as dt
    assert report_run.current_run(spark, base, dt.date(2024, 5, 31)).endswith("run=000002")


def test_invoice_documents(spark, sf0001):
    docs = inventory.invoice_documents(spark, sf0001)
    assert docs.count() == spark.read.parquet(f"{sf0001}/bill.parquet").select("bill_id").distinct().count()
    empty = docs.filter(F.col("line_count") == 0).first()
    if empty is not None:
        assert "No items found." in empty.html
    full = docs.filter(F.col("line_count") > 0).first()
    assert "Grand Total" in full.html and "<script" not in full.html


def test_chart_series_parses(spark, sf0001):
    import json
    row = reports.sales_chart_series(spark, sf0001).first()
    doc = json.loads(row.series_json)
    assert set(doc) == {"labels", "values"} and len(doc["labels"]) == 7 and len(doc["values"]) == 7
    trailing = reports.trailing_daily_sales(spark, sf0001).orderBy("sale_day").collect()
    assert doc["labels"] == [r.label for r in trailing]
    assert [round(v, 2) for v in doc["values"]] == [float(r.sales_total) for r in trailing]


def test_csv_source_reads_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # a made-up vendor extract in CSV form
    with open(os.path.join(folder, "vendor.csv"), "w") as f:
        f.write("vendor_id,name,phone,address\nV001,Acme Pharma ,555-0101,\nV002,Medline,,Zone 2\n")
    df = read_table(spark, folder, "vendor", fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 4
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("V001", "Acme Pharma ", "555-0101", None), ("V002", "Medline", None, "Zone 2")]


def test_conform_frame_casts_external_columns(spark):
    from dispensary.sources.tables import conform_frame
    # a made-up frame as a database driver might return it: numbers as text, extra columns
    raw = spark.createDataFrame([("S1", "P1", "B1", "2024-01-01", "7", "1.50", "x")],
                                "stock_id string, medicine_id string, batch_no string, expiry_date string, "
                                "quantity string, selling_price string, extra string")
    df = conform_frame(raw, "stock_batch")
    assert df.columns == ["stock_id", "medicine_id", "batch_no", "expiry_date", "quantity", "selling_price"]
    assert dict(df.dtypes)["quantity"] == "int" and dict(df.dtypes)["selling_price"] == "decimal(12,2)"
    with pytest.raises(SchemaMismatch):
        conform_frame(raw.drop("quantity"), "stock_batch")


def test_partial_report_run_is_never_current(spark, sf0001):
    import datetime as dt
    base = tempfile.mkdtemp(prefix="runs-partial-")
    day = dt.date(2024, 5, 31)
    # an earlier run that stopped before its completion marker
    partial = os.path.join(base, f"as_of={day.isoformat()}", "run=000001")
    spark.range(1).write.parquet(os.path.join(partial, "dashboard_snapshot"))
    assert report_run.current_run(spark, base, day) is None
    listing = report_run.report_run(spark, sf0001, base=base)
    assert listing.count() == 11
    assert report_run.current_run(spark, base, day).endswith("run=000002")
