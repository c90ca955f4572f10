"""Boundary cases worked out by hand on small tables built here (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dispensary.operators import inventory, master_data, reports, sales
from dispensary.plans import loading
from dispensary.sources.schemas import RAW_SCHEMAS
from dispensary.sources.tables import conform_stock

AS_OF = dt.date(2024, 3, 15)
D = Decimal

STOCK = [
    ("S001", "P001", "B1", "2024-03-14", 50, D("10.00")),
    ("S002", "P001", "B2", "2024-03-15", 5, D("12.50")),
    ("S003", "P001", "B3", "2024-04-14", 10, D("13.00")),
    ("S004", "P002", "B1", "2024-04-15", 0, D("4.00")),
    ("S005", "P002", "B2", None, 20, D("4.00")),
    ("S006", "P002", "B3", "0000-00-00", 9, D("4.00")),
    ("S007", "P003", "B1", "2025-01-01", -1, D("7.25")),
    ("S008", "P003", "B2", "2025-01-01", 11, D("7.25")),
]
MEDICINES = [("P001", "Amoxicillin 500 mg", "antibiotic"), ("P002", "Ibuprofen 200 mg", "pain"),
             ("P003", "Cetirizine 10 mg", "allergy"), ("P004", "Zinc 50 mg", "supplement")]


@pytest.fixture(scope="module")
def stock_raw(spark):
    return spark.createDataFrame(STOCK, RAW_SCHEMAS["stock_batch"])


@pytest.fixture(scope="module")
def stock(stock_raw):
    return conform_stock(stock_raw)


@pytest.fixture(scope="module")
def medicine(spark):
    return spark.createDataFrame(MEDICINES, RAW_SCHEMAS["medicine"])


def ids(df, col="stock_id"):
    return [r[col] for r in df.collect()]


def test_status_labels(stock):
    got = dict(inventory.stock_status(stock, AS_OF).select("stock_id", "status").collect())
    assert got == {"S001": "Expired", "S002": "Low Stock", "S003": "Low Stock", "S004": "Out of Stock",
                   "S005": "Expired", "S006": "Expired", "S007": "Out of Stock", "S008": "In Stock"}


def test_dashboard_counts(spark, stock):
    bill = spark.createDataFrame([], RAW_SCHEMAS["bill"])
    row = reports.dashboard_figures(stock, bill, AS_OF).first()
    assert (row.low_stock_count, row.expiring_count, row.today_bill_count) == (4, 4, 0)
    assert row.today_sales == D("0.00")


def test_stock_health(stock):
    row = reports.stock_health(stock, AS_OF).first()
    assert (row.out_stock, row.low_stock, row.expired_stock) == (1, 2, 1)


def test_product_totals(medicine, stock):
    got = dict(inventory.product_stock_totals(medicine, stock).select("medicine_id", "total_quantity").collect())
    assert got == {"P001": 65, "P002": 29, "P003": 10, "P004": 0}


def test_expired_filter_keeps_zero_date_first_and_skips_null(medicine, stock):
    lists = inventory.stock_list_by_filter(stock, medicine, AS_OF)
    assert ids(lists.filter(F.col("filter") == "expired").orderBy("position")) == ["S006", "S001"]


def test_alert_order(medicine, stock):
    assert ids(inventory.stock_alerts(stock, medicine, AS_OF).orderBy("position")) == [
        "S001", "S004", "S007", "S002", "S006"]


def test_fefo_batch(stock):
    got = dict(inventory.fefo_batch(stock, AS_OF).select("medicine_id", "stock_id").collect())
    assert got == {"P001": "S002", "P003": "S008"}


def test_purge_expired(stock_raw):
    deleted, left = master_data.purge_expired_all(stock_raw, AS_OF)
    assert sorted(ids(deleted)) == ["S001", "S005", "S006"]
    assert left.count() == 5


def test_sale_sequence_never_spills(spark, stock, stock_raw):
    ts = dt.datetime(2024, 3, 15, 10, 0)
    # made-up sale posts: name, contact, employee, payment, medicine, quantity
    posts = [(i, ts, "Customer", "555-0100", "E1", "Cash", med, q)
             for i, (med, q) in enumerate([("P001", "6"), ("P001", "5"), ("P001", "6"), ("P001", "5"),
                                           ("P001", "4"), ("P001", "1"), ("P002", "1")], start=1)]
    requests = spark.createDataFrame(
        [(s, t, n, c, e, p, m, m, q) for s, t, n, c, e, p, m, q in posts], RAW_SCHEMAS["sale_request"])
    employee = spark.createDataFrame([("E1", "ann", "ann@example.com")], "emp_id string, username string, email string")
    bill = spark.createDataFrame([("BILL998", "E1", ts, D("1.00"), "Cash", None, None)], RAW_SCHEMAS["bill"])
    posted = sales.post_sales(requests, employee, stock, stock_raw, bill)
    got = {r.request_seq: (r.outcome, r.bill_id, r.stock_id, r.available, r.amount)
           for r in posted.outcomes.collect()}
    assert got == {
        1: ("insufficient_stock", None, "S002", 5, None),
        2: ("ok", "BILL999", "S002", None, D("62.50")),
        3: ("ok", "BILL1000", "S003", None, D("78.00")),
        4: ("insufficient_stock", None, "S003", 4, None),
        5: ("ok", "BILL1001", "S003", None, D("52.00")),
        6: ("no_stock", None, None, None, None),
        7: ("no_stock", None, None, None, None),
    }
    left = dict(posted.stock.select("stock_id", "quantity").collect())
    assert (left["S002"], left["S003"]) == (0, 0)
    assert sorted(ids(posted.bill_lines, "bill_detail_id")) == ["BD1000", "BD1001", "BD999"]


def test_month_falls_back_to_as_of(spark):
    assert reports.month_of("2024-13", dt.date(2024, 5, 31)) == "2024-05"
    assert reports.month_of("2024-5", dt.date(2024, 5, 31)) == "2024-05"
    assert reports.month_of("2024-02", dt.date(2024, 5, 31)) == "2024-02"


def test_leap_february_and_empty_month(spark):
    bill = spark.createDataFrame([], RAW_SCHEMAS["bill"])
    purchase = spark.createDataFrame([], RAW_SCHEMAS["purchase"])
    days = reports.daily_sales_vs_purchases(bill, purchase, "2024-02")
    assert days.count() == 29
    summary = reports.sales_summary(bill, "2024-02").first()
    assert (summary.sales_total, summary.bill_count, summary.avg_bill) == (D("0.00"), 0, D("0.00"))


def test_stock_list_status_filter(medicine, stock):
    assert ids(inventory.stock_list(stock, medicine, AS_OF, "expired").orderBy("position")) == ["S006", "S001"]
    assert ids(inventory.stock_list(stock, medicine, AS_OF, "low_stock").orderBy("position")) == ["S002", "S003"]
    assert inventory.stock_list(stock, medicine, AS_OF, "unknown").count() == 8


def test_product_totals_search_and_sort(medicine, stock):
    got = inventory.product_stock_totals(medicine, stock, search="1_0", sort_by="name").orderBy("position")
    # '_' is a wildcard: 'Cetirizine 10 mg' does not match '1_0', 'Ibuprofen 200 mg' neither; ids do not
    assert ids(got, "medicine_id") == []
    got = inventory.product_stock_totals(medicine, stock, search="MG", sort_by="name").orderBy("position")
    assert ids(got, "medicine_id") == ["P001", "P003", "P002", "P004"]


def test_lookup_rows(spark, stock_raw):
    from dispensary.operators.common import lookup_rows
    keys = spark.createDataFrame([("S002",), ("S999",), ("S002",)], "stock_id string")
    assert ids(lookup_rows(stock_raw, keys, "stock_id")) == ["S002"]


def test_batch_that_expires_partly_unsold_leaves_demand_to_the_next(spark, medicine):
    # 90 units in 90 days: one a day. The first batch sells 5 of 10 by its last day, the second 15 of 100 in the 15 days after.
    stock = conform_stock(spark.createDataFrame([
        ("S1", "P001", "A", "2024-06-04", 10, Decimal("2.00")), ("S2", "P001", "B", "2024-06-19", 100, Decimal("1.00"))],
        RAW_SCHEMAS["stock_batch"]))
    bills = spark.createDataFrame([("BILL001",)], "bill_id string")
    lines = spark.createDataFrame([("BD001", "BILL001", "P001", 90, Decimal("2.00"))], RAW_SCHEMAS["bill_line"])
    found = inventory.expiry_loss_forecast(stock, bills, lines, medicine, "2024-05-31").first()
    assert (found.on_hand, found.units_at_risk, found.value_at_risk) == (110, 90, Decimal("95.00"))
    assert found.first_loss_date == dt.date(2024, 6, 4)


def test_merge_counts_are_of_the_extract(spark):
    bills = lambda *ids: spark.createDataFrame([(i,) for i in ids], "bill_id string")
    found = loading.merge_report(bills("a", "b", "b", "c"), bills("b", "c", "c", "d"))
    assert tuple(found.first()) == (1, 2)
