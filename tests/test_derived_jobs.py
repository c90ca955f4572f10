"""Registered jobs without SQL, checked against the one-at-a-time models or a direct count."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal


from dispensary.operators import invoices
from dispensary.plans import sales
from dispensary.sources.schemas import RAW_SCHEMAS
from tests import models


def _purchase_model(root):
    return models.post_purchases(models.load(root, "purchase_request"), models.load(root, "medicine"),
                                 models.load(root, "stock_batch"), models.load(root, "purchase"),
                                 models.load(root, "purchase_line"))


def test_allocation_and_summary_match_model(spark, sf001):
    expected, _ = models.post_sales(models.load(sf001, "sale_request"), models.load(sf001, "staff_account"),
                                    models.load(sf001, "stock_batch"), models.load(sf001, "bill"))
    alloc = {r.request_seq: (r.outcome, r.stock_id, r.available, r.amount)
             for r in sales.allocate_sales(spark, sf001).collect()}
    allocated = {k: (v[0], v[2], v[4], v[5]) for k, v in expected.items()
                 if v[0] in ("ok", "no_stock", "insufficient_stock")}
    assert alloc == allocated

    ts = {r["request_seq"]: r["request_ts"].date() for r in models.load(sf001, "sale_request")}
    want = defaultdict(lambda: [0, 0, Decimal("0")])
    for seq, (outcome, _, _, qty, _, amount) in expected.items():
        cell = want[(ts[seq], outcome)]
        cell[0] += 1
        if outcome == "ok":
            cell[1] += qty
            cell[2] += amount
    got = {(r.request_day, r.outcome): [r.requests, r.quantity_sold, r.amount]
           for r in sales.sale_outcome_summary(spark, sf001).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def test_invoice_html_is_escaped(spark):
    ts = dt.datetime(2024, 5, 31, 9, 0)
    # a made-up bill whose customer name carries markup
    bill = spark.createDataFrame([("BILL001", "E1", ts, Decimal("5.00"), "Cash", "<script>x</script>", None),
                                  ("BILL002", "E1", ts, Decimal("1.00"), None, "Ann", None)], RAW_SCHEMAS["bill"])
    line = spark.createDataFrame([("BD001", "BILL001", "P001", 2, Decimal("2.50"))], RAW_SCHEMAS["bill_line"])
    med = spark.createDataFrame([("P001", "Syrup & Co", "")], RAW_SCHEMAS["medicine"])
    docs = {r.bill_id: r for r in invoices.invoice_documents(bill, invoices.invoice_lines(line, med)).collect()}
    first = docs["BILL001"].html
    assert "<script>" not in first and "&lt;script&gt;" in first and "Syrup &amp; Co" in first
    assert "31-05-2024" in first and "5.00" in first
    assert docs["BILL002"].line_count == 0 and "No items found." in docs["BILL002"].html
