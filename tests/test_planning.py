"""Margins, forecasts, merges and chart documents beyond what their expected-result SQL states."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from dispensary.operators.planning import demand_forecast, fifo_gross_margin
from dispensary.plans import planning, reports
from dispensary.sources.tables import Tables
from tests import models


def test_best_seller_costs_unit_by_unit(spark):
    """A medicine with most lines, among them large ones and repeats, against a list of every unit."""
    at = lambda i: dt.datetime(2024, 1 + i // 40, 1 + i % 28, i % 24)
    sales = [(f"D{i:03d}", f"B{i:03d}", "P1" if i % 4 else "P2", (7 * i) % 900 - 5, Decimal(i % 13 + 1)) for i in range(150)]
    receipts = [(f"R{i:02d}", f"Q{i:02d}", "P1" if i % 3 else "P2", 1500 * (i % 4), Decimal(i % 7 + 1)) for i in range(30)]
    frame = spark.createDataFrame
    bill = frame([(f"B{i:03d}", at(i)) for i in range(149)] * 2, "bill_id string, bill_date timestamp_ntz")
    purchase = frame([(f"Q{i:02d}", dt.date(2024, 1, 1 + i % 5)) for i in range(30)], "purchase_id string, purchase_date date")
    found = fifo_gross_margin(
        bill, frame(sales + sales[:9], "bill_detail_id string, bill_id string, medicine_id string, quantity int, selling_price decimal(12,2)"),
        purchase, frame(receipts, "purchase_detail_id string, purchase_id string, medicine_id string, quantity int, cost_price decimal(12,2)"))
    expected = {}
    for medicine in ("P1", "P2"):
        costs = [c for _, _, c, q in sorted((dt.date(2024, 1, 1 + int(p[1:]) % 5), d, c, q) for d, p, m, q, c in receipts if m == medicine) for _ in range(q)]
        units = [(at(int(b[1:])), d, price) for d, b, m, q, price in sales if m == medicine and b != "B149" for _ in range(q)]
        for n, (when, _, price) in enumerate(sorted(units, key=lambda u: u[:2])):
            row = expected.setdefault((medicine, f"{when:%Y-%m}"), [0, 0, 0, 0])
            row[0] += 1
            row[1] += n >= len(costs)
            if n < len(costs):
                row[2] += price
                row[3] += costs[n]
    assert any(row[1] for row in expected.values())
    assert {(r.medicine_id, r.month): [r.units_sold, r.uncosted_units, r.revenue, r.cost] for r in found.collect()} == expected
    assert all(r.margin == r.revenue - r.cost for r in found.collect())


def test_forecast_is_close_and_ignores_what_comes_later(spark, sf001):
    t = Tables(spark, sf001)
    rows = {r.medicine_id: r for r in planning.medicine_demand_forecast(spark, sf001).collect()}
    april = {}
    for r in reports.medicine_daily_demand(spark, sf001).collect():
        if f"{r.day:%Y-%m}" == "2024-04":
            april[r.medicine_id] = april.get(r.medicine_id, 0) + r.units
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows.values())
    naive = sum(abs(april.get(m, 0) - r.actual_units) for m, r in rows.items())
    assert error < naive and 0.5 < sum(r.forecast_units for r in rows.values()) / sum(april.values()) < 2
    before = demand_forecast(t.bill.filter("bill_date < '2024-05-01'"), t.bill_line, "2024-05").collect()
    assert {r.medicine_id: r.forecast_units for r in before} == {m: r.forecast_units for m, r in rows.items()}
    assert demand_forecast(t.bill.limit(0), t.bill_line, "2024-05").count() == 0


def test_merging_again_changes_nothing(spark, odd, out_dir):
    merged = planning.merge_duplicate_medicines(spark, odd, out=out_dir).collect()
    assert merged
    read = lambda name: spark.read.parquet(f"{out_dir}/{name}")
    gone = {r.medicine_id: r.survivor_id for r in merged}
    assert {r.medicine_id for r in read("medicine").collect()} == {m["medicine_id"] for m in models.load(odd, "medicine")} - set(gone)
    for name, table in (("stock", "stock_batch"), ("bill_line", "bill_line"), ("purchase_line", "purchase_line")):
        expected = {tuple({**r, "medicine_id": gone.get(r["medicine_id"], r["medicine_id"])}.values()) for r in models.load(odd, table)}
        assert {tuple(r) for r in read(name).collect()} == expected
    from dispensary.operators.master_data import merge_duplicate_medicines
    again = merge_duplicate_medicines(read("medicine"), read("stock"), read("bill_line"), read("purchase_line"))
    assert again.merged.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chart_documents_match_the_reports(request, spark, which):
    root = request.getfixturevalue(which)
    charts = {(r.month, r.chart): r for r in planning.report_chart_documents(spark, root).collect()}
    assert len(charts) == 18 * 4
    for r in charts.values():
        assert json.loads(r.document) == {"labels": r.labels, "values": r["values"]}
    mix, best = reports.payment_mix(spark, root).collect(), reports.top_medicines(spark, root).collect()
    days = reports.daily_sales_vs_purchases(spark, root).collect()
    series = lambda rows, label, value: ([r[label] for r in rows] or ["No Data"], [float(r[value]) for r in rows] or [0.0])
    for chart, expected in (("payment_mix", series(sorted(mix, key=lambda r: r.position), "method", "amount")),
                            ("top_medicines", series(sorted(best, key=lambda r: r.position), "medicine_name", "qty_sold")),
                            ("daily_sales", series(sorted(days), "label", "sales_total")),
                            ("daily_purchases", series(sorted(days), "label", "purchase_total"))):
        assert (charts["2024-05", chart].labels, charts["2024-05", chart]["values"]) == expected
    assert (charts["2024-06", "payment_mix"].labels, charts["2024-06", "payment_mix"]["values"]) == (["No Data"], [0.0])
    assert charts["2024-06", "daily_sales"]["values"] == [0.0] * 30


def test_inventory_page_arguments(spark, odd):
    rows = planning.inventory_page(spark, odd, search="", sort_by="id", stock_status="anything").collect()
    products = sorted((r for r in rows if r.section == "products"), key=lambda r: r.position)
    assert [r.record_id for r in products] == sorted(m["medicine_id"] for m in models.load(odd, "medicine"))
    known = {r.record_id for r in products}
    assert {r.record_id for r in rows if r.section == "stock"} == {s["stock_id"] for s in models.load(odd, "stock_batch") if s["medicine_id"] in known}
