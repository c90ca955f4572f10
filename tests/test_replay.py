"""The day replay equals applying the day's posts one at a time in time order."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dispensary.operators import replay_pass
from dispensary.operators.replay import replay_day
from dispensary.plans import inventory, replay, reports
from tests import models


def test_edits_change_what_later_posts_meet(spark):
    """Each receipt goes to what bears its name and batch number at its time, also to records made that day."""
    at = lambda minute: dt.datetime(2024, 6, 1, 9, minute)
    form = ("medicine_name string, description string, batch_no string, expiry_date string, quantity string, "
            "selling_price string, name string, phone string, address string, username string, email string, role string")
    edit = lambda seq, minute, action, record, **f: (seq, at(minute), action, record, tuple(
        f.get(c.split()[0]) for c in form.split(", ")))
    changes = [
        edit(9, 1, "update_product", "P001", medicine_name="New"), edit(2, 5, "update_stock", "S001", batch_no="B2",
                                                                        expiry_date="2020-01-01", quantity="5", selling_price="1"),
        edit(3, 9, "delete_stock", "S001"), edit(4, 13, "update_product", "P003", medicine_name="Third"),
        edit(5, 20, "delete_product", "P002"), edit(6, 21, "add_vendor", "V1"), edit(7, 22, "update_vendor", "V1"),
        edit(8, 23, "sing", "x"),
    ]
    receipt = lambda seq, minute, name, batch: (seq, 1, at(minute), "receive", "V1", "2024-06-01", name, "d", "A1", batch,
                                                "2030-01-01", "2", "1", "3")
    receipts = [receipt(1, 2, "new", "B1"), receipt(2, 3, "Old", "B1"), receipt(3, 6, "New", "B2"), receipt(4, 7, "New", "B1"),
                receipt(5, 10, "New", "B2"), receipt(6, 14, "Third", "B1"), receipt(7, 15, "old", "B1")]
    frame = spark.createDataFrame
    result = replay_day(
        "2024-06-01",
        frame([(1, at(30), "E1", "P003", "2", "Cash", "c", "9876543210")], "request_seq long, request_ts timestamp_ntz, emp_id string, "
              "medicine_id string, quantity string, payment_method string, customer_name string, customer_contact string"),
        frame(receipts, "request_seq long, line_no int, posted_at timestamp_ntz, form string, vendor_id string, purchase_date string, "
              "medicine_name string, description string, admin_id string, batch_no string, expiry_date string, quantity string, "
              "cost_price string, selling_price string"),
        frame(changes, f"change_seq long, posted_at timestamp_ntz, action string, record_id string, form struct<{form.replace(' string', ':string')}>"),
        frame([("S001", "P001", "B1", "2030-01-01", 4, Decimal(1))], "stock_id string, medicine_id string, batch_no string, "
              "expiry_date string, quantity int, selling_price decimal(12,2)"),
        frame([("P001", "Old", ""), ("P002", "Idle", "")], "medicine_id string, medicine_name string, description string"),
        frame([], "vendor_id string, name string, phone string, address string"), frame([], "bill_id string"),
        frame([("E1", "employee", "e", "e")], "account_id string, role string, username string, email string"))
    rows = {(r.kind, r.seq): (r.outcome, r.medicine_id, r.stock_id) for r in result.posts.collect()}
    assert [rows["receipt", i][1:] for i in range(1, 8)] == [
        ("P001", "S001"), ("P003", "S002"), ("P001", "S001"), ("P001", "S003"), ("P001", "S001"), ("P003", "S002"), ("P004", "S004")]
    assert [rows["edit", i][0] for i in range(2, 10)] == [
        "updated", "not_expired", "updated", "deleted", "added", "updated", "unknown_action", "updated"]
    assert rows["sale", 1] == ("ok", "P003", "S002")


@pytest.mark.parametrize("which,day", [("sf001", dt.date(2024, 6, 1)), ("sf001", dt.date(2024, 6, 17)),
                                       ("odd", dt.date(2024, 6, 3))])
def test_replay_matches_model(request, spark, out_dir, which, day):
    root = request.getfixturevalue(which)
    got = replay.replay_day_of_posts(spark, root, day=day, out=out_dir)
    expected = models.replay_day(day, *(models.load(root, n) for n in (
        "sale_request", "purchase_request", "change_request", "stock_batch", "medicine", "vendor", "bill",
        "staff_account")))
    rows = {}
    for r in got.collect():
        if r.kind == "sale":
            rows[("sale", r.seq, None)] = (r.outcome, r.stock_id, r.available, r.amount, r.bill_id)
        elif r.kind == "receipt":
            rows[("receipt", r.seq, r.line_no)] = (r.outcome, r.medicine_id, r.stock_id)
        else:
            rows[("edit", r.seq, None)] = (r.outcome,)
    assert rows.keys() == expected.keys()
    wrong = [(k, rows[k], v) for k, v in expected.items() if rows[k] != v]
    assert not wrong, wrong[:5]
    assert sum(1 for v in expected.values() if v[0] == "ok") > 0


def read_state(spark, folder, name, day):
    return spark.read.parquet(f"{folder}/{name}").filter(F.col("day") == F.lit(day)).collect()


@pytest.mark.parametrize("which,days", [("sf001", 12), ("odd", 30)])
def test_days_match_model_also_in_pieces(request, spark, tmp_path, which, days):
    root = request.getfixturevalue(which)
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, days)
    closing = {}
    tables = {n: models.load(root, n) for n in ("sale_request", "purchase_request", "change_request", "stock_batch", "medicine",
                                                "vendor", "bill", "staff_account")}
    expected = models.replay_day(first, *tables.values(), last=last, closing=closing)
    whole = replay.replay_days(spark, root, first, last, out=f"{tmp_path}/whole").collect()
    found = {(r.kind, r.post_seq): r for r in whole}
    assert len(found) == len(whole)
    for (kind, seq, line), outcome in expected.items():
        if kind == "sale":
            r = found[kind, seq]
            sold = outcome[0] == "ok"
            assert (r.outcome, r.stock_id, r.amount, r.record_id) == (outcome[0], outcome[1] if sold else None, outcome[3], outcome[4]), (r, outcome)
        elif kind == "edit":
            assert found["change", seq].outcome == outcome[0]
        else:
            assert found["receipt", seq].outcome == ("bad_header" if outcome[0] == "bad_header" else "posted")
    assert {(k if k != "edit" else "change", s) for k, s, _ in expected} == set(found)
    posted = sorted((r for r in whole if r.kind == "receipt" and r.record_id), key=lambda r: int(r.record_id[3:]))
    assert [int(r.record_id[3:]) for r in posted] == list(range(int(posted[0].record_id[3:]), int(posted[0].record_id[3:]) + len(posted)))
    assert [r.day for r in posted] == sorted(r.day for r in posted)

    lines = {(r.request_seq, r.line_no): (r.outcome, r.medicine_id, r.stock_id) for r in spark.read.parquet(f"{tmp_path}/whole/receipt_lines").collect()}
    assert lines == {(s, n): v for (k, s, n), v in expected.items() if k == "receipt"}
    assert {r.medicine_id: r.medicine_name.lower() for r in read_state(spark, f"{tmp_path}/whole", "medicine", last)} == closing["medicine"]
    stock = {r.stock_id: [r.medicine_id, r.batch_no, models.ymd(r.expiry_date), r.quantity, r.selling_price]
             for r in read_state(spark, f"{tmp_path}/whole", "stock", last)}
    assert stock == closing["stock"]
    assert {r.vendor_id for r in read_state(spark, f"{tmp_path}/whole", "vendor", last)} == closing["vendor"]
    assert {(r.role, r.account_id) for r in read_state(spark, f"{tmp_path}/whole", "staff_account", last)} == closing["staff_account"]
    counters = {r.prefix: r.last_number for r in read_state(spark, f"{tmp_path}/whole", "counters", last)}
    assert {p: counters[p] for p in closing["counters"]} == closing["counters"]

    middle = dt.date(2024, 6, days // 3)
    begin = replay.replay_days(spark, root, first, middle, out=f"{tmp_path}/begin").collect()
    rest = replay.replay_days(spark, root, middle + dt.timedelta(days=1), last, out=f"{tmp_path}/rest", after=f"{tmp_path}/begin").collect()
    assert sorted(begin + rest, key=str) == sorted(whole, key=str)
    for name in replay.STATES:
        one, other = (sorted(map(str, read_state(spark, f"{tmp_path}/{f}", name, last))) for f in ("whole", "rest"))
        assert one == other


def test_passes_do_not_grow_with_new_records(spark, monkeypatch):
    """Many new medicines, some renamed under their new ids, settle in as many passes as a few."""
    from dispensary.operators import replay as operator
    passes = []
    play = operator._play
    monkeypatch.setattr(operator, "_play", lambda *args: passes.append(1) or play(*args))
    at = lambda second: dt.datetime(2024, 6, 1, 9) + dt.timedelta(seconds=second)
    shape = {c: "string" for c in ("medicine_name", "description", "batch_no", "expiry_date", "quantity", "selling_price", "name",
                                   "phone", "address", "username", "email", "role")}
    form = ", ".join(f"{c}: string" for c in shape)
    counts = []
    for new in (5, 200):
        passes.clear()
        receipts = [(i, 1, at(10 * i), "receive", "V1", "2024-06-01", f"new {i}", "d", "A1", "B1", "2030-01-01", "2", "1", "3") for i in range(new)]
        edits = [(i, at(10 * i + 5), "update_product", f"P{i + 2:03d}", (f"name {i}", "d", *[None] * 10)) for i in range(0, new, 3)]
        frame = spark.createDataFrame
        result = operator.replay_day(
            "2024-06-01", frame([], "request_seq long, request_ts timestamp_ntz, emp_id string, medicine_id string, quantity string, "
                                    "payment_method string, customer_name string, customer_contact string"),
            frame(receipts, "request_seq long, line_no int, posted_at timestamp_ntz, form string, vendor_id string, purchase_date string, "
                            "medicine_name string, description string, admin_id string, batch_no string, expiry_date string, "
                            "quantity string, cost_price string, selling_price string"),
            frame(edits, f"change_seq long, posted_at timestamp_ntz, action string, record_id string, form struct<{form}>"),
            frame([], "stock_id string, medicine_id string, batch_no string, expiry_date string, quantity int, selling_price decimal(12,2)"),
            frame([("P001", "Old", "")], "medicine_id string, medicine_name string, description string"),
            frame([], "vendor_id string, name string, phone string, address string"), frame([], "bill_id string"),
            frame([], "account_id string, role string, username string, email string"))
        rows = result.posts.collect()
        assert {r.medicine_id for r in rows if r.kind == "receipt"} == {f"P{i + 2:03d}" for i in range(new)}
        assert all(r.outcome == "updated" for r in rows if r.kind == "edit")
        counts.append(len(passes))
    assert counts[0] == counts[1] <= 4


def test_pass_keeps_what_posts_say():
    """Outcomes come with their post's time, number and quantity, also across batches, so nothing is joined back to them."""
    at, day = dt.datetime(2024, 6, 1, 9), (dt.date(2024, 6, 1) - dt.date(1970, 1, 1)).days
    none = dict.fromkeys(["group", "kind", "ts", "seq", "line_no", *replay_pass._READ])
    rows = [
        none | {"kind": 0, "medicine_id": "P1", "name": "a", "title": "A"},
        none | {"kind": 1, "medicine_id": "P1", "stock_id": "S1", "batch_no": "B1", "expiry": day, "quantity": 5, "price": 250},
        *(none | {"kind": 2, "event": "sale", "event_id": f"sale:{i}", "ts": at, "seq": i, "medicine_id": "P1", "quantity": 3, "day": day}
          for i in (1, 2)),
        none | {"kind": 2, "event": "receipt", "event_id": "receipt:1:1", "ts": at, "seq": 1, "line_no": 1, "name": "a", "title": "A",
                "batch_no": "B1", "expiry": day + 1, "quantity": 4, "price": 300, "day": day},
    ]
    kinds = {"kind": pa.int32(), "ts": pa.timestamp("us"), "seq": pa.int64(), "line_no": pa.int32(), "day": pa.int32(),
             "expiry": pa.int32(), "quantity": pa.int32(), "price": pa.int64()}
    table = pa.Table.from_pylist([r | {"group": "a"} for r in rows], pa.schema([(c, kinds.get(c, pa.string())) for c in none]))
    found = [r for batch in replay_pass.replay_partition(iter(table.to_batches(max_chunksize=3))) for r in batch.to_pylist()]
    posts = [(r["event_id"], r["ts"], r["seq"], r["quantity"], r["outcome"], r["available"], r["price_cents"]) for r in found if r["state"] is None]
    assert posts == [("sale:1", at, 1, 3, "ok", None, 250), ("sale:2", at, 2, 3, "insufficient_stock", 2, None),
                     ("receipt:1:1", at, 1, 4, "accepted", None, None)]
    assert [(r["stock_id"], r["closing_quantity"], r["price_cents"]) for r in found if r["state"] == "batch"] == [("S1", 6, 300)]


@pytest.fixture(scope="module")
def closed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("close"))
    return replay.month_close(spark, sf0001, out=folder).first(), folder


def test_month_close_reports_on_replayed_books(spark, sf0001, closed):
    row, folder = closed
    outcomes = replay.replay_days(spark, sf0001).collect()
    old, june = models.load(sf0001, "bill"), lambda d: d is not None and (d.year, d.month) == (2024, 6)
    sold = [r.amount for r in outcomes if r.kind == "sale" and r.outcome == "ok"] + [
        b["total_amount"] for b in {b["bill_id"]: b for b in old}.values() if june(b["bill_date"])]
    assert (row.month, row.sales_total, row.bill_count) == ("2024-06", sum(sold), len(sold))
    new = spark.read.parquet(f"{folder}/replay/purchases").collect()
    given = {p["purchase_id"]: (p["purchase_date"], p["total_amount"]) for p in models.load(sf0001, "purchase")}
    bought = [total for day, total in [*given.values(), *((p.purchase_date, p.total_amount) for p in new)] if june(day)]
    assert (row.purchase_total, row.purchase_count, row.gross_delta) == (sum(bought), len(bought), sum(sold) - sum(bought))
    left = [r for r in read_state(spark, f"{folder}/replay", "stock", dt.date(2024, 6, 30)) if r.quantity > 0]
    assert (row.closing_units, row.closing_value) == (sum(r.quantity for r in left), sum(r.quantity * r.selling_price for r in left))


def test_stockout_days_match_daily_states(spark, sf0001, closed):
    folder = f"{closed[1]}/replay"
    found = {(r.day, r.medicine_id): tuple(r)[2:] for r in replay.stock_stockout_days(spark, sf0001, replayed=folder).collect()}
    lost = [r for r in spark.read.parquet(f"{folder}/outcomes").collect() if r.outcome == "no_stock"]
    seen = 0
    for day in (dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 30)):
        before = day - dt.timedelta(days=1)
        medicines, stock = ((models.load(sf0001, "medicine"), models.load(sf0001, "stock_batch")) if day.day == 1 else
                            ([r.asDict() for r in read_state(spark, folder, n, before)] for n in ("medicine", "stock")))
        for m in {m["medicine_id"] for m in medicines}:
            units = [b["quantity"] for b in stock if b["medicine_id"] == m and b["quantity"] > 0 and (models.ymd(b["expiry_date"]) or before) >= day]
            missed = [r.quantity for r in lost if (r.day, r.medicine_id) == (day, m)]
            assert found[day, m] == (not units, sum(units), len(missed), sum(missed))
            seen += 1
        assert {m["medicine_id"] for m in medicines} == {m for d, m in found if d == day}
    assert seen


def test_jobs_read_snapshots_and_prune_months(spark, sf0001, closed):
    snapshots = f"{closed[1]}/snapshots"
    for module, jobs in ((reports, ("monthly_report", "top_medicines", "recent_bills", "payment_mix", "employee_leaderboard", "recent_transactions",
                                    "daily_sales_history", "month_bills", "customer_count_by_month_approx")),
                         (inventory, ("stock_status", "stock_list", "fefo_batch", "invoice_totals", "orphan_reference_report", "duplicate_batch_report"))):
        for name in jobs:
            job = getattr(module, name)
            assert sorted(map(str, job(spark, snapshots).collect())) == sorted(map(str, job(spark, sf0001).collect())), name
    plan = reports.top_medicines(spark, snapshots)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bill_month" in plan and "bill_month#" in plan and "<= 2024-05)" in plan
