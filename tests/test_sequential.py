"""Posting jobs equal applying the posts one at a time (plain-Python models in tests.models)."""

import pytest
from pyspark.sql import functions as F

from dispensary.plans import master_data, sales
from tests import models


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_post_sales_matches_model(spark, root, out_dir):
    got = sales.post_sales(spark, root, out=out_dir)
    expected, final = models.post_sales(models.load(root, "sale_request"), models.load(root, "staff_account"),
                                        models.load(root, "stock_batch"), models.load(root, "bill"))
    rows = {r["request_seq"]: (r["outcome"], r["bill_id"], r["stock_id"],
                               r["quantity"], r["available"], r["amount"])
            for r in got.collect()}
    assert len(rows) == len(expected)
    for seq, exp in expected.items():
        g = rows[seq]
        assert g[0] == exp[0], (seq, g, exp)
        assert (g[1], g[2], g[4]) == (exp[1], exp[2], exp[4]), (seq, g, exp)
        assert g[3] == exp[3], (seq, g, exp)
        if exp[5] is not None:
            assert g[5] == exp[5], (seq, g, exp)
    stock = {r["stock_id"]: r["quantity"] for r in spark.read.parquet(f"{out_dir}/stock_batch").collect()}
    assert stock == final
    bills = spark.read.parquet(f"{out_dir}/bill")
    assert bills.count() == sum(1 for e in expected.values() if e[0] == "ok")
    lines = spark.read.parquet(f"{out_dir}/bill_line")
    assert lines.select("bill_id").distinct().count() == bills.count()


def test_apply_change_requests_matches_model(spark, root, out_dir):
    got = master_data.apply_change_requests(spark, root, out=out_dir)
    outcomes, meds, batches, vendors, accounts = models.apply_changes(
        models.load(root, "change_request"), models.load(root, "medicine"), models.load(root, "stock_batch"),
        models.load(root, "vendor"), models.load(root, "staff_account"))
    assert {r["change_seq"]: r["outcome"] for r in got.collect()} == outcomes
    assert {r["medicine_id"]: (r["medicine_name"], r["description"])
            for r in spark.read.parquet(f"{out_dir}/medicine").collect()} == meds
    assert {r["stock_id"]: (r["medicine_id"], r["batch_no"], r["expiry_date"], r["quantity"], r["selling_price"])
            for r in spark.read.parquet(f"{out_dir}/stock_batch").collect()} == batches
    assert {r["vendor_id"]: (r["name"], r["phone"], r["address"])
            for r in spark.read.parquet(f"{out_dir}/vendor").collect()} == vendors
    assert {(r["role"], r["account_id"]): (r["username"], r["email"])
            for r in spark.read.parquet(f"{out_dir}/staff_account").collect()} == accounts


def test_sale_outcome_summary_adds_up(spark, sf001):
    summary = sales.sale_outcome_summary(spark, sf001)
    total = summary.agg(F.sum("requests")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/sale_request.parquet").count()
