"""Property test: sale posting equals the one-at-a-time model on random small inputs (all made up),
whatever the shuffle width, and never drives a batch below what it held."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dispensary.operators import sales
from dispensary.sources.schemas import RAW_SCHEMAS
from dispensary.sources.tables import conform_stock
from tests import models

DAY = dt.date(2024, 6, 1)
MEDS = ["P001", "P002", "P003"]

batch = st.tuples(
    st.sampled_from(MEDS),
    st.one_of(st.none(), st.just("0000-00-00"), st.integers(-2, 4).map(lambda d: (DAY + dt.timedelta(d)).isoformat())),
    st.integers(-1, 8),
    st.integers(100, 999),
)
request = st.tuples(
    st.sampled_from(MEDS + ["P404", ""]),
    st.sampled_from(["1", "2", "3", "5", "8", "0", "x", " 2 "]),
    st.integers(0, 3),
    st.sampled_from(["E1", "E1", "E9"]),
    st.sampled_from(["Cash", "UPI", "cash"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(batch, max_size=8), posts=st.lists(request, min_size=1, max_size=20),
       width=st.sampled_from([1, 7]))
def test_post_sales_equals_model(spark, batches, posts, width):
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    stock_rows = [(f"S{i:03d}", m, "B", exp, q, Decimal(c) / 100) for i, (m, exp, q, c) in enumerate(batches, 1)]
    req_rows = [(i, dt.datetime.combine(DAY + dt.timedelta(d), dt.time(10)), "Ann", "555-0100", e, p, m, m, q)
                for i, (m, q, d, e, p) in enumerate(posts, 1)]
    stock_raw = spark.createDataFrame(stock_rows, RAW_SCHEMAS["stock_batch"])
    requests = spark.createDataFrame(req_rows, RAW_SCHEMAS["sale_request"])
    employee = spark.createDataFrame([("E1", "ann", "a@example.com")], "emp_id string, username string, email string")
    bill = spark.createDataFrame([], RAW_SCHEMAS["bill"])
    posted = sales.post_sales(requests, employee, conform_stock(stock_raw), stock_raw, bill)
    got = {r.request_seq: (r.outcome, r.bill_id, r.stock_id, r.quantity, r.available, r.amount)
           for r in posted.outcomes.collect()}
    names = ["request_seq", "request_ts", "customer_name", "customer_contact", "emp_id", "payment_method",
             "medicine_id", "medicine_query", "quantity"]
    expected, final = models.post_sales(
        [dict(zip(names, r)) for r in req_rows], [{"account_id": "E1", "role": "employee"}],
        [dict(zip(["stock_id", "medicine_id", "batch_no", "expiry_date", "quantity", "selling_price"], r))
         for r in stock_rows], [])
    assert got == expected
    left = {r.stock_id: r.quantity for r in posted.stock.collect()}
    assert left == final
    for sid, m, _, _, q, _ in stock_rows:
        assert left[sid] >= min(q, 0)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
