"""Streams equal their batch forms, whatever the micro-batch split, across a stop and restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from dispensary.plans import sales as sales_jobs
from dispensary.sources.tables import Tables
from dispensary.streaming import daily_sales, epochs, sale_posting
from tests.reference import spark_rows


def split_by(root: str, name: str, key: str, parts: int) -> list:
    """A table cut into ``parts`` slices ordered by ``key`` (one file per arrival slice)."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by(key)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def arrive(folder: str, slices: list, first: int) -> None:
    for i, part in enumerate(slices, start=first):
        pq.write_table(part, os.path.join(folder, f"part-{i:04d}.parquet"))


def split_keeping_groups(root: str, name: str, parts: int) -> str:
    """Split purchase lines into files without cutting a request in two."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by([("request_seq", "ascending"), ("line_no", "ascending")])
    seqs = sorted(set(table.column("request_seq").to_pylist()))
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = -(-len(seqs) // parts)
    for i in range(parts):
        chunk = seqs[i * step:(i + 1) * step]
        if chunk:
            part = table.filter(pc.is_in(table.column("request_seq"), value_set=pa.array(chunk)))
            pq.write_table(part, os.path.join(folder, f"part-{i:04d}.parquet"))
    return folder


def _sorted(df):
    return sorted(spark_rows(df)[1])


def test_daily_sales_stream_equals_batch_with_restart(spark, sf0001):
    # arrival order is file order; bills arrive unsorted by date, with repeats
    slices = split_by(sf0001, "bill", "bill_id", 6)
    source = tempfile.mkdtemp(prefix="stream-bill-")
    folder = tempfile.mkdtemp(prefix="stream-daily-")
    arrive(source, slices[:3], 0)
    daily_sales.start(spark, source, folder, files_per_batch=2).awaitTermination()
    arrive(source, slices[3:], 3)
    daily_sales.start(spark, source, folder, files_per_batch=1).awaitTermination()
    got = daily_sales.current(spark, folder)
    expected = daily_sales.daily_sales(Tables(spark, sf0001).bill)
    assert _sorted(got) == _sorted(expected)


def test_lateness_bounds_the_state(spark, tmp_path):
    """Bills in order of time with a repeat nearby: ids leave the state, and the result stays that of a batch."""
    source, folder = str(tmp_path / "bills"), str(tmp_path / "out")
    os.mkdir(source)
    day = lambda i: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=i)
    rows = [{"bill_id": f"BILL{i:03d}", "emp_id": "E", "bill_date": day(i), "total_amount": Decimal(i), "payment_method": "Cash",
             "customer_name": "c", "customer_contact": "1"} for i in range(40)]
    schema = pa.schema([("bill_id", pa.string()), ("emp_id", pa.string()), ("bill_date", pa.timestamp("us")), ("total_amount", pa.decimal128(18, 2)),
                        ("payment_method", pa.string()), ("customer_name", pa.string()), ("customer_contact", pa.string())])
    # a bill from before the watermark comes last
    for i, part in enumerate([rows[:10], rows[9:20], rows[20:30], rows[29:], rows[:1]]):
        pq.write_table(pa.Table.from_pylist(part, schema), f"{source}/part-{i}.parquet")
    query = daily_sales.start(spark, source, folder, files_per_batch=1, lateness="3 days")
    query.awaitTermination()
    held = [op.numRowsTotal for p in query.recentProgress for op in p.stateOperators if "edupe" in op.operatorName]
    assert held[-1] < max(held) < 20
    got = {r.sale_day: (r.sales_total, r.bill_count) for r in daily_sales.current(spark, folder).collect()}
    assert got == {day(i).date(): (i, 1) for i in range(40)}


def test_sale_posting_stream_equals_batch(spark, sf0001, out_dir, monkeypatch):
    monkeypatch.setattr(sale_posting, "SNAPSHOT_EVERY", 3)
    slices = split_by(sf0001, "sale_request", "request_seq", 5)
    source = tempfile.mkdtemp(prefix="stream-requests-")
    folder = tempfile.mkdtemp(prefix="stream-sales-")
    # the first run stops after the files that had arrived; the restart resumes from the checkpoint
    arrive(source, slices[:2], 0)
    sale_posting.start(spark, source, sf0001, folder, files_per_batch=2).awaitTermination()
    arrive(source, slices[2:], 2)
    sale_posting.start(spark, source, sf0001, folder, files_per_batch=1).awaitTermination()
    got = sale_posting.outcomes(spark, folder)
    expected = sales_jobs.post_sales(spark, sf0001, out=out_dir)
    assert _sorted(got) == _sorted(expected)
    written = [sorted(os.listdir(f.removeprefix("file:"))) for f in epochs.committed(spark, f"{folder}/batches").values()]
    assert [("stock_batch" in w, "stock_changes" in w) for w in written] == [(True, False), (False, True), (False, True), (True, False)]
    stock = sale_posting.final_stock(spark, folder)
    assert _sorted(stock) == _sorted(spark.read.parquet(f"{out_dir}/stock_batch"))
