"""Replay of posts in time order: one day's, or those of a range of days, and what follows from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.dates import month_bounds, parse_ymd
from dispensary.operators import replay
from dispensary.operators.common import as_date, date_lit, money
from dispensary.operators.replay import replay_day
from dispensary.plans.loading import load_raw_tables, write_table
from dispensary.plans.reports import monthly_report_outputs, write_outputs
from dispensary.sources.snapshots import mark_complete, new_run_folder, write_snapshot
from dispensary.sources.tables import Tables, conform_stock

# Form posts start on this day; the replay defaults to it.
FIRST_POST_DAY = dt.date(2024, 6, 1)
LAST_POST_DAY = dt.date(2024, 6, 30)
#: Tables of which a replay leaves every day's closing state.
STATES = ("medicine", "stock", "vendor", "staff_account", "counters")


def replay_day_of_posts(spark: SparkSession, root: str, day: dt.date = FIRST_POST_DAY,
                        out: str | None = None) -> DataFrame:
    """Replay all sales, receipts and edits of ``day`` interleaved; writes posts and bills, returns the posts."""
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "replay")
    result = replay_day(day, t.sale_request, t.purchase_request, t.change_request, t.raw("stock_batch"),
                        t.medicine, t.vendor, t.bill, t.staff_account)
    write_snapshot(result.posts, f"{folder}/posts")
    write_snapshot(result.bills, f"{folder}/bill")
    return spark.read.parquet(f"{folder}/posts")


def opening_books(t: Tables) -> replay.Books:
    """The given tables as the books of the first day."""
    stock = t.raw("stock_batch")
    numbers = replay.last_numbers(t.bill, t.purchase, t.purchase_line, t.medicine, stock)
    return replay.Books(t.medicine, stock, t.vendor, t.staff_account, numbers)


def closing_books(spark: SparkSession, folder: str, day: dt.date) -> replay.Books:
    """The books as a replay written to ``folder`` left them at the end of ``day``."""
    found = {name: spark.read.parquet(f"{folder}/{name}").filter(F.col("day") == date_lit(day)).drop("day") for name in STATES}
    if found["counters"].isEmpty():
        raise ValueError(f"{folder} holds no closing state of {day}")
    return replay.Books(**found)


def replay_days(spark: SparkSession, root: str, first: dt.date | str = FIRST_POST_DAY, last: dt.date | str = LAST_POST_DAY,
                out: str | None = None, after: str | None = None) -> DataFrame:
    """Replay the posts from ``first`` to ``last`` in time order and return one row per post.

    Writes to ``out``: the outcomes of posts and of receipt lines, new bills and
    purchases with their lines, and every day's closing medicines, stock,
    vendors, staff and id counters, by day. A long range can be replayed in
    pieces: ``after`` is the folder of the piece before, whose last day's
    closing state this one starts from. Without it the tables of ``root`` are
    the start. The rows are the same either way, and the tables stay as they are.
    """
    t = Tables(spark, root)
    folder = out or new_run_folder(spark, "replayed-days")
    books = closing_books(spark, after, as_date(first) - dt.timedelta(days=1)) if after else opening_books(t)
    done = replay.replay_days(first, last, t.sale_request, t.purchase_request, t.change_request, books)
    for name, table in vars(done).items():
        # a task writes into one day's folder, or into a few
        rows = table.repartition("day", F.pmod(F.xxhash64(table.columns[1]), F.lit(8))) if name in STATES[:-1] else table
        write_snapshot(rows, f"{folder}/{name}", partition_by=["day"] if name in STATES else None)
    return spark.read.parquet(f"{folder}/outcomes").select("day", "kind", "post_seq", "outcome", "record_id", "stock_id", "amount")


def stock_stockout_days(spark: SparkSession, root: str, first: dt.date = FIRST_POST_DAY, last: dt.date = LAST_POST_DAY,
                        replayed: str | None = None) -> DataFrame:
    """Per day and medicine of the catalog, whether nothing was sellable as the day began, and the sales this cost.

    ``replayed`` is the folder of a replay of these days from the tables of
    ``root``; without it they are replayed first.
    """
    folder = replayed or new_run_folder(spark, "replayed-days")
    if replayed is None:
        replay_days(spark, root, first, last, out=folder)
    t = Tables(spark, root)

    def opening(name: str, start: DataFrame) -> DataFrame:
        later = spark.read.parquet(f"{folder}/{name}").withColumn("day", F.date_add("day", 1)).filter(F.col("day") <= date_lit(last))
        return start.withColumn("day", date_lit(first)).unionByName(later)
    stock = opening("stock", t.raw("stock_batch"))
    conformed = stock.select("day", "medicine_id", "quantity", parse_ymd("expiry_date").alias("expiry_date"))
    return replay.stockout_days(opening("medicine", t.medicine), conformed, spark.read.parquet(f"{folder}/outcomes"))


def month_close(spark: SparkSession, root: str, month: str = "2024-06", as_of: dt.date = LAST_POST_DAY, out: str | None = None) -> DataFrame:
    """Close a month: load typed snapshots, replay the month's posts on them and report on the resulting books.

    ``out`` gets the ``snapshots``, the ``replay``, the closing ``books`` as
    snapshots that other jobs can read, the monthly report's ``report`` and the
    ``close`` row that is returned, and a completion marker last. Every run
    starts from the tables of ``root``, so a second one posts nothing twice.
    """
    folder = out or new_run_folder(spark, "month-close")
    load_raw_tables(spark, root, f"{folder}/snapshots")
    given, (first, last) = Tables(spark, f"{folder}/snapshots"), month_bounds(month)
    replay_days(spark, f"{folder}/snapshots", first, last, out=f"{folder}/replay")

    closing = closing_books(spark, f"{folder}/replay", last)
    books = {"medicine": closing.medicine, "stock_batch": closing.stock, "vendor": closing.vendor, "staff_account": closing.staff_account}
    for name in ("bill", "bill_line", "purchase", "purchase_line"):
        old = given.raw(name)
        new = spark.read.parquet(f"{folder}/replay/{name}s")
        books[name] = old.select(new.columns).unionByName(new)
    for name, rows in books.items():
        write_table(rows, name, f"{folder}/books")

    paths = write_outputs(monthly_report_outputs(spark, f"{folder}/books", month, as_of), f"{folder}/report")
    left = conform_stock(closing.stock).filter("quantity > 0").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("closing_units"),
        money(F.coalesce(F.sum(F.col("quantity") * F.col("selling_price")), F.lit(0))).alias("closing_value"))
    path = write_snapshot(spark.read.parquet(paths["monthly_report"]).join(left), f"{folder}/close")
    mark_complete(spark, folder)
    return spark.read.parquet(path)
