"""Replaying posts in time order: sales, stock receipts and edits of one or more days interleaved.

Batch posting applies each kind of post on its own; live, a restock or an
edit posted at 10:05 changes what a sale or receipt at 10:06 meets. The replay
keeps that order (ties: edits, then receipts, then sales, each by sequence
number). What touches neither medicines nor stock is resolved set-based: field
checks, vendor and account edits, and whether a sale's employee account existed
at the time (an as-of lookup over the day's account posts). The rest goes
through one ordered pass per group of medicines. A group is the medicines of
one name, together with those of any name that one of them takes meanwhile, so
every receipt meets all medicines it could mean. Groups are hash-partitioned,
and the pass holds only one group's batches at a time.

New medicines and batches are numbered over all groups, and later posts may
name those numbers. Sales create and remove nothing, so receipts and edits alone
are passed first, again with the numbers found until these no longer change.
That takes one pass more than the longest chain of new records in which each
is created or not because of an edit to the one before it, however many there
are. Then everything passes once. Numbers of deleted records are not used again.

A replay starts from ``Books`` and leaves the state of each day's end, from
which the next one can start: days replayed in pieces give the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.dates import parse_ymd
from dispensary.functions.ids import format_id, id_number
from dispensary.functions.text import clean
from dispensary.operators import master_data, purchasing, replay_pass, sales
from dispensary.operators.common import as_date, date_lit, money, on_days, reuse
from dispensary.operators.numbering import assign_ids, last_before, with_position

_EVENT = {
    "event_id": "string", "event": "string", "ts": "timestamp_ntz", "seq": "bigint", "line_no": "int",
    "medicine_id": "string", "stock_id": "string", "name": "string", "batch_no": "string", "day": "int",
    "expiry": "int", "quantity": "int", "price": "bigint",
    "title": "string", "description": "string", "written_expiry": "string",
}
_POST = {
    "event_id": "string", "ts": "timestamp_ntz", "kind": "string", "seq": "bigint", "line_no": "int",
    "outcome": "string", "medicine_id": "string", "stock_id": "string", "quantity": "int", "available": "int",
    "amount": "decimal(18,2)", "new_medicine": "boolean", "new_stock": "boolean",
}


def _cents(c: Column) -> Column:
    return (c * 100).cast("bigint")


def _days(c: Column) -> Column:
    return F.unix_date(c)


def _shaped(df: DataFrame, shape: dict[str, str], **values: Column | str) -> DataFrame:
    """``df`` as rows of ``shape``; columns without a value are NULL."""
    def value(c):
        v = values.get(c, F.lit(None))
        return F.col(v) if isinstance(v, str) else v
    return df.select(*[value(c).cast(t).alias(c) for c, t in shape.items()])


@dataclass
class Books:
    """What a replay starts from: tables, and per id prefix the last number given out (``prefix``, ``last_number``)."""

    medicine: DataFrame
    stock: DataFrame
    vendor: DataFrame
    staff_account: DataFrame
    counters: DataFrame

    def last_number(self, prefix: str) -> DataFrame:
        return self.counters.filter(F.col("prefix") == prefix).select(F.col("last_number").alias("base"))


@dataclass
class Replay:
    posts: DataFrame
    bills: DataFrame


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def employees_at_sales(sale_posts: DataFrame, account_outcomes: DataFrame, employee: DataFrame) -> DataFrame:
    """``sale_posts`` with ``known_then``: whether the employee account existed at the post's time.

    The last creation or removal of that employee id posted at or before the
    sale decides; without one, the original account list does. Only sales of
    employees with such posts are looked up, in chunks of an hour.
    """
    events = (
        account_outcomes.filter((F.col("role") == "employee") & F.col("outcome").isin("created", "deleted"))
        .groupBy(F.col("account_id").alias("emp_id"), F.col("posted_at").alias("ts"))
        .agg(F.max_by(F.col("outcome") == "created", "change_seq").alias("_set"))
        .select("emp_id", (_micros("ts") * 2).alias("_at"), "_set"))
    original = employee.select("emp_id", F.lit(True).alias("_orig")).distinct()
    edited = events.select("emp_id", F.lit(True).alias("_edited")).distinct()
    sales_then = sale_posts.join(original, "emp_id", "left").join(edited, "emp_id", "left")
    looked_up = sales_then.filter("_edited").withColumn("_at", _micros("request_ts") * 2 + 1)
    decided = last_before(looked_up.unionByName(events, allowMissingColumns=True), ["emp_id"], "_at", F.col("_set"), "_state",
                          2 * 3_600_000_000).filter("_edited")
    return (
        sales_then.filter("_edited IS NULL").unionByName(decided, allowMissingColumns=True)
        .select(*sale_posts.columns, F.coalesce("_state", "_orig", F.lit(False)).alias("known_then"))
    )


def _play(events: DataFrame, numbers: DataFrame | None, medicine: DataFrame, stock_raw: DataFrame) -> DataFrame:
    """One ordered pass over the events; ``numbers`` has the ids of what each receipt would create."""
    names = medicine.select("medicine_id", F.lower("medicine_name").alias("name"))
    if numbers is None:
        numbers = events.limit(0).select("event_id", "name", F.col("medicine_id").alias("medicine_if_new"),
                                         F.col("stock_id").alias("stock_if_new"))
    known = names.unionByName(numbers.filter(F.col("medicine_if_new").isNotNull()).select(
        F.col("medicine_if_new").alias("medicine_id"), "name"))
    # one task joins the names, as it reads no more than the renames
    renames = events.filter((F.col("event") == "rename") & (F.col("name") != "")).select("medicine_id", "name")
    tops = reuse(
        renames.join(known.select("medicine_id", F.col("name").alias("old")), "medicine_id")
        .filter(F.col("old").isNotNull()).select("old", "name").distinct().repartition(1)
        .mapInArrow(replay_pass.join_names, "name string, top string"))

    named = F.concat(F.lit("name "), F.coalesce("top", "name"))
    homes = known.join(tops, "name", "left").select("medicine_id", named.alias("_home"))
    by_medicine = F.coalesce("_home", F.concat(F.lit("medicine "), F.col("medicine_id"))).alias("group")
    stock = stock_raw.join(homes, "medicine_id", "left").select(stock_raw["*"], by_medicine)
    batch_homes = stock.select("stock_id", F.col("group").alias("_home")).unionByName(
        numbers.filter(F.col("stock_if_new").isNotNull()).join(tops, "name", "left").select(
            F.col("stock_if_new").alias("stock_id"), named.alias("_home")))
    on_batch = F.col("event").isin("update", "delete")
    routed = (
        events.filter(F.col("event") == "receipt").join(tops, "name", "left")
        .join(numbers.drop("name"), "event_id", "left")
        .select(*_EVENT, "medicine_if_new", "stock_if_new", named.alias("group"))
        .unionByName(events.filter(on_batch).join(batch_homes, "stock_id", "left").select(
            *_EVENT, F.coalesce("_home", F.concat(F.lit("batch "), F.col("stock_id"))).alias("group")),
            allowMissingColumns=True)
        .unionByName(events.filter(~on_batch & (F.col("event") != "receipt")).join(homes, "medicine_id", "left")
                     .select(*_EVENT, by_medicine), allowMissingColumns=True))

    medicines = medicine.filter(F.col("medicine_name").isNotNull()).join(homes, "medicine_id").select(
        "medicine_id", F.lower("medicine_name").alias("name"), F.col("medicine_name").alias("title"), "description",
        F.col("_home").alias("group"))
    batches = stock.select(
        "group", "medicine_id", "stock_id", "batch_no", _days(parse_ymd("expiry_date")).alias("expiry"), "quantity",
        _cents(F.col("selling_price")).alias("price"), F.col("expiry_date").alias("written_expiry"))
    rank = F.when(F.col("event") == "sale", 2).when(F.col("event") == "receipt", 1).otherwise(0)
    stream = (
        routed.withColumn("kind", F.lit(2)).withColumn("_rank", rank)
        .unionByName(medicines.withColumn("kind", F.lit(0)), allowMissingColumns=True)
        .unionByName(batches.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    )
    # a number first, as rows with long names in common are slow to compare
    ordered = stream.repartition("group").sortWithinPartitions(
        F.xxhash64("group"), "group", "kind", "ts", "_rank", "seq", "line_no", "stock_id")
    return ordered.mapInArrow(replay_pass.replay_partition, replay_pass.OUTPUT_SCHEMA)


def _numbers(played: DataFrame, books: Books) -> DataFrame:
    """Receipts that created a medicine or batch, with the ids these take in time order."""
    order = ["ts", "seq", "line_no"]
    medicines = assign_ids(played.filter("new_medicine").select("event_id", *order), order, books.last_number("P"), "P", "medicine_if_new")
    batches = assign_ids(played.filter("new_stock").select("event_id", *order), order, books.last_number("S"), "S", "stock_if_new")
    return reuse(
        played.select("event_id", "name", "medicine_id", "stock_id", "new_medicine", "new_stock")
        .join(medicines.drop(*order), "event_id", "left").join(batches.drop(*order), "event_id", "left"))


def _play_all(events: DataFrame, books: Books) -> DataFrame:
    """Outcomes and closing states of all events, with new medicines and batches under their final ids."""
    numbers, creating = None, reuse(events.filter("event != 'sale'"))
    while True:
        played = _play(creating, numbers, books.medicine, books.stock)
        found = _numbers(reuse(played.filter("new_medicine OR new_stock")), books)
        changed = (F.col("new_medicine") & (F.col("medicine_id") != F.col("medicine_if_new"))) | (
            F.col("new_stock") & (F.col("stock_id") != F.col("stock_if_new")))
        settled = found.filter(changed).isEmpty()
        numbers = found.select("event_id", "name", "medicine_if_new", "stock_if_new")
        if settled:
            return reuse(_play(events, numbers, books.medicine, books.stock))


def _posted_receipts(purchase_request: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Receipt lines of the requests whose lowest line was posted in the range, all with that line's time."""
    receive = purchase_request.filter(F.col("form") == "receive")
    posted = receive.groupBy("request_seq").agg(F.min_by("posted_at", "line_no").alias("posted_at"))
    return receive.drop("posted_at").join(posted.filter(on_days("posted_at", first, last)), "request_seq")


@dataclass
class _Played:
    """Outcomes of all posts, and what the replayed records are made from."""

    posts: DataFrame
    requests: DataFrame
    lines: DataFrame
    changes: DataFrame
    vendors: DataFrame
    accounts: DataFrame
    closing: DataFrame


def _replay(first: dt.date, last: dt.date, sale_request: DataFrame, purchase_request: DataFrame,
            change_request: DataFrame, books: Books) -> _Played:
    employee = books.staff_account.filter(F.col("role") == "employee").select(
        F.col("account_id").alias("emp_id"), "username", "email")

    # edits apply in time order, so their place in it stands in for change_seq
    changes = reuse(with_position(change_request.filter(on_days("posted_at", first, last)), ["posted_at", "change_seq"], "_turn")
                    .withColumnRenamed("change_seq", "_seq").withColumnRenamed("_turn", "change_seq"))

    # account posts, and which employees existed at each sale
    accounts, _ = master_data.apply_account_changes(master_data.account_posts(changes), books.staff_account)
    accounts = reuse(accounts.join(changes.select("change_seq", "posted_at"), "change_seq"))
    ever = employee.select("emp_id").unionByName(
        accounts.filter((F.col("role") == "employee") & (F.col("outcome") == "created"))
        .select(F.col("account_id").alias("emp_id")))
    requests = sale_request.filter(on_days("request_ts", first, last))
    checked = reuse(sales.validate_sale_requests(requests, ever.select("emp_id", F.lit("").alias("username"),
                                                                       F.lit("").alias("email"))))
    known = employees_at_sales(checked.filter(F.col("outcome") == "ok"), accounts, employee)
    checked = reuse(known.withColumn("outcome", F.when(~F.col("known_then"), "unknown_employee").otherwise("ok")).drop("known_then")
                    .unionByName(checked.filter(F.col("outcome") != "ok")))
    sale_events = _shaped(
        checked.filter(F.col("outcome") == "ok"), _EVENT,
        event_id=F.concat(F.lit("sale:"), "request_seq"), event=F.lit("sale"), ts="request_ts", seq="request_seq",
        medicine_id="medicine_id", day=_days(F.to_date("request_ts")), quantity="quantity_value")

    lines = reuse(purchasing.validate_purchase_lines(_posted_receipts(purchase_request, first, last)))
    line_id = F.format_string("receipt:%d:%d", "request_seq", "line_no")
    receipt_events = _shaped(
        lines.filter(F.col("outcome") == "accepted"), _EVENT,
        event_id=line_id, event=F.lit("receipt"), ts="posted_at", seq="request_seq", line_no="line_no",
        day=_days(F.to_date("posted_at")), name=F.lower("medicine_name"), title="medicine_name", description="description",
        batch_no="batch_no", expiry=_days(parse_ymd("expiry_date")), written_expiry="expiry_date",
        quantity="quantity_value", price=_cents(F.col("selling_value")))

    edit = {"event_id": F.format_string("edit:%d", "_seq"), "ts": "posted_at", "seq": "_seq"}
    record, on_day = F.coalesce(clean("record_id"), F.lit("")), _days(F.to_date("posted_at"))
    batch_edits = _shaped(
        master_data.stock_edit_values(master_data.actions(changes, "update_stock", "delete_stock")), _EVENT, **edit,
        event=F.when(F.col("action") == "update_stock", "update").otherwise("delete"), stock_id=record, day=on_day,
        batch_no="_batch", expiry=_days(parse_ymd("_expiry")), written_expiry="_expiry", quantity="_qty",
        price=_cents(F.coalesce("_price", F.lit(0))))
    title = F.coalesce(clean("form.medicine_name"), F.lit(""))
    medicine_edits = _shaped(
        master_data.actions(changes, "update_product", "delete_product"), _EVENT, **edit, day=on_day,
        event=F.when(F.col("action") == "update_product", "rename").otherwise("discontinue"), medicine_id=record,
        name=F.lower(title), title=title, description=clean("form.description"))

    # vendor and account edits touch no stock
    vendors, _ = master_data.apply_vendor_changes(changes, books.vendor)
    vendors = reuse(vendors)
    apart = accounts.select("change_seq", "outcome").unionByName(vendors.select("change_seq", "outcome"))
    on_stock = F.coalesce(F.col("action").isin("update_stock", "delete_stock", "update_product", "delete_product"),
                          F.lit(False))
    other_edits = _shaped(
        changes.filter(~on_stock).join(apart, "change_seq", "left"), _POST, **edit, kind=F.lit("edit"),
        outcome=F.coalesce("outcome", F.lit("unknown_action")))

    events = reuse(sale_events.unionByName(receipt_events).unionByName(batch_edits).unionByName(medicine_edits))
    passed = _play_all(events, books)
    played = _shaped(
        passed.filter("state IS NULL"), _POST, event_id="event_id", ts="ts",
        kind=F.when(F.col("event").isin("sale", "receipt"), F.col("event")).otherwise("edit"), seq="seq",
        line_no="line_no", outcome="outcome", medicine_id="medicine_id", stock_id="stock_id", quantity="quantity",
        available="available", new_medicine="new_medicine", new_stock="new_stock",
        amount=F.when(F.col("outcome") == "ok", money(F.col("quantity") * F.col("price_cents") / 100)))
    rejected_sales = _shaped(
        checked.filter(F.col("outcome") != "ok"), _POST, event_id=F.concat(F.lit("sale:"), "request_seq"),
        ts="request_ts", kind=F.lit("sale"), seq="request_seq", outcome="outcome", medicine_id="medicine_id",
        quantity="quantity_value")
    rejected_lines = _shaped(
        lines.filter(F.col("outcome") != "accepted"), _POST, event_id=line_id, ts="posted_at", kind=F.lit("receipt"),
        seq="request_seq", line_no="line_no", outcome="outcome")
    # bills are numbered in the order the replay accepted them
    sold = (F.col("kind") == "sale") & (F.col("outcome") == "ok")
    billed = assign_ids(played.filter(sold), ["ts", "seq"], books.last_number("BILL"), "BILL", "bill_id")
    unbilled = played.filter(~sold).unionByName(rejected_sales).unionByName(rejected_lines).unionByName(other_edits)
    posts = reuse(billed.unionByName(unbilled, allowMissingColumns=True))
    return _Played(posts, requests, lines, changes, vendors, accounts, passed.filter("state IS NOT NULL"))


def _bills(played: _Played) -> DataFrame:
    """The bills of the accepted sales, with the sale's seq, medicine and quantity."""
    posted = {c: clean(c).alias(c) for c in ("emp_id", "payment_method", "customer_name", "customer_contact")}
    return played.posts.filter(F.col("bill_id").isNotNull()).join(
        played.requests.select(F.col("request_seq").alias("seq"), *posted.values()), "seq").select(
        "bill_id", "emp_id", F.col("ts").alias("bill_date"), F.col("amount").alias("total_amount"),
        "payment_method", "customer_name", "customer_contact", "medicine_id", "quantity")


def replay_day(
    day: dt.date | str, sale_request: DataFrame, purchase_request: DataFrame, change_request: DataFrame,
    stock_raw: DataFrame, medicine: DataFrame, vendor: DataFrame, bill: DataFrame, staff_account: DataFrame,
) -> Replay:
    """Replay the posts of one calendar day; returns one outcome row per post (receipt lines one each)."""
    d = as_date(day)
    none = medicine.limit(0).select(F.lit("").alias("purchase_id"), F.lit("").alias("purchase_detail_id"))
    books = Books(medicine, stock_raw, vendor, staff_account, last_numbers(bill, none, none, medicine, stock_raw))
    played = _replay(d, d, sale_request, purchase_request, change_request, books)
    return Replay(posts=played.posts.drop("new_medicine", "new_stock"), bills=_bills(played).drop("medicine_id", "quantity"))


def last_numbers(bill: DataFrame, purchase: DataFrame, purchase_line: DataFrame, medicine: DataFrame,
                 stock_raw: DataFrame) -> DataFrame:
    """The largest number each kind of id has reached: ``prefix``, ``last_number``."""
    return reuse(sales.next_ids(bill, purchase, purchase_line, medicine, stock_raw).select(
        "prefix", F.col("max_number").alias("last_number")))


# ------------------------------------------------------------ several days

@dataclass
class ReplayedDays:
    """Everything a replay of several days produces.

    ``outcomes`` has one row per post and ``receipt_lines`` one per receipt
    line. ``medicine``, ``stock``, ``vendor``, ``staff_account`` and
    ``counters`` hold the state at the end of every ``day``.
    """

    outcomes: DataFrame
    receipt_lines: DataFrame
    bills: DataFrame
    bill_lines: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame
    medicine: DataFrame
    stock: DataFrame
    vendor: DataFrame
    staff_account: DataFrame
    counters: DataFrame


def daily_states(start: DataFrame, changed: DataFrame, key: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """``start`` as it stood at the end of every day of the range, with ``day``.

    ``changed`` holds records by ``day`` as a day's posts left them, with
    ``present`` false for removed ones. A state holds until the record's next
    one, so only a record's own states are ordered, one a day at most.
    """
    columns = start.columns
    states = start.select(date_lit(first - dt.timedelta(days=1)).alias("day"), F.lit(True).alias("present"), *columns).unionByName(
        changed.select("day", "present", *[F.col(c).cast(start.schema[c].dataType) for c in columns]))
    following = F.lead("day").over(Window.partitionBy(*key).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), date_lit(last))
    return (states.withColumn("_from", F.greatest("day", date_lit(first))).withColumn("_until", until)
            .filter("present AND _from <= _until")
            .select(F.explode(F.sequence("_from", "_until")).alias("day"), *columns))


def _last_of_day(outcomes: DataFrame, changes: DataFrame, key: list[str], removed: str, values: dict[str, Column]) -> DataFrame:
    """Records that edits changed, by day, as the day's last change left them."""
    state = F.struct((F.col("outcome") != removed).alias("present"), *[c.alias(name) for name, c in values.items()])
    return (outcomes.select("change_seq", "outcome", *key).join(changes.select("change_seq", "posted_at", "form"), "change_seq")
            .groupBy(*key, F.to_date("posted_at").alias("day")).agg(F.max_by(state, "change_seq").alias("_s")).select("day", *key, "_s.*"))


def replay_days(
    first: dt.date | str, last: dt.date | str, sale_request: DataFrame, purchase_request: DataFrame,
    change_request: DataFrame, books: Books,
) -> ReplayedDays:
    """Replay the posts of all days from ``first`` to ``last``, each seeing what earlier ones left.

    All days pass at once, in time order. New bills, purchases, medicines and
    batches are numbered above ``books.counters`` in the order they appear.
    """
    first, last = as_date(first), as_date(last)
    played = _replay(first, last, sale_request, purchase_request, change_request, books)
    bills = reuse(_bills(played))
    number = id_number("bill_id", 4)
    bill_lines = bills.select(
        format_id("BD", number).alias("bill_detail_id"), "bill_id", "medicine_id", F.col("quantity").cast("int"),
        (F.col("total_amount") / F.col("quantity")).cast("decimal(12,2)").alias("selling_price"))

    # receipts, in replay order
    purchases = reuse(purchasing.receipt_headers(played.lines, ["posted_at", "request_seq"], books.last_number("PUR")))
    received = played.posts.filter("kind = 'receipt' AND outcome = 'accepted'").select(
        F.col("seq").alias("request_seq"), "line_no", "medicine_id", "stock_id")
    accepted = played.lines.filter("outcome = 'accepted'").join(received, ["request_seq", "line_no"])
    purchase_lines = reuse(purchasing.receipt_details(accepted, purchases, ["posted_at", "request_seq", "line_no"], books.last_number("PD")))

    post = {"day": F.to_date("ts"), "kind": F.when(F.col("kind") == "edit", "change").otherwise(F.col("kind")), "post_seq": F.col("seq")}
    sold = F.when(F.col("outcome") == "ok", F.col("stock_id"))
    receipts = played.lines.groupBy("request_seq").agg(F.min("posted_at").alias("posted_at")).join(
        purchases.select("request_seq", "purchase_id", "total_amount"), "request_seq", "left")
    outcomes = played.posts.filter("kind != 'receipt'").select(
        *[c.alias(name) for name, c in post.items()], "outcome", F.col("bill_id").alias("record_id"), sold.alias("stock_id"), "amount",
        F.when(F.col("kind") == "sale", F.col("medicine_id")).alias("medicine_id"), F.when(F.col("kind") == "sale", F.col("quantity")).alias("quantity"),
    ).unionByName(receipts.select(
        F.to_date("posted_at").alias("day"), F.lit("receipt").alias("kind"), F.col("request_seq").alias("post_seq"),
        F.when(F.col("purchase_id").isNull(), "bad_header").otherwise("posted").alias("outcome"),
        F.col("purchase_id").alias("record_id"), F.col("total_amount").alias("amount")), allowMissingColumns=True)

    closing = played.closing.withColumn("day", F.date_from_unix_date("closing_day"))
    batches = closing.filter("state = 'batch'").select(
        "day", "present", "stock_id", "medicine_id", F.col("closing_batch_no").alias("batch_no"), "expiry_date",
        F.col("closing_quantity").alias("quantity"), (F.col("price_cents").cast("decimal(20,0)") / 100).alias("selling_price"))
    medicines = closing.filter("state = 'medicine'").select(
        "day", "present", "medicine_id", "medicine_name", F.col("closing_description").alias("description"))
    vendors = _last_of_day(played.vendors.filter(F.col("outcome").isin("added", "updated", "removed")), played.changes, ["vendor_id"], "removed",
                           {c: F.col(f"form.{c}") for c in ("name", "phone", "address")})
    accounts = _last_of_day(played.accounts.filter(F.col("outcome").isin("created", "deleted")), played.changes, ["role", "account_id"], "deleted",
                            {c: clean(f"form.{c}") for c in ("username", "email")})

    issued = (
        played.posts.select(F.to_date("ts").alias("day"), F.explode(F.array_compact(F.array(
            F.when(F.col("bill_id").isNotNull(), "BILL"), F.when(F.col("new_medicine"), "P"), F.when(F.col("new_stock"), "S"),
            F.when((F.col("kind") == "receipt") & (F.col("outcome") == "accepted"), "PD")))).alias("prefix"))
        .unionByName(purchases.select(F.to_date("posted_at").alias("day"), F.lit("PUR").alias("prefix")))
        .groupBy("day", "prefix").count())
    days = books.counters.withColumn("day", F.explode(F.sequence(date_lit(first), date_lit(last))))
    upto = Window.partitionBy("prefix").orderBy("day")
    counters = days.join(issued, ["day", "prefix"], "left").select(
        "day", "prefix", (F.col("last_number") + F.sum(F.coalesce("count", F.lit(0))).over(upto)).alias("last_number"))
    return ReplayedDays(
        outcomes=outcomes, receipt_lines=played.posts.filter("kind = 'receipt'").select(
            F.col("seq").alias("request_seq"), "line_no", "outcome", "medicine_id", "stock_id"),
        bills=bills.drop("medicine_id", "quantity"), bill_lines=bill_lines, purchases=purchases.drop("posted_at", "line_count", "request_seq"),
        purchase_lines=purchase_lines.drop("request_seq", "line_no"),
        medicine=daily_states(books.medicine, medicines, ["medicine_id"], first, last),
        stock=daily_states(books.stock, batches, ["stock_id"], first, last),
        vendor=daily_states(books.vendor, vendors, ["vendor_id"], first, last),
        staff_account=daily_states(books.staff_account, accounts, ["role", "account_id"], first, last), counters=counters)


def stockout_days(opening_medicine: DataFrame, opening_stock: DataFrame, sale_outcomes: DataFrame) -> DataFrame:
    """Per day and medicine: what could be sold as the day began, and the sales lost because nothing could.

    ``opening_medicine`` and ``opening_stock`` (conformed) hold the state each
    ``day`` begins with, ``sale_outcomes`` the sale posts of a replay.
    """
    sellable = opening_stock.filter((F.col("quantity") > 0) & (F.col("expiry_date") >= F.col("day"))).groupBy("day", "medicine_id").agg(
        F.sum("quantity").alias("sellable_units"))
    missed = sale_outcomes.filter("kind = 'sale' AND outcome = 'no_stock'").groupBy("day", "medicine_id").agg(
        F.count("*").alias("missed_posts"), F.sum("quantity").alias("missed_units"))
    key = ["day", "medicine_id"]
    return opening_medicine.select(*key).join(sellable, key, "left").join(missed, key, "left").select(
        *key, F.col("sellable_units").isNull().alias("stocked_out"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sellable_units", "missed_posts", "missed_units")])
