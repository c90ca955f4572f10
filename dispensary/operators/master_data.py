"""Master-data edits: medicines, stock batches, vendors and staff accounts.

Edit posts apply one at a time in change_seq order, each seeing the tables as
earlier ones left them. Every rule here has a state that only the last
state-setting change before a post decides (an add or create sets "present",
a remove or delete clears it), so each post's outcome comes from "the last
setting change before it" (a chunked scan, see ``numbering.last_before``) and
per-record aggregates, never from a sequential loop or a window holding all of
one record's changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.dates import ZERO_DATE, parse_ymd
from dispensary.functions.numbers import php_float, php_int
from dispensary.functions.text import clean
from dispensary.operators.common import as_date, date_lit, once, reuse
from dispensary.operators.numbering import last_before, with_key_aggregate

NEVER_SEQ = 1 << 62


def actions(changes: DataFrame, *names: str) -> DataFrame:
    """The edit posts of the given actions."""
    return changes.filter(F.col("action").isin(*names))


def _with_state(df: DataFrame, key: list[str], sets: Column, initial: str) -> DataFrame:
    """Add ``_present`` (presence just before each change) and ``_final`` (after all changes).

    ``sets`` is True for a change that makes the key present, False for one
    that removes it and NULL for one that leaves it as it is; without an
    earlier setting change, the key's presence is ``initial``.
    """
    df = df.withColumn("_sets", sets)
    df = last_before(df, key, "change_seq", F.col("_sets"), "_prev")
    df = with_key_aggregate(df, key, F.max_by("_sets", F.when(F.col("_sets").isNotNull(), F.col("change_seq"))),
                            "_last")
    return df.withColumn("_present", F.coalesce("_prev", initial)).withColumn(
        "_final", F.coalesce("_last", initial)).drop("_prev", "_last")


def _first_seq(df: DataFrame, key: list[str], condition: Column, name: str) -> DataFrame:
    """Add ``name``: the smallest change_seq of the key's changes meeting ``condition``."""
    return with_key_aggregate(df, key, F.min(F.when(condition, F.col("change_seq"))), name)


def _exists_in(df: DataFrame, keys: DataFrame, left_on: list, name: str) -> DataFrame:
    """Flag rows of ``df`` whose ``left_on`` columns match a row of ``keys`` (its columns in order); NULL matches NULL."""
    k = keys.distinct()
    renamed = k.toDF(*[f"_k{i}" for i in range(len(k.columns))]).withColumn(name, F.lit(True))
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(left_on)]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    return df.join(renamed, on, "left").drop(*[f"_k{i}" for i in range(len(k.columns))]).withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )


# ------------------------------------------------------------ medicines

def update_medicines(changes: DataFrame, medicine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename and re-describe existing medicines; blank id or name is 'invalid', unknown id 'not_found'.

    Returns (outcomes, new_medicine_snapshot); the last update of an id wins.
    """
    t = actions(changes, "update_product").select(
        "change_seq", clean("record_id").alias("medicine_id"),
        clean("form.medicine_name").alias("_name"), clean("form.description").alias("_desc"),
    )
    t = _exists_in(t, medicine.select("medicine_id"), ["medicine_id"], "_exists")
    outcome = (
        F.when((F.col("medicine_id") == "") | (F.col("_name") == ""), "invalid")
        .when(~F.col("_exists"), "not_found").otherwise("updated")
    )
    out = t.withColumn("outcome", outcome)
    return out.select("change_seq", "medicine_id", "outcome"), _apply_medicine_updates(medicine, out)


def _apply_medicine_updates(medicine: DataFrame, out: DataFrame) -> DataFrame:
    last = out.filter(F.col("outcome") == "updated").groupBy("medicine_id").agg(
        F.max_by(F.struct("_name", "_desc"), "change_seq").alias("_u")
    )
    return medicine.join(last, "medicine_id", "left").select(
        "medicine_id",
        F.coalesce("_u._name", "medicine_name").alias("medicine_name"),
        F.when(F.col("_u").isNotNull(), F.col("_u._desc")).otherwise(F.col("description")).alias("description"),
    )


def delete_medicines(changes: DataFrame, medicine: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete a medicine only when no stock batch names it at all, even an empty one.

    Outcomes: 'invalid_id', 'has_stock', 'not_found' (never existed or already
    deleted), 'deleted'. Returns (outcomes, new_medicine_snapshot).
    """
    t = actions(changes, "delete_product").select("change_seq", clean("record_id").alias("medicine_id"))
    t = _exists_in(t, medicine.select("medicine_id"), ["medicine_id"], "_exists")
    t = _exists_in(t, stock.select("medicine_id"), ["medicine_id"], "_stocked")
    can = (F.col("medicine_id") != "") & ~F.col("_stocked") & F.col("_exists")
    t = _first_seq(t, ["medicine_id"], can, "_first")
    outcome = (
        F.when(F.col("medicine_id") == "", "invalid_id")
        .when(F.col("_stocked"), "has_stock")
        .when(F.col("change_seq") == F.col("_first"), "deleted")
        .otherwise("not_found")
    )
    out = t.withColumn("outcome", outcome).select("change_seq", "medicine_id", "outcome")
    gone = out.filter(F.col("outcome") == "deleted").select("medicine_id")
    return out, medicine.join(gone, "medicine_id", "left_anti")


# ------------------------------------------------------------ stock batches

def stock_edit_values(df: DataFrame) -> DataFrame:
    """Values an update_stock post would write: trimmed batch, checked expiry text, PHP numbers."""
    exp = F.col("form.expiry_date")
    return df.withColumn("_batch", clean("form.batch_no")).withColumn(
        "_expiry", F.when(parse_ymd(exp).isNotNull(), exp).otherwise(F.lit(ZERO_DATE))
    ).withColumn("_qty", F.coalesce(php_int("form.quantity"), F.lit(0))).withColumn(
        "_price", F.round(php_float("form.selling_price"), 2).try_cast("decimal(12,2)")
    )


def update_stock_batches(changes: DataFrame, stock_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite batch number, expiry, quantity and price of existing batches; blanks become zero.

    Returns (outcomes with the batch values after each change, new stock snapshot).
    """
    t = stock_edit_values(actions(changes, "update_stock").select(
        "change_seq", clean("record_id").alias("stock_id"), "form"))
    t = _exists_in(t, stock_raw.select("stock_id"), ["stock_id"], "_exists")
    outcome = F.when(F.col("stock_id") == "", "invalid_id").when(~F.col("_exists"), "not_found").otherwise("updated")
    out = t.withColumn("outcome", outcome)
    ok = F.col("outcome") == "updated"
    rows = out.select(
        "change_seq", "stock_id", "outcome",
        F.when(ok, F.col("_batch")).alias("batch_no"), F.when(ok, F.col("_expiry")).alias("expiry_date"),
        F.when(ok, F.col("_qty")).cast("int").alias("quantity"),
        F.when(ok, F.col("_price")).cast("decimal(12,2)").alias("selling_price"),
    )
    return rows, _apply_stock_updates(stock_raw, rows)


def _apply_stock_updates(stock_raw: DataFrame, rows: DataFrame) -> DataFrame:
    last = rows.filter(F.col("outcome") == "updated").groupBy("stock_id").agg(
        F.max_by(F.struct("batch_no", "expiry_date", "quantity", "selling_price"), "change_seq").alias("_u")
    )
    j = stock_raw.join(last, "stock_id", "left")
    has = F.col("_u").isNotNull()
    return j.select(
        "stock_id", "medicine_id",
        F.when(has, F.col("_u.batch_no")).otherwise(F.col("batch_no")).alias("batch_no"),
        F.when(has, F.col("_u.expiry_date")).otherwise(F.col("expiry_date")).alias("expiry_date"),
        F.when(has, F.col("_u.quantity")).otherwise(F.col("quantity")).cast("int").alias("quantity"),
        F.when(has, F.col("_u.selling_price")).otherwise(F.col("selling_price")).cast("decimal(12,2)")
        .alias("selling_price"),
    )


def _expired_on(expiry_text: Column, day: Column) -> Column:
    """Expired on a day: NULL, zero or invalid expiry text, or a real date before the day."""
    d = parse_ymd(expiry_text)
    return d.isNull() | (d < day)


def purge_expired_keyed(changes: DataFrame, stock_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock delete posts: delete a batch only if expired on the post's day.

    Outcomes 'deleted', 'not_expired', 'not_found' (absent or already deleted).
    Returns (outcomes, stock snapshot after the deletes).
    """
    t = actions(changes, "delete_stock").select(
        "change_seq", clean("record_id").alias("stock_id"), F.to_date("posted_at").alias("_day")
    )
    t = t.join(stock_raw.select("stock_id", F.col("expiry_date").alias("_exp"), F.lit(True).alias("_exists")),
               "stock_id", "left")
    can = F.coalesce(F.col("_exists"), F.lit(False)) & _expired_on(F.col("_exp"), F.col("_day"))
    t = _first_seq(t, ["stock_id"], can, "_first")
    outcome = (
        F.when(F.col("_exists").isNull(), "not_found")
        .when(F.col("_first").isNull() | (F.col("change_seq") < F.col("_first")), "not_expired")
        .when(F.col("change_seq") == F.col("_first"), "deleted")
        .otherwise("not_found")
    )
    out = t.withColumn("outcome", outcome).select("change_seq", "stock_id", "outcome")
    gone = out.filter(F.col("outcome") == "deleted").select("stock_id")
    return out, stock_raw.join(gone, "stock_id", "left_anti")


def purge_expired_all(stock_raw: DataFrame, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Delete every batch expired on ``as_of``. Returns (deleted rows, remaining stock)."""
    expired = _expired_on(F.col("expiry_date"), date_lit(as_date(as_of)))
    deleted = stock_raw.filter(expired).select(
        F.lit(None).cast("bigint").alias("change_seq"), "stock_id", F.lit("deleted").alias("outcome")
    )
    return deleted, stock_raw.filter(~expired)


# ------------------------------------------------------------ vendors

VENDOR_ACTIONS = ("add_vendor", "update_vendor", "remove_vendor")


def apply_vendor_changes(changes: DataFrame, vendor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add, update and remove vendors by exact id in change_seq order.

    Returns (outcomes, new vendor snapshot). An add of a present id is 'exists';
    an update or remove of an absent id is 'not_found'.
    """
    t = actions(changes, *VENDOR_ACTIONS).select(
        "change_seq", F.col("record_id").alias("vendor_id"), "action",
        F.col("form.name").alias("_name"), F.col("form.phone").alias("_phone"), F.col("form.address").alias("_address"),
    )
    t = _exists_in(t, vendor.select("vendor_id"), ["vendor_id"], "_orig")
    sets = F.when(F.col("action") == "add_vendor", F.lit(True)).when(F.col("action") == "remove_vendor", F.lit(False))
    t = _with_state(t, ["vendor_id"], sets, "_orig")
    outcome = (
        F.when(F.col("action") == "add_vendor", F.when(F.col("_present"), "exists").otherwise("added"))
        .when(F.col("action") == "update_vendor", F.when(F.col("_present"), "updated").otherwise("not_found"))
        .otherwise(F.when(F.col("_present"), "removed").otherwise("not_found"))
    )
    t = t.withColumn("outcome", outcome)
    out = t.select("change_seq", "vendor_id", "action", "outcome")
    per_id = t.groupBy("vendor_id").agg(
        F.first("_final").alias("_final"),
        F.max_by(F.struct("_name", "_phone", "_address"),
                 F.when(F.col("outcome").isin("added", "updated"), F.col("change_seq"))).alias("_v"),
        F.max(F.when(F.col("outcome").isin("added", "updated"), F.col("change_seq"))).alias("_vseq"),
    )
    kept = vendor.join(per_id, "vendor_id", "left").filter(F.coalesce("_final", F.lit(True))).select(
        "vendor_id",
        *[F.when(F.col("_vseq").isNotNull(), F.col(f"_v._{c}")).otherwise(F.col(c)).alias(c)
          for c in ("name", "phone", "address")],
    )
    added = per_id.join(vendor.select("vendor_id"), "vendor_id", "left_anti").filter(F.col("_final")).select(
        "vendor_id", F.col("_v._name").alias("name"), F.col("_v._phone").alias("phone"),
        F.col("_v._address").alias("address"),
    )
    return out, kept.unionByName(added)


# ------------------------------------------------------------ staff accounts

def account_posts(changes: DataFrame) -> DataFrame:
    """create_user, register and delete_user posts keyed by (role, account_id).

    Creation fields are trimmed; register is an admin only for role exactly
    'admin'. Removal uses the id as given and only ever targets employees.
    """
    role = F.when((F.col("action") == "register") & (F.col("form.role") == "admin"), "admin").otherwise("employee")
    creating = F.col("action") != "delete_user"
    return actions(changes, "create_user", "register", "delete_user").select(
        "change_seq", "action", role.alias("role"),
        F.when(creating, clean("record_id")).otherwise(F.col("record_id")).alias("account_id"),
        clean("form.username").alias("_user"), clean("form.email").alias("_email"),
    )


def apply_account_changes(posts: DataFrame, staff_account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creations and removals per (role, account_id) in change_seq order.

    Outcomes: creations 'missing_field', 'exists' or 'created'; removals
    'deleted' or 'not_found'. Returns (outcomes, new staff_account snapshot).
    """
    creating = F.col("action") != "delete_user"
    missing = (F.col("account_id") == "") | (F.col("_user") == "") | (F.col("_email") == "")
    key = ["role", "account_id"]
    t = _exists_in(posts, staff_account.select("role", "account_id"), key, "_orig")
    sets = F.when(creating & ~missing, F.lit(True)).when(~creating, F.lit(False))
    t = _with_state(t, key, sets, "_orig")
    outcome = (
        F.when(creating & missing, "missing_field")
        .when(creating, F.when(F.col("_present"), "exists").otherwise("created"))
        .otherwise(F.when(F.col("_present"), "deleted").otherwise("not_found"))
    )
    t = t.withColumn("outcome", outcome)
    out = t.select("change_seq", "action", "role", "account_id", "outcome")
    created_seq = F.when(F.col("outcome") == "created", F.col("change_seq"))
    per_key = t.groupBy(*key).agg(
        F.first("_final").alias("_final"),
        F.max_by(F.struct("_user", "_email"), created_seq).alias("_c"),
        F.max(created_seq).alias("_cseq"),
    )
    kept = staff_account.join(per_key, key, "left").filter(F.coalesce("_final", F.lit(True))).select(
        "account_id", "role",
        F.when(F.col("_cseq").isNotNull(), F.col("_c._user")).otherwise(F.col("username")).alias("username"),
        F.when(F.col("_cseq").isNotNull(), F.col("_c._email")).otherwise(F.col("email")).alias("email"),
    )
    new = per_key.join(staff_account.select(*key), key, "left_anti").filter(F.col("_final")).select(
        "account_id", "role", F.col("_c._user").alias("username"), F.col("_c._email").alias("email"),
    )
    return out, kept.unionByName(new)


def register_accounts(changes: DataFrame, staff_account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account creation posts alone; returns (change_seq, role, account_id, outcome) and the new snapshot."""
    out, snap = apply_account_changes(account_posts(actions(changes, "create_user", "register")), staff_account)
    return out.select("change_seq", "role", "account_id", "outcome"), snap


def delete_employees(changes: DataFrame, staff_account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employee removal posts alone; bills and logins of removed employees stay."""
    out, snap = apply_account_changes(account_posts(actions(changes, "delete_user")), staff_account)
    return out.select("change_seq", F.col("account_id").alias("emp_id"), "outcome"), snap


# ------------------------------------------------------------ all edits together

@dataclass
class AppliedChanges:
    outcomes: DataFrame
    medicine: DataFrame
    stock: DataFrame
    vendor: DataFrame
    staff_account: DataFrame


def apply_change_requests(
    changes: DataFrame, medicine: DataFrame, stock_raw: DataFrame, vendor: DataFrame, staff_account: DataFrame
) -> AppliedChanges:
    """All edit posts in change_seq order with one outcome each, plus the four new snapshots.

    Stock updates and deletes interact per batch: a delete judges the expiry the
    latest earlier update left, and nothing applies to a deleted batch. Product
    deletes see stock as earlier batch deletes left it.
    """
    # stock batches
    st = stock_edit_values(actions(changes, "update_stock", "delete_stock").select(
        "change_seq", "action", clean("record_id").alias("stock_id"), F.to_date("posted_at").alias("_day"), "form"))
    st = st.join(stock_raw.select("stock_id", "medicine_id", F.col("expiry_date").alias("_orig_exp"),
                                  F.lit(True).alias("_exists")), "stock_id", "left")
    is_upd = F.col("action") == "update_stock"
    st = st.withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    st = last_before(st, ["stock_id"], "change_seq", F.when(is_upd & F.col("_exists"), F.col("_expiry")), "_exp_set")
    st = st.withColumn("_exp_now", F.coalesce("_exp_set", "_orig_exp"))
    can_del = ~is_upd & F.col("_exists") & _expired_on(F.col("_exp_now"), F.col("_day"))
    st = _first_seq(st, ["stock_id"], can_del, "_gone")
    after_gone = F.col("_gone").isNotNull() & (F.col("change_seq") > F.col("_gone"))
    st_outcome = (
        F.when(is_upd & (F.col("stock_id") == ""), "invalid_id")
        .when(~F.col("_exists") | after_gone, "not_found")
        .when(is_upd, "updated")
        .when(F.col("change_seq") == F.col("_gone"), "deleted")
        .otherwise("not_expired")
    )
    st = reuse(st.withColumn("outcome", st_outcome))
    upd_rows = st.filter(is_upd).select(
        "change_seq", "stock_id", "outcome", F.col("_batch").alias("batch_no"), F.col("_expiry").alias("expiry_date"),
        F.col("_qty").cast("int").alias("quantity"), F.col("_price").alias("selling_price"),
    )
    deleted_batches = st.filter(F.col("outcome") == "deleted").select("stock_id", F.col("change_seq").alias("_del"))
    new_stock = _apply_stock_updates(stock_raw, upd_rows).join(deleted_batches.select("stock_id"), "stock_id",
                                                                "left_anti")

    # medicines: a product delete needs every batch of it deleted before the post
    last_batch_gone = stock_raw.join(deleted_batches, "stock_id", "left").groupBy("medicine_id").agg(
        F.max(F.coalesce("_del", F.lit(NEVER_SEQ).cast("bigint"))).alias("_stock_until")
    )
    md = actions(changes, "update_product", "delete_product").select(
        "change_seq", "action", clean("record_id").alias("medicine_id"),
        clean("form.medicine_name").alias("_name"), clean("form.description").alias("_desc"),
    )
    md = _exists_in(md, medicine.select("medicine_id"), ["medicine_id"], "_exists").join(
        last_batch_gone, "medicine_id", "left")
    is_del = F.col("action") == "delete_product"
    stocked = F.coalesce(F.col("_stock_until"), F.lit(0)) > F.col("change_seq")
    can = is_del & (F.col("medicine_id") != "") & ~stocked & F.col("_exists")
    md = _first_seq(md, ["medicine_id"], can, "_gone")
    gone_before = F.col("_gone").isNotNull() & (F.col("change_seq") > F.col("_gone"))
    md_outcome = (
        F.when(is_del, F.when(F.col("medicine_id") == "", "invalid_id").when(stocked, "has_stock")
               .when(F.col("change_seq") == F.col("_gone"), "deleted").otherwise("not_found"))
        .when((F.col("medicine_id") == "") | (F.col("_name") == ""), "invalid")
        .when(~F.col("_exists") | gone_before, "not_found")
        .otherwise("updated")
    )
    md = reuse(md.withColumn("outcome", md_outcome))
    gone_meds = md.filter(F.col("outcome") == "deleted").select("medicine_id")
    new_medicine = _apply_medicine_updates(medicine, md).join(gone_meds, "medicine_id", "left_anti")

    v_out, new_vendor = apply_vendor_changes(changes, vendor)
    a_out, new_staff = apply_account_changes(account_posts(changes), staff_account)

    known = ("update_stock", "delete_stock", "update_product", "delete_product", "create_user", "register",
             "delete_user", *VENDOR_ACTIONS)
    other = changes.filter(~F.col("action").isin(*known)).select(
        "change_seq", "action", F.lit("unknown_action").alias("outcome"))
    outcomes = (
        st.select("change_seq", "action", "outcome")
        .unionByName(md.select("change_seq", "action", "outcome"))
        .unionByName(v_out.select("change_seq", "action", "outcome"))
        .unionByName(a_out.select("change_seq", "action", "outcome"))
        .unionByName(other)
    )
    return AppliedChanges(outcomes, new_medicine, new_stock, new_vendor, new_staff)


def change_targets(changes: DataFrame, medicine: DataFrame, stock_raw: DataFrame, vendor: DataFrame,
                   staff_account: DataFrame) -> DataFrame:
    """Each edit post with the table it targets, its trimmed record key and whether that record exists."""
    target = (
        F.when(F.col("action").isin("update_product", "delete_product"), "medicine")
        .when(F.col("action").isin("update_stock", "delete_stock"), "stock_batch")
        .when(F.col("action").isin(*VENDOR_ACTIONS), "vendor")
        .when((F.col("action") == "register") & (F.col("form.role") == "admin"), "admin")
        .when(F.col("action").isin("create_user", "delete_user", "register"), "employee")
    )
    posts = changes.select("change_seq", target.alias("target"), clean("record_id").alias("record_key"))
    keys = (
        medicine.select(F.lit("medicine").alias("t"), F.col("medicine_id").alias("k"))
        .unionByName(stock_raw.select(F.lit("stock_batch").alias("t"), F.col("stock_id").alias("k")))
        .unionByName(vendor.select(F.lit("vendor").alias("t"), F.col("vendor_id").alias("k")))
        .unionByName(staff_account.select(F.col("role").alias("t"), F.col("account_id").alias("k")))
    )
    return _exists_in(posts, keys, ["target", "record_key"], "found")


# ------------------------------------------------------------ duplicate catalog entries

@dataclass
class MergedMedicines:
    """``merged`` has each removed medicine, its survivor and how many rows moved; the tables name survivors only."""

    merged: DataFrame
    medicine: DataFrame
    stock: DataFrame
    bill_line: DataFrame
    purchase_line: DataFrame


def merge_duplicate_medicines(medicine: DataFrame, stock_raw: DataFrame, bill_line: DataFrame, purchase_line: DataFrame) -> MergedMedicines:
    """Merge medicines whose names differ in case and spacing alone into the one with the lowest id as text.

    Stock batches, bill lines and purchase lines of the others then name the
    survivor and are otherwise unchanged, so merging again finds nothing.
    Empty names are never merged.
    """
    space = r"[ \t\n\r\x0b\f]+"
    name = F.btrim(F.regexp_replace(F.lower("medicine_name"), space, " "))
    named = medicine.select("medicine_id", name.alias("_name")).filter("_name != ''")
    survivors = named.groupBy("_name").agg(F.min("medicine_id").alias("survivor_id"))
    moves = reuse(named.join(survivors, "_name").filter("medicine_id != survivor_id").select("medicine_id", "survivor_id"))

    merged, tables = moves, {}
    for table, rows, count in (("stock", stock_raw, "batch_count"), ("bill_line", once(bill_line, "bill_detail_id"), "bill_line_count"),
                               ("purchase_line", once(purchase_line, "purchase_detail_id"), "purchase_line_count")):
        tables[table] = rows.join(moves, "medicine_id", "left").withColumn("medicine_id", F.coalesce("survivor_id", "medicine_id")).select(rows.columns)
        moved = rows.select("medicine_id").join(moves.select("medicine_id"), "medicine_id", "left_semi").groupBy("medicine_id").agg(F.count("*").alias(count))
        merged = merged.join(moved, "medicine_id", "left").na.fill(0, [count])
    return MergedMedicines(merged, medicine.join(moves, "medicine_id", "left_anti"), **tables)
