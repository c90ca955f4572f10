"""Plain-Python models that apply posts one at a time, as the point-of-sale pages do.

They are slow and simple on purpose: the Spark jobs must give the same result.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TRIM = " \t\n\r\x00\x0b"
_NUM = re.compile(r"^[ \t\n\r\x0b\x0c]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
_YMD = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
CENT = Decimal("0.01")


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def trim(v) -> str:
    return (v or "").strip(TRIM)


def php_number(v) -> Decimal:
    m = _NUM.match(v or "")
    return Decimal(m.group(1)) if m else Decimal(0)


def php_int(v) -> int:
    return int(php_number(v))


def cents(d: Decimal) -> Decimal:
    return d.quantize(CENT, rounding=ROUND_HALF_UP)


def ymd(v):
    if v is None or not _YMD.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def id_number(v: str, n: int) -> int:
    m = re.match(r"[0-9]+", v[n:])
    return int(m.group(0)) if m else 0


def fmt(prefix: str, n: int) -> str:
    return f"{prefix}{n:03d}"


# ------------------------------------------------------------------ sales

def validate_sale(r: dict, employees: set) -> tuple[str, int | None]:
    name, contact, emp = trim(r["customer_name"]), trim(r["customer_contact"]), trim(r["emp_id"])
    pay, med, qty = trim(r["payment_method"]), trim(r["medicine_id"]), trim(r["quantity"])
    if name == "" or len(name.encode("utf-8")) > 100:
        return "bad_name", None
    if not re.fullmatch(r"[0-9+\- \t\n\x0b\x0c\r]{7,20}", contact):
        return "bad_contact", None
    if emp == "":
        return "no_employee", None
    if pay not in ("Cash", "UPI", "Card"):
        return "bad_payment", None
    if med == "":
        return "no_medicine", None
    if not re.fullmatch(r"[0-9]+", qty) or not 0 < int(qty) <= 10000:
        return "bad_quantity", None
    if emp not in employees:
        return "unknown_employee", int(qty)
    return "ok", int(qty)


def post_sales(requests, staff, stock, bills):
    """Returns ({request_seq: (outcome, bill_id, stock_id, quantity, available, amount)}, final stock)."""
    employees = {a["account_id"] for a in staff if a["role"] == "employee"}
    batches = {s["stock_id"]: dict(s, exp=ymd(s["expiry_date"])) for s in stock}
    by_med = defaultdict(list)
    for b in batches.values():
        by_med[b["medicine_id"]].append(b)
    number = max([id_number(b["bill_id"], 4) for b in bills] or [0])
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        outcome, qty = validate_sale(r, employees)
        if outcome != "ok":
            out[r["request_seq"]] = (outcome, None, None, qty, None, None)
            continue
        day = r["request_ts"].date()
        cands = [b for b in by_med[trim(r["medicine_id"])] if b["quantity"] > 0 and b["exp"] and b["exp"] >= day]
        if not cands:
            out[r["request_seq"]] = ("no_stock", None, None, qty, None, None)
            continue
        b = min(cands, key=lambda b: (b["exp"], b["stock_id"]))
        if qty > b["quantity"]:
            out[r["request_seq"]] = ("insufficient_stock", None, b["stock_id"], qty, b["quantity"], None)
            continue
        b["quantity"] -= qty
        number += 1
        out[r["request_seq"]] = ("ok", fmt("BILL", number), b["stock_id"], qty, None, qty * b["selling_price"])
    return out, {k: v["quantity"] for k, v in batches.items()}


# ------------------------------------------------------------------ purchases

def post_purchases(lines, medicine, stock, purchase, purchase_line):
    """Returns (headers {purchase_id: (request_seq, vendor, date, line_count, total)},
    line outcomes {(seq, line): outcome}, medicines {id: (name, desc)}, stock {id: (med, batch, exp, qty, price)})."""
    meds = {m["medicine_id"]: (m["medicine_name"], m["description"]) for m in medicine}
    batches = {s["stock_id"]: [s["medicine_id"], s["batch_no"], s["expiry_date"], s["quantity"], s["selling_price"]]
               for s in stock}
    next_p = max([id_number(k, 1) for k in meds] or [0])
    next_s = max([id_number(k, 1) for k in batches] or [0])
    next_pur = max([id_number(p["purchase_id"], 3) for p in purchase] or [0])
    next_pd = max([id_number(p["purchase_detail_id"], 2) for p in purchase_line] or [0])
    by_req = defaultdict(list)
    for ln in lines:
        if ln["form"] == "receive":
            by_req[ln["request_seq"]].append(ln)
    headers, outcomes, details = {}, {}, []
    for seq in sorted(by_req):
        ls = sorted(by_req[seq], key=lambda x: x["line_no"])
        vendor, date = trim(ls[0]["vendor_id"]), trim(ls[0]["purchase_date"])
        if vendor == "" or date == "":
            for ln in ls:
                outcomes[(seq, ln["line_no"])] = "bad_header"
            continue
        next_pur += 1
        pid = fmt("PUR", next_pur)
        total, count, stopped = Decimal(0), 0, False
        for ln in ls:
            key = (seq, ln["line_no"])
            if stopped:
                outcomes[key] = "skipped"
                continue
            f = {c: trim(ln[c]) for c in ("medicine_name", "description", "admin_id", "batch_no", "expiry_date")}
            q, c, s = php_int(ln["quantity"]), php_number(ln["cost_price"]), php_number(ln["selling_price"])
            if any(v == "" for v in f.values()):
                outcomes[key], stopped = "missing_field", True
                continue
            if q <= 0 or c <= 0 or s <= 0:
                outcomes[key], stopped = "bad_amount", True
                continue
            outcomes[key] = "accepted"
            match = sorted(k for k, (n, _) in meds.items() if n.lower() == f["medicine_name"].lower())
            if match:
                mid = match[0]
            else:
                next_p += 1
                mid = fmt("P", next_p)
                meds[mid] = (f["medicine_name"], f["description"])
            same = sorted(k for k, b in batches.items() if b[0] == mid and b[1] == f["batch_no"])
            if same:
                b = batches[same[0]]
                b[2], b[3], b[4] = f["expiry_date"], b[3] + q, cents(s)
            else:
                next_s += 1
                batches[fmt("S", next_s)] = [mid, f["batch_no"], f["expiry_date"], q, cents(s)]
            next_pd += 1
            details.append((fmt("PD", next_pd), pid, mid, f["admin_id"], q, cents(c)))
            total += q * c
            count += 1
        headers[pid] = (seq, vendor, ymd(date), count, cents(total))
    return headers, outcomes, meds, {k: tuple(v) for k, v in batches.items()}, details


# ------------------------------------------------------------------ master-data edits

def apply_changes(changes, medicine, stock, vendor, staff):
    meds = {m["medicine_id"]: (m["medicine_name"], m["description"]) for m in medicine}
    batches = {s["stock_id"]: [s["medicine_id"], s["batch_no"], s["expiry_date"], s["quantity"], s["selling_price"]]
               for s in stock}
    vendors = {v["vendor_id"]: (v["name"], v["phone"], v["address"]) for v in vendor}
    accounts = {(a["role"], a["account_id"]): (a["username"], a["email"]) for a in staff}
    out = {}
    for c in sorted(changes, key=lambda c: c["change_seq"]):
        a, f, seq = c["action"], c["form"] or {}, c["change_seq"]
        if a == "update_product":
            i, n, d = trim(c["record_id"]), trim(f.get("medicine_name")), trim(f.get("description"))
            if i == "" or n == "":
                out[seq] = "invalid"
            elif i not in meds:
                out[seq] = "not_found"
            else:
                meds[i], out[seq] = (n, d), "updated"
        elif a == "delete_product":
            i = trim(c["record_id"])
            if i == "":
                out[seq] = "invalid_id"
            elif any(b[0] == i for b in batches.values()):
                out[seq] = "has_stock"
            elif i not in meds:
                out[seq] = "not_found"
            else:
                del meds[i]
                out[seq] = "deleted"
        elif a == "update_stock":
            i = trim(c["record_id"])
            if i == "":
                out[seq] = "invalid_id"
            elif i not in batches:
                out[seq] = "not_found"
            else:
                e = f.get("expiry_date")
                b = batches[i]
                b[1], b[2] = trim(f.get("batch_no")), e if ymd(e) else "0000-00-00"
                b[3], b[4] = php_int(f.get("quantity")), cents(php_number(f.get("selling_price")))
                out[seq] = "updated"
        elif a == "delete_stock":
            i = trim(c["record_id"])
            if i not in batches:
                out[seq] = "not_found"
            else:
                e = ymd(batches[i][2])
                if e is None or e < c["posted_at"].date():
                    del batches[i]
                    out[seq] = "deleted"
                else:
                    out[seq] = "not_expired"
        elif a in ("add_vendor", "update_vendor", "remove_vendor"):
            i = c["record_id"]
            present = i in vendors
            if a == "add_vendor":
                if present:
                    out[seq] = "exists"
                else:
                    vendors[i], out[seq] = (f.get("name"), f.get("phone"), f.get("address")), "added"
            elif a == "update_vendor":
                if present:
                    vendors[i], out[seq] = (f.get("name"), f.get("phone"), f.get("address")), "updated"
                else:
                    out[seq] = "not_found"
            else:
                if present:
                    del vendors[i]
                    out[seq] = "removed"
                else:
                    out[seq] = "not_found"
        elif a in ("create_user", "register"):
            role = "admin" if a == "register" and f.get("role") == "admin" else "employee"
            i, u, e = trim(c["record_id"]), trim(f.get("username")), trim(f.get("email"))
            if "" in (i, u, e):
                out[seq] = "missing_field"
            elif (role, i) in accounts:
                out[seq] = "exists"
            else:
                accounts[(role, i)], out[seq] = (u, e), "created"
        elif a == "delete_user":
            key = ("employee", c["record_id"])
            if key in accounts:
                del accounts[key]
                out[seq] = "deleted"
            else:
                out[seq] = "not_found"
        else:
            out[seq] = "unknown_action"
    return out, meds, {k: tuple(v) for k, v in batches.items()}, vendors, accounts


# ------------------------------------------------------------------ one day replayed in time order

def replay_day(day, sale_requests, purchase_requests, changes, stock, medicine, vendor, bills, staff, last=None, closing=None):
    """Outcome per post of ``day``: sales as post_sales, receipt lines as post_purchases, edits as
    apply_changes, all in time order (edits, then receipts, then sales at the same instant).
    With ``last``, all days up to it; ``closing`` then gets the state at the end."""
    last = last or day
    batches = {s["stock_id"]: [s["medicine_id"], s["batch_no"], ymd(s["expiry_date"]), s["quantity"],
                               s["selling_price"]] for s in stock}
    names = {m["medicine_id"]: m["medicine_name"].lower() for m in medicine}
    vendors = {v["vendor_id"] for v in vendor}
    next_p = max([id_number(m["medicine_id"], 1) for m in medicine] or [0])
    next_s = max([id_number(k, 1) for k in batches] or [0])
    number = max([id_number(b["bill_id"], 4) for b in bills] or [0])
    accounts = {(a["role"], a["account_id"]) for a in staff}

    events = []
    for r in sale_requests:
        if day <= r["request_ts"].date() <= last:
            events.append((r["request_ts"], 2, r["request_seq"], 0, "sale", r))
    by_req = defaultdict(list)
    for ln in purchase_requests:
        if ln["form"] == "receive" and day <= ln["posted_at"].date() <= last:
            by_req[ln["request_seq"]].append(ln)
    for seq, ls in by_req.items():
        for ln in ls:
            events.append((ln["posted_at"], 1, seq, ln["line_no"], "receipt", ln))
    for c in changes:
        if day <= c["posted_at"].date() <= last:
            events.append((c["posted_at"], 0, c["change_seq"], 0, "edit", c))
    events.sort(key=lambda e: e[:4])

    # receipt line outcomes depend only on their own request
    line_outcome = {}
    for seq, ls in by_req.items():
        ls = sorted(ls, key=lambda x: x["line_no"])
        bad_header = trim(ls[0]["vendor_id"]) == "" or trim(ls[0]["purchase_date"]) == ""
        stopped = False
        for ln in ls:
            key = (seq, ln["line_no"])
            if bad_header:
                line_outcome[key] = "bad_header"
            elif stopped:
                line_outcome[key] = "skipped"
            elif any(trim(ln[c]) == "" for c in ("medicine_name", "description", "admin_id", "batch_no",
                                                  "expiry_date")):
                line_outcome[key], stopped = "missing_field", True
            elif php_int(ln["quantity"]) <= 0 or php_number(ln["cost_price"]) <= 0 \
                    or php_number(ln["selling_price"]) <= 0:
                line_outcome[key], stopped = "bad_amount", True
            else:
                line_outcome[key] = "accepted"

    out = {}
    for ts, _, seq, line_no, kind, e in events:
        if kind == "edit":
            a, f = e["action"], e["form"] or {}
            if a in ("create_user", "register"):
                role = "admin" if a == "register" and f.get("role") == "admin" else "employee"
                account = (role, trim(e["record_id"]))
                if "" in (account[1], trim(f.get("username")), trim(f.get("email"))):
                    out[("edit", seq, None)] = ("missing_field",)
                else:
                    out[("edit", seq, None)] = ("exists" if account in accounts else "created",)
                    accounts.add(account)
                continue
            if a == "delete_user":
                account = ("employee", e["record_id"])
                out[("edit", seq, None)] = ("deleted" if account in accounts else "not_found",)
                accounts.discard(account)
                continue
            if a in ("add_vendor", "update_vendor", "remove_vendor"):
                present = e["record_id"] in vendors
                done = {"add_vendor": "exists", "update_vendor": "updated", "remove_vendor": "removed"}[a]
                out[("edit", seq, None)] = (done if present else "added" if a == "add_vendor" else "not_found",)
                if a == "add_vendor":
                    vendors.add(e["record_id"])
                elif a == "remove_vendor":
                    vendors.discard(e["record_id"])
                continue
            if a in ("update_product", "delete_product"):
                mid, name = trim(e["record_id"]), trim(f.get("medicine_name")).lower()
                if a == "update_product":
                    outcome = "invalid" if "" in (mid, name) else "updated" if mid in names else "not_found"
                    if outcome == "updated":
                        names[mid] = name
                else:
                    stocked = any(b[0] == mid for b in batches.values())
                    outcome = ("invalid_id" if mid == "" else "has_stock" if stocked
                               else "deleted" if mid in names else "not_found")
                    if outcome == "deleted":
                        del names[mid]
                out[("edit", seq, None)] = (outcome,)
                continue
            if a not in ("update_stock", "delete_stock"):
                out[("edit", seq, None)] = ("unknown_action",)
                continue
            sid = trim(e["record_id"])
            if a == "update_stock" and sid == "":
                out[("edit", seq, None)] = ("invalid_id",)
            elif sid not in batches:
                out[("edit", seq, None)] = ("not_found",)
            elif a == "update_stock":
                b = batches[sid]
                b[1], b[2] = trim(f.get("batch_no")), ymd(f.get("expiry_date"))
                b[3], b[4] = php_int(f.get("quantity")), cents(php_number(f.get("selling_price")))
                out[("edit", seq, None)] = ("updated",)
            else:
                if batches[sid][2] is None or batches[sid][2] < ts.date():
                    del batches[sid]
                    out[("edit", seq, None)] = ("deleted",)
                else:
                    out[("edit", seq, None)] = ("not_expired",)
        elif kind == "receipt":
            outcome = line_outcome[(seq, line_no)]
            if outcome != "accepted":
                out[("receipt", seq, line_no)] = (outcome, None, None)
                continue
            name = trim(e["medicine_name"]).lower()
            mid = min((i for i, n in names.items() if n == name), default=None)
            if mid is None:
                next_p += 1
                mid = fmt("P", next_p)
                names[mid] = name
            pair = (mid, trim(e["batch_no"]))
            sid = min((k for k, b in batches.items() if (b[0], b[1]) == pair), default=None)
            if sid is None:
                next_s += 1
                sid = fmt("S", next_s)
            out[("receipt", seq, line_no)] = (outcome, mid, sid)
            q, exp, price = php_int(e["quantity"]), ymd(trim(e["expiry_date"])), cents(php_number(e["selling_price"]))
            if sid in batches:
                b = batches[sid]
                b[2], b[3], b[4] = exp, b[3] + q, price
            else:
                batches[sid] = [mid, pair[1], exp, q, price]
        else:
            employees = {i for r, i in accounts if r == "employee"}
            outcome, qty = validate_sale(e, employees)
            key = ("sale", seq, None)
            if outcome != "ok":
                out[key] = (outcome, None, None, None, None)
                continue
            med = trim(e["medicine_id"])
            cands = [(b[2], k) for k, b in batches.items()
                     if b[0] == med and b[3] > 0 and b[2] is not None and b[2] >= ts.date()]
            if not cands:
                out[key] = ("no_stock", None, None, None, None)
                continue
            sid = min(cands)[1]
            b = batches[sid]
            if qty > b[3]:
                out[key] = ("insufficient_stock", sid, b[3], None, None)
                continue
            b[3] -= qty
            number += 1
            out[key] = ("ok", sid, None, qty * b[4], fmt("BILL", number))
    if closing is not None:
        closing.update(medicine=names, stock=batches, vendor=vendors, staff_account=accounts,
                       counters={"P": next_p, "S": next_s, "BILL": number})
    return out
