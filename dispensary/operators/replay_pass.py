"""The ordered pass that replays the posts on one group of medicines in time order.

Rows arrive sorted by (group, kind, order): kind 0 rows are the group's
medicines as the day starts, kind 1 rows their batches, kind 2 rows the
posts in time order. A 'receipt' finds its medicine by name and its batch by
number as they are called at that moment, creating what is missing; 'rename'
and 'discontinue' edit a medicine, 'update' and 'delete' a batch, and 'sale'
draws on the sellable batch with the earliest expiry, then lowest stock_id,
never spilling. Expiry days are integers (days since 1970-01-01) or NULL when
not a real date; prices are integer cents. Texts that decide nothing (a
medicine's written name and description, a batch's written expiry) ride along.

Every post gets a row with its outcome. Every medicine and batch that a day's
posts changed gets a row with its state at the end of that day.

This module imports only the standard library and pyarrow (which uses pandas) and is shipped to
Python workers by value.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# what a post's row keeps of the post, what the pass finds out, and what closing states have
_KEPT = {
    "event_id": ("string", pa.string()), "event": ("string", pa.string()), "ts": ("timestamp_ntz", pa.timestamp("us")),
    "seq": ("bigint", pa.int64()), "line_no": ("int", pa.int32()), "name": ("string", pa.string()), "quantity": ("int", pa.int32()),
}
_FOUND = {
    "outcome": ("string", pa.string()), "medicine_id": ("string", pa.string()), "stock_id": ("string", pa.string()),
    "available": ("int", pa.int32()), "price_cents": ("bigint", pa.int64()), "new_medicine": ("boolean", pa.bool_()),
    "new_stock": ("boolean", pa.bool_()),
}
_CLOSING = {
    "state": ("string", pa.string()), "closing_day": ("int", pa.int32()), "present": ("boolean", pa.bool_()),
    "closing_batch_no": ("string", pa.string()), "expiry_date": ("string", pa.string()),
    "closing_quantity": ("int", pa.int32()), "medicine_name": ("string", pa.string()), "closing_description": ("string", pa.string()),
}
_FIELDS = _KEPT | _FOUND | _CLOSING
OUTPUT_SCHEMA = ", ".join(f"{name} {kind}" for name, (kind, _) in _FIELDS.items())
_OUTPUT = pa.schema([(name, kind) for name, (_, kind) in _FIELDS.items()])
# what receipts, edits, medicines and batches are read by
_READ = ["kind", "event", "event_id", "medicine_id", "stock_id", "name", "batch_no", "day", "expiry", "quantity", "price", "title",
         "description", "written_expiry", "medicine_if_new", "stock_if_new"]
_MEDICINE, _NUMBER, _EXPIRY, _QUANTITY, _PRICE, _WRITTEN = range(6)


class Shelf:
    """A group's medicines and batches as the posts so far have left them."""

    def __init__(self):
        self.names: dict[str, str] = {}
        self.named: dict[str, set] = defaultdict(set)
        self.batches: dict[str, list] = {}
        self.numbered: dict[tuple, set] = defaultdict(set)
        self.held: Counter = Counter()
        # per medicine a heap of (expiry, stock_id); entries that no longer hold are dropped when met
        self.queues: dict[str, list] = defaultdict(list)
        self.written: dict[str, tuple] = {}
        # what the current day's posts changed, in order
        self.changed_medicines: dict[str, None] = {}
        self.changed_batches: dict[str, str] = {}

    def call(self, medicine: str, name: str | None, *written: str | None) -> None:
        """Set a medicine's name and written texts, or remove the medicine when the name is None."""
        self.written[medicine] = written
        self.changed_medicines[medicine] = None
        self.named[self.names.pop(medicine, None)].discard(medicine)
        if name is not None:
            self.names[medicine] = name
            self.named[name].add(medicine)

    def remove(self, stock: str) -> None:
        batch = self.batches.pop(stock, None)
        if batch:
            self.changed_batches[stock] = batch[_MEDICINE]
            self.numbered[batch[_MEDICINE], batch[_NUMBER]].discard(stock)
            self.held[batch[_MEDICINE]] -= 1

    def put(self, stock: str, batch: list) -> None:
        self.remove(stock)
        self.batches[stock] = batch
        self.changed_batches[stock] = batch[_MEDICINE]
        self.numbered[batch[_MEDICINE], batch[_NUMBER]].add(stock)
        self.held[batch[_MEDICINE]] += 1
        if batch[_EXPIRY] is not None:
            heappush(self.queues[batch[_MEDICINE]], (batch[_EXPIRY], stock))

    def first_sellable(self, medicine: str, day: int) -> str | None:
        queue = self.queues[medicine]
        while queue:
            expiry, stock = queue[0]
            batch = self.batches.get(stock)
            if batch and batch[_EXPIRY] == expiry >= day and batch[_QUANTITY] > 0:
                return stock
            heappop(queue)
        return None

    def apply(self, r: dict) -> tuple:
        """A receipt's or edit's outcome, medicine, batch, quantity available, price, and whether medicine and batch are new."""
        event, medicine, stock = r["event"], r["medicine_id"], r["stock_id"]
        if event == "receipt":
            known = self.named[r["name"]]
            new_medicine = not known
            medicine = r["medicine_if_new"] or r["event_id"] if new_medicine else min(known)
            if new_medicine:
                self.call(medicine, r["name"], r["title"], r["description"])
            same = self.numbered[medicine, r["batch_no"]]
            new_stock = not same
            stock = r["stock_if_new"] or r["event_id"] if new_stock else min(same)
            before = 0 if new_stock else self.batches[stock][_QUANTITY]
            self.put(stock, [medicine, r["batch_no"], r["expiry"], before + r["quantity"], r["price"], r["written_expiry"]])
            return "accepted", medicine, stock, None, None, new_medicine, new_stock
        if event in ("update", "delete"):
            batch = self.batches.get(stock)
            if event == "update" and stock == "":
                return "invalid_id", None, None, None, None, False, False
            if batch is None:
                return "not_found", None, None, None, None, False, False
            medicine = batch[_MEDICINE]
            if event == "update":
                self.put(stock, [medicine, r["batch_no"], r["expiry"], r["quantity"], r["price"], r["written_expiry"]])
                return "updated", medicine, stock, None, None, False, False
            if batch[_EXPIRY] is not None and batch[_EXPIRY] >= r["day"]:
                return "not_expired", medicine, stock, None, None, False, False
            self.remove(stock)
            return "deleted", medicine, stock, None, None, False, False
        if event == "rename":
            outcome = "invalid" if medicine == "" or r["name"] == "" else "updated" if medicine in self.names else "not_found"
            if outcome == "updated":
                self.call(medicine, r["name"], r["title"], r["description"])
            return outcome, medicine, None, None, None, False, False
        if event == "discontinue":
            outcome = ("invalid_id" if medicine == "" else "has_stock" if self.held[medicine]
                       else "deleted" if medicine in self.names else "not_found")
            if outcome == "deleted":
                self.call(medicine, None)
            return outcome, medicine, None, None, None, False, False
        raise ValueError(f"unknown event {event}")

    def sell(self, medicine: str, day: int, quantity: int) -> tuple:
        """Draw on the medicine's first sellable batch; returns what ``apply`` does."""
        stock = self.first_sellable(medicine, day)
        if stock is None:
            return "no_stock", medicine, None, None, None, False, False
        batch = self.batches[stock]
        if quantity > batch[_QUANTITY]:
            return "insufficient_stock", medicine, stock, batch[_QUANTITY], None, False, False
        batch[_QUANTITY] -= quantity
        self.changed_batches[stock] = medicine
        return "ok", medicine, stock, None, batch[_PRICE], False, False

    def settle(self) -> None:
        """Forget what has changed so far."""
        self.changed_medicines, self.changed_batches = {}, {}

    def close(self, day: int) -> Iterator[tuple]:
        """The day's closing state of all it changed: what ``_FOUND`` and ``_CLOSING`` name."""
        for medicine in self.changed_medicines:
            title, description = self.written[medicine] or (None, None)
            yield (None, medicine, None, None, None, None, None, "medicine", day, medicine in self.names, None, None, None, title, description)
        for stock, medicine in self.changed_batches.items():
            batch = self.batches.get(stock)
            number, quantity, price, written = (batch[i] for i in (_NUMBER, _QUANTITY, _PRICE, _WRITTEN)) if batch else [None] * 4
            yield (None, medicine, stock, None, price, None, None, "batch", day, batch is not None, number, written, quantity, None, None)
        self.settle()


def _values(column: pa.Array) -> list:
    """A column's Python values, NULL as None; ``to_pylist`` gives the same but takes many times as long."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def _batch(rows: list[tuple], names: list[str], kept: pa.RecordBatch | None = None) -> pa.RecordBatch:
    """Output rows from tuples of the columns ``names`` and the columns that ``kept`` has; the others are NULL."""
    values = dict(zip(names, zip(*rows)))
    return pa.RecordBatch.from_arrays([
        pa.array(values[f.name], f.type) if f.name in values
        else pa.nulls(len(rows), f.type) if kept is None or f.name not in _KEPT
        else kept.column(f.name).cast(f.type) for f in _OUTPUT], schema=_OUTPUT)


def replay_partition(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, day, shelf = None, None, Shelf()
    closing = [*_FOUND, *_CLOSING]
    for frame in frames:
        posts, states = [], []
        # most posts are sales, which need few columns; only the other rows are read whole
        sale = pc.fill_null(pc.equal(frame.column("event"), "sale"), False)
        rest = frame.select(_READ).filter(pc.invert(sale))
        others = zip(*map(_values, rest.columns))
        read = [_values(frame.column(c)) for c in ("group", "medicine_id", "day", "quantity")]
        for sold, its_group, medicine, on, quantity in zip(_values(sale), *read):
            r = None if sold else dict(zip(_READ, next(others)))
            post = sold or r["kind"] == 2
            if its_group != group or post and on != day:
                if day is not None:
                    states += shelf.close(day)
                day = on if post else None
            if its_group != group:
                group, shelf = its_group, Shelf()
            if sold:
                posts.append(shelf.sell(medicine, on, quantity))
            elif post:
                posts.append(shelf.apply(r))
            else:
                if r["kind"] == 0:
                    shelf.call(medicine, r["name"], r["title"], r["description"])
                else:
                    shelf.put(r["stock_id"], [medicine, r["batch_no"], r["expiry"], quantity, r["price"], r["written_expiry"]])
                shelf.settle()
        if posts:
            yield _batch(posts, list(_FOUND), frame.filter(pc.equal(frame.column("kind"), 2)))
        if states:
            yield _batch(states, closing)
    if day is not None and (states := list(shelf.close(day))):
        yield _batch(states, closing)


def join_names(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names that renames connect, each with the one name that stands for all of them."""
    above: dict[str, str] = {}

    def top(name: str) -> str:
        while above.setdefault(name, name) != name:
            above[name] = above[above[name]]
            name = above[name]
        return name

    for frame in frames:
        for old, name in zip(_values(frame.column("old")), _values(frame.column("name"))):
            a, b = top(old), top(name)
            above[max(a, b)] = min(a, b)
    if above:
        yield pa.RecordBatch.from_pydict({"name": list(above), "top": [top(n) for n in list(above)]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
