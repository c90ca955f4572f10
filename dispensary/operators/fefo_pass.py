"""The ordered first-expiry-first-out pass over one partition.

This module imports only the standard library, numpy and pandas and is
shipped to Python workers by value, so executors do not need the package
installed to run it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

OUTPUT_SCHEMA = "request_seq bigint, outcome string, stock_id string, available int, quantity int, price_cents bigint"


def allocate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One ordered pass over a partition sorted by (medicine_id, kind, order key).

    kind 0 rows are the medicine's sellable batches in (expiry, stock_id) order,
    with their price in integer cents; kind 1 rows are its valid requests in
    request_seq order. Accepted requests report the batch price they paid.
    """
    medicine = None
    expiry: list[int] = []
    ids: list[str] = []
    left: list[int] = []
    cents: list[int] = []
    nxt: list[int] = []

    def alive_from(i: int) -> int:
        # first index >= i whose balance is above 0; emptied batches point onward
        j = i
        while j < len(left) and left[j] <= 0:
            j = nxt[j]
        k = i
        while k < j and left[k] <= 0:
            following = nxt[k]
            nxt[k] = j
            k = following
        return j

    for pdf in batches:
        seqs, outs, sids, avail, qtys, paid = [], [], [], [], [], []
        med_col = pdf["medicine_id"].to_numpy()
        kind_col = pdf["kind"].to_numpy()
        day_col = pdf["day"].to_numpy()
        qty_col = pdf["quantity"].to_numpy()
        sid_col = pdf["stock_id"].to_numpy()
        seq_col = pdf["request_seq"].to_numpy()
        price_col = pdf["price_cents"].to_numpy()
        for i in range(len(pdf)):
            if med_col[i] != medicine:
                medicine = med_col[i]
                expiry, ids, left, cents, nxt = [], [], [], [], []
            if kind_col[i] == 0:
                expiry.append(int(day_col[i]))
                ids.append(sid_col[i])
                left.append(int(qty_col[i]))
                cents.append(int(price_col[i]))
                nxt.append(len(nxt) + 1)
                continue
            want = int(qty_col[i])
            j = alive_from(bisect_left(expiry, int(day_col[i])))
            seqs.append(int(seq_col[i]))
            qtys.append(want)
            if j >= len(left):
                outs.append("no_stock")
                sids.append(None)
                avail.append(None)
                paid.append(None)
            elif want > left[j]:
                outs.append("insufficient_stock")
                sids.append(ids[j])
                avail.append(left[j])
                paid.append(None)
            else:
                left[j] -= want
                outs.append("ok")
                sids.append(ids[j])
                avail.append(None)
                paid.append(cents[j])
        if seqs:
            yield pd.DataFrame({
                "request_seq": np.asarray(seqs, dtype="int64"),
                "outcome": outs,
                "stock_id": sids,
                "available": pd.array(avail, dtype="Int32"),
                "quantity": np.asarray(qtys, dtype="int32"),
                "price_cents": pd.array(paid, dtype="Int64"),
            })


cloudpickle.register_pickle_by_value(sys.modules[__name__])
