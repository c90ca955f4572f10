"""Distributed numbering and chunked scans equal their one-pass definitions (rows made up for the tests)."""

import random

from pyspark.sql import functions as F

from dispensary.operators.numbering import last_before, with_position


def test_last_before_across_chunks(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), seq, rng.choice([None, None, "x", "y", "z"])) for seq in range(1, 200)]
    df = spark.createDataFrame(rows, "k string, change_seq bigint, v string")
    got = {r.change_seq: r.prev for r in last_before(df, ["k"], "change_seq", F.col("v"), "prev", chunk=7).collect()}
    expected, last = {}, {}
    for k, seq, v in rows:
        expected[seq] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == expected


def test_with_position_is_gap_free_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id string").repartition(7)
    got = sorted((r.position, r.g, r.id) for r in with_position(df, [F.col("g").desc(), "id"]).collect())
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [p for p, _, _ in got] == list(range(1, 501))
    assert [(g, i) for _, g, i in got] == expected


def test_with_position_restarts_per_group(spark):
    rows = [("x", 3), ("y", 1), ("x", 1), ("y", 2), ("x", 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r.g, r.v, r.position) for r in with_position(df, ["v"], group=["g"]).collect())
    assert got == [("x", 1, 1), ("x", 2, 2), ("x", 3, 3), ("y", 1, 1), ("y", 2, 2)]
