"""Loading the raw extract into typed snapshots that all jobs read as well, and merging incremental bill extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.sources.schemas import BILL_MONTH, TABLE_NAMES
from dispensary.sources.snapshots import new_run_folder, write_snapshot
from dispensary.sources.tables import Tables, conform_stock, dedupe

_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def load_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read all twelve tables with their declared schemas and write typed, de-duplicated snapshots.

    Fails on any file whose columns or types differ from its schema. Stock
    expiry becomes a DATE plus a zero-date flag; bills are partitioned by month
    of bill_date. Returns one row per table with rows read and written.
    """
    t = Tables(spark, root, "parquet")
    folder = out or new_run_folder(spark, "snapshots")
    counts = []
    for name in TABLE_NAMES:
        raw = t.raw(name)
        path = write_table(raw.distinct(), name, folder)
        counts.append((name, raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, _COUNTS)


def write_table(rows: DataFrame, name: str, folder: str) -> str:
    """Write a table's rows as its typed snapshot in ``folder``, from where ``Tables`` reads it."""
    if name == "stock_batch":
        rows = conform_stock(rows)
    if name != "bill":
        return write_snapshot(rows, f"{folder}/{name}")
    # a month's bills come from a few tasks, so its folder holds a few files
    rows = rows.withColumn(BILL_MONTH, F.date_format("bill_date", "yyyy-MM")).repartition(BILL_MONTH, F.pmod(F.xxhash64("bill_id"), F.lit(8)))
    return write_snapshot(rows, f"{folder}/{name}", partition_by=[BILL_MONTH])


def merge_extract(snapshot: DataFrame, extract: DataFrame, key: str = "bill_id") -> DataFrame:
    """Merge an overlapping extract into a snapshot by key: one row per key, snapshot rows kept.

    Adds ``source`` ('snapshot' or 'extract'). Rows sharing a key are copies,
    so which copy survives does not matter; merging the same extract again
    changes nothing.
    """
    old = dedupe(snapshot, "bill").withColumn("source", F.lit("snapshot"))
    new = extract.join(snapshot.select(key), key, "left_anti").dropDuplicates([key]).withColumn(
        "source", F.lit("extract"))
    return old.unionByName(new)


def merge_report(snapshot: DataFrame, extract: DataFrame, key: str = "bill_id") -> DataFrame:
    """How many of the extract's bills a merge inserts and how many the snapshot has already: one row."""
    sent = extract.select(key).distinct().join(snapshot.select(key, F.lit(True).alias("present")).distinct(), key, "left")
    return sent.agg(F.count_if(F.col("present").isNull()).alias("inserted"), F.count("present").alias("already_present"))


def write_merge(snapshot: DataFrame, extract: DataFrame, folder: str) -> DataFrame:
    """Write the merged table as a new snapshot plus its counts; returns the snapshot read back."""
    spark = snapshot.sparkSession
    write_snapshot(merge_extract(snapshot, extract), f"{folder}/bill")
    write_snapshot(merge_report(snapshot, extract), f"{folder}/merge_counts")
    return spark.read.parquet(f"{folder}/bill")
