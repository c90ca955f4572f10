"""Stock receipt posting as a stream, carrying catalog, stock and id counters between micro-batches.

Receipt lines arrive in request_seq order with all lines of a request
together. Each micro-batch runs the batch posting job on its lines against
the medicine and stock snapshots and the last purchase and purchase-line ids
committed by the previous micro-batch, then commits its headers, lines, line
outcomes, new snapshots and counters under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import format_id
from dispensary.operators import purchasing
from dispensary.operators.numbering import max_id_number
from dispensary.sources.schemas import RAW_SCHEMAS
from dispensary.sources.snapshots import new_run_folder
from dispensary.sources.tables import Tables
from dispensary.streaming import epochs

_HEADERS = ("purchase_id string, request_seq bigint, vendor_id string, purchase_date date, line_count bigint, "
            "total_amount decimal(18,2)")


def _post_batch(lines: DataFrame, epoch: int, root: str, base: str) -> None:
    spark = lines.sparkSession
    target = epochs.begin(spark, base, epoch)
    if target is None:
        return
    t = Tables(spark, root)
    before = epochs.previous(spark, base, epoch)
    if before is None:
        medicine, stock = t.medicine, t.raw("stock_batch")
        last_pur, last_pd = t.purchase.select("purchase_id"), t.purchase_line.select("purchase_detail_id")
    else:
        medicine = spark.read.schema(RAW_SCHEMAS["medicine"]).parquet(f"{before}/medicine")
        stock = spark.read.schema(RAW_SCHEMAS["stock_batch"]).parquet(f"{before}/stock_batch")
        last_pur = spark.read.parquet(f"{before}/last_purchase")
        last_pd = spark.read.parquet(f"{before}/last_purchase_line")
    receive = lines.filter(F.col("form") == "receive")
    posted = purchasing.post_purchases(receive, medicine, stock, last_pur, last_pd)
    posted.purchases.write.parquet(f"{target}/purchase")
    headers = spark.read.parquet(f"{target}/purchase")
    posted.purchase_lines.drop("request_seq", "line_no").write.parquet(f"{target}/purchase_line")
    posted.line_outcomes.write.parquet(f"{target}/line_outcomes")
    posted.medicine.write.parquet(f"{target}/medicine")
    posted.stock.write.parquet(f"{target}/stock_batch")
    pur = last_pur.unionByName(headers.select("purchase_id"))
    max_id_number(pur, "purchase_id", 3).select(format_id("PUR", "base").alias("purchase_id")).write.parquet(
        f"{target}/last_purchase")
    pd_ids = last_pd.unionByName(spark.read.parquet(f"{target}/purchase_line").select("purchase_detail_id"))
    max_id_number(pd_ids, "purchase_detail_id", 2).select(
        format_id("PD", "base").alias("purchase_detail_id")).write.parquet(f"{target}/last_purchase_line")
    epochs.commit(spark, target)


def start(spark: SparkSession, source: str, root: str, folder: str, files_per_batch: int | None = None,
          available_now: bool = True):
    """Start posting receipt lines read from ``source`` against the tables in ``root``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["purchase_request"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = f"{folder}/batches"
    writer = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda df, epoch: _post_batch(df, epoch, root, base))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase created over all committed micro-batches."""
    return epochs.read_all(spark, f"{folder}/batches", "purchase", _HEADERS)


def stream_purchase_posting(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Post ``{root}/purchase_request.parquet`` receipts as a stream until all input is processed."""
    folder = folder or new_run_folder(spark, "stream_purchase_posting")
    start(spark, epochs.table_source(root, "purchase_request"), root, folder).awaitTermination()
    return purchases(spark, folder)
