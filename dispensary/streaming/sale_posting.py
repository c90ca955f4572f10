"""Sale posting as a stream: each micro-batch posts its requests against the stock the previous one left.

The stream reads sale request files in request_seq order. Every micro-batch
runs the batch posting job on its requests, with the stock and the last bill id
that earlier ones left (or the given tables for the first), and commits
outcomes, bills, bill lines, the batches it drew from and the bill counter under
its batch id. The whole stock is written by every SNAPSHOT_EVERY-th micro-batch
only; others read that snapshot and the changes since. The union of all
committed outcomes equals posting the whole table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import format_id
from dispensary.operators import sales
from dispensary.operators.numbering import max_id_number
from dispensary.sources.schemas import RAW_SCHEMAS
from dispensary.sources.snapshots import materialize, new_run_folder
from dispensary.sources.tables import Tables, conform_stock
from dispensary.streaming import epochs

#: Micro-batches between two snapshots of the whole stock.
SNAPSHOT_EVERY = 20
_OUTCOMES = ("request_seq bigint, outcome string, bill_id string, stock_id string, quantity int, "
             "available int, amount decimal(18,2)")


def stock_before(spark: SparkSession, base: str, epoch: int) -> DataFrame:
    """The stock that the micro-batches before ``epoch`` left: the last snapshot with the changes since."""
    snapshot = (epoch - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    folders = [epochs.committed_batch(spark, base, earlier) for earlier in range(snapshot, epoch)]
    if None in folders:
        raise RuntimeError(f"batch {snapshot + folders.index(None)} under {base} was never committed")
    stock = spark.read.schema(RAW_SCHEMAS["stock_batch"]).parquet(f"{folders[0]}/stock_batch")
    since = [f"{folder}/stock_changes" for folder in folders[1:]]
    if not since:
        return stock
    # quantities only fall, so the lowest is the last
    left = spark.read.schema("stock_id string, quantity int").parquet(*since).groupBy("stock_id").agg(F.min("quantity").alias("_left"))
    return stock.join(left, "stock_id", "left").withColumn("quantity", F.coalesce("_left", "quantity")).select(stock.columns)


def _post_batch(requests: DataFrame, epoch: int, root: str, base: str) -> None:
    spark = requests.sparkSession
    target = epochs.begin(spark, base, epoch)
    if target is None:
        return
    t = Tables(spark, root)
    before = epochs.previous(spark, base, epoch)
    if before is None:
        stock_raw = t.raw("stock_batch")
        last_bill = t.bill.select("bill_id")
    else:
        stock_raw = stock_before(spark, base, epoch)
        last_bill = spark.read.parquet(f"{before}/last_bill")
    posted = sales.post_sales(
        requests, t.employee, conform_stock(stock_raw), stock_raw, last_bill,
        materialize=lambda df: materialize(df, f"{target}/requests"),
    )
    sales.sale_outcomes(posted.outcomes).write.parquet(f"{target}/outcomes")
    posted.bills.write.parquet(f"{target}/bill")
    posted.bill_lines.write.parquet(f"{target}/bill_line")
    if epoch % SNAPSHOT_EVERY == 0:
        posted.stock.write.parquet(f"{target}/stock_batch")
    else:
        drawn = posted.outcomes.filter(F.col("outcome") == "ok").select("stock_id").distinct()
        posted.stock.join(drawn, "stock_id", "left_semi").select("stock_id", "quantity").write.parquet(f"{target}/stock_changes")
    counter = last_bill.select(F.col("bill_id")).unionByName(posted.bills.select("bill_id"))
    max_id_number(counter, "bill_id", 4).select(format_id("BILL", "base").alias("bill_id")).write.parquet(
        f"{target}/last_bill")
    epochs.commit(spark, target)


def start(spark: SparkSession, source: str, root: str, folder: str, files_per_batch: int | None = None,
          available_now: bool = True):
    """Start posting requests read from ``source`` against the tables in ``root``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["sale_request"])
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


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's outcome over all committed micro-batches."""
    return epochs.read_all(spark, f"{folder}/batches", "outcomes", _OUTCOMES)


def final_stock(spark: SparkSession, folder: str) -> DataFrame | None:
    last = epochs.latest(spark, f"{folder}/batches")
    return None if last is None else stock_before(spark, f"{folder}/batches", last[0] + 1)


def stream_sale_posting(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Post ``{root}/sale_request.parquet`` as a stream until all input is processed; return the outcomes."""
    folder = folder or new_run_folder(spark, "stream_sale_posting")
    start(spark, epochs.table_source(root, "sale_request"), root, folder).awaitTermination()
    return outcomes(spark, folder)
