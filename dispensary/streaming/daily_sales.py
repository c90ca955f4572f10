"""Daily sales total and bill count kept current as bills stream in.

Repeated bills (the same bill_id arriving again, late or not) count once:
the stream de-duplicates on bill_id in its state store, by default with no
lateness cut, so the result equals the batch aggregate over the whole table
whatever the micro-batch boundaries. That state holds every bill_id seen; on a
cluster use the RocksDB state store so it lives on local disk rather than on
the heap, or bound it with ``lateness`` where bills are known to arrive in time.
Each micro-batch emits the complete day table, which is small (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.sources.schemas import RAW_SCHEMAS
from dispensary.sources.snapshots import new_run_folder
from dispensary.streaming import epochs

OUTPUT = T.StructType([
    T.StructField("sale_day", T.DateType()),
    T.StructField("sales_total", T.DecimalType(18, 2)),
    T.StructField("bill_count", T.LongType()),
])


def daily_sales(bills: DataFrame) -> DataFrame:
    """The aggregate itself; works on a streaming or a static bill frame."""
    return _per_day(bills.dropDuplicates(["bill_id"]))


def _per_day(bills: DataFrame) -> DataFrame:
    return bills.groupBy(F.to_date("bill_date").alias("sale_day")).agg(
        F.sum("total_amount").cast("decimal(18,2)").alias("sales_total"),
        F.count(F.lit(1)).alias("bill_count"),
    )


def start(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
          available_now: bool = True, lateness: str | None = None):
    """Start the stream over bill files at ``source``; outputs and checkpoint live under ``folder``.

    With ``lateness`` (such as '2 days') a bill_id leaves the de-duplication
    state that long after its bill_date, by the newest bill_date seen. Bills
    that arrive later are dropped, so leave it unset when all must count.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["bill"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    bills = reader.parquet(source)
    if lateness:
        timed = bills.withColumn("bill_date", F.col("bill_date").cast("timestamp")).withWatermark("bill_date", lateness)
        days = _per_day(timed.dropDuplicatesWithinWatermark(["bill_id"]))
    else:
        days = daily_sales(bills)
    out = f"{folder}/days"

    def publish(batch: DataFrame, epoch: int) -> None:
        target = epochs.begin(batch.sparkSession, out, epoch)
        if target is None:
            return
        batch.write.parquet(f"{target}/daily")
        epochs.commit(batch.sparkSession, target)

    writer = (
        days.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The day table as of the last committed micro-batch."""
    last = epochs.latest(spark, f"{folder}/days")
    if last is None:
        return spark.createDataFrame([], OUTPUT)
    return spark.read.schema(OUTPUT).parquet(f"{last[1]}/daily")


def stream_daily_sales(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the stream over ``{root}/bill.parquet`` until all input is processed; return the day table."""
    folder = folder or new_run_folder(spark, "stream_daily_sales")
    start(spark, epochs.table_source(root, "bill"), folder).awaitTermination()
    return current(spark, folder)
