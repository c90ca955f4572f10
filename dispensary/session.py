"""A SparkSession configured for these jobs.

On a cluster, pass the master and the shared ``checkpoint_dir`` from the
deployment; locally the defaults run on all cores. Adaptive execution is on so
shuffle partitions coalesce and skewed join partitions split at run time, and
streaming state lives in RocksDB on local disk rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "dispensary",
                  initial_partitions: int | None = None) -> SparkSession:
    """A session for these jobs.

    ``shuffle_partitions`` fixes the shuffle width; on a cluster prefer
    ``initial_partitions`` (about the largest shuffle's bytes / 128 MB), which
    adaptive execution then coalesces down to its advisory partition size.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
