"""One dated run of every dashboard and monthly report output.

Each run writes into a new folder ``{base}/as_of=YYYY-MM-DD/run=NNNNNN`` and
writes its listing and then a completion marker last. Readers take the
highest-numbered run that has the marker (:func:`current_run`), so a rerun
replaces any earlier run of the day, and a run that stopped part-way is never
read. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dispensary.plans import REPORT_DAY, REPORT_MONTH
from dispensary.plans.reports import dashboard_outputs, monthly_report_outputs
from dispensary.sources.snapshots import MARKER, hadoop_path, mark_complete, work_folder, write_snapshot

_RUN = re.compile(r"^run=(\d+)$")

_LISTING = T.StructType([
    T.StructField("output_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _runs(spark: SparkSession, day_folder: str) -> list[tuple[int, str, bool]]:
    fs, p = hadoop_path(spark, day_folder)
    if not fs.exists(p):
        return []
    runs = []
    for status in fs.listStatus(p):
        m = _RUN.match(status.getPath().getName())
        if m:
            run_path = status.getPath().toString()
            done_fs, marker = hadoop_path(spark, f"{run_path}/{MARKER}")
            runs.append((int(m.group(1)), run_path, bool(done_fs.exists(marker))))
    return sorted(runs)


def current_run(spark: SparkSession, base: str, as_of: dt.date) -> str | None:
    """The newest complete run for ``as_of``, or None."""
    done = [path for _, path, complete in _runs(spark, f"{base.rstrip('/')}/as_of={as_of.isoformat()}") if complete]
    return done[-1] if done else None


def report_run(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, month: str = REPORT_MONTH,
               base: str | None = None) -> DataFrame:
    """Write all eleven outputs for (as_of, month) into a new run folder of as_of; return the listing."""
    base = (base or f"{work_folder(spark)}/reports").rstrip("/")
    day_folder = f"{base}/as_of={as_of.isoformat()}"
    runs = _runs(spark, day_folder)
    folder = f"{day_folder}/run={(runs[-1][0] + 1 if runs else 1):06d}"
    outputs = {**dashboard_outputs(spark, root, as_of), **monthly_report_outputs(spark, root, month, as_of)}
    listing = []
    for name, df in outputs.items():
        path = write_snapshot(df, f"{folder}/{name}")
        listing.append((name, spark.read.parquet(path).count()))
    write_snapshot(spark.createDataFrame(listing, _LISTING), f"{folder}/_listing")
    mark_complete(spark, folder)
    return spark.read.parquet(f"{folder}/_listing")
