"""Micro-batch outputs committed once per batch id.

Batch ``n`` writes into ``{base}/epoch=<n>/<attempt>`` and then creates a
``_COMMITTED`` marker in it. A batch whose id already has a committed folder
is skipped, so a micro-batch replayed after a restart changes nothing, and an
attempt that stopped before its marker is never read. Nothing is deleted.

A batch looks only into its own folder and those of the batches it builds on,
so its cost does not grow with the number of batches before it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from dispensary.sources.snapshots import exists, hadoop_path

MARKER = "_COMMITTED"
_EPOCH = re.compile(r"^epoch=(\d+)$")


def _folder(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch:012d}"


def _children(spark: SparkSession, folder: str) -> list:
    fs, p = hadoop_path(spark, folder)
    return [status.getPath() for status in fs.listStatus(p)] if fs.exists(p) else []


def committed_batch(spark: SparkSession, base: str, epoch: int) -> str | None:
    """The committed folder of one batch."""
    done = [str(path.toString()) for path in _children(spark, _folder(base, epoch))]
    return next((folder for folder in sorted(done) if exists(spark, f"{folder}/{MARKER}")), None)


def committed(spark: SparkSession, base: str) -> dict[int, str]:
    """Batch id -> committed folder, for every committed batch under ``base``."""
    ids = [int(m.group(1)) for path in _children(spark, base) if (m := _EPOCH.match(path.getName()))]
    found = {epoch: committed_batch(spark, base, epoch) for epoch in sorted(ids)}
    return {epoch: folder for epoch, folder in found.items() if folder}


def latest(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """The newest committed batch and its folder."""
    ids = sorted((int(m.group(1)) for path in _children(spark, base) if (m := _EPOCH.match(path.getName()))), reverse=True)
    return next(((epoch, folder) for epoch in ids if (folder := committed_batch(spark, base, epoch))), None)


def previous(spark: SparkSession, base: str, epoch: int) -> str | None:
    """The committed folder of the highest batch id below ``epoch``: as ids are consecutive, mostly the first looked at."""
    return next((folder for earlier in range(epoch - 1, -1, -1) if (folder := committed_batch(spark, base, earlier))), None)


def begin(spark: SparkSession, base: str, epoch: int) -> str | None:
    """A fresh folder for this attempt of batch ``epoch``, or None when the batch is already committed."""
    if committed_batch(spark, base, epoch):
        return None
    return f"{_folder(base, epoch)}/{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, folder: str) -> None:
    fs, marker = hadoop_path(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()


def read_all(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """Union of output ``name`` over every committed batch, in batch order."""
    folders = [f"{v}/{name}" for _, v in sorted(committed(spark, base).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def table_source(root: str, name: str) -> str:
    """Stream path of a table stored as ``{root}/{name}.parquet`` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
