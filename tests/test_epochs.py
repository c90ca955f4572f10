"""Per-batch commits: a batch commits once, a crashed attempt is never read, nothing is deleted."""

import os
import tempfile

from dispensary.streaming import epochs


def test_commit_once_and_ignore_stray_attempts(spark):
    base = tempfile.mkdtemp(prefix="epochs-")
    first = epochs.begin(spark, base, 0)
    spark.range(3).write.parquet(f"{first}/out")
    epochs.commit(spark, first)
    assert epochs.begin(spark, base, 0) is None  # a replayed batch 0 writes nothing

    crashed = epochs.begin(spark, base, 1)  # an attempt that stops before its marker
    spark.range(100).write.parquet(f"{crashed}/out")
    assert epochs.previous(spark, base, 2) == epochs.committed(spark, base)[0]

    retry = epochs.begin(spark, base, 1)
    assert retry != crashed
    spark.range(5).write.parquet(f"{retry}/out")
    epochs.commit(spark, retry)
    assert sorted(epochs.committed(spark, base)) == [0, 1]
    assert epochs.read_all(spark, base, "out", "id bigint").count() == 8
    assert os.path.isdir(crashed.replace("file:", ""))
