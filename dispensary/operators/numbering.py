"""Gap-free row numbering in a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the order, each range is numbered on its own, and each
range's offset is the running count of the ranges before it. The offsets table
has one row per range, so broadcasting it is bounded by the partition count.
The range-tagged rows are checkpointed once, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.ids import format_id, id_number


def _sort_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    start: Column | int = 1,
    group: list[str] | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows from ``start`` in ``order``; the order must be total.

    ``order`` items may be ascending or descending sort columns
    (``F.col('x').desc()``); ``start`` may be a literal or a one-value column.
    With ``group``, numbering restarts at ``start`` in each group: rows are
    numbered over (group, order) and each group's first number is subtracted.
    """
    if group:
        numbered = with_position(df, [*group, *order], "_global")
        firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
        start_col = F.lit(start) if isinstance(start, int) else start
        return numbered.join(firsts, group).withColumn(
            name, (F.col("_global") - F.col("_first") + start_col).cast("bigint")
        ).drop("_global", "_first")
    sort = [_sort_col(c) for c in order]
    # Range bounds come from a sample that depends on row order within partitions, so two
    # evaluations could split the rows differently; the range of every row is fixed once by a
    # reliable checkpoint, and the counts and the numbering both read that.
    ranged = df.repartitionByRange(*sort).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*sort)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        ranged.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_rn") + start_col - 1).cast("bigint"))
        .drop("_range", "_rn", "_offset")
    )


def top_k(df: DataFrame, order: list[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a report limit, not a sample)."""
    sort = [_sort_col(c) for c in order]
    head = df.orderBy(*sort).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*sort)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column | str], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group; Spark applies the limit before the shuffle."""
    sort = [_sort_col(c) for c in order]
    w = Window.partitionBy(*group).orderBy(*sort)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def max_id_number(df: DataFrame, id_col: str, prefix_len: int) -> DataFrame:
    """One row, one column ``base``: the largest id number after the prefix (0 if none)."""
    return df.agg(F.coalesce(F.max(id_number(id_col, prefix_len)), F.lit(0)).cast("bigint").alias("base"))


def assign_ids(rows: DataFrame, order: list, base: DataFrame, prefix: str, id_name: str) -> DataFrame:
    """Consecutive ids ``prefix`` + (base + 1, base + 2, ...) in ``order``, at least 3 digits.

    ``base`` is a one-row frame from :func:`max_id_number`, used as a scalar subquery.
    """
    numbered = with_position(rows, order, "_n")
    return numbered.withColumn(id_name, format_id(prefix, F.col("_n") + base.scalar())).drop("_n")


def last_before(df: DataFrame, key: list[str], order: str, value: Column, name: str,
                chunk: int = 1 << 16) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among rows of the same key with a smaller ``order``.

    A window over each key would put a hot key's rows in one task. Rows are cut
    into chunks of ``chunk`` consecutive ``order`` values instead: each
    (key, chunk) is scanned on its own, so a window partition holds at most
    ``chunk`` rows, and the value carried in from earlier chunks comes from a
    summary with one row per (key, chunk), scanned per key.
    """
    tagged = df.withColumn("_chunk", F.floor(F.col(order) / chunk)).withColumn("_value", value)
    inside = Window.partitionBy(*key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.last("_value", ignorenulls=True).over(inside))
    summary = tagged.groupBy(*key, "_chunk").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_chunk_last"))
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
    return join_on_key(local, carried, [*key, "_chunk"]).withColumn(
        name, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_chunk", "_value", "_local", "_carry")


def total_before(df: DataFrame, key: list[str], chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows that come earlier by ``chunk``, then ``order``.

    Each (key, chunk) is summed on its own and the chunks before it come from a
    summary with one row per (key, chunk), so a hot key's rows never form one window.
    """
    inside = Window.partitionBy(*key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*key, chunk).agg(F.sum(value).alias("_sum")).select(*key, chunk, F.sum("_sum").over(earlier).alias("_carry"))
    return df.withColumn("_local", F.sum(value).over(inside)).join(sums, [*key, chunk]).withColumn(
        name, F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))).drop("_local", "_carry")


def join_on_key(df: DataFrame, per_key: DataFrame, key: list[str]) -> DataFrame:
    """Left join of per-key values onto rows, treating NULL key values as equal."""
    renamed = per_key.select(*[F.col(k).alias(f"_pk{i}") for i, k in enumerate(key)],
                             *[c for c in per_key.columns if c not in key])
    cond = F.lit(True)
    for i, k in enumerate(key):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_pk{i}"))
    return df.join(renamed, cond, "left").drop(*[f"_pk{i}" for i in range(len(key))])


def with_key_aggregate(df: DataFrame, key: list[str], aggregate: Column, name: str) -> DataFrame:
    """Add ``name``: an aggregate over all rows of the same key, computed by grouping
    (combined map-side, so a hot key never meets in one task) and joined back."""
    return join_on_key(df, df.groupBy(*key).agg(aggregate.alias(name)), key)
