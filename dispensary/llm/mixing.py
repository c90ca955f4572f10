"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are expected to be
taken target / size times each: the whole part of that is given to every
document for certain, and the rest is drawn by Pareto sampling. There a
document's random odds u / (1 - u) are divided by the odds of its inclusion,
and those that rank lowest make a sample of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.operators.common import reuse

WEIGHTS = (3, 1, 2)
#: Rank values are first counted in this many steps per source, so only one step is ever sorted row by row.
STEPS = 1 << 16
#: Tables with a row per source are broadcast up to this many sources, so that texts need no shuffle by source.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size)`` with ``target``, for one row per source.

    Sources in code point order, null last, weigh ``weights``, repeating. The
    sources share ``share`` times all words by weight; none gets more than
    ``most`` times its own, and what it leaves is shared again by weight. The
    result is one level L with target = min(L * weight, most * size): sources
    are capped in the order of cap / weight for as long as the level of the
    rest stays above that ratio. The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.select("source", "source_size", weight.alias("weight")).withColumn("cap", F.col("source_size") * most)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) * share - (F.sum("cap").over(by_ratio) - F.col("cap")))
             / (F.sum("weight").over(every) - (F.sum("weight").over(by_ratio) - F.col("weight"))))
    leveled = capped.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    final = F.coalesce(F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "source", "level"))).over(every)["level"],
                       F.lit(float("inf")))
    return leveled.select("source", "source_size", F.least(final * F.col("weight"), F.col("cap")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 7,
        keep_text: bool = False) -> DataFrame:
    """``docs`` without their text, with the words the mix takes of each: ``size``, ``source_size``, ``target``, ``taken``.

    A document is taken whole, ``taken / size`` times and at most ``most``
    times. The draw depends on ``doc_id`` and ``seed`` alone, so reruns agree.
    The last document of a source's sample is the one whose size comes nearest
    to the words still missing. Null and wordless texts have size 0 and take
    nothing; documents with a null source form a source of their own; equal
    ids rank together and break ties by size. With ``keep_text`` the text stays.
    """
    new = ("size", "source_size", "target", "taken", *(() if keep_text else ("text",)))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")
    # columns that only pass through travel in one struct, whatever their names
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]).alias("row"), "doc_id", "source", size)
    sized = reuse(rows.drop("row") if keep_text else rows)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, float(most))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    targets = reuse(targets.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
                    .withColumn("odds", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
                    .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))

    few = targets.count() <= BROADCAST_SOURCES

    def with_source(rows: DataFrame, per_source: DataFrame, how: str = "left") -> DataFrame:
        right = per_source.withColumnRenamed("source", "same")
        right = F.broadcast(right) if few else right
        return rows.join(right, rows["source"].eqNullSafe(right["same"]), how).drop("same")

    # u lies strictly between 0 and 1; the rank grows with it and falls with the odds of inclusion, which are equal
    # within a source, so steps of u follow the rank there and hold about equally many documents
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)

    def rank(rows: DataFrame) -> DataFrame:
        return (with_source(rows, targets, "inner")
                .withColumn("rank", (u / (1 - u)) / (F.greatest("odds", F.lit(1e-12)) / (1 - F.col("odds"))))
                .withColumn("step", F.floor(u * STEPS)))

    # words taken up to each step; the step in which the missing words run out is sorted document by document
    upto = Window.partitionBy("source").orderBy("step")
    steps = (rank(sized).where("odds > 0").groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
             .withColumn("before", F.sum("words").over(upto) - F.col("words"))
             .where("before + words > missing").groupBy("source")
             .agg(F.min_by(F.struct(F.col("step").alias("last_step"), "before"), "step").alias("cut")).select("source", "cut.*"))
    inside = (with_source(rank(sized), steps).where("step = last_step AND size > 0")
              .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "size", "doc_id")))
              .where("upto <= missing").groupBy("source")
              .agg(F.max(F.struct("rank", "size", "doc_id")).alias("edge"), F.max("upto").alias("reached")))
    edges = reuse(with_source(steps, inside))

    def draw(rows: DataFrame) -> DataFrame:
        drawn = (F.col("last_step").isNull() | (F.col("step") < F.col("last_step"))
                 | ((F.col("step") == F.col("last_step")) & (F.struct("rank", "size", "doc_id") <= F.col("edge"))))
        return with_source(rank(rows), edges).withColumn("drawn", F.coalesce(drawn, F.lit(False)) & (F.col("odds") > 0))

    # one more document closes the gap, if it brings the source nearer to its target
    gap = F.col("missing") - F.coalesce("reached", "before")
    near = (draw(sized).where("NOT drawn AND odds > 0 AND size > 0").withColumn("off", F.abs(gap - F.col("size")))
            .where(F.col("off") < gap).groupBy("source")
            .agg(F.min(F.struct("off", "rank", "doc_id")).alias("closing")))
    closes = F.coalesce(F.struct(F.abs(gap - F.col("size")).alias("off"), "rank", "doc_id") == F.col("closing"), F.lit(False))
    copies = F.col("whole") + (F.col("drawn") | (closes & ~F.col("drawn"))).cast("long")
    return with_source(draw(rows if keep_text else sized), near).select(
        "row.*", "size", "source_size", "target", (copies * F.col("size")).alias("taken"))
