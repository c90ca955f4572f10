"""Logged conversations as training text, with the snapshots of growing conversations collapsed.

A chat that is logged after every reply leaves one conversation per reply, each
a prefix of the next. Rolling hashes over the turns tell which conversations
are a prefix of a longer one, and only the others are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_hash(salt: int) -> Column:
    """A turn's hash by role and text, nulls told apart from empty values."""
    return F.xxhash64(F.lit(salt), F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, n, p, q)`` for each turn: p and q are hashes of the first n turns.

    A prefix hash is the running sum of the turns' hashes, each mixed with its
    position. Only hashes are shuffled, never the texts.
    """
    hashed = turns.select("conv_id", "turn", turn_hash(1).alias("a"), turn_hash(2).alias("b")).distinct()
    upto = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = hashed.withColumn("n", F.row_number().over(upto))
    summed = lambda c: F.sum(F.xxhash64("n", c).cast("decimal(20,0)")).over(upto.rowsBetween(Window.unboundedPreceding, 0))
    return placed.select("conv_id", "n", summed("a").alias("p"), summed("b").alias("q"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of the conversations that are no prefix of a longer one.

    Equal conversations count as ``n_copies`` of the one with the smallest id.
    Both sides of the anti-join hold each prefix once, so an opening that very
    many conversations share is one row.
    """
    prefixes = prefix_hashes(turns)
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "p", "q")).alias("end")).select("conv_id", "end.*")
    distinct = whole.groupBy("n", "p", "q").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    last = Window.partitionBy("conv_id").orderBy("n")
    continued = (prefixes.withColumn("more", F.lead("n").over(last)).where("more IS NOT NULL")
                 .select("n", "p", "q").distinct())
    return distinct.join(continued, ["n", "p", "q"], "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies")


def escaped(text: Column) -> Column:
    r"""Text in which no marker can occur: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on, which can be undone."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_copies`` and the rendered ``text``.

    Every turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>`` with a line break. ``turns`` holds ``conv_id``, ``turn``,
    ``role`` and ``text``; other columns are ignored. Repeated rows are one
    turn, turns of equal number follow each other in a fixed order, and a null
    number comes first. A null role is rendered as ``unknown`` and a null text
    as empty. Rows without a ``conv_id`` belong to no conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    kept = maximal_conversations(turns)
    said = F.concat(F.lit("<|im_start|>"), escaped(F.coalesce("role", F.lit("unknown"))), F.lit("\n"),
                    escaped(F.coalesce("text", F.lit(""))), F.lit("<|im_end|>\n"))
    gathered = (turns.select("conv_id", F.struct("turn", turn_hash(1).alias("a"), turn_hash(2).alias("b"), said.alias("said")).alias("t"))
                .join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies").agg(F.collect_list("t").alias("turns")))
    ordered = F.sort_array(F.array_distinct("turns"))
    return gathered.select("conv_id", "n_turns", "n_copies", F.array_join(F.transform(ordered, lambda t: t["said"]), "").alias("text"))
