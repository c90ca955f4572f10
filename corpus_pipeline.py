"""Preparing a text corpus for training: five stages from raw documents to a weighted mix.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
every stage's result as Parquet in the session's shared folder and reads it back
for the next one, so a lost executor repeats one stage's tasks at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import contamination, mixing, personal_data, simhash, toxicity
from dispensary.llm.jobs import table
from dispensary.sources.snapshots import materialize, new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not call toxic."""
    scored = toxicity.score_documents(docs, toxicity.fit(docs, table(spark, root, "labels")))
    return scored.where(F.col("score") < toxicity.FLAGGED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles lie within 4 bits."""
    return simhash.keep_first(docs, words=4, distance=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return contamination.remove_passages(docs, table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with addresses, card and telephone numbers replaced by their kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents the mix takes, with their text; ``taken / size`` is how often each is used."""
    return mixing.mix(docs, keep_text=True).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    folder, docs = new_run_folder(spark, "corpus"), table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
