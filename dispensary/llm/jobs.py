"""Text jobs over a folder of tables: each reads its table, runs one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm import bpe, chats, contamination, licenses, main_text, mixing, personal_data, repeats, simhash, toxicity, vector_links


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    return contamination.find_contamination(table(spark, root, "documents").select("doc_id", "text"),
                                            table(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with given source weights takes."""
    return mixing.mix(table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a classifier trained on two thirds of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity.fit(docs, table(spark, root, "labels")))
    return scored.select("doc_id", (F.expr("crc32(string(doc_id)) % 3") == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.FLAGGED).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, payment card and telephone numbers."""
    return personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near duplicates of the same label, and the group they form."""
    return vector_links.near_vectors(table(spark, root, "embeddings"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chats.render_conversations(table(spark, root, "conversations"))


def stated_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.find_licenses(table(spark, root, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and the digest of the rest."""
    return repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its token ids and of the text they decode to.

    ``vocabulary`` is a byte-level BPE vocabulary, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    automaton = bpe.compile_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = bpe.encode_texts(table(spark, root, "documents").select("doc_id", "text"), automaton)
    return bpe.decode_tokens(tokens, automaton).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
