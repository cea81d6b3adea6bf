"""Cleaning a corpus for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. All but the last return documents with the same
columns; the last returns training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm import contamination, jaccard, lines, packing, toxicity
from blotter.llm.queries import vocabulary
from blotter.llm.sizes import broadcast_if_small
from blotter.session import checkpointed
from blotter.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, learned from all labelled ones."""
    model = toxicity.fit(toxicity.with_labels(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.score(docs, model).filter("toxicity < 0.7").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages, and lines that stand in ten or more places, up to two edits, but for their first occurrence."""
    return _measured(lines.remove_shared_lines(docs), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents with similar 5-word shingles."""
    others = jaccard.similar_sets(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(broadcast_if_small(checkpointed(others, "similar-documents")), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents; documents without other text are dropped."""
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    text = F.when(contamination.contaminated(), contamination.without_spans(F.col("text"))).otherwise(F.col("text"))
    cleaned = found.withColumn("text", text).filter(~contamination.contaminated() | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return _measured(cleaned, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids: one row per piece of a document, with its ids and its place."""
    return packing.lay_out(packing.token_pieces(docs, vocabulary("word_bpe_49k.json")))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_shared_lines),
    ("similar_documents", keep_one_of_similar),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
