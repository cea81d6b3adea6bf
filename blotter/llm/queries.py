"""The operations of this package applied to the stored tables.

Every function takes the session and the folder of the tables, works on whole
tables and whole texts, and returns ids and digests derived from the
operation's real output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.llm import contamination, exact, idfiles, jaccard, licenses, lines, packing, privacy, toxicity, warc
from blotter.session import checkpointed, fresh_dir
from blotter.tables import read_table


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identical_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when identical texts are removed over two deliveries.

    Documents up to the middle of the id range count as delivered earlier and
    are indexed; the rest arrive later and are looked up.
    """
    digests = checkpointed(exact.text_digests(read_table(spark, sf_dir, "documents")), "text-digests")
    middle = digests.agg(((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0] or 0
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact.deduplicate_deliveries(digests.filter(earlier), digests.filter(~earlier)).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256"))


IDENTICAL_DOCUMENTS_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))
    digested = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.lay_out(digested).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and checksum of every document's token ids, read back from compressed id files."""
    files = idfiles.write_id_files(read_table(spark, sf_dir, "documents"), fresh_dir(spark, "token-ids"), vocabulary("byte_bpe_50k.json"))
    return idfiles.read_id_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _page_id(urn: Column) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, size and digest of every page's record, read back from normalised web archives."""
    folder = fresh_dir(spark, "web-archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), f"{folder}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/members"))
    return records.select(_page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          _page_id(F.col("refers_to")).alias("refers_to"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages),
held AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS holder FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> holder THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> holder THEN holder END AS refers_to
FROM held
"""


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.8 of their 5-word shingles."""
    return jaccard.similar_sets(read_table(spark, sf_dir, "documents").select("doc_id", "text")).withColumnRenamed("size", "n_shingles")


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after cutting repeated passages, and lines that stand in ten or more places, up to two edits."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return lines.remove_shared_lines(docs).select("doc_id", "lines_removed", "text")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.with_labels(docs, labels.filter(~_held_out(F.col("doc_id")))))
    scored = toxicity.score(docs, model, keep_text=False)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of documents that resemble a licence notice."""
    return licenses.scan_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data: plain formats counted and digested, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = privacy.redact(docs, privacy.fit(docs), keep_text=False)

    def of_kind(kind: str):
        return lambda span: span["kind"] == kind

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("plain_spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("plain_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
