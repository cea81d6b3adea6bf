"""Patterns learned from offence reports: similar descriptions, hotspots, codes.

* Near-duplicate descriptions guide cleaning of the keyword rules and feeds.
* Hotspot clusters group current report positions around k centres.
* The code classifier learns the coded offence from the free-text
  description and is scored on held-out reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize_description
from blotter.operators.models import holdout_split, kmeans_clusters, predict_labels, text_classifier
from blotter.operators.similarity import similar_pairs
from blotter.plans.offences import current, reports
from blotter.session import checkpointed


def near_duplicate_descriptions(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of distinct normalised descriptions whose trigram sets are at least ``threshold`` similar."""
    texts = reports(spark, base_dir).where(F.col("description").isNotNull()) \
        .select(normalize_description("description").alias("t")).where(F.length("t") >= 3).distinct()
    return similar_pairs(texts, "t", threshold)


def hotspot_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """k geographic clusters of current reports with known position: centre, size and whether the centres settled."""
    points = current(reports(spark, base_dir), ["lat", "lon"]) \
        .where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    clusters = kmeans_clusters(points, "lat", "lon", k=k)
    return clusters.select("cluster", "centre_lat", "centre_lon", F.col("size").alias("reports"), "converged")


def offence_code_classifier(spark: SparkSession, base_dir: str, test_share_pct: int = 20) -> DataFrame:
    """Held-out predictions of the coded offence from the description.

    Trains on current reports with a known code whose report_id hashes into
    the training share; returns every held-out report with its true and
    predicted code. The labelled rows are written once to the shared folder,
    so the passes of the fit do not repeat the latest-version selection.
    """
    labelled = current(reports(spark, base_dir), ["description", "offence_code"]) \
        .where(F.col("description").isNotNull() & F.col("offence_code").isNotNull()) \
        .withColumn("code_text", F.col("offence_code").cast("string"))
    # Stored once: label indexing, fitting and scoring each read it.
    rows = checkpointed(labelled, "classifier-rows")
    train, test = holdout_split(rows, "report_id", test_share_pct)
    model = text_classifier("description", "code_text").fit(train)
    scored = predict_labels(model, test)
    predicted = F.col("predicted_label").cast("int")
    return scored.select("report_id", "description", "offence_code", predicted.alias("predicted_code"),
                         (F.col("offence_code") == predicted).alias("correct"))
