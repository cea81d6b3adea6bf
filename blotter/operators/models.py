"""Model fitting with Spark ML: geographic clustering and a text classifier.

Both fits are distributed: k-means refines centroids with one aggregation
pass per iteration (k-means|| seeding), and naive Bayes is a single
aggregation of term counts per class. Nothing is collected except the
fitted parameters (k centres, per-class term weights).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_clusters(points: DataFrame, x: str, y: str, k: int = 8, seed: int = 7,
                    max_iter: int = 500) -> DataFrame:
    """Cluster 2-d points; one row per cluster: cluster, centre_<x>, centre_<y>, size, converged.

    ``converged`` is false when the centres were still moving after ``max_iter`` passes. The feature vectors are persisted for the iterations (memory, spilling
    to disk; lost blocks are recomputed from their lineage) and released
    after the fit. Cluster sizes come from the fit's own final assignment.
    """
    features = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points).select("_features")
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features").fit(features)
        sizes, converged = model.summary.clusterSizes, model.summary.numIter < max_iter
    finally:
        features.unpersist()
    rows = [(i, float(c[0]), float(c[1]), int(sizes[i]), converged) for i, c in enumerate(model.clusterCenters())]
    return points.sparkSession.createDataFrame(
        rows, f"cluster int, centre_{x} double, centre_{y} double, size bigint, converged boolean")


def text_classifier(text: str, label: str, num_features: int = 1 << 15, smoothing: float = 0.5) -> Pipeline:
    """Multinomial naive Bayes over hashed word and character-trigram counts.

    Character trigrams make the model tolerant of swapped letters and
    accents in free text. The pipeline indexes the label and maps the
    predicted index back to the original label as ``predicted_label``.
    """
    words = RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol=text, outputCol="_chars", pattern="", gaps=True, toLowercase=True,
                           minTokenLength=1)
    grams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=num_features)
    tf_grams = HashingTF(inputCol="_trigrams", outputCol="_tf_grams", numFeatures=num_features)
    assemble = VectorAssembler(inputCols=["_tf_words", "_tf_grams"], outputCol="_features")
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep")
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                       smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[words, chars, grams, tf_words, tf_grams, assemble, indexer, bayes])


def predict_labels(model, df: DataFrame) -> DataFrame:
    """Apply a fitted ``text_classifier`` and add ``predicted_label`` (as text)."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    scored = model.transform(df)
    back = IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=indexer.labels)
    out = back.transform(scored)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def holdout_split(df: DataFrame, key: str, test_share_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the key: (train, test)."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return df.where(bucket >= test_share_pct), df.where(bucket < test_share_pct)
