"""Hard negatives for contrastive training: rows of another label that come close to an anchor's positives.

All searches look for the largest inner products with stated anchors. The
vectors are kept in buckets of similar length, longest first, with each
coordinate's values in order. A row can only reach a wanted score if the
angle between it and the anchor is small enough, which leaves a range of
possible values for every coordinate. The ranges of the anchor's largest
coordinates are looked up in the ordered lists, and only rows in all of them
are multiplied. A first look at the longest vectors tells which score is
worth looking for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.session import checkpointed

BUCKET_ROWS = 2048
ANCHOR_ROWS = 512
FOCUS = 3
#: Slack for rounding in the bounds; the scores themselves are not rounded.
SLACK = 1e-9
FOUND = "anchor_id long, aim int, item_id long, score double"


def usable(rows: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """id, label and vector (doubles) of the rows that have all three, with finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))
    return rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))


def _packed(rows: DataFrame, size: int, arrange=None) -> DataFrame:
    """Rows as blocks of at most ``size``, each one binary value (an Arrow stream)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regrouped(batches, size):
            batch = arrange(batch) if arrange else batch
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_table(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["rows"])

    return rows.mapInArrow(pack, "rows binary")


def _regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _opened(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _with_ordered_coordinates(table: pa.Table) -> pa.Table:
    """Add ``places``: for each coordinate, the rows in order of their value in the vector of length 1."""
    vectors = _matrix(table["vector"])
    order = np.argsort(_unit(vectors), axis=0, kind="stable").astype(np.int32)
    places = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel()), order.shape[1]) if order.shape[1] else pa.nulls(len(order), pa.list_(pa.int32(), 0))
    return table.append_column("places", places)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def index_by_length(rows: DataFrame) -> DataFrame:
    """Buckets of about equally long vectors with ordered coordinates, stored; ``rows`` as given by ``usable``."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    ordered = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return checkpointed(_packed(ordered, BUCKET_ROWS, _with_ordered_coordinates), "vectors-by-length")


class Bucket:
    def __init__(self, block: pa.BinaryScalar):
        table = _opened(block)
        self.ids = table["id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), object)
        self.vectors = _matrix(table["vector"])
        self.unit = _unit(self.vectors)
        self.longest = float(table["length"][0].as_py())
        self.places = np.array(table["places"].combine_chunks().flatten()).reshape(self.vectors.shape)
        self.ordered = np.take_along_axis(self.unit, self.places, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows whose inner product with ``anchor`` can be ``least`` or more; None stands for all."""
        length = float(np.linalg.norm(anchor))
        if least <= 0 or not length:
            return None if least <= 0 else np.zeros(0, np.int64)
        cosine = least / (length * self.longest) if self.longest else math.inf
        if cosine > 1 + SLACK:
            return np.zeros(0, np.int64)
        reach = math.acos(min(1.0, cosine)) + math.sqrt(SLACK)
        focus = np.argsort(-np.abs(anchor[: self.vectors.shape[1]]), kind="stable")[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angles + reach, math.pi)) - SLACK, np.cos(np.maximum(angles - reach, 0)) + SLACK
        bounds = [np.searchsorted(self.ordered[:, f], (a, b)) for f, a, b in zip(focus, low, high)]
        shortest = int(np.argmin([b - a for a, b in bounds]))
        rows = self.places[slice(*bounds[shortest]), focus[shortest]]
        for f, a, b in zip(focus, low, high):
            rows = rows[(self.unit[rows, f] >= a) & (self.unit[rows, f] <= b)]
        return rows


def _best(buckets: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For every anchor and aim, the best rows of each bucket (``FOUND``).

    ``anchors`` holds id, label, vector and ``aims``: structs of least and
    most, between which a hundred times the score must lie.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column("rows"), batch.column("anchors")):
                bucket, table = Bucket(block), _opened(asked)
                vectors = _matrix(table["vector"], bucket.vectors.shape[1])
                found = []
                for anchor_id, label, vector, aims in zip(table["id"].to_pylist(), table["label"].to_pylist(), vectors, table["aims"].to_pylist()):
                    found += _matches(bucket, anchor_id, label, vector, aims, same_label, count)
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(
                    zip(*found) if found else ([],) * 4, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["anchor_id", "aim", "item_id", "score"])

    blocks = checkpointed(_packed(anchors, ANCHOR_ROWS).withColumnRenamed("rows", "anchors"), "anchor-blocks")
    return buckets.crossJoin(blocks).mapInArrow(search, FOUND)


def _matches(bucket: Bucket, anchor_id: int, label: str, vector: np.ndarray, aims: list[dict], same_label: bool, count: int) -> list[tuple]:
    rows = bucket.candidates(vector, min(aim["least"] for aim in aims) / 100)
    if rows is None:
        rows = np.arange(len(bucket.ids))
    rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != anchor_id)]
    scores = bucket.vectors[rows] @ vector[: bucket.vectors.shape[1]]
    found = []
    for number, aim in enumerate(aims):
        within = np.flatnonzero((100 * scores >= aim["least"]) & (100 * scores <= aim["most"]))
        first = within[np.lexsort((bucket.ids[rows[within]], -scores[within]))[:count]]
        found += [(anchor_id, number, int(bucket.ids[rows[i]]), float(scores[i])) for i in first]
    return found


def largest_products(buckets: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows of every anchor and aim over all buckets, with ``rank`` from 1; ties by smaller id."""
    by_score = Window.partitionBy("anchor_id", "aim").orderBy(F.desc("score"), "item_id")
    longest = checkpointed(buckets.limit(1), "longest-vectors")
    seen = _best(longest, anchors, same_label, count).groupBy("anchor_id", "aim").agg(F.count("*").alias("seen"), F.min("score").alias("worst"))
    reached = seen.filter(F.col("seen") == count).groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("aim", F.col("worst") * 100))).alias("reached"))
    raised = F.transform("aims", lambda aim, number: F.struct(
        F.greatest(aim["least"], F.try_element_at("reached", number)).alias("least"), aim["most"].alias("most")))
    aimed = anchors.join(reached, F.col("id") == F.col("anchor_id"), "left").select("id", "label", "vector", raised.alias("aims"))
    return _best(buckets, aimed, same_label, count).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= count)


def _aims(*bounds: tuple[Column, Column]) -> Column:
    return F.array(*[F.struct(least.cast("double").alias("least"), most.cast("double").alias("most")) for least, most in bounds])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``rows`` has id, label and vector, as given by ``usable``; ``is_anchor``
    is a condition on them. An anchor's positives are the rows of its label
    with the largest inner products. Their negatives are the best rows of
    other labels whose score lies between the two percentages of the
    positive's. Ties go to the smaller id. Rows that repeat an anchor's id
    are not compared with it; an anchor without positives or negatives in
    range has no rows. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    rows = checkpointed(rows, "usable-vectors")
    buckets = index_by_length(rows)
    anchors = rows.filter(is_anchor).dropDuplicates(["id"])
    anywhere = _aims((F.lit(-math.inf), F.lit(math.inf)))
    near = checkpointed(largest_products(buckets, anchors.withColumn("aims", anywhere), True, positives), "positives")
    aims = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", F.col("item_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives"))
    between = F.transform("positives", lambda p: F.struct((p["positive_score"] * percent[0]).alias("least"), (p["positive_score"] * percent[1]).alias("most")))
    aimed = anchors.join(aims, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", between.alias("aims"))
    found = largest_products(buckets, aimed, False, negatives)
    return found.join(near.select("anchor_id", (F.col("rank") - 1).alias("aim"), F.col("item_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "aim"]).select(
        "anchor_id", "positive_id", "rank", F.col("item_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
