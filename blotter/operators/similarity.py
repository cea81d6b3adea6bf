"""Near-duplicate texts by character-trigram Jaccard similarity, exactly.

Texts are compared as sets of character trigrams. Long texts share half of
their trigrams by chance, so an index or hash buckets would propose a large
part of all pairs, and storing those takes far more room than the texts. Texts
are dealt into blocks of similar set sizes instead, and a task compares two
blocks at a time: only pairs that reach the threshold leave it. Blocks whose
sizes rule the threshold out never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed

#: Texts and characters of a block, about; a task holds two blocks.
BLOCK_TEXTS, BLOCK_CHARS = 4000, 16_000_000
#: Texts of one block that are compared with another block in one go, and trigrams looked at in one go.
ROWS, GRAMS = 1000, 1024
#: A trigram shared by more than one in this many pairs of texts is counted by a matrix product, a rarer one pair by pair.
RARE = 200
#: Pairs counted one by one in one go.
PAIRS = 2_000_000


def trigrams(text: str) -> np.ndarray:
    """The sorted distinct trigrams of a text, each as an exact 63-bit code of three code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.sort((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])
    return codes[np.append(True, codes[1:] != codes[:-1])[: len(codes)]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(trigrams(text)) for text in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["t", "n"])


def _by_gram(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All trigrams of the sets in order, and the set that each comes from."""
    grams = np.concatenate(sets)
    order = np.argsort(grams)
    return grams[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]


def common_trigrams(left: list[np.ndarray], right: tuple[np.ndarray, np.ndarray], width: int) -> np.ndarray:
    """How many trigrams each set of ``left`` shares with each of the ``width`` sets given by ``right``, in order of trigrams."""
    shared = np.zeros((len(left), width), np.float32)  # exact up to 2**24
    (x, x_rows), (y, y_rows) = _by_gram(left), right
    grams = np.intersect1d(x, y)
    x_from, x_to = np.searchsorted(x, grams, "left"), np.searchsorted(x, grams, "right")
    y_from, y_to = np.searchsorted(y, grams, "left"), np.searchsorted(y, grams, "right")
    pairs = (x_to - x_from) * (y_to - y_from)

    def rows(grams: np.ndarray, first: np.ndarray, last: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each gram's occurrences in ``grams``, and the sets they come from."""
        count = (last - first)[grams]
        which = np.repeat(np.arange(len(grams)), count)
        return which, owners[np.arange(len(which)) + (first[grams] - np.cumsum(count) + count)[which]]

    dense = pairs * RARE > shared.size
    often = np.flatnonzero(dense)
    for start in range(0, len(often), GRAMS):
        part = often[start: start + GRAMS]
        a, b = np.zeros((len(left), len(part)), np.float32), np.zeros((len(part), width), np.float32)
        which, owner = rows(part, x_from, x_to, x_rows)
        a[owner, which] = 1
        which, owner = rows(part, y_from, y_to, y_rows)
        b[which, owner] = 1
        shared += a @ b
    rare = np.flatnonzero(~dense)
    turns = np.cumsum(pairs[rare]) // PAIRS
    for part in np.split(rare, np.flatnonzero(np.diff(turns)) + 1):
        which, owner = rows(part, x_from, x_to, x_rows)
        partner, other = rows(part[which], y_from, y_to, y_rows)
        np.add.at(shared.reshape(-1), owner[partner] * width + other, np.float32(1))
    return shared


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Similar pairs between the texts of a group's two blocks, or within its only one."""
        group = group.sort_by("block")
        blocks, texts = group.column("block").to_numpy(), group.column("t").to_pylist()
        sets = [trigrams(text) for text in texts]
        sizes = np.array([len(s) for s in sets])
        alone = group.column("x")[0] == group.column("y")[0]
        middle = 0 if alone else int(np.searchsorted(blocks, blocks[-1]))
        right = _by_gram(sets[middle:])
        found: list[tuple[str, str, float]] = []
        for first in range(0, middle or len(texts), ROWS):
            left = slice(first, min(first + ROWS, middle or len(texts)))
            shared = common_trigrams(sets[left], right, len(texts) - middle)
            similarity = shared / (sizes[left, None] + sizes[None, middle:] - shared.astype(np.float64))
            for i, j in np.argwhere(similarity >= threshold).tolist():
                if first + i < middle + j:
                    a, b = sorted((texts[first + i], texts[middle + j]))
                    found.append((a, b, float(similarity[i, j])))
        a, b, similarity = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "similarity": pa.array(similarity, pa.float64())})

    return compare


def similar_pairs(texts: DataFrame, text: str, threshold: float = 0.6) -> DataFrame:
    """All pairs (a, b), a < b, of distinct texts with trigram Jaccard >= threshold, which is above 0.

    ``texts`` holds one row per distinct text; texts under three characters
    have no trigrams and are in no pair. Steps:

    1. texts are stored in blocks, in the order of their set sizes;
    2. every two blocks whose sizes allow a similar pair, and every block by
       itself, form a group; a text goes to each group of its block;
    3. a group is compared in one task, which returns its similar pairs.
    """
    sized = checkpointed(texts.select(F.col(text).alias("t")).filter(F.char_length("t") >= 3).mapInArrow(_counted, "t string, n long"), "sized-texts")
    count, chars = sized.agg(F.count("*"), F.coalesce(F.sum(F.char_length("t")), F.lit(0))).first()
    number = max(1, math.ceil(count / BLOCK_TEXTS), math.ceil(chars / BLOCK_CHARS))
    blocks = checkpointed(sized.repartitionByRange(number, "n", "t").withColumn("block", F.spark_partition_id()), "text-blocks")
    bounds = checkpointed(blocks.groupBy("block").agg(F.min("n").alias("least"), F.max("n").alias("most")), "block-sizes")
    # Jaccard >= threshold needs min(|X|,|Y|) >= threshold * max(|X|,|Y|).
    meeting = bounds.alias("p").join(bounds.alias("q"), (F.col("p.block") <= F.col("q.block")) & (F.col("p.most") >= F.col("q.least") * threshold)) \
        .select(F.col("p.block").alias("x"), F.col("q.block").alias("y"))
    groups = meeting.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return blocks.join(F.broadcast(groups), "block").select("x", "y", "block", "t").groupBy("x", "y") \
        .applyInArrow(_compare(threshold), "a string, b string, similarity double")
