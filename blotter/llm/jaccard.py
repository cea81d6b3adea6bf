"""Groups of documents whose sets of word n-grams are similar, exactly.

Two sets are linked when intersection / union reaches a threshold. Equal sets
are one class; classes are compared through an inverted index that depends on
a set's size. Similar sets agree on their first few n-grams in any common
order, rare ones first:

* a large set lists the first ones singly, and entries shared with other sets
  are scanned;
* a small set lists every pair of them, since similar small sets also share
  two, and far fewer sets share a pair by chance.

The boundary is the size at which the two costs, summed over the histogram of
set sizes, are least. Small sets near the boundary list single n-grams too,
so that sets on both sides of it meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.linking import link, shared_entries
from blotter.llm.memory import returns_memory
from blotter.llm.sizes import broadcast_if_small
from blotter.llm.words import SPACED, mix, ngram_hashes, span_hashes, text_slices, word_spans
from blotter.session import checkpointed

#: N-grams held back because many sets have them: at most this many, each in at least ``COMMON_SETS``
#: sets. This only decides the order, and so the speed.
COMMON_NGRAMS, COMMON_SETS = 1_000_000, 6
#: Cost of scanning a single n-gram's entry, in rows written for a pair.
SCAN_COST = 4.0
#: Sets whose entries a task has written lately, and n-grams that it goes through before it passes their entries on.
REMEMBERED, GATHERED = 100_000, 500_000


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of every text with words."""
    for first, data, offsets in text_slices(column):
        starts, ends, rows = word_spans(data, offsets, SPACED)
        hashes, at = ngram_hashes(span_hashes(data, starts, ends), rows, words)
        owner = rows[at]
        bounds = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else []
        for begin, end in zip(bounds, [*bounds[1:], len(owner)]):
            yield first + int(owner[begin]), np.unique(hashes[begin:end])


def _set_key(ngrams: np.ndarray) -> int:
    """A 64-bit name of the set; equal sets have equal names."""
    return int(mix(np.array([mix(ngrams ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(ngrams))], np.uint64)).view(np.int64)[0])


def _repeated(sets: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of two sets or more, and of how many. Empties ``sets``, since a batch has millions of n-grams."""
    ngrams = np.concatenate(list(sets.values()))
    sets.clear()
    ngrams.sort()
    often, more = np.unique(ngrams[1:][ngrams[1:] == ngrams[:-1]], return_counts=True)
    return often, more + 1


def set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """A row (kind 'set') with the size and name of each document's set, and rows (kind 'common') that
    count n-grams found repeatedly within a batch."""

    @returns_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key, seen = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), {}
            for row, ngrams in _sets(batch.column(1), words):
                size[row], key[row] = len(ngrams), _set_key(ngrams)
                seen[key[row]] = ngrams
            yield pa.RecordBatch.from_arrays(
                [pa.array(["set"] * batch.num_rows, pa.string()), batch.column(0), pa.array(size), pa.array(key, mask=size == 0)], ["kind", "doc_id", "size", "key"])
            if seen:
                ngrams, repeats = _repeated(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["common"] * len(ngrams), pa.string()), pa.nulls(len(ngrams), pa.int64()), pa.array(repeats),
                     pa.array(ngrams.view(np.int64))], ["kind", "doc_id", "size", "key"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        describe, "kind string, doc_id long, size long, key long")


def _prefix(size: np.ndarray | int, percent: int, shared: int) -> np.ndarray | int:
    """How many of its first n-grams a set must list so that similar sets share ``shared`` of them."""
    return size - -(-size * percent // 100) + shared


def choose_boundary(histogram: dict[int, int], percent: int) -> int:
    """The size from which sets list single n-grams, by least total cost."""
    if not histogram:
        return 1
    sizes = np.array(sorted(histogram), np.int64)
    count = np.array([histogram[int(s)] for s in sizes], float)
    pair_rows = _prefix(sizes, percent, 2).astype(float)
    pair_rows = count * pair_rows * (pair_rows - 1) / 2
    single = count * _prefix(sizes, percent, 1)
    best = min(range(len(sizes) + 1), key=lambda k: (
        pair_rows[:k].sum() + SCAN_COST * single[k:].sum()
        + SCAN_COST * (single[:k][sizes[:k] * 100 >= sizes[k] * percent].sum() if k < len(sizes) else 0)))
    return int(sizes[best]) if best < len(sizes) else int(sizes[-1]) + 1


def index_entries(docs: DataFrame, words: int, percent: int, boundary: int, common: np.ndarray) -> DataFrame:
    """The inverted index (token, item, size, bridge, place): ``bridge`` marks small sets' single n-grams,
    ``place`` counts the n-grams of the set that come before."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    @returns_memory
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, done, written = sent.value, set(), 0
        maybe = np.zeros(1 << 24, bool)
        maybe[(often >> np.uint64(40)).astype(np.int64)] = True
        parts: list[tuple[np.ndarray, ...]] = []

        def add(found: np.ndarray, bridge: bool, place: np.ndarray) -> None:
            count = len(found)
            parts.append((found.view(np.int64), np.full(count, key), np.full(count, size, np.int32), np.full(count, bridge), place.astype(np.int32)))

        def gathered() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
            parts.clear()
            return pa.RecordBatch.from_arrays(columns, ["token", "item", "size", "bridge", "place"])

        for batch in batches:
            for _, ngrams in _sets(batch.column(0), words):
                key, size = _set_key(ngrams), len(ngrams)
                if key in done:
                    continue
                if len(done) > REMEMBERED:
                    done.clear()
                done.add(key)
                late = np.flatnonzero(maybe[(ngrams >> np.uint64(40)).astype(np.int64)])
                if len(late):
                    late = late[often[np.minimum(np.searchsorted(often, ngrams[late]), len(often) - 1)] == ngrams[late]]
                    ngrams = np.concatenate((np.delete(ngrams, late), ngrams[late]))
                if size < boundary:
                    first = ngrams[: _prefix(size, percent, 2)]
                    x, y = np.triu_indices(len(first), 1)
                    low, high = np.minimum(first[x], first[y]), np.maximum(first[x], first[y])
                    add(mix(low * np.uint64(3) + high), False, np.zeros(len(x)))
                if size * 100 >= boundary * percent:
                    first = ngrams[: _prefix(size, percent, 1)]
                    add(first, size < boundary, np.arange(len(first)))
                written += len(ngrams)
                if written > GATHERED:
                    written = 0
                    yield gathered()
        if parts:
            yield gathered()

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(entries, "token long, item long, size int, bridge boolean, place int")


def _stored_sets(docs: DataFrame, words: int) -> DataFrame:
    @returns_memory
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(_set_key(ngrams), ngrams.tobytes()) for _, ngrams in _sets(batch.column(0), words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.binary())], ["item", "ngrams"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(sets, "item long, ngrams binary")


def _common(left: pa.Scalar, right: pa.Scalar) -> tuple[int, int]:
    """Sizes of the intersection and the union of two stored sets."""
    both = np.sort(np.concatenate((np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64))))
    common = int((both[1:] == both[:-1]).sum())
    return common, len(both) - common


def _similar(percent: int):
    @returns_memory
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [_common(x, y) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array([100 * common >= percent * union for common, union in sizes], pa.bool_()))

    return check


def _possible(percent: int):
    """Drop pairs whose listed n-grams differ so much that the sets cannot be similar."""

    @returns_memory
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, m, n in zip(batch.column("x"), batch.column("y"), batch.column("m").to_pylist(), batch.column("n").to_pylist()):
                unlisted = max(m, n) - _prefix(max(m, n), percent, 1)
                keep.append(not x.is_valid or not y.is_valid or (_common(x, y)[0] + unlisted) * (100 + percent) >= percent * (m + n))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


@returns_memory
def _packed_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.array(tokens, np.int64).tobytes() if tokens else None for tokens in batch.column("tokens").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("size"), pa.array(packed, pa.binary())], ["item", "size", "listed"])


def similar_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, size of its n-gram set, and component_id: the smallest doc_id reachable over links.

    ``docs`` has doc_id and text. Words are separated by ASCII white space and
    compared after lower-casing A-Z; a text with fewer than ``words`` words is
    one n-gram. Texts without words (null, empty) are linked with nothing.
    Repeated rows are all returned. A row without an id gets the smallest id
    of its component, null if there is none.
    """
    docs = docs.select("doc_id", "text")
    described = checkpointed(set_sizes(docs, words), "set-sizes")
    sets = described.filter("kind = 'set'").drop("kind")
    classes = checkpointed(sets.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("least"), F.first("size").alias("size")), "set-classes")
    histogram = {row["step"]: row["n"] for row in classes.groupBy(F.least("size", F.lit(1000)).alias("step")).agg(F.count("*").alias("n")).collect()}
    often = described.filter("kind = 'common'").groupBy("key").agg(F.sum("size").alias("sets")).filter(F.col("sets") >= COMMON_SETS)
    common = often.orderBy(F.desc("sets"), "key").limit(COMMON_NGRAMS).select("key").toArrow().column(0).to_numpy().view(np.uint64)
    boundary = choose_boundary(histogram, percent)
    index = index_entries(docs, words, percent, boundary, np.sort(common))
    entries = checkpointed(shared_entries(index), "shared-ngrams")
    single = F.when((F.col("size") >= boundary) | F.col("bridge"), F.col("token"))
    listed = checkpointed(entries.groupBy("item").agg(F.first("size").alias("size"), F.collect_list(single).alias("tokens")).mapInArrow(
        _packed_tokens, "item long, size int, listed binary"), "listed-ngrams")

    def sides(pairs: DataFrame, stored: DataFrame, *columns: tuple[str, str, str]) -> DataFrame:
        for side, number in (("a", 1), ("b", 2)):
            pairs = pairs.join(stored.select(F.col("item").alias(side), *[F.col(c[0]).alias(c[number]) for c in columns]), side)
        return pairs

    def verify(pairs: DataFrame) -> DataFrame:
        """First by the listed n-grams alone, then by the whole sets of the pairs left."""
        left = checkpointed(sides(pairs, listed, ("listed", "x", "y"), ("size", "m", "n")).mapInArrow(_possible(percent), "a long, b long"), "possible-pairs")
        keys = left.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        ids = checkpointed(keys.join(classes, "key").select(F.col("least").alias("doc_id")).distinct(), "compared-documents")
        wanted = docs.alias("d").join(broadcast_if_small(ids).alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi")
        stored = checkpointed(_stored_sets(wanted, words).dropDuplicates(["item"]), "ngram-sets")
        return sides(left, stored, ("ngrams", "x", "y")).mapInArrow(_similar(percent), "a long, b long")

    def allowed(x: str, y: str) -> Column:
        """By size, and by what can follow if this is the first n-gram in common."""
        small, large = F.least(f"{x}.size", f"{y}.size"), F.greatest(f"{x}.size", f"{y}.size")
        most = F.least(F.col(f"{x}.size") - F.col(f"{x}.place"), F.col(f"{y}.size") - F.col(f"{y}.place"))
        return (small * 100 >= large * percent) & ~(F.col(f"{x}.bridge") & F.col(f"{y}.bridge")) & (most * (100 + percent) >= (small + large) * percent)

    roots = link(entries, allowed, verify, F.col("place"))
    rooted = classes.join(roots, classes["key"] == roots["node"], "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
