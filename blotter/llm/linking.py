"""Connecting items that share an index entry and pass an exact test, without forming all pairs of a group.

Items that are alike share entries of an inverted index. A large group of
copies would fill an entry with items that are all alike, so comparing every
two of them is avoided. Entries of a few items are compared in full and done
with. In the others, every item is compared with one other at most in each
round, and most items of an entry with the same one. Some rounds join nearly
all copies. Entries whose items are all joined are done with; in those left,
only items that are still apart are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.memory import returns_memory
from blotter.llm.sizes import broadcast_if_small
from blotter.session import checkpointed

#: Items of lists up to this length are compared pair by pair at once; most lists of a large index are that short.
SHORT_LIST = 4
#: Rounds go on while more than this many pairs per entry row would be left to compare, and each halves them.
PAIRS_PER_ROW = 2
#: Edges of 16 bytes whose components one task finds.
EDGES_PER_TASK = 3_000_000


def shared_entries(entries: DataFrame) -> DataFrame:
    """The rows of an inverted index (token, item, ...) whose token has more than one item; one shuffle.

    Of rows with equal token and item the first in the order of the other columns stays.
    """

    @returns_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, matched = None, False  # the last row so far, and whether the one before has its token
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not len(table):
                continue
            tokens, items = table.column("token").to_numpy(), table.column("item").to_numpy()
            fresh = np.flatnonzero(np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (items[1:] != items[:-1]))))
            tokens = tokens[fresh]
            before = np.concatenate(([matched], tokens[1:] == tokens[:-1]))
            out = table.take(fresh[:-1][before[:-1] | before[1:]])
            yield from out.combine_chunks().to_batches()
            held, matched = table.slice(int(fresh[-1]), 1).combine_chunks().to_batches()[0], bool(before[-1])
        if matched:
            yield held

    return entries.repartition("token").sortWithinPartitions(*entries.columns).mapInArrow(keep, entries.schema)


@returns_memory
def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over all edges of one task."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            root.setdefault(a, a)
            root.setdefault(b, b)
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    nodes = list(root)
    for first in range(0, len(nodes), 100_000):
        part = nodes[first: first + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([find(n) for n in part], pa.int64())], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), a stored table; the root is the smallest node of its component.

    Up to ``EDGES_PER_TASK`` edges are joined by one task. Beyond that it alternates between hanging each node's larger neighbours and its smaller
    ones onto their minimum, which ends after a number of steps that grows
    with the logarithm of the longest path. Every step is a stored table.
    """
    if edges.count() <= EDGES_PER_TASK:
        return edges.coalesce(1).mapInArrow(_joined, "node long, root long")
    current = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "edges")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        current = checkpointed(small.filter("a <> b").distinct(), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def link(entries: DataFrame, allowed: Callable[[str, str], Column], verify: Callable[[DataFrame], DataFrame], distance: Column) -> DataFrame:
    """Components (node, root) of the items (column ``item``) of an inverted index.

    ``entries`` is a stored table of rows (token, item, ...) with distinct
    items per token. ``allowed(x, y)`` is a cheap condition on two rows with
    those aliases; ``verify`` keeps the rows of a table of pairs (a, b) that
    pass the exact test. ``distance`` is 0 or more on a row, and less where its
    item is alike to more of the others. Items without a link are left out.
    """
    others = [c for c in entries.columns if c != "token"]
    lists = entries.groupBy("token").agg(F.count("*").alias("n"))
    short = entries.join(lists.filter(F.col("n") <= SHORT_LIST), "token", "left_semi").withColumn("root", F.col("item"))
    tested = checkpointed(_pairs(short, short, lambda x, y: (F.col(f"{x}.item") < F.col(f"{y}.item")) & allowed(x, y)), "pairs")
    edges = checkpointed(verify(tested), "links")
    rooted, before = checkpointed(entries.join(lists.filter(F.col("n") > SHORT_LIST), "token", "left_semi"), "open-entries"), math.inf
    for turn in count(1):
        roots = checkpointed(components(edges), "components")
        rooted = checkpointed(rooted.join(broadcast_if_small(roots), F.col("item") == F.col("node"), "left")
                              .withColumn("root", F.coalesce("root", "item")).drop("node"), "open-entries")
        sizes = rooted.groupBy("token", "root").count().groupBy("token").agg(
            F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("within"), F.max(F.struct("count", "root"))["root"].alias("main"))
        open_lists = checkpointed(sizes.filter("within < n * n"), "open-lists")
        left, rows = open_lists.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2), F.sum("n")).first()
        if not left:
            return roots
        rooted = checkpointed(rooted.join(open_lists.select("token", "main"), "token"), "open-entries")
        if left <= PAIRS_PER_ROW * rows or 2 * left > before:
            break
        before = left if turn > 1 else math.inf  # the first round has nothing to be measured by
        # The nearest item of each token; from round to round nearness counts less and chance more.
        drawn = F.struct(-F.floor(distance / turn), F.xxhash64("item", F.lit(turn))).alias("drawn")
        hubs = rooted.groupBy("token").agg(F.max(F.struct(drawn, *others, "root")).alias("hub")).select("token", "hub.*")
        pairs = checkpointed(_one_each(rooted, hubs, allowed).join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = tested.unionByName(pairs)
        edges = edges.unionByName(checkpointed(verify(pairs), "links"))
        rooted = rooted.drop("root", "main")
    pairs = _pairs(rooted, rooted.filter("root <> main"), allowed).join(tested, ["a", "b"], "left_anti")
    found = checkpointed(verify(checkpointed(pairs, "pairs")), "links")
    return checkpointed(components(edges.unionByName(found)), "components")


def _met(rows: DataFrame, others: DataFrame, allowed: Callable[[str, str], Column]) -> DataFrame:
    """Rows x and y of one token whose roots differ."""
    return rows.alias("x").join(others.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.root") != F.col("y.root")) & allowed("x", "y"))


def _one_each(rows: DataFrame, hubs: DataFrame, allowed: Callable[[str, str], Column]) -> DataFrame:
    """Distinct pairs (a < b) of each item and the hub with which it shares most tokens, ties by the higher draw."""
    met = _met(rows, hubs, allowed).groupBy("x.item", F.col("y.item").alias("hub")).agg(F.count("*").alias("shared"), F.max("y.drawn").alias("drawn"))
    chosen = met.groupBy("item").agg(F.max(F.struct("shared", "drawn", "hub"))["hub"].alias("hub"))
    return chosen.select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b")).distinct()


def _pairs(rows: DataFrame, others: DataFrame, allowed: Callable[[str, str], Column]) -> DataFrame:
    """Distinct pairs (a < b) of rows of one token whose roots differ."""
    return _met(rows, others, allowed).select(F.least("x.item", "y.item").alias("a"), F.greatest("x.item", "y.item").alias("b")).distinct()
