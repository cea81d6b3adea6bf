"""Packing documents into token sequences of fixed length with little padding.

Texts are encoded, cut into full sequences and one remainder each. How
remainders are combined is a cutting-stock problem over the histogram of
their lengths, which stays small however many documents there are. It is
solved by column generation: a linear program chooses among patterns of
lengths, and a knapsack search adds the pattern that its prices value most.
Whole multiples of the full patterns are then dealt out to the documents, ranked
within their length class; what rounding leaves over is filled greedily.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from blotter.llm.memory import returns_memory
from blotter.llm.sizes import broadcast_if_small
from blotter.llm.tokens import encoder
from blotter.session import fresh_dir

CLASSES = 256
PIECES = ("piece_id long, doc_id long, start long, length long, doc_tokens long, ids binary, "
          "task int, size_class int, task_rank long")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text (null: empty), append ``end_id`` and cut it into pieces of at most ``length`` ids.

    The pieces are stored once. Besides their ids they carry a length class
    and their rank in it within the task that made them.
    """
    step = -(-length // CLASSES)

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, ranks = TaskContext.get().partitionId(), 0, np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                end = np.uint32(end_id).tobytes()
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        size = min(length, total - start)
                        kind = -(-size // step)
                        rows.append(((task << 36) + made, doc_id, start, size, total, ids[4 * start: 4 * (start + size)],
                                     task, kind, int(ranks[kind])))
                        ranks[kind] += 1
                        made += 1
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                            *[pa.int64()] * 5, pa.binary(), pa.int32(), pa.int32(), pa.int64()))],
                        ["piece_id", "doc_id", "start", "length", "doc_tokens", "ids", "task", "size_class", "task_rank"])

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES)
    path = fresh_dir(docs.sparkSession, "token-pieces")
    pieces.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(PIECES).parquet(path)


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of length classes that fits in one sequence (unbounded knapsack)."""
    size = len(prices)
    value, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        options = prices[:room] + value[room - 1:: -1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], last[room] = options[best], best
        else:
            value[room] = value[room - 1]  # leave one unit empty
    pattern, room = np.zeros(size), size
    while room > 0:
        if last[room] >= 0:
            pattern[last[room]] += 1
        room -= max(last[room], 0) + 1
    return float(value[size]), pattern


def solve_patterns(demand: np.ndarray, gap: float = 1e-3, rounds: int = 1000) -> list[tuple[int, np.ndarray]]:
    """(sequences, pieces per length class) that together hold exactly ``demand`` pieces of every class.

    Column generation stops once the bound given by the last prices shows that
    the program is within ``gap`` of its optimum, or after ``rounds`` patterns.
    """
    size = len(demand)
    basis = np.diag(size // np.arange(1, size + 1)).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    amount = inverse @ demand
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices)
        if value <= 1 + gap:
            break
        direction = inverse @ pattern
        usable = direction > 1e-9
        ratios = np.full(size, np.inf)
        ratios[usable] = amount[usable] / direction[usable]
        leaves = int(np.argmin(ratios))
        amount = np.maximum(amount - ratios[leaves] * direction, 0)
        amount[leaves] = ratios[leaves]
        basis[:, leaves] = pattern
        inverse[leaves] /= direction[leaves]
        others = np.arange(size) != leaves
        inverse[others] -= np.outer(direction[others], inverse[leaves])
    left, chosen, units = demand.astype(np.int64).copy(), [], np.arange(1, size + 1)
    for column in np.argsort(-amount):
        pattern = basis[:, column].astype(np.int64)
        used = pattern > 0
        times = min(int(amount[column] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0 and int(pattern @ units) == size:  # others are filled better from what is left
            chosen.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros(size, np.int64), size
        while room and left[:room].any():
            largest = int(np.flatnonzero(left[:room] > pattern[:room])[-1]) if (left[:room] > pattern[:room]).any() else -1
            if largest < 0:
                break
            fits = min(int(left[largest] - pattern[largest]), room // (largest + 1))
            pattern[largest] += fits
            room -= fits * (largest + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        chosen.append((times, pattern))
        left -= times * pattern
    return chosen


def lay_out(pieces: DataFrame) -> DataFrame:
    """Give every piece its sequence_id and offset there; other columns of ``pieces`` are kept.

    Only counts per length class reach the driver. An empty table stays empty.
    """
    spark = pieces.sparkSession
    path = fresh_dir(spark, "length-classes")
    pieces.groupBy("task", "size_class").agg(F.count("*").alias("pieces")).withColumn(
        "before", F.coalesce(F.sum("pieces").over(
            Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).write.parquet(path)
    ranks = spark.read.parquet(path)
    demand = np.zeros(CLASSES, np.int64)
    for row in ranks.groupBy("size_class").agg(F.sum("pieces").alias("pieces")).collect():  # CLASSES rows at most
        demand[row["size_class"] - 1] = row["pieces"]
    parts, first_sequence, given = [], 0, np.zeros(CLASSES, np.int64)
    for times, pattern in solve_patterns(demand):
        for kind in np.flatnonzero(pattern):
            slots = int(pattern[kind])
            parts.append((int(kind) + 1, int(given[kind]), int(given[kind]) + times * slots, slots, first_sequence))
            given[kind] += times * slots
        first_sequence += times
    plan = spark.createDataFrame(parts, "plan_class int, first_rank long, end_rank long, slots long, first_sequence long")
    ranked = pieces.join(broadcast_if_small(ranks.drop("pieces")), ["task", "size_class"]).withColumn("rank", F.col("task_rank") + F.col("before"))
    placed = ranked.join(F.broadcast(plan), (F.col("size_class") == F.col("plan_class")) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("end_rank")))
    sequence = F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("slots"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop(
        "task", "size_class", "task_rank", "before", "rank", "plan_class", "first_rank", "end_rank", "slots", "first_sequence")
