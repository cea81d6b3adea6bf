"""Scoring texts for toxicity with a lexicon learned from labelled documents.

Words and word beginnings that labelled toxic documents use far more often
than others form the lexicon. Its terms are found with one misspelled letter
too. What surrounds a term decides how much it counts: terms between
quotation marks or after reporting words count little, terms close to others
count more. A logistic regression turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.automaton import LexiconAutomaton
from blotter.llm.memory import returns_memory
from blotter.llm.sealing import seal, unseal
from blotter.llm.sizes import broadcast_if_small
from blotter.session import checkpointed

TOKENS = re.compile(r"[^\W\d_]+|[\"“”«»„]")
QUOTES = frozenset("\"“”«»„")
#: Words that introduce what somebody else said.
REPORTING = frozenset("said says quote quoted quotes wrote called term word phrase".split())
WINDOW = 6
STEM_LETTERS = range(4, 8)
REMEMBERED = 500_000
FEATURES = ("weight", "nearby", "terms", "density")


class Model(NamedTuple):
    terms: list[str]
    weights: list[float]
    centre: np.ndarray
    spread: np.ndarray
    factors: np.ndarray  # one per feature, then the constant


def term_counts(labelled: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of either label with each word and word beginning."""

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(set(TOKENS.findall((text or "").lower())))
            words = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.string()), "toxic": pa.array([toxic[w] for w in words], pa.int64()),
                "clean": pa.array([clean[w] for w in words], pa.int64())})

    words = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).mapInArrow(count, "word string, toxic long, clean long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LETTERS]
    return words.select(F.explode(F.array("word", *stems)).alias("term"), "toxic", "clean").filter("term IS NOT NULL").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_terms(labelled: DataFrame) -> tuple[list[str], list[float]]:
    """The lexicon: terms at least ten times as frequent in toxic documents.

    Each occurs in a fixed share of the toxic documents, so their number does
    not grow with the input. Terms with a listed beginning are left out.
    """
    sizes = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    toxic, clean = sizes[0] + 1.0, sizes[1] + 1.0
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    rows = term_counts(labelled).withColumn("weight", weight).filter((F.col("toxic") >= max(3, int(0.004 * toxic))) & (F.col("weight") > 2.3) & (
        F.col("toxic") > 4 * F.col("clean"))).collect()
    kept: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["term"].rstrip("*")), not r["term"].endswith("*"), r["term"])):
        if not any(row["term"].rstrip("*")[:n] + "*" in kept for n in STEM_LETTERS):
            kept[row["term"]] = row["weight"]
    return list(kept), list(kept.values())


class Scanner:
    """Features of texts; remembers which words matched."""

    def __init__(self, terms: list[str], weights: list[float]):
        self.automaton, self.weights = LexiconAutomaton(terms), weights
        self.known: dict[str, tuple[int, int] | None] = {}

    def features(self, text: str) -> tuple[float, ...]:
        tokens = TOKENS.findall(text.lower())
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(tokens).difference(self.known):
            self.known[word] = self.automaton.match(word)
        hits = [(at, *found) for at, found in enumerate(map(self.known.__getitem__, tokens)) if found]
        total = nearby = 0.0
        for number, (at, errors, term) in enumerate(hits):
            counts = self._context(tokens, at) * (0.5 if errors else 1.0)
            total += self.weights[term] * counts
            if number and at - hits[number - 1][0] <= 10 * WINDOW:
                nearby += counts
        return (np.log1p(total), np.log1p(nearby), np.log1p(len({term for _, _, term in hits})), np.log1p(100 * total / (len(tokens) + 20)))

    @staticmethod
    def _context(tokens: list[str], at: int) -> float:
        """How much a term counts by the words around it: less if it is quoted or reported."""
        before, after = tokens[max(0, at - WINDOW): at], tokens[at + 1: at + 1 + WINDOW]
        quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
        return (0.25 if quoted else 1.0) * (0.5 if not REPORTING.isdisjoint(before[-3:]) else 1.0)


def sample(rows: DataFrame, count: int) -> DataFrame:
    """About ``count`` of the rows, chosen by a hash of all their columns, so that every run draws the same ones."""
    share = min(1.0, count / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(labelled: DataFrame, sample_rows: int = 20_000) -> Model:
    """Learn the lexicon from all rows (text, toxic 0/1) and the regression from about ``sample_rows`` of them.

    With a ``doc_id`` column, copies of a text are drawn independently.
    """
    terms, weights = learn_terms(labelled)
    sent = labelled.sparkSession.sparkContext.broadcast((terms, weights))

    @returns_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*sent.value)
        for batch in batches:
            rows = [scanner.features(text or "") for text in batch.column(0).to_pylist()]
            values = np.array(rows, float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(pa.array(v) for v in values.T), batch.column(1).cast(pa.float64())], [*FEATURES, "toxic"])

    table = sample(labelled, sample_rows).select(F.col("text").cast("string"), F.col("toxic").cast("double")).mapInArrow(
        measure, ", ".join(f"{name} double" for name in (*FEATURES, "toxic"))).toPandas().to_numpy()
    return Model(terms, weights, *_regression(table[:, :-1], table[:, -1]))


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps; without both labels the score is constant."""
    centre, spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    factors = np.zeros(len(FEATURES) + 1)
    if len(set(y.tolist())) < 2:
        factors[-1] = -4.0 if not y.any() else 4.0
        return centre, spread, factors
    z = np.column_stack(((x - centre) / spread, np.ones(len(x))))
    ridge = np.diag([penalty] * len(FEATURES) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ factors, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + ridge, z.T @ (y - p) - ridge @ factors)
        factors += step
        if abs(step).max() < 1e-6:
            break
    return centre, spread, factors


def score(docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document; null texts are scored as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    sealed = seal(docs, text_col)
    kept = ["text", "other"] if keep_text else ["other"]

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        scanner = Scanner(model.terms, model.weights)
        for batch in batches:
            x = np.array([scanner.features(text or "") for text in batch.column(0).to_pylist()], float).reshape(-1, len(FEATURES))
            odds = ((x - model.centre) / model.spread) @ model.factors[:-1] + model.factors[-1]
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(scores)], [*kept, "toxicity"])

    scored = sealed.mapInArrow(run, sealed.select(kept).withColumn("toxicity", F.lit(0.0)).schema)
    return unseal(scored, [c for c in docs.columns if keep_text or c != text_col], text_col, toxicity=F.col("toxicity"))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Id, text and label of the labelled documents; of several labels for one id the highest counts."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = broadcast_if_small(checkpointed(known, "labels"))
    return docs.join(known, docs["doc_id"] == known["labelled_id"]).select(docs["doc_id"], docs["text"], known["toxic"])
