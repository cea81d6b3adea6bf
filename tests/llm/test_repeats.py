"""Repeated stretches of words against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from blotter.llm import repeats
from blotter.llm.words import mix


def all_runs(words):
    """Every run, by comparing the words with themselves at every lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - at >= max(24, 3 * lag):
                found.setdefault((at, end + lag), lag)
            at = end + 1
    return sorted(((first, last - first, lag) for (first, last), lag in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw):
    """Stretches over few different words, each repeated some times, with others between them."""
    words = []
    for _ in range(draw.randint(1, 5)):
        letters = draw.choice([1, 2, 3, 9])
        base = [draw.randrange(letters) for _ in range(draw.randint(1, draw.choice([14, 60])))]
        words += (base * draw.randint(1, 12))[: draw.randint(1, 200)]
        words += [draw.randrange(100) for _ in range(draw.choice([0, 0, 5]))]
    return words


def test_runs_match_brute_force():
    draw = random.Random(4)
    for _ in range(600):
        words = repetitive(draw)
        hashes = mix(np.array(words, np.uint64))
        got = [(low + start, length, period) for low, high in repeats.frequent_segments(hashes, np.zeros(len(words), np.int64))
               for start, length, period in repeats.find_runs(hashes[low: high])]
        assert sorted(got, key=lambda r: (r[0], r[2])) == all_runs(words)


@pytest.mark.parametrize("words", [np.zeros(200_000), np.random.default_rng(1).integers(0, 2, 200_000), np.tile(np.arange(50_000), 4)])
def test_long_texts_are_not_compared_at_every_lag(words):
    assert len(repeats.find_runs(mix(words.astype(np.uint64)))) < 20


def test_collapsed_texts_and_lists_of_runs(spark):
    draw = random.Random(9)
    texts = [None, "", " \n\t", "one", "Aa aA " * 40, "aa " * 23, "aa\t" * 24, "x " * 50_000] + [
        draw.choice([" ", "\n", "  "]).join(f"w{w}é" for w in repetitive(draw)) for _ in range(60)]
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)] * 2, "doc_id long, text string, runs long")
    got = repeats.collapse_repeats(docs).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words) if len(words) < 20_000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_documents(spark):
    assert repeats.collapse_repeats(spark.createDataFrame([], "text string")).count() == 0
