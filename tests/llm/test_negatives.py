"""Hard negatives against brute force. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import negatives


def brute_force(rows, is_anchor, positives=5, count=3):
    good = {i: (label, v) for i, label, v in rows if i is not None and label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for anchor, (label, vector) in good.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-score(vector, v), i, other == label) for i, (other, v) in good.items() if i != anchor)
        for up, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [s for s in scored if not s[2] and 50 * -up <= 100 * -s[0] <= 95 * -up][:count]
            found |= {(anchor, positive, rank, i, -up, -down) for rank, (down, i, _) in enumerate(hard, 1)}
    return found


def mined(spark, rows, every=5):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    return {tuple(r) for r in negatives.hard_negatives(negatives.usable(table), F.col("id") % every == 0).collect()}


@pytest.mark.parametrize("bucket_rows", [16, 2048])
def test_matches_brute_force(spark, monkeypatch, bucket_rows):
    """Lengths from 0 up, equal vectors, and rows that can't take part."""
    monkeypatch.setattr(negatives, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(2)
    centres = [[draw.gauss(0, 30) for _ in range(12)] for _ in range(4)]
    rows = [(i, draw.randrange(3), [float(round(draw.choice([0, 1, 1, 3]) * (x + draw.gauss(0, 12)))) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(300 + i, (rows[i][1] + 1) % 3, rows[i][2]) for i in range(40)]
    rows += [(900, None, [1.0] * 12), (905, 1, None), (910, 1, [math.nan] * 12), (915, 2, [math.inf] * 12), (None, 1, [1.0] * 12), (920, 0, [None] * 12), (925, 0, [5.0])]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 100
    assert mined(spark, rows) == want


def test_coordinate_ranges_lose_no_row():
    """Every row with a large enough product is proposed, and most others are not when few are wanted."""
    generator = np.random.default_rng(3)
    vectors = negatives._unit(generator.normal(size=(3000, 8))) * generator.uniform(0.95, 1, (3000, 1))
    bucket = object.__new__(negatives.Bucket)
    bucket.vectors, bucket.unit = vectors, negatives._unit(vectors)
    bucket.longest = float(np.linalg.norm(vectors, axis=1).max())
    bucket.places = np.argsort(bucket.unit, axis=0)
    bucket.ordered = np.take_along_axis(bucket.unit, bucket.places, axis=0)
    proposed = 0
    for anchor in generator.normal(size=(50, 8)):
        products = vectors @ anchor
        least = float(np.sort(products)[-5])
        rows = bucket.candidates(anchor, least)
        proposed += len(rows)
        assert set(np.flatnonzero(products >= least)) <= set(rows.tolist())
    assert proposed < 0.6 * 50 * 3000


def test_tables_without_anchors_or_rows(spark):
    assert mined(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == set()
    assert mined(spark, []) == set()
