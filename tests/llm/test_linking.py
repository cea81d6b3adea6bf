"""Linking items of an inverted index; the indexes are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from blotter.llm import linking


@pytest.fixture()
def stored(monkeypatch):
    """Name, rows and input files of every table that linking stores."""
    seen, store = [], linking.checkpointed

    def noted(df, name):
        files = df.inputFiles()
        out = store(df, name)
        seen.append((name, out.count(), files))
        return out

    monkeypatch.setattr(linking, "checkpointed", noted)
    return seen


def check_components(spark, lists, kind):
    """Items are alike if they share a list and ``kind`` gives them the same value."""
    entries = linking.checkpointed(spark.createDataFrame([(t, i, 0) for t, items in enumerate(lists) for i in items], "token long, item long, place int"), "index")
    same = F.udf(lambda a, b: kind(a) == kind(b), "boolean")
    roots = linking.link(entries, lambda x, y: F.lit(True), lambda pairs: pairs.filter(same("a", "b")), F.col("place"))
    want = {}
    for a, b in sorted((a, b) for items in lists for a in items for b in items if a < b and kind(a) == kind(b)):
        old, new = want.setdefault(b, b), want.setdefault(a, a)
        want = {item: min(old, new) if root in (old, new) else root for item, root in want.items()}
    assert want and {r["node"]: r["root"] for r in roots.collect()} == want


def test_short_lists_are_done_with_at_once(spark, stored):
    check_components(spark, [range(n, n + 2 + n % 3) for n in range(0, 200, 2)], lambda item: item // 2 % 5)
    assert not sum(rows for name, rows, _ in stored if name == "open-entries")


def test_items_still_apart_are_looked_up_once_a_round(spark, stored):
    check_components(spark, [range(60), range(30, 90)], lambda item: item % 45)
    assert {name for name, _, files in stored if any("/open-lists/" in file for file in files)} == {"open-entries"}
