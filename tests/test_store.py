import datetime as dt
import os

from oracle import spark_rows
from pyspark.sql.types import StructType

from blotter.operators.upserts import replace_by_key, upsert_latest
from blotter.operators.versions import newest_first
from blotter.sources.store import KeyedTable

SCHEMA = "id long, ts timestamp_ntz, v string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(spark, path, newest=True, compact_every=2):
    order = (lambda: [newest_first("ts")]) if newest else None
    return KeyedTable(spark, path, StructType.fromDDL(SCHEMA), ["id"], order=order, compact_every=compact_every)


def test_newest_version_wins_across_deltas_and_compaction(spark, scratch):
    t = _table(spark, f"{scratch}/t")
    d = dt.datetime
    t.commit(_rows(spark, [(1, d(2020, 1, 2), "b"), (2, d(2020, 1, 1), "x")]), ["a"])
    t.commit(_rows(spark, [(1, d(2020, 1, 1), "a-late"), (3, d(2020, 1, 5), "y")]), ["b"])  # compacts here
    t.commit(_rows(spark, [(2, d(2020, 1, 3), "x2"), (2, d(2020, 1, 2), "x1")]), ["c"])
    assert sorted(spark_rows(t.read())) == [(1, d(2020, 1, 2), "b"), (2, d(2020, 1, 3), "x2"), (3, d(2020, 1, 5), "y")]
    assert t.applied_tags() == {"a", "b", "c"}
    assert any(n.startswith("c") for n in os.listdir(f"{scratch}/t"))


def test_latest_commit_wins_without_an_order(spark, scratch):
    t = _table(spark, f"{scratch}/t", newest=False, compact_every=3)
    d = dt.datetime(2020, 1, 1)
    for i in range(5):
        t.commit(_rows(spark, [(1, d, f"v{i}"), (i + 10, d, "k")]), [f"batch-{i}"])
    got = dict((r[0], r[2]) for r in spark_rows(t.read()))
    assert got == {1: "v4", 10: "k", 11: "k", 12: "k", 13: "k", 14: "k"}


def test_unrecorded_delta_is_invisible_and_rewritten(spark, scratch):
    path = f"{scratch}/t"
    t = _table(spark, path, compact_every=10)
    d = dt.datetime(2020, 1, 1)
    t.commit(_rows(spark, [(1, d, "kept")]), ["one"])
    # A stop after writing the next delta's files but before recording it.
    _rows(spark, [(1, dt.datetime(2021, 1, 1), "lost")]).write.parquet(f"{path}/c{2:012d}")
    assert spark_rows(t.read()) == [(1, d, "kept")]
    t.commit(_rows(spark, [(2, d, "next")]), ["two"])
    assert sorted(spark_rows(t.read())) == [(1, d, "kept"), (2, d, "next")]


def test_batch_merge_operators(spark):
    d = dt.datetime
    stored = _rows(spark, [(1, d(2020, 1, 2), "new"), (2, d(2020, 1, 1), "x")])
    batch = _rows(spark, [(1, d(2020, 1, 1), "old"), (3, d(2020, 1, 1), "y")])
    assert sorted(spark_rows(upsert_latest(stored, batch, "id", "ts"))) == \
        [(1, d(2020, 1, 2), "new"), (2, d(2020, 1, 1), "x"), (3, d(2020, 1, 1), "y")]
    assert sorted(spark_rows(replace_by_key(stored, batch, ["id"]))) == \
        [(1, d(2020, 1, 1), "old"), (2, d(2020, 1, 1), "x"), (3, d(2020, 1, 1), "y")]
