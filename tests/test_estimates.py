import math

import pytest
from oracle import duck_rows, spark_rows

from blotter.plans import estimates as e
from blotter.plans import offences as o
from blotter.plans.sqltext import CURRENT_OFFENCES, classify

NORMALIZED = o._normalized_sql("description")


def _within(estimate, exact, rel=0.05):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_distinct_descriptions_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(duck_rows(base, f"""SELECT area_name, COUNT(DISTINCT {NORMALIZED}) FROM offence_reports
        WHERE description IS NOT NULL GROUP BY 1"""))
    got = dict(spark_rows(e.approx_distinct_descriptions(spark, base)))
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact), (got, exact)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_distinct_blocks_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {w: (n, d) for w, n, d in duck_rows(base, """SELECT ward, COUNT(*), COUNT(DISTINCT block)
        FROM shift_incidents WHERE ward IS NOT NULL GROUP BY 1""")}
    got = {w: (n, d) for w, n, d in spark_rows(e.approx_distinct_blocks_per_ward(spark, base))}
    assert got.keys() == exact.keys()
    for w, (n, d) in exact.items():
        assert got[w][0] == n and _within(got[w][1], d)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_age_quartiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck_rows(base, f"""SELECT {classify('description')}, victim_age FROM {CURRENT_OFFENCES}
        WHERE description IS NOT NULL AND victim_age > 0""")
    ages = {}
    for cat, age in rows:
        ages.setdefault(cat, []).append(age)
    got = {r[0]: r[1:] for r in spark_rows(e.approx_victim_age_quantiles(spark, base))}
    assert got.keys() == ages.keys()
    for cat, values in ages.items():
        values.sort()
        n = len(values)
        reports, p25, p50, p75 = got[cat]
        assert reports == n and p25 <= p50 <= p75
        for q, value in ((25, p25), (50, p50), (75, p75)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            slack = 0 if n < 100 else 0.01 * n
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (cat, q, value)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_top_descriptions_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(duck_rows(base, f"""SELECT {NORMALIZED}, COUNT(*) FROM offence_reports
        WHERE description IS NOT NULL GROUP BY 1"""))
    n = sum(exact.values())
    got = dict(spark_rows(e.approx_top_descriptions(spark, base)))
    assert 0 < len(got) <= 20
    for text, est in got.items():
        assert est >= 0.01 * n and abs(est - exact[text]) <= 0.005 * n
    for text, count in exact.items():
        if count > 0.05 * n:
            assert text in got


def test_sampled_shares_within_sampling_error(spark, sf001):
    exact = dict(duck_rows(sf001, f"""SELECT {classify('description')}, COUNT(*) FROM {CURRENT_OFFENCES}
        WHERE description IS NOT NULL GROUP BY 1"""))
    total = sum(exact.values())
    rows = spark_rows(e.sampled_category_shares(spark, sf001, seed=11))
    m = sum(r[1] for r in rows)
    assert m > 0 and abs(sum(r[2] for r in rows) - 1) < 1e-9
    got = {r[0]: r[2] for r in rows}
    for cat, count in exact.items():
        p = count / total
        if cat in got:
            assert abs(got[cat] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m
        else:
            assert p <= 10 / m


def test_sample_keeps_about_one_percent(spark, sf001):
    rows = spark_rows(e.sampled_category_shares(spark, sf001, seed=3))
    m = sum(r[1] for r in rows)
    n = duck_rows(sf001, f"SELECT COUNT(*) FROM {CURRENT_OFFENCES} WHERE description IS NOT NULL")[0][0]
    assert abs(m - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)



def test_approx_distinct_counts_empty_text_and_small_sets_exactly(spark):
    from pyspark.sql import functions as F

    from blotter.operators.sketches import approx_distinct

    # Made-up groups: one with an empty text and a NULL, one with 99 values, one with only NULL.
    rows = [("a", ""), ("a", "x"), ("a", None), ("a", "x")] + [("b", f"v{i}") for i in range(99)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(approx_distinct(F.col("v")).alias("n")).collect()}
    assert got == {"a": 2, "b": 99, "c": 0}


def test_frequent_items_finds_keys_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from blotter.operators.sketches import frequent_items

    # 8 contiguous partitions of 1,000 ids. "spread" is 2% of every partition (2% overall); "local" is 6% of
    # the first partition only (0.75% overall, so it is proposed there but must not be returned); the rest
    # are unique.
    df = spark.range(0, 8000, 1, 8).withColumn(
        "item", F.when(F.col("id") % 50 == 0, F.lit("spread"))
                 .when(F.col("id") < 60, F.lit("local"))
                 .otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))))
    assert df.rdd.getNumPartitions() == 8
    got = dict((r[0], r[1]) for r in frequent_items(df, "item", 0.01, 20).collect())
    assert got == {"spread": 160}
