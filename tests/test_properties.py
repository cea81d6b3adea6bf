from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import spark_rows

from blotter.operators.aggregates import count_by
from blotter.operators.ranking import sort_by_measure, top_k
from blotter.plans import incidents, offences, rates, shifts

labels = st.lists(st.sampled_from(["a", "b", "B", " a", "", "é", "zz"]), min_size=0, max_size=40)


@settings(max_examples=8, deadline=None)
@given(labels, st.integers(min_value=1, max_value=6))
def test_counts_sum_to_rows_and_top_k_is_a_prefix(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "label string")
    counts = count_by(df, "label", "n")
    assert sum(r[1] for r in spark_rows(counts)) == len(values)
    full = spark_rows(sort_by_measure(counts, "n", "label"))
    assert spark_rows(top_k(counts, "n", "label", k)) == full[:k]
    assert full == sorted(full, key=lambda r: (-r[1], r[0].encode("utf-8")))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_single_partition_exchange_before_the_first_aggregate(spark, sf001):
    for job in (rates.yearly_mean_rate, offences.top_offence_categories, incidents.top_cities,
                shifts.top_day_periods):
        lines = _plan(job(spark, sf001)).splitlines()
        # The physical plan prints the scan last; walk upwards from the scan to the first aggregate.
        below_first_aggregate = []
        for line in reversed(lines):
            if "HashAggregate" in line or "SortAggregate" in line:
                break
            below_first_aggregate.append(line)
        assert not any("SinglePartition" in line for line in below_first_aggregate), job.__name__
