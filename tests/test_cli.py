import pytest
from oracle import assert_same, spark_rows

from blotter import cli
from blotter.plans import rates


def test_cli_writes_a_job_result(spark, sf001, scratch):
    assert cli.main(["rates.yearly_mean_rate", sf001, "--out", f"{scratch}/out"]) == 0
    assert_same(spark_rows(spark.read.parquet(f"{scratch}/out")), spark_rows(rates.yearly_mean_rate(spark, sf001)))


def test_cli_rejects_unknown_or_helper_functions():
    with pytest.raises(SystemExit):
        cli.resolve("rates.nothing")
    with pytest.raises(SystemExit):
        cli.resolve("rates.parse_rates")
    with pytest.raises(SystemExit):
        cli.resolve("os.system")
