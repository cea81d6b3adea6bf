"""Run one job from the command line or under spark-submit.

    python -m blotter rates.yearly_mean_rate /data/feeds --show 20
    spark-submit --master yarn blotter/__main__.py offences.top_offence_categories /data/feeds \\
        --out /shared/results/top_categories

The job is named ``<module>.<function>`` after ``blotter.plans`` (see the
README's job index). With ``--out`` the result is written as Parquet; else
the first ``--show`` rows are printed. The session comes from the submitted
configuration; ``--master`` starts a local one instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("rates", "offences", "incidents", "shifts", "feeds", "reports", "estimates", "patterns",
                "merges", "streams", "history", "weekly", "near_repeats", "keywords", "combined")


def resolve(name: str):
    """The job function for '<module>.<function>', checked to take (spark, input_dir)."""
    module_name, _, function_name = name.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"unknown job {name!r}: use <module>.<function> with a module from {PLAN_MODULES}")
    module = importlib.import_module(f"blotter.plans.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or not callable(job) or list(inspect.signature(job).parameters)[:2] != ["spark", "base_dir"]:
        raise SystemExit(f"{name!r} is not a job taking (spark, input_dir)")
    return job


def session(master: str | None) -> SparkSession:
    if master:
        from blotter.session import build_session

        return build_session(master)
    return (SparkSession.builder.appName("blotter")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description="Run one incident analytics job.")
    parser.add_argument("job", help="<module>.<function>, e.g. rates.yearly_mean_rate")
    parser.add_argument("input_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="run on a local session with this master instead")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = session(args.master)
    result = job(spark, args.input_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
