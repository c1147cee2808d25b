"""Run one job from the command line.

    spark-submit --py-files logweave.zip logweave/__main__.py news.daily_page_uv /data/raw report_date=2026-03-29 --out /data/out/uv

The job is ``module.function`` from ``logweave.jobs``; ``key=value`` pairs
become keyword arguments (numbers are parsed, lists are comma-separated
with a ``[]`` suffix on the key, and ``outer.inner=value`` builds a dict,
e.g. ``params.city[]=beijing``).  The result is written as Parquet to
``--out`` (which must not exist) or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _params(pairs: list[str]) -> dict:
    """``key=value`` pairs to keyword arguments; ``a.b=v`` nests, ``k[]=x,y`` makes a list."""
    params: dict = {}
    for pair in pairs:
        key, _, text = pair.partition("=")
        value = [v for v in text.split(",") if v] if key.endswith("[]") else _value(text)
        *outer, last = key.removesuffix("[]").split(".")
        target = params
        for part in outer:
            target = target.setdefault(part, {})
        target[last] = value
    return params


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="logweave", description="Run one logweave job.")
    parser.add_argument("job", help="module.function below logweave.jobs, e.g. text.word_count")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet; for jobs on a message bus, its servers")
    parser.add_argument("params", nargs="*", help="key=value job parameters")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"logweave.jobs.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"logweave {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **_params(args.params))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
