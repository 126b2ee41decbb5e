"""Run one job over a folder of tables and write its result.

    spark-submit marketlens/run.py prices.rolling_volatility /lake/tables /lake/results/rv
    python -m marketlens.run regimes.market_regimes /lake/tables /lake/results/regimes --format csv

The job is named as ``<module>.<function>`` of ``marketlens.plans``; every such function
takes ``(spark, tables_dir)`` and returns a DataFrame. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings given to ``spark-submit``
(master, executors, ``spark.checkpoint.dir``) apply unchanged. The result is written to a
new location; an existing one is never overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession


def job(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, got {name!r}")
    try:
        plans = importlib.import_module(f"marketlens.plans.{module}")
    except ModuleNotFoundError:
        raise SystemExit(f"no module marketlens.plans.{module}") from None
    fn = getattr(plans, function, None)
    if not callable(fn):
        raise SystemExit(f"no job {function!r} in marketlens.plans.{module}")
    return fn


def run(spark: SparkSession, name: str, tables_dir: str, output: str, fmt: str = "parquet") -> DataFrame:
    result = job(name)(spark, tables_dir)
    writer = result.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(output)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> of marketlens.plans, e.g. prices.rolling_volatility")
    parser.add_argument("tables_dir", help="folder holding one Parquet folder or file per table")
    parser.add_argument("output", help="new location for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate()
    run(spark, args.job, args.tables_dir, args.output, args.format)


if __name__ == "__main__":
    main()
