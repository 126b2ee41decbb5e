"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.plans.common import run_dir


def stored(data: DataFrame, name: str) -> DataFrame:
    """Write ``data`` to a fresh folder in the cluster's shared checkpoint folder and read it back.

    What follows no longer depends on the steps before, nor on any executor that ran them.
    """
    path = run_dir(data.sparkSession, name)
    data.write.parquet(path)
    return data.sparkSession.read.schema(data.schema).parquet(path)


def free_names(data: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``data`` has, whatever its case."""
    taken, start = {c.lower() for c in data.columns}, "_"
    while any((start + name).lower() in taken for name in names):
        start += "_"
    return [start + name for name in names]
