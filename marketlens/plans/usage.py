"""Jobs over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import usage as U
from marketlens.sources.tables import read_table


def quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls in the trailing 1 s, 60 s, 1 h and 1 day per client, with quota used."""
    return U.quota_usage(read_table(spark, tables_dir, "request_log"))


def quota_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each call would have had to wait for its client's quotas."""
    return U.wait_needed(read_table(spark, tables_dir, "request_log"))
