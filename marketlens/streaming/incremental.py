"""Streaming macro refresh: observation payloads are read as they land, parsed, and
appended to the observations table; the table is read keep-last.

Two streaming queries share the landing folder: one appends typed observation rows to
the observations table, the other appends failed payloads with their reason to a reject
table. Both use Spark's file sink, whose commit log under the table makes every
micro-batch exactly-once: after a restart from the checkpoint a micro-batch is either
already committed or written again in full, and readers of the table see committed
files only. The stream keeps no state of its own. A payload landed twice only appends
rows equal to rows already there, and the keep-last read returns the same answer. A
watermark on observation date is deliberately absent: revisions of old periods are
valid and must win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, keep_last
from marketlens.sources import payloads as S
from marketlens.sources.tables import SCHEMAS

OBS_COLUMNS = ("series_id", "date", "value", "batch_id", "fetch_datetime", "seq")
REJECT_COLUMNS = ("batch_id", "fetch_datetime", "kind", "identifier", "status", "error_code", "message")


def _landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["landed_payloads"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_path).filter(F.col("kind") == "series_observations")


def start_macro_refresh(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    rejects_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
):
    """Start the refresh over every file landed at ``landing_path`` so far and return the
    two running queries, observations then rejects (``trigger(availableNow=True)``: they
    stop when caught up)."""
    payloads = _landing_stream(spark, landing_path, max_files_per_trigger)
    rows = S.macro_observations(payloads).filter(F.col("date").isNotNull()).select(*OBS_COLUMNS)
    rejects = S.triage(payloads).filter(F.col("status") == "failed").select(*REJECT_COLUMNS)
    observations = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/observations")
        .trigger(availableNow=True)
        .start(table_path)
    )
    failed = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/rejects")
        .trigger(availableNow=True)
        .start(rejects_path)
    )
    return observations, failed


def read_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """The observations table as readers see it: one row per (series, date), the latest
    arrival winning even when its value is NULL."""
    rows = spark.read.schema(
        "series_id STRING, date DATE, value DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT"
    ).parquet(table_path)
    return keep_last(rows, ["series_id", "date"], ARRIVAL).select(*OBS_COLUMNS[:-1])


def refresh(spark: SparkSession, landing_path: str, out: str) -> DataFrame:
    """Run the refresh until it has caught up, then return the table."""
    queries = start_macro_refresh(spark, landing_path, f"{out}/observations", f"{out}/rejects", f"{out}/_checkpoint")
    for query in queries:
        query.awaitTermination()
    return read_observations(spark, f"{out}/observations")
