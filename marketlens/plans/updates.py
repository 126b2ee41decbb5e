"""Bring a lake up to date with what has landed since.

A lake is a folder of tables. An update reads one and writes the next one, with the same
layout, so the next update can start from it and readers of the old one aren't disturbed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL
from marketlens.operators.daily import midnight
from marketlens.plans.common import run_dir
from marketlens.plans.lake import PRICE_POINT, file_manifest
from marketlens.plans.macro import validate_time_series
from marketlens.plans.quality import crypto_results
from marketlens.sinks import lake as K
from marketlens.sources import payloads as S
from marketlens.sources.tables import SCHEMAS, read_table, table_path

OBSERVATION = ["series_id", "date"]


def merge_latest(stored: DataFrame, new: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key with the latest arrival of both tables: largest fetch time, then landing
    id, position and value. Two more columns tell what the new rows did: ``change`` is
    ``added`` for a key that wasn't stored, ``changed`` if another value wins now, else null;
    ``old_value`` is what won before. Older arrivals never replace newer ones."""
    order = [*ARRIVAL, value]
    row = F.struct(*order, *(c for c in stored.columns if c not in (*order, *keys)))
    both = stored.withColumn("_stored", F.lit(True)).unionByName(new.select(stored.columns).withColumn("_stored", F.lit(False)))
    won = both.groupBy(*keys).agg(F.max(row).alias("_now"), F.max(F.when(F.col("_stored"), row)).alias("_before"))
    old, now = F.col(f"_before.{value}"), F.col(f"_now.{value}")
    change = F.when(F.col("_before").isNull(), "added").when(~old.eqNullSafe(now), "changed")
    merged = won.select(*keys, "_now.*", change.alias("change"), old.alias("old_value"))
    return merged.select(*stored.columns, "change", "old_value")


def update_lake(spark: SparkSession, landing_dir: str, lake_dir: str, out: str) -> DataFrame:
    """Merge the payloads landed in ``landing_dir`` into the lake at ``lake_dir``, writing the new
    lake to ``out``, and return every price and observation that was added or changed.

    ``out`` gets the tables ``price_history`` and ``macro_observations`` with one row per key, and
    ``market_snapshot`` with the landed records that it lacked; the check results of the landed
    market records and of whole series; a manifest of the files; the payloads that failed
    (``load_errors``) and a row about the run (``load_runs``). Merging again changes nothing.
    """
    start = datetime.now(timezone.utc)
    landed = read_table(spark, landing_dir, "landed_payloads")

    points = S.price_history(landed).where("timestamp IS NOT NULL").withColumn("data_source", F.lit(S.SNAPSHOT_SOURCE))
    observations = S.macro_observations(landed).where("date IS NOT NULL")
    merged = {
        "price_history": merge_latest(read_table(spark, lake_dir, "price_history"), points, PRICE_POINT, "price"),
        "macro_observations": merge_latest(read_table(spark, lake_dir, "macro_observations"), observations, OBSERVATION, "value"),
    }
    for name, rows in merged.items():
        # What changed is stored beside the rows, so that the merge runs once.
        rows.write.mode("errorifexists").parquet(table_path(out, name))
    snapshots = read_table(spark, lake_dir, "market_snapshot")
    records = S.market_table_rows(landed).join(snapshots.select("batch_id", "seq"), ["batch_id", "seq"], "left_anti")
    snapshots.unionByName(records).write.mode("errorifexists").parquet(table_path(out, "market_snapshot"))

    crypto_results(spark, landing_dir).write.mode("errorifexists").parquet(table_path(out, "record_checks"))
    validate_time_series(spark, out).write.mode("errorifexists").parquet(table_path(out, "series_checks"))
    _log_run(spark, landed, out, start)

    price, observation = (_changes(spark, out, name, rows) for name, rows in merged.items())
    prices = price.select(F.lit("prices").alias("dataset"), F.col("coin_id").alias("identifier"), "vs_currency", F.col("timestamp").alias("observed_at"), "change", "old_value", F.col("price").alias("new_value"))
    return prices.union(observation.select(F.lit("observations"), "series_id", F.lit(None).cast("string"), midnight("date"), "change", "old_value", "value"))


def _changes(spark: SparkSession, out: str, name: str, rows: DataFrame) -> DataFrame:
    return K.read_back(spark, table_path(out, name), rows.schema).where("change IS NOT NULL")


def _log_run(spark: SparkSession, landed: DataFrame, out: str, start: datetime) -> None:
    """The manifest of the lake's files, failed payloads with their messages, and a summary."""
    for name, source in (("price_history", "crypto"), ("market_snapshot", "crypto"), ("macro_observations", "macro")):
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        K.append_manifest(file_manifest(spark, table_path(out, name), source_type=source, data_type=name, schema=schema), table_path(out, "manifest"))
    failed = S.triage(landed).where("status = 'failed'").select("batch_id", "fetch_datetime", "kind", "identifier", "error_code", F.coalesce("message", F.lit("invalid JSON")).alias("message"))
    failed.write.mode("errorifexists").parquet(table_path(out, "load_errors"))
    errors = K.read_back(spark, table_path(out, "load_errors"), failed.schema).count()
    files = K.read_manifest(spark, table_path(out, "manifest"))
    summary = files.agg(
        F.lit(start).cast("timestamp").alias("start"), F.current_timestamp().alias("end"),
        *(F.count_if(F.col("source_type") == kind).alias(f"{kind}_files") for kind in ("crypto", "macro")),
        F.coalesce(F.sum("file_size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum(F.col("extra")["rows"].cast("long")), F.lit(0)).cast("long").alias("total_rows"),
    )
    runs = summary.withColumns({"errors": F.lit(errors).cast("long"), "status": F.lit("failed" if errors else "succeeded")})
    runs.write.mode("errorifexists").parquet(table_path(out, "load_runs"))


def lake_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables of a folder brought up to date with the payloads landed beside them:
    every price and observation that was added or changed."""
    return update_lake(spark, tables_dir, tables_dir, run_dir(spark, "lake_update"))
