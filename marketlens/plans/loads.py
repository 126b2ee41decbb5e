"""Load jobs: the initial load of every landed payload, the 30-day price refresh, the
incremental macro refresh and per-run summaries."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.plans.common import run_dir, work_dir
from marketlens.plans.ingest import write_snapshot
from marketlens.plans.lake import file_manifest, route_macro, write_prices
from marketlens.plans.quality import crypto_results
from marketlens.sinks import lake as K
from marketlens.sources import payloads as S
from marketlens.sources.lake import compact
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming.incremental import refresh

PRICE_POINT = ["coin_id", "vs_currency", "timestamp"]


def load_payloads(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write every landed payload to checked, typed lake tables below ``out``; returns the
    manifest, with one row per written file.

    Payloads are triaged first (failed and empty ones set aside with their reason), then
    snapshots, price history and macro observations are parsed, market records are
    validated, and each table is appended to the lake.
    """
    # Each table below parses its own payload kinds; re-reading the Parquet scan is cheaper
    # than copying the raw payloads into a checkpoint.
    landed = read_table(spark, tables_dir, "landed_payloads")
    status = S.triage(landed)
    status.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out}/rejects")
    crypto_results(spark, tables_dir).write.mode("errorifexists").parquet(f"{out}/validation_results")
    snapshot = S.market_snapshot(landed)
    write_snapshot(spark, snapshot, out)
    charts = S.chart_payloads(landed)
    S.chart_rejects(charts).write.mode("errorifexists").parquet(f"{out}/chart_rejects")
    write_prices(spark, S.chart_points(charts).withColumn("data_source", F.lit(S.SNAPSHOT_SOURCE)), out)
    obs = K.with_fetch_date(route_macro(spark, tables_dir, S.macro_observations(landed)))
    obs_schema = K.append_partitioned(obs, f"{out}/macro", ["category", "fetch_date"])
    macro = file_manifest(spark, f"{out}/macro", source_type="macro", data_type="observations", key="series_id", schema=obs_schema)
    stored = K.with_fetch_date(snapshot).withColumn("dataset", F.lit("market_data")).schema
    market = file_manifest(
        spark, f"{out}/crypto", source_type="crypto", data_type="market_data", key="coin_id", schema=stored, where=F.col("dataset") == "market_data"
    )
    K.append_manifest(macro.union(market), f"{out}/manifest")
    # Snapshots are also logged by batch, with their coins; those rows are no files.
    return K.read_manifest(spark, f"{out}/manifest").where(F.col("data_type") != "snapshot")


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed payload to checked, typed lake tables with a manifest. Returns files and
    rows written per table."""
    files = load_payloads(spark, tables_dir, run_dir(spark, "initial_load"))
    return files.groupBy("source_type", "data_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.col("extra")["rows"].cast("bigint")).alias("n_rows")
    )


def price_refresh(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, days: int = 30) -> DataFrame:
    """Update mode: price points of the last ``days`` days before ``as_of`` (default: the
    newest chart fetch) from aligned charts, appended to the price lake and compacted so
    each (coin, currency, instant) appears once, the latest arrival winning."""
    out = run_dir(spark, "price_refresh")
    charts = S.chart_payloads(read_table(spark, tables_dir, "landed_payloads")).filter("aligned").checkpoint(eager=True)
    # The clock: the given instant, or the newest fetch among the chart payloads as a
    # scalar subquery, so the value never passes through the driver's local time zone.
    clock = charts.agg(F.max("fetch_datetime")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    pts = S.chart_points(charts).filter(
        (F.col("timestamp") <= clock) & (F.col("timestamp") >= F.timestamp_micros(F.unix_micros(clock) - int(days) * 86_400_000_000))
    )
    path, schema = write_prices(spark, pts, out)
    appended = K.read_back(spark, path, schema)
    root = f"{out}/prices_compacted"
    compacted = compact(spark, appended, PRICE_POINT, ("fetch_datetime", "batch_id", "seq"), root, ["vs_currency"], "1")
    manifest = file_manifest(
        spark, compacted, source_type="crypto", data_type="prices_compacted", key="coin_id", schema=schema
    )
    K.append_manifest(manifest, f"{out}/manifest")
    back = K.read_back(spark, compacted, schema)
    return back.select("coin_id", "vs_currency", "timestamp", "price", "market_cap", "total_volume")


def incremental_load(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Streaming macro refresh over the landed payloads: the latest value of every series
    and date, with failed payloads set aside.

    The observations and the checkpoint stay in the folder ``lake``. The next call with it
    resumes where the last one stopped and reads only what has landed since. By default each
    landing folder has a lake of its own below the work folder.
    """
    landing = table_path(tables_dir, "landed_payloads")
    own = f"{work_dir(spark)}/marketlens/incremental_load/{sha256(landing.encode()).hexdigest()[:16]}"
    # A glob path lets the file stream source watch a landed folder or a single file.
    return refresh(spark, landing[:-1] + "[" + landing[-1] + "]", lake or own)


CRYPTO_KINDS = ("markets", "market_chart", "coin")
MACRO_KINDS = ("series_observations", "series", "category_children", "release_dates")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all payloads and report on each run, that is on the payloads fetched on one UTC
    day: start, end, payloads loaded and files written for crypto and macro, and errors. A run
    with any error fails. The messages are rows of the table ``load_errors`` of the lake."""
    out = run_dir(spark, "run_summary")
    manifest = load_payloads(spark, tables_dir, out)
    status = S.triage(read_table(spark, tables_dir, "landed_payloads")).withColumn("run_date", utc_date("fetch_datetime"))
    ok = F.col("status") == "ok"
    failed = F.col("status") == "failed"
    errors = status.where(failed).withColumn("message", F.coalesce("message", F.lit("invalid JSON")))
    errors.select("run_date", "fetch_datetime", "batch_id", "kind", "identifier", "error_code", "message").write.mode("errorifexists").parquet(f"{out}/load_errors")
    summary = status.groupBy("run_date").agg(
        F.min("fetch_datetime").alias("start"),
        F.max("fetch_datetime").alias("end"),
        F.count_if(ok & F.col("kind").isin(*CRYPTO_KINDS)).alias("crypto_loaded"),
        F.count_if(ok & F.col("kind").isin(*MACRO_KINDS)).alias("macro_loaded"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(failed).alias("errors"),
    )
    # The lake is partitioned by fetch date, so every file belongs to one run.
    run_date = F.regexp_extract("data_filepath", r"fetch_date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    kinds = ("crypto", "macro")
    files = manifest.groupBy(run_date.alias("run_date")).agg(*(F.count_if(F.col("source_type") == kind).alias(f"{kind}_files") for kind in kinds))
    found = summary.join(files, "run_date", "left").na.fill(0, [f"{kind}_files" for kind in kinds])
    return found.withColumn("status", F.when(F.col("errors") > 0, "failed").otherwise("succeeded"))
