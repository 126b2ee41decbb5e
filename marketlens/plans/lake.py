"""Lake jobs: partitioned writes with a manifest, compaction, exports and lake scans.

Writes go to a fresh run folder under the shared work folder, append only; every job
returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import PRICE_ARRIVAL, broadcast_if_small
from marketlens.operators.panel import macro_category as category_of
from marketlens.operators.regimes import regime_statistics
from marketlens.plans.common import new_run_id, run_dir, work_dir
from marketlens.plans.ingest import write_snapshot
from marketlens.plans.panel import named_series_panel
from marketlens.plans.regimes import regime_table
from marketlens.sinks import lake as K
from marketlens.sources import lake as LS
from marketlens.sources import payloads as S
from marketlens.sources.tables import read_table

PRICE_POINT = ["coin_id", "vs_currency", "timestamp"]


def file_manifest(
    spark: SparkSession,
    path: str,
    *,
    source_type: str,
    data_type: str,
    batch_id: int = 0,
    key: str | None = None,
    schema: StructType | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One manifest row per data file under ``path``: its size from the scan's file
    metadata, and as extras its row count and (with ``key``) how many distinct keys it
    holds."""
    data = K.read_back(spark, path, schema) if schema is not None else spark.read.parquet(path)
    if where is not None:
        # A filter on partition columns: only the matching folders are listed and read.
        data = data.filter(where)
    per_file = data.groupBy(
        F.col("_metadata.file_path").alias("data_filepath"), F.col("_metadata.file_size").alias("file_size_bytes")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        *([F.count_distinct(key).alias("_keys")] if key else []),
    )
    extra = F.create_map(
        F.lit("rows"),
        F.col("_rows").cast("string"),
        *([F.lit(f"distinct_{key}"), F.col("_keys").cast("string")] if key else []),
    )
    return K.manifest_rows(
        per_file, batch_id=batch_id, source_type=source_type, identifier="multiple", data_type=data_type, extra=extra
    )


def write_prices(spark: SparkSession, prices: DataFrame, out: str) -> str:
    """Append price rows to the crypto lake (dataset ``prices``, by fetch date), stamped
    with provenance where absent, and log every written file in the manifest."""
    rows = K.with_fetch_date(K.provenance_stamp(prices)).withColumn("dataset", K.crypto_dataset(F.lit("prices")))
    path = f"{out}/crypto"
    schema = K.append_partitioned(rows, path, ["dataset", "fetch_date"])
    # Only the files of this dataset: other datasets (snapshots) share the crypto folder.
    manifest = file_manifest(
        spark, path, source_type="crypto", data_type="prices", key="coin_id", schema=schema,
        where=F.col("dataset") == "prices",
    )
    K.append_manifest(manifest, f"{out}/manifest")
    return path, schema


def crypto_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price history row appended to the crypto lake and read back."""
    out = run_dir(spark, "crypto_lake_write")
    path, schema = write_prices(spark, read_table(spark, tables_dir, "price_history"), out)
    back = K.read_back(spark, path, schema)
    return back.select(
        "coin_id", "vs_currency", "timestamp", "price", "batch_id", "seq", "dataset", F.col("fetch_date").cast("date")
    )


def route_macro(spark: SparkSession, tables_dir: str, obs: DataFrame) -> DataFrame:
    """Observations with their lake category from the series' registry alias; series
    without an alias go to ``root``."""
    reg = read_table(spark, tables_dir, "series_registry").select("series_id", "series_name")
    routed = obs.join(broadcast_if_small(reg), "series_id", "left")
    cat = F.when(F.col("series_name").isNull(), F.lit("root")).otherwise(category_of("series_name"))
    return routed.withColumn("category", cat).drop("series_name")


def macro_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation appended to the macro lake under its category and read back."""
    out = run_dir(spark, "macro_lake_write")
    rows = K.with_fetch_date(route_macro(spark, tables_dir, read_table(spark, tables_dir, "macro_observations")))
    path = f"{out}/macro"
    schema = K.append_partitioned(rows, path, ["category", "fetch_date"])
    manifest = file_manifest(spark, path, source_type="macro", data_type="observations", key="series_id", schema=schema)
    K.append_manifest(manifest, f"{out}/manifest")
    back = K.read_back(spark, path, schema)
    return back.select("series_id", "date", "value", "batch_id", "seq", "category", F.col("fetch_date").cast("date"))


def snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot written to the lake; returns the manifest rows logging each
    snapshot's coin count and sorted coin list."""
    out = run_dir(spark, "snapshot_write")
    write_snapshot(spark, read_table(spark, tables_dir, "market_snapshot"), out)
    m = K.read_manifest(spark, f"{out}/manifest")
    return m.select(
        "batch_id",
        F.col("extra")["num_coins"].cast("bigint").alias("num_coins"),
        F.from_json(F.col("extra")["coins"], "array<string>").alias("coins"),
    )


def macro_panel_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named macro panel written as the new version of the panel table, replacing the
    previous one for readers (who take the newest version) without deleting files they
    may hold; returns one manifest row with the number and sorted names of the series
    written and the row count."""
    root = f"{work_dir(spark)}/marketlens/lake/macro_panel"
    panel = named_series_panel(spark, tables_dir)
    version = f"{root}/v={new_run_id()}"
    panel.write.mode("errorifexists").parquet(version)
    back = K.read_back(spark, version, panel.schema)
    manifest = file_manifest(spark, version, source_type="macro", data_type="panel", key="series_name", schema=panel.schema)
    K.append_manifest(manifest, f"{root}_manifest")
    return back.agg(
        F.count_distinct("series_name").alias("num_series"),
        F.sort_array(F.collect_set("series_name")).alias("series_names"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def fetch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lineage log of a price history write: one row per written file."""
    out = run_dir(spark, "fetch_manifest")
    write_prices(spark, read_table(spark, tables_dir, "price_history"), out)
    return K.read_manifest(spark, f"{out}/manifest")


def lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only price lake compacted to one row per coin, currency and instant,
    written to a new versioned folder partitioned by currency; readers take the newest
    version, so the switch never touches files being read."""
    root = f"{work_dir(spark)}/marketlens/lake/prices_compacted"
    prices = read_table(spark, tables_dir, "price_history")
    written = LS.compact(spark, prices, PRICE_POINT, PRICE_ARRIVAL, root, ["vs_currency"], new_run_id())
    back = K.read_back(spark, written, prices.schema)
    return back.select("coin_id", "vs_currency", "timestamp", "price", "batch_id")


def result_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regime table and its statistics exported as headed CSV files, each replacing
    the previous export; returns the regime export read back."""
    root = f"{work_dir(spark)}/marketlens/exports"
    version = new_run_id()
    table = regime_table(spark, tables_dir).checkpoint(eager=True)
    K.export_csv(table, root, "regimes", version)
    K.export_csv(regime_statistics(table), root, "regime_statistics", version)
    schema = (
        "date DATE, sp500_close DOUBLE, vix_close DOUBLE, drawdown DOUBLE, "
        "bull_bear_regime STRING, vix_regime STRING, market_regime STRING"
    )
    return K.latest_export(spark, root, "regimes", schema)


def provenance_stamp(spark: SparkSession, tables_dir: str, source: str = K.DEFAULT_SOURCE) -> DataFrame:
    """Price points parsed from landed charts with their provenance: they carry their
    fetch time already, which is kept, and gain the data source they lack."""
    points = S.chart_points(S.chart_payloads(read_table(spark, tables_dir, "landed_payloads")))
    return K.provenance_stamp(points, source=source)


def latest_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed batch of every dataset, chosen by fetch time."""
    return LS.latest_batches(read_table(spark, tables_dir, "landed_payloads"))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records parsed from landed market lists stacked with the snapshot table
    by column name; columns one side lacks are NULL."""
    landed = S.market_snapshot(read_table(spark, tables_dir, "landed_payloads")).withColumn("origin", F.lit("landed"))
    table = read_table(spark, tables_dir, "market_snapshot").withColumn("origin", F.lit("table"))
    return LS.union_by_name([landed, table])

