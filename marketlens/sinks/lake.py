"""The lake: partitioned append-only tables, a manifest of written files, and exports.

Writes append immutable files and never overwrite a folder that may be read. Exports and
compactions go to a new versioned folder; readers take the newest version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import keep_last, utc_date

DEFAULT_SOURCE = "coingecko_api"

MANIFEST_SCHEMA = (
    "batch_id BIGINT, timestamp TIMESTAMP, data_filepath STRING, source_type STRING, identifier STRING, "
    "data_type STRING, file_size_bytes BIGINT, extra MAP<STRING,STRING>"
)

# Datasets of the crypto lake by data type; anything else lands in the zone's root.
CRYPTO_ROUTES = {
    "prices": "prices",
    "historical": "prices",
    "market_data": "market_data",
    "snapshot": "market_data",
    "sentiment": "sentiment",
    "social": "sentiment",
}


def crypto_dataset(data_type: str | Column) -> Column:
    """The crypto lake folder of a data type; unknown types go to ``root``."""
    t = F.lit(data_type) if isinstance(data_type, str) else data_type
    out = F.lit("root")
    for src, dst in reversed(list(CRYPTO_ROUTES.items())):
        out = F.when(t == src, F.lit(dst)).otherwise(out)
    return out


def provenance_stamp(df: DataFrame, *, as_of: datetime | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add ``fetch_datetime`` and ``data_source`` only where the column is absent."""
    if "fetch_datetime" not in df.columns:
        clock = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        df = df.withColumn("fetch_datetime", clock)
    if "data_source" not in df.columns:
        df = df.withColumn("data_source", F.lit(source))
    return df


def with_fetch_date(df: DataFrame) -> DataFrame:
    """``fetch_date``: the UTC date of ``fetch_datetime``, the lake's time partition."""
    return df.withColumn("fetch_date", utc_date("fetch_datetime"))


def append_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    fmt: str = "parquet",
    compression: str | None = None,
) -> StructType:
    """Append ``df`` under ``path``, partitioned by low-cardinality columns (dataset,
    category, fetch date), never by a series id, and return the schema written. Rows are
    rebalanced on the partition columns first, so each task writes few files; adaptive
    execution splits a partition value that holds a large share of the rows (a backfill
    day) over several tasks and merges small ones."""
    writer = df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return df.schema


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` read with the schema it was written with, so a write
    of no rows reads back as an empty table instead of failing schema inference."""
    return spark.read.schema(schema).parquet(path)


def written_files(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """``(data_filepath, file_size_bytes)`` of every data file under ``path``, from the
    scan's file metadata (no file contents are read)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return (
        reader.load(path)
        .select(
            F.col("_metadata.file_path").alias("data_filepath"),
            F.col("_metadata.file_size").alias("file_size_bytes"),
        )
        .distinct()
    )


def manifest_rows(
    files: DataFrame,
    *,
    batch_id: int,
    source_type: str,
    identifier: str | Column,
    data_type: str,
    extra: Column | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """One lineage row per written file, with fixed columns and an ``extra`` map."""
    clock = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    ident = F.lit(identifier) if isinstance(identifier, str) else identifier
    extra = extra if extra is not None else F.create_map().cast("map<string,string>")
    return files.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        clock.alias("timestamp"),
        "data_filepath",
        F.lit(source_type).alias("source_type"),
        ident.alias("identifier"),
        F.lit(data_type).alias("data_type"),
        F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"),
        extra.cast("map<string,string>").alias("extra"),
    )


def append_manifest(rows: DataFrame, manifest_path: str) -> None:
    rows.write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def export_csv(df: DataFrame, export_root: str, name: str, version: str) -> str:
    """Write a headed CSV export as a new version of ``name``; readers of
    ``latest_export`` see only the newest version, so the previous export is replaced
    without deleting anything another reader may hold."""
    path = f"{export_root.rstrip('/')}/{name}/v={version}"
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def latest_export(spark: SparkSession, export_root: str, name: str, schema: str | None = None) -> DataFrame:
    """The newest export of ``name``."""
    base = f"{export_root.rstrip('/')}/{name}"
    latest = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select(F.regexp_extract("path", r"/v=([^/]+)/", 1).alias("v"))
        .agg(F.max("v"))
        .first()[0]
    )
    if not latest:
        raise FileNotFoundError(f"no export of {name} under {export_root}")
    from marketlens.sources.lake import static_table_scan

    return static_table_scan(spark, f"{base}/v={latest}", schema)


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    out_path: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    schema: str,
    existing_path: str | None = None,
) -> DataFrame:
    """Merge ``new_rows`` into the table at ``existing_path`` (or start one when there is
    none): both sides are cast to ``schema`` before comparing, one row per key is kept
    (the last in ``order``), and the result is written to ``out_path``, a new location,
    never over the table being read. Merging the same rows again changes nothing.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    typed_new = new_rows.select(*[F.col(n).cast(t).alias(n) for n, t in fields])
    merged = typed_new
    if existing_path is not None:
        merged = spark.read.schema(schema).parquet(existing_path).unionByName(typed_new)
    keep_last(merged, keys, order).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)
