"""Readers of the lake and of landed folders: newest batches, keep-last compaction, scans
of CSV folders with mixed headers, keyed scans and storage statistics."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import keep_last


def latest_batches(landed: DataFrame, dataset: Sequence[str] = ("kind", "identifier", "vs_currency")) -> DataFrame:
    """Per dataset (NULL equal to NULL): the newest batch by fetch time, then landing
    id, and the number of distinct batches."""
    newest = F.max_by(F.struct("batch_id", "fetch_datetime"), F.struct("fetch_datetime", "batch_id"))
    return landed.groupBy(*dataset).agg(
        newest.alias("n"), F.count_distinct("batch_id").alias("n_batches")
    ).select(*dataset, "n.batch_id", "n.fetch_datetime", "n_batches")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column one frame lacks is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def compact(
    spark: SparkSession,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    root: str,
    partition_by: Sequence[str],
    version: str,
) -> str:
    """Write one row per key (the last in ``order``) to a new version folder under
    ``root`` and return its path; compacting a compacted table changes nothing."""
    path = f"{root.rstrip('/')}/v={version}"
    keep_last(rows, keys, order).hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(
        *partition_by
    ).parquet(path)
    return path


def newest_version(spark: SparkSession, root: str) -> str:
    """The newest ``v=...`` folder under ``root`` that holds data files, found from a
    listing of file paths (file contents are not read). A job that has just written a
    version reads the path it wrote instead."""
    latest = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_extract("path", r"/v=([^/]+)/", 1).alias("v"))
        .agg(F.max("v"))
        .first()[0]
    )
    if not latest:
        raise FileNotFoundError(f"no version under {root}")
    return f"{root.rstrip('/')}/v={latest}"


def file_headers(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``(path, header)``: the first line of every matching file.

    A large file is split across tasks, so only lines of the split that starts at byte 0
    are considered; inside that one task the monotonically increasing id grows along the
    file, so the smallest id is the first line. The aggregate combines map-side to one
    row per file and task before the shuffle."""
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(folder)
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("_i"))
    )
    return lines.groupBy("path").agg(F.min_by("value", "_i").alias("header"))


def static_table_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    date_column: str | None = None,
    date_format: str = "yyyy-MM-dd",
    cache: bool = False,
) -> DataFrame:
    """A headed CSV table (a regime table, a listing table) read with a declared schema,
    with ``date_column`` parsed from text when given (unparseable text becomes NULL).
    A missing path raises when the scan is planned. ``cache`` keeps the parsed table in
    executor memory for repeated lookups."""
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if date_column is not None and dict(df.dtypes).get(date_column) == "string":
        df = df.withColumn(date_column, F.try_to_date(F.col(date_column), date_format))
    return df.cache() if cache else df


def csv_folder_scan(spark: SparkSession, folder: str, pattern: str = "*.csv", schema: str | None = None) -> DataFrame:
    """Every CSV file under ``folder`` matching ``pattern``, stacked by column name.

    CSV binds columns by position, so every value is read by position first and then named by
    its own file's header line. Only the distinct header lines pass through the driver. With
    a ``schema``, its columns are bound by name and cast; a value that doesn't fit, or a
    column that a file lacks, is NULL. The source path of each row is kept.
    """
    headers = file_headers(spark, folder, pattern)
    layouts = {row[0]: next(csv.reader([row[0]]), []) for row in headers.select("header").distinct().collect()}
    if not layouts:
        raise FileNotFoundError(f"no file matching {pattern} under {folder}")
    width = max(len(names) for names in layouts.values())
    reader = spark.read.option("header", True).option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    rows = reader.schema(", ".join(f"_c{i} string" for i in range(width))).csv(folder).withColumn("source_file", F.col("_metadata.file_path"))
    if len(layouts) > 1:
        rows = rows.join(headers.withColumnRenamed("path", "source_file"), "source_file")
    else:
        rows = rows.withColumn("header", F.lit(next(iter(layouts))))

    def named(name: str) -> Column:
        held = [F.when(F.col("header") == header, F.col(f"_c{names.index(name)}")) for header, names in sorted(layouts.items()) if name in names]
        return F.coalesce(*held) if held else F.lit(None).cast("string")

    if schema:
        columns = [named(f.name).try_cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema).fields]
    else:
        columns = [named(name).alias(name) for name in dict.fromkeys(n for _, names in sorted(layouts.items()) for n in names)]
    return rows.select(*columns, "source_file")


def keyed_scan(
    spark: SparkSession,
    folder: str,
    *,
    key_pattern: str,
    key: str,
    fmt: str = "parquet",
    schema: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """All files under ``folder`` with a ``key`` column taken from each file's path by
    ``key_pattern`` (group 1), plus the file's modification time for keep-last. Paths are
    URL-encoded, and Spark encodes some characters of a partition folder's name once more;
    the key is the name as it was written."""
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.option("header", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if schema:
        reader = reader.schema(schema)
    df = reader.load(folder)
    name = F.regexp_extract(F.col("_metadata.file_path"), key_pattern, 1)
    for _ in range(2):
        name = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    return df.withColumn(key, name).withColumn(
        "file_modified", F.col("_metadata.file_modification_time")
    )


def resolve_overlaps(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Overlapping files resolved keep-last: one row per key, the latest in ``order``."""
    return keep_last(df, keys, order)


def storage_statistics(spark: SparkSession, lake_root: str, zones: Sequence[str]) -> DataFrame:
    """File count and size in megabytes per lake zone and overall (zone NULL), from a
    listing of paths and lengths; file contents are never read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(lake_root)
        .select("path", "length")
    )
    zone_re = "/(" + "|".join(zones) + ")/"
    files = files.withColumn("zone", F.regexp_extract("path", zone_re, 1))
    return files.rollup("zone").agg(
        F.count(F.lit(1)).alias("n_files"),
        (F.sum("length") / F.lit(1024.0 * 1024.0)).alias("size_mb"),
    )
