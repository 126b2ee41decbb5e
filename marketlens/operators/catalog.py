"""Series catalog operators: lookup by id, text search and category membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import broadcast_if_small

INFO_COLUMNS = ("title", "units", "frequency", "last_updated", "popularity")


def series_info(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """The catalog record of each requested id (exact match), with ``found``; ids the
    catalog lacks give NULL fields. A short id list is broadcast and the catalog streams
    past it in a semi-join, so a large catalog is never shuffled; the few records found
    are then joined back to the list."""
    wanted = ids.select("series_id").distinct()
    hits = catalog.select("series_id", *INFO_COLUMNS).join(broadcast_if_small(wanted), "series_id", "left_semi")
    out = wanted.join(hits.withColumn("found", F.lit(True)), "series_id", "left")
    return out.select("series_id", F.coalesce("found", F.lit(False)).alias("found"), *INFO_COLUMNS)


def search_terms(text: str) -> list[str]:
    return [t.lower() for t in text.split()]


def series_search(catalog: DataFrame, text: str = "consumer prices", limit: int = 100) -> DataFrame:
    """Series whose id or title contains every term (ignoring case), most popular first
    (NULL last), then by id; the first ``limit`` with their position."""
    sid, title = F.lower(F.col("series_id")), F.lower(F.col("title"))
    cond = F.lit(True)
    for t in search_terms(text):
        cond = cond & (F.contains(sid, F.lit(t)) | F.coalesce(F.contains(title, F.lit(t)), F.lit(False)))
    order = [F.desc_nulls_last("popularity"), F.asc("series_id")]
    top = catalog.filter(cond).orderBy(*order).limit(limit)
    # ``limit`` bounds what is left, so numbering it in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "series_id", "title", "popularity"
    )


def largest_category(catalog: DataFrame) -> DataFrame:
    """The category with the most series (smallest id on ties), as a one-row table."""
    counts = catalog.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("category_id")).limit(1).select("category_id")


def category_series(catalog: DataFrame, category: int | None = None, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` series of one category ordered by id (default: the largest)."""
    if category is None:
        rows = catalog.join(F.broadcast(largest_category(catalog)), "category_id", "left_semi")
    else:
        rows = catalog.filter(F.col("category_id") == category)
    return rows.orderBy("series_id").limit(limit).select("series_id", "title", "frequency")


def requested_ids(ids: Sequence[str], spark) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "series_id string")
