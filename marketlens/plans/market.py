"""Jobs over market snapshots, exchange listings and the series catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.columns import ARRIVAL, keep_last, parse_ymd
from marketlens.operators import catalog as C
from marketlens.operators import listings as L
from marketlens.operators import market as M
from marketlens.plans.common import run_dir, work_dir
from marketlens.sources import payloads as S
from marketlens.sources.tables import read_table


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_snapshot")


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: coins with a cap, total cap and volume, mean 24h change, coins up."""
    return M.market_totals(_snapshot(spark, tables_dir))


def market_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's share of its snapshot's total market cap."""
    return M.market_dominance(_snapshot(spark, tables_dir))


def top_coins(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The largest coins of the newest snapshot of each quote currency."""
    return M.top_coins(_snapshot(spark, tables_dir), n)


def market_page(
    spark: SparkSession, tables_dir: str, page: int = 2, per_page: int = 100, coin_ids: Sequence[str] | None = None
) -> DataFrame:
    """One page of the newest usd snapshot ordered by market cap."""
    return M.market_page(_snapshot(spark, tables_dir), page=page, per_page=per_page, coin_ids=coin_ids)


def snapshot_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usd snapshot in readable form, ordered by rank."""
    return M.snapshot_overview(_snapshot(spark, tables_dir))


def watchlist_snapshot(spark: SparkSession, tables_dir: str, coin_ids: Sequence[str] | None = None) -> DataFrame:
    """Newest snapshot rows of a watchlist (default: every coin with price history)."""
    if coin_ids is None:
        watch = read_table(spark, tables_dir, "price_history").select("coin_id").distinct()
    else:
        watch = spark.createDataFrame([(c,) for c in coin_ids], "coin_id string")
    return M.watchlist_snapshot(_snapshot(spark, tables_dir), watch)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exchange_listings")


def listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per exchange and per coin symbol."""
    return L.listing_counts(_listings(spark, tables_dir))


def first_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's earliest listing date and exchange."""
    return L.first_listing(_listings(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct coins and the set of exchanges."""
    return L.listing_coverage(_listings(spark, tables_dir))


def listing_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with parsed dates in symbol and date order."""
    work_dir(spark)  # positions are checkpointed there
    return L.listing_timeline(_listings(spark, tables_dir)).drop("notes")


def recent_listings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest listings by parsed date."""
    work_dir(spark)
    return L.recent_listings(L.listing_timeline(_listings(spark, tables_dir)), n)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def series_info(spark: SparkSession, tables_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Catalog records of requested series ids (default: the registry's), flagging misses."""
    if ids is None:
        wanted = read_table(spark, tables_dir, "series_registry").select("series_id")
    else:
        wanted = C.requested_ids(ids, spark)
    return C.series_info(_catalog(spark, tables_dir), wanted)


def series_search(spark: SparkSession, tables_dir: str, text: str = "consumer prices", limit: int = 100) -> DataFrame:
    """Catalog text search, most popular first."""
    return C.series_search(_catalog(spark, tables_dir), text, limit)


def category_series(spark: SparkSession, tables_dir: str, category: int | None = None, limit: int = 1000) -> DataFrame:
    """Series of one catalog category ordered by id."""
    return C.category_series(_catalog(spark, tables_dir), category, limit)




LATEST_FIELDS = (
    "symbol", "name", "current_price_usd", "market_cap_usd", "market_cap_rank", "total_volume_usd", "high_24h", "low_24h", "price_change_24h",
    "price_change_24h_pct", "price_change_7d_pct", "market_cap_change_24h", "market_cap_change_24h_pct", "circulating_supply", "total_supply",
    "max_supply", "ath", "ath_change_pct", "ath_date", "atl", "atl_change_pct", "atl_date", "last_updated",
)


def coin_latest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest market record of every coin and currency with all its fields, from landed
    market lists and the stored market table together.

    The latest one is chosen while landed records are still unparsed, so only the chosen ones
    are parsed. Nothing is filled in from older records.
    """
    stored = read_table(spark, tables_dir, "market_snapshot").select(
        "vs_currency", "coin_id", *ARRIVAL, F.lit(True).alias("is_stored"), F.struct(*LATEST_FIELDS).alias("stored"), F.lit(None).cast("variant").alias("r")
    )
    landed = S.market_records(read_table(spark, tables_dir, "landed_payloads")).select(
        "vs_currency", J.as_string("r", "$.id").alias("coin_id"), *ARRIVAL, F.lit(False).alias("is_stored"), F.lit(None).cast(stored.schema["stored"].dataType).alias("stored"), "r"
    )
    latest = keep_last(stored.union(landed).where("coin_id IS NOT NULL"), ["vs_currency", "coin_id"], (*ARRIVAL, "is_stored"))
    parsed = S.record_fields()
    return latest.select("vs_currency", "coin_id", "fetch_datetime", "batch_id", *(F.when(F.col("is_stored"), F.col(f"stored.{name}")).otherwise(parsed[name]).alias(name) for name in LATEST_FIELDS))


def coin_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per coin of the price history or the market table: its latest symbol and name,
    the exchanges that list it with the earliest date, and the span of its known prices.

    Listings name a coin by symbol and name, compared without regard to case and padding;
    those that fit no coin are written to the table ``unmatched_listings``.
    """

    def plain(text: str) -> Column:
        return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))

    span = read_table(spark, tables_dir, "price_history").groupBy("coin_id").agg(
        *(of(F.when(F.col("price").isNotNull(), F.col("timestamp"))).alias(name) for of, name in ((F.min, "first_price_at"), (F.max, "last_price_at")))
    )
    named = keep_last(_snapshot(spark, tables_dir).select("coin_id", "symbol", "name", *ARRIVAL), ["coin_id"]).drop(*ARRIVAL)
    coins = span.join(named, "coin_id", "full")
    listings = read_table(spark, tables_dir, "exchange_listings").select("*", plain("symbol").alias("_symbol"), plain("coin_name").alias("_name"))
    known = named.select("coin_id", plain("symbol").alias("_symbol"), plain("name").alias("_name"))
    unmatched = listings.join(known, ["_symbol", "_name"], "left_anti").drop("_symbol", "_name")
    unmatched.write.mode("errorifexists").parquet(f"{run_dir(spark, 'coin_master')}/unmatched_listings")
    listed = known.join(listings, ["_symbol", "_name"]).groupBy("coin_id").agg(
        F.sort_array(F.collect_set("exchange")).alias("exchanges"), F.min(parse_ymd("listing_date")).alias("first_listing")
    )
    exchanges = F.coalesce("exchanges", F.array().cast("array<string>")).alias("exchanges")
    return coins.join(listed, "coin_id", "left").select("coin_id", "symbol", "name", exchanges, "first_listing", "first_price_at", "last_price_at")
