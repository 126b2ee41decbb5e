"""Declared schemas of the landed tables and a reader that uses them.

Reading with a declared schema skips footer inference and pins the types the operators
expect; Parquet still prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "landed_payloads": (
        "batch_id BIGINT, fetch_datetime TIMESTAMP, kind STRING, identifier STRING, "
        "vs_currency STRING, payload STRING"
    ),
    "price_history": (
        "coin_id STRING, vs_currency STRING, timestamp TIMESTAMP, price DOUBLE, market_cap DOUBLE, "
        "total_volume DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT, data_source STRING"
    ),
    "market_snapshot": (
        "batch_id BIGINT, fetch_datetime TIMESTAMP, vs_currency STRING, seq INT, timestamp TIMESTAMP, "
        "coin_id STRING, symbol STRING, name STRING, current_price_usd DOUBLE, market_cap_usd DOUBLE, "
        "market_cap_rank INT, total_volume_usd DOUBLE, high_24h DOUBLE, low_24h DOUBLE, "
        "price_change_24h DOUBLE, price_change_24h_pct DOUBLE, price_change_7d_pct DOUBLE, "
        "market_cap_change_24h DOUBLE, market_cap_change_24h_pct DOUBLE, circulating_supply DOUBLE, "
        "total_supply DOUBLE, max_supply DOUBLE, ath DOUBLE, ath_change_pct DOUBLE, ath_date TIMESTAMP, "
        "atl DOUBLE, atl_change_pct DOUBLE, atl_date TIMESTAMP, last_updated TIMESTAMP, data_source STRING"
    ),
    "macro_observations": (
        "series_id STRING, date DATE, value DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT"
    ),
    "series_registry": (
        "series_name STRING, series_id STRING, frequency STRING, units STRING, indicator_type STRING"
    ),
    "series_catalog": (
        "series_id STRING, title STRING, units STRING, frequency STRING, last_updated STRING, "
        "popularity INT, category_id BIGINT, notes STRING"
    ),
    "daily_bars": (
        "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
        "volume BIGINT, batch_id BIGINT, fetch_datetime TIMESTAMP"
    ),
    "asset_pairs": "pair_id BIGINT, ticker_a STRING, ticker_b STRING",
    "exchange_listings": (
        "symbol STRING, coin_name STRING, exchange STRING, listing_date STRING, notes STRING"
    ),
    "policy_pages": "url STRING, html STRING, fetched_at TIMESTAMP",
    "request_log": (
        "request_id BIGINT, client STRING, ts TIMESTAMP, endpoint STRING, status_code INT, elapsed_ms INT"
    ),
    "sentiment_lexicon": "token STRING, valence DOUBLE, kind STRING",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
