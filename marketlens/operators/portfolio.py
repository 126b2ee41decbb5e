"""Portfolios that hold every coin by its market cap, one for each currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, keep_last, utc_date


def cap_weighted(prices: DataFrame, coin: str = "coin_id", currency: str = "vs_currency") -> DataFrame:
    """``coin``, ``currency``, ``day``, ``weight``, ``contribution`` and ``portfolio_return`` of every
    coin held on a UTC day.

    A coin is held on a day with a price if the day before has a price and a market cap above
    0. Its weight is its share of that day's caps, so it was known when the day began. Its
    contribution is weight times return, and contributions add up to the portfolio's return.
    """
    keys = [coin, currency]
    points = keep_last(prices.select(*keys, "timestamp", "price", "market_cap", *ARRIVAL), [*keys, "timestamp"], (*ARRIVAL, "price", "market_cap"))
    last = F.max_by(F.struct("price", "market_cap"), "timestamp")
    closes = points.where("price IS NOT NULL").groupBy(*keys, utc_date("timestamp").alias("day")).agg(last.alias("last"))
    series = Window.partitionBy(*keys).orderBy("day")  # one row per day
    before = F.when(F.lag("day").over(series) == F.date_sub("day", 1), F.lag("last").over(series))
    held = closes.withColumn("before", before).where("before.price > 0 AND before.market_cap > 0")
    portfolio = Window.partitionBy(currency, "day")  # one row per coin
    weight = F.col("before.market_cap") / F.sum("before.market_cap").over(portfolio)
    held = held.withColumn("weight", weight).withColumn("contribution", F.col("weight") * (F.col("last.price") / F.col("before.price") - 1))
    return held.select(*keys, "day", "weight", "contribution", F.sum("contribution").over(portfolio).alias("portfolio_return"))
