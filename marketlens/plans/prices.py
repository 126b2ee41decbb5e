"""Jobs over coin price history: deduplication, returns, volatility and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, PRICE_ARRIVAL, broadcast_if_small, keep_last, utc_date
from marketlens.operators import timeseries as T
from marketlens.operators.bars import DAY_MICROS, hourly_and_daily_bars
from marketlens.operators.daily import carried_by_day, midnight
from marketlens.sources.tables import read_table

SERIES = ["coin_id", "vs_currency"]
POINT = ["coin_id", "vs_currency", "timestamp"]

# Price series are sampled down to every five minutes and one coin can hold a large share
# of all rows, so windows over them run per (coin, currency, day), and row frames on chunks
# of at most this many rows.
CHUNK_ROWS = 1_000_000


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price point per coin, currency and instant: the latest arrival."""
    return keep_last(read_table(spark, tables_dir, "price_history"), POINT, PRICE_ARRIVAL)


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping fetches resolved to one row per coin, currency and instant."""
    return latest_prices(spark, tables_dir)


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = latest_prices(spark, tables_dir).select(*POINT, "price")
    return T.simple_returns(pts, SERIES, "timestamp", "price", fill=True, long_series=True)


def simple_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-to-point simple return of every coin series, gaps filled forward."""
    return _returns(spark, tables_dir).select(*POINT, "price", "ret")


def annualized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history annualised volatility of every coin's returns, in percent."""
    return T.annualized_volatility(_returns(spark, tables_dir), SERIES, "ret")


def rolling_volatility(
    spark: SparkSession, tables_dir: str, window: int = 30, periods_per_year: float = 365.0
) -> DataFrame:
    """Annualised rolling volatility over the last ``window`` returns, in percent."""
    out = T.rolling_volatility(
        _returns(spark, tables_dir),
        SERIES,
        "timestamp",
        "ret",
        window=window,
        periods_per_year=periods_per_year,
        chunk_rows=CHUNK_ROWS,
    )
    return out.select(*POINT, "vol")


def rebase_100(spark: SparkSession, tables_dir: str, vs_currency: str = "usd") -> DataFrame:
    """Each coin's price rebased to 100 at its first observation."""
    raw = read_table(spark, tables_dir, "price_history").filter(F.col("vs_currency") == vs_currency)
    pts = keep_last(raw, ["coin_id", "timestamp"], PRICE_ARRIVAL).select("coin_id", "timestamp", "price")
    return T.rebase_100(pts, ["coin_id"], "timestamp", "price").select("coin_id", "timestamp", "rebased")


def price_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and currency: last, min, max, mean, deviation, total return and
    coefficient of variation of the price."""
    pts = latest_prices(spark, tables_dir).select(*POINT, "price")
    stats = T.series_statistics(pts, SERIES, "timestamp", "price", change="ret")
    return stats.select(
        *SERIES, "last", "min", "max", "mean", "std", "ret", T.coefficient_of_variation("std", "mean").alias("cv")
    )


def coin_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and currency, the deepest drawdown from the running peak and when it
    was first reached."""
    pts = latest_prices(spark, tables_dir).select(*POINT, "price").filter(F.col("price").isNotNull())
    dd = T.drawdown(pts, SERIES, "timestamp", "price", long_series=True)
    trough = F.min(F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "timestamp")))
    return dd.groupBy(*SERIES).agg(
        trough.getField("drawdown").alias("max_drawdown"),
        trough.getField("timestamp").alias("trough_time"),
        F.count(F.lit(1)).alias("n_points"),
    )


def top_volume_history(spark: SparkSession, tables_dir: str, n: int = 5, vs_currency: str = "usd") -> DataFrame:
    """Daily volume history of the ``n`` coins with the largest total traded volume."""
    raw = read_table(spark, tables_dir, "price_history").filter(F.col("vs_currency") == vs_currency)
    pts = keep_last(raw, POINT, PRICE_ARRIVAL).select("coin_id", "timestamp", "total_volume")
    top = (
        pts.groupBy("coin_id")
        .agg(F.sum("total_volume").alias("_total"))
        .orderBy(F.desc_nulls_last("_total"), F.asc("coin_id"))
        .limit(n)
        .select("coin_id")
    )
    # ``top`` holds exactly n rows, so broadcasting it is bounded by the parameter.
    chosen = pts.join(F.broadcast(top), "coin_id", "left_semi")
    return (
        chosen.withColumn("day", utc_date("timestamp"))
        .groupBy("coin_id", "day")
        .agg(F.max_by("total_volume", "timestamp").alias("volume"))
    )


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily bars of every coin and currency, whatever the resolution of the
    fetches. Days are put together from their hours."""
    points = read_table(spark, tables_dir, "price_history").select(*POINT, "price", "total_volume", *ARRIVAL)
    kept = keep_last(points, POINT, (*ARRIVAL, "price", "total_volume")).where("price IS NOT NULL")
    return hourly_and_daily_bars(kept, SERIES, "timestamp", "price", "total_volume")


# Periods in days that the price service answers, besides all of it.
SERVICE_DAYS = (1, 7, 14, 30, 90, 180, 365)


def price_backfill_plan(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The runs of days without a price in every coin's history, up to the day before
    ``as_of`` (default: the latest fetch), and the shortest period to ask the price service for
    that reaches back to their beginning."""
    history = read_table(spark, tables_dir, "price_history")
    clock = F.max("fetch_datetime") if as_of is None else F.lit(as_of).cast("timestamp")
    now = history.agg(F.unix_micros(clock)).first()[0]
    covered = history.where("price IS NOT NULL").select(*SERIES, utc_date("timestamp").alias("day")).distinct()
    today = utc_date(F.timestamp_micros(F.lit(now)))
    following = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))  # one row per day
    gaps = covered.select(*SERIES, F.date_add("day", 1).alias("gap_start"), F.date_sub(F.least(F.coalesce(following, today), today), 1).alias("gap_end"))
    age = F.lit(now) - F.unix_micros(midnight("gap_start"))
    period = F.coalesce(*(F.when(age <= days * DAY_MICROS, str(days)) for days in SERVICE_DAYS), F.lit("max"))
    return gaps.where("gap_start <= gap_end").select("*", (F.date_diff("gap_end", "gap_start") + 1).cast("long").alias("n_days"), period.alias("fetch_days"))


def usd_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prices in dollars. A currency's rate on a day is the median of what coins cost in it
    and in dollars at the same instants; days without a rate take the latest earlier one."""
    points = keep_last(read_table(spark, tables_dir, "price_history").select(*POINT, "price", *ARRIVAL), POINT, (*ARRIVAL, "price"))
    in_usd = F.max(F.when(F.col("vs_currency") == "usd", F.col("price"))).over(Window.partitionBy("coin_id", "timestamp"))  # a row per currency
    quotes = points.select(*POINT, "price", utc_date("timestamp").alias("day"), in_usd.alias("usd"))
    both = quotes.where("vs_currency <> 'usd' AND price > 0 AND usd > 0")
    rates = both.groupBy("vs_currency", F.col("day").alias("rate_day")).agg(F.median(F.col("price") / F.col("usd")).alias("rate"))
    last = read_table(spark, tables_dir, "price_history").agg(utc_date(F.max("timestamp"))).first()[0]
    in_force = carried_by_day(rates.withColumn("_date", F.col("rate_day")), ["rate", "rate_day"], last, date="_date", keys=["vs_currency"])
    is_usd = F.col("vs_currency") == "usd"
    found = quotes.join(broadcast_if_small(in_force), ["vs_currency", "day"], "left")
    rate = F.when(is_usd, 1.0).otherwise(F.col("rate"))
    return found.select(*POINT, "price", rate.alias("rate"), F.when(is_usd, F.col("day")).otherwise(F.col("rate_day")).alias("rate_day"), (F.col("price") / rate).alias("price_usd"))
