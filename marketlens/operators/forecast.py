"""Chance that a series will be in a bear market some trading days later.

What counts is how far the price is from the bear market's threshold, in terms of how far it
usually moves in that time. Past days are sorted into buckets of that distance, and the share
of them that a bear market followed is the forecast for new days of the same bucket. All of it
is windows over single series and one small grouped table.
"""

from __future__ import annotations

from datetime import date as Date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bear market begins at this share of the highest price so far.
BEAR_AT = 0.8
SAME = 1e-9
# Days whose moves tell how far a price usually moves.
MOVES = 60
# Buckets per usual move, and how many usual moves away the outermost ones are.
PER_MOVE, FURTHEST = 4, 5
# A bucket's share leans on the plain share of its label as if that came from so many days.
LEAN = 50


def bear_days(prices: DataFrame, horizon: int, *, key: str = "ticker", time: str = "date", price: str = "adj_close") -> DataFrame:
    """``key``, ``time``, ``bear_now``, ``bear_later`` and ``later`` (the state ``horizon`` rows on and
    its date, null if there is none yet), and ``bucket``, the distance from the threshold; null
    where no move is known. ``prices`` has one row per key and time, none with a null price."""
    order = Window.partitionBy(key).orderBy(time)  # one row per trading day
    peak, p = F.col("_peak"), F.col(price)
    rows = prices.select(key, time, price, F.max(price).over(order).alias("_peak"), F.lag(price).over(order).alias("_before"))
    rows = rows.withColumn("bear_now", (peak != 0) & (p <= BEAR_AT * (1 + SAME) * peak))
    rows = rows.withColumn("_move", F.when((p > 0) & (F.col("_before") > 0), F.ln(p / F.col("_before"))))
    usual = F.sqrt(F.avg(F.col("_move") * F.col("_move")).over(order.rowsBetween(1 - MOVES, Window.currentRow)) * horizon)
    rows = rows.withColumn("_usual", usual)
    distance = F.when((F.col("_usual") > 0) & (p > 0) & (peak > 0), F.ln(p / (BEAR_AT * peak)) / F.col("_usual"))
    bucket = F.floor(F.least(F.greatest(distance, F.lit(-FURTHEST)), F.lit(FURTHEST)) * PER_MOVE).cast("int")
    return rows.select(key, time, "bear_now", F.lead("bear_now", horizon).over(order).alias("bear_later"), F.lead(time, horizon).over(order).alias("later"), bucket.alias("bucket"))


def bear_forecast(days: DataFrame, split: Date, *, time: str = "date") -> DataFrame:
    """The rows of ``days`` from ``split`` on with ``p_bear``, and ``p_simple``, the plain share of
    days in the same state that a bear market followed. Both are learned from outcomes before
    ``split``; without any, they are 0.5."""
    past = days.where(F.col("later") < F.lit(split)).groupBy("bear_now", "bucket").agg(F.count("*").alias("n"), F.count_if("bear_later").alias("bears"))
    state = Window.partitionBy("bear_now")  # a row per bucket
    share = F.sum("bears").over(state) / F.sum("n").over(state)
    learned = past.select("bear_now", "bucket", share.alias("share"), ((F.col("bears") + LEAN * share) / (F.col("n") + LEAN)).alias("p"))
    by_bucket = learned.select(F.col("bear_now").alias("_now"), F.col("bucket").alias("_bucket"), "p")
    by_state = learned.select("bear_now", "share").distinct()
    # At most two states and some forty buckets.
    known = days.where(F.col(time) >= F.lit(split)).join(F.broadcast(by_state), "bear_now", "left")
    known = known.join(F.broadcast(by_bucket), (F.col("bear_now") == F.col("_now")) & F.col("bucket").eqNullSafe(F.col("_bucket")), "left")
    simple = F.coalesce("share", F.lit(0.5))
    return known.select(*days.columns, F.coalesce("p", simple).alias("p_bear"), simple.alias("p_simple"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: known outcomes, and the mean squared error of the forecast and of the simple one."""
    outcome = F.col("bear_later").cast("int")
    error, simple = (F.avg((F.col(p) - outcome) * (F.col(p) - outcome)) for p in ("p_bear", "p_simple"))
    return forecast.where("bear_later IS NOT NULL").agg(F.count("*").alias("n_days"), error.alias("error"), simple.alias("simple_error"))
