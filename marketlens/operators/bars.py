"""Open, high, low and close of points in time.

A bar can be put together from the bars of its parts: the first one's open, the highest high,
the lowest low, the last one's close. So the points are read once, for hours, and a day is made
from at most 24 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _start(micros: Column, length: int) -> Column:
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))


def hourly_and_daily_bars(points: DataFrame, keys: Sequence[str], time: str, price: str, volume: str) -> DataFrame:
    """One row per series, ``interval`` (``hourly`` or ``daily``) and ``bar_start`` with a point.

    Bars are whole UTC hours and days, and a point on a boundary belongs to the bar that
    starts there. ``volume`` is that of the latest point: it trails behind by a day and can't
    be summed. ``points`` has one row per series and time, without null prices.
    """
    hours = points.groupBy(*keys, _start(F.unix_micros(time), HOUR_MICROS).alias("bar_start")).agg(
        F.min_by(price, time).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, time).alias("close"), F.max_by(volume, time).alias("volume"), F.count("*").alias("n_points"),
    )
    fields = ["bar_start", "open", "high", "low", "close", "volume", "n_points"]
    days = hours.groupBy(*keys, _start(F.unix_micros("bar_start"), DAY_MICROS).alias("day")).agg(
        F.min_by("open", "bar_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"), F.max_by("volume", "bar_start").alias("volume"), F.sum("n_points").alias("n_points"),
        F.collect_list(F.struct(F.lit("hourly").alias("interval"), *fields)).alias("hours"),
    )
    day = F.struct(F.lit("daily").alias("interval"), F.col("day").alias("bar_start"), *fields[1:])
    return days.select(*keys, F.inline(F.concat("hours", F.array(day))))
