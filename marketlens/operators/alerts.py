"""Falls of a price below its recent high."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date

# Relative difference below which two prices count as equal.
SAME = 1e-9
_DAY_MICROS = 86_400_000_000


def _runs(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``rows`` with ``_run``, which numbers unbroken runs of equal ``falling`` within ``keys``."""
    order = Window.partitionBy(*keys).orderBy(time)
    breaks = (~F.lag("falling").over(order).eqNullSafe(F.col("falling"))).cast("int")
    return rows.withColumn("_break", breaks).withColumn("_run", F.sum("_break").over(order))


def price_drops(points: DataFrame, keys: Sequence[str], *, drop: float = 0.1, time: str = "timestamp", price: str = "price") -> DataFrame:
    """One row per unbroken run of prices that are ``drop`` or more below the highest price of
    the 24 hours before: ``keys``, ``alert_time``, ``price`` and ``high_24h`` of its first row,
    ``lowest_price``, and ``recovered_at``, the time of the next price after the run.

    ``points`` has one row per ``keys`` and time, and no null prices. Each day of a series is
    searched by itself, with the rows of the day before copied in, as 24 hours reach no
    further. Only the runs of a day are then put together over the whole series.
    """
    day = utc_date(time)
    places = F.array(F.struct(day.alias("_day"), F.lit(True).alias("_own")), F.struct(F.date_add(day, 1).alias("_day"), F.lit(False).alias("_own")))
    copied = points.select(*keys, time, price, F.inline(places))
    latest = Window.partitionBy(*keys, "_day").orderBy(F.unix_micros(time)).rangeBetween(-_DAY_MICROS, Window.currentRow)
    rows = copied.withColumn("high_24h", F.max(price).over(latest)).where("_own")
    falling = (F.col("high_24h") > 0) & (F.col(price) <= (1 - drop) * (1 + SAME) * F.col("high_24h"))
    rows = rows.select(*keys, "_day", F.col(time).alias("alert_time"), F.col(price).alias("price"), "high_24h", F.col(price).alias("lowest_price"), falling.alias("falling"))

    def first(column: str) -> Column:
        return F.min_by(column, "alert_time").alias(column)

    joined = [first("price"), first("high_24h"), F.min("lowest_price").alias("lowest_price"), F.min("alert_time").alias("alert_time")]
    daily = _runs(rows, [*keys, "_day"], "alert_time").groupBy(*keys, "_day", "_run", "falling").agg(*joined).drop("_run")
    whole = _runs(daily, keys, "alert_time").groupBy(*keys, "_run", "falling").agg(*joined)
    after = F.lead("alert_time").over(Window.partitionBy(*keys).orderBy("alert_time"))
    return whole.withColumn("recovered_at", after).where("falling").select(*keys, "alert_time", "price", "high_24h", "lowest_price", "recovered_at")
