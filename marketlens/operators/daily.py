"""What was the case on each calendar day: closes, labels that stay in force, and values as
they were known at the time.

Days are UTC days. A table with a row per day is small, as it grows with the calendar and not
with the data, so joining it to large tables costs no shuffle of those.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date as Date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, col, keep_last, utc_date


def midnight(day: str | Column) -> Column:
    """The instant at which a UTC day begins, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(col(day)).cast("bigint") * 86_400_000_000)


def daily_closes(prices: DataFrame, keys: Sequence[str], *, time: str = "timestamp", price: str = "price") -> DataFrame:
    """``keys``, ``day`` and ``close``: the last non-null price of each day, after repeated
    fetches of a point are settled."""
    points = keep_last(prices.select(*keys, time, price, *ARRIVAL), [*keys, time], (*ARRIVAL, price))
    points = points.where(F.col(price).isNotNull()).withColumn("day", utc_date(time))
    return points.groupBy(*keys, "day").agg(F.max_by(price, time).alias("close"))


def _each_day(rows: DataFrame, first: Column, after: Column, *columns: str) -> DataFrame:
    """A row for each day from ``first`` up to, but not including, ``after``."""
    rows = rows.withColumn("_first", first).withColumn("_after", after).where("_first < _after")
    return rows.select(*columns, F.explode(F.sequence("_first", F.date_sub("_after", 1))).alias("day"))


def carried_by_day(table: DataFrame, columns: Sequence[str], last_day: Date | None, *, date: str = "date", keys: Sequence[str] = ()) -> DataFrame:
    """The row in force on each day up to ``last_day``: that of the latest date on or before it.
    ``table`` has one row per date (and ``keys``), and so few that one task can order them."""
    following = F.lead(date).over(Window.partitionBy(*keys).orderBy(date))
    end = F.date_add(F.lit(last_day).cast("date"), 1)
    return _each_day(table, F.col(date), F.least(following, end), *keys, *columns)


def known_by_day(
    observations: DataFrame, series: str, last_day: Date | None, *, date: str = "date", value: str = "value", fetched: str = "fetch_datetime"
) -> DataFrame:
    """``series``, ``day`` and ``value``: the value of the latest observation date, as it was
    known at the end of each day from the first fetch to ``last_day``.

    Two times matter: the date that an observation is for, and when it was fetched. Of the
    fetches up to a day, the latest one of each date counts, and dates whose value is null
    then are passed over. So a later fetch never changes an earlier day.

    Each value is in force for the days from its fetch until it is revised. For most of these
    days a later date hides it. From the day on which some later date has a value that is never
    taken back, it is hidden for good, so only the days before need a row: about one row per
    day and series in all, where comparing days with fetches would pair them all.
    """
    at_end_of_day = observations.groupBy(series, date, utc_date(fetched).alias("_from")).agg(
        F.max_by(value, F.struct(*ARRIVAL, value)).alias("_value")
    )
    by_date = Window.partitionBy(series, date).orderBy("_from")
    before = F.lag("_value").over(by_date)
    revised = at_end_of_day.withColumn("_same", F.lag("_from").over(by_date).isNotNull() & before.eqNullSafe(F.col("_value"))).where("NOT _same")
    spans = revised.withColumn("_to", F.lead("_from").over(by_date)).where("_value IS NOT NULL")
    later = Window.partitionBy(series).orderBy(-F.unix_date(date)).rangeBetween(Window.unboundedPreceding, -1)
    hidden = F.min(F.when(F.col("_to").isNull(), F.col("_from"))).over(later)
    spans = spans.withColumn("_hidden", hidden)
    end = F.date_add(F.lit(last_day).cast("date"), 1)
    days = _each_day(spans, F.col("_from"), F.least("_to", "_hidden", end), series, date, "_value")
    return days.groupBy(series, "day").agg(F.max_by("_value", date).alias("value"))
