"""Null-safe arithmetic, strict parsers and keep-last deduplication.

Every helper returns a Column (or a DataFrame for the dedupe helpers) and works with ANSI
mode on: nothing here raises on bad input, a bad value becomes NULL instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of landed rows: later fetch first, then the larger landing id, then the
# position inside the payload.
ARRIVAL = ("fetch_datetime", "batch_id", "seq")

# Arrival order of price rows. One landing can be recorded twice under the same arrival key
# with different values (a null cap in one copy); the copy with more and larger values wins,
# so the kept row never depends on the order in which files are scanned.
PRICE_ARRIVAL = (*ARRIVAL, "price", "market_cap", "total_volume", "data_source")

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never an error, never infinity)."""
    return F.try_divide(col(a), col(b))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def format_utc(ts: str | Column, fmt: str, session_time_zone: str) -> Column:
    """An instant written in UTC with a datetime pattern, whatever the session time zone
    (``session_time_zone`` is the session's ``spark.sql.session.timeZone``)."""
    return F.date_format(F.to_utc_timestamp(col(ts), session_time_zone), fmt)


def parse_ymd(text: str | Column) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD, else NULL."""
    t = col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_plain_number(text: str | Column) -> Column:
    """Text holding a plain decimal number (optional sign, digits, optional fraction) as a
    double; '.', '', thousands separators, words and NaN give NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), t.try_cast("double"))


# Date, then optionally hours and minutes, seconds, and hours and minutes of an offset.
_INSTANT = r"^(\d{4}-\d{2}-\d{2})([T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?\s*([Zz]|([+-]\d{2}):?(\d{2})?)?)?$"

# Milliseconds of the years 1 to 9999, the range of timestamps.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def instant_of_millis(millis: str | Column) -> Column:
    """Epoch milliseconds (any numeric type) as an instant; NULL beyond the years 1 to 9999."""
    ms = col(millis)
    return F.when(ms.between(*_MILLIS_RANGE), F.timestamp_millis(ms.cast("bigint")))


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 date-time text as a UTC instant. Text without an offset is read as UTC,
    whatever the session time zone, and a date alone is its midnight. Unparseable text gives
    NULL."""
    t = F.trim(col(text))


    def part(group: int, absent: str) -> Column:
        found = F.regexp_extract(t, _INSTANT, group)
        return F.when(found == "", F.lit(absent)).otherwise(found)

    hours = part(7, "+00")
    written = F.concat(part(1, ""), F.lit("T"), part(3, "00:00"), part(4, ":00"), hours, F.lit(":"), part(8, "00"))
    return F.when(t.rlike(_INSTANT), F.try_to_timestamp(written))


# Largest dimension table marked for broadcast without asking Spark's size estimate.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the small
    dimension tables it is meant for (a series registry, a sentiment lexicon). Beyond the
    bound the join is left to adaptive execution, which picks broadcast or sort-merge from
    runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows without a NULL (or NaN) in any column, or in the ``subset`` columns."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per key: the row that is largest in ``order`` (the latest arrival).

    Written as ``row_number() = 1`` so that Spark plans a partial WindowGroupLimit before
    the shuffle: repeated fetches of a hot key are cut down map-side, not in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def global_position(df: DataFrame, order: Sequence[Column], *, out: str = "pos") -> DataFrame:
    """A 1-based position of every row in a total order, computed without moving all rows
    into one task: rows are range-partitioned and sorted, each partition counts its rows,
    the (tiny) table of partition counts gives every partition its offset, and a row's
    position is its partition's offset plus its index inside the partition.

    The sorted rows are written to the session's checkpoint folder first. Sorting twice could
    cut the rows at different places, and counts and positions would not agree.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's index inside the partition in the lower 33 bits.
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    # One row per partition of the sort: its size is bounded by the partition count.
    return (
        ranked.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(out, (F.col("_offset") + index + 1).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
