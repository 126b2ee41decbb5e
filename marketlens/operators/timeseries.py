"""Per-series time-series operators over long tables ``(keys..., time, value)``.

Every operator takes the key columns, the time column and the value column by name, so
one call handles any number of coins, tickers or macro series at once. Inputs must be
unique on ``(keys, time)``; ``keep_last`` provides that.

Windows run per series ordered by time. A series here is already deduplicated to one row
per instant (or date), so its length is bounded by its calendar, not by how often it was
fetched; whole-series summaries use grouped aggregates, which combine map-side. Daily and
monthly series fit one task easily. For series sampled every few minutes, where one coin
can hold a large share of all rows, the row-window operators take ``long_series`` (or
``chunk_rows`` for frames) and run per (series, day) or per fixed-size row chunk instead
(``marketlens.operators.longseries``), with equal results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div
from marketlens.operators import longseries as L


def _w(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(F.col(time).asc())


def _w_run(keys: Sequence[str], time: str):
    return _w(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(keys: Sequence[str], time: str, value: str) -> Column:
    """The last non-null value up to and including the row (NULL before the first)."""
    return F.last(F.col(value), ignorenulls=True).over(_w_run(keys, time))


def simple_returns(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    *,
    periods: int = 1,
    fill: bool = True,
    scale: float = 1.0,
    out: str = "ret",
    long_series: bool = False,
) -> DataFrame:
    """``x / x[periods rows earlier] - 1`` per series, times ``scale``.

    With ``fill`` (the default) nulls are carried forward first, so a missing value after a
    known one gives 0 and the next row is measured from the last known value. A zero base
    gives NULL instead of infinity. With ``long_series`` the windows run per (series, day)
    and the row position ``_pos`` is kept for later row windows.
    """
    tmp = "_filled"
    if long_series:
        ctx = L.with_context(df, keys, time, value)
        base = L.forward_fill(keys, time, value) if fill else F.col(value)
        before = F.col("_known_before") if fill else F.col("_last_before")
        filled = ctx.withColumn(tmp, base).withColumn(L.POS, L.position(keys, time))
        if periods == 1:
            out_df = L.drop_context(filled.withColumn("_prev", L.previous(keys, time, tmp, first_in_bucket=before)))
        else:
            out_df = L.lag(L.drop_context(filled), keys, tmp, periods=periods, out="_prev")
        prev = F.col("_prev")
    else:
        base = forward_fill(keys, time, value) if fill else F.col(value)
        out_df = df.withColumn(tmp, base)
        prev = F.lag(F.col(tmp), periods).over(_w(keys, time))
    ratio = safe_div(F.col(tmp), prev) - F.lit(1.0)
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return out_df.withColumn(out, ratio).drop(tmp, "_prev")


def growth_rate(
    df: DataFrame, keys: Sequence[str], time: str, value: str, *, periods: int = 12, out: str = "growth"
) -> DataFrame:
    """Percent change over ``periods`` rows, nulls carried forward."""
    return simple_returns(df, keys, time, value, periods=periods, fill=True, scale=100.0, out=out)


def drawdown(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    *,
    out: str = "drawdown",
    long_series: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """``(value - peak) / peak * 100`` with ``peak`` the running maximum since the series'
    first row, in that order of operations; NULL where the peak is 0. Never positive.
    With ``long_series`` the running peak is computed per (series, bucket): a UTC day
    unless ``bucket`` gives another cut of the time axis."""
    if long_series:
        ctx = L.with_context(df, keys, time, value, bucket=bucket)
        peaked = ctx.withColumn("_peak", L.running_max(keys, time, value))
        peak = F.col("_peak")
        return L.drop_context(peaked.withColumn(out, safe_div(F.col(value) - peak, peak) * F.lit(100.0))).drop("_peak")
    peak = F.max(F.col(value)).over(_w_run(keys, time))
    return df.withColumn(out, safe_div(F.col(value) - peak, peak) * F.lit(100.0))


def rolling_volatility(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    ret: str,
    *,
    window: int = 30,
    periods_per_year: float = 365.0,
    out: str = "vol",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Sample deviation of the last ``window`` returns times ``sqrt(periods_per_year) * 100``;
    NULL unless all ``window`` returns in the frame are present. With ``chunk_rows`` the
    frames are computed over row chunks of a long series."""
    scale = F.lit(math.sqrt(periods_per_year) * 100.0)
    if chunk_rows:
        pos = L.positions(df, keys, time)
        aggs = {"_n": F.count(F.col(ret)), "_sd": F.stddev_samp(F.col(ret))}
        rolled = L.rolling(pos, keys, window=window, chunk_rows=chunk_rows, aggregates=aggs)
        return rolled.withColumn(out, F.when(F.col("_n") == F.lit(window), F.col("_sd") * scale)).drop("_n", "_sd")
    frame = _w(keys, time).rowsBetween(-(window - 1), Window.currentRow)
    full = F.count(F.col(ret)).over(frame) == F.lit(window)
    vol = F.stddev_samp(F.col(ret)).over(frame) * scale
    return df.withColumn(out, F.when(full, vol))


def annualized_volatility(
    returns: DataFrame, keys: Sequence[str], ret: str = "ret", *, periods_per_year: float = 365.0
) -> DataFrame:
    """Whole-history deviation of each series' returns, annualised, in percent."""
    return returns.groupBy(*keys).agg(
        (F.stddev_samp(ret) * F.lit(math.sqrt(periods_per_year) * 100.0)).alias("vol"),
        F.count(ret).alias("n_returns"),
    )


def rebase_100(df: DataFrame, keys: Sequence[str], time: str, value: str, *, out: str = "rebased") -> DataFrame:
    """``value / first value * 100``, the first value being the one at the earliest time,
    even if NULL.

    The first value comes from a grouped aggregate joined back on the keys, so a series
    that is very long never has to sit in one window task.
    """
    first = df.groupBy(*keys).agg(F.min_by(F.col(value), F.col(time)).alias("_first"))
    return df.join(first, list(keys), "inner").withColumn(
        out, safe_div(F.col(value), F.col("_first")) * F.lit(100.0)
    ).drop("_first")


def series_statistics(
    df: DataFrame, keys: Sequence[str], time: str, value: str, *, change: str = "change_pct"
) -> DataFrame:
    """Per series: last, min, max, mean, sample deviation and ``(last / first - 1) * 100``.

    First and last are the values at the earliest and latest time and may be NULL; the
    other statistics skip nulls.
    """
    v, t = F.col(value), F.col(time)
    first, last = F.min_by(v, t), F.max_by(v, t)
    return df.groupBy(*keys).agg(
        last.alias("last"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        ((safe_div(last, first) - F.lit(1.0)) * F.lit(100.0)).alias(change),
    )


def coefficient_of_variation(std: str | Column, mean: str | Column) -> Column:
    """``std / mean * 100``; NULL when the mean is 0 or the deviation is NULL."""
    return safe_div(std, mean) * F.lit(100.0)


def linear_trend(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Least-squares line of value against the 0-based row number after dropping nulls,
    with fitted values; series with fewer than two rows give nothing.

    The row number is a window per series; the coefficients are grouped aggregates,
    which combine map-side, joined back on the series key."""
    kept = df.filter(F.col(value).isNotNull())
    numbered = kept.withColumn("x", (F.row_number().over(_w(keys, time)) - 1).cast("bigint"))
    xd = F.col("x").cast("double")
    fit = (
        numbered.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.regr_slope(F.col(value), xd).alias("slope"),
            F.regr_intercept(F.col(value), xd).alias("intercept"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    return numbered.join(fit, list(keys), "inner").withColumn("fitted", F.col("intercept") + F.col("slope") * xd)


def coverage(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Per series: row count (nulls included), first and last time, value at the last time."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
        F.max_by(F.col(value), F.col(time)).alias("last_value"),
    )


def latest_observation(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Per series: the latest row even if its value is NULL, and the latest non-null row."""
    v, t = F.col(value), F.col(time)
    valid_t = F.when(v.isNotNull(), t)
    return df.groupBy(*keys).agg(
        F.max(t).alias("last_date"),
        F.max_by(v, t).alias("last_value"),
        F.max(valid_t).alias("last_valid_date"),
        F.max_by(v, valid_t).alias("last_valid_value"),
    )


FREQUENCIES = ("d", "w", "bw", "m", "q", "sa", "a")
METHODS = ("avg", "sum", "eop")

# Fortnights are counted from this Monday.
_FORTNIGHT_EPOCH = date(1970, 1, 5)


def period_start(d: str | Column, frequency: str) -> Column:
    """First day of the period holding date ``d``: weeks start on Monday, fortnights count
    from 1970-01-05, the rest start on their calendar first day."""
    d = F.col(d) if isinstance(d, str) else d
    if frequency == "d":
        return d
    if frequency == "w":
        return F.date_trunc("week", d).cast("date")
    if frequency == "bw":
        days = F.datediff(d, F.lit(_FORTNIGHT_EPOCH))
        return F.date_add(F.lit(_FORTNIGHT_EPOCH), (F.floor(days / F.lit(14)) * F.lit(14)).cast("int"))
    if frequency == "m":
        return F.trunc(d, "month")
    if frequency == "q":
        return F.trunc(d, "quarter")
    if frequency == "sa":
        return F.make_date(F.year(d), F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))
    if frequency == "a":
        return F.trunc(d, "year")
    raise ValueError(f"unknown frequency {frequency!r}; expected one of {FREQUENCIES}")


def resample(
    df: DataFrame, keys: Sequence[str], time: str, value: str, *, frequency: str = "m", method: str = "avg"
) -> DataFrame:
    """Downsample to a coarser frequency, one row per series and period that holds a row.

    ``avg`` and ``sum`` skip nulls; ``eop`` is the last non-null value by time. A period
    whose values are all NULL gives NULL.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")
    v = F.col(value)
    if method == "avg":
        agg = F.avg(v)
    elif method == "sum":
        agg = F.sum(v)
    else:
        agg = F.max_by(v, F.when(v.isNotNull(), F.col(time)))
    return (
        df.withColumn("period_start", period_start(time, frequency))
        .groupBy(*keys, "period_start")
        .agg(agg.alias(value))
    )


def as_map(df: DataFrame, keys: Sequence[str], time: str, value: str, *, out: str = "values") -> DataFrame:
    """Each series as one map from ``YYYY-MM-DD`` text to value (NULL values kept).

    Input must be unique on ``(keys, time)``.
    """
    entry = F.struct(F.date_format(F.col(time), "yyyy-MM-dd").alias("k"), F.col(value).alias("v"))
    return df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(out))


def date_range(
    df: DataFrame,
    time: str,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
    days: int | None = None,
    as_of: date | str | None = None,
) -> DataFrame:
    """Rows whose time lies within inclusive bounds; ``days`` means ``[as_of - days, as_of]``.

    The bounds are literals, so the filter is pushed down to the Parquet scan.
    """
    if days is not None:
        if as_of is None:
            raise ValueError("days needs as_of")
        end = F.lit(as_of).cast("date")
        start = F.date_sub(end, days)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= (start if isinstance(start, Column) else F.lit(start).cast("date")))
    if end is not None:
        cond = cond & (F.col(time) <= (end if isinstance(end, Column) else F.lit(end).cast("date")))
    return df.filter(cond)
