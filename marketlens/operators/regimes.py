"""Market regime labelling: drawdown from the running peak, bull/bear, volatility level and
their combination, plus the queries users ask of the labelled table.

Boundaries: a drawdown of exactly -20 is Bear and a volatility close of exactly 30 is
High. A NULL input gives a NULL label rather than falling through to a default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import broadcast_if_small, drop_missing, keep_last
from marketlens.operators.timeseries import drawdown

BAR_ARRIVAL = ("fetch_datetime", "batch_id")

REGIME_COLUMNS = (
    "date",
    "sp500_close",
    "vix_close",
    "drawdown",
    "bull_bear_regime",
    "vix_regime",
    "market_regime",
)


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the latest fetch, then the largest landing id."""
    return keep_last(bars, ["ticker", "date"], BAR_ARRIVAL)


def index_volatility_align(
    bars: DataFrame,
    *,
    index_ticker: str = "^XMI",
    vol_ticker: str = "^XVL",
    index_field: str = "adj_close",
    vol_field: str = "close",
) -> DataFrame:
    """Pair the index close with the volatility close on equal dates; dates where either
    kept value is missing or NULL are dropped, so a missing day never shifts another.

    The latest bar of each ticker and date is picked inside one grouped aggregate on date
    (``max_by`` over the arrival order), so the pairing costs a single shuffle.
    """
    t = F.col("ticker")
    order = F.struct(*[F.col(c) for c in BAR_ARRIVAL])
    idx = F.max_by(F.when(t == index_ticker, F.col(index_field)), F.when(t == index_ticker, order))
    vol = F.max_by(F.when(t == vol_ticker, F.col(vol_field)), F.when(t == vol_ticker, order))
    paired = bars.filter(t.isin(index_ticker, vol_ticker)).groupBy("date").agg(
        idx.alias("index_close"), vol.alias("vol_close")
    )
    return drop_missing(paired, ["index_close", "vol_close"])


def bull_bear_label(dd: str | Column, *, bear_at: float = -20.0) -> Column:
    dd = F.col(dd) if isinstance(dd, str) else dd
    return F.when(dd.isNull(), F.lit(None).cast("string")).when(dd <= bear_at, "Bear").otherwise("Bull")


def volatility_label(v: str | Column, *, medium_at: float = 20.0, high_at: float = 30.0) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < medium_at, "Low_Volatility")
        .when(v < high_at, "Medium_Volatility")
        .otherwise("High_Volatility")
    )


def combined_regime(bull_bear: str | Column, vol: str | Column) -> Column:
    """Bull+Low: Bull_Low_Vol; other Bull: Bull_High_Vol; Bear+High: Bear_High_Vol; any other
    Bear (Low included): Bear_Medium_Vol."""
    bb = F.col(bull_bear) if isinstance(bull_bear, str) else bull_bear
    vr = F.col(vol) if isinstance(vol, str) else vol
    return (
        F.when(bb.isNull() | vr.isNull(), F.lit(None).cast("string"))
        .when((bb == "Bull") & (vr == "Low_Volatility"), "Bull_Low_Vol")
        .when(bb == "Bull", "Bull_High_Vol")
        .when(vr == "High_Volatility", "Bear_High_Vol")
        .otherwise("Bear_Medium_Vol")
    )


def label_regimes(aligned: DataFrame, *, keys: Sequence[str] = (), bear_at: float = -20.0) -> DataFrame:
    """The regime table from ``(keys..., date, index_close, vol_close)``.

    ``keys`` (e.g. a market column) lets one call label several markets; the running peak
    is taken over each market's whole input, before any output date filter.
    """
    # One row per trading day: a market's whole history is bounded by the calendar, so
    # its running peak is one ordered window per market. (For longer series, drawdown's
    # ``long_series`` path carries peaks between time buckets instead.)
    out = drawdown(aligned, list(keys), "date", "index_close")
    out = (
        out.withColumn("bull_bear_regime", bull_bear_label("drawdown", bear_at=bear_at))
        .withColumn("vix_regime", volatility_label("vol_close"))
        .withColumn("market_regime", combined_regime("bull_bear_regime", "vix_regime"))
    )
    return out.select(
        *keys,
        "date",
        F.col("index_close").alias("sp500_close"),
        F.col("vol_close").alias("vix_close"),
        "drawdown",
        "bull_bear_regime",
        "vix_regime",
        "market_regime",
    )


def market_regimes(bars: DataFrame, **align) -> DataFrame:
    """Closes in, the seven-column regime table out."""
    return label_regimes(index_volatility_align(bars, **align))


def regime_statistics(regimes: DataFrame, *, label: str = "market_regime", keys: Sequence[str] = ()) -> DataFrame:
    """Days per regime and their share of all days, rounded half away from zero to 2
    decimals; most frequent first."""
    counts = regimes.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy(*keys))
    return (
        counts.withColumn("percentage", F.round(F.col("days") / total * F.lit(100.0), 2))
        .withColumnRenamed(label, "regime")
        .orderBy(F.desc("days"), F.asc("regime"))
    )


def regime_distribution(
    regimes: DataFrame,
    labels: Sequence[str] = ("bull_bear_regime", "vix_regime", "market_regime"),
) -> DataFrame:
    """Day count and share of every value of each label column, from one scan."""
    long = regimes.unpivot([], list(labels), "label", "value")
    counts = long.groupBy("label", "value").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("label"))
    return counts.withColumn("share", F.col("days") / total * F.lit(100.0))


def regime_periods(
    regimes: DataFrame, *, label: str = "bull_bear_regime", time: str = "date", keys: Sequence[str] = ()
) -> DataFrame:
    """Maximal runs of consecutive rows with the same label (gaps and islands).

    Duration counts rows, not calendar days, so durations sum to the row count.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    changed = ~F.col(label).eqNullSafe(F.lag(label).over(w))
    run = F.sum(F.when(changed, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        regimes.withColumn("_period", run)
        .groupBy(*keys, "_period")
        .agg(
            F.min(time).alias("start_date"),
            F.max(time).alias("end_date"),
            F.first(label).alias("regime"),
            F.count(F.lit(1)).alias("duration_days"),
        )
        .drop("_period")
    )


def regime_filter(regimes: DataFrame, regime: str, *, label: str = "market_regime") -> DataFrame:
    return regimes.filter(F.col(label) == F.lit(regime))


def month_starts(spark, start: str, end: str) -> DataFrame:
    """One row per first day of a month from ``start`` to ``end``; a parameter table."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))).alias(
            "date"
        )
    )


def regime_for_dates(regimes: DataFrame, dates: DataFrame) -> DataFrame:
    """The regime row of each requested date, on exactly that date; misses give nothing.

    A short list of requested dates is broadcast; a long one is left to the planner.
    """
    return regimes.join(broadcast_if_small(dates.select("date").distinct()), "date", "left_semi")
