"""Jobs over daily bars: the market regime table and what users ask of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import drop_missing as drop_missing_rows
from marketlens.operators import regimes as R
from marketlens.operators.timeseries import drawdown as drawdown_op
from marketlens.plans.common import new_run_id, work_dir
from marketlens.sinks.lake import export_csv
from marketlens.sources.tables import read_table

INDEX_TICKER = "^XMI"
VOL_TICKER = "^XVL"
# Price fields a complete daily bar must carry (volume is absent for index tickers).
BAR_FIELDS = ("open", "high", "low", "close", "adj_close")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def regime_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-column regime table of the broad index and its volatility index."""
    return R.market_regimes(_bars(spark, tables_dir), index_ticker=INDEX_TICKER, vol_ticker=VOL_TICKER)


def market_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: label each trading day with drawdown, bull/bear, volatility level and the
    combined regime, and export the table as a headed CSV that replaces the previous
    export. The labelled table is checkpointed to the shared work folder once, so the
    export and the returned DataFrame read the same result."""
    root = work_dir(spark)
    table = regime_table(spark, tables_dir).checkpoint(eager=True)
    export_csv(table, f"{root}/marketlens/exports", "market_regimes", new_run_id())
    return table


def index_volatility_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index close paired with the volatility close by date."""
    return R.index_volatility_align(_bars(spark, tables_dir), index_ticker=INDEX_TICKER, vol_ticker=VOL_TICKER)


def regime_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and share of days in each combined regime, most frequent first."""
    return R.regime_statistics(regime_table(spark, tables_dir))


def regime_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day count and share of every value of the three labels."""
    return R.regime_distribution(regime_table(spark, tables_dir))


def regime_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken bull and bear runs with their length in trading days."""
    return R.regime_periods(regime_table(spark, tables_dir)).select(
        "start_date", "end_date", "regime", "duration_days"
    )


def regime_filter(spark: SparkSession, tables_dir: str, regime: str = "Bear_High_Vol") -> DataFrame:
    """All trading days in one combined regime."""
    return R.regime_filter(regime_table(spark, tables_dir), regime)


def regime_for_date(
    spark: SparkSession, tables_dir: str, start: str = "2018-01-01", end: str = "2026-12-01"
) -> DataFrame:
    """The regime of every first day of a month in a range; non-trading days give nothing."""
    dates = R.month_starts(spark, start, end)
    return R.regime_for_dates(regime_table(spark, tables_dir), dates).select("date", "drawdown", "market_regime")


def volatility_label(spark: SparkSession, tables_dir: str, ticker: str = VOL_TICKER) -> DataFrame:
    """Low, medium or high label of each daily volatility-index close."""
    bars = _bars(spark, tables_dir).filter(F.col("ticker") == ticker)
    return R.latest_bars(bars).select("date", "close", R.volatility_label("close").alias("label"))


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent drawdown from the running peak of every ticker's daily close."""
    bars = R.latest_bars(_bars(spark, tables_dir).select("ticker", "date", "close", "fetch_datetime", "batch_id"))
    kept = bars.filter(F.col("close").isNotNull())
    return drawdown_op(kept, ["ticker"], "date", "close").select("ticker", "date", "close", "drawdown")


def bull_bear_label(spark: SparkSession, tables_dir: str, bear_at: float = -20.0) -> DataFrame:
    """Bull or bear label of every ticker's trading day: Bear when the drawdown from the
    running peak of the close is at or below ``bear_at`` percent."""
    return drawdown(spark, tables_dir).select(
        "ticker", "date", "drawdown", R.bull_bear_label("drawdown", bear_at=bear_at).alias("bull_bear_regime")
    )


def combined_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined regime of every paired trading day from its bull/bear and
    volatility labels."""
    return regime_table(spark, tables_dir).select("date", "bull_bear_regime", "vix_regime", "market_regime")


def drop_missing(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = BAR_FIELDS) -> DataFrame:
    """The latest bar of every ticker and date, keeping only bars where every price field
    is present."""
    bars = R.latest_bars(_bars(spark, tables_dir))
    return drop_missing_rows(bars, list(fields)).select("ticker", "date", *fields, "volume")


def regime_transitions(spark: SparkSession, tables_dir: str, indices: Sequence[str] | None = None) -> DataFrame:
    """How often each combined regime of an index was followed by each other one, or by
    itself, on its next trading day. All tickers but the volatility index are taken for an
    index by default."""
    bars = R.latest_bars(_bars(spark, tables_dir).select("ticker", "date", "adj_close", "close", *R.BAR_ARRIVAL))
    chosen = F.col("ticker").isin(*indices) if indices is not None else F.col("ticker") != VOL_TICKER
    volatility = bars.where(F.col("ticker") == VOL_TICKER).select("date", F.col("close").alias("vol_close"))
    # The volatility index has one row per trading day.
    paired = bars.where(chosen).select("ticker", "date", F.col("adj_close").alias("index_close")).join(F.broadcast(volatility), "date").dropna()
    labelled = R.label_regimes(paired, keys=["ticker"])
    # A peak of 0 has no drawdown in percent, and counts as none.
    regime = R.combined_regime(R.bull_bear_label(F.coalesce("drawdown", F.lit(0.0))), "vix_regime")
    series = Window.partitionBy("ticker").orderBy("date")
    moves = labelled.select("ticker", "date", regime.alias("from_regime")).withColumn("to_regime", F.lead("from_regime").over(series))
    return moves.where("to_regime IS NOT NULL").groupBy("ticker", "from_regime", "to_regime").agg(F.count("*").alias("moves"))
