"""Jobs that forecast."""

from __future__ import annotations

from datetime import date as Date

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.forecast import bear_days, bear_forecast, forecast_error
from marketlens.operators.regimes import latest_bars
from marketlens.plans.common import new_run_id, work_dir
from marketlens.sinks.lake import export_csv
from marketlens.sources.tables import read_table


def bear_market_forecast(spark: SparkSession, tables_dir: str, horizon: int = 20, split: Date = Date(2024, 1, 1)) -> DataFrame:
    """For every ticker and trading day from ``split`` on, the chance of a bear market ``horizon``
    trading days later, learned from earlier outcomes. The error on days whose outcome is known
    is exported as ``bear_market_forecast_error``, next to that of a simple forecast."""
    root = work_dir(spark)
    bars = latest_bars(read_table(spark, tables_dir, "daily_bars").select("ticker", "date", "adj_close", "fetch_datetime", "batch_id"))
    days = bear_days(bars.where("adj_close IS NOT NULL"), horizon)
    forecast = bear_forecast(days, split).checkpoint()
    export_csv(forecast_error(forecast), f"{root}/marketlens/exports", "bear_market_forecast_error", new_run_id())
    return forecast.select("ticker", "date", "bear_now", "p_bear", "bear_later")
