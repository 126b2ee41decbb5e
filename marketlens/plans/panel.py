"""Jobs that align several assets or series: closes on a common calendar, correlations
of returns, and wide or long macro panels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, broadcast_if_small, keep_last, safe_div
from marketlens.operators import panel as P
from marketlens.operators.groups import connected_groups
from marketlens.operators.pairs import pair_returns, rolling_pair_correlation
from marketlens.operators.regimes import latest_bars
from marketlens.operators.timeseries import simple_returns
from marketlens.plans.common import new_run_id, work_dir
from marketlens.sinks.lake import export_csv
from marketlens.sources.tables import read_table

HOT_TICKERS = ("^XMI", "^XVL", "XGLD", "XTN10", "XDLR")
CALENDAR_TICKERS = ("^XMI", "XGLD", "XTN10", "XDLR")
ASSET_NAMES = {
    "^XMI": "equity_index",
    "^XVL": "volatility",
    "XGLD": "gold",
    "XTN10": "treasury_10y",
    "XDLR": "dollar",
}
OUTER_ALIGN_IDS = ("PRFFR", "CPXALL", "JOBRATE")


def _closes(spark: SparkSession, tables_dir: str, tickers: Sequence[str], field: str = "close") -> DataFrame:
    bars = read_table(spark, tables_dir, "daily_bars").filter(F.col("ticker").isin(list(tickers)))
    kept = latest_bars(bars.select("ticker", "date", field, "fetch_datetime", "batch_id"))
    return kept.select("ticker", "date", F.col(field).alias("close"))


def asset_close_select(
    spark: SparkSession,
    tables_dir: str,
    names: Mapping[str, str] = ASSET_NAMES,
    adjusted: bool = False,
    start: str = "2015-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Closes of named tickers over an inclusive date range, labelled by the ticker's
    readable name (mapped by ticker, never by position)."""
    closes = _closes(spark, tables_dir, list(names), "adj_close" if adjusted else "close")
    closes = closes.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    # The name table is the parameter itself, so its broadcast size is bounded by it.
    name_table = P.registry_table(spark, names, "ticker", "asset")
    return closes.join(F.broadcast(name_table), "ticker", "inner").select("asset", "date", "close")


def common_calendar(spark: SparkSession, tables_dir: str, tickers: Sequence[str] = CALENDAR_TICKERS) -> DataFrame:
    """Closes of chosen tickers on the dates where every one of them has a close."""
    closes = _closes(spark, tables_dir, tickers)
    return P.common_calendar(closes, tickers, key="ticker").select("ticker", "date", "close")


def _pairs(spark: SparkSession, tables_dir: str, tickers: Sequence[str]) -> DataFrame:
    common = P.common_calendar(_closes(spark, tables_dir, tickers), tickers, key="ticker")
    rets = simple_returns(common, ["ticker"], "date", "close", fill=False)
    return P.pair_returns(rets, tickers, key="ticker")


def correlation_matrix(spark: SparkSession, tables_dir: str, tickers: Sequence[str] = HOT_TICKERS) -> DataFrame:
    """Correlation of daily returns for every ordered pair over the common history."""
    return P.correlation_matrix(_pairs(spark, tables_dir, tickers)).select("asset_a", "asset_b", "corr", "n")


def cross_asset_correlation(
    spark: SparkSession, tables_dir: str, tickers: Sequence[str] = HOT_TICKERS, window: int = 90
) -> DataFrame:
    """Rolling correlation of daily returns per date and asset pair, exported as a
    headed CSV."""
    root = work_dir(spark)
    out = P.rolling_correlation(_pairs(spark, tables_dir, tickers), window=window).checkpoint(eager=True)
    export_csv(out, f"{root}/marketlens/exports", "cross_asset_correlation", new_run_id())
    return out


def rolling_correlation(
    spark: SparkSession, tables_dir: str, tickers: Sequence[str] = HOT_TICKERS, window: int = 90
) -> DataFrame:
    """Rolling correlation of daily returns over the last ``window`` common dates, per
    date and asset pair (both orders), without writing an export."""
    return P.rolling_correlation(_pairs(spark, tables_dir, tickers), window=window)


def rolling_correlation_pairs(spark: SparkSession, tables_dir: str, window: int = 90) -> DataFrame:
    """Rolling correlation of daily returns for every row of the table of asked pairs. A pair
    asked for several times, in either order, is computed once and answered each time."""
    asked = read_table(spark, tables_dir, "asset_pairs")
    a, b = F.least("ticker_a", "ticker_b").alias("a"), F.greatest("ticker_a", "ticker_b").alias("b")
    bars = latest_bars(read_table(spark, tables_dir, "daily_bars").select("ticker", "date", "close", "fetch_datetime", "batch_id"))
    found = rolling_pair_correlation(asked.select(a, b), bars, window=window)
    return asked.select("*", a, b).join(found, ["a", "b"]).select("pair_id", "date", "ticker_a", "ticker_b", "corr")


def contagion_groups(spark: SparkSession, tables_dir: str, min_corr: float = 0.5, min_days: int = 30) -> DataFrame:
    """Groups of tickers that moved together in a calendar quarter, directly or through others.
    Two tickers of an asked pair are linked if their daily returns have a correlation of
    ``min_corr`` or more over ``min_days`` dates or more of the quarter."""
    asked = read_table(spark, tables_dir, "asset_pairs").where("ticker_a <> ticker_b")
    asked = asked.select(F.least("ticker_a", "ticker_b").alias("a"), F.greatest("ticker_a", "ticker_b").alias("b"))
    bars = latest_bars(read_table(spark, tables_dir, "daily_bars").select("ticker", "date", "close", "fetch_datetime", "batch_id"))
    quarter = F.trunc("date", "quarter").alias("quarter")
    varies = (F.min("ra") < F.max("ra")) & (F.min("rb") < F.max("rb"))
    corr = safe_div(F.covar_samp("ra", "rb"), F.stddev_samp("ra") * F.stddev_samp("rb"))
    together = pair_returns(asked, bars).where("ra IS NOT NULL AND rb IS NOT NULL").groupBy("a", "b", quarter).agg(
        F.count("*").alias("days"), F.when(varies, corr).alias("corr")
    ).where((F.col("days") >= min_days) & (F.col("corr") >= min_corr))
    # With the quarter in each node, no group reaches into another quarter.
    links = together.select(*(F.struct("quarter", F.col(side).alias("ticker")).alias(side) for side in ("a", "b")))
    groups = connected_groups(links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group").select(
        F.col("node.quarter").alias("quarter_start"), F.col("node.ticker").alias("ticker"), F.col("group.ticker").alias("group_id"), "group_size"
    )


def _latest_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_table(spark, tables_dir, "macro_observations")
    return keep_last(obs, ["series_id", "date"], ARRIVAL).select("series_id", "date", "value")


def series_outer_align(spark: SparkSession, tables_dir: str, ids: Sequence[str] = OUTER_ALIGN_IDS) -> DataFrame:
    """Chosen series side by side on date, one column per series id."""
    obs = read_table(spark, tables_dir, "macro_observations").filter(F.col("series_id").isin(list(ids)))
    kept = keep_last(obs, ["series_id", "date"], ARRIVAL).select("series_id", "date", "value")
    return P.outer_align(kept, ids)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_registry")


def resolve_aliases(spark: SparkSession, tables_dir: str, aliases: Sequence[str] | None) -> DataFrame:
    """``(series_name, series_id)`` of the chosen aliases (all by default); unknown aliases
    fail the job, naming them."""
    reg = registry(spark, tables_dir).select("series_name", "series_id")
    if aliases is None:
        return reg
    wanted = spark.createDataFrame([(a,) for a in aliases], "series_name string")
    unknown = [r[0] for r in wanted.join(reg, "series_name", "left_anti").collect()]
    if unknown:
        raise ValueError(f"unknown series aliases: {sorted(unknown)}")
    return reg.join(wanted, "series_name", "left_semi")


def _alias_list(chosen: DataFrame) -> list[str]:
    # The registry is a small, fixed dimension; its alias list becomes pivot values.
    return sorted(r[0] for r in chosen.select("series_name").collect())


def named_series_panel(
    spark: SparkSession,
    tables_dir: str,
    aliases: Sequence[str] | None = None,
    start: str | None = "2020-01-01",
    end: str | None = None,
) -> DataFrame:
    """The panel of chosen aliases in long form: every date with data of any of them, and
    every alias on it, NULL where absent."""
    chosen = resolve_aliases(spark, tables_dir, aliases)
    names = _alias_list(chosen)
    obs = read_table(spark, tables_dir, "macro_observations")
    if start is not None:
        obs = obs.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        obs = obs.filter(F.col("date") <= F.lit(end).cast("date"))
    kept = keep_last(obs, ["series_id", "date"], ARRIVAL)
    named = kept.join(broadcast_if_small(chosen), "series_id", "inner").select("series_name", "date", "value")
    return P.long_panel(named, names).select("date", "series_name", "value")


def macro_dashboard_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values of every registry alias with year-over-year growth."""
    named = _latest_macro(spark, tables_dir).join(
        broadcast_if_small(registry(spark, tables_dir).select("series_id", "series_name")), "series_id", "inner"
    )
    v = F.col("value")
    monthly = (
        named.withColumn("month", F.trunc("date", "month"))
        .groupBy("series_name", "month")
        .agg(F.max_by(v, F.when(v.isNotNull(), F.col("date"))).alias("value"))
        .filter(v.isNotNull())
    )
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("series_name").orderBy(idx).rangeBetween(-12, -12)
    year_ago = F.first(v).over(w)
    return monthly.withColumn("yoy", (safe_div(v, year_ago) - F.lit(1.0)) * F.lit(100.0)).select(
        "series_name", "month", "value", "yoy"
    )


def macro_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry series with its lake category."""
    return registry(spark, tables_dir).select(
        "series_name", "series_id", P.macro_category("series_name").alias("category")
    )
