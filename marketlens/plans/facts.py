"""Jobs that bring coins together with the economy, the market's regime and monetary policy."""

from __future__ import annotations

from datetime import date as Date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, broadcast_if_small, keep_last, safe_div, utc_date
from marketlens.operators import daily as D
from marketlens.operators.portfolio import cap_weighted
from marketlens.plans.documents import lexicon_sentiment
from marketlens.plans.regimes import regime_table
from marketlens.sources.tables import read_table

COIN = ["coin_id", "vs_currency"]
INDICATORS = ("fed_funds_rate", "cpi", "unemployment_rate", "gdp", "10y_treasury", "2y_treasury", "core_cpi", "pce")


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_closes(read_table(spark, tables_dir, "price_history"), COIN)


def _last_day(spark: SparkSession, tables_dir: str) -> Date | None:
    """The last day with a price point."""
    return read_table(spark, tables_dir, "price_history").agg(utc_date(F.max("timestamp"))).first()[0]


def macro_crypto_daily(spark: SparkSession, tables_dir: str, indicators: tuple[str, ...] = INDICATORS) -> DataFrame:
    """Each coin's close of every day with the market regime in force and the indicators as
    they were known that day, one column per indicator. Weekends keep Friday's regime, and
    revisions fetched later change no earlier day."""
    last = _last_day(spark, tables_dir)
    regimes = D.carried_by_day(regime_table(spark, tables_dir), ["market_regime"], last)
    names = read_table(spark, tables_dir, "series_registry").where(F.col("series_name").isin(*indicators)).select("series_id", "series_name")
    named = read_table(spark, tables_dir, "macro_observations").join(broadcast_if_small(names), "series_id")
    known = D.known_by_day(named, "series_name", last).groupBy("day").pivot("series_name", list(indicators)).agg(F.first("value"))
    # Both tables have one row per calendar day at most.
    facts = _closes(spark, tables_dir).join(F.broadcast(regimes), "day", "left").join(F.broadcast(known), "day", "left")
    return facts.select(*COIN, "day", "close", "market_regime", *(F.col(f"`{name}`") for name in indicators))


def regime_crypto_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return, volatility and correlation with the equity index of every coin in each
    market regime. Returns run from one trading day of the index to the next, so a weekend
    between two of them gives one return."""
    dates = Window.orderBy("date")  # one row per trading day of the index
    index = regime_table(spark, tables_dir).select(
        F.col("date").alias("day"), "market_regime", F.lag("date").over(dates).alias("before"),
        (safe_div("sp500_close", F.lag("sp500_close").over(dates)) - 1).alias("index_ret"),
    )
    series = Window.partitionBy(*COIN).orderBy("day")  # one row per trading day
    closes = _closes(spark, tables_dir).join(F.broadcast(index), "day")
    earlier = F.when(F.lag("day").over(series) == F.col("before"), F.lag("close").over(series))
    returns = closes.withColumn("ret", safe_div("close", earlier) - 1).where("ret IS NOT NULL AND index_ret IS NOT NULL")
    varies = (F.min("ret") < F.max("ret")) & (F.min("index_ret") < F.max("index_ret"))
    corr = safe_div(F.covar_samp("ret", "index_ret"), F.stddev_samp("ret") * F.stddev_samp("index_ret"))
    return returns.groupBy(*COIN, "market_regime").agg(
        F.count("*").alias("n_days"), F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("volatility"), F.when(varies, corr).alias("index_corr")
    )


def policy_price_reaction(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Each coin's close on the day before every central-bank meeting and ``days`` days after
    it, the change in percent, and the mean sentiment of the meeting's minutes. Several pages
    about one date are one meeting."""
    date = F.try_to_date(F.regexp_extract("url", r"fomcminutes(\d{8})", 1), "yyyyMMdd").alias("meeting_date")
    pages = read_table(spark, tables_dir, "policy_pages").select("url", date).where("meeting_date IS NOT NULL")
    scores = pages.join(lexicon_sentiment(spark, tables_dir).select("url", "compound"), "url", "left")
    meetings = scores.groupBy("meeting_date").agg(F.avg("compound").alias("sentiment"))
    around = F.array(F.struct(F.date_sub("meeting_date", 1).alias("day"), F.lit(False).alias("after")), F.struct(F.date_add("meeting_date", days).alias("day"), F.lit(True).alias("after")))
    # One row per meeting date: bounded by the calendar.
    wanted = F.broadcast(meetings.select("meeting_date", "sentiment", F.inline(around)))
    found = _closes(spark, tables_dir).join(wanted, "day").groupBy("meeting_date", *COIN).agg(
        F.max(F.when(~F.col("after"), F.col("close"))).alias("close_before"), F.max(F.when(F.col("after"), F.col("close"))).alias("close_after"), F.first("sentiment").alias("sentiment")
    )
    reaction = (safe_div("close_after", "close_before") - 1) * 100
    return found.where("close_before IS NOT NULL AND close_after IS NOT NULL").select("meeting_date", *COIN, "close_before", "close_after", reaction.alias("reaction"), "sentiment")


def macro_crypto_lead_lag(spark: SparkSession, tables_dir: str, months: int = 3, min_months: int = 12) -> DataFrame:
    """Correlation of every coin's monthly returns with the monthly changes of every registered
    indicator, up to ``months`` months apart. At positive lags the coin moves first."""

    def month_before(keys: list[str], value: str) -> Column:
        series = Window.partitionBy(*keys).orderBy("month")  # one row per month
        return F.when(F.lag("month").over(series) == F.add_months("month", -1), F.lag(value).over(series))

    prices = _closes(spark, tables_dir).groupBy(*COIN, F.trunc("day", "month").alias("month")).agg(F.max_by("close", "day").alias("close"))
    returns = prices.withColumn("ret", safe_div("close", month_before(COIN, "close")) - 1).where("ret IS NOT NULL")

    names = read_table(spark, tables_dir, "series_registry").select("series_id", "series_name")
    observed = keep_last(read_table(spark, tables_dir, "macro_observations"), ["series_id", "date"], (*ARRIVAL, "value")).where("value IS NOT NULL")
    monthly = observed.groupBy("series_id", F.trunc("date", "month").alias("month")).agg(F.max_by("value", "date").alias("value"))
    changes = monthly.withColumn("change", F.col("value") - month_before(["series_id"], "value")).where("change IS NOT NULL")
    lagged = changes.join(broadcast_if_small(names), "series_id").withColumn("lag", F.explode(F.sequence(F.lit(-months), F.lit(months))))
    lagged = lagged.select("series_name", "lag", "change", F.add_months("month", -F.col("lag")).alias("month"))

    varies = (F.min("ret") < F.max("ret")) & (F.min("change") < F.max("change"))
    corr = safe_div(F.covar_samp("ret", "change"), F.stddev_samp("ret") * F.stddev_samp("change"))
    pairs = returns.join(broadcast_if_small(lagged), "month").groupBy(*COIN, "series_name", "lag")
    return pairs.agg(F.count("*").alias("n_months"), F.when(varies, corr).alias("corr")).where(F.col("n_months") >= min_months)


def portfolio_risk_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each coin contributes to the risk of a portfolio weighted by market cap, in each
    market regime: its share of the variance of the portfolio's daily returns."""
    regimes = D.carried_by_day(regime_table(spark, tables_dir), ["market_regime"], _last_day(spark, tables_dir))
    # One row per calendar day.
    held = cap_weighted(read_table(spark, tables_dir, "price_history")).join(F.broadcast(regimes), "day")
    days = held.groupBy("vs_currency", "market_regime", "day").agg(F.first("portfolio_return").alias("portfolio_return"))
    ret = F.col("portfolio_return")
    whole = days.groupBy("vs_currency", "market_regime").agg(
        F.count("*").alias("n_days"), F.avg(ret).alias("mean_return"), F.when(F.min(ret) < F.max(ret), F.var_pop(ret)).alias("variance")
    )
    # On days without the coin its contribution is 0 and adds nothing to either sum.
    together = F.sum(F.col("contribution") * (ret - F.col("mean_return")))
    return held.join(whole, ["vs_currency", "market_regime"]).groupBy("vs_currency", "market_regime", "coin_id").agg(
        F.count("*").alias("days_held"), (F.sum("weight") / F.first("n_days")).alias("mean_weight"), safe_div(together / F.first("n_days"), F.first("variance")).alias("risk_share")
    )


def regime_allocation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of a portfolio weighted by market cap, held always and held only on days that
    began in a bull market, each from 100 on. There are no costs and no interest."""
    regimes = D.carried_by_day(regime_table(spark, tables_dir), ["market_regime"], _last_day(spark, tables_dir))
    signals = regimes.select(F.date_add("day", 1).alias("day"), F.col("market_regime").alias("signal"))
    days = cap_weighted(read_table(spark, tables_dir, "price_history")).groupBy("vs_currency", "day").agg(F.first("portfolio_return").alias("portfolio_return"))
    # One row per calendar day.
    days = days.join(F.broadcast(signals), "day").withColumn("invested", F.coalesce(F.col("signal").startswith("Bull"), F.lit(False)))
    so_far = Window.partitionBy("vs_currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = 1 + F.col("portfolio_return")
    held, followed = F.product(growth).over(so_far), F.product(F.when(F.col("invested"), growth).otherwise(1.0)).over(so_far)
    return days.select("vs_currency", "day", "signal", "invested", "portfolio_return", (100 * held).alias("hold_value"), (100 * followed).alias("strategy_value"))
