"""Alerts from a stream of prices, forecasts, backtests and groups: restarts and late rows,
and that nothing known later changes what was said before."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlens.operators.forecast import bear_days, bear_forecast, forecast_error
from marketlens.operators.groups import connected_groups
from marketlens.operators.portfolio import cap_weighted
from marketlens.plans.alerts import price_drop_alerts
from marketlens.sources.tables import SCHEMAS

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _price(hour, price, fetch=1, coin="a", cap=None):
    return (coin, "usd", START + timedelta(hours=hour), price, cap, None, fetch, START + timedelta(days=30 + fetch), 0, "chart")


def _alerts(spark, folder):
    found = price_drop_alerts(spark, f"{folder}/landed", lake=f"{folder}/lake").orderBy("alert_time").collect()
    hours = [[None if r[c] is None else (r[c].astimezone(timezone.utc) - START) / timedelta(hours=1) for c in ("alert_time", "recovered_at")] for r in found]
    return [(*h, r["price"], r["high_24h"], r["lowest_price"]) for h, r in zip(hours, found)]


def test_alerts_follow_late_and_corrected_prices(spark, scratch):
    def land(*rows):
        spark.createDataFrame(rows, SCHEMAS["price_history"]).write.mode("append").parquet(f"{scratch}/landed/price_history.parquet")

    # 90 is exactly a tenth below 100; the high of hour 0 no longer counts at hour 25.
    land(_price(0, 100.0), _price(20, 90.0), _price(23, 80.0), _price(25, 85.0), _price(50, 85.0), _price(60, 70.0))
    first = [(20, 25, 90.0, 100.0, 80.0), (60, None, 70.0, 85.0, 70.0)]
    assert _alerts(spark, scratch) == first
    assert _alerts(spark, scratch) == first  # nothing new has landed
    land(_price(23, 95.0, fetch=2), _price(22, 60.0), _price(60, None, fetch=2))
    assert _alerts(spark, scratch) == [(20, 23, 90.0, 100.0, 60.0), (25, 50, 85.0, 95.0, 85.0)]


def test_groups_of_a_long_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((500, i) for i in range(501, 520)), (900, 901), (901, 902), (902, 900), (901, 900)]
    random.Random(3).shuffle(links)
    got = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 520), 500), **dict.fromkeys(range(900, 903), 900)}


def test_portfolio_holds_coins_known_the_day_before(spark):
    rows = [_price(1, 10.0, cap=300.0), _price(25, 11.0, cap=None), _price(49, 22.0, cap=5.0), _price(2, 4.0, coin="b", cap=100.0), _price(26, 2.0, coin="b", cap=100.0), _price(50, 3.0, coin="b", cap=1.0)]
    held = cap_weighted(spark.createDataFrame(rows, SCHEMAS["price_history"])).orderBy("day", "coin_id").collect()
    assert [(r["day"].day, r["coin_id"], r["weight"], round(r["contribution"], 9), round(r["portfolio_return"], 9)) for r in held] == [
        (2, "a", 0.75, 0.075, -0.05), (2, "b", 0.25, -0.125, -0.05), (3, "b", 1.0, 0.5, 0.5),
    ]


def test_forecast_beats_the_plain_share_and_knows_no_later_bars(spark):
    draw, rows = random.Random(4), []
    for k in range(12):
        level = 100.0
        for i in range(1200):
            level *= 1 + draw.gauss(0, 0.015)
            rows.append((f"T{k}", date(2020, 1, 1) + timedelta(i), level))
    split, cut = date(2022, 1, 1), date(2022, 9, 1)
    prices = spark.createDataFrame(rows, "ticker string, date date, adj_close double").cache()
    forecast = bear_forecast(bear_days(prices, 20), split)
    error = forecast_error(forecast).first()
    assert error["n_days"] == 12 * (1200 - 731 - 20) and error["error"] < 0.9 * error["simple_error"]
    known = bear_forecast(bear_days(prices.where(F.col("date") < cut), 20), split)
    columns = ["ticker", "date", "bear_now", "p_bear"]
    assert known.select(columns).exceptAll(forecast.where(F.col("date") < cut).select(columns)).isEmpty()
