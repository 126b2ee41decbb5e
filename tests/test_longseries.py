"""The bucketed and chunked window operators equal the plain per-series windows on random series with
gaps, nulls and zeros, across chunk sizes smaller and larger than the series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.operators import longseries as L
from marketlens.operators import timeseries as T

KEYS = ["coin", "cur"]


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for coin, n in (("hot", 400), ("mid", 57), ("one", 1)):
        t = start
        for _ in range(n):
            # Uneven sampling: bursts inside a day and jumps over several days.
            t += dt.timedelta(minutes=rng.choice([5, 5, 60, 60 * 24 * 3]))
            v = rng.choice([None, 0.0] + [rng.uniform(1, 50)] * 8)
            rows.append((coin, "usd", t, v))
    return spark.createDataFrame(rows, "coin STRING, cur STRING, ts TIMESTAMP, price DOUBLE").cache()


def _same(a, b, cols):
    ra = sorted(tuple(r[c] for c in cols) for r in a.collect())
    rb = sorted(tuple(r[c] for c in cols) for r in b.collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x[:-1] == y[:-1]
        assert (x[-1] is None and y[-1] is None) or x[-1] == pytest.approx(y[-1], rel=1e-9, abs=1e-12)


def test_positions_number_each_series_in_time_order(series):
    pos = L.positions(series, KEYS, "ts")
    rows = sorted((r["coin"], r["ts"], r["_pos"]) for r in pos.collect())
    for coin in ("hot", "mid", "one"):
        got = [p for c, _, p in rows if c == coin]
        assert got == list(range(1, len(got) + 1))


@pytest.mark.parametrize("fill,periods", [(True, 1), (False, 1), (True, 3), (False, 2)])
def test_bucketed_returns_equal_plain(series, fill, periods):
    plain = T.simple_returns(series, KEYS, "ts", "price", fill=fill, periods=periods)
    bucketed = T.simple_returns(series, KEYS, "ts", "price", fill=fill, periods=periods, long_series=True)
    _same(plain, bucketed, ["coin", "ts", "ret"])


def test_bucketed_drawdown_equals_plain(series):
    plain = T.drawdown(series, KEYS, "ts", "price")
    bucketed = T.drawdown(series, KEYS, "ts", "price", long_series=True)
    _same(plain, bucketed, ["coin", "ts", "drawdown"])


def test_fill_and_peak_on_hourly_buckets(series):
    hourly = L.time_bucket("ts", 3_600_000_000)
    ctx = L.with_context(series, KEYS, "ts", "price", bucket=hourly)
    got = ctx.select("coin", "ts", L.forward_fill(KEYS, "ts", "price").alias("f"), L.running_max(KEYS, "ts", "price").alias("m"))
    plain = T.drawdown(series, KEYS, "ts", "price")
    rows = sorted((r["coin"], r["ts"], r["f"], r["m"]) for r in got.collect())
    src = sorted((r["coin"], r["ts"], r["price"]) for r in series.collect())
    known, peak, last_coin = None, None, None
    for (coin, ts, f, m), (_, _, v) in zip(rows, src):
        if coin != last_coin:
            known, peak, last_coin = None, None, coin
        known = v if v is not None else known
        peak = v if peak is None else (peak if v is None else max(peak, v))
        assert f == known and m == peak
    assert plain.count() == len(rows)


@pytest.mark.parametrize("chunk_rows,window", [(7, 5), (7, 7), (50, 30), (1000, 30)])
def test_chunked_rolling_volatility_equals_plain(series, chunk_rows, window):
    rets = T.simple_returns(series, KEYS, "ts", "price")
    plain = T.rolling_volatility(rets, KEYS, "ts", "ret", window=window)
    chunked = T.rolling_volatility(rets, KEYS, "ts", "ret", window=window, chunk_rows=chunk_rows)
    _same(plain, chunked, ["coin", "ts", "vol"])
    # Returns computed per (series, day) carry their positions into the chunked frames.
    kept = T.simple_returns(series, KEYS, "ts", "price", long_series=True)
    chunked = T.rolling_volatility(kept, KEYS, "ts", "ret", window=window, chunk_rows=chunk_rows)
    _same(plain, chunked, ["coin", "ts", "vol"])


def test_window_longer_than_chunk_is_refused(series):
    with pytest.raises(ValueError):
        T.rolling_volatility(series.withColumnRenamed("price", "ret"), KEYS, "ts", "ret", window=30, chunk_rows=7)


def test_regime_drawdown_carries_peaks_across_years(spark):
    from marketlens.operators import regimes as R

    rng = random.Random(9)
    start = dt.date(2015, 1, 1)
    rows, day = [], start
    for _ in range(900):
        day += dt.timedelta(days=rng.choice([1, 1, 1, 3, 9]))
        rows.append((day, rng.choice([None, rng.uniform(50, 150)]) if rng.random() < 0.05 else rng.uniform(50, 150), 20.0))
    aligned = spark.createDataFrame(rows, "date DATE, index_close DOUBLE, vol_close DOUBLE")
    got = {r["date"]: r["drawdown"] for r in R.label_regimes(aligned).collect()}
    peak = None
    for d, close, _ in rows:
        if close is not None:
            peak = close if peak is None else max(peak, close)
        want = None if close is None or peak is None else (close - peak) / peak * 100
        assert (got[d] is None and want is None) or got[d] == pytest.approx(want), d
