"""Per-series operators on small hand-made series, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, PRICE_ARRIVAL, keep_last, parse_instant, parse_plain_number, parse_ymd
from marketlens.operators import timeseries as T

SCHEMA = "k STRING, t INT, v DOUBLE"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _series(spark, values, key="a"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], SCHEMA)


def test_keep_last_takes_latest_arrival_and_settles_ties(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        # Two fetches of one point; the later fetch wins.
        ("c", "usd", base, 1.0, 10.0, 5.0, 1, base, 0, "api"),
        ("c", "usd", base, 2.0, 20.0, 5.0, 2, base + dt.timedelta(hours=1), 0, "api"),
        # One landing recorded twice under the same arrival key, once with a null cap.
        ("d", "usd", base, 3.0, None, 5.0, 1, base, 0, "api"),
        ("d", "usd", base, 3.0, 30.0, 5.0, 1, base, 0, "api"),
        # Exact repeated rows collapse to one.
        ("e", "usd", base, 4.0, 40.0, 5.0, 1, base, 0, "api"),
        ("e", "usd", base, 4.0, 40.0, 5.0, 1, base, 0, "api"),
    ]
    schema = (
        "coin_id STRING, vs_currency STRING, timestamp TIMESTAMP, price DOUBLE, market_cap DOUBLE, "
        "total_volume DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT, data_source STRING"
    )
    df = spark.createDataFrame(rows, schema)
    for _ in range(3):
        shuffled = df.repartition(3, F.rand())
        kept = keep_last(shuffled, ["coin_id", "vs_currency", "timestamp"], PRICE_ARRIVAL)
        assert _rows(kept, "coin_id", "price", "market_cap") == [("c", 2.0, 20.0), ("d", 3.0, 30.0), ("e", 4.0, 40.0)]
    assert keep_last(df, ["coin_id"], ARRIVAL).count() == 3


def test_simple_returns_fill_forward_and_zero_base(spark):
    df = _series(spark, [10.0, None, 12.0, 0.0, 5.0])
    got = [r["ret"] for r in T.simple_returns(df, ["k"], "t", "v", fill=True).orderBy("t").collect()]
    assert got[0] is None
    assert got[1] == 0.0
    assert got[2] == pytest.approx(0.2)
    assert got[3] == pytest.approx(-1.0)
    assert got[4] is None  # the base is zero
    raw = [r["ret"] for r in T.simple_returns(df, ["k"], "t", "v", fill=False).orderBy("t").collect()]
    assert raw[1] is None and raw[2] is None


def test_drawdown_matches_running_peak_and_is_never_positive(spark):
    rng = random.Random(7)
    values = [rng.uniform(1, 100) for _ in range(200)]
    got = [r["drawdown"] for r in T.drawdown(_series(spark, values), ["k"], "t", "v").orderBy("t").collect()]
    peak = -math.inf
    for v, d in zip(values, got):
        peak = max(peak, v)
        assert d == pytest.approx((v - peak) / peak * 100.0)
        assert d <= 0.0


def test_rolling_volatility_needs_a_full_window(spark):
    rng = random.Random(3)
    rets = [rng.gauss(0, 0.02) for _ in range(40)]
    rets[20] = None
    df = spark.createDataFrame([("a", i, r) for i, r in enumerate(rets)], "k STRING, t INT, ret DOUBLE")
    got = [r["vol"] for r in T.rolling_volatility(df, ["k"], "t", "ret", window=5).orderBy("t").collect()]
    for i, g in enumerate(got):
        frame = rets[max(0, i - 4) : i + 1]
        if len(frame) < 5 or any(x is None for x in frame):
            assert g is None
        else:
            assert g == pytest.approx(statistics.stdev(frame) * math.sqrt(365.0) * 100.0)


def test_rebase_uses_first_value_even_when_null(spark):
    df = _series(spark, [None, 2.0, 4.0], "a").unionByName(_series(spark, [4.0, 2.0], "b"))
    got = _rows(T.rebase_100(df, ["k"], "t", "v"), "k", "t", "rebased")
    assert got[:3] == [("a", 0, None), ("a", 1, None), ("a", 2, None)]
    assert got[3:] == [("b", 0, 100.0), ("b", 1, 50.0)]


def test_series_statistics_of_a_constant_series(spark):
    df = _series(spark, [5.0, 5.0, 5.0])
    row = T.series_statistics(df, ["k"], "t", "v").collect()[0]
    assert row["std"] == 0.0 and row["change_pct"] == 0.0 and row["last"] == 5.0


def test_linear_trend_recovers_a_line(spark):
    df = _series(spark, [3.0 + 2.0 * i for i in range(10)])
    rows = T.linear_trend(df, ["k"], "t", "v").collect()
    assert all(r["slope"] == pytest.approx(2.0) and r["intercept"] == pytest.approx(3.0) for r in rows)
    assert T.linear_trend(_series(spark, [1.0]), ["k"], "t", "v").count() == 0


@pytest.mark.parametrize(
    "frequency,expected",
    [("w", "2024-05-13"), ("bw", "2024-05-13"), ("m", "2024-05-01"), ("q", "2024-04-01"), ("sa", "2024-01-01"), ("a", "2024-01-01")],
)
def test_period_start(spark, frequency, expected):
    df = spark.createDataFrame([(dt.date(2024, 5, 17),)], "d DATE")
    got = df.select(T.period_start("d", frequency).alias("p")).collect()[0]["p"]
    assert got.isoformat() == expected


def test_resample_end_of_period_skips_nulls(spark):
    rows = [("a", dt.date(2024, 1, d), v) for d, v in [(1, 1.0), (15, 2.0), (31, None)]]
    df = spark.createDataFrame(rows, "k STRING, d DATE, v DOUBLE")
    assert T.resample(df, ["k"], "d", "v", frequency="m", method="eop").collect()[0]["v"] == 2.0
    assert T.resample(df, ["k"], "d", "v", frequency="m", method="avg").collect()[0]["v"] == 1.5
    with pytest.raises(ValueError):
        T.resample(df, ["k"], "d", "v", method="median")


def test_parsers_turn_bad_text_into_null(spark):
    texts = [".", "", "1,234.5", "12.5", "-3", "N/A", "2024-13-01", "2024-02-29", "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = {r["s"]: (r["n"], r["d"]) for r in df.select("s", parse_plain_number("s").alias("n"), parse_ymd("s").alias("d")).collect()}
    assert got["."] == (None, None) and got[""] == (None, None) and got["1,234.5"] == (None, None)
    assert got["12.5"][0] == 12.5 and got["-3"][0] == -3.0 and got["N/A"] == (None, None)
    assert got["2024-13-01"][1] is None and got["2023-02-29"][1] is None
    assert got["2024-02-29"][1] == dt.date(2024, 2, 29)


def test_parse_instant_reads_offsets_and_defaults_to_utc(spark):
    df = spark.createDataFrame([("2024-05-01T07:51:02Z",), ("2024-05-01 02:51:02-05:00",), ("2024-05-01T07:51:02",), ("N/A",)], "s STRING")
    got = [r["i"] for r in df.select(parse_instant("s").alias("i")).collect()]
    assert got[0] == got[1] == got[2] == dt.datetime(2024, 5, 1, 7, 51, 2)
    assert got[3] is None
