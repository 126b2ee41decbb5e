"""Hand-worked vectors with known answers, one per operator rule."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import documents as D
from marketlens.operators import panel as P
from marketlens.operators import quality as Q
from marketlens.operators import regimes as R
from marketlens.operators import timeseries as T
from marketlens.operators import usage as U

CLOSES = [100.0, 110.0, 88.0, 80.0, 85.0, 99.0, 120.0]
VOLS = [19.99, 20.0, 30.0, 29.99, 15.0, 35.0, 10.0]
D0 = dt.date(2024, 1, 1)


def _series(spark, values, schema="k STRING, t INT, v DOUBLE"):
    return spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], schema)


def _ordered(df, col, by="t"):
    return [r[col] for r in df.orderBy(by).collect()]


def test_drawdown_labels_regimes_and_periods(spark):
    aligned = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), c, v) for i, (c, v) in enumerate(zip(CLOSES, VOLS))],
        "date DATE, index_close DOUBLE, vol_close DOUBLE",
    )
    table = R.label_regimes(aligned)
    dd = _ordered(table, "drawdown", "date")
    assert dd == pytest.approx([0, 0, -20, -27.272727, -22.727273, -10, 0], abs=1e-6)
    assert _ordered(table, "bull_bear_regime", "date") == ["Bull", "Bull", "Bear", "Bear", "Bear", "Bull", "Bull"]
    assert _ordered(table, "market_regime", "date") == [
        "Bull_Low_Vol", "Bull_High_Vol", "Bear_High_Vol", "Bear_Medium_Vol", "Bear_Medium_Vol", "Bull_High_Vol", "Bull_Low_Vol",
    ]
    periods = R.regime_periods(table).orderBy("start_date").collect()
    assert [(p["regime"], p["duration_days"]) for p in periods] == [("Bull", 2), ("Bear", 3), ("Bull", 2)]


def test_returns_fill_forward_and_zero_base(spark):
    got = _ordered(T.simple_returns(_series(spark, [None, 100.0, None, 110.0, 0.0, 5.0]), ["k"], "t", "v"), "ret")
    assert got[:2] == [None, None] and got[2] == 0.0 and got[3] == pytest.approx(0.1)
    assert got[4] == pytest.approx(-1.0) and got[5] is None


def test_rolling_deviation_of_three(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([1.0, 2.0, None, 4.0, 5.0, 7.0])], "k STRING, t INT, ret DOUBLE")
    # Unscaled: sqrt(periods_per_year) * 100 == 1.
    got = _ordered(T.rolling_volatility(df, ["k"], "t", "ret", window=3, periods_per_year=1e-4), "vol")
    assert got[:5] == [None] * 5 and got[5] == pytest.approx(1.527525, abs=1e-6)


def test_summary_statistics_and_annualised_volatility(spark):
    df = _series(spark, [100.0, 110.0, 99.0])
    row = T.series_statistics(df, ["k"], "t", "v", change="ret").collect()[0]
    assert row["mean"] == pytest.approx(103.0) and row["std"] == pytest.approx(6.082763, abs=1e-6)
    assert row["ret"] == pytest.approx(-1.0)
    assert (row["std"] / row["mean"] * 100) == pytest.approx(5.905595, abs=1e-6)
    rets = T.simple_returns(df, ["k"], "t", "v")
    assert T.annualized_volatility(rets, ["k"]).collect()[0]["vol"] == pytest.approx(270.185122, abs=1e-5)


def test_trend_skips_nulls_before_numbering(spark):
    rows = T.linear_trend(_series(spark, [1.0, None, 3.0, 5.0]), ["k"], "t", "v").collect()
    assert rows[0]["slope"] == pytest.approx(2.0) and rows[0]["intercept"] == pytest.approx(1.0)


def test_correlation_with_a_constant_asset(spark):
    rets = [(name, i, r) for name, vals in (("a", [1.0, 2.0, 4.0]), ("b", [2.0, 1.0, 5.0]), ("c", [0.0, 0.0, 0.0])) for i, r in enumerate(vals)]
    df = spark.createDataFrame(rets, "asset STRING, date INT, ret DOUBLE")
    m = {(r["asset_a"], r["asset_b"]): r["corr"] for r in P.correlation_matrix(P.pair_returns(df, ["a", "b", "c"])).collect()}
    assert m[("a", "b")] == pytest.approx(0.838628, abs=1e-6)
    assert all(m[(x, "c")] is None for x in "abc")


def test_iqr_outliers_vector(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    row = Q.iqr_outliers(df, ["k"], "t", "v").collect()[0]
    assert row["n_outliers"] == 1 and row["pct"] == pytest.approx(100 / 6) and row["is_valid"] is False
    assert row["first_values"] == [100.0]


def test_quota_counts_and_waits_for_two_calls_a_minute(spark):
    start = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [(i, "tiny", start + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 30, 70])],
        "request_id BIGINT, client STRING, ts TIMESTAMP",
    )
    counts = _ordered(U.trailing_counts(log, windows=(60,)), "calls_60s", "request_id")
    assert counts == [1, 2, 3, 3]
    waits = _ordered(U.wait_needed(log, {"tiny": {60: 2}}), "wait_s", "request_id")
    assert waits == pytest.approx([0, 0, 30, 0])


@pytest.mark.parametrize("frequency,expected", [("w", "2024-08-12"), ("bw", "2024-08-05"), ("sa", "2024-07-01")])
def test_period_buckets(spark, frequency, expected):
    df = spark.createDataFrame([(dt.date(2024, 8, 18),)], "d DATE")
    assert df.select(T.period_start("d", frequency).alias("p")).collect()[0]["p"].isoformat() == expected


def test_missing_rate_threshold(spark):
    def rate(n_rows):
        df = _series(spark, [None] + [1.0] * (n_rows - 1))
        return Q.missing_rate(df, ["k"], "v").collect()[0]

    eleven, ten = rate(11), rate(10)
    assert eleven["is_valid"] is True and eleven["severity"] == "warning"
    assert ten["is_valid"] is False and ten["severity"] == "error"


def test_duplicates_and_arrival_order(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("a", d, 1, dt.datetime(2024, 2, 1), i) for i, d in enumerate([d1, d2, d2, d1])]
    df = spark.createDataFrame(rows, "k STRING, date DATE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT")
    dups = Q.duplicate_times(df, ["k"], "date").collect()
    assert [(r["n_duplicates"], r["is_valid"], r["severity"]) for r in dups] == [(2, False, "warning")]
    assert Q.arrival_order(df, ["k"], "date").collect()[0]["is_valid"] is False
    one = df.limit(1)
    assert Q.arrival_order(one, ["k"], "date").collect()[0]["is_valid"] is True


def test_meeting_dates_from_titles(spark):
    titles = ["Minutes, January 30-31, 2024", "May report of the board", "Minutes"]
    df = spark.createDataFrame([(t,) for t in titles], "title STRING")
    date, year = D.meeting_date("title")
    got = [(r["d"], r["y"]) for r in df.select(date.alias("d"), year.alias("y")).collect()]
    assert got == [("January 30-31, 2024", "2024"), ("of the board", "board"), (None, None)]


def test_stance_bounds(spark):
    df = spark.createDataFrame([(c,) for c in (0.2, 0.21, -0.2, -0.21, None)], "c DOUBLE")
    got = [r["s"] for r in df.select(D.policy_stance("c").alias("s")).collect()]
    assert got == ["neutral", "dovish", "neutral", "hawkish", None]
