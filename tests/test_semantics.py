"""Boundary semantics: regime thresholds and arithmetic, date pairing, undefined
correlations, unknown aliases, empty watchlists and empty input. The rows are small
made-up series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import market as M
from marketlens.operators import panel as P
from marketlens.operators import quality as Q
from marketlens.operators import regimes as R

D0 = dt.date(2024, 1, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_regime_bounds_and_order_of_arithmetic(spark):
    # 100 then 80 is a drawdown of exactly -20 when computed as (80 - 100) / 100 * 100.
    aligned = spark.createDataFrame(
        [(_day(0), 100.0, 19.99), (_day(1), 80.0, 30.0), (_day(2), 90.0, 20.0), (_day(3), None, 25.0), (_day(4), 100.0, None)],
        "date DATE, index_close DOUBLE, vol_close DOUBLE",
    )
    rows = {r["date"]: r for r in R.label_regimes(aligned).collect()}
    assert rows[_day(1)]["drawdown"] == -20.0
    assert rows[_day(1)]["bull_bear_regime"] == "Bear"
    assert rows[_day(1)]["vix_regime"] == "High_Volatility"
    assert rows[_day(1)]["market_regime"] == "Bear_High_Vol"
    assert rows[_day(0)]["vix_regime"] == "Low_Volatility" and rows[_day(0)]["market_regime"] == "Bull_Low_Vol"
    assert rows[_day(2)]["vix_regime"] == "Medium_Volatility" and rows[_day(2)]["market_regime"] == "Bull_High_Vol"
    # A null in gives a null label out, never a default.
    assert rows[_day(3)]["bull_bear_regime"] is None and rows[_day(3)]["market_regime"] is None
    assert rows[_day(4)]["vix_regime"] is None and rows[_day(4)]["market_regime"] is None


def test_bear_with_low_volatility_is_medium(spark):
    df = spark.createDataFrame([("Bear", "Low_Volatility")], "bb STRING, v STRING")
    assert df.select(R.combined_regime("bb", "v").alias("m")).collect()[0]["m"] == "Bear_Medium_Vol"


def test_index_and_volatility_pair_on_date_not_position(spark):
    t = dt.datetime(2024, 2, 1)
    rows = [
        ("^XMI", _day(0), 100.0, 100.0, 1, t),
        ("^XMI", _day(1), 101.0, 101.0, 1, t),
        ("^XMI", _day(2), 102.0, 102.0, 1, t),
        # The volatility index misses day 1; day 2 must not shift onto it.
        ("^XVL", _day(0), 15.0, 15.0, 1, t),
        ("^XVL", _day(2), 17.0, 17.0, 1, t),
        # A later download of day 2 revises the index close.
        ("^XMI", _day(2), 102.0, 103.0, 2, t + dt.timedelta(days=1)),
    ]
    bars = spark.createDataFrame(rows, "ticker STRING, date DATE, close DOUBLE, adj_close DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP")
    got = sorted((r["date"], r["index_close"], r["vol_close"]) for r in R.index_volatility_align(bars).collect())
    assert got == [(_day(0), 100.0, 15.0), (_day(2), 103.0, 17.0)]


def test_constant_asset_only_drops_its_own_pairs(spark):
    rets = [("a", _day(i), r) for i, r in enumerate([0.01, -0.02, 0.03, 0.0, 0.01])]
    rets += [("b", _day(i), r) for i, r in enumerate([0.02, -0.01, 0.02, 0.01, 0.0])]
    rets += [("c", _day(i), 0.0) for i in range(5)]
    df = spark.createDataFrame(rets, "asset STRING, date DATE, ret DOUBLE")
    pairs = P.pair_returns(df, ["a", "b", "c"])
    matrix = {(r["asset_a"], r["asset_b"]): r["corr"] for r in P.correlation_matrix(pairs).collect()}
    assert matrix[("a", "a")] == pytest.approx(1.0)
    assert matrix[("a", "b")] == pytest.approx(matrix[("b", "a")])
    assert matrix[("a", "c")] is None and matrix[("c", "c")] is None
    rolling = P.rolling_correlation(pairs, window=3).collect()
    assert rolling and all("c" not in (r["asset_a"], r["asset_b"]) for r in rolling)


def test_outer_align_keeps_a_column_for_a_series_without_rows(spark):
    obs = spark.createDataFrame([("A", _day(0), 1.0), ("B", _day(1), 2.0)], "series_id STRING, date DATE, value DOUBLE")
    wide = P.outer_align(obs, ["A", "B", "GONE"])
    assert wide.columns == ["date", "A", "B", "GONE"]
    assert wide.filter(F.col("GONE").isNotNull()).count() == 0 and wide.count() == 2


def test_unknown_alias_fails_the_panel(spark, data_root):
    from marketlens.plans import panel

    with pytest.raises(ValueError, match="no_such_alias"):
        panel.resolve_aliases(spark, f"{data_root}/sf0.001", ["no_such_alias"])


def test_empty_watchlist_gives_nothing(spark, data_root):
    snap = spark.read.parquet(f"{data_root}/sf0.01/market_snapshot.parquet")
    empty = spark.createDataFrame([], "coin_id STRING")
    assert M.watchlist_snapshot(snap, empty).count() == 0
    some = snap.select("coin_id").distinct()
    got = M.watchlist_snapshot(snap, some)
    assert got.count() == snap.select("coin_id", "vs_currency").distinct().count()


def test_empty_input_is_one_failing_error(spark):
    none = spark.createDataFrame([], "series_id STRING, date DATE, value DOUBLE")
    rows = Q.empty_input(none, ["series_id"]).collect()
    assert len(rows) == 1 and rows[0]["is_valid"] is False and rows[0]["severity"] == "error"
    one = spark.createDataFrame([("A", _day(0), 1.0)], "series_id STRING, date DATE, value DOUBLE")
    assert Q.empty_input(one, ["series_id"]).count() == 0


# Made-up market and observation records for the record checks.
RECORDS = [
    ("ok", '{"v": 5.0, "d": "2024-02-29", "t": "2024-05-01T07:51:02+02:00"}'),
    ("edge", '{"v": 1000000, "d": "2024-02-30", "t": 1714549862000}'),
    ("null", '{"v": null, "d": null, "t": null}'),
    ("text", '{"v": "5", "d": "", "t": "N/A"}'),
    ("absent", "{}"),
    ("future", '{"v": -0.0, "d": "2024-13-01", "t": "2031-01-01T00:00:00Z"}'),
]


def test_record_checks_treat_missing_text_and_impossible_values_as_failures(spark):
    from marketlens.functions import json as J
    from marketlens.plans import quality as QP

    df = spark.createDataFrame(RECORDS, "k STRING, s STRING").withColumn("r", J.parse("s"))
    got = {
        r["k"]: r
        for r in df.select(
            "k",
            QP.json_range_result("r", "$.v", 0.0, 1_000_000.0).alias("range"),
            QP.date_result("r", "$.d").alias("date"),
            QP.timestamp_result("r", "$.t").alias("ts"),
            QP.not_null_result("r", "$.d").alias("filled"),
        ).collect()
    }

    def flags(k, check):
        return (got[k][check]["is_valid"], got[k][check]["severity"])

    assert flags("ok", "range")[0] and flags("edge", "range")[0] and flags("future", "range")[0]
    assert flags("null", "range") == (False, "error") and flags("text", "range") == (False, "error")
    assert flags("ok", "date")[0] and not flags("edge", "date")[0]
    assert not flags("text", "date")[0] and not flags("future", "date")[0] and not flags("null", "date")[0]
    assert flags("ok", "ts")[0] and flags("edge", "ts")[0]
    assert flags("text", "ts") == (False, "error") and flags("future", "ts") == (False, "warning")
    assert not flags("text", "filled")[0] and not flags("null", "filled")[0] and flags("edge", "filled")[0]
