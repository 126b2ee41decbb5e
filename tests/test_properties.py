"""Properties that hold for any input: run lengths add up, drawdowns are never positive,
correlations are symmetric, and repartitioning the input changes nothing. Inputs are
generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import panel as P
from marketlens.operators import regimes as R
from marketlens.operators import timeseries as T

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
labels = st.lists(st.sampled_from(["Bull", "Bear", None]), min_size=1, max_size=40)
values = st.lists(st.one_of(st.none(), st.floats(min_value=0.0, max_value=1e6, allow_nan=False)), min_size=1, max_size=40)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(labels)
def test_period_durations_sum_to_row_count(spark, seq):
    start = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(days=i), lab) for i, lab in enumerate(seq)], "date DATE, regime STRING")
    periods = R.regime_periods(df, label="regime").collect()
    assert sum(p["duration_days"] for p in periods) == len(seq)
    # Neighbouring runs never carry the same label.
    ordered = sorted(periods, key=lambda p: p["start_date"])
    assert all(a["regime"] != b["regime"] for a, b in zip(ordered, ordered[1:]))


@SETTINGS
@given(values, st.integers(min_value=1, max_value=5))
def test_drawdown_never_positive_and_partitioning_changes_nothing(spark, seq, parts):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(seq)], "k STRING, t INT, v DOUBLE")
    base = T.drawdown(df, ["k"], "t", "v")
    moved = T.drawdown(df.repartition(parts, F.rand(seed=parts)), ["k"], "t", "v")
    assert _rows(base, "t", "drawdown") == _rows(moved, "t", "drawdown")
    assert all(d is None or d <= 0 for _, d in _rows(base, "t", "drawdown"))


@SETTINGS
@given(st.lists(st.tuples(*[st.floats(min_value=-0.1, max_value=0.1, allow_nan=False)] * 3), min_size=3, max_size=30))
def test_correlation_matrix_is_symmetric(spark, triples):
    rows = [(name, i, r[j]) for i, r in enumerate(triples) for j, name in enumerate("xyz")]
    df = spark.createDataFrame(rows, "asset STRING, date INT, ret DOUBLE")
    m = {(r["asset_a"], r["asset_b"]): r["corr"] for r in P.correlation_matrix(P.pair_returns(df, ["x", "y", "z"])).collect()}
    assert len(m) == 9
    for (a, b), c in m.items():
        other = m[(b, a)]
        assert (c is None and other is None) or abs(c - other) < 1e-12
        assert c is None or -1 - 1e-9 <= c <= 1 + 1e-9
