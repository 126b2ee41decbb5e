"""Approximate outlier screen: every count lies between the counts under the narrowest
and the widest fences that quartiles within 1% of n in rank can give."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from marketlens.plans import macro


def _bounds(values: list[float]) -> tuple[int, int]:
    v = sorted(values)
    n = len(v)
    slack = 0.01 * n

    def at(rank: float) -> float:
        return v[min(n - 1, max(0, rank))]

    def span(p: float) -> tuple[float, float]:
        r = (n - 1) * p
        return at(math.floor(r - slack)), at(math.ceil(r + slack))

    q1_lo, q1_hi = span(0.25)
    q3_lo, q3_hi = span(0.75)
    low_min, low_max = q1_lo - 1.5 * (q3_hi - q1_lo), q1_hi - 1.5 * (q3_lo - q1_hi)
    high_min, high_max = q3_lo + 1.5 * (q3_lo - q1_hi), q3_hi + 1.5 * (q3_hi - q1_lo)
    fewest = sum(1 for x in v if x < low_min or x > high_max)
    most = sum(1 for x in v if x < low_max or x > high_min)
    return fewest, most


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_fence_bounds(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    series = defaultdict(list)
    for r in macro.latest_observations(spark, folder).select("series_id", "value").collect():
        if r["value"] is not None:
            series[r["series_id"]].append(r["value"])
    got = {r["series_id"]: r["n_outliers"] for r in macro.iqr_outliers_approx(spark, folder).collect()}
    for sid, values in series.items():
        fewest, most = _bounds(values)
        assert fewest <= got.get(sid, 0) <= most, (sid, fewest, got.get(sid, 0), most)
