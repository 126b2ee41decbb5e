"""Rule cases on landed payloads, run through the jobs themselves.

The payloads below are made up for the tests: error bodies, empty and malformed JSON, a
chart with arrays of unequal length, observation values that are not numbers, and a
market record that lacks two required keys. They are landed as a one-table folder that
the jobs read like any other.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import market, quality
from marketlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0)

LANDED = [
    (1, T0, "series_observations", "X", None, '{"error_code": 400}'),
    (2, T0, "series_observations", "X", None, '{"observations": []}'),
    (3, T0, "series_observations", "X", None, "{oops"),
    (4, T0, "markets", "list", "usd", '[{"id": "a", "current_price": 1, "market_cap": 2, "total_volume": 3}]'),
    (5, T0, "markets", "list", "usd", "[]"),
    (6, T0, "markets", "list", "usd", "[oops"),
    (7, T0, "series_observations", "Y", None,
     '{"observations": [{"date": "2024-01-01", "value": "5.33"}, {"date": "2024-01-02", "value": "."}]}'),
    (8, T0, "market_chart", "c", "usd",
     '{"prices": [[1714560000000, 2], [1714563600000, 4]], "market_caps": [[1714560000000, 5]], '
     '"total_volumes": [[1714560000000, 6], [1714563600000, 7]]}'),
    (9, T0, "series_observations", "Z", None, '{"error_code": 429, "error_message": "Too many requests"}'),
]


@pytest.fixture(scope="module")
def landed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(LANDED, SCHEMAS["landed_payloads"]).write.parquet(f"{folder}/landed_payloads.parquet")
    # The other tables the jobs may join are present and empty.
    for name in ("series_registry", "market_snapshot", "price_history", "macro_observations"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_record_missing_two_keys_gives_one_error_and_three_passes(spark, landed_dir):
    results = quality.validate_crypto(spark, landed_dir).collect()
    assert len(results) == 4
    failed = [r for r in results if not r["is_valid"]]
    assert len(failed) == 1 and failed[0]["rule"] == "required_fields" and failed[0]["severity"] == "error"
    summary = quality.validation_summary(spark, landed_dir).collect()[0]
    assert summary["total"] == 4 and summary["success_pct"] == pytest.approx(75.0)
