"""Static CSV table scans, the provenance stamp and dropping incomplete rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.errors import AnalysisException

from marketlens.functions.columns import broadcast_if_small, drop_missing
from marketlens.sinks.lake import provenance_stamp
from marketlens.sources.lake import static_table_scan


def test_static_table_scan_parses_dates_and_keeps_bad_ones_null(spark, scratch):
    rows = [("BTC", "2013-04-28"), ("ETH", "TBD"), ("XRP", "2024-13-01"), ("ADA", None)]
    spark.createDataFrame(rows, "symbol STRING, listing_date STRING").coalesce(1).write.option("header", True).csv(f"{scratch}/listings")
    got = static_table_scan(spark, f"{scratch}/listings", "symbol STRING, listing_date STRING", date_column="listing_date", cache=True)
    dates = {r["symbol"]: r["listing_date"] for r in got.collect()}
    assert dates == {"BTC": dt.date(2013, 4, 28), "ETH": None, "XRP": None, "ADA": None}
    with pytest.raises(AnalysisException):
        static_table_scan(spark, f"{scratch}/absent").collect()


def test_provenance_stamp_adds_only_absent_columns(spark):
    as_of = dt.datetime(2024, 5, 1, 12, 0)
    bare = spark.createDataFrame([(1,)], "x INT")
    stamped = provenance_stamp(bare, as_of=as_of, source="unit_test").collect()[0]
    assert stamped["fetch_datetime"] == as_of and stamped["data_source"] == "unit_test"
    kept = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), "api")], "x INT, fetch_datetime TIMESTAMP, data_source STRING")
    row = provenance_stamp(kept, as_of=as_of, source="unit_test").collect()[0]
    assert row["fetch_datetime"] == dt.datetime(2020, 1, 1) and row["data_source"] == "api"


def test_drop_missing_any_column_or_subset(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, None, "b"), (3, float("nan"), None), (4, 2.0, None)], "i INT, v DOUBLE, s STRING")
    assert sorted(r["i"] for r in drop_missing(df).collect()) == [1]
    assert sorted(r["i"] for r in drop_missing(df, ["v"]).collect()) == [1, 4]


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_broadcast_only_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(5)
        big = spark.range(50)
        joined_small = spark.range(100).join(broadcast_if_small(small, 10), "id")
        joined_big = spark.range(100).join(broadcast_if_small(big, 10), "id")
        assert "BroadcastHashJoin" in _plan(joined_small)
        assert "BroadcastHashJoin" not in _plan(joined_big)
        assert joined_small.count() == 5 and joined_big.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
