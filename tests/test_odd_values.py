"""Values at the edges of what payloads, pages and folders hold: huge and odd times, positions
under any plan, CSV files with different headers, and encoded names."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import global_position, parse_instant
from marketlens.functions import json as J
from marketlens.plans.common import work_dir
from marketlens.plans.quality import timestamp_result
from marketlens.sources import lake as LS
from marketlens.sources import payloads as S


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_without_seconds_time_or_offset_are_utc(spark, zone):
    texts = {
        "2024-05-01T07:51Z": "2024-05-01T07:51:00", "2024-05-01": "2024-05-01T00:00:00", "2024-05-01 07:51:02-05": "2024-05-01T12:51:02",
        "2024-05-01T07:51:02.5+0530": "2024-05-01T02:21:02.500000", "2024-05-01T07:51": "2024-05-01T07:51:00", "2024-13-01": None, "N/A": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(parse_instant("t")).alias("us")).collect()
    want = {t: None if v is None else round(datetime.fromisoformat(v).replace(tzinfo=timezone.utc).timestamp() * 1e6) for t, v in texts.items()}
    assert {r["t"]: r["us"] for r in rows} == want


def test_numbers_beyond_all_timestamps_are_warnings(spark, zone):
    values = {"1e30": "warning", "99999999999999999": "warning", "-1e30": "warning", "1.7e12": None, '"soon"': "error", "null": "error"}
    rows = spark.createDataFrame([(v, f'{{"last_updated": {v}}}') for v in values], "v string, text string")
    got = rows.select("v", timestamp_result(J.parse("text"), "$.last_updated").alias("r")).collect()
    assert {r["v"]: None if r["r"]["is_valid"] else r["r"]["severity"] for r in got} == values


def test_charts_take_whole_milliseconds_in_any_form(spark):
    chart = '{"prices": [[1.7e12, 1.0], [1700000000000, 2.0], [9000000000000000000, 3.0]], "market_caps": [[0, 1], [0, 1], [0, 1]], "total_volumes": [[0, 1], [0, 1], [0, 1]]}'
    landed = spark.createDataFrame([(1, datetime(2024, 1, 1), "market_chart", "aurelion", "usd", chart)], "batch_id long, fetch_datetime timestamp, kind string, identifier string, vs_currency string, payload string")
    got = S.price_history(landed).orderBy("price").select(F.unix_millis("timestamp")).collect()
    assert [r[0] for r in got] == [1_700_000_000_000, 1_700_000_000_000, None]


def test_positions_have_no_gaps_whatever_the_plan(spark):
    work_dir(spark)
    rows = spark.range(300_000).select((F.col("id") % 1000).alias("k"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_position(rows, [F.asc("k")]).agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (300_000, 1, 300_000)


def test_declared_columns_bind_by_name_in_every_layout(spark, scratch):
    spark.createDataFrame([(1, "x")], "a int, b string").write.option("header", True).csv(f"{scratch}/land/one")
    spark.createDataFrame([("y", 2)], "b string, a int").write.option("header", True).csv(f"{scratch}/land/two")
    got = LS.csv_folder_scan(spark, f"{scratch}/land", "*.csv", "a INT, b STRING, c DOUBLE").drop("source_file")
    assert sorted(map(tuple, got.collect())) == [(1, "x", None), (2, "y", None)]


def test_keys_in_paths_come_back_as_written(spark, scratch):
    names = ["a b/c", "50%+tax", "plain"]
    spark.createDataFrame([(n, 1) for n in names], "series string, v int").write.partitionBy("series").parquet(f"{scratch}/keyed")
    got = LS.keyed_scan(spark, f"{scratch}/keyed", key_pattern=r"/series=([^/]+)/", key="name")
    assert sorted(r["name"] for r in got.collect()) == sorted(names)

