"""Trailing request windows against brute force; lake writes, merges and scans as exact
round trips; the streaming refresh against the batch read of the same payloads."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, keep_last
from marketlens.operators import usage as U
from marketlens.sinks import lake as K
from marketlens.sources import lake as LS
from marketlens.sources import payloads as S
from marketlens.sources.tables import read_table
from marketlens.streaming.incremental import read_observations, refresh


def test_trailing_counts_match_brute_force(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        client = rng.choice(["crypto_free", "macro", "macro", "macro"])
        # Bursts, exact ties and calls on either side of day boundaries.
        offset = rng.choice([rng.uniform(0, 3 * 86400), 86400 * rng.randint(1, 2) + rng.choice([-1, 0, 1]), 5.0])
        rows.append((i, client, start + dt.timedelta(seconds=round(offset, 3))))
    log = spark.createDataFrame(rows, "request_id BIGINT, client STRING, ts TIMESTAMP")
    got = {r["request_id"]: r for r in U.trailing_counts(log).collect()}
    for rid, client, ts in rows:
        for w in U.WINDOWS:
            want = sum(1 for _, c, t in rows if c == client and ts - dt.timedelta(seconds=w) <= t <= ts)
            assert got[rid][f"calls_{w}s"] == want, (rid, w)


def test_waits_match_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    quotas = {"crypto_free": {60: 5}, "macro": {60: 8, 3600: 20}}
    rows = [
        # Whole seconds over two hours: bursts at one instant and windows across hours.
        (i, rng.choice(["crypto_free", "macro", "other"]), start + dt.timedelta(seconds=round(rng.uniform(3000, 7800))))
        for i in range(300)
    ]
    log = spark.createDataFrame(rows, "request_id BIGINT, client STRING, ts TIMESTAMP")
    got = {r["request_id"]: r["wait_s"] for r in U.wait_needed(log, quotas).collect()}
    for rid, client, ts in rows:
        want = 0.0
        for w, limit in quotas.get(client, {}).items():
            earlier = [t for _, c, t in rows if c == client and ts - dt.timedelta(seconds=w) <= t < ts]
            if len(earlier) >= limit:
                want = max(want, (min(earlier) + dt.timedelta(seconds=w) - ts).total_seconds())
        assert got[rid] == pytest.approx(want, abs=1e-6), rid


def test_upsert_keeps_newest_arrival_and_is_idempotent(spark, scratch):
    schema = "series_id STRING, date DATE, value DOUBLE, batch_id BIGINT, fetch_datetime TIMESTAMP, seq INT"
    t0 = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), 1.0, 1, t0, 0), ("A", dt.date(2023, 2, 1), 2.0, 1, t0, 1)], schema
    )
    new = spark.createDataFrame(
        [("A", dt.date(2023, 2, 1), None, 2, t0 + dt.timedelta(days=1), 0), ("B", dt.date(2023, 1, 1), 5.0, 2, t0, 1)],
        schema,
    )
    old.write.parquet(f"{scratch}/v0")
    keys = ["series_id", "date"]
    first = K.upsert(spark, new, f"{scratch}/v1", keys=keys, order=ARRIVAL, schema=schema, existing_path=f"{scratch}/v0")
    again = K.upsert(spark, new, f"{scratch}/v2", keys=keys, order=ARRIVAL, schema=schema, existing_path=f"{scratch}/v1")
    want = [("A", dt.date(2023, 1, 1), 1.0), ("A", dt.date(2023, 2, 1), None), ("B", dt.date(2023, 1, 1), 5.0)]
    for df in (first, again):
        assert sorted(tuple(r) for r in df.select("series_id", "date", "value").collect()) == want


def test_csv_folder_scan_binds_columns_by_name(spark, scratch):
    rows = [("a", 1.0, 10), ("b", 2.0, 20)]
    df = spark.createDataFrame(rows, "coin STRING, price DOUBLE, n INT")
    df.select("coin", "price", "n").coalesce(1).write.option("header", True).csv(f"{scratch}/land/x")
    df.select("n", "coin", "price").coalesce(1).write.option("header", True).csv(f"{scratch}/land/y")
    got = LS.csv_folder_scan(spark, f"{scratch}/land", "*.csv")
    assert sorted((r["coin"], float(r["price"]), int(r["n"])) for r in got.collect()) == sorted(rows * 2)


def test_compaction_round_trip(spark, data_root, scratch):
    prices = read_table(spark, f"{data_root}/odd", "price_history")
    keys = ["coin_id", "vs_currency", "timestamp"]
    LS.compact(spark, prices, keys, ARRIVAL, f"{scratch}/compacted", ["vs_currency"], "r1")
    back = spark.read.parquet(LS.newest_version(spark, f"{scratch}/compacted"))
    assert back.count() == prices.select(*keys).distinct().count()
    assert back.groupBy(*keys).count().filter("count > 1").count() == 0


def test_streaming_refresh_equals_batch_and_survives_replay(spark, data_root, scratch):
    landed = read_table(spark, f"{data_root}/sf0.01", "landed_payloads")
    # The landing folder receives the payloads in two drops, the second repeating a batch.
    first_ids = [r[0] for r in landed.select("batch_id").distinct().orderBy("batch_id").collect()]
    cut = first_ids[len(first_ids) // 2]
    landed.filter(F.col("batch_id") < cut).write.parquet(f"{scratch}/landing/drop=1")
    out = f"{scratch}/out"
    refresh(spark, f"{scratch}/landing", out)
    landed.filter(F.col("batch_id") >= cut).write.parquet(f"{scratch}/landing/drop=2")
    landed.filter(F.col("batch_id") == cut).write.parquet(f"{scratch}/landing/drop=3")
    streamed = refresh(spark, f"{scratch}/landing", out)
    batch = S.macro_observations(landed).filter(F.col("date").isNotNull())
    want = keep_last(batch, ["series_id", "date"], ARRIVAL).select("series_id", "date", "value")
    got = streamed.select("series_id", "date", "value")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert read_observations(spark, f"{out}/observations").count() == got.count()
    failed = S.triage(landed.filter(F.col("kind") == "series_observations")).filter("status = 'failed'")
    stored = spark.read.parquet(f"{out}/rejects").select("batch_id").distinct()
    assert sorted(r[0] for r in stored.collect()) == sorted(r[0] for r in failed.select("batch_id").collect())


@pytest.mark.parametrize("zones", [["crypto", "macro"]])
def test_storage_statistics_add_up(spark, scratch, zones):
    spark.range(100).write.parquet(f"{scratch}/lake/crypto/a")
    spark.range(10).write.parquet(f"{scratch}/lake/macro/b")
    stats = {r["zone"]: r for r in LS.storage_statistics(spark, f"{scratch}/lake", zones).collect()}
    assert stats[None]["n_files"] == stats["crypto"]["n_files"] + stats["macro"]["n_files"]
    assert stats[None]["size_mb"] == pytest.approx(stats["crypto"]["size_mb"] + stats["macro"]["size_mb"])


def test_csv_headers_found_when_files_are_split_across_tasks(spark, scratch):
    rows = [(f"c{i}", float(i), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "coin STRING, price DOUBLE, n INT")
    df.select("coin", "price", "n").coalesce(1).write.option("header", True).csv(f"{scratch}/split/x")
    df.select("n", "coin", "price").coalesce(1).write.option("header", True).csv(f"{scratch}/split/y")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Splits of 4 KB cut each file into many tasks; only the first split holds the header.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        headers = LS.file_headers(spark, f"{scratch}/split")
        assert sorted(r["header"] for r in headers.collect()) == ["coin,price,n", "n,coin,price"]
        got = LS.csv_folder_scan(spark, f"{scratch}/split", "*.csv")
        assert sorted((r["coin"], float(r["price"]), int(r["n"])) for r in got.collect()) == sorted(rows * 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
