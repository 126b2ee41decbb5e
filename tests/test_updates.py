"""Updates of a lake, split market records, pair correlation and meetings, on rows with known
answers."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.bars import hourly_and_daily_bars
from marketlens.operators.pairs import common_values, rolling_pair_correlation
from marketlens.plans import facts, quality, updates
from marketlens.sources.tables import SCHEMAS, read_table

UTC = timezone.utc


def test_a_second_update_changes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    first = updates.update_lake(spark, folder, folder, f"{scratch}/one")
    assert {r["change"] for r in first.select("change").distinct().collect()} == {"added", "changed"}
    assert updates.update_lake(spark, folder, f"{scratch}/one", f"{scratch}/two").count() == 0
    for name, keys in (("price_history", updates.PRICE_POINT), ("macro_observations", updates.OBSERVATION), ("market_snapshot", ["batch_id", "seq"])):
        one, two = (read_table(spark, f"{scratch}/{run}", name) for run in ("one", "two"))
        assert one.count() == two.count() == two.select(*keys).distinct().count()
        assert one.exceptAll(two).count() == 0
    run = spark.read.parquet(f"{scratch}/one/load_runs.parquet").first()
    files = read_table(spark, f"{scratch}/one", "macro_observations").select(F.input_file_name()).distinct().count()
    assert run["macro_files"] == files and run["total_rows"] > 0 and run["end"] >= run["start"]
    errors = spark.read.parquet(f"{scratch}/one/load_errors.parquet")
    assert run["errors"] == errors.count() > 0 and errors.where("message IS NULL").count() == 0


def test_older_arrivals_never_replace_newer_ones(spark):
    def rows(*values):
        return spark.createDataFrame([(k, v, at, 1, datetime(2024, 1, at, tzinfo=UTC)) for k, v, at in values], "k string, value double, seq int, batch_id long, fetch_datetime timestamp")

    stored = rows(("same", 1.0, 5), ("newer", 1.0, 5), ("older", 1.0, 5), ("nulled", 1.0, 5), ("kept", 1.0, 5))
    new = rows(("same", 1.0, 9), ("newer", 2.0, 9), ("older", 2.0, 2), ("nulled", None, 9), ("added", 3.0, 1), ("added", 4.0, 2))
    got = {r["k"]: (r["value"], r["change"], r["old_value"]) for r in updates.merge_latest(stored, new, ["k"], "value").collect()}
    assert got == {
        "same": (1.0, None, 1.0), "newer": (2.0, "changed", 1.0), "older": (1.0, None, 1.0), "nulled": (None, "changed", 1.0),
        "kept": (1.0, None, 1.0), "added": (4.0, "added", None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_clean_or_rejected(spark, data_root, scratch, folder):
    clean, rejected = quality.split_records(spark, f"{data_root}/{folder}", f"{scratch}/records")
    results = quality.crypto_results(spark, f"{data_root}/{folder}").where("NOT is_valid AND severity = 'error'")
    failed = {r["record_key"]: set(r["fields"]) for r in results.groupBy("record_key").agg(F.collect_set("field_name").alias("fields")).collect()}
    rows = {f"{r['batch_id']}:{r['seq']}": r["failures"] for r in rejected.collect()}
    assert rows.keys() == failed.keys() and rows
    for key, failures in rows.items():
        reasons = [f["reason"] for f in failures]
        assert reasons == sorted(set(reasons)) and all(f["message"] for f in failures)
        assert {r.split(":")[1] for r in reasons if r.startswith("invalid:")} == failed[key]
    total = clean.union(rejected.drop("failures")).select("batch_id", "seq")
    assert total.count() == total.distinct().count() == quality._records(spark, f"{data_root}/{folder}").count()


def test_a_series_in_many_pairs_is_split_over_shares(spark):
    draw, start = np.random.default_rng(0), date(2024, 1, 1)
    closes = {name: 100 * np.cumprod(1 + 0.01 * draw.standard_normal(30)) for name in "abcdefgh"}
    closes["flat"] = np.full(30, 5.0)
    values = spark.createDataFrame([(k, start + timedelta(i), float(x) if (i, k) != (7, "b") else None) for k, v in closes.items() for i, x in enumerate(v)], "ticker string, date date, close double")
    pairs = spark.createDataFrame([("a", x) for x in [*closes, "b", "unknown"]], "a string, b string")
    few, many = (sorted(map(tuple, common_values(pairs, values, key="ticker", time="date", value="close", pairs_per_share=n).collect())) for n in (2, 1000))
    assert few == many and len(few) == 9 * 30 - 1
    got = {(r["b"], r["date"]): r["corr"] for r in rolling_pair_correlation(pairs, values, window=10).collect()}
    want = {}
    for name, series in closes.items():
        common = [i for i in range(30) if (i, name) != (7, "b")]
        a, b = closes["a"][common], series[common]
        ra, rb = a[1:] / a[:-1] - 1, b[1:] / b[:-1] - 1
        for i in range(10, len(common)):
            if name != "flat":
                want[name, start + timedelta(common[i])] = np.corrcoef(ra[i - 10 : i], rb[i - 10 : i])[0, 1]
    assert got == pytest.approx(want)


def test_bars_of_a_day_come_from_its_hours(spark):
    at = lambda *t: datetime(2024, 3, 10, *t, tzinfo=UTC)
    points = [("x", at(0), 5.0, 1.0), ("x", at(0, 59), 9.0, None), ("x", at(1), 2.0, 3.0), ("x", at(23, 59, 59), 4.0, None), ("x", at(0) + timedelta(1), 7.0, 8.0)]
    data = spark.createDataFrame(points, "coin string, at timestamp, price double, volume double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off whole hours
    try:
        rows = hourly_and_daily_bars(data, ["coin"], "at", "price", "volume").withColumn("bar_start", F.unix_seconds("bar_start")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    bars = {(r["interval"], (r["bar_start"] - int(at(0).timestamp())) // 3600): tuple(r)[3:] for r in rows}
    assert bars == {
        ("hourly", 0): (5.0, 9.0, 5.0, 9.0, None, 2), ("hourly", 1): (2.0, 2.0, 2.0, 2.0, 3.0, 1), ("hourly", 23): (4.0, 4.0, 4.0, 4.0, None, 1),
        ("hourly", 24): (7.0, 7.0, 7.0, 7.0, 8.0, 1), ("daily", 0): (5.0, 9.0, 2.0, 4.0, None, 4), ("daily", 24): (7.0, 7.0, 7.0, 7.0, 8.0, 1),
    }


def test_pages_about_one_date_are_one_meeting(spark, scratch):
    url = "https://bank.example/monetarypolicy/fomcminutes"
    pages = [(f"{url}{x}", f"<p>{text}</p>", datetime(2024, 2, 1, tzinfo=UTC)) for x, text in (("20240131.htm", "good"), ("20240131a.htm", "bad"), ("20241331.htm", "good"), ("s.htm", "good"))]
    prices = [("x", "usd", datetime(2024, 1, 30, h, tzinfo=UTC), p, None, None, 1, datetime(2024, 3, 1, tzinfo=UTC), h, "chart") for h, p in ((1, 9.0), (20, 10.0), (23, None))]
    prices += [(c, "usd", datetime(2024, 2, 1, tzinfo=UTC), 12.0, None, None, 1, datetime(2024, 3, 1, tzinfo=UTC), 0, "chart") for c in "xy"]
    tables = {"policy_pages": pages, "price_history": prices, "sentiment_lexicon": [("good", 2.0, "valence"), ("bad", -2.0, "valence")]}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
    (row,) = facts.policy_price_reaction(spark, scratch).collect()
    assert tuple(row)[:5] == (date(2024, 1, 31), "x", "usd", 10.0, 12.0)
    assert row["reaction"] == pytest.approx(20.0) and row["sentiment"] == pytest.approx(0.0)
