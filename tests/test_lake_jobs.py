"""Jobs that write and read back, checked as exact round trips against what they were
given: exports, manifests, load summaries and the stacked snapshot batches."""

from __future__ import annotations

import glob
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.plans import lake, loads, regimes
from marketlens.plans.common import work_dir
from marketlens.sources import payloads as S
from marketlens.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b):
    cols = a.columns
    got = sorted((tuple(r) for r in a.collect()), key=_key)
    want = sorted((tuple(r) for r in b.select(*cols).collect()), key=_key)
    assert got == want


def test_result_export_reads_back_the_regime_table(spark, folder):
    _same(lake.result_export(spark, folder), regimes.market_regimes(spark, folder))


def test_fetch_manifest_covers_every_written_row(spark, folder):
    m = lake.fetch_manifest(spark, folder)
    assert m.select("data_filepath").distinct().count() == m.count()
    assert m.filter(F.col("file_size_bytes") <= 0).count() == 0
    rows = m.select(F.sum(F.col("extra")["rows"].cast("bigint"))).collect()[0][0]
    assert rows == read_table(spark, folder, "price_history").count()


def test_union_batches_keeps_every_record_of_both_sides(spark, folder):
    out = lake.union_batches(spark, folder)
    landed = S.market_snapshot(read_table(spark, folder, "landed_payloads")).count()
    table = read_table(spark, folder, "market_snapshot").count()
    counts = {r["origin"]: r["count"] for r in out.groupBy("origin").count().collect()}
    assert counts == {"landed": landed, "table": table} if landed else counts == {"table": table}
    # Columns only the table carries are NULL on the landed side.
    assert out.filter((F.col("origin") == "landed") & F.col("ath").isNotNull()).count() == 0


def test_run_summary_counts_every_payload_once(spark, folder):
    summary = loads.run_summary(spark, folder)
    status = S.triage(read_table(spark, folder, "landed_payloads"))
    total = summary.select(F.sum(F.col("crypto_loaded") + F.col("macro_loaded") + F.col("empty") + F.col("errors"))).collect()[0][0]
    assert total == status.count()
    assert summary.filter((F.col("errors") > 0) != (F.col("status") == "failed")).count() == 0
    assert summary.select(F.sum("errors")).collect()[0][0] == status.filter("status = 'failed'").count()


def test_initial_load_writes_every_parsed_row(spark, folder):
    out = {(r["source_type"], r["data_type"]): r["n_rows"] for r in loads.initial_load(spark, folder).collect()}
    landed = read_table(spark, folder, "landed_payloads")
    assert out[("macro", "observations")] == S.macro_observations(landed).count()
    assert out[("crypto", "prices")] == S.chart_points(S.chart_payloads(landed)).count()


def test_provenance_stamp_keeps_fetch_time_and_adds_the_source(spark, folder):
    stamped = lake.provenance_stamp(spark, folder)
    points = S.chart_points(S.chart_payloads(read_table(spark, folder, "landed_payloads")))
    _same(stamped.drop("data_source"), points)
    assert stamped.filter(F.col("data_source").isNull()).count() == 0


def test_run_summary_counts_the_files_on_disk(spark, folder):
    summary = loads.run_summary(spark, folder)
    got = summary.agg(F.sum("crypto_files"), F.sum("macro_files")).first()
    lake_dir = Path(max(glob.glob(f"{work_dir(spark)}/marketlens/run_summary/*")))
    files = [len(list((lake_dir / kind).rglob("*.parquet"))) for kind in ("crypto", "macro")]
    assert list(got) == files and min(files) > 0
    errors = spark.read.parquet(f"{lake_dir}/load_errors")
    assert errors.count() == summary.agg(F.sum("errors")).first()[0] > 0
    assert errors.where("message IS NULL").count() == 0


def test_initial_load_counts_files_and_rows_of_snapshots(spark, folder):
    out = {r["data_type"]: r for r in loads.initial_load(spark, folder).collect()}
    landed = read_table(spark, folder, "landed_payloads")
    assert out["market_data"]["n_rows"] == S.market_snapshot(landed).count()


def test_refresh_of_the_same_lake_resumes(spark, folder, scratch):
    landing = f"{scratch}/landing"
    landed = read_table(spark, folder, "landed_payloads").where("kind = 'series_observations'")
    batches = landed.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    lake_dir = f"{scratch}/lake"
    results = []
    for part in (landed.where(F.col("batch_id") <= batches), None, landed.where(F.col("batch_id") > batches)):
        if part is not None:
            part.write.mode("append").parquet(f"{landing}/landed_payloads.parquet")
        rows = loads.incremental_load(spark, landing, lake_dir)
        results.append((rows.count(), spark.read.parquet(f"{lake_dir}/observations").count()))
    assert results[0] == results[1] != results[2]
    _same(rows, loads.incremental_load(spark, folder))
