"""The job runner writes a job's result to a new location and refuses unknown names."""

from __future__ import annotations

import pytest

from marketlens import run
from marketlens.plans import regimes


def test_runner_writes_the_job_result(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    run.run(spark, "regimes.drawdown", folder, f"{scratch}/out")
    written = spark.read.parquet(f"{scratch}/out")
    want = regimes.drawdown(spark, folder)
    assert written.count() == want.count()
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, want.collect()))
    with pytest.raises(Exception):
        run.run(spark, "regimes.drawdown", folder, f"{scratch}/out")


@pytest.mark.parametrize("name", ["drawdown", "regimes.no_such_job", "nowhere.drawdown"])
def test_runner_refuses_unknown_jobs(name):
    with pytest.raises(SystemExit):
        run.job(name)
