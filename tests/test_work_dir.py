"""Where jobs may write when a session names no checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from marketlens.plans.common import work_dir


def _session(master: str) -> SimpleNamespace:
    unset = SimpleNamespace(get=lambda name, default=None: default)
    context = SimpleNamespace(master=master, applicationId=f"work-dir-{master}", getConf=lambda: unset, getCheckpointDir=lambda: "set")
    return SimpleNamespace(sparkContext=context, conf=unset)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_sessions_with_executors_need_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_session(master))


@pytest.mark.parametrize("master", ["local", "local[*]", "local[4,2]"])
def test_local_sessions_get_a_private_folder(master):
    assert work_dir(_session(master)) == work_dir(_session(master))
