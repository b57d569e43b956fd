"""The retraining cycle survives a failure at any step, and its models can be served."""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import partial

import pytest

from stemtally.config import ALIAS_PRODUCTION
from stemtally.plans import jobs
from stemtally.plans.registry import Registry
from stemtally.sources.tables import read_model_versions

from conftest import tables_dir

# By then enough files are pending for a cycle.
AS_OF = "2026-12-31 23:59:59"
TABLES = "sf0.001"


@pytest.fixture(scope="module")
def clean_run(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    return root, jobs.run_cycle(spark, tables_dir(TABLES), root, AS_OF, n_trees=3)


def state(spark, root: str) -> tuple:
    """What a cycle leaves behind: the serving version, and rows in history by origin."""
    serving = jobs._registry(spark, tables_dir(TABLES), root).production()["version"]
    rows = jobs._history_store(spark, root).rows()
    return serving, sorted(map(tuple, rows.groupBy("source").count().collect()))


def test_clean_run_promotes_and_a_retry_changes_nothing(spark, clean_run):
    root, out = clean_run
    assert out["ready"] and out["retrain"] and out["promote"]
    before = state(spark, root)
    assert before[0] == out["production_version"]
    assert jobs.run_cycle(spark, tables_dir(TABLES), root, AS_OF, n_trees=3) == out
    assert state(spark, root) == before


@pytest.mark.parametrize("step", ["_promote", "_archive", "write_partitions"])
def test_retry_after_a_failure_gives_the_clean_result(spark, clean_run, tmp_path, monkeypatch, step):
    root, real = str(tmp_path), getattr(jobs, step)

    def failing(*args, **kwargs):
        # Of the writes, only the note that the promotion is complete fails.
        if step != "write_partitions" or args[1].endswith("finished"):
            raise RuntimeError("lost")
        return real(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(jobs, step, failing)
        with pytest.raises(RuntimeError, match="lost"):
            jobs.run_cycle(spark, tables_dir(TABLES), root, AS_OF, n_trees=3)
    assert jobs.run_cycle(spark, tables_dir(TABLES), root, AS_OF, n_trees=3) == clean_run[1]
    assert state(spark, root) == state(spark, clean_run[0])


def test_a_trained_model_can_be_promoted_and_monitored(spark, workspace, tmp_path):
    folder = str(tmp_path / "registry")
    spark.conf.set("stemtally.registry", folder)
    try:
        trained = jobs.forest_train(spark, tables_dir(TABLES), n_trees=3).first()
        assert (trained.n_trees, trained.max_depth) == (3, 10) and trained.train_accuracy > 0.7
        registry = Registry(spark, folder, read_model_versions(spark, tables_dir(TABLES)))
        newest = registry.versions().agg({"version": "max"}).first()[0]
        registry.set_alias(ALIAS_PRODUCTION, newest)
        found = jobs.monitor_batch(spark, tables_dir(TABLES)).first()
        assert found.ready and found.model_version == newest and found.mean_error is not None
        assert os.path.isdir(folder)
    finally:
        spark.conf.unset("stemtally.registry")


def test_replay_has_every_day_and_carries_promotions(spark, workspace, monkeypatch):
    monkeypatch.setattr(jobs, "run_cycle", partial(jobs.run_cycle, n_trees=3))
    days = jobs.daily_cycle_replay(spark, tables_dir(TABLES)).collect()
    dates = [date.fromisoformat(d.as_of[:10]) for d in days]
    assert dates == [dates[0] + timedelta(days=i) for i in range(len(dates))]
    for before, after in zip(days, days[1:]):
        if before.promote:  # its files are history by the next day
            assert after.n_files < before.n_files
        if not after.promote:
            assert after.production_version == before.production_version
    assert jobs.daily_cycle_replay(spark, tables_dir(TABLES)).collect() == days
