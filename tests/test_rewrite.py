"""Table rewrites that are stopped while they replace the table lose nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from verdictflow.sources import rewrite
from verdictflow.sources.catalog import MetricStore


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_while_replacing(monkeypatch):
    """Rewrites stop after the old rows are gone and before the new ones are there."""
    def stop(spark, path, staged, partition, whole):
        spark.read.parquet(staged).limit(0).write.mode("overwrite").parquet(path)
        raise Stopped

    monkeypatch.setattr(rewrite, "_overwrite", stop)
    return monkeypatch


def result_rows(spark, *runs):
    return spark.createDataFrame(
        [(r, "x", "e1", dt.datetime(2026, 1, day), dt.date(2026, 1, day)) for r, day in runs],
        "run_id string, agent_name string, example_id string, created_at timestamp, run_date date")


@pytest.mark.parametrize("gone", [["b"], ["a", "b"]])
def test_stopped_delete_of_runs(spark, tmp_path, stop_while_replacing, gone):
    store = MetricStore(spark, str(tmp_path))
    store.create_tables()
    store.append("eval_results", result_rows(spark, ("a", 1), ("b", 2), ("c", 2)))
    ids = spark.createDataFrame([(r,) for r in gone], "run_id string")
    with pytest.raises(Stopped):
        store.delete_runs("eval_results", ids)
    assert store.read("eval_results").count() == 0
    stop_while_replacing.undo()
    store.create_tables()
    left = {r.run_id for r in store.read("eval_results").collect()}
    assert left == ({"a", "b", "c"} - set(gone) if len(gone) == 2 else {"c"})
    store.append("eval_results", result_rows(spark, ("d", 3)))
    store.create_tables()
    assert {r.run_id for r in store.read("eval_results").collect()} == left | {"d"}


def test_unready_contents_are_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    spark.range(9).write.parquet(f"{path}_rewrite-whole-stopped-early")
    rewrite.finish_rewrite(spark, path)
    assert spark.read.parquet(path).count() == 3
    assert os.path.exists(f"{path}_rewrite-whole-stopped-early")
