"""Metric store, registry upsert, case merge and purges on copies of the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from verdictflow.operators import retention as D
from verdictflow.plans.evaluate import registry_rows
from verdictflow.sources.catalog import MetricStore, conform_to_schema, METRIC_SCHEMAS, merge_cases, upsert_registry
from verdictflow.sources.tables import EvalTables

NOW = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="verdictflow-test-")


@pytest.fixture()
def odd_copy(data_dir, scratch):
    dst = os.path.join(scratch, "odd")
    shutil.copytree(f"{data_dir}/odd", dst)
    for root, dirs, files in os.walk(dst):
        os.chmod(root, 0o755)
        for f in files:
            os.chmod(os.path.join(root, f), 0o644)
    return dst


def test_conform_to_schema(spark):
    df = spark.createDataFrame([("r", "12.6", float("nan"), "x"), ("r", "abc", 2.5, "y")],
                               "run_id string, num_examples string, avg_cost_usd double, extra string")
    rows = conform_to_schema(df, METRIC_SCHEMAS["eval_runs"]).select("num_examples", "avg_cost_usd").collect()
    assert [(r.num_examples, r.avg_cost_usd) for r in rows] == [(13, None), (None, 2.5)]
    assert conform_to_schema(df, METRIC_SCHEMAS["eval_runs"]).columns == METRIC_SCHEMAS["eval_runs"].fieldNames()


def test_registry_upsert_is_idempotent_and_keeps_others(spark, data_dir, scratch):
    store = MetricStore(spark, scratch)
    rows = registry_rows(EvalTables(spark, f"{data_dir}/odd").agent_versions, NOW)
    first = {r.agent_name: r for r in upsert_registry(store, rows).collect()}
    second = {r.agent_name: r for r in upsert_registry(store, rows).collect()}
    assert first == second and len(first) == rows.count()
    one = rows.limit(1).withColumn("owner", F.lit("new-owner"))
    third = {r.agent_name: r for r in upsert_registry(store, one).collect()}
    assert len(third) == len(first)
    name = one.first().agent_name
    assert third[name].owner == "new-owner"
    assert all(third[k] == first[k] for k in first if k != name)
    assert all(r.endpoint_url != "" and r.owner is not None for r in third.values())


def test_case_merge_is_idempotent(spark, data_dir, scratch):
    cases = EvalTables(spark, f"{data_dir}/odd").cases.select(
        "dataset_table", "case_id", "ordinal", "inputs", F.col("tags.example_id").alias("example_id"), "loaded_at")
    path = os.path.join(scratch, "cases")
    a = {r.dataset_table: r.merged_rows for r in merge_cases(spark, path, cases).collect()}
    b = {r.dataset_table: r.merged_rows for r in merge_cases(spark, path, cases).collect()}
    assert a == b
    assert sum(a.values()) == cases.select("dataset_table", "inputs").distinct().count()


def test_delete_runs_empties_partitions(spark, scratch):
    store = MetricStore(spark, scratch)
    store.create_tables()
    rows = spark.createDataFrame(
        [("a", "x", "e1", dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)),
         ("b", "x", "e1", dt.datetime(2026, 1, 2), dt.date(2026, 1, 2)),
         ("c", "x", "e1", dt.datetime(2026, 1, 2), dt.date(2026, 1, 2))],
        "run_id string, agent_name string, example_id string, created_at timestamp, run_date date")
    store.append("eval_results", rows)
    store.delete_runs("eval_results", spark.createDataFrame([("a",), ("b",)], "run_id string"))
    left = store.read("eval_results")
    assert [r.run_id for r in left.collect()] == ["c"]
    assert not os.path.exists(os.path.join(scratch, "eval_results", "run_date=2026-01-01"))


def test_run_rows_of_a_date_share_a_file(spark, scratch):
    store = MetricStore(spark, scratch)
    rows = spark.range(400).selectExpr("CAST(id AS string) AS run_id", "'x' AS agent_name", "timestamp'2026-01-01' AS started_at",
                                       "date_add(date'2026-01-01', CAST(id % 10 AS int)) AS run_date").repartition(8)
    store.append("eval_runs", rows)
    files = [f for _, _, names in os.walk(os.path.join(scratch, "eval_runs")) for f in names if f.endswith(".parquet")]
    assert len(files) == 10 and store.read("eval_runs").count() == 400


def test_purge_agent_runs_apply(spark, odd_copy, scratch):
    t = EvalTables(spark, odd_copy)
    runs = t.eval_run_log
    agent = runs.groupBy("agent_name").count().orderBy(F.desc("count")).first().agent_name
    preview = D.purge_agent_runs(t, agent, dry_only=False)
    expected = {r.run_id: r for r in preview.collect()}
    before = {n: getattr(t, n).count() for n in ("agent_calls", "judgments", "traces", "spans", "eval_run_log")}
    report = {r.run_id: r for r in D.purge_agent_runs(EvalTables(spark, odd_copy), agent, dry_only=False,
                                                      apply=True).collect()}
    assert report == expected
    after_t = EvalTables(spark, odd_copy)
    after = {n: getattr(after_t, n).count() for n in before}
    assert before["agent_calls"] - after["agent_calls"] == sum(r.calls for r in report.values())
    assert before["judgments"] - after["judgments"] == sum(r.judgments for r in report.values())
    assert before["traces"] - after["traces"] == sum(r.traces for r in report.values())
    assert before["spans"] - after["spans"] == sum(r.spans for r in report.values())
    assert before["eval_run_log"] - after["eval_run_log"] == len(report)
    assert D.purge_agent_runs(after_t, agent, dry_only=False).count() == 0


def test_purge_traces_apply(spark, odd_copy):
    t = EvalTables(spark, odd_copy)
    agent = t.traces.groupBy("agent_name").count().orderBy(F.desc("count")).first().agent_name
    cutoff = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    preview = D.purge_traces(t, agent, dry_only=False, cutoff=cutoff).collect()
    D.purge_traces(EvalTables(spark, odd_copy), agent, dry_only=False, cutoff=cutoff, apply=True)
    assert D.purge_traces(EvalTables(spark, odd_copy), agent, dry_only=False, cutoff=cutoff).count() == 0
    assert len(preview) > 0
