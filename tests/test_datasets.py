"""Fresh evaluations of whole datasets with an in-process agent and judge."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.compare import normalize
from verdictflow import jobs
from verdictflow.operators import cases as K
from verdictflow.plans.datasets import evaluate_datasets
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import EvalTables


def test_case_files_keep_every_value(spark, data_dir, tmp_path):
    cases = EvalTables(spark, f"{data_dir}/odd").cases
    K.write_latest_loads(cases, str(tmp_path / "files"))
    latest = {r.dataset_table: r.at for r in cases.groupBy("dataset_table").agg(F.max("loaded_at").alias("at")).collect()}
    want = [r for r in cases.collect() if r.loaded_at == latest[r.dataset_table]]
    assert normalize(K.read_loads(spark, str(tmp_path / "files")).collect()) == normalize(want)


def test_runs_from_case_file_to_gate(spark, data_dir, tmp_path):
    t = EvalTables(spark, f"{data_dir}/sf0.001")
    down = t.cases.orderBy("agent_name").first().agent_name
    counter = spark.sparkContext.accumulator(0)

    # answers and verdicts are made up for the test
    def agent(request):
        counter.add(1)
        if request["agent_name"] == down:
            return 500, "down"
        return 200, json.dumps({"messages": [{"role": "assistant", "content": "Pack for rain."}]})

    def judge(call):
        return ("correct" if call["judge_name"] == "tool_usage_validator" else "yes"), "made up"

    store = MetricStore(spark, str(tmp_path / "metrics"))
    runs, violations = evaluate_datasets(t, str(tmp_path / "run"), store, jobs.NOW, agent, judge, sleep=lambda s: None)
    first, called = normalize(runs.collect()), counter.value
    assert normalize(spark.read.parquet(str(tmp_path / "run/cases.parquet")).collect()) == normalize(
        K.read_loads(spark, str(tmp_path / "run/case_files")).collect())
    pairs = {tuple(r) for r in t.cases.select("agent_name", "dataset_table").distinct().collect()}
    assert {(r.agent_name, r.dataset_table) for r in runs.collect()} == pairs and len(first) == len(pairs)
    for r in runs.collect():
        assert (r.num_examples == 0 and r.overall_pass_rate is None) if r.agent_name == down else r.num_examples > 0
    results = store.read("eval_results")
    assert results.count() == results.select("run_id", "example_id").distinct().count() == runs.agg(F.sum("num_examples")).first()[0]
    assert {r.run_id for r in violations.filter("gate = 'pass_rate'").collect()} == {r.run_id for r in runs.filter("overall_pass_rate < 0.9").collect()}
    judged = store.read("eval_scores_long").filter("scorer_name = 'safety'")
    assert judged.count() == results.count() and judged.filter("pass_fail = 'pass'").count() == results.count()

    again, _ = evaluate_datasets(t, str(tmp_path / "run"), store, jobs.NOW, agent, judge, sleep=lambda s: None)
    assert normalize(again.collect()) == first and counter.value == called
