"""Regression suites, added cases, exported bundles and repairs, against plain loops."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import normalize
from verdictflow import jobs
from verdictflow.operators import cases as K
from verdictflow.plans import suites as SU
from verdictflow.plans.repair import repair_runs
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import EvalTables


def test_regression_suite(spark, data_dir, tmp_path):
    t = EvalTables(spark, f"{data_dir}/sf0.001")
    results = jobs._metrics(t)
    path = str(tmp_path / "suite")
    K.write_latest_loads(t.cases, path)  # an earlier suite, which must disappear
    got = SU.build_regression_suite(t, results, path, jobs.NOW)
    runs = {r.run_id: r for r in t.eval_run_log.collect()}
    messages = {(r.run_id, r.example_id): str(r.messages) for r in K.requests(t).collect()}
    history = defaultdict(list)
    for r in results.collect():
        if r.overall_pass is not None:
            run = runs[r.run_id]
            history[run.agent_name, messages[r.run_id, r.example_id]].append((run.started_at, r.run_id, r.example_id, r.overall_pass, run.dataset_table))
    want = []
    for (agent, _), seen in history.items():
        seen.sort()
        failed = len(seen) - max((i + 1 for i, s in enumerate(seen) if s[3]), default=0)
        if failed:
            want.append((agent, seen[-1][4], seen[-1][2], len(seen), failed, seen[-failed][0]))
    assert want and normalize(got.collect()) == normalize(want)
    suite = K.read_loads(spark, path)
    assert suite.count() == suite.select("agent_name", "tags.example_id").distinct().count() == len(want)
    assert suite.filter("expectations.expectation_spec IS NULL OR inputs IS NULL").count() == 0
    assert {r.dataset_table for r in suite.collect()} == {f"{w[0]}_regressions" for w in want}


def test_added_cases_complete_the_datasets(spark, data_dir, tmp_path):
    t, path = EvalTables(spark, f"{data_dir}/odd"), str(tmp_path / "loads")
    added = SU.extend_case_datasets(t, jobs.AS_OF, jobs.NOW, path).collect()
    latest = {(r.agent_name, r.dataset_table): r.at for r in t.cases.groupBy("agent_name", "dataset_table").agg(F.max("loaded_at").alias("at")).collect()}
    current = [r for r in t.cases.collect() if r.loaded_at == latest[r.agent_name, r.dataset_table]]
    have = {(r.agent_name, r.dataset_table, s.category, s.locations[0].strip().lower()) for r in current
            if (s := r.expectations.expectation_spec) and s.locations and len(s.locations) == 1}
    supported = {r.agent_name: r.supported_locations for r in t.agent_versions.orderBy("version").collect()}
    want = {(a, d, c, e.strip().lower()) for a, d in latest for e in supported[a] for c in ("single_tool_weather", "single_tool_vacation", "combo_both_tools")} - have
    assert {(r.agent_name, r.dataset_table, r.category, r.locations[0]) for r in added} == want and len(added) == len(want)
    for key in latest:
        mine = sorted(r.ordinal for r in added if (r.agent_name, r.dataset_table) == key)
        end = max(r.ordinal for r in current if (r.agent_name, r.dataset_table) == key)
        assert mine == list(range(end + 1, end + 1 + len(mine)))
    if added:
        new = EvalTables.from_frames(spark, cases=t.cases.unionByName(K.read_loads(spark, path)),
                                     **{n: getattr(t, n) for n in ("agent_versions", "entity_months", "entity_profiles")})
        assert SU.missing_cases(new, jobs.AS_OF).count() == 0


def test_bundles_hold_what_the_tables_do(spark, data_dir, tmp_path):
    t, path = EvalTables(spark, f"{data_dir}/odd"), str(tmp_path)
    SU.export_eval_bundles(t, path)
    SU.export_eval_bundles(t, path)
    bundles = SU.read_eval_bundles(spark, path)
    facts = {r.case_id: (r.expected_facts, r.expected_key_facts) for r in K.materialize_expectations(t, jobs.AS_OF).collect()}
    again = {r.case_id: (r.expected_facts, r.expected_key_facts) for r in K.materialize_expectations(bundles, jobs.AS_OF).collect()}
    assert again and all(facts[i] == f for i, f in again.items())
    texts = {r.case_id: r.inputs for r in t.cases.collect()}
    assert all(texts[r.case_id] == r.inputs for r in bundles.cases.collect())
    n = {(r.agent_name, r.dataset_table): (r.n_cases, r.n_facts, r.n_key_facts) for r in SU.bundle_contents(bundles, jobs.AS_OF).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in bundles.cases.collect():
        for i, v in enumerate((1, len(facts[r.case_id][0] or []), len(facts[r.case_id][1] or []))):
            want[r.agent_name, r.dataset_table][i] += v
    assert n == {k: tuple(v) for k, v in want.items()}


def test_repair(spark, data_dir, tmp_path):
    t, folder = EvalTables(spark, f"{data_dir}/sf0.001"), str(tmp_path / "repair")
    asked = spark.sparkContext.accumulator(0)

    # answers and verdicts are made up for the test
    def agent(request):
        asked.add(1)
        text = request["messages"][-1]["content"] or ""
        return (500, "down") if len(text) % 3 == 0 else (200, json.dumps({"messages": [{"role": "assistant", "content": "Bring a coat."}]}))

    def judge(call):
        return ("correct" if call["judge_name"] == "tool_usage_validator" else "yes"), None

    store = MetricStore(spark, str(tmp_path / "metrics"))
    done = {(r.run_id, r.example_id) for r in t.agent_calls.filter("status_code = 200").collect()}
    open_ = defaultdict(list)
    for r in jobs.load_eval_cases(spark, f"{data_dir}/sf0.001").select("run_id", "example_id", "request").collect():
        if (r.run_id, r.example_id) not in done:
            open_[r.run_id].append(len(r.request or "") % 3 != 0)
    first = {r.run_id: r for r in repair_runs(t, folder, store, jobs.NOW, agent, judge, sleep=lambda s: None).collect()}
    assert open_ and {k: (r.n_resent, r.n_recovered) for k, r in first.items() if r.n_resent} == {k: (len(v), sum(v)) for k, v in open_.items()}
    assert asked.value == sum(map(len, open_.values()))
    assert all(r.n_rejudged == r.n_verdicts for r in first.values()) and any(r.n_rejudged for r in first.values())
    before = {r.run_id: r.num_examples for r in jobs.run_summary(spark, f"{data_dir}/sf0.001").collect()}
    assert all(r.num_examples == before[k] + r.n_recovered for k, r in first.items())
    second = {r.run_id: r for r in repair_runs(t, folder, store, jobs.NOW + dt.timedelta(days=1), agent, judge, sleep=lambda s: None).collect()}
    assert all(r.n_resent == first[k].n_resent - first[k].n_recovered and r.n_rejudged == 0 for k, r in second.items())
    assert all((r.num_examples, r.num_passed) == (first[k].num_examples, first[k].num_passed) for k, r in second.items())
