"""Restated and repriced runs against fresh reports, and repeated corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalize
from verdictflow import jobs
from verdictflow.plans import restate as RS
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import EvalTables


def test_late_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    t, store = EvalTables(spark, folder), MetricStore(spark, str(tmp_path))
    first = {r.run_id: r for r in RS.restate_late_runs(t, store, jobs.NOW).collect()}
    final = {r.run_id: r for r in jobs.run_summary(spark, folder).collect()}
    logged = [tuple(r) for name in ("agent_calls", "judgments") for r in getattr(t, name).select("run_id", "logged_at").collect()]
    assert first.keys() == final.keys() and any(r.late_rows for r in first.values())
    for run, r in first.items():
        midnight = dt.datetime.combine(final[run].started_at.date() + dt.timedelta(days=1), dt.time())
        assert r.published_at == midnight and r.late_rows == sum(i == run and at >= midnight for i, at in logged)
        assert (r.final_examples, r.final_passed, r.final_pass_rate) == (final[run].num_examples, final[run].num_passed, final[run].overall_pass_rate)
        assert r.late_rows or not r.changed and r.published_passed == r.final_passed
    one = next(r for r in first.values() if r.late_rows)
    early = F.col("logged_at") < F.lit(one.published_at)
    frames = {n: getattr(t, n) for n in ("agent_versions", "entity_months", "entity_profiles", "cases", "eval_run_log", "traces", "spans")}
    alone = EvalTables.from_frames(spark, **frames, agent_calls=t.agent_calls.filter(early), judgments=t.judgments.filter(early))
    then = jobs._summary(alone).filter(F.col("run_id") == one.run_id).first()
    assert (one.published_examples, one.published_passed, one.published_pass_rate) == (then.num_examples, then.num_passed, then.overall_pass_rate)
    stored = {n: normalize(store.read(n).collect()) for n in ("eval_runs", "eval_results")}
    assert {r.run_id: r for r in RS.restate_late_runs(t, store, jobs.NOW).collect()} == first
    assert {n: normalize(store.read(n).collect()) for n in stored} == stored


def test_late_runs_are_scored_once_as_published(spark, data_dir, tmp_path, monkeypatch):
    seen, aggregates = [], RS.RU.run_aggregates
    monkeypatch.setattr(RS.RU, "run_aggregates", lambda results, *a: seen.append(results) or aggregates(results, *a))
    RS.restate_late_runs(EvalTables(spark, f"{data_dir}/sf0.001"), MetricStore(spark, str(tmp_path)), jobs.NOW)
    assert "Join" not in seen[0]._jdf.queryExecution().toString()


def test_prices_in_force(spark, data_dir, tmp_path):
    t, store = EvalTables(spark, f"{data_dir}/sf0.001"), MetricStore(spark, str(tmp_path))
    rows = RS.reprice_results(t, store, jobs.NOW).collect()
    versions = {(r.agent_name, r.version): r for r in t.agent_versions.collect()}
    started = {r.run_id: r for r in t.eval_run_log.collect()}
    for r in rows:
        mine = [v for (a, _), v in versions.items() if a == r.agent_name]
        past = [v for v in mine if v.updated_at <= started[r.run_id].started_at]
        force = max(past, key=lambda v: (v.updated_at, v.version)) if past else min(mine, key=lambda v: (v.updated_at, -v.version))
        assert r.version == force.version
        if force.pricing == max(mine, key=lambda v: v.version).pricing:
            assert r.n_changed == 0 and r.old_total_cost_usd == r.new_total_cost_usd
    assert len(rows) == len(started)
    sums = {r.run_id: r.c for r in store.read("eval_results").groupBy("run_id").agg(F.sum("estimated_cost_usd").alias("c")).collect()}
    scores = store.read("eval_scores_long").filter("scorer_name = 'estimated_cost_usd'").groupBy("run_id").agg(F.sum("numeric_value").alias("c"))
    assert normalize(scores.collect()) == normalize(sums.items())
    assert all(r.new_total_cost_usd is None or abs(r.new_total_cost_usd - sums[r.run_id]) < 1e-9 for r in rows)
    again = RS.reprice_results(t, store, jobs.NOW).collect()
    assert normalize([(r.run_id, r.new_total_cost_usd) for r in again]) == normalize([(r.run_id, r.new_total_cost_usd) for r in rows])
    assert all(r.n_changed == 0 for r in again)
