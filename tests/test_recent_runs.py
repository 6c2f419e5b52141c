"""Reports on recent runs score only those runs, and alerts wait for complete runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalize
from verdictflow import jobs
from verdictflow.operators import monitoring as M
from verdictflow.operators import runs as RU
from verdictflow.sources.tables import EvalTables


def test_other_runs_are_gone_before_scoring(spark, data_dir):
    t = EvalTables(spark, f"{data_dir}/odd")
    recent = t.of_runs(M.recent_runs(t.eval_run_log, 2))
    by_agent = {}
    for r in t.eval_run_log.collect():
        by_agent.setdefault(r.agent_name, []).append((r.started_at, r.run_id))
    want = {run for runs in by_agent.values() for _, run in sorted(runs)[-2:]}
    assert {r.run_id for r in recent.eval_run_log.collect()} == want
    for name in ("agent_calls", "traces", "judgments"):
        kept, logged = getattr(recent, name), getattr(t, name)
        assert kept.schema == logged.schema
        assert kept.count() == logged.filter(F.col("run_id").isin(list(want))).count()


def test_reports_equal_those_over_the_whole_history(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = EvalTables(spark, folder)
    scored = jobs._scored_once(t)
    summary, results = jobs._summary(t, scored), jobs._results(t, scored)
    metrics = RU.run_scorer_metrics(jobs.scores_with_errors(t, scored))
    for job, whole in [(jobs.category_breakdown, M.category_breakdown(results, summary)),
                       (jobs.failing_examples, M.failing_examples(results, summary)),
                       (jobs.latest_run_summary, M.latest_run_summary(summary)),
                       (jobs.deviation_detection, M.deviation_detection(summary)),
                       (jobs.agent_leaderboard, M.agent_leaderboard(summary)),
                       (jobs.scorer_regressions, M.scorer_regressions(metrics, summary))]:
        assert normalize(job(spark, folder).collect()) == normalize(whole.collect()), job.__name__


def write_part(t: EvalTables, folder: str, rows) -> None:
    for name in ("agent_calls", "judgments", "traces", "spans"):
        rows(name, getattr(t, name)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
