"""Whole evaluations: score logged runs, shape, summarise, gate and persist.

``evaluate`` builds the lazy plan; ``evaluate_runs`` runs it and writes the
three metric tables; ``resume_evaluation`` makes that restartable. The
scored examples are checkpointed once (reliable checkpoint in the cluster's
``spark.checkpoint.dir``), so the result, score and summary writes reuse one
computation and a lost executor never forces a re-read of the raw logs.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators import results as R
from verdictflow.operators import runs as RU
from verdictflow.operators.knowledge import latest_agent_config
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import EvalTables

_log = logging.getLogger(__name__)

EVALUATION_COLUMNS = [
    "run_id", "agent_name", "num_examples", "num_passed", "num_failed", "overall_pass_rate",
    "p50_latency_ms", "p90_latency_ms", "p99_latency_ms", "avg_cost_usd", "total_cost_usd",
    "total_input_tokens", "total_output_tokens", "total_tokens", "notes", "run_date",
]


@dataclass
class Evaluation:
    scored: DataFrame
    scores: DataFrame
    results: DataFrame
    summary: DataFrame
    violations: DataFrame


def evaluate(t: EvalTables, now: _dt.datetime, gates: RU.Gates = RU.Gates(),
             budget_ms: float | None = None, checkpoint: bool = False,
             runs: DataFrame | None = None, prices: DataFrame | None = None) -> Evaluation:
    """The evaluation plan from logged runs. ``runs`` restricts it to some runs
    (each run's result depends only on its own rows)."""
    if runs is not None:
        t = t.of_runs(runs)
    scored = R.scored_examples(t, budget_ms if budget_ms is not None else gates.max_p90_latency_ms, prices=prices)
    if checkpoint:
        scored = scored.select(*R.SCORED_COLUMNS, "expected_facts").checkpoint(eager=True)
    scores = R.scores_long(scored, now)
    results = R.results_wide(scored, now)
    summary = RU.run_summary(results, t.eval_run_log)
    return Evaluation(scored, scores, results, summary, RU.quality_gates(summary, gates))


def evaluate_runs(t: EvalTables, store: MetricStore, now: _dt.datetime, gates: RU.Gates = RU.Gates(),
                  runs: DataFrame | None = None, prices: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Evaluate and persist: results and scores first, each run row last, so
    no reader sees a run without its details. Tables are written even when
    gates fail. Returns (summary as written, violations)."""
    store.create_tables()
    ev = evaluate(t, now, gates, checkpoint=True, runs=runs, prices=prices)
    report_incomplete_runs(t, runs, ev.scored)
    store.append("eval_results", ev.results)
    store.append("eval_scores_long", ev.scores)
    summary = RU.run_summary(store.read("eval_results").join(
        ev.summary.select("run_id"), "run_id", "left_semi"), _runs_of(t, runs))
    store.append("eval_runs", summary)
    written = store.read("eval_runs").join(summary.select("run_id"), "run_id", "left_semi")
    return written.select(*EVALUATION_COLUMNS), RU.quality_gates(written, gates)


def report_incomplete_runs(t: EvalTables, runs: DataFrame | None = None,
                           scored: DataFrame | None = None) -> int:
    """Log how many runs lack calls, traces or judge verdicts for some of
    their examples, before their summaries are written. ``scored`` (the
    checkpointed scored examples, when at hand) supplies the answered
    examples and their judge plan without recomputing them. Returns the count."""
    from verdictflow.operators import judges as J
    from verdictflow.operators import monitoring as M
    from verdictflow.operators.cases import load_eval_cases

    runs_t = _runs_of(t, runs)
    lec = load_eval_cases(t).join(runs_t.select("run_id"), "run_id", "left_semi")
    answered = scored if scored is not None else R.answered_examples(t)
    called = answered.select("run_id", "example_id", F.lit("endpoint_reported").alias("usage_source"))
    plan = J.judge_call_plan(answered)
    comp = M.run_completeness(lec, called, t.traces, plan, t.judgments, t.agent_calls, runs_t)
    n = comp.filter(~F.col("complete")).count()
    if n:
        _log.warning("%d run(s) are incomplete (missing calls, traces or judge verdicts)", n)
    return n


def _runs_of(t: EvalTables, runs: DataFrame | None) -> DataFrame:
    r = t.eval_run_log
    return r if runs is None else r.join(runs.select("run_id"), "run_id", "left_semi")


def resume_evaluation(t: EvalTables, store: MetricStore, now: _dt.datetime,
                      gates: RU.Gates = RU.Gates()) -> DataFrame:
    """Restartable ``evaluate_runs``: runs that already have their run row are
    skipped; partial results or scores of any other run (left by an
    interrupted attempt) are removed before that run is written again; run
    rows are written last. Any number of restarts gives the tables one
    uninterrupted run writes. Returns the result rows reduced to run_id,
    example_id, overall_pass and the example's number of score rows."""
    store.create_tables()
    done = store.read("eval_runs").select("run_id").distinct()
    todo = t.eval_run_log.select("run_id").join(done, "run_id", "left_anti")
    for name in ("eval_results", "eval_scores_long"):
        store.delete_runs(name, todo)
    if not todo.isEmpty():
        evaluate_runs(t, store, now, gates, runs=todo)
    return resumed_view(store)


def reevaluate(t: EvalTables, store: MetricStore, now: _dt.datetime, gates: RU.Gates, runs: DataFrame,
               prices: DataFrame | None = None) -> None:
    """Replace all that is stored of ``runs``; other runs' rows stay as they are.

    Run rows go first and come back last. A job stopped in between leaves runs
    without a run row, which the next ``resume_evaluation`` completes.
    """
    runs = runs.select("run_id").distinct().checkpoint()
    if runs.isEmpty():
        return
    for name in ("eval_runs", "eval_results", "eval_scores_long"):
        store.delete_runs(name, runs)
    evaluate_runs(t, store, now, gates, runs=runs, prices=prices)


def resumed_view(store: MetricStore) -> DataFrame:
    res = store.read("eval_results")
    n = store.read("eval_scores_long").groupBy("run_id", "example_id").agg(F.count(F.lit(1)).alias("n_scores"))
    return res.join(n, ["run_id", "example_id"], "left").select(
        "run_id", "example_id", "overall_pass", F.coalesce("n_scores", F.lit(0)).cast("bigint").alias("n_scores"))


def resolved_endpoint_url(template: str):
    """The URL to call an agent at: its configured URL or, when none is set,
    ``template`` with ``{endpoint_name}`` replaced by the endpoint's name."""
    url = F.nullif(F.col("endpoint_url"), F.lit(""))
    return F.coalesce(url, F.replace(F.lit(template), F.lit("{endpoint_name}"), F.col("endpoint_name")))


def registry_rows(agent_versions: DataFrame, now: _dt.datetime) -> DataFrame:
    """Registry rows from each agent's latest configuration: an empty URL
    becomes NULL, a missing owner 'unknown', and both timestamps are ``now``."""
    ts = F.lit(now).cast("timestamp")
    cfg = latest_agent_config(agent_versions)
    return cfg.select(
        "agent_name", "endpoint_name", F.when(F.col("endpoint_url") == "", F.lit(None))
        .otherwise(F.col("endpoint_url")).alias("endpoint_url"),
        "tools", "supported_locations", F.coalesce("owner", F.lit("unknown")).alias("owner"),
        ts.alias("registered_at"), ts.alias("updated_at"),
    )
