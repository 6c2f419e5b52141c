"""Retention: preview or apply cascading deletes of runs and traces.

Previews are joins and counts. Applying rewrites the affected tables with
their surviving rows (plain Parquet has no DELETE), children first: spans,
traces, judgments, calls, then the derived metric rows and the runs. A purge
that was stopped is completed by running it again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators.runs import run_type
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.rewrite import finish_rewrite, rewrite_table
from verdictflow.sources.tables import EvalTables


def selected_runs(runs: DataFrame, agent_name: str, dry_only: bool = True) -> DataFrame:
    r = run_type(runs).filter(F.col("agent_name") == agent_name)
    if dry_only:
        r = r.filter(F.col("run_type") == "dry_run")
    return r.select("run_id", "run_type")


def purge_agent_runs_preview(t: EvalTables, agent_name: str, dry_only: bool = True) -> DataFrame:
    sel = selected_runs(t.eval_run_log, agent_name, dry_only)
    ids = sel.select("run_id")
    calls = t.agent_calls.join(ids, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("calls"))
    judg = t.judgments.join(ids, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("judgments"))
    tr = t.traces.join(ids, "run_id", "left_semi")
    traces = tr.groupBy("run_id").agg(F.count(F.lit(1)).alias("traces"))
    tids = tr.select("run_id", "trace_id").distinct()
    spans = t.spans.select("trace_id").join(tids, "trace_id").groupBy("run_id").agg(F.count(F.lit(1)).alias("spans"))
    out = sel.join(calls, "run_id", "left").join(judg, "run_id", "left").join(traces, "run_id", "left") \
        .join(spans, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select("run_id", "run_type", *[F.coalesce(c, z).alias(c) for c in ("calls", "judgments", "traces", "spans")])


def _input_path(t: EvalTables, name: str) -> str:
    return f"{t.root.rstrip('/')}/{name}.parquet"


def _finish_rewrites(t: EvalTables) -> EvalTables:
    """Complete what a stopped purge left behind; the tables as they are then."""
    for name in ("spans", "traces", "judgments", "agent_calls", "eval_run_log"):
        finish_rewrite(t.spark, _input_path(t, name))
    return EvalTables(t.spark, t.root)


def _rewrite_input(t: EvalTables, name: str, survivors: DataFrame) -> None:
    rewrite_table(t.spark, _input_path(t, name), survivors)


def purge_agent_runs(t: EvalTables, agent_name: str, dry_only: bool = True, apply: bool = False,
                     store: MetricStore | None = None) -> DataFrame:
    """Preview (default) or apply the cascading delete of one agent's runs.

    With ``apply`` the preview is materialised first and returned, then the
    rows are deleted children first; the metric tables of ``store`` lose
    those runs too, and emptied date partitions disappear.
    """
    if apply:
        t = _finish_rewrites(t)
    preview = purge_agent_runs_preview(t, agent_name, dry_only)
    if not apply:
        return preview
    report = preview.checkpoint(eager=True)
    ids = report.select("run_id")
    if ids.isEmpty():
        return report
    tids = t.traces.join(ids, "run_id", "left_semi").select("trace_id").distinct().checkpoint(eager=True)
    _rewrite_input(t, "spans", t.spans.join(tids, "trace_id", "left_anti"))
    _rewrite_input(t, "traces", t.traces.join(ids, "run_id", "left_anti"))
    _rewrite_input(t, "judgments", t.judgments.join(ids, "run_id", "left_anti"))
    _rewrite_input(t, "agent_calls", t.agent_calls.join(ids, "run_id", "left_anti"))
    if store is not None:
        for name in ("eval_scores_long", "eval_results", "eval_runs"):
            if store.exists(name):
                store.delete_runs(name, ids)
    _rewrite_input(t, "eval_run_log", t.eval_run_log.join(ids, "run_id", "left_anti"))
    return report


def purge_traces_preview(t: EvalTables, agent_name: str, dry_only: bool = True,
                         cutoff: _dt.datetime | None = None) -> DataFrame:
    if dry_only:
        ids = selected_runs(t.eval_run_log, agent_name, True).select("run_id")
        tr = t.traces.join(ids, "run_id", "left_semi")
    else:
        if cutoff is None:
            raise ValueError("cutoff is required when dry_only is false")
        tr = t.traces.filter((F.col("agent_name") == agent_name) & (F.col("started_at") <= F.lit(cutoff)))
    sel = tr.groupBy("trace_id").agg(F.min("run_id").alias("run_id"))
    n = t.spans.select("trace_id").join(sel.select("trace_id"), "trace_id", "left_semi").groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_spans"))
    return sel.join(n, "trace_id", "left").select("trace_id", "run_id",
                                                  F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"))


def purge_traces(t: EvalTables, agent_name: str, dry_only: bool = True, cutoff: _dt.datetime | None = None,
                 apply: bool = False) -> DataFrame:
    """Preview (default) or delete an agent's traces and their spans, spans first.
    Run it before the runs themselves are purged: dry-run selection needs them."""
    if apply:
        t = _finish_rewrites(t)
    preview = purge_traces_preview(t, agent_name, dry_only, cutoff)
    if not apply:
        return preview
    report = preview.checkpoint(eager=True)
    tids = report.select("trace_id")
    if tids.isEmpty():
        return report
    _rewrite_input(t, "spans", t.spans.join(tids, "trace_id", "left_anti"))
    _rewrite_input(t, "traces", t.traces.join(tids, "trace_id", "left_anti"))
    return report
