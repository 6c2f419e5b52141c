"""Evaluate every case dataset afresh: from its case file, through agent and judges, to the gates.

One job evaluates all datasets. Each gets a run of its own, whose rows depend on
that run alone. What the agent and the judges replied is kept under ``folder`` in
the form of the logs, ``<folder>/<table>.parquet``, so every other job can read it
again. Each step is written once: a job that was stopped goes on behind the last
finished step, without calling the agent again.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators import cases as K
from verdictflow.operators import judges as J
from verdictflow.operators import results as R
from verdictflow.operators import runs as RU
from verdictflow.operators.knowledge import latest_agent_config
from verdictflow.plans.evaluate import resume_evaluation
from verdictflow.plans.invoke import batch_invoke
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.rewrite import path_exists
from verdictflow.sources.tables import SCHEMAS, EvalTables

_log = logging.getLogger(__name__)


def new_runs(t: EvalTables, now: _dt.datetime) -> DataFrame:
    """A run log row for each agent and dataset in the case table. The id follows
    from agent, dataset and time, so a repeated job continues the same runs."""
    digest = F.md5(F.to_json(F.struct("agent_name", "dataset_table", F.lit(now.isoformat()).alias("at"))))
    run_id = F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    endpoint = latest_agent_config(t.agent_versions, ["endpoint_name"]).select("agent_name", "endpoint_name")
    at = F.lit(now).cast("timestamp")
    known = {"run_id": run_id, "run_source": F.lit("local"), "triggered_by": F.lit("evaluate_datasets"), "dry_run": F.lit(False),
             "tags": F.array(), "as_of": F.lit(now.date()), "started_at": at, "finished_at": at}
    rows = t.cases.select("agent_name", "dataset_table").distinct().join(F.broadcast(endpoint), "agent_name", "left")
    fields = SCHEMAS["eval_run_log"].fields
    return rows.select(*[(known.get(f.name) if f.name in known else F.col(f.name) if f.name in rows.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in fields])


def evaluate_datasets(t: EvalTables, folder: str, store: MetricStore, now: _dt.datetime, agent: Callable[[dict], tuple[int | None, str]],
                      judge: J.Judge, judge_model: str = "judge", gates: RU.Gates = RU.Gates(), concurrency: int | None = None,
                      **calling) -> tuple[DataFrame, DataFrame]:
    """Evaluate each dataset's latest load with a live agent and judge, and store the metrics.

    Returns the stored run rows and the gate violations among them; these are also
    logged as warnings, after everything is stored. ``calling`` goes to ``batch_invoke``.
    """
    spark, folder = t.spark, folder.rstrip("/")

    def once(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows().write.mode("overwrite").parquet(path)
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    files = f"{folder}/case_files"
    if not path_exists(spark, f"{files}/_SUCCESS"):
        K.write_latest_loads(t.cases, files)
    # The files are as many as the datasets, so they are read once.
    fresh = {"cases": once("cases", lambda: K.read_loads(spark, files)), "eval_run_log": once("eval_run_log", lambda: new_runs(t, now))}
    reference = {n: getattr(t, n) for n in ("agent_versions", "entity_months", "entity_profiles")}
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("traces", "spans")}

    def so_far() -> EvalTables:
        return EvalTables.from_frames(spark, **reference, **empty, **fresh)

    fresh["agent_calls"] = once("agent_calls", lambda: batch_invoke(K.requests(so_far()), agent, concurrency, **calling))
    fresh["judgments"] = once("judgments", lambda: J.as_judgments(
        J.judge_live(R.answered_examples(so_far()), judge, concurrency=concurrency), judge_model, now))
    resume_evaluation(so_far(), store, now, gates)
    runs = store.read("eval_runs").join(fresh["eval_run_log"].select("run_id"), "run_id", "left_semi")
    violations = RU.quality_gates(runs, gates)
    for v in violations.groupBy("gate").count().collect():
        _log.warning("%d run(s) violate the gate %s", v["count"], v.gate)
    return runs, violations
