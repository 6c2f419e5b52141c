"""Repair of runs with gaps: examples without an answer, and answers without a verdict."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators import cases as K
from verdictflow.operators import judges as J
from verdictflow.operators import results as R
from verdictflow.operators import runs as RU
from verdictflow.plans.evaluate import reevaluate, resume_evaluation
from verdictflow.plans.invoke import batch_invoke
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.rewrite import path_exists
from verdictflow.sources.tables import SCHEMAS, EvalTables

KEY = ["run_id", "example_id"]
REFERENCE = ("agent_versions", "entity_months", "entity_profiles", "cases", "eval_run_log", "traces", "spans")


def with_repairs(t: EvalTables, folder: str) -> EvalTables:
    """The tables with the calls and verdicts of earlier repairs kept in ``folder``."""
    def log(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        rows = getattr(t, name)
        return rows.unionByName(t.spark.read.schema(SCHEMAS[name]).parquet(path)) if path_exists(t.spark, path) else rows

    return EvalTables.from_frames(t.spark, **{n: getattr(t, n) for n in REFERENCE},
                                  agent_calls=log("agent_calls"), judgments=log("judgments"))


def repair_runs(t: EvalTables, folder: str, store: MetricStore, now: _dt.datetime, agent: Callable[[dict], tuple[int | None, str]],
                judge: J.Judge, judge_model: str = "judge", gates: RU.Gates = RU.Gates(), **calling) -> DataFrame:
    """Send examples without a successful call again, judge what lacks a valid verdict, and correct the stored runs.

    New calls and verdicts are appended to the logs in ``folder``, which later
    repairs take into account, so that only what failed again is sent again.
    Runs without gaps stay as they are stored. Returns what was done for each run.
    """
    spark, folder = t.spark, folder.rstrip("/")
    before = with_repairs(t, folder)
    answered = before.agent_calls.filter(F.col("status_code") == 200).select(*KEY)
    open_ = K.requests(before).join(answered, KEY, "left_anti")
    calls = batch_invoke(open_, agent, **calling).checkpoint()
    # Resent calls follow the earlier attempts and have ids of their own.
    last = before.agent_calls.groupBy(*KEY).agg(F.max("attempt").alias("_last"))
    calls = calls.join(last, KEY, "left").withColumn("attempt", F.col("attempt") + F.coalesce("_last", F.lit(0)))
    calls = calls.withColumn("call_id", F.xxhash64(*KEY, "attempt")).select(SCHEMAS["agent_calls"].names).checkpoint()
    calls.write.mode("append").parquet(f"{folder}/agent_calls.parquet")

    called = with_repairs(t, folder)
    answers = R.answered_examples(called).checkpoint()  # read for both plans and by the judge
    new = calls.filter(F.col("status_code") == 200).select(*KEY).distinct()
    plan = J.judge_call_plan(answers.join(new, KEY, "left_semi")).unionByName(
        J.without_verdict(answers.join(new, KEY, "left_anti"), called.judgments))
    verdicts = J.as_judgments(J.judge_live(answers, judge, only=plan), judge_model, now).checkpoint()
    verdicts.write.mode("append").parquet(f"{folder}/judgments.parquet")

    repaired = with_repairs(t, folder)
    touched = calls.select("run_id").union(verdicts.select("run_id")).distinct().checkpoint()
    store.create_tables()
    stored = store.read("eval_runs").select("run_id").distinct().checkpoint()
    resume_evaluation(repaired, store, now, gates)
    reevaluate(repaired, store, now, gates, touched.join(stored, "run_id", "left_semi"))

    sent = calls.groupBy(*KEY).agg(F.bool_or(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("ok")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_resent"), F.count_if("ok").alias("n_recovered"))
    judged = verdicts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rejudged"), F.count("value").alias("n_verdicts"))
    x = t.eval_run_log.select("run_id", "agent_name").join(sent, "run_id", "left").join(judged, "run_id", "left").join(
        store.read("eval_runs").select("run_id", "num_examples", "num_passed", "num_failed"), "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return x.select("run_id", "agent_name", *[F.coalesce(c, zero).alias(c) for c in ("n_resent", "n_recovered", "n_rejudged", "n_verdicts")],
                    "num_examples", "num_passed", "num_failed")
