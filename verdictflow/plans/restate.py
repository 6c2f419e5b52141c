"""Corrections of stored runs: rows that were logged late, and prices that have changed since."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.numbers import MICROS_PER_DAY
from verdictflow.operators import results as R
from verdictflow.operators import runs as RU
from verdictflow.operators.ordered import as_of_join
from verdictflow.plans.evaluate import reevaluate, resume_evaluation
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import SCHEMAS, EvalTables

STATE = ["num_examples", "num_passed", "num_failed", "overall_pass_rate"]


def publication(runs: DataFrame) -> DataFrame:
    """When each run is published: at the first UTC midnight after its start."""
    midnight = (F.floor(F.unix_micros("started_at") / F.lit(MICROS_PER_DAY)) + 1) * F.lit(MICROS_PER_DAY)
    return runs.select("run_id", F.timestamp_micros(midnight.cast("bigint")).alias("published_at"))


def as_published(t: EvalTables, published: DataFrame) -> EvalTables:
    """The store as it was when each run was published: without calls and verdicts logged later."""
    def early(name: str) -> DataFrame:
        rows = getattr(t, name).join(published, "run_id")
        return rows.filter(F.col("logged_at") < F.col("published_at")).select(SCHEMAS[name].names)

    same = {n: getattr(t, n) for n in ("agent_versions", "entity_months", "entity_profiles", "cases", "eval_run_log", "traces", "spans")}
    return EvalTables.from_frames(t.spark, **same, agent_calls=early("agent_calls"), judgments=early("judgments"))


def restate_late_runs(t: EvalTables, store: MetricStore, now: _dt.datetime, gates: RU.Gates = RU.Gates()) -> DataFrame:
    """Bring the stored runs up to date with rows logged after their publication.

    Only runs with such rows are scored again, once as published and once in full.
    Returns for every run both states and whether its counts changed.
    """
    published = publication(t.eval_run_log)
    logged = t.agent_calls.select("run_id", "logged_at").unionByName(t.judgments.select("run_id", "logged_at"))
    late = logged.join(published, "run_id").filter(F.col("logged_at") >= F.col("published_at")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("late_rows")).checkpoint()
    store.create_tables()
    before = as_published(t, published).of_runs(late)
    scored = R.result_metrics(R.scored_examples(before)).checkpoint()  # scored once, read for counts and percentiles
    then = RU.run_aggregates(scored, late).select("run_id", *STATE).checkpoint()
    # Late runs lose their stored rows, then all runs without a run row are evaluated together.
    for name in ("eval_runs", "eval_results", "eval_scores_long"):
        store.delete_runs(name, late)
    resume_evaluation(t, store, now, gates)
    final = store.read("eval_runs").select("run_id", F.struct(*STATE).alias("final"))
    x = t.eval_run_log.select("run_id", "agent_name").join(published, "run_id").join(late, "run_id", "left") \
        .join(final, "run_id").join(then.select("run_id", F.struct(*STATE).alias("then")), "run_id", "left") \
        .withColumn("then", F.coalesce("then", "final"))
    changed = F.lit(False)
    for c in ("num_examples", "num_passed", "num_failed"):
        changed = changed | (F.col(f"then.{c}") != F.col(f"final.{c}"))
    short = {"num_examples": "examples", "num_passed": "passed", "overall_pass_rate": "pass_rate"}
    return x.select("run_id", "agent_name", "published_at", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
                    *[F.col(f"{s}.{c}").alias(f"{p}_{n}") for c, n in short.items() for s, p in (("then", "published"), ("final", "final"))],
                    changed.alias("changed"))


def prices_in_force(runs: DataFrame, agent_versions: DataFrame) -> DataFrame:
    """Per run: the agent version in force at its start and its prices; the first
    version for runs before all of them."""
    price = {"price_in": F.col("pricing.input_usd_per_1m_tokens"), "price_out": F.col("pricing.output_usd_per_1m_tokens")}
    versions = agent_versions.withColumns(price).select("agent_name", "updated_at", "version", *price).distinct()
    first = versions.groupBy("agent_name").agg(
        F.min_by(F.struct("version", *price), F.struct("updated_at", (-F.col("version")).alias("v"))).alias("_first"))
    x = as_of_join(runs.select("run_id", "agent_name", "started_at"), "started_at", versions, ["updated_at", "version"], ["agent_name"])
    x = x.join(F.broadcast(first), "agent_name", "left")
    known = F.col("version").isNotNull()
    return x.select("run_id", "agent_name", *[F.when(known, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c)
                                              for c in ("version", "price_in", "price_out")])


def reprice_results(t: EvalTables, store: MetricStore, now: _dt.datetime, gates: RU.Gates = RU.Gates()) -> DataFrame:
    """Correct stored costs to the prices in force when each run started.

    Runs missing from the store are evaluated first, at current prices. Then only
    runs whose prices differ are stored anew: costs in results, scores and run rows.
    Returns for every run its version, both totals and how many results changed.
    """
    resume_evaluation(t, store, now, gates)
    prices = prices_in_force(t.eval_run_log, t.agent_versions).checkpoint()
    current = R.current_prices(t.agent_versions).select("agent_name", F.struct("price_in", "price_out").alias("_now"))
    other = prices.join(F.broadcast(current), "agent_name").filter(~F.struct("price_in", "price_out").eqNullSafe(F.col("_now")))

    def costs() -> DataFrame:
        return store.read("eval_results").select("run_id", "example_id", F.bround("estimated_cost_usd", 8).alias("cost"))

    def totals(name: str) -> DataFrame:
        return store.read("eval_runs").select("run_id", F.col("total_cost_usd").alias(name))

    old, old_total = costs().checkpoint(), totals("old_total_cost_usd").checkpoint()
    reevaluate(t, store, now, gates, other, prices)
    changed = old.join(costs().withColumnRenamed("cost", "_new"), ["run_id", "example_id"]).filter(
        ~F.col("cost").eqNullSafe(F.col("_new"))).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_changed"))
    x = prices.join(old_total, "run_id", "left").join(totals("new_total_cost_usd"), "run_id", "left").join(changed, "run_id", "left")
    return x.select("run_id", "agent_name", "version", F.coalesce("n_changed", F.lit(0)).cast("bigint").alias("n_changed"),
                    "old_total_cost_usd", "new_total_cost_usd")
