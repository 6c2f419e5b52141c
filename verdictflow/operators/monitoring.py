"""Monitoring queries over run summaries, results and scores.

Per-agent "latest run" questions use ``row_number`` windows with a rank
filter, which Spark plans as a ``WindowGroupLimit`` so each partition keeps
only its top rows before the final window; global "latest run" questions use
an ordered top-1 and a broadcast semi-join of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.numbers import safe_ratio, utc_date


def _order_latest() -> list:
    return [F.col("started_at").desc(), F.col("run_id").desc()]


def latest_run(summary: DataFrame, agent_name: str | None = None) -> DataFrame:
    """The single latest run: greatest started_at, ties by greatest run_id."""
    s = summary if agent_name is None else summary.filter(F.col("agent_name") == agent_name)
    return s.orderBy(*_order_latest()).limit(1)


def recent_runs(runs: DataFrame, n: int) -> DataFrame:
    """Ids of each agent's ``n`` latest runs. Every logged run has its summary
    row, so reports on recent runs can choose them before anything is scored."""
    return _ranked(runs.select("agent_name", "run_id", "started_at")).filter(F.col("rn") <= n).select("run_id")


def run_trend(summary: DataFrame, started_from=None, started_to=None) -> DataFrame:
    s = summary
    if started_from is not None:
        s = s.filter(F.col("started_at") >= F.lit(started_from))
    if started_to is not None:
        s = s.filter(F.col("started_at") <= F.lit(started_to))
    return s.select("run_id", "agent_name", "run_source", "started_at", "num_examples", "overall_pass_rate",
                    "p50_latency_ms", "p90_latency_ms", "p99_latency_ms", "avg_cost_usd", "total_cost_usd",
                    "total_tokens").orderBy("started_at", "run_id")


def latency_trend(summary: DataFrame) -> DataFrame:
    return summary.select("agent_name", "run_id", "started_at", "p50_latency_ms", "p90_latency_ms",
                          "p99_latency_ms").orderBy("agent_name", "started_at", "run_id")


def cost_trend(summary: DataFrame) -> DataFrame:
    return summary.select("agent_name", "run_id", "started_at", "total_input_tokens", "total_output_tokens",
                          "total_tokens", "avg_cost_usd", "total_cost_usd").orderBy(
        "agent_name", "started_at", "run_id")


def scorer_pass_rate_trend(scores: DataFrame, summary: DataFrame) -> DataFrame:
    g = scores.filter(F.col("pass_fail").isNotNull()).groupBy("run_id", "scorer_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pass_fail") == "pass").alias("n_pass"),
        F.avg("numeric_value").alias("avg_numeric_value"),
    )
    x = g.join(summary.select("run_id", "agent_name", "started_at"), "run_id")
    return x.select("run_id", "agent_name", "started_at", "scorer_name", "n", "n_pass",
                    safe_ratio(F.col("n_pass"), F.col("n")).alias("pass_rate"), "avg_numeric_value") \
        .orderBy("started_at", "scorer_name", "run_id")


def category_breakdown(results: DataFrame, summary: DataFrame, agent_name: str | None = None) -> DataFrame:
    """Per category of the latest run: count, pass rate (NULL verdicts in the
    denominator), mean latency and cost, worst first."""
    top = F.broadcast(latest_run(summary, agent_name).select("run_id"))
    r = results.join(top, "run_id", "left_semi")
    g = r.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_examples"),
        safe_ratio(F.count_if(F.col("overall_pass")), F.count(F.lit(1))).alias("pass_rate"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("estimated_cost_usd").alias("avg_cost_usd"),
    )
    return g.orderBy(F.col("pass_rate").asc_nulls_first(), F.col("category").asc_nulls_first())


def failing_examples(results: DataFrame, summary: DataFrame, agent_name: str | None = None) -> DataFrame:
    top = F.broadcast(latest_run(summary, agent_name).select("run_id"))
    r = results.join(top, "run_id", "left_semi").filter(F.col("overall_pass") == F.lit(False))
    return r.select("example_id", "category", "request", "response", "latency_ms", "estimated_cost_usd",
                    "overall_pass").orderBy("category", "example_id")


def latest_run_summary(summary: DataFrame, agent_name: str | None = None) -> DataFrame:
    return latest_run(summary, agent_name).select(
        "run_id", "agent_name", "started_at", "num_examples", "overall_pass_rate", "p90_latency_ms",
        "avg_cost_usd")


def _ranked(summary: DataFrame) -> DataFrame:
    w = Window.partitionBy("agent_name").orderBy(*_order_latest())
    return summary.withColumn("rn", F.row_number().over(w))


def deviation_detection(summary: DataFrame, baseline_runs: int = 5, sigmas: float = 2.0) -> DataFrame:
    """Latest run per agent against the mean of its previous ``baseline_runs``
    runs; a metric is flagged when |delta| > sigmas x sample stddev and the
    stddev is positive. Agents with one run give no row."""
    r = _ranked(summary).filter(F.col("rn") <= baseline_runs + 1)
    latest = r.filter(F.col("rn") == 1)
    base = r.filter(F.col("rn") > 1).groupBy("agent_name").agg(
        F.avg("overall_pass_rate").alias("b_pr"), F.stddev_samp("overall_pass_rate").alias("s_pr"),
        F.avg("p90_latency_ms").alias("b_p90"), F.stddev_samp("p90_latency_ms").alias("s_p90"),
        F.avg("avg_cost_usd").alias("b_cost"), F.stddev_samp("avg_cost_usd").alias("s_cost"),
    )
    x = latest.join(base, "agent_name")

    def flag(delta, sd):
        return F.coalesce(sd.isNotNull() & (sd > 0) & (F.abs(delta) > F.lit(sigmas) * sd), F.lit(False))

    d_pr = F.col("overall_pass_rate") - F.col("b_pr")
    d_p90 = F.col("p90_latency_ms") - F.col("b_p90")
    d_cost = F.col("avg_cost_usd") - F.col("b_cost")
    return x.select(
        "agent_name", "started_at",
        "overall_pass_rate", F.col("b_pr").alias("baseline_pass_rate"), d_pr.alias("pass_rate_delta"),
        "p90_latency_ms", F.col("b_p90").alias("baseline_p90_latency_ms"), d_p90.alias("p90_latency_delta_ms"),
        "avg_cost_usd", F.col("b_cost").alias("baseline_avg_cost_usd"), d_cost.alias("avg_cost_delta_usd"),
        flag(d_pr, F.col("s_pr")).alias("pass_rate_is_anomalous"),
        flag(d_p90, F.col("s_p90")).alias("latency_is_anomalous"),
        flag(d_cost, F.col("s_cost")).alias("cost_is_anomalous"),
    )


def agent_leaderboard(summary: DataFrame, include_dry_runs: bool = True) -> DataFrame:
    s = summary if include_dry_runs else summary.filter(
        F.coalesce(F.col("notes") != "run_type=dry_run", F.lit(True)))
    latest = _ranked(s).filter(F.col("rn") == 1)
    w = Window.orderBy(F.col("overall_pass_rate").desc_nulls_last())
    # One row per agent: the global rank window sees only as many rows as there are agents.
    return latest.select("agent_name", "run_id", "started_at", "overall_pass_rate", "p90_latency_ms",
                         "avg_cost_usd", F.rank().over(w).cast("int").alias("rank"))


def flaky_examples(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Examples whose verdict flips between runs of one agent on one dataset."""
    r = results.filter(F.col("overall_pass").isNotNull()).select("run_id", "example_id", "overall_pass").join(
        runs.select("run_id", "agent_name", "dataset_table", "started_at"), "run_id")
    keys = ["agent_name", "dataset_table", "example_id"]
    # One narrow row per run of an example.
    r = r.withColumn("_prev", F.lag("overall_pass").over(Window.partitionBy(*keys).orderBy("started_at", "run_id")))
    g = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("overall_pass")).alias("n_pass"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("overall_pass"))).alias("flips"),
    )
    return g.filter((F.col("n_pass") > 0) & (F.col("n_pass") < F.col("n_runs")))


def scorer_regressions(metrics: DataFrame, summary: DataFrame, drop: float = 0.1) -> DataFrame:
    r = _ranked(summary).filter(F.col("rn") <= 2).select("run_id", "agent_name", "rn")
    m = metrics.join(r, "run_id").filter(F.col("pass_rate").isNotNull())
    latest = m.filter(F.col("rn") == 1).select("agent_name", "scorer_name", F.col("run_id").alias("latest_run_id"),
                                               F.col("pass_rate").alias("latest_pass_rate"))
    prev = m.filter(F.col("rn") == 2).select("agent_name", "scorer_name", F.col("run_id").alias("previous_run_id"),
                                             F.col("pass_rate").alias("previous_pass_rate"))
    x = latest.join(prev, ["agent_name", "scorer_name"])
    delta = F.col("latest_pass_rate") - F.col("previous_pass_rate")
    return x.select("agent_name", "scorer_name", "latest_run_id", "previous_run_id", "latest_pass_rate",
                    "previous_pass_rate", delta.alias("delta"), (delta < -drop).alias("regressed"))


def judge_coverage_agreement(scores: DataFrame) -> DataFrame:
    s = scores.filter(F.col("scorer_name").isin("correctness", "tool_fact_coverage"))
    per = s.groupBy("run_id", "example_id", "agent_name").agg(
        F.max(F.when(F.col("scorer_name") == "correctness", F.col("pass_fail"))).alias("j"),
        F.max(F.when(F.col("scorer_name") == "tool_fact_coverage", F.col("pass_fail"))).alias("c"),
    ).filter(F.col("j").isNotNull() & F.col("c").isNotNull())
    g = per.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("j") == F.col("c")).alias("n_agree"),
        F.count_if((F.col("j") == "pass") & (F.col("c") == "fail")).alias("judge_only_pass"),
        F.count_if((F.col("j") == "fail") & (F.col("c") == "pass")).alias("coverage_only_pass"),
    )
    return g.select("agent_name", "n", "n_agree", safe_ratio(F.col("n_agree"), F.col("n")).alias("agreement"),
                    "judge_only_pass", "coverage_only_pass")


def category_trend(results: DataFrame, runs: DataFrame) -> DataFrame:
    g = results.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("overall_pass")).alias("n_pass"),
        F.count_if(~F.col("overall_pass")).alias("n_fail"),
    )
    x = g.join(runs.select("run_id", "agent_name", "started_at"), "run_id")
    return x.select("run_id", "agent_name", "started_at", "category", "n_examples", "n_pass", "n_fail",
                    safe_ratio(F.col("n_pass"), F.col("n_examples")).alias("pass_rate"))


def cost_by_owner_month(results: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    r = results.select("run_id", "estimated_cost_usd").join(
        runs.select("run_id", "agent_name", "started_at", "dry_run"), "run_id")
    r = r.join(F.broadcast(registry.select("agent_name", "owner")), "agent_name", "left")
    month = F.trunc(utc_date(F.col("started_at")), "month")
    g = r.groupBy(F.coalesce(F.col("owner"), F.lit("unknown")).alias("owner"), month.alias("month")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("examples"),
        F.coalesce(F.sum("estimated_cost_usd"), F.lit(0.0)).alias("total_cost_usd"),
        F.coalesce(F.sum(F.when(F.col("dry_run"), F.col("estimated_cost_usd"))), F.lit(0.0)).alias("dry_run_cost_usd"),
    )
    return g


def token_source_mix(resolved: DataFrame) -> DataFrame:
    """Per run: how token usage was obtained (``resolved`` has run_id, res_source)."""
    src = F.coalesce(F.col("res_source"), F.lit("none"))
    g = resolved.groupBy("run_id", src.alias("source")).agg(F.count(F.lit(1)).alias("n_examples"))
    w = Window.partitionBy("run_id")
    return g.withColumn("share", F.col("n_examples") / F.sum("n_examples").over(w))


def run_completeness(expected: DataFrame, normalized: DataFrame, traces: DataFrame, plan: DataFrame,
                     judgments: DataFrame, calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: examples expected, called, traced and fully judged, plus orphan calls."""
    key = ["run_id", "example_id"]
    ex = expected.select(*key).distinct()
    called = normalized.filter(F.col("usage_source").isNotNull()).select(*key).distinct()
    traced = traces.select(*key).distinct()
    have = judgments.select(*key, F.col("scorer_name").alias("judge_name")).distinct()
    missing = plan.join(have, key + ["judge_name"], "left_anti").select(*key).distinct()
    flags = (
        ex.join(called.withColumn("c", F.lit(1)), key, "left")
        .join(traced.withColumn("tr", F.lit(1)), key, "left")
        .join(missing.withColumn("m", F.lit(1)), key, "left")
    )
    per_run = flags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count("c").alias("called"),
        F.count("tr").alias("traced"),
        F.count_if(F.col("m").isNull()).alias("judged"),
    )
    orphans = calls.select(*key).distinct().join(ex, key, "left_anti").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("orphan_calls"))
    x = runs.select("run_id", "agent_name").join(per_run, "run_id", "left").join(orphans, "run_id", "left")
    z = F.lit(0).cast("bigint")
    e, c, t, j = (F.coalesce(F.col(n), z) for n in ("expected", "called", "traced", "judged"))
    return x.select(
        "run_id", "agent_name", e.alias("expected"), c.alias("called"), t.alias("traced"), j.alias("judged"),
        F.coalesce("orphan_calls", z).alias("orphan_calls"),
        ((e > 0) & (c == e) & (t == e) & (j == e)).alias("complete"),
    )
