"""Run summaries and quality gates over the per-example result rows.

All per-run metrics come from ``run_aggregates``: partial aggregates by run,
and exact percentiles from a distributed row numbering (``ordered``) that
never sorts a whole run in one task nor collects its values into an array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.numbers import safe_ratio, utc_date
from verdictflow.operators.ordered import numbered

PERCENTILES = [("p50_latency_ms", 0.5), ("p90_latency_ms", 0.9), ("p99_latency_ms", 0.99)]


@dataclass(frozen=True)
class Gates:
    """Quality-gate thresholds; comparisons are strict and NULL never violates."""

    min_pass_rate: float = 0.90
    max_p90_latency_ms: float = 6000.0
    max_avg_cost_usd: float = 0.02


def run_aggregates(results: DataFrame, runs: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Every per-run metric over the result rows, one row per row of ``runs``.

    Counts, costs and tokens are one partial aggregate by run. The exact
    rank-rule percentiles number each run's non-NULL latencies with
    ``numbered`` (in buckets, so a run with a large share of all rows is
    still sorted in parallel) and keep the rows at the three target
    indexes. Runs without results get zero counts and NULL rates.
    """
    a = results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("overall_pass")).alias("p"),
        F.count_if(~F.col("overall_pass")).alias("f"),
        F.sum("estimated_cost_usd").alias("total_cost_usd"), F.count("estimated_cost_usd").alias("_cc"),
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(a)
          for c, a in [("input_tokens", "ti"), ("output_tokens", "to"), ("total_tokens", "tt")]],
    )
    pct = exact_percentiles(results, list(keys), "latency_ms", PERCENTILES)
    x = runs.select(*keys).join(a, list(keys), "left").join(pct, list(keys), "left")
    n, p, f = (F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("n", "p", "f"))
    return x.select(
        *keys, n.alias("num_examples"), p.alias("num_passed"), f.alias("num_failed"),
        safe_ratio(p, p + f).alias("overall_pass_rate"),
        *[n for n, _ in PERCENTILES],
        F.when(F.col("_cc") > 0, F.col("total_cost_usd") / F.col("_cc")).alias("avg_cost_usd"),
        F.when(F.col("_cc") > 0, F.col("total_cost_usd")).alias("total_cost_usd"),
        # NULL when BIGINT cannot hold the total
        *[F.coalesce(F.col(c), F.lit(0)).try_cast("bigint").alias(a)
          for c, a in [("ti", "total_input_tokens"), ("to", "total_output_tokens"), ("tt", "total_tokens")]],
    )


def run_pass_counts(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Examples, passed, failed and pass rate per run (NULL verdicts count only
    as examples); runs without results get 0, 0, 0 and NULL."""
    return run_aggregates(results, runs).select("run_id", "num_examples", "num_passed", "num_failed",
                                                "overall_pass_rate")


def exact_percentiles(values: DataFrame, group: list[str], value: str,
                      pcts: list[tuple[str, float]]) -> DataFrame:
    """Exact rank-rule percentiles per group: the value at zero-based index
    round_half_even(p x (n - 1)) of the sorted non-NULL values, never
    interpolated; NULL for a group without values (no row here)."""
    v = values.filter(F.col(value).isNotNull()).select(*group, value)
    # 64 buckets for each factor of e, so that none holds much of a hot group.
    magnitude = F.floor(F.signum(value) * F.ln(1 + F.abs(value)) * 64)
    ranked = numbered(v, group, [value], magnitude)
    aggs = []
    for name, p in pcts:
        idx = F.rint(F.lit(p) * (F.col("_n") - 1)) + 1
        aggs.append(F.max(F.when(F.col("_rn") == idx, F.col(value))).cast("double").alias(name))
    return ranked.groupBy(*group).agg(*aggs)


def run_latency_percentiles(results: DataFrame, runs: DataFrame) -> DataFrame:
    return run_aggregates(results, runs).select("run_id", *[n for n, _ in PERCENTILES])


def run_cost_tokens(results: DataFrame, runs: DataFrame) -> DataFrame:
    return run_aggregates(results, runs).select(
        "run_id", "avg_cost_usd", "total_cost_usd", "total_input_tokens", "total_output_tokens", "total_tokens")


def run_type(runs: DataFrame) -> DataFrame:
    """A run's type: the value of its last ``run_type`` tag, else 'dry_run' for
    dry runs, else 'scheduled'."""
    tag = F.try_element_at(F.filter(F.coalesce("tags", F.array()), lambda x: x["key"] == "run_type"), F.lit(-1))
    typ = F.coalesce(tag["value"], F.when(F.col("dry_run"), F.lit("dry_run")), F.lit("scheduled"))
    return runs.withColumn("run_type", typ)


SUMMARY_COLUMNS = [
    "run_id", "mlflow_run_id", "mlflow_experiment_id", "agent_name", "endpoint_name", "dataset_table",
    "dataset_version", "run_source", "triggered_by", "git_sha", "num_examples", "num_passed", "num_failed",
    "overall_pass_rate", "p50_latency_ms", "p90_latency_ms", "p99_latency_ms", "avg_cost_usd",
    "total_cost_usd", "total_input_tokens", "total_output_tokens", "total_tokens", "started_at",
    "finished_at", "status", "notes", "run_date",
]


def run_summary(results: DataFrame, runs: DataFrame) -> DataFrame:
    """The 27-column run row: counts, percentiles, cost and tokens, lineage."""
    meta = run_type(runs).select(
        "run_id", F.col("tracking_run_id").alias("mlflow_run_id"),
        F.col("experiment_id").alias("mlflow_experiment_id"), "agent_name", "endpoint_name", "dataset_table",
        F.lit(None).cast("string").alias("dataset_version"), "run_source", "triggered_by", "git_sha",
        "started_at", "finished_at", F.lit("SUCCESS").alias("status"),
        F.concat(F.lit("run_type="), F.col("run_type")).alias("notes"),
        utc_date(F.col("started_at")).alias("run_date"),
    )
    return meta.join(run_aggregates(results, runs), "run_id", "left").select(*SUMMARY_COLUMNS)


def quality_gates(summary: DataFrame, gates: Gates = Gates()) -> DataFrame:
    """One row per run and violated gate, with the run's metric and the threshold."""
    checks = [
        ("pass_rate", F.col("overall_pass_rate"), F.col("overall_pass_rate") < gates.min_pass_rate,
         gates.min_pass_rate),
        ("p90_latency", F.col("p90_latency_ms"), F.col("p90_latency_ms") > gates.max_p90_latency_ms,
         gates.max_p90_latency_ms),
        ("avg_cost", F.col("avg_cost_usd"), F.col("avg_cost_usd") > gates.max_avg_cost_usd,
         gates.max_avg_cost_usd),
    ]
    arr = F.filter(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(g).alias("gate"), m.cast("double").alias("metric"),
                        F.lit(float(th)).alias("threshold")))
        for g, m, cond, th in checks
    ]), lambda x: x.isNotNull())
    return summary.select("run_id", "agent_name", F.inline(arr))


def run_scorer_metrics(scores: DataFrame) -> DataFrame:
    """Per run and scorer: rows, mean numeric value, pass/fail counts, pass
    rate and errors (``scores`` is scores_long plus an ``error`` column)."""
    g = scores.groupBy("run_id", "scorer_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("numeric_value").alias("mean_value"),
        F.count_if(F.col("pass_fail") == "pass").alias("n_pass"),
        F.count_if(F.col("pass_fail") == "fail").alias("n_fail"),
        F.count_if(F.col("error").isNotNull()).alias("n_error"),
    )
    return g.select("run_id", "scorer_name", "n", "mean_value", "n_pass", "n_fail",
                    safe_ratio(F.col("n_pass"), F.col("n_pass") + F.col("n_fail")).alias("pass_rate"), "n_error")
