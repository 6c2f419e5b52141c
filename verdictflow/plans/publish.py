"""Monitoring reports as tables of their own, made from the stored metric tables alone.

Runs are scored once, when the evaluation stores them. A dashboard then reads
small finished tables, and refreshing it never touches the raw logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.operators import monitoring as M
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.rewrite import finish_rewrite, rewrite_table


def reports(store: MetricStore) -> dict[str, DataFrame]:
    """Every monitoring report over the stored runs, results, scores and registry."""
    runs, results, scores = (store.read(n) for n in ("eval_runs", "eval_results", "eval_scores_long"))
    return {
        "run_trend": M.run_trend(runs),
        "latency_trend": M.latency_trend(runs),
        "cost_trend": M.cost_trend(runs),
        "scorer_pass_rate_trend": M.scorer_pass_rate_trend(scores, runs),
        "category_breakdown": M.category_breakdown(results, runs),
        "failing_examples": M.failing_examples(results, runs),
        "deviation_detection": M.deviation_detection(runs),
        "latest_run_summary": M.latest_run_summary(runs),
        "registry_listing": store.read("agent_registry").orderBy("agent_name"),
    }


def publish_dashboard(store: MetricStore, folder: str) -> DataFrame:
    """Write each report as the table ``<folder>/<report>``, replacing the last
    one as a whole. Returns the reports with their numbers of rows."""
    counts = []
    for name, report in reports(store).items():
        path = f"{folder.rstrip('/')}/{name}"
        finish_rewrite(store.spark, path)
        rewrite_table(store.spark, path, report)
        written = store.spark.read.schema(report.schema).parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)
