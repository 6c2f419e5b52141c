"""Command line: evaluate logged runs and exit non-zero on gate violations.

    python -m verdictflow.cli evaluate --tables <folder> --store <folder> [--now ISO]

Tables are read from ``<folder>/<name>.parquet``; the metric tables are
written under ``--store`` even when gates fail. The exit status is 1 when any
run violates a gate (``gate_violations`` in the store lists them all) and 2
when the evaluation could not be done.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
import traceback

from pyspark.sql import SparkSession

from verdictflow.jobs import has_checkpoint_dir
from verdictflow.operators.runs import Gates, quality_gates
from verdictflow.plans.evaluate import resume_evaluation
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import EvalTables

GATES_VIOLATED, FAILED = 1, 2


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="verdictflow")
    sub = ap.add_subparsers(dest="cmd", required=True)
    ev = sub.add_parser("evaluate", help="score logged runs, persist metric tables, check gates")
    ev.add_argument("--tables", required=True)
    ev.add_argument("--store", required=True)
    ev.add_argument("--now", default=None, help="ISO timestamp stamped on result rows (default: current time)")
    ev.add_argument("--min-pass-rate", type=float, default=Gates.min_pass_rate)
    ev.add_argument("--max-p90-latency-ms", type=float, default=Gates.max_p90_latency_ms)
    ev.add_argument("--max-avg-cost-usd", type=float, default=Gates.max_avg_cost_usd)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("verdictflow-evaluate").getOrCreate()
    if not has_checkpoint_dir(spark):
        print("set spark.checkpoint.dir to a folder that all executors share", file=sys.stderr)
        return FAILED
    now = _dt.datetime.fromisoformat(args.now) if args.now else _dt.datetime.now(_dt.timezone.utc)
    gates = Gates(args.min_pass_rate, args.max_p90_latency_ms, args.max_avg_cost_usd)
    store = MetricStore(spark, args.store)
    resume_evaluation(EvalTables(spark, args.tables), store, now, gates)
    path = store.path("gate_violations")
    quality_gates(store.read("eval_runs"), gates).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path).groupBy("gate").count().orderBy("gate").collect()
    for r in counts:
        print(f"{r['gate']}: {r['count']} runs violate it, listed in {path}", file=sys.stderr)
    return GATES_VIOLATED if counts else 0


if __name__ == "__main__":
    try:
        status = main()
    except Exception:
        traceback.print_exc()
        status = FAILED
    sys.exit(status)
