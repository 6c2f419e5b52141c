"""The evaluate command persists the metric tables and exits 1 on gate violations."""

from __future__ import annotations

from verdictflow.cli import main
from verdictflow.sources.catalog import MetricStore


def test_evaluate_command(spark, data_dir, tmp_path):
    store = str(tmp_path / "metrics")
    args = ["evaluate", "--tables", f"{data_dir}/odd", "--store", store, "--now", "2026-09-01T00:00:00+00:00"]
    assert main(args) == 1
    runs = MetricStore(spark, store).read("eval_runs")
    assert runs.count() > 0
    assert main(args + ["--min-pass-rate", "0", "--max-p90-latency-ms", "1e12", "--max-avg-cost-usd", "1e9"]) == 0
    assert MetricStore(spark, store).read("eval_runs").count() == runs.count()
