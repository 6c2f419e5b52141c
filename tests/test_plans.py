"""Native jobs plan without Python stages; scans are pruned to what they use."""

from __future__ import annotations

import pytest

from verdictflow import jobs

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas"]
NATIVE = ["load_eval_cases", "normalize_responses", "score_suite", "results_wide", "run_summary",
          "deviation_detection", "replay_tool_calls", "call_retry_stats", "redact_secrets", "token_cost"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_stage(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in p]


def test_call_scan_is_pruned(spark, data_dir):
    p = plan(jobs.classify_retryable(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "latency_ms" not in scan and "logged_at" not in scan


def test_top_k_per_agent_is_limited_early(spark, data_dir):
    assert "WindowGroupLimit" in plan(jobs.deviation_detection(spark, f"{data_dir}/sf0.001"))
