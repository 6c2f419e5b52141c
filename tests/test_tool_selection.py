"""Tool choice against plain sets, on made-up examples and on the odd tables."""

from __future__ import annotations

from collections import defaultdict

from verdictflow import jobs
from verdictflow.operators.tool_selection import tool_selection_accuracy
from verdictflow.sources.tables import EvalTables


def expected(examples):
    n = defaultdict(lambda: [0] * 5)
    for agent, expects, mode, called in examples:
        expects, called = {t for t in expects or [] if t is not None}, set(called or [])
        for tool in expects | called:
            missed = tool in expects - called and (mode == "all" or not expects & called)
            for i, counts in enumerate([tool in expects, tool in called, tool in expects & called, missed, tool in called - expects]):
                n[agent, tool][i] += counts
    return {k: tuple(v) for k, v in n.items()}


def found(rows):
    return {(r.agent_name, r.tool): (r.n_expected, r.n_called, r.n_hit, r.n_missed, r.n_unexpected) for r in rows.collect()}


def test_counts(spark):
    rows = [("a", ["x", "y", "x"], "all", ["x"]), ("a", ["x", "y"], "any", ["x", "z"]), ("a", ["x", None], "any", []), ("a", None, "all", None),
            ("b", ["X"], "all", ["x", "X"]), ("b", [], "any", ["x"])]
    table = spark.createDataFrame(rows, "agent_name string, expected_tools array<string>, tool_match_mode string, trace_tools array<string>")
    assert found(tool_selection_accuracy(table)) == expected(rows)
    assert found(tool_selection_accuracy(table.limit(0))) == {}


def test_odd_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    called = {(r.run_id, r.example_id): r.tools for r in jobs.tool_trace_inspection(spark, folder).collect()}
    traced = {tuple(r) for r in EvalTables(spark, folder).traces.select("run_id", "example_id").collect()}
    examples = [(r.agent_name, r.expected_tools, r.tool_match_mode, called[r.run_id, r.example_id])
                for r in jobs.load_eval_cases(spark, folder).select("run_id", "example_id", "agent_name", "expected_tools", "tool_match_mode").collect()
                if (r.run_id, r.example_id) in called and (r.run_id, r.example_id) in traced]
    assert found(jobs.tool_selection_accuracy(spark, folder)) == expected(examples)
