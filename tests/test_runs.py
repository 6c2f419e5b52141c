"""Verdicts, percentiles, pass rates, gates and deviation on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from verdictflow.functions import sqltext as Q
from verdictflow.operators import monitoring as M
from verdictflow.operators import runs as RU
from verdictflow.operators.results import verdict_columns

# Questions, answers and response bodies below are made up for the test.
RESULT = ("run_id string, latency_ms double, overall_pass boolean, estimated_cost_usd double, "
          "input_tokens bigint, output_tokens bigint, total_tokens bigint, category string")


def results(spark, rows):
    return spark.createDataFrame(rows, RESULT)


def runs(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "run_id string")


@pytest.mark.parametrize("values,expected", [
    (list(range(1, 5)), (3, 4, 4)), (list(range(1, 7)), (3, 5, 6)), (list(range(1, 18)), (9, 15, 17)),
    ([], (None, None, None)), ([5.0, 5.0, 1.0], (5, 5, 5)),
])
def test_percentiles(spark, values, expected):
    rows = [("r", float(v), True, None, None, None, None, None) for v in values] + [("r", None, None, None, None, None, None, None)]
    out = RU.run_latency_percentiles(results(spark, rows), runs(spark, ["r"])).first()
    assert (out.p50_latency_ms, out.p90_latency_ms, out.p99_latency_ms) == tuple(
        None if e is None else float(e) for e in expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=40))
def test_percentiles_match_rank_rule(spark, values):
    rows = [("r", float(v), None, None, None, None, None, None) for v in values]
    out = RU.run_latency_percentiles(results(spark, rows), runs(spark, ["r"])).first()
    s = sorted(values)
    for name, p in RU.PERCENTILES:
        assert out[name] == float(s[round(p * (len(s) - 1))])


def test_pass_counts_and_costs(spark):
    rows = [("r", 1.0, True, 0.01, 10, 5, 15, "a"), ("r", 2.0, False, None, None, 3, 3, "a"),
            ("r", 3.0, None, 0.03, 1, None, 1, "b")]
    a = RU.run_aggregates(results(spark, rows), runs(spark, ["r", "empty"])).orderBy("run_id").collect()
    e, r = a[0], a[1]
    assert (e.num_examples, e.num_passed, e.num_failed, e.overall_pass_rate) == (0, 0, 0, None)
    assert (e.avg_cost_usd, e.total_cost_usd, e.total_tokens) == (None, None, 0)
    assert (r.num_examples, r.num_passed, r.num_failed, r.overall_pass_rate) == (3, 1, 1, 0.5)
    assert r.avg_cost_usd == pytest.approx(0.02) and r.total_cost_usd == pytest.approx(0.04)
    assert (r.total_input_tokens, r.total_output_tokens, r.total_tokens) == (11, 8, 19)


def test_quality_gates_are_strict(spark):
    df = spark.createDataFrame([("a", "x", 0.90, 6000.0, 0.02), ("b", "x", None, None, None),
                                ("c", "x", 0.0, 6000.5, 0.021)],
                               "run_id string, agent_name string, overall_pass_rate double, "
                               "p90_latency_ms double, avg_cost_usd double")
    got = sorted((r.run_id, r.gate) for r in RU.quality_gates(df).collect())
    assert got == [("c", "avg_cost"), ("c", "p90_latency"), ("c", "pass_rate")]


@pytest.mark.parametrize("values,verdict", [
    (["Yes", "correct", "0.5"], True), (["yes", None], True), (["yes", "0"], False),
    (["1.0", "0.0", "pass"], None),
])
def test_example_verdict(spark, values, verdict):
    fbs = [(f"s{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame([(fbs,)], "f array<struct<scorer_name:string,value:string>>").withColumnRenamed(
        "f", "feedbacks")
    assert df.select(verdict_columns()["overall_pass"]).first()[0] is verdict


def test_pass_fail_labels(spark):
    df = spark.createDataFrame([(v,) for v in ["Yes", " yes", "INCORRECT", "1", "0", "1.0", None]], "v string")
    assert [r[0] for r in df.select(F.expr(Q.pass_fail("v"))).collect()] == [
        "pass", None, "fail", "pass", "fail", None, None]


def _summary(spark, agent, p90s):
    base = dt.datetime(2026, 3, 1)
    rows = [(f"{agent}-{i}", agent, base + dt.timedelta(days=i), 0.9, float(p), 0.01, "run_type=scheduled")
            for i, p in enumerate(p90s)]
    return spark.createDataFrame(rows, "run_id string, agent_name string, started_at timestamp, "
                                       "overall_pass_rate double, p90_latency_ms double, avg_cost_usd double, notes string")


@pytest.mark.parametrize("history,latest,flag", [
    ([1000, 1100, 900, 1050, 950], 1200, True), ([1000, 1100, 900, 1050, 950], 800, True),
    ([1000, 1100, 900, 1050, 950], 1150, False), ([1000] * 5, 9000, False), ([1000], 9000, False),
])
def test_deviation(spark, history, latest, flag):
    out = M.deviation_detection(_summary(spark, "a", history + [latest])).collect()
    assert len(out) == 1 and out[0].latency_is_anomalous is flag


def test_deviation_needs_two_runs(spark):
    assert M.deviation_detection(_summary(spark, "a", [9000])).count() == 0


def test_category_breakdown_counts_null_verdicts(spark):
    rows = [("r", 1.0, True, None, None, None, None, "c"), ("r", 1.0, False, None, None, None, None, "c"),
            ("r", 1.0, None, None, None, None, None, "c")]
    summ = spark.createDataFrame([("r", "a", dt.datetime(2026, 3, 1))], "run_id string, agent_name string, started_at timestamp")
    out = M.category_breakdown(results(spark, rows), summ).first()
    assert out.n_examples == 3 and out.pass_rate == pytest.approx(1 / 3)
    assert M.failing_examples(results(spark, rows).withColumn("example_id", F.lit("e")).withColumn(
        "request", F.lit(None)).withColumn("response", F.lit(None)), summ).count() == 1
