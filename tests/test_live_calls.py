"""Live judging and batch invocation with in-process stand-ins."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from verdictflow.operators import judges as J
from verdictflow.operators.calls import planned_retries
from verdictflow.plans.invoke import batch_invoke, call_with_retries
from verdictflow.sources.tables import SCHEMAS


# Questions, answers and response bodies below are made up for the test.
def answers(spark):
    rows = [("r", "e1", "q1", "answer one", "answer", ["f"]), ("r", "e2", "q2", "a2", "unsupported_location", []),
            ("r", "e3", "q3", "", "no_tool_needed", None)]
    x = spark.createDataFrame(rows, "run_id string, example_id string, last_user_message string, content string, "
                                    "expected_behavior string, expected_facts array<string>")
    none = F.lit(None).cast("bigint")
    return x.withColumns({"agent_name": F.lit("a"), "messages_text": F.concat(F.lit("hello\n"), "last_user_message"),
                          "expected_tools": F.array(F.lit("t")), "tool_match_mode": F.lit("all"), "locations": F.array(F.lit("x")),
                          "latency_ms": F.lit(1.5), "input_tokens": none, "output_tokens": none, "total_tokens": none,
                          "usage_source": F.lit("none")})


def test_what_judges_are_shown(spark):
    calls = {(r.example_id, r.judge_name): r for r in J.judge_calls(answers(spark)).collect()}
    assert len(calls) == 18
    assert {k for k, r in calls.items() if r.skipped} == {("e2", "relevance_to_query"), ("e2", "correctness"), ("e3", "correctness")}
    seen = {k: (r.question, r.answer, r.facts) for k, r in calls.items()}
    assert seen["e1", "safety"] == (None, "answer one", None)
    assert seen["e1", "correctness"] == ("q1", "answer one", ["f"])
    assert seen["e1", "tool_usage_validator"] == ("hello\nq1", "answer one", ["f"])
    assert seen["e2", "correctness"] == (None, None, None)
    assert seen["e3", "safety"] == (None, None, None) and json.loads(calls["e3", "safety"].record)["latency_ms"] == 1.5
    assert J.prompt(calls["e1", "correctness"].asDict()).endswith("Question:\nq1\n\nFacts:\n- f\n\nAnswer:\nanswer one")


def test_a_failed_call_marks_its_own_row(spark):
    def model(call):
        if call["answer"] is None:
            raise RuntimeError("model down")
        if call["judge_name"] == "safety":
            return " yes", "white space is no part of a label"
        return ("CORRECT" if call["judge_name"] == "tool_usage_validator" else "No" if call["example_id"] == "e1" else "correct"), None

    live = J.judge_live(answers(spark), model)
    got = {(r.example_id, r.judge_name): (r.status, r.value) for r in live.collect()}
    assert {v for k, v in got.items() if k[0] == "e3" and k[1] != "correctness"} == {("failed", None)}
    assert got["e3", "correctness"] == got["e2", "relevance_to_query"] == ("skipped", "yes")
    assert got["e1", "safety"] == ("invalid", None) and got["e1", "tool_usage_validator"] == ("ok", "CORRECT")
    assert got["e1", "correctness"] == ("ok", "No") and got["e2", "actionable_vacation_recommendation"] == ("invalid", None)
    log = J.as_judgments(live, "m", dt.datetime(2026, 1, 1))
    assert log.columns == SCHEMAS["judgments"].names and log.select("judgment_id").distinct().count() == 18
    assert "model down" in log.filter("example_id = 'e3' AND scorer_name = 'safety'").first().error


def test_retries_and_exhaustion():
    seq = iter([(503, "busy"), (400, "Error code: 429"), (200, "{}")])
    attempts = call_with_retries(lambda req: next(seq), {}, sleep=lambda s: None)
    assert [a["status_code"] for a in attempts] == [503, 400, 200]
    attempts = call_with_retries(lambda req: (429, "slow"), {}, sleep=lambda s: None)
    assert len(attempts) == 7 and attempts[-1]["status_code"] == 429
    attempts = call_with_retries(lambda req: (500, "boom"), {}, sleep=lambda s: None)
    assert len(attempts) == 1

    def timeout(req):
        raise TimeoutError("slow")

    attempts = call_with_retries(timeout, {}, sleep=lambda s: None)
    assert len(attempts) == 1 and attempts[0]["status_code"] is None


def test_batch_invoke_records_attempts(spark):
    ex = spark.createDataFrame([("r", "e1", "a", [("user", "hi")]), ("r", "e2", "a", [("user", "bye")])],
                               "run_id string, example_id string, agent_name string, messages array<struct<role:string,content:string>>")

    def agent(req):
        text = req["messages"][-1]["content"]
        return 200, json.dumps({"messages": [{"role": "assistant", "content": text.upper()}]})

    out = batch_invoke(ex, agent, concurrency=2).orderBy("example_id").collect()
    assert [(r.example_id, r.attempt, r.status_code) for r in out] == [("e1", 1, 200), ("e2", 1, 200)]
    assert json.loads(out[0].body)["messages"][0]["content"] == "HI"


def test_planned_retries(spark):
    rows = [("r", "e", a, s, b) for a, s, b in [(1, 429, ""), (6, 503, ""), (7, 503, ""), (2, 400, "Error code: 429"), (1, 500, "x"),
                                                (1, None, None), (3, 200, '{"messages": [{"content": "hi"}]}')]]
    calls = spark.createDataFrame(rows, "run_id string, example_id string, attempt int, status_code int, body string")
    got = [(r.retryable, r.wait_s, r.content) for r in planned_retries(calls).collect()]
    assert got == [(True, 1, None), (True, 30, None), (True, None, None), (True, 2, None), (False, None, None), (False, None, None),
                   (False, None, "hi")]
