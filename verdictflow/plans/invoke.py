"""Distributed batch invocation of an agent endpoint.

Each run example's messages go to a user-supplied callable in Arrow batches
(``mapInPandas``); each task retries retryable failures with capped
exponential backoff and records one row per attempt. The partition count
caps concurrency, which is how request rate limits are respected. Task
retries can repeat calls, so the request key (run_id, example_id) is passed
along for the endpoint to deduplicate, and the output should be written out
once before it is used twice.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.workers import ship_by_value
from verdictflow.sources.tables import SCHEMAS

MAX_ATTEMPTS = 7
MAX_BACKOFF_S = 30.0

ATTEMPT_SCHEMA = ("run_id string, example_id string, attempt int, status_code int, body string, "
                  "latency_ms double, error string, sent_at timestamp, logged_at timestamp")

RETRYABLE_STATUS = {429, 502, 503, 504}
RATE_LIMIT_MARKERS = ("REQUEST_LIMIT_EXCEEDED", "Error code: 429")


def is_retryable(status: int | None, body: str | None) -> bool:
    """Same rule as the call-log classifier: 429/502/503/504, or 400 with a rate-limit body."""
    if status is None:
        return False
    if status in RETRYABLE_STATUS:
        return True
    return status == 400 and body is not None and any(m in body for m in RATE_LIMIT_MARKERS)


def call_with_retries(agent: Callable[[dict], tuple[int | None, str]], request: dict,
                      max_attempts: int = MAX_ATTEMPTS, sleep: Callable[[float], None] = time.sleep,
                      clock: Callable[[], float] = time.monotonic) -> list[dict]:
    """Call ``agent`` until it succeeds, fails for good or runs out of attempts.

    ``agent`` returns (status, body) and may raise for timeouts or connection
    errors, which are recorded and not retried. Each request says which
    ``attempt`` it is. Latency covers each attempt.
    """
    out = []
    for attempt in range(1, max_attempts + 1):
        sent = pd.Timestamp.now(tz="UTC")
        start = clock()
        try:
            status, body = agent({**request, "attempt": attempt})
            err = None if status == 200 else f"HTTP {status}"
        except Exception as exc:
            status, body, err = None, None, f"{type(exc).__name__}: {exc}"
        out.append({"attempt": attempt, "status_code": status, "body": body,
                    "latency_ms": (clock() - start) * 1000.0, "error": err, "sent_at": sent, "logged_at": pd.Timestamp.now(tz="UTC")})
        if status == 200 or not is_retryable(status, body) or attempt == max_attempts:
            break
        sleep(min(2.0 ** (attempt - 1), MAX_BACKOFF_S) + random.random())
    return out


def batch_invoke(examples: DataFrame, agent: Callable[[dict], tuple[int | None, str]],
                 concurrency: int | None = None, max_attempts: int = MAX_ATTEMPTS,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every example's messages to ``agent`` and log each attempt.

    ``examples``: run_id, example_id, agent_name and messages. The result has the
    form of the call log, so fresh calls are scored like logged ones.
    """
    src = examples.select("run_id", "example_id", "agent_name", F.to_json("messages").alias("messages_json"))
    if concurrency:
        src = src.repartition(concurrency, "run_id", "example_id")
    ship_by_value(agent)
    ship_by_value(call_with_retries)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                req = {"request_key": f"{r.run_id}/{r.example_id}", "agent_name": r.agent_name,
                       "messages": json.loads(r.messages_json or "[]")}
                for a in call_with_retries(agent, req, max_attempts, sleep):
                    rows.append({"run_id": r.run_id, "example_id": r.example_id, **a})
            yield pd.DataFrame(rows, columns=["run_id", "example_id", "attempt", "status_code", "body",
                                              "latency_ms", "error", "sent_at", "logged_at"])

    return src.mapInPandas(run, ATTEMPT_SCHEMA).withColumn(
        "call_id", F.xxhash64("run_id", "example_id", "attempt")).select(SCHEMAS["agent_calls"].names)


def echo_agent(request: dict) -> tuple[int, str]:
    """A stand-in endpoint for dry runs: answers with the last user message."""
    users = [m for m in request.get("messages") or [] if m.get("role") == "user"]
    text = users[-1].get("content") or "" if users else ""
    body = {"messages": [{"role": "assistant", "content": f"You asked: {text}"}]}
    return 200, json.dumps(body)
