"""Raw agent call log: retry classification, outcomes, answers and token usage.

Everything is keyed by (run_id, example_id). Per-example reductions are single
partial aggregates (``max_by`` with a conditional ordering) so each call row
is shuffled once, already combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.numbers import safe_ratio, utc_date
from verdictflow.functions.responses import (
    ENDPOINT_REPORTED,
    ESTIMATED,
    content_and_shape,
    estimate_tokens,
    parse_body,
    rate_limited,
    retryable,
    usage_counts,
    usage_object,
)
from verdictflow.sources.tables import EvalTables

KEY = ["run_id", "example_id"]
MAX_ATTEMPTS = 7


def classify_retryable(calls: DataFrame) -> DataFrame:
    """Every call attempt with whether its failure should be retried."""
    return calls.select("call_id", retryable(F.col("status_code"), F.col("body")).alias("retryable"))


def planned_retries(calls: DataFrame) -> DataFrame:
    """Every attempt with whether its failure may be retried, the planned wait
    before the next one in seconds (doubling up to 30; NULL if none follows) and
    the answer text of successful ones."""
    again = retryable(F.col("status_code"), F.col("body"))
    ok = F.col("status_code") == 200
    content, _shape = content_and_shape("body", "_v")
    x = calls.withColumn("_v", F.when(ok, parse_body(F.col("body"))))
    wait = F.least(F.pow(F.lit(2), F.col("attempt") - 1), F.lit(30)).cast("int")
    return x.select(*KEY, "attempt", "status_code", again.alias("retryable"),
                    F.when(again & (F.col("attempt") < MAX_ATTEMPTS), wait).alias("wait_s"), F.when(ok, content).alias("content"))


def distinct_attempts(calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (run_id, example_id, attempt): the lowest call_id among
    repeats, carrying only ``columns`` (default: all) so unused columns are
    pruned from the scan."""
    rest = [c for c in (columns or calls.columns) if c not in ("run_id", "example_id", "attempt", "call_id")]
    return (
        calls.groupBy("run_id", "example_id", "attempt")
        .agg(F.min(F.struct("call_id", *rest)).alias("_r"))
        .select("run_id", "example_id", "attempt", "_r.*")
    )


def final_call_outcome(calls: DataFrame) -> DataFrame:
    """How each example's call sequence ended: success, exhausted or failed."""
    d = distinct_attempts(calls, ["status_code", "body", "sent_at"])
    last = F.max_by(F.struct("status_code", "body"), F.col("attempt"))
    g = d.groupBy(*KEY).agg(
        F.max("attempt").alias("attempts"),
        F.bool_or(F.col("status_code") == 200).alias("_ok"),
        last.alias("_last"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    outcome = (
        F.when(F.coalesce(F.col("_ok"), F.lit(False)), F.lit("success"))
        .when((F.col("attempts") == MAX_ATTEMPTS) & retryable(F.col("_last.status_code"), F.col("_last.body")),
              F.lit("exhausted"))
        .otherwise(F.lit("failed"))
    )
    return g.select(
        *KEY, F.col("attempts").cast("int"), (F.col("attempts") - 1).cast("int").alias("retries"),
        outcome.alias("outcome"), F.col("_last.status_code").cast("int").alias("final_status"),
        "first_sent_at", "last_sent_at",
    )


def call_retry_stats(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily reliability per agent endpoint: attempts, retries, rate limits,
    exhausted and failed examples (counted on the day of their first attempt)."""
    d = distinct_attempts(calls, ["status_code", "body", "sent_at"]).join(runs.select("run_id", "agent_name"), "run_id")
    d = d.withColumn("day", utc_date(F.col("sent_at")))
    daily = d.groupBy("agent_name", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_id", "example_id").alias("examples"),
        F.count_if(retryable(F.col("status_code"), F.col("body"))).alias("retryable_attempts"),
        F.count_if(rate_limited(F.col("status_code"), F.col("body"))).alias("rate_limited"),
    )
    outcome = final_call_outcome(calls).join(runs.select("run_id", "agent_name"), "run_id")
    ends = outcome.withColumn("day", utc_date(F.col("first_sent_at"))).groupBy("agent_name", "day").agg(
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    out = daily.join(ends, ["agent_name", "day"], "left")
    return out.select(
        "agent_name", "day", "attempts", "examples", "retryable_attempts", "rate_limited",
        F.coalesce("exhausted", F.lit(0)).cast("bigint").alias("exhausted"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        safe_ratio(F.col("retryable_attempts"), F.col("attempts")).alias("retry_rate"),
    )


def parsed_calls(calls: DataFrame) -> DataFrame:
    """Successful calls with the body parsed once into content, shape and usage.

    The raw body is dropped here; nothing downstream carries it.
    """
    ok = calls.filter(F.col("status_code") == 200)
    v = parse_body(F.col("body"))
    with_v = ok.withColumn("_v", v)
    content, shape = content_and_shape("body", "_v")
    u = usage_object("_v")
    with_u = with_v.withColumn("_u", u)
    i, o, tot = usage_counts("_u")
    return with_u.select(
        "call_id", "run_id", "example_id", "attempt", "latency_ms", "sent_at", "logged_at",
        content.alias("content"), shape.alias("shape"),
        F.col("_u").isNotNull().alias("reported"),
        i.alias("input_tokens"), o.alias("output_tokens"), tot.alias("total_tokens"),
    )


def extract_content(calls: DataFrame) -> DataFrame:
    return parsed_calls(calls).select("call_id", "shape", "content")


def extract_usage(calls: DataFrame) -> DataFrame:
    return parsed_calls(calls).select("call_id", "reported", "input_tokens", "output_tokens", "total_tokens")


def final_calls(calls: DataFrame) -> DataFrame:
    """Per example: highest attempt over all rows, and its final call (the
    status-200 row with the highest attempt, lowest call_id among repeats)."""
    order = F.when(F.col("status_code") == 200,
                   F.struct(F.col("attempt"), (-F.col("call_id")).alias("neg_id")))
    return calls.groupBy(*KEY).agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max_by(F.struct("call_id", "body", "latency_ms"), order).alias("_final"),
    )


def outputs_from_final(final: DataFrame) -> DataFrame:
    """Answer text, endpoint-reported usage and latency from ``final_calls``
    rows. The body is parsed once and dropped."""
    has_final = F.col("_final").isNotNull()
    parsed = final.withColumn("body", F.col("_final.body")).withColumn("_v", F.when(has_final, parse_body(F.col("body"))))
    content, _shape = content_and_shape("body", "_v")
    parsed = parsed.withColumn("_u", usage_object("_v"))
    i, o, tot = usage_counts("_u")
    return parsed.select(
        *KEY, F.col("attempts").cast("int").alias("attempts"), has_final.alias("has_final"),
        F.when(has_final, content).alias("content"),
        F.col("_u").isNotNull().alias("reported"),
        i.alias("rep_input_tokens"), o.alias("rep_output_tokens"), tot.alias("rep_total_tokens"),
        F.col("_final.latency_ms").alias("latency_ms"),
    )


def call_outputs(calls: DataFrame) -> DataFrame:
    """Per (run_id, example_id) in the call log: attempts, and from the final
    call its answer text, endpoint-reported usage and latency.

    Bodies are parsed where they are read, so that only what is used of them
    is sorted and shuffled.
    """
    ok = F.col("status_code") == 200
    body = calls.select(*KEY, "attempt", "call_id", "latency_ms", ok.alias("_ok"), F.when(ok, F.col("body")).alias("body"))
    parsed = body.withColumn("_v", parse_body(F.col("body")))
    content, _shape = content_and_shape("body", "_v")
    parsed = parsed.withColumn("_u", usage_object("_v"))
    i, o, tot = usage_counts("_u")
    call = F.struct(content.alias("content"), F.col("_u").isNotNull().alias("reported"), i.alias("input"),
                    o.alias("output"), tot.alias("total"), "latency_ms")
    read = parsed.select(*KEY, "attempt", "call_id", "_ok", call.alias("_call"))
    order = F.when(F.col("_ok"), F.struct(F.col("attempt"), (-F.col("call_id")).alias("neg_id")))
    final = read.groupBy(*KEY).agg(F.max("attempt").cast("int").alias("attempts"), F.max_by("_call", order).alias("_final"))
    return final.select(
        *KEY, "attempts", F.col("_final").isNotNull().alias("has_final"), F.col("_final.content").alias("content"),
        F.coalesce("_final.reported", F.lit(False)).alias("reported"), F.col("_final.input").alias("rep_input_tokens"),
        F.col("_final.output").alias("rep_output_tokens"), F.col("_final.total").alias("rep_total_tokens"),
        F.col("_final.latency_ms").alias("latency_ms"))


def with_token_usage(df: DataFrame) -> DataFrame:
    """Token usage of call outputs joined to their example's ``messages_text``:
    the endpoint's report when there is one, else the character-rule estimate
    of the messages (input) and the answer (output)."""
    # An example missing from the case set has no messages: its joined text is empty.
    est_in = estimate_tokens(F.coalesce(F.col("messages_text"), F.lit("")))
    est_out = estimate_tokens(F.coalesce(F.col("content"), F.lit("")))
    has_final = F.coalesce(F.col("has_final"), F.lit(False))
    reported = F.col("reported")

    def pick(rep: str, est: Column) -> Column:
        return F.when(~has_final, F.lit(None)).when(reported, F.col(rep)).otherwise(est).cast("bigint")

    return df.withColumns({
        "input_tokens": pick("rep_input_tokens", est_in),
        "output_tokens": pick("rep_output_tokens", est_out),
        "total_tokens": pick("rep_total_tokens", est_in + est_out),
        "usage_source": F.when(~has_final, F.lit(None)).when(reported, F.lit(ENDPOINT_REPORTED))
        .otherwise(F.lit(ESTIMATED)),
    })


NORMALIZED_COLUMNS = ["run_id", "example_id", "attempts", "content", "input_tokens", "output_tokens",
                      "total_tokens", "usage_source", "latency_ms"]


def normalize_responses(t: EvalTables, examples: DataFrame | None = None) -> DataFrame:
    """One normalised agent output per (run_id, example_id) in the call log.

    Content and endpoint usage come from the final call's body; without
    reported usage, tokens are estimated by the character rule from the
    example's messages and the answer. ``examples`` (run_id, example_id,
    messages_text) supplies the messages; by default the run examples.
    """
    if examples is None:
        from verdictflow.operators.cases import load_eval_cases

        examples = load_eval_cases(t, with_messages=True).select(*KEY, "messages_text")
    out = call_outputs(t.agent_calls).join(examples, KEY, "left")
    return with_token_usage(out).select(*NORMALIZED_COLUMNS)


def call_spans(normalized: DataFrame, runs: DataFrame) -> DataFrame:
    """One AGENT span per successful normalised call, without answer or body."""
    ok = normalized.filter(F.col("usage_source").isNotNull())
    return ok.join(runs.select("run_id", F.col("agent_name").alias("name")), "run_id").select(
        *KEY, "name", F.lit("AGENT").alias("span_type"), "latency_ms", "usage_source",
        "input_tokens", "output_tokens", "total_tokens",
    )


def approx_latency_percentiles(calls: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of successful call latency per agent and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a hot agent never gathers its values in one place;
    the default accuracy gives a rank error of at most n / 10000.
    """
    ok = distinct_attempts(calls, ["status_code", "latency_ms", "sent_at"]).filter((F.col("status_code") == 200) & F.col("latency_ms").isNotNull())
    x = ok.join(runs.select("run_id", "agent_name"), "run_id").withColumn("day", utc_date(F.col("sent_at")))
    p = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    g = x.groupBy("agent_name", "day").agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
    return g.select("agent_name", "day", "n", F.col("_p")[0].alias("p50_ms"),
                    F.col("_p")[1].alias("p90_ms"), F.col("_p")[2].alias("p99_ms"))


def distinct_examples(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct (dataset_table, example_id) pairs and distinct runs per agent.

    Counted exactly in two partial-aggregate stages: the distinct keys are
    reduced map-side and shuffled once by key, then counted per agent, so no
    agent's keys meet in one task. This meets any accuracy bound, including
    exact counts for small agents, at the cost of one shuffle of distinct keys.
    """
    x = calls.select("run_id", "example_id").join(
        runs.select("run_id", "agent_name", "dataset_table"), "run_id")
    ex = x.select("agent_name", "dataset_table", "example_id").distinct().groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("distinct_examples"))
    rn = x.select("agent_name", "run_id").distinct().groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("distinct_runs"))
    return ex.join(rn, "agent_name")


def approx_distinct_examples(calls: DataFrame, runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (dataset_table, example_id) pairs and runs per agent
    from HyperLogLog++ sketches merged across partitions (cheaper than
    ``distinct_examples``; relative error about ``rsd``, not exact when small)."""
    x = calls.select("run_id", "example_id").join(
        runs.select("run_id", "agent_name", "dataset_table"), "run_id")
    return x.groupBy("agent_name").agg(
        F.approx_count_distinct(F.struct("dataset_table", "example_id"), rsd).alias("distinct_examples"),
        F.approx_count_distinct("run_id", rsd).alias("distinct_runs"),
    )
