"""The scored example: one wide row per (run, example) and its long views.

``scored_examples`` joins the run examples, their normalised outputs, traces,
tool spans and current judge verdicts on (run_id, example_id) and computes
every feedback into one ``feedbacks`` array. The long score rows, the
per-example verdict and the result row are all projections of that row, so
the verdict needs no regrouping shuffle after scoring.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.numbers import parse_number, utc_date
from verdictflow.functions.text import REDACTED, SECRET_PATTERNS, redact_secrets
from verdictflow.operators import scorers as S
from verdictflow.operators.calls import call_outputs, with_token_usage
from verdictflow.operators.cases import load_eval_cases
from verdictflow.functions import sqltext as Q
from verdictflow.operators.judges import judge_feedbacks_sql, latest_judgments, pass_fail
from verdictflow.operators.knowledge import latest_agent_config
from verdictflow.sources.tables import EvalTables

KEY = ["run_id", "example_id"]


def example_traces(traces: DataFrame) -> DataFrame:
    """Per (run_id, example_id): the trace with the smallest trace_id (repeated
    trace rows are copies)."""
    return traces.groupBy(*KEY).agg(
        F.min_by(F.struct("trace_id", "execution_duration", "token_usage", "total_cost"),
                 F.col("trace_id")).alias("_tr")
    ).select(*KEY, F.col("_tr.trace_id").alias("trace_id"),
             F.col("_tr.execution_duration").alias("trace_duration"),
             F.col("_tr.token_usage").alias("trace_usage"), F.col("_tr.total_cost").alias("trace_cost"))


def example_tools(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Per (run_id, example_id): sorted distinct names of TOOL spans over all
    of the example's traces."""
    tr = traces.select("trace_id", *KEY).distinct()
    tools = spans.filter(F.col("span_type") == "TOOL").select("trace_id", "name")
    return tools.join(tr, "trace_id").groupBy(*KEY).agg(
        F.array_sort(F.collect_set("name")).alias("trace_tools"))


def answered_examples(t: EvalTables) -> DataFrame:
    """Run examples that have a successful call, with the normalised output."""
    lec = load_eval_cases(t, with_messages=True)
    outs = call_outputs(t.agent_calls).filter(F.col("has_final"))
    return with_token_usage(lec.join(outs, KEY, "inner"))


def current_prices(agent_versions: DataFrame) -> DataFrame:
    """Per agent: what its highest version pays per million input and output tokens."""
    return latest_agent_config(agent_versions, ["pricing"]).select(
        "agent_name", F.col("pricing.input_usd_per_1m_tokens").alias("price_in"),
        F.col("pricing.output_usd_per_1m_tokens").alias("price_out"))


def scored_examples(t: EvalTables, budget_ms: float = S.DEFAULT_LATENCY_BUDGET_MS,
                    judgments: DataFrame | None = None, prices: DataFrame | None = None) -> DataFrame:
    """One row per answered example with every feedback in ``feedbacks``.

    ``judgments`` defaults to the logged verdicts; pass live judge output
    (run_id, example_id, scorer_name, value, error, rationale, created_at,
    judgment_id, judge_model) to score with a model instead. ``prices`` (run_id,
    price_in, price_out) defaults to the prices of each agent's highest version.
    """
    ex = answered_examples(t)
    judg = latest_judgments(judgments if judgments is not None else t.judgments)
    x = (
        ex.join(example_traces(t.traces), KEY, "left")
        .join(example_tools(t.traces, t.spans), KEY, "left")
        .join(judg, KEY, "left")
    )
    if prices is None:
        x = x.join(F.broadcast(current_prices(t.agent_versions)), "agent_name", "left")
    else:
        x = x.join(prices.select("run_id", "price_in", "price_out"), "run_id", "left")
    x = S.with_matches(x).withColumns(S.resolve_usage_columns())
    x = x.withColumns({"_coverage": F.expr(S.coverage_sql()), "_ratio": F.expr(S.ratio_sql()),
                       "_cost": F.expr(S.cost_sql())})
    fbs = (f"concat(array({S.coverage_feedbacks_sql()}, {S.trace_inspection_feedback_sql()}), "
           f"{S.latency_feedbacks_sql(budget_ms)}, {S.token_cost_feedbacks_sql()}, {judge_feedbacks_sql()})")
    return x.withColumn("feedbacks", F.expr(fbs))


def score_suite(scored: DataFrame) -> DataFrame:
    """The long feedback rows: (run_id, example_id, scorer_name, value, error, rationale).

    ``inline_outer`` rather than ``inline``: the feedback array is never empty,
    and the outer form keeps Spark from inferring a size filter that would
    copy the whole feedback expression below the projection.
    """
    return scored.select(*KEY, F.inline_outer("feedbacks")).select(
        *KEY, "scorer_name", "value", "error", "rationale")


def scores_long(scored: DataFrame, now: _dt.datetime) -> DataFrame:
    """Stored score rows with numeric value, normalised pass/fail and timestamps."""
    ts = F.lit(now).cast("timestamp")
    rows = scored.select(*KEY, "agent_name", "category", F.inline_outer("feedbacks"))
    return rows.select(
        "run_id", "agent_name", "example_id", "category", "scorer_name", "value",
        parse_number(F.col("value")).alias("numeric_value"), pass_fail(F.col("value")).alias("pass_fail"),
        "rationale", ts.alias("created_at"), utc_date(ts).alias("run_date"),
    )


def verdict_columns() -> dict[str, Column]:
    """Overall verdict of a scored row from its feedback array (no shuffle).

    True when every pass/fail is 'pass', false when any is 'fail', NULL
    without verdicts. The cost is the estimated_cost_usd feedback's number.
    """
    pfs = f"filter(transform(feedbacks, vf_f -> {Q.pass_fail('vf_f.value')}), vf_p -> vf_p IS NOT NULL)"
    cost = "try_element_at(filter(feedbacks, vc_f -> vc_f.scorer_name = 'estimated_cost_usd'), 1).value"
    return {
        "overall_pass": F.expr(f"CASE WHEN size({pfs}) = 0 THEN CAST(NULL AS BOOLEAN) "
                               f"ELSE NOT array_contains({pfs}, 'fail') END"),
        "n_verdicts": F.expr(f"CAST(size({pfs}) AS BIGINT)"),
        "estimated_cost_usd": parse_number(F.expr(cost)),
    }


def example_verdict(scored: DataFrame) -> DataFrame:
    return scored.withColumns(verdict_columns()).select(*KEY, "overall_pass", "n_verdicts", "estimated_cost_usd")


def effective_latency_columns() -> dict[str, Column]:
    d = F.col("trace_duration")
    use_trace = d.isNotNull() & (d != 0)
    lat = F.when(use_trace, d).otherwise(F.col("latency_ms"))
    return {
        "effective_latency_ms": lat,
        "latency_source": F.when(use_trace, F.lit("trace")).when(lat.isNotNull(), F.lit("call")),
    }


def effective_latency(t: EvalTables) -> DataFrame:
    """Stored latency: the trace duration unless missing or zero, else the call's."""
    x = answered_examples(t).join(example_traces(t.traces), KEY, "left").withColumns(
        effective_latency_columns())
    return x.select(*KEY, F.col("effective_latency_ms").alias("latency_ms"), F.col("latency_source").alias("source"))


RESULT_COLUMNS = [
    "run_id", "agent_name", "example_id", "category", "trace_id", "request", "response",
    "expected_behavior", "latency_ms", "input_tokens", "output_tokens", "total_tokens",
    "token_usage_source", "estimated_cost_usd", "overall_pass", "created_at", "run_date",
]


#: What the result and score rows need of a scored example, without and with its texts.
SCORED_METRICS = ["run_id", "agent_name", "example_id", "category", "trace_duration", "latency_ms", "input_tokens",
                  "output_tokens", "total_tokens", "feedbacks"]
SCORED_COLUMNS = [*SCORED_METRICS, "trace_id", "request", "content", "expected_behavior", "usage_source"]


def result_metrics(scored: DataFrame) -> DataFrame:
    """The columns of ``results_wide`` that run metrics are made of, without its texts."""
    x = scored.withColumns(verdict_columns()).withColumns(effective_latency_columns())
    return x.select("run_id", "agent_name", "example_id", "category", F.col("effective_latency_ms").alias("latency_ms"),
                    "input_tokens", "output_tokens", "total_tokens", "estimated_cost_usd", "overall_pass")


def results_wide(scored: DataFrame, now: _dt.datetime) -> DataFrame:
    """The stored per-example result row, with redacted request and response."""
    ts = F.lit(now).cast("timestamp")
    x = scored.withColumns(verdict_columns()).withColumns(effective_latency_columns())
    return x.select(
        "run_id", "agent_name", "example_id", "category", "trace_id",
        redact_secrets(F.col("request")).alias("request"), redact_secrets(F.col("content")).alias("response"),
        "expected_behavior", F.col("effective_latency_ms").alias("latency_ms"),
        "input_tokens", "output_tokens", "total_tokens", F.col("usage_source").alias("token_usage_source"),
        "estimated_cost_usd", "overall_pass", ts.alias("created_at"), utc_date(ts).alias("run_date"),
    )


def redacted_texts(t: EvalTables) -> DataFrame:
    """Request and answer of every run example with a logged call, after
    redaction and truncation (an example without a successful call has a
    NULL answer)."""
    lec = load_eval_cases(t).select(*KEY, "request")
    outs = call_outputs(t.agent_calls).select(*KEY, "content")
    return lec.join(outs, KEY).select(*KEY, redact_secrets(F.col("request")).alias("request"),
                                       redact_secrets(F.col("content")).alias("response"))


def secret_exposure_by_run(t: EvalTables) -> DataFrame:
    """Per run and secret shape (1-6): replacements made and texts affected,
    applying the shapes in order, each to the text the previous ones left."""
    nr = call_outputs(t.agent_calls).filter(F.col("has_final"))
    text = F.col("content")
    counts = []
    for i, pattern in enumerate(SECRET_PATTERNS, start=1):
        counts.append(F.struct(F.lit(i).alias("shape"),
                               F.size(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("n")))
        text = F.regexp_replace(text, pattern, REDACTED)
    per_text = nr.filter(F.col("content").isNotNull()).select("run_id", F.inline_outer(F.array(*counts)))
    agg = per_text.filter(F.col("n") > 0).groupBy("run_id", "shape").agg(
        F.sum("n").cast("bigint").alias("n_matches"), F.count(F.lit(1)).alias("n_examples"))
    return agg.join(t.eval_run_log.select("run_id", "agent_name"), "run_id").select(
        "run_id", "agent_name", F.col("shape").cast("int"), "n_matches", "n_examples")
