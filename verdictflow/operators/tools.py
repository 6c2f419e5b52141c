"""Replay of the agents' lookup tools over logged TOOL spans.

Each logged tool call is answered again from the knowledge tables, so a
reviewer can compare what the tool returned with what the knowledge says
today. The knowledge sides are fixed-size and broadcast; spans join traces
on trace_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.numbers import utc_month
from verdictflow.functions import sqltext as Q
from verdictflow.functions.text import entity_key, month_name, month_names_joined
from verdictflow.operators.knowledge import latest_agent_config, period_knowledge, static_knowledge
from verdictflow.sources.tables import EvalTables


def tool_calls(t: EvalTables) -> DataFrame:
    """TOOL spans with their trace's agent, the agent's tools and supported
    entities, and the requested location (``location``, NULL when missing or
    not text)."""
    agents = t.traces.select("trace_id", "agent_name").dropDuplicates(["trace_id"])
    cfg = latest_agent_config(t.agent_versions, ["supported_locations"]).select(
        "agent_name", "tools", "period_tool", "static_tool", "supported_locations")
    spans = t.spans.filter(F.col("span_type") == "TOOL").select("span_id", "trace_id", "name", "start_time",
                                                                 "attributes")
    v = F.try_variant_get(F.try_parse_json(F.col("attributes")), "$.inputs.location", "variant")
    is_text = F.coalesce(F.to_json(v).startswith('"'), F.lit(False))
    x = spans.join(agents, "trace_id", "left").join(F.broadcast(cfg), "agent_name", "left")
    return x.withColumn("location", F.when(is_text, F.try_variant_get(v, "$", "string"))) \
        .withColumn("_key", entity_key(F.col("location"))) \
        .withColumn("_month", utc_month(F.col("start_time")))


def _supported_titles() -> Column:
    return F.expr(f"array_join(transform(coalesce(supported_locations, {Q.EMPTY_STRINGS}), "
                  f"st_l -> {Q.title_case('st_l')}), ', ')")


def _miss(kind: str) -> Column:
    return F.concat(F.lit(f"No {kind} data for '"), F.col("location"), F.lit("'. Supported cities: "),
                    _supported_titles(), F.lit("."))


def _with_period(x: DataFrame, t: EvalTables) -> DataFrame:
    k = period_knowledge(t.entity_months).select(
        "agent_name", F.col("entity").alias("_key"), F.col("month").alias("_month"),
        F.col("conditions").alias("_cond"))
    x = x.join(F.broadcast(k), ["agent_name", "_key", "_month"], "left")
    hit = F.col("_cond").isNotNull()
    reply = F.concat(F.lit("Weather in "), F.expr(Q.title_case('location')), F.lit(" this month ("),
                     month_name(F.col("_month")), F.lit("): "), F.col("_cond"), F.lit("."))
    # An entity may be known but lack this month: the tool then has no data, yet the request was good.
    known = k.select("agent_name", "_key").distinct().withColumn("_p_known", F.lit(True))
    x = x.join(F.broadcast(known), ["agent_name", "_key"], "left")
    return x.withColumn("_p_reply", F.when(hit, reply).otherwise(_miss("weather")))


def _with_static(x: DataFrame, t: EvalTables) -> DataFrame:
    k = static_knowledge(t.entity_profiles).select(
        "agent_name", F.col("entity").alias("_key"), F.col("best_months").alias("_best"),
        F.col("description").alias("_desc"), F.col("avoid_months").alias("_avoid"),
        F.col("avoid_reason").alias("_reason"), F.lit(True).alias("_s_hit"))
    x = x.join(F.broadcast(k), ["agent_name", "_key"], "left")
    hit = F.coalesce(F.col("_s_hit"), F.lit(False))
    reply = F.concat(
        F.lit("Best months to visit "), F.expr(Q.title_case('location')), F.lit(": "), month_names_joined(F.col("_best")),
        F.lit(". "), F.col("_desc"), F.lit(" Months to avoid: "), month_names_joined(F.col("_avoid")), F.lit(". "),
        F.coalesce(F.col("_reason"), F.lit("None")),
    )
    return x.withColumn("_s_hit", hit).withColumn("_s_reply", F.when(hit, reply).otherwise(_miss("vacation")))


def period_tool_lookup(t: EvalTables) -> DataFrame:
    x = tool_calls(t).filter(F.col("name") == F.col("period_tool"))
    return _with_period(x, t).select("span_id", "location", F.col("_p_reply").alias("reply"))


def static_tool_lookup(t: EvalTables) -> DataFrame:
    x = tool_calls(t).filter(F.col("name") == F.col("static_tool"))
    return _with_static(x, t).select("span_id", "location", F.col("_s_reply").alias("reply"))


def replay_tool_calls(t: EvalTables) -> DataFrame:
    """Every TOOL span dispatched by name, with the replayed reply and a status:
    unknown_tool, bad_request (no place named), ok (a place the tool knows) or no_data."""
    x = _with_static(_with_period(tool_calls(t), t), t)
    is_p = F.col("name") == F.col("period_tool")
    is_s = F.col("name") == F.col("static_tool")
    known_tool = F.coalesce(F.array_contains(F.col("tools"), F.col("name")), F.lit(False)) & (is_p | is_s)
    known = F.when(is_p, F.coalesce("_p_known", F.lit(False))).otherwise(F.col("_s_hit"))
    status = (
        F.when(~known_tool, F.lit("unknown_tool"))
        .when(F.col("location").isNull(), F.lit("bad_request"))
        .when(known, F.lit("ok")).otherwise(F.lit("no_data"))
    )
    reply = F.when(status.isin("unknown_tool", "bad_request"), F.lit(None)).when(
        is_p, F.col("_p_reply")).otherwise(F.col("_s_reply"))
    return x.select("span_id", "trace_id", F.col("name").alias("tool"), status.alias("status"),
                    reply.alias("reply"))
