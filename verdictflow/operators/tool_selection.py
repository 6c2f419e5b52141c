"""How well agents choose their tools: expected against called ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tool_selection_accuracy(examples: DataFrame) -> DataFrame:
    """Per agent and tool, in how many examples it was expected, called, both, missed, or called needlessly.

    ``examples`` has one row per traced run example: agent_name, expected_tools,
    tool_match_mode and trace_tools, the distinct tools it called. Unless all
    tools must match, an example that called any expected tool misses none.
    Each example gives its few tools, which are added up before the shuffle.
    """
    none = F.array().cast("array<string>")
    x = examples.withColumns({
        "_expected": F.array_distinct(F.filter(F.coalesce("expected_tools", none), lambda t: t.isNotNull())),
        "_called": F.coalesce("trace_tools", none)})
    any_will_do = (F.col("tool_match_mode") != "all") & F.arrays_overlap("_expected", "_called")
    tools = x.select("agent_name", "_expected", "_called", any_will_do.alias("_satisfied"),
                     F.explode(F.array_union("_expected", "_called")).alias("tool"))
    expected, called = (F.array_contains(c, F.col("tool")) for c in ("_expected", "_called"))
    return tools.groupBy("agent_name", "tool").agg(
        F.count_if(expected).alias("n_expected"), F.count_if(called).alias("n_called"),
        F.count_if(expected & called).alias("n_hit"),
        F.count_if(expected & ~called & ~F.col("_satisfied")).alias("n_missed"),
        F.count_if(called & ~expected).alias("n_unexpected"))
