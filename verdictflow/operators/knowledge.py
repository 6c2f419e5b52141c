"""Agent configuration and knowledge: facts, key facts and lookup maps.

The knowledge tables are fixed reference data: their size is bounded by
agents x entities x 12 months, independent of how many runs, cases or calls
the store holds. That bound is what makes the broadcast joins against them in
the rest of the package safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions import sqltext as Q
from verdictflow.functions.text import FILLER_WORDS, entity_key


def latest_agent_config(agent_versions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per agent: its highest version (exact repeats count once).

    ``columns`` limits the configuration fields carried (and so read from
    the scan); ``tools`` is always kept. Adds ``period_tool`` and
    ``static_tool`` (the first and second tool).
    """
    keep = [c for c in agent_versions.columns if c not in ("agent_name", "version")]
    if columns is not None:
        keep = [c for c in keep if c in set(columns) | {"tools"}]
    cfg = (
        agent_versions.groupBy("agent_name")
        .agg(F.max_by(F.struct(*keep), F.col("version")).alias("v"))
        .select("agent_name", "v.*")
    )
    return cfg.withColumns({"period_tool": F.try_element_at("tools", F.lit(1)),
                            "static_tool": F.try_element_at("tools", F.lit(2))})


def _dedup_keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; rows equal on the key are copies, so any will do
    (the smallest one is kept so that results are repeatable)."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, "_r.*")


def period_knowledge(entity_months: DataFrame) -> DataFrame:
    """entity_months with trimmed, lower-cased entity keys, one row per (agent, key, month)."""
    keyed = entity_months.select(
        "agent_name", entity_key(F.col("entity")).alias("entity"), "month", "conditions"
    )
    return _dedup_keyed(keyed, ["agent_name", "entity", "month"])


def static_knowledge(entity_profiles: DataFrame) -> DataFrame:
    """entity_profiles with trimmed, lower-cased keys, one row per (agent, key)."""
    keyed = entity_profiles.withColumn("entity", entity_key(F.col("entity")))
    return _dedup_keyed(keyed, ["agent_name", "entity"])


FILLERS_SQL = "array(" + ", ".join(Q.q(w) for w in FILLER_WORDS) + ")"


def period_sentence_sql(entity: str = "entity", month: str = "month", conditions: str = "conditions") -> str:
    return (f"lower(concat('weather in ', {entity}, ' this month (', {Q.month_name(month)}, '): ', "
            f"{conditions}))")


def period_key_facts_sql(conditions: str = "conditions") -> str:
    """Atomic tokens of a period text: the first '<digits>c' after the first '(',
    then each a-z word before it, minus filler words. Repeats stay."""
    parts = f"split(lower({conditions}), '\\\\(', 2)"
    before = f"element_at({parts}, 1)"
    after = f"try_element_at({parts}, 2)"
    temp = f"slice(coalesce(regexp_extract_all({after}, '([0-9]+c)', 1), {Q.EMPTY_STRINGS}), 1, 1)"
    words = f"filter(regexp_extract_all({before}, '([a-z]+)', 1), kf_w -> NOT array_contains({FILLERS_SQL}, kf_w))"
    return f"concat({temp}, {words})"


def static_fact_sql(entity: str = "entity") -> tuple[str, str, str]:
    best = f"lower(concat('best months to visit ', {entity}, ': ', {Q.month_names_joined('best_months', 'sb_m')}))"
    avoid = (f"lower(concat('avoid: ', {Q.month_names_joined('avoid_months', 'sa_m')}, '. ', "
             f"coalesce(avoid_reason, 'none')))")
    return best, avoid, "lower(description)"


def static_key_facts_sql() -> str:
    return f"transform(coalesce(best_months, {Q.EMPTY_INTS}), sk_m -> lower({Q.month_name('sk_m')}))"


def period_facts(entity_months: DataFrame) -> DataFrame:
    """Two lower-cased facts per (agent, entity, month): the sentence and the bare text."""
    k = period_knowledge(entity_months)
    return k.select("agent_name", "entity", "month", F.expr(period_sentence_sql()).alias("sentence_fact"),
                    F.expr("lower(conditions)").alias("text_fact"))


def period_key_facts(entity_months: DataFrame) -> DataFrame:
    k = period_knowledge(entity_months)
    return k.select("agent_name", "entity", "month", F.expr(period_key_facts_sql()).alias("key_facts"))


def static_facts(entity_profiles: DataFrame) -> DataFrame:
    """Three lower-cased facts per (agent, entity): best months, avoid, description."""
    k = static_knowledge(entity_profiles)
    b, a, d = static_fact_sql()
    return k.select("agent_name", "entity", F.expr(b).alias("best_fact"), F.expr(a).alias("avoid_fact"),
                    F.expr(d).alias("description_fact"))


def static_key_facts(entity_profiles: DataFrame) -> DataFrame:
    k = static_knowledge(entity_profiles)
    return k.select("agent_name", "entity", F.expr(static_key_facts_sql()).alias("key_facts"))


def period_fact_maps(entity_months: DataFrame) -> DataFrame:
    """Per agent: map entity key -> 12 month slots of struct(facts, key_facts).

    A slot is NULL when the entity lacks that month, which is how a missing
    month poisons a case's facts. Rows that repeat an (agent, key, month)
    after keying collapse to the smallest one inside the slot expression, so
    the build is two aggregations over a fixed-size table.
    """
    keyed = entity_months.select("agent_name", F.expr(Q.entity_key("entity")).alias("entity"), "month",
                                 "conditions")
    per_entity = keyed.groupBy("agent_name", "entity").agg(
        F.expr("collect_list(named_struct('month', month, 'conditions', conditions))").alias("_l"))
    slot_cond = "array_min(filter(_l, pm_x -> pm_x.month = pm_m)).conditions"
    slot = (f"CASE WHEN {slot_cond} IS NULL THEN CAST(NULL AS STRUCT<facts: ARRAY<STRING>, "
            f"key_facts: ARRAY<STRING>>) ELSE named_struct("
            f"'facts', array({period_sentence_sql('entity', 'pm_m', slot_cond)}, lower({slot_cond})), "
            f"'key_facts', {period_key_facts_sql(slot_cond)}) END")
    slots = per_entity.select("agent_name", "entity", F.expr(f"transform(sequence(1, 12), pm_m -> {slot})")
                              .alias("_slots"))
    return slots.groupBy("agent_name").agg(
        F.expr("map_from_entries(collect_list(struct(entity, _slots)))").alias("period_map"))


def static_fact_maps(entity_profiles: DataFrame) -> DataFrame:
    """Per agent: map entity -> struct(facts, key_facts)."""
    k = static_knowledge(entity_profiles)
    b, a, d = static_fact_sql()
    entry = (f"struct(entity, named_struct('facts', array({b}, {a}, {d}), "
             f"'key_facts', {static_key_facts_sql()}))")
    return k.groupBy("agent_name").agg(F.expr(f"map_from_entries(collect_list({entry}))").alias("static_map"))


def knowledge_gaps(agent_versions: DataFrame, entity_months: DataFrame,
                   entity_profiles: DataFrame) -> DataFrame:
    """Supported entities missing months of period knowledge or a static profile."""
    cfg = latest_agent_config(agent_versions, ["supported_locations"])
    supported = cfg.select("agent_name", F.explode("supported_locations").alias("entity")).distinct()
    months = (
        period_knowledge(entity_months)
        .filter(F.col("month").between(1, 12))
        .groupBy("agent_name", "entity")
        .agg(F.array_sort(F.collect_set("month")).alias("months"))
    )
    profiles = static_knowledge(entity_profiles).select("agent_name", "entity", F.lit(True).alias("p"))
    all_months = F.sequence(F.lit(1), F.lit(12))
    out = (
        supported.join(months, ["agent_name", "entity"], "left")
        .join(profiles, ["agent_name", "entity"], "left")
        .select(
            "agent_name", "entity",
            F.coalesce(F.size("months"), F.lit(0)).cast("int").alias("months_present"),
            F.array_except(all_months, F.coalesce("months", F.array().cast("array<int>")))
            .alias("missing_months"),
            F.coalesce("p", F.lit(False)).alias("has_profile"),
        )
    )
    return out.filter((F.col("months_present") < 12) | ~F.col("has_profile"))
