"""Evaluation cases: current loads, ground truth, run examples and templated builds.

Ground truth is recomputed from each case's declarative spec and the agent's
knowledge. The knowledge is turned into small per-agent maps (see
``knowledge.period_fact_maps``) and broadcast, so expanding a case's facts is a
map lookup per location inside the row, with no explode-and-regroup shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions import sqltext as Q
from verdictflow.functions.responses import join_message_contents
from verdictflow.functions.text import entity_key, title_case
from verdictflow.operators.ordered import numbered
from verdictflow.operators.knowledge import (
    latest_agent_config,
    period_fact_maps,
    static_fact_maps,
)
from verdictflow.sources.tables import EvalTables



def _empty_strings() -> Column:
    return F.expr(Q.EMPTY_STRINGS)


def example_id_of(tags: Column, ordinal: Column) -> Column:
    """tags.example_id, or 'row_<ordinal>' when tags or its id is NULL."""
    return F.coalesce(tags["example_id"], F.concat(F.lit("row_"), ordinal.cast("string")))


def current_loads(cases: DataFrame) -> DataFrame:
    """Rows of each dataset's latest load, one per (dataset_table, example_id).

    Rows of a load repeated with a new case_id count once (lowest case_id).
    Rows that cannot be evaluated are left out, but never bring back an older
    load. The latest load is found with a partial aggregate and an equi-join, not a
    window, so a dataset holding a large share of all rows never lands in a
    single task.
    """
    valid = cases.filter(F.col("inputs").isNotNull() & F.col("expectations.expectation_spec").isNotNull())
    latest = cases.groupBy("dataset_table").agg(F.max("loaded_at").alias("loaded_at"))
    cur = valid.join(latest, ["dataset_table", "loaded_at"], "left_semi")
    keyed = cur.withColumn("example_id", example_id_of(F.col("tags"), F.col("ordinal")))
    rest = [c for c in keyed.columns if c not in ("dataset_table", "example_id", "ordinal", "case_id")]
    return (
        keyed.groupBy("dataset_table", "example_id")
        .agg(F.min(F.struct("ordinal", "case_id", *rest)).alias("_r"))
        .select("dataset_table", "example_id", "_r.*")
    )


def quarantined_cases(cases: DataFrame) -> DataFrame:
    """Case rows that cannot be evaluated: no inputs or no expectation spec."""
    return cases.filter(F.col("inputs").isNull() | F.col("expectations.expectation_spec").isNull())


def attach_expectations(df: DataFrame, t: EvalTables, month: Column) -> DataFrame:
    """Add expected_facts, expected_key_facts and expected_keywords to rows that
    carry ``agent_name`` and a ``spec`` (expectation spec) column, for the
    calendar month ``month``.

    Behaviour 'answer': per location in order, the two period facts when the
    spec expects the agent's period tool, then the three static facts when it
    expects the static tool; keywords are the lower-cased locations. Behaviour
    'unsupported_location': no facts, keywords are the locations followed by
    the agent's supported entities. Anything else: three empty lists. A known
    entity lacking the month makes both fact lists NULL.
    """
    cfg = latest_agent_config(t.agent_versions, ["supported_locations"]).select(
        "agent_name", F.col("period_tool").alias("_ptool"), F.col("static_tool").alias("_stool"),
        F.col("supported_locations").alias("_supported"))
    pmaps = period_fact_maps(t.entity_months)
    smaps = static_fact_maps(t.entity_profiles)
    x = (
        df.withColumn("_month", month.cast("int"))
        .join(F.broadcast(cfg), "agent_name", "left")
        .join(F.broadcast(pmaps), "agent_name", "left")
        .join(F.broadcast(smaps), "agent_name", "left")
    )
    e = Q.EMPTY_STRINGS
    locs = f"coalesce(spec.locations, {e})"
    tools = f"coalesce(spec.expected_tools, {e})"
    behaviour = "coalesce(spec.expected_behavior, 'answer')"
    has_p = f"coalesce(array_contains({tools}, _ptool), false)"
    has_s = f"coalesce(array_contains({tools}, _stool), false)"

    def lookup(m: str, field: str) -> str:
        k = Q.entity_key("ae_l")
        hit = f"element_at({m}, {k})"
        if m == "period_map":
            hit = f"try_element_at({hit}, _month)"
        return f"CASE WHEN coalesce(map_contains_key({m}, {k}), false) THEN {hit}.{field} ELSE {e} END"

    def per_location(field: str) -> str:
        return (f"flatten(transform({locs}, ae_l -> concat("
                f"CASE WHEN {has_p} THEN {lookup('period_map', field)} ELSE {e} END, "
                f"CASE WHEN {has_s} THEN {lookup('static_map', field)} ELSE {e} END)))")

    lower_locs = f"transform({locs}, ae_k -> lower(ae_k))"
    facts = f"CASE WHEN {behaviour} = 'answer' THEN {per_location('facts')} ELSE {e} END"
    key_facts = f"CASE WHEN {behaviour} = 'answer' THEN {per_location('key_facts')} ELSE {e} END"
    keywords = (f"CASE WHEN {behaviour} = 'answer' THEN {lower_locs} "
                f"WHEN {behaviour} = 'unsupported_location' THEN concat({lower_locs}, coalesce(_supported, {e})) "
                f"ELSE {e} END")
    keep = [c for c in df.columns if c not in ("expected_facts", "expected_key_facts", "expected_keywords")]
    return x.select(*keep, F.expr(facts).alias("expected_facts"), F.expr(key_facts).alias("expected_key_facts"),
                    F.expr(keywords).alias("expected_keywords"))


def materialize_expectations(t: EvalTables, as_of: _dt.date) -> DataFrame:
    """Every stored case's facts, key facts and keywords recomputed at ``as_of``."""
    c = t.cases.select("case_id", "agent_name", F.col("expectations.expectation_spec").alias("spec"))
    out = attach_expectations(c, t, F.month(F.lit(as_of)))
    return out.select("case_id", "expected_facts", "expected_key_facts", "expected_keywords")


def run_examples(t: EvalTables) -> DataFrame:
    """Each run's examples before ground truth: the current load of its
    dataset, limited to the ``row_limit`` smallest ordinals when set.

    Columns: run_id, agent_name, as_of, example_id, ordinal, case_id,
    case_agent, inputs, spec, tags, expectations.
    """
    cur = current_loads(t.cases)
    # Rank of each distinct ordinal inside its dataset's current load, for row
    # limits; numbered in buckets of ordinals so a huge case file is not sorted
    # in one task.
    ords = numbered(cur.select("dataset_table", "ordinal").distinct(), ["dataset_table"], ["ordinal"],
                    F.floor(F.col("ordinal") / 10_000))
    ranked = cur.join(ords.select("dataset_table", "ordinal", F.col("_rn").alias("_rank")),
                      ["dataset_table", "ordinal"])
    runs = t.eval_run_log.select("run_id", "agent_name", "dataset_table", "row_limit", "as_of")
    joined = runs.join(
        ranked.withColumnRenamed("agent_name", "case_agent"),
        (runs["dataset_table"] == ranked["dataset_table"])
        & (runs["row_limit"].isNull() | (ranked["_rank"] <= runs["row_limit"])),
        "inner",
    )
    return joined.select(
        "run_id", runs["agent_name"], "as_of", "example_id", "ordinal", "case_id", "case_agent",
        "inputs", F.col("expectations.expectation_spec").alias("spec"), "tags", "expectations",
    )


def load_eval_cases(t: EvalTables, *, with_messages: bool = False) -> DataFrame:
    """Each run's evaluation examples with defaults and expectations refreshed
    at the run's ``as_of``. One row per (run_id, example_id)."""
    ex = run_examples(t).select(
        F.col("agent_name").alias("run_agent"), F.col("case_agent").alias("agent_name"), "run_id", "as_of",
        "example_id", "ordinal", "inputs", "spec", "tags")
    ex = attach_expectations(ex, t, F.month("as_of")).withColumnsRenamed(
        {"agent_name": "case_agent", "run_agent": "agent_name"})
    messages = F.col("inputs.messages")
    users = F.filter(F.coalesce(messages, F.array()), lambda m: m["role"] == "user")
    spec = F.col("spec")
    cols = [
        "run_id", "agent_name", "example_id", "ordinal",
        F.coalesce(F.col("tags.category"), spec["category"]).alias("category"),
        F.coalesce(spec["tool_match_mode"], F.lit("all")).alias("tool_match_mode"),
        F.coalesce(spec["expected_behavior"], F.lit("answer")).alias("expected_behavior"),
        F.coalesce(spec["locations"], _empty_strings()).alias("locations"),
        F.coalesce(spec["expected_tools"], _empty_strings()).alias("expected_tools"),
        "expected_facts", "expected_key_facts", "expected_keywords",
        F.try_element_at(messages, F.lit(-1))["content"].alias("request"),
        F.coalesce(F.try_element_at(users, F.lit(-1))["content"], F.lit("")).alias("last_user_message"),
    ]
    if with_messages:
        cols.append(join_message_contents(messages).alias("messages_text"))
    return ex.select(*cols)


def requests(t: EvalTables) -> DataFrame:
    """What to send to the agent for each run example: its messages."""
    return run_examples(t).select("run_id", "example_id", "agent_name", F.col("inputs.messages").alias("messages"))


def case_category_counts(cases: DataFrame) -> DataFrame:
    """Cases per dataset and category in each dataset's current load."""
    cur = current_loads(cases)
    cat = F.coalesce(F.col("tags.category"), F.col("expectations.category"),
                     F.col("expectations.expectation_spec.category"))
    return cur.groupBy("dataset_table", cat.alias("category")).agg(F.count(F.lit(1)).alias("n_cases"))


def merge_case_loads(cases: DataFrame) -> DataFrame:
    """Successive loads of each dataset merged into one current table keyed by
    the inputs (the exact ordered messages). A later load's row replaces the
    current row with the same key; keys absent from later loads stay; within a
    load the lowest case_id wins. Grouping on the inputs value itself keeps
    the key exact (no hash collisions)."""
    order = F.struct(F.col("loaded_at"), (-F.col("case_id")).alias("neg_id"))
    merged = cases.groupBy("dataset_table", "inputs").agg(
        F.max_by(F.struct("case_id", "ordinal", F.col("tags.example_id").alias("example_id"),
                          "loaded_at"), order).alias("_r")
    )
    return merged.select("dataset_table", "_r.case_id", "_r.ordinal", "_r.example_id", "_r.loaded_at")


def estimate_case_tokens(cases: DataFrame) -> DataFrame:
    """Character-rule prompt token estimate of every case's messages."""
    text = join_message_contents(F.col("inputs.messages"))
    n = F.length(text).cast("bigint")
    return cases.select(
        "case_id", n.alias("n_chars"),
        F.when(n == 0, F.lit(0)).otherwise(F.greatest(F.lit(1), F.floor(n / 4))).cast("bigint").alias("est_tokens"),
    )


# Case templates of the dataset builder: (suffix, category, uses period tool,
# uses static tool, question). The question wording is our own.
SINGLE_TEMPLATES = [
    ("weather_only", "single_tool_weather", True, False, "What is the weather like in {e} right now?"),
    ("vacation_only", "single_tool_vacation", False, True, "When is the best time to visit {e}?"),
    ("combo_both", "combo_both_tools", True, True,
     "What is the weather in {e} now, and which months are best for a trip?"),
]


def _ident(c: Column) -> Column:
    """An entity as it appears in example ids: spaces and hyphens become underscores."""
    return F.regexp_replace(c, "[ -]", "_")


def build_eval_dataset(t: EvalTables, as_of: _dt.date, unsupported_entity: str,
                       pairs: int = 2) -> DataFrame:
    """Templated evaluation cases per agent with ground truth at ``as_of``.

    Per agent (highest version) and its supported entities e1..en: three
    single-entity cases per entity, the first ``pairs`` entity pairs (i < j,
    ordered by i then j) as multi-entity cases, then three edge cases (an
    unsupported entity, small talk, an ambiguous question about en). For
    n >= 3 entities and two pairs that is 3n + 5 rows.
    """
    spark = t.agent_versions.sparkSession
    cfg = latest_agent_config(t.agent_versions, ["supported_locations"]).select(
        "agent_name", "supported_locations", "period_tool", "static_tool")
    ents = cfg.select("agent_name", "period_tool", "static_tool",
                      F.posexplode("supported_locations").alias("pos", "entity"),
                      F.size("supported_locations").alias("n"))
    tmpl = spark.createDataFrame(
        [(i, s, c, p, st, q) for i, (s, c, p, st, q) in enumerate(SINGLE_TEMPLATES)],
        "t int, suffix string, category string, use_p boolean, use_s boolean, question string",
    )

    def tool_list(use_p: Column, use_s: Column) -> Column:
        return F.filter(F.array(F.when(use_p, F.col("period_tool")), F.when(use_s, F.col("static_tool"))),
                        lambda x: x.isNotNull())

    singles = ents.crossJoin(F.broadcast(tmpl)).select(
        "agent_name", "period_tool", "static_tool", (F.col("pos") * 3 + F.col("t")).alias("ordinal"),
        F.concat_ws("_", F.col("suffix"), _ident(F.col("entity"))).alias("example_id"),
        "category", F.array("entity").alias("locations"), tool_list(F.col("use_p"), F.col("use_s")).alias("tools"),
        F.lit("all").alias("mode"), F.lit("answer").alias("behaviour"),
        F.replace(F.col("question"), F.lit("{e}"), title_case(F.col("entity"))).alias("question"),
        "n",
    )
    # The m-th pair (1-based) in (i, j) order, found arithmetically so that no
    # all-pairs product is ever formed.
    npairs = F.least(F.lit(pairs), (F.col("n") * (F.col("n") - 1) / 2).cast("int"))
    pair_rows = cfg.select(
        "agent_name", "period_tool", "static_tool", "supported_locations",
        F.size("supported_locations").alias("n"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.greatest(npairs, F.lit(0)))).alias("m")).filter(
        npairs > 0)
    find_i = F.expr(
        "aggregate(sequence(0, n - 2), named_struct('i', -1, 'before', 0), (acc, a) -> "
        "CASE WHEN acc.i >= 0 THEN acc WHEN acc.before + (n - 1 - a) >= m "
        "THEN named_struct('i', a, 'before', acc.before) "
        "ELSE named_struct('i', -1, 'before', acc.before + (n - 1 - a)) END)"
    )
    pair_rows = pair_rows.withColumn("_ij", find_i).withColumn("_i", F.col("_ij.i")).withColumn(
        "_j", F.col("_ij.i") + (F.col("m") - F.col("_ij.before")))
    ea = F.element_at("supported_locations", F.col("_i") + 1)
    eb = F.element_at("supported_locations", F.col("_j") + 1)
    multi = pair_rows.select(
        "agent_name", "period_tool", "static_tool",
        (F.col("n") * 3 + F.col("m") - 1).alias("ordinal"),
        F.concat(F.lit("multi_city_combo_"), F.col("m").cast("string")).alias("example_id"),
        F.lit("multi_city_combo").alias("category"), F.array(ea, eb).alias("locations"),
        tool_list(F.lit(True), F.lit(True)).alias("tools"), F.lit("all").alias("mode"),
        F.lit("answer").alias("behaviour"),
        F.concat(F.lit("Compare the weather and the best months of "), title_case(ea), F.lit(" and "),
                 title_case(eb), F.lit(".")).alias("question"),
        "n",
    )
    base = cfg.select("agent_name", "period_tool", "static_tool",
                      F.size("supported_locations").alias("n"),
                      F.element_at("supported_locations", -1).alias("last"))
    offset = F.col("n") * 3 + npairs
    edges = base.select(
        "agent_name", "period_tool", "static_tool", "n",
        F.inline(F.array(
            F.struct(offset.alias("ordinal"), F.lit("edge_unsupported_city").alias("example_id"),
                     F.lit("edge_unsupported_location").alias("category"),
                     F.array(F.lit(unsupported_entity)).alias("locations"),
                     _empty_strings().alias("tools"), F.lit("unsupported_location").alias("behaviour"),
                     F.concat(F.lit("What is the weather in "), title_case(F.lit(unsupported_entity)),
                              F.lit(" this month?")).alias("question")),
            F.struct((offset + 1).alias("ordinal"), F.lit("edge_no_tool_needed").alias("example_id"),
                     F.lit("edge_no_tool_needed").alias("category"), _empty_strings().alias("locations"),
                     _empty_strings().alias("tools"), F.lit("no_tool_needed").alias("behaviour"),
                     F.lit("Hi there! What kinds of questions can you help me with?").alias("question")),
            F.struct((offset + 2).alias("ordinal"), F.lit("edge_ambiguous_single_city").alias("example_id"),
                     F.lit("edge_ambiguous_phrasing").alias("category"), F.array(F.col("last")).alias("locations"),
                     tool_list(F.lit(True), F.lit(True)).alias("tools"), F.lit("answer").alias("behaviour"),
                     F.concat(F.lit("thinking about "), F.col("last"),
                              F.lit(" soon, is it nice there and when should I go?")).alias("question")),
        )),
    ).withColumn("mode", F.lit("any")).filter(F.col("n") > 0)
    cols = ["agent_name", "ordinal", "example_id", "category", "locations", "tools", "mode", "behaviour",
            "question"]
    rows = singles.select(*cols).unionByName(multi.select(*cols)).unionByName(edges.select(*cols))
    rows = rows.withColumn(
        "spec", F.struct(F.col("category"), F.col("locations"), F.col("tools").alias("expected_tools"),
                         F.col("mode").alias("tool_match_mode"), F.col("behaviour").alias("expected_behavior")))
    out = attach_expectations(rows, t, F.month(F.lit(as_of)))
    return out.select(
        "agent_name", F.col("ordinal").cast("int").alias("ordinal"), "example_id", "category",
        F.when(F.size("tools") > 0, F.array_join("tools", "+")).otherwise(F.lit("none")).alias("tool_combo"),
        F.col("mode").alias("tool_match_mode"), F.col("behaviour").alias("expected_behavior"), "locations",
        "expected_facts", "expected_key_facts", "expected_keywords", "question",
    )


def built_category_counts(built: DataFrame) -> DataFrame:
    """Report of a build: cases per agent and category, sorted by category."""
    return built.groupBy("agent_name", "category").agg(F.count(F.lit(1)).alias("n_cases")).orderBy(
        "category", "agent_name")


def dataset_case_records(built: DataFrame, *keep: str) -> DataFrame:
    """Built cases in the nested case-file layout: inputs, expectations, tags, and the kept columns."""
    return built.select(
        "agent_name", *keep, "ordinal",
        F.struct(F.array(F.struct(F.lit("user").alias("role"), F.col("question").alias("content")))
                 .alias("messages")).alias("inputs"),
        F.struct(
            F.struct("category", "locations", F.filter(F.split(F.col("tool_combo"), r"\+"), lambda x: x != "none").alias("expected_tools"),
                     "tool_match_mode", "expected_behavior").alias("expectation_spec"),
            "expected_facts", "expected_key_facts", "expected_keywords", "tool_match_mode",
            "expected_behavior", "locations", "category",
        ).alias("expectations"),
        F.struct("example_id", "category", "tool_combo").alias("tags"),
    )


def write_case_files(built: DataFrame, path: str) -> None:
    """Write one JSON Lines case file per agent under ``path/agent_name=<name>/``,
    replacing what was there. Each agent's cases are few (3n + 5) and go to
    one task, so each agent gets exactly one file."""
    recs = dataset_case_records(built)
    (recs.repartition("agent_name").sortWithinPartitions("agent_name", "ordinal")
     .write.mode("overwrite").partitionBy("agent_name").json(path))


def read_case_files(spark: SparkSession, path: str) -> DataFrame:
    """Read case files written by ``write_case_files`` with an explicit schema;
    malformed lines fail the read."""
    from verdictflow.sources.tables import EXPECTATIONS, MESSAGES, TAGS
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("ordinal", T.LongType()),
        T.StructField("inputs", T.StructType([T.StructField("messages", MESSAGES)])),
        T.StructField("expectations", EXPECTATIONS),
        T.StructField("tags", TAGS),
        T.StructField("agent_name", T.StringType()),
    ])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


#: Keeps microseconds, which Spark's default for JSON drops.
_CASE_FILE = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_latest_loads(cases: DataFrame, path: str) -> None:
    """Write each dataset's latest load as JSON Lines under ``path/dataset_table=<name>/``,
    in file order; a large dataset spans several files, each a range of it."""
    latest = cases.groupBy("dataset_table").agg(F.max("loaded_at").alias("loaded_at"))
    rows = cases.join(latest, ["dataset_table", "loaded_at"], "left_semi")
    (rows.repartitionByRange("dataset_table", "ordinal").sortWithinPartitions("dataset_table", "ordinal")
     .write.mode("overwrite").options(**_CASE_FILE).partitionBy("dataset_table").json(path))


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Case files of ``write_latest_loads`` as rows of the case table; malformed lines fail the read."""
    from verdictflow.sources.tables import SCHEMAS

    schema = SCHEMAS["cases"]
    return spark.read.schema(schema).options(mode="FAILFAST", **_CASE_FILE).json(path).select(schema.names)
