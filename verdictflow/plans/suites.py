"""Case files made from what is already known: regression suites, missing cases and bundles for local evaluation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.text import entity_key
from verdictflow.operators import cases as K
from verdictflow.operators.knowledge import latest_agent_config
from verdictflow.sources.knowledge_doc import read_knowledge_documents, write_knowledge_documents
from verdictflow.sources.tables import SCHEMAS, EvalTables

KEY = ["run_id", "example_id"]


def failing_cases(results: DataFrame, examples: DataFrame, runs: DataFrame) -> DataFrame:
    """Cases whose last result failed, with how many results failed in a row since when.

    Within an agent, examples with equal messages are one case, whatever their
    dataset or id. ``results``: run_id, example_id, overall_pass; ``examples``: run_id,
    example_id, messages.
    """
    case = examples.select(*KEY, F.sha2(F.to_json("messages"), 256).alias("case"))
    r = results.filter(F.col("overall_pass").isNotNull()).select(*KEY, "overall_pass").join(case, KEY).join(
        runs.select("run_id", "agent_name", "dataset_table", "started_at"), "run_id")
    r = r.withColumn("place", F.struct("started_at", *KEY))
    ends = r.groupBy("agent_name", "case").agg(
        F.max("place").alias("last"), F.max_by("dataset_table", "place").alias("dataset_table"), F.count(F.lit(1)).alias("n_results"),
        F.max(F.when(F.col("overall_pass"), F.col("place"))).alias("passed"))
    ends = ends.filter(F.coalesce(F.col("passed") < F.col("last"), F.lit(True)))
    since = r.join(ends.select("agent_name", "case", "passed"), ["agent_name", "case"]).filter(
        F.coalesce(F.col("place") > F.col("passed"), F.lit(True)))
    spell = since.groupBy("agent_name", "case").agg(F.count(F.lit(1)).alias("n_failures"), F.min("started_at").alias("failing_since"))
    return ends.join(spell, ["agent_name", "case"]).select(
        "agent_name", "dataset_table", F.col("last.example_id").alias("example_id"), "n_results", "n_failures", "failing_since",
        F.col("last.run_id").alias("run_id"), "case")


def build_regression_suite(t: EvalTables, results: DataFrame, path: str, now: _dt.datetime) -> DataFrame:
    """Write the cases that each agent currently fails as a case file of its own, ``<agent>_regressions``.

    The files replace all earlier ones under ``path``, so fixed cases and agents
    without failures disappear. ``cases.read_loads`` reads them for an evaluation.
    """
    failing = failing_cases(results, K.requests(t), t.eval_run_log).checkpoint()
    rows = K.run_examples(t).select(*KEY, "inputs", "spec", "tags").join(failing, KEY)
    fields = {f.name: f.dataType for f in SCHEMAS["cases"].fields}
    category = F.coalesce("tags.category", "spec.category")
    spec = F.named_struct(F.lit("expectation_spec"), F.col("spec"), F.lit("category"), category)
    place = F.row_number().over(Window.partitionBy("agent_name").orderBy("dataset_table", "example_id", "case"))  # one agent's failures
    expectations = F.from_json(F.to_json(spec), fields["expectations"])
    tags = F.struct(F.concat_ws("_", "example_id", F.substring("case", 1, 12)).alias("example_id"), category.alias("category"),
                    F.col("tags.tool_combo").alias("tool_combo"))
    suite = rows.select(F.xxhash64("agent_name", "case").alias("case_id"), "agent_name",
                        F.concat("agent_name", F.lit("_regressions")).alias("dataset_table"), (place - 1).cast("bigint").alias("ordinal"),
                        "inputs", expectations.alias("expectations"), tags.alias("tags"), F.lit(now).cast("timestamp").alias("loaded_at"))
    K.write_latest_loads(suite, path)
    return failing.drop("run_id", "case")


def missing_cases(t: EvalTables, as_of: _dt.date) -> DataFrame:
    """The single-entity cases that datasets lack for the entities their agents support.

    A case exists if the dataset's latest load has its category for this entity
    alone. Ordinals go on from the load's highest.
    """
    single = [category for _, category, *_ in K.SINGLE_TEMPLATES]
    built = K.build_eval_dataset(t, as_of, "none").filter(F.col("category").isin(single)).withColumn(
        "_entity", entity_key(F.col("locations")[0]))
    first = built.groupBy("agent_name", "category", "_entity").agg(F.min("ordinal").alias("ordinal"))
    built = built.join(first, ["agent_name", "category", "_entity", "ordinal"], "left_semi").dropDuplicates(["agent_name", "ordinal"])
    dataset = ["agent_name", "dataset_table"]
    latest = t.cases.groupBy(*dataset).agg(F.max("loaded_at").alias("loaded_at"))
    current = t.cases.join(latest, [*dataset, "loaded_at"], "left_semi")
    spec = F.col("expectations.expectation_spec")
    have = current.filter(F.size(spec["locations"]) == 1).select(
        *dataset, spec["category"].alias("category"), entity_key(spec["locations"][0]).alias("_entity"))
    ends = current.groupBy(*dataset).agg(F.max("ordinal").alias("_end"))
    lacking = ends.join(F.broadcast(built), "agent_name").join(have, [*dataset, "category", "_entity"], "left_anti")
    place = F.row_number().over(Window.partitionBy(*dataset).orderBy("ordinal"))  # at most three for each entity
    return lacking.withColumn("ordinal", F.col("_end") + place).drop("_end", "_entity")


def extend_case_datasets(t: EvalTables, as_of: _dt.date, now: _dt.datetime, path: str) -> DataFrame:
    """Write a new load of each dataset that lacks cases: its current ones, unchanged, and the added ones.

    The case files under ``path`` are the new loads; earlier ones stay where they are.
    """
    missing = missing_cases(t, as_of).checkpoint()
    dataset = ["agent_name", "dataset_table"]
    latest = t.cases.groupBy(*dataset).agg(F.max("loaded_at").alias("loaded_at"))
    current = t.cases.join(latest, [*dataset, "loaded_at"], "left_semi").join(missing.select(*dataset).distinct(), dataset, "left_semi")
    records = K.dataset_case_records(missing, "dataset_table")
    fields = {f.name: f.dataType for f in SCHEMAS["cases"].fields}
    added = records.select(
        F.xxhash64("agent_name", "dataset_table", "ordinal").alias("case_id"), "agent_name", "dataset_table", "ordinal", "inputs",
        *[F.from_json(F.to_json(c), fields[c]).alias(c) for c in ("expectations", "tags")])
    load = current.drop("loaded_at").unionByName(added).withColumn("loaded_at", F.lit(now).cast("timestamp"))
    K.write_latest_loads(load.select(SCHEMAS["cases"].names), path)
    return missing.select(*dataset, "ordinal", "example_id", "category", "tool_combo", "locations", "expected_facts", "expected_key_facts")


def export_eval_bundles(t: EvalTables, path: str) -> None:
    """Write what a developer's machine needs to evaluate each agent: settings, knowledge document and case files.

    Each part replaces the last export as a whole.
    """
    config = latest_agent_config(t.agent_versions, ["supported_locations"]).select("agent_name", "tools", "supported_locations")
    config.write.mode("overwrite").partitionBy("agent_name").json(f"{path}/settings")
    write_knowledge_documents(t.entity_months, t.entity_profiles, f"{path}/knowledge")
    example = K.example_id_of(F.col("tags"), F.col("ordinal"))
    same = ["dataset_table", "loaded_at", "ordinal", "_example"]
    rows = t.cases.withColumn("_example", example)
    first = rows.groupBy(*same).agg(F.min("case_id").alias("case_id"))
    K.write_latest_loads(rows.join(first, [*same, "case_id"], "left_semi").select(SCHEMAS["cases"].names), f"{path}/cases")


def read_eval_bundles(spark, path: str) -> EvalTables:
    """The exported bundles of all agents as tables to evaluate with."""
    settings = spark.read.schema("agent_name string, tools array<string>, supported_locations array<string>").json(f"{path}/settings")
    months, profiles = read_knowledge_documents(spark, f"{path}/knowledge")
    return EvalTables.from_frames(spark, agent_versions=settings.withColumn("version", F.lit(1)), entity_months=months,
                                  entity_profiles=profiles, cases=K.read_loads(spark, f"{path}/cases"))


def bundle_contents(bundles: EvalTables, as_of: _dt.date) -> DataFrame:
    """Cases and expected facts of each exported dataset, computed from the bundles alone."""
    facts = K.materialize_expectations(bundles, as_of).select(
        "case_id", *[F.coalesce(F.size(f"expected_{c}"), F.lit(0)).alias(c) for c in ("facts", "key_facts")])
    x = bundles.cases.select("case_id", "agent_name", "dataset_table").join(facts, "case_id")
    return x.groupBy("agent_name", "dataset_table").agg(
        F.count(F.lit(1)).alias("n_cases"), F.sum(F.greatest("facts", F.lit(0))).alias("n_facts"),
        F.sum(F.greatest("key_facts", F.lit(0))).alias("n_key_facts"))
