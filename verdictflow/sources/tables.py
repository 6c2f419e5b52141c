"""Input tables of an evaluation store, read with explicit schemas.

The store holds three fixed reference tables (agent versions and their
knowledge) and seven that grow (cases, run log, raw calls, traces, spans,
judge verdicts, results uploaded by developers' machines). Each lives as Parquet under one folder,
``<root>/<name>.parquet``. Reading with a declared schema keeps the types
stable whatever the writer inferred, and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.ArrayType(T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
]))

EXPECTATION_SPEC = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
    T.StructField("expected_tools", T.ArrayType(T.StringType())),
    T.StructField("tool_match_mode", T.StringType()),
    T.StructField("expected_behavior", T.StringType()),
])

EXPECTATIONS = T.StructType([
    T.StructField("expectation_spec", EXPECTATION_SPEC),
    T.StructField("expected_facts", T.ArrayType(T.StringType())),
    T.StructField("expected_key_facts", T.ArrayType(T.StringType())),
    T.StructField("expected_keywords", T.ArrayType(T.StringType())),
    T.StructField("expected_tools", T.ArrayType(T.StringType())),
    T.StructField("tool_match_mode", T.StringType()),
    T.StructField("expected_behavior", T.StringType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
    T.StructField("category", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("example_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tool_combo", T.StringType()),
])

TOKEN_USAGE = T.StructType([
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
    T.StructField("total_tokens", T.LongType()),
])

PRICING = T.StructType([
    T.StructField("input_usd_per_1m_tokens", T.DoubleType()),
    T.StructField("output_usd_per_1m_tokens", T.DoubleType()),
])


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "agent_versions": _s(
        ("agent_name", S), ("version", I), ("description", S), ("endpoint_name", S),
        ("endpoint_url", S), ("input_schema", S), ("tools", T.ArrayType(S)),
        ("supported_locations", T.ArrayType(S)), ("eval_dataset_table", S),
        ("pricing", PRICING), ("owner", S), ("updated_at", TS),
    ),
    "entity_months": _s(("agent_name", S), ("entity", S), ("month", I), ("conditions", S)),
    "entity_profiles": _s(
        ("agent_name", S), ("entity", S), ("display_name", S), ("best_months", T.ArrayType(I)),
        ("description", S), ("avoid_months", T.ArrayType(I)), ("avoid_reason", S),
    ),
    "cases": _s(
        ("case_id", L), ("agent_name", S), ("dataset_table", S), ("ordinal", L),
        ("inputs", _s(("messages", MESSAGES))), ("expectations", EXPECTATIONS), ("tags", TAGS),
        ("loaded_at", TS),
    ),
    "eval_run_log": _s(
        ("run_id", S), ("agent_name", S), ("dataset_table", S), ("experiment_id", S),
        ("tracking_run_id", S), ("endpoint_name", S), ("run_source", S), ("triggered_by", S),
        ("git_sha", S), ("row_limit", I), ("dry_run", B),
        ("tags", T.ArrayType(_s(("key", S), ("value", S)))), ("as_of", DT),
        ("started_at", TS), ("finished_at", TS),
    ),
    "agent_calls": _s(
        ("call_id", L), ("run_id", S), ("example_id", S), ("attempt", I), ("status_code", I),
        ("body", S), ("latency_ms", D), ("error", S), ("sent_at", TS), ("logged_at", TS),
    ),
    "traces": _s(
        ("trace_id", S), ("run_id", S), ("example_id", S), ("agent_name", S), ("started_at", TS),
        ("execution_duration", D), ("token_usage", TOKEN_USAGE), ("total_cost", D),
    ),
    "spans": _s(
        ("span_id", L), ("trace_id", S), ("parent_span_id", L), ("name", S), ("span_type", S),
        ("start_time", TS), ("end_time", TS), ("attributes", S),
    ),
    "judgments": _s(
        ("judgment_id", L), ("run_id", S), ("agent_name", S), ("example_id", S),
        ("scorer_name", S), ("value", S), ("rationale", S), ("error", S), ("judge_model", S),
        ("created_at", TS), ("logged_at", TS),
    ),
    "result_uploads": _s(
        ("upload_id", L), ("run_id", S), ("agent_name", S), ("example_id", S), ("category", S), ("trace_id", S),
        ("latency_ms", D), ("input_tokens", S), ("output_tokens", D), ("total_tokens", S),
        ("estimated_cost_usd", D), ("overall_pass", B), ("run_started_at", TS), ("created_at", TS), ("uploaded_at", TS),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class EvalTables:
    """Lazy handles on the input tables of one evaluation store.

    Operators take an ``EvalTables`` so that a composed job (for example the
    whole evaluation) reads each table once per plan and Catalyst can reuse
    the exchanges built on it.
    """

    spark: SparkSession
    root: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def agent_versions(self) -> DataFrame:
        return self._t("agent_versions")

    @cached_property
    def entity_months(self) -> DataFrame:
        return self._t("entity_months")

    @cached_property
    def entity_profiles(self) -> DataFrame:
        return self._t("entity_profiles")

    @cached_property
    def cases(self) -> DataFrame:
        return self._t("cases")

    @cached_property
    def eval_run_log(self) -> DataFrame:
        return self._t("eval_run_log")

    @cached_property
    def agent_calls(self) -> DataFrame:
        return self._t("agent_calls")

    @cached_property
    def traces(self) -> DataFrame:
        return self._t("traces")

    @cached_property
    def spans(self) -> DataFrame:
        return self._t("spans")

    @cached_property
    def judgments(self) -> DataFrame:
        return self._t("judgments")

    @cached_property
    def result_uploads(self) -> DataFrame:
        return self._t("result_uploads")

    def of_runs(self, runs: DataFrame) -> "EvalTables":
        """The same store with only the given runs and what was logged for them.
        Spans carry no run; they meet their runs through the traces."""
        ids = runs.select("run_id").distinct()
        logs = {n: getattr(self, n).join(ids, "run_id", "left_semi").select(SCHEMAS[n].names)
                for n in ("eval_run_log", "agent_calls", "traces", "judgments")}
        same = {n: getattr(self, n) for n in ("agent_versions", "entity_months", "entity_profiles", "cases", "spans")}
        return EvalTables.from_frames(self.spark, **same, **logs)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "EvalTables":
        """Tables given as DataFrames (tests, streams or derived inputs)."""
        t = cls(spark, "")
        for name, df in frames.items():
            if name not in SCHEMAS:
                raise ValueError(f"unknown table {name!r}")
            t.__dict__[name] = df
        return t
