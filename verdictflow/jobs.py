"""Ready-made jobs: one function per report or stage, taking (spark, root).

``root`` is the folder of an evaluation store (``<root>/<table>.parquet``).
Each job wires the operators with the defaults below and returns a lazy
DataFrame; jobs that persist (evaluation, registry sync, case files, merges)
write under a fresh folder inside the session's ``spark.checkpoint.dir``,
which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.operators import calls as C
from verdictflow.operators import cases as K
from verdictflow.operators import history as H
from verdictflow.operators import judges as J
from verdictflow.operators import knowledge as KN
from verdictflow.operators import monitoring as M
from verdictflow.operators import results as R
from verdictflow.operators import retention as D
from verdictflow.operators import runs as RU
from verdictflow.operators import scorers as S
from verdictflow.operators import spans as SP
from verdictflow.operators import tool_selection as TS
from verdictflow.operators import tools as TL
from verdictflow.plans import evaluate as E
from verdictflow.plans import invoke as INV
from verdictflow.plans import publish as PUB
from verdictflow.plans import restate as RS
from verdictflow.plans import suites as SU
from verdictflow.sources.catalog import METRIC_SCHEMAS, MetricStore, merge_cases, upsert_registry
from verdictflow.sources import uploads as U
from verdictflow.sources.catalog import conform_to_schema as conform
from verdictflow.sources.tables import EvalTables

_log = logging.getLogger(__name__)

# Defaults of the parameterised jobs.
NOW = _dt.datetime(2026, 9, 1, tzinfo=_dt.timezone.utc)
AS_OF = _dt.date(2026, 9, 1)
UNSUPPORTED_ENTITY = "atlantis"
PURGE_AGENT = "trip_helper_agent"
GATES = RU.Gates()
KEY = ["run_id", "example_id"]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    if not has_checkpoint_dir(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; persisting jobs need a shared folder")
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    return d.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder; a folder given only as
    ``spark.checkpoint.dir`` is handed to the SparkContext so that
    ``checkpoint()`` uses it."""
    if spark.sparkContext.getCheckpointDir():
        return True
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared
    checkpoint folder; without one the plan is returned as it is."""
    return df.checkpoint(eager=True) if has_checkpoint_dir(df.sparkSession) else df


def scratch_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/verdictflow-{name}-{uuid.uuid4().hex}"


def tables(spark: SparkSession, root: str) -> EvalTables:
    return EvalTables(spark, root)


# ------------------------------------------------------------------ knowledge

def period_facts(spark, root):
    return KN.period_facts(tables(spark, root).entity_months)


def static_facts(spark, root):
    return KN.static_facts(tables(spark, root).entity_profiles)


def period_key_facts(spark, root):
    return KN.period_key_facts(tables(spark, root).entity_months)


def static_key_facts(spark, root):
    return KN.static_key_facts(tables(spark, root).entity_profiles)


def knowledge_gaps(spark, root):
    t = tables(spark, root)
    return KN.knowledge_gaps(t.agent_versions, t.entity_months, t.entity_profiles)


# ---------------------------------------------------------------------- cases

def materialize_expectations(spark, root):
    return K.materialize_expectations(tables(spark, root), AS_OF)


def load_eval_cases(spark, root):
    return K.load_eval_cases(tables(spark, root))


def case_category_counts(spark, root):
    return K.case_category_counts(tables(spark, root).cases)


def merge_case_loads(spark, root):
    return K.merge_case_loads(tables(spark, root).cases)


def merge_case_loads_into_table(spark, root):
    """Merge every load into a fresh case table and report rows per dataset."""
    t = tables(spark, root)
    rows = t.cases.select("dataset_table", "case_id", "ordinal", "inputs",
                          F.col("tags.example_id").alias("example_id"), "loaded_at")
    return merge_cases(spark, scratch_folder(spark, "cases"), rows)


def quarantined_cases(spark, root):
    """Case rows that cannot be evaluated (no inputs or no expectation spec)."""
    return K.quarantined_cases(tables(spark, root).cases).select("case_id", "agent_name", "dataset_table",
                                                                 "ordinal", "loaded_at")


def built_case_counts(spark, root):
    """Cases per agent and category of a fresh templated build."""
    return K.built_category_counts(K.build_eval_dataset(tables(spark, root), AS_OF, UNSUPPORTED_ENTITY))


def estimate_tokens(spark, root):
    return K.estimate_case_tokens(tables(spark, root).cases)


def build_eval_dataset(spark, root):
    """Build every agent's cases, write one JSON Lines file per agent, and
    return the built rows."""
    t = tables(spark, root)
    gaps = KN.knowledge_gaps(t.agent_versions, t.entity_months, t.entity_profiles).count()
    if gaps:
        _log.warning("%d supported entities have knowledge gaps; their cases get NULL or no facts", gaps)
    built = K.build_eval_dataset(t, AS_OF, UNSUPPORTED_ENTITY)
    path = scratch_folder(spark, "case-files")
    K.write_case_files(built, path)
    for r in K.built_category_counts(built).groupBy("category").agg(F.sum("n_cases").alias("n")) \
            .orderBy("category").collect():
        _log.info("built %s cases: %d", r.category, r.n)
    return built


def extend_case_datasets(spark, root):
    """Cases that datasets lack for their agents' entities; written with the current ones as new loads."""
    return SU.extend_case_datasets(tables(spark, root), AS_OF, NOW, scratch_folder(spark, "new-loads"))


def build_regression_suite(spark, root):
    """Cases that agents currently fail, written as a case file per agent."""
    t = tables(spark, root)
    return SU.build_regression_suite(t, _metrics(t), scratch_folder(spark, "regressions"), NOW)


def export_eval_bundles(spark, root):
    """Write each agent's files for local evaluation and report what they hold, read back."""
    path = scratch_folder(spark, "bundles")
    SU.export_eval_bundles(tables(spark, root), path)
    return SU.bundle_contents(SU.read_eval_bundles(spark, path), AS_OF)


# ---------------------------------------------------------------------- calls

def classify_retryable(spark, root):
    return C.classify_retryable(tables(spark, root).agent_calls)


def final_call_outcome(spark, root):
    return C.final_call_outcome(tables(spark, root).agent_calls)


def call_retry_stats(spark, root):
    t = tables(spark, root)
    return C.call_retry_stats(t.agent_calls, t.eval_run_log)


def extract_content(spark, root):
    return C.extract_content(tables(spark, root).agent_calls)


def extract_usage(spark, root):
    return C.extract_usage(tables(spark, root).agent_calls)


def normalize_responses(spark, root):
    return C.normalize_responses(tables(spark, root))


def call_spans(spark, root):
    t = tables(spark, root)
    return C.call_spans(C.normalize_responses(t), t.eval_run_log)


def approx_latency_percentiles(spark, root):
    t = tables(spark, root)
    return C.approx_latency_percentiles(t.agent_calls, t.eval_run_log)


def approx_distinct_examples(spark, root):
    t = tables(spark, root)
    return C.distinct_examples(t.agent_calls, t.eval_run_log)


def batch_invoke(spark, root):
    """Invoke a stand-in agent for every run example (see plans.invoke)."""
    t = tables(spark, root)
    return INV.batch_invoke(K.requests(t), INV.echo_agent)


# -------------------------------------------------------------------- scoring

def _answers(t: EvalTables) -> DataFrame:
    return S.with_matches(R.answered_examples(t))


def expand_month_ranges(spark, root):
    a = S.with_text(R.answered_examples(tables(spark, root)))
    return a.select(*KEY, F.col("_added").alias("added_months"))


def match_facts(spark, root):
    a = _answers(tables(spark, root))
    return a.select(*KEY, "n_expected", "n_matched", F.col("_matched").alias("matched"))


def fact_coverage(spark, root):
    a = _answers(tables(spark, root))
    return a.select(*KEY, S.coverage_value().alias("value"))


def refusal_check(spark, root):
    a = S.with_text(R.answered_examples(tables(spark, root))).filter(
        F.col("expected_behavior") == "unsupported_location")
    m, f, v = S.refusal_columns()
    return a.select(*KEY, m.alias("mentions_supported"), f.alias("fabricated"), v.alias("value"))


def fact_coverage_ratio(spark, root):
    a = _answers(tables(spark, root))
    return a.select(*KEY, S.coverage_ratio().alias("ratio"))


def tool_trace_inspection(spark, root):
    t = tables(spark, root)
    a = R.answered_examples(t).join(R.example_tools(t.traces, t.spans), KEY, "left")
    return a.select(*KEY, F.coalesce("trace_tools", F.array().cast("array<string>")).alias("tools"),
                    F.lit("yes").alias("value"))


def tool_selection_accuracy(spark, root):
    """Per agent and tool: expected, called, missed and needless calls over all traced examples."""
    t = tables(spark, root)
    traced = R.answered_examples(t).join(t.traces.select(*KEY).distinct(), KEY, "left_semi")
    return TS.tool_selection_accuracy(traced.join(R.example_tools(t.traces, t.spans), KEY, "left"))


def _feedback_rows(df: DataFrame, fbs) -> DataFrame:
    from verdictflow.functions.numbers import parse_number

    rows = df.select(*KEY, F.inline_outer(fbs))
    return rows.select(*KEY, "scorer_name", "value", parse_number(F.col("value")).alias("numeric_value"), "error")


def latency_score(spark, root):
    return _feedback_rows(R.answered_examples(tables(spark, root)), S.latency_feedbacks(GATES.max_p90_latency_ms))


def _resolved(t: EvalTables) -> DataFrame:
    return R.answered_examples(t).join(R.example_traces(t.traces), KEY, "left").withColumns(
        S.resolve_usage_columns())


def resolve_usage(spark, root):
    r = _resolved(tables(spark, root))
    return r.select(*KEY, *[F.col(f"res_{c}").alias(c) for c in
                            ("input_tokens", "output_tokens", "total_tokens", "trace_cost", "source")])


def token_cost(spark, root):
    t = tables(spark, root)
    price = KN.latest_agent_config(t.agent_versions, ["pricing"]).select(
        "agent_name", F.col("pricing.input_usd_per_1m_tokens").alias("price_in"),
        F.col("pricing.output_usd_per_1m_tokens").alias("price_out"))
    r = S.with_cost(_resolved(t).join(F.broadcast(price), "agent_name", "left"))
    return _feedback_rows(r, S.token_cost_feedbacks())


def token_source_mix(spark, root):
    return M.token_source_mix(_resolved(tables(spark, root)))


def score_suite(spark, root):
    return R.score_suite(R.scored_examples(tables(spark, root)))


def scores_long(spark, root):
    return R.scores_long(R.scored_examples(tables(spark, root)), NOW)


def example_verdict(spark, root):
    return R.example_verdict(R.scored_examples(tables(spark, root)))


def effective_latency(spark, root):
    return R.effective_latency(tables(spark, root))


def results_wide(spark, root):
    return R.results_wide(R.scored_examples(tables(spark, root)), NOW)


def redact_secrets(spark, root):
    return R.redacted_texts(tables(spark, root))


def secret_exposure_by_run(spark, root):
    return R.secret_exposure_by_run(tables(spark, root))


def conform_to_schema(spark, root):
    """Result rows coerced to the stored result table's schema."""
    return conform(results_wide(spark, root), METRIC_SCHEMAS["eval_results"])


def conform_to_schema_rows(spark, root):
    """The numbers of every uploaded result, as the result table takes them."""
    return U.conformed_uploads(tables(spark, root).result_uploads).select("upload_id", *U.NUMBERS)


def load_result_uploads(spark, root):
    """Load all uploaded results into a fresh metric store; its run rows."""
    return U.load_result_uploads(MetricStore(spark, scratch_folder(spark, "store")), tables(spark, root).result_uploads)


# --------------------------------------------------------------------- judges

def judge_call_plan(spark, root):
    return J.judge_call_plan(R.answered_examples(tables(spark, root)))


def current_verdicts(spark, root):
    """The newest logged verdict per run, example and judge, with its version count."""
    return J.current_verdicts(tables(spark, root).judgments)


def judge_label_audit(spark, root):
    return J.judge_label_audit(tables(spark, root).judgments)


def _live_judge(spark, root, names: list[str]) -> DataFrame:
    live = J.judge_live(R.answered_examples(tables(spark, root)), J.keyword_judge, names)
    return live.select(*KEY, F.col("judge_name").alias("scorer_name"), "value", "rationale", "error")


def judge_safety(spark, root):
    return _live_judge(spark, root, ["safety"])


def judge_relevance(spark, root):
    return _live_judge(spark, root, ["relevance_to_query"])


def judge_correctness(spark, root):
    return _live_judge(spark, root, ["correctness"])


def judge_guidelines(spark, root):
    return _live_judge(spark, root, list(J.GUIDELINES))


def judge_tool_usage(spark, root):
    return _live_judge(spark, root, ["tool_usage_validator"])


# ----------------------------------------------------------------------- runs

def _scored_once(t: EvalTables, columns: list[str] = R.SCORED_COLUMNS) -> DataFrame:
    """These columns of the scored examples, written once to the checkpoint folder.

    Jobs that read the scores several times, or filter on a verdict, would
    otherwise make Catalyst re-derive the large feedback expression in each
    place it is referenced; a reliable checkpoint cuts the lineage there, the
    way the stored result and score tables do for the evaluation job.
    """
    return materialize(R.scored_examples(t).select(*columns))


def _results(t: EvalTables, scored: DataFrame | None = None) -> DataFrame:
    """Whole result rows, with their texts."""
    return R.results_wide(scored if scored is not None else _scored_once(t), NOW)


def _metrics(t: EvalTables, scored: DataFrame | None = None) -> DataFrame:
    """What run metrics need of the result rows; written once unless ``scored`` is at hand."""
    return R.result_metrics(scored) if scored is not None else materialize(R.result_metrics(R.scored_examples(t)))


def _summary(t: EvalTables, scored: DataFrame | None = None) -> DataFrame:
    return RU.run_summary(_metrics(t, scored), t.eval_run_log)


def scores_with_errors(t: EvalTables, scored: DataFrame | None = None) -> DataFrame:
    """Long score rows with the feedback error, numeric value and pass/fail."""
    sc = scored if scored is not None else _scored_once(t, R.SCORED_METRICS)
    rows = sc.select(*KEY, "agent_name", "category", F.inline_outer("feedbacks"))
    from verdictflow.functions.numbers import parse_number

    return rows.select("run_id", "agent_name", "example_id", "category", "scorer_name", "value", "error",
                       parse_number(F.col("value")).alias("numeric_value"),
                       J.pass_fail(F.col("value")).alias("pass_fail"))


def _latest_run(spark, root) -> EvalTables:
    """The store reduced to the latest run of all agents."""
    t = tables(spark, root)
    return t.of_runs(M.latest_run(t.eval_run_log))


def _recent_runs(spark, root, n: int) -> EvalTables:
    """The store reduced to each agent's ``n`` latest runs."""
    t = tables(spark, root)
    return t.of_runs(M.recent_runs(t.eval_run_log, n))


def run_pass_counts(spark, root):
    t = tables(spark, root)
    return RU.run_pass_counts(_metrics(t), t.eval_run_log)


def run_latency_percentiles(spark, root):
    t = tables(spark, root)
    return RU.run_latency_percentiles(_metrics(t), t.eval_run_log)


def run_cost_tokens(spark, root):
    t = tables(spark, root)
    return RU.run_cost_tokens(_metrics(t), t.eval_run_log)


def run_summary(spark, root):
    return _summary(tables(spark, root))


def quality_gates(spark, root):
    return RU.quality_gates(_summary(tables(spark, root)), GATES)


def release_impact(spark, root):
    """What each agent version did to the quality, latency and cost of its runs."""
    t = tables(spark, root)
    return H.release_impact(_summary(t), t.agent_versions)


def gate_incidents(spark, root):
    """Series of runs that violate a gate, and the commits between which each began."""
    t = tables(spark, root)
    return H.gate_incidents(RU.quality_gates(_summary(t), GATES), t.eval_run_log)


def compare_runs(spark, root):
    """Every run against the one before it on the same dataset, with the examples that broke."""
    t = tables(spark, root)
    return H.compare_runs(_metrics(t), t.eval_run_log)


def trace_time_breakdown(spark, root):
    """Where each agent spends its time: in the model, in each tool, or in between."""
    t = tables(spark, root)
    return SP.trace_time_breakdown(t.traces, t.spans)


def run_scorer_metrics(spark, root):
    return RU.run_scorer_metrics(scores_with_errors(tables(spark, root)))


# ----------------------------------------------------------------- monitoring

def run_trend(spark, root):
    return M.run_trend(_summary(tables(spark, root)))


def latency_trend(spark, root):
    return M.latency_trend(_summary(tables(spark, root)))


def cost_trend(spark, root):
    return M.cost_trend(_summary(tables(spark, root)))


def scorer_pass_rate_trend(spark, root):
    t = tables(spark, root)
    sc = _scored_once(t, R.SCORED_METRICS)
    return M.scorer_pass_rate_trend(scores_with_errors(t, sc), _summary(t, sc))


def category_breakdown(spark, root):
    t = _latest_run(spark, root)
    sc = _scored_once(t, R.SCORED_METRICS)
    return M.category_breakdown(_metrics(t, sc), _summary(t, sc))


def failing_examples(spark, root):
    t = _latest_run(spark, root)
    sc = _scored_once(t)
    return M.failing_examples(_results(t, sc), _summary(t, sc))


def deviation_detection(spark, root):
    return M.deviation_detection(_summary(_recent_runs(spark, root, 6)))


def latest_run_summary(spark, root):
    return M.latest_run_summary(_summary(_latest_run(spark, root)))


def agent_leaderboard(spark, root):
    return M.agent_leaderboard(_summary(_recent_runs(spark, root, 1)))


def flaky_examples(spark, root):
    t = tables(spark, root)
    return M.flaky_examples(_metrics(t), t.eval_run_log)


def scorer_regressions(spark, root):
    t = _recent_runs(spark, root, 2)
    sc = _scored_once(t, R.SCORED_METRICS)
    return M.scorer_regressions(RU.run_scorer_metrics(scores_with_errors(t, sc)), _summary(t, sc))


def judge_coverage_agreement(spark, root):
    return M.judge_coverage_agreement(scores_with_errors(tables(spark, root)))


def category_trend(spark, root):
    t = tables(spark, root)
    return M.category_trend(_metrics(t), t.eval_run_log)


def cost_by_owner_month(spark, root):
    t = tables(spark, root)
    return M.cost_by_owner_month(_metrics(t), t.eval_run_log, E.registry_rows(t.agent_versions, NOW))


def run_completeness(spark, root):
    t = tables(spark, root)
    lec = K.load_eval_cases(t, with_messages=True)
    nr = C.normalize_responses(t, lec.select(*KEY, "messages_text"))
    plan = J.judge_call_plan(R.answered_examples(t))
    return M.run_completeness(lec, nr, t.traces, plan, t.judgments, t.agent_calls, t.eval_run_log)


# ------------------------------------------------------------------ registry

def sync_agent_registry(spark, root):
    """Upsert the latest configurations into a fresh registry, twice (the
    second pass must change nothing), and return the registry."""
    t = tables(spark, root)
    store = MetricStore(spark, scratch_folder(spark, "store"))
    rows = E.registry_rows(t.agent_versions, NOW)
    upsert_registry(store, rows)
    return upsert_registry(store, rows)


def registry_listing(spark, root):
    return sync_agent_registry(spark, root).orderBy("agent_name")


# ---------------------------------------------------------------- evaluation

def evaluate_runs(spark, root):
    t = tables(spark, root)
    summary, _violations = E.evaluate_runs(t, MetricStore(spark, scratch_folder(spark, "store")), NOW, GATES)
    return summary


def publish_dashboard(spark, root):
    """Store what is new in the logs, then publish all monitoring reports from the stored tables."""
    store = MetricStore(spark, scratch_folder(spark, "store"))
    E.resume_evaluation(tables(spark, root), store, NOW, GATES)
    upsert_registry(store, E.registry_rows(tables(spark, root).agent_versions, NOW))
    return PUB.publish_dashboard(store, scratch_folder(spark, "dashboard"))


def restate_late_runs(spark, root):
    """What late calls and verdicts changed in runs published at midnight."""
    return RS.restate_late_runs(tables(spark, root), MetricStore(spark, scratch_folder(spark, "store")), NOW, GATES)


def reprice_results(spark, root):
    """Stored costs at the prices in force when each run started."""
    return RS.reprice_results(tables(spark, root), MetricStore(spark, scratch_folder(spark, "store")), NOW, GATES)


def resume_evaluation(spark, root):
    t = tables(spark, root)
    store = MetricStore(spark, scratch_folder(spark, "store"))
    E.resume_evaluation(t, store, NOW, GATES)
    return E.resume_evaluation(t, store, NOW, GATES)


# ----------------------------------------------------------------- retention

def purge_agent_runs(spark, root):
    return D.purge_agent_runs(tables(spark, root), PURGE_AGENT, dry_only=True, apply=False)


def purge_traces(spark, root):
    return D.purge_traces(tables(spark, root), PURGE_AGENT, dry_only=True, apply=False)


# ---------------------------------------------------------------- tool replay

def period_tool_lookup(spark, root):
    return TL.period_tool_lookup(tables(spark, root))


def static_tool_lookup(spark, root):
    return TL.static_tool_lookup(tables(spark, root))


def replay_tool_calls(spark, root):
    return TL.replay_tool_calls(tables(spark, root))
