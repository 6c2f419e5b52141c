"""Published reports equal the queries over the raw logs, and follow what is stored."""

from __future__ import annotations

from tests.compare import normalize
from verdictflow import jobs
from verdictflow.plans import evaluate as E
from verdictflow.plans.publish import publish_dashboard
from verdictflow.sources.catalog import MetricStore, upsert_registry
from verdictflow.sources.tables import EvalTables

REPORTS = ["run_trend", "latency_trend", "cost_trend", "scorer_pass_rate_trend", "category_breakdown", "failing_examples",
           "deviation_detection", "latest_run_summary", "registry_listing"]


def test_reports_from_stored_tables(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/sf0.001", str(tmp_path / "dashboard")
    t, store = EvalTables(spark, folder), MetricStore(spark, str(tmp_path / "store"))
    E.resume_evaluation(t, store, jobs.NOW, jobs.GATES)
    upsert_registry(store, E.registry_rows(t.agent_versions, jobs.NOW))
    counts = {r.report: r.n_rows for r in publish_dashboard(store, out).collect()}
    published = {name: spark.read.parquet(f"{out}/{name}") for name in REPORTS}
    assert counts == {name: table.count() for name, table in published.items()}
    for name, table in published.items():
        wanted = getattr(jobs, name)(spark, folder)
        assert table.columns == wanted.columns and normalize(table.collect()) == normalize(wanted.collect()), name

    latest = published["latest_run_summary"].select("run_id").collect()
    gone = spark.createDataFrame(latest, "run_id string")
    for name in ("eval_results", "eval_scores_long", "eval_runs"):
        store.delete_runs(name, gone)
    publish_dashboard(store, out)
    for name in ("run_trend", "latest_run_summary", "scorer_pass_rate_trend"):
        assert latest[0].run_id not in {r.run_id for r in spark.read.parquet(f"{out}/{name}").collect()}, name


def test_nothing_stored(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path / "store"))
    store.create_tables()
    assert {r.report: r.n_rows for r in publish_dashboard(store, str(tmp_path / "out")).collect()} == dict.fromkeys(REPORTS, 0)
