"""Uploaded results: one stored result per example whatever the order of loads, and quarantined rows with reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalize
from verdictflow.sources.catalog import MetricStore
from verdictflow.sources.tables import SCHEMAS, EvalTables
from verdictflow.sources.uploads import load_result_uploads


def rank(values, p):
    return values[round(p * (len(values) - 1))] if values else None


def expected(uploads):
    newest = {}
    for r in uploads:
        if None in (r.run_id, r.agent_name, r.example_id, r.created_at):
            continue
        key = r.run_id, r.agent_name, r.example_id
        if key not in newest or (newest[key].uploaded_at, newest[key].upload_id) < (r.uploaded_at, r.upload_id):
            newest[key] = r
    runs = {}
    for r in newest.values():
        runs.setdefault((r.run_id, r.agent_name), []).append(r)
    out = {}
    for key, rows in runs.items():
        p, f = (sum(r.overall_pass is v for r in rows) for v in (True, False))
        ms = sorted(r.latency_ms for r in rows if r.latency_ms is not None and r.latency_ms == r.latency_ms)
        costs = sum(r.estimated_cost_usd is not None and r.estimated_cost_usd == r.estimated_cost_usd for r in rows)
        out[key] = len(rows), p, f, p / (p + f) if p + f else None, rank(ms, 0.5), rank(ms, 0.9), rank(ms, 0.99), costs > 0, min(r.run_started_at for r in rows)
    return out


def found(runs):
    return {(r.run_id, r.agent_name): (r.num_examples, r.num_passed, r.num_failed, r.overall_pass_rate, r.p50_latency_ms, r.p90_latency_ms,
                                       r.p99_latency_ms, r.avg_cost_usd is not None, r.started_at) for r in runs.collect()}


def test_loads_in_any_order_and_again(spark, data_dir, tmp_path):
    uploads = EvalTables(spark, f"{data_dir}/odd").result_uploads
    rows = uploads.collect()
    store = MetricStore(spark, str(tmp_path))
    late, early = F.crc32(F.col("upload_id").cast("string")) % 2 == 0, F.crc32(F.col("upload_id").cast("string")) % 2 == 1
    load_result_uploads(store, uploads.filter(late))
    runs = load_result_uploads(store, uploads.filter(early))
    want = expected(rows)
    assert found(runs) == want
    results, first = store.read("eval_results").collect(), normalize(runs.collect())
    assert normalize(load_result_uploads(store, uploads).collect()) == first
    assert normalize(store.read("eval_results").collect()) == normalize(results)
    assert store.read("eval_runs").count() == len(want)
    kept = spark.read.parquet(f"{tmp_path}/quarantined_uploads")
    bad = {r.upload_id for r in rows if None in (r.run_id, r.agent_name, r.example_id, r.created_at)}
    assert {r.upload_id for r in kept.collect()} == bad and kept.count() == len(bad)
    assert bad and kept.filter("reason NOT LIKE 'missing %'").count() == 0


def test_totals_beyond_bigint_and_infinite_latency(spark, tmp_path):
    now = dt.datetime(2026, 5, 1)
    rows = [(i, "r", "a", f"e{i}", None, None, ms, "9223372036854775807", 1.5, "x", None, True, now, now, now)
            for i, ms in enumerate([float("inf"), 5.0, float("nan")])]
    table = spark.createDataFrame(rows, SCHEMAS["result_uploads"])
    run = load_result_uploads(MetricStore(spark, str(tmp_path)), table).first()
    assert (run.total_input_tokens, run.total_output_tokens, run.total_tokens) == (None, 6, 0)
    assert (run.p50_latency_ms, run.p90_latency_ms, run.avg_cost_usd) == (5.0, float("inf"), None)
