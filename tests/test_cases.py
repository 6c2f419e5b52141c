"""Case loading and ground truth against a plain-Python version on the odd tables."""

from __future__ import annotations

import calendar
import datetime as dt
import re

import pytest

from verdictflow.operators import cases as K
from verdictflow.sources.tables import EvalTables

FILLERS = {"and", "with", "occasional", "very", "extremely"}


def key(s):
    return s.strip().lower()


def knowledge(t):
    versions = {}
    for r in t.agent_versions.collect():
        if r.agent_name not in versions or r.version > versions[r.agent_name].version:
            versions[r.agent_name] = r
    period = {}
    for r in t.entity_months.collect():
        k = (r.agent_name, key(r.entity), r.month)
        period[k] = min(period.get(k, r.conditions), r.conditions)
    static = {}
    for r in t.entity_profiles.collect():
        static[(r.agent_name, key(r.entity))] = r
    return versions, period, static


def month_name(m):
    return calendar.month_name[m]


def facts_for(agent, spec, month, versions, period, static):
    cfg = versions.get(agent)
    tools = spec.expected_tools or []
    locs = spec.locations or []
    behaviour = spec.expected_behavior or "answer"
    if behaviour == "unsupported_location":
        return [], [], [l.lower() for l in locs] + list(cfg.supported_locations if cfg else [])
    if behaviour != "answer":
        return [], [], []
    facts, keys, poisoned = [], [], False
    ptool = cfg.tools[0] if cfg and cfg.tools else None
    stool = cfg.tools[1] if cfg and cfg.tools and len(cfg.tools) > 1 else None
    known_p = {e for (a, e, _) in period if a == agent}
    for loc in locs:
        k = key(loc)
        if ptool in tools and k in known_p:
            cond = period.get((agent, k, month))
            if cond is None:
                poisoned = True
            else:
                low = cond.lower()
                before, _, after = low.partition("(")
                facts += [f"weather in {k} this month ({month_name(month).lower()}): {low}", low]
                keys += re.findall(r"[0-9]+c", after)[:1] + [w for w in re.findall(r"[a-z]+", before)
                                                              if w not in FILLERS]
        if stool in tools and (agent, k) in static:
            p = static[(agent, k)]
            best = ", ".join(month_name(m) for m in p.best_months)
            avoid = ", ".join(month_name(m) for m in (p.avoid_months or []))
            facts += [f"best months to visit {k}: {best}".lower(),
                      f"avoid: {avoid}. {p.avoid_reason if p.avoid_reason is not None else 'none'}".lower(),
                      p.description.lower()]
            keys += [month_name(m).lower() for m in p.best_months]
    if poisoned:
        return None, None, [l.lower() for l in locs]
    return facts, keys, [l.lower() for l in locs]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_load_eval_cases_brute_force(spark, data_dir, scale):
    t = EvalTables(spark, f"{data_dir}/{scale}")
    versions, period, static = knowledge(t)
    cases = [r for r in t.cases.collect() if r.inputs is not None and r.expectations.expectation_spec is not None]
    latest = {}
    for c in cases:
        latest[c.dataset_table] = max(latest.get(c.dataset_table, c.loaded_at), c.loaded_at)
    cur = {}
    for c in cases:
        if c.loaded_at != latest[c.dataset_table]:
            continue
        ex = c.tags.example_id if c.tags is not None and c.tags.example_id is not None else f"row_{c.ordinal}"
        k = (c.dataset_table, ex)
        if k not in cur or (c.ordinal, c.case_id) < (cur[k].ordinal, cur[k].case_id):
            cur[k] = c
    want = {}
    for run in t.eval_run_log.collect():
        rows = sorted([(ex, c) for (d, ex), c in cur.items() if d == run.dataset_table], key=lambda x: x[1].ordinal)
        ords = sorted({c.ordinal for _, c in rows})
        keep = set(ords if run.row_limit is None else ords[:run.row_limit])
        for ex, c in rows:
            if c.ordinal not in keep:
                continue
            spec = c.expectations.expectation_spec
            f, kf, kw = facts_for(c.agent_name, spec, run.as_of.month, versions, period, static)
            msgs = c.inputs.messages or []
            users = [m for m in msgs if m.role == "user"]
            want[(run.run_id, ex)] = (
                run.agent_name, c.ordinal,
                (c.tags.category if c.tags is not None and c.tags.category is not None else spec.category),
                spec.tool_match_mode or "all", spec.expected_behavior or "answer",
                list(spec.locations or []), list(spec.expected_tools or []), f, kf, kw,
                msgs[-1].content if msgs else None, users[-1].content if users else "")
    got = {}
    for r in K.load_eval_cases(t).collect():
        got[(r.run_id, r.example_id)] = (r.agent_name, r.ordinal, r.category, r.tool_match_mode,
                                         r.expected_behavior, list(r.locations), list(r.expected_tools),
                                         None if r.expected_facts is None else list(r.expected_facts),
                                         None if r.expected_key_facts is None else list(r.expected_key_facts),
                                         list(r.expected_keywords), r.request, r.last_user_message)
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:2], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_materialize_at_date_and_missing_month(spark, data_dir):
    t = EvalTables(spark, f"{data_dir}/odd")
    out = K.materialize_expectations(t, dt.date(2026, 10, 1))
    assert out.count() == t.cases.count()
    assert out.select("case_id").distinct().count() == t.cases.count()


def test_case_files_round_trip(spark, data_dir, tmp_path):
    import glob
    import os

    from pyspark.sql import functions as F

    t = EvalTables(spark, f"{data_dir}/sf0.001")
    built = K.build_eval_dataset(t, dt.date(2026, 10, 1), "atlantis")
    path = str(tmp_path / "case_files")
    K.write_case_files(built, path)
    agents = [r.agent_name for r in built.select("agent_name").distinct().collect()]
    for a in agents:
        assert len(glob.glob(os.path.join(path, f"agent_name={a}", "*.json"))) == 1
    back = K.read_case_files(spark, path)
    assert back.count() == built.count()
    got = {(r.agent_name, r.tags.example_id): (r.ordinal, list(r.expectations.expected_facts or []))
           for r in back.collect()}
    want = {(r.agent_name, r.example_id): (r.ordinal, list(r.expected_facts or [])) for r in built.collect()}
    assert got == want
    # The built dataset follows the 3n + k + 3 layout per agent.
    sizes = {r.agent_name: r.n for r in t.agent_versions.groupBy("agent_name").agg(
        F.max_by(F.size("supported_locations"), "version").alias("n")).collect()}
    for r in built.groupBy("agent_name").count().collect():
        n = sizes[r.agent_name]
        assert r["count"] == 3 * n + min(2, n * (n - 1) // 2) + 3


def test_bad_case_file_fails(spark, tmp_path):
    p = tmp_path / "bad" / "part-0.json"
    p.parent.mkdir()
    p.write_text('{"ordinal": 1, "inputs": {"messages": []}}\n{"ordinal": \n')  # made-up, deliberately broken
    with pytest.raises(Exception):
        K.read_case_files(spark, str(p.parent)).collect()
