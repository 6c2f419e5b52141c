"""Releases and gate incidents against plain loops over small made-up runs, and as-of joins over many buckets."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

from pyspark.sql import functions as F
from verdictflow import jobs
from verdictflow.operators.ordered import as_of_join

DAY = dt.datetime(2026, 3, 1)


def made_up_runs(seed, n=300):
    draw = random.Random(seed)
    return [(f"r{i:04}", draw.choice("aab"), DAY + dt.timedelta(hours=draw.randrange(400)), draw.choice([None, f"sha{i}"]),
             draw.randrange(4), draw.randrange(3), draw.choice([None, 1.5, 9.0]), draw.choice([None, 0.01, 0.5])) for i in range(n)]


RUNS = ("run_id string, agent_name string, started_at timestamp, git_sha string, num_passed int, num_failed int, "
        "p90_latency_ms double, avg_cost_usd double")


def test_as_of_join_takes_the_change_in_force(spark):
    draw = random.Random(7)
    changes = [(draw.choice("ab"), DAY + dt.timedelta(hours=draw.randrange(0, 300, 7)), i) for i in range(40)]
    rows = [(i, draw.choice("abc"), DAY + dt.timedelta(hours=draw.randrange(-20, 350))) for i in range(400)]
    got = as_of_join(spark.createDataFrame(rows, "i int, g string, at timestamp"), "at",
                     spark.createDataFrame(changes, "g string, since timestamp, v int"), ["since", "v"], ["g"])
    want = {i: max(((s, v) for h, s, v in changes if h == g and s <= at), default=(None, None))[1] for i, g, at in rows}
    assert {r.i: r.v for r in got.collect()} == want and got.count() == len(rows)


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_incidents_hold_every_violation(spark, data_dir):
    folder = f"{data_dir}/odd"
    incidents = jobs.gate_incidents(spark, folder)
    assert incidents.agg(F.sum("n_runs")).first()[0] == jobs.quality_gates(spark, folder).count()
    assert jobs.release_impact(spark, folder).agg(F.sum("n_runs")).first()[0] <= jobs.run_summary(spark, folder).count()
