"""Own time of spans against a count of single microseconds."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.compare import normalize
from verdictflow.operators.spans import trace_time_breakdown

START = dt.datetime(2026, 4, 1)
SPANS = "span_id long, trace_id string, parent_span_id long, name string, span_type string, start_time timestamp, end_time timestamp"


def test_breakdown(spark):
    draw = random.Random(5)
    spans = []
    for i in range(400):
        trace = draw.randrange(60)
        a, b = draw.randrange(60), draw.randrange(60)
        parent = draw.choice([None, i, *[s[0] for s in spans if s[1] == trace]])
        spans.append((i, trace, parent, draw.choice("xy"), draw.choice(["TOOL", "AGENT"]), a, b if draw.random() < 0.2 else max(a, b)))
    traces = [(t, "a" if t % 3 else "b") for t in range(55)] + [(1, "a")] * 3
    agent, want = dict(traces), defaultdict(lambda: [0, 0, 0])
    for i, trace, _, name, kind, a, b in spans:
        if trace in agent:
            inside = set(range(a, b))
            rest = inside - {m for c in spans if c[1] == trace and c[2] == i and c[0] != i for m in range(c[5], c[6])}
            for k, n in enumerate((1, len(inside), len(rest))):
                want[agent[trace], kind, name][k] += n
    sums = defaultdict(int)
    for (who, *_), v in want.items():
        sums[who] += v[2]
    rows = [(i, str(t), p, n, k, START + dt.timedelta(microseconds=a), START + dt.timedelta(microseconds=b)) for i, t, p, n, k, a, b in spans]
    got = trace_time_breakdown(spark.createDataFrame([(str(t), a) for t, a in traces], "trace_id string, agent_name string"),
                               spark.createDataFrame(rows, SPANS))
    assert normalize(got.collect()) == normalize([(*k, v[0], v[1] / 1000, v[2] / 1000, v[2] / sums[k[0]]) for k, v in want.items()])
