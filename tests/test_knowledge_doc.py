"""The nested knowledge document flattens to the knowledge tables' shape."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from verdictflow.operators.knowledge import period_key_facts, static_facts
from verdictflow.plans.evaluate import resolved_endpoint_url
from verdictflow.sources.knowledge_doc import read_knowledge_document

# A small made-up knowledge document for the test.
DOC = {
    "weather_data": {"paris": {str(m): f"Mild and rainy (avg {m}C/{m + 40}F)" for m in range(1, 13)},
                     "new york": {"1": "Very windy"}},
    "vacation_data": {"paris": {"best_months": [4, 5, 6], "description": "Spring in Paris.",
                                "avoid_months": [8], "avoid_reason": "Crowds."},
                      "dubai": {"best_months": [11, 12, 1], "description": "Warm winter.",
                                "avoid_months": None, "avoid_reason": None}},
}


def test_read_document(spark):
    path = os.path.join(tempfile.mkdtemp(), "k.json")
    with open(path, "w") as f:
        json.dump(DOC, f)
    months, profiles = read_knowledge_document(spark, path, "demo")
    assert months.count() == 13
    kf = {(r.entity, r.month): r.key_facts for r in period_key_facts(months).collect()}
    assert kf[("paris", 3)] == ["3c", "mild", "rainy"] and kf[("new york", 1)] == ["windy"]
    sf = {r.entity: r for r in static_facts(profiles).collect()}
    assert sf["dubai"].best_fact == "best months to visit dubai: november, december, january"
    assert sf["dubai"].avoid_fact == "avoid: . none"
    assert [r.entity for r in profiles.collect()] == ["paris", "dubai"]


def test_resolved_endpoint_url(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "https://x/y")], "endpoint_name string, endpoint_url string")
    got = [r[0] for r in df.select(resolved_endpoint_url("https://ws.example.net/agents/{endpoint_name}/call")).collect()]
    assert got == ["https://ws.example.net/agents/a/call",
                   "https://ws.example.net/agents/b/call", "https://x/y"]
