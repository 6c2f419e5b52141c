"""Column helpers: redaction, truncation, title case, number text, key facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verdictflow.functions import sqltext as Q
from verdictflow.functions.numbers import parse_number
from verdictflow.functions.text import SECRET_PATTERNS, redact_secrets
from verdictflow.operators.knowledge import period_key_facts_sql


def one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col.alias("y")).collect()]


# Secret-shaped inputs are assembled at run time and are made up for the test.
SECRETS = ["DAPI" + "0" * 32, "AKIA" + "A" * 16, "sk-" + "a" * 20, "ghp_" + "a" * 36, "bearer " + "a" * 20]


def test_redacts_each_shape(spark):
    assert one(spark, redact_secrets(F.col("x")), SECRETS) == ["[REDACTED]"] * 5


def test_redaction_order_and_misses(spark):
    vals = ["password: '" + "a" * 8 + "' ok", "token=sk-" + "a" * 20, "akia" + "a" * 16, "sk-" + "a" * 19,
            "password=short", "access_token=" + "a" * 8, '{"password": "' + "a" * 8 + '"}', None]
    out = one(spark, redact_secrets(F.col("x")), vals)
    assert out[0] == "[REDACTED] ok"
    assert out[1] == "token=[REDACTED]"
    assert out[2:7] == vals[2:7]
    assert out[7] is None


def test_redaction_finds_letters_that_fold_to_ascii(spark):
    # a long s, the Kelvin sign, a dotless and a dotted i; made up for the test
    vals = [start + "=" + "a" * 8 for start in ("\u017fecret", "to\u212aen", "ap\u0131_key", "AP\u0130-\u212aEY", "PA\u017fSWORD")]
    vals += ["dap\u0130" + "0" * 32, "ap\u0131tal"]
    # each shape by itself, without a search beforehand
    each = F.col("x")
    for shape in SECRET_PATTERNS:
        each = F.regexp_replace(each, shape, "[REDACTED]")
    assert one(spark, redact_secrets(F.col("x")), vals) == one(spark, each, vals) == ["[REDACTED]"] * 6 + vals[6:]


def test_truncation(spark):
    out = one(spark, redact_secrets(F.col("x")), ["a" * 4000, "a" * 4001])
    assert out[0] == "a" * 4000
    assert len(out[1]) == 4015 and out[1].endswith("... [truncated]")


def test_title_case(spark):
    out = one(spark, F.expr(Q.title_case("x")), ["port-pelra bay", "søndra BAY", "o'neil", "1st x", "", None])
    assert out == ["Port-Pelra Bay", "Søndra Bay", "O'Neil", "1St X", "", None]


@pytest.mark.parametrize("value,text", [
    (0.000045, "0.000045"), (1200.0, "1200.0"), (1e7, "10000000.0"), (0.0021, "0.0021"), (1.0, "1.0"),
    (0.667, "0.667"), (None, None),
])
def test_render_double(spark, value, text):
    assert one(spark, F.expr(Q.render_double("x")), [value], "double") == [text]


def test_parse_number(spark):
    out = one(spark, parse_number(F.col("x")), ["1200", " 0.5 ", "4.5E-5", "yes", "true", None, "1.0", "abc1"])
    assert out == [1200.0, 0.5, 4.5e-5, None, None, None, 1.0, None]


@pytest.mark.parametrize("text,facts", [
    ("Mild and rainy (avg 16C/61F)", ["16c", "mild", "rainy"]),
    ("Cold with occasional sunshine (avg 8C/46F)", ["8c", "cold", "sunshine"]),
    ("Post-monsoon and cloudy (avg 29C/84F)", ["29c", "post", "monsoon", "cloudy"]),
    ("Very windy", ["windy"]),
    ("Cold with occasional snow (avg -3C/27F)", ["3c", "cold", "snow"]),
])
def test_period_key_facts(spark, text, facts):
    df = spark.createDataFrame([(text,)], "conditions string")
    assert df.select(F.expr(period_key_facts_sql())).first()[0] == facts
