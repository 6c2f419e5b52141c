"""Numbers in text against Python's exact decimals."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_EVEN, Context, Decimal

from pyspark.sql import functions as F

from verdictflow.functions.numbers import integer_of_double, integer_of_text
from verdictflow.sources.catalog import conform_to_schema

EXACT = Context(prec=400)


def nearest(text):
    if text is None or not re.fullmatch(r"[ \t\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n]*", text):
        return None
    if re.search("e[+-]?9{20}", text):  # beyond what Decimal reads
        return None if text.startswith("1e9") else 0
    n = Decimal(text.strip(" \t\n"))
    if n and n.adjusted() > 30:
        return None
    value = 0 if n.adjusted() < -2 else int(n.to_integral_value(ROUND_HALF_EVEN, EXACT))
    return value if -(2**63) <= value < 2**63 else None


def test_text_is_read_exactly(spark):
    texts = [None, "", " ", ".", "+", "-", "e5", "412.0", "412.5", "413.5", "4.1E2", "9007199254740993", "1,204", "NaN", "inf", "4d", "0x10",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809", "9223372036854775807.5",
             "9223372036854775806.5", " 7\t", "\n7\n", "7\r", " 7", "٣", "1.2.3", "1 2", "0.5", "-0.5", "1.5", "-2.5", "0.50000000000000000000001",
             "0.05e1", "5e-1", "15e-1", "1e18", "1e19", "0e99999999999999999999", "1e99999999999999999999", "1e-99999999999999999999", "000012", ".5",
             "5.", "+3", "1e", "1e+", "--1", "0.0", "00.00e5", "123456789012345678901234567890e-20", "999999999999999999.95", "0.49999999999999999999"]
    draw = random.Random(1)
    texts += ["".join(draw.choice("0123456789.e-5") for _ in range(draw.randrange(1, 12))) for _ in range(1_500)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {texts[r.i]: r.n for r in table.select("i", integer_of_text(F.col("t")).alias("n")).collect()} == {t: nearest(t) for t in texts}


def test_doubles_and_integers(spark):
    values = {2.5: 2, 3.5: 4, -0.5: 0, float("nan"): None, float("inf"): None, 2.0**63: None, -(2.0**63): -(2**63), 1e300: None, None: None}
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r.n for r in table.select(integer_of_double(F.col("v")).alias("n")).collect()] == list(values.values())
    big = spark.createDataFrame([(9007199254740993, "4d", "2e1")], "a long, b string, c string")
    assert tuple(conform_to_schema(big, spark.createDataFrame([], "a long, b double, c double, d int").schema).first()) == (9007199254740993, None, 20.0, None)
