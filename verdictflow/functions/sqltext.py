"""SQL-text builders for large column expressions.

Building a big expression call by call from Python costs one JVM round trip
per node. The scorers instead compose SQL text in Python and hand it to
Spark once with ``F.expr``, which parses it in a single call. The helpers
here return SQL snippets (strings) that compose by nesting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictflow.functions.text import MONTH_NAMES


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(name: str) -> str:
    return f"`{name}`"


def expr(sql: str) -> Column:
    return F.expr(sql)


MONTH_ARRAY = "array(" + ", ".join(q(m) for m in MONTH_NAMES) + ")"
MONTH_ARRAY_LOWER = "array(" + ", ".join(q(m.lower()) for m in MONTH_NAMES) + ")"
EMPTY_STRINGS = "CAST(array() AS ARRAY<STRING>)"
EMPTY_INTS = "CAST(array() AS ARRAY<INT>)"


def month_name(m: str) -> str:
    return f"try_element_at({MONTH_ARRAY}, CAST({m} AS INT))"


def month_names_joined(months: str, var: str = "mm") -> str:
    return f"array_join(transform(coalesce({months}, {EMPTY_INTS}), {var} -> {month_name(var)}), ', ')"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', '')"


def entity_key(x: str) -> str:
    return f"lower({strip(x)})"


def title_case(x: str) -> str:
    """Python-style title case: a cased letter after a non-letter (or at the
    start) is upper-cased, every other letter lower-cased. Each character is
    paired with its predecessor (the list shifted by one), so the lambda
    never re-splits the text."""
    chars = f"filter(split({x}, '(?!^)', -1), tc_c -> tc_c != '')"
    prev = f"concat(array(''), {chars})"
    body = ("CASE WHEN upper(tc_p) = lower(tc_p) THEN upper(tc_ch) ELSE lower(tc_ch) END")
    pairs = f"zip_with({chars}, slice({prev}, 1, size({chars})), (tc_ch, tc_p) -> {body})"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE array_join({pairs}, '') END"


def render_double(v: str) -> str:
    """Plain decimal text of a double (no exponent), whole values as 'n.0'.

    Spark's cast gives the shortest digits but uses exponent form below 1e-3
    and from 1e7; those go through a decimal to be written out in full.
    """
    s = f"CAST({v} AS STRING)"
    plain = (f"CASE WHEN instr({s}, 'E') = 0 THEN {s} "
             f"WHEN instr({s}, 'E-') > 0 THEN CAST(try_cast({s} AS DECIMAL(38,37)) AS STRING) "
             f"ELSE CAST(try_cast({s} AS DECIMAL(38,1)) AS STRING) END")
    trimmed = f"regexp_replace(regexp_replace({plain}, '(\\\\.[0-9]*?)0+$', '$1'), '\\\\.$', '.0')"
    fixed = f"CASE WHEN instr({trimmed}, '.') > 0 THEN {trimmed} ELSE concat({trimmed}, '.0') END"
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN 'NaN' ELSE coalesce({fixed}, {s}) END"


def render_integer(v: str) -> str:
    return f"CAST(CAST({v} AS BIGINT) AS STRING)"


def feedback(name: str, value: str = "NULL", error: str = "NULL", rationale: str = "NULL") -> str:
    """A feedback struct (scorer_name, value, error, rationale).

    Numbers travel as their text in ``value``; readers take the number back
    with ``parse_number``, which round-trips the rendered digits exactly.
    """
    return (f"named_struct('scorer_name', {q(name)}, 'value', CAST({value} AS STRING), "
            f"'error', CAST({error} AS STRING), 'rationale', CAST({rationale} AS STRING))")


PASS_LABELS = ["yes", "true", "correct", "1"]
FAIL_LABELS = ["no", "false", "incorrect", "0"]


def pass_fail(v: str) -> str:
    p = ", ".join(q(x) for x in PASS_LABELS)
    f = ", ".join(q(x) for x in FAIL_LABELS)
    return f"CASE WHEN lower({v}) IN ({p}) THEN 'pass' WHEN lower({v}) IN ({f}) THEN 'fail' END"
