"""Column expressions that read agent response bodies.

A body is JSON text of varied shape, or plain text, or JSON cut off half way.
It is parsed once with ``try_parse_json`` into a VARIANT and then read with
``try_variant_get``; text that does not parse never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENDPOINT_REPORTED = "endpoint_reported"
ESTIMATED = "estimated_tiktoken"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def content_shape_sql(body: str = "body", v: str = "_v") -> tuple[str, str]:
    """SQL text of (content, shape) for a body and its parsed variant.

    * not a JSON object: the body text itself, shape 'text';
    * a non-empty ``messages`` list: the last element's ``content``
      ('' when the key is absent, NULL when it is JSON null), shape 'messages';
    * else a non-empty ``predictions`` list: its first element (an object's
      non-empty ``content``, else the object as JSON; a string as itself;
      other scalars as JSON), shape 'predictions';
    * else the whole body as compact JSON with sorted keys, shape 'other'.
    """
    obj = f"coalesce(startswith(to_json({v}), '{{'), false)"
    msgs = f"try_variant_get({v}, '$.messages', 'array<variant>')"
    preds = f"try_variant_get({v}, '$.predictions', 'array<variant>')"
    has_m = f"coalesce(size({msgs}) > 0, false)"
    has_p = f"coalesce(size({preds}) > 0, false)"
    mc = f"try_variant_get(element_at({msgs}, -1), '$.content', 'variant')"

    def scalar_text(x: str) -> str:
        return f"CASE WHEN startswith(to_json({x}), '\"') THEN try_variant_get({x}, '$', 'string') ELSE to_json({x}) END"

    msg_content = (f"CASE WHEN {mc} IS NULL THEN '' WHEN is_variant_null({mc}) THEN CAST(NULL AS STRING) "
                   f"ELSE {scalar_text(mc)} END")
    first = f"element_at({preds}, 1)"
    fc = f"try_variant_get({first}, '$.content', 'string')"
    pred_content = (f"CASE WHEN startswith(to_json({first}), '{{') THEN "
                    f"CASE WHEN coalesce({fc}, '') != '' THEN {fc} ELSE to_json({first}) END "
                    f"ELSE {scalar_text(first)} END")
    content = (f"CASE WHEN NOT {obj} THEN {body} WHEN {has_m} THEN {msg_content} "
               f"WHEN {has_p} THEN {pred_content} ELSE to_json({v}) END")
    shape = (f"CASE WHEN NOT {obj} THEN 'text' WHEN {has_m} THEN 'messages' "
             f"WHEN {has_p} THEN 'predictions' ELSE 'other' END")
    return content, shape


def content_and_shape(body: str = "body", v: str = "_v") -> tuple[Column, Column]:
    """(content, shape) Columns over the columns named ``body`` (raw text)
    and ``v`` (its parsed variant)."""
    c, sh = content_shape_sql(body, v)
    return F.expr(c), F.expr(sh)


def usage_object_sql(v: str = "_v") -> str:
    """``usage`` when it is a non-empty object, else a non-empty ``serving_output.usage``."""
    top = f"try_variant_get({v}, '$.usage', 'variant')"
    env = f"try_variant_get({v}, '$.serving_output.usage', 'variant')"

    def non_empty(u: str) -> str:
        return f"coalesce(startswith(to_json({u}), '{{') AND to_json({u}) != '{{}}', false)"

    return f"CASE WHEN {non_empty(top)} THEN {top} WHEN {non_empty(env)} THEN {env} END"


def usage_object(v: str = "_v") -> Column:
    """The usage object Column over the parsed-variant column named ``v``."""
    return F.expr(usage_object_sql(v))


def usage_counts_sql(u: str = "_u") -> tuple[str, str, str]:
    """(input, output, total) from a usage object.

    ``prompt_tokens``/``completion_tokens`` win whenever the key exists, even
    with a null value; a missing total is not derived.
    """
    def pick(primary: str, fallback: str) -> str:
        return (f"CASE WHEN try_variant_get({u}, '$.{primary}', 'variant') IS NOT NULL "
                f"THEN try_variant_get({u}, '$.{primary}', 'bigint') "
                f"ELSE try_variant_get({u}, '$.{fallback}', 'bigint') END")

    return (pick("prompt_tokens", "input_tokens"), pick("completion_tokens", "output_tokens"),
            f"try_variant_get({u}, '$.total_tokens', 'bigint')")


def usage_counts(u: str = "_u") -> tuple[Column, Column, Column]:
    """(input, output, total) Columns over the usage-object column named ``u``."""
    return tuple(F.expr(x) for x in usage_counts_sql(u))


def estimate_tokens(text: Column) -> Column:
    """Character-rule token estimate: 0 for empty text, else max(1, chars // 4)."""
    n = F.length(text)
    return F.when(text.isNull(), None).when(n == 0, F.lit(0).cast("bigint")).otherwise(
        F.greatest(F.lit(1), F.floor(n / 4)).cast("bigint")
    )


def join_message_contents(messages: Column) -> Column:
    """Message contents in order joined by a newline; NULL contents count as empty."""
    return F.array_join(
        F.transform(F.coalesce(messages, F.array()), lambda m: F.coalesce(m["content"], F.lit(""))),
        "\n",
    )


def retryable(status: Column, body: Column) -> Column:
    """True for 429/502/503/504, or 400 whose body carries a rate-limit marker."""
    rate_limited_400 = (status == 400) & (
        body.contains("REQUEST_LIMIT_EXCEEDED") | body.contains("Error code: 429")
    )
    return F.coalesce(status.isin(429, 502, 503, 504) | rate_limited_400, F.lit(False))


def rate_limited(status: Column, body: Column) -> Column:
    """True for 429, or 400 whose body carries a rate-limit marker."""
    return F.coalesce(
        (status == 429)
        | ((status == 400) & (body.contains("REQUEST_LIMIT_EXCEEDED") | body.contains("Error code: 429"))),
        F.lit(False),
    )
