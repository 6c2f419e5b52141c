"""Number and time helpers that stay independent of session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A whole decimal or exponent number, white space around it allowed.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def render_double(value: Column) -> Column:
    """Render a double as plain decimal text without an exponent.

    Spark's own cast gives the shortest digits but switches to exponent form
    below 1e-3 and from 1e7 ('4.5E-5'); those cases are re-rendered through a
    decimal so the text reads '0.000045'. Whole values keep one decimal, as
    in '1.0', so that a ratio of 1.0 never reads like the integer verdict 1.
    """
    s = value.cast("string")
    small = s.try_cast("decimal(38,37)").cast("string")
    large = s.try_cast("decimal(38,1)").cast("string")
    plain = F.when(~s.contains("E"), s).when(s.contains("E-"), small).otherwise(large)
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    fixed = F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    return F.when(value.isNull(), None).when(F.isnan(value), F.lit("NaN")).otherwise(
        F.coalesce(fixed, s)
    )


def render_integer(value: Column) -> Column:
    return value.cast("bigint").cast("string")


def parse_number(text: Column) -> Column:
    """The number a text spells when the whole text is a decimal or exponent number."""
    core = F.regexp_extract(text, NUMBER_TEXT, 1)
    return F.when(text.rlike(NUMBER_TEXT), core.try_cast("double"))


#: A number in text as people write it: sign, digits with at most one point, exponent; its parts are groups.
_EXACT_NUMBER = r"^[ \t\n]*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[ \t\n]*\z"
_HAS_DIGITS = r"^[ \t\n]*[+-]?\.?[0-9]"


def integer_of_text(text: Column) -> Column:
    """The number that a text spells, rounded to the nearest integer, halves to the even one.

    Digits are read as digits, never through a double, so any BIGINT is exact and
    '0.50000000000000000001' rounds up. Other text, and numbers that BIGINT cannot
    hold, give NULL.
    """
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, _EXACT_NUMBER, i), F.lit(""))

    sign, whole, fraction, exponent = (part(i) for i in (1, 2, 3, 4))
    # An exponent beyond BIGINT moves the point out of sight in either direction.
    far = F.when(F.startswith(exponent, F.lit("-")), F.lit(-1_000_000_000)).otherwise(1_000_000_000)
    shift = F.when(exponent == "", F.lit(0)).otherwise(
        F.greatest(F.lit(-1_000_000_000), F.least(F.lit(1_000_000_000), F.coalesce(exponent.try_cast("bigint"), far))))
    digits = F.concat(whole, fraction)
    first = F.ltrim(digits, F.lit("0"))
    # Digits before the point, once leading zeros are gone.
    point = F.length(whole) + shift - (F.length(digits) - F.length(first))
    place = F.greatest(F.lit(0), F.least(point, F.lit(19))).cast("int")
    kept = F.rpad(F.substring(first, F.lit(1), place), place, F.lit("0"))
    value = F.when(place == 0, F.lit(0)).otherwise(kept.try_cast("decimal(20,0)")).cast("decimal(20,0)")
    rest = F.rtrim(F.substr(first, place + 1), F.lit("0"))
    up = (point >= 0) & ((rest > "5") | ((rest == "5") & (value % 2 == 1)))
    rounded = (value + F.when(up, F.lit(1)).otherwise(0)) * F.when(sign == "-", F.lit(-1)).otherwise(1)
    valid = text.rlike(_EXACT_NUMBER) & text.rlike(_HAS_DIGITS)
    return F.when(valid & (first == ""), F.lit(0).cast("bigint")).when(
        valid & (point <= 19), rounded.cast("decimal(21,0)").try_cast("bigint"))


def integer_of_double(value: Column) -> Column:
    """A double rounded to the nearest integer, halves to the even one; NULL for NaN and beyond BIGINT."""
    near = F.rint(value)
    return F.when((near >= -(2.0**63)) & (near < 2.0**63), near.try_cast("bigint"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
