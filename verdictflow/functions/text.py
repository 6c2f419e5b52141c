"""Column expressions for text: month names, keys, title case, redaction.

Everything here returns a ``Column`` built from Spark's native functions, so it
runs inside whole-stage code generation (higher-order functions excepted) and
never needs a Python worker.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; a month number m maps to MONTH_NAMES[m - 1].
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Lower-case month names in calendar order, used by the range scanner.
MONTHS_LOWER = [m.lower() for m in MONTH_NAMES]

# Words dropped from period key facts because they carry no condition.
FILLER_WORDS = ["and", "with", "occasional", "very", "extremely"]

# Secret shapes, applied in this order; each match becomes REDACTED.
# (?U) makes \b and \s Unicode-aware, as in Python's re module.
SECRET_PATTERNS = [
    r"(?iU)\bdapi[0-9a-f]{32}\b",
    r"(?U)\bAKIA[0-9A-Z]{16}\b",
    r"(?U)\bsk-[A-Za-z0-9]{20,}\b",
    r"(?U)\bghp_[A-Za-z0-9]{36}\b",
    r"(?iU)\bBearer\s+[A-Za-z0-9\-_.=]{20,}\b",
    r"(?iU)\b(?:api[_-]?key|secret|password|token)\s*[:=]\s*['\"]?[A-Za-z0-9\-_.=]{8,}['\"]?",
]
# What secrets of each shape hold, in lower case. Looking for these is far quicker than replacements that find nothing.
SECRET_STARTS = ["dapi", "akia", "sk-", "ghp_", "bearer", "api", "secret", "password", "token"]
# Letters that the shapes take for s and i, though lower case leaves them as they are.
FOLDED_LETTERS = ["\u017f", "\u0131"]
REDACTED = "[REDACTED]"
MAX_PERSISTED_LENGTH = 4000
TRUNCATION_SUFFIX = "... [truncated]"


def _month_array(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def month_name(month: Column) -> Column:
    """English name of a month number 1-12, NULL outside that range."""
    return F.try_element_at(_month_array(MONTH_NAMES), month.cast("int"))


def month_names_joined(months: Column, sep: str = ", ") -> Column:
    """Month numbers in stored order, repeats kept, as names joined by ``sep``.

    A NULL list gives the empty string.
    """
    return F.array_join(
        F.transform(F.coalesce(months, F.array().cast("array<int>")), month_name), sep
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def entity_key(text: Column) -> Column:
    """Lookup key of an entity name: stripped and lower-cased."""
    return F.lower(strip(text))


def title_case(text: Column) -> Column:
    """Title case like Python's str.title().

    A cased letter that follows a non-letter (or starts the text) is
    upper-cased, every other letter lower-cased, so 'port-pelra bay' becomes
    'Port-Pelra Bay' (Spark's initcap would give 'Port-pelra Bay').
    """
    chars = F.filter(F.split(text, "(?!^)", -1), lambda c: c != "")

    def is_letter(c: Column) -> Column:
        return F.upper(c) != F.lower(c)

    def one(c: Column, i: Column) -> Column:
        prev = F.element_at(chars, F.greatest(i, F.lit(1)))
        return (
            F.when(i == 0, F.upper(c))
            .when(~is_letter(prev), F.upper(c))
            .otherwise(F.lower(c))
        )

    return F.when(text.isNull(), None).otherwise(F.array_join(F.transform(chars, one), ""))


def redact_secrets(text: Column) -> Column:
    """Replace the six secret shapes in order, then truncate long text.

    NULL stays NULL. Order matters: 'token=sk-...' loses its key to shape 3
    before shape 6 can see it.
    """
    out = text
    for pattern in SECRET_PATTERNS:
        out = F.regexp_replace(out, pattern, REDACTED)
    suspect = reduce(or_, [F.lower(text).contains(part) for part in [*SECRET_STARTS, *FOLDED_LETTERS]])
    return truncate_text(F.when(suspect, out).otherwise(text))


def truncate_text(text: Column, limit: int = MAX_PERSISTED_LENGTH) -> Column:
    return F.when(
        F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit(TRUNCATION_SUFFIX))
    ).otherwise(text)
