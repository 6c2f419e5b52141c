"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. Each of a fixed number of
samples draws, from a hash of the word alone, two gamma variates and a uniform
one, and turns them with the word's weight into a value whose minimum over the
text is the sample. Two texts share a sample with the probability of their
generalised Jaccard similarity: the sum of smaller weights over the sum of
larger ones. So the share of equal samples estimates that similarity.

Everything is built-in Spark expressions and two aggregates over the same key;
when the input is already partitioned by a part of the key, nothing is
shuffled.

Defined cases: null texts and texts without words have the fingerprint of no
words, all zeros. It is wholly like itself and unlike any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Hex digits that a fingerprint keeps of each sample.
DIGITS = 4
_WORD_ENDS = r"[ \t\n\x0B\f\r]+"


def _sample(n: int) -> str:
    """Sample n of a word: ln c - r (t + 1 - b), where t is the floor of ln(weight) / r + b.

    r and c are gamma variates of shape 2, b is uniform; 21-bit pieces of two
    hashes of the word give the uniform draws.
    """
    a, b = f"xxhash64(_word, {2 * n})", f"xxhash64(_word, {2 * n + 1})"
    draw = lambda h, shift: f"(((shiftrightunsigned({h}, {shift}) & 2097151L) + 0.5D) * {2.0**-21!r}D)"
    r = f"(-ln({draw(a, 0)} * {draw(a, 21)}))"
    c = f"(-ln({draw(b, 0)} * {draw(b, 21)}))"
    u = draw(a, 42)
    return f"ln({c}) - {r} * (floor(_weight / {r} + {u}) + 1D - {u})"


def fingerprints(texts: DataFrame, key: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One fingerprint for each key, as hex digits.

    Rows with the same key count as one text.
    """
    words = texts.select(*key, F.explode_outer(F.split(text_col, _WORD_ENDS)).alias("_w"))
    word = F.when(F.col("_w") != "", F.xxhash64("_w"))
    counted = words.select(*key, word.alias("_word")).groupBy(*key, "_word").agg(F.count("_word").alias("_n"))
    weighted = counted.select(*key, "_word", F.ln(F.col("_n").cast("double")).alias("_weight"))
    # no word weighs ln(0), which is null and leaves every sample null
    least = [F.min(F.expr(_sample(n))).alias(f"_s{n}") for n in range(samples)]
    piece = lambda n: F.substring(F.lpad(F.hex(F.xxhash64(f"_s{n}")), 16, "0"), 1, DIGITS)
    digits = F.when(F.col("_s0").isNull(), F.lit("0" * DIGITS * samples)).otherwise(F.concat(*map(piece, range(samples))))
    return weighted.groupBy(*key).agg(*least).select(*key, digits.alias("fingerprint"))


def likeness(one: str, two: str, samples: int = SAMPLES) -> Column:
    """Share of samples, from 0 to 1, that two fingerprint columns have in common."""
    part = lambda c, n: F.substring(c, 1 + DIGITS * n, DIGITS)
    same = sum(((part(one, n) == part(two, n)).cast("int") for n in range(samples)), F.lit(0))
    return F.when(F.col(one) == F.col(two), 1.0).otherwise(same / samples)
