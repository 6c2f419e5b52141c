"""Quality rules: a decision list learned from labelled documents.

Measures of each text are Spark SQL expressions. Learning needs only counts:
labelled documents are counted by the cell of a fixed grid of measures into
which they fall, a table whose size the grid bounds. Sequential covering then
grows one rule at a time: a conjunction of thresholds that separates bad
documents from good ones on two thirds of the labels, pruned on the last
third. The finished list becomes one ordered CASE expression, which Spark
evaluates beside the measures.

Defined cases: null and empty texts have no words and measure 0 throughout.
Labels other than 0 and 1 are ignored; rows that repeat count as often as they
occur. With no labels, or none that are bad, the list is empty and rejects
nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, for regular expressions.
_SPACE = r"[ \\t\\n\\x0B\\f\\r]"

#: Labelled ids that every executor may hold.
BROADCAST_IDS = 1_000_000

#: What each rule may test: a ratio of the counts, and where it may cut.
MEASURES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", (0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6)),
    "duplicate_line_share": ("n_dup_lines / greatest(n_lines, 1)", (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_word_share": ("n_repeat_words / greatest(n_words, 1)", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", (0.05, 0.1, 0.2, 0.4, 0.6)),
    "mean_word_chars": ("word_chars / greatest(n_words, 1)", (3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 10.0)),
    "words": ("CAST(n_words AS double)", (50.0, 100.0, 200.0, 1_000.0)),
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: int

    def holds(self, cell: tuple[int, ...]) -> bool:
        return (cell[list(MEASURES).index(self.measure)] > self.cut) == self.above

    def sql(self) -> str:
        expression, cuts = MEASURES[self.measure]
        return f"{expression} {'>=' if self.above else '<'} {cuts[self.cut]}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that meets one is rejected by it."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """The number of the first rule that a row meets, from 1; 0 if none."""
        cases = [f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {n}" for n, rule in enumerate(self.rules, 1)]
        return f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"


_WORDS = f"filter(split(_text, '{_SPACE}+'), x -> x != '')"
#: Hashes of all runs of three words, each above the bits that hold its place; sorted, so equal runs are neighbours.
_RUNS = (
    "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (x, i) -> "
    "shiftleft(xxhash64(x, get(_words, i + 1), get(_words, i + 2)), _bits) | CAST(i AS bigint)))"
)
#: Places of the runs that occur again in the text, in order.
_REPEATED = (
    "sort_array(transform(filter(_runs, (x, i) -> "
    "shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_runs, i + 1), _bits) OR "
    "shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_runs, i - 1), _bits)), "
    "x -> x & (shiftleft(1L, _bits) - 1)))"
)
#: Words under those runs: each run adds the words up to the next one, three at most.
_COVERED = "aggregate(transform(_repeated, (x, i) -> least(3L, coalesce(get(_repeated, i + 1) - x, 3L))), 0L, (a, b) -> a + b)"

COUNTS = {
    "n_words": "CAST(size(_words) AS bigint)",
    "word_chars": "CAST(length(array_join(_words, '')) AS bigint)",
    "n_symbols": "CAST(length(regexp_replace(_text, '[^#*$%&|<>]+', '')) AS bigint)",
    "n_dup_lines": "CAST(size(_lines) - size(array_distinct(_lines)) AS bigint)",
    "n_repeat_words": _COVERED,
    "n_lines": "CAST(size(_lines) AS bigint)",
    "n_capitals": "CAST(length(regexp_replace(_text, '[^A-Z]+', '')) AS bigint)",
}


def text_counts(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """The kept columns and, for each text, the counts that rules build on.

    n_words: words; word_chars: characters in them; n_symbols: characters of
    #*$%&|<>; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in runs of three that occur again in the text;
    n_lines: lines with a word; n_capitals: letters A to Z.
    """
    out = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    own = out.columns[:-1]
    steps = {
        "_words": _WORDS,
        "_bits": "length(bin(size(_words)))",
        "_runs": _RUNS,
        "_repeated": _REPEATED,
        "_lines": r"filter(split(_text, '\n', -1), x -> x RLIKE '[^ \\t\\n\\x0B\\f\\r]')",
    }
    for name, expression in steps.items():
        out = out.withColumn(name, F.expr(expression))
    # a generator keeps later filters above it, where each count is worked out once
    counts = F.struct(*[F.expr(e).alias(n) for n, e in COUNTS.items()])
    return out.select(*own, F.inline(F.array(counts)))


def label_statistics(labelled: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Good and bad documents in each cell of the grid, apart for growing and pruning."""
    cells = [
        " + ".join(f"CAST({expression} >= {cut}D AS int)" for cut in cuts) for expression, cuts in MEASURES.values()
    ]
    return (
        labelled.where(F.col(label_col).isin(0, 1))
        .select(
            (F.crc32(F.col(id_col).cast("string")) % 3 == 0).alias("prunes"),
            F.array(*map(F.expr, cells)).alias("cell"),
            F.col(label_col).alias("good"),
        )
        .groupBy("prunes", "cell")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )


def learn_rules(statistics: Iterable, most_rules: int = 12, least_precision: float = 0.9) -> DecisionList:
    """Sequential covering over the cells of label_statistics.

    A rule stays if at least least_precision of the documents it meets, in
    growing and pruning labels alike, are bad.
    """
    cells = [(bool(r["prunes"]), tuple(r["cell"]), int(r["good"]), int(r["bad"])) for r in statistics]
    choices = [Condition(m, above, cut) for m, (_, cuts) in MEASURES.items() for cut in range(len(cuts)) for above in (True, False)]
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < most_rules:
        rule = _grow([c for c in cells if not c[0]], choices)
        rule = _prune([c for c in cells if c[0]] or cells, rule)
        met = [_met(part, rule) for part in (cells, [c for c in cells if c[0]])]
        if not rule or met[0][1] == 0 or any(bad < least_precision * (good + bad) for good, bad in met):
            break
        rules.append(rule)
        cells = [c for c in cells if not all(x.holds(c[1]) for x in rule)]
    return DecisionList(tuple(rules))


def _met(cells: list, rule: tuple[Condition, ...]) -> tuple[int, int]:
    met = [c for c in cells if all(x.holds(c[1]) for x in rule)]
    return sum(c[2] for c in met), sum(c[3] for c in met)


def _grow(cells: list, choices: list[Condition]) -> tuple[Condition, ...]:
    """Add the condition with the most information gained for the bad documents it keeps."""
    rule: tuple[Condition, ...] = ()
    good, bad = _met(cells, rule)
    while good and bad:
        before, gains = math.log2(bad / (good + bad)), {}
        for choice in choices:
            g, b = _met(cells, (choice,))
            gains[choice] = b * (math.log2(b / (g + b)) - before) if b else 0.0
        most = max(gains.values())
        if most <= 0:
            break
        # of cuts that separate the labels alike, the middle one leaves most room on either side
        best = [c for c, gain in gains.items() if gain == most]
        alike = [c for c in best if (c.measure, c.above) == (best[0].measure, best[0].above)]
        chosen = alike[len(alike) // 2]
        rule, cells = (*rule, chosen), [c for c in cells if chosen.holds(c[1])]
        good, bad = _met(cells, ())
    return rule


def _prune(cells: list, rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """Drop last conditions while the rule tells bad from good no worse on the pruning labels."""

    def worth(r: tuple[Condition, ...]) -> float:
        good, bad = _met(cells, r)
        return (bad - 2 * good) if good + bad else 0.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def judged(counts: DataFrame, rules: DecisionList) -> DataFrame:
    """Add base_failed, the fixed limits on length and repetition; rule, the learned rule met (0: none); kept."""
    out = counts.withColumns({"base_failed": F.expr(BASE_FAILED), "rule": F.expr(rules.sql())})
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def rules_for(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DecisionList:
    """Learn from the labels of documents whose text_counts are given."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_good"))
    labelled = counts.join(known, counts[id_col] == known["_id"])
    return learn_rules(label_statistics(labelled, "_id", "_good").collect())


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Counts and verdict of each document, by rules learned from the quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = text_counts(docs, "text", F.col("doc_id")).checkpoint()
    rules = rules_for(counts, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged(counts, rules)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that pass the limits and the rules learned from labels, unchanged."""
    labelled, ids = docs, labels.where("quality IN (0, 1)").select(F.col(id_col).alias("_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        # texts without a label need no measures here
        labelled = docs.join(F.broadcast(ids), docs[id_col] == ids["_id"], "left_semi")
    rules = rules_for(text_counts(labelled, text_col, F.col(id_col)), labels, id_col)
    rows = text_counts(docs, text_col, F.struct("*").alias("_row"))
    return judged(rows, rules).where("kept").select("_row.*")
