"""URL filter: fixed host and path rules, and a character language model for the URLs that no rule decides.

Two smoothed variable-order Markov models learn how accepted and how rejected URLs
are spelled, from those that the rules decide: each character follows from the
longest part of the two before it that the class has seen, blended with shorter
ones (Witten-Bell). A URL's score is the mean over its characters of the difference
in log-likelihood. Where to cut is calibrated on a third of the decided URLs, which
the models don't learn from.

Characters fall into 40 symbols, so a model is a table of 40^3 figures whatever the
number of URLs. It enters the plan as one constant array, and scoring is a plain
expression: no join and no shuffle.

Defined cases: a null URL, or one without "://", has an empty host and path, fits
no rule, and is scored by its whole text; an empty text scores 0. If the rules
accept or reject nothing, there is nothing to tell apart, and URLs without a rule
are allowed. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each rule, a host with its subdomains and a beginning of the path, decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Letters, one symbol for all digits, and punctuation; place 0 is any other character, the last one the beginning.
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%:~"
SIZE = len(_SYMBOLS) + 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Scores are counted in steps of this size to calibrate the cut.
_STEP = 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no "://"."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of the rules that fits, else null; of equally long ones, that with the longer host."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + rest))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def with_symbols(urls: DataFrame, url_col: str) -> DataFrame:
    """Add _grams: for each character of the URL after "://", the number of it and the two before it."""
    text = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"^[^/?#]*?://", "")
    folded = F.translate(text, _UPPER + "123456789", _UPPER.lower() + "0" * 9)
    symbols = F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_SYMBOLS), c))
    begin = f"{SIZE - 1}, {SIZE - 1}"
    # the symbols beside those one and two places before; zip_with, since Spark would work them out again for each character
    one = f"zip_with(_symbols, concat(array({SIZE - 1}), _symbols), (x, b) -> x + {SIZE} * b)"
    two = f"zip_with({one}, concat(array({begin}), _symbols), (x, a) -> x + {SIZE**2} * a)"
    return urls.withColumn("_symbols", symbols).withColumn("_grams", F.expr(f"filter({two}, g -> g IS NOT NULL)")).drop("_symbols")


def log_likelihoods(counts: dict[int, int]) -> list[float]:
    """For each character and the two before it, the log-probability of the character, from counts of such triples."""
    shorter = [1 / SIZE] * SIZE
    for order in (1, 2, 3):
        seen, follow, kinds = Counter(), Counter(), Counter()
        for gram, n in counts.items():
            seen[gram % SIZE**order] += n
        for gram, n in seen.items():
            follow[gram // SIZE] += n
            kinds[gram // SIZE] += 1
        # a context that the class never showed leaves the shorter one's estimate as it is
        shorter = [
            (seen[g] + kinds[c] * shorter[g % len(shorter)]) / (follow[c] + kinds[c]) if follow[c := g // SIZE] else shorter[g % len(shorter)]
            for g in range(SIZE**order)
        ]
    return [math.log(p) for p in shorter]


@dataclass(frozen=True)
class UrlModel:
    """differences: log-likelihood as an accepted URL less that as a rejected one, by triple; cut: least score allowed."""

    differences: tuple[float, ...]
    cut: float

    def score(self) -> Column:
        """The length-normalised difference for a row of with_symbols."""
        if not self.differences:
            return F.lit(0.0)
        table = F.split(F.lit(",".join(f"{d:.4g}" for d in self.differences)), ",").cast("array<double>")
        total = F.aggregate("_grams", F.lit(0.0), lambda a, g: a + F.get(table, g))
        return total / F.greatest(F.size("_grams"), F.lit(1))


def best_cut(steps: Iterable[tuple[int, int, int]]) -> float:
    """The score that parts accepted from rejected URLs best, each class weighing the same; the middle of equally good ones.

    steps: (step, accepted, rejected), where step is the score in units of _STEP.
    """
    steps = sorted(steps)
    accepted, rejected = (max(sum(s[i] for s in steps), 1) for i in (1, 2))
    if not steps:
        return 0.0
    right = sum(s[1] for s in steps) / accepted
    cuts = [(right, steps[0][0])]
    for (_, a, r), after in zip(steps, [*[s[0] for s in steps[1:]], steps[-1][0] + 1]):
        right += r / rejected - a / accepted
        cuts.append((right, after))
    most = max(c[0] for c in cuts)
    at = next(i for i, c in enumerate(cuts) if c[0] > most - 1e-12)
    below = steps[at - 1][0] + 1 if at else cuts[at][1]
    return _STEP * (below + cuts[at][1]) / 2


def learn(decided: DataFrame, url_col: str, accepted: Column) -> UrlModel:
    """Learn from URLs that are accepted or not; a third of them, by a hash of the URL, calibrates the cut."""
    rows = with_symbols(decided.select(url_col, accepted.alias("_accepted")), url_col)
    calibrates = F.crc32(F.coalesce(F.col(url_col), F.lit(""))) % 3 == 0
    triples = rows.where(~calibrates).select("_accepted", F.explode("_grams").alias("gram"))
    counts: tuple[dict, dict] = ({}, {})
    for row in triples.groupBy("_accepted", "gram").count().collect():
        counts[row["_accepted"]][row["gram"]] = row["count"]
    if not all(counts):
        return UrlModel((), 0.0)
    rejected, liked = map(log_likelihoods, counts)
    model = UrlModel(tuple(a - b for a, b in zip(liked, rejected)), 0.0)
    step = F.floor(model.score() / _STEP).cast("int")
    kept = rows.where(calibrates).groupBy(step.alias("step")).agg(F.count_if("_accepted"), F.count_if(~F.col("_accepted")))
    return UrlModel(model.differences, best_cut(map(tuple, kept.collect())))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every URL: its host, path, the longest rule that fits, its score, and the verdict, allow or block.

    Without a fitting rule the model decides. rules: verdicts by host and path, such as `example.com/de/`.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(id_col, F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    model = learn(urls.where("rule IS NOT NULL"), "_url", allowed)
    scored = with_symbols(urls, "_url").withColumn("score", model.score())
    allow = F.coalesce(allowed, F.col("score") >= model.cut)
    return scored.select(id_col, "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score")


def url_verdicts(spark, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
