"""URL parts and rules against plain Python, the language model against its definition, and verdicts on unseen URLs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from verdictflow.llm.url_filter import RULES, SIZE, best_cut, judge_urls, log_likelihoods

SCHEMA = "page_id long, url string, host int"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule_of(host, path):
    fitting = [r for r in RULES if f".{host}".endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
    return max(fitting, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "x", "net/", "http://", "://", "http://net", "http://NET/", "http://a.Net/é?x", "http://anet/", "https://example.net/en/1",
            "https://www.example.net/en", "ftp://EXAMPLE.com/de/#a?b", "http://x.org/fr/?q=http://y.net/", "http://x.org?/fr/", "http://x.org#/fr/",
            "a?b://c.org/fr/x", "http://user:1@x.org:80/fr/\n/b", "http://x.org/fr/" + "a/" * 50_000, "http://İ.org/fr/"]
    rows = [(i, u, 5) for i, u in enumerate(urls + urls)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path = parts(rows[r.page_id][1])
        assert (r.host, r.path, r.rule) == (host, path, rule_of(host, path))
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_probabilities_add_up():
    draw = random.Random(1)
    counts = Counter(draw.randrange(SIZE) % 7 + SIZE * draw.randrange(5) + SIZE**2 * draw.randrange(5) for _ in range(500))
    logs = log_likelihoods(counts)
    for context in range(0, SIZE**2, 7):
        assert abs(sum(math.exp(x) for x in logs[context * SIZE : (context + 1) * SIZE]) - 1) < 1e-9
    gram = max(counts, key=counts.get)
    assert math.exp(logs[gram]) > 2 / SIZE


def test_learns_spelling_of_undecided_urls(spark):
    # made-up hosts: those of rejected URLs are spelled from other letters than those of accepted ones
    draw = random.Random(2)

    def name(letters):
        return "".join(draw.choice(letters) for _ in range(12))

    rows = [(i, f"http://{name('aeioulmn')}.org/fr/{i}", 0) for i in range(400)]
    rows += [(1_000 + i, f"http://{name('xzqkjw')}.net/fr/{i}", 0) for i in range(300)]
    rows += [(2_000 + i, f"http://{name('aeioulmn')}.com/fr/{i}", 0) for i in range(100)]
    rows += [(3_000 + i, f"http://{name('xzqkjw')}.com/fr/{i}", 0) for i in range(100)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.verdict == ("block" if i // 1_000 in (1, 3) else "allow") for i, r in found.items())
    assert found[2_000].rule is None


def test_nothing_to_learn(spark):
    rows = [(1, "http://a.com/", 0), (2, None, 0), (3, "http://a.net/", 0)]
    assert [r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()] == ["allow", "allow", "block"]
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_cut_lies_between_the_classes():
    assert best_cut([(-9, 0, 4), (-5, 0, 1), (5, 7, 0)]) == 0.01 * (-4 + 5) / 2
    assert best_cut([]) == 0.0
