"""Main text of web pages, by the template that pages of a host share.

Each element has a token, its path of containers with their classes, and each
text block one, its text. The pages on which a token occurs, and how
often, are its occurrence vector; the table of tokens keeps a 64-bit digest of
it, so that vectors of any length add up before the shuffle. Elements of a host
with equal vectors form an equivalence class. A class is valid if its tokens
occur once a page on most pages, and two or more of them belong together. The
words of a text block occur together, so a block on most pages is a valid class
by itself. Valid classes nest by their paths into the host's template. Its slots
hold what differs between pages; the innermost element around nearly all text
outside menus, notices and the like finds the article. Its slot is the outermost
element around that one that adds no boilerplate, is an <article>, or is needed
to take in the page's heading.

The text of a page is what its slot holds, without elements that hold only text
of the template, and without those that HTML defines as other than the article
(navigation, asides, footers, forms). Classes, ids and roles tell boilerplate on
hosts with fewer than FEW pages and on pages without the slot; elsewhere only
beside the innermost element, where they help to find the slot. Neither they nor
forms and asides count for an element around most of the page's text.

Defined cases: null and empty pages have an empty text. Pages without a host
share one template. A page that holds only text of the template keeps it, as
copies of one page do. Unclosed elements end with their container; a cut-off tag
at the end of a page is markup. The time for a page grows with its length alone,
however broken or deep it is. Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.words import slices

#: Slots and template texts that every executor may hold.
BROADCAST_ROWS = 100_000
#: Share of a host's pages that have a template's tokens, and of the text that the article's slot holds.
COMMON, NEARLY_ALL = 0.6, 0.9
#: Pages from which a host's template tells boilerplate.
FEW = 5

#: Comments, declarations, elements whose content is no text, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    # quotes count only after an equals sign; nothing is tried twice, so broken pages take no longer
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that end no text block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Block elements that may stay open, and those without content.
_LOOSE = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot option hr input meta link base col source".split())
_BOILERPLATE = set("nav footer aside form head menu dialog button".split())
#: Those that never hold the article.
_NEVER = set("nav footer head menu header".split())
#: Why a block is boilerplate: not at all, by a class, id or role, or by its element.
KEPT, NAMED, ELEMENT = range(3)
#: Containers nested deeper than this count to the one at this depth, and boilerplate inside so many others to those.
DEEPEST, MOST_AROUND = 64, 8
#: Longer class names enter paths as a digest.
LONGEST_NAMES = 100
#: What may follow such a name for it to keep its meaning: `related-posts`, but not `related-work`.
_PARTS = "area|bar|block|box|bottom|buttons?|container|content|footer|form|group|header|inner|items?|left|links?|list|main|message|outer|posts?|right|section|top|widgets?|wrap|wrapper|[0-9]+"
#: Class names, ids and roles that mark boilerplate, alone or as the last part of a name.
_MARKS = re.compile(
    r"(?:^|\s)(?:(?:site|page|top|main|global)[_-])?header(?=$|\s)"
    r"|(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?:nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|ads?|advert\w*|banner|promo\w*|sponsor\w*"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|comments?|respond|related|pagination)"
    rf"(?:[_-](?:{_PARTS}))*(?=$|\s)",
    re.IGNORECASE,
)


def blocks(page: str) -> list[tuple[str, int, str, bool]]:
    """Text blocks of a page: path of containers, why it is boilerplate, text, whether it is a main heading.

    A container that opens gives a block without text.
    """
    # open containers: element, path, numbers of the boilerplate elements around
    path: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]
    found: list[tuple[str, tuple[int, ...], str, bool]] = []
    reasons: list[int] = []
    firm: set[int] = set()
    text: list[str] = []
    at, block, open_ = 0, "", Counter()

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((*path[-1][1:], joined, block == "h1"))

    for tag in _MARKUP.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        flush()
        block = "" if tag[2] else name
        if name in _LOOSE or tag[4].endswith("/"):
            continue
        if tag[2]:
            while open_[name]:
                ended = path.pop()[0]
                open_[ended] -= 1
                if ended == name:
                    break
            continue
        marks = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[4]))
        outer, around = path[-1][1:]
        top = name == "header" and not re.search(r"/(article|main)\b", outer)
        if len(around) < MOST_AROUND and (top or name in _BOILERPLATE or _MARKS.search(marks)):
            around = (*around, len(reasons))
            if name in _NEVER and (top or name != "header"):
                firm.add(len(reasons))
            reasons.append(ELEMENT if top or name in _BOILERPLATE else NAMED)
        if len(marks) > LONGEST_NAMES:
            marks = hashlib.blake2b(marks.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()
        open_[name] += 1
        inner = f"{outer}/{name}{'.' + marks if marks else ''}" if len(path) <= DEEPEST else outer
        path.append((name, inner, around))
        found.append((*path[-1][1:], "", False))
    text.append(page[at:])
    flush()
    _spare_articles(found, reasons, firm)
    return [(where, max((reasons[n] for n in around), default=KEPT), words, heading) for where, around, words, heading in found]


def _spare_articles(found: list[tuple[str, tuple[int, ...], str, bool]], reasons: list[int], firm: set[int]) -> None:
    """Clear the reasons of elements that hold most of a page's text and leave hardly any other outside."""
    sizes = [0] * len(reasons)
    total = 0
    for _, around, words, _ in found:
        total += len(words)
        for n in around:
            sizes[n] += len(words)
    # outer elements open first
    for n, size in enumerate(sizes):
        if 2 * size > total and n not in firm:
            outside = sum(len(words) for _, around, words, _ in found if n not in around and not any(reasons[k] for k in around))
            if outside <= (1 - NEARLY_ALL) * (outside + size):
                reasons[n] = KEPT


def _text_token(text: str) -> int:
    digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) or 1


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper: for each host and token of a slice, pages, a digest of the occurrence vector, text and boilerplate inside, and pages with a heading inside."""
    for batch in batches:
        for part in slices(batch, "html"):
            found: dict[tuple[str, str, int], list[int]] = {}
            for host, page, number in zip(*(part[c].to_pylist() for c in ("host", "html", "page")), strict=True):
                times, chars, waste, headed, texts = Counter(), Counter(), Counter(), set(), set()
                for path, skipped, text, heading in blocks(page or ""):
                    if not text:
                        times[path] += not skipped
                        continue
                    if skipped != ELEMENT:
                        texts.add(_text_token(text))
                    while path:
                        (waste if skipped else chars)[path] += len(text)
                        if heading and not skipped:
                            headed.add(path)
                        path = path.rpartition("/")[0]
                    # the page itself, which an element may or may not hold as a whole
                    (waste if skipped else chars)[""] += len(text)
                if times or texts:
                    times[""] = 1
                for token in texts:
                    found.setdefault((host, "", token), [0] * 6)[0] += 1
                for path, n in times.items():
                    if not n:
                        continue
                    row = found.setdefault((host, path, 0), [0] * 6)
                    row[0] += 1
                    row[1] ^= hash((number, n)) & ((1 << 63) - 1)
                    row[2] = max(row[2], n)
                    row[3] += chars[path]
                    row[4] += waste[path]
                    row[5] += path in headed
            columns = np.array(list(found.values()), dtype=np.int64).reshape(-1, 6).T
            keys = [pa.array([k[i] for k in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], ["host", "path", "text", "pages", "vector", "most", "chars", "waste", "headed"])


def templates(pages: DataFrame) -> DataFrame:
    """For each host: slot and inner, paths of the article's slot and its innermost element if it has them, and texts, the tokens of its template's text blocks.

    texts is null for hosts with fewer than FEW pages. pages: host string, page
    long (a number that tells pages apart), html string.
    """
    schema = "host string, path string, text long, pages long, vector long, most long, chars long, waste long, headed long"
    sums = [F.sum(c).alias(c) for c in ("pages", "chars", "waste", "headed")]
    found = pages.mapInArrow(_tokens, schema).groupBy("host", "path", "text").agg(*sums, F.bit_xor("vector").alias("vector"), F.max("most").alias("most"))
    # a text block on one page belongs to no template
    found = found.where("text = 0 OR pages > 1").checkpoint()
    tokens = found.where("text = 0").drop("text")
    hosts = tokens.groupBy("host").agg(F.max("pages").alias("all"), F.max("chars").alias("text"))
    common = found.where("text != 0").join(hosts.select("host", "all"), "host").where(F.col("pages") >= COMMON * F.col("all"))
    texts = common.groupBy("host").agg(F.collect_list("text").alias("texts"))
    known = hosts.where(F.col("all") >= FEW).join(texts, "host", "left").select("host", F.coalesce("texts", F.array().cast("array<long>")).alias("texts"))
    return _article_slots(tokens.where("path != ''"), hosts).join(known, "host", "full")


def _article_slots(tokens: DataFrame, hosts: DataFrame) -> DataFrame:
    """The paths of the article's slot and its innermost element for each host that has them."""
    classes = tokens.where("most = 1").groupBy("host", "vector").agg(F.count("*").alias("size"), F.max("pages").alias("pages"))
    valid = classes.join(hosts, "host").where((F.col("size") > 1) & (F.col("pages") >= COMMON * F.col("all")))
    template = tokens.where("most = 1").join(valid.select("host", "vector", "text"), ["host", "vector"])
    depth = F.struct(F.size(F.split("path", "/")), F.col("path"))
    around = template.where(F.col("chars") >= NEARLY_ALL * F.col("text"))
    inner = around.groupBy("host").agg(F.max_by(F.struct("path", "waste"), depth).alias("inner"))
    outer = template.join(inner, "host").where(F.startswith(F.concat("inner.path", F.lit("/")), F.concat("path", F.lit("/"))))
    whole = (F.col("waste") == F.col("inner.waste")) | F.col("path").rlike(r"/article(\.[^/]*)?$")
    ends = outer.groupBy("host").agg(
        F.first("inner.path").alias("inner"),
        F.min_by("path", F.when(whole, depth)).alias("whole"), F.max_by("path", F.when(F.col("headed") >= COMMON * F.col("pages"), depth)).alias("headed")
    )
    # both lie around the same element, so the shorter path is the outer one
    return ends.select("host", F.when(F.length("headed") < F.length("whole"), F.col("headed")).otherwise(F.col("whole")).alias("slot"), "inner")


def main_text(page: str | None, slot: str | None, inner: str | None, texts: frozenset[int] | None) -> str:
    """Text blocks of a page inside the slot, joined by line feeds; for the other arguments see templates."""
    found = [(path, why, text) for path, why, text, _ in blocks(page or "") if text and why != ELEMENT]
    within = lambda path, outer: f"{path}/".startswith(f"{outer}/")
    inside = [x for x in found if within(x[0], slot)] if slot else []
    if inside and texts is not None:
        inside = [x for x in inside if x[1] == KEPT or within(x[0], inner)]
    else:
        inside = [x for x in inside or found if x[1] == KEPT]
    varied = {path for path, _, text in inside if _text_token(text) not in texts} if texts else set()
    return "\n".join(text for path, _, text in inside if path in varied or not varied)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            rows = zip(*(part[c].to_pylist() for c in ("html", "slot", "inner", "texts")), strict=True)
            texts = [main_text(page, slot, inner, None if known is None else frozenset(known)) for page, slot, inner, known in rows]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of each page; pages: page_id long, url string, html string."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    known = templates(rows.select("host", F.xxhash64("page_id", "url").alias("page"), "html")).checkpoint()
    if (known.agg(F.sum(1 + F.coalesce(F.size("texts"), F.lit(0)))).first()[0] or 0) <= BROADCAST_ROWS:
        known = F.broadcast(known)
    found = rows.join(known, "host", "left").select("page_id", "url", "html", "slot", "inner", "texts")
    return found.mapInArrow(_texts, "page_id long, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The article of each page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
