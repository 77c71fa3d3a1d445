"""The main text of web pages, from the containers that the pages of a host agree on.

Pages of one host mostly share their layout. Each page scores its containers by the text in them
and votes for the path of its best one, written as tags and classes. Spark counts the votes by host,
and a second reading of the pages takes the text from the paths that won. A single odd page, with
long comments or a short article, then can't mislead its own extraction.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.url_filters import url_parts
from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: Share of a host's votes with which a path wins; so a host has five of them at most.
WINNING_SHARE = 0.2
#: A winning path is taken for a page if it scores at least this share of the page's own best path.
FAIR_SHARE = 0.25

#: How well tags serve as the container of an article. Other tags don't hold articles.
CONTAINERS = {"html": 0.7, "body": 0.8, "table": 0.8, "td": 0.9, "div": 1.0, "section": 1.0, "main": 1.2, "article": 1.3}
#: A container inside another is preferred if it holds nearly as much, down to some depth.
INNER_BONUS, BONUS_DEPTH = 1.05, 30
#: Elements that never belong to the article.
NO_ARTICLE = frozenset(
    "aside button datalist dialog footer head header iframe menu nav noscript object select svg template textarea".split()
)
#: The same for forms and for elements with one of these words in their class, id or role, unless
#: they hold most of the page's text: then they are a frame around the article, like "has-sidebar".
NO_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies discussion disqus footer gdpr header login menu nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget widgets".split()
)
#: Those of the words that also head parts of an article, which then is a section with that id.
TOPICS = frozenset("advertising consent cookies discussion navigation notice notices promotion related sharing social".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that always stay open to the article, whatever their class says.
FRAMES = frozenset(("html", "body", "main", "article"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of the same kind, or of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements open at once at most, as in browsers. Deeper ones count as part of the innermost.
DEEPEST = 512

# A quote opens a value only after an equals sign; elsewhere in a tag it is a stray character.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    tag: str
    path: str
    depth: int
    dropped: bool
    doubt: int = 0


@dataclass
class Doubt:
    """An element that only its name, or being a form, speaks against; ``parent`` is the doubt around
    it. ``plain`` and ``linked`` are the lengths of its text outside and inside links."""

    parent: int
    name: str
    topic: bool
    plain: int = 0
    linked: int = 0


@dataclass
class Page:
    """The text pieces of a page that may belong to its article, each with the containers it is in;
    block boundaries are pieces of a single space. ``scores`` has the text held by each path."""

    pieces: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    scores: dict[str, float] = field(default_factory=lambda: defaultdict(float))

    def best(self, among: Iterable[str] | None = None) -> str | None:
        """The path with the highest score, of those in ``among`` if one of them holds a fair part of
        the page's text. Otherwise the page has another layout, and its own best path counts."""

        def highest(paths: Iterable[str]) -> str | None:
            return max(paths, key=lambda p: (self.scores[p], p), default=None)

        own, won = highest(self.scores), highest(self.scores.keys() & set(among or ()))
        return own if won is None or self.scores[won] < FAIR_SHARE * self.scores[own] else won

    def text(self, path: str | None) -> str:
        """All text in the containers of a path, with single spaces between words and blocks."""
        return " ".join("".join([text for text, paths in self.pieces if path in paths]).split())


def read_page(html: str) -> Page:
    """Read a page however broken: missing end tags, stray ones, and tags cut off at its end."""
    page, at = Page(), 0
    stack = [Element("html", "html", 0, False)]
    containers: tuple[str, ...] = ("html",)
    doubts = [Doubt(0, "", False)]  # the first is the page itself
    read: list[tuple[int, str, tuple[str, ...], list[tuple[str, float]]]] = []
    deeper = Counter()  # elements that were too deep to be opened, by tag

    def add(text: str) -> None:
        if stack[-1].dropped or not text:
            return
        scores, doubt = [], stack[-1].doubt
        if length := len(text.strip()):
            linked = any(e.tag == "a" for e in stack)
            doubts[doubt].linked += length * linked
            doubts[doubt].plain += length * (not linked)
            for element in stack:
                if element.tag in CONTAINERS:
                    worth = CONTAINERS[element.tag] * INNER_BONUS ** min(element.depth, BONUS_DEPTH)
                    scores.append((element.path, -length if linked else length * worth))
        read.append((doubt, text, containers, scores))

    for markup in _MARKUP.finditer(html):
        add(unescape(html[at : markup.start()]))
        at = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if tag not in INLINE:
            add(" ")
        if markup["end"]:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    deeper.clear()
                    break
        elif tag not in EMPTY and tag != "html":
            _close_open(stack, tag)
            if len(stack) >= DEEPEST:
                deeper[tag] += 1
                continue
            stack.append(_opened(stack[-1], tag, markup["attributes"], doubts))
        containers = tuple(dict.fromkeys(e.path for e in stack if e.tag in CONTAINERS))
    add(unescape(html[at:]))
    dropped = _dropped(doubts)
    for doubt, text, paths, scores in read:
        if not dropped[doubt]:
            page.pieces.append((text, paths))
            for path, score in scores:
                page.scores[path] += score
    return page


def _dropped(doubts: list[Doubt]) -> list[bool]:
    """Which doubtful elements don't belong to the article.

    Inner ones are settled first and their text is taken off, so a frame is recognised by the article
    in it even if most of the page is comments. Dropped neighbours of the same name still count, so
    the last of many comments doesn't pass for the article."""
    left, gone = sum(d.plain for d in doubts), Counter()
    dropped = [False] * len(doubts)
    for i in range(len(doubts) - 1, 0, -1):
        doubt = doubts[i]
        if 2 * doubt.plain > left + gone[doubt.parent, doubt.name] or (doubt.topic and doubt.plain > doubt.linked):
            doubts[doubt.parent].plain += doubt.plain
            doubts[doubt.parent].linked += doubt.linked
        else:
            dropped[i] = True
            left -= doubt.plain
            gone[doubt.parent, doubt.name] += doubt.plain
    for i, doubt in enumerate(doubts):
        dropped[i] |= dropped[doubt.parent]
    return dropped


def _close_open(stack: list[Element], tag: str) -> None:
    """End the elements that can't contain the one that starts: a paragraph ends where the next
    block starts, a list item at the next item."""
    ended = {"p"} if tag not in INLINE else set()
    ended |= ENDS.get(tag, set())
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in ended:
            del stack[k:]
            return
        if stack[k].tag in CONTAINERS or stack[k].tag in ("ul", "ol", "dl"):
            return


def _opened(parent: Element, tag: str, attributes: str, doubts: list[Doubt]) -> Element:
    """An element below ``parent``, added to ``doubts`` if it may not belong to the article. Its path has the tag and the class without digits, so pages whose
    classes are numbered still agree."""
    named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(attributes)} if attributes else {}
    dropped, doubt = parent.dropped or tag in NO_ARTICLE, parent.doubt
    if not dropped and tag not in FRAMES and (named or tag == "form"):
        # Elementor calls every block a widget, also those of the article.
        words = {k: NO_ARTICLE_NAMES.intersection(re.findall(r"[a-z]+", v.replace("elementor-widget", ""))) for k, v in named.items()}
        by_id = words.pop("id", set())
        if tag in HEADINGS:  # their ids repeat their text
            by_id = set()
        others = set().union(*words.values())
        if by_id or others or tag == "form":
            topic = tag == "section" and not others and by_id <= TOPICS
            doubts.append(Doubt(doubt, min(by_id | others, default=tag).rstrip("s"), topic))
            doubt = len(doubts) - 1
    if tag not in CONTAINERS:
        return Element(tag, parent.path, parent.depth, dropped, doubt)
    classes = sorted(set(re.sub(r"\d+", "", named.get("class", "")).split()))
    return Element(tag, "/".join((parent.path, ".".join((tag, *classes)))), parent.depth + 1, dropped, doubt)


def main_texts(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The identifier, ``url`` and main ``text`` of every page, whole: no length is cut.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space. A page without markup is all text. Null and empty pages, and pages with
    nothing but menus, have an empty text. Pages without a host vote together. An
    empty table gives an empty result.
    """
    read = pages.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{url}`").cast("string").alias("url"),
        F.col(f"`{html}`").cast("string").alias("html"),
        url_parts(F.col(f"`{url}`").cast("string"))[0].alias("host"),
    )

    def votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [read_page(h).best() if h else None for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], ["host", "path"])

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, winners in zip(batch.column("html").to_pylist(), batch.column("winners").to_pylist()):
                page = read_page(content or "")
                found.append(page.text(page.best(winners)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, pa.string())], [id_column, "url", "text"])

    counted = read.select("host", "html").mapInArrow(votes, "host string, path string").where("path is not null").groupBy("host", "path").count()
    counted = stage(counted, new_run_dir(pages.sparkSession, "container-votes"))
    totals = counted.groupBy("host").agg(F.sum("count").alias("total"))
    winners = counted.join(totals, "host").where(F.col("count") >= WINNING_SHARE * F.col("total")).groupBy("host").agg(F.collect_list("path").alias("winners"))
    # Written first, so that Spark knows its size and needn't shuffle the pages to join a small table.
    winners = stage(winners, new_run_dir(pages.sparkSession, "winning-paths"))
    kind = dict(read.dtypes)["id"]
    return read.join(winners, "host", "left").mapInArrow(texts, f"`{id_column}` {kind}, url string, text string")
