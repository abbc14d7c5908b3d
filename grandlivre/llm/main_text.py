"""The main text of web pages, by what a site's pages have in common.

The pages of a host merge into one tree of styles: a node stands for all
containers with the same tags and classes on their way from the root. Where a
container's layout and text hardly differ between pages that themselves differ,
the branch is part of the site's frame and leaves every page. Elements that say
by their tag, role or class what they are, such as menus, adverts, forms and
comments, go on any host, so pages that stand alone are cleaned too. A class
name alone never removes the container of the page's article or of most of its text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready, written

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_DIGITS = re.compile("[0-9]+")
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f]")
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

RAW = frozenset("script style title textarea noscript iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("body div section ul ol dl table details figure center".split())
BLOCKS = CONTAINERS | frozenset("address article aside blockquote caption dd dt fieldset figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main nav p pre summary tr".split())
#: What a start tag ends when its end tag was left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

FRAME_TAGS = frozenset("head nav footer aside form button select menu dialog svg template object canvas".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo promoted related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)


#: Characters that a story must have, beyond four times those of the articles, if its container is named like a frame.
FRAMED_STORY = 200


@dataclass(slots=True)
class Element:
    tag: str
    path: int
    container: int
    frame: bool
    region: int = 0
    named: int = 0
    title: bool = False


@dataclass
class Named:
    """What a container holds that is named like a part of the frame; number 0 is the page itself."""

    parent: int = 0
    chars: int = 0
    articles: int = 0
    main: bool = False


@dataclass
class Block:
    """A block of text, the style of its container, the declared region around it and whether its container is named like a frame."""

    node: int
    region: int
    title: bool
    framed: bool
    text: str


@dataclass
class Page:
    """Text blocks of a page, the elements in each container, and its articles and main elements with what they lie in."""

    blocks: list[Block] = field(default_factory=list)
    layout: dict[int, list[str]] = field(default_factory=dict)
    regions: list[tuple[str, int]] = field(default_factory=lambda: [("page", 0)])


def number(value: bytes) -> int:
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=10_000)
def styled(path: int, label: str) -> int:
    """The number of a style: an element's label after all those around it."""
    return number(f"{path}/{label}".encode("utf-8", "replace"))


def is_frame(tag: str, attributes: dict[str, str], inside_main: bool) -> bool:
    """Whether an element's tag, role or style says that it isn't main text."""
    if tag in FRAME_TAGS or tag == "header" and not inside_main:
        return True
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return attributes.get("role", "").lower() in FRAME_ROLES or "display:none" in attributes.get("style", "").replace(" ", "").lower()


def has_frame_name(tag: str, attributes: dict[str, str], inside_main: bool) -> bool:
    if not attributes:
        return False
    names = {x.lower() for x in _NAME_PART.findall(attributes.get("class", "") + " " + attributes.get("id", ""))}
    return tag not in ("body", "html", "main", "article") and (not FRAME_NAMES.isdisjoint(names) or "header" in names and not inside_main) or tag == "article" and not names.isdisjoint({"comment", "reply"})


def read_page(html: str) -> Page:
    """Blocks of text outside frame elements, in page order.

    Takes time and memory in proportion to the page, however deep its elements nest and
    however broken they are. A tag that never ends is dropped with what follows it.
    """
    page = Page()
    stack = [Element("", 0, 0, False)]
    opened: dict[str, int] = defaultdict(int)
    named = [Named()]
    text: list[tuple[Element | None, str]] = []
    blocks: list[list[tuple[Element | None, str]]] = []
    layout: list[tuple[Element, int, str]] = []
    last = html.rfind(">") + 1
    unfinished = _TAG_START.search(html, last)
    html = html[: unfinished.start()] if unfinished else html

    def close() -> None:
        nonlocal text
        if text:
            blocks.append(text)
            text = []

    def leave(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop().tag] -= 1

    at = 0
    while at < len(html):
        m = _TAG.search(html, at) if at < last else None
        end = m.start() if m else len(html)
        top = stack[-1]
        if end > at and not top.frame:
            text.append((top, html[at:end]))
            named[top.named].chars += len(html[at:end].strip())
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        elif tag in ("br", "td", "th"):
            text.append((None, " "))
        if m[1]:
            if opened[tag] > 0:
                leave(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        if tag in VOID or m[3].endswith("/") and tag not in BLOCKS:
            continue
        ended = ENDS.get(tag, {"p"} if tag in BLOCKS else ())
        if any(opened[t] > 0 for t in ended):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ended:
                    leave(k)
                    break
                if stack[k].tag in CONTAINERS or stack[k].tag in ("article", "main"):
                    break
        top = stack[-1]
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(m[3])} if m[3].strip() else {}
        label = f"{tag}.{found.get('class', '')}#{_DIGITS.sub('', found.get('id', ''))}" if found else f"{tag}.#"
        declared = "article" if tag == "article" else "main" if tag == "main" or found.get("role") == "main" else ""
        frame = top.frame or is_frame(tag, found, top.region > 0 or declared != "")
        path = styled(top.path, label) if tag in BLOCKS or tag == "html" else top.path
        region, inside = top.region, top.named
        if not frame:
            if has_frame_name(tag, found, region > 0 or declared != ""):
                named.append(Named(inside))
                inside = len(named) - 1
            elif declared:
                named[inside].articles += declared == "article"
                named[inside].main |= declared == "main"
            if declared:
                page.regions.append((declared, region))
                region = len(page.regions) - 1
            if tag in BLOCKS:
                layout.append((top, inside, label))
        holds = tag in CONTAINERS or declared != ""
        stack.append(Element(tag, path, path if holds else top.container, frame, region, inside, top.title and not holds or tag == "h1"))
        opened[tag] += 1
    close()

    for x in reversed(named[1:]):
        around = named[x.parent]
        around.chars, around.articles, around.main = around.chars + x.chars, around.articles + x.articles, around.main or x.main
    every, gone = named[0], [False]
    # Several articles may be teasers, a single one is the page's own.
    for x in named[1:]:
        gone.append(gone[x.parent] or not (x.main or x.articles == every.articles == 1 or 2 * x.chars > every.chars))
    for top, inside, label in layout:
        if not gone[inside]:
            page.layout.setdefault(top.container, []).append(label)
    for parts in blocks:
        kept = [(owner, part) for owner, part in parts if owner is None or not gone[owner.named]]
        words = " ".join(unescape("".join(part for _, part in kept)).split())
        if words:
            owner = next(owner for owner, _ in kept if owner)
            page.blocks.append(Block(owner.container, owner.region, owner.title, owner.named > 0, words))
    return page


def story(page: Page, removed: set[int]) -> list[str]:
    """The texts that belong to the page's own article.

    What a region is worth is the length of its sentences, and which tag it has only
    decides where there are none. The main element counts if it holds at least half of
    the page. Articles in it are teasers if more is written outside them (in containers
    named like adverts and such: far more); otherwise the largest one is the page's own if
    it holds half of what all articles do. Its headline may stand above it.
    """
    blocks = [b for b in page.blocks if b.node not in removed]
    outer, scope = [0] * len(page.regions), 0  # for each region, the outermost article around it
    worth = [(0, 0)] * len(page.regions)
    for b in blocks:
        prose, chars = worth[b.region]
        worth[b.region] = (prose + len(b.text) * bool(_SENTENCE.search(b.text)), chars + len(b.text))
    for k in range(len(worth) - 1, 0, -1):
        around = page.regions[k][1]
        worth[around] = (worth[around][0] + worth[k][0], worth[around][1] + worth[k][1])
    mains = [k for k, (kind, _) in enumerate(page.regions) if kind == "main" and worth[k][1]]
    if mains:
        best = max(mains, key=lambda k: worth[k])
        scope = best if 2 * worth[best][0] >= worth[0][0] else 0
    within = [scope == 0] * len(page.regions)
    for k, (kind, around) in enumerate(page.regions[1:], 1):
        within[k] = within[around] or k == scope
        outer[k] = outer[around] or (k if kind == "article" and within[k] else 0)
    articles = [k for k in range(len(outer)) if outer[k] == k > 0 and worth[k][1]]
    if not articles:
        return [b.text for b in blocks if within[b.region]]
    outside = [b for b in blocks if within[b.region] and not outer[b.region] and _SENTENCE.search(b.text)]
    inside = sum(worth[k][0] for k in articles)
    if sum(len(b.text) for b in outside if not b.framed) > inside or sum(len(b.text) for b in outside) > 4 * inside + FRAMED_STORY:
        return [b.text for b in blocks if within[b.region] and not outer[b.region]]
    largest = max(articles, key=lambda k: worth[k])
    kept = {largest} if 2 * worth[largest][0] >= inside > 0 else set(articles)
    if scope:
        return [b.text for b in blocks if within[b.region] and outer[b.region] in {0, *kept}]
    chosen = [k for k, b in enumerate(blocks) if outer[b.region] in kept]
    if not any(blocks[k].title for k in chosen):
        chosen = [k for k in range(chosen[0]) if blocks[k].title and not outer[blocks[k].region]][-1:] + chosen
    return [blocks[k].text for k in chosen]


def style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and container style, hashes of its layout and text, and of the text of the whole page."""
    names = ["page", "host", "node", "layout", "content", "whole"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        for key, host, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = read_page(html or "")
            texts: dict[int, list[str]] = {}
            for b in page.blocks:
                texts.setdefault(b.node, []).append(b.text)
            whole = number("\n".join(b.text for b in page.blocks).encode("utf-8", "replace"))
            rows = [(key, host, node, number(" ".join(page.layout.get(node, ())).encode("utf-8", "replace")), number("\n".join(t).encode("utf-8", "replace")), whole) for node, t in texts.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def entropy(nodes: DataFrame, column: str) -> DataFrame:
    """Entropy of a column's values among a node's pages."""
    counts = nodes.groupBy("host", "node", column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    return counts.groupBy("host", "node").agg(total.alias("pages"), (F.log(total) - F.sum(F.col("n") * F.log("n")) / total).alias(column))


def site_frames(nodes: DataFrame, least_pages: int, importance: float) -> DataFrame:
    """Style nodes whose layout and content vary little, measured by how much their pages vary."""
    whole = entropy(nodes, "whole")
    for column in ("layout", "content"):
        whole = whole.join(entropy(nodes, column).drop("pages"), ["host", "node"])
    enough = (F.col("pages") >= least_pages) & (F.col("whole") >= F.log(F.lit(float(least_pages))) / 2)
    return whole.where(enough & (F.greatest("layout", "content") < importance * F.col("whole"))).select("host", "node")


def main_texts(pages: DataFrame, least_pages: int = 10, importance: float = 0.2) -> DataFrame:
    """Main text of each page: page_id, url, text, n_chars.

    Keeps the page's own article (see :func:`story`), else its main element, else the
    whole body, without frame elements and the host's low-importance branches. White
    space within a block is one space; two line feeds part blocks. Needs
    ``page_id``, ``url`` and ``html``; other columns are ignored. A null or
    empty page gives an empty text, pages without a url form one host, repeated
    rows come back as often as they occur, an empty table gives no rows. A
    branch is judged from ``least_pages`` pages on and goes below ``importance``.
    """
    ready(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.xxhash64("page_id", "url", "html").alias("page"), "page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    nodes = written(rows.select("page", "host", "html").mapInArrow(style_nodes, "page long, host string, node long, layout long, content long, whole long"), "styles")
    frames = written(site_frames(nodes, least_pages, importance), "frames")
    gone = written(nodes.join(frames, ["host", "node"]).groupBy("page").agg(F.collect_set("node").alias("gone")), "gone")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, removed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                texts.append("\n\n".join(story(read_page(html or ""), set(removed or ()))))
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(gone, "page", "left").select("page_id", "url", "html", "gone").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
