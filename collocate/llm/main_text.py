"""Main text of web pages through the style tree of their site.

Pages of one host share templates.  Merging their element trees by path (tag and
class names from the body down) gives the site's style tree: for every path, on
how many pages it occurs and how varied its content is.  A node that occurs on
many pages with nearly the same content each time has low entropy, and so low
importance: it belongs to the template.  Such branches are cut from each page,
next to branches whose own tag or class names say that they are navigation,
adverts, forms, notices or reader comments.

Where a page has a main element (``article`` or ``main``), text outside it is
template text too.  Inside, importance decides on branches that have a class
name.  Plain paragraphs stay however often they repeat, as an author may say the
same on many pages.

Names describe layouts as well: ``has-sidebar`` is no sidebar.  So names on the
page's root or on ``main`` say nothing, and names of such a form do not count
against an article inside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is markup or code, never text to read.
RAW = frozenset("script style noscript template iframe object svg canvas math textarea title".split())
#: Elements that hold no part of an article.
OUTSIDE = frozenset("nav header footer aside form button select dialog menu head".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split()) | (VOID - {"hr"})
#: Elements that a new block of the listed kind closes when left open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Names that may tell how a layout looks rather than what an element holds.
_LAYOUT = re.compile(r"(?<!\S)(?:(?:has|is|no|with|without|left|right|sticky|fixed)[_-]\S+|"
                     r"\S+?[_-](?:open|opened|closed|enabled|disabled|active|on|off|left|right|visible))(?!\S)", re.I)
#: How surely a branch is boilerplate: by a layout's name, by another name, by its tag or as hidden.
_LOOKS, _NAMED, _SURE = 1, 2, 3
#: Elements nested deeper than this add no level, as in browsers.
DEEPEST = 500
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|nav|"
    r"navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommended|related|respond|share|sharing|sidebar|"
    r"side-bar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"
                    # a tag that is never closed ends where the next one starts
                    r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|(?=<)|$)", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass
class Block:
    """A block of text: its path, whether it lies in a main element, and whether
    a tag or class name above it marks boilerplate.  ``wrapped`` blocks are marked
    only by names on or around their main element.  ``branch`` is true where a
    node's importance may decide."""

    path: str
    main: bool
    marked: bool
    text: str
    wrapped: bool = False
    branch: bool = True


@dataclass
class _Node:
    tag: str
    path: str
    main: bool
    mark: int
    inner: int = 0
    branch: bool = True


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, with character references decoded and
    white space inside each turned into single spaces.

    Unclosed and stray tags are accepted, as browsers accept them.
    """
    stack, text, at, too_deep = [_Node("", "", False, 0)], [], 0, Counter()

    def finish() -> Iterator[Block]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            node = next(n for n in reversed(stack) if n.tag not in INLINE)
            last = stack[-1]
            yield Block(node.path, node.main, last.mark > 0, joined, last.main and last.mark == _NAMED and not last.inner, node.branch)

    while (found := _TOKEN.search(page, at)) is not None:
        text.append(page[at:found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from finish()
        elif tag == "br":
            text.append(" ")
        if closing:
            if too_deep[tag]:
                too_deep[tag] -= 1
                continue
            if tag == "p" and not any(n.tag == "p" for n in stack):
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and not (tag in INLINE and any(n.tag not in INLINE for n in stack[depth:])):
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            # a block ends an open paragraph and the inline elements in it
            open_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            if stack[open_p].tag == "p" or stack[open_p].tag in CLOSES.get(tag, ()):
                del stack[open_p:]
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(found[3])} if found[3] else {}
        label = " ".join(names.values())
        above = stack[-1]
        root = tag in ("html", "body")
        whole = tag == "main" or names.get("role") == "main"
        main = above.main or whole or tag == "article"
        own = 0
        if label and not root and not whole and BOILERPLATE.search(label):
            own = _NAMED if BOILERPLATE.search(_LAYOUT.sub("", label)) else _LOOKS
        if tag == "form" and not above.main:
            # some sites put the whole page into one form
            own = _NAMED
        elif tag in OUTSIDE and not (tag == "header" and above.main) or not root and found[3] and _HIDDEN.search(found[3]):
            own = _SURE
        mark = max(above.mark, own)
        if whole and not above.main and mark < _SURE or tag == "article" and mark == _LOOKS:
            mark = 0
        inner = max(above.inner, own) if above.main else 0
        branch = not main or above.main and (above.branch or bool(names.get("class")))
        style = f"{tag}.{'.'.join(sorted(names.get('class', '').lower().split()))}" if names.get("class") else tag
        if len(stack) > DEEPEST:
            too_deep[tag] += 1
            continue
        stack.append(_Node(tag, above.path if tag in INLINE else f"{above.path}/{style}", main, mark, inner, branch))
    text.append(page[at:])
    yield from finish()


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unmarked blocks that importance may decide on."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            rows = [(site, b.path, b.text) for site, page in zip(part.column("site").to_pylist(),
                                                                 part.column("html").to_pylist(), strict=True)
                    for b in blocks(page or "") if not b.marked and b.branch]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["site", "path", "content"])


def style_tree(pages: DataFrame, site: Column, least_pages: int = 5) -> DataFrame:
    """``site, path, importance`` of the nodes that occur at least ``least_pages``
    times on a site: the entropy of their contents over its largest possible
    value, so 0 for the same content each time and 1 for ever new content."""
    contents = (pages.select(F.coalesce(site, F.lit("")).alias("site"), "html")
                .mapInArrow(_block_rows, "site string, path string, content string")
                .groupBy("site", "path", F.xxhash64("content").alias("content")).agg(F.count("*").alias("n")))
    return (contents.groupBy("site", "path")
            .agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log2("n")).alias("sum"))
            .where(F.col("total") >= least_pages)
            .select("site", "path", (1 - F.col("sum") / F.col("total") / F.log2("total")).alias("importance")))


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            texts = []
            for page, paths in zip(part.column("html").to_pylist(), part.column("template").to_pylist(), strict=True):
                found, template = list(blocks(page or "")), set(paths or ())
                clear = [b for b in found if not b.marked]
                own = [b for b in clear if not (b.branch and b.path in template)]
                # an article that is the same on many pages is still the page's article
                inside = [b for b in own if b.main] or [b for b in clear if b.main]
                texts.append("\n".join(b.text for b in inside or own or [b for b in found if b.wrapped]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """``page_id, url, text`` for every page: its article, blocks joined by line
    breaks.

    Null pages and pages without text give an empty text.  Pages of any length are
    read whole.  Pages without a host
    in their url form one site.  Repeated rows each give a row.
    """
    site = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    template = stored(style_tree(pages, site).where(F.col("importance") < least_importance)
                      .groupBy("site").agg(F.collect_list("path").alias("template")), "site-templates")
    return (pages.select("page_id", "url", "html", F.coalesce(site, F.lit("")).alias("site"))
            .join(template, "site", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_text_rows, "page_id long, url string, text string"))
