"""Main text of web pages by tag-path ratios.

Article text sits in many long, punctuated blocks under the same path of tags;
menus and notices sit in short ones under other paths. Every path is rated by
the text and punctuation of its blocks, and the best paths show which part of
the page is the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is raw text, not markup.
_RAW = frozenset("script style textarea title xmp".split())
# Elements that do not interrupt a line of text.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var""".split())
# Elements that never hold article text.
_APART = frozenset("""applet aside audio button canvas dialog embed footer form head iframe math menu nav
    noscript object script select style svg template textarea title video xmp""".split())
_APART_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split())
# Words in a class or id that mark a part of the page which is not the article.
_APART_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright discussion disqus footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice notification pager pagination
    paywall popup promo promoted promotion recommended related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget""".split())
# Words that turn the meaning of the next one round, or that mark the article's own header.
_EXEMPT_WORDS = frozenset("article entry has no post story with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element that opens while one of these is open closes it first.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass(eq=False)
class Element:
    name: str
    label: str = ""
    parent: Element | None = None
    apart: bool = False
    in_article: bool = False
    in_header: bool = False  # a header element inside an article: only its headings are text


@dataclass
class Block:
    """A run of text between two block-level tags."""

    text: str
    element: Element
    linked: int  # characters inside links
    path: str = field(default="")


def _describe(name: str, attributes: str, parent: Element) -> Element:
    own = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    marks = f"{own.get('class', '')} {own.get('id', '')}"
    words = {w.lower() for w in _NAME_PARTS.findall(marks)}
    named_apart = (name not in ("html", "body", "main", "article") and not words & _EXEMPT_WORDS
                   and bool(words & _APART_WORDS)) or bool(words & {"comment", "comments", "disqus"})
    hidden = (re.search(r"(?<![\w-])hidden(?![\w-])", re.sub(r"""=\s*("[^"]*"|'[^']*')""", "", attributes))
              is not None or own.get("aria-hidden", "").lower() == "true"
              or "display:none" in own.get("style", "").replace(" ", "").lower())
    in_article = parent.in_article or name == "article"
    page_header = name == "header" and not in_article
    label = name if name in _HEADINGS or name in ("p", "li", "td") else ".".join([name, *marks.split()[:1]])
    return Element(name, label, parent,
                   parent.apart or name in _APART or page_header or named_apart or hidden
                   or own.get("role", "").lower() in _APART_ROLES,
                   in_article, parent.in_header or (name == "header" and in_article))


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space evened out, unclosed tags repaired."""
    blocks: list[Block] = []
    top = element = Element("", "")
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            owner = element
            while owner.name in _INLINE:
                owner = owner.parent
            blocks.append(Block(text, owner, linked))
        parts.clear()
        linked = 0

    place = 0
    while place < len(page):
        start = page.find("<", place)
        start = len(page) if start < 0 else start
        if start > place and not element.apart:
            parts.append(html.unescape(page[place:start]))
            linked += links and len(parts[-1].strip())
        if start == len(page):
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            place = len(page) if end < 0 else end + 3
            continue
        tag = _TAG.match(page, start)
        if tag is None:
            if page[start + 1:start + 2] in ("!", "?", "/") or page[start + 1:start + 2].isalpha():
                end = page.find(">", start)
                place = len(page) if end < 0 else end + 1
            else:
                if not element.apart:
                    parts.append("<")
                place = start + 1
            continue
        place = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in _VOID:
            if name == "hr":
                end_block()
            else:
                parts.append(" " if name in ("br", "img") else "")
            continue
        if name not in _INLINE:
            end_block()
        if closing:
            found = element
            while found is not top and found.name != name:
                if name in _INLINE and found.name not in _INLINE:
                    found = top
                    break
                found = found.parent
            if found is not top:
                if name not in _INLINE:
                    links = 0
                element = found.parent
            links -= bool(name == "a" and links)
            continue
        if name not in _INLINE:
            ends = _SIBLINGS.get(name, {"p"})
            found = element
            while found is not top and found.name not in ends and found.name not in _SCOPES:
                found = found.parent
            if found.name in ends:
                element = found.parent
        element = _describe(name, tag[3], element)
        links += name == "a"
        if name in _RAW:
            end = re.compile(f"</{name}", re.I).search(page, place)
            place = end.start() if end else len(page)
    end_block()
    return blocks


def _container(element: Element) -> Element:
    while element.parent is not None and element.name not in _SCOPES:
        element = element.parent
    return element


def _above(element: Element) -> list[Element]:
    """The element and everything it is in, innermost first."""
    chain = []
    while element is not None:
        chain.append(element)
        element = element.parent
    return chain


def path_scores(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Two scores per block: its path's mean text length and punctuation, fused; and the same smoothed.

    The two ratios are multiplied, so a path scores high only with both. A
    weighted mean over the neighbouring blocks carries a short paragraph between
    long ones, and levels a single long notice.
    """
    paths: dict[str, list[int]] = {}
    for i, block in enumerate(blocks):
        block.path = "/".join(e.label for e in reversed(_above(block.element)))
        paths.setdefault(block.path, []).append(i)
    fused = np.zeros(len(blocks))
    for own in paths.values():
        length = sum(len(blocks[i].text) - blocks[i].linked for i in own) / len(own)
        marks = sum(len(_PUNCTUATION.findall(blocks[i].text)) for i in own) / len(own)
        fused[own] = max(length, 0) * (0.5 + marks)
    near = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], "valid")
    return fused, np.maximum(near, fused * 0.5)


def main_text(page: str | None) -> str:
    """The article text of a page: its blocks in page order, one per line; "" if there is none."""
    blocks = [b for b in text_blocks(page or "")
              if not b.element.apart and (not b.element.in_header or b.element.name in _HEADINGS)]
    if not blocks:
        return ""
    own, scores = path_scores(blocks)
    least = min(scores.std(), scores.max())
    chosen = scores >= least
    # The body of the article is the innermost container with nearly all of the chosen text.
    weight: dict[Element, int] = {}
    for block, good in zip(blocks, chosen):
        for element in _above(_container(block.element)):
            weight[element] = weight.get(element, 0) + good * len(block.text)
    total = sum(len(b.text) for b, good in zip(blocks, chosen) if good)
    depth = lambda e: len(_above(e))
    region = max((e for e, w in weight.items() if w >= 0.9 * total), key=depth)
    article = next((e for e in _above(region) if e.name == "article"), None)
    region = article or region
    inside = [region in _above(b.element) for b in blocks]
    if article is None:
        # A lead or last section may stand beside the body. Blocks chosen only for their neighbours don't count.
        beside = [good and not within and score >= 0.5 * least
                  for good, within, score in zip(chosen, inside, own)]
        sections = {_container(b.element) for b, new in zip(blocks, beside) if new} - set(_above(region))
        inside = [within or new or not sections.isdisjoint(_above(b.element))
                  for b, within, new in zip(blocks, inside, beside)]
    # A heading right above belongs to it; so does a container that adds nothing but headings.
    while article is None and region.parent is not None:
        wider = [within or region.parent in _above(b.element) for b, within in zip(blocks, inside)]
        added = [b for b, now, new in zip(blocks, inside, wider) if new and not now]
        if any(b.element.name not in _HEADINGS for b in added):
            break
        region, inside = region.parent, wider
    return "\n".join(b.text for b, within, good in zip(blocks, inside, chosen)
                     if within and (good or b.element.name != "li" or b.linked < 0.8 * len(b.text)))


def extract_text(page: Column) -> Column:
    """The main text of a column of HTML pages; a null or empty page gives ""."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
