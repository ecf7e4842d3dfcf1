"""Main text of web pages, found where most pages of the same host have it.

Each page scores its own containers, and its best one votes for a path of tags
and classes.  Paths that win a fair share of a host's votes are then used on all
of its pages, so a page with little text of its own is read like its siblings.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged

#: Share of a host's votes from which a path is used on its other pages.
MIN_SHARE = 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_RAW = frozenset("script style textarea title noscript template iframe svg math".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("html body main article section div td center".split())
_ASIDE_TAGS = frozenset(
    "head nav header footer aside form menu dialog button select option script style noscript template".split()
)
#: Words in a class or id that mark what is not the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social comment "
    "comments disqus reply replies respond cookie cookies consent gdpr notice notification popup modal newsletter "
    "subscribe subscription login signup search pagination pager toolbar".split()
)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())


@dataclass
class _Element:
    tag: str
    path: str
    parent: int
    aside: bool
    text: float = 0.0
    score: float = 0.0


@dataclass
class _Page:
    elements: list[_Element] = field(default_factory=lambda: [_Element("", "", -1, False)])
    #: Text between tags, with the element it lies in; None marks a break between words.
    segments: list[tuple[int, str | None]] = field(default_factory=list)


def _is_aside(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _ASIDE_TAGS or attributes.get("role", "").lower() in _ASIDE_ROLES:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    names = [re.split(r"[^a-z]+", name) for name in names]
    return any(_ASIDE_WORDS.intersection(words) for words in names if words[0] not in ("has", "with", "no"))


def _parse(page: str) -> _Page:
    """Elements and text of a page; unclosed and misplaced tags are taken as browsers mostly do."""
    out, at, links, done = _Page(), 0, 0, 0
    elements, segments = out.elements, out.segments
    while True:
        m = _MARKUP.search(page, done)
        text = page[done : m.start() if m else len(page)]
        if text:
            text = entities.unescape(text)
            segments.append((at, text))
            length = len(text.strip())
            elements[at].text += length if not links else -length
        if m is None:
            return out
        done = m.end()
        if m.group(2) is None:
            continue
        tag, closing = m.group(2).lower(), bool(m.group(1))
        if tag == "a":
            links = 0 if closing else 1
        if tag in _INLINE:
            continue
        segments.append((at, None))
        if closing:
            opened = at
            while opened > 0 and elements[opened].tag != tag:
                opened = elements[opened].parent
            if opened > 0:
                at = elements[opened].parent
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, done)
            done = end.end() if end else len(page)
        elif tag not in _VOID:
            if elements[at].tag == "p" or (tag == "li" and elements[at].tag == "li"):
                at = elements[at].parent
            attributes = {a.lower(): x or y or z for a, x, y, z in _ATTRIBUTE.findall(m.group(3))}
            classes = ".".join(sorted(re.sub(r"\d+", "#", attributes.get("class", "")).lower().split()))
            parent = elements[at]
            path = f"{parent.path}/{tag}{'.' if classes else ''}{classes}" if tag in _CONTAINERS else parent.path
            elements.append(_Element(tag, path, at, parent.aside or _is_aside(tag, attributes)))
            at = len(elements) - 1


def _score(page: _Page) -> None:
    """Give each container the plain text below it, less for each container in between.

    Text in links counts against it.
    """
    elements = page.elements
    total = [0.0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        if e.aside:
            continue
        e.score += e.text
        total[i] += e.text
        fade = 0.7 if e.tag in _CONTAINERS else 1.0
        elements[e.parent].score += fade * e.score
        total[e.parent] += total[i]
        e.text = total[i]
    for e in elements:
        if e.tag in ("article", "main"):
            e.score *= 2.0


def _best(page: _Page) -> _Element | None:
    """The container with the highest score, or the one around it that adds little more text."""
    usable = [e for e in page.elements[1:] if e.tag in _CONTAINERS and not e.aside and e.score > 0]
    if not usable:
        return None
    best = max(usable, key=lambda e: e.score)
    while best.tag not in ("article", "main"):
        parent = page.elements[best.parent]
        if parent.tag in ("", "html", "body") or parent.text > 1.25 * best.text:
            break
        best = parent
    return best


def vote(page: str | None) -> tuple[str, float] | None:
    """Path and plain characters of the page's best container."""
    parsed = _parse(page or "")
    _score(parsed)
    best = _best(parsed)
    return (best.path, max(best.text, 1.0)) if best else None


def extract(page: str | None, paths: list[str]) -> str:
    """Text in the containers on the best of ``paths``, or in the page's own best container if it has none of them."""
    parsed = _parse(page or "")
    _score(parsed)
    elements = parsed.elements
    by_path: dict[str, float] = {}
    for e in elements[1:]:
        if e.path in paths and e.tag in _CONTAINERS and not e.aside:
            by_path[e.path] = by_path.get(e.path, 0.0) + e.score
    path = max(by_path, key=lambda p: (by_path[p], p), default=None)
    if path is None or by_path[path] <= 0:
        best = _best(parsed)
        path = best.path if best else None
    if path is None:
        # A page without any container is text or inline markup alone.
        inside = [i == 0 or not e.aside for i, e in enumerate(elements)]
    else:
        inside = [False] * len(elements)
        for i, e in enumerate(elements[1:], 1):
            inside[i] = not e.aside and (inside[e.parent] or e.path == path)
    return " ".join("".join(" " if text is None else text for at, text in parsed.segments if inside[at]).split())


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``voted_host, paths``: the container paths that hold a fair share of each host's text."""

    def votes(texts: pd.Series) -> pd.DataFrame:
        found = [vote(text) or (None, None) for text in texts]
        return pd.DataFrame(found, columns=["path", "weight"])

    best = F.pandas_udf(votes, "path string, weight double")("html")
    cast = pages.select(host_of(F.col("url")).alias("host"), best.alias("v")).where("v.path IS NOT NULL")
    by_path = cast.groupBy("host", "v.path").agg(F.sum("v.weight").alias("weight"))
    hosts = by_path.groupBy("host").agg(F.sum("weight").alias("all_weight"))
    fair = by_path.join(hosts, "host").where(F.col("weight") >= min_share * F.col("all_weight"))
    return fair.groupBy(F.col("host").alias("voted_host")).agg(F.array_sort(F.collect_set("path")).alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Blocks are joined by one space and white space inside them is one space.
    NULL or empty pages give an empty text; pages without a host share one set
    of votes; repeated rows are kept.
    """

    def texts(markup: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(
            [extract(page, list(known) if known is not None else []) for page, known in zip(markup, paths)], dtype=object
        )

    # The written table's size tells Spark whether it may be broadcast.
    voted = staged(host_paths(pages), "host_paths")
    own = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    joined = own.join(voted, F.col("host") == F.col("voted_host"), "left")
    text = joined.select("page_id", "url", F.pandas_udf(texts, "string")("html", "paths").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
