"""Extracts the main text of web pages with wrappers inferred for each host.

Pages of one host come from a few templates. Their blocks of text are aligned,
place by place, into one wrapper: an element that repeats is one place, a place
that only some pages have is optional, and of the texts at a place only those
stay fixed that all pages with that place have in the same order. Every page is
then matched against its host's wrapper. Fixed text belongs to the template; the
main text is what else the page holds outside menus, adverts and the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .components import stored
from .url_filter import url_parts

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*+)(?P<more>(?:"[^"]*+"|'[^']*+'|[^>"'])*+)>|<[!?][^>]*+>|(?P<text>[^<]++|<)""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav footer aside button select dialog menu".split())
MAIN = frozenset(["article", "main"])
#: Words in a class, id or role that mark an element as something other than the page's main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Elements whose end tag may be missing: what a new one closes, and the elements beyond which it closes nothing.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "thead": (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"])),
    "tbody": (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"])),
    "tfoot": (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"])),
}
#: Different pages that must share a text before it counts as the template's.
TEMPLATE_PAGES = 3
#: Wrappers of one host that one call aligns.
GROUP = 64

#: For each place, the fixed texts in order and up to TEMPLATE_PAGES of the different pages that have the place.
Wrapper = dict[str, tuple[list[int], list[int]]]


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Element:
    """An open element: ``doubtful`` ones look like an aside by class, id, role or use; ``wraps`` tells that they are none."""

    __slots__ = ("name", "place", "parent", "inside", "doubtful", "wraps", "aside", "size")

    def __init__(self, name: str, more: str, parent: Element | None):
        named = [(kind.lower(), re.findall(r"[a-z]+", value.lower())) for kind, value in NAMED.findall(more)] if more else []
        words = {word for _, found in named for word in found}
        # ids often differ from page to page, so they do not tell places apart
        label = ".".join([name, *(word for kind, found in named if kind == "class" for word in found)])
        self.name, self.parent, self.size = name, parent, 0
        # a digest, because in deeply nested pages the paths themselves would grow with the square of the page
        self.place = label if parent is None else parent.place if name in INLINE else f"{digest(f'{parent.place}/{label}'):x}"
        self.inside = name in MAIN or (parent is not None and parent.inside)
        if name in MAIN:
            self.doubtful = not words.isdisjoint(("comment", "comments"))
        else:
            self.doubtful = name == "form" or (name == "header" and not self.inside) or not words.isdisjoint(ASIDE_WORDS)
        self.wraps = name in ("", "html", "body")
        self.aside = False


class Block(NamedTuple):
    """A block of text outside asides; ``inside`` tells whether an article or main element holds it."""

    inside: bool
    place: str
    text: str


def read_runs(page: str) -> tuple[list[Element], list[tuple[Element, bool, str]]]:
    """The elements of a page, and (innermost element, whether a new block begins, text) for every run of text."""
    path = [Element("", "", None)]
    elements, runs = path[:], []
    opened: Counter[str] = Counter()
    fresh = True

    def close(name: str) -> None:
        last = None
        while last != name:
            last = path.pop().name
            opened[last] -= 1

    for token in TOKEN.finditer(page):
        name = (token["name"] or "").lower()
        if token["text"] is not None:
            runs.append((path[-1], fresh, token["text"]))
            fresh = False
        elif not name:
            continue
        elif token["end"]:
            fresh |= name not in INLINE
            if opened[name]:
                close(name)
        elif name in VOID:
            fresh |= name == "hr"
            if name == "br":
                runs.append((path[-1], fresh, " "))
        else:
            fresh |= name not in INLINE
            if name not in INLINE and opened["p"]:  # a block closes an open paragraph
                close("p")
            ends, beyond = IMPLIED_ENDS.get(name, (frozenset(), frozenset()))
            if any(opened[end] for end in ends):
                inner = next((element.name for element in reversed(path) if element.name in ends or element.name in beyond), "")
                if inner in ends:
                    close(inner)
            path.append(Element(name, token["more"], path[-1]))
            opened[name] += 1
            elements.append(path[-1])
    return elements, runs


def mark_asides(elements: list[Element], runs: list[tuple[Element, bool, str]]) -> None:
    """Tell which elements are menus, adverts and the like, or lie in one.

    Layout classes such as ``no-sidebar`` and page-wide forms stand around the
    main text. So an element that looks like an aside is none if it holds an
    article or main element or, on pages without one, most of the text.
    """
    mains = [element for element in elements if element.name in MAIN]
    for element in [*mains[:1], *(m for m in mains if not m.doubtful)]:
        while element is not None and not (element.wraps and element.name in MAIN):
            element.wraps, element = True, element.parent
    if not mains and any(element.doubtful and not element.wraps for element in elements):
        for element, _, text in runs:
            element.size += len(text.strip())
        for element in reversed(elements[1:]):
            element.parent.size += element.size
        for element in elements:
            element.wraps |= 2 * element.size > elements[0].size
    for element in elements[1:]:
        element.aside = element.parent.aside or element.name in ASIDE or (element.doubtful and not element.wraps)


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of text outside asides, in page order."""
    elements, runs = read_runs(page or "")
    mark_asides(elements, runs)
    found: list[tuple[Element, list[str]]] = []
    fresh = True
    for element, begins, text in runs:
        fresh |= begins
        if element.aside:
            continue
        if fresh:
            found.append((element, []))
        found[-1][1].append(text)
        fresh = False
    blocks = (Block(element.inside, element.place, " ".join(html.unescape("".join(texts)).split())) for element, texts in found)
    return [block for block in blocks if block.text]


def page_wrapper(page: str | None) -> Wrapper:
    """The wrapper of a single page, in which every text is fixed."""
    texts: dict[str, list[int]] = {}
    for block in page_blocks(page):
        texts.setdefault(block.place, []).append(digest(f"{block.place}\n{block.text}"))
    itself = [digest(repr(texts))]
    return {place: (fixed, itself) for place, fixed in texts.items()}


def aligned(left: Wrapper, right: Wrapper) -> Wrapper:
    """One wrapper for the pages of both."""
    out = left | right
    for place in left.keys() & right.keys():
        (a, some), (b, others) = left[place], right[place]
        if a != b:
            same = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks() if not set(a).isdisjoint(b) else []
            a = [text for start, _, size in same for text in a[start : start + size]]
        out[place] = a, some if some == others else sorted({*some, *others})[:TEMPLATE_PAGES]
    return out


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for the hosts of ``pages`` (url, html) whose wrapper has fixed texts.

    ``template`` has the digests of these texts, each with its place. A text
    counts where at least TEMPLATE_PAGES different pages have its place; exact
    copies are one page. All pages with a host take part. They are aligned
    where they are read, then in groups of bounded size until each host has one
    wrapper.
    """

    def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, Wrapper] = {}
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                wrappers[host] = aligned(wrappers.get(host, {}), page_wrapper(page))
            yield pa.record_batch({"host": pa.array(wrappers, pa.string()), "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())})

    @F.arrow_udf("string")
    def align(groups: pa.Array) -> pa.Array:
        return pa.array([json.dumps(reduce(aligned, map(_loaded, sorted(group)))) for group in groups.to_pylist()], pa.string())

    @F.arrow_udf("array<bigint>")
    def fixed(wrappers: pa.Array) -> pa.Array:
        found = (_loaded(wrapper).values() for wrapper in wrappers.to_pylist())
        return pa.array([[t for texts, seen in places if len(seen) >= TEMPLATE_PAGES for t in texts] for places in found], pa.list_(pa.int64()))

    parts = pages.select(url_parts(F.col("url"))[0].alias("host"), "html").where("host <> ''").mapInArrow(infer, "host string, wrapper string")
    parts = stored(parts, "wrappers")
    while (most := parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        dealt = F.pmod(F.xxhash64("wrapper"), F.lit(math.ceil(most / GROUP))).alias("dealt")
        parts = stored(parts.groupBy("host", dealt).agg(F.collect_set("wrapper").alias("group")).select("host", align("group").alias("wrapper")), "wrappers")
    return parts.select("host", fixed("wrapper").alias("template")).where(F.size("template") > 0)


def _loaded(wrapper: str) -> Wrapper:
    return {place: (texts, seen) for place, (texts, seen) in json.loads(wrapper).items()}


def main_text(page: str | None, template: list[int] | None = None) -> str:
    """The text of a page's blocks, joined by blank lines.

    Where there is an ``article`` or ``main`` element, it is that element's text,
    whole. On other pages the texts that ``template`` fixes are left out, but for
    copies of one article: a page of which nothing would remain stays whole.
    """
    blocks = page_blocks(page)
    inside = [block for block in blocks if block.inside]
    if inside or not template:
        return "\n\n".join(block.text for block in inside or blocks)
    left, own = Counter(template), []
    for block in blocks:
        text = digest(f"{block.place}\n{block.text}")
        if left[text]:
            left[text] -= 1
        else:
            own.append(block)
    return "\n\n".join(block.text for block in own or blocks)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text.

    Null and empty pages have empty text, pages without a host are read without
    a template, and broken markup is read as far as it goes. Other columns are
    kept; one named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extracted(batch: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(p, t) for p, t in zip(batch.to_pylist(), templates.to_pylist())], pa.string())

    templates = host_templates(pages).select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    joined = pages.withColumn("_of", url_parts(F.col("url"))[0]).join(templates, F.col("_of") == F.col("_host"), "left")
    template = F.coalesce("_template", F.array().cast("array<bigint>"))
    return joined.withColumn("text", extracted("html", template)).drop("_of", "_host", "_template")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
