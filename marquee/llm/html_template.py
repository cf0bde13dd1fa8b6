"""Main text of web pages, with the templates of their hosts taken away.

Pages of one host are filled in from a template.  Its parts show in how often
they occur: tokens (elements and texts, equal ones told apart by their order on
the page) that are on the same pages of a host have one occurrence vector and
form an equivalence class.  A class with enough pages is valid, and it nests in
the classes of the elements around it.  A text in the class of any element
around it comes with every instance of that element, so it belongs to the
template; texts that vary are the template's slots.  Copies of one article are no
template: their texts are in the class of the article as a whole.  A constant text
between slots of one element, such as a heading that all articles have, stays.

The slots make up the text of a page.  Names of elements are only a hint: slots
in menus, headers, footers, sidebars, notices, adverts, forms and reader
comments are left out, unless a page has no others.  Where a host has too few
pages to show its template, these names decide, and article and main elements
that hold most of the text are taken alone.  Occurrence vectors are summed
up as one number for a token, so a host's pages are never brought together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.common import few_at_a_time, stored, unused, without
from marquee.operators.relational import with_small

# A class needs so many pages of its host to be told from chance.
MIN_PAGES = 10

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")

CONTAINERS = frozenset(
    "html head body div section article main nav header footer aside form ul ol dl table menu "
    "dialog button figure fieldset".split()
)
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre address hr figcaption legend".split()
)
MAIN = frozenset(["article", "main"])
ASIDE_ELEMENTS = frozenset("head nav footer aside form menu dialog button fieldset".split())
# Words in a class, id or role that mark an element as not part of the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())


@dataclass(slots=True)
class Element:
    """An open container; ``aside`` counts the hints around that it is not the article."""

    tag: str
    path: str
    token: int
    parent: Element | None
    aside: int
    in_main: bool


@dataclass(slots=True)
class Block:
    """A run of text between block elements."""

    text: str
    token: int
    element: Element


def _token(*parts: object) -> int:
    """A 64-bit number for a token, the same on every page."""
    digest = blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _is_aside(tag: str, names: set[str], in_main: bool) -> bool:
    if tag in ASIDE_ELEMENTS or (tag == "header" and not in_main):
        return True
    return bool(names & ASIDE_NAMES) and not names & CONTENT_NAMES


def parse(page: str | None) -> tuple[list[Block], list[Element]]:
    """The page's blocks and containers in order.

    Equal texts at one path are told apart by their order on the page, and so
    are containers with the same names.
    """
    page = page or ""
    blocks: list[Block] = []
    root = Element("", "", _token("element", "", "", 1), None, 0, False)
    elements, stack = [root], [root]
    seen: Counter[tuple[str, str, str]] = Counter()
    parts: list[str] = []
    at = 0

    def token(kind: str, path: str, name: str) -> int:
        seen[kind, path, name] += 1
        return _token(kind, path, name, seen[kind, path, name])

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(text, token("text", stack[-1].path, text), stack[-1]))

    for found in MARKUP.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found.group(3) or "").lower()
        if tag == "br" or tag in ("td", "th"):
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if found.group(2):
            if tag in CONTAINERS:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
            continue
        if tag in CONTAINERS:
            if tag == "body":
                del stack[1:]
            around = stack[-1]
            path = f"{around.path}/{tag}"[-200:]
            names = {w for name in NAMES.findall(found.group(4)) for w in WORDS.findall(name.lower())}
            stack.append(Element(
                tag, path, token("element", path, " ".join(sorted(names))), around,
                around.aside + _is_aside(tag, names, around.in_main), around.in_main or tag in MAIN,
            ))
            elements.append(stack[-1])
    parts.append(page[at:])
    end_block()
    return blocks, elements


def host_of(url: str):
    """The host in a column of URLs, lower-cased; empty if there is none."""
    found = F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def _tokens(batches):
    for batch in batches:
        rows = []
        for host, page, text in zip(batch["host"], batch["page"], batch["html"]):
            blocks, elements = parse(text)
            if blocks:
                free = [b.text for b in blocks if not b.element.aside]
                rows.append((host, page, _token("article", *free), False, False, True))
                rows += [(host, page, e.token, False, False, False) for e in elements]
                rows += [(host, page, b.token, True, not b.element.aside, False) for b in blocks]
        yield pd.DataFrame(
            rows, columns=["host", "page", "token", "is_text", "is_free", "is_article"])


def templates(pages: DataFrame, url: str = "url", html_column: str = "html",
              min_pages: int = MIN_PAGES) -> DataFrame:
    """The template of each host: (host, template), the latter as pairs of token and class.

    Tokens of one class share their occurrence vector; only classes with both
    texts and elements are kept, and only if it is on pages of more than one article.  Hosts with fewer than ``min_pages`` pages are
    left out, and so are those whose pages are all alike, which have no slots.
    """
    tokens = pages.select(
        host_of(url).alias("host"), F.monotonically_increasing_id().alias("page"),
        F.col(html_column).alias("html"),
    ).mapInPandas(_tokens, "host string, page long, token long, is_text boolean, "
                    "is_free boolean, is_article boolean")
    # Equal vectors have equal sums; a chance match of unequal ones is as likely
    # as a 64-bit hash collision.
    vector = F.xxhash64(F.sum(F.xxhash64("page").cast("decimal(38,0)")))
    occurrences = stored(
        tokens.groupBy("host", "token").agg(
            vector.alias("class"), F.count("*").alias("pages"),
            *[F.bool_or(c).alias(c) for c in ("is_text", "is_free", "is_article")],
        ),
        "page-tokens",
    )
    # Slots that are left out anyway count only where there are no others.
    rarest = F.coalesce(*[F.min(F.when(F.col(c), F.col("pages"))) for c in ("is_free", "is_text")])
    hosts = (
        occurrences.groupBy("host")
        .agg(F.max("pages").alias("pages"), rarest.alias("rarest"))
        .where((F.col("pages") >= min_pages) & (F.col("rarest") < F.col("pages")))
        .select("host")
    )
    classes = (
        occurrences.where(F.col("pages") >= min_pages)
        .groupBy("host", "class")
        .agg(F.collect_list("token").alias("tokens"), F.bool_or("is_text").alias("texts"),
             F.bool_and("is_text").alias("only_texts"), F.bool_or("is_article").alias("copies"))
        .where("texts AND NOT only_texts AND NOT copies")
        .select("host", "class", F.explode("tokens").alias("token"))
        .groupBy("host")
        .agg(F.collect_list(F.array("token", "class")).alias("template"))
    )
    empty = F.array().cast("array<array<bigint>>")
    return hosts.join(classes, "host", "left").withColumn("template", F.coalesce("template", empty))


def _is_constant(block: Block, classes: dict[int, int]) -> bool:
    """Whether a text is in the class of an element around it."""
    own = classes.get(block.token)
    element = block.element if own is not None else None
    while element and classes.get(element.token) != own:
        element = element.parent
    return element is not None


def _letters(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def choose(blocks: list[Block], template: list[list[int]] | None) -> list[Block]:
    """Those of a page's blocks that are its main text; ``template`` is None if unknown."""
    if template is None:
        free = [b for b in blocks if not b.element.aside]
        main = [b for b in free if b.element.in_main]
        return main if 2 * _letters(main) >= _letters(free) else free
    classes = dict(template)
    slots = [b for b in blocks if not _is_constant(b, classes)]
    # Elements around a whole page may have telling names too.
    least = min((b.element.aside for b in slots), default=0)
    chosen = {b.token for b in slots if b.element.aside == least}
    # The first and last slot in each element.
    spans: dict[int, tuple[int, int]] = {}
    for place, block in enumerate(blocks):
        element = block.element if block.token in chosen else None
        while element:
            spans[element.token] = spans.get(element.token, (place, place))[0], place
            element = element.parent
    return [
        b for place, b in enumerate(blocks)
        if b.token in chosen
        or (b.element.aside == least and b.element.token in spans
            and spans[b.element.token][0] < place < spans[b.element.token][1])
    ]


@F.arrow_udf(StringType())
def main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    """What pages say beside the templates of their hosts."""
    return pa.array(
        ["\n".join(b.text for b in choose(parse(page)[0], template))
         for page, template in zip(few_at_a_time(pages), few_at_a_time(templates))],
        pa.string(),
    )


def extract(pages: DataFrame, url: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page.

    Blocks are joined by newlines, white space within one becomes a single
    space and character references are decoded.  A NULL or empty page gives an
    empty text.  A column named ``text`` is replaced.
    """
    known = templates(pages, url, html_column)
    pages = without(pages, "text")
    host, template = unused(pages, "_host", "_template")
    joined = with_small(
        pages.withColumn(host, host_of(url)),
        known.select(F.col("host").alias(host), F.col("template").alias(template)),
        host, "left",
    )
    return joined.withColumn("text", main_text(F.col(html_column), F.col(template))).drop(
        host, template)
