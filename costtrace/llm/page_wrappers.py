"""Main text of web pages, told from the template that the pages of a host share.

Pages of one host come from a few templates.  A template's slots are its containers: where
most pages of the host have the same text in a slot, that text belongs to the template, and
text that varies is the pages' own.  All pages of a host are counted, whatever their layout.
The article of a page is its own text inside the article or main element, or else inside the
deepest container that holds nearly all of it, without boilerplate such as menus.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costtrace.llm.corpus import batch, corpus_table, map_texts
from costtrace.sources.sinks import materialize

#: Comments, elements whose content is no markup, tags, and declarations.  An unclosed one ends the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|iframe|template|noscript|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?:[!?/]|[a-z])[^>]*(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead caption figcaption pre blockquote".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption".split())

#: Elements that never hold the article, and names in class, id or role that say so.
BOILERPLATE = frozenset("nav footer aside form head header menu dialog button select".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored comment comments cookie cookies consent notice newsletter "
    "signup subscribe share social related sidebar menu breadcrumb breadcrumbs nav navigation navbar header footer popup modal".split())

TITLE = re.compile(r"<(title|h1)\b[^>]*>(.*?)</\1", re.S | re.I)


class Piece(NamedTuple):
    """A tag (`tag`, opening or closing) or a text inside its container (`path`)."""

    tag: str
    path: str
    text: str


def pieces(page: str) -> Iterator[Piece]:
    """Tags and texts of a page in order.  `path` names the open containers from the outside in."""
    stack: list[str] = []
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield Piece("#", "/".join(stack), page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in VOID and tag not in TEXT_BLOCKS:
            if m["close"]:
                same = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].partition(".")[0] == tag), None)
                if same is not None:
                    del stack[same:]
            else:
                names = " ".join("".join(x) for x in NAMES.findall(m["more"])).replace("/", " ").strip()
                stack.append(f"{tag}.{names}" if names else tag)
        yield Piece(m["close"] + tag, "/".join(stack), "")
    if at < len(page):
        yield Piece("#", "/".join(stack), page[at:])


class Block(NamedTuple):
    """A text between two block tags inside its container; `weight` counts its letters outside links."""

    path: str
    text: str
    weight: int
    heading: bool


def blocks(page: str) -> Iterator[Block]:
    """The texts of a page in order.  Letters of the main heading weigh ten times as much as others."""
    words: list[str] = []
    path, weight, linked, letter, heading = "", 0, False, 1, False
    for p in pieces(page):
        tag = p.tag.lstrip("/")
        if tag == "#":
            path = p.path
            words.append(html.unescape(p.text))
            weight += 0 if linked else letter * len(p.text.strip())
        elif tag == "br":
            words.append(" ")
        elif tag == "a":
            linked = p.tag == "a"
        elif tag not in INLINE:
            if text := " ".join("".join(words).split()):
                yield Block(path, text, weight, heading)
            words, weight, linked, letter, heading = [], 0, False, 10 if p.tag == "h1" else 1, p.tag in HEADINGS
    if text := " ".join("".join(words).split()):
        yield Block(path, text, weight, heading)


@lru_cache(1 << 16)
def is_boilerplate(container: str) -> bool:
    tag, _, names = container.partition(".")
    return tag in BOILERPLATE or tag not in ("html", "body") and not BOILERPLATE_NAMES.isdisjoint(names.lower().split())


def containers(path: str) -> list[str]:
    """The paths of all containers around a text, from the page itself (the empty path) inwards."""
    parts = path.split("/") if path else []
    return ["/".join(parts[:i]) for i in range(len(parts) + 1)]


def held_weight(found: list[Block]) -> Counter[str]:
    """The weight of the texts in each container, those of inner containers included."""
    direct: Counter[str] = Counter()
    for b in found:
        direct[b.path] += b.weight
    held: Counter[str] = Counter()
    for path, weight in direct.items():
        for around in containers(path):
            held[around] += weight
    return held


def without_boilerplate(page: str) -> list[Block]:
    """The texts outside boilerplate.  A container with most of the page's text is none, whatever its name."""
    found = list(blocks(page))
    held = held_weight(found)
    out = {path for path in {b.path for b in found}
           if any(is_boilerplate(c.rpartition("/")[2]) and 2 * held[c] <= held[""] for c in containers(path))}
    return [b for b in found if b.path not in out]


@lru_cache(1 << 16)
def slot(path: str) -> str:
    """A container's name in all pages of a host: numbers in it, as in post-17, vary by page."""
    return re.sub(r"\d+", "0", path)


def text_key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def own_texts(found: list[Block], template: Collection[int]) -> list[Block]:
    """The texts of a page that aren't its host's template's.

    A heading right above own text, in its container or one within, is the article's, though
    other articles have the same, as recipes have "Ingredients".
    """
    own: list[Block] = []
    below = None
    for b in reversed(found):
        leads = b.heading and own and own[-1] is below and below.path.startswith(b.path)
        if leads or text_key(slot(b.path), b.text) not in template:
            own.append(b)
        below = b
    return own[::-1]


def article(page: str, template: Collection[int] = ()) -> str:
    """The main text of a page, one block a line; `template` has the keys of its host's template texts.

    A page that has only template text keeps it.
    """
    found = without_boilerplate(page)
    own = own_texts(found, template) or found
    whole = [b for b in own if any(c.partition(".")[0] in ("article", "main") for c in b.path.split("/"))]
    if not whole:
        held = held_weight(own)
        root = max((c for c, weight in held.items() if 100 * weight >= 99 * held[""]), key=len, default="") if held[""] else ""
        whole = [b for b in own if not root or b.path == root or b.path.startswith(root + "/")]
    return "\n".join(b.text for b in whole)


def template_texts(pages: DataFrame, least: int = 4) -> DataFrame:
    """(host, template): keys of the texts that half of a host's pages with their slot have there.

    `pages` has host and text, the page's source.  Pages with the same titles count as one, as
    they are copies, whose common text is their own; without titles, pages with the same texts
    do.  A text on fewer than `least` pages is not the template's.
    """
    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = set()
        for host, page in zip(part.column("host").to_pylist(), part.column("text").to_pylist()):
            found = without_boilerplate(page)
            titles = [" ".join(t.split()) for _, t in TITLE.findall(page)]
            name = text_key(*(titles if any(titles) else [b.text for b in found]))
            for b in found:
                at = slot(b.path)
                rows |= {(host, text_key(at), None, name), (host, text_key(at), text_key(at, b.text), name)}
        host, at, text, name = zip(*rows) if rows else [()] * 4
        return batch(host=pa.array(host, pa.string()), slot=pa.array(at, pa.int64()), key=pa.array(text, pa.int64()), page=pa.array(name, pa.int64()))

    seen = (map_texts(pages.where("text is not null").select("host", "text"), count, "host string, slot long, key long, page long", 4 << 20)
            .distinct().groupBy("host", "slot", "key").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    seen = materialize(seen, "slots")
    slots = seen.where("key is null").select("host", "slot", F.col("n").alias("pages"))
    return (seen.where("key is not null").join(slots, ["host", "slot"]).where("2 * n >= pages")
            .groupBy("host").agg(F.collect_set("key").alias("template")))


def extract_articles(pages: DataFrame) -> DataFrame:
    """(row, text): the main text of every page; `pages` has url and html, `row` holds all its columns.

    Pages of a null or malformed url have no host in common, so each is taken by itself.  A null
    or empty page has the empty text.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(host.alias("host"), F.col("html").alias("text"), F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    templates = materialize(template_texts(rows.where("host <> ''")), "templates")

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [article(page or "", frozenset(template or ()))
                 for page, template in zip(part.column("text").to_pylist(), part.column("template").to_pylist())]
        return batch(row=part.column("row"), text=pa.array(found, pa.string()))

    return map_texts(rows.join(templates, "host", "left").select("row", "text", "template"), extract,
                     f"row {rows.schema['row'].dataType.simpleString()}, text string", 4 << 20)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return (extract_articles(corpus_table(spark, root, "pages").select("page_id", "url", "html"))
            .select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")))
