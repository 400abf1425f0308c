"""Extract the main text of web pages with wrappers inferred per host.

A wrapper is a union-free regular expression over a page's tags and texts.  It
starts as one page's token stream and is aligned with the host's other pages
in turn: texts become slots, runs that repeat become repeated groups, and parts
that some pages lack become optional.  Texts that every page has in the same
part belong to the template.  They tell menus and notices from the main text on
pages that do not mark their article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)|"
                   r"<[/!?]?[a-zA-Z](?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+(?:>|\Z)|<![^>]*>|[^<]+|<", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
NAMING = {"class", "id", "role"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "em", "font", "i", "img", "kbd", "mark", "q", "s", "small", "span",
          "strong", "sub", "sup", "time", "u", "wbr", "var", "samp", "del", "ins", "big", "tt", "label"}
HIDDEN = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "svg", "object", "dialog"}
BOILERPLATE = re.compile(r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|sub|mobile|post|entry|article|social|cookie|footer|header)[_-]+)*"
                         r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumb\w*|header|masthead|footer|"
                         r"sidebar|aside|widget\w*|related|share|social|cookie\w*|consent|notice\w*|popup|modal|newsletter|subscribe|"
                         r"comments?|respond|disqus\w*|login|search)"
                         r"(?:[_-]+(?:\d+|ads?|area|banner|bar|block|body|box|buttons?|consent|container|footer|form|header|icons?|inner|items?|left|links?|list|menu|"
                         r"navigation|notice|overlay|panel|popup|posts?|right|section|slot|thread|top|unit|widget|wrap|wrapper))*(?=$|\s)", re.I)
NEVER_BY_NAME = {"html", "body", "main", "article"}
# What a start tag ends without an end tag: the tags that do so, the elements that they end, and the elements that the search for those does not leave.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot"}, {"table"}),
    ({"p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "main", "nav", "header", "footer", "form", "figure", "blockquote", "pre",
      "h1", "h2", "h3", "h4", "h5", "h6"}, {"p"}, {"table", "td", "th", "caption", "button", "object"}),
]
DEEPEST = 512  # elements inside each other; deeper ones stand side by side, as in browsers
LONGEST_GROUP = 4  # blocks in one repeated group
LONGEST_OPTION = 16  # neighbouring optional parts that a wrapper tells apart; more become one that stands for any blocks
_SALTS = 16


@dataclass
class Part:
    """A group of text slots in a wrapper: the paths of their blocks, how pages fill them, and the digests of texts that all pages have there."""

    slots: tuple[str, ...]
    repeated: bool = False
    optional: bool = False
    chars: int = 0
    fixed: tuple[int, ...] = ()


@dataclass(eq=False, slots=True)
class Element:
    """An element and the one around it: whether its tag or its names mark it as no main text, and the characters of readable text in it."""

    name: str
    parent: Element | None
    hidden: bool
    named: bool
    within_hidden: bool
    within_named: bool
    within_article: bool
    chars: int = 0
    holds_article: bool = False
    path: str = ""


def page_blocks(page: str) -> Iterator[tuple[str, str]]:
    """The path and text of every block that holds text, in page order.

    A path names the open block elements from the outside in; ``!`` marks
    those that are never main text.  An end tag closes its nearest open match
    and is ignored without one, so unclosed and stray tags do no harm.  List
    items, table cells and the like end where the next one starts.  Inline
    tags leave a block whole, and a line break in it is white space.

    Unless an article stands outside, a class, id or role hides no element that
    holds one or most of the page's text.  The time taken grows with the page's
    length, however its elements are nested.
    """
    elements: list[Element] = []
    opened: list[Element] = []
    open_names: Counter[str] = Counter()
    blocks: list[tuple[Element | None, str]] = []
    parts: list[str] = []

    def close_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((opened[-1] if opened else None, text))
        parts.clear()

    def close_nearest(names: set[str], bounds: set[str]) -> None:
        if not any(open_names[name] for name in names):
            return
        for place in range(len(opened) - 1, -1, -1):
            if opened[place].name in names:
                open_names.subtract(e.name for e in opened[place:])
                del opened[place:]
                return
            if opened[place].name in bounds:
                return

    for found in TOKEN.finditer(page):
        token = found[0]
        if token[0] != "<" or token == "<":
            parts.append(token)
            continue
        tag = TAG.match(token)
        if not tag or found[1]:
            continue
        name = tag[2].lower()
        hidden = name in HIDDEN
        named = not (hidden or tag[1] or name in NEVER_BY_NAME) and any(
            key.lower() in NAMING and BOILERPLATE.search(a or b or c) for key, a, b, c in ATTRIBUTE.findall(token))
        if name == "br":
            parts.append(" ")
        if name in VOID or (name in INLINE and not named and not (tag[1] and open_names[name])):
            continue
        close_block()
        if tag[1]:
            close_nearest({name}, set())
        elif not token.endswith("/>"):
            for starts, ends, bounds in IMPLIED_ENDS:
                if name in starts:
                    close_nearest(ends, bounds)
            if len(opened) == DEEPEST:
                open_names[opened.pop().name] -= 1
            around = opened[-1] if opened else None
            element = Element(name, around, hidden, named, hidden or (around is not None and around.within_hidden),
                              named or (around is not None and around.within_named),
                              name in ("article", "main") or (around is not None and around.within_article))
            elements.append(element)
            opened.append(element)
            open_names[name] += 1
    close_block()

    readable = [(element, len(text)) for element, text in blocks if element and not element.within_hidden]
    for element, chars in readable:
        element.chars += chars
    for element in reversed(elements):  # from the inside out
        element.holds_article |= element.chars > 0 and element.name in ("article", "main")
        if element.parent:
            element.parent.chars += element.chars
            element.parent.holds_article |= element.holds_article
    outside = any(element.within_article and not element.within_named for element, _ in readable)
    total = sum(len(text) for element, text in blocks if not (element and element.within_hidden))
    paths: dict[tuple[str, str], str] = {}
    for element in elements:  # from the outside in; equal paths share one string
        if element.chars:
            element.named &= outside or not (element.holds_article or 2 * element.chars > total)
        step = f"{element.name}!" if element.hidden or element.named else element.name
        around = element.parent.path if element.parent else ""
        element.path = paths.setdefault((around, step), f"{around}/{step}" if around else step)
    for element, text in blocks:
        yield element.path if element else "", text


def block_digest(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def common(one: Part, other: Part) -> tuple[int, ...]:
    """The digests of texts that the pages of both parts have."""
    return one.fixed if one.fixed == other.fixed else tuple(sorted(set(one.fixed) & set(other.fixed)))


def fold(blocks: list[tuple[str, int]], digests: list[int] | None = None) -> list[Part]:
    """A page's own wrapper: one part per block, with runs of equal blocks or groups of blocks as repeated parts."""
    paths, parts, at = [path for path, _ in blocks], [], 0
    while at < len(paths):
        width, end = 1, at + 1
        for size in range(1, LONGEST_GROUP + 1):
            stop = at + size
            while paths[stop : stop + size] == paths[at : at + size] and stop + size <= len(paths):
                stop += size
            if stop > at + size:
                width, end = size, stop
                break
        parts.append(Part(tuple(paths[at : at + width]), end > at + width, False, sum(n for _, n in blocks[at:end]),
                          tuple(sorted(set(digests[at:end]))) if digests else ()))
        at = end
    return parts


def align(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """The wrapper that matches all pages of both: equal parts merge, and parts that one side lacks become optional.

    Long runs of optional parts become one that stands for any blocks, so a
    wrapper does not grow with the number of different pages.
    """
    merged: list[Part] = []
    matcher = SequenceMatcher(None, [p.slots for p in wrapper], [p.slots for p in other])
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [Part(x.slots, x.repeated or y.repeated, x.optional or y.optional, x.chars + y.chars, common(x, y))
                       for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            merged += [Part(p.slots, p.repeated, True, p.chars) for p in wrapper[a:b] + other[c:d]]
    short: list[Part] = []
    for optional, run in groupby(merged, key=lambda part: part.optional):
        parts = list(run)
        short += [Part((), True, True, sum(p.chars for p in parts))] if optional and len(parts) > LONGEST_OPTION else parts
    return short


def main_blocks(blocks: list[tuple[str, str]], template: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """The blocks of one page's main text.

    They lie in its article element, else in its main element.  Without either,
    all blocks outside boilerplate count, less those of the host's template.
    Where the template would take half of the text or more, the host's pages
    are too much alike to tell it from the main text, and all of it stays.
    """
    shown = [block for block in blocks if "!" not in block[0]]
    steps = {path: set(path.split("/")) for path in {path for path, _ in shown}}
    for region in ("article", "main"):
        if inside := [block for block in shown if region in steps[block[0]]]:
            return inside
    own = [block for block in shown if block_digest(*block) not in template]
    return own if 2 * sum(len(text) for _, text in own) > sum(len(text) for _, text in shown) else shown


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host``, from all its pages, as the list of its ``parts``.

    Tasks first merge the pages that they hold, so what meets per host is one
    small wrapper per task.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[tuple, list[Part]]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                blocks = list(page_blocks(page.as_py()))
                parts = fold([(path, len(text)) for path, text in blocks], [block_digest(*block) for block in blocks])
                shape = tuple((p.slots, p.repeated) for p in parts)
                known = found.setdefault(host.as_py(), {}).setdefault(shape, parts)
                if known is not parts:
                    for part, more in zip(known, parts, strict=True):
                        part.chars += more.chars
                        part.fixed = common(part, more)
            if len(found) > 10_000:
                yield packed(found)
                found = {}
        yield packed(found)

    def packed(found: dict[str, dict[tuple, list[Part]]]) -> pa.RecordBatch:
        rows = [{"host": host, "parts": [vars(p) for p in reduce(align, shapes.values())]} for host, shapes in found.items()]
        return pa.RecordBatch.from_pylist(rows, schema)

    def merge(group: pa.Table) -> pa.Table:
        wrappers = sorted(([Part(**p | {"slots": tuple(p["slots"]), "fixed": tuple(p["fixed"])}) for p in w] for w in group["parts"].to_pylist()), key=repr)
        row = {"host": group["host"][0].as_py(), "parts": [vars(p) for p in reduce(align, wrappers)]}
        return pa.Table.from_pylist([row], schema)

    part = pa.struct([("slots", pa.list_(pa.string())), ("repeated", pa.bool_()), ("optional", pa.bool_()), ("chars", pa.int64()),
                      ("fixed", pa.list_(pa.int64()))])
    schema = pa.schema([("host", pa.string()), ("parts", pa.list_(part))])
    kind = "host string, parts array<struct<slots: array<string>, repeated: boolean, optional: boolean, chars: bigint, fixed: array<bigint>>>"
    return pages.select("host", "html").mapInArrow(partial, kind).groupBy("host").applyInArrow(merge, kind)


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url", output: str = "text") -> DataFrame:
    """Add ``output``, the main text of each whole page, its blocks joined by line breaks.

    Menus, headers (an article's own too), footers, side bars, notices, adverts,
    forms, scripts and comments are left out, character references are decoded
    and white space within a block becomes one space.  A null or empty page
    gives an empty text; pages without a host share one wrapper.  All other
    columns stay, whatever their names; one named ``output`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    page = F.coalesce(F.col(html), F.lit(""))
    wrappers = stored(infer_wrappers(pages.select(host.alias("host"), page.alias("html"))), "wrappers")

    @F.arrow_udf("string")
    def main_text(page: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array(["\n".join(text for _, text in main_blocks(list(page_blocks(value.as_py())), frozenset(fixed.as_py())))
                         for value, fixed in zip(page, template, strict=True)], pa.string())

    # A host may hold a third of all pages, so its pages meet the wrapper in several places.
    template = F.flatten(F.transform(F.filter("parts", lambda part: ~part["optional"]), lambda part: part["fixed"]))
    rules = wrappers.select("host", template.alias("template"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    keyed = pages.select(F.struct("*").alias("row"), page.alias("html"), host.alias("host"), F.pmod(F.xxhash64(page), F.lit(_SALTS)).cast("int").alias("salt"))
    texts = keyed.join(rules, ["host", "salt"]).withColumn("text", main_text("html", "template"))
    return texts.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c != output], F.col("text").alias(output))
