"""Main text of web pages by template deduction over the pages of a host.

A page is a series of elements, each with the path of its enclosing elements, and of
text blocks. Paths and texts are tokens. Tokens of one host that occur the same number
of times in the same pages form an equivalence class. A class that holds at least two
tokens, one of them a path, over enough pages, belongs to the host's template; classes
nest as their paths do. Texts in such a class come from the template and not from the
author, if the rest of their pages differs: captures of one page share all their texts,
which are no template for that. What the template leaves open are slots: the main ones are those inside its
article element, where it has one, else all of the page. Template texts are left out
there too, whatever their elements are called. Slots whose texts differ from page to page
without being the author's, such as comments, are known by the tags and names of their
elements, and so is all furniture of hosts with too few pages for a template. A page that
doesn't follow its host's template is read by its own elements.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.session import checkpoint_dir

#: Pages that must share a class before its texts count as template.
MIN_PAGES = 8
#: Hosts whose templates may be sent to every task; more are joined by host.
MAX_BROADCAST_HOSTS = 20_000

#: Comments, elements whose content is no text, tags, and text up to the next markup.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg)(?![^\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements nested deeper are read as part of the one at this depth.
MAX_DEPTH = 256

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: A start tag ends open elements of these kinds, up to the given enclosing ones.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

#: Elements, roles and names that hold no article text.
ASIDE_TAGS = frozenset("nav footer aside form button select menu dialog head object audio video canvas".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promotion nav navbar navigation menu menus breadcrumb breadcrumbs"
    " sidebar footer cookie cookies consent gdpr notice notices notification popup modal overlay comment comments disqus replies reply respond share sharing social"
    " related recommended newsletter subscribe subscription signup login search pagination pager widget widgets".split()
)
#: A class or id is such a name if its other words only say where or what kind of box it is: site-footer, but not related-work.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content fixed floating form global group head header icon icons inner item items label"
    " left link links list main module nav outer page panel post posts primary right row secondary section site sticky story stories text title toggle top wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: These are page furniture only outside the article, where they may hold its title.
HEADER_NAMES = frozenset("header banner masthead topbar toolbar".split())


#: How surely an element holds no article text: names may mislead, and a form may wrap a whole page.
MAYBE, SURELY = 1, 2


@dataclass(frozen=True, slots=True)
class Element:
    tag: str
    path: str
    aside: int
    inner: int  # as aside, but by elements inside the innermost article or main part only
    level: int  # 2 inside an article, 1 inside the main part, else 0


@dataclass(slots=True)
class Block:
    path: str
    aside: int
    inner: int
    level: int
    text: str
    linked: bool
    heading: bool


def _is_named(given: str, names: frozenset[str]) -> bool:
    for one in given.split():
        words = set(re.findall("[a-z]+", one))
        if words & names and words <= names | LAYOUT_WORDS | ASIDE_NAMES:
            return True
    return False


def _element(tag: str, attributes: str, parent: Element) -> Element:
    given = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    called = f"{given.get('class', '')} {given.get('id', '')}"
    role = given.get("role", "")
    level = 2 if tag == "article" or given.get("itemprop") == "articlebody" else 1 if tag == "main" or role == "main" else 0
    outside = not parent.level and not level
    own = 0
    if (tag in ASIDE_TAGS and tag != "form") or role in ASIDE_ROLES or "hidden" in given or given.get("aria-hidden") == "true" or (tag == "header" and outside):
        own = SURELY
    elif tag == "form" or (tag not in HEADINGS | {"html", "body", "main"} and (_is_named(called, ASIDE_NAMES) or (outside and _is_named(called, HEADER_NAMES)))):
        own = MAYBE
    # Articles of one place share a path, whatever their classes say about their topic.
    label = tag if level else re.sub(r"\d+", "#", f"{tag}.{given.get('class', '')}")
    inner = own if level else max(own, parent.inner)
    return Element(tag, f"{parent.path}/{label}", max(own, parent.aside), inner, max(level, parent.level))


def blocks(page: str) -> tuple[list[Block], Counter[Element]]:
    """Text blocks of a page in order, and its elements other than inline ones."""
    stack = [Element("", "", 0, 0, 0)]
    deeper: Counter[str] = Counter()
    found: list[Block] = []
    parts: list[str] = []
    elements: Counter[Element] = Counter()
    linked = plain = 0

    def close() -> None:
        nonlocal linked, plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.tag not in INLINE)
            last = stack[-1]
            found.append(Block(holder.path, last.aside, last.inner, last.level, text, linked > plain, holder.tag in HEADINGS))
        parts.clear()
        linked = plain = 0

    for m in MARKUP.finditer(page):
        if text := m["text"]:
            parts.append(text)
            size = len(text.strip())
            if any(e.tag == "a" for e in stack[-3:]):
                linked += size
            else:
                plain += size
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in ("br", "wbr", "img"):
            parts.append(" " if tag != "wbr" else "")
            continue
        if m["end"]:
            if deeper[tag]:
                deeper[tag] -= 1
                close()
                continue
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if tag not in INLINE or (at and stack[at].aside != stack[at - 1].aside):
                close()
            if at:
                del stack[at:]
            continue
        if len(stack) > MAX_DEPTH:
            close()
            deeper[tag] += tag not in VOID
            continue
        element_ends, within = ENDS.get(tag, ({"p"}, {"table", "button", "object"}))
        new = _element(tag, m["attributes"], stack[-1])
        if tag not in INLINE or new.aside != stack[-1].aside:
            close()
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in within:
                    break
                if stack[i].tag in element_ends:
                    del stack[i:]
                    new = _element(tag, m["attributes"], stack[-1])
                    break
        if tag not in INLINE:
            elements[new] += 1
        if tag not in VOID:
            stack.append(new)
    close()
    if not any(e.level and not e.aside for e in elements):
        # Every article lies in something whose name or form looks like furniture: so the name misleads.
        holds = lambda x: x.level and x.aside == MAYBE
        elements = Counter({replace(e, aside=e.inner) if holds(e) else e: n for e, n in elements.items()})
        found = [replace(b, aside=b.inner) if holds(b) else b for b in found]
    return found, elements


def _text_token(block: Block) -> str:
    return xxhash.xxh64_hexdigest(f"{block.path}\0{block.text}")


def _main_elements(elements: Iterable[Element]) -> set[str]:
    """Paths of the elements that hold the article, or the main part if no article is marked."""
    own = [e for e in elements if e.level and not e.aside]
    top = max((e.level for e in own), default=0)
    paths = {e.path for e in own if e.level == top}
    return {p for p in paths if not any(p.startswith(f"{q}/") for q in paths)}


def _within(found: list[Block], main: set[str]) -> list[Block]:
    """Blocks inside the main elements, or anywhere if there are none, that no menu, notice or the like holds."""
    if not main:
        return [b for b in found if not b.aside]
    return [b for b in found if b.level and not b.aside and any(b.path[: len(m) + 1] in (m, f"{m}/") for m in main)]


def _without_template(found: list[Block], fixed: set[str]) -> list[Block]:
    """Blocks that are no template texts. A heading that opens a section of other text stays, on however many pages it recurs."""
    kept: list[Block] = []
    opens = False
    for b in reversed(found if fixed else []):
        recurs = _text_token(b) in fixed
        if not recurs or (b.heading and opens):
            kept.append(b)
        opens = not recurs and not b.heading and not b.linked
    return kept[::-1] if fixed else found


TOKEN = T.StructType([T.StructField("token", T.StringType()), T.StructField("times", T.IntegerType()), T.StructField("role", T.StringType()), T.StructField("rest", T.LongType())])


@F.arrow_udf(T.ArrayType(TOKEN))
def page_tokens(column: pa.Array) -> pa.Array:
    """Tokens of each page with their number in it; the role is text, main (holds the article) or path.

    ``rest`` stands for what else a text's page says: the hash of its longest other text.
    """
    out = []
    for page in column.to_pylist():
        found, elements = blocks(page or "")
        main = _main_elements(elements)
        open_texts = _within(found, main)
        longest = [*heapq.nlargest(2, {b.text for b in open_texts}, key=lambda t: (len(t), t)), "", ""]
        rests = [xxhash.xxh64_intdigest(t) >> 1 for t in longest]
        counts = Counter((_text_token(b), "text", rests[b.text == longest[0]]) for b in open_texts)
        for e, n in elements.items():
            counts[e.path, "main" if e.path in main and not e.aside else "path", None] += n
        out.append([{"token": t, "times": n, "role": role, "rest": rest} for (t, role, rest), n in counts.items()])
    return pa.array(out, pa.list_(pa.struct([("token", pa.string()), ("times", pa.int32()), ("role", pa.string()), ("rest", pa.int64())])))


@F.arrow_udf(T.StringType())
def main_text(column: pa.Array, slots: pa.Array, texts: pa.Array) -> pa.Array:
    """Text of the main slots, blocks joined by newlines."""
    out = []
    for page, main, fixed in zip(column.to_pylist(), slots.to_pylist(), texts.to_pylist()):
        found, elements = blocks(page or "")
        own = _main_elements(elements)
        main = own & set(main or ()) or own
        fixed = set(fixed or ())
        open_texts = [b for b in _within(found, main) if main or not b.linked]
        out.append("\n".join(b.text for b in _without_template(open_texts, fixed)))
    return pa.array(out, pa.string())


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Template of each host: paths of its main slots and tokens of its fixed texts.

    ``pages`` has page_id, host and html. Equal occurrence vectors are recognised by
    one hash per token, summed over pages, so no host is gathered in one task. A text is
    fixed only if it recurs beside ``MIN_PAGES`` different texts, however many pages have it.
    """
    tokens = pages.select("host", "page_id", F.explode(page_tokens("html")).alias("t")).select("host", "page_id", "t.*")
    beside = tokens.groupBy("host", "token", "role", "rest").agg(F.count("*").alias("pages"), F.sum(F.xxhash64("page_id", "times").cast("decimal(20,0)")).alias("vector"))
    vectors = beside.groupBy("host", "token", "role").agg(F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(28,0)")).alias("vector"), F.count("*").alias("rests"))
    recurring = vectors.where((F.col("pages") >= MIN_PAGES) & ((F.col("role") != "text") | (F.col("rests") >= MIN_PAGES)))
    classes = recurring.groupBy("host", "pages", "vector").agg(
        F.collect_list(F.when(F.col("role") == "main", F.col("token"))).alias("slots"),
        F.collect_list(F.when(F.col("role") == "text", F.col("token"))).alias("texts"),
        F.count("*").alias("size"),
        F.bool_or(F.col("role") != "text").alias("has_path"),
    )
    valid = classes.where("has_path AND size > 1 AND size(slots) + size(texts) > 0")
    return valid.groupBy("host").agg(F.flatten(F.collect_list("slots")).alias("slots"), F.flatten(F.collect_list("texts")).alias("texts"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html).

    One row per page: page_id, url, ``text`` and ``n_chars``. A null page, or one
    without article text, has an empty text. Pages without a host form a host of
    their own.
    """
    checkpoint_dir(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))).alias("host"))
    templates = deduce_templates(hosted).checkpoint()
    few = templates.limit(MAX_BROADCAST_HOSTS + 1).count() <= MAX_BROADCAST_HOSTS
    found = hosted.join(F.broadcast(templates) if few else templates, "host", "left")
    return found.select("page_id", "url", main_text("html", "slots", "texts").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
