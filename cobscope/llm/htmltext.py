"""Main text of web pages: site templates are found by their recurrence and removed."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobscope.llm.units import chunks
from cobscope.session import cut_lineage

#: A comment, declaration or tag; quoted attribute values may hold a greater-than sign.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without content, elements whose content is no markup, and elements that start a new block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp noembed noframes".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that hold no article text, and words in class, id or role that say the same.
OTHER = frozenset("aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select style svg template textarea title video".split())
OTHER_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form gdpr
    masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted reactions related replies reply respond
    search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that only say that a name stands for a box: "comment-list" is one of comments, "related-work" is not one of related pages.
BOX_NAMES = frozenset(
    """area articles bar block box button buttons container form group icons inner item items link links list panel posts section signup
    stories teaser teasers widgets wrap wrapper""".split()
)
#: Elements whose id names their topic, as a target for links, and those that names alone never remove.
TOPICS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
WHOLE = frozenset("html body main article".split())
#: Elements that, without a name, are running text: inside articles they are no boxes of the site, however often they recur.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th td tr pre blockquote figcaption".split())
#: What a subtree can be: outside articles, a box inside one, or running text inside one.
OUTSIDE, BOX, TEXT = range(3)
#: An open element of these kinds ends where another of the same group starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    """A tag, the names in its class, id and role, and what it holds: elements and texts in page order."""

    tag: str
    names: frozenset[str] = frozenset()
    content: list = field(default_factory=list)
    key: int = 0
    inside: bool = False  # part of an article or main element
    aside: bool = False  # part of a block beside the page's own text
    holds: bool = False  # has an article or main element that is not aside


def name_words(tag: str, attributes: str) -> frozenset[str]:
    """The names in class, id and role, without those that tell a topic or, like "with-sidebar", say nothing about the element itself."""
    found = (m for m in NAMES.finditer(attributes) if tag not in TOPICS or m[1].lower() != "id")
    words = {w for m in found for w in (m[2] or m[3] or m[4] or "").lower().split()}
    return frozenset(w for w in words if not w.startswith(("with-", "has-", "no-", "category-", "tag-")))


@lru_cache(1 << 14)
def names_other(names: frozenset[str], strictly: bool) -> bool:
    """Do an element's names say that it holds no article text?

    Any part of a name can say so.  ``strictly``, as inside articles, a name must
    end in such a word or have only words for boxes beside it; "left-sidebar" may
    then describe the layout around an article.
    """
    for name in names:
        parts = re.split("[-_]+", name)
        ends = parts[-1] in OTHER_NAMES and parts[-1] != "sidebar" and "and" not in parts
        if not OTHER_NAMES.isdisjoint(parts) and (not strictly or ends or OTHER_NAMES | BOX_NAMES >= set(parts)):
            return True
    return False


def parse(page: str) -> Element:
    """Read a page as a tree; missing end tags are made up for and stray ones ignored."""
    root = Element("html")
    path, at = [root], 0
    while at < len(page):
        found = MARKUP.search(page, at)
        if found is None:
            path[-1].content.append(page[at:])
            break
        if found.start() > at:
            path[-1].content.append(page[at : found.start()])
        at = found.end()
        close, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if close:
            place = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if place:
                del path[place:]
            continue
        if tag in BLOCKS:
            ends = ENDS.get(tag, frozenset()) | {"p"}
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag in ends:
                    del path[i:]
                    break
                if path[i].tag in BLOCKS:
                    break
        element = Element(tag, name_words(tag, attributes) if attributes else frozenset())
        path[-1].content.append(element)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            stop = end.start() if end else len(page)
            element.content.append(page[at:stop])
            at = page.find(">", stop) + 1 or len(page)
        elif tag not in VOID:
            path.append(element)
    return root


def site_tree(page: str, host: str) -> list[Element]:
    """All elements of a page, each before those it holds, with the hash of its subtree and host."""
    order = [parse(page)]
    for element in order:
        for x in element.content:
            if isinstance(x, Element):
                x.inside = element.inside or x.tag in ("article", "main")
                x.aside = element.aside or (x.tag in OTHER and x.tag != "form") or (x.tag not in WHOLE and names_other(x.names, True))
                order.append(x)
    for element in reversed(order):
        seen = xxhash.xxh3_64(f"{host}\0{element.tag}\0{' '.join(sorted(element.names))}".encode())
        for x in element.content:
            if isinstance(x, Element):
                seen.update(f"\0{x.key}")
                element.holds |= x.holds or (x.tag in ("article", "main") and not x.aside)
            else:
                seen.update(f"\1{' '.join(x.split())}")
        element.key = seen.intdigest() - (1 << 63)
    return order


def is_other(x: Element) -> bool:
    """Do tag or names say that an element is no article text?  What holds the page's article stays, whatever its name."""
    return not x.holds and (x.tag in OTHER or (x.tag not in WHOLE and names_other(x.names, x.inside)) or (not x.inside and x.tag == "header"))


def subtrees(page: str, host: str) -> tuple[int, list[tuple[int, int, int]]]:
    """The hash of a page, and hash, kind and own characters of each block subtree that tags and names leave in it.

    A block's own characters are those outside the blocks it holds.
    """
    order = site_tree(page, host)
    _, kept = container(order, frozenset())
    own: dict[int, int] = {}
    found = {}
    for x in reversed(order):
        if id(x) in kept:
            own[id(x)] = sum(len(y.strip()) if isinstance(y, str) else own.get(id(y), 0) * (y.tag not in BLOCKS) for y in x.content)
    todo = [order[0]]
    for x in todo:
        todo += [y for y in x.content if isinstance(y, Element) and id(y) in kept]
        if x.tag in BLOCKS and x.tag not in ("html", "body"):
            found[x.key] = x.key, OUTSIDE if not x.inside else TEXT if x.tag in PROSE and not x.names else BOX, own[id(x)]
    return order[0].key, list(found.values())


def container(order: list[Element], templates: frozenset[int]) -> tuple[str, set[int]]:
    """The kind of element to read, and which elements stay.

    The kind is the first of article and main that has at least a third of the
    page's remaining text, or else html for all of it.
    """
    sizes: dict[int, tuple[int, int, int]] = {}  # text in all, in articles and in main elements
    for element in reversed(order):
        if element is not order[0] and (element.key in templates or is_other(element)):
            continue
        every = article = main = 0
        for x in element.content:
            if isinstance(x, str):
                every += len(x.strip())
            elif id(x) in sizes:
                own = sizes[id(x)]
                every, article, main = every + own[0], article + own[1], main + own[2]
        sizes[id(element)] = every, every if element.tag == "article" else article, every if element.tag == "main" else main
    every, article, main = sizes[id(order[0])]
    return "article" if 3 * article >= every > 0 else "main" if 3 * main >= every > 0 else "html", set(sizes)


def main_text(page: str, host: str = "", templates: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's articles, joined by blank lines.

    Subtrees in ``templates`` go, then what tags or names mark as no article
    text.  Where articles hold less than a third of what is left, as teasers do, the
    main element is read, or else the whole body.
    """
    order = site_tree(page, host)
    kind, kept = container(order, templates)
    blocks: list[str] = []
    line: list[str] = []
    todo: list = [(order[0], kind == "html")]
    while todo:
        x, read = todo.pop()
        if isinstance(x, str):
            line.append(x)
            continue
        if x is None or x.tag in BLOCKS:
            blocks.append("".join(line))
            line = []
        if x is None or id(x) not in kept:
            continue
        read = read or x.tag == kind
        if x.tag == "br":
            line.append(" ")
        if x.tag in BLOCKS:
            todo.append((None, read))
        todo += [(y, read) for y in reversed(x.content) if read or isinstance(y, Element)]
    blocks.append("".join(line))
    return "\n\n".join(text for b in blocks if (text := " ".join(html.unescape(b).split())))


def main_texts(pages: DataFrame, min_pages: int = 5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page; returns ``page_id, url, text``.

    Subtrees are hashed and counted per host.  Those on at least ``min_pages``
    pages of their host are its template and are deleted.  Inside ``article`` and
    ``main``, copies of an article recur as well.  There, only boxes go, and only
    pages count whose text without recurring parts differs and is at least a
    tenth of the whole.  Only hashes are counted and joined, so a host with a
    third of all pages is no hot group.

    A null page counts as empty and has an empty text; a null url is a host of its
    own.  Rows that repeat an id are separate pages.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][^:/]*:)?//([^/?#]*)", 1)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    id_type = rows.schema["page_id"].dataType.simpleString()

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, 2):
                found = [subtrees(page, host) for page, host in zip(texts, part.column(1).to_pylist(), strict=True)]
                ids = part.column(0).take(pa.array([i for i, (_, own) in enumerate(found) for _ in own], pa.int64()))
                columns = zip(*[(page, *x) for page, own in found for x in own], strict=True) if len(ids) else [[]] * 4
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names=["page_id", "page", "key", "kind", "size"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, 3):
                given = zip(texts, part.column(2).to_pylist(), part.column(4).to_pylist(), strict=True)
                found = pa.array([main_text(page, host, frozenset(keys or ())) for page, host, keys in given], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], names=["page_id", "url", "text"])

    keys = cut_lineage(rows.select("page_id", "host", "html").mapInArrow(hash_subtrees, f"page_id {id_type}, page long, key long, kind long, size long"))
    recurring = keys.groupBy("key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages).select("key", F.lit(True).alias("recurs"))
    inside, recurs = F.col("kind") != OUTSIDE, F.col("recurs").isNotNull()
    rest = inside & ~recurs & (F.col("size") > 0)
    per_page = cut_lineage(
        keys.join(recurring, "key", "left")
        .groupBy("page_id", "page")
        .agg(
            F.collect_set(F.when(recurs & (F.col("kind") == OUTSIDE), F.col("key"))).alias("outside"),
            F.collect_set(F.when(recurs & (F.col("kind") == BOX), F.col("key"))).alias("boxes"),
            F.sum(F.when(rest, F.shiftright("key", 20))).alias("rest"),
            F.sum(F.when(rest, F.col("size"))).alias("rest_size"),
            F.sum(F.when(inside, F.col("size"))).alias("size"),
        )
    )
    boxes = per_page.where(F.col("rest_size") * 10 >= F.col("size")).select(F.explode("boxes").alias("key"), "rest").distinct()
    site = boxes.groupBy("key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages).select("key")
    templates = per_page.select("page_id", F.explode("boxes").alias("key")).join(site, "key").select("page_id", "key")
    own = templates.unionAll(per_page.select("page_id", F.explode("outside").alias("key"))).groupBy("page_id").agg(F.collect_set("key").alias("keys"))
    return rows.join(own, "page_id", "left").select("page_id", "url", "host", "html", "keys").mapInArrow(extract, f"page_id {id_type}, url string, text string")
