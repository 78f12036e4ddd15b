"""The main text of web pages, without the templates of their sites.

Element subtrees are hashed and counted per host: a subtree that recurs on a large share of the pages of a
host belongs to the site's template, not to a page. Template subtrees are deleted, and so is what its
markup declares to be no article text: navigation, headers, footers, asides, forms, scripts, styles,
adverts, notices and reader comments. Where a page marks its article, only that part is read. Boxes of the
template are deleted in it too, but repeated prose (paragraphs, headings, quotes) stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.sources.store import materialize
from larder.sources.tables import read_table

# An attribute's value may hold ">" between quotes, which count as such only after "=".
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:_.-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE
)
_OPEN_COMMENT = re.compile(r"<!--.*", re.DOTALL)
# Elements whose content is no markup of the page; a browser reads the first two to the end if nothing closes them.
_RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in "script style template textarea title noscript iframe svg".split()}
_RAW_TO_END = ("script", "style")
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_BLOCKS = set("address article blockquote dd details div dl dt fieldset figure h1 h2 h3 h4 h5 h6 hr li main ol p pre section table ul".split())
_NO_TEXT = set("head nav header footer aside form button select dialog menu audio video canvas object".split())
# Elements that stay in a marked article however often they recur.
_PROSE = set("article main p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption td th tr".split())
# Names in class, id and role attributes of parts that hold no article text.
_NO_ARTICLE = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that tell which part of such a box it is, or where: with a name from above they mean the same box.
_BOX_PARTS = set(
    "area bar block body bottom box button buttons center col column container content fixed form global group head inner "
    "item items left link links list main outer page panel primary region right row section secondary signup site slot "
    "space sticky text thread title top unit wrap wrapper zone".split()
)
_ARTICLE_PARTS = set("article articles entry entries post posts stories story".split())


@lru_cache(maxsize=10_000)
def _no_article(name: str) -> bool:
    """Whether a name such as "sidebar", "comment-list" or "siteFooter" marks a part without article text.

    "share-price" doesn't, and the header of a post belongs to it.
    """
    if name.lower() in _NO_ARTICLE:
        return True
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    told = words & _NO_ARTICLE
    rest = words - told - _BOX_PARTS
    return bool(told) and (not rest or "header" not in told and rest <= _ARTICLE_PARTS)


class _Element:
    __slots__ = ("name", "dropped", "article", "children", "hash")

    def __init__(self, name: str, dropped: bool):
        self.name, self.dropped, self.article, self.children, self.hash = name, dropped, False, [], 0


def _parse(page: str) -> _Element:
    """The tree of a page's elements and texts. Unclosed elements end with their parent or successor."""
    root = _Element("", False)
    stack, opened = [root], Counter()
    solid = [0]  # where in the stack the elements stand that are not inline
    at, last_end, unclosed = 0, page.rfind(">"), set()

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            opened[stack.pop().name] -= 1
            if solid[-1] == len(stack):
                solid.pop()

    while tag := (_TAG if at <= last_end else _OPEN_COMMENT).search(page, at):
        if tag.start() > at:
            stack[-1].children.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower() if tag.re is _TAG else ""
        if not name:
            continue
        if tag[1]:
            if opened[name]:
                while stack[-1].name != name:
                    close(len(stack) - 1)
                close(len(stack) - 1)
            continue
        empty = name in _VOID or tag[3].endswith("/")
        if name in _RAW:
            end = None if empty or name in unclosed else _RAW[name].search(page, at)
            if end:
                at = end.end()
            elif not empty:
                unclosed.add(name)
                at = len(page) if name in _RAW_TO_END else at
            continue
        if name in _BLOCKS:  # a block ends an open paragraph and the inline elements in it
            inner = solid[-1]
            if stack[inner].name == "p" or name == stack[inner].name == "li":
                close(inner)
        words = [w for m in _ROLE.finditer(tag[3]) for w in (m[1] or m[2] or m[3] or "").split()]
        # The names on a whole page or article tell what it has beside its text, such as a sidebar.
        whole = name in ("html", "body", "main") or name == "article" and not opened["article"]
        element = _Element(name, name in _NO_TEXT or not whole and any(map(_no_article, words)))
        element.article = name in ("article", "main") or "main" in words and name not in ("html", "body")
        stack[-1].children.append(element)
        if not empty:
            if name not in _INLINE:
                solid.append(len(stack))
            stack.append(element)
            opened[name] += 1
    if at < len(page):
        # What follows the last tag is text, unless it is a tag that was cut off.
        stack[-1].children.append(re.sub(r"<[/!?a-zA-Z][^>]*\Z", "", page[at:]))
    return root


def _articles(root: _Element) -> list[_Element]:
    """The outermost marked articles of a page; those in dropped parts (such as comments) don't count."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        if element.article:
            found.append(element)
        else:
            stack.extend(c for c in reversed(element.children) if isinstance(c, _Element) and not c.dropped)
    return found


def _hash_subtrees(root: _Element) -> set[int]:
    """Hash every element by its name and content; return the hashes of blocks that hold text."""
    found, stack = set(), [(root, False)]
    while stack:
        element, ready = stack.pop()
        if not ready:
            stack.append((element, True))
            stack.extend((c, False) for c in element.children if isinstance(c, _Element))
            continue
        parts = [" ".join(c.split()) if isinstance(c, str) else str(c.hash) if c.hash else "" for c in element.children]
        content = "\x00".join(p for p in parts if p)
        if content:
            element.hash = xxhash.xxh3_64_intdigest(f"{element.name}\x00{content}") >> 1 or 1
            if element.name not in _INLINE and element is not root:
                found.add(element.hash)
    return found


def _text(roots: list[_Element], template: set[int], spared: set[str] = frozenset()) -> str:
    """Blocks of text in page order, one per line, without template subtrees other than ``spared`` elements."""
    blocks, open_block = [], []

    def close():
        if text := " ".join(html.unescape("".join(open_block)).split()):
            blocks.append(text)
        open_block.clear()

    stack: list = list(reversed(roots))
    while stack:
        node = stack.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            open_block.append(node)
        elif node.dropped and node not in roots or node.hash in template and node.name not in spared:
            continue
        elif node.name == "br":
            open_block.append(" ")
        elif node.name in _INLINE:
            stack.extend(reversed(node.children))
        else:
            close()
            stack.append(None)
            stack.extend(reversed(node.children))
    close()
    return "\n".join(blocks)


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(
    pages: DataFrame, template_pages: int = 5, template_share: float = 0.5, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the article text of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by a line feed in page order. Subtrees found on at least ``template_pages`` different pages of the host,
    and on at least the share ``template_share`` of them, are deleted; exact copies of a page count once. In
    a marked article that holds for boxes only, not for prose, and not if no text would be left.

    Returns every row with all its columns in the struct ``row``, and beside it ``main_text`` (empty if
    there is none). A null or empty page has no text; pages without a readable host are one host.
    Malformed markup is read as far as it goes: unclosed elements end with their parent.
    """

    def subtrees(batches):
        for batch in batches:
            found = []
            for page in batch.column(2).to_pylist():
                found.append(sorted(_hash_subtrees(_parse(page or ""))))
            arrays = [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["host", "content", "subtrees"])

    hashed = pages.select(_host(url_col).alias("host"), F.xxhash64(html_col).alias("content"), html_col)
    hashed = materialize(hashed.mapInArrow(subtrees, "host string, content long, subtrees array<long>"), "subtrees")
    distinct = hashed.dropDuplicates(["host", "content"])
    sizes = distinct.groupBy("host").agg(F.count("*").alias("all"))
    recurring = distinct.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    recurring = recurring.where(F.col("pages") >= template_pages).join(sizes, "host")
    template = recurring.where(F.col("pages") >= template_share * F.col("all"))
    # A host's template has at most 1 / template_share times the subtrees of a page.
    template = materialize(template.groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")

    @F.arrow_udf("string")
    def main_text(texts: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for page, template in zip(texts.to_pylist(), templates.to_pylist()):
            root = _parse(page or "")
            articles = _articles(root)
            if template:
                _hash_subtrees(root)
            if articles:
                out.append(_text(articles, set(template or ()), _PROSE) or _text(articles, set()))
            else:
                out.append(_text([root], set(template or ())))
        return pa.array(out, pa.string())

    rows = pages.select(F.struct("*").alias("row"), _host(url_col).alias("host"))
    joined = join_small(rows, template, "host", "left")
    return joined.select("row", main_text(F.col(f"row.`{html_col}`"), "template").alias("main_text"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
