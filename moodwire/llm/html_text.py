"""Main text of web pages, without what a site repeats on its pages.

Elements that are never article text are recognised by tag, role or class. Of
what is left, every element's subtree is hashed and counted per host, over pages
that differ in content; subtrees that recur on a good share of a host's pages
belong to the site's template and go, too. Articles also repeat things, such as
the ingredients of recipes or the questions of interviews. So inside the main text
a recurring block only goes if nothing of the page's own stands before or after it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.shared import stored
from moodwire.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold article text.
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "menu", "dialog", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu"}
#: Whole names of classes and ids, with hyphens for underscores, that mark adverts, notices, menus and sidebars.
DROPPED_NAMES = set("""
    ad ads advert adverts advertisement advertising ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper sponsor sponsored
    sponsored-content promo promotion promo-box cookie cookies cookie-bar cookie-banner cookie-consent cookie-notice consent gdpr notice
    popup modal newsletter newsletter-box newsletter-form newsletter-signup subscribe subscribe-box signup signup-form paywall sidebar
    sidebar-left sidebar-right left-sidebar right-sidebar widget widgets widget-area related related-articles related-content related-links
    related-posts related-stories recommended recommendations share share-bar share-buttons share-links sharing sharedaddy social social-bar
    social-icons social-links social-media social-share breadcrumb breadcrumbs nav navbar navigation main-nav main-navigation site-navigation
    post-navigation nav-links menu main-menu footer page-footer site-footer site-header masthead pagination pager
""".split())
#: Names of blocks that hold reader comments, such as user-comments or comment-body, but not page-with-comments.
COMMENTS = re.compile(r"(?!(?:.*-)?(?:no|has|with|without)-)(?:[a-z0-9]+-)*comments?"
                      r"(?:-(?:\d+|area|block|body|box|container|content|form|inner|item|list|section|text|thread|wrapper))*"
                      r"|reply|replies|respond|disqus|disqus-thread")
#: A form around one of these is the frame of the whole page, as some server frameworks write it.
FRAMED = {"article", "main", "nav", "h1"}
#: Elements inside a line; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Running text. Articles may quote each other, so in an article these alone are never taken for a template.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "br", "hr", "img"}
#: Parts of lists and tables belong to a template only together with the whole list or table.
PARTS = {"li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "figcaption", "summary"}
#: What a new element of the same kind closes, if it was left open.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}


@lru_cache(maxsize=4096)
def _named(names: str, block: bool) -> tuple[bool, bool]:
    """Whether classes and ids mark something to drop, and whether that is reader comments."""
    words = names.lower().replace("_", "-").split()
    comments = block and any(map(COMMENTS.fullmatch, words))
    return comments or not DROPPED_NAMES.isdisjoint(words), comments


class Element:
    __slots__ = ("tag", "kind", "never", "dropped", "comments", "parts", "parent")

    def __init__(self, tag: str, parent: Element | None, kind: str = "", never: bool = False, named: bool = False, comments: bool = False):
        self.tag, self.kind, self.parent, self.parts = tag, kind or tag, parent, []
        self.never, self.dropped, self.comments = never, never or named, comments

    def around(self) -> Iterator[Element]:
        """This element and all that it stands in."""
        at = self
        while at is not None:
            yield at
            at = at.parent

    def inside(self) -> Iterator[Element]:
        """This element and all elements in it that are not dropped."""
        todo = [self]
        while todo:
            at = todo.pop()
            yield at
            todo += [x for x in at.parts if isinstance(x, Element) and not x.dropped]


class PageTree(HTMLParser):
    """Builds the element tree of a page, closing what pages leave open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.found: dict[str, list[Element]] = {"article": [], "main": []}
        self.feed(html)
        self.close()
        self._keep_longest()

    def _keep_longest(self) -> None:
        """No name drops the page's longest article, or else main element, nor what it stands in."""
        for found in self.found.values():
            if found := [x for x in found if not any(at.never for at in x.around())]:
                found = [x for x in found if not any(at.comments for at in x.around())] or found
                for at in max(found, key=lambda x: len(_raw_text(x)) if len(found) > 1 else 0).around():
                    at.dropped = False
                return

    def main_elements(self) -> list[Element]:
        """The articles; without any the main elements, else the whole page."""
        for found in self.found.values():
            live = [x for x in found if not any(at.dropped for at in x.around())]
            if outer := [x for x in live if not any(at.kind == x.kind for at in x.parent.around())]:
                return outer
        return [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._close({"p"}, {"div", "section", "article", "main", "li", "td", "th", "blockquote", "aside", "nav"})
        if tag in _SIBLINGS:
            self._close(_SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        named = {k: v or "" for k, v in attrs}
        role = named.get("role", "").lower()
        kind = role if role in self.found else tag
        at = Element(tag, self.open, kind, tag in DROPPED or "hidden" in named or role in DROPPED_ROLES,
                     *_named(f"{named.get('class', '')} {named.get('id', '')}", tag not in INLINE))
        self.open.parts.append(at)
        if kind in FRAMED:
            for form in self.open.around():
                if form.tag == "form" and not any(x.kind == "article" for x in form.around()):
                    form.never = form.dropped = False
        if kind in self.found:
            self.found[kind].append(at)
        elif tag == "header" and self.open.tag in ("html", "form"):
            at.never = at.dropped = True  # a page's own header is no article text
        if tag not in VOID:
            self.open = at

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag not in INLINE else {"p", "div", "li", "td", "article", "section"})

    def _close(self, tags: Collection[str], limits: Collection[str]) -> None:
        """Close up to the nearest open element of these tags, unless a limit comes first."""
        at = self.open
        while at.parent is not None and at.tag not in tags and at.tag not in limits:
            at = at.parent
        if at.parent is not None and at.tag in tags:
            self.open = at.parent

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _raw_text(at: Element) -> str:
    """The text in an element, with line ends between blocks."""
    out, todo = [], at.parts[::-1]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.dropped:
            edge = [] if x.tag in INLINE else ["\n"]
            todo += [*edge, *reversed(x.parts), *edge]
    return "".join(out)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def subtrees(page: PageTree) -> list[tuple[Element, int, bool]]:
    """The elements that could be part of a template, with signed 64-bit hashes
    of their tags and text, and whether they stand in the main text.

    These are all blocks with text, but not parts of lists and tables, running
    text inside an article, nor a page's only article and what it stands in."""
    found, hashes = [], {}
    main = page.main_elements()
    within = {id(y) for x in main if x is not page.root for y in x.inside()} - set(map(id, main))
    frame = {id(at) for x in main for at in x.around()}
    several = set(map(id, main)) if len(main) > 1 else set()
    for x in reversed(list(page.root.inside())):  # inner elements come first
        parts = [" ".join(p.split()) if isinstance(p, str) else hashes.get(id(p), "") for p in x.parts]
        if not any(parts):
            continue
        key = _hash(f"<{x.tag}>" + "\0".join(parts))
        hashes[id(x)] = f"<{key}>"
        if x.tag in INLINE or x.tag in PARTS or id(x) in within and x.tag in PROSE:
            continue
        if id(x) not in frame or id(x) in several:
            found.append((x, key, id(x) in within))
    return found


def template_candidates(html: str | None) -> tuple[int, set[tuple[int, bool]]]:
    """A hash of the page's main text, and of all subtrees that could be part of
    a template, with whether they stand in that text."""
    page = PageTree(html or "")
    content = _hash(" ".join(" ".join(map(_raw_text, page.main_elements())).split()))
    return content, {(key, within) for _, key, within in subtrees(page)}


def _drop_templates(page: PageTree, templates: Collection[int]) -> None:
    """Drop recurring articles, recurring groups of blocks on pages without an
    article, and recurring blocks before the first or after the last own text."""
    main = page.main_elements()
    recurring = {id(x) for x, key, _ in subtrees(page) if key in templates}
    for top in main:
        top.dropped = top.dropped or id(top) in recurring
        around, todo = [], [(p, None) for p in reversed(top.parts)]  # for each piece of text the recurring block that it stands in
        while todo:
            x, block = todo.pop()
            if isinstance(x, str):
                around += [block] if x.strip() else []
            elif not x.dropped:
                if block is None and id(x) in recurring:
                    block = x
                    if top is page.root and sum(isinstance(p, Element) and p.tag not in INLINE for p in x.parts) > 1:
                        x.dropped = True
                        continue
                todo += [(p, block) for p in reversed(x.parts)]
        for side in (around, reversed(around)):
            for block in side:
                if block is None:
                    break
                block.dropped = True


def main_text(html: str | None, templates: Collection[int] = ()) -> str:
    """Text of the main elements without the template's subtrees; white space is single spaces."""
    page = PageTree(html or "")
    main = page.main_elements()
    if templates:
        _drop_templates(page, templates)
    return " ".join(" ".join(_raw_text(x) for x in main if not x.dropped).split())


def extract_text(pages: DataFrame, min_share: float = 0.2, min_pages: int = 3, min_share_within: float = 0.5) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A subtree belongs to a host's template if it occurs on at least `min_share`
    of the host's pages, or `min_share_within` if it stands inside their main text, and on
    `min_pages` of them. Pages with the same content count once. All articles of a page are kept.
    A null page has an empty text; pages whose url has no
    host are counted together. Rows that share a page_id share the subtrees
    that are deleted."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("page_id", "host", "html"))
            found = []
            for page, host, html in zip(*columns):
                content, keys = template_candidates(html)
                found += [(page, host, content, *x) for x in ((None, False), *keys)]  # one row without a subtree counts the page
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, kinds)],
                                             ["page_id", "host", "content", "subtree", "within"])

    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    seen = stored(rows.select("page_id", F.coalesce(host, F.lit("")).alias("host"), "html")
                  .mapInArrow(hashes, "page_id long, host string, content long, subtree long, within boolean"), "subtrees")
    counts = stored(seen.drop("page_id").distinct().groupBy("host", "subtree", "within").agg(F.count("*").alias("n"))
                    .where(F.col("subtree").isNull() | (F.col("n") >= min_pages)), "subtree-counts")
    whole = counts.where("subtree is null").select("host", F.col("n").alias("pages"))
    share = F.when(F.col("within"), min_share_within).otherwise(min_share)
    common = (counts.where("subtree is not null").join(whole, "host").where(F.col("n") >= F.col("pages") * share)
              .select("host", "subtree", "within"))
    # Stored, so that its size decides whether the join broadcasts it.
    marks = stored(seen.join(common, ["host", "subtree", "within"]).groupBy(F.col("page_id").alias("_page"))
                   .agg(F.collect_set("subtree").alias("templates")), "templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html, set(t or ())) for html, t in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                              pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.join(marks, rows["page_id"].eqNullSafe(marks["_page"]), "left").drop("_page").mapInArrow(
        texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
