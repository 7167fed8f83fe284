"""The main text of web pages, found by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, less with each level; an element loses points by the share of its
text that stands in links. The best element is the article, or the `article`
element around it; what stands beside it stays too, unless it is mostly links. Menus,
headers and footers, sidebars, notices, adverts, forms, scripts and comments
are left out by their element or its class, id or role, unless such an element
turns out to be a wrapper around the article.

Nulls and edge cases: a null or empty page, or one without text, gives an empty
text; elements left open end where their parent does; repeated rows are handled
alike; pages are read whole in linear time; extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

#: A comment, a declaration, or a tag. Quotes only hold a value together behind an equals sign.
MARKUP = re.compile(r"""<!--|<[!?][^>]*+(>?)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(>?)""")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"hr", "br", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
LEFT_OUT = {"nav", "footer", "aside", "dialog", "menu", "button", "select", "svg", "head", "object", "canvas"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "li", "td", "th", "pre", "blockquote", "dd", "dt", "figcaption"}
BLOCKS = PARAGRAPHS | LEFT_OUT - {"button", "select", "svg"} | {
    "html", "body", "div", "main", "article", "section", "header", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "tr",
    "figure", "form", "fieldset", "address", "center", "details", "summary", "hr",
}
#: An opening tag ends an open element of these.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in a class, id or role that mark what isn't the article.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "menu", "nav", "navbar", "navigation", "breadcrumb",
    "breadcrumbs", "sidebar", "side", "footer", "header", "masthead", "topbar", "cookie", "cookies", "consent", "notice", "alert", "popup",
    "modal", "overlay", "comment", "comments", "disqus", "replies", "reply", "share", "sharing", "social", "related", "recommended",
    "subscribe", "newsletter", "signup", "login", "search", "widget", "pagination", "pager", "copyright", "toolbar", "complementary",
    "contentinfo", "skip", "hidden",
}
#: Those of them that mark replies, which can be longer than the article.
REPLY_WORDS = {"comment", "comments", "disqus", "replies", "reply"}
#: Those that also count inside an article, where others often are names of its parts or of their looks.
CLEAR_WORDS = REPLY_WORDS | {
    "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "share", "sharing", "social", "newsletter", "subscribe", "signup", "related",
    "recommended", "breadcrumb", "breadcrumbs", "cookie", "cookies", "pagination", "navigation",
}


def _side_words(attributes: str, inside: bool) -> set[str]:
    """Marks of side elements; inside an article only clear ones, and of names only whole ones like `sidebar`."""
    found = set()
    for m in NAMED.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            known = SIDE_WORDS.intersection(words)
            found |= known & CLEAR_WORDS if inside and len(words) > 1 else known
    return found


class Tree:
    """Block elements in page order, each after its parent, and the text blocks between their tags."""

    def __init__(self, page: str) -> None:
        self.parent, self.tag, self.out = [0], ["html"], [False]
        #: Elements that may stand beside the article, by their class words; whether they do shows when all is read.
        self.side: dict[int, set[str]] = {}
        #: `main` elements and articles that aren't part of another or a reply.
        self.articles: list[int] = []
        self.blocks: list[tuple[int, str, int]] = []
        self._stack, self._open = [0], Counter()
        self._text: list[str] = []
        self._linked = 0
        self._read(page)

    def _flush(self) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self._close("head")  # text ends a head that was left open
            if text and not self.out[self._stack[-1]]:
                self.blocks.append((self._stack[-1], text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while True:
                top = self.tag[self._stack.pop()]
                self._open[top] -= 1
                if top == tag:
                    return

    def _read(self, page: str) -> None:
        at, links, hushed = 0, 0, ""
        while m := MARKUP.search(page, at):
            if m.start() > at and not hushed:
                piece = page[at : m.start()]
                self._text.append(piece)
                self._linked += len(piece) if links else 0
            at = m.end()
            if m[0] != "<!--" and not (m[1] or m[5]):  # no tag, as it never ends
                at = m.start()
                break
            if m[0] == "<!--":
                at = page.find("-->", at) + 3
                if at < 3:
                    at = len(page)
                continue
            if not m[3]:
                continue
            tag, closing = m[3].lower(), bool(m[2])
            if hushed:  # inside a button or drawing, until it ends
                hushed = "" if closing and tag == hushed else hushed
            elif tag in RAW and not closing:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                self._text.append(" ")
            elif tag in ("button", "select", "svg") and not closing:
                hushed = "" if m[4].endswith("/") else tag
            elif tag in BLOCKS:
                self._flush()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, m[4])
        if not hushed:
            self._text.append(page[at:])
        self._flush()

    def _start(self, tag: str, attributes: str) -> None:
        if self.tag[self._stack[-1]] == "p":
            self._close("p")
        if self.tag[self._stack[-1]] in CLOSES.get(tag, ()):
            self._close(self.tag[self._stack[-1]])
        if tag in VOID:
            return
        if tag != "head":
            self._close("head")
        above = self._stack[-1]
        inside = bool(self._open["article"] or self._open["main"])
        words = _side_words(attributes, inside) if attributes and not (inside and tag in PARAGRAPHS) else set()
        out = tag in LEFT_OUT
        if tag == "header":  # an article's own header holds its title
            out = not self._open["article"] and not self._open["main"]
        elif tag == "main" or tag == "article" and not self._open["article"] and not words & REPLY_WORDS:
            self.articles.append(len(self.tag))
        elif tag == "form" or words and tag not in ("html", "body", "article"):
            self.side[len(self.tag)] = words
        self.parent.append(above)
        self.tag.append(tag)
        self.out.append(self.out[above] or out)
        self._stack.append(len(self.tag) - 1)
        self._open[tag] += 1


def _share(text: str) -> float:
    """A paragraph's points."""
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _article_blocks(tree: Tree) -> list[tuple[int, str, int]]:
    """The text blocks outside side elements. One that holds an article, or without any most of the page's unlinked text, is a wrapper."""
    if not tree.side:
        return tree.blocks
    n = len(tree.tag)
    worth, holds, opening = [0.0] * n, [False] * n, [False] * n
    for node, text, in_links in tree.blocks:
        worth[node] += _share(text) * (1 - in_links / len(text))
    for k in range(n - 1, 0, -1):
        worth[tree.parent[k]] += worth[k]
    largest = max((worth[k] for k in tree.articles if tree.tag[k] == "article"), default=0)
    for k in tree.articles:  # teasers of other articles are much shorter
        holds[k] = worth[k] > 0 and (tree.tag[k] == "main" or 2 * worth[k] >= largest)
    marked = any(holds)
    for tag in ("h1", "p"):  # replies come after these
        first = next((node for node, _, _ in tree.blocks if tree.tag[node] == tag), 0)
        opening[first] = True
    for k in range(n - 1, 0, -1):
        holds[tree.parent[k]] |= holds[k]
        opening[tree.parent[k]] |= opening[k]
    out = [False] * n
    for k in range(1, n):
        words = tree.side.get(k)
        wraps = words is None or (holds[k] or not marked and 2 * worth[k] > worth[0]) and (opening[k] or not words & REPLY_WORDS)
        out[k] = out[tree.parent[k]] or not wraps
    return [block for block in tree.blocks if not out[block[0]]]


def _without_menus(tree: Tree, blocks: list[tuple[int, str, int]], best: int) -> list[tuple[int, str, int]]:
    """Leave out lists of links before the running text, and after it where no heading or colon leads to them and the article has ended."""
    n = len(tree.tag)
    lists, inside = [0] * n, [False] * n
    for k in range(1, n):
        above = tree.parent[k]
        lists[k] = lists[above] or (k if tree.tag[k] in ("ul", "ol", "li") else 0)
        inside[k] = inside[above] or k == best and tree.tag[k] != "body"
    chars, linked = Counter(), Counter()
    for node, text, in_links in blocks:
        chars[lists[node]] += len(text)
        linked[lists[node]] += in_links
    menus = {k for k in chars if k and linked[k] > 0.8 * chars[k]}
    if not menus:
        return blocks
    running = [k for k, (node, _, _) in enumerate(blocks) if lists[node] not in menus]
    first = next((k for k in running if inside[blocks[k][0]] or tree.tag[blocks[k][0]] not in HEADINGS), len(blocks))
    last = running[-1] if running else -1
    led_to = last >= 0 and (tree.tag[blocks[last][0]] in HEADINGS or blocks[last][1].endswith(":"))
    return [
        block for k, block in enumerate(blocks)
        if lists[block[0]] not in menus or first < k and (k < last or led_to or inside[block[0]])
    ]


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line."""
    tree = Tree(page)
    blocks = _article_blocks(tree)
    n = len(tree.tag)
    points, chars, linked = [0.0] * n, [0] * n, [0] * n
    for node, text, in_links in blocks:
        chars[node] += len(text)
        linked[node] += in_links
        share = _share(text)
        at = tree.parent[node] if tree.tag[node] in PARAGRAPHS else node
        for level in (1, 2, 3):
            points[at] += share / level
            if not at:
                break
            at = tree.parent[at]
    for k in range(n - 1, 0, -1):
        chars[tree.parent[k]] += chars[k]
        linked[tree.parent[k]] += linked[k]
    score = [p * (1 - links / max(c, 1)) for p, links, c in zip(points, linked, chars)]
    best = max(range(n), key=score.__getitem__)
    around = best
    while around and tree.tag[around] not in ("article", "main"):
        around = tree.parent[around]
    best = around or best
    while best and not around and chars[tree.parent[best]] == chars[best]:  # a wrapper's neighbours are the article's
        best = tree.parent[best]
    level = tree.parent[best] if best else -1
    kept = [False] * n
    for k in range(n):
        beside = k and tree.parent[k] == level and (tree.tag[k] in HEADINGS | {"ul", "ol"} or 2 * linked[k] < chars[k] or score[k] >= 0.2 * score[best] > 0)
        kept[k] = k == best or bool(beside) or bool(k) and kept[tree.parent[k]]
    shown = [block for block in blocks if kept[block[0]] or block[0] == level and 2 * block[2] < len(block[1])]
    return "\n".join(text for _, text, _ in _without_menus(tree, shown, best))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page."""
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
