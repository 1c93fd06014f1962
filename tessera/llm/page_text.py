"""Readable text of web pages, laid out as a browser would show it.

A small tree builder closes the tags that HTML lets authors leave out. A walk
over the tree then skips what is not shown, keeps blocks apart, marks list
items and lines up the cells of tables.

What is shown follows the ``hidden`` attribute and the ``display`` and
``visibility`` of style attributes and of the page's own style sheets. Of those,
rules for single elements count (``p``, ``.note``, ``div#menu.closed``); rules
that depend on other elements, on states or on a medium are left aside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import read

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title datalist iframe object svg canvas audio video".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure article section".split())
LINES = set("div li dt dd tr address aside body caption details fieldset figcaption footer form header html main nav option summary hr".split())
# an opening tag closes these open ones, unless one of the second set stands between
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
DECLARATION = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
BRACE = re.compile(r"([{}])")
SELECTOR = re.compile(r"(?:\*|[a-z][a-z0-9]*)?(?:[.#][\w-]+)*", re.I)
PART = re.compile(r"[.#]?[\w-]+")
SPACE = re.compile(r"[ \t\r\n\f]+")
WIDEST = 40  # longer cells don't set the width of their column


class Node:
    __slots__ = ("tag", "inside", "attrs")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs = tag, attrs
        self.inside: list[Node | str] = []


class Styles:
    """Which elements are displayed and visible, by a page's style sheets."""

    def __init__(self) -> None:
        self.rules: dict[str, list[tuple]] = {}
        self.count = 0

    def read(self, sheet: str) -> None:
        """Add the rules of one style sheet."""
        depth, selectors = 0, ""
        pieces = BRACE.split(COMMENT.sub(" ", sheet))
        for before, brace in zip(pieces[::2], pieces[1::2]):
            if brace == "{":
                depth += 1
                if depth == 1:
                    selectors = before.rpartition(";")[2]
            elif depth:
                if depth == 1 and "@" not in selectors:
                    self._add(selectors, before)
                depth -= 1

    def _add(self, selectors: str, body: str) -> None:
        declared = DECLARATION.findall(body)
        for selector in selectors.split(",") if declared else []:
            selector = selector.strip()
            if not selector or not SELECTOR.fullmatch(selector):
                continue
            parts = [part if part[0] in ".#" else part.lower() for part in PART.findall(selector)] or ["*"]
            ids, classes = (sum(part[0] == sign for part in parts) for sign in "#.")
            self.count += 1
            for name, value, important in declared:
                rank = (bool(important), False, ids, classes, len(parts) - ids - classes, self.count)
                self.rules.setdefault(parts[-1], []).append((set(parts), name.lower(), rank, value.lower()))

    def of(self, node: Node) -> dict[str, str]:
        """The ``display`` and ``visibility`` that are declared for an element."""
        found: dict[str, tuple] = {}
        if self.rules:
            own = {"*", node.tag, *("." + name for name in (node.attrs.get("class") or "").split()), "#" + (node.attrs.get("id") or "")}
            for part in own:
                for parts, name, rank, value in self.rules.get(part, ()):
                    if parts <= own:
                        found[name] = max(found.get(name, ()), (rank, value))
        for name, value, important in DECLARATION.findall(node.attrs.get("style") or ""):
            found[name.lower()] = max(found.get(name.lower(), ()), ((bool(important), True), value.lower()))
        return {name: value for name, (_, value) in found.items()}


class TreeBuilder(HTMLParser):
    """Builds a tree from any markup, well formed or not."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where each open tag stands, innermost last
        self.styles = Styles()

    def _last(self, tags: set) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _close(self, tags: set, walls: set) -> None:
        """Close the innermost of ``tags`` and all within it, unless a wall stands between."""
        place = self._last(tags)
        if place > self._last(walls):
            while len(self.open) > place:
                self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())  # authors may leave out the end of the head
        if tag in PARAGRAPHS or tag in LINES:
            self._close({"p"}, {"td", "th", "table", "button", "div", "li"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node = Node(tag, {name: value for name, value in attrs if name in ("class", "id", "style", "hidden", "type")})
        self.open[-1].inside.append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\r\n\f"):
            self._close({"head"}, set())
        if self.open[-1].tag == "style":
            self.styles.read(data)
        self.open[-1].inside.append(data)


class Page:
    """Text under construction: pending blank space is written once text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def part(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def write(self, text: str, kept: bool = False) -> None:
        words = text if kept else SPACE.sub(" ", text)
        if not words.strip(" "):
            self.space |= bool(words)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or not kept and words[0] == " "):
            self.parts.append(" ")
        self.parts.append(words if kept else words.strip(" "))
        self.breaks, self.space = 0, not kept and words[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns, two spaces apart; a row with a cell of several lines has one cell below the other.

    Columns are as wide as their longest short cell, so one long cell doesn't
    stretch the rest of the table.
    """
    rows = [row for row in rows if any(row)]
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            if widths[i] < len(cell) <= WIDEST and "\n" not in cell:
                widths[i] = len(cell)
    below = lambda row: "\n".join(filter(None, row))
    beside = lambda row: "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
    return "\n".join(below(row) if any("\n" in cell for cell in row) else beside(row) for row in rows)


def render(html: str) -> str:
    """All visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    pages, tables, lists, kept, visible = [Page()], [], [], 0, True
    walk: list = [builder.root]
    while walk:  # no recursion: pages may nest deeply
        item = walk.pop()
        page = pages[-1]
        if isinstance(item, str):
            if visible:
                page.write(item, kept > 0)
        elif isinstance(item, Node):
            tag, style = item.tag, builder.styles.of(item)
            if tag in UNSEEN or style.get("display", "none" if "hidden" in item.attrs else "") == "none" or (item.attrs.get("type") or "").lower() == "hidden":
                continue
            outside, visible = visible, {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility"), visible)
            page.part(2 if tag in PARAGRAPHS and not (lists and tag in ("ul", "ol")) else tag in LINES or tag == "br")
            if tag in ("ul", "ol"):
                lists.append(0 if tag == "ol" else None)
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                if visible:
                    page.write("  " * (len(lists) - 1) + (f"{lists[-1]}. " if lists and lists[-1] else "- "), True)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append(Page())
            kept += tag in ("pre", "textarea")
            walk.append((tag, outside))
            walk.extend(reversed(item.inside))
        else:
            tag, visible = item
            kept -= tag in ("pre", "textarea")
            if tag in ("ul", "ol"):
                lists.pop()
            elif tag in ("td", "th") and tables:
                cell = pages.pop().text()
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append(cell)
            elif tag == "table":
                pages[-1].write(_aligned(tables.pop()), True)
            if tag in PARAGRAPHS or tag in LINES:
                pages[-1].part(2 if tag in PARAGRAPHS and not (lists and tag in ("ul", "ol")) else 1)
    return pages[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, with all text that a reader would see.

    A missing or empty page has an empty text. Markup is read whole and need
    not be well formed.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(rendered, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read(spark, root, "pages"))
