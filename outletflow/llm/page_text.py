"""Visible text of web pages, laid out as a browser would.

A tree is built from the tags, with end tags implied where HTML lets authors omit them.  Rendering
leaves out what a browser doesn't show, puts blocks on lines of their own, marks list items, and aligns
the cells of tables.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.words import unused_name

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript iframe object svg math canvas audio video datalist select title".split())
#: Blocks, by the empty lines around them.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main nav option section summary tr caption".split(), 1)
BLOCKS |= dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
#: A start tag ends these open elements, unless one of the limits is nearer.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}), "body": ({"head"}, set()),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"}))
ENDS |= {tag: ({"p"}, {"table", "td", "th", "li", "button", "object"}) for tag in BLOCKS if tag not in ENDS and tag not in ("html", "body")}
#: Any other start tag, and any text, ends an open head.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
SPACE = " \t\n\f\r"
#: HTML's limits for the columns and rows of a cell.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Longer lines don't widen their column; what follows in the row moves right.
WIDEST = 80
DEEPEST_INDENT = 20
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)


class _Tree(HTMLParser):
    """Nodes are lists: tag, attributes, children; texts are strings."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = ["#root", {}, []]
        self.open = [self.root]
        self.depths = defaultdict(list)  # of the open elements by tag, so that no search goes through all of them
        self.feed(html)
        self.close()

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Closes the innermost open element of ``tags`` and all in it, unless one of ``limits`` is nearer."""
        at = self._innermost(tags)
        if at and at >= self._innermost(limits):
            while len(self.open) > at:
                self.depths[self.open.pop()[0]].pop()

    def _innermost(self, tags: set[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _end_head(self) -> None:
        while self.open[-1][0] == "head":
            self._close({"head"}, set())

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS:
            self._close(*ENDS[tag])
        node = [tag, dict(attrs), []]
        self.open[-1][2].append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag):
        self._close({tag}, {"td", "th"} if tag not in ("tr", "thead", "tbody", "tfoot", "table", "body", "html") else {"table"} - {tag})

    def handle_data(self, data):
        if data.strip(SPACE):
            self._end_head()
        self.open[-1][2].append(data)


def _visible(tag: str, attrs: dict) -> bool:
    return not (tag in HIDDEN or "hidden" in attrs or _INVISIBLE.search(attrs.get("style") or "") or (tag == "dialog" and "open" not in attrs))


class _Page:
    """Lines of text; ``gap`` counts the line ends due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap = 0
        self.space = False
        self.prefix = ""

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def text(self, value: str, exact: bool = False) -> None:
        shown = value if exact else " ".join(value.split())
        if not shown:
            self.space |= bool(value)
            return
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.parts and (self.space or (not exact and value[0].isspace())):
            self.parts.append(" ")
        self.parts += [self.prefix, shown]
        self.gap, self.space, self.prefix = 0, not exact and value[-1].isspace(), ""

    def done(self) -> str:
        return "".join(self.parts).strip("\n")


def _span(attrs: dict, name: str, most: int) -> int:
    """How many columns or rows a cell covers; 0 rows mean all that follow."""
    found = re.match(r"\s*\+?([0-9]{1,9})", attrs.get(name) or "")
    wanted = int(found[1]) if found else 1
    return min(wanted or (most if name == "rowspan" else 1), most)


def _placed(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, end column and lines of each cell, beside the cells that reach down from rows above."""
    covered: dict[int, int] = {}  # column: the first row that is free again
    out = []
    for y, row in enumerate(rows):
        column, cells = 0, []
        for text, across, down in row:
            while covered.get(column, 0) > y:
                column += 1
            if across > 1 or down > 1:
                covered.update(dict.fromkeys(range(column, column + across), y + down))
            cells.append((column, column + across, text.split("\n")))
            column += across
        out.append(cells)
    return out


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells under each other, two spaces apart; the lines of a cell stay in its column.

    A cell is its text and the numbers of columns and rows it covers.  Rows of one cell don't widen columns."""
    placed = _placed(rows)
    starts = sorted({first for row in placed for first, _, _ in row})  # other columns are empty and take no room
    widths = [0] * len(starts)
    cells = [(bisect_left(starts, end) - 1, bisect_left(starts, first), lines) for row in placed if len(row) > 1 for first, end, lines in row]
    for last, first, lines in sorted(cells, key=lambda cell: cell[0] - cell[1]):
        needed = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
        widths[last] += max(0, needed - sum(widths[first : last + 1]) - 2 * (last - first))
    left = [0]
    for width in widths:
        left.append(left[-1] + width + 2)
    out = []
    for row in placed:
        for n in range(max((len(lines) for _, _, lines in row), default=0)):
            line, end = [], 0
            for first, _, lines in row:
                if n < len(lines) and lines[n]:
                    space = max(left[bisect_left(starts, first)] - end, 2 if end else 0)
                    line += [" " * space, lines[n]]
                    end += space + len(lines[n])
            out.append("".join(line).rstrip())
    return "\n".join(out)


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    page, pages, tables, lists = _Page(), [], [], []
    todo = [(_Tree(html or "").root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            page.text(node, exact=bool(lists) and lists[-1] == "pre")
            continue
        tag, attrs, children = node
        if not leaving:
            if not _visible(tag, attrs):
                continue
            if tag == "details" and "open" not in attrs:
                children = [child for child in children if child[0] == "summary"][:1]
            if tag == "br":
                page.gap, page.space = page.gap + 1, False
            elif tag == "img":
                page.text(attrs.get("alt") or "")
            page.block(BLOCKS.get(tag, 0)) if tag in BLOCKS else None
            if tag in ("ul", "ol", "menu"):
                lists.append([0, tag == "ol"])
                page.block(1 if len(lists) > 1 else 2)
            elif tag == "pre":
                lists.append("pre")
            elif tag == "li":
                own = lists[-1] if lists and lists[-1] != "pre" else [0, False]
                own[0] += 1
                page.prefix = "  " * min(len(lists) - 1, DEEPEST_INDENT) + (f"{own[0]}. " if own[1] else "- ")
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append((page, lists))
                page, lists = _Page(), []
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(children))
            continue
        if tag in ("ul", "ol", "menu", "pre") and lists:
            lists.pop()
        elif tag in ("td", "th") and tables:
            cell, (page, lists) = page.done(), pages.pop()
            tables[-1] = tables[-1] or [[]]
            tables[-1][-1].append((cell, _span(attrs, "colspan", MOST_COLUMNS), _span(attrs, "rowspan", MOST_ROWS)))
        elif tag == "table":
            if grid := _aligned(tables.pop()).strip("\n"):
                page.text(grid, exact=True)
        if tag in BLOCKS:
            page.block(BLOCKS[tag])
        if tag == "li":
            page.prefix = ""
    return page.done()


def extract_pages(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html`` in the column ``text`` (an own column of that name is replaced).

    Null and empty pages give an empty text.  Rows, repeated ones too, and other columns stay."""
    rendered = F.arrow_udf(lambda values: pa.array([page_text(v) for v in values.to_pylist()], pa.string()), "string")
    name = unused_name(pages, "rendered")
    return pages.withColumn(name, rendered(F.col(html))).drop(text).withColumnRenamed(name, text)
