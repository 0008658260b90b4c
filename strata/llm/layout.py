"""Visible text of HTML pages, laid out as a browser would show it.

A tolerant tree builder closes elements that HTML leaves open. The renderer skips what a
browser hides, separates blocks, marks list items and aligns the cells of tables.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</([a-zA-Z][^\s/>]*)[^>]*>?|"
                   r"<([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*'|[\"'])[^>\"']*)*)>?", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
SPACES = re.compile(r"[ \t\r\n\f]{2,}|[\t\r\n\f]")  # a single space can stay

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head script style template noscript title iframe object audio video canvas svg math datalist noembed noframes".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
PLAIN = set("html body div section article aside header footer nav main form fieldset address dt dd li tr td th "
            "caption thead tbody tfoot details summary figcaption center legend menu dialog option".split())
#: What a start tag closes first, up to the nearest enclosing element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = (SPACED | PLAIN) - set("html body li td th tr dt dd caption thead tbody tfoot option".split())
SCOPES = {"table", "td", "th", "caption", "html", "button", "object"}
#: A longer cell does not widen its column, so that one long text can't pad every row of its table.
WIDEST = 400


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)
    rows: list[dict[int, str]] | None = None  # of a table: the text of its cells by column


def parse(page: str) -> Element:
    """The tree of a page. Missing and stray end tags never lose text."""
    root = Element("#root")
    stack, at = [root], 0
    depths: dict[str, list[int]] = defaultdict(list)  # where elements of each tag are open, so no tag searches the stack

    def innermost(tags: set[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            depths[stack.pop().tag].pop()

    while (found := TOKEN.search(page, at)) is not None:
        if found.start() > at:
            stack[-1].children.append(html.unescape(page[at:found.start()]))
        at, end, tag = found.end(), found[1], found[2]
        if end:
            end = end.lower()
            if depths[end] and (end in SCOPES or end in ("body", "tr") or depths[end][-1] > innermost(SCOPES)):
                close(depths[end][-1])
        elif tag:
            tag = tag.lower()
            if tag in CLOSES:
                tags, within = CLOSES[tag]
                around = innermost(within)
                inside = [depths[t][k] for t in tags if (k := bisect_right(depths[t], around)) < len(depths[t])]
                if inside:
                    close(min(inside))
            elif tag in ENDS_PARAGRAPH and depths["p"] and depths["p"][-1] > innermost(SCOPES):
                close(depths["p"][-1])
            element = Element(tag, found[3] or "")
            stack[-1].children.append(element)
            if tag in RAW:
                stop = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                inner, at = page[at:stop.start() if stop else len(page)], stop.end() if stop else len(page)
                element.children.append(html.unescape(inner) if tag == "textarea" else inner)
            elif tag not in VOID and not element.attributes.rstrip().endswith("/") or tag in ("div", "p", "span"):
                depths[tag].append(len(stack))
                stack.append(element)
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    return root


def attributes(element: Element) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(element.attributes)}


def hidden(element: Element) -> bool:
    if element.tag in HIDDEN:
        return True
    if not element.attributes:
        return False
    found = attributes(element)
    style = "".join(found.get("style", "").split()).lower()
    return ("hidden" in found or "display:none" in style or "visibility:hidden" in style
            or element.tag == "input" and found.get("type", "").lower() == "hidden")


class Page:
    """Collects lines; ``gap`` is the number of line ends owed before the next text."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.gap, self.space, self.indent, self.bullet = 0, False, "", ""

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def write(self, text: str) -> None:
        if self.gap or not self.out:
            if self.out:
                self.out.append("\n" * self.gap)
            lead = self.indent
            if self.bullet:
                lead, self.bullet = lead[:-len(self.bullet)] + self.bullet, ""
            self.out.append(lead)
        elif self.space:
            self.out.append(" ")
        self.gap, self.space = 0, False
        self.out.append(text)

    def flow(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if words[:1] == " " and not self.gap:
            self.space = True
        if words.strip(" "):
            self.write(words.strip(" "))
            self.space = words[-1] == " "


def render(root: Element, page: Page) -> None:
    """Writes the visible text under ``root``. An explicit stack serves pages of any depth."""
    work: list = [(root, False, None)]
    while work:
        node, pre, after = work.pop()
        if after is not None:
            after()
            continue
        if isinstance(node, str):
            if not pre:
                page.flow(node)
            else:
                for k, line in enumerate(node.split("\n")):
                    page.gap += k > 0
                    if line.strip():
                        page.write(line.rstrip("\r"))
            continue
        if hidden(node):
            continue
        tag = node.tag
        if tag == "br":
            page.gap, page.space = page.gap + 1 if page.out else 0, False
            continue
        if tag == "table":
            page.block(2)
            work.append((None, False, lambda rows=node.rows: write_rows(rows, page)))
            work += reversed([(part, False, None) for part in outside_cells(node)])
            continue
        lines = 2 if tag in SPACED else 1 if tag in PLAIN else 0
        if tag in ("ul", "ol", "menu") and page.indent:
            lines = 1
        if lines:
            page.block(lines)
            work.append((None, False, lambda n=lines: page.block(n)))
        if tag == "li":
            bullet = bullet_of(node)
            before = page.indent
            page.indent, page.bullet = before + " " * len(bullet), bullet

            def leave(before=before):
                page.indent, page.bullet = before, ""
            work.append((None, False, leave))
        if tag == "ol":
            for number, item in enumerate((c for c in node.children if isinstance(c, Element) and c.tag == "li"), 1):
                item.attributes += f" data-number={number}"
        if tag == "img" and (text := attributes(node).get("alt")):
            page.flow(text)
        work += [(child, pre or tag in ("pre", "textarea"), None) for child in reversed(node.children)]


def bullet_of(item: Element) -> str:
    number = re.search(r" data-number=(\d+)\Z", item.attributes)
    return f"{number[1]}. " if number else "- "


def table_parts(node: Element) -> Iterator[Element | str]:
    """Row groups, rows, cells and whatever else stands between them, in the order of the page."""
    work = list(reversed(node.children))
    while work:
        part = work.pop()
        if isinstance(part, str) or not hidden(part):
            yield part
            if isinstance(part, Element) and part.tag in ("tr", "thead", "tbody", "tfoot", "colgroup", "form"):
                work += reversed(part.children)


def outside_cells(node: Element) -> list[Element | str]:
    """What a table holds outside its cells; it is shown before the table."""
    return [part if isinstance(part, str) else Element("div", "", [part]) for part in table_parts(node)
            if isinstance(part, str) or part.tag not in ("td", "th", "tr", "thead", "tbody", "tfoot", "colgroup", "form")]


def span(found: dict[str, str], name: str) -> int:
    value = found.get(name, "").strip()
    return int(value) if value.isascii() and value.isdecimal() and len(value) < 10 else 1


def cell_rows(node: Element) -> list[dict[int, str]]:
    """The cells of a table by row and column. A cell over several rows keeps its columns free in the later ones."""
    rows: list[dict[int, str]] = []
    taken: dict[int, tuple[int, int]] = {}  # first column -> column after the cell, row after the cell
    column = 0
    for part in table_parts(node):
        if isinstance(part, str) or part.tag not in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            continue
        if part.tag not in ("td", "th"):
            column = 0
            if part.tag == "tr":
                rows.append({})
                taken = {k: v for k, v in taken.items() if v[1] >= len(rows)}
            else:
                taken = {}
            continue
        if not rows:
            rows.append({})
        while column in taken:
            column = taken[column][0]
        cell = Page()
        render(Element("#cell", "", part.children), cell)
        rows[-1][column] = SPACES.sub(" ", "".join(cell.out)).strip()
        found = attributes(part) if part.attributes else {}
        after, down = column + max(1, span(found, "colspan")), span(found, "rowspan")
        if down != 1:  # 0 reaches to the end of the row group
            taken[column] = after, len(rows) + down - 1 if down else 1 << 40
        column = after
    return rows


def write_rows(rows: list[dict[int, str]], page: Page) -> None:
    """Rows of cells, each starting where its column starts unless a long cell before it goes further."""
    widths: dict[int, int] = defaultdict(int)
    for row in rows:
        for column, text in row.items():
            widths[column] = max(widths[column], len(text) if len(text) <= WIDEST else 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column], at = at, at + widths[column] + 2
    page.block(1 if page.gap < 2 else 2)
    for row in rows:
        line, length = [], 0
        for column, text in row.items():
            if text:
                gap = max(starts[column] - length, 2 if length else 0)
                line += " " * gap, text
                length += gap + len(text)
        if line:
            page.write("".join(line))
            page.block(1)
    page.block(2)


def visible_text(page: str) -> str:
    """The text that a page shows. Inner tables are laid out before the tables around them, at any depth."""
    root, out = parse(page), Page()
    work, tables = [root], []
    while work:
        node = work.pop()
        if node.tag == "table":
            tables.append(node)
        work += [child for child in node.children if isinstance(child, Element) and not hidden(child)]
    for node in reversed(tables):
        node.rows = cell_rows(node)
    render(root, out)
    return "".join(out.out).replace("\xa0", " ").strip("\n")


def extract_text(page: Column) -> Column:
    """The visible text of HTML: null for null, an empty text if nothing is shown.

    Equal pages give equal texts. Pages are read whole, one at a time, so a task needs memory for its largest page.
    """
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if x is None else visible_text(x) for x in batch.to_pylist()], pa.string())
    return text(page)
