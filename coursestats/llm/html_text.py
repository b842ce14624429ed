"""Rendering web pages as text the way a reader sees them.

Tags build a tree of open elements, with end tags implied where HTML lets authors leave
them out.  Text is written as it is met unless an open element is invisible.  Blocks
start new lines, paragraphs and headings are set apart by an empty line, list items are
indented and marked or numbered, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset(
    "head script style template noscript title iframe object audio video canvas datalist".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form "
    "header html legend li main menu nav option search section summary tr".split())
HEAD_ONLY = frozenset("base link meta script style template title noscript".split())
# A new element of the first kind ends an open one of the second, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
    "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
    "thead": ("thead tbody tfoot caption", "table"), "tbody": ("thead tbody tfoot caption", "table"),
    "tfoot": ("thead tbody tfoot caption", "table"), "option": ("option", "select datalist"),
    **{tag: ("p", "td th table button object") for tag in BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "option"}},
}
# Cells wider than this are not padded, so a page laid out in one large table keeps its size.
ALIGNED_CHARS = 40
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# The most columns and rows that one cell may span.
MAX_SPAN = {"colspan": 1000, "rowspan": 65_534}


class Lines:
    """Text under construction: white space runs shrink to one space, breaks to one empty line."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str, exact: bool = False) -> None:
        if exact:
            first, *others = text.split("\n")
            self.line.append(first)
            for other in others:
                self.end_line()
                self.line.append(other)
            return
        text = re.sub(r"[ \t\n\r\f]+", " ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, gap: bool = False) -> None:
        text = "".join(self.line).rstrip()
        if text:
            if self.gap and self.done:
                self.done.append("")
            self.done.append(text)
            self.gap = False
        self.line = []
        self.gap = self.gap or gap

    def finish(self) -> list[str]:
        self.end_line()
        return self.done


@dataclass
class Element:
    """An open element; tables keep finished rows, cells and tables their own lines.

    An element that is not displayed takes no part in the page.  One that is displayed but
    not visible keeps its place, and elements inside it may be visible again.  Of a closed
    ``details`` element only the summary shows.
    """

    tag: str
    displayed: bool
    visible: bool
    lines: Lines
    closed: bool = False
    number: int | None = None
    span: tuple[int, int] = (1, 1)
    rows: list[dict[int, list[str]]] = field(default_factory=list)
    # Columns that cells of earlier rows still take up, with the rows left.
    taken: dict[int, int] = field(default_factory=dict)

    def add_row(self) -> None:
        self.taken = {column: left - 1 for column, left in self.taken.items() if left > 1}
        self.rows.append({})

    def add_cell(self, lines: list[str], span: tuple[int, int]) -> None:
        """Put a cell in the first free columns of the last row."""
        if not self.rows:
            self.add_row()
        row, (columns, rows) = self.rows[-1], span
        column = max(row) + 1 if row else 0
        while column in self.taken:
            column += 1
        row[column] = lines
        if columns > 1:
            row.setdefault(column + columns - 1, [])
        if rows > 1:
            # The row being filled counts too, as add_row takes one off.
            self.taken.update(dict.fromkeys(range(column, column + columns), rows))


def _aligned(rows: list[dict[int, list[str]]]) -> list[str]:
    """Table rows as lines, each column as wide as its widest cell."""
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in row.items():
            widths[column] = max(widths.get(column, 0), *(len(x) for x in cell if len(x) <= ALIGNED_CHARS), 0, 0)
    columns, lines = sorted(widths), []
    for row in rows:
        last = max(row, default=-1)
        for at in range(max(map(len, row.values()), default=0)):
            parts = []
            for column in columns:
                if column > last:
                    break
                cell = row.get(column, [])
                parts.append((cell[at] if at < len(cell) else "").ljust(widths[column]))
            lines.append("  ".join(parts).rstrip())
    return lines


class PageText(HTMLParser):
    """Feeds on a page; ``text`` then returns what it shows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", True, True, Lines())]
        self.counts: Counter = Counter()

    # Markup that never ends hides the rest of the page.
    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_bogus_comment(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i + 2)
        return len(self.rawdata) if end < 0 else end + 1

    parse_marked_section = parse_pi = parse_bogus_comment

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return len(self.rawdata) if end < 0 else end

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return len(self.rawdata) if end < 0 else end

    def _close(self, tags: str, limits: str = "") -> None:
        """End the innermost open element of ``tags``, and all inside it, up to ``limits``."""
        wanted, stop = tags.split(), limits.split()
        if not any(self.counts[tag] for tag in wanted):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in wanted:
                while len(self.open) > at:
                    self._end(self.open.pop())
                return
            if self.open[at].tag in stop:
                return

    def _end(self, element: Element) -> None:
        self.counts[element.tag] -= 1
        if not element.displayed:
            return
        outer = self.open[-1]
        if element.tag in ("td", "th"):
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is not None:
                table.add_cell(element.lines.finish(), element.span)
                return
        if element.tag in ("table", "td", "th"):
            for line in element.lines.finish() + _aligned(element.rows):
                outer.lines.write(line, exact=True)
                outer.lines.end_line()
        if element.tag in BLOCKS:
            outer.lines.end_line(gap=element.tag in SPACED and not self.counts["li"])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts["head"] and tag not in HEAD_ONLY:
            self._close("head")
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        outer, given = self.open[-1], dict(reversed(attrs))  # the first of equal attributes counts
        displayed = outer.displayed and (not outer.closed or tag == "summary")
        if tag == "br":
            if displayed:
                outer.lines.end_line()
            return
        if displayed and tag in BLOCKS:
            outer.lines.end_line(gap=tag in SPACED and not self.counts["li"])
        if tag in VOID:
            return
        style = given.get("style") or ""
        displayed = displayed and not (
            tag in INVISIBLE or "hidden" in given or tag == "dialog" and "open" not in given
            or NOT_DISPLAYED.search(style))
        said = VISIBILITY.findall(style)
        visible = said[-1].lower() == "visible" if said else outer.visible
        own_lines = tag in ("table", "td", "th")
        element = Element(tag, displayed, visible, Lines() if own_lines else outer.lines,
                          closed=tag == "details" and "open" not in given)
        if tag in ("td", "th"):
            element.span = tuple(
                min(max(int(given.get(name) or 1), 1), most) if re.fullmatch("[0-9]{1,9}", given.get(name) or "1") else 1
                for name, most in MAX_SPAN.items())
        if tag == "ol":
            start = given.get("start") or "1"
            element.number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        if displayed and visible and tag == "li":
            self._mark_item(outer.lines)
        if displayed and tag == "tr":
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is not None:
                table.add_row()
        self.open.append(element)
        self.counts[tag] += 1

    def _mark_item(self, lines: Lines) -> None:
        depth = self.counts["ul"] + self.counts["ol"] + self.counts["menu"]
        mark = "- "
        owner = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
        if owner is not None and owner.number is not None:
            mark = f"{owner.number}. "
            owner.number += 1
        lines.write("  " * min(max(depth - 1, 0), 20) + mark, exact=True)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self.counts[tag]:
            self.handle_starttag(tag, [])
        limits = "" if tag in ("table", "html", "body") else "td th table"
        self._close(tag, limits)

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.displayed and element.visible and not element.closed:
            element.lines.write(data, exact=bool(self.counts["pre"] or self.counts["textarea"]))

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._end(self.open.pop())
        return "\n".join(self.open[0].lines.finish())


def visible_text(html: str | None) -> str:
    """The text that ``html`` shows; empty for NULL."""
    page = PageText()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and text of every page; a NULL or empty page has an empty text."""

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"),
                                "text": [visible_text(html) for html in batch["html"]]})

    return pages.select(F.col("page_id").cast("long"), "html").mapInPandas(
        render, "page_id long, text string")
