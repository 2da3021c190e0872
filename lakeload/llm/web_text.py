"""Visible text of web pages, laid out as a reader would see it.

Tags build a stack of open elements, closing those that HTML lets authors leave open.
Hidden elements give no text.  Blocks start on lines of their own, paragraphs and headings
are set off by a blank line, list items are marked and indented, and table cells are padded
to columns, each with the lines it has.  Padding and indentation are narrow enough that the
text of any page stays within a small multiple of the page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s"'>/=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s"'>][^\s>]*+)))?""")
_NUMBER = re.compile(r"\s*(\d{1,9})")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp noframes iframe noembed".split())
HIDDEN = frozenset("head script style title template noscript noframes noembed iframe datalist object audio video canvas svg".split())
#: Any other element, or text, ends an open head.
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("""html body address article aside center details dd div dt fieldset figcaption footer form
    header hgroup hr legend li main menu nav section summary caption option""".split())
#: A start tag closes these open elements, unless one of the second set lies in between.
CLOSES = {
    **dict.fromkeys(BLOCKS - {"html", "body", "caption", "option", "legend"}, (frozenset({"p"}), frozenset({"table", "td", "th", "button"}))),
    "li": (frozenset({"li", "p"}), frozenset({"ul", "ol", "menu", "table"})),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd", "p"}), frozenset({"dl", "table"}))),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th", "caption"}), frozenset({"table"}))),
    "tr": (frozenset({"tr", "td", "th", "caption"}), frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}), frozenset({"table"}))),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
}
#: Elements that an end tag of another name cannot close from inside.
FENCES = frozenset({"table", "td", "th"})
#: Whether a value of the style property ``visibility`` hides text; others leave it as it is around the element.
VISIBILITY = {"hidden": True, "collapse": True, "visible": False, "initial": False}

#: Lines of table cells up to this long are aligned in columns, which begin within the first ``TABLE_WIDTH`` characters.
CELL_WIDTH, TABLE_WIDTH = 60, 120
#: Columns from this one on all begin at ``TABLE_WIDTH``, as each takes two characters at least.
COLUMNS = TABLE_WIDTH // 2
#: Deeper indentation, and tables inside this many others, are not told apart.
INDENT, NESTED_TABLES = 40, 16


class _Lines:
    """Text under layout: runs of white space become one space, and gaps never add up."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def gap(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, indent: str, exact: bool = False) -> None:
        if exact:
            body = text.replace("\n", "\n" + indent)
        else:
            body = " ".join(text.split())
            if not body:
                self.space = self.space or bool(text)
                return
        if self.breaks or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append((indent[:len(indent) - len(self.prefix)] if self.prefix else indent) + self.prefix)
            self.prefix = ""
        elif self.prefix:
            self.parts.append(self.prefix)
            self.prefix = ""
        elif self.space or (not exact and text[0].isspace()):
            self.parts.append(" ")
        self.parts.append(body)
        self.breaks, self.space = 0, not exact and text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def _attributes(source: str) -> dict[str, str]:
    """Values by lower-case name, the first of a repeated one; a name without a value has an empty one."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), double or single or bare)
    return found


def _style(attributes: dict[str, str]) -> dict[str, str]:
    """The declared style properties."""
    if "style" not in attributes:
        return {}
    rules = html.unescape(attributes["style"]).lower().split(";")
    declared = {}
    for rule in sorted(rules, key=lambda x: "!important" in x.replace(" ", "")):  # the last one counts
        name, _, value = rule.partition(":")
        declared[name.strip()] = value.partition("!")[0].strip()
    return declared


class _Element:
    """An open element: ``hidden`` ones take no part, ``unseen`` ones only lack their text."""

    __slots__ = ("tag", "hidden", "unseen", "exact", "indent", "count", "table", "lines", "span")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str]):
        self.tag = tag
        style = _style(attributes)
        self.hidden = ((parent is not None and parent.hidden) or tag in HIDDEN or "hidden" in attributes
                       or style.get("display") == "none")
        self.unseen = VISIBILITY.get(style.get("visibility"), parent is not None and parent.unseen)
        self.exact = tag in ("pre", "textarea") or (parent is not None and parent.exact)
        self.indent = parent.indent if parent else ""
        self.count, self.table, self.lines, self.span = None, None, None, (1, 1)

    def indented(self, by: int) -> None:
        self.indent = (self.indent + " " * by)[:INDENT]


class _Table:
    """Rows of cells (column, text).  Cells that reach into later rows keep their columns there."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, str]]] = [[]]
        self.column = 0
        self.taken = [0] * COLUMNS  # the first row in which each column is free again

    def next_row(self) -> None:
        self.rows.append([])
        self.column = 0

    def add(self, text: str, across: int, down: int) -> None:
        row = len(self.rows) - 1
        while self.column < COLUMNS and self.taken[self.column] > row:
            self.column += 1
        if text:
            self.rows[-1].append((self.column, text))
        for column in range(self.column, min(self.column + across, COLUMNS)):
            self.taken[column] = row + down
        self.column += across

    def text_lines(self) -> list[str]:
        """The lines of the table; a row takes as many as its longest cell.

        A row with paragraphs is set off by blank lines.  Where a row has several lines and a
        long one among them, its cells follow one below the other.  A long cell in a row of one
        line pushes the cells after it to the right.
        """
        rows: list[list[tuple[int, list[str]]]] = []
        for row in filter(None, self.rows):
            cells = [(column, text.split("\n")) for column, text in row]
            beside = all(len(lines) == 1 for _, lines in cells) or all(len(x) <= CELL_WIDTH for _, lines in cells for x in lines)
            rows.extend([cells] if beside else [[(0, lines)] for _, lines in cells])
        widths = [0] * COLUMNS
        for column, lines in (cell for row in rows for cell in row):
            if column < COLUMNS:
                widths[column] = max([widths[column], *(len(x) for x in lines if len(x) <= CELL_WIDTH)])
        begins = [0]
        for width in widths:
            begins.append(min(begins[-1] + width + 2, TABLE_WIDTH))
        out: list[str] = []
        apart = False
        for row in rows:
            laid = [""] * max(len(lines) for _, lines in row)
            for column, lines in row:
                for i, line in enumerate(lines):
                    if line:
                        gap = max(begins[min(column, COLUMNS)] - len(laid[i]), 2 if laid[i] else 0)
                        laid[i] += " " * gap + line
            spaced = any("" in lines[1:] for _, lines in row)
            if out and (spaced or apart):
                out.append("")
            apart = spaced
            out.extend(laid)
        return out


def _span(value: str, most: int) -> int:
    number = _NUMBER.match(value)
    return min(most, int(number.group(1))) if number else 1


def visible_text(page: str | None) -> str:
    """The laid-out text of one page; null or empty gives an empty text."""
    page = page or ""
    root = _Element("", None, {})
    stack, lines = [root], [_Lines()]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each name, in the stack

    def innermost(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def close(to: int) -> None:
        while len(stack) > to:
            element = stack.pop()
            places[element.tag].pop()
            if element.hidden:
                continue
            if element.tag in ("td", "th") and element.lines is not None:
                cell = "\n".join(line.rstrip() for line in lines.pop().text().split("\n")).strip("\n")
                stack[places["table"][-1]].table.add(cell, *element.span)
            elif element.table is not None:
                lines[-1].gap(2)
                for row in element.table.text_lines():
                    if row:
                        lines[-1].write(row, element.indent, exact=True)
                        lines[-1].gap(1)
                    else:
                        lines[-1].gap(2)
            if element.tag in BLOCKS:
                lines[-1].prefix = "" if element.tag == "li" else lines[-1].prefix
                nested = element.tag in ("ul", "ol") and bool(places["li"])
                lines[-1].gap(2 if element.tag in SPACED and not nested else 1)

    def end_head() -> None:
        while stack[-1].tag == "head":
            close(len(stack) - 1)

    def say(text: str, element: _Element | None = None) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\n\f\r"):
            end_head()
        top = element or stack[-1]
        if text and not top.hidden and not top.unseen:
            lines[-1].write(html.unescape(text) if "&" in text else text, top.indent, top.exact)

    at = 0
    while True:
        token = _TOKEN.search(page, at)
        if not token:
            say(page[at:])
            break
        say(page[at:token.start()])
        at = token.end()
        ends, tag, source = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ends:
            if places[tag] and (tag in ("table", "tr", "thead", "tbody", "tfoot", "body", "html")
                                or places[tag][-1] >= innermost(FENCES)):
                close(places[tag][-1])
            continue
        if tag not in IN_HEAD:
            end_head()
        if tag in CLOSES:
            closed, fence = CLOSES[tag]
            limit = innermost(fence)
            close(min((places[t][bisect_right(places[t], limit)] for t in closed if places[t] and places[t][-1] > limit),
                      default=len(stack)))
        attributes = _attributes(source) if source else {}
        element = _Element(tag, stack[-1], attributes)
        out = lines[-1]
        if not element.hidden:
            if tag == "br":
                out.breaks, out.space = (out.breaks + 1 if out.parts else 0), False
            elif tag in BLOCKS:
                nested = tag in ("ul", "ol") and bool(places["li"])
                out.gap(2 if tag in SPACED and not nested else 1)
            if tag == "img":
                say(attributes.get("alt", ""), element)
            elif tag == "ol":
                start = _NUMBER.match(attributes.get("start", ""))
                element.count = int(start.group(1)) if start else 1
            elif tag == "li":
                owner = stack[innermost(("ul", "ol", "menu"))]
                mark = "- "
                if owner.count is not None:
                    mark, owner.count = f"{owner.count}. ", owner.count + 1
                element.indented(len(mark))
                out.prefix = mark
            elif tag in ("dd", "blockquote"):
                element.indented(2)
            elif tag == "table":
                if len(places["table"]) < NESTED_TABLES:
                    element.table = _Table()
            elif tag in ("tr", "td", "th"):
                table = stack[innermost(("table",))].table
                if table is None:
                    out.gap(1)
                elif tag == "tr":
                    table.next_row()
                else:
                    element.span = (max(1, _span(attributes.get("colspan", ""), COLUMNS)),
                                    _span(attributes.get("rowspan", ""), 65534) or len(page))  # 0: all rows that follow
                    element.lines, element.indent = _Lines(), ""
                    lines.append(element.lines)
        if tag in VOID or (source.endswith("/") and element.hidden):
            continue
        places[tag].append(len(stack))
        stack.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            say(page[at:stop])
            at = stop
    close(1)
    return lines[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of each page of ``pages`` (``page_id``, ``html``): ``page_id``, ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(run, f"page_id {kind}, text string")
