"""Visible text of web pages, laid out as a reader would see it.

Markup is read into a tree, with the end tags that authors may leave out.
Elements that a browser does not show are skipped. The rest is written with
one line per block, list marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that only describe or define something.
UNDRAWN = set("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
# What may stand in a page's head; anything else begins the body.
IN_HEAD = set("base basefont bgsound link meta title script style template noscript noframes".split())
# Blocks set apart by an empty line, and those that only start a line of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set(
    "html body div section article aside nav header footer main address form fieldset details summary li dt dd tr caption "
    "thead tbody tfoot figcaption legend option optgroup select text".split()
)
# What an opening tag ends if it is still open, and the elements beyond which it does not look.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "caption", "thead", "tbody", "tfoot", "option", "optgroup", "select", "text"}
# Where the parts of a table belong; whatever else is still open there ends before them.
ROW_GROUPS = {"thead", "tbody", "tfoot"}
TABLE_PLACES = {
    "td": {"tr", "table"} | ROW_GROUPS,
    "th": {"tr", "table"} | ROW_GROUPS,
    "tr": {"table"} | ROW_GROUPS,
    **dict.fromkeys(ROW_GROUPS, {"table"}),
}
CELLS = {"td", "th"}
# Table cells that are longer than this do not move the columns after them.
WIDEST = 60
# Elements below this depth are laid out as if they stood side by side at this depth.
MAX_DEPTH = 200
# The most columns and rows that a cell may span in HTML.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}])")
_SHOWING = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)", re.IGNORECASE)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

# An ordinary screen, in CSS pixels, and what else style rules may ask of it.
SCREEN = {"width": 1280.0, "height": 800.0}
TRAITS = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
}
_LENGTH = re.compile(r"(\d*\.?\d+)(px|r?em)?")


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page; any input gives a tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]
        # Depths of the open elements by tag, so that deep pages take no longer to read than flat ones.
        self.depths: dict[str, list[int]] = {}
        self.styles: list[str] = []

    def _enter(self, element: Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.open))
        self.open.append(element)

    def _leave(self, depth: int) -> None:
        """End the open elements from this depth on."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _innermost(self, tags: set[str]) -> int:
        """Depth of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _close(self, tags: set[str], scope: set[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(scope):
            self._leave(depth)

    def _enter_table(self, tag: str) -> None:
        """Go back to where a part of the innermost table belongs, and open the row that a cell implies."""
        place = self._innermost(TABLE_PLACES[tag])
        if not place:
            return
        self._leave(place + 1)
        if tag in CELLS and self.open[-1].tag != "tr":
            row = Element("tr")
            self.open[-1].children.append(row)
            self._enter(row)

    def _in_drawing(self) -> bool:
        """Whether the innermost open element belongs to SVG or MathML and not to HTML."""
        return self._innermost({"svg", "math"}) > self._innermost({"foreignobject"})

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._leave(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag in TABLE_PLACES:
            self._enter_table(tag)
        element = Element(tag, dict(attrs))
        if tag in UNDRAWN and self._in_drawing():
            element.attrs["hidden"] = None
        self.open[-1].children.append(element)
        if tag not in VOID:
            self._enter(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # only SVG and MathML have self-closed elements; HTML ignores the slash
        if self.open[-1].tag == tag and self._in_drawing():
            self._leave(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag == "p" and not self.depths.get("p"):
            self.open[-1].children.append(Element("p"))
        elif tag not in VOID:
            self._close({tag}, {"table"} if tag not in {"table", "body", "html"} else set())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # "<![" means nothing in HTML

    def handle_data(self, data):
        if self.open[-1].tag == "style":
            if fits_screen(self.open[-1].attrs.get("media") or "all"):
                self.styles.append(data)
        elif self.open[-1].tag == "head" and data.strip():
            self._leave(len(self.open) - 1)
        self.open[-1].children.append(data)


def _pixels(size: str) -> float | None:
    length = _LENGTH.fullmatch(size)
    return SCREEN.get(size) if length is None else float(length[1]) * (16 if (length[2] or "px") != "px" else 1)


def _has_feature(feature: str) -> bool | None:
    """Whether an ordinary screen has a media feature; None for an unknown one."""
    name, colon, value = (part.strip() for part in feature.partition(":"))
    if colon and name in TRAITS:
        return TRAITS[name] == value
    if colon:
        bound, _, name = name.rpartition("-")
        feature = f"{name} {dict(min='>=', max='<=').get(bound, '=')} {value}"
    sizes = re.split(r"([<>]=?|=)", feature)
    pixels = [_pixels(size.strip()) for size in sizes[::2]]
    if len(pixels) < 2 or None in pixels:
        return None
    compare = {"<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__, "=": float.__eq__}
    return all(compare[sign](a, b) for a, sign, b in zip(pixels, sizes[1::2], pixels[1:]))


def fits_screen(media: str) -> bool:
    """Whether a list of media queries holds for an ordinary screen; a query that is not understood does not."""
    for query in media.lower().split(","):
        negated, query = re.fullmatch(r"\s*(?:(not)\s|only\s)?\s*(.*?)\s*", query, re.DOTALL).groups()
        parts = [part.strip() for part in re.split(r"\band\b", query)]
        found = [_has_feature(p[1:-1]) if p[:1] == "(" and p[-1:] == ")" else p in {"all", "screen"} for p in parts]
        if None not in found and all(found) != bool(negated):
            return True
    return False


def _applies(block: str) -> bool:
    """Whether the rules inside a block hold as they stand."""
    name, _, condition = block.replace("(", " (", 1).partition(" ")
    if name.lower() == "@media":
        return fits_screen(condition)
    return name.lower() == "@layer" or name.lower() == "@supports" and not condition.strip().lower().startswith("not")


def style_rules(sheet: str) -> list[tuple[str, str]]:
    """Selectors and declarations of the rules that hold for an ordinary screen, in order."""
    rules, blocks = [], []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub(" ", sheet)):
        if brace == "{":
            blocks.append(" ".join(text.rpartition(";")[2].split()))
        elif blocks:
            selectors = blocks.pop()
            if not selectors.startswith("@") and all(map(_applies, blocks)):
                rules.append((selectors, text))
    return rules


def hidden_selectors(styles: list[str]) -> set[str]:
    """Tags, classes and ids that the page's own style rules hide; of several rules for one, the last counts."""
    values: dict[tuple[str, str], str] = {}
    for selectors, body in (rule for sheet in styles for rule in style_rules(sheet)):
        for name in filter(_SIMPLE_SELECTOR.fullmatch, map(str.strip, selectors.split(","))):
            values |= {(name, key.lower()): value.lower() for key, value in _SHOWING.findall(body)}
    return {name for (name, _), value in values.items() if value in {"none", "hidden"}}


def is_hidden(element: Element, selectors: set[str]) -> bool:
    attrs = element.attrs
    if element.tag in UNSEEN or "hidden" in attrs or _HIDING.search(attrs.get("style") or ""):
        return True
    if not selectors:
        return False
    names = {element.tag, f"#{attrs.get('id')}", *(f".{c}" for c in (attrs.get("class") or "").split())}
    return not names.isdisjoint(selectors)


def shown_tree(root: Element, selectors: set[str]) -> Element:
    """The tree without what is hidden, at any depth, and no deeper than ``MAX_DEPTH``."""
    shown = Element(root.tag)
    waiting: list[tuple[Element | str, Element, int]] = [(child, shown, 1) for child in reversed(root.children)]
    while waiting:
        node, parent, depth = waiting.pop()
        if isinstance(node, str):
            parent.children.append(node)
        elif not is_hidden(node, selectors):
            copy = Element(node.tag, node.attrs)
            parent.children.append(copy)
            if depth < MAX_DEPTH:
                waiting += [(child, copy, depth + 1) for child in reversed(node.children)]
            elif node.children:
                # an empty element, or a blank after a cell, keeps the content apart from what follows
                end = " " if node.tag in CELLS else Element(node.tag)
                waiting += [(child, parent, depth) for child in (end, *reversed(node.children))]
    return shown


class Layout:
    """Lines of text, filled from left to right."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []

    def text(self, data: str) -> None:
        """Add running text; white space collapses, also across elements."""
        words = data.split()
        if data[:1].isspace() and self.line and not self.line[-1].endswith(" "):
            self.line.append(" ")
        if words:
            self.line.append(" ".join(words) + " " * data[-1].isspace())

    def end_line(self) -> None:
        line = "".join(self.line).rstrip()
        if line:
            self.lines.append(line.lstrip())
        self.line = []

    def gap(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def add(self, lines: list[str], mark: str = "") -> None:
        """Add finished lines, the first with a mark and the others indented under it."""
        self.end_line()
        for i, line in enumerate(lines):
            self.lines.append((mark if i == 0 else " " * len(mark)) + line if line else "")

    def finished(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _elements(element: Element, tags: set[str]) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element) and child.tag in tags]


def _row_groups(table: Element) -> list[list[Element]]:
    """A table's rows, without those of tables inside it, by the group that no cell reaches out of."""
    groups: list[list[Element]] = [[]]
    for part in _elements(table, {"tr"} | ROW_GROUPS):
        if part.tag == "tr":
            groups[-1].append(part)
        else:
            groups += [_elements(part, {"tr"}), []]
    return groups


def _span(cell: Element, name: str, most: int) -> int:
    digits = re.match(r"\s*([0-9]{1,9})", cell.attrs.get(name) or "")
    count = int(digits[1]) if digits else 1
    # a cell over 0 rows reaches to the end of its group
    return min(count, most) if count else most if name == "rowspan" else 1


def _placed(rows: list[Element]) -> list[list[tuple[int, int, str]]]:
    """First column, column after the last, and text of the cells of each row."""
    placed: list[list[tuple[int, int, str]]] = []
    covered: dict[int, tuple[int, int]] = {}  # by first column: row and column after those that a cell spans
    for number, row in enumerate(rows):
        column, cells = 0, []
        for cell in _elements(row, CELLS):
            while column in covered and covered[column][0] > number:
                column = covered[column][1]
            end = column + _span(cell, "colspan", MOST_COLUMNS)
            covered[column] = (number + _span(cell, "rowspan", MOST_ROWS), end)
            cells.append((column, end, " ".join(filter(None, render(cell)))))
            column = end
        placed.append([cell for cell in cells if cell[2]])
    return placed


def _column_starts(cells: list[tuple[int, int, str]]) -> dict[int, int]:
    """Where each column begins: two blanks after the longest cell that ends before it."""
    starts: dict[int, int] = {}
    ending = sorted(cells, key=lambda cell: cell[1], reverse=True)
    free = 0
    for column in sorted({cell[0] for cell in cells}):
        while ending and ending[-1][1] <= column:
            first, _, text = ending.pop()
            if len(text) <= WIDEST:
                free = max(free, starts[first] + len(text) + 2)
        starts[column] = free
    return starts


def _write_loose(element: Element, out: Layout) -> None:
    """Write captions, and whatever else was put between the rows and cells of a table."""
    for child in element.children:
        if isinstance(child, str):
            out.text(child)
        elif child.tag == "tr" or child.tag in ROW_GROUPS:
            _write_loose(child, out)
        elif element.tag != "tr" or child.tag not in CELLS:
            _write(child, out)


def _table(element: Element, out: Layout) -> None:
    """Write a table in aligned columns; what follows a cell that is too long goes to a new line, under its column."""
    rows = [row for group in _row_groups(element) for row in _placed(group)]
    starts = _column_starts([cell for row in rows for cell in row])
    _write_loose(element, out)
    lines = []
    for row in rows:
        line = ""
        for column, _, text in row:
            if line and len(line) + 2 > starts[column]:
                lines.append(line)
                line = ""
            line = line.ljust(starts[column]) + text
        lines.append(line)
    out.add(lines)


def _write(element: Element, out: Layout, number: int = 0) -> None:
    tag = element.tag
    if tag == "br":
        out.end_line()
        return
    if tag in SPACED:
        out.gap()
    elif tag in BLOCKS:
        out.end_line()
    if tag == "table":
        _table(element, out)
    elif tag == "pre":
        out.add("".join(_plain(element, [])).strip("\n").split("\n"))
    elif tag == "li":
        out.add(render(element), f"{number}. " if number else "- ")
    else:
        count = 0
        for child in element.children:
            if isinstance(child, str):
                out.text(child)
            else:
                count += child.tag == "li"
                _write(child, out, count if tag == "ol" else 0)
    if tag in SPACED:
        out.gap()
    elif tag in BLOCKS:
        out.end_line()


def _plain(element: Element, texts: list[str]) -> list[str]:
    """Add an element's text with its own white space; line breaks and blocks begin new lines."""
    for child in element.children:
        if isinstance(child, str):
            texts.append(child)
        elif child.tag == "br":
            texts.append("\n")
        else:
            _new_line(child, texts)
            _plain(child, texts)
            _new_line(child, texts)
    return texts


def _new_line(element: Element, texts: list[str]) -> None:
    if element.tag in BLOCKS and texts and not texts[-1].endswith("\n"):
        texts.append("\n")


def render(element: Element) -> list[str]:
    """Lines of the text inside an element."""
    out = Layout()
    for child in element.children:
        if isinstance(child, str):
            out.text(child)
        else:
            _write(child, out)
    return out.finished()


def page_text(html: str | None) -> str:
    """Visible text of one page; empty for an empty or missing page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(render(shown_tree(builder.root, hidden_selectors(builder.styles))))


def visible_text(html: Column) -> Column:
    """Visible text of a column of pages."""
    return F.pandas_udf(lambda pages: pages.map(page_text), "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every page.

    One row per row of ``pages``. A missing or empty page has an empty text,
    broken markup is read as far as it makes sense, other columns are ignored,
    and an empty table gives an empty result.
    """
    return pages.select("page_id", "url", visible_text(pages["html"]).alias("text"))
