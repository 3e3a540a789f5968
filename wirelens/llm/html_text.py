"""Render web pages as plain text the way a reader sees them.

A tree builder turns tags into well-nested elements and supplies the end tags that
HTML lets authors leave out. The renderer skips what a browser doesn't show and
keeps the layout: blank lines between paragraphs, markers before list items, and
table cells aligned in columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from wirelens.sources.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_TELLING = re.compile("hidden|style|start", re.I)  # tags without these words need no parsing
_WHOLE = re.compile(r"\s*([+-]?\d+)")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title"}  # their content holds no tags
INVISIBLE = set("head script style template noscript title datalist select iframe object "
                "canvas video audio "  # what they hold is for browsers that can't show them
                # Parts of drawings and formulas that are described or defined, not shown.
                "desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
# What stands between the parts of a formula that are set above, below or beside each other.
FORMULAS = {"mfrac": "/", "msup": "^", "msub": "_", "mroot": " ", "munder": "_", "mover": "^",
            "msubsup": "_^", "munderover": "_^"}
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split())
BLOCKS = PARAGRAPHS | set("address article aside body dd details div dt fieldset figcaption footer form header html "
                          "legend li main nav section summary tr caption".split())
# A start tag closes these open elements, up to the element that bounds the search.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}


# An end tag finds its element only inside the innermost of these.
CELLS = {"td", "th", "caption", "table"}
TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """Well-nested events: (start, tag, attributes), (text, data, "") and (end, tag, "")."""
    stack: list[str] = []
    places: dict[str, list[int]] = {}  # of the open elements in the stack, by tag

    def close(depth: int) -> Iterator[tuple[str, str, str]]:
        while len(stack) > depth:
            tag = stack.pop()
            places[tag].pop()
            yield "end", tag, ""

    def innermost(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=-1)

    at, last = 0, page.rfind(">") + 1  # no tag ends after that
    while at < last:
        m = _TOKEN.search(page, at, last)
        if m is None:
            break
        if m.start() > at:
            yield "text", page[at:m.start()], ""
        at = m.end()
        if m[2] is None:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)  # an open comment hides the rest
            continue
        tag = m[2].lower()
        if m[1]:
            # An end tag closes everything inside its element; one without an element in reach is ignored.
            reach = () if tag == "table" else ("table",) if tag in TABLE_PARTS else CELLS
            if (open_at := innermost([tag])) > innermost(reach):
                yield from close(open_at)
            continue
        closed, bound = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "body"}) if tag in BLOCKS else ((), ()))
        if closed:
            edge = innermost(bound)
            inside = [p[bisect_right(p, edge)] for t in closed if (p := places.get(t)) and p[-1] > edge]
            if inside:
                yield from close(min(inside))
        yield "start", tag, m[3]
        if tag in VOID or m[3].endswith("/"):
            yield "end", tag, ""
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            yield "text", page[at:end.start() if end else len(page)], ""
            yield "end", tag, ""
            at = end.end() if end else len(page)
        else:
            places.setdefault(tag, []).append(len(stack))
            stack.append(tag)
    if at < len(page):
        yield "text", page[at:], ""
    yield from close(0)


def attributes_of(tag: str) -> dict[str, str]:
    """Names in lower case and values of a start tag's attributes; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(tag):
        found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether the attribute ``hidden`` or the element's own style hides it."""
    if "hidden" in attributes:
        return True
    style = {}
    for declaration in re.sub(r"/\*.*?\*/", "", attributes.get("style", ""), flags=re.S).lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    return style.get("display") == "none" or style.get("visibility") in ("hidden", "collapse")


class _Flow:
    """Text set in lines: runs of white space shrink, breaks collapse to the largest asked for."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def newline(self, n: int) -> None:
        self.breaks, self.space = max(self.breaks, n), False

    def write(self, text: str, indent: str, exact: bool = False) -> None:
        if exact:
            text = text.replace("\n", "\n" + indent)
        else:
            lead, trail = text[:1].isspace(), text[-1:].isspace()
            text = " ".join(text.split())
            self.space |= lead
            if not text:
                return
        if self.breaks or not self.parts:
            self.parts.append("\n" * (self.breaks if self.parts else 0) + indent + self.prefix)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.prefix, self.space = 0, "", not exact and trail


def _aligned(rows: list[list[str]]) -> str:
    """Cells padded to the width of their column; further lines of a cell go below it."""
    widths = [max(max(map(len, (r[i] if i < len(r) else "").split("\n"))) for r in rows)
              for i in range(max(map(len, rows)))]
    lines = []
    for row in rows:
        cells = [c.split("\n") for c in row]
        for k in range(max(map(len, cells), default=0)):
            lines.append("  ".join((c[k] if k < len(c) else "").ljust(w) for c, w in zip(cells, widths)).rstrip())
    return "\n".join(lines)


def render(page: str) -> str:
    """All visible text of an HTML page with its layout."""
    flows, tables, lists = [_Flow()], [], []
    hidden, pre = 0, 0
    marks: list[bool] = []  # for each open element: whether it is hidden
    formulas: list[tuple[int, bool, str]] = []  # open ones: depth, whether a part has begun, signs still to come
    for kind, data, tag in elements(page):
        flow, indent = flows[-1], "  " * max(0, len(lists) - 1)
        if kind == "text":
            if not hidden:
                flow.write(html.unescape(data), indent, pre > 0)
        elif kind == "start":
            attributes = attributes_of(tag) if data == "dialog" or _TELLING.search(tag) else {}
            marks.append(data in INVISIBLE or is_hidden(attributes) or data == "dialog" and "open" not in attributes)
            hidden += marks[-1]
            if hidden:
                continue
            if formulas and formulas[-1][0] == len(marks) - 1:
                depth, started, signs = formulas[-1]
                if started and signs:
                    flow.space = False
                    flow.write(signs[0], indent, True)
                formulas[-1] = (depth, True, signs[started:])
            if data in FORMULAS:
                formulas.append((len(marks), False, FORMULAS[data]))
            if data == "text":  # a line of a drawing
                flow.newline(1)
            elif data == "br":
                flow.breaks, flow.space = flow.breaks + 1, False
            elif data in BLOCKS:
                flow.newline(2 if data in PARAGRAPHS and not (lists and data in ("ul", "ol")) else 1)
            if data in ("ul", "ol"):
                start = _WHOLE.match(attributes.get("start", ""))
                lists.append([data, int(start[1]) if start else 1])
            elif data == "li" and lists:
                flow.prefix = "- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. "
                lists[-1][1] += 1
            elif data == "pre":
                pre += 1
            elif data == "table":
                tables.append([])
            elif data == "tr" and tables:
                tables[-1].append([])
            elif data in ("td", "th") and tables:
                flows.append(_Flow())
        else:
            was_hidden = hidden
            hidden -= marks.pop()
            if was_hidden:
                continue
            if data in FORMULAS:
                formulas.pop()
            elif data == "text":
                flow.newline(1)
            elif data in ("td", "th") and tables and len(flows) > 1:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append("".join(flows.pop().parts))
            elif data == "table" and tables:
                rows = [r for r in tables.pop() if any(r)]
                if rows:
                    flow.write(_aligned(rows), indent, True)
            elif data in ("ul", "ol") and lists:
                lists.pop()
            elif data == "pre":
                pre -= 1
            if data in BLOCKS:
                flow.newline(2 if data in PARAGRAPHS and not (lists and data in ("ul", "ol")) else 1)
    return "".join(flows[0].parts)


@pandas_udf(StringType())
def page_text(pages: pd.Series) -> pd.Series:
    """Visible text of each page; a null page has none."""
    return pages.map(lambda p: render(p) if p else "")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", page_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
