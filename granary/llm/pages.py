"""The visible text of web pages, laid out roughly as a browser shows it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.settings import prepare

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'/=>][^\s/=>]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("iframe noembed noframes script style textarea title xmp".split())
UNSEEN = set("audio canvas datalist head iframe math noembed noframes noscript object script style svg template title video".split())
#: Elements on lines of their own, and those with an empty line around them.
BLOCKS = set("address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header html legend li main nav option search section summary".split())
SPACED = set("blockquote h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: What can stand in a head. Anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Cells beyond this width don't widen their column, and lists beyond this depth aren't indented further.
WIDEST, DEEPEST = 80, 16
_LISTS = ("ol", "ul", "menu")
_CELLS = {"td", "th"}
_GROUPS = {"tbody", "tfoot", "thead"}
#: An opening tag ends these open elements, up to the nearest of the second set.
IMPLIED = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr"}, {"table"}),
    "td": (_CELLS, {"tr", "table"}),
    "th": (_CELLS, {"tr", "table"}),
    **{name: (_GROUPS | {"tr"}, {"table"}) for name in _GROUPS},
    **{name: ({"p"}, {"td", "th", "table", "button"}) for name in (BLOCKS | SPACED) - {"li", "dt", "dd", "option", "body", "html", "legend"}},
}
#: An end tag doesn't reach past these.
_WALLS = {"table"} | _CELLS


def _hiding(attributes: str) -> tuple[bool, str | None]:
    """Whether an element's attributes take it off the page, and the ``visibility``
    that its style sets, if any. Of repeated attributes the first counts, of repeated
    declarations the last, unless an earlier one is marked important."""
    if not _MAY_HIDE.search(attributes):
        return False, None
    values = {name.lower(): value for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    style: dict[str, str] = {}
    for declaration in html.unescape(values.get("style", "").strip("\"'")).lower().split(";"):
        name, _, value = (x.strip() for x in declaration.partition(":"))
        if "!" in value or "!" not in style.get(name, ""):
            style[name] = value
    display, visibility = (style.get(name, "").partition("!")[0].strip() for name in ("display", "visibility"))
    return "hidden" in values or display == "none", visibility if visibility in ("hidden", "collapse", "visible") else None


class _Text:
    """Text in the making: blanks collapse, and breaks between blocks merge."""

    def __init__(self, indent: str = ""):
        self.parts: list[str] = []
        self.breaks, self.blank, self.indent = 0, False, indent

    def add(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACE.sub(" ", text)
            self.blank |= text.startswith(" ")
            end, text = text.endswith(" "), text.strip(" ")
        if not text:
            return
        if self.parts:
            self.parts.append("\n" * self.breaks + self.indent if self.breaks else " " if self.blank and not exact else "")
        elif self.indent:
            self.parts.append(self.indent)
        self.parts.append(text)
        self.breaks, self.blank = 0, not exact and end

    def line(self, n: int) -> None:
        self.breaks, self.blank = max(self.breaks, n), False


class _Element:
    """An open element; ``text`` is where its content goes."""

    def __init__(self, name: str, text: _Text, shown: bool, exact: bool):
        self.name, self.text, self.shown, self.exact = name, text, shown, exact
        self.rows: list[list[str]] = []
        self.items = 0
        self.folded = False  # shows nothing but its summary, if it has one


def _table(rows: list[list[str]]) -> str:
    """Rows as lines, with each column as wide as its widest cell of usual width."""
    widths = [max((len(r[i]) for r in rows if i < len(r) and len(r[i]) <= WIDEST), default=0) for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows)


class _Page:
    def __init__(self):
        self.open = [_Element("", _Text(), True, False)]
        self.count = Counter()  # open elements by name, to search for one only if there is one

    def _nearest(self, *names: str) -> _Element | None:
        if not any(self.count[n] for n in names):
            return None
        return next(e for e in reversed(self.open) if e.name in names)

    def start(self, name: str, attributes: str) -> None:
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self.close(len(self.open) - 1)
        ends, within = IMPLIED.get(name, ((), ()))
        for at in range(len(self.open) - 1, 0, -1) if any(self.count[n] for n in ends) else ():
            if self.open[at].name in within:
                break
            if self.open[at].name in ends:
                self.close(at)
                if name not in _GROUPS:
                    break
        top = self.open[-1]
        if name == "br":
            top.text.breaks, top.text.blank = top.text.breaks + 1, False
        self._space(name, top)
        if name in VOID:
            return
        hidden, visibility = _hiding(attributes)
        shown = top.shown and name not in UNSEEN and not hidden and (not top.folded or name == "summary")
        element = _Element(name, top.text, shown, top.exact or name == "pre")
        if name in ("details", "dialog") and "open" not in {a.lower() for a, _ in _ATTRIBUTE.findall(attributes)}:
            element.folded = True
        element.visible = visibility == "visible" if visibility else getattr(top, "visible", True)
        if name in _CELLS or name in ("caption", "table"):
            element.text = _Text()
        elif name == "li":
            holder = self._nearest(*_LISTS) or top
            holder.items += 1
            depth = min(sum(self.count[n] for n in _LISTS), DEEPEST)
            element.text = _Text()
            element.mark = "  " * max(depth - 1, 0) + (f"{holder.items}. " if holder.name == "ol" else "- ")
        self.open.append(element)
        self.count[name] += 1

    def close(self, at: int) -> None:
        """End the element at this depth and all within it."""
        while len(self.open) > at:
            element, outer = self.open.pop(), self.open[-1]
            self.count[element.name] -= 1
            content = "".join(element.text.parts) if element.text is not outer.text else ""
            table = self._nearest("table")
            if element.name in _CELLS and table:
                if not table.rows:
                    table.rows.append([])
                if element.shown:
                    table.rows[-1].append(_SPACE.sub(" ", content))
            elif element.name == "table":
                rows = [r for r in element.rows if any(r)]
                for text in (content, _table(rows)):
                    outer.text.add(text, exact=True)
                    outer.text.line(1)
            elif element.name == "li":
                if content:
                    outer.text.add(element.mark + content.removeprefix(element.mark), exact=True)
            elif content:
                outer.text.add(content, exact=True)
                outer.text.line(1)
            self._space(element.name, outer)

    def _space(self, name: str, element: _Element) -> None:
        if name == "tr" and element.name != "tr":
            table = self._nearest("table")
            if table and (not table.rows or table.rows[-1]):
                table.rows.append([])
        if not element.shown or element.folded:
            return
        if name in SPACED:
            nested = name in ("ol", "ul") and self.count["li"] > 0
            element.text.line(1 if nested else 2)
        elif name in BLOCKS:
            element.text.line(1)

    def end(self, name: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.count[name] else ():
            if self.open[at].name == name:
                return self.close(at)
            if self.open[at].name in _WALLS and name not in _WALLS | _GROUPS | {"tr"}:
                return None
        return None

    def text(self, raw: str) -> None:
        if self.open[-1].name == "head" and raw.strip():
            self.close(len(self.open) - 1)
        top = self.open[-1]
        if top.shown and not top.folded and getattr(top, "visible", True) and raw:
            top.text.add(html.unescape(raw), top.exact)


def visible_text(page: str) -> str:
    """The text a reader sees: hidden elements left out, blocks on their own lines,
    paragraphs apart, list items marked and table columns aligned."""
    out, at = _Page(), 0
    while token := _TOKEN.search(page, at):
        out.text(page[at : token.start()])
        at = token.end()
        if token[2]:
            name = token[2].lower()
            if token[1]:
                out.end(name)
                continue
            out.start(name, token[3])
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                out.text(page[at : close.start() if close else len(page)])
                out.end(name)
                at = close.end() if close else len(page)
    out.text(page[at:])
    out.close(1)
    return "".join(out.open[0].text.parts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            some = batch.slice(start, 200)
            texts = [visible_text(page) if page else page for page in some.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page: its id and ``text``. A null page gives null, an
    empty one an empty text. Pages are independent, so repeated rows give equal texts;
    other columns are not read."""
    prepare(pages.sparkSession)
    source = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    return source.mapInArrow(_extract, f"id {source.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
