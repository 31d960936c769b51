"""The visible text of web pages, laid out as a reader sees it."""

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = set("head script style template noscript title datalist iframe object svg audio video canvas".split())
_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tr ul".split())
_SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# Open elements that a new one ends, and the elements beyond which it ends nothing.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": ({"option"}, {"select", "datalist"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")}}
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
_SCOPE = {"table", "td", "th", "caption", "button", "html"}
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
_ALIGNED = 40  # longer cells don't widen their column, and no line is indented further
_TABLES_INSIDE = 8  # tables nested deeper have each cell on a line of its own
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Tree(HTMLParser):
    """Builds nested (tag, attributes, children), adding the end tags that HTML lets authors leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ("html", {}, [])
        self.open = [self.root]

    def _end(self, tags, scope):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return True
            if self.open[i][0] in scope:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS:
            while self._end(*_ENDS[tag]):
                pass
        if tag in _BLOCKS:
            self._end({"p"}, _SCOPE)
        if tag == "body" or self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._end({"head"}, set())
        node = (tag, dict(attrs), [])
        self.open[-1][2].append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash means nothing in HTML

    def handle_endtag(self, tag):
        self._end({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data):
        if self.open[-1][0] == "head" and _SPACE.sub("", data):
            self.open.pop()
        self.open[-1][2].append(data)


class _Page:
    """Lines of text with the blank lines wanted between blocks and the marks of list items."""

    def __init__(self, depth=0):
        self.lines, self.line, self.gap, self.depth = [], "", 0, depth
        self.indent, self.mark = "", None

    def text(self, data):
        data = _SPACE.sub(" ", data)
        if not self.line or self.line.endswith(" "):
            data = data.lstrip(" ")
        self.line += data

    def end(self, gap=0):
        if self.line.strip(" "):
            self.put([self.line.strip(" ")])
        self.line = ""
        if self.mark is None:  # nothing parts an item's mark from its first line
            self.gap = max(self.gap, gap)

    def put(self, lines):
        if self.lines:
            self.lines += [""] * self.gap
        for line in lines:
            start, self.mark = self.indent if self.mark is None else self.mark, None
            self.lines.append(start + line if line or start.strip(" ") else "")
        self.gap = 0

    def begin_item(self, mark):
        """Start a list item; returns what ends it."""
        self.end()
        outer = self.indent
        self.mark = (outer if self.mark is None else self.mark)[-_ALIGNED:] + mark
        self.indent = (outer + " " * len(mark))[:_ALIGNED]

        def end():
            self.end()
            if self.mark is not None:
                self.put([""])
            self.indent, self.gap = outer, 0
        return end


def _shown(nodes):
    """The nodes a reader sees, and inside invisible elements those that are made visible again."""
    waiting = [(iter(nodes), True)]
    while waiting:
        found, visible = waiting[-1]
        x = next(found, None)
        if x is None:
            waiting.pop()
        elif isinstance(x, str):
            if visible:
                yield x
        else:
            tag, attrs, inside = x
            style = attrs.get("style") or ""
            if tag in _UNSEEN or "hidden" in attrs or _NOT_DISPLAYED.search(style) or tag == "dialog" and "open" not in attrs:
                continue
            own = _VISIBILITY.search(style)
            if own.group(1).lower() == "visible" if own else visible:
                yield x
            else:
                waiting.append((iter(inside), False))


def _inner(nodes, depth) -> list[str]:
    page = _Page(depth)
    _render(nodes, page)
    page.end()
    return page.lines


def _span(node, name, most) -> int:
    text = (node[1].get(name) or "").strip()
    return min(most, max(1, int(text))) if text.isdecimal() else 1


def _table(node, depth) -> list[str]:
    """Rows of a table with the cells of each column starting at the same place, after any text outside its cells."""
    rows, loose, other, waiting, taken = [], [], [], list(reversed(list(_shown(node[2])))), {}
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            loose += _inner([x], depth)
        elif x[0] in ("thead", "tbody", "tfoot"):
            waiting += reversed(list(_shown(x[2])))
        elif x[0] == "tr":
            row, column = [], 0
            for c in _shown(x[2]):
                if isinstance(c, str):
                    loose += _inner([c], depth)
                    continue
                while taken.get(column, 0) > len(rows):  # a cell of an earlier row reaches down to here
                    column += 1
                wide, deep = _span(c, "colspan", 1000), _span(c, "rowspan", 65534)
                row.append((column, wide, _inner(c[2], depth) or [""]))
                if deep > 1:
                    taken.update((k, len(rows) + deep) for k in range(column, column + wide))
                column += wide
            rows.append(row)
        else:
            other += _inner([x], depth)
    widths = {}
    for row in rows:
        for column, wide, lines in row:
            fits = [len(s) for s in lines if wide == 1 and len(s) <= _ALIGNED]
            widths[column] = max(widths.get(column, 0), *fits, 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2
    for row in rows:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for column, _, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + "  " if line else "").ljust(starts[column]) + lines[i]
            other.append(line)
    return loose + other


def _items(node):
    """A list's items with their marks, and the text between them as lines."""
    number = 0
    for x in _shown(node[2]):
        if isinstance(x, str):
            yield "#line", {}, [x]
        else:
            number += 1
            yield "#item", {"mark": f"{number}. " if node[0] == "ol" else "- "}, x[2]


def _chosen(node):
    """What a closed choice shows: its selected options, or else the first."""
    options = [x for x in _elements(node) if x[0] == "option"]
    picked = [x for x in options if "selected" in x[1]] or options[:0 if "multiple" in node[1] else 1]
    return [s for x in picked for s in (*x[2], " ")]


def _elements(node):
    waiting = [node]
    while waiting:
        x = waiting.pop()
        yield x
        waiting += reversed([c for c in x[2] if not isinstance(c, str)])


def _render(nodes, page: _Page):
    waiting = [(_shown(nodes), lambda: None)]  # a stack of its own: pages nest deeper than Python may recurse
    while waiting:
        x = next(waiting[-1][0], None)
        if x is None:
            waiting.pop()[1]()
            continue
        if isinstance(x, str):
            page.text(x)
            continue
        tag, attrs, inside = x
        if tag == "br":
            if page.line.strip(" "):
                page.end()
            else:
                page.put([""])
        elif tag == "table" and page.depth < _TABLES_INSIDE:
            page.end(1)
            page.put(_table(x, page.depth + 1))
            page.end(1)
        elif tag == "pre":
            page.end(1)
            page.put("".join(_strings(x)).strip("\n").split("\n"))
            page.end(1)
        elif tag in ("ul", "ol", "menu"):
            gap = int(not page.indent)
            page.end(gap)
            waiting.append((_items(x), lambda gap=gap: page.end(gap)))
        elif tag == "#item":
            waiting.append((_shown(inside), page.begin_item(attrs["mark"])))
        elif tag == "select":
            page.text(" ")
            waiting.append((iter(_chosen(x)), lambda: None))
        elif tag == "details" and "open" not in attrs:
            page.end()
            waiting.append((_shown([c for c in inside if not isinstance(c, str) and c[0] == "summary"][:1]), page.end))
        elif tag in _BLOCKS or tag in ("td", "th", "#line"):
            gap = int(tag in _SPACED)
            page.end(gap)
            waiting.append((_shown(inside), lambda gap=gap: page.end(gap)))
        else:
            waiting.append((_shown(inside), lambda: None))


def _strings(node):
    waiting = [_shown(node[2])]
    while waiting:
        x = next(waiting[-1], None)
        if x is None:
            waiting.pop()
        elif isinstance(x, str):
            yield x
        elif x[0] == "br":
            yield "\n"
        else:
            waiting.append(_shown(x[2]))


def page_text(html: str | None) -> str:
    """All visible text of a page: blocks on lines of their own, list items marked, table cells aligned.

    Cells of over 40 characters don't widen their column, so the text stays near the size of the page.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return "\n".join(_inner(tree.root[2], 0)).strip("\n")


def _extract(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), pa.array([page_text(h.as_py()) for h in part.column("html")], pa.string())],
                names=["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of each page's html (empty for a null or empty page)."""
    return pages.select("page_id", "html").mapInArrow(_extract, "page_id long, text string")
