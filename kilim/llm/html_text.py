"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*+))")
QUOTED = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas svg datalist select".split())
#: Blocks set off by an empty line, and blocks that only begin a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header html legend li main menu nav section summary caption tr".split()
)
#: An opening tag ends these open elements, looking up as far as the elements given after them.
ENDS = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (frozenset("td th".split()), frozenset("tr table".split())),
    "th": (frozenset("td th".split()), frozenset("tr table".split())),
    "tr": (frozenset("tr caption".split()), frozenset(["table"])),
    "tbody": (frozenset("thead tbody tfoot caption colgroup".split()), frozenset(["table"])),
    "tfoot": (frozenset("thead tbody tfoot caption colgroup".split()), frozenset(["table"])),
    "thead": (frozenset("thead tbody tfoot caption colgroup".split()), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
}
ENDS_P = BLOCKS - {"body", "html", "tr", "caption", "li", "dd", "dt", "legend", "summary"} | {"li", "dd", "dt"}
HOLDS_P = frozenset("td th caption table button object".split())
#: Cells up to this wide are padded to the width of their column; wider ones would push the others
#: of their column far apart, and make a page of many rows much longer than its text.
WIDEST = 40


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(html: str) -> Node:
    """The page as a tree; end tags that may be left out are put in.

    Every character is looked at a few times at most, however broken the page is. Markup without an
    end is text. If a tag has no end outside quotes, quotes don't count from there on.
    """
    root = Node("")
    stack, at, quotes = [root], 0, True
    depths: dict[str, list[int]] = defaultdict(list)  # where in the stack elements are open, by tag

    def close(tags: frozenset[str], scope: frozenset[str]) -> None:
        depth = max((depths[t][-1] for t in tags if depths[t]), default=0)
        if depth and depth >= max((depths[t][-1] for t in scope if depths[t]), default=0):
            while len(stack) > depth:
                depths[stack.pop().tag].pop()

    text = 0  # where text that isn't in the tree yet begins
    while match := MARKUP.search(html, at):
        comment, declaration, closing, tag = match.groups()
        at = match.end()
        if comment:
            end = html.find("-->", at) + 3
            end = end if end > 2 else len(html)
        else:
            quoted = QUOTED.match(html, at) if tag and quotes else None
            quotes = quotes and not (tag and not quoted)
            end = quoted.end() if quoted else html.find(">", at) + 1
            if not end:
                break
        if match.start() > text:
            stack[-1].children.append(unescape(html[text : match.start()]))
        attributes, at, text = html[at : end - 1], end, end
        if comment or declaration:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br":
                stack[-1].children.append(Node("br"))
            else:
                close(frozenset([tag]), frozenset() if tag in ("table", "body", "html") else HOLDS_P - {tag})
            continue
        if tag in ENDS_P:
            close(frozenset(["p"]), HOLDS_P)
        if tag in ENDS:
            close(*ENDS[tag])
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            last = re.compile(f"</{tag}", re.I).search(html, at)
            end = html.find(">", last.end()) + 1 if last else 0
            node.children.append(unescape(html[at : last.start() if end else len(html)]))
            at = text = end or len(html)
        elif tag not in VOID:
            depths[tag].append(len(stack))
            stack.append(node)
    if text < len(html):
        stack[-1].children.append(unescape(html[text:]))
    return root


def hidden(node: Node) -> bool:
    if node.tag in UNSEEN:
        return True
    if not node.attributes:
        return False
    given = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(node.attributes)}
    style = SPACES.sub("", given.get("style", ""))
    return "hidden" in given or "display:none" in style or "visibility:hidden" in style or node.tag == "input" and given.get("type") == "hidden"


class Flow:
    """Lines of one block of text: the page, a list item or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []
        self.gap = False

    def say(self, text: str) -> None:
        self.open.append(text)

    def end_line(self, gap: bool = False) -> None:
        text = SPACES.sub(" ", "".join(self.open)).strip(" ")
        self.open = []
        if text:
            self.put([text])
        self.gap = self.gap or gap

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False if lines else self.gap
        self.lines.extend(lines)

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


def table_lines(rows: list[list[list[str]]], widest: int) -> list[str]:
    """Rows of cells, each a list of lines, as text with aligned columns."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths.get(i, 0), *(len(x) for x in cell if len(x) <= widest), 0)
    out = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths.get(i, 0)) for i, cell in enumerate(row)).rstrip())
    return out


def render(root: Node, widest: int = WIDEST) -> str:
    """Visible text of a tree. The walk keeps its own stack, so pages may be nested to any depth."""
    flows = [Flow()]
    tables: list[list[list[list[str]]]] = []
    lists: list[list] = []  # item number, or None for bullets
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    pre = 0
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if pre:
                first, *rest = node.replace("\r\n", "\n").split("\n")
                flow.say(first)
                for line in rest:
                    flow.put(["".join(flow.open).rstrip()])
                    flow.open = [line]
            else:
                flow.say(node)
            continue
        tag = node.tag
        if not leaving:
            if hidden(node):
                continue
            if tag == "br":
                flow.end_line()
                continue
            if tag in BLOCKS:
                flow.end_line(tag in SPACED and not (lists and tag in ("ul", "ol")))
            if tag in ("ul", "ol", "menu"):
                lists.append([1 if tag == "ol" else None])
            elif tag in ("li", "td", "th"):
                if tag != "li" and not tables:
                    flow.end_line()
                elif tag != "li" and not tables[-1]:
                    tables[-1].append([])
                flows.append(Flow())
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "pre":
                pre += 1
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        if tag == "li":
            lines = flows.pop().done()
            count = lists[-1] if lists else [None]
            mark = "- " if count[0] is None else f"{count[0]}. "
            if count[0] is not None:
                count[0] += 1
            flows[-1].put([(mark if i == 0 else " " * len(mark) if x else "") + x for i, x in enumerate(lines)])
        elif tag in ("td", "th"):
            lines = flows.pop().done()
            if tables:
                tables[-1][-1].append(lines)
            else:
                flows[-1].put(lines)
        elif tag == "pre":
            pre -= 1
            flow.put(["".join(flow.open).rstrip()] if "".join(flow.open).strip() else [])
            flow.open, flow.gap = [], True
        elif tag == "table":
            flow.end_line()
            flow.put(table_lines(tables.pop(), widest))
            flow.gap = True
        else:
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            if tag in BLOCKS:
                flow.end_line(tag in SPACED and not (lists and tag in ("ul", "ol")))
    return "\n".join(flows[0].done()).strip("\n")


def with_visible_text(pages: DataFrame, html: str = "html", name: str = "text", widest: int = WIDEST) -> DataFrame:
    """``pages`` with the visible text of ``html``, in place of that column, as ``name``.

    Scripts, styles, the head and elements hidden by attribute or inline style are left out;
    everything else is kept, navigation and footers too. Pages without tags are text already; null
    stays null. Columns of tables are aligned by their cells of at most ``widest`` characters. No
    rows are moved; repeated rows are rendered one by one. Another column called ``name`` is replaced.
    """
    pages = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c == html or c.lower() != name.lower()))
    at = pages.columns.index(html)
    names = [name if i == at else c for i, c in enumerate(pages.columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((None if x is None else render(parse(x), widest) for x in batch.column(at).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], names=names)

    return pages.mapInArrow(run, ", ".join(f"`{n}` {'string' if i == at else f.dataType.simpleString()}" for i, (n, f) in enumerate(zip(names, pages.schema.fields))))
