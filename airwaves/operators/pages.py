"""Fetched pages to track rows.

The per-page work - building an element tree from the HTML and selecting the
date header and the track containers - is a small pure-Python helper run in
Arrow batches by ``mapInArrow``; everything around it (page metadata, scan
stamps, counting, sequence numbers) stays in Spark expressions.

Selection rules:

* a class matches one whole white-space-separated token, case-sensitively;
* "first" is depth-first and includes the starting element itself;
* a container nested inside another container is not a separate row;
* "text" is every descendant text node, entity-decoded, each piece trimmed of
  Unicode white space, empty pieces dropped and the rest joined by one space.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airwaves.functions.text import WHITE_SPACE
from airwaves.schemas import TRACK_FIELDS
from airwaves.session import ship_package

# Elements that never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen basefont bgsound frame".split()
)
# Start tags that close an open <p>.
_CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)


@dataclass(frozen=True)
class Markup:
    """Class and attribute names that locate the play list in a page."""

    date_header: str = "playlist-date-header"
    container: str = "playlist-track-container"
    content_id_attr: str = "data-contentid"
    title: str = "track-title"
    artist: str = "track-artist"
    time: str = "playlist-track-time"


DEFAULT_MARKUP = Markup()


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: void elements, implied ends of p/li/dt/dd/option,
    and end tags without a matching open element are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def _close_to(self, tag: str, stop: tuple[str, ...] = ()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._close_to("p", ("button", "table", "td", "th", "html"))
        elif tag == "li":
            self._close_to("li", ("ul", "ol"))
        elif tag in ("dt", "dd"):
            self._close_to("dd", ("dl",))
            self._close_to("dt", ("dl",))
        elif tag == "option":
            self._close_to("option", ("select",))
        a: dict = {}
        for k, v in attrs:
            if k not in a:
                a[k] = "" if v is None else v
        node = _Node(tag, a)
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash on a non-void element is ignored, as browsers do.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser hands on text in pieces; what nothing separates is one text node.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_Node("#comment", {}))

    handle_decl = handle_pi = unknown_decl = handle_comment


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _has_class(node: _Node, cls: str) -> bool:
    value = node.attrs.get("class")
    return value is not None and cls in value.split()


def _find(node: _Node, match) -> _Node | None:
    """First element, depth-first, starting with ``node`` itself."""
    todo = [node]
    while todo:
        n = todo.pop()
        if match(n):
            return n
        todo.extend(c for c in reversed(n.children) if isinstance(c, _Node))
    return None


def _find_all_outer(node: _Node, match) -> list[_Node]:
    """Every matching element in document order, not descending into matches."""
    found, todo = [], [node]
    while todo:
        n = todo.pop()
        if match(n):
            found.append(n)
            continue
        todo.extend(c for c in reversed(n.children) if isinstance(c, _Node))
    return found


def _text(node: _Node) -> str:
    pieces, todo = [], [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            s = n.strip(WHITE_SPACE)
            if s:
                pieces.append(s)
        else:
            todo.extend(reversed(n.children))
    return " ".join(pieces)


def _by_class(cls):
    return lambda n: _has_class(n, cls)


def _is_span(n: _Node) -> bool:
    return n.tag == "span"


def page_play_date(root: _Node, markup: Markup = DEFAULT_MARKUP) -> str:
    header = _find(root, _by_class(markup.date_header))
    if header is None:
        return ""
    span = _find(header, _is_span)
    return "" if span is None else _text(span)


def page_tracks(root: _Node, markup: Markup = DEFAULT_MARKUP) -> list[tuple]:
    """(contentid, tracktitle, trackartist, playtime) per container; None where absent."""
    rows = []
    for box in _find_all_outer(root, _by_class(markup.container)):
        cid = box.attrs.get(markup.content_id_attr, "")
        title = _find(box, _by_class(markup.title))
        artist = _find(box, _by_class(markup.artist))
        time_box = _find(box, _by_class(markup.time))
        span = None if time_box is None else _find(time_box, _is_span)
        rows.append(
            (
                cid,
                None if title is None else _text(title),
                None if artist is None else _text(artist),
                None if span is None else _text(span),
            )
        )
    return rows


def carry_forward_rows(rows: list[tuple]) -> list[tuple]:
    """Within one page: a missing title, artist or time takes the last present value, else ''."""
    last = ["", "", ""]
    out = []
    for cid, *fields in rows:
        filled = []
        for i, v in enumerate(fields):
            if v is None:
                v = last[i]
            else:
                last[i] = v
            filled.append(v)
        out.append((cid, *filled))
    return out


def extract_page(html: str | None, markup: Markup = DEFAULT_MARKUP, carry: bool = False):
    """(playdate, track rows) of one page; no rows for NULL or empty HTML."""
    if not html:
        return "", []
    root = parse_html(html)
    rows = page_tracks(root, markup)
    if carry:
        rows = carry_forward_rows(rows)
    return (page_play_date(root, markup) if rows else ""), rows


def _parse_pages(pages: DataFrame, keys: list[str], results: list[T.StructField], parse: Callable) -> DataFrame:
    """The rows that ``parse(html)`` gives for each page, each with the page's ``keys``.

    Keys pass through Arrow unchanged; instants do so as microseconds, so no session
    time zone touches them. Parsing a page costs far more than moving it, so pages are first dealt out
    evenly to as many tasks as shuffles have.
    """
    spark = pages.sparkSession
    ship_package(spark)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    instants = {k for k in keys if isinstance(pages.schema[k].dataType, T.TimestampType)}
    sent = pages.select(*[F.unix_micros(k).alias(k) if k in instants else k for k in keys], "html")
    schema = T.StructType([sent.schema[k] for k in keys] + results)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, row) for i, html in enumerate(batch.column(len(keys)).to_pylist()) for row in parse(html)]
            own = pa.array([i for i, _ in found], pa.int64())
            columns = [batch.column(k).take(own) for k in range(len(keys))]
            columns += [pa.array([row[j] for _, row in found], types.field(f.name).type) for j, f in enumerate(results)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    parsed = sent.repartition(tasks).mapInArrow(run, schema)
    return parsed.select(*[F.timestamp_micros(c).alias(c) if c in instants else c for c in schema.names])


def extract_tracks(
    pages: DataFrame,
    keys: list[str] | None = None,
    markup: Markup = DEFAULT_MARKUP,
    carry_forward: bool = False,
) -> DataFrame:
    """One row per track container of each page, in document order (``pos`` from 0).

    Output: ``keys`` (default ``page_id``) plus pos, playdate, contentid,
    tracktitle, trackartist, playtime. Title, artist and time are NULL when the
    element is missing and '' when it is present but empty; ``carry_forward=True``
    fills them within the page in the same pass (no shuffle), as
    :func:`carry_forward` does with a window.
    """

    def parse(html):
        playdate, rows = extract_page(html, markup, carry_forward)
        return [(pos, playdate, *row) for pos, row in enumerate(rows)]

    return _parse_pages(pages, keys or ["page_id"], TRACK_FIELDS, parse)


ELEMENTS = T.ArrayType(T.StructType([T.StructField("classes", T.ArrayType(T.StringType())), T.StructField("text", T.StringType())]))


def track_elements(root: _Node, markup: Markup = DEFAULT_MARKUP) -> list[tuple]:
    """(contentid, playtime, elements with a class) per outermost element that has a content id, whatever its class."""
    rows = []
    for box in _find_all_outer(root, lambda n: markup.content_id_attr in n.attrs):
        elements, todo = [], list(reversed(box.children))
        while todo:
            n = todo.pop()
            if isinstance(n, _Node):
                if n.attrs.get("class"):
                    elements.append({"classes": n.attrs["class"].split(), "text": _text(n)})
                todo.extend(reversed(n.children))
        time_box = _find(box, _by_class(markup.time))
        span = None if time_box is None else _find(time_box, _is_span)
        rows.append((box.attrs[markup.content_id_attr], None if span is None else _text(span), elements))
    return rows


def extract_elements(pages: DataFrame, keys: list[str], markup: Markup = DEFAULT_MARKUP) -> DataFrame:
    """One row per track of each page, found by its content id alone: ``keys``, pos, playdate, contentid, playtime and
    ``elements``, the ``classes`` and ``text`` of every element in it that has a class, in document order."""

    def parse(html):
        root = parse_html(html or "")
        playdate = page_play_date(root, markup)
        return [(pos, playdate, *row) for pos, row in enumerate(track_elements(root, markup))]

    texts = [T.StructField(name, T.StringType()) for name in ("playdate", "contentid", "playtime")]
    return _parse_pages(pages, keys, [TRACK_FIELDS[0], *texts, T.StructField("elements", ELEMENTS)], parse)


def extract_play_date(pages: DataFrame, keys: list[str] | None = None, markup: Markup = DEFAULT_MARKUP) -> DataFrame:
    """One row per page: ``keys`` and the text of the first span in the first date header, or ''."""

    def parse(html):
        return [(page_play_date(parse_html(html), markup) if html else "",)]

    return _parse_pages(pages, keys or ["page_id"], [T.StructField("playdate", T.StringType())], parse)


def carry_forward(tracks: DataFrame, page_key: list[str] | None = None) -> DataFrame:
    """Fill NULL tracktitle, trackartist and playtime from earlier tracks of the same page.

    Each field independently takes the value at the greatest smaller ``pos`` where
    it is not NULL, else ''. A present '' is a value and is carried. Nothing
    crosses pages; ``contentid`` is never carried.
    """
    page_key = list(page_key or ["page_id"])
    w = Window.partitionBy(*page_key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    out = tracks
    for c in ("tracktitle", "trackartist", "playtime"):
        out = out.withColumn(c, F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit("")))
    return out


def page_track_counts(pages: DataFrame, keys: list[str] | None = None, markup: Markup = DEFAULT_MARKUP) -> DataFrame:
    """One row per page: ``keys``, ``tracks`` (the number of rows extraction gives, 0 allowed),
    ``titled`` (those with a title element) and ``empty`` (whether the page has no body).

    All come from the one pass that parses the page, so no join back to the pages is needed.
    """

    def parse(html):
        rows = page_tracks(parse_html(html), markup) if html else []
        return [(len(rows), sum(title is not None for _, title, _, _ in rows), not html)]

    results = [
        T.StructField("tracks", T.LongType()),
        T.StructField("titled", T.LongType()),
        T.StructField("empty", T.BooleanType()),
    ]
    return _parse_pages(pages, keys or ["page_id"], results, parse)
