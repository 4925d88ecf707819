"""Page extraction: the worked page example, edge pages, and a render-and-extract round trip."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import random

from airwaves import queries
from airwaves.operators.pages import carry_forward, extract_page, extract_play_date, extract_tracks, page_track_counts

EXAMPLE = """<div class="playlist-date-header"><span>Monday, Nov 27</span></div>
<div class="playlist-track-container" data-contentid="101">
  <div class="playlist-track-time"><span>3:04 PM</span></div>
  <a class="track-title">Alpha</a>
</div>
<div class="row playlist-track-container" data-contentid="102">
  <div class="playlist-track-time">at <span> 3:00 PM </span></div>
  <a class="track-title">Beta<b>(Live)</b></a><br>
  <a class="track-artist">Bob &amp; Band</a>
</div>
<div class="playlist-date-header"><span>Sunday, Nov 26</span></div>
<div class="playlist-track-container">
  <div class="playlist-track-time">2:55 PM</div>
  <a class="track-title"></a>
</div>
<div class="playlist-track-container-ad" data-contentid="9"></div>
"""

NESTED = """<div class="playlist-date-header">no span here</div>
<div class="playlist-track-container" data-contentid="1">
  <a class="track-title">Outer</a>
  <div class="playlist-track-container" data-contentid="2"><a class="track-artist">Inner</a></div>
</div>
<p>para<div class="playlist-track-container" data-contentid=" 3 "><span class="playlist-track-time">&nbsp;9:15 AM</span></div>
"""


def _pages(spark, pages):
    return spark.createDataFrame(pages, "page_id long, station string, html string")


def test_example_page_raw_and_carried(spark):
    df = _pages(spark, [(1, "s", EXAMPLE)])
    raw = sorted(extract_tracks(df).collect(), key=lambda r: r["pos"])
    assert [(r.pos, r.contentid, r.tracktitle, r.trackartist, r.playtime) for r in raw] == [
        (0, "101", "Alpha", None, "3:04 PM"),
        (1, "102", "Beta (Live)", "Bob & Band", "3:00 PM"),
        (2, "", "", None, None),
    ]
    assert {r.playdate for r in raw} == {"Monday, Nov 27"}
    carried = sorted(carry_forward(extract_tracks(df)).collect(), key=lambda r: r["pos"])
    assert [(r.tracktitle, r.trackartist, r.playtime) for r in carried] == [
        ("Alpha", "", "3:04 PM"),
        ("Beta (Live)", "Bob & Band", "3:00 PM"),
        ("", "Bob & Band", "3:00 PM"),
    ]


def test_edge_pages(spark):
    pages = [(1, "a", ""), (2, "a", None), (3, "b", "<html><body>nothing</body></html>"), (4, "b", NESTED)]
    df = _pages(spark, pages)
    rows = sorted(extract_tracks(df).collect(), key=lambda r: (r.page_id, r.pos))
    assert [(r.page_id, r.pos, r.contentid, r.tracktitle, r.trackartist, r.playtime, r.playdate) for r in rows] == [
        (4, 0, "1", "Outer", "Inner", None, ""),
        (4, 1, " 3 ", None, None, "9:15 AM", ""),
    ]
    counts = {r.page_id: r.tracks for r in page_track_counts(df).collect()}
    assert counts == {1: 0, 2: 0, 3: 0, 4: 2}
    dates = {r.page_id: r.playdate for r in extract_play_date(df).collect()}
    assert dates == {1: "", 2: "", 3: "", 4: ""}


def test_values_never_cross_pages(spark):
    first = '<div class="playlist-track-container"><a class="track-artist">Carried</a></div>'
    second = '<div class="playlist-track-container"><a class="track-title">T</a></div>'
    df = _pages(spark, [(1, "s", first), (2, "s", second)]).coalesce(1)
    carried = {r.page_id: r.trackartist for r in carry_forward(extract_tracks(df)).collect()}
    assert carried == {1: "Carried", 2: ""}
    in_pass = {r.page_id: r.trackartist for r in extract_tracks(df, carry_forward=True).collect()}
    assert in_pass == carried


def test_text_is_split_only_where_something_stands_between():
    title = lambda t: extract_page(f'<div class="playlist-track-container"><a class="track-title">{t}</a></div>')[1][0][1]
    assert title("I <3 You") == "I <3 You"
    assert title("foo</b>bar") == "foobar"
    assert title("R&amp;B &lt; x") == "R&B < x"
    assert title("foo<!-- note -->bar") == "foo bar"
    assert title("foo<br>bar<i> baz</i>") == "foo bar baz"


TRACKS = '<div class="playlist-track-container"><a class="track-title">T</a><a class="track-artist">A</a></div>'
NO_ARTIST = '<div class="playlist-track-container"><a class="track-title">T</a></div>'
REDESIGNED = '<div class="playlist-track-container"><a class="song-title">T</a></div>'


def test_reports_on_pages(spark, tmp_path):
    at = [dt.datetime(2017, 11, 1, h, tzinfo=dt.timezone.utc) for h in range(8)]
    rows = [
        (1, "a", "u", at[0], 200, TRACKS + NO_ARTIST, None),
        (2, "a", "u", at[1], 404, "gone", None),
        (3, "a", "u", at[2], None, None, "timeout"),
        (4, "a", "u", at[3], 200, "", None),
        (5, "a", "u", at[4], 200, "<p>quiet", None),
        (6, "b", "u", at[5], 200, NO_ARTIST + TRACKS + NO_ARTIST, None),
    ]
    schema = "page_id long, station string, url string, fetched_at timestamp, status int, html string, error string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fetched_pages.parquet")
    later = [(7, "a", "u", at[6], 200, REDESIGNED * 2, None), (8, "c", "u", at[7], 503, REDESIGNED, None)]
    spark.createDataFrame(later, schema).write.parquet(f"{tmp_path}/later_pages.parquet")

    as_dict = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    local = lambda t: t.astimezone().replace(tzinfo=None)
    health = as_dict(queries.page_fetch_health(spark, str(tmp_path)))
    assert health == {"a": (5, 3, 1, 1, 1, 1, local(at[4])), "b": (1, 1, 0, 0, 0, 0, local(at[5]))}
    fills = as_dict(queries.missing_artist_fill_report(spark, str(tmp_path)))
    assert fills == {"a": (2, 1, 1, 0), "b": (3, 2, 1, 1)}
    drift = as_dict(queries.station_page_drift(spark, str(tmp_path)))
    assert drift == {
        "a": (2, 1, local(at[6]), local(at[0])),
        "b": (1, 0, None, local(at[5])),
        "c": (1, 1, local(at[7]), None),
    }


def _render(tracks, date):
    """A page in the stations' markup; None leaves the element out."""
    out = []
    if date is not None:
        out.append(f'<div class="playlist-date-header"><span>{htmllib.escape(date)}</span></div>')
    for cid, title, artist, time in tracks:
        attr = "" if cid is None else f' data-contentid="{htmllib.escape(cid)}"'
        parts = [f'<div class="row playlist-track-container"{attr}>']
        if time is not None:
            parts.append(f'<div class="playlist-track-time">at <span>\n  {htmllib.escape(time)} </span></div>')
        parts.append("<figure><img src=x></figure>")
        if title is not None:
            parts.append(f'<a class="track-title" href="/s/">{htmllib.escape(title)}</a><br>')
        if artist is not None:
            parts.append(f'<a class="track-artist">{htmllib.escape(artist)}</a>')
        parts.append("</div>")
        out.append("".join(parts))
    return "<html><body><main>" + "\n".join(out) + "</main></body></html>"


def test_render_and_extract_round_trip(spark):
    rng = random.Random(5)
    words = ["Alpha", "R&B", "Ça va", "<Live>", "O'Neil", "東京", "x  y", "Quote \"q\""]

    def maybe(v, p=0.15):
        return None if rng.random() < p else v

    pages, expected = [], []
    for page_id in range(40):
        n = rng.randint(0, 12)
        tracks = [
            (
                maybe(str(rng.randint(0, 10**9)), 0.1),
                maybe(rng.choice(words)),
                maybe(rng.choice(words)),
                maybe(f"{rng.randint(1, 12)}:{rng.randint(0, 59):02d} {rng.choice(['AM', 'PM'])}"),
            )
            for _ in range(n)
        ]
        date = maybe("Monday, Nov 27", 0.2)
        pages.append((page_id, "s", _render(tracks, date)))
        for pos, (cid, title, artist, time) in enumerate(tracks):
            # Each text piece is trimmed; spaces inside one piece stay.
            norm = (lambda v: None if v is None else v.strip())
            expected.append((page_id, pos, date if date is not None else "", cid or "", norm(title), norm(artist), time))
    df = _pages(spark, pages).repartition(3)
    got = sorted(
        (r.page_id, r.pos, r.playdate, r.contentid, r.tracktitle, r.trackartist, r.playtime)
        for r in extract_tracks(df).collect()
    )
    assert got == sorted(expected)
    # The in-task carry-forward agrees with the window version.
    a = sorted(tuple(r) for r in carry_forward(extract_tracks(df)).collect())
    b = sorted(tuple(r) for r in extract_tracks(df, carry_forward=True).collect())
    assert a == b


def test_extract_page_helper():
    date, rows = extract_page(EXAMPLE)
    assert date == "Monday, Nov 27" and len(rows) == 3
