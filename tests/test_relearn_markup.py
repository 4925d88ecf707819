"""Classes learned from known songs, against counting element by element."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pytest

from airwaves import queries
from airwaves.functions.text import WHITE_SPACE
from airwaves.operators.pages import extract_elements
from airwaves.plans.markup import learn_classes, recover_tracks

VOID = {"img", "br", "hr", "meta", "link", "input"}


class Tracks(HTMLParser):
    """Tracks as [content id, elements]; an element is [classes, pieces of text]. For well-formed pages."""

    def __init__(self, html):
        super().__init__()
        self.tracks, self.open = [], []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        element = [(attrs.get("class") or "").split(), []]
        inside = any(track for _, _, track in self.open)
        starts = "data-contentid" in attrs and not inside
        if starts:
            self.tracks.append((attrs["data-contentid"] or "", []))
        elif inside:
            self.tracks[-1][1].append(element)
        if tag not in VOID:
            self.open.append((tag, element, starts))

    def handle_endtag(self, tag):
        while self.open and self.open.pop()[0] != tag:
            pass

    def handle_data(self, data):
        for _, element, _ in self.open:
            element[1].append(data.strip(WHITE_SPACE))


def normal(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tracks_of_redesigned_pages(spark, folder, request):
    d = request.getfixturevalue(folder)
    known = defaultdict(lambda: (set(), set()))
    for r in queries._plays(spark, d).collect():
        known[r.contentid][0].add(normal(r.tracktitle))
        known[r.contentid][1].add(normal(r.trackartist))
    pages = [(p.page_id, p.station, Tracks(p.html).tracks) for p in spark.read.parquet(f"{d}/later_pages.parquet").collect()]
    seen, shown = Counter(), Counter()
    for _, station, tracks in pages:
        for contentid, elements in tracks:
            number = int(contentid) if contentid.strip().isdigit() else None
            for classes, pieces in elements if number in known else []:
                text = " ".join(filter(None, pieces))
                for c in set(classes) if text else []:
                    seen[station, c] += 1
                    for kind in (0, 1):
                        shown[station, c, kind] += normal(text) in known[number][kind]

    def text_of(station, elements, kind):
        for classes, pieces in elements:
            if any(2 * shown[station, c, kind] > seen[station, c] for c in classes):
                return " ".join(filter(None, pieces))

    want = [
        (page_id, pos, contentid, text_of(station, elements, 0), text_of(station, elements, 1))
        for page_id, station, tracks in pages
        for pos, (contentid, elements) in enumerate(tracks)
    ]
    got = [tuple(r) for r in queries.relearn_page_markup(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {c for _, c, _ in shown} >= {"song-title", "Track-Title"} or folder == "odd"


def test_half_of_the_elements_is_not_enough(spark):
    """A made-up page: class ``a`` shows the title in one of two tracks, ``b`` in both, ``B`` in neither."""
    track = '<li data-contentid="7"><i class="{} b">Song</i><i class="a B">x</i></li>'
    html = track.format("a") + track.format("c").replace("7", " 007 ") + '<li data-contentid="9"><i class="b">New</i></li>'
    pages = spark.createDataFrame([(1, "k", html), (2, "k", None)], "page_id long, station string, html string")
    plays = spark.createDataFrame([(7, "SONG ", "Her")], "contentid int, tracktitle string, trackartist string")
    tracks = extract_elements(pages, ["page_id", "station"])
    learned = learn_classes(tracks, plays)
    assert [tuple(r) for r in learned.collect()] == [("k", ["b", "c"], [])]
    found = recover_tracks(tracks, learned).orderBy("pos").select("contentid", "tracktitle", "trackartist")
    assert [tuple(r) for r in found.collect()] == [("7", "Song", None), (" 007 ", "Song", None), ("9", "New", None)]
    assert recover_tracks(tracks, learn_classes(tracks, plays.limit(0))).where("tracktitle IS NOT NULL").count() == 0
