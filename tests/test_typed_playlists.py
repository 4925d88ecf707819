"""Songs of hand-typed playlists, and the join on edit distance, against comparing all pairs."""

from __future__ import annotations

import random
import unicodedata

import pytest

from airwaves import queries
from airwaves.operators.near_texts import nearest_texts, texts_sharing_a_key
from airwaves.plans.load import WarehouseStore
from airwaves.plans.typed import load_lines
from airwaves.session import work_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def nearest(wanted, known, most=2):
    """(distance, nearest known texts) of one tuple of texts."""
    found = {}
    for k in known:
        if sum(abs(len(a) - len(b)) for a, b in zip(wanted, k)) <= most:
            found.setdefault(sum(map(edits, wanted, k)), set()).add(k)
    best = min(found, default=most + 1)
    return (best, found[best]) if best <= most else (None, set())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lines_get_the_nearest_song(spark, folder, request):
    d = request.getfixturevalue(folder)

    def normal(text):
        return " ".join(unicodedata.normalize("NFKC", text or "").casefold().split())

    def rows(name):
        return spark.read.parquet(f"{d}/{name}.parquet").collect()

    names, catalogue = {}, {}
    for a in rows("warehouse_artist"):
        names.setdefault(a.id, []).append(normal(a.name))
    for s in rows("warehouse_song"):
        for name in names.get(s.artistid, []):
            if name and normal(s.title):
                catalogue.setdefault((normal(s.title), name), set()).add(s.contentid)
    want, memory = [], {}
    for line in rows("typed_playlists"):
        key = (normal(line.title), normal(line.artist))
        if key not in memory:
            memory[key] = nearest(key, catalogue) if all(key) else (None, set())
        distance, near = memory[key]
        ids = set().union(*[catalogue[k] for k in near])
        want.append((line.line_id, next(iter(ids)) if len(ids) == 1 else None, distance, len(ids)))
    got = [tuple(r) for r in queries.load_typed_playlists(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in want} >= {None, 0, 1, 2}


@pytest.mark.parametrize("most", [0, 1, 2])
def test_short_and_long_texts_near_each_other(spark, most):
    """Made-up texts around the length from which on they are filed by pieces, and very short ones."""
    pick = random.Random(5)
    known = [("".join(pick.choices("abé ", k=n)), "".join(pick.choices("xy", k=3))) for n in [0, 1, 2, 3, 20, *range(50, 64), 300] for _ in range(4)]
    wanted = []
    for text, name in known:
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(text))
            text = text[:at] + pick.choice(["", "a", "ñ"]) + text[at + pick.randint(0, 1):]
        wanted.append((text, name))
    frame = [spark.createDataFrame([*rows, (None, "x")], "title string, artist string") for rows in (wanted, known)]
    got = {tuple(r) for r in nearest_texts(*frame, ["title", "artist"], most).collect()}
    assert got == {(*w, *k, distance) for w in wanted for distance, near in [nearest(w, known, most)] for k in near}


def test_lines_sent_twice_or_loaded_before_give_one_play(spark):
    store = WarehouseStore(spark, work_dir(spark, "test-typed"), new=True)
    lines = spark.sql(
        """SELECT * FROM VALUES (3L, 'k', timestamp_ntz'2017-09-01 10:00', 7), (4L, 'k', timestamp_ntz'2017-09-01 10:00', 7),
        (1L, 'k', timestamp_ntz'2017-09-02 10:00', 8), (5L, 'k', NULL, 7), (6L, 'k', timestamp_ntz'2017-09-01 10:00', NULL)
        AS t(line_id, station, playtime, contentid)"""
    )
    for _ in range(2):
        aside = load_lines(lines, store)
        assert sorted(r.line_id for r in spark.read.parquet(aside).collect()) == [5, 6]
        plays = sorted((r.id, r.scantime, r.contentid) for r in store.tables()["play"].collect())
        assert plays == [(1, None, 8), (2, None, 7)]


def test_the_keys_of_texts_are_not_sent_to_every_task(spark, capsys):
    texts = spark.createDataFrame([(1, "song of the sea"), (2, "another song")], "id long, text string")
    pairs = texts_sharing_a_key(texts, texts, 2)
    assert {tuple(r) for r in pairs.collect()} == {(1, 1), (2, 2)}
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
