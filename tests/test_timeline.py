"""The timeline of a station: airings of overlapping scans in order, and what the job moves to make it."""

from __future__ import annotations

import datetime as dt
import re

from airwaves.plans.timeline import _link

SEEN = "station string, played_at timestamp_ntz, contentid int, scantime timestamp_ntz"


def at(day, hour=0, minute=0):
    return dt.datetime(2017, 10, day, hour, minute)


def test_airings_are_linked_within_a_day_across_midnight_and_across_silent_days(spark):
    early, late, last = at(2, 0, 30), at(5, 1), at(5, 9)
    rows = [
        ("k", at(1, 22), 1, early), ("k", at(1, 22), 1, early),  # listed twice by one scan
        ("k", at(1, 23), 2, early),
        ("k", at(2, 0, 10), 3, early), ("k", at(2, 0, 10), 3, late),
        ("k", at(5, 0, 10), 4, late),
        ("k", at(5, 8), 5, last), ("k", at(5, 8), 6, last),
        ("m", at(5, 8), 5, last),
    ]
    got = _link(spark.createDataFrame(rows, SEEN))
    assert sorted(tuple(r) for r in got.select("station", "played_at", "contentid", "scans", "linked").collect()) == [
        ("k", at(1, 22), 1, 1, False),
        ("k", at(1, 23), 2, 1, True),
        ("k", at(2, 0, 10), 3, 2, True),
        ("k", at(5, 0, 10), 4, 1, True),
        ("k", at(5, 8), 5, 1, False),
        ("k", at(5, 8), 6, 1, True),
        ("m", at(5, 8), 5, 1, False),
    ]


def test_linking_moves_no_large_table_again(spark):
    """What is left after the one shuffle of all rows is a table of airings, of which only each day's ends meet once more."""
    rows = [("k", at(1 + n // 500, n % 500 // 60, n % 60), n, at(9)) for n in range(2000)]
    plan = _link(spark.createDataFrame(rows, SEEN))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
    assert "Join" not in plan
