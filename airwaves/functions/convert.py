"""Conversions between the collector's text and typed values.

All of these are native column expressions (regular expressions, maps and
``try_make_timestamp_ntz``), so they stay inside whole-stage code generation and
never raise under ANSI mode: invalid text gives NULL, and the load decides
what to do with NULLs in one place (quarantine or fail).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from airwaves.functions.text import trim_unicode

# English three-letter month abbreviations, upper case, and their month numbers.
_MONTHS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}

# Zone abbreviations the collector writes after the scan time, by UTC offset in
# minutes, for the zones a station is likely to be in.
ZONE_ABBREVIATIONS = {
    "America/Chicago": {-300: "CDT", -360: "CST"},
    "America/New_York": {-240: "EDT", -300: "EST"},
    "America/Denver": {-360: "MDT", -420: "MST"},
    "America/Los_Angeles": {-420: "PDT", -480: "PST"},
    "UTC": {0: "UTC"},
}

# UTC offsets, in minutes, of the zone abbreviations found in scan times.
SCAN_ZONE_OFFSETS = {"CDT": -300, "CST": -360}

_ASCII_SPACE = r"[ \t\n\r\f\x0B]*"
# Patterns end with \z: a $ would also match before a final line break.
_CONTENT_ID = rf"^{_ASCII_SPACE}([+-]?[0-9]+){_ASCII_SPACE}\z"
# 'Monday, 27-Nov-17 15:10:00 CST': weekday, day, month, two-digit year, time, zone.
_SCAN_TIME = r"^[A-Za-z]+, ([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9]) (\S+)\z"
# 'Monday, Nov 27' or 'Friday, nov-27': weekday, month, day.
_PLAY_DATE = r"^[A-Za-z]+, ([A-Za-z]{3})[ -]([0-9]{1,2})\z"
# '3:04 PM', '3:04PM', '12:05 am', after trimming.
_PLAY_TIME = r"^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(abbrev: Column) -> Column:
    months = F.create_map(*[x for k, v in _MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(months, F.upper(abbrev))


def parse_content_id(text: Column | str) -> Column:
    """Content id text to a 32-bit integer, or NULL.

    Valid text is an optional sign and decimal digits, with leading and trailing
    ASCII white space allowed: '007' is 7, ' 12 ' is 12, '+5' is 5. Empty text,
    letters, '1.5', '1e3', inner spaces and values outside the INT range are NULL.
    """
    digits = F.regexp_extract(_col(text), _CONTENT_ID, 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_scan_time(text: Column | str) -> Column:
    """RFC 850 scan time text to a wall-clock ``TIMESTAMP_NTZ``, or NULL.

    The weekday is not checked and the zone is ignored: the written wall-clock
    time is kept without a shift. Years 00-69 are 2000-2069, 70-99 are 1970-1999.
    One regular expression validates the text; the fields then sit at fixed
    positions after the comma ('DD-Mon-YY HH:MM:SS'), read with substrings.
    """
    t = _col(text)
    rest = F.substring_index(t, ", ", -1)
    yy = F.substring(rest, 8, 2).try_cast("int")
    year = F.when(yy < 70, yy + 2000).otherwise(yy + 1900)
    ts = F.try_make_timestamp_ntz(
        year,
        _month_number(F.substring(rest, 4, 3)),
        F.substring(rest, 1, 2).try_cast("int"),
        F.substring(rest, 11, 2).try_cast("int"),
        F.substring(rest, 14, 2).try_cast("int"),
        F.substring(rest, 17, 2).try_cast("int"),
    )
    return F.when(t.rlike(_SCAN_TIME), ts)


def scan_zone_offset_minutes(text: Column | str) -> Column:
    """UTC offset in minutes named by the zone at the end of a scan time, or NULL."""
    zone = F.regexp_extract(_col(text), _SCAN_TIME, 7)
    offsets = F.create_map(
        *[x for k, v in SCAN_ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))]
    )
    return F.try_element_at(offsets, zone)


def parse_play_time(date_text: Column | str, time_text: Column | str, year: int | Column = 2017) -> Column:
    """Yearless play date plus 12-hour play time to a ``TIMESTAMP_NTZ`` in ``year``.

    The date is 'Weekday, Mon D' (weekday not checked, month in any case, space or
    hyphen before the day). The time, trimmed, is 'H:MM AM' or 'H:MM PM' with an
    optional space and any case; 12 AM is 00 and 12 PM is 12. An empty or blank
    time is midnight. Anything else, or a day that does not exist in ``year``,
    gives NULL. Each part is validated by one regular expression and then read
    with substrings.
    """
    d = _col(date_text)
    t = trim_unicode(_col(time_text))
    y = year if isinstance(year, Column) else F.lit(int(year))
    rest = F.substring_index(d, ", ", -1)
    month = _month_number(F.substring(rest, 1, 3))
    day = F.substring(rest, 5, 2).try_cast("int")
    blank = t == ""
    hour12 = F.substring_index(t, ":", 1).try_cast("int")
    minute = F.substring(F.substring_index(t, ":", -1), 1, 2).try_cast("int")
    pm = F.upper(F.substring(t, -2, 2)) == "PM"
    hour24 = F.when(blank, 0).when(
        (hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0)
    )
    ts = F.try_make_timestamp_ntz(y, month, day, hour24, F.when(blank, 0).otherwise(minute), F.lit(0))
    return F.when(d.rlike(_PLAY_DATE) & (blank | t.rlike(_PLAY_TIME)), ts)


def play_year(date_text: Column | str, scan_text: Column | str) -> Column:
    """The latest year in which a yearless play date exists and is not after the date of its scan; for :func:`parse_play_time`."""
    return year_at_scan(date_text, parse_scan_time(scan_text))


def year_at_scan(date_text: Column | str, scan_time: Column | str) -> Column:
    """:func:`play_year` from a scan time that is a timestamp already. It is used many times, so it should be a stored column."""
    rest = F.substring_index(_col(date_text), ", ", -1)
    date = _month_number(F.substring(rest, 1, 3)) * 100 + F.substring(rest, 5, 2).try_cast("int")
    scan = _col(scan_time)
    year = F.year(scan) - (date > F.month(scan) * 100 + F.dayofmonth(scan)).cast("int")
    fourth = year - year % 4
    leap = F.when((fourth % 100 == 0) & (fourth % 400 != 0), fourth - 4).otherwise(fourth)
    return F.when(date == 229, leap).otherwise(year)


def utc_wall_clock(ts: Column | str) -> Column:
    """A ``TIMESTAMP`` instant as its UTC wall clock (``TIMESTAMP_NTZ``).

    Works from the instant's microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def scan_time_text(ts: Column | str, zone: str = "America/Chicago") -> Column:
    """The collector's scan time text for an instant, e.g. 'Monday, 27-Nov-17 15:10:00 CST'.

    The instant is converted to ``zone``'s wall clock, truncated to the second,
    and followed by the abbreviation in effect (looked up from the UTC offset).
    Independent of the session time zone.
    """
    utc = F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), F.expr(_EPOCH_NTZ))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset = F.timestamp_diff("MINUTE", utc, local)
    names = ZONE_ABBREVIATIONS.get(zone, {})
    if names:
        abbrev_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        abbrev = F.coalesce(F.try_element_at(abbrev_map, offset), _offset_text(offset))
    else:
        abbrev = _offset_text(offset)
    return F.concat(F.date_format(local, "EEEE, dd-MMM-yy HH:mm:ss"), F.lit(" "), abbrev)


def _offset_text(offset_min: Column) -> Column:
    sign = F.when(offset_min < 0, "-").otherwise("+")
    a = F.abs(offset_min)
    return F.concat(
        F.lit("UTC"), sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"), F.lpad((a % 60).cast("string"), 2, "0"),
    )


def week_start(ts_or_date: Column | str) -> Column:
    """The Monday on or before the date of a timestamp or date."""
    return F.date_trunc("week", _col(ts_or_date)).cast("date")

