"""Column expressions: conversions of the collector's text to typed values."""

from airwaves.functions.convert import (
    parse_content_id,
    parse_play_time,
    parse_scan_time,
    scan_time_text,
    scan_zone_offset_minutes,
    utc_wall_clock,
    week_start,
)
from airwaves.functions.text import normal_form, trim_unicode

__all__ = [
    "normal_form",
    "parse_content_id",
    "parse_play_time",
    "parse_scan_time",
    "scan_time_text",
    "scan_zone_offset_minutes",
    "trim_unicode",
    "utc_wall_clock",
    "week_start",
]
