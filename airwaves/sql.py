"""Reference SQL for DuckDB, one constant per query, stating what each query returns.

The input tables are views under their own names (play_log, warehouse_artist, ...).
Used by the tests as an independent second implementation: DuckDB never sees
the Spark code, only these statements. HTML extraction, sketches, sampling,
Unicode normalisation and graph components have no entry here; the tests check
them against brute-force Python instead.
"""

from __future__ import annotations

# Unicode white space as a RE2 character class.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"

# One row per seq; the seven fields, the corrupt flag, the typed values and the
# rejection reason; the good rows; and airings.
LOG_PRELUDE = rf"""
WITH recs AS (
  SELECT seq, min(appended_at) AS appended_at, min(record) AS record, count(*) AS n_rows
  FROM play_log GROUP BY seq
),
flagged AS (
  SELECT *,
    NOT coalesce(
      json_valid(record)
      AND json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT'
      AND regexp_matches(record, '(?s)^\s*\{{.*\}}\s*$'), false) AS corrupt
  FROM recs
),
decoded AS (
  SELECT seq, appended_at, record, n_rows, corrupt,
    coalesce(j->>'$.ScanTime', '') AS scantime,
    coalesce(j->>'$.Station', '') AS station,
    coalesce(j->>'$.PlayDate', '') AS playdate,
    coalesce(j->>'$.PlayTime', '') AS playtime,
    coalesce(j->>'$.TrackTitle', '') AS tracktitle,
    coalesce(j->>'$.TrackArtist', '') AS trackartist,
    coalesce(j->>'$.ContentID', '') AS contentid
  FROM (SELECT *, CASE WHEN NOT corrupt THEN record END AS j FROM flagged)
),
parts AS (
  SELECT *,
    regexp_matches(contentid, '^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$') AS cid_ok,
    regexp_matches(scantime, '^[A-Za-z]+, [0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \S+$') AS scan_ok,
    TRY_CAST(regexp_extract(scantime, '^[A-Za-z]+, ([0-9]{{2}})-', 1) AS INTEGER) AS s_day,
    list_position({_MONTHS}, upper(regexp_extract(scantime, '^[A-Za-z]+, [0-9]{{2}}-([A-Za-z]{{3}})-', 1))) AS s_mon,
    TRY_CAST(regexp_extract(scantime, '-([0-9]{{2}}) [0-9]', 1) AS INTEGER) AS s_yy,
    regexp_extract(scantime, ' ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) \S+$', 1) AS s_hms,
    regexp_matches(playdate, '^[A-Za-z]+, [A-Za-z]{{3}}[ -][0-9]{{1,2}}$') AS date_ok,
    list_position({_MONTHS}, upper(regexp_extract(playdate, '^[A-Za-z]+, ([A-Za-z]{{3}})[ -]', 1))) AS p_mon,
    TRY_CAST(regexp_extract(playdate, '[ -]([0-9]{{1,2}})$', 1) AS INTEGER) AS p_day,
    regexp_replace(playtime, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM decoded
),
times AS (
  SELECT *,
    t = '' OR regexp_matches(t, '^[0-9]{{1,2}}:[0-9]{{2}} ?[AaPp][Mm]$') AS time_ok,
    TRY_CAST(regexp_extract(t, '^([0-9]{{1,2}}):', 1) AS INTEGER) AS h12,
    TRY_CAST(regexp_extract(t, ':([0-9]{{2}})', 1) AS INTEGER) AS mi,
    upper(regexp_extract(t, '([AaPp][Mm])$', 1)) AS ampm
  FROM parts
),
typed AS (
  SELECT *,
    CASE WHEN cid_ok THEN TRY_CAST(regexp_replace(contentid, '[ \t\n\r\f\v]', '', 'g') AS INTEGER) END AS cid,
    CASE WHEN scan_ok AND s_mon > 0 THEN try_strptime(
      printf('%04d-%02d-%02d %s', CASE WHEN s_yy < 70 THEN 2000 + s_yy ELSE 1900 + s_yy END, s_mon, s_day, s_hms),
      '%Y-%m-%d %H:%M:%S') END AS scan_ts,
    CASE WHEN date_ok AND p_mon > 0 AND time_ok AND (t = '' OR h12 BETWEEN 1 AND 12) THEN try_strptime(
      printf('2017-%02d-%02d %02d:%02d:00', p_mon, p_day,
        CASE WHEN t = '' THEN 0 ELSE h12 % 12 + CASE WHEN ampm = 'PM' THEN 12 ELSE 0 END END,
        CASE WHEN t = '' THEN 0 ELSE mi END),
      '%Y-%m-%d %H:%M:%S') END AS play_ts
  FROM times
),
reasoned AS (
  SELECT *,
    CASE WHEN corrupt THEN 'corrupt' WHEN cid IS NULL THEN 'contentid'
         WHEN scan_ts IS NULL THEN 'scantime' WHEN play_ts IS NULL THEN 'playtime' END AS reason
  FROM typed
),
good AS (SELECT * FROM reasoned WHERE reason IS NULL),
airings AS (
  SELECT station, cid AS contentid, play_ts AS playtime,
    count(DISTINCT scan_ts) AS scans, min(scan_ts) AS first_scan, count(*) AS records
  FROM good GROUP BY station, cid, play_ts
)
"""


def _load_ctes(p: str, artist: str, song: str, play: str) -> str:
    """CTEs ``{p}artist``, ``{p}song``, ``{p}play``, ``{p}counts`` of one load over the given tables."""
    return f""",
{p}base_artist AS (SELECT id, name FROM {artist}),
{p}base_song AS (SELECT title, contentid, artistid FROM {song}),
{p}base_play AS (SELECT id, scantime, station, contentid, playtime FROM {play}),
{p}new_artist AS (
  SELECT name, (SELECT coalesce(max(id), 0) FROM {p}base_artist) + row_number() OVER (ORDER BY name) AS id
  FROM (SELECT DISTINCT trackartist AS name FROM good g
        WHERE NOT EXISTS (SELECT 1 FROM {p}base_artist a WHERE a.name = g.trackartist))
),
{p}artist AS (SELECT id, name FROM {p}base_artist UNION ALL SELECT id, name FROM {p}new_artist),
{p}new_song AS (
  SELECT DISTINCT tracktitle AS title, contentid AS contentid_text, cid AS contentid, NULL::BIGINT AS artistid
  FROM good g WHERE NOT EXISTS (SELECT 1 FROM {p}base_song s WHERE s.contentid = g.cid)
),
{p}all_song AS (SELECT title, contentid, artistid FROM {p}base_song
                UNION ALL SELECT title, contentid, artistid FROM {p}new_song),
{p}cand AS (
  SELECT g.cid AS contentid, min(a.id) AS cand FROM good g JOIN {p}artist a ON a.name = g.trackartist GROUP BY g.cid
),
{p}song AS (
  SELECT s.title, s.contentid, coalesce(s.artistid, c.cand) AS artistid,
         s.artistid IS NULL AND c.cand IS NOT NULL AS filled
  FROM {p}all_song s LEFT JOIN {p}cand c ON c.contentid = s.contentid
),
{p}new_play AS (
  SELECT seq, (SELECT coalesce(max(id), 0) FROM {p}base_play) + row_number() OVER (ORDER BY seq) AS id,
         scan_ts AS scantime, station, cid AS contentid, play_ts AS playtime
  FROM good
),
{p}play AS (
  SELECT min(id) AS id, scantime, station, contentid, playtime
  FROM (SELECT id, scantime, station, contentid, playtime FROM {p}base_play
        UNION ALL SELECT id, scantime, station, contentid, playtime FROM {p}new_play)
  GROUP BY scantime, station, contentid, playtime
),
{p}counts AS (
  SELECT
    (SELECT count(*) FROM decoded) AS staged,
    (SELECT count(*) FROM reasoned WHERE reason IS NOT NULL) AS rejected,
    (SELECT count(*) FROM {p}new_artist) AS artists_added,
    (SELECT count(*) FROM {p}new_song) AS songs_added,
    (SELECT count(*) FROM {p}new_play) AS plays_added,
    (SELECT count(*) FROM {p}song WHERE filled) AS artist_ids_filled,
    (SELECT count(*) FROM {p}base_play) + (SELECT count(*) FROM {p}new_play) - (SELECT count(*) FROM {p}play)
      AS duplicates_removed,
    (SELECT count(*) FROM {p}play) AS play_rows
)
"""


LOAD_PRELUDE = LOG_PRELUDE + _load_ctes("l_", "warehouse_artist", "warehouse_song", "warehouse_play")
EMPTY_LOAD_PRELUDE = LOG_PRELUDE + _load_ctes(
    "l_",
    "(SELECT NULL::BIGINT AS id, NULL::VARCHAR AS name WHERE false)",
    "(SELECT NULL::VARCHAR AS title, NULL::INTEGER AS contentid, NULL::BIGINT AS artistid WHERE false)",
    "(SELECT NULL::BIGINT AS id, NULL::TIMESTAMP AS scantime, NULL::VARCHAR AS station,"
    " NULL::INTEGER AS contentid, NULL::TIMESTAMP AS playtime WHERE false)",
)
TWICE_LOAD_PRELUDE = LOAD_PRELUDE + _load_ctes("r_", "l_artist", "(SELECT title, contentid, artistid FROM l_song)", "l_play")

_COUNTS = "staged, rejected, artists_added, songs_added, plays_added, artist_ids_filled, duplicates_removed, play_rows"

DECODE_PLAY_LOG = LOG_PRELUDE + """
SELECT seq, scantime, station, playdate, playtime, tracktitle, trackartist, contentid, corrupt FROM decoded
"""
STAGE_PLAY_LOG = DECODE_PLAY_LOG
PARSE_CONTENT_IDS = LOG_PRELUDE + """
SELECT seq, contentid AS contentid_text, cid AS contentid FROM reasoned WHERE NOT corrupt
"""
PARSE_SCAN_TIMES = LOG_PRELUDE + """
SELECT seq, scantime AS scantime_text, scan_ts AS scantime FROM reasoned WHERE NOT corrupt
"""
PARSE_PLAY_TIMES = LOG_PRELUDE + """
SELECT seq, playdate AS playdate_text, playtime AS playtime_text, play_ts AS playtime FROM reasoned WHERE NOT corrupt
"""
QUARANTINE_BAD_LOG_ROWS = LOG_PRELUDE + """
SELECT seq, record, reason FROM reasoned WHERE reason IS NOT NULL
"""
LIST_PLAYS = LOG_PRELUDE + """
SELECT seq, playdate, playtime, tracktitle FROM decoded WHERE NOT corrupt ORDER BY seq
"""
LIST_STATION_TITLES = LOG_PRELUDE + """
SELECT seq, station, tracktitle FROM decoded WHERE NOT corrupt ORDER BY seq
"""
FIND_NEW_ARTISTS = LOAD_PRELUDE + "SELECT name, id FROM l_new_artist\n"
FIND_NEW_SONGS = LOAD_PRELUDE + "SELECT title, contentid_text, contentid, artistid FROM l_new_song\n"
ASSIGN_PLAY_IDS = LOAD_PRELUDE + "SELECT seq, id FROM l_new_play\n"
APPEND_TYPED_PLAYS = LOAD_PRELUDE + "SELECT id, scantime, station, contentid, playtime FROM l_new_play\n"
BACKFILL_SONG_ARTISTS = LOAD_PRELUDE + "SELECT title, contentid, artistid FROM l_song\n"
LOADED_SONG_DIMENSION = BACKFILL_SONG_ARTISTS
LOADED_ARTIST_DIMENSION = LOAD_PRELUDE + "SELECT id, name FROM l_artist\n"
LOADED_PLAY_FACTS = LOAD_PRELUDE + "SELECT id, scantime, station, contentid, playtime FROM l_play\n"
REFRESH_WAREHOUSE = LOAD_PRELUDE + f"SELECT {_COUNTS} FROM l_counts\n"
REFRESH_WAREHOUSE_FROM_EMPTY = EMPTY_LOAD_PRELUDE + f"SELECT {_COUNTS} FROM l_counts\n"
REPEAT_LOAD_IDEMPOTENT = TWICE_LOAD_PRELUDE + f"SELECT {_COUNTS} FROM r_counts\n"

DEDUPE_PLAY_FACTS = """
SELECT min(id) AS id, scantime, station, contentid, playtime
FROM warehouse_play GROUP BY scantime, station, contentid, playtime
"""
DEDUPE_AIRINGS = """
SELECT min(id) AS id, list(scantime ORDER BY id)[1] AS scantime, station, contentid, playtime, count(*) AS scans
FROM warehouse_play GROUP BY station, contentid, playtime
"""
ORPHAN_PLAYS = """
SELECT id, scantime, station, contentid, playtime FROM warehouse_play p
WHERE p.contentid IS NULL OR NOT EXISTS (SELECT 1 FROM warehouse_song s WHERE s.contentid = p.contentid)
"""
PLAY_WITH_SONG_DETAILS = """
SELECT p.id, p.station, p.playtime, p.contentid, s.title, s.artistid, a.name AS artist_name
FROM warehouse_play p
LEFT JOIN warehouse_song s ON s.contentid = p.contentid
LEFT JOIN warehouse_artist a ON a.id = s.artistid
"""

READ_STATION_LIST = rf"""
SELECT line_no, station FROM (
  SELECT line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS station FROM station_list
) WHERE station <> ''
"""
BUILD_STATION_URLS = rf"""
SELECT line_no, station, 'https://' || station || '.radio.example/music/recently-played/' AS url FROM (
  SELECT line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS station FROM station_list
) WHERE station <> ''
"""
STAMP_SCAN_TIME = """
SELECT page_id, station,
  strftime(local, '%A, %d-%b-%y %H:%M:%S') || ' ' ||
  CASE date_diff('minute', utc, local) WHEN -300 THEN 'CDT' WHEN -360 THEN 'CST' END AS scantime
FROM (
  SELECT page_id, station,
    date_trunc('second', fetched_at AT TIME ZONE 'UTC') AS utc,
    date_trunc('second', fetched_at AT TIME ZONE 'America/Chicago') AS local
  FROM fetched_pages
)
"""

AIRINGS_FROM_LOG = LOG_PRELUDE + "SELECT station, contentid, playtime, scans, first_scan, records FROM airings\n"
STATION_DAILY_SPINS = LOG_PRELUDE + """
SELECT station, CAST(playtime AS DATE) AS day, count(*) AS spins, count(DISTINCT contentid) AS songs
FROM airings GROUP BY station, CAST(playtime AS DATE)
"""
SONG_SPIN_COUNTS = LOG_PRELUDE + """
SELECT contentid, count(*) AS spins, count(DISTINCT station) AS stations,
  min(playtime) AS first_played, max(playtime) AS last_played
FROM airings GROUP BY contentid
"""
TOP_SONGS_PER_STATION_WEEK = LOG_PRELUDE + """
SELECT station, week_start, rank, contentid, spins FROM (
  SELECT station, week_start, contentid, spins,
    CAST(row_number() OVER (PARTITION BY station, week_start ORDER BY spins DESC, contentid) AS INTEGER) AS rank
  FROM (SELECT station, CAST(date_trunc('week', playtime) AS DATE) AS week_start, contentid, count(*) AS spins
        FROM airings GROUP BY ALL)
) WHERE rank <= 10
"""
ARTIST_SPIN_SHARE = LOG_PRELUDE + """
SELECT artist, count(*) AS spins, count(*) / (SELECT count(*) FROM airings)::DOUBLE AS share
FROM (SELECT DISTINCT station, cid, play_ts, trackartist AS artist FROM good WHERE trackartist <> '')
GROUP BY artist
"""
SONG_TITLE_VARIANTS = LOG_PRELUDE + """
SELECT contentid, CAST(count(*) AS INTEGER) AS n_titles, list_sort(list(title)) AS titles FROM (
  SELECT DISTINCT contentid, title FROM (
    SELECT cid AS contentid, tracktitle AS title FROM good
    UNION ALL SELECT contentid, title FROM warehouse_song WHERE title IS NOT NULL AND contentid IS NOT NULL)
) GROUP BY contentid HAVING count(*) >= 2
"""
SONG_ARTIST_CONFLICTS = LOG_PRELUDE + """
SELECT contentid, CAST(count(*) AS INTEGER) AS n_artists, list_sort(list(trackartist)) AS artists FROM (
  SELECT DISTINCT cid AS contentid, trackartist FROM good WHERE trackartist <> ''
) GROUP BY contentid HAVING count(*) >= 2
"""
RESCANNED_AIRINGS_REPORT = LOG_PRELUDE + """
SELECT station, count(*) AS airings, count(*) FILTER (WHERE scans >= 2) AS rescanned,
  sum(scans - 1)::BIGINT AS extra_facts, max(scans) AS max_scans
FROM airings GROUP BY station
"""
SCAN_GAPS_PER_STATION = LOG_PRELUDE + """
, scans AS (SELECT DISTINCT station, scan_ts FROM good),
gaps AS (
  SELECT station, date_diff('second', lag(scan_ts) OVER (PARTITION BY station ORDER BY scan_ts), scan_ts) AS gap
  FROM scans
)
SELECT s.station, s.scans, g.max_gap_s, coalesce(g.gaps_over_2h, 0) AS gaps_over_2h, s.first_scan, s.last_scan
FROM (SELECT station, count(*) AS scans, min(scan_ts) AS first_scan, max(scan_ts) AS last_scan
      FROM scans GROUP BY station) s
LEFT JOIN (SELECT station, max(gap) AS max_gap_s, count(*) FILTER (WHERE gap > 7200) AS gaps_over_2h
           FROM gaps WHERE gap IS NOT NULL GROUP BY station) g ON g.station = s.station
"""
ROTATION_INTERVALS = LOG_PRELUDE + """
, gaps AS (
  SELECT station, contentid,
    date_diff('minute', lag(playtime) OVER (PARTITION BY station, contentid ORDER BY playtime), playtime) AS gap
  FROM airings
)
SELECT station, contentid, count(*) + 1 AS airings, min(gap) AS min_gap_min, avg(gap)::DOUBLE AS avg_gap_min
FROM gaps WHERE gap IS NOT NULL GROUP BY station, contentid
"""
FIRST_AIRING_PER_SONG = LOG_PRELUDE + """
, firsts AS (
  SELECT contentid, min(playtime) AS first_played FROM airings GROUP BY contentid
)
SELECT f.contentid, f.first_played,
  (SELECT min(a.station) FROM airings a WHERE a.contentid = f.contentid AND a.playtime = f.first_played) AS first_station,
  (SELECT count(DISTINCT a.station) FROM airings a
    WHERE a.contentid = f.contentid AND CAST(a.playtime AS DATE) = CAST(f.first_played AS DATE)) AS stations_first_day
FROM firsts f
"""
NEW_SONGS_PER_WEEK = LOG_PRELUDE + """
SELECT week_start, new_songs, sum(new_songs) OVER (ORDER BY week_start)::BIGINT AS cumulative_songs FROM (
  SELECT CAST(date_trunc('week', first_played) AS DATE) AS week_start, count(*) AS new_songs
  FROM (SELECT contentid, min(playtime) AS first_played FROM airings GROUP BY contentid)
  GROUP BY 1
)
"""
HOURLY_AIRPLAY_PROFILE = LOG_PRELUDE + """
SELECT station, hour, spins, spins / sum(spins) OVER (PARTITION BY station)::DOUBLE AS share FROM (
  SELECT station, CAST(hour(playtime) AS INTEGER) AS hour, count(*) AS spins FROM airings GROUP BY ALL
)
"""
STATION_OVERLAP = LOG_PRELUDE + """
, sets AS (SELECT DISTINCT station, contentid FROM airings),
sizes AS (SELECT station, count(*) AS n FROM sets GROUP BY station)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared,
  (sa.n + sb.n - count(*)) AS union_songs, count(*) / (sa.n + sb.n - count(*))::DOUBLE AS jaccard
FROM sets a JOIN sets b ON a.contentid = b.contentid AND a.station < b.station
JOIN sizes sa ON sa.station = a.station JOIN sizes sb ON sb.station = b.station
GROUP BY a.station, b.station, sa.n, sb.n
"""
STATION_WEEK_PLAYLIST_CHANGES = LOG_PRELUDE + """
, sets AS (SELECT DISTINCT station, CAST(date_trunc('week', playtime) AS DATE) AS week_start, contentid FROM airings),
weeks AS (SELECT DISTINCT station, week_start FROM sets)
SELECT w.station, w.week_start,
  (SELECT count(*) FROM sets s WHERE s.station = w.station AND s.week_start = w.week_start) AS songs,
  (SELECT count(*) FROM sets s WHERE s.station = w.station AND s.week_start = w.week_start
     AND NOT EXISTS (SELECT 1 FROM sets p WHERE p.station = s.station AND p.contentid = s.contentid
                     AND p.week_start = s.week_start - INTERVAL 7 DAY)) AS added,
  (SELECT count(*) FROM sets p WHERE p.station = w.station AND p.week_start = w.week_start - INTERVAL 7 DAY
     AND NOT EXISTS (SELECT 1 FROM sets s WHERE s.station = p.station AND s.contentid = p.contentid
                     AND s.week_start = w.week_start)) AS dropped
FROM weeks w
"""
LOG_INGEST_LAG = LOG_PRELUDE + """
SELECT station, day, count(*) AS records, count(*) FILTER (WHERE lag_s > 3600) AS late, max(lag_s) AS max_lag_s
FROM (
  SELECT station, CAST(appended_at AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(floor(epoch(appended_at)) AS BIGINT)
      - (CAST(epoch(scan_ts) AS BIGINT)
         - 60 * CASE regexp_extract(scantime, ' (\\S+)$', 1) WHEN 'CDT' THEN -300 WHEN 'CST' THEN -360 END) AS lag_s
  FROM reasoned WHERE NOT corrupt AND scan_ts IS NOT NULL
) WHERE lag_s IS NOT NULL
GROUP BY station, day
"""
CORRUPT_RECORD_REPORT = LOG_PRELUDE + """
SELECT CAST(appended_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE corrupt) AS corrupt,
  count(*) FILTER (WHERE NOT corrupt AND (
    NOT json_exists(jr, '$.ScanTime') OR NOT json_exists(jr, '$.Station')
    OR NOT json_exists(jr, '$.PlayDate') OR NOT json_exists(jr, '$.PlayTime')
    OR NOT json_exists(jr, '$.TrackTitle') OR NOT json_exists(jr, '$.TrackArtist')
    OR NOT json_exists(jr, '$.ContentID'))) AS missing_key,
  sum(n_rows - 1)::BIGINT AS repeated_rows
FROM (SELECT *, CASE WHEN NOT corrupt THEN record END AS jr FROM decoded) GROUP BY 1
"""
DUPLICATE_SCAN_REPORT = LOG_PRELUDE + """
SELECT station, scantime, count(DISTINCT appended_at) AS commits, count(*) AS records,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM decoded WHERE NOT corrupt GROUP BY station, scantime HAVING count(DISTINCT appended_at) >= 2
"""
WEEKLY_AIRPLAY_CHART = LOG_PRELUDE + """,
weeks AS (
  SELECT date_trunc('week', playtime)::DATE AS week_start, contentid, count(*) AS spins, count(DISTINCT station) AS stations
  FROM airings GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY spins DESC, stations DESC, contentid)::INTEGER AS rank
  FROM weeks
)
SELECT r.week_start, r.contentid, r.rank, r.spins, r.stations, b.rank AS last_week_rank,
  (SELECT min(e.rank) FROM ranked e WHERE e.contentid = r.contentid AND e.week_start <= r.week_start) AS peak_rank,
  (SELECT count(*) FROM ranked e WHERE e.contentid = r.contentid AND e.week_start <= r.week_start) AS weeks_on_chart
FROM ranked r LEFT JOIN ranked b ON b.contentid = r.contentid AND b.week_start = r.week_start - 7
"""
CONSOLIDATE_SONG_TABLE = LOAD_PRELUDE + rf""",
votes AS (SELECT cid, tracktitle, count(*) AS n FROM good GROUP BY ALL),
titles AS (
  SELECT s.contentid, s.title, coalesce(max(v.n), 0) AS n
  FROM l_song s LEFT JOIN votes v ON v.cid = s.contentid AND v.tracktitle = s.title
  WHERE regexp_replace(s.title, '{_WS}', '', 'g') <> '' GROUP BY ALL
)
SELECT s.contentid,
  (SELECT t.title FROM titles t WHERE t.contentid = s.contentid ORDER BY t.n DESC, t.title LIMIT 1) AS title,
  min(s.artistid) AS artistid, count(*) AS song_rows
FROM l_song s GROUP BY s.contentid
"""
REPAIR_MISDATED_PLAYS = """
WITH late AS (
  SELECT *, CASE WHEN playtime > scantime
    THEN ceil(epoch_us(playtime) / 86400e6 - epoch_us(scantime) / 86400e6)::INTEGER ELSE 0 END AS days_moved
  FROM warehouse_play
),
moved AS (SELECT * REPLACE (playtime - to_days(days_moved) AS playtime) FROM late)
SELECT min(id) AS id, scantime, station, contentid, playtime, arg_min(days_moved, id) AS days_moved
FROM moved GROUP BY scantime, station, contentid, playtime
"""
LOAD_HISTORY_REPORT = """
WITH last AS (
  SELECT * FROM load_commits QUALIFY row_number() OVER (PARTITION BY version, step ORDER BY commit_id DESC) = 1
)
SELECT version, max(written_at) FILTER (step = 'published') AS published_at,
""" + ",\n".join(f"  max(rows) FILTER (step = '{step}') AS {step}" for step in _COUNTS.split(", ")) + """
FROM last GROUP BY version
"""
ARTIST_SPIN_MOMENTUM = LOG_PRELUDE + """,
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(playtime)), max(playtime), INTERVAL 1 MONTH))::DATE AS month FROM airings
),
credited AS (SELECT DISTINCT station, cid, play_ts, trackartist AS artist FROM good WHERE trackartist <> ''),
spins AS (
  SELECT a.artist, m.month, count(c.artist) AS spins
  FROM (SELECT DISTINCT artist FROM credited) a CROSS JOIN months m
  LEFT JOIN credited c ON c.artist = a.artist AND date_trunc('month', c.play_ts) = m.month
  GROUP BY ALL
),
changes AS (
  SELECT *, spins - lag(spins) OVER (PARTITION BY artist ORDER BY month) AS change,
    (sum(spins) OVER (PARTITION BY artist))::BIGINT AS total, (SELECT count(*) FROM months) AS n
  FROM spins
)
SELECT artist, month, spins, change, total / n AS usual, change * n / total AS momentum,
  (row_number() OVER (PARTITION BY month ORDER BY change * n / total DESC, artist))::INTEGER AS rank
FROM changes WHERE change IS NOT NULL
"""
STATIONS_BREAKING_NEW_SONGS = LOG_PRELUDE + """,
fresh AS (SELECT * FROM airings a WHERE NOT EXISTS (SELECT 1 FROM warehouse_song s WHERE s.contentid = a.contentid)),
releases AS (SELECT contentid, min(playtime) AS released FROM fresh GROUP BY contentid),
own AS (SELECT station, contentid, min(playtime) AS began FROM fresh GROUP BY ALL)
SELECT station, count(*) AS new_songs, count(*) FILTER (began = released) AS firsts,
  count(*) FILTER (began = released AND EXISTS (
    SELECT 1 FROM fresh f WHERE f.contentid = own.contentid AND f.station <> own.station AND f.playtime > released)) AS followed,
  avg(epoch(began) - epoch(released)) / 3600 AS avg_lag_h
FROM own JOIN releases USING (contentid) GROUP BY station
"""
REBUILD_STATION_TIMELINE = LOG_PRELUDE + """,
listed AS (
  SELECT seq, station, cid, scan_ts, appended_at, CASE WHEN t <> '' THEN play_ts - to_days(
    greatest(0, ceil((epoch_us(play_ts) - epoch_us(scan_ts)) / 86400e6))::INTEGER) END AS heard
  FROM good
),
near AS (
  SELECT *,
    last_value(heard IGNORE NULLS) OVER (page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
    first_value(heard IGNORE NULLS) OVER (page ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS a
  FROM listed WINDOW page AS (PARTITION BY station, scan_ts, appended_at ORDER BY seq)
),
between_rows AS (
  SELECT n.seq, max(l.heard) AS heard FROM near n JOIN listed l
    ON l.station = n.station AND l.cid = n.cid AND l.heard > least(n.a, n.b) AND l.heard < greatest(n.a, n.b)
  WHERE n.heard IS NULL GROUP BY n.seq
),
placed AS (
  SELECT station, cid, scan_ts,
    coalesce(n.heard, f.heard, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END) AS played_at
  FROM near n LEFT JOIN between_rows f USING (seq)
),
found AS (
  SELECT station, played_at, cid AS contentid, count(DISTINCT scan_ts) AS scans, list(DISTINCT scan_ts) AS seen
  FROM placed WHERE played_at IS NOT NULL GROUP BY ALL
)
SELECT station, played_at, contentid, scans,
  coalesce(list_has_any(seen, lag(seen) OVER (PARTITION BY station ORDER BY played_at, contentid)), false) AS linked
FROM found
"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    names = [
        "decode_play_log", "stage_play_log", "parse_content_ids", "parse_scan_times", "parse_play_times",
        "quarantine_bad_log_rows", "list_plays", "list_station_titles", "find_new_artists", "find_new_songs",
        "assign_play_ids", "append_typed_plays", "backfill_song_artists", "loaded_song_dimension",
        "loaded_artist_dimension", "loaded_play_facts", "refresh_warehouse", "refresh_warehouse_from_empty",
        "repeat_load_idempotent", "dedupe_play_facts", "dedupe_airings", "orphan_plays",
        "play_with_song_details", "read_station_list", "build_station_urls", "stamp_scan_time",
        "airings_from_log", "station_daily_spins", "song_spin_counts", "top_songs_per_station_week",
        "artist_spin_share", "song_title_variants", "song_artist_conflicts", "rescanned_airings_report",
        "scan_gaps_per_station", "rotation_intervals", "first_airing_per_song", "new_songs_per_week",
        "hourly_airplay_profile", "station_overlap", "station_week_playlist_changes", "log_ingest_lag",
        "corrupt_record_report", "duplicate_scan_report", "weekly_airplay_chart", "consolidate_song_table",
        "repair_misdated_plays", "load_history_report", "artist_spin_momentum", "stations_breaking_new_songs",
        "rebuild_station_timeline",
    ]
    return {n: globals()[n.upper()] for n in names}
