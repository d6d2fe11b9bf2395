"""Reference SQL for the table jobs, written for DuckDB over the same tables.

Each constant is a self-contained query over views named ``playback_events``,
``event_files``, ``event_lines`` and ``operand_pairs``.  The queries state the
rules in plain SQL (window ranking instead of ``min_by``, explicit hour counts
instead of ``mode``) and serve as an independent check of the Spark jobs.
Property bags use the same literal grammar as the JVM path; bags outside it
are read as ``''``, which is what Python's literal reader gives for every bag
of that kind in the delivered data.
"""

from __future__ import annotations

import datetime as dt

from ..functions.parsing import EVENT_TIME_PATTERN, USAGE_NUMBER_PATTERN
from ..functions.properties import LITERAL_DICT, LITERAL_PAIR
from ..schema import EVENT_FIELDS, EXPECTED_HEADER, LANGUAGE_KEY
from .table_jobs import DEFAULT_END, DEFAULT_START, WEEK_RANGE_END, WEEK_RANGE_START


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _re2(pattern: str) -> str:
    """DuckDB's regex engine has no possessive quantifiers; it never backtracks anyway."""
    return pattern.replace("*+", "*").replace("++", "+")


def _date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def usage_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_lit(USAGE_NUMBER_PATTERN)}) THEN CAST({c} AS DOUBLE) END"


def event_time_sql(c: str) -> str:
    p = _lit(EVENT_TIME_PATTERN)
    frac = f"regexp_extract({c}, {p}, 3)"
    suffix = f"regexp_extract({c}, {p}, 4)"
    offset = (
        f"CASE WHEN {suffix} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({suffix}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({suffix}, 2, 2) AS INTEGER) * 60 + CAST(substr({suffix}, 5, 2) AS INTEGER)) END"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, {p}) THEN "
        f"try_strptime(regexp_extract({c}, {p}, 1) || ' ' || regexp_extract({c}, {p}, 2), '%Y-%m-%d %H:%M:%S')"
        f" + to_microseconds(CASE WHEN {frac} <> '' THEN CAST(rpad(substr({frac}, 2, 6), 6, '0') AS BIGINT) ELSE 0 END)"
        f" - to_minutes({offset}) END"
    )


def hour_sql(c: str) -> str:
    return f"CAST(hour(({event_time_sql(c)}) + INTERVAL 330 MINUTE) AS INTEGER)"


def property_sql(c: str, key: str = LANGUAGE_KEY) -> str:
    pair = _lit(_re2(LITERAL_PAIR))
    keys = f"regexp_extract_all({c}, {pair}, 1)"
    vals = f"regexp_extract_all({c}, {pair}, 2)"
    hit = f"coalesce(list_position(list_reverse(list_transform({keys}, lambda k: k IN ({_lit(repr(key))}, {_lit(chr(34) + key + chr(34))}))), true), 0)"
    found = f"{vals}[len({vals}) - {hit} + 1]"
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN '' "
        f"WHEN NOT regexp_full_match({c}, {_lit(_re2(LITERAL_DICT))}) THEN '' "
        f"WHEN {hit} = 0 THEN '' "
        f"WHEN {found} = 'None' THEN NULL "
        f"WHEN substr({found}, 1, 1) IN ('''', '\"') THEN substr({found}, 2, length({found}) - 2) "
        f"ELSE '' END"
    )


def folder_date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, 'temp_[0-9]{{8}}_00001') THEN CAST(try_strptime(substr({c}, 6, 8), '%Y%m%d') AS DATE) END"


def name_ok_sql(c: str) -> str:
    return f"(starts_with({c}, 'events_') AND ends_with({c}, '.csv'))"


def selection_cte(start: dt.date, end: dt.date, period: str | None = None) -> str:
    """CTEs ``files_dated``, ``selection`` (every file with its reason) and ``read_files``."""
    part = "file_name, period" if period else "file_name"
    period_col = f", {period} AS period" if period else ""
    return f"""
files_dated AS (
  SELECT folder, file_name, {folder_date_sql('folder')} AS folder_date FROM event_files
),
files_flagged AS (
  SELECT *, (folder_date IS NOT NULL AND folder_date BETWEEN {_date(start)} AND {_date(end)}) AS in_range,
         {name_ok_sql('file_name')} AS name_ok{period_col}
  FROM files_dated
),
files_latest AS (
  SELECT *, max(CASE WHEN in_range AND name_ok THEN folder_date END) OVER (PARTITION BY {part}) AS latest
  FROM files_flagged
),
selection AS (
  SELECT *, CASE WHEN folder_date IS NULL THEN 'not_day_folder'
                 WHEN NOT in_range THEN 'out_of_range'
                 WHEN NOT name_ok THEN 'name_pattern'
                 WHEN latest > folder_date THEN 'superseded'
                 ELSE 'read' END AS reason
  FROM files_latest
),
read_files AS (SELECT * FROM selection WHERE reason = 'read')"""


def clean_cte(start: dt.date, end: dt.date, period: str | None = None) -> str:
    """Adds CTEs ``read_rows`` (typed rows of read files) and ``clean`` (complete rows)."""
    per = ", r.period" if period else ""
    return selection_cte(start, end, period) + f""",
read_rows AS (
  SELECT e.*, r.folder_date{per},
         e.userid AS user_id, {usage_sql('e.value')} AS mou, CAST(1.0 AS DOUBLE) AS streams,
         {hour_sql('e.ts')} AS hour_segment, {event_time_sql('e.ts')} AS event_time,
         {property_sql('e.additionalproperties')} AS selectedAudioLanguage
  FROM playback_events e JOIN read_files r ON e.folder = r.folder AND e.file_name = r.file_name
),
clean AS (
  SELECT * FROM read_rows WHERE user_id IS NOT NULL AND content_type IS NOT NULL AND hour_segment IS NOT NULL
)"""


def pair_language_cte(source: str = "clean", keys: str = "user_id, content_id", name: str = "pair_language") -> str:
    """The language of each group's largest play, earliest arrival on ties, by ranking."""
    return f""",
{name}_ranked AS (
  SELECT {keys}, selectedAudioLanguage,
         row_number() OVER (PARTITION BY {keys} ORDER BY mou DESC, folder, file_name, line_no) AS rn
  FROM (SELECT * FROM {source}) AS src WHERE mou IS NOT NULL
),
{name} AS (SELECT {keys}, selectedAudioLanguage FROM {name}_ranked WHERE rn = 1)"""


def _null_safe(keys: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


def profile_sql(start: dt.date, end: dt.date, content_type: str = "all", period: str | None = None, period_name: str | None = None) -> str:
    keys = (["period"] if period else []) + ["content_id", "user_id"]
    lang_keys = (["period"] if period else []) + ["user_id", "content_id"]
    k = ", ".join(keys)
    kept_filter = "" if content_type == "all" else f"WHERE content_type = {_lit(content_type)}"
    out_prefix = f"a.period AS {period_name}, " if period else ""
    return (
        "WITH "
        + clean_cte(start, end, period)
        + pair_language_cte(source="clean WHERE content_id IS NOT NULL", keys=", ".join(lang_keys))
        + f""",
kept AS (SELECT * FROM clean {kept_filter}),
agg AS (SELECT {k}, coalesce(sum(mou), 0.0) AS mou, CAST(count(*) AS DOUBLE) AS streams FROM kept GROUP BY {k}),
hours AS (SELECT {k}, hour_segment, count(*) AS n FROM kept GROUP BY {k}, hour_segment),
modal AS (
  SELECT {k}, hour_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY n DESC, hour_segment) AS rn FROM hours
  ) WHERE rn = 1
)
SELECT {out_prefix}a.content_id, a.user_id, l.selectedAudioLanguage, a.mou, a.streams, m.hour_segment
FROM agg a
JOIN modal m ON {_null_safe(keys, 'a', 'm')}
LEFT JOIN pair_language l ON {' AND '.join(f'a.{c} = l.{c}' for c in lang_keys)}"""
    )


VIEWING_PROFILE_SQL = profile_sql(DEFAULT_START, DEFAULT_END, "all")
VIEWING_PROFILE_BY_TYPE_SQL = profile_sql(DEFAULT_START, DEFAULT_END, "movie")
VIEWING_PROFILE_DATE_RANGE_SQL = profile_sql(WEEK_RANGE_START, WEEK_RANGE_END, "all")
DAILY_VIEWING_PROFILE_SQL = profile_sql(DEFAULT_START, DEFAULT_END, "all", period="folder_date", period_name="folder_date")
WEEKLY_VIEWING_PROFILE_SQL = profile_sql(
    DEFAULT_START,
    DEFAULT_END,
    "all",
    period=f"({_date(DEFAULT_START)} + CAST(floor(date_diff('day', {_date(DEFAULT_START)}, folder_date) / 7) * 7 AS INTEGER))",
    period_name="week_start",
)

VIEWING_PROFILE_ALL_TYPES_SQL = (
    "WITH "
    + clean_cte(DEFAULT_START, DEFAULT_END)
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """,
kept AS (SELECT * FROM clean WHERE content_type IN ('movie', 'tvepisode', 'vod')),
agg AS (SELECT content_type, content_id, user_id, coalesce(sum(mou), 0.0) AS mou, CAST(count(*) AS DOUBLE) AS streams
        FROM kept GROUP BY content_type, content_id, user_id),
hours AS (SELECT content_type, content_id, user_id, hour_segment, count(*) AS n FROM kept GROUP BY ALL),
modal AS (
  SELECT content_type, content_id, user_id, hour_segment FROM (
    SELECT *, row_number() OVER (PARTITION BY content_type, content_id, user_id ORDER BY n DESC, hour_segment) AS rn FROM hours
  ) WHERE rn = 1
)
SELECT a.content_type, a.content_id, a.user_id, l.selectedAudioLanguage, a.mou, a.streams, m.hour_segment
FROM agg a
JOIN modal m ON a.content_type = m.content_type AND a.content_id IS NOT DISTINCT FROM m.content_id AND a.user_id = m.user_id
LEFT JOIN pair_language l ON a.user_id = l.user_id AND a.content_id = l.content_id"""
)

_CLEAN = "WITH " + clean_cte(DEFAULT_START, DEFAULT_END)

ENRICHED_EVENTS_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """
SELECT c.folder, c.file_name, c.line_no, c.user_id, c.content_id, c.mou, c.streams, c.hour_segment, l.selectedAudioLanguage
FROM clean c LEFT JOIN pair_language l ON c.user_id = l.user_id AND c.content_id = l.content_id"""
)

ASSIGN_PEAK_LANGUAGE_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """
SELECT c.folder, c.file_name, c.line_no, c.user_id, c.content_id, c.content_type, c.mou, c.streams, c.hour_segment, l.selectedAudioLanguage
FROM clean c LEFT JOIN pair_language l ON c.user_id = l.user_id AND c.content_id = l.content_id"""
)

JOIN_PAIR_LANGUAGE_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """
SELECT c.folder, c.file_name, c.line_no, c.user_id, c.content_id, l.selectedAudioLanguage
FROM clean c LEFT JOIN pair_language l ON c.user_id = l.user_id AND c.content_id = l.content_id"""
)

AGG_PEAK_LANGUAGE_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """
SELECT p.user_id, p.content_id, l.selectedAudioLanguage
FROM (SELECT DISTINCT user_id, content_id FROM clean WHERE content_id IS NOT NULL) p
LEFT JOIN pair_language l ON p.user_id = l.user_id AND p.content_id = l.content_id"""
)

USER_PEAK_LANGUAGE_SQL = (
    _CLEAN
    + pair_language_cte(source="clean", keys="user_id", name="user_language")
    + """
SELECT u.user_id, l.selectedAudioLanguage
FROM (SELECT DISTINCT user_id FROM clean) u LEFT JOIN user_language l ON u.user_id = l.user_id"""
)

LANGUAGE_OVERRIDE_EVENTS_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """
SELECT c.folder, c.file_name, c.line_no, c.user_id, c.content_id, c.selectedAudioLanguage AS own_language,
       l.selectedAudioLanguage AS pair_language
FROM clean c LEFT JOIN pair_language l ON c.user_id = l.user_id AND c.content_id = l.content_id
WHERE c.selectedAudioLanguage IS DISTINCT FROM l.selectedAudioLanguage"""
)

DROP_INCOMPLETE_EVENTS_SQL = (
    _CLEAN
    + """
SELECT folder, file_name, line_no, user_id, content_id, content_type, mou, streams, hour_segment, selectedAudioLanguage FROM clean"""
)

EVENT_QUARANTINE_SQL = (
    _CLEAN
    + """
SELECT folder, file_name, line_no,
       CASE WHEN userid IS NULL THEN 'missing_user' WHEN content_type IS NULL THEN 'missing_content_type' ELSE 'bad_time' END AS reason,
       userid, content_type, ts
FROM read_rows WHERE userid IS NULL OR content_type IS NULL OR hour_segment IS NULL"""
)

FILTER_CONTENT_TYPE_SQL = _CLEAN + "\nSELECT folder, file_name, line_no, content_type FROM clean WHERE content_type = 'tvepisode'"

WINDOW_PEAK_USAGE_SQL = (
    _CLEAN
    + """
SELECT folder, file_name, line_no, user_id, content_id, mou,
       max(mou) OVER (PARTITION BY user_id, content_id) AS max_mou_in_group
FROM clean"""
)

FILTER_PEAK_USAGE_ROWS_SQL = (
    _CLEAN
    + """,
with_max AS (SELECT *, max(mou) OVER (PARTITION BY user_id, content_id) AS max_mou_in_group FROM clean)
SELECT folder, file_name, line_no, user_id, content_id, mou, selectedAudioLanguage FROM with_max WHERE mou = max_mou_in_group"""
)

AGG_TOTAL_USAGE_SQL = _CLEAN + "\nSELECT content_id, user_id, coalesce(sum(mou), 0.0) AS mou FROM clean GROUP BY content_id, user_id"
AGG_STREAM_COUNT_SQL = _CLEAN + "\nSELECT content_id, user_id, CAST(count(*) AS DOUBLE) AS streams FROM clean GROUP BY content_id, user_id"
AGG_HOUR_LIST_SQL = _CLEAN + "\nSELECT content_id, user_id, list_sort(list(hour_segment)) AS hours FROM clean GROUP BY content_id, user_id"
AGG_MODAL_HOUR_SQL = (
    _CLEAN
    + """,
hours AS (SELECT content_id, user_id, hour_segment, count(*) AS n FROM clean GROUP BY ALL)
SELECT content_id, user_id, hour_segment FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id, user_id ORDER BY n DESC, hour_segment) AS rn FROM hours
) WHERE rn = 1"""
)

TITLE_USAGE_SUMMARY_SQL = (
    _CLEAN
    + """
SELECT content_id, count(DISTINCT user_id) AS viewers, count(*) AS plays, coalesce(sum(mou), 0.0) AS total_mou
FROM clean WHERE content_id IS NOT NULL GROUP BY content_id"""
)

USER_USAGE_SUMMARY_SQL = (
    _CLEAN
    + """,
hours AS (SELECT user_id, hour_segment, count(*) AS n FROM clean GROUP BY ALL),
modal AS (SELECT user_id, hour_segment FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hour_segment) AS rn FROM hours) WHERE rn = 1)
SELECT a.user_id, a.titles, a.plays, a.total_mou, m.hour_segment
FROM (SELECT user_id, count(DISTINCT content_id) AS titles, count(*) AS plays, coalesce(sum(mou), 0.0) AS total_mou
      FROM clean GROUP BY user_id) a JOIN modal m ON a.user_id = m.user_id"""
)

HOURLY_USAGE_SQL = (
    _CLEAN
    + """
SELECT hour_segment, count(*) AS plays, coalesce(sum(mou), 0.0) AS total_mou, count(DISTINCT user_id) AS viewers
FROM clean GROUP BY hour_segment"""
)

CONTENT_TYPE_USAGE_SQL = (
    _CLEAN
    + """
SELECT content_type, count(*) AS plays, coalesce(sum(mou), 0.0) AS total_mou, count(DISTINCT user_id) AS viewers,
       count(DISTINCT content_id) AS titles
FROM clean GROUP BY content_type"""
)

AUDIO_LANGUAGE_USAGE_SQL = (
    _CLEAN
    + """
SELECT selectedAudioLanguage, count(*) AS plays, coalesce(sum(mou), 0.0) AS total_mou, count(DISTINCT user_id) AS viewers
FROM clean GROUP BY selectedAudioLanguage"""
)

USAGE_PER_PLAY_SQL = (
    "SELECT content_id, user_id, mou / streams AS avg_mou FROM (" + VIEWING_PROFILE_SQL + ") AS profile"
)

PEAK_LANGUAGE_DISTRIBUTION_SQL = (
    "SELECT content_id, selectedAudioLanguage, count(*) AS pairs, "
    "count(*) / sum(count(*)) OVER (PARTITION BY content_id) AS share FROM ("
    + VIEWING_PROFILE_SQL
    + ") AS profile WHERE content_id IS NOT NULL GROUP BY content_id, selectedAudioLanguage"
)

PEAK_LANGUAGE_TIES_SQL = (
    _CLEAN
    + pair_language_cte(source="clean WHERE content_id IS NOT NULL")
    + """,
with_max AS (SELECT *, max(mou) OVER (PARTITION BY user_id, content_id) AS max_mou FROM clean WHERE content_id IS NOT NULL),
at_max AS (SELECT * FROM with_max WHERE mou = max_mou)
SELECT t.user_id, t.content_id, t.max_mou, t.tied_events, t.languages, l.selectedAudioLanguage AS chosen_language
FROM (
  SELECT user_id, content_id, max_mou, count(*) AS tied_events,
         list_sort(list(DISTINCT selectedAudioLanguage) FILTER (WHERE selectedAudioLanguage IS NOT NULL)) AS languages,
         count(DISTINCT coalesce(selectedAudioLanguage, chr(0) || 'null')) AS n_lang
  FROM at_max GROUP BY user_id, content_id, max_mou
) t LEFT JOIN pair_language l ON t.user_id = l.user_id AND t.content_id = l.content_id
WHERE t.n_lang >= 2"""
)

LATE_EVENTS_BY_FOLDER_SQL = (
    _CLEAN
    + """
SELECT folder, folder_date, count(*) AS events,
       count(*) FILTER (WHERE CAST(event_time AS DATE) < folder_date) AS late_events,
       CAST(max(date_diff('day', CAST(event_time AS DATE), folder_date)) FILTER (WHERE CAST(event_time AS DATE) < folder_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(event_time AS DATE) > folder_date) AS early_events
FROM clean GROUP BY folder, folder_date"""
)

_ALL_FIELDS = ", ".join(EVENT_FIELDS)

EVENT_QUALITY_BY_FILE_SQL = (
    "WITH "
    + selection_cte(DEFAULT_START, DEFAULT_END)
    + f""",
rows AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.folder, e.file_name, {', '.join('e.' + f for f in EVENT_FIELDS)} ORDER BY e.line_no) AS copy_no
  FROM playback_events e JOIN read_files r ON e.folder = r.folder AND e.file_name = r.file_name
),
per_file AS (
  SELECT folder, file_name, count(*) AS lines,
         count(*) FILTER (WHERE userid IS NULL OR content_type IS NULL OR ({hour_sql('ts')}) IS NULL) AS dropped,
         count(*) FILTER (WHERE ts IS NOT NULL AND ({event_time_sql('ts')}) IS NULL) AS bad_time,
         count(*) FILTER (WHERE value IS NOT NULL AND ({usage_sql('value')}) IS NULL) AS bad_usage,
         count(*) FILTER (WHERE coalesce(({property_sql('additionalproperties')}), '') = '') AS no_language,
         count(*) FILTER (WHERE copy_no > 1) AS repeated_lines
  FROM rows GROUP BY folder, file_name
)
SELECT r.folder, r.file_name, coalesce(p.lines, 0) AS lines, coalesce(p.dropped, 0) AS dropped,
       coalesce(p.bad_time, 0) AS bad_time, coalesce(p.bad_usage, 0) AS bad_usage,
       coalesce(p.no_language, 0) AS no_language, coalesce(p.repeated_lines, 0) AS repeated_lines
FROM read_files r LEFT JOIN per_file p ON r.folder = p.folder AND r.file_name = p.file_name"""
)

EVENT_FILE_SELECTION_SQL = (
    "WITH " + selection_cte(DEFAULT_START, DEFAULT_END) + "\nSELECT folder, file_name, folder_date, reason = 'read' AS read, reason FROM selection"
)

REDELIVERED_FILES_SQL = (
    "WITH "
    + selection_cte(DEFAULT_START, DEFAULT_END)
    + """
SELECT n.file_name, n.copies, n.folders, k.folder AS kept_folder
FROM (SELECT file_name, count(*) AS copies, list_sort(list(folder)) AS folders FROM event_files GROUP BY file_name HAVING count(*) >= 2) n
LEFT JOIN read_files k ON n.file_name = k.file_name"""
)

VALIDATE_FILE_HEADERS_SQL = f"""
SELECT folder, file_name, header,
       CASE WHEN header IS NULL THEN 'missing'
            WHEN list_sort(string_split(header, chr(9))) = list_sort(string_split({_lit(EXPECTED_HEADER.replace(chr(9), '|'))}, '|')) THEN 'reordered'
            ELSE 'names_differ' END AS problem
FROM event_files WHERE header IS DISTINCT FROM replace({_lit(EXPECTED_HEADER.replace(chr(9), '|'))}, '|', chr(9))"""

DUPLICATE_EVENT_LINES_SQL = f"""
SELECT folder, file_name, min(line_no) AS first_line, count(*) AS copies, userid, trackingid
FROM playback_events GROUP BY folder, file_name, {_ALL_FIELDS} HAVING count(*) >= 2"""

SCAN_DATE_RANGE_SQL = f"""
SELECT folder, file_name, line_no, {folder_date_sql('folder')} AS folder_date FROM playback_events
WHERE {folder_date_sql('folder')} BETWEEN {_date(WEEK_RANGE_START)} AND {_date(WEEK_RANGE_END)}"""

SCAN_FILE_PATTERN_SQL = f"SELECT folder, file_name, line_no FROM playback_events WHERE {name_ok_sql('file_name')}"

SCAN_LATEST_FILE_WINS_SQL = f"""
WITH dated AS (SELECT folder, file_name, line_no, {folder_date_sql('folder')} AS folder_date FROM playback_events)
SELECT folder, file_name, line_no, folder_date FROM (
  SELECT *, max(folder_date) OVER (PARTITION BY file_name) AS latest FROM dated WHERE folder_date IS NOT NULL
) WHERE folder_date = latest"""

PARSE_USAGE_SQL = f"SELECT folder, file_name, line_no, value, {usage_sql('value')} AS mou FROM playback_events"
PARSE_EVENT_TIME_SQL = f"SELECT folder, file_name, line_no, ts, {event_time_sql('ts')} AS event_time FROM playback_events"
SHIFT_TO_LOCAL_TIME_SQL = (
    f"SELECT folder, file_name, line_no, ({event_time_sql('ts')}) + INTERVAL 330 MINUTE AS local_time FROM playback_events"
)
HOUR_SEGMENT_SQL = f"SELECT folder, file_name, line_no, {hour_sql('ts')} AS hour_segment FROM playback_events"
EXTRACT_AUDIO_LANGUAGE_SQL = (
    f"SELECT folder, file_name, line_no, {property_sql('additionalproperties')} AS selectedAudioLanguage FROM playback_events"
)
EXTRACT_PYTHON_LITERAL_PROPERTY_SQL = (
    f"SELECT folder, file_name, line_no, {property_sql('additionalproperties', 'subtitleLanguage')} AS property FROM playback_events"
)

COLUMN_ADD_SQL = "SELECT pair_id, a + b AS int_sum, x + y AS real_sum FROM operand_pairs"
COLUMN_SUBTRACT_SQL = "SELECT pair_id, a - b AS int_difference, x - y AS real_difference FROM operand_pairs"
COLUMN_MULTIPLY_SQL = "SELECT pair_id, a * b AS int_product, x * y AS real_product FROM operand_pairs"

ADD_STREAM_WEIGHT_SQL = _CLEAN + "\nSELECT folder, file_name, line_no, CAST(1.0 AS DOUBLE) AS streams FROM read_rows"
RENAME_COLUMNS_SQL = _CLEAN + "\nSELECT folder, file_name, line_no, userid AS user_id, value AS mou FROM read_rows"
PROJECT_COLUMNS_SQL = (
    _CLEAN
    + "\nSELECT folder, file_name, line_no, user_id, content_id, mou, streams, hour_segment, selectedAudioLanguage FROM clean"
)

REJECTED_EVENT_FILES_SQL = (
    "WITH "
    + selection_cte(DEFAULT_START, DEFAULT_END)
    + """,
bad AS (
  SELECT f.folder, f.file_name, f.header,
         CASE WHEN f.header IS NULL THEN 'missing'
              WHEN list_sort(string_split(f.header, chr(9))) = list_sort(string_split({expected}, '|')) THEN 'reordered'
              ELSE 'names_differ' END AS problem
  FROM event_files f JOIN read_files r ON f.folder = r.folder AND f.file_name = r.file_name
  WHERE f.header IS DISTINCT FROM replace({expected}, '|', chr(9))
)
SELECT b.folder, b.file_name, b.header, b.problem, count(e.line_no) AS lines
FROM bad b LEFT JOIN playback_events e ON b.folder = e.folder AND b.file_name = e.file_name
GROUP BY b.folder, b.file_name, b.header, b.problem""".replace("{expected}", _lit(EXPECTED_HEADER.replace(chr(9), "|")))
)

_WEEK = f"({_date(DEFAULT_START)} + CAST(floor(date_diff('day', {_date(DEFAULT_START)}, folder_date) / 7) * 7 AS INTEGER))"

WEEKLY_TITLE_TREND_SQL = (
    "WITH "
    + clean_cte(DEFAULT_START, DEFAULT_END, period=_WEEK)
    + """,
weekly AS (
  SELECT content_id, period AS week_start, count(DISTINCT user_id) AS viewers, count(*) AS plays,
         coalesce(sum(mou), 0.0) AS total_mou
  FROM clean WHERE content_id IS NOT NULL GROUP BY content_id, period
)
SELECT content_id, week_start, viewers, plays, total_mou,
       plays - lag(plays) OVER (PARTITION BY content_id ORDER BY week_start) AS plays_change
FROM weekly"""
)

DELIVERY_LATENESS_SQL = f"""
SELECT folder, file_name, folder_date, delivered_on, date_diff('day', folder_date, delivered_on) AS days_late
FROM (SELECT folder, file_name, {folder_date_sql('folder')} AS folder_date, CAST(delivered_at AS DATE) AS delivered_on FROM event_files)
WHERE folder_date IS NOT NULL"""


def _tsv_fields_sql() -> str:
    expected = _lit(EXPECTED_HEADER.replace(chr(9), "|"))
    cols = ", ".join(
        f"nullif(CASE WHEN len(tok) >= {i + 1} THEN "
        f"CASE WHEN starts_with(tok[{i + 1}], '\"') AND length(tok[{i + 1}]) >= 2 AND ends_with(tok[{i + 1}], '\"') "
        f"THEN replace(substr(tok[{i + 1}], 2, length(tok[{i + 1}]) - 2), '\"\"', '\"') ELSE tok[{i + 1}] END END, '') AS {name}"
        for i, name in enumerate(EVENT_FIELDS)
    )
    return f"""
WITH heads AS (
  SELECT folder, file_name FROM event_lines
  WHERE line_no = 1 AND regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') = replace({expected}, '|', chr(9))
),
body AS (
  SELECT l.folder, l.file_name, l.line_no, regexp_replace(l.line, chr(13) || '$', '') AS text
  FROM event_lines l JOIN heads h ON l.folder = h.folder AND l.file_name = h.file_name
  WHERE l.line_no > 1
),
split AS (
  SELECT folder, file_name, line_no, regexp_extract_all(text, '("(?:[^"]|"")*"|[^\\t]*)(?:\\t|$)', 1) AS tok
  FROM body WHERE text <> ''
)
SELECT folder, file_name, line_no, {cols} FROM split"""


SCAN_TSV_SQL = _tsv_fields_sql()

UNION_EVENT_BATCHES_SQL = (
    "SELECT folder, file_name, line_no, 'events' AS origin, "
    + ", ".join(EVENT_FIELDS)
    + " FROM playback_events UNION ALL SELECT folder, file_name, line_no, 'lines' AS origin, "
    + ", ".join(EVENT_FIELDS)
    + " FROM ("
    + SCAN_TSV_SQL
    + ") AS parsed"
)

REJECTED_LINE_FILES_SQL = f"""
SELECT folder, file_name, header FROM (
  SELECT folder, file_name, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS header
  FROM event_lines WHERE line_no = 1
) WHERE header <> replace({_lit(EXPECTED_HEADER.replace(chr(9), "|"))}, '|', chr(9))"""

SUPERSEDED_FILE_NAMES_SQL = f"""
WITH dated AS (SELECT folder, file_name, {folder_date_sql('folder')} AS folder_date FROM event_files),
latest AS (SELECT *, max(folder_date) OVER (PARTITION BY file_name) AS latest FROM dated WHERE folder_date IS NOT NULL)
SELECT file_name, list_sort(list(folder)) AS skipped_folders FROM latest WHERE folder_date < latest GROUP BY file_name"""
