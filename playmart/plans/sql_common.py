"""Common table expressions for the DuckDB reference SQL of the plans.

Each reference query is written independently of the Spark code, over the input
tables registered as views under their own names, and the tests compare the two.
"""

# Columns of activity_log in table order.
LOG_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
               "userAgent", "userId", "file_path"]
_ALWAYS = ["sessionId", "itemInSession", "ts", "file_path"]


def clean_cte(columns=None) -> str:
    """The cleaned log as a CTE named clean: per session position, the row with the smallest
    ts, then file_path, then the smallest of the kept columns (nulls last)."""
    keep = [c for c in LOG_COLUMNS if columns is None or c in columns or c in _ALWAYS]
    ties = [c for c in keep if c not in _ALWAYS]
    order = ", ".join(["ts", "file_path", *ties])
    return f"""
clean AS (
  SELECT {", ".join(keep)} FROM (
    SELECT {", ".join(keep)},
           row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY {order}) AS rn
    FROM activity_log) WHERE rn = 1)"""


CLEAN_EVENTS_CTE = clean_cte()

# Exact catalog match keys: first record per song_id, artist name from the first record per artist_id.
EXACT_KEYS_CTE = """
first_song AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) AS rn
    FROM song_records) WHERE rn = 1),
first_artist AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, record_no) AS rn
    FROM song_records) WHERE rn = 1),
exact_keys AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM first_song s JOIN first_artist a USING (artist_id)
  GROUP BY s.title, a.name, s.duration)"""

# Staged rows within a byte limit: events and songs with whole-number decimals.
def staged_ctes(limit: int) -> str:
    ev_text = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
               "page", "song", "userAgent"]
    ev_ok = " AND ".join(f"coalesce(octet_length(encode({c})) <= {limit}, true)" for c in ev_text)
    so_text = ["artist_id", "artist_location", "artist_name", "song_id", "title"]
    so_ok = " AND ".join(f"coalesce(octet_length(encode({c})) <= {limit}, true)" for c in so_text)
    return f"""
staged_events AS (
  SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
         lastName AS last_name, CAST(length AS DECIMAL(18,0)) AS length, level, location, method, page,
         CAST(registration AS DECIMAL(18,0)) AS registration, TRY_CAST(sessionId AS INTEGER) AS session_id,
         song, status, ts, userAgent AS user_agent, TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id,
         file_path
  FROM activity_log WHERE {ev_ok}),
staged_songs AS (
  SELECT num_songs, artist_id, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
         CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude, artist_location, artist_name,
         song_id, title, CAST(duration AS DECIMAL(18,0)) AS duration, year
  FROM song_records WHERE {so_ok})"""


def ms_ts(c: str) -> str:
    """Epoch milliseconds to a timestamp in DuckDB."""
    return f"make_timestamp(({c}) * 1000)"


def sec_ts(c: str) -> str:
    """Epoch milliseconds to a timestamp truncated to the second in DuckDB."""
    return f"make_timestamp((({c}) // 1000) * 1000000)"


_CSV_FIELD_RE = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'

# The daily CSV export parsed in DuckDB: well-formed 17-field lines, fields unquoted,
# '' as null, numbers typed; lines whose numbers do not parse are left out.
CSV_EVENTS_CTE = f"""
csv_rows AS (
  SELECT file_path AS source_file, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM csv_event_lines
  WHERE line_no <> 0 AND regexp_full_match(line, '(?:{_CSV_FIELD_RE},){{16}}{_CSV_FIELD_RE}')),
csv_typed AS (
  SELECT nullif(f[1], '') AS artist, nullif(f[2], '') AS auth, nullif(f[3], '') AS first_name,
         nullif(f[4], '') AS gender, TRY_CAST(nullif(f[5], '') AS INTEGER) AS item_in_session,
         nullif(f[6], '') AS last_name, TRY_CAST(nullif(f[7], '') AS DOUBLE) AS length,
         nullif(f[8], '') AS level, nullif(f[9], '') AS location, nullif(f[10], '') AS method,
         nullif(f[11], '') AS page, TRY_CAST(nullif(f[12], '') AS DOUBLE) AS registration,
         TRY_CAST(nullif(f[13], '') AS BIGINT) AS session_id, nullif(f[14], '') AS song,
         TRY_CAST(nullif(f[15], '') AS INTEGER) AS status, TRY_CAST(nullif(f[16], '') AS DOUBLE) AS ts,
         TRY_CAST(nullif(f[17], '') AS INTEGER) AS user_id, source_file, line_no, f
  FROM csv_rows),
csv_events AS (
  SELECT * EXCLUDE (f) FROM csv_typed
  WHERE (f[5] = '' OR item_in_session IS NOT NULL) AND (f[7] = '' OR length IS NOT NULL)
    AND (f[12] = '' OR registration IS NOT NULL) AND (f[13] = '' OR session_id IS NOT NULL)
    AND (f[15] = '' OR status IS NOT NULL) AND (f[16] = '' OR ts IS NOT NULL)
    AND (f[17] = '' OR user_id IS NOT NULL)),
extract AS (
  SELECT artist, first_name, gender, item_in_session, last_name, length, level, location, session_id,
         song, user_id, source_file, line_no
  FROM csv_events WHERE artist IS NOT NULL)"""

# Events of the raw JSON lines in DuckDB, each (file_path, line_no) once; lines that are no JSON object are left out.
JSON_EVENTS_CTE = """
json_events AS (
  SELECT file_path, line_no, TRY_CAST(line->>'$.sessionId' AS BIGINT) AS session_id,
         TRY_CAST(line->>'$.itemInSession' AS INTEGER) AS item_in_session, TRY_CAST(line->>'$.ts' AS BIGINT) AS ts,
         line->>'$.page' AS page, TRY_CAST(nullif(line->>'$.userId', '') AS INTEGER) AS user_id,
         line->>'$.level' AS level, line->>'$.song' AS song, line->>'$.artist' AS artist,
         TRY_CAST(line->>'$.length' AS DOUBLE) AS length
  FROM (SELECT DISTINCT file_path, line_no, line FROM json_event_lines
        WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END))"""
