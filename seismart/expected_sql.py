"""Plain SQL statements of what several queries return, for cross-checking.

Each constant is a self-contained query over the input tables registered as
views under their own names (``feed_requests``, ``feed_lines``,
``staged_quakes``, ``places``). They are written for DuckDB and compute the
answer the slow, obvious way (for example, the nearest place by comparing
every event with every place), so they serve as an independent statement of
the expected result on small inputs.
"""

from seismart.schemas import (
    FEED_COLUMNS,
    LENGTH_LIMITS,
    NULL_TOKENS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
    feed_name,
)

# Nearest usable place of every staged event, by brute force.
_NEAREST_CTE = """
candidates AS (
    SELECT place_id, lat, lon, admin1, cc FROM places
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
pairs AS (
    SELECT s.id,
           c.place_id,
           (s.latitude - c.lat) * (s.latitude - c.lat)
             + (s.longitude - c.lon) * (s.longitude - c.lon) AS dist2
    FROM staged_quakes s, candidates c
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
      AND NOT isnan(s.latitude) AND NOT isnan(s.longitude)
      AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
),
ranked AS (
    SELECT id, place_id, dist2,
           row_number() OVER (PARTITION BY id ORDER BY dist2, place_id) AS rn
    FROM pairs
),
nearest AS (
    SELECT s.id, r.place_id, r.dist2
    FROM staged_quakes s LEFT JOIN ranked r ON r.id = s.id AND r.rn = 1
),
located AS (
    SELECT s.id,
           strftime(s.time, '%Y-%m-%d') AS date,
           coalesce(p.admin1, 'unknown') AS region,
           coalesce(p.cc, 'unknown') AS country
    FROM staged_quakes s
    JOIN nearest n ON n.id = s.id
    LEFT JOIN places p ON p.place_id = n.place_id
)
"""

NEAREST_PLACE = "WITH " + _NEAREST_CTE + "SELECT id, place_id, dist2 FROM nearest"

DAILY_COUNT = """
SELECT strftime(time, '%Y-%m-%d') AS date, count(*) AS earthquakes_count
FROM staged_quakes
GROUP BY 1
"""

COUNTRY_DAILY_COUNT = (
    "WITH " + _NEAREST_CTE
    + "SELECT date, country, count(*) AS earthquakes_count FROM located GROUP BY date, country"
)

REGION_DAILY_COUNT = (
    "WITH " + _NEAREST_CTE
    + "SELECT date, region, count(*) AS earthquakes_count FROM located GROUP BY date, region"
)

TOP_REGION_DAILY = (
    "WITH " + _NEAREST_CTE
    + """,
counts AS (SELECT date, region, count(*) AS earthquakes_count FROM located GROUP BY date, region)
SELECT date, region, earthquakes_count FROM (
    SELECT *, row_number() OVER (
        PARTITION BY date ORDER BY earthquakes_count DESC, region COLLATE "binary") AS rn
    FROM counts)
WHERE rn = 1
"""
)

REGION_WINDOW_COUNT = (
    "WITH " + _NEAREST_CTE
    + """SELECT id, date, region,
       count(*) OVER (PARTITION BY date, region) AS earthquakes_count
FROM located"""
)

LOCATED_EVENTS = "WITH " + _NEAREST_CTE + "SELECT id, date, region, country FROM located"

MART_RECONCILIATION = (
    "WITH " + _NEAREST_CTE
    + """,
regions AS (SELECT date, region, count(*) AS n FROM located GROUP BY date, region),
countries AS (SELECT date, country, count(*) AS n FROM located GROUP BY date, country),
per_day AS (
    SELECT d.date,
           d.all_count,
           (SELECT sum(n) FROM countries c WHERE c.date = d.date) AS country_sum,
           (SELECT sum(n) FROM regions r WHERE r.date = d.date) AS region_sum,
           (SELECT max(n) FROM regions r WHERE r.date = d.date) AS top_count
    FROM (SELECT date, count(*) AS all_count FROM located GROUP BY date) d
)
SELECT date, all_count, CAST(country_sum AS BIGINT) AS country_sum,
       CAST(region_sum AS BIGINT) AS region_sum, top_count,
       all_count = country_sum AND country_sum = region_sum AND top_count <= all_count AS ok
FROM per_day
"""
)

SURROGATE_KEYS = """
SELECT id, CAST(time AS DATE) AS event_date,
       CAST(date_diff('day', DATE '1970-01-01', CAST(time AS DATE)) AS BIGINT) * 1000000000
         + row_number() OVER (PARTITION BY CAST(time AS DATE) ORDER BY time, id COLLATE "binary") AS k
FROM staged_quakes
"""

DIM_TIME_ROWS = """
SELECT k.k AS id, s.time,
       CAST(year(s.time) AS INTEGER) AS year,
       CAST(month(s.time) AS INTEGER) AS month,
       CAST(hour(s.time) AS INTEGER) AS hour,
       CAST(minute(s.time) AS INTEGER) AS minute,
       CAST(second(s.time) AS INTEGER) AS second,
       CAST(microsecond(s.time) % 1000000 AS INTEGER) AS microsecond,
       dayname(s.time) AS day_of_week,
       CAST(s.time AS DATE) AS event_date
FROM staged_quakes s JOIN (""" + SURROGATE_KEYS + """) k ON k.id = s.id
"""

DIM_MAGNITUDE_ROWS = """
SELECT k.k AS id, s.mag, s.mag_type, s.mag_error, s.mag_source, CAST(s.time AS DATE) AS event_date
FROM staged_quakes s JOIN (""" + SURROGATE_KEYS + """) k ON k.id = s.id
"""

DIM_LOCATION_ROWS = (
    "WITH " + _NEAREST_CTE
    + """, keys AS (""" + SURROGATE_KEYS + """)
SELECT k.k AS id, s.latitude, s.longitude, s.place, l.region, l.country, CAST(s.time AS DATE) AS event_date
FROM staged_quakes s JOIN keys k ON k.id = s.id JOIN located l ON l.id = s.id
"""
)

STAGING_GAPS = """
WITH days AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM staged_quakes),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM days)
SELECT CAST(g.day AS DATE) AS day
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(day)
WHERE span.lo IS NOT NULL AND CAST(g.day AS DATE) NOT IN (SELECT day FROM days)
"""

SKIP_LOADED_DAYS = """
SELECT r.feed_date, count(*) AS staged_rows
FROM (SELECT DISTINCT feed_date FROM feed_requests) r
JOIN staged_quakes s ON CAST(s.time AS DATE) = r.feed_date
GROUP BY r.feed_date
"""

FETCH_FAILURES = """
SELECT object_key,
       max(feed_date) AS feed_date,
       count(*) FILTER (WHERE http_status <> 200) AS failed_fetches,
       arg_max(http_status, (requested_at, fetch_id)) AS last_status,
       bool_or(http_status = 200) AS landed
FROM feed_requests
GROUP BY object_key
HAVING count(*) FILTER (WHERE http_status <> 200) > 0
"""

GAZETTEER_VALIDATION = """
SELECT place_id,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'null'
            WHEN isnan(lat) OR isnan(lon) THEN 'nan'
            ELSE 'range' END AS problem
FROM places
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
   OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
"""

STAGED_DAY_SCAN = """
SELECT *, CAST(time AS DATE) AS event_date FROM staged_quakes
"""

# Landed files and their lines, split into fields, for the feed queries below.
_LANDED_CTE = r"""
landed AS (
    SELECT object_key, arg_max(fetch_id, (requested_at, fetch_id)) AS fetch_id,
           arg_max(feed_date, (requested_at, fetch_id)) AS feed_date,
           max(requested_at) AS requested_at
    FROM feed_requests WHERE http_status = 200 GROUP BY object_key
),
split AS (
    SELECT l.fetch_id, l.line_no, l.line,
           list_transform(
               regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
           ) AS fields
    FROM feed_lines l JOIN landed d ON d.fetch_id = l.fetch_id
),
headers AS (
    SELECT d.object_key, d.feed_date, d.fetch_id, d.requested_at, s.fields AS header
    FROM landed d JOIN split s ON s.fetch_id = d.fetch_id AND s.line_no = 0
)
"""

FEED_HEADER_CHECK = (
    "WITH " + _LANDED_CTE
    + """
SELECT object_key, feed_date, fetch_id,
       list_sort(list_filter(
           ['time', 'latitude', 'longitude', 'depth', 'mag', 'magType', 'nst', 'gap', 'dmin', 'rms',
            'net', 'id', 'updated', 'place', 'type', 'horizontalError', 'depthError', 'magError',
            'magNst', 'status', 'locationSource', 'magSource'],
           lambda c: NOT list_contains(header, c))) AS missing_columns
FROM headers
WHERE len(list_filter(
           ['time', 'latitude', 'longitude', 'depth', 'mag', 'magType', 'nst', 'gap', 'dmin', 'rms',
            'net', 'id', 'updated', 'place', 'type', 'horizontalError', 'depthError', 'magError',
            'magNst', 'status', 'locationSource', 'magSource'],
           lambda c: NOT list_contains(header, c))) > 0
"""
)

LOAD_AUDIT = (
    "WITH " + _LANDED_CTE
    + """
SELECT 'landing' AS layer, d.feed_date AS day,
       count(*) FILTER (WHERE l.line_no >= 1) AS row_count,
       CAST(sum(octet_length(encode(l.line)) + 1) AS BIGINT) AS bytes
FROM feed_lines l JOIN landed d ON d.fetch_id = l.fetch_id
GROUP BY d.feed_date
UNION ALL
SELECT 'staging', CAST(time AS DATE), count(*), NULL FROM staged_quakes GROUP BY 2
"""
)

DAY_PRESENCE = (
    "WITH " + _LANDED_CTE
    + """
SELECT DISTINCT 'landing' AS table_name, d.feed_date AS day
FROM feed_lines l JOIN landed d ON d.fetch_id = l.fetch_id
WHERE l.line_no >= 1
UNION ALL
SELECT DISTINCT 'staging', CAST(time AS DATE) FROM staged_quakes
"""
)

# Query name -> statement.
BY_QUERY = {
    "nearest_place": NEAREST_PLACE,
    "daily_count": DAILY_COUNT,
    "country_daily_count": COUNTRY_DAILY_COUNT,
    "region_daily_count": REGION_DAILY_COUNT,
    "top_region_daily": TOP_REGION_DAILY,
    "region_window_count": REGION_WINDOW_COUNT,
    "located_events": LOCATED_EVENTS,
    "mart_reconciliation": MART_RECONCILIATION,
    "surrogate_keys": SURROGATE_KEYS,
    "dim_time_rows": DIM_TIME_ROWS,
    "dim_magnitude_rows": DIM_MAGNITUDE_ROWS,
    "dim_location_rows": DIM_LOCATION_ROWS,
    "staging_gaps": STAGING_GAPS,
    "skip_loaded_days": SKIP_LOADED_DAYS,
    "fetch_failures": FETCH_FAILURES,
    "gazetteer_validation": GAZETTEER_VALIDATION,
    "staged_day_scan": STAGED_DAY_SCAN,
    "feed_header_check": FEED_HEADER_CHECK,
    "load_audit": LOAD_AUDIT,
    "day_presence": DAY_PRESENCE,
}


def _field_sql(feed_col: str) -> str:
    """The text of one feed column of a data line, NULL when absent or a missing-value token."""
    pos = f"coalesce(list_position(header, '{feed_col}'), 0)"
    raw = f"CASE WHEN {pos} > 0 THEN fields[{pos}] END"
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN ({raw}) = '' OR ({raw}) IN ({tokens}) THEN NULL ELSE ({raw}) END"


_PARSED_CTE = (
    _LANDED_CTE
    + """,
data AS (
    SELECT s.fetch_id, s.line_no, s.fields, h.header, h.object_key, h.feed_date
    FROM split s JOIN headers h ON h.fetch_id = s.fetch_id
    WHERE s.line_no >= 1
),
parsed AS (
    SELECT fetch_id, line_no, object_key, feed_date,
"""
    + ",\n".join(f"           {_field_sql(feed_name(c))} AS {c}" for c in STAGING_COLUMNS)
    + """
    FROM data
)
"""
)

PARSE_FEED_LINES = (
    "WITH " + _PARSED_CTE + "SELECT fetch_id, line_no, " + ", ".join(STAGING_COLUMNS) + " FROM parsed"
)

NULL_VIOLATIONS = (
    "WITH " + _PARSED_CTE
    + "\n UNION ALL\n".join(
        f"SELECT fetch_id, line_no, id, '{c}' AS column_name FROM parsed WHERE {c} IS NULL"
        for c in REQUIRED_COLUMNS
    )
)

LENGTH_VIOLATIONS = (
    "WITH " + _PARSED_CTE
    + "\n UNION ALL\n".join(
        f"SELECT fetch_id, line_no, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
        f"FROM parsed WHERE length({c}) > {n}"
        for c, n in LENGTH_LIMITS.items()
    )
)

DUPLICATE_FEED_LINES = (
    "WITH " + _PARSED_CTE
    + """
SELECT object_key, id, count(*) AS copies,
       count(DISTINCT (""" + ", ".join(f"coalesce({c}, chr(0))" for c in STAGING_COLUMNS) + """)) = 1 AS identical
FROM parsed
WHERE id IS NOT NULL
GROUP BY object_key, id
HAVING count(*) >= 2
"""
)

BOUNDARY_EVENTS = (
    "WITH " + _PARSED_CTE
    + """
SELECT id, list_sort(list(DISTINCT feed_date)) AS feed_dates
FROM parsed
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT feed_date) >= 2
"""
)

BY_QUERY.update({
    "parse_feed_lines": PARSE_FEED_LINES,
    "null_violations": NULL_VIOLATIONS,
    "length_violations": LENGTH_VIOLATIONS,
    "duplicate_feed_lines": DUPLICATE_FEED_LINES,
    "boundary_events": BOUNDARY_EVENTS,
})


# Successful fetches of every object (not only the landed one), split the same way.
_ALL_FETCHES_CTE = r"""
ok AS (
    SELECT object_key, feed_date, fetch_id, requested_at FROM feed_requests WHERE http_status = 200
),
firsts AS (
    SELECT object_key, arg_min(fetch_id, (requested_at, fetch_id)) AS first_fetch FROM ok GROUP BY object_key
),
ok_split AS (
    SELECT o.object_key, o.feed_date, o.fetch_id, o.requested_at, l.line_no,
           list_transform(
               regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
           ) AS fields
    FROM feed_lines l JOIN ok o ON o.fetch_id = l.fetch_id
),
ok_ids AS (
    SELECT d.object_key, d.feed_date, d.fetch_id, d.requested_at,
           """ + _field_sql("id").replace("header", "h.fields").replace("fields[", "d.fields[") + r""" AS id
    FROM ok_split d JOIN ok_split h ON h.fetch_id = d.fetch_id AND h.line_no = 0
    WHERE d.line_no >= 1
)
"""

LATE_ARRIVALS = (
    "WITH " + _ALL_FETCHES_CTE
    + """
SELECT i.object_key, i.feed_date, i.id,
       arg_min(i.fetch_id, (i.requested_at, i.fetch_id)) AS first_fetch_id,
       min(i.requested_at) AS first_seen_at
FROM ok_ids i JOIN firsts f ON f.object_key = i.object_key
WHERE i.id IS NOT NULL
GROUP BY i.object_key, i.feed_date, i.id, f.first_fetch
HAVING NOT bool_or(i.fetch_id = f.first_fetch)
"""
)


def _utc_sql(col: str) -> str:
    """UTC timestamp of valid ISO text in ``col``, else NULL."""
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$"
    wall = (
        f"try_cast(regexp_extract({col}, '{pattern}', 1) || ' ' || regexp_extract({col}, '{pattern}', 2) "
        f"|| '.' || rpad(substr(regexp_extract({col}, '{pattern}', 4), 1, 6), 6, '0') AS TIMESTAMP)"
    )
    zone = f"regexp_extract({col}, '{pattern}', 5)"
    hours = f"try_cast(substr({zone}, 2, 2) AS INTEGER)"
    minutes = f"try_cast(substr({zone}, 5, 2) AS INTEGER)"
    offset = (
        f"CASE WHEN length({zone}) <= 1 THEN 0 "
        f"WHEN {hours} <= 23 AND {minutes} <= 59 THEN "
        f"(CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * ({hours} * 3600 + {minutes} * 60) END"
    )
    return (
        f"CASE WHEN regexp_matches({col}, '{pattern}') THEN "
        f"{wall} - to_seconds(CAST({offset} AS BIGINT)) END"
    )


TIMESTAMP_PARSE_FAILURES = (
    "WITH " + _PARSED_CTE
    + f"""
SELECT fetch_id, line_no, id, 'time' AS column_name, time AS value
FROM parsed WHERE time IS NOT NULL AND ({_utc_sql('time')}) IS NULL
UNION ALL
SELECT fetch_id, line_no, id, 'updated', updated
FROM parsed WHERE updated IS NOT NULL AND ({_utc_sql('updated')}) IS NULL
"""
)

_BATCH_CTE = (
    _PARSED_CTE
    + f""",
timed AS (SELECT *, {_utc_sql('time')} AS t FROM parsed),
batch AS (SELECT * FROM timed WHERE t IS NULL OR CAST(t AS DATE) = feed_date)
"""
)

KEY_VIOLATIONS = (
    "WITH " + _BATCH_CTE
    + """,
counts AS (SELECT feed_date, id, count(*) AS occurrences FROM batch WHERE id IS NOT NULL GROUP BY feed_date, id)
SELECT c.feed_date, c.id, c.occurrences,
       coalesce(CAST(s.time AS DATE) <> c.feed_date, false) AS staged_elsewhere
FROM counts c LEFT JOIN staged_quakes s ON s.id = c.id
WHERE c.occurrences >= 2 OR coalesce(CAST(s.time AS DATE) <> c.feed_date, false)
"""
)

LANDING_VS_STAGING_BY_DAY = (
    "WITH " + _PARSED_CTE
    + f""",
timed AS (SELECT *, {_utc_sql('time')} AS t FROM parsed),
per_day AS (
    SELECT feed_date, count(*) AS landed_rows,
           count(*) FILTER (WHERE t IS NOT NULL AND CAST(t AS DATE) <> feed_date) AS other_day_rows,
           count(*) FILTER (WHERE t IS NULL) AS bad_time_rows
    FROM timed GROUP BY feed_date
),
staged AS (SELECT CAST(time AS DATE) AS day, count(*) AS n FROM staged_quakes GROUP BY 1)
SELECT d.feed_date,
       coalesce(p.landed_rows, 0) AS landed_rows,
       coalesce(p.other_day_rows, 0) AS other_day_rows,
       coalesce(p.bad_time_rows, 0) AS bad_time_rows,
       coalesce(s.n, 0) AS staged_rows
FROM (SELECT DISTINCT feed_date FROM landed) d
LEFT JOIN per_day p ON p.feed_date = d.feed_date
LEFT JOIN staged s ON s.day = d.feed_date
"""
)

BY_QUERY.update({
    "late_arrivals": LATE_ARRIVALS,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES,
    "key_violations": KEY_VIOLATIONS,
    "landing_vs_staging_by_day": LANDING_VS_STAGING_BY_DAY,
})



def _number_sql(col: str) -> str:
    """The double value of plain decimal text in ``col``, else NULL."""
    return f"CASE WHEN regexp_matches({col}, '^[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?$') THEN CAST({col} AS DOUBLE) END"


def _typed_sql(col: str) -> str:
    if col in ("time", "updated"):
        return f"{_utc_sql(col)} AS {col}"
    if col in NUMERIC_COLUMNS:
        return f"{_number_sql(col)} AS {col}"
    return col


_FEED_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "]"

_VIOLATION_SELECTS = (
    [f"SELECT feed_date, fetch_id, line_no, id, 'null' AS rule, '{c}' AS column_name FROM pbatch WHERE {c} IS NULL"
     for c in REQUIRED_COLUMNS]
    + [f"SELECT feed_date, fetch_id, line_no, id, 'timestamp', '{c}' FROM pbatch "
       f"WHERE {c} IS NOT NULL AND ({_utc_sql(c)}) IS NULL" for c in ("time", "updated")]
    + [f"SELECT feed_date, fetch_id, line_no, id, 'number', '{c}' FROM pbatch "
       f"WHERE {c} IS NOT NULL AND ({_number_sql(c)}) IS NULL" for c in NUMERIC_COLUMNS]
    + [f"SELECT feed_date, fetch_id, line_no, id, 'length', '{c}' FROM pbatch WHERE length({c}) > {n}"
       for c, n in LENGTH_LIMITS.items()]
    + ["SELECT b.feed_date, b.fetch_id, b.line_no, b.id, 'key', 'id' FROM pbatch b "
       "JOIN pkeys k ON k.feed_date = b.feed_date AND k.id = b.id"]
    + ["SELECT h.feed_date, h.fetch_id, 0, CAST(NULL AS VARCHAR), 'header', m.name FROM headers h, "
       "unnest(list_filter(" + _FEED_NAMES_SQL + ", lambda c: NOT list_contains(h.header, c))) AS m(name) "
       "WHERE h.feed_date IN (SELECT day FROM pending)"]
)

# Pending days, their batches and every violation that blocks a day's load.
_PENDING_CTE = (
    _BATCH_CTE
    + """,
staged_days AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM staged_quakes),
pending AS (
    SELECT DISTINCT feed_date AS day FROM feed_requests WHERE feed_date NOT IN (SELECT day FROM staged_days)
),
pbatch AS (SELECT * FROM batch WHERE feed_date IN (SELECT day FROM pending)),
pcounts AS (SELECT feed_date, id, count(*) AS n FROM pbatch WHERE id IS NOT NULL GROUP BY feed_date, id),
pkeys AS (
    SELECT c.feed_date, c.id FROM pcounts c LEFT JOIN staged_quakes s ON s.id = c.id
    WHERE c.n >= 2 OR coalesce(CAST(s.time AS DATE) <> c.feed_date, false)
),
violations AS (
"""
    + "\n UNION ALL\n".join(_VIOLATION_SELECTS)
    + """
),
landed_days AS (
    SELECT feed_date AS day FROM (
        SELECT feed_date, object_key, bool_or(http_status = 200) AS ok FROM feed_requests GROUP BY 1, 2
    ) GROUP BY feed_date HAVING bool_and(ok)
)
"""
)

STAGING_VIOLATIONS = (
    "WITH " + _PENDING_CTE + "SELECT feed_date, fetch_id, line_no, id, rule, column_name FROM violations"
)

DAY_LOAD_OUTCOME = (
    "WITH " + _PENDING_CTE
    + """,
sizes AS (SELECT feed_date, count(*) AS n FROM batch GROUP BY feed_date),
vcounts AS (SELECT feed_date, count(*) AS n FROM violations GROUP BY feed_date)
SELECT d.feed_date,
       CASE WHEN d.feed_date IN (SELECT day FROM staged_days) THEN 'already_loaded'
            WHEN d.feed_date NOT IN (SELECT day FROM landed_days) THEN 'not_landed'
            WHEN coalesce(s.n, 0) = 0 THEN 'empty'
            WHEN coalesce(v.n, 0) > 0 THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       coalesce(s.n, 0) AS batch_rows,
       CASE WHEN d.feed_date IN (SELECT day FROM staged_days) THEN 0 ELSE coalesce(v.n, 0) END AS violations
FROM (SELECT DISTINCT feed_date FROM feed_requests) d
LEFT JOIN sizes s ON s.feed_date = d.feed_date
LEFT JOIN vcounts v ON v.feed_date = d.feed_date
"""
)

INGEST_FEED_TO_STAGING = (
    "WITH " + _PENDING_CTE
    + """,
loadable AS (
    SELECT day FROM pending
    WHERE day IN (SELECT day FROM landed_days)
      AND day IN (SELECT feed_date FROM pbatch)
      AND day NOT IN (SELECT feed_date FROM violations)
)
SELECT """ + ", ".join(_typed_sql(c) for c in STAGING_COLUMNS) + """, feed_date AS event_date
FROM pbatch WHERE feed_date IN (SELECT day FROM loadable)
"""
)

PENDING_DAYS = """
WITH staged_days AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM staged_quakes),
bounds AS (SELECT min(feed_date) AS lo, max(feed_date) AS hi FROM feed_requests),
landed_days AS (
    SELECT feed_date AS day FROM (
        SELECT feed_date, object_key, bool_or(http_status = 200) AS ok FROM feed_requests GROUP BY 1, 2
    ) GROUP BY feed_date HAVING bool_and(ok)
)
SELECT 'staging' AS layer, day FROM landed_days, bounds
WHERE day NOT IN (SELECT day FROM staged_days) AND day BETWEEN lo AND hi
UNION ALL
SELECT 'core', day FROM staged_days, bounds WHERE day BETWEEN lo AND hi
"""

FEED_WINDOW_SCAN = (
    "WITH " + _PARSED_CTE
    + """,
typed AS (SELECT fetch_id, line_no, """ + ", ".join(_typed_sql(c) for c in STAGING_COLUMNS) + """ FROM parsed),
win AS (
    SELECT CAST(min(starttime) AS TIMESTAMP) AS lo, CAST(max(endtime) AS TIMESTAMP) AS hi FROM feed_requests
)
SELECT typed.* FROM typed, win WHERE time BETWEEN lo AND hi
"""
)

BY_QUERY.update({
    "pending_days": PENDING_DAYS,
    "feed_window_scan": FEED_WINDOW_SCAN,
})

# The stream's final staging rows equal a batch ingest over the full tables.
INCREMENTAL_INGEST_STREAM = INGEST_FEED_TO_STAGING

BACKFILL_ALL_LAYERS = (
    """
SELECT strftime(time, '%Y-%m-%d') AS date, count(*) AS earthquakes_count
FROM (
    SELECT time FROM staged_quakes
    UNION ALL
    SELECT time FROM (""" + INGEST_FEED_TO_STAGING + """) loaded
)
GROUP BY 1
"""
)

PUBLISH_DAILY_MARTS = (
    "WITH " + _NEAREST_CTE
    + """,
regions AS (SELECT date, region, count(*) AS n FROM located GROUP BY date, region),
top AS (
    SELECT date, region, n FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, region COLLATE "binary") AS rn
        FROM regions)
    WHERE rn = 1
)
SELECT 'all_count' AS mart, date, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region,
       count(*) AS earthquakes_count
FROM located GROUP BY date
UNION ALL
SELECT 'country_count', date, country, NULL, count(*) FROM located GROUP BY date, country
UNION ALL
SELECT 'region_count', date, NULL, region, n FROM top
"""
)

BY_QUERY.update({
    "publish_daily_marts": PUBLISH_DAILY_MARTS,
})

BUILD_STAR_SCHEMA = (
    "WITH keys AS (" + SURROGATE_KEYS + """)
SELECT s.id, s.depth, s.nst, s.gap, s.dmin, s.rms, s.status,
       k.k AS time_id, k.k AS location_id, k.k AS magnitude_id, k.event_date
FROM staged_quakes s JOIN keys k ON k.id = s.id
"""
)

PUBLISH_DAYS_ATOMIC = (
    "WITH keys AS (" + SURROGATE_KEYS + """),
per_day AS (SELECT event_date, count(*) AS row_count, CAST(sum(k) AS BIGINT) AS key_sum FROM keys GROUP BY 1)
SELECT t.table_name, p.event_date, p.row_count, p.key_sum
FROM per_day p, (VALUES ('dim_time'), ('dim_location'), ('dim_magnitude'), ('fact_earthquakes')) t(table_name)
"""
)

LAND_FEED_FILES = (
    "WITH " + _LANDED_CTE
    + """
SELECT h.object_key, h.feed_date, h.fetch_id, h.requested_at,
       (SELECT count(*) FROM feed_lines l WHERE l.fetch_id = h.fetch_id AND l.line_no >= 1) AS data_lines,
       len(list_filter(""" + _FEED_NAMES_SQL + """, lambda c: NOT list_contains(h.header, c))) = 0
           AS header_complete
FROM headers h
"""
)


def _marts_over(source_sql: str) -> str:
    """The three marts over the staging rows that ``source_sql`` selects."""
    cte = _NEAREST_CTE.replace("staged_quakes", "src")
    return (
        "WITH src AS (" + source_sql + "), " + cte
        + """,
regions AS (SELECT date, region, count(*) AS n FROM located GROUP BY date, region),
top AS (
    SELECT date, region, n FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, region COLLATE "binary") AS rn
        FROM regions)
    WHERE rn = 1
)
SELECT 'all_count' AS mart, date, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region,
       count(*) AS earthquakes_count
FROM located GROUP BY date
UNION ALL
SELECT 'country_count', date, country, NULL, count(*) FROM located GROUP BY date, country
UNION ALL
SELECT 'region_count', date, NULL, region, n FROM top
"""
    )


_ALL_STAGING = (
    "SELECT " + ", ".join(STAGING_COLUMNS) + " FROM staged_quakes UNION ALL SELECT "
    + ", ".join(STAGING_COLUMNS) + " FROM (" + INGEST_FEED_TO_STAGING + ") loaded"
)

STREAMING_DAILY_MARTS = _marts_over(_ALL_STAGING)

# One day (the earliest requested feed day) through every layer.
RUN_SINGLE_DAY = _marts_over(
    "SELECT * FROM (" + _ALL_STAGING + ") a "
    "WHERE CAST(time AS DATE) = (SELECT min(feed_date) FROM feed_requests)"
)

BY_QUERY.update({
    "build_star_schema": BUILD_STAR_SCHEMA,
    "publish_days_atomic": PUBLISH_DAYS_ATOMIC,
})

_COMPARED = [c for c in STAGING_COLUMNS if c != "id"]

IGNORED_REVISIONS = (
    "WITH " + _PARSED_CTE
    + """,
typed AS (SELECT """ + ", ".join(_typed_sql(c) for c in STAGING_COLUMNS) + """ FROM parsed WHERE id IS NOT NULL),
diffs AS (
    SELECT s.id, CAST(s.time AS DATE) AS event_date,
           unnest(list_filter([""" + ", ".join(
        f"CASE WHEN t.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED
    ) + """], lambda x: x IS NOT NULL)) AS column_name
    FROM staged_quakes s JOIN typed t ON t.id = s.id
)
SELECT id, event_date, list_sort(list(DISTINCT column_name)) AS changed_columns
FROM diffs GROUP BY id, event_date
"""
)

BY_QUERY["ignored_revisions"] = IGNORED_REVISIONS

# Versions of every event over all successful fetches with a complete header.
EVENT_REVISION_HISTORY = (
    "WITH " + _ALL_FETCHES_CTE
    + """,
whole AS (
    SELECT fetch_id, fields AS header FROM ok_split
    WHERE line_no = 0 AND list_has_all(fields, """ + _FEED_NAMES_SQL + """)
),
texts AS (
    SELECT requested_at, fetch_id, line_no, """
    + ", ".join(f"{_field_sql(feed_name(c))} AS {c}" for c in STAGING_COLUMNS) + """
    FROM ok_split JOIN whole USING (fetch_id) WHERE line_no >= 1
),
typed AS (
    SELECT requested_at, fetch_id, line_no, """ + ", ".join(_typed_sql(c) for c in STAGING_COLUMNS) + """ FROM texts
),
versions AS (
    SELECT * FROM typed WHERE id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY requested_at DESC, fetch_id DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (requested_at, fetch_id, line_no),
       row_number() OVER (PARTITION BY id ORDER BY updated) AS version,
       lead(updated) OVER (PARTITION BY id ORDER BY updated) AS valid_to
FROM versions
"""
)

QUARANTINE_REJECTED_DAYS = (
    "WITH " + _PENDING_CTE
    + """,
rejected AS (
    SELECT DISTINCT feed_date FROM violations
    WHERE feed_date IN (SELECT day FROM landed_days) AND feed_date IN (SELECT feed_date FROM pbatch)
),
kept AS (
    SELECT feed_date, object_key, fetch_id, line_no FROM pbatch
    UNION SELECT feed_date, object_key, fetch_id, 0 FROM landed
),
faults AS (
    SELECT fetch_id, line_no, list_sort(list(DISTINCT rule || ':' || column_name)) AS faults
    FROM violations GROUP BY fetch_id, line_no
)
SELECT k.*, l.line, coalesce(f.faults, []) AS faults
FROM kept k JOIN feed_lines l USING (fetch_id, line_no) LEFT JOIN faults f USING (fetch_id, line_no)
WHERE k.feed_date IN (SELECT feed_date FROM rejected)
"""
)

MART_HISTORY_BY_WEEK = (
    "WITH " + _NEAREST_CTE
    + """,
dated AS (
    SELECT p.period, strftime(date_trunc(p.period, CAST(date AS DATE)), '%Y-%m-%d') AS date, region, country
    FROM located, (VALUES ('week'), ('month')) p(period)
),
regions AS (SELECT period, date, region, count(*) AS n FROM dated GROUP BY ALL)
SELECT period, date, 'all_count' AS mart, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region,
       count(*) AS earthquakes_count
FROM dated GROUP BY period, date
UNION ALL
SELECT period, date, 'country_count', country, NULL, count(*) FROM dated GROUP BY period, date, country
UNION ALL
SELECT period, date, 'region_count', NULL, region, n FROM regions
QUALIFY row_number() OVER (PARTITION BY period, date ORDER BY n DESC, region COLLATE "binary") = 1
"""
)

# Every place against every event.
QUAKES_NEAR_PLACES = """
WITH spots AS (
    SELECT place_id, radians(lat) AS a, radians(lon) AS b FROM places
    WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
events AS (
    SELECT id, mag, time, radians(latitude) AS a, radians(longitude) AS b FROM staged_quakes
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (
    SELECT place_id, id, mag, time FROM spots s, events e
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((s.a - e.a) / 2) ** 2 + cos(s.a) * cos(e.a) * sin((s.b - e.b) / 2) ** 2))) <= 100
),
totals AS (SELECT place_id, count(*) AS n, max(time) AS last_time FROM near GROUP BY place_id),
strongest AS (
    SELECT place_id, id, mag FROM near WHERE NOT isnan(mag)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY mag DESC, time DESC, id COLLATE "binary") = 1
)
SELECT place_id, coalesce(n, 0) AS earthquakes_count, id AS strongest_id, mag AS strongest_mag, last_time
FROM spots LEFT JOIN totals USING (place_id) LEFT JOIN strongest USING (place_id)
"""

BY_QUERY.update({
    "event_revision_history": EVENT_REVISION_HISTORY,
    "mart_history_by_week": MART_HISTORY_BY_WEEK,
    "quakes_near_places": QUAKES_NEAR_PLACES,
})

FOLLOW_FEED_WINDOWS = """
WITH landed AS (
    SELECT * FROM feed_requests WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY requested_at DESC, fetch_id DESC) = 1
), sizes AS (
    SELECT fetch_id, count(*) FILTER (WHERE line_no >= 1) AS n FROM feed_lines GROUP BY fetch_id
), files AS (
    SELECT starttime, endtime, count(*) AS landed_files, coalesce(sum(n), 0) AS data_lines
    FROM landed LEFT JOIN sizes USING (fetch_id) GROUP BY starttime, endtime
)
SELECT starttime, endtime,
       coalesce(max(landed_files), 0)::BIGINT AS landed_files, coalesce(max(data_lines), 0)::BIGINT AS data_lines,
       count(DISTINCT object_key) FILTER (WHERE object_key NOT IN (SELECT object_key FROM landed)) AS missing_files
FROM feed_requests LEFT JOIN files USING (starttime, endtime)
GROUP BY starttime, endtime
"""

BY_QUERY["follow_feed_windows"] = FOLLOW_FEED_WINDOWS
