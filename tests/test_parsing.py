"""Line splitting, header binding, missing values and timestamp validity on hand-made feed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seismart.functions.csv_fields import null_if_token, split_line
from seismart.functions.numbers import is_decimal
from seismart.functions.timestamps import parse_iso_timestamp
from seismart.operators import quality
from seismart.schemas import FEED_COLUMNS
from seismart.sources import feed

HEADER = "," + ",".join(FEED_COLUMNS)


def _line(values: dict, order=FEED_COLUMNS, index="0") -> str:
    fields = [index] if index is not None else []
    fields += [values.get(c, "") for c in order]
    return ",".join(fields)


def _base(**over) -> dict:
    # A made-up event, with every required field filled.
    v = {
        "time": "2026-04-01T12:00:00.120Z", "latitude": "10.5", "longitude": "-20.25",
        "depth": "5.0", "mag": "1.2", "magType": "ml", "nst": "", "gap": "", "dmin": "",
        "rms": "", "net": "ab", "id": "ab00000001", "updated": "2026-04-01T12:30:00Z",
        "place": "5 km N of Town", "type": "earthquake", "horizontalError": "",
        "depthError": "", "magError": "", "magNst": "", "status": "reviewed",
        "locationSource": "ab", "magSource": "ab",
    }
    v.update(over)
    return v


def _tables(spark, files):
    """files: list of (fetch_id, object_key, feed_date, status, requested_at, [lines])."""
    req = spark.createDataFrame(
        [(f, k, d, str(d), str(d + dt.timedelta(days=1)), at, 1, s) for f, k, d, s, at, _ in files],
        "fetch_id long, object_key string, feed_date date, starttime string, endtime string, "
        "requested_at timestamp_ntz, attempt int, http_status int",
    )
    lines = spark.createDataFrame(
        [(f, i, text) for f, _, _, _, _, ls in files for i, text in enumerate(ls)],
        "fetch_id long, line_no int, line string",
    )
    return req, lines


def test_split_line_handles_quotes_and_empty_fields(spark):
    rows = [
        (',a,,b,',),
        ('"5 km N of ""A"", CA",x',),
        ('"",y',),
        ('',),
    ]
    out = spark.createDataFrame(rows, "line string").select(split_line(F.col("line")).alias("f")).collect()
    assert out[0].f == ["", "a", "", "b", ""]
    assert out[1].f == ['5 km N of "A", CA', "x"]
    assert out[2].f == ["", "y"]
    assert out[3].f == [""]


def test_missing_value_tokens_become_null_but_whitespace_stays(spark):
    values = ["", "NA", "nan", "NULL", "#N/A", " ", "na", "None", "N/A", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, " ", "na", None, None, "0"]


def test_timestamp_validity_and_zones(spark):
    cases = {
        "2026-04-01T12:00:00.120Z": dt.datetime(2026, 4, 1, 12, 0, 0, 120000),
        "2026-04-01 12:00:00": dt.datetime(2026, 4, 1, 12, 0, 0),
        "2026-04-01T12:00:00.123456789Z": dt.datetime(2026, 4, 1, 12, 0, 0, 123456),
        "2026-04-01T02:00:00+02:00": dt.datetime(2026, 4, 1, 0, 0, 0),
        "2026-03-31T23:30:00-01:00": dt.datetime(2026, 4, 1, 0, 30, 0),
        "2024-02-29T00:00:00Z": dt.datetime(2024, 2, 29),
        "2026-02-29T00:00:00Z": None,
        "2026-04-29T25:61:00.000Z": None,
        "2026-04-31T00:00:00Z": None,
        "2026-04-01T23:59:60Z": None,
        "not-a-date": None,
        "2026-04-01T12:00Z": None,
        "2026-04-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_iso_timestamp(F.col("t"))).collect()}
    assert got == cases


def test_columns_bind_by_header_name(spark):
    shuffled = list(reversed(FEED_COLUMNS))
    day = dt.date(2026, 4, 1)
    at = dt.datetime(2026, 4, 2, 1)
    files = [
        (1, "earthquakes/2026-04-01/a.csv", day, 200, at, [HEADER, _line(_base())]),
        # Same event in a file with reversed columns, no index column and one extra column.
        (2, "earthquakes/2026-04-01/b.csv", day, 200, at,
         [",".join(shuffled) + ",extra", _line(_base(id="ab00000002"), shuffled, None) + ",zzz"]),
        # A header lacking magType.
        (3, "earthquakes/2026-04-01/c.csv", day, 200, at,
         [",".join(c for c in FEED_COLUMNS if c != "magType"),
          _line(_base(id="ab00000003"), [c for c in FEED_COLUMNS if c != "magType"], None)]),
    ]
    req, lines = _tables(spark, files)
    rows = {r.id: r for r in feed.parse_feed_lines(req, lines).collect()}
    assert rows["ab00000001"].place == rows["ab00000002"].place == "5 km N of Town"
    assert rows["ab00000002"].mag_type == "ml"
    assert rows["ab00000003"].mag_type is None
    headers = {r.object_key: r.missing_columns for r in feed.landed_headers(req, lines).collect()}
    assert headers["earthquakes/2026-04-01/c.csv"] == ["magType"]
    assert headers["earthquakes/2026-04-01/a.csv"] == []
    nulls = quality.null_violations(feed.parse_feed_lines(req, lines)).collect()
    assert [(r.id, r.column_name) for r in nulls] == [("ab00000003", "mag_type")]


def test_latest_successful_fetch_lands_and_failures_replace_nothing(spark):
    day = dt.date(2026, 4, 1)
    key = "earthquakes/2026-04-01/a.csv"
    files = [
        (1, key, day, 200, dt.datetime(2026, 4, 2, 1), [HEADER, _line(_base(mag="1.0"))]),
        (2, key, day, 200, dt.datetime(2026, 4, 5, 1), [HEADER, _line(_base(mag="2.0"))]),
        (3, key, day, 503, dt.datetime(2026, 4, 6, 1), []),
    ]
    req, lines = _tables(spark, files)
    rows = feed.parse_feed_lines(req, lines).collect()
    assert [(r.fetch_id, r.mag) for r in rows] == [(2, "2.0")]


def test_length_counts_code_points(spark):
    day = dt.date(2026, 4, 1)
    at = dt.datetime(2026, 4, 2, 1)
    ok = "Ж" * 100
    long = "Ж" * 101
    files = [(1, "k", day, 200, at, [HEADER, _line(_base(place=ok)), _line(_base(id="x2", place=long))])]
    req, lines = _tables(spark, files)
    out = quality.length_violations(feed.parse_feed_lines(req, lines)).collect()
    assert [(r.id, r.column_name, r.length) for r in out] == [("x2", "place", 101)]


def test_decimal_text(spark):
    from seismart.functions.numbers import decimal_or_null

    cases = {"12.0": 12.0, "-0.27": -0.27, "+3": 3.0, "1e3": 1000.0, "2.5E-2": 0.025,
             ".5": None, "5.": None, "1,5": None, "inf": None, "0x10": None, " 1": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", decimal_or_null(F.col("v"))).collect()}
    assert got == cases


def test_quoted_fields_keep_line_separators_but_not_their_quotes(spark):
    line = 'a,"x\u2028y\u0085z\rw","q""q"'
    assert spark.createDataFrame([(line,)], "v string").select(split_line(F.col("v"))).first()[0] == ["a", "x\u2028y\u0085z\rw", 'q"q']


def test_zone_offsets_beyond_eighteen_hours_are_valid(spark):
    row = spark.createDataFrame([("2026-04-02T00:00:00+19:00",)], "v string").select(parse_iso_timestamp(F.col("v"))).first()
    assert str(row[0]) == "2026-04-01 05:00:00"


def test_a_final_line_end_is_no_part_of_a_time_or_number(spark):
    texts = ["2026-04-01T12:00:00Z", "2026-04-01T12:00:00Z\r", "2026-04-01T12:00:00Z\n", "5", "5\r", "5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parse_iso_timestamp(F.col("t")).isNotNull().alias("time"), is_decimal(F.col("t")).alias("number")).collect()
    assert [r.time for r in found] == [True] + [False] * 5
    assert [r.number for r in found] == [False] * 3 + [True, False, False]


def test_a_line_is_split_once_however_often_a_filter_names_its_fields(spark):
    requests = spark.sql("SELECT 1L fetch_id, 'a.csv' object_key, DATE'2026-04-01' feed_date, TIMESTAMP'2026-04-02 00:00:00' requested_at, 200 http_status")
    lines = spark.sql("SELECT 1L fetch_id, n line_no, IF(n = 0, 'time,id', concat('2026-04-0', n, 'T00:00:00Z,e', n)) line FROM VALUES (0), (1), (2) AS t(n)")
    batch = quality.day_batches(feed.parse_feed_lines(requests, lines)).select("feed_date", "id")
    assert [row.id for row in batch.collect()] == ["e1"]
    on_lines = [step for step in batch._jdf.queryExecution().optimizedPlan().toString().splitlines() if "regexp_extract_all" in step and "array_position" not in step]
    assert sum(step.count("regexp_extract_all") for step in on_lines) <= 2
