"""Nearest place equals brute force; keys equal a per-day row number, even with one huge day."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seismart.operators import geo, star

PLACE_SCHEMA = "place_id long, lat double, lon double, admin1 string, cc string"


def _brute(points, places):
    out = {}
    for pid, lat, lon in points:
        best = None
        for qid, plat, plon, *_ in places:
            d2 = (lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)
            if best is None or (d2, qid) < best:
                best = (d2, qid)
        out[pid] = best[1]
    return out


def test_hand_checked_gazetteer(spark):
    # Made-up places and events; expected places checked by hand.
    places = [
        (1, 61.0, -150.0, "Alaska", "US"), (2, 35.0, -118.0, "California", "US"),
        (3, -22.5, 17.0, "Khomas", "NA"), (4, -17.0, -179.9, "Eastern", "FJ"),
        (5, -17.0, 170.0, "Shefa", "VU"), (6, 9.0, -79.0, "Central", "XA"),
        (7, -25.0, -57.0, "Central", "XB"), (8, 1.3, 103.8, "", "SG"),
    ]
    events = [
        ("q1", 61.2, -149.9, 1), ("q2", 35.1, -117.6, 2), ("q3", -22.0, 17.5, 3),
        ("q4", -17.0, 179.9, 5), ("q5", 9.1, -79.1, 6), ("q6", -25.1, -57.1, 7),
        ("q7", 1.0, 104.0, 8), ("q8", 61.0, -150.0, 1),
    ]
    pts = spark.createDataFrame([e[:3] for e in events], "id string, latitude double, longitude double")
    got = {r.id: r.place_id for r in geo.nearest_place(pts, spark.createDataFrame(places, PLACE_SCHEMA)).collect()}
    assert got == {e[0]: e[3] for e in events}


def test_unusable_points_and_places(spark):
    places = spark.createDataFrame(
        [(1, 0.0, 0.0, "A", "AA"), (2, float("nan"), 1.0, "B", "BB"), (3, 95.0, 0.0, "C", "CC"),
         (4, None, 1.0, "D", "DD")],
        PLACE_SCHEMA,
    )
    problems = {r.place_id: r.problem for r in geo.gazetteer_problems(places).collect()}
    assert problems == {2: "nan", 3: "range", 4: "null"}
    pts = spark.createDataFrame(
        [("a", 1.0, 1.0), ("b", None, 1.0), ("c", float("nan"), 0.0), ("d", 10.0, 200.0)],
        "id string, latitude double, longitude double",
    )
    got = {r.id: (r.place_id, r.dist2) for r in geo.nearest_place(pts, places).collect()}
    assert got == {"a": (1, 2.0), "b": (None, None), "c": (None, None), "d": (None, None)}


def test_empty_gazetteer_is_an_error(spark):
    places = spark.createDataFrame([], PLACE_SCHEMA)
    pts = spark.createDataFrame([("a", 1.0, 1.0)], "id string, latitude double, longitude double")
    try:
        geo.nearest_place(pts, places).collect()
    except ValueError:
        return
    raise AssertionError("an empty gazetteer must fail")


coords = st.tuples(
    st.floats(-90, 90, allow_nan=False).map(lambda x: round(x, 1)),
    st.floats(-180, 180, allow_nan=False).map(lambda x: round(x, 1)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    places=st.lists(coords, min_size=1, max_size=40),
    points=st.lists(coords, min_size=1, max_size=40),
    cluster=st.booleans(),
)
def test_nearest_place_equals_brute_force(spark, places, points, cluster):
    if cluster:
        # Many places piled near one spot, with repeated coordinates, like a dense town list.
        places = places + [(10.0 + i % 3 * 0.1, 20.0) for i in range(30)]
        points = points + [(10.05, 20.0), (90.0, 180.0), (-90.0, -180.0)]
    place_rows = [(i + 1, lat, lon, "r", "c") for i, (lat, lon) in enumerate(places)]
    point_rows = [(f"p{i}", lat, lon) for i, (lat, lon) in enumerate(points)]
    got = geo.nearest_place(
        spark.createDataFrame(point_rows, "id string, latitude double, longitude double"),
        spark.createDataFrame(place_rows, PLACE_SCHEMA),
    )
    assert {r.id: r.place_id for r in got.collect()} == _brute(point_rows, place_rows)


def test_keys_follow_time_then_id_within_each_day_even_when_one_day_is_huge(spark):
    rng = np.random.default_rng(7)
    rows = []
    base = dt.datetime(2026, 4, 11)
    # A made-up swarm: most events fall on one day, several share a timestamp.
    for i in range(3000):
        day_offset = 0 if i % 10 else int(rng.integers(1, 5))
        t = base + dt.timedelta(days=day_offset, seconds=int(rng.integers(0, 50)))
        rows.append((f"e{i:05d}", t))
    df = spark.createDataFrame(rows, "id string, time timestamp_ntz")
    keys = {r.id: r.k for r in star.surrogate_keys(df).collect()}
    expected = {}
    by_day = {}
    for rid, t in rows:
        by_day.setdefault(t.date(), []).append((t, rid))
    for day, items in by_day.items():
        for n, (_, rid) in enumerate(sorted(items), start=1):
            expected[rid] = (day - dt.date(1970, 1, 1)).days * 1_000_000_000 + n
    assert keys == expected


def test_dim_time_parts(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2025, 7, 19, 23, 59, 59, 999000))], "id string, time timestamp_ntz"
    )
    r = star.dim_time(star.keyed_events(df)).collect()[0]
    assert (r.year, r.month, r.hour, r.minute, r.second, r.microsecond, r.day_of_week) == (
        2025, 7, 23, 59, 59, 999000, "Saturday"
    )
    assert r.id == (dt.date(2025, 7, 19) - dt.date(1970, 1, 1)).days * 1_000_000_000 + 1
    assert r.event_date == dt.date(2025, 7, 19)


def test_most_events_in_one_cell_without_broadcast(spark, monkeypatch):
    """A dense swarm beside a dense cluster of places, joined by shuffle, equals brute force."""
    rng = np.random.default_rng(1)
    places = [(i, float(a), float(b), "A", "AA") for i, (a, b) in enumerate(rng.normal((10, 20), 0.05, (200, 2)))]
    places += [(1000 + i, float(a), float(b), "B", "BB") for i, (a, b) in enumerate(rng.uniform((-80, -170), (80, 170), (50, 2)))]
    events = [(f"e{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.normal((10, 20), 0.01, (400, 2)))]
    events += [(f"far{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.uniform((-80, -170), (80, 170), (20, 2)))]
    monkeypatch.setattr(geo, "MAX_BROADCAST_PLACE_CELLS", 0)
    points = spark.createDataFrame(events, "id string, latitude double, longitude double")
    found = {r.id: r.place_id for r in geo.nearest_place(points, spark.createDataFrame(places, PLACE_SCHEMA)).collect()}
    assert found == _brute(events, places)


def test_events_far_from_a_dense_cluster_take_no_more_steps(spark, monkeypatch):
    """However far the nearest of many tiles is, it is found in the same few steps."""
    rng = np.random.default_rng(5)
    places = [(n, float(lat), float(lon), "A", "AA") for n, (lat, lon) in enumerate(rng.normal((10, 20), 0.5, (600, 2)))] + [(9_000, -80.0, -170.0, "B", "BB")]
    events = [(f"e{n}", float(lat), float(lon)) for n, (lat, lon) in enumerate(rng.uniform((-90, -180), (90, 180), (80, 2)))]
    steps, store = [], geo.materialize
    monkeypatch.setattr(geo, "materialize", lambda df: steps.append(1) or store(df))
    monkeypatch.setattr(geo, "TILE_PLACES", 20, raising=False)
    monkeypatch.setattr(geo, "TILE_EVENTS", 7, raising=False)
    found = geo.nearest_place(
        spark.createDataFrame(events, "id string, latitude double, longitude double"), spark.createDataFrame(places, PLACE_SCHEMA)
    )
    assert {r.id: r.place_id for r in found.collect()} == _brute(events, places)
    assert len(steps) <= 5


def test_points_meet_only_tiles_near_them():
    """With many tiles, a point is compared with those that a square around it touches and no others."""
    rng = np.random.default_rng(2)
    tiles = geo.Tiles(np.linspace(-80, 80, 39), [np.sort(rng.uniform(-180, 180, 49)) for _ in range(40)])
    lat, lon = rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)
    point, tile = tiles.within(lat, lon, np.full(300, 1.0))
    touched = (
        (tiles.south <= lat[:, None] + 1) & (tiles.north > lat[:, None] - 1) & (tiles.west <= lon[:, None] + 1) & (tiles.east > lon[:, None] - 1)
    )
    assert sorted(zip(point, tile)) == sorted(zip(*np.nonzero(touched)))
    assert len(point) < 300 * 8
    assert touched[np.arange(300), tiles.of(lat, lon)].all()


def test_keys_are_stored_only_with_columns_that_are_used(spark):
    staged = spark.sql("SELECT 'a' id, TIMESTAMP_NTZ'2026-04-01 10:00:00' time, 'us' net, 'x' place, 1.0D mag")
    assert star.keyed_events(staged).columns == ["event_date", "id", "time", "place", "mag", "k"]
    assert star.keyed_events(staged, ()).columns == ["event_date", "id", "time", "k"]


def test_points_are_not_computed_twice_to_deal_them_to_tiles(spark):
    """Dealing by range would run everything before it a second time, to find the ranges."""
    points = spark.range(9).selectExpr("id", "id % 3 AS _tile", "1.0D AS _lat", "2.0D AS _lon")
    packed = geo._packed(points)
    assert "rangepartitioning" not in packed._jdf.queryExecution().executedPlan().toString()
    assert sorted(x for row in packed.collect() for x in row.id) == list(range(9))
