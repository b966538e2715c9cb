"""Aftershocks and events near places, against going through all pairs in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from seismart.operators import aftershocks
from seismart.operators.aftershocks import mainshocks
from seismart.operators.proximity import events_near_places

SCHEMA = "id string, time timestamp_ntz, latitude double, longitude double, mag double"
START = dt.datetime(2026, 3, 1)


def _km(a, b):
    (p1, l1), (p2, l2) = [tuple(math.radians(v) for v in p) for p in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _one_by_one(rows):
    """Events in order of rank; each joins the first mainshock whose window holds it."""
    found, mains = {}, []
    for id_, time, lat, lon, mag in sorted(rows, key=lambda r: (-r[4], r[1], r[0])):
        for m_id, m_time, m_lat, m_lon, m_mag in mains:
            days = 10 ** (0.032 * m_mag + 2.7389) if m_mag >= 6.5 else 10 ** (0.5409 * m_mag - 0.547)
            waited = (time - m_time).total_seconds() / 86400
            if 0 <= waited <= days and _km((m_lat, m_lon), (lat, lon)) <= 10 ** (0.1238 * m_mag + 0.983):
                found[id_] = m_id
                break
        else:
            found[id_] = id_
            mains.append((id_, time, lat, lon, mag))
    return found


def _swarms(seed, n):
    rng = random.Random(seed)
    centres = [(10.0, 20.0), (-60.0, 179.95), (89.9, 0.0)]
    rows = []
    for i in range(n):
        lat, lon = rng.choice(centres)
        lon = (lon + rng.gauss(0, 0.2) + 180) % 360 - 180
        time = START + dt.timedelta(days=rng.random() * 60)
        rows.append((f"e{i:04d}", time, min(90.0, lat + rng.gauss(0, 0.1)), lon, round(rng.expovariate(1.2) - 0.5, 1)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_aftershocks_match_going_through_events_by_rank(spark, seed):
    rows = _swarms(seed, 500)
    rows += [("big", START + dt.timedelta(days=9), 10.0, 20.0, 7.1), ("tie", START + dt.timedelta(days=9), 10.0, 20.0, 7.1)]
    found = {r[0]: r[1] for r in mainshocks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _one_by_one(rows)
    assert all(found[m] == m for m in found.values())


def test_aftershocks_of_a_strong_event_are_not_compared_with_each_other(spark, monkeypatch):
    among, compared = aftershocks._mainshocks_among, []

    def counted(events, *args):
        compared.append(events.count())
        return among(events, *args)

    monkeypatch.setattr(aftershocks, "_mainshocks_among", counted)
    rows = [(f"e{i:03d}", START + dt.timedelta(hours=i + 1), 10.0, 20.0, 1.0 + i % 3) for i in range(200)]
    events = spark.createDataFrame([("big", START, 10.0, 20.0, 7.1), ("far", START, -50.0, 90.0, 1.0), *rows], SCHEMA)
    found = {r[0]: r[1] for r in mainshocks(events).collect()}
    assert found == {"big": "big", "far": "far"} | {r[0]: "big" for r in rows}
    assert sum(compared) < 100


def test_events_without_a_window_are_their_own_mainshocks(spark):
    odd = [("nan", START, 0.0, 0.0, math.nan), ("inf", START, 0.0, 0.0, math.inf), ("none", START, 0.0, 0.0, None),
           ("off", START, 91.0, 0.0, 6.0), ("small", START, 0.0, 0.0, 1.0)]
    frame = spark.createDataFrame(odd, SCHEMA)
    assert {tuple(r) for r in mainshocks(frame).collect()} == {(r[0], r[0]) for r in odd}
    assert mainshocks(frame.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [5.0, 100.0, 15000.0])
def test_events_near_places_match_all_pairs(spark, radius):
    events = _swarms(3, 300) + [("nan", START, 10.0, 20.0, math.nan), ("off", START, 10.0, 999.0, 9.0)]
    places = [(1, 10.0, 20.0), (2, 10.0, 20.0), (3, -60.0, -179.9), (4, 90.0, 77.0), (5, 0.0, -100.0), (6, 95.0, 0.0)]
    expected = set()
    for place_id, lat, lon in places[:5]:
        near = [e for e in events if e[0] != "off" and _km((lat, lon), (e[2], e[3])) <= radius]
        ranked = sorted((-e[4], START - e[1], e[0], e[4]) for e in near if not math.isnan(e[4]))
        best = ranked[0][2:] if ranked else (None, None)
        expected.add((place_id, len(near), *best, max((e[1] for e in near), default=None)))
    found = events_near_places(
        spark.createDataFrame(events, SCHEMA), spark.createDataFrame(places, "place_id long, lat double, lon double"), radius
    )
    assert {tuple(r) for r in found.collect()} == expected


def test_summing_up_places_sorts_no_pairs(spark):
    events = spark.createDataFrame([("a", 1.0, 1.0, 5.0)], "id string, latitude double, longitude double, mag double").withColumn("time", F.lit("2026-04-01").cast("timestamp_ntz"))
    places = spark.createDataFrame([(1, 1.0, 1.0)], "place_id long, lat double, lon double")
    near = events_near_places(events, places)
    assert "SortAggregate" not in near._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:4] for r in near.collect()] == [(1, 1, "a", 5.0)]
