"""Writing pages as WARC records and joining them to captures again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from seismart.llm import warc

PAGES = [
    (1, "http://a.example/x?y#z", "<p>one</p>"), (2, "http://b.example", "<p>one</p>"), (3, None, ""), (4, "no address", None),
    (5, "http://c.example/a b\r\nX: y", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 3), (6, "http://d.example/ü", "ü" * 3_000_000), (7, "http://a.example/", "<p>one</p>"),
]


def expected(pages, least_bytes=0):
    content = [(i, (text or "").encode()) for i, _, text in pages]
    rows = []
    for i, body in content:
        kept = max((j for j, other in content if other == body and j is not None), default=None)
        revisit = len(body) >= least_bytes and i != kept
        rows.append((str(i), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response", str(kept) if revisit else None))
    return sorted(rows)


def frame(spark, pages):
    return spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string").repartition(3)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch_dir, least_bytes):
    warc.write_archives(frame(spark, PAGES), f"{scratch_dir}/a", least_bytes=least_bytes)
    assert sorted(tuple(r) for r in warc.page_captures(spark, f"{scratch_dir}/a").collect()) == expected(PAGES, least_bytes)
    found = warc.captures(warc.read_archives(spark, f"{scratch_dir}/a")).where("record_type = 'response'").collect()
    texts = {int(r.metadata[0]["page-id"]): r.payload.decode() for r in found}
    assert texts == {i: text or "" for i, _, text in PAGES if i in texts} and {5, 6, 7} <= set(texts)
    assert all(len(r.requests) == len(r.metadata) == 1 for r in found)


def test_files_hold_whole_records_and_nothing_is_left_over(spark, scratch_dir):
    warc.write_archives(frame(spark, PAGES), scratch_dir)
    assert all(name.endswith(".warc.gz") for name in os.listdir(scratch_dir) if not name.startswith("."))
    for name in os.listdir(scratch_dir):
        if name.endswith(".gz"):
            with gzip.open(f"{scratch_dir}/{name}") as file:
                content = file.read()
            records = list(warc.read_records(io.BufferedReader(io.BytesIO(content)), True))
            assert len(records) > 1 and records[0]["record_type"] == "warcinfo"
            with pytest.raises(ValueError):
                list(warc.read_records(io.BufferedReader(io.BytesIO(content[:-200])), True))


def test_repeated_and_null_ids_and_no_rows(spark, scratch_dir):
    pages = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (None, "u", "other"), (None, "v", "other")]
    warc.write_archives(frame(spark, pages), f"{scratch_dir}/a")
    rows = warc.page_captures(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.id or "", r.record_type, r.refers_to or "") for r in rows) == [
        ("", "response", ""), ("", "revisit", ""), ("", "revisit", "1"), ("1", "response", ""), ("1", "revisit", "1")
    ]
    warc.write_archives(frame(spark, PAGES).where(F.lit(False)), f"{scratch_dir}/b")
    assert warc.page_captures(spark, f"{scratch_dir}/b").count() == 0


def test_companions_are_found_in_either_direction_and_over_each_other(spark):
    rows = [
        ("r1", "response", ["q1"], None), ("q1", "request", [], None), ("m1", "metadata", ["q1"], {"a": "1"}), ("m2", "metadata", ["m1"], {"a": "2"}),
        ("r2", "revisit", [], None), ("q2", "request", ["r2"], None), ("q3", "request", ["gone"], None), ("r3", "response", [], None), ("i", "warcinfo", [], None),
    ]
    records = spark.createDataFrame(
        [(*r, f"GET {r[0]}", "x") for r in rows],
        "record_id string, record_type string, concurrent_to array<string>, fields map<string,string>, http_header string, capture string",
    )
    found = {r.record_id: (r.requests, sorted(m["a"] for m in r.metadata)) for r in warc.captures(records).collect()}
    assert found == {"r1": (["GET q1"], ["1", "2"]), "r2": (["GET q2"], []), "r3": ([], [])}
