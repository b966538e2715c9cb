"""The feed data source fetches each day once, and its output parses like landed files."""

from __future__ import annotations

import datetime as dt
import os

from seismart.schemas import FEED_COLUMNS
from seismart.sources import feed
from seismart.sources.feed_fetch import fetch_feed, split_fetches


def test_fetch_from_files_and_parse(spark, scratch_dir):
    # Made-up feed files, one per day, served through file:// URLs.
    header = ",".join(FEED_COLUMNS)
    for day, n in (("2026-04-01", 2), ("2026-04-02", 1)):
        rows = []
        for i in range(n):
            values = {c: "" for c in FEED_COLUMNS}
            values.update(time=f"{day}T0{i}:00:00.000Z", latitude="1", longitude="2", depth="3",
                          mag="1.5", magType="ml", net="ab", id=f"ab{day[-2:]}{i:06d}",
                          updated=f"{day}T05:00:00Z", place='"1 km N of A, B"', type="earthquake",
                          status="reviewed", locationSource="ab", magSource="ab")
            rows.append(",".join(values[c] for c in FEED_COLUMNS))
        with open(os.path.join(scratch_dir, f"{day}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *rows]) + "\n")
    url = "file://" + scratch_dir + "/{start}.csv"
    fetched = fetch_feed(spark, url, "2026-04-01", "2026-04-03", max_parallel=2)
    requests, lines = split_fetches(fetched)
    status = {r.feed_date: r.http_status for r in requests.collect()}
    assert status == {dt.date(2026, 4, 1): 200, dt.date(2026, 4, 2): 200, dt.date(2026, 4, 3): 0}
    parsed = feed.parse_feed_lines(requests.where("http_status = 200"), lines).collect()
    assert sorted(r.id for r in parsed) == ["ab01000000", "ab01000001", "ab02000000"]
    assert {r.place for r in parsed} == {"1 km N of A, B"}
