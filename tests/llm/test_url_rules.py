"""Mining URL rules where many tokens always occur together."""

from __future__ import annotations

from seismart.llm import url_filter


def test_a_long_shared_title_makes_one_rule(spark):
    title = [f"path:word{n:02d}" for n in range(30)]
    bad = [(["host:com", f"path:own{n}", *title], True) for n in range(10)]
    clean = [(["host:com", f"path:other{n}"], False) for n in range(40)]
    mined = url_filter.mine_rules(spark.createDataFrame(bad + clean, "tokens array<string>, bad boolean"), 0.2)
    assert [(sorted(r.tokens), r.confidence, r.anchor) for r in mined.collect()] == [(title, 1.0, title[0])]
