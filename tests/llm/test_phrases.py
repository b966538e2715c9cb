"""Phrase collocations against a version that counts every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismart.llm import phrases


def by_counting(docs, least, longest, most, percent=100):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    found = []
    for (lang, words), a in candidates.items():
        size = len(words)
        cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, size)]
        score, k = min(cuts)
        around = [
            n for (other, longer), n in candidates.items()
            if other == lang and len(longer) > size and any(longer[i : i + size] == words for i in range(len(longer) - size + 1))
        ]
        if not any(100 * n >= percent * a for n in around):
            found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], total[lang]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return rows


def mined(spark, docs, least, most, **options):
    rows = spark.createDataFrame([(lang, text, 7) for lang, text in docs], "lang string, text string, n int").repartition(3)
    found = phrases.collocations(rows, least, 5, most, **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return [tuple(r) for r in found.orderBy("lang", "rank").collect()]


def made_up_docs(seed):
    """Invented texts in which some phrases repeat."""
    pick = random.Random(seed)
    words = ["the", "The", "of", "sea", "Éclair", "日本", "ice", "x y"]
    known = ["new york city hall park", "sea ice", "of the of the", "a.b", "ice\tcream"]
    docs = []
    for _ in range(60):
        text = "".join(pick.choice([*words, *known]) + pick.choice([" ", "  ", " ", ". ", "\n", ",", "\t"]) for _ in range(pick.randrange(60)))
        docs.append((pick.choice(["en", "en", "en", "fr", None]), text))
    return [*docs, ("en", None), ("en", ""), ("de", "one two"), (None, "?!"), ("en", "sea ice " * 300)]


@pytest.mark.parametrize(("seed", "shards", "slot_bits"), [(1, 4, 24), (2, 1, 16), (3, 3, 4)])
def test_equals_counting_everything(spark, seed, shards, slot_bits):
    docs = made_up_docs(seed)
    assert mined(spark, docs, 8, 25, shards=shards, slot_bits=slot_bits) == by_counting(docs, 8, 5, 25)


def test_longer_phrases_can_absorb_more_often_ones(spark):
    docs = made_up_docs(4)
    assert mined(spark, docs, 5, 1000, absorbed_percent=60) == by_counting(docs, 5, 5, 1000, 60)


def test_no_rows_and_equal_hashes(spark, monkeypatch):
    none = spark.createDataFrame([("en", "a b")], "lang string, text string").where(F.lit(False))
    assert phrases.collocations(none).count() == 0
    words = phrases.np.array([[1, 2], [3, 4], [1, 2]])
    first, n = phrases._grouped(words, phrases.np.zeros(3, "u8"))
    assert sorted(zip(first.tolist(), n.tolist())) == [(0, 2), (1, 1)]


def test_counts_of_several_chunks_are_added_up():
    """A phrase that comes up in every chunk leaves the task as one row, not one for each chunk."""
    def chunk(*texts):
        rows = [{"lang": "en", "words": len(p.split()), "phrase": p, "n": 2} for p in texts]
        return pa.RecordBatch.from_pylist(rows, phrases._COUNTED)

    chunks = [chunk("in the", "of") for _ in range(50)] + [chunk(*(f"w{n}" for n in range(9)))]
    for most in (1000, 8):
        rows = [row for batch in phrases.added_up(iter(chunks), most) for row in batch.to_pylist()]
        assert sum(row["n"] for row in rows if row["phrase"] == "in the") == 100
        assert len(rows) == 11


def test_a_phrase_is_handed_on_by_few_tasks(spark, monkeypatch):
    """However many small files hold the chunks, a frequent phrase leaves each core once, not each file."""
    docs = spark.range(40).select(F.lit("en").alias("lang"), F.lit("sea ice " * 5).alias("text")).repartition(40)
    scans, store = [], phrases.materialize

    def watched(df):
        scans.append(store(df))
        return scans[-1]

    monkeypatch.setattr(phrases, "materialize", watched)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = phrases.frequent_phrases(phrases.in_shards(docs, shards=1), 100, shards=1).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(row.phrase, row.n) for row in found} >= {("sea", 200), ("ice", 200), ("sea ice", 200)}
    handed_on = [scan.where("phrase = 'sea ice'").count() for scan in scans if "phrase" in scan.columns]
    assert 1 <= sum(handed_on) <= spark.sparkContext.defaultParallelism
