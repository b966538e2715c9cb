"""Language identification with few and with many languages."""

from __future__ import annotations

import random

import pytest

from seismart.llm import language_id


@pytest.mark.parametrize("count", range(2, 13))
def test_every_code_bit_tells_languages_apart(count):
    code = language_id.codewords(count)
    assert (abs(code.sum(axis=0, dtype=int)) < count).all()
    assert len({tuple(row) for row in code.tolist()}) == count


@pytest.mark.parametrize("count", [2, 7, 8, 9, 12])
def test_every_language_is_found(spark, count):
    """Made-up languages, each with syllables of its own."""
    rng = random.Random(count)
    syllables = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)] for _ in range(count)]
    rows = [
        (i, " ".join("".join(rng.choices(syllables[i % count], k=rng.randint(1, 3))) for _ in range(40)), f"l{i % count:02}") for i in range(20 * count)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 5 != 0"))
    found = language_id.identify(docs, model).collect()
    assert all(r.lang_pred == f"l{r.id % count:02}" and 0 <= r.score <= 1 for r in found)
