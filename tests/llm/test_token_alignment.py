"""Token alignment against a version that compares every pair of tokens, with the libraries' own encoders."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismart.llm import token_alignment
from seismart.llm.bpe import visible_bytes

TEXTS = [
    "The earthquake struck at noon.", "The earthquake, again: the earthquake!", "naïve café — 東京で地震 🌋🌋 end", "", None, " ", "a",
    "two  spaces\tand\ttabs\n\nand lines", "<|endoftext|> and <s> are plain text</s>", "𐍈𐍈𐍈 unknown ́ signs ﬁ",
    "The earthquake struck at noon.", "x" * 500, "über die Straße 1234567890 £€",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def by_all_pairs(texts, files):
    """For each text its groups, and its links as a list of id pairs."""
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte_of = visible_bytes()
    found = []
    for text in texts:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            spelled_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
            pieces = [b.id_to_piece(i) for i in ids_b]
            spelled_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
            if b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
                ends_a = [len(b"".join(spelled_a[: n + 1])) for n in range(len(ids_a))]
                ends_b = [len(b"".join(spelled_b[: n + 1])) for n in range(len(ids_b))]
                before = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    groups.append(([i for i, e in zip(ids_a, ends_a) if before < e <= end], [i for i, e in zip(ids_b, ends_b) if before < e <= end]))
                    before = end
        found.append((groups, [(x, y) for own, other in groups for x in own for y in other]))
    return found


def expected(texts, files):
    found = by_all_pairs(texts, files)
    docs = Counter(pair for _, links in found for pair in set(links))
    highest = Counter()
    for (x, _), n in docs.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups, links in found:
        written = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups)
        rows.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(docs[p] == highest[p[0]] for p in links), sum(docs[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def aligned(spark, texts, files):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, pair string")
    found = token_alignment.align(docs.repartition(3), *files).orderBy("id").select(*COLUMNS)
    return [tuple(r) for r in found.collect()]


def test_equals_comparison_of_all_pairs(spark, files):
    assert aligned(spark, TEXTS, files) == expected(TEXTS, files)


def test_small_blocks_and_large_groups_change_nothing(spark, files, monkeypatch):
    aligner = token_alignment.Aligner(*files)
    encoded = [e for t in TEXTS if (e := aligner.encode(t))]
    whole = [(s, p.tolist(), n.tolist()) for s, p, n in aligner.align(encoded)]
    for block, large in ((1, 1 << 12), (7, 3), (1 << 21, 0)):
        monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
        monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
        assert [(s, p.tolist(), n.tolist()) for s, p, n in aligner.align(encoded)] == whole


def test_null_and_repeated_ids_and_no_rows(spark, files):
    docs = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, "one text"), (None, None)], "doc_id long, text string")
    found = token_alignment.align(docs, *files)
    assert sorted(tuple(r) for r in found.select(*COLUMNS).collect()) == sorted(expected(["one text"] * 3 + [None], files))
    assert token_alignment.align(docs.where(F.lit(False)), *files).count() == 0
