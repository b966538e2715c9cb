"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences spell the same bytes, so their byte offsets relate them.
Within a batch, ``merge_asof`` keyed by document finds for each token start the
other side's token that covers it; both directions together give every
overlapping pair. Where an overlapping pair ends at the same byte, a group
ends, and the tokens of a group translate into each other as a whole. How many
documents link two ids is then counted over the whole corpus, which tells an
id's usual counterparts from accidental ones.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.llm.bpe import PATTERN, visible_bytes
from seismart.llm.rows import id_and_text, map_texts
from seismart.session import broadcast_if_at_most, materialize

#: Characters aligned at a time; a longer text is aligned by itself.
BATCH_CHARS = 1 << 20
#: Links written out at a time, and from how many links on a group is counted by its distinct ids.
BLOCK_LINKS, LARGE_GROUP = 1 << 21, 1 << 12
#: Up to so many linked id pairs, about 60 MB, are sent to every executor.
BROADCAST_PAIRS = 1_000_000

SUMMARY = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def byte_level_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file of the tokenizers library, without its special tokens.

    The ids must follow the order of the merges, so that they can serve as ranks.
    """
    config = json.loads(tokenizer_json)
    byte_of, special = visible_bytes(), {t["content"] for t in config["added_tokens"]}
    vocabulary = config["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in config["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each piece stands for; none for control pieces."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        else:
            found.append(b"" if model.is_control(i) else piece.replace("▁", " ").encode())
    return found


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token the number of the other side's token that covers its first byte."""
    return pd.merge_asof(tokens[["start", "doc"]], others[["start", "doc", "number"]], on="start", by="doc")["number"].to_numpy()


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a sentencepiece model (B), text by text."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        vocabulary = byte_level_vocabulary(tokenizer_json)
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._bytes_b = piece_bytes(self._b)
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            lengths[i] = len(token)
        self._lengths = lengths, np.array([len(b) for b in self._bytes_b], np.int64)
        #: For each side an id's text within a group and at its end.
        self._written = [[np.array([f"{i}{sign}" for i in range(len(n))], object) for sign in (",", last)] for n, last in zip(self._lengths, "|;")]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both sides, or None if there is nothing to align.

        Side A encodes a space and the text; side B adds the space itself. A
        byte-level vocabulary always spells its text, but normalisation can
        make side B spell another, and such a text has no tokens.
        """
        if not text:
            return None
        ids = self._b.encode(text, num_threads=1)
        if b"".join(map(self._bytes_b.__getitem__, ids)) != b" " + text.encode():
            return None
        return self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(ids, np.int64)

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """For each text its summary, the id pairs it links (a * 2**32 + b, ascending) and how often it links each."""
        if not encoded:
            return
        sizes = np.array([[len(a), len(b)] for a, b in encoded])
        ids = [np.concatenate([e[side] for e in encoded]) for side in (0, 1)]
        frames = []
        for side in (0, 1):
            length = self._lengths[side][ids[side]]
            end = np.cumsum(length)  # both sides spell the same bytes, so offsets over the batch agree
            doc = np.repeat(np.arange(len(encoded)), sizes[:, side])
            frames.append(pd.DataFrame({"start": end - length, "end": end, "doc": doc, "number": np.arange(len(end))}))
        a, b = frames
        over_a = np.concatenate([a["number"], _covering(b, a)])
        over_b = np.concatenate([_covering(a, b), b["number"]])
        both_end = a["end"].to_numpy()[over_a] == b["end"].to_numpy()[over_b]
        last = [np.zeros(len(f), bool) for f in frames]
        last[0][over_a[both_end]] = last[1][over_b[both_end]] = True

        #: Each token's group, and where each group's tokens begin.
        group = [np.cumsum(x) - x for x in last]
        first = [np.concatenate(([0], np.flatnonzero(x) + 1)) for x in last]
        count = [np.diff(f) for f in first]
        written = np.empty(sum(map(len, ids)), object)
        for side, other in ((0, first[1][:-1]), (1, first[0][1:])):
            within, at_end = self._written[side]
            place = np.arange(len(ids[side])) + other[group[side]]
            written[place] = within[ids[side]]
            written[place[last[side]]] = at_end[ids[side][last[side]]]

        groups_until = np.searchsorted(first[0], np.concatenate(([0], np.cumsum(sizes[:, 0]))))
        links = count[0] * count[1]
        written_until = np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))
        for n in range(len(encoded)):
            lo, hi = groups_until[n], groups_until[n + 1]
            text = "".join(written[written_until[n] : written_until[n + 1]].tolist())
            summary = {
                "n_a": sizes[n, 0], "n_b": sizes[n, 1], "n_groups": hi - lo, "n_links": links[lo:hi].sum(),
                "groups_sha256": hashlib.sha256(text[:-1].encode()).hexdigest(),
            }
            yield summary, *_linked_pairs(ids, first, links, lo, hi)


def _linked_pairs(ids: list, first: list, links: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs linked in groups ``lo`` to ``hi`` and how often; a block of links at a time."""
    found: list[np.ndarray] = []
    times: list[np.ndarray] = []
    until = np.cumsum(links[lo:hi])
    while lo < hi:
        if links[lo] > LARGE_GROUP:
            (own, n), (other, m) = (np.unique(ids[s][first[s][lo] : first[s][lo + 1]], return_counts=True) for s in (0, 1))
            for i, k in zip(own, n):
                found.append((i << 32) + other)
                times.append(k * m)
            lo += 1
            until = until[1:]
            continue
        ahead = until - until[0] + links[lo]
        stop = int(np.searchsorted(ahead, BLOCK_LINKS, "right")) or 1
        large = np.flatnonzero(links[lo : lo + stop] > LARGE_GROUP)
        stop = int(large[0]) if len(large) else stop
        n_a, n_b = (np.diff(f[lo : lo + stop + 1]) for f in first)
        others = np.repeat(n_b, n_a)
        begin = np.repeat(first[1][lo : lo + stop], n_a)
        a = np.repeat(ids[0][first[0][lo] : first[0][lo + stop]], others)
        b = np.repeat(begin - np.cumsum(others) + others, others) + np.arange(len(a))
        pairs, n = np.unique((a << 32) + ids[1][b], return_counts=True)
        found.append(pairs)
        times.append(n)
        lo += stop
        until = until[stop:]
    if len(found) == 1:
        return found[0], times[0]
    pairs, at = np.unique(np.concatenate(found), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, at, np.concatenate(times))
    return pairs, total


def _align_texts(rows: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """``rows`` with the columns of ``SUMMARY`` and ``links``, an array of (pair, times), in place of ``text``."""
    nothing = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""}

    def per_task():
        aligner = Aligner(tokenizer_json, piece_model)

        def compute(texts: list) -> dict[str, pa.Array]:
            summaries = [nothing] * len(texts)
            pairs, times = [np.zeros(0, np.int64)] * len(texts), [np.zeros(0, np.int64)] * len(texts)
            waiting: list[tuple[int, tuple[np.ndarray, np.ndarray]]] = []
            chars = 0
            for n, text in enumerate(texts):
                if encoded := aligner.encode(text):
                    waiting.append((n, encoded))
                    chars += len(text)
                if waiting and (chars >= BATCH_CHARS or n == len(texts) - 1):
                    for (at, _), found in zip(waiting, aligner.align([e for _, e in waiting])):
                        summaries[at], pairs[at], times[at] = found
                    waiting, chars = [], 0
            values = pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(times)], ["pair", "times"])
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))), pa.int32())
            columns = {name: pa.array([s[name] for s in summaries], pa.string() if name == "groups_sha256" else pa.int64()) for name in nothing}
            return columns | {"links": pa.ListArray.from_arrays(offsets, values)}

        return compute

    return map_texts(rows, f"{SUMMARY}, links array<struct<pair:bigint,times:bigint>>", per_task)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best): how many documents link two ids, and whether no other pair of the same A id has more."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    # An A id has at most as many partners as side B has ids.
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == highest).alias("best"))


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``tokenizer_json`` is a byte-level BPE file of the tokenizers library (side
    A, which encodes a space and the text), ``piece_model`` a sentencepiece model
    (side B). Special tokens' strings in a text are plain text. All tokens of
    A and B within a group are linked. ``n_best`` counts the links whose id pair
    is linked in as many documents as any pair of its A id, ``count_sum`` adds up
    those numbers of documents over all links, and ``groups_sha256`` is the
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that side B does not spell unchanged, have
    zeros and an empty digest. Rows with repeated or null ids each count as a
    document of their own.
    """
    aligned = _align_texts(id_and_text(docs, id_col, text_col), tokenizer_json, piece_model)
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pair_counts(aligned))
    counts = broadcast_if_at_most(counts, counts.count(), BROADCAST_PAIRS)
    links = aligned.select("row", F.inline("links")).join(counts, "pair")
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    none = F.lit(0).cast("bigint")
    return aligned.drop("links").join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
