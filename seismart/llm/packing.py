"""Packing tokenised documents into sequences of fixed length.

The plan depends only on how many pieces there are of each length, a table of
at most ``max_tokens`` rows. Patterns of two or three lengths that fill a
sequence exactly are enumerated; non-negative least squares finds how often to
repeat each so that together they use up the histogram; the counts are rounded
down, and what is left over is packed best fit first, longest lengths first.
Every piece then looks up its place by its length and its rank among the
pieces of that length, so no task ever sees more than its own rows.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismart.llm.rows import id_and_text
from seismart.session import broadcast_if_at_most, materialize

MAX_TOKENS = 2048
#: Id put after each document.
END_ID = 0
#: For each longest length, so many ways to split the rest over two more pieces.
SPLITS = 12
ROUNDS = 200
BROADCAST_ROWS = 1_000_000
MEMO = 250_000

_ODD_SPACE = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of whole texts by a word-level tokenizer, with a memory of words seen before.

    Only for tokenizers that drop white space and never join across it, so a
    text's ids are those of its words in turn. Words of plain Latin letters and
    signs go straight to the tokenizer's model; all others, and words that
    might hold a special token, go through the whole tokenizer.
    """

    _PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    _PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # A byte-level vocabulary writes each byte as one visible character.
        self.visible = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            if len(self.pieces) >= MEMO:
                self.pieces.clear()
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.visible)
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if self._PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._piece, self._PIECE.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null."""
        text = text or ""
        words = text.split(" ") if _ODD_SPACE.search(text) else text.split()
        known, out = self.words, []
        for word in words:
            if (ids := known.get(word)) is None:
                if len(known) >= MEMO:
                    known.clear()
                ids = known[word] = self._word(word)
            out.append(ids)
        return b"".join(out)


def pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Rows (part, nth, id, piece, start, length, ids_crc32), one for each piece of each document.

    A document is its ids and the end id; only longer ones are cut. ``nth``
    counts the pieces of a length within the task ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        end = array("I", [END_ID]).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, rows = whole.slice(at, 1000), []
                for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                    ids = encoder.encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[start : start + 4 * max_tokens]
                        length = len(own) // 4
                        rows.append((part, int(seen[length]), key, piece, start // 4, length, zlib.crc32(own)))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType
    names = ["part", "nth", "id", "piece", "start", "length", "ids_crc32"]
    id_type = pa.string() if kind.simpleString() == "string" else pa.int32() if kind.simpleString() == "int" else pa.int64()
    types = [pa.int32(), pa.int64(), id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return source.mapInArrow(
        run, f"part int, nth bigint, id {kind.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths that add up to the capacity, 0 for none; only lengths that occur."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    found = {(capacity - a, a, 0) for a in range(1, capacity // 2 + 1)}
    for longest in range(-(-capacity // 3), capacity - 1):
        rest = capacity - longest
        low, high = max(1, rest - longest), rest // 2
        found |= {(longest, rest - a, a) for a in np.linspace(low, high, SPLITS).astype(int).tolist() if low <= a <= high}
    rows = np.array(sorted(found), np.int64).reshape(-1, 3)
    return rows[(there[rows] | (rows == 0)).all(axis=1)]


def repeat_counts(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to come nearest to ``counts``.

    Multiplicative updates keep every value at 0 or more and lower the squared
    error in each round.
    """
    target = counts.astype(float)
    target[0] = 0
    x = np.full(len(patterns), target.sum() / max(len(patterns), 1) / 3)
    wanted = target[patterns].sum(axis=1)
    for _ in range(ROUNDS):
        fitted = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        fitted[0] = 0
        x *= wanted / np.maximum(fitted[patterns].sum(axis=1), 1e-9)
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences for ``counts[length]`` pieces: (runs of (length, how many), number of such sequences)."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    planned = []
    patterns = exact_patterns(np.nonzero(left)[0], capacity)
    fitted = np.floor(repeat_counts(patterns, left)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for i in np.argsort(-fitted, kind="stable"):
        if not fitted[i]:
            break
        runs = [(int(n), int((patterns[i] == n).sum())) for n in np.unique(patterns[i]) if n]
        times = min([int(fitted[i]), *(int(left[n]) // k for n, k in runs)])
        if times:
            planned.append((runs, times))
            for n, k in runs:
                left[n] -= times * k
    return planned + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Pack the rest, longest pieces first, each where the least room stays; equal sequences are handled as one."""
    capacity = len(left) - 1
    gaps: list[int] = []
    open_at: dict[int, list] = {}

    def put(room: int, runs: list, times: int) -> None:
        if times:
            if room not in open_at:
                insort(gaps, room)
                open_at[room] = []
            open_at[room].append((runs, times))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                room, runs, times = capacity, [], -(-count // (capacity // length))
            else:
                room = gaps[at]
                runs, times = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], gaps[at]
            each = room // length
            full = min(times, count // each)
            put(room - each * length, [*runs, (length, each)], full)
            count -= full * each
            if full < times:
                if count:
                    put(room - count * length, [*runs, (length, count)], 1)
                    full, count = full + 1, 0
                put(room, runs, times - full) if runs else None
    return [group for groups in open_at.values() for group in groups]


def _places(planned: list[tuple[list[tuple[int, int]], int]], capacity: int) -> np.ndarray:
    """For each run: its length, the first rank it takes, pieces a sequence, first sequence, offset; sorted."""
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for runs, times in planned:
        offset = 0
        for length, each in runs:
            rows.append((length, int(used[length]), each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row (id, piece, start, length, ids_crc32, sequence_id, offset) for each piece of each document.

    Null and empty texts are documents of the end id alone. Repeated rows and
    ids are packed as often as they occur. The pieces of a sequence fill it
    from offset 0 without gaps. An empty table gives an empty result.
    """
    found = materialize(pieces(docs, tokenizer_json, id_col, text_col, max_tokens))
    sizes = materialize(found.groupBy("part", "length").agg((F.max("nth") + 1).alias("n")))
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = _places(plan_sequences(counts), max_tokens)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = found.join(broadcast_if_at_most(before, sizes.count(), BROADCAST_ROWS), ["part", "length"])
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            nth = rank - first
            new = {"sequence_id": pa.array(sequence + nth // each), "offset": pa.array(offset + nth % each * length)}
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names if n != "rank"} | new)

    id_type = ranked.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(
        place, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
