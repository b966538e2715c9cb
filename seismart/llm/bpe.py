"""Byte-pair encoding without merge loops, and decoding by an offset table.

The ids of a piece of text are found left to right. At each position an
automaton over the vocabulary gives the longest token that starts there; it is
accepted if it is compatible with the token before it, that is, if the merge
rules would really leave the two side by side. If not, the next shorter token
is tried, and if none is left, the token before is taken back. Positions that
proved a dead end are not tried twice, so the work grows with the length of
the piece.
"""

from __future__ import annotations

import hashlib
import json
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from seismart.llm.rows import id_and_text, map_texts

#: Contractions, then runs of letters, digits or signs with the space before them, then other white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMO = 400_000
#: Ids decoded at a time, which bounds memory on very long texts.
CHUNK = 1 << 18


def visible_bytes() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes text with a byte-level BPE vocabulary in the JSON form of the tokenizers library.

    Special tokens in a text are recognised as such. Texts are encoded whole,
    with nothing added, cut or padded.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        byte_of = visible_bytes()
        vocabulary = config["model"]["vocab"]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.id_of = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.token = {i: t for t, i in self.id_of.items()} | {i: t.encode() for t, i in special.items()}
        self.special = special
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._pattern = regex.compile(PATTERN)

        #: For each pair of tokens that merges: when it does; and for each token the pair that made it.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a, b] = rank
            whole = vocabulary[left + right]
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = (a, b), rank

        #: Tokens that merging their own bytes gives; a vocabulary may hold others, which never occur.
        self._reached = {i for t, i in self.id_of.items() if len(t) == 1}
        for token, (a, b) in sorted(self.parts.items(), key=lambda x: self.made[x[0]]):
            if a in self._reached and b in self._reached and self._seam_holds(a, b, self.made[token], True):
                self._reached.add(token)

        self._automaton = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            if i in self._reached:
                self._automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._memo: dict[str, bytes] = {}

        size = max(self.token) + 1
        lengths = [len(self.token.get(i, b"")) for i in range(size)]
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        self.buffer = np.frombuffer(b"".join(self.token.get(i, b"") for i in range(size)), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merge rules leave the two tokens side by side.

        Runs the merges back along the seam: at each step the pair that faces
        each other must not merge before the younger of the two was made, which
        is then split and replaced by the part at the seam.
        """
        if (known := self._compatible.get((left, right))) is None:
            if len(self._compatible) >= MEMO:
                self._compatible.clear()
            known = self._compatible[left, right] = self._seam_holds(left, right)
        return known

    def _seam_holds(self, a: int, b: int, until: float = float("inf"), on_left: bool = False) -> bool:
        """``until``: the merge that ends the time in which a and b face each other, and on which side it is."""
        while True:
            rank = self.rank.get((a, b), float("inf"))
            # Of equal merges the one further left comes first.
            if rank < until or rank == until != float("inf") and not on_left:
                return False
            made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until, on_left, a = made_a, True, self.parts[a][1]
            else:
                until, on_left, b = made_b, False, self.parts[b][0]

    def _matches(self, piece: str) -> list[list[tuple[int, int]]]:
        """For each position the tokens that start there, as (id, length), shortest first."""
        starts: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, (i, length) in self._automaton.iter(piece):
            starts[end - length + 1].append((i, length))
        return starts

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, across whose ends nothing merges."""
        if (whole := self.id_of.get(piece)) in self._reached:
            return [whole]
        options = self._matches(piece.decode("latin-1"))
        ids: list[int] = []
        ends = [0]
        dead = bytearray(len(piece) + 1)
        untried = [len(options[0])]
        while ends[-1] < len(piece):
            at = ends[-1]
            while untried[-1]:
                untried[-1] -= 1
                token, length = options[at][untried[-1]]
                if not dead[at + length] and (not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    ends.append(at + length)
                    untried.append(len(options[at + length]) if at + length < len(piece) else 0)
                    break
            else:
                dead[at] = 1
                ids.pop()
                ends.pop()
                untried.pop()
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        out = []
        for part in self._special_pattern.split(text or "") if self._special_pattern else [text or ""]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            for piece in self._pattern.findall(part):
                if (ids := self._memo.get(piece)) is None:
                    if len(self._memo) >= MEMO:
                        self._memo.clear()
                    ids = self._memo[piece] = array("I", self.encode_piece(piece.encode())).tobytes()
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: each id's bytes lie between two offsets of one buffer."""
        numbers, out = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(numbers), CHUNK):
            some = numbers[at : at + CHUNK]
            starts, lengths = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            before = np.cumsum(lengths) - lengths
            out.append(self.buffer[np.repeat(starts - before, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ids) for each row of ``docs``: the token ids of its whole text, packed in 32 bits each.

    Null and empty texts have no ids.
    """

    def per_task():
        codec = BytePairCodec(tokenizer_json)
        return lambda texts: {"ids": pa.array([codec.encode(t) for t in texts], pa.binary())}

    return map_texts(id_and_text(docs, id_col, text_col), "ids binary", per_task)


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs``.

    Encodes each whole text, decodes the ids again and returns digests of both,
    so that two runs or two tokenizers can be compared without their output.
    """

    def per_task():
        codec = BytePairCodec(tokenizer_json)

        def compute(texts: list) -> dict[str, pa.Array]:
            n, ids_hash, text_hash = [], [], []
            for text in texts:
                ids = codec.encode(text)
                n.append(len(ids) // 4)
                ids_hash.append(hashlib.sha256(ids).hexdigest())
                text_hash.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return {"n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids_hash), "decoded_sha256": pa.array(text_hash)}

        return compute

    return map_texts(id_and_text(docs, id_col, text_col), "n_tokens bigint, ids_sha256 string, decoded_sha256 string", per_task)
