"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint summarises a text's word shingles in 64 bits; texts that share
most shingles differ in few bits. To find fingerprints within ``max_bits`` of
each other without comparing pairs, each one enumerates a small Hamming ball,
segment by segment: itself and every copy with a bit of the segment flipped.
Two fingerprints within two bits always meet in at least one such copy. The
table of copies is keyed by the whole copy and not by the segment alone, so
all rows that meet under a key are true matches, and a key holds at most 65
fingerprints however many near copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.llm.components import connected_components
from seismart.llm.rows import id_and_text, keep_chosen, map_texts, row_mark
from seismart.session import materialize

BITS = 64
SEGMENTS = 4
HASH_SEED = 42
#: Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle has one shingle, all its words; one without
    words (empty or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(rows: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``rows`` with a ``fingerprint`` in place of their binary column ``text``."""

    def per_task():
        return lambda texts: {"fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())}

    return map_texts(rows, "fingerprint bigint", per_task)


def _flips(most: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of every way to flip up to ``most`` bits, single flips in order of segment."""
    width = BITS // SEGMENTS
    order = [s * width + i for s in range(SEGMENTS) for i in range(width)]
    masks = [(sum(1 << i for i in chosen), n) for n in range(most + 1) for chosen in combinations(order, n)]
    return [(m - (1 << 64) if m >= 1 << 63 else m, n) for m, n in masks]


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (fingerprint, other) that connect all fingerprints within ``max_bits`` of each other.

    Not every pair is listed: rows that meet under one key are linked to the
    smallest of them. For an odd ``max_bits`` the ball of one side is a bit
    smaller than that of the other, so only a row from the smaller ball may
    stand for the others.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    wide, narrow = (max_bits + 1) // 2, max_bits // 2
    flips = F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(n).alias("n")) for m, n in _flips(wide)])
    probes = prints.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("f"))
    probes = probes.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("f.mask")).alias("probe"), F.col("f.n").alias("n"))
    own = F.when(F.col("n") <= narrow, F.col("fingerprint")) if wide > narrow else F.col("fingerprint")
    met = probes.withColumn("other", F.min(own).over(Window.partitionBy("probe")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return met.where((F.col("fingerprint") != F.col("other")) & (distance <= max_bits)).select("fingerprint", "other").distinct()


def _with_first(prints: DataFrame, name: str, max_bits: int) -> DataFrame:
    """``prints`` with ``first``, the least value of column ``name`` in each row's component."""
    prints = materialize(prints)
    own = prints.groupBy("fingerprint").agg(F.min(name).alias("own_first"))
    links = similar_fingerprints(prints, max_bits)
    roots = materialize(connected_components(links)).withColumnRenamed("node", "fingerprint")
    linked = own.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("own_first").alias("first"))
    found = linked.join(least, "root").select("fingerprint", "first")
    first = own.join(found, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own_first").alias("first"))
    return prints.join(first, "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and component_id is the smallest id reachable over links, the row's own
    included. Texts without words share fingerprint 0 and are linked like any
    others. A row with a null id takes part and gets the component of its
    fingerprint, which is null only if no row in it has an id. An empty table
    gives an empty result.
    """
    prints = fingerprints(id_and_text(docs, id_col, text_col, as_bytes=True), shingle_words)
    return _with_first(prints, "id", max_bits).select("id", "fingerprint", F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row with the smallest id stays.

    Rows are told apart by id and text, so a row stays if only another row of
    its id has a near duplicate. A row without an id stays only if no row of
    its component has one.
    """
    text = F.col(text_col).cast("binary")
    mark = row_mark(F.col(id_col), text)
    prints = fingerprints(docs.select(mark.alias("mark"), text.alias("text")), shingle_words)
    chosen = _with_first(prints, "mark", max_bits).select("mark", (F.col("mark") == F.col("first")).alias("chosen"))
    return keep_chosen(docs, mark, chosen)
