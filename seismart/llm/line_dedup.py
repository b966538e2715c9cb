"""Lines that repeat across documents, exactly or with a few edits.

A line within ``max_edits`` edits of another keeps at least one of max_edits + 1
equal segments unchanged, moved by no more than the edits before it. So each
line is listed under its own segments and under every substring that could be
such a segment of a line of similar length. Only lines that meet under a key
are compared, by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.components import connected_components
from seismart.session import broadcast_if_at_most, materialize

MAX_EDITS = 2
#: Shorter lines repeat only where they are equal: few edits would turn one into another that says something else.
LEAST_CHARS = 30
#: Lines under one key that are compared at a time; larger groups are split into pairs of blocks.
BLOCK = 1_000
BROADCAST_LINES = 1_000_000
#: Lines of which a task remembers that it has listed them.
SEEN = 500_000


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """(start, size) of max_edits + 1 parts of a line, as equal as can be, the longer ones last."""
    parts = max_edits + 1
    size, longer = divmod(length, parts)
    sizes = [size + (i >= parts - longer) for i in range(parts)]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def windows(length: int, max_edits: int) -> list[tuple[int, int, int, int]]:
    """(other length, segment number, start, size) of the substrings to list a line of ``length`` under.

    For a line up to max_edits longer or equal: where its segment could lie in
    this one. Edits left of the segment and right of it add up to max_edits at
    most, which leaves few starts.
    """
    found = []
    for other in range(length, length + max_edits + 1):
        gap = other - length
        for i, (start, size) in enumerate(segments(other, max_edits)):
            # With i segments broken on the left or max_edits - i on the right, the shift is bounded on both sides.
            low = max(start - i, start - gap - (max_edits - i), 0)
            high = min(start + i, start - gap + (max_edits - i), length - size)
            found += [(other, i, at, size) for at in range(low, high + 1)]
    return found


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two strings is at most ``most``.

    Bit d of state e says that the part of ``a`` read so far can be turned into
    the first (position - most + d) characters of ``b`` with e edits. Only this
    band of 2 * most + 1 bits can matter; when it is empty the strings differ more.
    """
    if abs(len(a) - len(b)) > most:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the common start needs no edits
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    full = (1 << (2 * most + 1)) - 1
    states = [((1 << (e + 1)) - 1) << most for e in range(most + 1)]
    padded = "\n" * most + b + "\n" * (2 * most + 1)  # a line has no line break of its own
    for i, letter in enumerate(a):
        same = sum(1 << d for d, x in enumerate(padded[i : i + 2 * most + 1]) if x == letter)
        new = [states[0] & same]
        for e in range(1, most + 1):
            new.append(((states[e] & same) | states[e - 1] | (states[e - 1] >> 1) | (new[e - 1] << 1)) & full)
        if not new[most]:
            return False
        states = new
    return bool(states[most] >> (len(b) - len(a) + most) & 1)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, at, line, line_id) of the lines that are not blank."""
    rows = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("at", "line"))
    return rows.where(F.col("line").rlike(r"(?U)\S")).withColumn("line_id", F.xxhash64("line"))


def _keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Rows (key, line_id): what each different line is listed under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        plans: dict[int, list] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                keys, ids = [], []
                for line_id, line in zip(batch.column("line_id").to_pylist(), batch.column("line").to_pylist()):
                    if line_id in seen:
                        continue
                    if len(seen) >= SEEN:
                        seen.clear()
                    seen.add(line_id)
                    n = len(line)
                    if n not in plans:
                        own = [(n, i, at, size) for i, (at, size) in enumerate(segments(n, max_edits))]
                        plans[n] = [(o * 64 + i, at, at + size) for o, i, at, size in sorted({*own, *windows(n, max_edits)})]
                    found = [xxhash.xxh64_intdigest(line[a:b], seed) for seed, a, b in plans[n]]
                    keys += found
                    ids += [line_id] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64())], ["key", "line_id"])

    return lines.select("line_id", "line").mapInArrow(run, "key bigint, line_id bigint")


def _shared(keys: DataFrame) -> DataFrame:
    """The rows whose key lists another line too; looks only at neighbours in sorted order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.array([batch.column(c).to_numpy() for c in ("key", "line_id")])
            rows = np.concatenate((last, rows), axis=1)
            meets = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
            chosen = np.concatenate((meets, [False])) | np.concatenate(([False], meets))
            # The last row is looked at again with the next batch, where it may be chosen a second time.
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0, chosen]), pa.array(rows[1, chosen])], ["key", "line_id"])

    sorted_keys = keys.repartition("key").sortWithinPartitions("key", "line_id")
    return sorted_keys.mapInArrow(run, "key bigint, line_id bigint").distinct()


def _compare(rows: DataFrame, max_edits: int) -> DataFrame:
    """Links (line_id, other) within the groups (key, low, high) of ``rows``; lines already joined are not compared again."""

    def linked(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        members = sorted(zip(table.column("line_id").to_pylist(), table.column("block").to_pylist(), table.column("line").to_pylist()))
        root = list(range(len(members)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        found = []
        for i, (one, block, line) in enumerate(members):
            for j in range(i):
                other, other_block, other_line = members[j]
                if (low == high or block != other_block) and top(i) != top(j) and within(line, other_line, max_edits):
                    root[top(i)] = top(j)
                    found.append((one, other))
        return pa.table({"line_id": pa.array([f[0] for f in found], pa.int64()), "other": pa.array([f[1] for f in found], pa.int64())})

    return rows.groupBy("key", "low", "high").applyInArrow(linked, "line_id bigint, other bigint").distinct()


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Links (line_id, other) that connect all lines of ``lines`` (line_id, line) within ``max_edits`` edits."""
    shared = materialize(_shared(_keys(lines, max_edits)))
    wanted = materialize(shared.select("line_id").distinct())
    texts = lines.join(broadcast_if_at_most(wanted, wanted.count(), BROADCAST_LINES), "line_id", "left_semi")
    texts = materialize(texts.select("line_id", "line").dropDuplicates(["line_id"]))
    blocks = shared.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = shared.join(blocks, "key").withColumn("block", F.pmod("line_id", "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", "line_id", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    return _compare(rows.join(texts, "line_id"), max_edits)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """One row (id, n_lines, n_repeated, repeated) for each id of ``docs``.

    Equal lines form a class, and so do lines of at least LEAST_CHARS characters
    that are linked by few edits; its first line, by document id and position,
    stays and the positions of the others are listed in ``repeated``. n_lines
    counts the lines that are not blank. Null and empty texts have none. Rows
    that repeat an id are taken together.
    """
    lines = _lines(docs, id_col, text_col)
    links = materialize(similar_lines(lines.where(F.length("line") >= LEAST_CHARS), max_edits))
    roots = connected_components(links).withColumnRenamed("node", "line_id")
    places = materialize(lines.select("id", "at", "line_id"))
    classed = places.join(roots, "line_id", "left").select("id", "at", F.coalesce("root", "line_id").alias("class"))
    first = classed.groupBy("class").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = classed.join(first, "class", "left")
    again = F.col("first").isNotNull() & (F.struct("id", "at") != F.col("first"))
    found = marked.groupBy("id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(again, F.col("at")))).alias("repeated"))
    ids = docs.select(F.col(id_col).alias("id")).distinct().withColumnRenamed("id", "own")
    rows = ids.join(found, F.col("own").eqNullSafe(F.col("id")), "left").drop("id")
    repeated = F.coalesce("repeated", F.array().cast("array<int>"))
    return rows.select(F.col("own").alias("id"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(repeated).cast("bigint").alias("n_repeated"), repeated.alias("repeated"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts."""
    found = repeated_lines(docs, id_col, text_col, max_edits).where("n_repeated > 0").select(F.col("id").alias(id_col), F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split(F.col(text_col), "\n", -1), lambda x, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return docs.join(found, id_col, "left").withColumn(text_col, text).select(docs.columns)
