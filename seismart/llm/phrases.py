"""Frequent phrases whose words belong together, mined by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, over and over. Single
words take part from the first scan on; a longer phrase joins as soon as both
phrases it is made of, without its last and without its first word, have been
seen often enough, and stays for one full cycle of shards. So phrases of several
lengths are counted in the same scan, and rare ones hardly at all.

Whether a phrase has been seen often enough is first judged by a hash: each
phrase adds to one entry of an array of fixed size, which all tasks sum up.
Only phrases whose entry has grown large enough are then counted by their text,
again for a full cycle. Phrases that share an entry only make more phrases count;
every count itself is exact.

Texts are split into words once. The shards hold them as numbers, each chunk with
the list of its own words, so that later scans read no text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismart.session import fresh_dir, materialize

#: Parts of the corpus that are scanned in turn.
SHARDS = 2
#: Entries of the array that stands for all phrases; ten for each frequent phrase keep needless counting low.
SLOT_BITS = 24
#: Entries are sent between tasks in blocks, a byte each; higher sums stay at the most a byte can hold.
BLOCK_BITS, MOST = 20, 255
#: Bytes of text counted at a time in a task; a longer text is counted by itself.
CHUNK_BYTES = 1 << 22
#: Chunks that a task takes before further tasks are opened, once all cores have work. Each task hands on a count of every phrase it meets,
#: so many small tasks would hand on the same frequent phrases over and over.
TASK_CHUNKS = 64
#: Counts that a task holds to add up those of several chunks before it hands them on.
HELD_COUNTS = 1 << 18
NO_LANGUAGE = "und"

NEVER = 255
BREAK = b"\xff"  # occurs in no UTF-8 text
_PREPARED = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
CHUNKS = "lang string, total bigint, vocabulary binary, ids binary, shard int"
COUNTED = "lang string, words int, phrase string, n bigint, block int, sums binary, until int"
_COUNTED = pa.schema(
    [("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64()), ("block", pa.int32()), ("sums", pa.binary()), ("until", pa.int32())]
)


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The texts as numbers of words, A-Z lower-cased, and the words; 0 stands where no phrase may run across."""
    text = BREAK.join(texts).lower().translate(_PREPARED).replace(BREAK, b" \xff ")
    split = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).view(pa.large_string())).flatten().dictionary_encode()
    words = split.dictionary.view(pa.large_binary()).to_pylist()
    numbers = np.array([0 if w in (BREAK, b"") else n for n, w in enumerate(words, 1)], np.int32)
    return numbers[split.indices.to_numpy()], [BREAK, *words]


def _slots_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (((hashes ^ (hashes >> np.uint64(31))) * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def _grouped(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first row, number of rows) of each different row of ``words``, found by the rows' hashes."""
    _, first, group, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    if (words != words[first[group]]).any():  # two phrases with one hash
        _, first, n = np.unique(words, axis=0, return_index=True, return_counts=True)
    return first, n


class PhraseCounter:
    """Counts in one task what is due in one scan.

    ``frequent`` gives for each slot the scan after which it held enough. In
    ``sums`` the slots of phrases that are not there yet add up. ``until`` is the
    last scan in which any phrase seen here is due, as far as known by now.
    """

    def __init__(self, scan: int, shards: int, longest: int, frequent: np.ndarray):
        self.scan, self.shards, self.longest, self.frequent = scan, shards, longest, frequent
        self.bits = len(frequent).bit_length() - 1
        self.sums = np.zeros(len(frequent), np.uint8)
        self.until = scan

    def _due(self, begins: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of phrases that have begun: which add to their slot in this scan, and which are counted by their text."""
        since = self.frequent[slots].astype(np.int16)
        by_slot = (since == NEVER) & (begins + self.shards > self.scan)
        first = np.where(since == NEVER, begins, np.maximum(since + 1, begins))
        self.until = max(self.until, int(first.max(initial=0)) + self.shards - 1)
        return by_slot, (since != NEVER) & (first + self.shards > self.scan)

    def _add(self, slots: np.ndarray, n: np.ndarray | None = None) -> None:
        """Add up occurrences by slot, ``n`` for each entry of ``slots`` or else one, up to the most a byte can hold."""
        slots, group = np.unique(slots, return_inverse=True)
        self.sums[slots] = np.minimum(self.sums[slots] + np.bincount(group, n, len(slots)), MOST).astype(np.uint8)

    def count(self, lang: str, ids: np.ndarray, vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Take in numbered words of one language; yields the counts of phrases in the columns of ``COUNTED``."""
        seed = xxhash.xxh64_intdigest(lang.encode())
        word_hash = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in vocabulary), np.uint64, len(vocabulary))
        slots = _slots_of(word_hash, self.bits)

        def rows(size: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
            text, k = pa.array(phrases, pa.binary()).cast(pa.string()), len(phrases)
            columns = [pa.array([lang] * k, pa.string()), pa.array(np.full(k, size, np.int32)), text, pa.array(n), pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary()), pa.nulls(k, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, schema=_COUNTED)

        n = np.bincount(ids, minlength=len(vocabulary))
        n[0] = 0
        by_slot, by_text = self._due(np.zeros(len(n), np.int16), slots)
        self._add(slots[by_slot], n[by_slot])
        chosen = np.flatnonzero(by_text & (n > 0))
        yield rows(1, [vocabulary[i] for i in chosen.tolist()], n[chosen])

        hashes, whole = word_hash[ids], ids != 0
        since = np.where(whole, self.frequent[slots][ids], NEVER).astype(np.int16)
        for size in range(2, self.longest + 1):
            if len(ids) < size:
                return
            whole = whole[:-1] & (ids[size - 1 :] != 0)
            hashes = hashes[:-1] * _STEP + word_hash[ids[size - 1 :]]
            begins = np.maximum(since[:-1], since[1:]) + 1
            waiting = begins[whole & (begins > self.scan) & (begins < NEVER)]
            if len(waiting):  # a longer phrase begins a scan later at most
                self.until = max(self.until, int(waiting.max()) + self.shards - 1 + self.longest - size)
            begun = np.flatnonzero(whole & (begins <= self.scan))
            if not len(begun):
                return
            slots, began = _slots_of(hashes[begun], self.bits), begins[begun]
            # A phrase that shares its slot with an earlier one still cannot lead to longer ones before its own first scan.
            since = np.full(len(begins), NEVER, np.int16)
            since[begun] = np.maximum(self.frequent[slots], began)
            by_slot, by_text = self._due(began, slots)
            self._add(slots[by_slot])
            at = begun[by_text]
            if len(at):
                words = ids[at[:, None] + np.arange(size)]
                first, n = _grouped(words, hashes[at])
                yield rows(size, [b" ".join([vocabulary[w] for w in row]) for row in words[first].tolist()], n)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """The sums of all slots, without blocks that hold nothing; the first block always, as it tells ``until``."""
        size = 1 << min(BLOCK_BITS, self.bits)
        for block, part in enumerate(self.sums.reshape(-1, size)):
            if block == 0 or part.any():
                sums = zlib.compress(part.tobytes(), 1)
                yield pa.RecordBatch.from_pylist([{"block": block, "sums": sums, "until": self.until}], _COUNTED)


def in_shards(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", shards: int = SHARDS) -> DataFrame:
    """The texts as stored chunks of numbered words, dealt to the shards in turn; ``total`` counts a chunk's words.

    Null languages count as ``und`` and null texts as empty.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}
        turn = TaskContext.get().partitionId()

        def chunk(lang: str) -> pa.RecordBatch:
            nonlocal turn
            turn += 1
            ids, vocabulary = numbered_words(waiting.pop(lang))
            del held[lang]
            # No word holds a space.
            row = {"lang": [lang], "total": [int(np.count_nonzero(ids))], "vocabulary": [b" ".join(vocabulary)], "ids": [ids.tobytes()], "shard": pa.array([turn % shards], pa.int32())}
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text)
                held[lang] = held.get(lang, 0) + len(text)
                if sum(held.values()) >= CHUNK_BYTES:
                    yield chunk(max(held, key=held.get))
        for lang in list(waiting):
            yield chunk(lang)

    folder = fresh_dir(docs.sparkSession, "shards")
    rows.mapInArrow(run, CHUNKS).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(CHUNKS).parquet(folder)


def added_up(counts: Iterator[pa.RecordBatch], most: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """The counts of phrases with equal phrases added up, as far as ``most`` rows held at a time allow."""
    def total() -> pa.Table:
        sums = pa.Table.from_batches(held, _COUNTED).group_by(["lang", "words", "phrase"], use_threads=False).aggregate([("n", "sum")])
        columns = {"lang": sums["lang"], "words": sums["words"], "phrase": sums["phrase"], "n": sums["n_sum"]}
        return pa.table([columns.get(f.name, pa.nulls(len(sums), f.type)) for f in _COUNTED], _COUNTED)

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in counts:
        held.append(batch)
        rows += len(batch)
        if rows >= most:
            held = total().to_batches()
            rows = sum(map(len, held))
            if 2 * rows > most:  # hardly any phrase came up again
                yield from held
                held, rows = [], 0
    yield from total().to_batches()


def in_large_tasks(shard: DataFrame, chunks: int) -> DataFrame:
    """The shard's ``chunks`` dealt to as few tasks as keep all cores busy, or more if a task would get over ``TASK_CHUNKS``."""
    cores = shard.sparkSession.sparkContext.defaultParallelism
    return shard.coalesce(max(cores, math.ceil(chunks / TASK_CHUNKS)))


def _scan(shard: DataFrame, scan: int, shards: int, frequent: np.ndarray, longest: int) -> DataFrame:
    # Hardly any entry is set, so that the array takes little room on its way to the executors.
    shared = shard.sparkSession.sparkContext.broadcast(zlib.compress(frequent.tobytes(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(scan, shards, longest, np.frombuffer(zlib.decompress(shared.value), np.uint8))
        chunks = (chunk for batch in batches for chunk in zip(*(batch.column(c) for c in ("lang", "vocabulary", "ids"))))
        yield from added_up(
            counts for lang, vocabulary, ids in chunks
            for counts in counter.count(lang.as_py(), np.frombuffer(ids.as_buffer(), np.int32), vocabulary.as_py().split(b" "))
        )
        yield from counter.blocks()

    return shard.mapInArrow(run, COUNTED)


def _added(blocks: DataFrame, enough: int) -> DataFrame:
    """(block, sums, reached, until): the sums of all tasks, a bit for each slot that holds ``enough``, and the last scan needed."""

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, until = 0, 0
        for batch in batches:
            until = max(until, pc.max(batch.column("until")).as_py())
            for sums in batch.column("sums").to_pylist():
                total = np.minimum(total + np.frombuffer(zlib.decompress(sums), np.uint8).astype(np.uint16), MOST)
        reached = np.packbits(total >= enough).tobytes()
        added = zlib.compress(total.astype(np.uint8).tobytes(), 1)
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array([key[0].as_py()], pa.int32()), "sums": [added], "reached": [reached], "until": pa.array([until], pa.int32())}
        )

    return blocks.groupBy("block").applyInArrow(add, "block int, sums binary, reached binary, until int")


def frequent_phrases(stored: DataFrame, least_count: int, longest: int = 5, shards: int = SHARDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """(lang, words, phrase, n): all phrases of up to ``longest`` words that occur ``least_count`` times or more in a language.

    ``stored`` comes from ``in_shards`` with as many shards. Words are joined by
    single spaces. Repeated rows count each time. Of the slots, Spark's driver gets
    one bit each.
    """
    frequent = np.full(1 << slot_bits, NEVER, np.uint8)
    size = 1 << min(BLOCK_BITS, slot_bits)
    counted: list[DataFrame] = []
    sums, newest = None, 0
    untils: list[int] = []
    chunks = math.ceil(stored.count() / shards)
    # The end has come when all shards were scanned since the last slot filled up and nothing in them is due any more.
    while len(untils) < newest + shards or max(untils[-shards:]) >= len(untils):
        scan = len(untils)
        if scan >= NEVER:
            raise ValueError("too many scans; use fewer shards")
        part = stored.where(F.col("shard") == scan % shards).select("lang", "vocabulary", "ids")
        new = materialize(_scan(in_large_tasks(part, chunks), scan, shards, frequent, longest))
        counted.append(new.where("phrase IS NOT NULL").select("lang", "words", "phrase", "n"))
        blocks = new.where("sums IS NOT NULL").select("block", "sums", "until")
        earlier = [] if sums is None else [sums.select("block", "sums", F.lit(0).alias("until"))]
        sums = materialize(_added(reduce(DataFrame.union, earlier, blocks), min(least_count, MOST)))
        reached, until = np.zeros(len(frequent), bool), 0
        for row in sums.select("block", "reached", "until").collect():
            reached[row.block * size : (row.block + 1) * size] = np.unpackbits(np.frombuffer(row.reached, np.uint8), count=size)
            until = max(until, row.until)
        untils.append(until)
        reached &= frequent == NEVER
        if reached.any():
            frequent[reached] = scan
            newest = scan + 1
    total = reduce(DataFrame.union, counted).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= least_count)


def collocations(
    docs: DataFrame, least_count: int = 100, longest: int = 5, most: int = 2000, absorbed_percent: int = 100,
    text_col: str = "text", lang_col: str = "lang", shards: int = SHARDS, slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Each language's ``most`` strongest phrases: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts
    do when it is cut where they hold together least, ``n`` the number of words of
    the language, and the score floor(1000 * a * n / (l * r)). A phrase inside a
    longer frequent one is left out if the longer one has at least
    ``absorbed_percent`` of its occurrences. Ties go to the more frequent phrase,
    then to the first in byte order. No phrase often enough gives no rows.
    """
    stored = in_shards(docs, text_col, lang_col, shards)
    found = materialize(frequent_phrases(stored, least_count, longest, shards, slot_bits))
    totals = F.broadcast(stored.groupBy("lang").agg(F.sum("total").alias("total")))  # a row for each language
    words = F.split("phrase", " ")
    longer = found.where("words > 1").select("lang", "words", F.col("n").alias("a"), "phrase", words.alias("w"))

    cuts = longer.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    first, rest = F.array_join(F.slice("w", 1, F.col("k")), " "), F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", first.alias("first"), rest.alias("rest"))
    for name, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    quotient = F.call_function("div", exact["a"] * F.lit(1000).cast("decimal(4,0)") * exact["total"].cast("decimal(15,0)"), exact["l"] * exact["r"])
    scored = cuts.join(totals, "lang").select("lang", "phrase", "a", F.struct(quotient.alias("score"), "k", "l", "r", F.col("total").alias("n")).alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("w", at, size), " "))))
    within = longer.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    within = within.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * absorbed_percent))

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = kept.select("lang", "phrase", "a", "cut.*")
    # The best of each part of a language first, so that no task sorts a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
