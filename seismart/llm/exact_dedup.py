"""Exact duplicates: groups of documents with the same text.

Texts are grouped by a 128-bit hash, so the grouping moves only short rows.
Only texts whose hash occurs more than once are then read again and grouped
by their bytes, which tells true copies from texts that merely share a hash.
Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.rows import keep_chosen, row_mark
from seismart.session import broadcast_if_at_most, materialize

#: Up to so many repeated hashes (about 60 bytes each) are broadcast to the texts; beyond, the texts are shuffled.
BROADCAST_HASHES = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Rows belong together if their texts are equal but for the case of A-Z;
    keep_id is the largest id among them, the only one kept. Null texts count
    as empty and are copies of each other. Where an id itself is repeated, each
    of its rows is returned and all of them count as kept. Rows with a null id
    count in group_size and are kept only if no copy has an id.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
    rows = materialize(texts.select("id", content_hash(F.col("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256")))
    repeated = materialize(rows.groupBy("hash").count().where("count > 1").select("hash"))
    shared = broadcast_if_at_most(repeated, repeated.count(), BROADCAST_HASHES)
    again = texts.withColumn("hash", content_hash(F.col("norm"))).join(shared, "hash", "left_semi")
    # The bytes are part of the grouping key: copies collapse within each task, and one text a group is shuffled.
    groups = materialize(
        again.groupBy("hash", "norm").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = rows.join(groups, ["hash", "text_sha256"], "left").select(
        "id",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "text_sha256",
    )
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts, the one with the largest id.

    Rows are told apart by id and text, so a row stays if only another row of
    its id is a copy. Of rows that repeat both, one stays, and a row without an
    id stays only if no copy has one.
    """
    found = duplicate_groups(docs, id_col, text_col)
    chosen = found.select(row_mark(F.col("id"), F.col("text_sha256")).alias("mark"), F.col("kept").alias("chosen"))
    return keep_chosen(docs, row_mark(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256)), chosen)
