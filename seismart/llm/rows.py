"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismart.session import broadcast_if_at_most, materialize

#: Up to so many marks of rows are sent to every executor, about 30 MB.
BROADCAST_MARKS = 300_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str, as_bytes: bool = False) -> DataFrame:
    """Only the two columns an operator reads, under fixed names, so that other columns cannot clash."""
    text = F.col(text_col).cast("binary") if as_bytes else F.col(text_col)
    return docs.select(F.col(id_col).alias("id"), text.alias("text"))


def whole_rows(docs: DataFrame, mark: Column | None = None) -> DataFrame:
    """Each row as a struct ``row``, so that new columns cannot clash with its own; with ``mark`` beside it, if given."""
    return docs.select(F.struct("*").alias("row"), *([] if mark is None else [mark.alias("mark")]))


def row_mark(id_col: Column, text: Column) -> Column:
    """What tells rows apart where ids repeat or are null: the id with a hash of the text. Rows without an id sort last."""
    return F.struct(id_col.isNull().alias("no_id"), id_col.alias("id"), F.xxhash64(text).alias("text_hash"))


def keep_chosen(docs: DataFrame, mark: Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``mark`` is chosen in ``found`` (mark, chosen); of rows with one mark a single one stays.

    Only marks that change something are looked up, so texts are not shuffled
    while those are few.
    """
    marks = found.groupBy("mark").agg(F.max("chosen").alias("chosen"), F.count("*").alias("n")).where("n > 1 OR NOT chosen")
    marks = materialize(marks.select("mark.*", "chosen"))
    listed = broadcast_if_at_most(marks, marks.count(), BROADCAST_MARKS)
    rows = whole_rows(docs, mark)
    same = [F.col(f"mark.{c}").eqNullSafe(marks[c]) for c in ("id", "text_hash")]
    met = rows.join(listed, same, "left")
    kept = met.where("chosen IS NULL").select("row.*")
    if marks.where("chosen").isEmpty():
        return kept
    return kept.union(met.where("chosen").groupBy("mark").agg(F.first("row").alias("row")).select("row.*"))


def map_texts(rows: DataFrame, schema: str, per_batch: Callable[[], Callable[[list], dict[str, pa.Array]]], text_in_row: str | None = None) -> DataFrame:
    """Add columns computed from ``text`` to every other column of ``rows``.

    With ``text_in_row``, the text is that field of the struct column ``row``.

    ``per_batch()`` runs once per task and returns a function from the list of
    a batch's texts (None where null) to the new columns. ``schema`` names the
    new columns with their types. The text itself is not returned.
    """
    added = StructType.fromDDL(schema)
    kept = StructType([f for f in rows.schema.fields if f.name != "text"] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = per_batch()
        for batch in batches:
            # Long texts can make a batch large; slices keep the Python side small.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                text = pc.struct_field(part.column("row"), text_in_row) if text_in_row else part.column("text")
                new = compute(text.to_pylist())
                columns = {n: part.column(n) for n in part.schema.names if n != "text"}
                yield pa.RecordBatch.from_pydict(columns | new)

    return rows.mapInArrow(run, kept)


def is_held_out(id_col: Column) -> Column:
    """True for the quarter of all ids that no model learns from: crc32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_of_each(rows: DataFrame, id_col: str, group_col: str, most: int, least: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of the id, with rows of every group.

    Small groups stay whole and the others share the rest alike. Each gets at
    least about ``least`` rows, even if that makes more than ``most`` in all.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(group_col).count().collect()}
    left = most
    for i, size in enumerate(sorted(sizes.values())):
        each = left // (len(sizes) - i)
        if size > each:
            break
        left -= size
    else:
        return rows
    each = max(each, least)
    steps = 1 << 50
    limits = [F.lit(x) for group, size in sizes.items() if size > each for x in (group, steps * each // size)]
    if not limits:
        return rows
    limit = F.coalesce(F.try_element_at(F.create_map(*limits), F.col(group_col)), F.lit(steps))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(steps)) < limit)


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of the id; all rows if there are no more than that."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < int(1_000_000 * most / total))
