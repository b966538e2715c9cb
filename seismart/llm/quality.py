"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs fit one kind of text and fail on another. Here each measure's
distribution is summarised by a quantile sketch for every language and source;
sketches merge, so a group with few documents uses the sketch of its whole
language. A document fails if a measure lies far outside the bulk of its
group. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.session import broadcast_if_at_most, materialize

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\f\r"
#: Fixed floor: a document needs so many words, and at most this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Groups with fewer documents take the limits of their language.
LEAST_GROUP = 200
#: Limits lie so many spreads (upper less lower quartile) outside the quartiles.
FENCE = 3.0
#: Measures with the least spread taken for each: a measure that hardly varies would reject any difference.
MEASURES = {"symbol_rate": 0.03, "dup_line_rate": 0.15, "repeat_rate": 0.1, "word_length": 0.5}
BROADCAST_GROUPS = 200_000


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur at least twice; ``windows`` is sorted by (hash, position)."""
    before, after = (lambda i: F.get(windows, i - 1)["h"]), (lambda i: F.get(windows, i + 1)["h"])
    same = F.filter(windows, lambda x, i: F.coalesce(x["h"] == before(i), F.lit(False)) | F.coalesce(x["h"] == after(i), F.lit(False)))
    return F.sort_array(F.transform(same, lambda x: x["i"]))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row a document: id, lang, source, n_lines, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words.

    Words are what ASCII white space separates; null texts have none. A line
    counts as repeated if it has a word and equals an earlier line. Each step
    is a column of its own, so that no array is computed more than once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text.alias("text"))
    rows = rows.select(
        "id", "lang", "source",
        F.length(F.translate("text", SPACE, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split("text", "\n", -1), lambda x: F.length(F.translate(x, SPACE, "")) > 0).alias("lines"),
        F.filter(F.split("text", "[ \\t-\\r]+", -1), lambda x: x != "").alias("words"),
    )
    w = F.col("words")
    positions = F.when(F.size(w) > 2, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = F.transform(positions, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    rows = rows.select(
        "id", "lang", "source", "word_chars", "n_symbols", F.size(w).alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.sort_array(hashed).alias("windows"),
    )
    rows = rows.withColumn("at", _repeated_words(F.col("windows"))).drop("windows")
    at = F.col("at")
    # Each window adds its words beyond those of the window before it.
    covered = F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(at, i - 1), F.lit(3)))), F.lit(0), lambda a, b: a + b)
    rows = rows.withColumn("n_repeat_words", covered).drop("at")
    numbers = ["n_lines", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("id", "lang", "source", *[F.col(c).cast("bigint") for c in numbers])


def _rates(rows: DataFrame) -> DataFrame:
    n = F.col("n_words")
    return rows.withColumns({
        "symbol_rate": F.col("n_symbols") / n,
        "dup_line_rate": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_rate": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    })


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """For each language and source the lowest and highest value of each measure that still passes.

    ``rows`` has the columns of ``text_measures`` and the rates; only documents
    that pass the fixed floor should be in it.
    """
    sketches = materialize(
        rows.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES])
    )
    whole = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(F.col(m)).alias(f"all_{m}") for m in MEASURES])
    both = sketches.withColumnRenamed("lang", "l").join(whole, F.col("l").eqNullSafe(F.col("lang"))).drop("lang")
    limits = []
    for measure, least in MEASURES.items():
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(measure)).otherwise(F.col(f"all_{measure}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least))
        limits += [(low - FENCE * spread).alias(f"{measure}_from"), (high + FENCE * spread).alias(f"{measure}_to")]
    return both.select("l", F.col("source").alias("s"), *limits)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The measures of each document with base_failed and kept.

    base_failed marks texts with too few words or mostly repeated ones. The
    others are kept if every measure lies within the limits of their language
    and source; a null language or source is a group like any other. An empty
    table gives an empty result.
    """
    rows = materialize(text_measures(docs, id_col, text_col, lang_col, source_col))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    limits = materialize(adaptive_limits(_rates(rows.where("NOT base_failed"))))
    limits = broadcast_if_at_most(limits, limits.count(), BROADCAST_GROUPS)
    same_group = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    rated = _rates(rows.where("NOT base_failed")).join(limits, same_group, "left")
    within = F.lit(True)
    for measure in MEASURES:
        within &= F.col(measure).between(F.col(f"{measure}_from"), F.col(f"{measure}_to"))
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = rated.select(*columns, F.coalesce(within, F.lit(True)).alias("kept"))
    return passed.union(rows.where("base_failed").select(*columns, F.lit(False).alias("kept")))
