"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns what it keeps, in the columns of ``docs``; the last returns the packed
pieces. ``run`` stores every stage's result in the shared folder before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.llm import exact_dedup, language_id, packing, simhash, toxicity
from seismart.llm.queries import TOXIC_FROM, WORD_TOKENIZER, tokenizer_json
from seismart.llm.rows import is_held_out
from seismart.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language to the identified one; documents without any letter go."""
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.with_language(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.with_score(docs, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by similar fingerprints, the one with the smallest id stays."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack(docs, tokenizer_json(WORD_TOKENIZER)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", identify_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
