"""The text operators applied to whole tables, each with its production settings.

Every function takes (spark, tables_dir) and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.llm import bpe, exact_dedup, html_text, language_id, line_dedup, packing, phrases, quality, simhash
from seismart.llm import token_alignment, toxicity, url_filter, warc
from seismart.llm.rows import is_held_out
from seismart.session import fresh_dir

#: Documents that score at least this much count as toxic.
TOXIC_FROM = 0.3
#: Tokenizer files in the folder that the environment variable TOKENIZER_DIR names.
BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
#: (verdict, host, start of the path) of sites that are decided without mining.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, read once here and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the component of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and class, by a model that never saw the held-out documents."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), is_held_out(F.col("id")).alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out documents."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.identify(docs, model).select(
        F.col("id").alias("doc_id"), is_held_out(F.col("id")).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece of each tokenised document with its place in a training sequence."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_json(WORD_TOKENIZER)).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, with digests of its token ids and of the text they decode to."""
    return bpe.round_trip(_table(spark, tables_dir, "documents"), tokenizer_json(BYTE_TOKENIZER)).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's main text."""
    found = html_text.extract(_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether they pass the limits of its language and source."""
    return quality.judge(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's URL verdict; a page is labelled through the document number in its path."""
    pages, labels = _table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    number = F.regexp_extract(path, "/([0-9]{1,18})(?:[/.]|$)", 1).try_cast("bigint")
    labelled = pages.select(url_filter.tokens_of(host, path).alias("tokens"), number.alias("doc_id")).join(labels, "doc_id")
    mined = url_filter.mine_rules(labelled.select("tokens", (F.col("quality") == 0).alias("bad")))
    return url_filter.judge(pages, URL_RULES, mined).withColumnRenamed("id", "page_id")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the lines that repeat a line of an earlier document, or an earlier line of its own."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"), max_edits=2).withColumnRenamed("id", "doc_id")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers relate in each document, and how usual the links between them are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as file:
        pieces = file.read()
    found = token_alignment.align(_table(spark, tables_dir, "documents"), tokenizer_json(BYTE_TOKENIZER), pieces)
    return found.withColumnRenamed("id", "doc_id")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), least_count=100, longest=5, most=2000)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new web archives, read these back and return one row for each capture."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    found = warc.page_captures(spark, folder)
    return found.withColumns({c: F.col(c).cast("bigint") for c in ("id", "refers_to")}).withColumnRenamed("id", "page_id")
