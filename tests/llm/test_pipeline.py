"""The corpus pipeline on a small table with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from seismart.llm.language_id import UNKNOWN
from seismart.session import materialize
from tests.conftest import data_root


def test_stages_keep_columns_and_pack_what_is_left(spark):
    tables = os.path.join(data_root(), "odd")
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, tables))
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.where(F.col("lang") == UNKNOWN).count() == docs.where("text IS NULL").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.where("piece = 0").count() == docs.count()
