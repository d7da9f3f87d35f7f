"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracewise.llm.common import BATCH_SETTING


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_texts_of_a_stage_reach_python_in_small_batches(spark, tmp_path, name):
    """Also in the job that writes what the stage returns."""
    before = spark.conf.get(BATCH_SETTING)
    docs = spark.createDataFrame([(i, "a b c", "s", 5) for i in range(4)], "doc_id long, text string, source string, n_chars long")
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(4)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    try:
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
        texts = spark.range(0, 9000, 1, 1).select(size(F.repeat(F.lit("x"), 2000)).alias("n"))
        assert texts.agg(F.max("n")).first()[0] < 5_000_000
    finally:
        spark.conf.set(BATCH_SETTING, before)
