"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies the stages to the folder's ``documents``; each
reads what the one before it has written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tracewise.llm import mixing, packing, quality, simhash, toxicity
from tracewise.llm.common import BATCH_SETTING, BATCH_SIZE, small_batches, staged
from tracewise.llm.queries import (SEQUENCE_TOKENS, SIMHASH_DISTANCE, SIMHASH_SHINGLE, SOURCE_WEIGHTS)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with texts going to Python in small batches from then on.

    A stage's rows are only made when they are written, after it has returned,
    so the session keeps the setting; ``run`` puts the old one back.
    """
    @wraps(stage)
    def set_and_run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
        return stage(spark, docs, sf_dir)
    return set_and_run


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.quality_model(docs, _labels(spark, sf_dir)))


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects."""
    return toxicity.drop_toxic(docs, toxicity.learn_grammar(docs, _labels(spark, sf_dir)))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a sequence."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
