"""Each training-data operator over a folder of tables.

Every function takes a session and a folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet, and returns the
operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm import (context_tree, fill_middle, lattice, licenses, mixing, nearest, packing, quality, resampling,
                           simhash, toxicity, urls)
from tracewise.llm.common import bucket_of

SEQUENCE_TOKENS = 2048
SIMHASH_SHINGLE = 4
SIMHASH_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 5


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 4, 2)
    model = quality.quality_model(docs, _table(spark, base_dir, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), quality.scores(model, docs, ("n_chars",)).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 3, 1)
    grammar = toxicity.learn_grammar(docs, _table(spark, base_dir, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(grammar, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, base_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def best_fit_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                  SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(packing.staged(pieces, "pieces"), SEQUENCE_TOKENS, ("doc_id", "piece", "ids_crc32"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and the shards and slots where they go."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"), SOURCE_WEIGHTS)
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["hi"] - part["lo"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "parts")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is blocked, by rule or through its aliases."""
    return urls.judge_urls(_table(spark, base_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return lattice.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def text_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every text; a seventh of the texts is not learned from."""
    docs = _table(spark, base_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 7, 2)
    scored = context_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the tenth drawn by it, from single words."""
    return resampling.resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), longest=1)


def fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
