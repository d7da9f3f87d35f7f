"""Nearest neighbours by cosine, over randomly rotated one-bit codes.

Every vector is scaled to length one, rotated by a random rotation and
reduced to the signs of its coordinates: one bit each, packed.  Beside the
bits an index row holds one number, the inner product of the vector with its
own code.  Dividing a query's inner product with the code by it estimates
the cosine without bias, and how far the estimate can be off follows from
the same number.  Only vectors whose upper bound reaches the best lower
bounds found are compared exactly, in double precision.

Queries and index rows are dealt into blocks of bounded size, and each pair
of blocks is one small task that returns its best few per query.  Neither
side is broadcast or collected, and ids are spread by hash, so equal vectors
do not gather anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import staged
from tracewise.llm.vectors import for_each_length, lengths, matrix, usable_vectors

INDEX_BLOCK = 8192
QUERY_BLOCK = 1024
# Widths of the error bound; at 3, about one estimate in several hundred lies outside.
BOUND = 3.0
SEED = 5


def rotation(size: int) -> np.ndarray:
    """A random rotation (or reflection) of that many coordinates."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each row, and its inner product with its own code."""
    turned = rows / lengths(rows)[:, None] @ rotation(rows.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(rows.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every query with every code, and the bound on its error."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float64) * 2 - 1
    turned = queries / lengths(queries)[:, None] @ rotation(size)
    error = BOUND * np.sqrt(np.maximum(0, 1 - own ** 2)) / own / np.sqrt(max(size - 1, 1))
    return turned @ signs.T / np.sqrt(size) / own, error


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  codes: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """Per query: ids and exact cosines of its ``k`` nearest rows but its own."""
    guess, error = estimate(queries, codes, own)
    guess[query_ids[:, None] == ids[None, :]] = -np.inf
    low = guess - error
    reach = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    sizes, found = lengths(rows), []
    for q, query in enumerate(queries):
        near = np.flatnonzero((guess[q] + error >= reach[q]) & (ids != query_ids[q]))
        # Row by row in one order, so that equal vectors get equal scores.
        cosine = (rows[near] * query).sum(axis=1) / (sizes[near] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[near], -cosine))[:k]
        found.append((ids[near][best], cosine[best]))
    return found


def nearest_neighbours(table: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each query.

    ``is_query`` is a condition on ``vec_id``.  Ties go to the smaller id; a
    query with fewer than ``k`` candidates gets all there are.  Vectors of
    different lengths are no candidates for each other.
    """
    return for_each_length(usable_vectors(table), lambda vectors: _nearest(vectors, is_query, k))


def _nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    def code(column: pa.Array) -> pa.Array:
        bits, own = encode(matrix(column))
        return pa.StructArray.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(own)],
                                          ["bits", "own"])

    index = staged(vectors.withColumn("code", F.arrow_udf(code, "bits binary, own double")("vector"))
                   .select("vec_id", "vector", "code.bits", "code.own"), "vector-index")
    queries = index.where(is_query).select("vec_id", "vector")
    index_blocks = max(1, -(-index.count() // INDEX_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            ids = right["vec_id"].to_numpy()
            codes = np.frombuffer(b"".join(right["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            query_ids = left["vec_id"].to_numpy()
            for query, (near, score) in zip(query_ids, best_in_block(
                    query_ids, matrix(left["vector"]), ids, matrix(right["vector"]), codes,
                    right["own"].to_numpy(), k)):
                for name, value in zip(out, (np.full(len(near), query), near, score)):
                    out[name].append(value)
        empty = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate(v) if v else np.array([], empty[n]) for n, v in out.items()})

    found = (dealt(queries, "query_block", query_blocks, "index_block", index_blocks)
             .groupBy("query_block", "index_block")
             .cogroup(dealt(index, "index_block", index_blocks, "query_block", query_blocks)
                      .groupBy("query_block", "index_block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
