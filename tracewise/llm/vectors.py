"""Reading embedding columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` with one usable vector per id.

    Vectors that are NULL, zero or hold NULL or non-finite numbers are left
    out.  Of several vectors with one id the smallest in array order stands
    for it.
    """
    finite = "forall(vector, x -> x is not null and abs(x) < double('Infinity')) and exists(vector, x -> x != 0)"
    rows = (table.select(table[id_column].alias("vec_id"), table[vector].alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def for_each_length(vectors: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The results of ``search`` over the vectors of each length, which cannot be compared with others.

    A table has one length for each model that made its vectors.
    """
    size = F.size("vector")
    found = sorted(row.n for row in vectors.select(size.alias("n")).distinct().collect())
    return reduce(DataFrame.unionByName, (search(vectors.where(size == n)) for n in found or [0]))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles, one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))
