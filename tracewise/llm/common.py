"""Helpers shared by the training-data operators.

Texts reach Python tasks as UTF-8 bytes in Arrow batches.  A *word* is a
run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased; these are exactly the bytes that
``bytes.split`` separates at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tracewise.session import work_dir

LOWER = bytes(range(256)).lower()
# Rows of an Arrow batch turned into Python objects at a time.
SLICE_ROWS = 256
# Size of an Arrow batch of texts, whatever their number and length.
BATCH_SIZE = "4m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text."""
    return text.translate(LOWER).split()


def text_column(docs: DataFrame, name: str = "text") -> Column:
    """A text column as bytes; NULL becomes the empty text."""
    return F.coalesce(docs[name].cast("binary"), F.lit(b""))


def per_text(function: Callable[[list[bytes]], list], kind: DataType | str,
             arrow_type: pa.DataType) -> Callable[..., Column]:
    """An Arrow UDF applying ``function`` to short lists of texts."""
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), SLICE_ROWS):
            found += function(texts.slice(at, SLICE_ROWS).to_pylist())
        return pa.array(found, type=arrow_type)
    return F.arrow_udf(run, kind)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder, and read back.

    Later steps then start from fixed rows: nothing is computed twice, and a
    lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send rows to Python in batches of about BATCH_SIZE.

    Spark and each of its Python workers hold whole batches, and keep that
    memory for later tasks.  Only jobs are affected, so texts have to be read
    before the block ends.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def bucket_of(ids: Column, parts: int, remainder: int) -> Column:
    """Whether crc32 of an id's decimal text leaves ``remainder`` modulo ``parts``.

    A NULL id is in no such part.
    """
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % parts == remainder, F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that no key's rows are cut apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        before = np.flatnonzero(keys != keys[-1]) if len(keys) else keys
        cut = int(before[-1]) + 1 if len(before) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)
