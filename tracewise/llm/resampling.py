"""Drawing documents that resemble a target collection.

Every text is described by its *features*, the runs of one to ``longest``
neighbouring words, hashed into a fixed number of buckets.  A bucket's gain
says how much more common it is in the target than in the corpus; a document
weighs the sum of its features' gains.  Adding Gumbel noise to the weights
and taking the greatest sums draws documents without replacement, each with
a chance in proportion to its importance.

Features are hashed by CRC-32 without cutting them out: one scan of a text,
its separators reduced to single spaces, keeps the running CRC before and
after every word.  CRCs are linear over GF(2), so shifting the CRC before a
run by the run's length and cancelling it from the CRC after the run leaves
the CRC of the run itself.

Defined results: NULL texts have no words; a document without features
weighs 0; documents below ``least_words`` are scored but never drawn; rows
that share an id share their noise, and each counts for itself; without
documents or target texts all gains follow from the smoothing alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import staged, text_column
from tracewise.operators.audit import number_rows

# Texts handled together.
TEXTS = 64
POLYNOMIAL = 0xEDB88320

# Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, and turns the rest into spaces.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


@cache
def _shifts() -> list[np.ndarray]:
    """For each k, four tables of 256 numbers that shift a CRC by ``2 ** k`` bytes, one for each of its bytes."""
    bits = np.arange(256)[:, None] >> np.arange(8) & 1 == 1

    def tables(images: np.ndarray) -> np.ndarray:
        return np.stack([np.bitwise_xor.reduce(np.where(bits, part, 0), axis=1) for part in images.reshape(4, 8)])

    images = []
    for number in (1 << i for i in range(32)):
        for _ in range(8):
            number = number >> 1 ^ POLYNOMIAL * (number & 1)
        images.append(number)
    found = [tables(np.array(images, np.uint32))]
    for _ in range(31):
        found.append(tables(_shift_once(found[-1], _shift_once(found[-1], np.uint32(1) << np.arange(32, dtype=np.uint32)))))
    return found


def _shift_once(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC moved past as many further bytes."""
    out = crcs.copy()
    for k in range(int(sizes.max(initial=0)).bit_length()):
        there = np.flatnonzero(sizes >> k & 1)
        out[there] = _shift_once(_shifts()[k], out[there])
    return out


def features(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; CRC-32 of every feature; and the text that each feature is from."""
    before, after, sizes, counts = [], [], [], []
    for text in texts:
        found = text.translate(_PLAIN).split()
        counts.append(len(found))
        sizes += map(len, found)
        crc = 0
        for word in found:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
    starts, ends = np.array(before, np.uint32), np.array(after, np.uint32)
    size, words = np.array(sizes, np.int64), np.array(counts, np.int64)
    owner, place = np.repeat(np.arange(len(texts)), words), np.cumsum(size + 1)
    crcs, owners = [], []
    for more in range(min(longest, int(words.max(initial=0)))):
        # Runs of 1 + more words that do not reach into the next text.
        first = np.flatnonzero(owner[:len(owner) - more] == owner[more:])
        last = first + more
        crcs.append(ends[last] ^ shifted(starts[first], place[last] - place[first] + size[first]))
        owners.append(owner[first])
    return words, *(np.concatenate(x) if x else np.empty(0, kind) for x, kind in ((crcs, np.uint32), (owners, np.int64)))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``(bucket, n)``: how many features of the column ``text`` (bytes) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                crcs = features(batch["text"].slice(at, TEXTS).to_pylist(), longest)[1]
                total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Each bucket's gain: 1000 times the logarithm of how much more common it is in the target, rounded down."""
    def counts(texts: DataFrame) -> np.ndarray:
        # One row for each bucket at most.
        rows, found = bucket_counts(texts, buckets, longest).toArrow(), np.zeros(buckets)
        found[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
        return found

    ours, theirs = counts(docs), counts(target)
    return np.floor(1000 * np.log((theirs + 1) * (ours.sum() + buckets) / ((ours + 1) * (theirs.sum() + buckets)))).astype(np.int64)


def _noise(ids: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number that depends on the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ids.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2 ** 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    are drawn: those with the greatest scores, ranked from 1; ties go to the
    smaller id.  For all others ``rank`` is NULL.  ``target`` has a column of
    the same name ``text``.
    """
    inputs = docs.select(docs[id_column].alias(id_column), text_column(docs, text).alias("text"))
    gains = bucket_gains(inputs, target.select(text_column(target, text).alias("text")), buckets, longest)

    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), TEXTS):
            part = texts.slice(at, TEXTS).to_pylist()
            n_words, crcs, owner = features(part, longest)
            # Sums of whole numbers, exact in doubles far beyond any text's length.
            weight = np.bincount(owner, gains[crcs % buckets], len(part)).astype(np.int64)
            parts.append((n_words, np.bincount(owner, minlength=len(part)), weight))
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    found = F.arrow_udf(weigh, "n_words long, n_features long, weight long")("text")
    scored = staged(inputs.select(id_column, found.alias("found")).select(id_column, "found.*").withColumn(
        "score", F.col("weight") + _noise(F.col(id_column), seed)), "importance")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    # Documents too short to be drawn follow all others.
    ordered = number_rows(scored.withColumn("short", ~eligible).withColumn("down", -F.col("score")),
                          ["short", "down", id_column])
    return ordered.select(id_column, "n_features", "weight", "score",
                          F.when(~F.col("short") & (F.col("position") <= drawn), F.col("position")).alias("rank"))


def drawn_documents(docs: DataFrame, ranked: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id :func:`resample` has drawn."""
    return docs.join(ranked.where("rank is not null").select(id_column), id_column, "left_semi")
