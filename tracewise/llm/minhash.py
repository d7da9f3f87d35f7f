"""Document fingerprints by MinHash, and groups of near copies found with them.

A text is the set of its word shingles, each reduced to a number.  Universal
hash functions put these numbers into as many random orders, and the smallest
number in each order makes up the signature: two texts agree in an order with
a probability equal to their Jaccard similarity.  The fingerprint keeps four
bits for each order, enough to estimate the similarity of any two texts.

For near copies the signature is cut into bands.  Texts that agree on a whole
band are candidates, and candidates of candidates form one crowd.  Texts with
equal shingles are one node from the start.  The shingles of a crowd are
brought together once and compared there; a text is compared only with those
not yet connected to anything, and only the links that connect texts are
returned, fewer than there are texts.  A crowd too large for one task is dealt
into blocks, and every two blocks are compared.

Defined results: texts with fewer words than a shingle have one shingle, all
their words; texts without words (NULL, empty, blank) are equal to each other
and unlike any other; rows that share an id get one result each; a group's id
is its smallest document id, NULL only if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import SLICE_ROWS, per_text, small_batches, staged, text_column, words
from tracewise.operators.components import connected_components

SHINGLE = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 6
ORDERS = BANDS * BAND_ROWS
# Size in bits of the filter that finds texts to compare before they are joined.
FILTER_BITS = 1 << 26
# Shingles and texts in a block that is compared in one task.
CROWD_BLOCK, CROWD_TEXTS = 1 << 22, 1 << 13
# Shingles put into all orders together.
BLOCK = 2048

_random = np.random.default_rng(13)
_FACTORS, _OFFSETS = (_random.integers(0, 1 << 64, (ORDERS, 1), np.uint64, endpoint=False) for _ in range(2))
_PLACES = _random.integers(1 << 62, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)
_NOTHING = (1 << 32) - 1
# Where a text is compared.
_PLACED = ["node", "crowd", "blocks", "block"]


def shingles(text: bytes) -> np.ndarray:
    """The text's different shingles as 32-bit numbers, in ascending order."""
    found = words(text)
    codes = np.fromiter(map(crc32, found), np.uint64, len(found)) + np.uint64(1)
    size = min(SHINGLE, len(codes))
    if not size:
        return np.empty(0, np.uint32)
    mixed = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        mixed += codes[i:len(codes) - size + 1 + i] * _PLACES[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * _PLACES[0] >> np.uint64(32)).astype(np.uint32))


def signature(codes: np.ndarray) -> np.ndarray:
    """The smallest 32-bit number of the shingles in each order."""
    least = np.full(ORDERS, _NOTHING, np.uint64)
    for at in range(0, len(codes), BLOCK):
        ordered = _FACTORS * codes[at:at + BLOCK].astype(np.uint64) + _OFFSETS >> np.uint64(32)
        np.minimum(least, ordered.min(axis=1), out=least)
    return least.astype(np.uint32)


def _fingerprint(least: np.ndarray) -> bytes:
    return ((least[::2] & 15) << 4 | least[1::2] & 15).astype(np.uint8).tobytes()


def fingerprint(text: bytes) -> bytes:
    """Fingerprint of one text, four bits for each order."""
    return _fingerprint(signature(shingles(text)))


def fingerprints(text: Column) -> Column:
    """Fingerprints, one hex digit for each order, of a column of texts as bytes."""
    return per_text(lambda texts: [*map(fingerprint, texts)], "binary", pa.binary())(text)


def likeness(one: Column, two: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts of two fingerprint columns."""
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), ORDERS // 2) for x in (left, right))
        equal = ((a ^ b) >> 4 == 0).mean(axis=1) / 2 + ((a ^ b) & 15 == 0).mean(axis=1) / 2
        # One in 16 agrees by chance.
        return pa.array(np.maximum(0, (equal * 16 - 1) / 15))

    return F.arrow_udf(run, "double")(one, two)


def _describe(texts: pa.Array) -> pa.Array:
    marks, digests, bands, sizes = [], [], [], []
    for at in range(0, len(texts), SLICE_ROWS):
        for text in texts.slice(at, SLICE_ROWS).to_pylist():
            codes = shingles(text)
            least = signature(codes)
            sizes.append(len(codes))
            marks.append(_fingerprint(least))
            digests.append(xxhash.xxh3_128_digest(codes.tobytes()))
            bands.append([xxhash.xxh3_64_intdigest(part.tobytes(), i) - (1 << 63)
                          for i, part in enumerate(least.reshape(BANDS, BAND_ROWS))] if len(codes) else [])
    return pa.StructArray.from_arrays([pa.array(marks, pa.binary()), pa.array(digests, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.int32())],
                                      ["fingerprint", "digest", "bands", "size"])


def _listed(ids: DataFrame, column: Column) -> Column:
    """Whether ``column`` may be among the ids in the only column of ``ids``; certain if it says no.

    Every task gets one bit for each of FILTER_BITS hash values, whatever the
    number of ids, so that other rows need not be sent to a join.  With very
    many ids it lets more rows pass, and nothing else changes.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))

    # At most one row for every 64 bits.
    words = (ids.select(place(F.col(ids.columns[0])).alias("place"))
             .selectExpr("shiftright(place, 6) AS word", "shiftleft(1L, int(place % 64)) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    def find(places: pa.Array) -> pa.Array:
        there = places.to_numpy()
        return pa.array(shared.value[there >> 6] >> (there & 63) & 1 == 1)

    return F.arrow_udf(find, "boolean")(place(column))


def _codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the shingles of their ``body`` as ``codes``, without those whose shingles do not have the ``digest``."""
    for batch in batches:
        kept, found = [], []
        for i, (text, digest) in enumerate(zip(batch["body"], batch["digest"])):
            codes = shingles(text.as_py())
            if xxhash.xxh3_128_digest(codes.tobytes()) == digest.as_py():
                kept.append(i)
                found.append(codes.view(np.int32))
        rows = batch.select(_PLACED).take(pa.array(kept, pa.int64()))
        yield pa.record_batch([*rows.columns, pa.array(found, pa.list_(pa.int32()))], [*_PLACED, "codes"])


def _holders(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sets' members numbered from 0; and, in ascending order of these numbers, the sets and the numbers they hold."""
    members = sets.flatten().to_numpy()
    order = np.argsort(members, kind="stable")
    held = np.cumsum(np.diff(members[order], prepend=members[order[:1]]) != 0, dtype=np.int32)
    codes = np.empty_like(held)
    codes[order] = held
    return codes, np.repeat(np.arange(len(sets), dtype=np.int32), sets.value_lengths())[order], held


def _connecting(sets: pa.ListArray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets, by position, that connect all sets which any similar sets connect."""
    sizes = sets.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes, owners, held = _holders(sets)
    kinds = np.arange(held.max(initial=-1) + 2, dtype=np.int32)
    unseen = np.ones(len(sizes), bool)
    left = indexed = len(sizes)
    bounds = np.searchsorted(held, kinds)
    one, two = [], []
    for first in range(len(sizes)):
        waiting = [first] if unseen[first] else []
        left -= len(waiting)
        unseen[first] = False
        while waiting and left:
            if left <= indexed // 2:
                # Sets already connected need not be found again.
                kept = unseen[owners]
                owners, held, indexed = owners[kept], held[kept], left
                bounds = np.searchsorted(held, kinds)
            at = waiting.pop()
            own = codes[starts[at]:starts[at + 1]]
            begin, end = bounds[own], bounds[own + 1]
            there = end > begin
            holders = [owners[i:j] for i, j in zip(begin[there].tolist(), end[there].tolist())]
            common = np.bincount(np.concatenate(holders), minlength=len(sizes)) if holders else np.zeros(len(sizes), int)
            near = np.flatnonzero(unseen & (common >= least * (sizes[at] + sizes - common)))
            unseen[near] = False
            left -= len(near)
            waiting += near.tolist()
            one.append(np.full(len(near), at))
            two.append(near)
    return tuple(np.concatenate(x) if x else np.empty(0, int) for x in (one, two))


def _links(sets: DataFrame, least: float) -> DataFrame:
    """``(src, dst)``: links between similar texts of a crowd, enough to connect all that are connected.

    ``sets`` has ``node``, its ``codes``, its ``crowd``, the number of
    ``blocks`` in the crowd and the node's own ``block``.
    """
    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        one, two = _connecting(table["codes"].combine_chunks(), least)
        return pa.table({"src": nodes[one], "dst": nodes[two]})

    # Every block meets every other one; a single block meets itself.
    return (sets.withColumn("other", F.explode(F.expr("filter(sequence(0L, blocks - 1), b -> b != block OR blocks = 1)")))
            .select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "codes")
            .groupBy("crowd", "low", "high").applyInArrow(compare, "src long, dst long"))


def near_copies(docs: DataFrame, least: float = LEAST_SIMILARITY, id_column: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per row: its id, ``fingerprint`` and ``component_id``.

    Groups are the connected components of pairs whose shingles have a
    Jaccard similarity of ``least`` or more.
    """
    with small_batches(docs.sparkSession):
        body = text_column(docs, text)
        made = F.arrow_udf(_describe, "fingerprint binary, digest binary, bands array<long>, size int")(body)
        rows = staged(docs.select(docs[id_column].alias(id_column), made.alias("made"))
                      .select(id_column, "made.*", F.monotonically_increasing_id().alias("row")), "minhash")
        # One node for all texts with equal shingles.
        nodes = staged(rows.groupBy("digest").agg(F.min("row").alias("node"), F.min(id_column).alias("least_id")), "minhash-nodes")
        # Should a copy pass the filter too, it is compared for nothing.
        entered = rows.where(_listed(nodes.select("node"), F.col("row"))).select(
            F.col("row").alias("node"), "size", F.explode("bands").alias("band"))
        shared = staged(entered.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                        .where("leader < last").select("band", "leader"), "minhash-shared")
        crowds = connected_components(entered.where(_listed(shared.select("band"), F.col("band"))).join(shared, "band")
                                      .select(F.col("node").alias("src"), F.col("leader").alias("dst")))
        # The texts in question are found again by id and digest.
        asked = staged(crowds.withColumnRenamed("label", "crowd")
                       .join(rows.select(F.col("row").alias("node"), F.col(id_column).alias("wanted_id"), "digest", "size"), "node"),
                       "minhash-crowds")
        large = asked.groupBy("crowd").agg(F.ceil(F.greatest(F.sum("size") / CROWD_BLOCK, F.count("*") / CROWD_TEXTS)).alias("blocks")
                                           ).where("blocks > 1")
        wanted = staged(asked.join(large, "crowd", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
                        .select("node", "wanted_id", "digest", "crowd", "blocks",
                                F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")), "minhash-wanted")
        found = (docs.select(docs[id_column].alias("found_id"), body.alias("body"))
                 .where(_listed(wanted.select("wanted_id"), F.col("found_id")))
                 .join(wanted, F.col("found_id").eqNullSafe(F.col("wanted_id")))
                 .select(*_PLACED, "digest", "body"))
        # One step reads and filters: a condition on a function's result would have it run twice, in a worker of its own.
        sets = (found.mapInArrow(_codes_of, "node long, crowd long, blocks long, block long, codes array<int>")
                .dropDuplicates(["node"]))
        grouped = connected_components(_links(sets, least))

    owners = nodes.join(grouped, "node", "left").select("digest", "least_id", F.coalesce("label", "node").alias("label"))
    heads = owners.groupBy("label").agg(F.min("least_id").alias("component_id"))
    return (rows.select(id_column, "fingerprint", "digest")
            .join(owners.join(heads, "label").select("digest", "component_id"), "digest")
            .select(id_column, "fingerprint", "component_id"))
