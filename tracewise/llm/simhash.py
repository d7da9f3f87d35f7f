"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; a bit is set if it is set in more than half of
the XXH64 hashes of the text's word shingles, repeats included.  Two texts
are linked when their fingerprints differ in at most ``max_distance`` bits,
and groups are the connected components of these links.

Fingerprints are cut into ``max_distance + 2`` blocks, so a close pair
agrees on at least two whole blocks: joining on every pair of blocks finds
all of them.  Equal fingerprints are one node from the start, so exact
copies never meet each other in a join.  Where very many fingerprints agree
on two blocks, comparing them pairwise would be quadratic; these are linked
through shared neighbours instead.  Two fingerprints are within ``2 * r``
bits exactly if some third value is within ``r`` bits of both, so each
proposes all values within half the distance and is tied to the smallest
fingerprint that proposes the same value.  That is exact and linear.

Defined results: a text without words (NULL, empty, blank) has fingerprint
zero and is linked like any other; repeated rows stay, one result each; a
group's id is its smallest document id, NULL only if it has none.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import fresh, per_text, staged, text_column, words
from tracewise.operators.components import connected_components

BITS = 64
SEED = 42
# From this many fingerprints on, a block is linked through shared neighbours.
CROWDED = 2000


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hash_of = xxhash.xxh64_intdigest
        hashes = [hash_of(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    table = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.unpackbits(table, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint column of a column of texts as bytes."""
    return per_text(lambda texts: [fingerprint(t, shingle) for t in texts], "long", pa.int64())(text)


def _block_masks(max_distance: int) -> list[int]:
    """For every pair of blocks, the mask of their bits as a signed number."""
    cuts = [BITS * k // (max_distance + 2) for k in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [x - (1 << BITS) if x >> (BITS - 1) else x
            for x in (a | b for a, b in combinations(blocks, 2))]


def _neighbours(values: DataFrame, radius: int) -> DataFrame:
    """``(fp, near)``: every value within ``radius`` bits of each fingerprint."""
    out = values.select("fp", F.col("fp").alias("near"), F.lit(-1).alias("last"))
    for _ in range(radius):
        # Flip one more bit above the last flipped one, or none any more.
        more = F.expr(f"sequence(last + 1, {BITS})")
        out = (out.withColumn("bit", F.explode(more))
               .select("fp", F.expr(f"if(bit = {BITS}, near, near ^ shiftleft(1L, bit))").alias("near"),
                       F.expr(f"if(bit = {BITS}, {BITS - 1}, bit)").alias("last")))
    return out.select("fp", "near")


def close_links(values: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Edges whose components are those of all pairs within ``max_distance`` bits.

    ``values`` has distinct fingerprints in column ``fp``.  The distance must
    be even, as crowded blocks meet at half of it.
    """
    if max_distance % 2:
        raise ValueError("the largest distance must be even")
    keys = F.array(*(F.struct(F.lit(k).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                     for k, m in enumerate(_block_masks(max_distance))))
    together = Window.partitionBy("blocks", "part")
    keyed = (values.select("fp", F.inline(keys))
             .withColumn("n", F.count(F.lit(1)).over(together)).where("n > 1"))
    left = keyed.where(F.col("n") <= crowded)
    right = left.select("blocks", "part", F.col("fp").alias("other"))
    pairs = (left.join(right, ["blocks", "part"])
             .where((F.col("fp") < F.col("other"))
                    & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance))
             .select(F.col("fp").alias("src"), F.col("other").alias("dst")))
    dense = _neighbours(keyed.where(F.col("n") > crowded).select("fp").distinct(), max_distance // 2)
    shared = dense.groupBy("near").agg(F.min("fp").alias("least"))
    through = (dense.join(shared, "near").where(F.col("fp") != F.col("least"))
               .select(F.col("fp").alias("src"), F.col("least").alias("dst")))
    return pairs.unionByName(through)


def simhash_groups(docs: DataFrame, shingle: int, max_distance: int, id_column: str = "doc_id",
                   text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Columns named in ``keep`` are carried along.
    """
    rows = staged(docs.select(docs[id_column].alias(id_column), *(docs[c] for c in keep),
                              fingerprints(text_column(docs, text), shingle).alias("fp")), "simhash")
    linked = connected_components(close_links(rows.select("fp").distinct(), max_distance))
    owners = (rows.groupBy("fp").agg(F.min(id_column).alias("least"))
              .join(linked.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least", F.coalesce("label", "fp").alias("label")))
    heads = owners.groupBy("label").agg(F.min("least").alias("component_id"))
    # One row per fingerprint, so a fingerprint with very many copies can be split.
    by_value = owners.join(heads, "label").select("fp", "component_id")
    # F.lower first loads Unicode's case tables, seconds in every executor; six letters need none.
    digits = F.translate(F.hex("fp"), "ABCDEF", "abcdef")
    return rows.join(by_value, "fp").select(
        id_column, *keep, F.lpad(digits, 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """The documents without near duplicates: of each group, one row stays.

    It is the row with the group's smallest id; among rows that share it, the
    one with the smallest hash of all its columns.
    """
    key = fresh(docs, "row_hash")
    tagged = docs.withColumn(key, F.xxhash64(*(docs[c] for c in docs.columns)))
    groups = simhash_groups(tagged, shingle, max_distance, keep=(key,))
    # Groups of rows without any id are told apart by fingerprint.
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    heads = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy(group.alias("g")).agg(F.min(key).alias(key))
             .select(F.col(key)).distinct())
    return (tagged.join(heads, key, "left_semi").dropDuplicates([key]).drop(key))
