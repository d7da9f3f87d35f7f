"""Near-duplicate vectors by hashing to the E8 lattice.

Each hash table projects the vectors, scaled to length one, at random onto
eight dimensions and decodes them to the nearest point of the lattice E8,
the densest packing there.  A vector is entered in its own cell and in the
neighbouring cells it lies closest to, so a near pair shares a cell of some
table with high probability.  Vectors in one cell are compared by cosine.

To find the groups it is enough to compare vectors that are not connected
yet; in a cell full of near copies, that is one comparison a vector, and the
cell reports one edge a vector rather than all pairs.  Links are then
counted inside each group, where alone they can be, by comparing blocks of
bounded size; a count leaves the task, the pairs do not.  Cells and groups
of any size are dealt out in such blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import staged, whole_groups
from tracewise.llm.vectors import for_each_length, lengths, matrix, usable_vectors
from tracewise.operators.components import connected_components

LEAST_COSINE = 0.9
TABLES = 12
PROBES = 3
# Standard deviation of a projected coordinate, in units of the lattice: larger means finer cells.
SCALE = 1.0
BLOCK = 2048
SEED = 3


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + half)


NEIGHBOURS = _shortest()


def decode(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight numbers.

    E8 is the integer points with an even sum and the same shifted by one half.
    """
    def even(rows: np.ndarray) -> np.ndarray:
        near = np.rint(rows)
        off = rows - near
        # Where the sum is odd, the coordinate that was rounded furthest goes the other way.
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    one, two = even(points), even(points - 0.5) + 0.5
    closer = ((points - one) ** 2).sum(axis=1) <= ((points - two) ** 2).sum(axis=1)
    return np.where(closer[:, None], one, two)


def cells(rows: np.ndarray) -> np.ndarray:
    """For each vector, the keys of its cells in all tables."""
    random = np.random.default_rng(SEED)
    unit, found = rows / lengths(rows)[:, None], []
    for _ in range(TABLES):
        places = unit @ random.normal(0, SCALE, (rows.shape[1], 8))
        odd = random.integers(1, 2 ** 62, 9) * 2 + 1
        home = decode(places)
        closest = np.argpartition(-((places - home) @ NEIGHBOURS.T), PROBES, axis=1)[:, :PROBES]
        for cell in (home, *(home + NEIGHBOURS[closest[:, i]] for i in range(PROBES))):
            found.append((np.rint(cell * 2).astype(np.int64) * odd[:8]).sum(axis=1) ^ odd[8])
    return np.stack(found, axis=1)


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key into pairs of blocks of about BLOCK rows.

    Adds ``task``, equal for the rows of one pair of blocks, and ``side``: 0
    or 1 where two blocks are to be compared, NULL where one is with itself.
    """
    sized = (rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key))).where("n > 1")
             .withColumn("blocks", F.expr(f"(n + {BLOCK - 1}) div {BLOCK}"))
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    return (sized.withColumn("task", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.expr("if(own = other, null, int(own > other))"))
            .drop("n", "blocks", "own", "other")
            .repartition("task").sortWithinPartitions("task"))


def _joined(labels: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Labels after linking each node of ``one`` with that of ``two``."""
    while (labels[one] != labels[two]).any():
        least = np.minimum(labels[one], labels[two])
        for side in (labels[one], labels[two]):
            np.minimum.at(labels, side, least)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _connect(tables: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(tables, "task"):
        tasks, rows = table["task"].to_numpy(), matrix(table["vector"])
        rows /= lengths(rows)[:, None]
        ids, node = np.unique(table["vec_id"].to_numpy(), return_inverse=True)
        labels, at, step = np.arange(len(ids)), np.arange(len(tasks)), 0
        while len(at):
            step += 1
            at = at[at + step < len(tasks)]
            at = at[tasks[at] == tasks[at + step]]
            # Only vectors that nothing connects yet.
            new = at[labels[node[at]] != labels[node[at + step]]]
            near = new[np.einsum("ij,ij->i", rows[new], rows[new + step]) >= least]
            labels = _joined(labels, node[near], node[near + step])
        moved = np.flatnonzero(labels != np.arange(len(ids)))
        yield pa.record_batch({"src": ids[moved], "dst": ids[labels[moved]]})


def _count(tables: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(tables, "task"):
        tasks, ids, rows = table["task"].to_numpy(), table["vec_id"].to_numpy(), matrix(table["vector"])
        rows /= lengths(rows)[:, None]
        side = table["side"].to_numpy().astype(float)
        links = np.zeros(len(ids), np.int64)
        starts = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1]]))
        for low, high in zip(starts, [*starts[1:], len(tasks)]):
            part = np.arange(low, high)
            if np.isnan(side[low]):
                links[part] += (rows[part] @ rows[part].T >= least).sum(axis=1) - 1
            else:
                one, two = part[side[part] == 0], part[side[part] == 1]
                near = rows[one] @ rows[two].T >= least
                links[one] += near.sum(axis=1)
                links[two] += near.sum(axis=0)
        yield pa.record_batch({"vec_id": ids, "n_links": links})


def _linked(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``(vec_id, n_links, label)`` of the vectors that have links; all vectors are of one length."""
    vectors = staged(vectors, "vectors")

    def keys(column: pa.Array) -> pa.Array:
        return pa.array(list(cells(matrix(column))), pa.list_(pa.int64()))

    entered = vectors.withColumn("cell", F.explode(F.array_distinct(F.arrow_udf(keys, "array<long>")("vector"))))
    edges = in_blocks(entered, "cell").select("task", "vec_id", "vector").mapInArrow(
        lambda batches: _connect(batches, least_cosine), "src long, dst long")
    groups = connected_components(edges)
    members = vectors.join(groups, F.col("vec_id") == F.col("node")).select("label", "vec_id", "vector")
    links = (in_blocks(members, "label").select("task", "side", "vec_id", "vector")
             .mapInArrow(lambda batches: _count(batches, least_cosine), "vec_id long, n_links long")
             .groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))
    return links.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")


def near_duplicate_vectors(table: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per id.

    Unusable vectors (see :func:`usable_vectors`) link with nothing, and
    vectors of different lengths not with each other.
    """
    per_id = for_each_length(usable_vectors(table), lambda vectors: _linked(vectors, least_cosine))
    component = F.coalesce("label", "vec_id")
    return (table.select("vec_id").distinct().join(per_id, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
