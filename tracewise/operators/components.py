"""Connected components of an edge table of any shape and size.

The graph is contracted by two alternating steps.  The *large-star* step
links every larger neighbour of a node to the smallest node around it; the
*small-star* step links a node and its smaller neighbours to the smallest
of them.  Both keep the components as they are and only ever replace edges,
so the table does not grow, and after a number of rounds that is
logarithmic in practice, even for long chains, every node points straight
at the smallest node of its component.

Each step is a grouped minimum (combined map-side) and an equi-join that
adaptive execution can split, so a node with very many neighbours does not
end up in one task.  Every round is written to the shared work folder and
read back: the plan and Spark's size estimates start afresh, and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    return (down.join(least, "src").where(F.col("dst") != F.col("least"))
            .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(least.select("src", F.col("least").alias("dst"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each node's component.

    ``edges`` has two columns ``src`` and ``dst`` of one orderable type;
    direction, repeats and self-loops do not matter, and edges with a NULL
    end are ignored.  Nodes without an edge to another node are not listed.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    current = (edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    seen, step = None, 0
    while True:
        path = f"{root}/{step}"
        current.write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        now = _fingerprint(current)
        if now == seen or now[0] == 0:
            break
        seen, step = now, step + 1
        current = _small_star(_large_star(current).distinct()).distinct()
    roots = current.select(F.col("dst").alias("node")).distinct().withColumn("label", F.col("node"))
    return current.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(roots)
