"""Identity clusters: patients linked through shared national numbers.

Two patients sharing a national number (spaces ignored) may be one person
recorded twice; links are transitive, so clusters are the connected
components of the sharing relation.

The relation is never expanded into all pairs.  Each number instead links
its patients to the number's smallest patient (a star, linear in size), and
:func:`tracewise.operators.components.connected_components` joins the stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.cohort import IDENTIFIER_GROUPS
from tracewise.operators.components import connected_components


def number_links(numbers: DataFrame, group_id: int = IDENTIFIER_GROUPS["nhs_no"]) -> DataFrame:
    """Edges ``(src, dst)`` tying each patient of a number to its smallest patient."""
    keyed = (numbers.where(F.col("number_group_id") == group_id)
             .select("patient_id", F.translate(F.col("number"), " ", "").alias("key"))
             .where(F.col("key").isNotNull() & (F.col("key") != "") & F.col("patient_id").isNotNull())
             .distinct())
    hubs = keyed.groupBy("key").agg(F.min("patient_id").alias("hub"))
    return (keyed.join(hubs, "key")
            .where(F.col("patient_id") != F.col("hub"))
            .select(F.col("patient_id").alias("src"), F.col("hub").alias("dst"))
            .distinct())


def identity_clusters(numbers: DataFrame, group_id: int = IDENTIFIER_GROUPS["nhs_no"]) -> DataFrame:
    """One row per patient in a cluster of two or more: its cluster and size."""
    labels = connected_components(number_links(numbers, group_id))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("patient_id"), F.col("label").alias("cluster_id"), "cluster_size")
