"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import staged


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None,
                    rows: int) -> DataFrame:
    """Up to ``rows`` documents, half of them of each label, as a stored table.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; ``learn_from`` is
    a condition on ``doc_id`` that labels must meet to be looked at at all.
    Which documents are drawn depends on a hash of their id, not on where
    they lie.  The result has the documents' columns and ``target``; labels
    that are NULL, contradict each other or lack a document are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("target")).dropna()
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy("doc_id").agg(F.min("target").alias("target"), F.max("target").alias("most"))
    known = known.where("target = most").drop("most")
    halves = [known.where(F.col("target") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
              for value in (0, 1)]
    # The chosen ids are at most `rows` pairs of numbers.
    chosen = F.broadcast(halves[0].unionByName(halves[1]).withColumnRenamed("doc_id", "chosen_id"))
    inputs = docs.select(*(docs[c] for c in docs.columns if c not in ("target", "chosen_id")))
    return staged(inputs.join(chosen, F.col("doc_id") == F.col("chosen_id")).drop("chosen_id"), "sample")
