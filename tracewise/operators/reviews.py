"""Earlier review decisions, carried over to findings that are still the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.reconcile import FINDING_COLUMNS


def with_past_reviews(findings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every finding with its latest ``decision`` and the ``reviewed_run`` it is from.

    A decision holds for a finding with the same patient, category, message
    and values.  Where reviewers of the latest run disagree, it is NULL.
    """
    runs = (outcomes.where(F.col("decision").isNotNull()).groupBy(*FINDING_COLUMNS, "run_date")
            .agg(F.min("decision").alias("least"), F.max("decision").alias("greatest")))
    latest = runs.groupBy(*[F.col(c).alias(f"past_{c}") for c in FINDING_COLUMNS]).agg(
        F.max(F.struct("run_date", "least", "greatest")).alias("past"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"past_{c}")) for c in FINDING_COLUMNS))
    return findings.join(latest, same, "left").select(
        *FINDING_COLUMNS,
        F.when(F.col("past.least") == F.col("past.greatest"), F.col("past.least")).alias("decision"),
        F.col("past.run_date").alias("reviewed_run"))
