"""What was known of a patient on an earlier date.

A fact holds from its date until a newer one replaces it, so a finding of a
past run belongs to the facts that were newest then.  The runs are few: each
fact is first given the earliest run that could know it, and per patient and
run only the best fact stays, which Spark limits before the shuffle.  So a
patient with very many facts brings no more to the join than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.operators.cohort import HOSPITAL_TYPE, source_filter


def _best(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` the fact with the newest ``since``; ties go to the smaller ``value``, NULL last."""
    order = Window.partitionBy(*keys).orderBy(F.col("since").desc(), F.col("value").asc_nulls_last())
    return facts.withColumn("nth", F.row_number().over(order)).where("nth = 1").drop("nth")


def as_of(asked: DataFrame, facts: DataFrame, runs: list[dt.date], name: str) -> DataFrame:
    """``asked`` ``(patient_id, run_date)`` with ``name``: the value that was newest at the end of that day.

    ``facts`` has ``patient_id``, ``since`` and ``value``; facts without a
    date never count.  ``runs`` lists the run dates in ascending order.
    """
    day = F.to_date("since")
    known_at = F.element_at(F.filter(F.array(*(F.lit(run) for run in runs)), lambda run: run >= day), 1)
    dated = facts.where(F.col("since").isNotNull() & (day <= F.lit(runs[-1])))
    newest = _best(dated.withColumn("known_at", known_at), ["patient_id", "known_at"])
    found = _best(asked.join(newest, "patient_id").where("known_at <= run_date"), ["patient_id", "run_date"])
    return asked.join(found.select("patient_id", "run_date", F.col("value").alias(name)), ["patient_id", "run_date"], "left")


def findings_in_past_context(outcomes: DataFrame, numbers: DataFrame, care_groups: DataFrame,
                             addresses: DataFrame) -> DataFrame:
    """Each reviewed finding with the hospital and postcode that were current at its run."""
    columns = ["patient_id", "category", "message", "run_date", "decision"]
    # One row for each run.
    runs = [r.run_date for r in outcomes.select("run_date").distinct().orderBy("run_date").collect()]
    if not runs:
        return outcomes.select(*columns, F.lit("").alias("hospital"), F.lit("").alias("postcode"))
    hospitals = care_groups.where(F.col("type") == HOSPITAL_TYPE).select(F.col("id").alias("number_group_id"), F.col("name").alias("value"))
    stays = numbers.join(hospitals, "number_group_id").select("patient_id", F.col("created_date").alias("since"), "value")
    homes = source_filter(addresses).select("patient_id", F.col("modified_date").alias("since"), F.col("postcode").alias("value"))
    asked = outcomes.select("patient_id", "run_date").distinct()
    known = as_of(asked, stays, runs, "hospital").join(as_of(asked, homes, runs, "postcode"), ["patient_id", "run_date"])
    return outcomes.select(*columns).join(known, ["patient_id", "run_date"], "left").select(*columns, "hospital", "postcode")


# Expected-result SQL (DuckDB dialect, tables registered as views under their own names), used to test the plan.
FINDINGS_IN_PAST_CONTEXT_SQL = """
SELECT r.patient_id, r.category, r.message, r.run_date, r.decision,
       (SELECT g.name FROM patient_numbers n JOIN care_groups g ON g.id = n.number_group_id AND g.type = 'HOSPITAL'
        WHERE n.patient_id = r.patient_id AND CAST(n.created_date AS DATE) <= r.run_date
        ORDER BY n.created_date DESC, g.name NULLS LAST LIMIT 1) AS hospital,
       (SELECT a.postcode FROM patient_addresses a
        WHERE a.patient_id = r.patient_id AND a.source_type = 'MANUAL' AND CAST(a.modified_date AS DATE) <= r.run_date
        ORDER BY a.modified_date DESC, a.postcode NULLS LAST LIMIT 1) AS postcode
FROM review_outcomes r
"""
