"""Versions of the demographics table as dates of death are written to it.

The table itself is stored once.  Each traced run adds its small change set,
and a version is nothing but the list of runs whose changes count.  Reading
merges them: a patient's empty dates of death get the date of the earliest
counting run that has one, as if the runs had been written in their order.
So a run can be withdrawn at any time: later runs' dates that it had kept out
then stand, and nobody else's edits are touched.

A version exists once its entry is written, which is one small file and the
last step.  Whatever fails before leaves all versions as they were, and
nothing is ever overwritten.  A version that is read often can be stored
whole; its entry then names the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators.writeback import TRACE_USER_ID, apply_death_dates
from tracewise.sources import schemas

_ENTRY = "version long, runs array<struct<run_date: date, changes: string>>, base string, whole string"


def _stored(df: DataFrame, store: str, kind: str) -> str:
    name = f"{kind}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{store}/{name}")
    return name


def _entries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_ENTRY).parquet(f"{store}/versions")


def _entry(spark: SparkSession, store: str, version: int | None):
    found = _entries(spark, store)
    found = found.where(F.col("version") == version) if version is not None else found.orderBy(F.desc("version"))
    return found.first()


def _publish(spark: SparkSession, store: str, version: int, runs: list, base: str, whole: str | None) -> int:
    entry = spark.createDataFrame([(version, runs, base, whole)], _ENTRY)
    entry.coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return version


def start(demographics: DataFrame, store: str) -> int:
    """Store the table as it is, as version 0."""
    table = _stored(demographics, store, "table")
    return _publish(demographics.sparkSession, store, 0, [], table, table)


def write_run(changes: DataFrame, store: str, run_date: dt.date) -> int:
    """Add a run's change set ``(patient_id, date_of_death)`` as a new version; a run written before is replaced."""
    spark = changes.sparkSession
    last = _entry(spark, store, None)
    added = (run_date, _stored(changes.select("patient_id", "date_of_death"), store, "changes"))
    runs = [tuple(r) for r in last.runs if r.run_date != run_date] + [added]
    return _publish(spark, store, last.version + 1, runs, last.base, None)


def withdraw_run(spark: SparkSession, store: str, run_date: dt.date | None) -> int:
    """A new version, stored whole, in which a run's changes no longer count."""
    last = _entry(spark, store, None)
    runs = [tuple(r) for r in last.runs if r.run_date != run_date]
    table = _stored(_merged(spark, store, last.base, runs), store, "table")
    return _publish(spark, store, last.version + 1, runs, last.base, table)


def store_whole(spark: SparkSession, store: str) -> int:
    """The latest version once more, stored whole, so that reading it merges nothing."""
    return withdraw_run(spark, store, None)


def _merged(spark: SparkSession, store: str, base: str, runs: list[tuple]) -> DataFrame:
    table = spark.read.schema(schemas.PATIENT_DEMOGRAPHICS).parquet(f"{store}/{base}")
    if not runs:
        return table
    sets = None
    for run_date, name in runs:
        one = (spark.read.schema("patient_id long, date_of_death date").parquet(f"{store}/{name}")
               .withColumn("applied_at", F.lit(run_date).cast("timestamp_ntz")))
        sets = sets.unionByName(one) if sets else one
    first = sets.groupBy("patient_id").agg(F.min(F.struct("applied_at", "date_of_death")).alias("c")).select("patient_id", "c.*")
    return apply_death_dates(table, first, TRACE_USER_ID, stamp_column="applied_at")


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The table as of a version, by default the latest."""
    entry = _entry(spark, store, version)
    if entry.whole:
        return spark.read.schema(schemas.PATIENT_DEMOGRAPHICS).parquet(f"{store}/{entry.whole}")
    return _merged(spark, store, entry.base, [tuple(r) for r in entry.runs])
