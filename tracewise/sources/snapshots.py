"""The audit snapshot store: one partition of text rows per run date.

A snapshot records exactly what was sent for tracing on a run date, so the
reply can be reconciled against it later.  The store is partitioned by
``run_date``; saving a run overwrites only that run's partition (dynamic
partition overwrite), so a same-day rerun replaces itself and every other
run stays as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions import blank_to_null
from tracewise.sources import schemas
from tracewise.sources.tables import read_written


def _date_lit(run_date) -> Column:
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date).cast("date")


def latest_run(snapshots: DataFrame, run_date=None) -> DataFrame:
    """Rows of one run: ``run_date`` if given, else the greatest run present.

    The greatest run is a scalar subquery, so on a partitioned store only
    that run's files are read.
    """
    if run_date is None:
        target = snapshots.select(F.max("run_date")).scalar()
    else:
        target = _date_lit(run_date)
    return snapshots.where(F.col("run_date") == target)


def snapshot_read(snapshots: DataFrame, run_date=None) -> DataFrame:
    """The eleven text columns of one run, empty text as NULL, repeats kept."""
    run = latest_run(snapshots, run_date)
    return run.select(*[blank_to_null(F.col(c)).alias(c) for c in schemas.SNAPSHOT_COLUMNS])


def to_snapshot_text(cohort: DataFrame) -> DataFrame:
    """Cohort rows as snapshot text: ids and gender in decimal, dates ``yyyy-MM-dd``."""
    cols = []
    for field in schemas.COHORT.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast("string").alias(field.name))
    return cohort.select(*cols)


def snapshot_write(cohort: DataFrame, store_path: str, run_date, fmt: str = "parquet") -> None:
    """Save ``cohort`` as the snapshot of ``run_date``.

    Only the ``run_date`` partition is replaced; other runs are untouched.
    """
    rows = to_snapshot_text(cohort).withColumn("run_date", _date_lit(run_date))
    writer = (rows.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("run_date"))
    if fmt == "csv":
        writer.options(header=True, escape='"', emptyValue='""',
                       ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(store_path)
    else:
        writer.format(fmt).save(store_path)


def import_snapshots(snapshots: DataFrame, store_path: str, fmt: str = "parquet") -> None:
    """Load existing snapshot rows (all runs) into a partitioned store.

    Used once when moving an unpartitioned snapshot table into the store;
    partitions of the runs present in ``snapshots`` are replaced.  Rows are
    not regrouped by run first: that would send a whole run to one task.
    Each task writes its own files for the runs it holds.
    """
    text = snapshots.select(*schemas.SNAPSHOT_COLUMNS, "run_date")
    writer = (text.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("run_date"))
    if fmt == "csv":
        writer.options(header=True, escape='"', emptyValue='""',
                       ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(store_path)
    else:
        writer.format(fmt).save(store_path)


def open_store(spark: SparkSession, store_path: str, fmt: str = "parquet") -> DataFrame:
    """All runs of a snapshot store, with the declared snapshot schema."""
    return read_written(spark, store_path, schemas.AUDIT_SNAPSHOTS, fmt).select(
        *schemas.SNAPSHOT_COLUMNS, "run_date")
