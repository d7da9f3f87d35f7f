"""Reconciling a backlog of raw reply files, each with the snapshot of its own run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions import blank_to_null
from tracewise.operators import reconcile as rec, writeback
from tracewise.sources import responses, schemas
from tracewise.sources.reply_files import file_records
from tracewise.sources.tables import write_table

RUN = "run_date"


def answered_runs(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(file_name, run_date)``: the latest saved run whose date a file's name holds, else NULL."""
    dates = F.regexp_extract_all("file_name", F.lit("(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"), 1)
    named = files.select("file_name", F.explode_outer(dates).alias("day"))
    runs = snapshots.select(RUN).distinct().withColumn("day", F.date_format(RUN, "yyyy-MM-dd"))
    return named.join(runs, "day", "left").groupBy("file_name").agg(F.max(RUN).alias(RUN))


def reply_backlog_job(files: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile every file with its run; returns the dates of death to merge, as written.

    Tables below ``out_dir``: ``unknown_runs`` (files that name no saved
    run), ``records``, ``rejects`` (too short), ``unmatched`` (unknown ids),
    ``traced_data``, ``findings`` and ``death_date_changes``.
    """
    spark = files.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    runs = answered_runs(files, snapshots)
    stored(runs.where(F.col(RUN).isNull()).select("file_name"), "unknown_runs")
    known = runs.where(F.col(RUN).isNotNull())
    records = stored(file_records(files.join(known, "file_name", "left_semi")), "records")
    stored(records.where(F.col("field_count") < responses.MIN_FIELDS), "rejects")

    replies = responses.response_projection(records).join(known, "file_name")
    text = snapshots.select(RUN, *(blank_to_null(F.col(c)).alias(c) for c in schemas.SNAPSHOT_COLUMNS))
    ids = text.select(RUN, F.col("patient_id").alias("record_id")).distinct()
    stored(replies.join(ids, [RUN, "record_id"], "left_anti").select(RUN, "file_name", "line_no", "record_id"),
           "unmatched")
    traced = stored(rec.traced_data(replies, text, (RUN,)), "traced_data")
    stored(rec.findings_in_context(traced).select(RUN, *rec.FINDING_COLUMNS), "findings")
    return stored(writeback.death_date_changes(traced, (RUN,)), "death_date_changes")
