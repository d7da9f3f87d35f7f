"""Each patient's current manual demographics, kept from a stream of edits.

Edits may arrive late and out of order, so nothing is dropped for lateness
(no watermark): the state holds one buffer per patient, the best row seen
so far, and an older edit arriving after a newer one never replaces it.
The best row is the newest by ``modified_date``; among rows of the same
time, the smallest by name, dates, gender and editor, NULL first.  The
choice is a streaming ``min`` over one struct whose first field is the
negated edit time, so the state store keeps a single row per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracewise.operators.cohort import MANUAL
from tracewise.sources import schemas

KEPT = ["first_name", "last_name", "date_of_birth", "date_of_death", "gender",
        "modified_user_id", "modified_date"]


def demographics_stream(spark: SparkSession, landing: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Demographics edits landing as Parquet files, read as a stream."""
    reader = spark.readStream.schema(schemas.PATIENT_DEMOGRAPHICS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _edit_micros(ts: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def current_manual_demographics(edits: DataFrame, source_type: str = MANUAL) -> DataFrame:
    """Per patient, the winning manual row (works on batch and streaming input)."""
    manual = edits.where(F.col("source_type") == F.lit(source_type))
    key = F.struct(F.negative(_edit_micros(F.col("modified_date"))).alias("_newest"),
                   *[F.col(c) for c in KEPT[:-1]], F.col("modified_date"))
    best = manual.groupBy("patient_id").agg(F.min(key).alias("_best"))
    return best.select("patient_id", *[F.col(f"_best.{c}").alias(c) for c in KEPT])


def latest_demographics_stream(edits: DataFrame, out_dir: str,
                               checkpoint_dir: str) -> StreamingQuery:
    """Start maintaining the current rows under ``out_dir``.

    In update mode each micro-batch emits only the patients whose best row
    changed, and writes them to its own partition (``batch_id=<n>``, dynamic
    overwrite, so a retried batch replaces itself).  The table is a log of
    changes; :func:`latest_version` reads the newest entry per patient, so
    no micro-batch rewrites rows it did not change.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))

    return (current_manual_demographics(edits).writeStream
            .outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def latest_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each patient's newest published row (a grouped ``max_by`` over the log)."""
    log = spark.read.parquet(out_dir)
    newest = log.groupBy("patient_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in KEPT]), "batch_id").alias("_row"))
    return newest.select("patient_id", *[F.col(f"_row.{c}").alias(c) for c in KEPT])


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating the final result of the stream, used to test it.
CURRENT_MANUAL_ROWS_SQL = """
SELECT patient_id, first_name, last_name, date_of_birth, date_of_death, gender,
       modified_user_id, modified_date
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY modified_date DESC,
        first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, date_of_birth ASC NULLS FIRST,
        date_of_death ASC NULLS FIRST, gender ASC NULLS FIRST,
        modified_user_id ASC NULLS FIRST) AS rn
      FROM patient_demographics WHERE source_type = 'MANUAL')
WHERE rn = 1
"""
