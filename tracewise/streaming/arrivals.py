"""Which reply files have arrived in full, while their lines come in.

Spark keeps one small state for each file: how many lines it has and what its
last line so far announces.  Each micro-batch writes the files it has changed
to a folder of its own, and the newest entry of a file tells how it stands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TRAILER = "TRL,"
# Lines that the trailer does not count: the header and itself.
EDGES = 2
_PROGRESS = "file_name string, lines long, announced long, last_arrival timestamp, batch_id long"


def track_arrivals(line_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start counting the lines of each reply file; see :func:`arrivals`."""
    count = F.get(F.split("line", ","), 1)
    announced = F.when(F.startswith("line", F.lit(TRAILER)) & count.rlike(r"^[+-]?[0-9]+\z"), count.try_cast("bigint"))
    seen = (line_stream.select("file_name", F.struct("line_no", announced.alias("announced")).alias("line"),
                               F.current_timestamp().alias("at"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.max("line").alias("last"), F.max("at").alias("last_arrival"))
            .select("file_name", "lines", "last.announced", "last_arrival"))

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (seen.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def _newest(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.schema(_PROGRESS).parquet(out_dir)
    newest = F.max_by(F.struct("lines", "announced", "last_arrival"), "batch_id")
    missing = F.col("announced") + EDGES - F.col("lines")
    return (rows.groupBy("file_name").agg(newest.alias("now")).select("file_name", "now.*")
            .withColumn("missing", missing).withColumn("complete", F.coalesce(missing == 0, F.lit(False))))


def arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per reply file: ``lines`` arrived, lines ``announced`` by its trailer, how many are ``missing``, and whether it is ``complete``."""
    return _newest(spark, out_dir).select("file_name", "lines", "announced", "missing", "complete")


def overdue(spark: SparkSession, out_dir: str, wait: dt.timedelta, now: dt.datetime | None = None) -> DataFrame:
    """The incomplete files that have had no new line for longer than ``wait``."""
    moment = F.lit(now) if now else F.current_timestamp()
    return _newest(spark, out_dir).where(~F.col("complete") & (F.col("last_arrival") < moment - F.lit(wait)))


# Expected-result SQL (DuckDB dialect) stating how the files stand once all lines are there, used to test the stream.
ARRIVED_FILES_SQL = """
WITH f AS (SELECT file_name, count(*) AS lines, arg_max(line, line_no) AS last FROM trace_response_lines GROUP BY file_name),
a AS (SELECT *, CASE WHEN starts_with(last, 'TRL,') THEN TRY_CAST(nullif(regexp_extract(split_part(last, ',', 2), '^[+-]?[0-9]+$'), '')
                AS BIGINT) END AS announced FROM f)
SELECT file_name, lines, announced, announced + 2 - lines AS missing, coalesce(announced + 2 = lines, false) AS complete FROM a
"""
