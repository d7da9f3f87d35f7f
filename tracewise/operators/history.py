"""All snapshot runs in one compact history.

Most rows of a snapshot are those of the run before.  The history therefore
stores changes only: a row, and how often it occurs from a run on, 0 once it
is gone.  A run that brings nothing new adds nothing but its date.  Every run
can be rebuilt from the changes up to it.

The store has one partition for each run, in ``changes``, and the dates of
all runs in ``runs``.  Recording a run again replaces its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.session import partitions_for
from tracewise.sources import schemas

ROW = schemas.SNAPSHOT_COLUMNS
_CHANGES = T.StructType([*schemas.SNAPSHOT_TEXT.fields, T.StructField("copies", T.LongType()),
                         T.StructField("run_date", T.DateType())])


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def record_runs(snapshots: DataFrame, store: str) -> None:
    """Start a history with all runs in ``snapshots``, in one pass over them."""
    dates = snapshots.select("run_date").distinct()
    _append(dates.withColumn("recorded", F.lit(True)), f"{store}/runs")
    # One row for each run.
    place = F.create_map(*[x for i, r in enumerate(dates.orderBy("run_date").collect())
                           for x in (F.lit(r.run_date), F.lit(i))] or [F.lit(None).cast("date"), F.lit(0)])
    by_place = F.map_from_entries(F.transform(F.map_entries(place), lambda e: F.struct(e["value"], e["key"])))
    held = snapshots.groupBy(*ROW, "run_date").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "place", F.element_at(place, F.col("run_date")))
    runs = Window.partitionBy(*ROW).orderBy("place")
    follows = F.lag("place").over(runs).eqNullSafe(F.col("place") - 1)
    begins = ~follows | (F.lag("copies").over(runs) != F.col("copies"))
    gone = F.when(~F.lead("place").over(runs).eqNullSafe(F.col("place") + 1), F.try_element_at(by_place, F.col("place") + 1))
    marked = held.withColumn("begins", begins).withColumn("gone", gone)
    events = F.filter(F.array(F.when(F.col("begins"), F.struct("copies", "run_date")),
                              F.when(F.col("gone").isNotNull(), F.struct(F.lit(0).cast("long").alias("copies"),
                                                                         F.col("gone").alias("run_date")))),
                      lambda e: e.isNotNull())
    _append(marked.select(*ROW, F.inline(events)), f"{store}/changes")


def read_history(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The changes and the run dates of a history."""
    runs = spark.read.schema("recorded boolean, run_date date").parquet(f"{store}/runs").select("run_date")
    return spark.read.schema(_CHANGES).parquet(f"{store}/changes"), runs


def _at(changes: DataFrame, run_date) -> DataFrame:
    """How often each row occurs in a run, rows that are gone left out."""
    upto = changes.where(F.col("run_date") <= F.lit(run_date).cast("date"))
    return upto.groupBy(*ROW).agg(F.max_by("copies", "run_date").alias("copies")).where("copies > 0")


def add_run(spark: SparkSession, store: str, snapshot: DataFrame, run_date) -> None:
    """Add a run later than all others; only what has changed since the last one is stored."""
    changes, _ = read_history(spark, store)
    earlier = _at(changes.where(F.col("run_date") < F.lit(run_date).cast("date")), run_date)
    now = snapshot.groupBy(*ROW).agg(F.count(F.lit(1)).alias("copies"))
    both = now.select(*ROW, "copies", F.lit(0).alias("was")).unionByName(
        earlier.select(*ROW, F.lit(0).alias("copies"), F.col("copies").alias("was")))
    changed = both.groupBy(*ROW).agg(F.sum("copies").alias("copies"), F.sum("was").alias("was")).where("copies != was")
    _append(changed.drop("was").withColumn("run_date", F.lit(run_date).cast("date")), f"{store}/changes")
    _append(spark.range(1).select(F.lit(True).alias("recorded"), F.lit(run_date).cast("date").alias("run_date")), f"{store}/runs")


def run_rows(changes: DataFrame, run_date) -> DataFrame:
    """The snapshot of one run, as it was recorded."""
    times = F.explode(F.expr("sequence(1L, copies)"))
    return _at(changes, run_date).select(*ROW, times.alias("nth")).drop("nth")


def stretches(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row with the runs in which it held without a break, ``from_run`` to ``to_run``, and its ``copies``."""
    # One date for each run, each with the one before.
    before = runs.select("run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("last_run"))
    until = F.lead("run_date").over(Window.partitionBy(*ROW).orderBy("run_date"))
    spans = changes.repartition(partitions_for(changes), *ROW).withColumn("until", until).where("copies > 0").join(
        before.withColumnRenamed("run_date", "until"), "until", "left")
    latest = runs.select(F.max("run_date")).scalar()
    return spans.select(*ROW, F.col("run_date").alias("from_run"), F.coalesce("last_run", latest).alias("to_run"), "copies")


# Expected-result SQL (DuckDB dialect) stating what the history holds, used to test it.
SNAPSHOT_STRETCHES_SQL = f"""
WITH runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS nth FROM (SELECT DISTINCT run_date FROM audit_snapshots)),
held AS (SELECT {', '.join(ROW)}, nth, count(*) AS copies FROM audit_snapshots JOIN runs USING (run_date) GROUP BY ALL),
placed AS (SELECT *, nth - row_number() OVER (PARTITION BY {', '.join(ROW)}, copies ORDER BY nth) AS island FROM held)
SELECT {', '.join(ROW)}, (SELECT run_date FROM runs WHERE nth = min(p.nth)) AS from_run,
       (SELECT run_date FROM runs WHERE nth = max(p.nth)) AS to_run, copies
FROM placed p GROUP BY {', '.join(ROW)}, copies, island
"""
