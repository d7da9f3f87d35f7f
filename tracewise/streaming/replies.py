"""Reconciling reply files, and writing back dates of death, as files land.

Reply lines are read as a stream from the outbox folder.  Lines of one
reply file may arrive in any order and across micro-batches.  A file is
*closed*, and reconciled, once all lines up to a tagged trailer are there.
Whether more lines follow is certain only when the input ends, so two cases
are put right later: files that look unfinished until then are closed by
:func:`finish`, their first and last line taken for header and trailer; and
a file that gets further lines after it was closed is opened again, and its
newer results replace the older ones.

Each step, a micro-batch or the finish after one, writes its own folder of
every table and reads the unfinished lines that the step before it has left,
so its cost follows what is open and not what has ever arrived.  A step
retried after a failure writes the same folders again, and the stream's
checkpoint makes a restarted query resume at the first uncommitted batch, so
no output is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracewise.functions import csv_fields
from tracewise.operators import reconcile as rec, writeback
from tracewise.sources import responses, schemas

# A reply file's trailer record, recognised by its leading tag.
TRAILER_PATTERN = r"^TRL,"

_LINES = "file_name string, line_no long, line string"
_CLOSED = "file_name string, first_line long, last_line long"
_REJECTS = "file_name string, line_no long, field_count int, line string"
_FINDINGS = "file_name string, patient_id long, " + ", ".join(f"{c} string" for c in rec.FINDING_COLUMNS[1:])
_CHANGES = "file_name string, patient_id long, date_of_death date, applied_at timestamp_ntz"


def reply_line_stream(spark: SparkSession, outbox: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Reply lines ``(file_name, line_no, line)`` landing as Parquet, as a stream."""
    reader = spark.readStream.schema(schemas.TRACE_RESPONSE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(outbox)


def reply_file_stream(spark: SparkSession, outbox: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Reply text files landing in the outbox, as a stream of tagged lines.

    Each file arrives whole, so every micro-batch numbers its files' lines
    (see ``number_lines``) before reconciling them.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return responses.text_lines(reader.text(outbox))


def _as_numbered_lines(batch: DataFrame) -> DataFrame:
    if "line_no" in batch.columns:
        return batch.select("file_name", "line_no", "line")
    return responses.number_lines(batch)


class StreamTables:
    """Tables a reply stream maintains below one folder, each with one folder for every step.

    Micro-batch ``n`` is step ``2 * n``; the step after it is a finish, if there was one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, name: str, step: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """All rows of a table with their ``step``, or those of the steps before one."""
        full = f"{schema}, step int"
        try:
            rows = self.spark.read.schema(full).parquet(f"{self.root}/{name}")
        except AnalysisException:
            rows = self.spark.createDataFrame([], full)
        return rows if before is None else rows.where(F.col("step") < before)

    def left_open(self, step: int) -> DataFrame:
        """The unfinished files' lines as the last step before this one has left them."""
        for last in (step - 1, step - 2):
            try:
                return self.spark.read.schema(_LINES).parquet(f"{self.root}/open_lines/step={last}")
            except AnalysisException:
                continue
        return self.spark.createDataFrame([], _LINES)

    def closings(self, before: int | None = None) -> DataFrame:
        """Each closed file with the last step that closed it."""
        return self.read("closed_files", _CLOSED, before).groupBy("file_name").agg(F.max("step").alias("step"))

    def current(self, name: str, schema: str) -> DataFrame:
        """The rows that come from each file's last closing."""
        return self.read(name, schema).join(self.closings(), ["file_name", "step"], "left_semi").drop("step")


def _with_reopened(arrived: DataFrame, tables: StreamTables, step: int) -> DataFrame:
    """The new lines to look at: those of closed files only if they are no copies, and then with the file's other lines."""
    closed = tables.closings(step)
    late = arrived.join(closed, "file_name", "left_semi")
    fresh = arrived.join(closed, "file_name", "left_anti")
    if late.isEmpty():
        return fresh
    known = tables.read("lines", _LINES, step).drop("step").join(late.select("file_name").distinct(), "file_name", "left_semi")
    more = late.join(known, ["file_name", "line_no"], "left_anti")
    return fresh.unionByName(more).unionByName(known.join(more.select("file_name").distinct(), "file_name", "left_semi"))


def _quarantine(arrived: DataFrame, tables: StreamTables, step: int, trailer_pattern: str) -> None:
    """Set short records aside as they arrive; see :func:`stream_rejects`."""
    judged = arrived.where((F.col("line_no") > 0) & ~F.col("line").rlike(trailer_pattern) & ~responses.is_blank(F.col("line")))
    records = judged.select("file_name", "line_no", F.size(csv_fields(F.col("line"))).cast("int").alias("field_count"), "line")
    tables.write(responses.response_rejects(records), "rejects", step)


def _close_files(lines: DataFrame, snapshot: DataFrame, tables: StreamTables, step: int, trailer_pattern: str | None,
                 also: Callable[[DataFrame], None] | None) -> None:
    """Reconcile the files among ``lines`` that are complete, all if no trailer is asked for, and keep the others open."""
    lines = lines.distinct().persist()
    status = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("n"),
        F.max_by("line", "line_no").alias("last"))
    if trailer_pattern is not None:
        status = status.where((F.col("first_line") == 0) & (F.col("n") == F.col("last_line") + 1)
                              & F.col("last").rlike(trailer_pattern))
    complete = status.select("file_name", "first_line", "last_line").persist()
    records = responses.response_records(lines.join(complete, "file_name", "left_semi"))
    traced = rec.traced_data(responses.response_projection(records), snapshot, keep=("file_name",)).persist()
    tables.write(rec.findings_in_context(traced).select("file_name", *rec.FINDING_COLUMNS), "findings", step)
    if also:
        also(traced)
    tables.write(complete, "closed_files", step)
    tables.write(lines.join(complete, "file_name", "left_anti"), "open_lines", step)
    for df in (traced, complete, lines):
        df.unpersist()


def _start(line_stream: DataFrame, snapshot: DataFrame, out_dir: str, checkpoint_dir: str,
           also: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    tables = StreamTables(line_stream.sparkSession, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        arrived = _as_numbered_lines(batch).distinct().persist()
        _quarantine(arrived, tables, step, TRAILER_PATTERN)
        lines = tables.left_open(step).unionByName(_with_reopened(arrived, tables, step))
        _close_files(lines, snapshot, tables, step, TRAILER_PATTERN, also and (lambda traced: also(traced, step)))
        tables.write(arrived, "lines", step)
        arrived.unpersist()

    return (line_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def _last_step(tables: StreamTables) -> int | None:
    return tables.read("lines", _LINES).agg(F.max("step")).first()[0]


def streamed_response_reconcile(line_stream: DataFrame, snapshot: DataFrame, out_dir: str,
                                checkpoint_dir: str) -> StreamingQuery:
    """Start reconciling reply files as they complete; see :func:`stream_findings`.

    ``snapshot`` is the latest run's text rows.  When the input has ended,
    call :func:`finish`.
    """
    return _start(line_stream, snapshot, out_dir, checkpoint_dir)


def finish(snapshot: DataFrame, out_dir: str) -> None:
    """Close all files that are still open, as no more lines will come.

    The stream may go on afterwards all the same.
    """
    tables = StreamTables(snapshot.sparkSession, out_dir)
    last = _last_step(tables)
    if last is not None:
        step = last + 1
        _close_files(tables.left_open(step), snapshot, tables, step, None,
                     lambda traced: _learn_dates(traced, tables, step))


def stream_findings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All findings a reply stream has produced so far."""
    return StreamTables(spark, out_dir).current("findings", _FINDINGS).drop("file_name")


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Short records quarantined so far, without those that turned out to be a file's first or last line."""
    tables = StreamTables(spark, out_dir)
    edges = tables.current("closed_files", _CLOSED).select("file_name", F.explode(F.array("first_line", "last_line")).alias("line_no"))
    return tables.read("rejects", _REJECTS).drop("step").distinct().join(edges, ["file_name", "line_no"], "left_anti")


def _learn_dates(traced: DataFrame, tables: StreamTables, step: int) -> None:
    learned = writeback.death_date_changes(traced, ("file_name",))
    tables.write(learned.select("file_name", "patient_id", "date_of_death", F.localtimestamp().alias("applied_at")),
                 "death_date_changes", step)


def streamed_death_date_writeback(line_stream: DataFrame, snapshot: DataFrame, demographics: DataFrame, out_dir: str,
                                  checkpoint_dir: str) -> StreamingQuery:
    """Start applying learned dates of death as reply files complete.

    The table is stored once, by the first batch; after that each batch only
    writes the dates it has learned, and reading merges them; see
    :func:`latest_registry_version`.  When the input has ended, call
    :func:`finish`.
    """
    tables = StreamTables(line_stream.sparkSession, out_dir)

    def learn(traced: DataFrame, step: int) -> None:
        if step == 0:
            tables.write(demographics, "patient_demographics", step)
        _learn_dates(traced, tables, step)

    return _start(line_stream, snapshot, out_dir, checkpoint_dir, learn)


def latest_registry_version(spark: SparkSession, out_dir: str, user_id: int = writeback.TRACE_USER_ID) -> DataFrame:
    """The demographics table with the dates of death that the stream has learned so far.

    A patient's manual rows without a date get the earliest one learned, so a
    date that this job wrote gives way to an earlier one and nobody else's does.
    """
    tables = StreamTables(spark, out_dir)
    best = tables.current("death_date_changes", _CHANGES).groupBy("patient_id").agg(
        F.min(F.struct("date_of_death", "applied_at")).alias("best")).select("patient_id", "best.*")
    stored = spark.read.schema(schemas.PATIENT_DEMOGRAPHICS).parquet(f"{tables.root}/patient_demographics/step=0")
    return writeback.apply_death_dates(stored, best, user_id, stamp_column="applied_at")
