"""The two tracing jobs end to end.

Stage one extracts the cohort, saves it as the run's audit snapshot and
writes the tracing request in numbered batches, building the request from
the snapshot as written so the two cannot disagree.

Stage two parses the service's reply, quarantines short records, matches
the reply to the latest snapshot, writes the traced data, the findings and
the six category reports, and only then publishes the corrected
demographics table.  Each step writes its own table and records its
completion in a ledger beside the outputs; a rerun after a failure skips
completed steps and overwrites the partial output of the others, so the
final outputs equal those of one uninterrupted run and the corrections are
published at most once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.operators import audit, cohort, reconcile as rec, writeback
from tracewise.operators.reconcile import FINDINGS_CTE
from tracewise.sources import responses, schemas, snapshots as snap
from tracewise.sources.tables import read_written, write_table

# Report names in the order they are presented, traced data first.
TRACED_DATA = "TRACED DATA"
REPORTS = [TRACED_DATA] + rec.CATEGORIES

REQUEST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("nhs_no", T.StringType()),
    T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType()),
    T.StructField("birth_date", T.DateType()), T.StructField("death_date", T.DateType()),
    T.StructField("sex", T.IntegerType()), T.StructField("postcode", T.StringType()),
    T.StructField("request_number", T.LongType()), T.StructField("batch_no", T.IntegerType()),
])


def trace_request_job(tables: dict[str, DataFrame], store_path: str, request_path: str,
                      run_date, request_number: int,
                      max_rows: int = audit.MAX_REQUEST_ROWS,
                      snapshot_format: str = "parquet") -> DataFrame:
    """Stage one: extract, snapshot and request; returns the request as written."""
    spark = tables["patients"].sparkSession
    extract = cohort.cohort_extract(tables)
    snap.snapshot_write(extract, store_path, run_date, snapshot_format)
    saved = snap.snapshot_read(snap.open_store(spark, store_path, snapshot_format), run_date)
    batched = audit.assign_batches(audit.request_projection(saved), request_number, max_rows)
    audit.write_request(batched, request_path, max_rows)
    return read_request(spark, request_path)


def read_request(spark: SparkSession, request_path: str) -> DataFrame:
    """A written request, all batches, with its declared types."""
    return read_written(spark, request_path, REQUEST_SCHEMA, "csv").select(
        *[f.name for f in REQUEST_SCHEMA.fields])


@dataclass
class ReconcileOutputs:
    """Where stage two writes; every path is a table folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def ledger(self) -> str:
        return self.path("_ledger")

    def report(self, name: str) -> str:
        return self.path("reports/" + name.lower().replace(" ", "_"))


def _completed_steps(spark: SparkSession, ledger: str) -> set[str]:
    try:
        return {r[0] for r in spark.read.parquet(ledger).select("step").distinct().collect()}
    except AnalysisException:
        return set()


def record_step(spark: SparkSession, outputs: ReconcileOutputs, name: str) -> None:
    """Record in the ledger that step ``name`` has completed."""
    (spark.createDataFrame([(name,)], "step string")
     .withColumn("completed_at", F.current_timestamp())
     .write.mode("overwrite").partitionBy("step")
     .option("partitionOverwriteMode", "dynamic").parquet(outputs.ledger))


class InputsChanged(ValueError):
    """The output folder holds steps of a run over other inputs or settings."""


def claim_outputs(spark: SparkSession, outputs: ReconcileOutputs, snapshots: DataFrame,
                  lines: DataFrame, **settings) -> None:
    """Tie the output folder to this run's inputs; refuse it if tied to others.

    Recorded are a row count and an order-free checksum of the latest
    snapshot run and of the reply's lines, and the run's settings.
    """
    found = {name: str(value) for name, value in settings.items()}
    for name, table in (("snapshot", snap.latest_run(snapshots)), ("reply", lines)):
        found[name] = " ".join(map(str, table.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()))
    path = outputs.path("_inputs")
    try:
        known = {r.name: r.value for r in spark.read.parquet(path).collect()}
    except AnalysisException:
        spark.createDataFrame(sorted(found.items()), "name string, value string").coalesce(1).write.parquet(path)
        return
    changed = sorted(n for n in found if known.get(n) != found[n])
    if changed:
        raise InputsChanged(f"{outputs.root} belongs to a run with other inputs ({', '.join(changed)}); "
                            "choose a new output folder")


def _run_steps(spark: SparkSession, outputs: ReconcileOutputs, done: set[str],
               steps: dict[str, Callable[[], None]], parallelism: int) -> None:
    """Run the steps not yet in the ledger, as concurrent Spark jobs.

    Each finished step records itself in its own ledger partition
    (``step=<name>``), so concurrent steps never write to the same folder.
    The first failure is raised after the running steps have finished.
    """
    pending = {name: action for name, action in steps.items() if name not in done}

    def run(name: str) -> str:
        pending[name]()
        record_step(spark, outputs, name)
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(run, name) for name in pending]
        errors = []
        for future in futures:
            try:
                done.add(future.result())
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]


def trace_reconcile_job(snapshots: DataFrame, lines: DataFrame, demographics: DataFrame,
                        out_dir: str, registry_out: str,
                        user_id: int = writeback.TRACE_USER_ID, now=None,
                        only_if_null: bool = True, report_format: str = "parquet",
                        parallelism: int = 4) -> DataFrame:
    """Stage two: reconcile the reply against the latest snapshot run.

    ``snapshots`` holds all runs; ``lines`` the reply's text lines; the
    corrected demographics are written to ``registry_out`` after every
    report.  Returns all findings as written.

    The reply is parsed once and shared by the quarantine, unmatched and
    traced-data steps; the findings are derived once from the written
    traced data and shared by the findings table and the six reports.
    Independent steps run as concurrent jobs (``parallelism`` at a time).
    """
    spark = lines.sparkSession
    out = ReconcileOutputs(out_dir)
    claim_outputs(spark, out, snapshots, lines, user_id=user_id, now=now, only_if_null=only_if_null,
                  report_format=report_format)
    done = _completed_steps(spark, out.ledger)
    latest = snap.snapshot_read(snapshots)

    first_steps = ["rejects", "unmatched", TRACED_DATA]
    if any(step not in done for step in first_steps):
        records = responses.response_records(lines).persist()
        projection = responses.response_projection(records)
        _run_steps(spark, out, done, {
            "rejects": lambda: write_table(responses.response_rejects(records),
                                           out.path("rejects")),
            "unmatched": lambda: write_table(rec.unmatched_responses(projection, latest),
                                             out.path("unmatched")),
            TRACED_DATA: lambda: write_table(rec.traced_data(projection, latest),
                                             out.report(TRACED_DATA), report_format),
        }, parallelism)
        records.unpersist()

    # Every later output derives from the written traced data, which cuts
    # the lineage back to the reply and the snapshot.
    traced = read_written(spark, out.report(TRACED_DATA), traced_schema(), report_format)
    in_context = rec.findings_in_context(traced).persist()
    reports = {"findings": lambda: write_table(in_context.select(*rec.FINDING_COLUMNS),
                                               out.path("findings"))}
    for category in rec.CATEGORIES:
        reports[category] = (lambda c=category: write_table(
            rec.category_report(in_context, c), out.report(c), report_format))
    _run_steps(spark, out, done, reports, parallelism)
    in_context.unpersist()

    # The change set is an output of its own: all that a live registry needs to merge.
    _run_steps(spark, out, done, {"changes": lambda: write_table(
        writeback.death_date_changes(traced), out.path("death_date_changes"))}, 1)
    changes = spark.read.parquet(out.path("death_date_changes"))
    corrected = writeback.apply_death_dates(demographics, changes, user_id, now, only_if_null)
    _run_steps(spark, out, done, {"writeback": lambda: write_table(corrected, registry_out)}, 1)
    return spark.read.parquet(out.path("findings"))


def traced_schema() -> T.StructType:
    return T.StructType([T.StructField("patient_id", T.LongType())]
                        + [T.StructField(c, T.StringType()) for c in rec.RECONCILE_COLUMNS[1:]])


def report_schemas() -> dict[str, list[str]]:
    """Column names of each report."""
    context = ["patient_id", "first_name", "last_name", "hospital", "nhs_no"]
    cols = {TRACED_DATA: list(rec.RECONCILE_COLUMNS)}
    for category, layout in rec.REPORT_LAYOUTS.items():
        cols[category] = context + [dst for _, dst in layout] + ["comment"]
    return cols


def report_counts(spark: SparkSession, out_dir: str, report_format: str = "parquet") -> DataFrame:
    """Rows and columns of each written report, read back; one row per report."""
    out = ReconcileOutputs(out_dir)
    parts = []
    for name in REPORTS:
        df = spark.read.format(report_format).options(header=True).load(out.report(name))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def read_corrected(spark: SparkSession, registry_out: str) -> DataFrame:
    return read_written(spark, registry_out, schemas.PATIENT_DEMOGRAPHICS)


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the jobs return, used to test the plans.
REPORT_SIZES_SQL = f"""
WITH {FINDINGS_CTE}
SELECT 'TRACED DATA' AS report, (SELECT count(*) FROM traced) AS row_count, 28 AS column_count
UNION ALL SELECT 'NHS NUM DIFF', count(*) FILTER (WHERE category = 'NHS NUM DIFF'), 9 FROM hits
UNION ALL SELECT 'DOB DIFF', count(*) FILTER (WHERE category = 'DOB DIFF'), 8 FROM hits
UNION ALL SELECT 'DOD DIFF', count(*) FILTER (WHERE category = 'DOD DIFF'), 8 FROM hits
UNION ALL SELECT 'SEX DIFF', count(*) FILTER (WHERE category = 'SEX DIFF'), 8 FROM hits
UNION ALL SELECT 'POSTCODE DIFF', count(*) FILTER (WHERE category = 'POSTCODE DIFF'), 8 FROM hits
UNION ALL SELECT 'NAME DIFF', count(*) FILTER (WHERE category = 'NAME DIFF'), 10 FROM hits
"""
