"""Jobs that carry findings and requests from one run on to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions import blank_to_null
from tracewise.operators import audit, reconcile as rec
from tracewise.plans.backlog import RUN, answered_runs
from tracewise.sources import responses, schemas, snapshots as snap
from tracewise.sources.reply_files import file_records
from tracewise.sources.tables import write_table

_FINDING = rec.FINDING_COLUMNS
# What the tracing service is sent of a snapshot row.
SENT = ["nhs_no", "first_name", "last_name", "birth_date", "death_date", "gender", "postcode"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blank_free(rows: DataFrame) -> DataFrame:
    return rows.select(*(blank_to_null(F.col(c)).alias(c) for c in schemas.SNAPSHOT_COLUMNS))


# ---- the history of findings ------------------------------------------------

def extend_history(history: DataFrame | None, findings: DataFrame) -> DataFrame:
    """``(finding, first_run, last_run)`` after adding the findings of further runs, told apart by ``run_date``."""
    seen = findings.select(*_FINDING, F.col(RUN).alias("first_run"), F.col(RUN).alias("last_run")).distinct()
    both = history.unionByName(seen) if history else seen
    return both.groupBy(*_FINDING).agg(F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))


def with_state(history: DataFrame, answered: DataFrame, latest) -> DataFrame:
    """Add what has become of each finding: ``new``, ``open``, ``gone``, or ``unanswered``.

    ``answered`` lists the patients with a reply in the run ``latest``.
    """
    known = answered.select("patient_id").distinct().withColumn("answered", F.lit(True))
    state = (F.when(F.col("first_run") == latest, "new").when(F.col("last_run") == latest, "open")
             .when(F.col("answered"), "gone").otherwise("unanswered"))
    return history.join(known, "patient_id", "left").withColumn("state", state).drop("answered")


def finding_history(files: DataFrame, lines: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Every finding of every traced run, when it was first and last seen, and its state.

    Each run is reconciled with the replies that name it; those in ``lines``
    answer the latest run.  Records too short to be read, the traced data and
    the history are stored below ``out_dir``.
    """
    latest = snapshots.select(F.max(RUN)).scalar()
    runs = answered_runs(files, snapshots).where(F.col(RUN).isNotNull())
    filed = file_records(files.join(runs, "file_name", "left_semi")).join(runs, "file_name")
    listed = responses.response_records(lines).withColumn(RUN, latest)
    records = _stored(filed.unionByName(listed.select(*filed.columns)), f"{out_dir}/records")
    _stored(records.where(F.col("field_count") < responses.MIN_FIELDS), f"{out_dir}/rejects")
    replies = responses.response_projection(records, keep=(RUN,))
    text = snapshots.select(RUN, *(blank_to_null(F.col(c)).alias(c) for c in schemas.SNAPSHOT_COLUMNS))
    traced = _stored(rec.traced_data(replies, text, (RUN,)), f"{out_dir}/traced_data")
    found = rec.findings_in_context(traced).select(RUN, *_FINDING)
    history = _stored(extend_history(None, found), f"{out_dir}/history")
    return with_state(history, traced.where(F.col(RUN) == latest), latest)


# ---- requests for those who need one ------------------------------------------

def _per_patient_changes(now: DataFrame, before: DataFrame, columns: list[str]) -> DataFrame:
    """Patients whose sets of different rows are not the same, NULL equal to NULL."""
    both = now.select("patient_id", *columns).distinct().unionByName(before.select("patient_id", *columns).distinct())
    return both.groupBy("patient_id", *columns).count().where("count = 1").select("patient_id").distinct()


def retrace_reasons(now: DataFrame, before: DataFrame, answered: DataFrame) -> DataFrame:
    """``(patient_id, reason)`` of the patients of ``now`` to be traced again: ``new``, ``changed`` or ``unanswered``.

    ``now`` and ``before`` are snapshot text rows without blanks; ``answered`` lists ids with a reply.
    """
    def flag(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("patient_id").distinct().withColumn(name, F.lit(True))

    judged = now.select("patient_id").distinct()
    for ids, name in ((before, "known"), (_per_patient_changes(now, before, SENT), "changed"), (answered, "answered")):
        judged = judged.join(flag(ids, name), "patient_id", "left")
    reason = (F.when(F.col("known").isNull(), "new").when(F.col("changed"), "changed")
              .when(F.col("answered").isNull(), "unanswered"))
    return judged.select("patient_id", reason.alias("reason")).where("reason is not null")


def retrace_request(extract: DataFrame, snapshots: DataFrame, lines: DataFrame, store: str, request_path: str,
                    run_date, request_number: int, max_rows: int = audit.MAX_REQUEST_ROWS) -> DataFrame:
    """Save the whole cohort as the run's snapshot, and request only the patients who need tracing.

    Returns the request's rows with the ``reason`` of each.
    """
    spark = extract.sparkSession
    before = snap.snapshot_read(snapshots)
    replies = responses.response_projection(responses.response_records(lines))
    snap.snapshot_write(extract, store, run_date)
    now = snap.snapshot_read(snap.open_store(spark, store), run_date)
    reasons = retrace_reasons(now, before, replies.select(F.col("record_id").alias("patient_id")))
    wanted = now.join(reasons, "patient_id")
    rows = audit.request_projection(wanted, keep=("reason",))
    audit.write_request(audit.assign_batches(rows.drop("reason"), request_number, max_rows), request_path, max_rows)
    return rows


# ---- findings kept up to date ---------------------------------------------------

def refresh_findings(stored: DataFrame, reflected: DataFrame, now: DataFrame, replies: DataFrame) -> DataFrame:
    """The stored findings after the registry has changed from ``reflected`` to ``now``.

    Both are snapshot text rows without blanks, one for each patient.  Only
    patients whose row has changed are reconciled again with their replies;
    the findings of all others stay as they are.
    """
    columns = [c for c in now.columns if c != "patient_id"]
    changed = _per_patient_changes(now, reflected, columns)
    redone = rec.all_findings(rec.traced_data(
        replies.join(changed.withColumnRenamed("patient_id", "record_id"), "record_id", "left_semi"),
        now.join(changed, "patient_id", "left_semi")))
    ids = changed.select(F.col("patient_id").try_cast("bigint").alias("patient_id"))
    return stored.join(ids, "patient_id", "left_anti").unionByName(redone)


def refresh_findings_job(extract: DataFrame, snapshots: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile the latest run, then bring its findings up to date with the registry as it is now.

    Below ``out_dir``: ``findings`` and ``registry`` as of the run, and
    ``refreshed_findings`` with the ``refreshed_registry`` that they reflect.
    """
    replies = responses.response_projection(responses.response_records(lines))
    people = F.col("patient_id").isNotNull()
    reflected = _stored(audit.last_row_per_key(snap.snapshot_read(snapshots).where(people)), f"{out_dir}/registry")
    stored = _stored(rec.all_findings(rec.traced_data(replies, reflected)), f"{out_dir}/findings")
    now = _stored(audit.last_row_per_key(_blank_free(snap.to_snapshot_text(extract))), f"{out_dir}/refreshed_registry")
    return _stored(refresh_findings(stored, reflected, now, replies), f"{out_dir}/refreshed_findings")
