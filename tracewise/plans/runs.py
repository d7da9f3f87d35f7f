"""Runs of each job over a folder of tables.

Every function here takes a session and a folder holding the registry
tables, ``audit_snapshots`` and ``trace_response_lines`` as Parquet, and
returns the job's result as a DataFrame.  Jobs whose purpose is to write
(snapshots, requests, quarantine, corrected tables) write into a new folder
under the cluster's shared checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import (addresses, approximate, audit, clusters, cohort, context, duplicates, history,
                                 linkage, quality, reconcile as rec, recovery, request_layout, reviews, survival,
                                 sync, triage, writeback)
from tracewise.plans import backlog, followups, jobs
from tracewise.session import sized_shuffles, work_dir
from tracewise.sources import reply_files, responses, schemas, snapshots as snap, versions
from tracewise.sources.tables import TableSet, read_written, registry_scan as scan_registry
from tracewise.sources.tables import write_table

# Clock stamped on corrections when a run is given none, so that repeated
# runs of the same inputs produce identical tables.
DEFAULT_RUN_TIME = dt.datetime(2026, 9, 21, 0, 0, 0)
# Request number used when a run is given none.
DEFAULT_REQUEST_NUMBER = 40305


def _t(spark: SparkSession, base_dir: str) -> TableSet:
    return TableSet(spark, base_dir)


def _members(t: TableSet) -> DataFrame:
    return cohort.cohort_members(t["group_patients"])


# ---- extract -------------------------------------------------------------

def registry_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and NULL-key counts of the six registry tables, schemas enforced."""
    return scan_registry(_t(spark, base_dir).registry())


def cohort_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return _members(_t(spark, base_dir))


def source_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.source_filter(_t(spark, base_dir)["patient_demographics"])


def attach_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohort.attach_identifiers(_members(t), t["patient_numbers"])


def attach_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohort.attach_demographics(_members(t), t["patient_demographics"])


def exclude_test_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohort.exclude_test_records(_members(t), t["patients"])


def latest_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohort.latest_address(_members(t), t["patient_addresses"])


def latest_hospital(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohort.latest_hospital(_members(t), t["patient_numbers"], t["care_groups"])


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.distinct_rows(_t(spark, base_dir)["audit_snapshots"])


def strip_delimiters(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.strip_delimiters(_t(spark, base_dir)["patient_demographics"],
                                   ["first_name", "last_name"])


def cohort_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.cohort_extract(_t(spark, base_dir).registry())


def ordered_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.ordered_extract(cohort_extract(spark, base_dir))


# ---- snapshots and requests ---------------------------------------------

def _latest_snapshot(t: TableSet) -> DataFrame:
    return snap.snapshot_read(t["audit_snapshots"])


def snapshot_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_snapshot(_t(spark, base_dir))


def last_row_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.last_row_per_key(_latest_snapshot(_t(spark, base_dir)))


def request_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.request_projection(_latest_snapshot(_t(spark, base_dir)))


def column_width_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.column_width_profile(_latest_snapshot(_t(spark, base_dir)))


def snapshot_run_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.snapshot_run_diff(_t(spark, base_dir)["audit_snapshots"])


def _latest_run_date(t: TableSet):
    return t["audit_snapshots"].agg(F.max("run_date")).first()[0]


def snapshot_write(spark: SparkSession, base_dir: str, run_date=None,
                   fmt: str = "parquet") -> DataFrame:
    """Save the cohort as the snapshot of ``run_date`` in a store seeded with the
    existing runs, and return that run as stored.

    By default ``run_date`` is the latest run present, which is replaced.
    """
    t = _t(spark, base_dir)
    run_date = run_date or _latest_run_date(t)
    store = work_dir(spark, "snapshot-store")
    snap.import_snapshots(t["audit_snapshots"], store, fmt)
    with sized_shuffles(*t.registry().values()):
        snap.snapshot_write(cohort.cohort_extract(t.registry()), store, run_date, fmt)
    stored = snap.open_store(spark, store, fmt)
    return stored.where(F.col("run_date") == F.lit(run_date))


def request_batches(spark: SparkSession, base_dir: str,
                    request_number: int = DEFAULT_REQUEST_NUMBER,
                    max_rows: int = audit.MAX_REQUEST_ROWS) -> DataFrame:
    """Number the latest snapshot's request, write one file set per batch and
    summarise the batches."""
    t = _t(spark, base_dir)
    batched = audit.assign_batches(audit.request_projection(_latest_snapshot(t)),
                                   request_number, max_rows)
    audit.write_request(batched, work_dir(spark, "request"), max_rows)
    return audit.batch_summary(batched)


# ---- the reply ------------------------------------------------------------

def _records(t: TableSet) -> DataFrame:
    return responses.response_records(t["trace_response_lines"])


def _projection(t: TableSet) -> DataFrame:
    return responses.response_projection(_records(t))


def response_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.response_scan(_records(_t(spark, base_dir)))


def response_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine short records in their own table and return it."""
    rejects = responses.response_rejects(_records(_t(spark, base_dir)))
    path = work_dir(spark, "rejects")
    write_table(rejects, path)
    return spark.read.parquet(path)


def response_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _projection(_t(spark, base_dir))


def repair_partial_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.repaired_dates(_projection(_t(spark, base_dir)))


def match_response(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rec.match_response(_projection(t), _latest_snapshot(t))


def unmatched_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write records of unknown ids to their own table and return it."""
    t = _t(spark, base_dir)
    unmatched = rec.unmatched_responses(_projection(t), _latest_snapshot(t))
    path = work_dir(spark, "unmatched")
    write_table(unmatched, path)
    return spark.read.parquet(path)


def _traced(t: TableSet) -> DataFrame:
    return rec.traced_data(_projection(t), _latest_snapshot(t))


def reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _traced(_t(spark, base_dir))


def all_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.all_findings(_traced(_t(spark, base_dir)))


def autofill_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["birth_autofill", "death_autofill"])


def nhs_number_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["nhs_number"])


def birth_date_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["birth_date"])


def death_date_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["death_date"])


def gender_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["gender"])


def postcode_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["postcode"])


def name_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.findings(_traced(_t(spark, base_dir)), ["names"])


def _report(spark: SparkSession, base_dir: str, category: str) -> DataFrame:
    in_context = rec.findings_in_context(_traced(_t(spark, base_dir)))
    return rec.category_report(in_context, category)


def nhs_num_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.NHS_NUM_DIFF)


def dob_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.DOB_DIFF)


def dod_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.DOD_DIFF)


def sex_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.SEX_DIFF)


def postcode_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.POSTCODE_DIFF)


def name_diff_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, rec.NAME_DIFF)


# ---- write-back -----------------------------------------------------------

def death_date_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return writeback.death_date_changes(_traced(_t(spark, base_dir)))


def apply_death_dates(spark: SparkSession, base_dir: str, user_id: int = writeback.TRACE_USER_ID,
                      now=DEFAULT_RUN_TIME, only_if_null: bool = True) -> DataFrame:
    """Write the corrected demographics as a new table version and return it."""
    t = _t(spark, base_dir)
    changes = writeback.death_date_changes(_traced(t))
    corrected = writeback.apply_death_dates(t["patient_demographics"], changes, user_id, now,
                                            only_if_null)
    path = work_dir(spark, "patient_demographics")
    write_table(corrected, path)
    return read_written(spark, path, schemas.PATIENT_DEMOGRAPHICS)


def pending_death_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return writeback.pending_death_updates(writeback.death_date_changes(_traced(t)),
                                           t["patient_demographics"])


def deaths_entered_since_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    run_date = t["audit_snapshots"].select(F.max("run_date")).scalar()
    return writeback.deaths_entered_since_snapshot(_latest_snapshot(t), run_date,
                                                   t["patient_demographics"])


# ---- quality checks and summaries ----------------------------------------

def cohort_identifier_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cohort_identifier_gaps(cohort_extract(spark, base_dir))


def cohort_duplicate_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cohort_duplicate_patients(cohort_extract(spark, base_dir))


def shared_nhs_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.shared_nhs_numbers(_t(spark, base_dir)["patient_numbers"])


def conflicting_manual_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.conflicting_manual_demographics(_t(spark, base_dir)["patient_demographics"])


def cross_source_dob_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cross_source_dob_mismatch(_t(spark, base_dir)["patient_demographics"])


def registry_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.registry_integrity_check(_t(spark, base_dir).registry())


def cohort_by_postcode_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cohort_by_postcode_area(cohort_extract(spark, base_dir))


def national_number_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.national_number_format_check(_t(spark, base_dir)["patient_numbers"])


def findings_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.findings_summary(all_findings(spark, base_dir))


def hospital_finding_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hospital_finding_rates(_traced(_t(spark, base_dir)))


def unanswered_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.unanswered_patients(_latest_snapshot(t), _projection(t))


def trace_code_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.trace_code_summary(_projection(t), _latest_snapshot(t))


def response_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.response_file_stats(t["trace_response_lines"], _latest_snapshot(t))


# ---- end-to-end jobs -----------------------------------------------------

def trace_request_job(spark: SparkSession, base_dir: str, run_date=None,
                      request_number: int = DEFAULT_REQUEST_NUMBER,
                      max_rows: int = audit.MAX_REQUEST_ROWS) -> DataFrame:
    """Stage one into a new snapshot store; returns the request as written.

    By default the run is dated by the run clock.  The store starts with the
    runs saved so far; a run of the same day is replaced, the others stay.
    """
    t = _t(spark, base_dir)
    run_date = run_date or DEFAULT_RUN_TIME.date()
    store = work_dir(spark, "snapshot-store")
    snap.import_snapshots(t["audit_snapshots"], store)
    return jobs.trace_request_job(t.registry(), store, work_dir(spark, "request"), run_date,
                                  request_number, max_rows)


def trace_reconcile_job(spark: SparkSession, base_dir: str,
                        user_id: int = writeback.TRACE_USER_ID, now=DEFAULT_RUN_TIME,
                        only_if_null: bool = True) -> DataFrame:
    """Stage two into a new output folder; returns all findings as written."""
    t = _t(spark, base_dir)
    root = work_dir(spark, "reconcile")
    return jobs.trace_reconcile_job(t["audit_snapshots"], t["trace_response_lines"],
                                    t["patient_demographics"], root, f"{root}/registry",
                                    user_id, now, only_if_null)


def report_write(spark: SparkSession, base_dir: str, report_format: str = "parquet") -> DataFrame:
    """Run stage two and count the rows and columns of each report as written."""
    t = _t(spark, base_dir)
    root = work_dir(spark, "reconcile")
    jobs.trace_reconcile_job(t["audit_snapshots"], t["trace_response_lines"],
                             t["patient_demographics"], root, f"{root}/registry",
                             now=DEFAULT_RUN_TIME, report_format=report_format)
    return jobs.report_counts(spark, root, report_format)


# ---- approximate summaries and identity clusters --------------------------

def approx_patients_per_hospital(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return approximate.approx_patients_per_hospital(t["patient_numbers"], t["care_groups"])


def frequent_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.frequent_postcodes(_t(spark, base_dir)["patient_addresses"])


def approx_cohort_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age quartiles of the cohort per hospital on the latest snapshot's run date."""
    t = _t(spark, base_dir)
    as_of = t["audit_snapshots"].select(F.max("run_date")).scalar()
    return approximate.approx_age_quartiles(cohort.cohort_extract(t.registry()), as_of)


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return clusters.identity_clusters(_t(spark, base_dir)["patient_numbers"])


# ---- triage ---------------------------------------------------------------

def finding_triage_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-run findings ranked by how likely the registry is wrong, learned
    from the reviewers' decisions on past runs."""
    t = _t(spark, base_dir)
    models = triage.train_triage_models(triage.reviewed_findings(t["review_outcomes"]))
    current = triage.discrepancies(rec.findings_in_context(_traced(t)))
    return triage.rank_findings(models, current)


# ---- raw reply files, and what to do about open findings ------------------

def reply_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered text lines of every raw reply file."""
    return reply_files.file_lines(_t(spark, base_dir)["trace_response_files"])


def reply_file_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every raw reply file, those over several lines in one piece."""
    return reply_files.file_records(_t(spark, base_dir)["trace_response_files"])


def reply_backlog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of death that a backlog of raw reply files reveals, per run."""
    t = _t(spark, base_dir)
    return backlog.reply_backlog_job(t["trace_response_files"], t["audit_snapshots"], work_dir(spark, "backlog"))


def request_file_layout(spark: SparkSession, base_dir: str, request_number: int = DEFAULT_REQUEST_NUMBER,
                        max_rows: int = audit.MAX_REQUEST_ROWS) -> DataFrame:
    """Write the latest snapshot's request as the service's text files; returns their lines."""
    batched = audit.assign_batches(audit.request_projection(_latest_snapshot(_t(spark, base_dir))),
                                   request_number, max_rows)
    lines = request_layout.request_lines(batched)
    request_layout.write_request_files(lines, work_dir(spark, "request-files"), max_rows)
    return lines


def findings_with_past_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings with earlier decisions; those without one are stored as a worklist."""
    t = _t(spark, base_dir)
    path = work_dir(spark, "reviews")
    write_table(reviews.with_past_reviews(rec.all_findings(_traced(t)), t["review_outcomes"]), f"{path}/findings")
    judged = spark.read.parquet(f"{path}/findings")
    write_table(judged.where(F.col("decision").isNull()), f"{path}/worklist")
    return judged


def recover_unmatched_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return recovery.recover_unmatched(_projection(t), _latest_snapshot(t))


def probable_duplicate_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates.probable_duplicates(_t(spark, base_dir)["patient_demographics"])


def cohort_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival by age and gender up to the latest run, deaths known from tracing included."""
    t = _t(spark, base_dir)
    run_date = t["audit_snapshots"].select(F.max("run_date")).scalar()
    return survival.survival_curve(_latest_snapshot(t), run_date, writeback.death_date_changes(_traced(t)))


# ---- from one run to the next ---------------------------------------------

def snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row with the runs in which it held, from a history that stores changes only.

    All runs but the latest start the history, and the latest is added to it.
    """
    snapshots, store = _t(spark, base_dir)["audit_snapshots"], work_dir(spark, "snapshot-history")
    latest = _latest_run_date(_t(spark, base_dir))
    with sized_shuffles(snapshots):
        history.record_runs(snapshots.where(F.col("run_date") < F.lit(latest)), store)
        if latest:
            history.add_run(spark, store, snapshots.where(F.col("run_date") == F.lit(latest)), latest)
    return history.stretches(*history.read_history(spark, store))


def past_findings_in_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed findings with the hospital and postcode that were current at their run."""
    t = _t(spark, base_dir)
    return context.findings_in_past_context(t["review_outcomes"], t["patient_numbers"], t["care_groups"], t["patient_addresses"])


def registry_copy_sync(spark: SparkSession, base_dir: str, now=DEFAULT_RUN_TIME) -> DataFrame:
    """What a copy of the demographics lacks after the latest dates of death have been written to the registry."""
    t = _t(spark, base_dir)
    copy = t["patient_demographics"]
    current = writeback.apply_death_dates(copy, writeback.death_date_changes(_traced(t)), now=now)
    path = work_dir(spark, "current-demographics")
    write_table(current, path)
    return sync.copy_changes(copy, read_written(spark, path, schemas.PATIENT_DEMOGRAPHICS), "patient_id")


def same_address_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of patients with nearly the same traced address."""
    return addresses.same_address_patients(_traced(_t(spark, base_dir)))


def finding_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every finding over all traced runs, and whether it is new, open, gone or unanswered."""
    t = _t(spark, base_dir)
    return followups.finding_history(t["trace_response_files"], t["trace_response_lines"], t["audit_snapshots"],
                                     work_dir(spark, "finding-history"))


def retrace_request(spark: SparkSession, base_dir: str, run_date=None, request_number: int = DEFAULT_REQUEST_NUMBER,
                    max_rows: int = audit.MAX_REQUEST_ROWS) -> DataFrame:
    """A request for the patients who are new, changed since the latest snapshot, or were never answered."""
    t = _t(spark, base_dir)
    root = work_dir(spark, "retrace")
    with sized_shuffles(*t.registry().values(), t["audit_snapshots"], t["trace_response_lines"]):
        return followups.retrace_request(cohort.cohort_extract(t.registry()), t["audit_snapshots"], t["trace_response_lines"],
                                         f"{root}/snapshots", f"{root}/request", run_date or DEFAULT_RUN_TIME.date(),
                                         request_number, max_rows)


def refresh_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's findings, brought up to date with the registry as it is now."""
    t = _t(spark, base_dir)
    with sized_shuffles(*t.registry().values(), t["audit_snapshots"], t["trace_response_lines"]):
        return followups.refresh_findings_job(cohort.cohort_extract(t.registry()), t["audit_snapshots"],
                                              t["trace_response_lines"], work_dir(spark, "refresh"))


def withdraw_death_dates(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Write every run's dates of death to the demographics, then take back those of one run.

    By default that is the run before the latest.
    """
    t = _t(spark, base_dir)
    root = work_dir(spark, "versions")
    runs = [r.run_date for r in t["audit_snapshots"].select("run_date").distinct().orderBy("run_date").collect()]
    earlier = backlog.reply_backlog_job(t["trace_response_files"], t["audit_snapshots"], f"{root}/backlog")
    store = f"{root}/store"
    versions.start(t["patient_demographics"], store)
    for run in runs:
        changes = (writeback.death_date_changes(_traced(t)) if run == runs[-1]
                   else earlier.where(F.col("run_date") == F.lit(run)))
        versions.write_run(changes, store, run)
    versions.withdraw_run(spark, store, run_date or (runs[-2] if len(runs) > 1 else None))
    return versions.read_version(spark, store)


def link_replies_without_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The patient whom each reply record describes, judged by its content alone."""
    t = _t(spark, base_dir)
    patients = audit.last_row_per_key(_latest_snapshot(t).where(F.col("patient_id").isNotNull()))
    return linkage.link_by_content(_projection(t), patients, work_dir(spark, "linkage"))
