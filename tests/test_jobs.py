"""Snapshots, request batches, and stage two's outputs and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

import pytest

from tracewise.operators import audit, reconcile as rec
from tracewise.plans import jobs
from tracewise.sources import schemas, snapshots as snap
from tracewise.sources.tables import read_table
from tests.registry_rows import T, demo, tables


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tracewise-test-")


def _request(spark, ids):
    rows = [(i, f"N{i}", "F", "L", None, None, 1, "P") for i in ids]
    return spark.createDataFrame(
        rows, "id bigint, nhs_no string, forename string, surname string, birth_date date, "
              "death_date date, sex int, postcode string")


def test_five_rows_in_batches_of_two(spark):
    batched = audit.assign_batches(_request(spark, [5, 3, 1, 4, 2]), 77, max_rows=2)
    summary = sorted(tuple(r) for r in audit.batch_summary(batched).collect())
    assert summary == [(1, 77, 2, 1, 2), (2, 77, 2, 3, 4), (3, 77, 1, 5, 5)]


def test_numbering_is_global_across_partitions(spark):
    ids = list(range(1000, 0, -1))
    batched = audit.assign_batches(_request(spark, ids).repartition(7), 1, max_rows=100)
    rows = batched.select("id", "position", "batch_no").collect()
    assert sorted(r.position for r in rows) == list(range(1, 1001))
    assert all(r.position == r.id and r.batch_no == (r.id - 1) // 100 + 1 for r in rows)


def test_request_files_are_in_id_order(spark):
    path = _tmp() + "/request"
    batched = audit.assign_batches(_request(spark, list(range(50, 0, -1))), 9, max_rows=20)
    audit.write_request(batched, path, max_rows=20)
    for batch in (1, 2, 3):
        ids = []
        for part in sorted(glob.glob(f"{path}/batch_no={batch}/part-*.csv")):
            with open(part) as fh:
                ids += [int(line.split(",")[0]) for line in fh.read().splitlines()[1:]]
        assert ids == list(range((batch - 1) * 20 + 1, min(batch * 20, 50) + 1))


def test_snapshot_write_replaces_same_day_and_keeps_others(spark):
    store = _tmp() + "/store"
    cohort = spark.createDataFrame(
        [(1, "0000000001", None, None, "Ann", " Lee", dt.date(1980, 5, 17), None, 2, "QA1 1AA",
          "Alpha")], schemas.COHORT)
    other = spark.createDataFrame(
        [("9",) + (None,) * 10 + (dt.date(2026, 3, 2),)], schemas.AUDIT_SNAPSHOTS)
    snap.import_snapshots(other, store)
    snap.snapshot_write(cohort, store, "2026-09-07")
    snap.snapshot_write(cohort, store, "2026-09-07")
    stored = snap.open_store(spark, store)
    assert stored.count() == 2
    row = stored.where(F.col("run_date") == dt.date(2026, 9, 7)).first()
    assert (row.patient_id, row.last_name, row.birth_date, row.gender, row.death_date) == \
        ("1", " Lee", "1980-05-17", "2", None)
    assert snap.snapshot_read(stored).count() == 1
    assert snap.snapshot_read(stored, "2026-03-02").first().patient_id == "9"


def test_snapshot_read_keeps_spaces_and_nulls_blanks(spark):
    rows = spark.createDataFrame(
        [("1", "", " ", None, "A", "B", "", None, "1", "P", "H", dt.date(2026, 1, 1))],
        schemas.AUDIT_SNAPSHOTS)
    got = snap.snapshot_read(rows).first()
    assert (got.nhs_no, got.chi_no, got.birth_date) == (None, " ", None)


def _stage_two(spark, small_dir, root):
    return jobs.trace_reconcile_job(
        read_table(spark, small_dir, "audit_snapshots"),
        read_table(spark, small_dir, "trace_response_lines"),
        read_table(spark, small_dir, "patient_demographics"),
        root, f"{root}/registry", now=T(2026, 9, 21))


def test_stage_two_rerun_skips_done_steps_and_equals_clean_run(spark, small_dir):
    clean_root = _tmp()
    clean = _stage_two(spark, small_dir, clean_root)
    clean_rows = sorted((tuple(r) for r in clean.collect()), key=repr)
    clean_registry = sorted((tuple(r) for r in jobs.read_corrected(
        spark, f"{clean_root}/registry").collect()), key=repr)

    root = _tmp()
    out = jobs.ReconcileOutputs(root)
    # A stopped first attempt: one report written twice over, no ledger entry.
    partial = spark.createDataFrame([(1, "x")], "patient_id bigint, comment string")
    partial.write.parquet(out.report(rec.DOB_DIFF))
    jobs.record_step(spark, out, "rejects")
    jobs.trace_reconcile_job(
        read_table(spark, small_dir, "audit_snapshots"),
        read_table(spark, small_dir, "trace_response_lines"),
        read_table(spark, small_dir, "patient_demographics"),
        root, f"{root}/registry", now=T(2026, 9, 21))
    rerun = _stage_two(spark, small_dir, root)
    assert sorted((tuple(r) for r in rerun.collect()), key=repr) == clean_rows
    registry = sorted((tuple(r) for r in jobs.read_corrected(
        spark, f"{root}/registry").collect()), key=repr)
    assert registry == clean_registry
    counts = {r.report: r.row_count for r in jobs.report_counts(spark, root).collect()}
    clean_counts = {r.report: r.row_count for r in jobs.report_counts(spark, clean_root).collect()}
    assert counts == clean_counts
    # The ledger said the quarantine step had completed, so it was not redone.
    assert not os.path.isdir(out.path("rejects"))


def test_stage_two_refuses_a_folder_of_other_inputs(spark, small_dir):
    root = _tmp()
    _stage_two(spark, small_dir, root)
    with pytest.raises(jobs.InputsChanged, match="reply"):
        jobs.trace_reconcile_job(
            read_table(spark, small_dir, "audit_snapshots"),
            read_table(spark, small_dir, "trace_response_lines").where("line_no <> 5"),
            read_table(spark, small_dir, "patient_demographics"),
            root, f"{root}/registry", now=T(2026, 9, 21))
    assert spark.read.parquet(f"{root}/death_date_changes").count() > 0


def test_failed_report_leaves_the_registry_unpublished(spark, small_dir, monkeypatch):
    def fail(*_):
        raise OSError("no space")
    monkeypatch.setattr(jobs.rec, "category_report", fail)
    root = _tmp()
    with pytest.raises(OSError):
        _stage_two(spark, small_dir, root)
    assert not os.path.isdir(f"{root}/registry")


def test_empty_reply_gives_seven_empty_reports_with_columns(spark, small_dir):
    root = _tmp()
    lines = spark.createDataFrame([("f", 0, "HDR,1"), ("f", 1, "TRL,0,END")],
                                  schemas.TRACE_RESPONSE_LINES)
    jobs.trace_reconcile_job(read_table(spark, small_dir, "audit_snapshots"), lines,
                             read_table(spark, small_dir, "patient_demographics"),
                             root, f"{root}/registry", now=T(2026, 9, 21),
                             report_format="csv")
    counts = {r.report: (r.row_count, r.column_count)
              for r in jobs.report_counts(spark, root, "csv").collect()}
    expected = {name: (0, len(cols)) for name, cols in jobs.report_schemas().items()}
    assert counts == expected


def test_csv_snapshot_store_keeps_text(spark):
    store = _tmp() + "/store"
    # Made-up values with leading spaces, quotes and commas.
    cohort = spark.createDataFrame(
        [(1, " 0000000001", None, None, 'Ann "Jo"', "Lee, Jr ", None, None, None, "", "A, B")],
        schemas.COHORT)
    snap.snapshot_write(cohort, store, "2026-09-07", fmt="csv")
    row = snap.snapshot_read(snap.open_store(spark, store, fmt="csv")).first()
    assert (row.nhs_no, row.first_name, row.last_name, row.postcode, row.hospital) == \
        (" 0000000001", 'Ann "Jo"', "Lee, Jr ", None, "A, B")
    assert row.birth_date is None and row.gender is None


def test_identical_hot_rows_are_numbered_across_partitions(spark):
    # A third of the rows are one id with identical fields.
    ids = [5] * 600 + list(range(1000, 2200))
    batched = audit.assign_batches(_request(spark, ids), 3, max_rows=500)
    rows = batched.select("id", "position").collect()
    assert sorted(r.position for r in rows) == list(range(1, 1801))
    by_position = [r.id for r in sorted(rows, key=lambda r: r.position)]
    assert by_position == sorted(ids)
    assert batched.where(F.col("id") == 5).select(F.spark_partition_id()).distinct().count() > 1


def test_request_keeps_names_with_line_breaks_and_quotes_whole(spark):
    names = ["Ann\nMarie", 'Bo "B"\r\nRay', " Cy ", "\\"]
    registry = tables(spark, patients=[(i, False) for i in range(4)], group_patients=[(i, 123) for i in range(4)],
                      demographics=[demo(i, name, "Lee") for i, name in enumerate(names)])
    root = _tmp()
    for fmt in ("parquet", "csv"):
        request = jobs.trace_request_job(registry, f"{root}/{fmt}", f"{root}/{fmt}-request", "2026-09-07", 5, 2, fmt)
        assert [(r.forename, r.batch_no) for r in request.orderBy("id").collect()] == [
            (name, i // 2 + 1) for i, name in enumerate(names)]
