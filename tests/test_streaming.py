"""Streaming reconciliation and write-back over files that arrive in pieces.

Reply lines, names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import duckdb

from tracewise.operators import reconcile as rec, writeback
from tracewise.sources import responses, schemas
from tracewise.streaming import arrivals, demographics as demo_stream, replies
from tests.registry_rows import D, T, demo
from tests.support import assert_same_rows
from tests.test_reconcile import record, snapshot


def _reply_rows():
    files = {"a": [record("1", dod="2019"), record("2", nhs="5"), record("3", width=50)],
             "b": [record("1", dod="20180101"), record("4", first="X", last="Y")]}
    rows = []
    for name, recs in files.items():
        lines = ["HDR,1", *recs, f"TRL,{len(recs)},END"]
        rows += [(name, i, line) for i, line in enumerate(lines)]
    return rows


def _land(spark, rows, folder):
    """One more file arrives in the outbox."""
    spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="tracewise-stream-")
    outbox, out, ckpt = f"{root}/outbox", f"{root}/out", f"{root}/ckpt"
    rows = _reply_rows()
    snap_rows = [("1", "N1"), ("2",), ("3",), ("4",)]
    snap = snapshot(spark, snap_rows)
    # Lines arrive out of order: file a's trailer first, its header last.
    first = [r for r in rows if r[0] == "a" and r[1] >= 3] + [r for r in rows if r[0] == "b"][:2]
    rest = [r for r in rows if r not in first]
    _land(spark, first, outbox)
    q = replies.streamed_response_reconcile(replies.reply_line_stream(spark, outbox, 1),
                                            snap, out, ckpt)
    q.awaitTermination()
    assert replies.stream_findings(spark, out).count() == 0
    _land(spark, rest[:3], outbox)
    _land(spark, rest[3:], outbox)
    q = replies.streamed_response_reconcile(replies.reply_line_stream(spark, outbox, 1),
                                            snap, out, ckpt)
    q.awaitTermination()
    got = sorted((tuple(r) for r in replies.stream_findings(spark, out).collect()), key=repr)
    lines = spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES)
    batch = rec.all_findings(rec.traced_data(
        responses.response_projection(responses.response_records(lines)), snap))
    assert got == sorted((tuple(r) for r in batch.collect()), key=repr)
    rejects = replies.stream_rejects(spark, out).collect()
    assert [(r.file_name, r.line_no) for r in rejects] == [("a", 3)]


def test_streamed_writeback_keeps_others_dates_and_takes_earliest(spark):
    root = tempfile.mkdtemp(prefix="tracewise-stream-")
    outbox = f"{root}/outbox"
    rows = _reply_rows()
    _land(spark, [r for r in rows if r[0] == "a"], outbox)
    _land(spark, [r for r in rows if r[0] == "b"], outbox)
    demographics = spark.createDataFrame(
        [demo(1, "A", "B"), demo(1, "A", "B", source="PAS"), demo(2, "C", "D", dod=D(2017, 1, 1))],
        schemas.PATIENT_DEMOGRAPHICS)
    q = replies.streamed_death_date_writeback(
        replies.reply_line_stream(spark, outbox, 1), snapshot(spark, [("1",), ("2",), ("4",)]),
        demographics, f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    final = replies.latest_registry_version(spark, f"{root}/out").collect()
    manual = [r for r in final if r.patient_id == 1 and r.source_type == "MANUAL"]
    assert len(final) == 3 and manual[0].date_of_death == D(2018, 1, 1)
    assert manual[0].modified_user_id == writeback.TRACE_USER_ID
    assert {r.date_of_death for r in final if r.patient_id == 2} == {D(2017, 1, 1)}
    assert {r.date_of_death for r in final if r.source_type == "PAS"} == {None}


def test_current_demographics_ignore_late_older_edits(spark):
    root = tempfile.mkdtemp(prefix="tracewise-stream-")
    newer = [demo(1, "New", "Name", modified=T(2024, 1, 1)), demo(2, None, "Z", modified=T(2020, 1, 1)),
             demo(2, "A", "Z", modified=T(2020, 1, 1))]
    older = [demo(1, "Old", "Name", modified=T(2023, 1, 1)), demo(3, "P", "Q", source="PAS")]
    for i, rows in enumerate((newer, older)):
        spark.createDataFrame(rows, schemas.PATIENT_DEMOGRAPHICS).coalesce(1) \
            .write.mode("append").parquet(f"{root}/landing")
    q = demo_stream.latest_demographics_stream(
        demo_stream.demographics_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    got = {r.patient_id: (r.first_name, r.modified_date)
           for r in demo_stream.latest_version(spark, f"{root}/out").collect()}
    assert got == {1: ("New", dt.datetime(2024, 1, 1)), 2: (None, dt.datetime(2020, 1, 1))}


def test_stream_of_reply_text_files(spark, tmp_path):
    outbox = tmp_path / "outbox"
    outbox.mkdir()
    rows = _reply_rows()
    texts = {}
    for name, line_no, line in rows:
        texts.setdefault(name, []).append(line)
    for name, lines in texts.items():
        (outbox / f"{name}.csv").write_text("\n".join(lines) + "\n")
    snap = snapshot(spark, [("1", "N1"), ("2",), ("3",), ("4",)])
    q = replies.streamed_response_reconcile(
        replies.reply_file_stream(spark, str(outbox), 1), snap, str(tmp_path / "out"),
        str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = sorted((tuple(r) for r in replies.stream_findings(spark, str(tmp_path / "out"))
                  .collect()), key=repr)
    lines = spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES)
    batch = rec.all_findings(rec.traced_data(
        responses.response_projection(responses.response_records(lines)), snap))
    assert got == sorted((tuple(r) for r in batch.collect()), key=repr)


def test_streamed_writeback_restart_equals_batch_writeback(spark):
    root = tempfile.mkdtemp(prefix="tracewise-stream-")
    outbox = f"{root}/outbox"
    rows = _reply_rows()
    snap = snapshot(spark, [("1",), ("2",), ("4",)])
    demographics = spark.createDataFrame(
        [demo(1, "A", "B"), demo(1, "A", "B"), demo(4, "X", "Y"), demo(4, "X", "Y", source="PAS")],
        schemas.PATIENT_DEMOGRAPHICS)

    def run():
        q = replies.streamed_death_date_writeback(
            replies.reply_line_stream(spark, outbox, 1), snap, demographics,
            f"{root}/out", f"{root}/ckpt")
        q.awaitTermination()

    _land(spark, [r for r in rows if r[0] == "b"], outbox)
    run()
    _land(spark, [r for r in rows if r[0] == "a"], outbox)
    run()
    final = replies.latest_registry_version(spark, f"{root}/out")
    lines = spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES)
    traced = rec.traced_data(responses.response_projection(responses.response_records(lines)), snap)
    batch = writeback.apply_death_dates(demographics, writeback.death_date_changes(traced),
                                        now=T(2030, 1, 1))
    cols = [c for c in demographics.columns if c != "modified_date"]
    key = repr
    assert sorted((tuple(r) for r in final.select(cols).collect()), key=key) == \
        sorted((tuple(r) for r in batch.select(cols).collect()), key=key)
    assert {r.date_of_death for r in final.collect() if r.patient_id == 1
            and r.source_type == "MANUAL"} == {D(2018, 1, 1)}


def _odd_files():
    """Files without a tagged trailer, with gaps, with one inside, with a late first line, and of one line."""
    rec_ = lambda i: record(str(i), nhs="T", dod=f"201{i}0101")
    return {"untagged": {0: "HDR", 1: rec_(1), 2: "", 3: rec_(2), 4: "end"}, "gaps": {3: "HDR", 5: rec_(3), 900: rec_(1), 950: "TRL,x"},
            "trailer inside": {0: "H", 1: rec_(4), 2: "TRL,1,END", 3: rec_(2), 4: rec_(3), 5: "TRL,4,END"},
            "good": {0: "H", 1: rec_(2), 2: "TRL,1,END"}, "alone": {0: rec_(5)}, "short end": {0: "H", 1: rec_(5), 2: "a,b"}}


def test_files_end_by_position_whatever_arrives_when(spark, tmp_path):
    rows = [(name, i, line) for name, lines in _odd_files().items() for i, line in lines.items()]
    snap = snapshot(spark, [(str(i),) for i in range(1, 6)])
    people = spark.createDataFrame([demo(i, "A", "B") for i in range(1, 6)], schemas.PATIENT_DEMOGRAPHICS)
    order = sorted(rows, key=lambda r: (r[0] != "good", r[1]))
    random.Random(1).shuffle(rest := order[3:])
    # The first three lines of one file close it early; a copy of a closed file's line comes late.
    early = [r for r in rest if r[0] == "trailer inside" and r[1] < 3]
    rest = [r for r in rest if r not in early]
    parts = [order[:3] + early, rest[:5], [*rest[5:], order[1]]]
    outbox, out, ckpt = (str(tmp_path / x) for x in ("outbox", "out", "ckpt"))
    for i, part in enumerate(parts):
        _land(spark, part, outbox)
        replies.streamed_death_date_writeback(replies.reply_line_stream(spark, outbox, 1), snap, people, out, ckpt).awaitTermination()
        if i != 1:
            # An input that seemed to have ended may go on.
            replies.finish(snap, out)
    records = responses.response_records(spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES))
    traced = rec.traced_data(responses.response_projection(records), snap)
    want = sorted((tuple(r) for r in rec.all_findings(traced).collect()), key=repr)
    assert sorted((tuple(r) for r in replies.stream_findings(spark, out).collect()), key=repr) == want and len(want) > 10
    dates = {r.patient_id: r.date_of_death for r in replies.latest_registry_version(spark, out).collect()}
    assert dates == {**dict.fromkeys(range(1, 6)), **{r.patient_id: r.date_of_death for r in writeback.death_date_changes(traced).collect()}}
    assert replies.stream_rejects(spark, out).isEmpty()


def test_arrivals_over_a_restart(spark, tmp_path):
    rows = [(name, i, line) for name, lines in _odd_files().items() for i, line in lines.items()]
    random.Random(2).shuffle(rows)
    outbox, out, ckpt = (str(tmp_path / x) for x in ("outbox", "out", "ckpt"))
    for part in (rows[:9], rows[9:]):
        _land(spark, part, outbox)
        arrivals.track_arrivals(replies.reply_line_stream(spark, outbox, 1), out, ckpt).awaitTermination()
    con = duckdb.connect()
    con.register("trace_response_lines", spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES).toArrow())
    assert_same_rows(arrivals.arrivals(spark, out), con, arrivals.ARRIVED_FILES_SQL)
    late = arrivals.overdue(spark, out, dt.timedelta(hours=1), dt.datetime.now() + dt.timedelta(days=2)).collect()
    assert {r.file_name for r in late} == {"untagged", "gaps", "alone", "short end"}
    assert arrivals.overdue(spark, out, dt.timedelta(days=1)).isEmpty()
