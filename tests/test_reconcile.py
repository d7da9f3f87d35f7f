"""Reply parsing, matching, the reconciliation rules and the write-back.

Every patient, number, name and reply line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tracewise.operators import reconcile as rec, writeback
from tracewise.sources import responses, schemas
from tests.registry_rows import D, T, demo

RUN = dt.date(2026, 9, 7)
FIELDS = 56


def record(pid, nhs="", first="", last="", dob="", dod="", gender="", postcode="",
           alias_first="", alias_last="", width=FIELDS):
    f = [""] * width
    f[0], f[1], f[3] = "00", pid, nhs
    f[37], f[35], f[41], f[39] = first, last, alias_first, alias_last
    f[29], f[33], f[43] = dob, dod, gender
    f[45] = "1 High Street, Flat 2"
    if width > 55:
        f[55] = postcode
    return ",".join(f'"{x}"' if "," in x else x for x in f)


def reply(spark, *files):
    rows = []
    for name, records in files:
        lines = ["HDR,1,000000,20260919,TRACE BATCH RESPONSE", *records, f"TRL,{len(records)},END"]
        rows += [(name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES)


def snapshot(spark, rows):
    full = [tuple(r) + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.SNAPSHOT_TEXT)


def test_framing_blank_lines_and_widths(spark):
    lines = reply(spark, ("f1", [record("1"), "", "   ", record("2", width=55),
                                 record("3", width=60)]),
                  ("f2", []))
    recs = responses.response_records(lines)
    got = {r.line_no: r.field_count for r in recs.collect()}
    assert got == {1: 56, 4: 55, 5: 60}
    assert [r.line_no for r in responses.response_rejects(recs).collect()] == [4]
    proj = responses.response_projection(recs).collect()
    assert sorted(r.record_id for r in proj) == ["1", "3"]
    assert {r.traced_address_1 for r in proj} == {"1 High Street, Flat 2"}


def test_header_and_trailer_dropped_by_position(spark):
    rows = [("f", 7, "first"), ("f", 9, record("1")), ("f", 12, "last"), ("f", 9, record("1"))]
    lines = responses.distinct_lines(spark.createDataFrame(rows, schemas.TRACE_RESPONSE_LINES))
    recs = responses.response_records(lines)
    assert [r.line_no for r in recs.collect()] == [9]


def test_matching_is_exact_text_and_repeats_are_kept(spark):
    lines = reply(spark, ("f", [record("12"), record(" 12"), record("12"), record("99")]))
    proj = responses.response_projection(responses.response_records(lines))
    snap = snapshot(spark, [("12",), ("12", "x")])
    matched = rec.match_response(proj, snap).collect()
    unmatched = rec.unmatched_responses(proj, snap).collect()
    assert sorted(r.line_no for r in matched) == [1, 3]
    assert sorted(r.record_id for r in unmatched) == [" 12", "99"]
    assert rec.traced_data(proj, snap).count() == 2


def _findings(spark, snap_rows, records):
    proj = responses.response_projection(responses.response_records(reply(spark, ("f", records))))
    traced = rec.traced_data(proj, snapshot(spark, snap_rows))
    return sorted((r.category, r.message, r.registry_value, r.traced_value)
                  for r in rec.all_findings(traced).collect())


def test_field_rules(spark):
    got = _findings(spark, [
        ("1", None, None, None, "Ann", "Lee", None, None, "1", "AB1 2CD"),
        ("2", "0000000002", None, None, "Ann", "Lee", "1980-05-17", None, "0", "ab1 2cd"),
        ("3", "0000000003", None, None, "Ann", "Lee", "1980-01-01", None, None, "AB1 2CD"),
    ], [
        record("1", nhs="0000000001", first="ANN", last="LEE", gender="1", postcode=""),
        record("2", nhs="0000000002 ", first="ANNE", last="LEE", dob="1980", gender="2",
               postcode="AB1 2CD"),
        record("3", nhs="0000000003", first="ANN", last="LEE", dob="1980", dod="UNKNOWN"),
    ])
    assert got == sorted([
        ("NHS NUM DIFF", "NHS number missing in registry", None, "0000000001"),
        ("NHS NUM DIFF", "NHS number different", "0000000002", "0000000002 "),
        ("DOB DIFF", "Auto filled month and day", None, "1980-01-01"),
        ("DOB DIFF", "Date of birth different", "1980-05-17", "1980-01-01"),
        ("SEX DIFF", "Gender different", "0", "2"),
        ("POSTCODE DIFF", "Postcode different", "ab1 2cd", "AB1 2CD"),
        ("DOB DIFF", "Auto filled month and day", None, "1980-01-01"),
        ("DOD DIFF", "Date of death missing in registry", None, "--"),
    ])


def test_name_rule(spark):
    cases = [  # registry first, last; traced first, last, alias first, alias last; hit
        (("Ann", "Lee"), ("ANN", "LEE", "", ""), False),
        (("Ann", "Lee"), ("ANNE", "LEE", "", ""), False),
        (("Ann", "Lee"), ("LEE", "ANN", "", ""), True),
        (("Ann", "Lee"), ("BEA", "", "", ""), False),
        ((None, None), ("ANN", "LEE", "", ""), True),
        (("Ann", "Lee"), ("BEA", "KAY", "ANN", "LEE"), True),
        (("Straße", "Lee"), ("STRASSE", "KAY", "", ""), False),
    ]
    snap_rows = [(str(i), None, None, None, f, l) for i, ((f, l), _, _) in enumerate(cases)]
    records = [record(str(i), first=t[0], last=t[1], alias_first=t[2], alias_last=t[3])
               for i, (_, t, _) in enumerate(cases)]
    proj = responses.response_projection(responses.response_records(reply(spark, ("f", records))))
    traced = rec.traced_data(proj, snapshot(spark, snap_rows))
    hits = {r.patient_id: r for r in rec.findings(traced, ["names"]).collect()}
    assert {i for i, c in enumerate(cases) if c[2]} == set(hits)
    assert hits[4].registry_value is None and hits[4].traced_value == "ANN LEE"


def test_reports_have_their_columns(spark):
    proj = responses.response_projection(responses.response_records(
        reply(spark, ("f", [record("1", nhs="1", first="X", last="Y")]))))
    ctx = rec.findings_in_context(rec.traced_data(proj, snapshot(spark, [("1",)])))
    for category in rec.CATEGORIES:
        report = rec.category_report(ctx, category)
        assert report.columns[:5] == ["patient_id", "first_name", "last_name", "hospital", "nhs_no"]
        assert report.columns[-1] == "comment"
    assert rec.category_report(ctx, rec.NHS_NUM_DIFF).count() == 1
    assert rec.category_report(ctx, rec.SEX_DIFF).count() == 0


def test_death_date_changes_take_earliest_valid(spark):
    records = [record("1", dod="20200105"), record("1", dod="2019"), record("2", dod="UNKNOWN"),
               record("3", dod="20200230"), record("4", dod="20200101")]
    proj = responses.response_projection(responses.response_records(reply(spark, ("f", records))))
    traced = rec.traced_data(proj, snapshot(spark, [("1",), ("2",), ("3",),
                                                     ("4", None, None, None, None, None, None,
                                                      "2020-01-01")]))
    got = {r.patient_id: (r.date_of_death, r.autofill)
           for r in writeback.death_date_changes(traced).collect()}
    assert got == {1: (D(2019, 1, 1), "Auto filled month and day")}


def test_apply_death_dates(spark):
    demographics = spark.createDataFrame([
        demo(1, "A", "B"), demo(1, "A", "B"), demo(1, "A", "B", source="PAS"),
        demo(2, "C", "D", dod=D(2018, 1, 1)), demo(3, "E", "F"), demo(5, "G", "H", source="PAS"),
    ], schemas.PATIENT_DEMOGRAPHICS)
    changes = spark.createDataFrame([(1, D(2020, 1, 1), None), (2, D(2020, 2, 2), None),
                                     (5, D(2020, 3, 3), None)],
                                    "patient_id bigint, date_of_death date, autofill string")
    now = T(2026, 9, 21, 12, 0)
    once = writeback.apply_death_dates(demographics, changes, now=now)
    rows = sorted((tuple(r) for r in once.collect()), key=repr)
    assert len(rows) == 6
    changed = [r for r in rows if r[7] == 2518]
    assert sorted(r[0] for r in changed) == [1, 1]
    assert all(r[4] == D(2020, 1, 1) and r[8] == now for r in changed)
    twice = writeback.apply_death_dates(once, changes, now=T(2030, 1, 1))
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == rows
    forced = writeback.apply_death_dates(demographics, changes, now=now, only_if_null=False)
    assert {r.date_of_death for r in forced.collect() if r.patient_id == 2} == {D(2020, 2, 2)}


def test_matched_plus_unmatched_equals_accepted(spark, small_dir):
    from tracewise.sources.snapshots import snapshot_read
    from tracewise.sources.tables import read_table
    lines = read_table(spark, small_dir, "trace_response_lines")
    snap = snapshot_read(read_table(spark, small_dir, "audit_snapshots"))
    proj = responses.response_projection(responses.response_records(lines))
    assert (rec.match_response(proj, snap).count()
            + rec.unmatched_responses(proj, snap).count()) == proj.count()
    assert proj.where(F.col("record_id").isNull()).count() == 0


def test_reply_files_are_numbered_by_line_across_blocks(spark, tmp_path):
    folder = tmp_path / "outbox"
    folder.mkdir()
    big = ["HDR,1"] + [record(str(i), first=f"N{i}") for i in range(3000)] + ["", "TRL,3000,END"]
    small = ["HDR,2", record("x"), "TRL,1,END"]
    (folder / "reply_a.csv").write_text("\n".join(big) + "\n")
    (folder / "reply_b.csv").write_text("\r\n".join(small))
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = responses.read_reply_files(spark, str(folder))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    expected = {("reply_a.csv", i): line for i, line in enumerate(big)}
    expected.update({("reply_b.csv", i): line for i, line in enumerate(small)})
    assert got == expected
    records = responses.response_records(lines)
    assert records.count() == 3001


def test_run_clock_does_not_depend_on_session_time_zone(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        demographics = spark.createDataFrame([demo(1, "A", "B")], schemas.PATIENT_DEMOGRAPHICS)
        changes = spark.createDataFrame([(1, D(2020, 1, 1))], "patient_id bigint, date_of_death date")
        row = writeback.apply_death_dates(demographics, changes, now=T(2026, 9, 21)).first()
        assert row.modified_date == T(2026, 9, 21)
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
