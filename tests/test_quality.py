"""Data-quality checks on small tables with results worked out by hand.

All patients, numbers and replies are made up for the tests.
"""

from __future__ import annotations

from tests.registry_rows import D, demo, tables
from tests.test_reconcile import record, reply, snapshot
from tracewise.operators import quality, reconcile as rec
from tracewise.sources import responses


def test_manual_rows_disagree_also_when_one_value_is_missing(spark):
    rows = [demo(1, "Ann", "Lee"), demo(1, "Ann", None), demo(2, "Bo", "Ray"), demo(2, "Bo", "Ray"),
            demo(3, "Cy", "Fox", D(1990, 1, 1)), demo(3, "Cy", "Fox", D(1991, 1, 1), source="FEED")]
    found = quality.conflicting_manual_demographics(tables(spark, demographics=rows)["patient_demographics"])
    assert [tuple(r) for r in found.collect()] == [(1, 2, ["last_name"])]


def test_reply_file_statistics(spark):
    lines = reply(spark, ("a", [record("1"), " ", record("1"), record("9"), record("2", width=55)]),
                  ("b", [record("2"), record("9"), record("")]), ("c", []))
    got = {r.file_name: tuple(r)[1:] for r in
           quality.response_file_stats(lines, snapshot(spark, [("1",), ("2",), ("2", "x")])).collect()}
    # Lines, blanks, records, rejected, matched, unmatched, repeated, trailer's count.
    assert got == {"a": (7, 1, 4, 1, 2, 1, 3, 5), "b": (5, 0, 3, 0, 1, 2, 1, 3), "c": (2, 0, 0, 0, 0, 0, 0, 0)}


def test_records_without_an_id_do_not_repeat_each_other(spark):
    lines = reply(spark, ("a", [record(""), record(""), record("1")]), ("b", [record("")]))
    got = quality.response_file_stats(lines, snapshot(spark, [("1",)])).collect()
    assert {r.file_name: (r.matched, r.unmatched, r.repeated) for r in got} == {"a": (1, 2, 0), "b": (0, 1, 0)}


def test_hospital_rates_count_patients_once_and_no_notices(spark):
    people = [(str(i), None, None, None, "A", "B", "1990-01-01", None, "1", None, hospital)
              for i, hospital in ((1, "H"), (2, "H"), (3, None))]
    # Patient 1 differs in two replies; patient 2 only has its date filled in.
    lines = reply(spark, ("f", [record("1", gender="2"), record("1", gender="2"), record("2", dob="1990"), record("3")]))
    traced = rec.traced_data(responses.response_projection(responses.response_records(lines)), snapshot(spark, people))
    got = {tuple(r) for r in quality.hospital_finding_rates(traced).collect()}
    assert got == {("H", 2, 1, 0.5), (None, 1, 0, 0.0)}
