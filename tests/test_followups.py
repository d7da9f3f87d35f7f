"""What is carried from one run to the next, against full runs and plain Python.

Every patient, finding and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.registry_rows import D, demo
from tests.support import _norm, duck
from tests.test_reconcile import record, reply, snapshot
from tracewise import session
from tracewise.operators import addresses, history, reconcile as rec, sync, writeback
from tracewise.plans import followups, runs
from tracewise.sources import responses, schemas, versions

OLD, MID, NEW = D(2025, 9, 1), D(2026, 3, 2), D(2026, 9, 7)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _folder(name):
    return os.path.join(data_root(), name)


def _person(pid, **values):
    return tuple(values.get(c) if c != "patient_id" else pid for c in schemas.SNAPSHOT_COLUMNS)


def test_history_rebuilds_every_run_and_stores_changes_only(spark, tmp_path):
    rng = random.Random(3)
    days = [D(2020, 1, 1) + dt.timedelta(days=30 * i) for i in range(6)]
    held = {day: [_person(str(i), postcode=rng.choice([None, "", "QA1"])) for i in range(30) for _ in range(rng.choice([0, 1, 1, 2]))]
            for day in days}
    held[days[3]] = held[days[2]]
    frame = lambda some: spark.createDataFrame([(*row, day) for day in some for row in held[day]], schemas.AUDIT_SNAPSHOTS)
    store = str(tmp_path / "history")
    history.record_runs(frame(days[:3]), store)
    for day in days[3:]:
        history.add_run(spark, store, frame([day]), day)
        history.add_run(spark, store, frame([day]), day)
    changes, dates = history.read_history(spark, store)
    assert changes.where(F.col("run_date") == F.lit(days[3])).isEmpty()
    for day in days:
        assert _bag(history.run_rows(changes, day)) == Counter(held[day])
    spans = history.stretches(changes, dates).collect()
    for day in days:
        assert Counter({tuple(r)[:11]: r.copies for r in spans if r.from_run <= day <= r.to_run}) == Counter(held[day])
    whole = str(tmp_path / "whole")
    history.record_runs(frame(days), whole)
    assert _bag(history.stretches(*history.read_history(spark, whole))) == Counter(map(tuple, spans))


def test_copy_changes_only_where_ranges_differ(spark):
    rng = random.Random(5)
    rows = [demo(rng.randrange(5000), rng.choice(["A", "", None]), "B") for _ in range(400)]
    now = rows[:150] + rows[160:] + rows[:3] + [demo(9999, None, "A"), demo(None, "B", "A")]
    copy, current = (spark.createDataFrame(x, schemas.PATIENT_DEMOGRAPHICS) for x in (rows, now))
    found = sync.copy_changes(copy, current, "patient_id", (512, 8)).collect()
    assert {tuple(r)[2:]: r.copies * (1 if r.change == "add" else -1) for r in found} == {
        row: n for row in {*rows, *now} if (n := Counter(now)[row] - Counter(rows)[row])}
    ranges = sync.differing_ranges(*(sync.range_sums(t, "patient_id", 8) for t in (copy, current)), (512, 8))
    changed = {r.patient_id and r.patient_id // 8 for r in found}
    assert {r.range for r in ranges.collect()} == changed and len(changed) < 20
    assert sync.copy_changes(copy, copy.repartition(5), "patient_id").isEmpty()


def test_withdrawn_run_leaves_what_the_others_write(spark, tmp_path):
    people = spark.createDataFrame([demo(1, "A", "B"), demo(1, "A", "B"), demo(2, "C", "D"), demo(3, "E", "F", dod=D(2020, 1, 1)),
                                    demo(4, "G", "H"), demo(4, "G", "H", source="PAS")], schemas.PATIENT_DEMOGRAPHICS)
    sets = {OLD: [(1, D(2024, 1, 1))], MID: [(1, D(2025, 1, 1)), (2, D(2025, 2, 2)), (3, D(2025, 3, 3))],
            NEW: [(2, D(2026, 1, 1)), (4, D(2026, 4, 4))]}
    changes = {day: spark.createDataFrame(rows, "patient_id long, date_of_death date") for day, rows in sets.items()}

    def written(days):
        table = people
        for day in days:
            table = writeback.apply_death_dates(table, changes[day], now=dt.datetime.combine(day, dt.time()))
        return _bag(table)

    store = str(tmp_path / "versions")
    versions.start(people, store)
    for day in sets:
        versions.write_run(changes[day], store, day)
    assert _bag(versions.read_version(spark, store)) == written([OLD, MID, NEW])
    for _ in range(2):
        last = versions.withdraw_run(spark, store, MID)
        assert _bag(versions.read_version(spark, store)) == written([OLD, NEW])
    # A run that fails before its entry is written leaves a table that no version names.
    people.limit(1).write.parquet(f"{store}/table-unfinished")
    versions.write_run(changes[MID], store, MID)
    for version, days in ((0, []), (1, [OLD]), (2, [OLD, MID]), (last, [OLD, NEW]), (last + 1, [OLD, MID, NEW])):
        assert _bag(versions.read_version(spark, store, version)) == written(days)
    versions.store_whole(spark, store)
    assert _bag(versions.read_version(spark, store)) == written([OLD, MID, NEW])


def test_similar_addresses_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["Flat", "flat", "12", "High", "Street", "é", "e", "Oak", "House", "Unit-4", "St.", "Mary's", "Lane", "Town"]
    rows = []
    for i in range(150):
        lines = [" ".join(rng.choices(words, k=rng.randrange(0, 5))) or None for _ in range(3)] + [None, ",;"]
        rows += [(i, *lines), (i % 7, *lines[::-1])]
    traced = spark.createDataFrame(rows, "patient_id long, " + ", ".join(f"{c} string" for c in addresses.ADDRESS_LINES))
    got = {tuple(map(_norm, r)) for r in addresses.same_address_patients(traced).collect()}
    con = duck(_folder("sf0.001"))
    con.register("traced", traced.toArrow())
    assert got == {tuple(map(_norm, r)) for r in con.execute(addresses.SAME_ADDRESS_SQL).fetchall()} and len(got) > 50


def test_addresses_of_few_words_meet_only_if_similar(spark):
    sets = spark.range(6000).selectExpr(
        "array_sort(filter(array('n' || id % 60, 's' || id div 60 % 10, 't' || id div 600 % 5, if(id >= 3000, 'county', null)), "
        "x -> x is not null) || array('street')) AS words")
    assert addresses.met(sets).count() == addresses.similar_sets(sets).count() == 3000


def test_only_changed_patients_are_reconciled_again(spark):
    before = snapshot(spark, [("1", "N1"), ("2", "N2"), ("3", "N3")])
    now = snapshot(spark, [("1", "N1"), ("2", "T2"), ("4", "N4")])
    replies = responses.response_projection(responses.response_records(reply(
        spark, ("f", [record(i, nhs=f"T{i}") for i in "1234"]))))
    stored = spark.createDataFrame([(1, "kept as it is", "m", None, "v"), (2, "c", "m", None, "v"), (3, "c", "m", None, "v")],
                                   "patient_id long, category string, message string, registry_value string, traced_value string")
    got = followups.refresh_findings(stored, before, now, replies).collect()
    assert {(r.patient_id, r.category) for r in got} == {(1, "kept as it is"), (4, "NHS NUM DIFF")}


def test_retrace_reasons(spark):
    before = snapshot(spark, [("1", "N"), ("2", "N"), ("2", "M"), ("3", "N"), ("4", "N", "chi"), ("5", None)])
    now = snapshot(spark, [("1", "N"), ("1", "N"), ("2", "N"), ("3", "n"), ("4", "N", "other"), ("5", None), ("6", "N")])
    answered = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("6",)], "patient_id string")
    assert {tuple(r) for r in followups.retrace_reasons(now, before, answered).collect()} == {
        ("2", "changed"), ("3", "changed"), ("5", "unanswered"), ("6", "new")}


def test_finding_history_states(spark, tmp_path):
    people = [(*_person(i, nhs_no="N"), day) for day, ids in ((MID, "12345"), (NEW, "1234")) for i in ids]
    older = "\n".join(["HDR", *(record(i, nhs="T") for i in "1235"), record("9"), record("1", width=55), "TRL"])
    files = spark.createDataFrame([("a_2026-03-02.csv", older), ("b_2020-01-01.csv", older),
                                   ("c_2026-09-07.csv", "\n".join(["H", record("2", nhs="N"), "T"]))], schemas.TRACE_RESPONSE_FILES)
    lines = reply(spark, ("f", [record("1", nhs="T"), record("4", nhs="T"), record("4", nhs="T"), record("5", nhs="T")]))
    got = followups.finding_history(files, lines, spark.createDataFrame(people, schemas.AUDIT_SNAPSHOTS), str(tmp_path))
    assert sorted((r.patient_id, r.first_run, r.last_run, r.state) for r in got.collect()) == [
        (1, MID, NEW, "open"), (2, MID, MID, "gone"), (3, MID, MID, "unanswered"), (4, NEW, NEW, "new"), (5, MID, MID, "unanswered")]
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1
    later = spark.createDataFrame([(1, "NHS NUM DIFF", "NHS number different", "N", "T", D(2027, 1, 1))],
                                  "patient_id long, category string, message string, registry_value string, traced_value string, run_date date")
    extended = followups.extend_history(spark.read.parquet(f"{tmp_path}/history"), later)
    assert [(r.first_run, r.last_run) for r in extended.where("patient_id = 1").collect()] == [(MID, D(2027, 1, 1))]


def test_refresh_shuffles_follow_the_registry(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    name = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(followups, "refresh_findings_job", lambda *tables: spark.conf.get(name))
    assert int(runs.refresh_findings(spark, _folder("sf0.001"))) > int(spark.conf.get(name))
