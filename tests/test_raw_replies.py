"""Raw reply files, carried-over reviews, recovered replies, duplicates and survival.

Every file, patient, name and decision here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from urllib.parse import unquote

from pyspark.sql import functions as F

from tests.test_reconcile import record, reply, snapshot
from tracewise.operators import duplicates, recovery, reviews, survival
from tracewise.operators.request_layout import request_lines
from tracewise.plans import backlog
from tracewise.sources import responses, schemas
from tracewise.sources.reply_files import file_lines, file_records, open_after, read_records

OLD, NEW = dt.date(2026, 3, 2), dt.date(2026, 9, 7)


def _files(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.TRACE_RESPONSE_FILES)


def test_lines_whatever_their_ends(spark):
    files = _files(spark, ("lf", "a\n\n b\x85\n\n"), ("crlf", "a\r\n\r\n b\x85\r\n\r\n"), ("cr", "a\r\r b\x85\r\r"),
                   ("open", 'x,"1\n2"'), ("empty", ""), ("one", "\n"))
    got = {}
    for r in file_lines(files).orderBy("file_name", "line_no").collect():
        got.setdefault(r.file_name, []).append((r.line_no, r.line))
    same = [(0, "a"), (1, ""), (2, " b\x85"), (3, "")]
    assert got == {"lf": same, "crlf": same, "cr": same, "open": [(0, 'x,"1'), (1, '2"')], "one": [(0, "")]}


def test_records_over_several_lines(spark):
    long = 'q"' * 300_000
    text = ['"HDR', 'a,"b\r\nc",', "  ", 'd"e,"f"g"h,"i""j"', "", '"' + long.replace('"', '""') + '"', "TRL,3,END"]
    files = _files(spark, ("f", "\r\n".join(text) + "\r\n"), ("blank trailer", "H\nx\n\n"), ("header", "H"),
                   ("never closed", 'H\nx\n"y\nz\n'), ("empty", ""))
    got = {(r.file_name, r.line_no): r.fields for r in file_records(files).collect()}
    assert got == {("f", 1): ["a", "b\nc", ""], ("f", 4): ['d"e', 'fg"h', 'i"j'], ("f", 6): [long],
                   ("blank trailer", 1): ["x"], ("never closed", 1): ["x"]}


def test_open_fields_at_line_ends():
    for line, outside, inside in (('a,b"c', False, False), ('"a', True, False), ('",x', True, False), ('a""b', False, True),
                                  ('"a""', True, False), ('a,"b"c"d,"', True, True), ('""",', True, False), ("", False, True),
                                  ('"a",b', False, False), ('x","y', True, True)):
        assert (open_after(line, False), open_after(line, True)) == (outside, inside), line


def test_large_files_are_read_in_blocks(spark, tmp_path):
    rng = random.Random(7)
    pieces = ["a", ",", ",", '"', '""', "\n", "\n", "\n", " ", ',"', '",', "long text without quotes"]
    contents = {f"f{i}.csv": "H\n" + "".join(rng.choices(pieces, k=rng.choice((5, 60, 900)))) for i in range(25)}
    contents |= {"quoted header.csv": '"H\na,b\nT', "open.csv": 'H\nx,"' + "y\n" * 300, "blank.csv": "H\na\n\n", "one.csv": "H"}
    folder = tmp_path / "outbox"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    want = {(r.file_name, r.line_no): (r.field_count, r.fields) for r in file_records(_files(spark, *contents.items())).collect()}
    limits = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        rows = read_records(spark, str(folder)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = {(unquote(r.file_name.rsplit("/", 1)[-1]), r.line_no): (r.field_count, r.fields) for r in rows}
    assert got == want and len(rows) == len(want) > 300


def test_backlog_answers_each_run(spark, tmp_path):
    def content(*records):
        return "\n".join(["HDR", *records, "TRL"])
    files = _files(spark, ("r_2026-03-02_2.csv", content(record("1", dod="20250105"), record("9"))),
                   ("r_2026-03-02_1.csv", content(record("1", dod="202501"), record("2", width=55))),
                   ("r_2026-09-07_2026-03-02.csv", content(record("1", dod="20250105"), record("2", dod="2024"))),
                   ("r_2025-01-01.csv", content(record("2", dod="20240101"))))
    rows = [(("1",) + (None,) * 10 + (OLD,)), (("1",) + (None,) * 6 + ("2025-01-05",) + (None,) * 3 + (NEW,)),
            (("2",) + ("",) * 10 + (NEW,))]
    got = backlog.reply_backlog_job(files, spark.createDataFrame(rows, schemas.AUDIT_SNAPSHOTS), str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {
        (OLD, 1, dt.date(2025, 1, 1), "Auto filled day"), (NEW, 2, dt.date(2024, 1, 1), "Auto filled month and day")}
    count = {n: spark.read.parquet(f"{tmp_path}/{n}").count() for n in ("unknown_runs", "rejects", "unmatched")}
    assert count == {"unknown_runs": 1, "rejects": 1, "unmatched": 1}


def test_latest_agreed_decision_is_carried_over(spark):
    found = [(1, "C", "m", None, "x"), (1, "C", "m", None, "x"), (1, "C", "m", None, "X"), (2, "C", "m", "a", "b")]
    past = [(1, "C", "m", None, "x", OLD, "genuine"), (1, "C", "m", None, "x", OLD, "genuine"),
            (1, "C", "m", None, "x", dt.date(2025, 1, 1), "false alarm"), (1, "C", "m", None, "x", NEW, None),
            (2, "C", "m", "a", "b", OLD, "genuine"), (2, "C", "m", "a", "b", OLD, "false alarm")]
    findings = spark.createDataFrame(found, "patient_id long, category string, message string, "
                                            "registry_value string, traced_value string")
    got = reviews.with_past_reviews(findings, spark.createDataFrame(past, schemas.REVIEW_OUTCOMES)).collect()
    assert sorted(((r.traced_value, r.decision, r.reviewed_run) for r in got), key=repr) == sorted(
        [("x", "genuine", OLD)] * 2 + [("X", None, None), ("b", None, OLD)], key=repr)


def test_lost_replies_find_their_patients(spark):
    people = snapshot(spark, [("1", "111", None, None, "Ann", "Élan", "1980-01-01"),
                              ("2", "222", None, None, "ANN", "ÉLAN", "1980-01-01"), ("3", "111")])
    lines = reply(spark, ("f", [record("77", "111", "ann", "élan", "1980"), record("78", "111", "", "", "UNKNOWN"),
                                record("1", "111", "ANN", "ÉLAN", "1980")]))
    projection = responses.response_projection(responses.response_records(lines))
    got = {tuple(r)[1:] for r in recovery.recover_unmatched(projection, people).collect()}
    assert got == {(1, "1", True, True, True, 2), (1, "2", False, True, True, 2)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_probable_duplicates_equal_brute_force(spark):
    firsts = ["Ann", "anne", " Anna", "nan", "É", "e", "Jo", "o", "Li", "annabel"]
    lasts = ["Li", "Lee", "leigh", "Smith", "Smyth", "smit", "Jo", "x", "Ann", "mith"]
    people = [(i, f, l, dt.date(1980, 1, 1) if i % 7 else dt.date(1981, 1, 1))
              for i, (f, l) in enumerate((f, l) for f in firsts for l in lasts)]
    people += [people[3], (3, "other", "name", dt.date(1980, 1, 1)), (900, None, "Li", dt.date(1980, 1, 1)),
               (901, "  ", "Li", dt.date(1980, 1, 1)), (902, "Ann", "Li", None)]
    table = spark.createDataFrame(people, "patient_id long, first_name string, last_name string, date_of_birth date")
    want: dict = {}
    usable = [(p, f.strip().lower(), l.strip().lower(), d) for p, f, l, d in people if f and f.strip() and d]
    for (p, f, l, d), (q, g, m, e) in combinations(usable, 2):
        far = min(_edits(f, g) + _edits(l, m), _edits(f, m) + _edits(l, g))
        if p != q and d == e and far <= 2:
            pair = min(p, q), max(p, q)
            want[pair] = min(far, want.get(pair, 9))
    got = duplicates.probable_duplicates(table.withColumn("source_type", F.lit("MANUAL"))).collect()
    assert len(got) == len(want) and {(r[0], r[1]): r[2] for r in got} == want


def test_names_meet_on_few_keys_in_either_order(spark):
    row = spark.sql("SELECT named_struct('first', 'margaret', 'last', 'holloway') AS a, named_struct('first', 'holloway', 'last', 'margaret') AS b")
    a, b = row.select(duplicates._keys(F.col("a")), duplicates._keys(F.col("b"))).first()
    assert sorted(a) == sorted(b) and len(a) == 11


def test_survival_by_hand(spark):
    def person(pid, born, died=None, gender="1"):
        return (pid, None, None, None, None, None, born, died, gender)
    people = snapshot(spark, [
        person("1", "2004-02-29", "2022-02-28"), person("2", "2004-02-29", "2022-03-01"), person("3", "2004-09-07"),
        person("4", "2003-01-01"), person("5", "bad"), person("6", "2030-01-01"), person("7", "2000-01-01", None, None)])
    changes = spark.createDataFrame([(4, dt.date(2022, 1, 1))], "patient_id long, date_of_death date")
    got = {(r.gender, r.age): (r.at_risk, r.deaths, round(r.survival, 9))
           for r in survival.survival_curve(people, F.lit(NEW), changes).collect()}
    assert got == {("1", 17): (4, 1, 0.75), ("1", 18): (3, 1, 0.5), ("1", 19): (2, 1, 0.25), ("1", 22): (1, 0, 0.25),
                   (None, 26): (1, 0, 1.0)}


def test_request_line_layout(spark):
    row = spark.range(1).selectExpr(
        "5L request_number", "1 batch_no", "1L position", "7L id", "'0123' nhs_no", "'A \"B\"' forename",
        "string(null) surname", "date'1980-01-02' birth_date", "date(null) death_date", "2 sex", "'QA1 1AA' postcode")
    assert request_lines(row).first().line == '7,0123,,,"A ""B""",,1980-01-02,,2,QA1 1AA,,'
