"""Column expressions: date repair, strict dates, CSV fields, names."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tracewise import session
from tracewise.functions import (
    blank_to_null,
    csv_fields,
    join_names,
    partial_date_autofill,
    repair_partial_date,
    strict_int,
    strict_iso_date,
    strip_commas,
)

# Traced date text, its repair, the fill notice and whether it is a valid day.
REPAIR_CASES = [
    ("19800517", "1980-05-17", None, True),
    ("1980/05/17", "1980-05-17", None, True),
    ("198005", "1980-05-01", "Auto filled day", True),
    ("1980", "1980-01-01", "Auto filled month and day", True),
    ("UNKNOWN", "--", None, False),
    (" ", "--", None, False),
    ("19801", "1980-1-", None, False),
    ("19801345", "1980-13-45", None, False),
    ("198005171230", "1980-05-171230", None, False),
    ("19800230", "1980-02-30", None, False),
    (None, None, None, False),
]


def test_repair_partial_dates(spark):
    df = spark.createDataFrame([(c[0],) for c in REPAIR_CASES], "raw string")
    got = df.select("raw", repair_partial_date(F.col("raw")).alias("r"),
                    partial_date_autofill(F.col("raw")).alias("a"),
                    strict_iso_date(repair_partial_date(F.col("raw"))).alias("d")).collect()
    by_raw = {row.raw: row for row in got}
    for raw, repaired, notice, valid in REPAIR_CASES:
        row = by_raw[raw]
        assert row.r == repaired, raw
        assert row.a == notice, raw
        assert (row.d is not None) == valid, raw


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="0123456789/- Xx", max_size=14), min_size=1, max_size=20))
def test_repair_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    once = repair_partial_date(F.col("raw"))
    rows = df.select(once.alias("a"), repair_partial_date(once).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_strict_iso_date(spark):
    cases = {"2020-02-29": dt.date(2020, 2, 29), "2021-02-29": None, "2020-1-01": None,
             "2020-01-01 ": None, "--": None, "20200101": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", strict_iso_date(F.col("s"))).collect())
    assert got == cases


def test_csv_fields_quotes_and_empties(spark):
    cases = {
        "a,,b": ["a", "", "b"],
        ",a": ["", "a"],
        "a,": ["a", ""],
        '"x,y",z': ["x,y", "z"],
        '"he said ""hi""",2': ['he said "hi"', "2"],
        ",,": ["", "", ""],
        '""': [""],
        "one": ["one"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", csv_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_blank_commas_names_ints(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [("", "Lee, Jr", "Ann", None, "12"), (" ", "a,,b", None, None, "1.5"),
         (None, None, "Ann", "Lee", "-3")],
        "b string, c string, f string, l string, g string")
    rows = df.select(blank_to_null(F.col("b")).alias("b"), strip_commas(F.col("c")).alias("c"),
                     join_names(F.col("f"), F.col("l")).alias("n"),
                     strict_int(F.col("g")).alias("g")).collect()
    assert [tuple(r) for r in rows] == [(None, "Lee Jr", "Ann", 12), (" ", "ab", None, None),
                                       (None, None, "Ann Lee", -3)]


def test_very_long_quoted_fields(spark):
    line = 'a,"' + 'x' * 1_000_000 + '","' + '""' * 300_000 + '",b'
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert [len(f) for f in got] == [1, 1_000_000, 300_000, 1]


def test_a_final_newline_is_not_a_number_or_date(spark):
    row = spark.createDataFrame([("12\n", "2020-01-02\n")], "n string, d string").select(
        strict_int(F.col("n")), strict_iso_date(F.col("d"))).first()
    assert tuple(row) == (None, None)


def test_shuffles_grow_with_the_tables(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    with pytest.raises(KeyError), session.sized_shuffles(spark.range(95), spark.range(100)):
        assert [spark.conf.get(name) for name in names] == ["20", session.TASK_SIZE]
        raise KeyError
    assert [spark.conf.get(name) for name in names] == before
    assert session.partitions_for(spark.range(1)) == int(before[0])
