"""The cohort extract and what is built on it, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tests.cohort_rows import cohort_rows
from tests.conftest import data_root
from tracewise.plans import runs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_has_every_combination_once(spark, folder):
    base = os.path.join(data_root(), folder)
    assert Counter(map(tuple, runs.cohort_extract(spark, base).collect())) == Counter(cohort_rows(base))


def test_extract_reads_each_large_table_once(spark, small_dir):
    plan = runs.cohort_extract(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 7


def test_ordered_extract_is_in_id_order(spark, small_dir):
    ids = [r.patient_id for r in runs.ordered_extract(spark, small_dir).collect()]
    assert ids == sorted(ids) and len(ids) == len(cohort_rows(small_dir))


def test_summaries_of_the_extract(spark, small_dir):
    by_patient = defaultdict(list)
    for row in cohort_rows(small_dir):
        by_patient[row[0]].append(row)
    repeated = {p: len(rows) for p, rows in by_patient.items() if len(rows) > 1}
    assert {r.patient_id: r.extract_rows for r in runs.cohort_duplicate_patients(spark, small_dir).collect()} == repeated
    gaps = defaultdict(lambda: [0, 0, 0, 0])
    for rows in by_patient.values():
        gap = gaps[rows[0][10]]
        gap[0] += 1
        for place, column in enumerate((1, 6, 9), 1):
            gap[place] += all(r[column] is None for r in rows)
    assert {r[0]: list(r)[1:] for r in runs.cohort_identifier_gaps(spark, small_dir).collect()} == dict(gaps)


def test_request_holds_the_extract(spark, small_dir):
    got = Counter((r.id, r.nhs_no, r.forename, r.surname, r.birth_date, r.death_date, r.sex, r.postcode)
                  for r in runs.trace_request_job(spark, small_dir).collect())
    assert sum(got.values()) == len(cohort_rows(small_dir))
    assert set(got) == {(r[0], r[1] or None, r[4] or None, r[5] or None, *r[6:9], r[9] or None) for r in cohort_rows(small_dir)}
