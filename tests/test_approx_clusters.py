"""Approximate summaries within their bounds; clusters against union-find."""

from __future__ import annotations

import datetime as dt

from tracewise.operators import approximate, clusters
from tracewise.plans import runs
from tracewise.sources import schemas
from tests.cohort_rows import cohort_rows
from tests.support import duck


def test_patients_per_hospital_within_five_percent(spark, small_dir):
    got = {r.group_id: r.approx_patients for r in
           runs.approx_patients_per_hospital(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(
        "SELECT n.number_group_id, count(DISTINCT n.patient_id) FROM patient_numbers n "
        "JOIN care_groups g ON g.id = n.number_group_id WHERE g.type = 'HOSPITAL' "
        "GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_frequent_postcodes_bounds(spark, mid_dir):
    got = {r.postcode: (r.approx_rows, r.share) for r in runs.frequent_postcodes(spark, mid_dir).collect()}
    con = duck(mid_dir)
    n = con.execute("SELECT count(*) FROM patient_addresses WHERE postcode IS NOT NULL").fetchone()[0]
    exact = dict(con.execute("SELECT postcode, count(*) FROM patient_addresses "
                             "WHERE postcode IS NOT NULL GROUP BY 1").fetchall())
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {p for p, c in exact.items() if c < 0.005 * n} & set(got)
    assert all(abs(rows - exact[p]) <= 0.005 * n and abs(share - rows / n) < 1e-9
               for p, (rows, share) in got.items())


def test_frequent_values_on_skewed_rows(spark):
    # One value holds a third of the rows; many values are rare.
    rows = [("HOT",)] * 3000 + [(f"V{i % 4000}",) for i in range(6000)] + [("WARM",)] * 120
    df = spark.createDataFrame(rows, "postcode string").repartition(5)
    got = {r.postcode: r.approx_rows for r in approximate.frequent_values(df, "postcode").collect()}
    assert set(got) == {"HOT", "WARM"}
    assert abs(got["HOT"] - 3000) <= 0.005 * len(rows)


def test_age_quartiles_within_rank_bounds(spark, small_dir):
    got = {r.hospital: r for r in runs.approx_cohort_age_quantiles(spark, small_dir).collect()}
    con = duck(small_dir)
    ref = con.execute("SELECT max(run_date) FROM audit_snapshots").fetchone()[0]
    people = {(r[0], r[10], r[6]) for r in cohort_rows(small_dir) if r[6]}
    ages: dict = {}
    for _, hospital, born in people:
        age = ref.year - born.year - ((ref.month, ref.day) < (born.month, born.day))
        ages.setdefault(hospital, []).append(age)
    assert got.keys() == ages.keys()
    for hospital, values in ages.items():
        values.sort()
        n = len(values)
        row = got[hospital]
        assert row.patients == n
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= tol + 1


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for patient, key in pairs:
        by_key.setdefault(key, set()).add(patient)
    for members in by_key.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for p in list(parent):
        comps.setdefault(find(p), []).append(p)
    return sorted((p, min(ms), len(ms)) for ms in comps.values() if len(ms) > 1 for p in ms)


def test_clusters_follow_links_transitively(spark):
    # Made-up numbers: a long chain 1-2-...-40 linked pairwise, a star, spaces ignored.
    rows = [(i, f"{i:010d}", 120, "MANUAL", None) for i in range(1, 41)]
    rows += [(i + 1, f"{i:010d}", 120, "PAS", None) for i in range(1, 40)]
    rows += [(100 + i, "12345 67890", 120, "LAB", None) for i in range(5)]
    rows += [(200, "1234567890", 120, "MANUAL", None), (201, "", 120, "MANUAL", None),
             (202, "", 120, "MANUAL", None), (300, "0000000001", 121, "MANUAL", None)]
    numbers = spark.createDataFrame(rows, schemas.PATIENT_NUMBERS)
    got = sorted(tuple(r) for r in clusters.identity_clusters(numbers).collect())
    pairs = [(r[0], r[1].replace(" ", "")) for r in rows if r[2] == 120 and r[1].replace(" ", "")]
    assert got == _union_find(pairs)
    assert {r[1] for r in got} == {1, 100}


def test_clusters_on_registry_match_union_find(spark, mid_dir):
    got = sorted(tuple(r) for r in runs.identity_clusters(spark, mid_dir).collect())
    pairs = duck(mid_dir).execute(
        "SELECT patient_id, replace(number, ' ', '') FROM patient_numbers "
        "WHERE number_group_id = 120 AND patient_id IS NOT NULL "
        "AND replace(number, ' ', '') <> ''").fetchall()
    assert got == _union_find(pairs)


def test_full_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2000, 9, 7), dt.date(2026, 9, 7))], "b date, o date")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(approximate.full_years(F.col("b"), F.col("o"))).collect()]
    assert got == [20, 26]
