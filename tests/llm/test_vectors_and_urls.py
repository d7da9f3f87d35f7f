"""Vector operators and the URL filter, against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tracewise.llm import lattice, nearest, urls


def _vectors():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 32))
    rows[40:80] = rows[40] + rng.normal(size=(40, 32)) * 0.15
    rows[100] = rows[101] = rows[102]
    return rows.astype(np.float32)


def _table(spark, rows):
    odd = [(900, None), (901, [0.0] * 32), (902, [None] * 32), (903, [float("nan")] * 32), (904, [1.0])]
    return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<float>")


def _cosines(rows):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    return unit @ unit.T


def test_nearest_recall_and_ties(spark):
    rows = _vectors()
    got = nearest.nearest_neighbours(_table(spark, rows), F.col("vec_id") % 10 == 0, 5).collect()
    cosine = _cosines(rows)
    np.fill_diagonal(cosine, -2)
    want = {(q, int(i)) for q in range(0, 300, 10) for i in np.argsort(-cosine[q], kind="stable")[:5]}
    assert len({(r.query_id, r.vec_id) for r in got} & want) >= 0.9 * len(want)
    assert [r.vec_id for r in got if r.query_id == 100 and r["rank"] <= 2] == [101, 102]


def test_near_vectors_match_brute_force(spark):
    rows = _vectors()
    got = {r.vec_id: r for r in lattice.near_duplicate_vectors(_table(spark, rows)).collect()}
    near = _cosines(rows) >= 0.9
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    assert [got[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == label.tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i in range(900, 905))


def test_no_vectors(spark):
    none = _table(spark, _vectors()).limit(0)
    assert nearest.nearest_neighbours(none, F.col("vec_id") > 0, 5).count() == 0
    assert lattice.near_duplicate_vectors(none).count() == 0


def test_rules_and_aliases(spark):
    canonical = '<html><LINK rel="canonical" href="%s"></html>'
    pages = [(0, "http://A.net/x", None), (1, "https://example.net/en/1?q#f", None), (2, "http://www.example.com/de/", ""),
             (3, "http://x.org/a", canonical % "http://a.net/x"),  # alias of a blocked page
             (4, "http://y.org/b", '<meta http-equiv="refresh" content="0; url=http://x.org/a">'),
             (5, "http://z.org/c", canonical % "http://a.net/z"), (6, "http://z.org/c", canonical % "/fr/ok"),
             (7, None, None), (8, "no scheme", None), (9, "http://anet/x", None), (10, "http://free.org/", None)]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in
           urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: ("a.net", "net/", "block"), 1: ("example.net", "example.net/en/", "allow"),
                   2: ("www.example.com", "example.com/de/", "block"), 3: ("x.org", None, "block"),
                   4: ("y.org", None, "block"), 5: ("z.org", None, "allow"), 6: ("z.org", None, "allow"),
                   7: ("", None, "allow"), 8: ("", None, "allow"), 9: ("anet", None, "allow"), 10: ("free.org", None, "allow")}


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(9)
    long, short = rng.normal(size=(60, 24)), rng.normal(size=(20, 8))
    short[5] = short[3] * 2
    rows = [(i, r.tolist()) for i, r in enumerate([*long, *short])]
    table = spark.createDataFrame(rows + [(900, [1.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 3).collect()
    assert {r.query_id: (r.vec_id < 60) for r in got} == {0: True, 20: True, 40: True, 60: False}
    best = np.argsort(-np.delete(_cosines(short)[0], 0))[0] + 61
    assert [r.vec_id for r in got if r.query_id == 60 and r["rank"] == 1] == [best]
    linked = {r.vec_id: r for r in lattice.near_duplicate_vectors(table).collect()}
    assert (linked[65].component_id, linked[65].n_links) == (63, 1) and linked[900].kept and len(linked) == 81


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(none, F.col("vec_id") % 20 == 0, 3).collect() == []
    assert lattice.near_duplicate_vectors(none).collect() == []
