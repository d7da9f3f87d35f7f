"""MinHash fingerprints and near copies, against brute force over small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tracewise.llm import minhash


def _set(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def _near_copies(rng, base, changes):
    """Copies of a text, each with a few words of its own."""
    found = base.split()
    for i in range(changes):
        copy = list(found)
        for place in rng.sample(range(len(copy)), rng.randrange(1, 5)):
            copy[place] = f"own{i}x{place}"
        yield " ".join(copy)


def _texts():
    rng = random.Random(6)
    fresh = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    base, other = fresh(150), fresh(90)
    return [None, "", " \n", "one", "ONE", "one two", base, base, *_near_copies(rng, base, 40), *_near_copies(rng, other, 25),
            *(fresh(rng.randrange(5, 80)) for _ in range(60)), fresh(30_000), base + " " + fresh(150)]


def _groups(texts):
    """The smallest position that each text is connected with."""
    ids = [*range(len(texts))]
    sets = [_set(t) for t in texts]
    near = [[j for j in ids if _similarity(sets[i], sets[j]) >= 0.8] for i in ids]
    label = ids
    while True:
        new = [min(label[j] for j in found) for found in near]
        if new == label:
            return label
        label = new


def test_groups_equal_brute_force(spark):
    texts = _texts()
    ids = [*range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, node int, digest string")
    got = {r.doc_id: r for r in minhash.near_copies(docs).collect()}
    sets = [_set(t) for t in texts]
    label = list(ids)
    while True:
        new = [min(label[j] for j in ids if _similarity(sets[i], sets[j]) >= 0.8) for i in ids]
        if new == label:
            break
        label = new
    assert [got[i].component_id for i in ids] == label
    assert len({*label}) < len(label) - 30


def test_likeness_estimates_the_similarity(spark):
    texts = _texts()
    pairs = [(a, b) for a in (None, "one", texts[6], texts[60]) for b in texts]
    made = spark.createDataFrame(pairs, "a string, b string").select("*", *(
        minhash.fingerprints(F.coalesce(F.col(c).cast("binary"), F.lit(b""))).alias(f"f{c}") for c in "ab"))
    rows = made.select("a", "b", "fa", "fb", minhash.likeness(F.col("fa"), F.col("fb")).alias("likeness")).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        assert abs(row.likeness - _similarity(_set(row.a), _set(row.b))) < 0.2
        if _set(row.a) == _set(row.b):
            assert row.fa == row.fb and row.likeness == 1
    assert np.mean([abs(r.likeness - _similarity(_set(r.a), _set(r.b))) for r in rows]) < 0.02


def test_rows_that_share_an_id_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, "another text of six words"), (None, long + " more"), (None, None), (2, long), (3, long + " yes")]
    got = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_groups_too_large_for_one_block(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWD_BLOCK", 1500)
    texts = _texts()
    got = minhash.near_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(got)] == _groups(texts)


def test_no_table_grows_with_the_square_of_a_group(spark, monkeypatch):
    """Copies that share bands, though no two of them are similar enough to be linked."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"own{i}x{j}" if j in changed else word for j, word in enumerate(base))
             for i in range(300) for changed in [{*rng.sample(range(5, 145), 5)}]]
    rows = []

    def counted(function):
        def run(df, *label):
            rows.append(df.count())
            return function(df, *label)
        return run

    for name in ("staged", "connected_components"):
        monkeypatch.setattr(minhash, name, counted(getattr(minhash, name)))
    got = minhash.near_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(got)] == _groups(texts)
    assert max(rows) <= minhash.BANDS * len(texts)


def test_a_task_keeps_few_python_workers(spark, monkeypatch, capsys):
    """Every Python step of a task has a worker of its own: one for the ids, one for the shingles."""
    plans = []

    def explained(sets, least, links=minhash._links):
        capsys.readouterr()
        sets.explain()
        plans.append(capsys.readouterr().out)
        return links(sets, least)

    monkeypatch.setattr(minhash, "_links", explained)
    minhash.near_copies(spark.createDataFrame([*enumerate(_texts())], "doc_id long, text string"))
    assert [plan.count("ArrowEvalPython") + plan.count("MapInArrow") for plan in plans] == [2]


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, seen = spark.conf.get(setting), []

    def noted(df, label, staged=minhash.staged):
        size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
        seen.append(spark.range(0, 9000, 1, 1).select(size(F.repeat(F.lit("x"), 2000)).alias("n")).agg(F.max("n")).first()[0])
        return staged(df, label)

    monkeypatch.setattr(minhash, "staged", noted)
    minhash.near_copies(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"))
    assert seen and max(seen) < 5_000_000
    assert spark.conf.get(setting) == before
