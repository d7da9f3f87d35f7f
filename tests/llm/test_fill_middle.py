"""Fill-in-the-middle texts, against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewise.llm import fill_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_python_and_can_be_restored(spark):
    rng = random.Random(4)
    pieces = ["word", "Zeit", " ", ". ", "1234567", "é", "漢字", "🙂", "\n", "<", "S>", "<P", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "a<P>b", "<S>", "<M> x", "x", "7" * 200_000, "ab " * 60_000, "漢" * 70_000, "a" * 100_000]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(5, texts[5], "x", 3), (None, "no id at all", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output), r.back) for r in made.collect()), key=repr)
    assert got == sorted(((i, _expected(i, t), t or "") for i, t, *_ in rows), key=repr)
    assert {row[1][1] for row in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("kind, share, run", [
    ("ListContainer", 0.01, 1), ("BitmapContainer", 0.5, 1), ("RunContainer", 0.5, 4000)])
def test_every_container_finds_every_number(kind, share, run):
    rng = np.random.default_rng(1)
    numbers = np.flatnonzero(np.repeat(rng.random(200_000 // run) < share, run)) + 12_345
    made = fill_middle.BoundarySet(numbers)
    assert {type(c).__name__ for c in made.containers} == {kind} and len(made.containers) > 2
    assert len(made) == len(numbers)
    assert all(made.select(k) == numbers[k] for k in [0, 1, len(numbers) - 1, *rng.integers(0, len(numbers), 500).tolist()])


def test_full_container_is_one_run():
    made = fill_middle.BoundarySet(np.arange(1 << 17))
    assert [len(c.starts) for c in made.containers] == [1, 1] and made.select(65_536) == 65_536
