"""Importance resampling, against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tracewise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lowered)
    return found, [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def _expected(docs, target, percent, longest, buckets, least_words):
    """The same draw, from words and features cut out as text."""
    bucket = lambda feature: crc32(feature.encode()) % buckets
    ours = Counter(bucket(f) for _, text in docs for f in _features(text, longest)[1])
    theirs = Counter(bucket(f) for text in target for f in _features(text, longest)[1])
    n_ours, n_theirs = ours.total(), theirs.total()
    rows, able = [], []
    for doc_id, text in docs:
        found, made = _features(text, longest)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * (n_ours + buckets) / ((ours[b] + 1) * (n_theirs + buckets))))
                     for b in map(bucket, made))
        key = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(made), weight, score))
        if len(found) >= least_words:
            able.append((-score, doc_id is None, doc_id))
    drawn = sorted(able)[:len(able) * percent // 100]
    ranks = {key: i + 1 for i, key in enumerate(drawn)}
    return [(*row, ranks.get((-row[3], row[0] is None, row[0]))) for row in rows]


def _texts():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "ß", "naïve", "K", "x" * 300]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 60))) for _ in range(120)]
    return [None, "", " .,;\n", "one", "A-b_C  d", " ".join(rng.choices(vocabulary, k=40_000)), *texts]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, longest):
    texts = _texts()
    target = ["w1 w2 w3 w4", None, "W5, w6! naïve"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank int, score string")
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, table, 25, longest, 500, 10).orderBy("doc_id").collect()
    assert [tuple(row) for row in got] == _expected(list(enumerate(texts)), target, 25, longest, 500, 10)
    assert sum(row["rank"] is not None for row in got) > 10
    drawn = resampling.drawn_documents(docs, spark.createDataFrame(got))
    assert {row.doc_id for row in drawn.collect()} == {row.doc_id for row in got if row["rank"]}


def test_repeated_and_missing_ids_count_for_themselves(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(7, text), (7, text), (None, text), (8, None), (9, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(docs, docs.select("text"), 100, 1).collect()
    assert sorted(row["rank"] for row in got if row["rank"]) == [1, 2, 3]
    assert [row["rank"] for row in got if row.doc_id in (8, 9)] == [None, None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert resampling.resample(some, none, 100, least_words=1).first()["rank"] == 1


def test_shifted_crc_cancels_any_prefix():
    rng = random.Random(2)
    for size in (0, 1, 7, 255, 70_000):
        start, run = rng.randbytes(rng.randrange(50)), rng.randbytes(size)
        left = resampling.shifted(np.array([crc32(start)], np.uint32), np.array([size]))
        assert crc32(start + run) ^ int(left[0]) == crc32(run)
