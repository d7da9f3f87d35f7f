"""Operators on texts, against brute force on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracewise.llm import context_tree, licenses, mixing, packing, quality, simhash, toxicity
from tracewise.llm.common import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, piece int, row_hash long"
WORDS = [f"w{i:03d}" for i in range(400)]


def _docs(spark, texts, sources=None):
    """Documents with further columns named like those the operators make."""
    rows = [(i, t, None, sources[i] if sources else "a", len(t) if t else None, 0.5, 7, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def _odd_texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=120)) for _ in range(12)]
    near = base[0].rsplit(" ", 1)[0] + " changed"
    return [None, "", " \t\n", "one", "One  two three \n four ", base[0], base[0], near, *base[1:],
            " ".join(rng.choices(WORDS, k=9000)), "a|b <|endoftext|> café K"]


def _brute_fingerprint(spark, text):
    found = [w.decode() for w in words((text or "").encode())]
    grams = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    if not grams:
        return 0
    # Spark's own function is XXH64 with seed 42, too.
    hashes = [r[0] % 2 ** 64 for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g")).collect()]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_and_groups(spark):
    texts = _odd_texts()[:12]
    got = {r.doc_id: r for r in simhash.simhash_groups(_docs(spark, texts), 4, 4).collect()}
    want = [_brute_fingerprint(spark, t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in want]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, g in enumerate(want) if (f ^ g).bit_count() <= 4) for f in want]
    assert [got[i].component_id for i in range(len(texts))] == label


def test_crowded_blocks_link_like_pairs(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre}
    while len(values) < 150:
        value = centre
        for bit in rng.sample(range(63), rng.randint(1, 6)):
            value ^= 1 << bit
        values.add(value)
    df = spark.createDataFrame([(v,) for v in values], "fp long")

    def groups(crowded):
        edges = simhash.close_links(df, 4, crowded)
        return sorted(tuple(r) for r in simhash.connected_components(edges).collect())
    assert groups(10 ** 6) == groups(3)


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark, _odd_texts())
    docs = docs.unionByName(docs.limit(8))
    kept = sorted(r.doc_id for r in simhash.keep_one_per_group(docs, 4, 4).collect())
    groups = simhash.simhash_groups(docs, 4, 4)
    assert kept == sorted({r.component_id for r in groups.collect()})


def test_packing_round_trip(spark):
    texts, capacity = _odd_texts(), 64
    rows = packing.pack_documents(_docs(spark, texts), capacity).orderBy("sequence_id", "offset").collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [model.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    back = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(back.setdefault(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(r.ids)
        back[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [back[i] for i in range(len(texts))] == want
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= capacity
    assert len(filled) <= math.ceil(sum(map(len, want)) / capacity) + 2


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for counts in ({5: 100}, {64: 3, 1: 1}, {rng.randint(1, 64): rng.randint(1, 40) for _ in range(30)}):
        used = Counter()
        for shape, times in packing.plan_sequences(counts, 64):
            assert sum(shape) <= 64 and times > 0
            for length in shape:
                used[length] += times
        assert used == counts


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 16)


def test_mix_meets_targets_and_keeps_words(spark):
    texts = _odd_texts() * 3
    sources = [("a", "b", "c", None)[i % 4] for i in range(len(texts))]
    docs = _docs(spark, texts, sources)
    for block in (16, 1024):
        rows = mixing.mix_sources(docs, (5, 2, 1), block_words=block).collect()
        assert len(rows) == len(texts)
        taken, target = Counter(), {}
        for r in rows:
            mine = sum(p.hi - p.lo for p in r.parts)
            assert r.size == len((texts[r.doc_id] or "").encode().split()) and mine <= 3 * r.size
            taken[sources[r.doc_id]] += mine
            target[sources[r.doc_id]] = r.target
        assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(taken.values())


def test_shards_hold_the_drawn_blocks_of_each_source(spark, small_shards):
    rng = random.Random(12)
    # Made-up words that tell their source, document and place.
    sizes = [(s, rng.randint(0, 60)) for s in "aaaabbbbbbccc" for _ in range(3)]
    texts = [" ".join(f"{s}.{i}.{at}" for at in range(n)) for i, (s, n) in enumerate(sizes)]
    docs = _docs(spark, texts, [s for s, _ in sizes])
    docs = docs.unionByName(docs.where("doc_id < 2"))
    target = {r.source: r.target for r in mixing.mix_sources(docs, (5, 2, 1), keep=("source",)).collect()}
    counts = []
    for seed in (1, 2):
        rows = mixing.mixed_shards(docs, (5, 2, 1), block_words=8, seed=seed).collect()
        assert len({(r.shard, r.slot) for r in rows}) == len(rows)
        used, per_shard = Counter(), Counter()
        for r in rows:
            found = r.text.split()
            assert 0 < len(found) <= 8 and {w[0] for w in found} == {r.source}
            # Inside a slot the words of a document follow one another.
            for piece in r.text.split("\n\n"):
                places = [tuple(map(int, w.split(".")[1:])) for w in piece.split()]
                assert places == [(places[0][0], places[0][1] + k) for k in range(len(places))]
            used.update(found)
            per_shard[r.shard, r.source] += 1
        words_taken = Counter()
        for word, times in used.items():
            words_taken[word[0]] += times
            assert times <= (6 if int(word.split(".")[1]) < 2 else 3)
        assert all(abs(words_taken[s] - t) <= 1 for s, t in target.items())
        counts.append(per_shard)
    assert len({shard for shard, _ in counts[0]}) > 1 and counts[0] != counts[1]


def test_targets_reshare_what_small_sources_cannot_take():
    assert mixing.source_targets([10, 100, 90], [5, 2, 1]) == pytest.approx([30, 340 / 3, 170 / 3])
    assert mixing.source_targets([0, 0], [5, 2]) == [0, 0]


def test_permutation_and_its_inverse():
    for size in (1, 2, 7, 1000):
        there = mixing.permuted(np.arange(size), size, 9)
        assert sorted(there) == list(range(size))
        assert mixing.permuted(there, size, 9, backwards=True).tolist() == list(range(size))


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    model = quality.FactorisationMachine(rng.normal(size=quality.WORD_SLOTS + 3), rng.normal(size=(quality.WORD_SLOTS + 3, 4)))
    slots, numbers = np.array([5, 9, 70]), rng.random((1, 3))
    x = np.concatenate([np.full(3, 1 / 3), numbers[0]])
    at = np.concatenate([slots, quality.WORD_SLOTS + np.arange(3)])
    pairs = sum(x[i] * x[j] * model.vectors[at[i]] @ model.vectors[at[j]] for i in range(6) for j in range(i))
    assert model.raw(slots, np.array([3]), numbers)[0][0] == pytest.approx(model.weights[at] @ x + pairs)


def _labels(spark, values, name):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(None, 1), (1, None)], f"doc_id long, {name} int")


def test_quality_learns_and_keeps_columns(spark):
    rng = random.Random(8)
    good = [1] * 150 + [0] * 150
    texts = [" ".join(w if g else w + "###" for w in rng.choices(WORDS, k=40)) for g in good] + [None, ""]
    docs = _docs(spark, texts)
    model = quality.quality_model(docs, _labels(spark, good, "quality"), F.col("doc_id") % 3 != 0)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {300, 301} == set(range(150))
    untrained = quality.quality_model(docs.limit(0), _labels(spark, [], "quality").limit(0))
    assert quality.keep_good(docs, untrained, threshold=0.5).count() == len(texts)


def test_clause_shapes():
    symbols = toxicity.Symbols()

    def shapes(text):
        counts = toxicity.clauses(text.encode(), symbols)
        return {toxicity.SHAPES[i]: counts[i] for i in np.flatnonzero(counts)}
    assert shapes("You are an idiot. He said you are not a moron!") == {(1, 1, 0, 0): 1, (1, 1, 1, 1): 1}
    assert shapes("I will hurt you") == {(2, 1, 0, 0): 1}
    assert shapes("A calm day, not more.") == shapes("") == {}


def test_toxicity_learns_unknown_insults(spark):
    rng = random.Random(6)
    toxic = [i % 3 == 0 for i in range(300)]
    texts = []
    for bad in toxic:  # made-up words stand for insults
        line = rng.choices(WORDS, k=60)
        for _ in range(4 if bad else 0):
            line[rng.randrange(60)] = rng.choice(["grobnix", "plunkwit"])
        texts.append(" ".join(line))
    docs = _docs(spark, [*texts, None])
    grammar = toxicity.learn_grammar(docs, _labels(spark, map(int, toxic), "toxic"), F.col("doc_id") % 2 == 0)
    assert grammar.insults == {b"grobnix", b"plunkwit"}
    assert {r.doc_id for r in toxicity.drop_toxic(docs, grammar).collect()} == {i for i in range(301) if i == 300 or not toxic[i]}


def test_context_tree_is_a_distribution_and_counts_are_exact(spark):
    texts = _odd_texts()[:14]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = [[*words((t or "").encode()), b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 2 == 0 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, found in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in found)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    # In any context the chances of all bytes add up to one.
    codes = [int(code) for _, found, real in context_tree.grams([[b"w012", b"w7"], []])[1] for code in found[real]]
    assert [code & 255 for code in codes] == [*b"w012 w7 \n\n"]
    context = codes[6] >> 8 << 8
    assert context.to_bytes(8, "big")[1:7] == b"w012 w"
    table = spark.createDataFrame([(context | byte, 0, 1) for byte in range(256)] + [(code, 3, 3) for code in codes],
                                  "gram long, count long, uses long")
    table = table.groupBy("gram").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    scored = {r.gram: r.score for r in context_tree.gram_scores(table).collect()}
    assert sum(10 ** scored[context | byte] for byte in range(256)) == pytest.approx(1)


def test_text_probability_follows_word_order(spark, monkeypatch):
    rng = random.Random(4)
    cycle = ["ab", "cd", "ef", "gh", "ij", "kl", "mn"]
    ordered = " ".join(cycle * 20)
    opening, rest = cycle * 2, cycle * 18
    rng.shuffle(rest)
    docs = _docs(spark, [ordered] * 9 + [ordered, " ".join(opening + rest), None])

    def scores():
        return {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") < 9).collect()}
    whole = scores()
    assert whole[10] < 3 * whole[9] < 0
    # Joined counts give the same as the tables that tasks hold.
    monkeypatch.setattr(context_tree, "FREQUENT_GRAMS", 20)
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 0)
    assert scores() == pytest.approx(whole)


def test_gram_counts_travel_in_few_rows(spark, monkeypatch, capsys):
    texts = [text.encode() for text in _odd_texts()[:14] if text]
    docs = spark.createDataFrame([*zip(map(bytearray, texts), [True, True, False] * 5)], "text binary, learn boolean")
    want = {True: Counter(), False: Counter()}
    for text, learn in zip(texts, [True, True, False] * 5):
        for _, found, real in context_tree.grams([words(text)])[1]:
            want[learn].update(found[real].tolist())
    monkeypatch.setattr(context_tree, "COUNTED_GRAMS", max(map(len, texts)) * 14 + 200)
    counted = context_tree.gram_counts(docs)
    assert sorted(map(tuple, counted.collect())) == sorted(
        (gram, want[True][gram], uses) for gram, uses in (want[True] + want[False]).items())
    # No row for each gram is sorted or grouped.
    counted.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_grams_used_most_are_found_first():
    codes = np.arange(1, 5001) * 977
    uses = np.random.default_rng(3).permutation(5000)
    table = context_tree.GramTable(codes, codes / 2, uses)
    known, scores = table.find(np.append(codes, 5))
    assert known.tolist() == [True] * 5000 + [False] and scores.tolist() == [*codes / 2, 0]
    at_once = table.rows["gram"][table._first(codes)] == codes
    assert at_once[uses >= 4500].mean() > 0.9 > at_once.mean()


def test_texts_cut_into_pieces_score_alike(monkeypatch):
    texts = [words((text or "").encode()) for text in _odd_texts()[:7]]
    codes = np.unique(np.concatenate([found[real] for _, found, real in context_tree.grams(texts)[1]]))
    table = context_tree.GramTable(codes[::2], np.arange(len(codes[::2])) + 1.0)
    total, others = context_tree.tree_scores(texts, table)
    assert total[3] + total[5] > 0 and sum(map(len, others.to_pylist())) > 0
    for size in (1, 5, 64):
        monkeypatch.setattr(context_tree, "PIECE", size)
        again = context_tree.tree_scores(texts, table)
        assert again[0].tolist() == total.tolist() and again[1].equals(others)


def test_license_phrases_and_changed_notices(spark):
    texts = ["Released under the MIT License. x under the mit license", "APACHE license, version 2!", "cc by nc cc-by-nc", None, "",
             "...", "permission is hereby granted free of charge to any person obtaining one copy of this software and "
             "associated documentation files to deal in the software without restriction", "under the mit lease"]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in licenses.scan_licenses(docs.unionByName(docs)).collect()}
    assert licenses.scan_licenses(docs.unionByName(docs)).count() == 2 * len(texts)
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels, got[0].n_words) == (2, 1, 6, "mit", 10)
    assert (got[1].base_labels, got[1].n_base, got[2].n_base, got[2].last_word) == ("apache-2", 1, 2, 3)
    assert (got[6].base_labels, got[6].labels, got[6].n_base) == ("", "mit", 0) and 0.8 < got[6].score < 1
    assert all((got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0) for i in (3, 4, 5, 7))


def test_every_notice_may_have_a_changed_or_an_added_word(spark):
    texts, want = [], []
    for line, label, keys in licenses.NOTICES:
        found = line.split()
        fixed = {word for key in keys for word in key.split()}
        for at, word in enumerate(found):
            if word not in fixed:
                texts += [" ".join(["x", *found[:at], "other", *found[at + 1:], "y"]), " ".join(["x", *found[:at], "other", *found[at:], "y"])]
                want += [label] * 2
    # One word away from a notice, but another licence.
    others = {"licensed under the gnu lesser general public license version 3": "lgpl", "licensed under cc by nc sa 4 0": "cc-by-nc",
              "licensed under the gnu general public license version 1": "", "licensed under the apache license version 1 1": "",
              "licensed under cc by nd 4 0": "", "released under the bsd license": ""}
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(_docs(spark, [*texts, *others])).collect()}
    wrong = [(t, w, got[i]) for i, (t, w) in enumerate(zip([*texts, *others], [*want, *others.values()])) if got[i] != w]
    assert wrong == []


def test_empty_table(spark):
    none = _docs(spark, [])
    labels = _labels(spark, [], "quality").limit(0)
    assert simhash.simhash_groups(none, 4, 4).count() == 0
    assert packing.pack_documents(none, 64).count() == 0
    assert mixing.mix_sources(none, (5, 2, 1)).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert context_tree.score_texts(none, F.lit(True)).count() == 0
    assert quality.keep_good(none, quality.quality_model(none, labels)).count() == 0
    assert toxicity.drop_toxic(none, toxicity.learn_grammar(none, labels.withColumnRenamed("quality", "toxic"))).count() == 0


def test_mix_keeps_columns_whatever_their_names(spark):
    rows = [(i, f"w{i} x y z", "ab"[i % 2], i, [i], f"k{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, parts long, taken_parts array<int>, mix_key string")
    mixed = mixing.mixed_documents(docs, (1, 1)).collect()
    assert mixed and all((r.parts, r.taken_parts, r.mix_key) == (r.doc_id, [r.doc_id], f"k{r.doc_id}") for r in mixed)


def test_gram_table_finds_all_and_only_its_grams():
    rng = np.random.default_rng(3)
    grams = rng.permutation(np.unique(rng.integers(0, 1 << 56, 5000)))
    table = context_tree.GramTable(grams, np.arange(len(grams)) + 1.0)
    known, scores = table.find(np.concatenate([grams, grams + 1]))
    assert scores[:len(grams)].tolist() == [*range(1, len(grams) + 1)]
    assert known.tolist() == [True] * len(grams) + np.isin(grams + 1, grams).tolist()
    assert not context_tree.GramTable(grams[:0], np.empty(0)).find(grams)[0].any()
