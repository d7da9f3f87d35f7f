"""Text probabilities by context-tree weighting over bytes.

A text is coded as its lower-cased words, each closed by a space, and an end
sign.  A byte is eight binary decisions; each decision is predicted from its
context, the DEPTH bytes before it in the running text, whatever words they
belong to; spaces stand before the text.  For every context of every length a
Krichevsky-Trofimov estimator counts zeros and ones, and context-tree
weighting mixes the estimators of all lengths: a node's weight against the
longer contexts below it follows from how well either would have coded the
training text.  These weights depend on the counts alone, so the tree is
built from sums, whatever the order of the texts.

The corpus is reduced to its *grams* (a byte with its context) and their
counts, and the tree is evaluated once for each gram.  Subtrees that begin
with the same two bytes are built in one task; only the two levels above
them, of bounded size, pass through the driver.  Texts are then scored from
the grams used most, a table of bounded size that every task holds, and a
join for all others.  Word counts, for comparison, are looked up likewise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import small_batches, staged, text_column, whole_groups, words

DEPTH = 6
END = b"\n"
# Stands before each text, so that eight bytes end at any of its bytes.
BEFORE = b" " * 7
# Distinct words, and grams, that a task counts before it passes them on.
COUNTED_WORDS = 400_000
COUNTED_GRAMS = 1 << 23
# A gram's counts in one task, and the number of parts that grams are dealt to.
COUNTED = np.dtype([("gram", "<i8"), ("count", "<i4"), ("uses", "<i4")])
GRAM_PARTS = 4096
# Parts that a task passes on together.
SENT_PARTS = 512
# The words and grams used most, at most so many, which every task holds; the rest is joined.
FREQUENT_WORDS = 500_000
FREQUENT_GRAMS = 3_000_000
# Texts, and bytes of them, handled together.
TEXTS = 512
PIECE = 1 << 21


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, count, uses)``: how often the rows with ``learn``, and all rows, have each word.

    ``docs`` has ``text`` as bytes and the boolean ``learn``.
    """
    def rows(seen: dict[bool, Counter]) -> Iterator[pa.RecordBatch]:
        for learn, found in seen.items():
            uses = np.fromiter(found.values(), np.int64, len(found))
            yield pa.record_batch({"word": pa.array([*found], pa.binary()), "count": uses * learn, "uses": uses})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"].to_pylist()):
                seen[learn].update([*words(text.as_py()), END])
                if sum(map(len, seen.values())) > COUNTED_WORDS:
                    yield from rows(seen)
                    seen = {True: Counter(), False: Counter()}
        yield from rows(seen)

    return (docs.select("text", "learn").mapInArrow(count, "word binary, count long, uses long")
            .groupBy("word").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses")))


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Where each text, given as its words, begins, and the grams at all places, piece by piece.

    A piece is its first place, the grams as numbers, and which of them are of
    a text and not of the spaces before one.  The lowest byte is the one to
    predict; then come the bytes before it, the nearest first.
    """
    coded = [BEFORE + b" ".join([*found, END]) for found in texts]
    line = np.frombuffer(b"".join(coded), np.uint8)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))

    def pieces() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for at in range(0, len(line) - len(BEFORE), PIECE):
            part = line[at:at + PIECE + len(BEFORE)]
            codes = np.ndarray(len(part) - len(BEFORE), ">i8", part, strides=(1,)).astype(np.int64)
            byte, last = part[len(BEFORE):], part[len(BEFORE) - 1:-1]
            # In a text a space only follows a word.
            yield at, codes & (1 << 8 * (DEPTH + 1)) - 1, (byte != 32) | (last != 32) & (last != END[0])

    # Places count from the end of the first spaces.
    return np.maximum(np.cumsum(sizes) - sizes - len(BEFORE), 0), pieces()


def _scattered(grams: np.ndarray) -> np.ndarray:
    """A pseudorandom 32-bit number for each gram."""
    return grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def _firsts(grams: np.ndarray) -> np.ndarray:
    """Where each gram of a sorted array first stands."""
    return np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])


def gram_counts(docs: DataFrame) -> DataFrame:
    """``(gram, count, uses)``, like ``vocabulary``.

    Tasks count the grams of their texts and deal them by a hash to
    GRAM_PARTS parts.  A part's counts travel as one value, as there are
    nearly as many grams as bytes, and are added up where they meet.
    """
    learned = 1 << 8 * (DEPTH + 1)

    def parts(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes.sort()
        first = _firsts(codes)
        uses, found = np.diff(first, append=len(codes)), codes[first]
        made = np.empty(len(found), COUNTED)
        made["gram"], made["count"], made["uses"] = found & learned - 1, uses * (found >= learned), uses
        part = (_scattered(found & learned - 1) % GRAM_PARTS).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        numbers, starts = np.unique(part[order], return_index=True)
        ends = (np.append(starts, len(found)) * COUNTED.itemsize).astype(np.int32)
        table = pa.record_batch({"part": numbers.astype(np.int32), "counts": pa.Array.from_buffers(
            pa.binary(), len(numbers), [None, pa.py_buffer(ends), pa.py_buffer(made[order].view(np.uint8))])})
        # Spark holds whole batches, and keeps that memory.
        yield from (table.slice(at, SENT_PARTS) for at in range(0, len(table), SENT_PARTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(COUNTED_GRAMS, np.int64), 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                for learn in (True, False):
                    texts = part.filter(pa.array([x == learn for x in part["learn"].to_pylist()]))["text"]
                    for _, codes, real in grams([words(text.as_py()) for text in texts])[1]:
                        codes = codes[real] | learned * learn
                        if size + len(codes) > len(held):
                            yield from parts(held[:size])
                            size = 0
                        held[size:size + len(codes)] = codes
                        size += len(codes)
        yield from parts(held[:size])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            found = np.frombuffer(b"".join(table["counts"].to_pylist()), COUNTED)
            order = np.argsort(found["gram"])
            codes = found["gram"][order]
            first = _firsts(codes)
            yield pa.record_batch({"gram": codes[first]} | {
                name: np.add.reduceat(found[name][order], first, dtype=np.int64) for name in ("count", "uses")})

    return (docs.select("text", "learn").mapInArrow(count, "part int, counts binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(add_up, "gram long, count long, uses long"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, eight steps further up."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + np.log(2 * np.pi) / 2 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7))


def _estimator(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of all decisions seen, and the probability that the next is a one."""
    block = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return block, (ones + 0.5) / (zeros + ones + 1)


class Level:
    """The nodes of one context length: a context and the bits of the byte so far."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        block, self.next = _estimator(zeros, ones)
        if below is None:
            self.weighted, self.own = block, np.ones(len(keys))
        else:
            self.weighted = np.logaddexp(block, below) - np.log(2)
            self.own = np.exp(np.minimum(0, block - np.log(2) - self.weighted))

    def shorter(self, length: int) -> tuple[Level, np.ndarray]:
        """The level with contexts of ``length`` bytes, and each node's parent in it."""
        keys, parent = np.unique(self.keys & (1 << 8 * (length + 1)) - 1, return_inverse=True)
        return Level(keys, *(np.bincount(parent, x, len(keys)) for x in (self.zeros, self.ones, self.weighted))), parent


def _decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and bit of the eight decisions of each gram, one row per decision.

    A node's key has the context above its lowest byte, and there the bits of
    the byte known so far, behind a one.
    """
    byte, context = codes & 255, codes >> 8 << 8
    return (np.stack([context | 1 << k | byte >> 8 - k for k in range(8)]),
            np.stack([byte >> 7 - k & 1 for k in range(8)]))


def _subtree(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Level], list[np.ndarray]]:
    """Levels of DEPTH down to two bytes of context, and the way from each decision to its nodes."""
    nodes, bits = _decisions(codes)
    keys, at = np.unique(nodes, return_inverse=True)
    at = at.reshape(nodes.shape)
    tally = [np.bincount(at.ravel(), (counts * (bits == bit)).ravel(), len(keys)) for bit in (0, 1)]
    levels, ways = [Level(keys, *tally, None)], [at]
    for length in range(DEPTH - 1, 1, -1):
        level, parent = levels[-1].shorter(length)
        levels.append(level)
        ways.append(parent[ways[-1]])
    return nodes, bits, levels, ways


def gram_scores(counted: DataFrame) -> DataFrame:
    """``(gram, uses, score)``: log10 probability of each gram's byte in its context.

    ``counted`` is a stored table of ``gram``, its ``count``, which may be zero, and ``uses``.
    """
    by_start = (counted.withColumn("start", F.expr("shiftright(gram, 8) & 65535"))
                .repartition("start").sortWithinPartitions("start"))

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "start"):
            last = _subtree(table["gram"].to_numpy(), table["count"].to_numpy())[2][-1]
            yield pa.record_batch({"key": last.keys & 0xFFFF, "zeros": last.zeros, "ones": last.ones,
                                   "weighted": last.weighted})

    # One byte of context and the bits of another: 65,536 rows at most.
    rows = (by_start.mapInArrow(tops, "key long, zeros double, ones double, weighted double")
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")))
            .orderBy("key").toArrow())
    one = Level(*(rows[c].to_numpy() for c in ("key", "zeros", "ones", "weighted")))
    none, _ = one.shorter(0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "start"):
            nodes, bits, levels, ways = _subtree(table["gram"].to_numpy(), table["count"].to_numpy())
            ways = ways + [np.searchsorted(level.keys, nodes & mask) for level, mask in ((one, 0xFFFF), (none, 0xFF))]
            chance, seen = np.full(nodes.shape, 0.5), np.zeros(nodes.shape, bool)
            for level, at in zip([*levels, one, none], ways):
                own, following = level.own[at], level.next[at]
                # A context that never occurred leaves the prediction to the shorter one.
                chance = np.where(seen, own * following + (1 - own) * chance, following)
                seen = level.zeros[at] + level.ones[at] > 0
            logs = np.log10(np.where(bits == 1, chance, 1 - chance)).sum(axis=0)
            yield pa.record_batch({"gram": table["gram"].combine_chunks(), "uses": table["uses"].combine_chunks(),
                                   "score": logs})

    return by_start.mapInArrow(score, "gram long, uses long, score double")


def most_used(known: DataFrame, limit: int) -> pa.Table:
    """The rows with the greatest ``uses``, ``limit`` at most; rows used about equally often come or stay together."""
    level = F.floor(8 * F.log2("uses"))
    least, total = None, 0
    for row in known.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row.level
    return known.where(F.lit(False) if least is None else level >= least).toArrow()


class GramTable:
    """Scores by gram: a hash table in an array, searched for many grams at once."""

    FREE = -1

    def __init__(self, grams: np.ndarray, scores: np.ndarray, uses: np.ndarray | None = None):
        """With ``uses``, the grams used most lie where they are looked for first."""
        self.rows = np.zeros(len(grams) * 5 // 3 + 1, [("gram", np.int64), ("score", np.float64)])
        held = self.rows["gram"]
        held[:] = self.FREE
        at, left = self._first(grams), np.arange(len(grams)) if uses is None else np.argsort(uses)
        while len(left):
            # Several may try one free place; the last written has it, and the others go on.
            free = left[held[at[left]] == self.FREE]
            held[at[free]] = grams[free]
            left = left[held[at[left]] != grams[left]]
            at[left] = (at[left] + 1) % len(held)
        self.rows["score"][at] = scores

    def _first(self, grams: np.ndarray) -> np.ndarray:
        """Where to look first for each gram."""
        return (_scattered(grams) * np.uint64(len(self.rows)) >> np.uint64(32)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which grams the table has, and their scores, 0 for others."""
        at = self._first(grams)
        found = self.rows.take(at)
        known = found["gram"] == grams
        scores = np.where(known, found["score"], 0)
        left = np.flatnonzero(~known & (found["gram"] != self.FREE))
        while len(left):
            at[left] = (at[left] + 1) % len(self.rows)
            found = self.rows.take(at[left])
            same = found["gram"] == grams[left]
            known[left[same]], scores[left[same]] = True, found["score"][same]
            left = left[~same & (found["gram"] != self.FREE)]
        return known, scores


def tree_scores(texts: list[list[bytes]], table: GramTable) -> tuple[np.ndarray, pa.ListArray]:
    """Each text's score from the grams in ``table``, and its other grams."""
    starts, pieces = grams(texts)
    total, places, others = np.zeros(len(texts)), [], []
    for at, codes, real in pieces:
        known, scores = table.find(codes)
        first, last = np.searchsorted(starts, [at, at + len(codes) - 1], "right")
        total[first - 1:last] += np.add.reduceat(np.where(real, scores, 0), np.append(0, starts[first:last] - at))
        other = np.flatnonzero(real & ~known)
        places.append(other + at)
        others.append(codes[other])
    ends = np.searchsorted(np.concatenate(places), np.append(starts, np.iinfo(np.int64).max))
    return total, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(others)))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model learned from the rows where ``learn`` holds.

    Returns per row ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts), ``score`` (by the context tree) and
    ``bits_per_byte``, the code length.  NULL texts count as empty; repeated
    rows get one result each; without training texts every decision is even.
    """
    inputs = docs.select("doc_id", text_column(docs).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    with small_batches(docs.sparkSession):
        counted = staged(vocabulary(inputs), "vocabulary")
        gram_table = staged(gram_counts(inputs), "gram-counts")
    scored = staged(gram_scores(gram_table), "gram-scores")
    totals = counted.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("words")).first()
    tokens, kinds = totals.tokens or 0, totals.words or 0
    top_words, top_grams = most_used(counted, FREQUENT_WORDS), most_used(scored, FREQUENT_GRAMS)
    known_grams = GramTable(*(top_grams[c].to_numpy() for c in ("gram", "score", "uses")))
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top_words["word"].to_pylist(), top_words["count"].to_numpy(), known_grams))
    del top_words, top_grams, known_grams

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, count, known_grams = frequent.value
        place = dict(zip(listed, range(len(listed))))
        # Place -1, for other words, adds nothing.
        table = np.stack([np.append(count > 0, 0), np.append(np.log10(count + 1), 0)])
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [words(text.as_py()) for text in part["text"]]
                sums, rare = [], []
                for found in texts:
                    tokens = [*found, END]
                    places = np.fromiter(map(place.get, tokens, repeat(-1)), np.int64, len(tokens))
                    sums.append((len(tokens), sum(map(len, tokens)) + len(found), *table[:, places].sum(axis=1)))
                    rare.append([*compress(tokens, places < 0)])
                n_tokens, n_bytes, n_known, base = map(np.array, zip(*sums))
                score, others = tree_scores(texts, known_grams)
                yield pa.record_batch({
                    "row": part["row"], "doc_id": part["doc_id"], "n_tokens": n_tokens, "n_bytes": n_bytes,
                    "n_known": n_known.astype(np.int64), "base": base, "score": score,
                    "words": pa.array(rare, pa.list_(pa.binary())), "grams": others})

    kind = docs.schema["doc_id"].dataType.simpleString()
    with small_batches(docs.sparkSession):
        split = staged(inputs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
            parts, f"row long, doc_id {kind}, n_tokens long, n_bytes long, n_known long, base double, score double, "
                   "words array<binary>, grams array<long>"), "text-parts")
    rare_words = (split.select("row", F.explode("words").alias("word")).join(counted, "word")
                  .select("row", (F.col("count") > 0).cast("long").alias("n_known"), F.log10(F.col("count") + 1).alias("base")))
    rare_grams = split.select("row", F.explode("grams").alias("gram")).join(scored, "gram").select("row", "score")
    summed = (split.drop("words", "grams").unionByName(rare_words, allowMissingColumns=True)
              .unionByName(rare_grams, allowMissingColumns=True).groupBy("row").agg(
                  *(F.max(c).alias(c) for c in ("doc_id", "n_tokens", "n_bytes")),
                  *(F.sum(c).alias(c) for c in ("n_known", "base", "score"))))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        "score", (-F.col("score") * np.log2(10).item() / F.col("n_bytes")).alias("bits_per_byte"))
