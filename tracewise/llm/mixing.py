"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source, in a pseudorandom order, form one stream of
words, cut into blocks of equal length.  A source's target says how many
words the mix takes from it: whole passes over its stream, then part of one
more.  Each block taken fills a slot of the output.

How many slots of each output shard come from a source is drawn at random:
every source deals its slots to the shards by a multinomial draw, so a
shard's counts follow the target weights while the sums over all shards stay
what the targets ask for.  Inside a shard the slots of all sources are
shuffled, and a source's slots are mapped to its blocks by a pseudorandom
permutation of the block numbers, a new one for every pass.  So any slot's
content follows from its number; sources of any size are spread over all
tasks, and blocks and slots meet in a plain join.

The last slot of a source takes only the words still missing, so the mix
meets its targets exactly; a slot for which nothing is left stays empty.

Defined results: a NULL or wordless text has size zero and takes nothing;
NULL is a source of its own; repeated rows are documents of their own; with
no words at all every target is zero.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import fresh, per_text, staged, text_column

BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
MOST_REPEATS = 3
# Parts in which the stream of a source is laid out: so many at least, and one for so many words.
STREAM_PARTS = 128
PART_WORDS = 20_000_000
SLOTS = "source_key string, shard int, slot long, pass int, block long, words long"
# Words lo to hi of a document, taken in a pass, which stand in a slot of a shard from word `at` on.
PARTS = "array<struct<pass:int,lo:bigint,hi:bigint,shard:int,slot:bigint,at:bigint>>"


def source_targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Words to take from each source.

    They share the total by weight, but none gets more than ``most_repeats``
    times its size; what it cannot take is shared among the others by weight.
    """
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = rest / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] > most_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else share * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A pseudorandom 32-bit number for each value."""
    x = values.astype(np.uint64) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x >> np.uint64(32)


def permuted(index: np.ndarray, size: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1 takes each index.

    Four Feistel rounds permute the smallest even number of bits that holds
    ``size``; results beyond it go through them again until they fit.
    """
    half = np.uint64(max(1, math.ceil(math.log2(max(size, 2)) / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(seed * 4 + i) * 0x9E3779B97F4A7C15 % 2 ** 64 for i in range(4)]
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        high, low = out[todo] >> half, out[todo] & mask
        for key in reversed(keys) if backwards else keys:
            if backwards:
                high, low = (low ^ _mixed(high, key)) & mask, high
            else:
                high, low = low, (high ^ _mixed(low, key)) & mask
        out[todo] = high << half | low
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _stream(docs: DataFrame, number: int, seed: int) -> DataFrame:
    """Each document's place in the stream of its source, in words."""
    sized = docs.withColumn("part", F.pmod(F.xxhash64("order", F.lit(seed)), F.lit(number)).cast("int"))
    parts = (sized.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("before", F.sum("part_size").over(
                 Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))))
    inside = F.sum("size").over(Window.partitionBy("source_key", "part").orderBy("order", "size", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.withColumn("upto", inside)
            .join(parts.select("source_key", "part", F.coalesce("before", F.lit(0)).alias("before")),
                  ["source_key", "part"])
            .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
            .drop("before", "upto", "part", "order"))


def _slots(sources: DataFrame, shards: int, block_words: int, seed: int) -> DataFrame:
    """The blocks that fill the output, see SLOTS; ``words`` are taken from a block's start."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                drawn = np.random.default_rng([seed, row.key]).multinomial(row.slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({"source_key": row.source_key, "key": row.key, "size": row.source_size,
                                    "goal": row.goal, "shard": np.arange(shards), "count": drawn,
                                    "first": np.cumsum(drawn) - drawn})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                size, number = row.size, -(-row.size // block_words)
                slot = np.arange(row.first, row.first + row.count)
                passes, place = slot // number, slot % number
                block, short = np.empty_like(slot), np.empty_like(slot)
                for nth in np.unique(passes).tolist():
                    now, key = passes == nth, row.key + nth
                    block[now] = permuted(place[now], number, key)
                    short[now] = permuted(np.array([number - 1]), number, key, backwards=True)[0]
                last = size - (number - 1) * block_words
                length = np.where(block == number - 1, last, block_words)
                # Words that this pass has taken before the slot: only the last block is shorter.
                before = passes * size + place * block_words - np.where(place > short, block_words - last, 0)
                words = np.minimum(length, row.goal - before)
                place_in_shard = permuted(np.arange(row.ahead, row.ahead + row.count), row.shard_slots, seed + row.shard)
                yield pd.DataFrame({"source_key": row.source_key, "shard": row.shard, "slot": place_in_shard,
                                    "pass": passes, "block": block, "words": words})[words > 0]

    drawn = sources.mapInPandas(
        counts, "source_key string, key long, size long, goal long, shard int, count long, first long")
    # A shard has a bounded number of slots, and so of sources.
    shard = Window.partitionBy("shard")
    dealt = (drawn.where("count > 0").withColumn("shard_slots", F.sum("count").over(shard))
             .withColumn("ahead", F.sum("count").over(shard.orderBy("source_key")) - F.col("count")))
    return dealt.repartition("source_key", "shard").mapInPandas(blocks, SLOTS)


def mix_sources(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS,
                seed: int = 11, keep: tuple[str, ...] = ()) -> DataFrame:
    """What the mix takes from each document.

    Sources in code point order, NULL last, weigh ``weights`` in turn.
    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source)
    and ``parts``, the runs of words taken and where they go, see PARTS.
    Columns named in ``keep`` are carried along.
    """
    spark = docs.sparkSession
    count = per_text(lambda texts: [len(t.split()) for t in texts], "long", pa.int64())
    # A key without NULL, so that documents and blocks of every source can be joined.
    key = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))
    sized = staged(docs.select(docs["doc_id"], *(docs[c] for c in keep), key.alias("source_key"),
                               count(text_column(docs)).alias("size"))
                   .withColumn("order", F.xxhash64("doc_id", *keep)), "mix-sizes")
    # One row per source.
    sizes = sorted(((r.source_key, r.n) for r in sized.groupBy("source_key").agg(F.sum("size").alias("n")).collect()),
                   key=lambda x: (x[0] == "", x[0]))
    goals = source_targets([n for _, n in sizes], [weights[i % len(weights)] for i in range(len(sizes))])
    rows = []
    for (name, size), goal in zip(sizes, goals):
        whole, rest = divmod(round(goal), size) if size else (0, 0)
        number = -(-size // block_words)
        # One slot to spare, as the last block may come early and be short.
        slots = whole * number + (min(number, -(-rest // block_words) + 1) if rest else 0)
        rows.append((name, size, float(goal), round(goal), slots, zlib.crc32(name.encode()) * 1000))
    sources = spark.createDataFrame(
        rows, "source_key string, source_size long, target double, goal long, slots long, key long")
    shards = max(1, sum(r[4] for r in rows) // SHARD_SLOTS)
    taken = (_slots(sources.where("slots > 0"), shards, block_words, seed)
             .groupBy("source_key", "block").agg(F.collect_list(F.struct("pass", "words", "shard", "slot")).alias("takes")))
    parts = max(STREAM_PARTS, sum(n for _, n in sizes) // PART_WORDS)
    in_blocks = (_stream(sized.where("size > 0"), parts, seed)
                 .withColumn("block", F.explode(F.expr(
                     f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
                 .withColumn("shift", F.col("block") * block_words - F.col("start")))
    # A block's words lie from `shift` on in the document, which may start or end inside it.
    part = F.expr("filter(transform(takes, t -> struct(t.pass as pass, greatest(shift, 0L) as lo, "
                  "least(shift + t.words, size) as hi, t.shard as shard, t.slot as slot, "
                  "greatest(-shift, 0L) as at)), p -> p.hi > p.lo)")
    nothing = F.array().cast(PARTS)
    per_doc = (in_blocks.join(taken, ["source_key", "block"], "left")
               .groupBy("doc_id", *keep, "source_key", "size", "start")
               .agg(F.sort_array(F.flatten(F.collect_list(F.coalesce(part, nothing)))).alias("parts")).drop("start"))
    empty = sized.where("size = 0").drop("order").withColumn("parts", nothing)
    return (per_doc.unionByName(empty).join(sources.drop("goal", "slots", "key"), "source_key")
            .select("doc_id", *keep, "size", "source_size", "target", "parts"))


def _word_spans(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]


def passages(text: str, parts: list[dict]) -> list[str]:
    """The text of each unbroken run of words taken, white space inside as it was."""
    spans = _word_spans(text)
    found, last = [], None
    for nth, lo, hi in sorted((p["pass"], p["lo"], p["hi"]) for p in parts):
        if last and last[0] == nth and last[2] == lo:
            last[2] = hi
        else:
            found.append(last := [nth, lo, hi])
    return [text if (lo, hi) == (0, len(spans)) else text[spans[lo][0]:spans[hi - 1][1]] for _, lo, hi in found]


def _with_parts(docs: DataFrame, weights: tuple[float, ...], key: str, taken: str, **options: int) -> DataFrame:
    """The documents that the mix uses, with their parts in the column ``taken``."""
    tagged = docs.withColumn(key, F.xxhash64(*(docs[c] for c in docs.columns)))
    mixed = (mix_sources(tagged, weights, keep=(key,), **options).where(F.size("parts") > 0)
             .select(key, F.col("parts").alias(taken)))
    return tagged.dropDuplicates([key]).join(mixed, key)


def mixed_shards(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 11) -> DataFrame:
    """The mix itself: ``(shard, slot, source, text)``, one row for each slot that holds words.

    Texts that meet in a slot are parted by an empty line.
    """
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        found = []
        for text, taken in zip(texts.to_pylist(), parts.to_pylist()):
            spans = _word_spans(text)
            found.append([text[spans[p["lo"]][0]:spans[p["hi"] - 1][1]] for p in taken])
        return pa.array(found, pa.list_(pa.string()))

    used = _with_parts(docs.select("doc_id", "source", "text"), weights, "mix_key", "taken", block_words=block_words, seed=seed)
    pieces = used.select("source", F.explode(F.arrays_zip(
        "taken", F.arrow_udf(cut, "array<string>")("text", "taken").alias("words"))).alias("piece"))
    return (pieces.groupBy("piece.taken.shard", "piece.taken.slot", "source")
            .agg(F.sort_array(F.collect_list(F.struct("piece.taken.at", "piece.words"))).alias("pieces"))
            .select("shard", "slot", "source", F.array_join("pieces.words", "\n\n").alias("text")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """The mix as documents: each run of words taken from a text is a row.

    Other columns keep their values; ``n_chars`` is the new text's length.
    """
    taken = fresh(docs, "taken_parts")

    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([passages(t, p) for t, p in zip(texts.to_pylist(), parts.to_pylist())],
                        pa.list_(pa.string()))

    rows = (_with_parts(docs, weights, fresh(docs, "mix_key"), taken)
            .withColumn("text", F.explode(F.arrow_udf(cut, "array<string>")("text", taken))))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
