"""Packing tokenised documents into sequences of fixed capacity.

Documents become token ids by a byte-level BPE, followed by an end id.
Only documents longer than a sequence are cut: into full pieces, the first
one taking what does not fill a sequence.

Which pieces share a sequence depends on their lengths alone, and there are
only as many lengths as a sequence has places.  So Spark counts the pieces
of each length, the plan is made from these counts, and the pieces then
take their places in it by their rank within their length.  The size of the
plan does not grow with the data.

The plan fills gaps exactly where it can.  For the longest length left it
looks for one, two or three lengths that add up to the gap, indexed by
their sums, and repeats that combination as often as the counts allow.
What has no exact complement is placed best-fit, longest first.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import per_text, staged

# How a byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 0
# The vocabulary's one special token, which texts may hold too.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
ID_BYTES = 4
# Words whose ids a task remembers; when full, it starts anew.
REMEMBERED_WORDS = 200_000
# Whether a space follows white space, and the places where it does not.
SPACED = re.compile(r"\s ").search
AFTER_WORD = re.compile(r"(?<=\S) ").split
# Tasks that number the pieces of one length.
RANK_PARTS = 64


class WordIds(dict):
    """The ids of a space and the word after it, by word, as little-endian bytes.

    No token of the split pattern reaches from a word over the space behind
    it, so a text's ids are those of its words, one after the other.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table,
                                          special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if SPECIAL in text:
            return np.array([SPECIAL_ID], dtype="<u4").tobytes().join(map(self.encode, text.split(SPECIAL)))
        # A run of white space belongs together: only a space that follows
        # something else starts a word of its own.
        first, *rest = text.split(" ") if not SPACED(text) else AFTER_WORD(text)
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def _word_ids(ranks: bytes) -> WordIds:
    return WordIds(ranks)


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents' columns but ``text``, with ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  A
    NULL text counts as empty and gives one piece with the end id alone.
    The tokenizer's rank file is read here and sent along with the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        known = _word_ids(ranks)
        return [known.encode(text) + end for text in texts]

    encoded = per_text(encode, "binary", pa.binary())
    kept = [docs[c] for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    # The first piece's length: what is left over of full pieces, or a full one.
    rows = (docs.select(*kept, encoded(F.coalesce(docs["text"], F.lit(""))).alias("ids"))
            .withColumn("length", F.octet_length("ids") / ID_BYTES)
            .withColumn("length", F.col("length").cast("long"))
            .withColumn("start", F.expr(f"(length - 1) % {capacity} + 1")))
    pieces = rows.select(
        *(c for c in rows.columns if c not in ("start", "length", "ids")), "ids",
        F.col("length").alias("total"), F.col("start").alias("head"),
        F.explode(F.expr(f"sequence(0, int((length - start) div {capacity}))")).alias("piece"))
    start = F.expr(f"if(piece = 0, 0L, head + (piece - 1L) * {capacity})")
    length = F.expr(f"if(piece = 0, head, {capacity}L)")
    return (pieces.withColumn("start", start).withColumn("length", length)
            .withColumn("ids", F.expr(f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"))
            .drop("total", "head"))


def _complement(left: np.ndarray, gap: int, parts: int) -> tuple[int, ...] | None:
    """Up to ``parts`` lengths adding up to ``gap``, the longest first, or None.

    ``left`` has the pieces left of each length.
    """
    if left[gap]:
        return (gap,)
    if parts >= 2:
        # One side runs up while the other runs down: every pair with this sum.
        low = left[1:gap] > 0
        both = low & low[::-1]
        if gap % 2 == 0 and left[gap // 2] < 2:
            both[gap // 2 - 1] = False
        found = np.flatnonzero(both)
        if len(found):
            longest = int(found[-1]) + 1
            return (longest, gap - longest)
    if parts >= 3:
        for longest in (np.flatnonzero(left[1:gap]) + 1)[::-1].tolist():
            if 3 * longest < gap:
                break
            left[longest] -= 1
            rest = _complement(left, gap - longest, 2)
            left[longest] += 1
            if rest and len(rest) == 2:
                return (longest, *rest)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences look like that."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan, rest = [], {}
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            others = _complement(left, capacity - length, 3) if length < capacity else ()
            left[length] += 1
            if others is None:
                rest[length], left[length] = int(left[length]), 0
                break
            shape = (length, *others)
            times = min(int(left[x]) // shape.count(x) for x in shape)
            for x in shape:
                left[x] -= times
            plan.append((shape, times))
    return plan + _best_fit(rest, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequence with room, equal ones at once."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(shape: tuple[int, ...], times: int) -> None:
        if times:
            open_by_room.setdefault(capacity - sum(shape), []).append((shape, times))

    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                put((length,) * each, count // each)
                put((length,) * (count % each), int(count % each > 0))
                break
            shape, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
            # As many as fit beside each other go into the same sequence.
            each = min(room // length, count)
            used = min(times, count // each)
            put(shape, times - used)
            put(shape + (length,) * each, used)
            count -= used * each
    return [x for shapes in open_by_room.values() for x in shapes]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Per run of equal places: length, first rank, first sequence, offset; sorted."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for shape, times in plan:
        offset = 0
        for length in shape:
            runs.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each.

    ``pieces`` is a stored table (it is read twice) with a column ``length``
    from 1 to ``capacity``.  ``order`` names the columns that tell rows apart;
    rows equal in all of them may change places.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)).cast("int")
    rows = pieces.withColumn("part", part)
    counted = rows.groupBy("length", "part").count().collect()  # at most capacity * RANK_PARTS rows
    before = np.zeros((capacity + 1, RANK_PARTS + 1), dtype=np.int64)
    for length, number, count in counted:
        before[length, number + 1] = count
    before = before.cumsum(axis=1)
    places = _places(plan_sequences(
        {n: int(c) for n, c in enumerate(before[:, -1]) if c}, capacity))
    # One sorted key for length and rank; ranks stay below 2 ** 48.
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(length: pa.Array, number: pa.Array, nth: pa.Array) -> pa.Array:
        length, number, nth = (x.to_numpy(zero_copy_only=False) for x in (length, number, nth))
        rank = before[length, number] + nth - 1
        run = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long")
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order))
    return (rows.withColumn("nth", nth)
            .withColumn("place", placed(F.col("length"), F.col("part"), F.col("nth").cast("long")))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed pieces of all documents, with their token ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  No documents give no rows;
    repeated rows are packed each; a NULL ``doc_id`` is kept.
    """
    pieces = (token_pieces(docs.select("doc_id", "text"), capacity, tokenizer_dir)
              .withColumn("ids_crc32", F.crc32("ids")))
    return pack(staged(pieces, "pieces"), capacity, ("doc_id", "piece", "ids_crc32"))
