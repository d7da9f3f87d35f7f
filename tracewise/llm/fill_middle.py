"""Fill-in-the-middle training texts.

A text is cut into three parts at two places between its units, which are
runs of ASCII letters and single other characters.  The parts are then
reordered, with a mark before each, so that a model learns to write the
middle from what stands around it: prefix, suffix, middle (``psm``) or
suffix, prefix, middle (``spm``).  Some texts stay ``plain``.

The places where units begin are kept in a compressed set of numbers: they
are dealt by their upper bits into containers, and each container is stored
as a list, a bitmap or a list of runs, whichever is smallest.  Cumulative
sizes of the containers lead to the one that holds the k-th place, and a
search inside it gives the place.  So texts of any length can be cut at any
unit without a list of all units.

Defined results: NULL counts as the empty text; an empty text, and one that
already holds a mark, stays plain; each row gets its own result, drawn from
its id alone, so that rows with one id draw alike (NULL ids too).
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import SLICE_ROWS, text_column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Numbers that share all but these lower bits are in one container.
LOWER_BITS = 16
BITMAP_BYTES = (1 << LOWER_BITS) // 8

# What a byte is: the inside of a character, an ASCII letter, or the start of any other character.
_INSIDE, _LETTER, _OTHER = 0, 1, 2
_KIND = np.array([_INSIDE if 0x80 <= b < 0xC0 else _LETTER if chr(b).isalpha() and b < 0x80 else _OTHER
                  for b in range(256)], np.uint8)


class ListContainer:
    """The numbers themselves, two bytes each."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.numbers[k])


class BitmapContainer:
    """One bit for every possible number."""

    def __init__(self, numbers: np.ndarray):
        bits = np.zeros(1 << LOWER_BITS, bool)
        bits[numbers] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(upto, k, "right"))
        inside = k - (int(upto[word - 1]) if word else 0)
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[inside])


class RunContainer:
    """First number and length of each run of neighbouring numbers, two bytes each."""

    def __init__(self, numbers: np.ndarray, firsts: np.ndarray):
        self.starts = numbers[firsts].astype(np.uint16)
        # A length is at least one, so it is stored less one and fits even if all numbers are there.
        self.more = (np.diff(firsts, append=len(numbers)) - 1).astype(np.uint16)

    def select(self, k: int) -> int:
        upto = np.cumsum(self.more.astype(np.int64) + 1)
        run = int(np.searchsorted(upto, k, "right"))
        return int(self.starts[run]) + k - (int(upto[run - 1]) if run else 0)


def container(numbers: np.ndarray) -> ListContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending numbers below ``1 << LOWER_BITS``."""
    firsts = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(numbers), BITMAP_BYTES):
        return RunContainer(numbers, firsts)
    return ListContainer(numbers) if 2 * len(numbers) <= BITMAP_BYTES else BitmapContainer(numbers)


class BoundarySet:
    """A set of numbers, given in ascending order, that finds the k-th smallest."""

    def __init__(self, numbers: np.ndarray):
        upper = numbers >> LOWER_BITS
        starts = np.flatnonzero(np.diff(upper, prepend=-1))
        self.upper = upper[starts].tolist()
        ends = [*starts[1:].tolist(), len(numbers)]
        self.containers = [container(numbers[a:b] & (1 << LOWER_BITS) - 1) for a, b in zip(starts.tolist(), ends)]
        self.upto = ends

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    def select(self, k: int) -> int:
        """The number that has ``k`` smaller ones in the set."""
        at = bisect_right(self.upto, k)
        before = self.upto[at - 1] if at else 0
        return (self.upper[at] << LOWER_BITS) + self.containers[at].select(k - before)


def unit_boundaries(text: bytes) -> BoundarySet:
    """The offsets at which the text's units begin, and its end."""
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    begins = kinds == _OTHER
    begins |= (kinds == _LETTER) & (np.append(_OTHER, kinds[:-1])[:len(kinds)] != _LETTER)
    return BoundarySet(np.append(np.flatnonzero(begins), len(text)))


def _characters(part: bytes) -> int:
    return int(np.count_nonzero(_KIND[np.frombuffer(part, np.uint8)]))


def rearrange(text: bytes, draws: tuple[int, int, int, int], share: int, spm_share: int) -> tuple:
    """Number of units, form, characters of prefix and middle (None if plain), and the new text.

    The first two draws choose the places to cut, the others the form.
    """
    places = unit_boundaries(text)
    units = len(places) - 1
    if not text or draws[2] % 100 >= share or any(mark in text for mark in MARKS):
        return units, PLAIN, None, None, text
    first, last = (places.select(k) for k in sorted(draw % (units + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    for_prefix, for_suffix, for_middle = MARKS
    if draws[3] % 100 < spm_share:
        form, line = SPM, (for_suffix, suffix, for_prefix, prefix, for_middle, middle)
    else:
        form, line = PSM, (for_prefix, prefix, for_suffix, suffix, for_middle, middle)
    return units, form, _characters(prefix), _characters(middle), b"".join(line)


_RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.binary())])


def fill_in_middle(docs: DataFrame, share: int = 90, spm_share: int = 20, seed: int = 1, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row: its id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and the text ``output``.

    ``share`` percent of the texts are rearranged, and ``spm_share`` percent of
    those have the suffix first.  See :func:`restored` for the way back.
    """
    def run(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), SLICE_ROWS):
            for body, digest in zip(texts.slice(at, SLICE_ROWS), digests.slice(at, SLICE_ROWS)):
                numbers = np.frombuffer(bytes.fromhex(digest.as_py()), ">u4")[:4].tolist()
                rows.append(rearrange(body.as_py(), numbers, share, spm_share))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(_RESULT)], fields=list(_RESULT))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_column].cast("string"), F.lit(""))), 256)
    kind = "n long, form string, prefix_chars long, middle_chars long, output binary"
    made = docs.select(docs[id_column].alias(id_column), F.arrow_udf(run, kind)(text_column(docs, text), digest).alias("made"))
    return made.select(id_column, *(f"made.{name}" for name in ("n", "form", "prefix_chars", "middle_chars")),
                       F.col("made.output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    def between(mark: str, following: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(following), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == PSM, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == SPM, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
