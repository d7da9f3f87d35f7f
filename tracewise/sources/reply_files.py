"""Raw reply files, as numbered lines or as comma-separated records.

A quoted field may run over several lines, so where a record begins depends
on every quote before it.  Files held whole in a table, one row ``(file_name,
content)`` each, are simply read from their start.  Files in a folder can be
too large for one task: Spark reads them in blocks, and :func:`read_records`
finds the records of all blocks at once.  For each line it works out whether
a quoted field is open at its end, once for either answer at its start.
Chained over a block, and then over the few blocks of a file, these tell how
every block begins, and with that, which lines continue a record.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewise.sources.responses import is_blank, number_lines, text_lines

# Records passed on together.
RECORDS_PER_BATCH = 2000
_BLANK = " \t\n\x0b\f\r"
_RECORD = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("field_count", pa.int32()),
                     ("fields", pa.list_(pa.string()))])


def _with_one_line_end(files: DataFrame) -> DataFrame:
    return files.select("file_name", F.regexp_replace("content", "\r\n?", "\n").alias("content"))


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)``, ``line_no`` from 0, blank lines kept.

    LF, CR LF and a lone CR end a line; one at the very end starts no other.
    """
    text = _with_one_line_end(files.where(F.col("content") != ""))
    whole = F.regexp_replace("content", r"\n\z", "")
    return text.select("file_name", F.posexplode(F.split(whole, "\n", -1)).alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line")


def parse_records(content: str) -> Iterator[tuple[int, list[str]]]:
    """First line and fields of each record between a file's header line and its last record."""
    lines = content.removesuffix("\n").split("\n")
    reader = csv.reader(line + "\n" for line in lines[1:])
    start, held = 1, None
    for fields in reader:
        if held:
            yield held
        end = reader.line_num + 1
        blank = end == start + 1 and not lines[start].strip(_BLANK)
        held = None if blank else (start, fields)
        start = end


def file_records(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, field_count, fields)`` of every record that is not blank.

    The first line (header) and the last record (trailer) are left out,
    whatever their text.  A quote opens a field only as its first character;
    a quote never closed runs to the end of the file.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = []
                for line_no, fields in parse_records(content.as_py()):
                    rows.append({"file_name": name.as_py(), "line_no": line_no, "field_count": len(fields),
                                 "fields": fields})
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return _with_one_line_end(files).mapInArrow(
        parse, "file_name string, line_no bigint, field_count int, fields array<string>")


# What a line does to the question whether a quoted field is open.
KEEP, FLIP, CLOSE, OPEN = range(4)


def open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line that begins inside one, or with a new field."""
    at = 0
    while True:
        if not inside and not line.startswith('"', at):
            # Whatever stands before the next comma belongs to the field, quotes too.
            at = line.find(",", at) + 1
            if not at:
                return False
            continue
        at = line.find('"', at if inside else at + 1)
        while at >= 0 and line.startswith('""', at):
            at = line.find('"', at + 2)
        if at < 0:
            return True
        at = line.find(",", at) + 1
        if not at:
            return False
        inside = False


def _effects(lines: pa.Array) -> pa.Array:
    by_ends = {(False, True): KEEP, (True, False): FLIP, (False, False): CLOSE, (True, True): OPEN}
    return pa.array([by_ends[open_after(line, False), open_after(line, True)] if '"' in line else KEEP
                     for line in lines.to_pylist()], pa.int32())


def _chained(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add what all rows up to each one do together, ``after`` it, and what those ``before`` it do.

    ``fixed`` says whether a field is open then, NULL if that depends on how
    the group begins; ``flipped`` turns the answer round.
    """
    window = Window.partitionBy(*group).orderBy(order)
    effect = F.col("effect")
    rows = rows.withColumn("flips", F.sum((effect == FLIP).cast("int")).over(window))
    rows = rows.withColumn("anchor", F.last(F.when(effect >= CLOSE, F.struct((effect == OPEN).alias("open"), "flips")), True)
                           .over(window))
    since = F.col("flips") - F.coalesce("anchor.flips", F.lit(0))
    rows = rows.withColumn("after", F.struct(F.col("anchor.open").alias("fixed"), (since % 2 == 1).alias("flipped")))
    return rows.withColumn("before", F.lag("after").over(window)).drop("flips", "anchor")


def _is_open(state: str, at_start: Column) -> Column:
    return F.coalesce(F.col(f"{state}.fixed"), at_start) != F.coalesce(F.col(f"{state}.flipped"), F.lit(False))


def _fields(records: pa.Array) -> pa.Array:
    csv.field_size_limit(2 ** 31 - 1)
    return pa.array([next(csv.reader(line + "\n" for line in text.split("\n"))) for text in records.to_pylist()],
                    pa.list_(pa.string()))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the reply files in a folder, as :func:`file_records` gives them.

    ``file_name`` is the file's full path.  No task needs more than the lines
    of one block, or those of one record.
    """
    block = ["file_name", "_block"]
    lines = number_lines(text_lines(spark.read.text(path)), keep_block=True)
    # Nothing is open after the header line, whatever its text.
    effect = F.when(F.col("line_no") == 0, CLOSE).otherwise(F.arrow_udf(_effects, "int")("line"))
    lines = _chained(lines.withColumn("effect", effect), block, "line_no")

    whole = lines.groupBy(*block).agg(F.max_by("after", "line_no").alias("all"))
    combined = (F.when(F.col("all.fixed").isNull(), F.when(F.col("all.flipped"), FLIP).otherwise(KEEP))
                .when(F.col("all.fixed") != F.col("all.flipped"), OPEN).otherwise(CLOSE))
    begins = _chained(whole.select(*block, combined.alias("effect")), ["file_name"], "_block").select(
        *block, _is_open("before", F.lit(False)).alias("begins_open"))
    first = F.when(~_is_open("before", F.col("begins_open")), F.col("line_no"))
    lines = lines.join(begins, block).select(*block, "line_no", "line", first.alias("first"))

    # A line belongs to the last record begun up to it, in this block or one before.
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy(*block).agg(F.max("first").alias("last")).select(*block, F.max("last").over(earlier).alias("carried"))
    so_far = F.max("first").over(Window.partitionBy(*block).orderBy("line_no"))
    owned = (lines.withColumn("so_far", so_far).join(carried, block).where("line_no > 0")
             .select("file_name", F.coalesce("so_far", "carried").alias("start"), "line_no", "line"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    records = owned.groupBy("file_name", "start").agg(parts.alias("parts")).select(
        "file_name", F.col("start").alias("line_no"), F.array_join("parts.line", "\n").alias("record"), F.size("parts").alias("n"))
    trailers = owned.groupBy("file_name").agg(F.max("start").alias("line_no"))
    kept = records.where(~(is_blank(F.col("record")) & (F.col("n") == 1))).join(trailers, ["file_name", "line_no"], "left_anti")
    fields = F.arrow_udf(_fields, "array<string>")("record")
    return kept.select("file_name", "line_no", fields.alias("fields")).select(
        "file_name", "line_no", F.size("fields").cast("int").alias("field_count"), "fields")
