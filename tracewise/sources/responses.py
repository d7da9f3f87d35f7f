"""Parsing the tracing service's reply.

The reply arrives as text lines of one or more files.  Each file opens with
a header line and closes with a trailer record; every line between them is
one comma-separated record whose fields are addressed by position.  Lines
are a table ``(file_name, line_no, line)``, so framing is decided per file
from ``line_no`` rather than from the order rows happen to be read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewise.functions import blank_to_null, csv_fields
from tracewise.session import ensure_checkpoint_dir

# Fewest fields a record needs to carry every traced field.
MIN_FIELDS = 56

# Zero-based positions of the reply's fields that reconciliation uses.
RECORD_ID_FIELD = 1
TRACED_FIELDS = {
    "trace_code": 0,
    "traced_nhs_no": 3,
    "traced_first_name": 37,
    "traced_last_name": 35,
    "traced_alias_first_name": 41,
    "traced_alias_last_name": 39,
    "traced_birth_date": 29,
    "traced_death_date": 33,
    "traced_gender": 43,
    "traced_postcode": 55,
    "traced_address_1": 45,
    "traced_address_2": 47,
    "traced_address_3": 49,
    "traced_address_4": 51,
    "traced_address_5": 53,
}


def text_lines(text: DataFrame) -> DataFrame:
    """Tag each line of a text read with its file and block:
    ``(file_name, _block, line)``.  Works on batch and streaming reads."""
    return text.select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("value").alias("line"))


def number_lines(tagged: DataFrame, keep_block: bool = False) -> DataFrame:
    """``(file_name, line_no, line)`` from :func:`text_lines` output, ``line_no`` from 0.

    A large file is read in several blocks by several tasks.  Within a
    block a task reads lines in order, so ``monotonically_increasing_id``
    numbers them consecutively; per-block line counts (one row per block)
    summed in block order give each block's first line number.  The tagged
    lines are checkpointed to the shared checkpoint folder first, so a lost
    executor cannot renumber them.  ``keep_block`` keeps the column ``_block``.
    """
    ensure_checkpoint_dir(tagged.sparkSession)
    seq = tagged.withColumn("_seq", F.monotonically_increasing_id()).checkpoint()
    blocks = seq.groupBy("file_name", "_block").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first_seq",
                            F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_offset"))
    return seq.join(offsets, ["file_name", "_block"]).select(
        "file_name", *(["_block"] if keep_block else []),
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq")).alias("line_no"),
        "line")


def read_reply_files(spark: SparkSession, path: str) -> DataFrame:
    """Reply files as text lines ``(file_name, line_no, line)``, ``line_no`` from 0.

    Lines break at newlines, also inside a quoted field;
    ``reply_files.read_records`` reads whole records.  See
    :func:`number_lines` for how lines are numbered.
    """
    return number_lines(text_lines(spark.read.text(path)))


def file_edges(lines: DataFrame) -> DataFrame:
    """Header and trailer of each file: ``(file_name, line_no, is_last)``.

    A grouped min/max, combined map-side, so a file of any size costs one
    small row per task in the shuffle.  A file of one line has one edge.
    """
    bounds = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    edge = F.explode(F.array_distinct(F.array("_first", "_last"))).alias("line_no")
    return bounds.select("file_name", "_last", edge).select(
        "file_name", "line_no", (F.col("line_no") == F.col("_last")).alias("is_last"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once, for deliveries that may bring a line again."""
    return lines.select("file_name", "line_no", "line").distinct()


def is_blank(line) -> F.Column:
    return line.rlike(r"^\s*$")


def response_records(lines: DataFrame) -> DataFrame:
    """One row per record: header, trailer and blank lines removed, fields split.

    ``lines`` has each line once (see :func:`distinct_lines`).  The edges of
    the files are taken out by file and line number, so that a large file is
    spread over many tasks.  Returns ``file_name, line_no, field_count,
    fields, line``.
    """
    body = (lines.where(~is_blank(F.col("line")))
            .join(file_edges(lines), ["file_name", "line_no"], "left_anti"))
    # Filters on the fields stay above a generator, so each line is split once.
    split = body.select("file_name", "line_no", "line", F.explode(F.array(csv_fields(F.col("line")))).alias("fields"))
    return split.select("file_name", "line_no", F.size("fields").cast("int").alias("field_count"), "fields", "line")


def response_scan(records: DataFrame) -> DataFrame:
    """The parsed records without their raw text."""
    return records.select("file_name", "line_no", "field_count", "fields")


def response_rejects(records: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Records too short to carry every traced field, with their raw text."""
    return (records.where(F.col("field_count") < min_fields)
            .select("file_name", "line_no", "field_count", "line"))


def accepted_records(records: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    return records.where(F.col("field_count") >= min_fields)


def _field(i: int) -> F.Column:
    return blank_to_null(F.get(F.col("fields"), i))


def response_projection(records: DataFrame, min_fields: int = MIN_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key and fifteen traced fields of each accepted record, empty text as NULL, after the columns in ``keep``."""
    return accepted_records(records, min_fields).select(
        *keep, "file_name", "line_no",
        _field(RECORD_ID_FIELD).alias("record_id"),
        *[_field(i).alias(name) for name, i in TRACED_FIELDS.items()])


# Expected-result SQL (DuckDB dialect) stating what parsing returns, used to test
# the plans.  ``REPLY_RECORDS_CTE`` defines ``records(file_name, line_no,
# field_count, fields, line)``.
REPLY_RECORDS_CTE = """
lines AS (SELECT DISTINCT file_name, line_no, line FROM trace_response_lines),
bounds AS (SELECT file_name, min(line_no) AS lo, max(line_no) AS hi FROM lines GROUP BY file_name),
body AS (SELECT l.* FROM lines l JOIN bounds b USING (file_name)
         WHERE l.line_no > b.lo AND l.line_no < b.hi AND NOT regexp_matches(l.line, '^\\s*$')),
split AS (SELECT file_name, line_no, line,
                 list_transform(
                   regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                             THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)
                   AS fields
          FROM body),
records AS (SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, fields, line
            FROM split)
"""

REPLY_RECORDS_SQL = f"""
WITH {REPLY_RECORDS_CTE}
SELECT file_name, line_no, field_count, fields FROM records
"""

SHORT_RECORDS_SQL = f"""
WITH {REPLY_RECORDS_CTE}
SELECT file_name, line_no, field_count, line FROM records WHERE field_count < 56
"""

# ``REPLY_FIELDS_CTE`` adds ``proj``: the key and traced fields of accepted records.
REPLY_FIELDS_CTE = REPLY_RECORDS_CTE + """,
proj AS (SELECT file_name, line_no,
                nullif(fields[2], '') AS record_id, nullif(fields[1], '') AS trace_code,
                nullif(fields[4], '') AS traced_nhs_no, nullif(fields[38], '') AS traced_first_name,
                nullif(fields[36], '') AS traced_last_name,
                nullif(fields[42], '') AS traced_alias_first_name,
                nullif(fields[40], '') AS traced_alias_last_name,
                nullif(fields[30], '') AS traced_birth_date,
                nullif(fields[34], '') AS traced_death_date,
                nullif(fields[44], '') AS traced_gender, nullif(fields[56], '') AS traced_postcode,
                nullif(fields[46], '') AS traced_address_1, nullif(fields[48], '') AS traced_address_2,
                nullif(fields[50], '') AS traced_address_3, nullif(fields[52], '') AS traced_address_4,
                nullif(fields[54], '') AS traced_address_5
         FROM records WHERE field_count >= 56)
"""

REPLY_FIELDS_SQL = f"""
WITH {REPLY_FIELDS_CTE}
SELECT * FROM proj
"""
