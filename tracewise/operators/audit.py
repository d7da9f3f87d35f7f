"""Operations over saved audit snapshots: collapsing, requests, profiles, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions import strict_int, strict_iso_date
from tracewise.session import ensure_checkpoint_dir
from tracewise.sources import schemas

VALUE_COLUMNS = schemas.SNAPSHOT_COLUMNS[1:]

# Patients per request file the tracing service accepts.
MAX_REQUEST_ROWS = 450000

# Display headings of the snapshot columns, in export order.
SNAPSHOT_HEADINGS = {
    "patient_id": "Patient ID",
    "nhs_no": "NHS number",
    "chi_no": "CHI number",
    "hsc_no": "HSC number",
    "first_name": "First name",
    "last_name": "Last name",
    "birth_date": "Date of birth",
    "death_date": "Date of death",
    "gender": "Gender",
    "postcode": "Postcode",
    "hospital": "Hospital",
}


def last_row_per_key(snapshot: DataFrame, key: str | list[str] = "patient_id",
                     order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (text, NULL lowest).

    The comparison is a fixed total order over the other columns, so the
    result does not depend on how rows were read.  A rank-1 window filter
    lets Spark keep only each task's leading row per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else key
    order = order or [c for c in snapshot.columns if c not in keys]
    greatest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (snapshot.withColumn("_rank", F.row_number().over(greatest_first))
            .where(F.col("_rank") == 1).drop("_rank"))


def request_projection(snapshot: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows as tracing-request fields.

    Dates must be valid ``yyyy-MM-dd`` text and sex an integer, else NULL.
    CHI, HSC and hospital are not part of the request.  Columns in ``keep`` follow.
    """
    return snapshot.select(
        F.col("patient_id").try_cast("bigint").alias("id"),
        F.col("nhs_no"),
        F.col("first_name").alias("forename"),
        F.col("last_name").alias("surname"),
        strict_iso_date(F.col("birth_date")).alias("birth_date"),
        strict_iso_date(F.col("death_date")).alias("death_date"),
        strict_int(F.col("gender")).alias("sex"),
        F.col("postcode"), *keep)


def number_rows(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``position``, 1 to N, following ``order`` (NULLs last) over the whole DataFrame.

    Rows are range-partitioned and sorted on ``order``; each task numbers
    its own rows, and a running total of the per-partition counts (one row
    per partition) gives each partition's offset.  No task ever holds more
    than its own partition.  The numbered rows are checkpointed to the
    shared checkpoint folder so a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A seeded random last key separates whole-row duplicates, whose order
    # is immaterial, so that range partitioning can split even a key that
    # holds a large share of all rows.
    keys = [F.col(c).asc_nulls_last() for c in order] + [F.col("_tie")]
    ordered = (df.withColumn("_tie", F.rand(17)).repartitionByRange(n, *keys)
               .sortWithinPartitions(*keys).drop("_tie"))
    tagged = ordered.withColumn("_row_tag", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row_tag"), 33)
    tagged = tagged.withColumn("_part", part).withColumn(
        "_local", F.col("_row_tag") - F.shiftleft(F.col("_part"), 33))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_row_tag", "_part", "_local", "_offset"))


def assign_batches(request: DataFrame, request_number: int,
                   max_rows: int = MAX_REQUEST_ROWS) -> DataFrame:
    """Request rows in id order with ``request_number``, ``batch_no`` and ``position``.

    Position p (from 1) falls in batch ``(p - 1) div max_rows + 1``.  Rows
    sharing an id are ordered by their other fields so numbering is stable.
    """
    order = ["id"] + [c for c in request.columns if c != "id"]
    numbered = number_rows(request, order)
    return (numbered
            .withColumn("request_number", F.lit(request_number).cast("bigint"))
            .withColumn("batch_no",
                        (F.floor((F.col("position") - 1) / F.lit(max_rows)) + 1).cast("int")))


def write_request(batched: DataFrame, path: str, max_rows: int = MAX_REQUEST_ROWS,
                  fmt: str = "csv") -> None:
    """Write one file set per ``batch_no``, rows in id order, at most ``max_rows`` a file."""
    out = batched.sortWithinPartitions("batch_no", "position").drop("position")
    writer = (out.write.mode("overwrite").partitionBy("batch_no")
              .option("maxRecordsPerFile", max_rows))
    if fmt == "csv":
        writer.options(header=True, escape='"', emptyValue='""',
                       ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)


def batch_summary(batched: DataFrame) -> DataFrame:
    """One row per batch: its size and the ids at its first and last positions."""
    return batched.groupBy("batch_no").agg(
        F.first("request_number").alias("request_number"),
        F.count(F.lit(1)).alias("row_count"),
        F.min_by("id", "position").alias("first_id"),
        F.max_by("id", "position").alias("last_id"))


def column_width_profile(snapshot: DataFrame,
                         headings: dict[str, str] | None = None) -> DataFrame:
    """Display width of each snapshot column: longest value or heading, plus two.

    One aggregation pass computes every column's longest value (NULL as 0);
    a longest length of 0 gives width 7.
    """
    headings = headings or SNAPSHOT_HEADINGS
    lengths = snapshot.agg(*[
        F.coalesce(F.max(F.length(F.col(c))), F.lit(0)).alias(c) for c in headings])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(h).alias("heading"),
                 F.greatest(F.col(c), F.length(F.lit(h))).cast("int").alias("max_length"))
        for i, (c, h) in enumerate(headings.items())])
    return lengths.select(F.inline(rows)).withColumn(
        "width", F.when(F.col("max_length") == 0, F.lit(7))
        .otherwise(F.col("max_length") + 2).cast("int"))


def snapshot_run_diff(snapshots: DataFrame) -> DataFrame:
    """Patients added, removed or changed between the two latest runs.

    Each run has empty text as NULL and one row per patient (see
    :func:`last_row_per_key`); the two runs are full-outer-joined on the
    patient id and compared column by column, NULL equal to NULL.
    """
    runs = [r[0] for r in snapshots.select("run_date").distinct()
            .orderBy(F.col("run_date").desc()).limit(2).collect()]
    if len(runs) < 2:
        return snapshots.sparkSession.createDataFrame(
            [], "patient_id string, change string, changed_columns array<string>")
    newer_date, older_date = runs

    def run(d, tag):
        rows = snapshots.where(F.col("run_date") == F.lit(d)).select(
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.SNAPSHOT_COLUMNS])
        rows = last_row_per_key(rows)
        return rows.select("patient_id", F.lit(True).alias(f"_in_{tag}"),
                           *[F.col(c).alias(f"{tag}_{c}") for c in VALUE_COLUMNS])

    both = run(older_date, "old").join(run(newer_date, "new"), "patient_id", "full")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(differs) > 0, F.lit("changed")))
    return (both.select("patient_id", change.alias("change"),
                        F.when(change == "changed", differs).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the snapshot operations return, used to test the plans.
_LATEST_TEXT = """
SELECT nullif(patient_id, '') AS patient_id, nullif(nhs_no, '') AS nhs_no,
       nullif(chi_no, '') AS chi_no, nullif(hsc_no, '') AS hsc_no,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(birth_date, '') AS birth_date, nullif(death_date, '') AS death_date,
       nullif(gender, '') AS gender, nullif(postcode, '') AS postcode,
       nullif(hospital, '') AS hospital
FROM audit_snapshots WHERE run_date = (SELECT max(run_date) FROM audit_snapshots)
"""

LATEST_SNAPSHOT_TEXT_SQL = _LATEST_TEXT

GREATEST_ROW_PER_PATIENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY
    nhs_no DESC NULLS LAST, chi_no DESC NULLS LAST, hsc_no DESC NULLS LAST,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, birth_date DESC NULLS LAST,
    death_date DESC NULLS LAST, gender DESC NULLS LAST, postcode DESC NULLS LAST,
    hospital DESC NULLS LAST) AS rn
  FROM ({_LATEST_TEXT})) WHERE rn = 1
"""

REQUEST_FIELDS_SQL = f"""
SELECT TRY_CAST(patient_id AS BIGINT) AS id, nhs_no, first_name AS forename,
       last_name AS surname,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
       CASE WHEN regexp_full_match(death_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(death_date AS DATE) END AS death_date,
       CASE WHEN regexp_full_match(gender, '[+-]?[0-9]+') THEN TRY_CAST(gender AS INTEGER) END
         AS sex,
       postcode
FROM ({_LATEST_TEXT})
"""


def _width_row(position: int, column: str, heading: str) -> str:
    return (f"SELECT {position} AS position, '{column}' AS column_name, '{heading}' AS heading, "
            f"CAST(greatest(coalesce(max(length({column})), 0), length('{heading}')) AS INTEGER) "
            f"AS max_length FROM latest")


COLUMN_WIDTHS_SQL = (
    f"WITH latest AS ({_LATEST_TEXT}), w AS ("
    + " UNION ALL ".join(_width_row(i + 1, c, h) for i, (c, h) in enumerate(SNAPSHOT_HEADINGS.items()))
    + ") SELECT position, column_name, heading, max_length, "
      "CAST(CASE WHEN max_length = 0 THEN 7 ELSE max_length + 2 END AS INTEGER) AS width FROM w")

_RUN_TEXT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY
    nhs_no DESC NULLS LAST, chi_no DESC NULLS LAST, hsc_no DESC NULLS LAST,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, birth_date DESC NULLS LAST,
    death_date DESC NULLS LAST, gender DESC NULLS LAST, postcode DESC NULLS LAST,
    hospital DESC NULLS LAST) AS rn
  FROM (SELECT nullif(patient_id, '') AS patient_id, nullif(nhs_no, '') AS nhs_no,
               nullif(chi_no, '') AS chi_no, nullif(hsc_no, '') AS hsc_no,
               nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
               nullif(birth_date, '') AS birth_date, nullif(death_date, '') AS death_date,
               nullif(gender, '') AS gender, nullif(postcode, '') AS postcode,
               nullif(hospital, '') AS hospital
        FROM audit_snapshots WHERE run_date = (SELECT d FROM runs WHERE k = {k}))) WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH runs AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS k
              FROM (SELECT DISTINCT run_date AS d FROM audit_snapshots)),
newer AS (""" + _RUN_TEXT.replace("{k}", "1") + """),
older AS (""" + _RUN_TEXT.replace("{k}", "2") + """),
j AS (SELECT coalesce(n.patient_id, o.patient_id) AS patient_id,
             n.patient_id IS NOT NULL AS in_new, o.patient_id IS NOT NULL AS in_old,
             list_filter([
               CASE WHEN o.nhs_no IS DISTINCT FROM n.nhs_no THEN 'nhs_no' END,
               CASE WHEN o.chi_no IS DISTINCT FROM n.chi_no THEN 'chi_no' END,
               CASE WHEN o.hsc_no IS DISTINCT FROM n.hsc_no THEN 'hsc_no' END,
               CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END,
               CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END,
               CASE WHEN o.birth_date IS DISTINCT FROM n.birth_date THEN 'birth_date' END,
               CASE WHEN o.death_date IS DISTINCT FROM n.death_date THEN 'death_date' END,
               CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
               CASE WHEN o.postcode IS DISTINCT FROM n.postcode THEN 'postcode' END,
               CASE WHEN o.hospital IS DISTINCT FROM n.hospital THEN 'hospital' END],
               lambda x: x IS NOT NULL) AS diff
      FROM newer n FULL JOIN older o ON o.patient_id = n.patient_id
      WHERE (SELECT count(*) FROM runs) >= 2)
SELECT patient_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END
         AS change,
       CASE WHEN in_old AND in_new THEN diff END AS changed_columns
FROM j WHERE NOT (in_old AND in_new) OR len(diff) > 0
"""

BATCH_SUMMARY_SQL = f"""
WITH req AS ({REQUEST_FIELDS_SQL}),
n AS (SELECT id, row_number() OVER (ORDER BY id NULLS LAST) AS p FROM req)
SELECT CAST((p - 1) // 450000 + 1 AS INTEGER) AS batch_no, CAST(40305 AS BIGINT) AS request_number,
       count(*) AS row_count, arg_min(id, p) AS first_id, arg_max(id, p) AS last_id
FROM n GROUP BY 1
"""
